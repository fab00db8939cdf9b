"""Documents dealt into chunks that fit in memory, for work that takes several
passes over the text with an exchange of facts between them.

A pass sends out each distinct fact of a chunk once, and later gets back only
what concerns that chunk.  So no task needs a table of the whole corpus, and a
fact that a third of all documents share is sent once per chunk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import data_size
from keyedflow.llm.ordered import deal_by_range
from keyedflow.session import work_folder

BYTES_PER_CHUNK = 16 << 20


def store_chunks(rows: DataFrame, in_order: bool = False,
                 bytes_per_chunk: int = BYTES_PER_CHUNK) -> DataFrame:
    """Store ``rows`` (with ``doc_id`` and ``text``) with a column ``chunk``
    added, in buckets by chunk: grouping by it moves no text again.

    With ``in_order``, chunks are ranges of ascending numeric ids, null ids last,
    and rows with equal ids share one."""
    spark = rows.sparkSession
    _, size = data_size(rows, "text")
    chunks = max(1, -(-size // bytes_per_chunk))
    files = max(1, min(chunks, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    name = f"chunks_{uuid.uuid4().hex}"
    if in_order:
        place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("inf")))
        dealt = deal_by_range(rows.withColumn("place", place), "place", "chunk", chunks).drop("place")
    else:
        dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))
    (dealt.repartition(files, "chunk")
     .write.bucketBy(files, "chunk").option("path", work_folder(spark, "chunks"))
     .option("compression", "zstd").saveAsTable(name))
    return spark.table(name)
