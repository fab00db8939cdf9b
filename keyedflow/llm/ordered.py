"""Hand each document the next one in id order, moving each text once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_AT_ONCE = 64


def deal_by_range(rows: DataFrame, place: str, out: str, ranges: int) -> DataFrame:
    """Number the rows' ranges, of about equal size, in ascending order of the
    double column ``place``; equal values share a range."""
    cuts = []
    if ranges > 1:
        cuts = rows.select(F.percentile_approx(
            place, [i / ranges for i in range(1, ranges)], max(10000, 20 * ranges))).first()[0] or []
    edges = sorted(c for c in set(cuts) if abs(c) < float("inf"))
    if not edges:
        return rows.withColumn(out, F.lit(0))
    dealt = Bucketizer(splits=[float("-inf"), *edges, float("inf")], inputCol=place, outputCol=out)
    return dealt.transform(rows).withColumn(out, F.col(out).cast("int"))


def map_with_next(docs: DataFrame, per_rows: Callable[[list], pa.RecordBatch], schema: str,
                  id_col: str = "doc_id", text_col: str = "text",
                  ranges: int | None = None) -> DataFrame:
    """Calls ``per_rows`` with lists of (doc_id, text, next text), which together
    hold each row once, and gives what it returns.  The order is by descending id.

    Null texts are passed as empty ones.  The row after the last is the first,
    and a single row follows itself.  Ids are dealt into ranges of about equal
    size; the first row of each range is also sent to the range before it, so
    no text but these few moves twice.  Rows with equal ids are ordered by
    text; null ids come last.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col(id_col).cast("double"), F.lit(float("-inf")))
    rows = deal_by_range(
        docs.select(F.col(id_col).alias("doc_id"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"), place.alias("place")),
        "place", "range", ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    first = (rows.groupBy("range").agg(F.max("place").alias("top"))
             .withColumn("before", F.lead("range").over(Window.orderBy("range"))))
    ring = first.orderBy("range").collect()
    if not ring:
        return spark.createDataFrame([], schema)
    # Descending order visits high ranges first, so a range's first row follows
    # the last row of the next higher one, and the highest follows the lowest.
    receiver = {r["range"]: r["before"] if r["before"] is not None else ring[0]["range"] for r in ring}
    tops = F.create_map(*[F.lit(x) for r in ring for x in (r["range"], r["top"])])
    goes_to = F.create_map(*[F.lit(x) for pair in receiver.items() for x in pair])
    lent = (rows.filter(F.col("place") == tops[F.col("range")])
            .select("doc_id", "text", "place", goes_to[F.col("range")].alias("range"), F.lit(1).alias("lent")))
    dealt = (rows.withColumn("lent", F.lit(0)).unionByName(lent)
             .repartition("range").sortWithinPartitions("range", "lent", F.desc_nulls_last("doc_id"), "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ended = None, False
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch, out = whole.slice(at, ROWS_AT_ONCE), []
                for row in zip(*(batch.column(c).to_pylist() for c in ("range", "lent", "doc_id", "text"))):
                    if held and held[0] == row[0] and not ended:
                        out.append((held[2], held[3], row[3]))
                    ended = bool(row[1])
                    held = row
                if out:
                    yield per_rows(out)

    return dealt.select("range", "lent", "doc_id", "text").mapInArrow(run, schema)
