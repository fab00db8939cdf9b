"""From raw documents to token ids: the steps that prepare a training corpus.

``run(spark, tables_dir)`` applies the stages in turn to the documents in
``<tables_dir>/documents.parquet``.  Each stage gets all rows that the one
before kept, and its result is stored before the next one starts, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import bpe, language, mixing, repeats, simhash
from keyedflow.llm.jobs import documents, word_tokenizer
from keyedflow.session import materialize

#: Text that a task scans for repeated passages at once.  Less than for the operator
#: alone, because workers still hold memory from the stages before.
BYTES_PER_CHUNK = 4 << 20


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts
    without a letter.  Profiles are learned from the documents that name theirs."""
    profiles = language.learn_profiles(docs)
    seen = language.identify_language(docs.withColumn("kept_row", F.struct(*docs.columns))
                                      .select("kept_row", F.col("text").alias("text")), profiles)
    return seen.filter(F.col("lang_pred") != language.UNKNOWN).select("kept_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; a null
    id comes after all others.

    Documents are told apart by id and text, so that a text that shares its id with a
    copy stays.  Repeated rows are dropped."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("text"))
    groups = simhash.near_duplicate_groups(docs.select(row.alias("doc_id"), "text"), words_per_shingle=3, radius=3)
    copies = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, row == copies["copy"], "left_anti").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that a document with a smaller id holds;
    a character that a cut splits goes with it."""
    left = (repeats.remove_repeats(docs, length=50, bytes_per_chunk=BYTES_PER_CHUNK, as_text=True)
            .withColumnRenamed("kept", "text"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    return mixing.take_mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    return (bpe.encode_texts(docs, word_tokenizer())
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"))


STAGES = [
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
