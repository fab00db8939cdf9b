"""The corpus operators applied to stored tables.

Each job takes ``(spark, tables_dir)``, the folder that holds the tables as
``<name>.parquet``, and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import (bpe, collocations, decontamination, idfiles, language, mixing, nearest, ordered, phrases, ppm,
                           quality, repeats, simhash)
from keyedflow.llm.common import remainder_is
from keyedflow.session import work_folder


def word_tokenizer() -> str:
    """The tokenizer file the jobs use, in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document; a fifth is held out of learning."""
    docs = documents(spark, tables_dir)
    held_out = remainder_is("doc_id", 5, 0)
    profiles = language.learn_profiles(docs.filter(~held_out))
    return (language.identify_language(docs.select("doc_id", "text"), profiles)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix weighted 5, 2, 1 over the sources takes of each document."""
    return (mixing.mix_sources(documents(spark, tables_dir))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document; a third is held out of learning."""
    docs = documents(spark, tables_dir)
    held_out = remainder_is("doc_id", 3, 1)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out)
    model = quality.learn_quality(docs.filter(~held_out), labels)
    return (quality.score_quality(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(documents(spark, tables_dir), words_per_shingle=3, radius=3)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the
    text they decode to."""
    encoded = bpe.encode_texts(documents(spark, tables_dir), word_tokenizer())
    return (bpe.decode_ids(encoded, word_tokenizer())
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))


def document_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids, as read back from
    compressed id files."""
    path = work_folder(spark, "id-files")
    idfiles.write_id_files(documents(spark, tables_dir), path, word_tokenizer(), end_id=1)
    return (idfiles.read_id_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy, whose second half is
    the start of the next document, with how alike they are."""
    def compare(rows):
        edited = [text[:len(text) - len(text) // 2] + following[:len(text) // 2]
                  for _, text, following in rows]
        place = {t: i for i, t in enumerate(dict.fromkeys(
            [t for _, *both in rows for t in both] + edited))}
        prints = phrases.fingerprints([t.encode() for t in place])
        found = [[prints[place[t]] for t in (text, changed, following)]
                 for (_, text, following), changed in zip(rows, edited)]
        return pa.RecordBatch.from_pydict({
            "doc_id": [r[0] for r in rows], "n_chars": [len(r[1]) for r in rows],
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": [phrases.as_text(a) for a, _, _ in found],
            "edited_fingerprint": [phrases.as_text(b) for _, b, _ in found],
            "near_edited": [phrases.likeness(a, b) for a, b, _ in found],
            "near_next": [phrases.likeness(a, c) for a, _, c in found]})

    return ordered.map_with_next(
        documents(spark, tables_dir), compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector, one row each."""
    return nearest.nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"),
                                   queries="vec_id % 100 = 0", k=10)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document by a byte-context model, and by single
    tokens for comparison; a seventh is held out of learning."""
    held_out = remainder_is("doc_id", 7, 2)
    docs = documents(spark, tables_dir).select("doc_id", "text", (~held_out).alias("learn"))
    return (ppm.score_texts(docs, "learn")
            .select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                    "train_tokens", "base_score", "score"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of 50 bytes or more
    that earlier documents hold."""
    return (repeats.remove_repeats(documents(spark, tables_dir), length=50)
            .select("doc_id", "n_bytes",
                    (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                    F.size("spans").cast("long").alias("n_spans"),
                    F.sha2("kept", 256).alias("kept_sha256")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in phrases of ten words of the
    ``benchmark`` items, and which items these are."""
    found = decontamination.find_test_phrases(documents(spark, tables_dir).select("doc_id", "text"),
                                              spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return (found.withColumn("n_hit", n_hit)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.find_collocations(documents(spark, tables_dir))
