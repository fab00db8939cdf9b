"""Test phrases in training text, against comparing every place with every phrase."""

import random

import numpy as np
from pyspark.sql import functions as F

from keyedflow.llm import decontamination as dc
from keyedflow.llm import jobs

from .brute import plain_words, test_phrase_hits


def test_suffix_order_of_texts_that_repeat():
    rnd = random.Random(3)
    for _ in range(300):
        part = [rnd.randint(1, 3) for _ in range(rnd.randint(1, 30))]
        codes = np.array(part * rnd.randint(1, 5) + part[:rnd.randint(0, 30)] + [0])
        assert dc.suffix_order(codes).tolist() == sorted(range(len(codes)), key=lambda i: codes[i:].tolist())


def test_shards_find_what_comparing_all_finds():
    rnd = random.Random(4)
    text = lambda most: " ".join(rnd.choice(["ab", "B", "c9", "é", "Zz", ".", "x,y"][:rnd.randint(2, 7)])
                                 for _ in range(rnd.randint(0, most)))
    for _ in range(400):
        texts, length = [text(40) for _ in range(rnd.randint(1, 6))], rnd.randint(1, 5)
        items = [(str(i), text(8)) for i in range(rnd.randint(0, 4))]
        found = dc.search_shard([t.encode() for t in texts], dc.test_phrases(items, length))
        assert len(found) == len(texts)
        for whole, (n_words, spans, names) in zip(texts, found):
            hit, expected = test_phrase_hits(whole, items, length)
            marked = [any(a <= i < b for a, b in spans.tolist()) for i in range(n_words)]
            assert (marked, names) == (hit, sorted(expected))


ITEMS = [(1, "One two three four five six seven eight nine ten eleven."), (2, "short one"), (2, "other short"),
         (3, None), (4, " . "), (None, "nameless phrase"), (5, "short one"), (1, "One two three four five six seven eight nine ten eleven.")]
TEXTS = [None, "", "...", "x ONE, two-three four five six seven eight nine ten! eleven y", "two three four five six seven eight nine ten",
         "a short\none and other short", "a short\none and other short", "nameless phrase", "short", "é short one é"]


def test_odd_rows_in_one_block_and_in_many(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "spans long, text string, `a b` string") \
        .withColumn("doc_id", F.col("spans"))
    tests = spark.createDataFrame(ITEMS, "item_id long, text string")
    for size in (dc.BYTES_PER_BLOCK, 60):
        monkeypatch.setattr(dc, "BYTES_PER_BLOCK", size)
        found = dc.find_test_phrases(docs, tests).withColumn("clean", dc.without_spans("text", "spans"))
        assert found.columns == ["text", "a b", "doc_id", "n_words", "spans", "items", "clean"]
        rows = {r["doc_id"]: r for r in found.collect()}
        assert len(rows) == len(TEXTS)
        for i, text in enumerate(TEXTS):
            hit, names = test_phrase_hits(text, ITEMS)
            inside = [any(s["start"] <= n < s["end"] for s in rows[i]["spans"]) for n in range(rows[i]["n_words"])]
            assert (inside, rows[i]["items"]) == (hit, sorted(names - {"None"}))
            assert plain_words(rows[i]["clean"]) == [w for w, h in zip(plain_words(text), hit) if not h]
        assert rows[3]["clean"] == "x  y" and rows[9]["clean"] == "é  é"
        assert dc.find_test_phrases(docs.limit(0), tests).collect() == []
        assert all(not r["items"] for r in dc.find_test_phrases(docs, tests.limit(0)).collect())


def test_job_on_stored_tables(spark, sf0001):
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    phrases = [" ".join(plain_words(t)[i:i + 10]) for _, t in items for i in range(len(plain_words(t)) - 9)]
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = jobs.benchmark_leaks(spark, sf0001).collect()
    assert len(rows) == len(texts)
    held = {r["doc_id"] for r in rows if r["contaminated"]}
    plain = {i: f" {' '.join(plain_words(t))} " for i, t in texts.items()}
    assert held == {i for i, t in plain.items() if any(f" {p} " in t for p in phrases)}
    assert held
    for r in rows:
        if r["contaminated"]:
            hit, names = test_phrase_hits(texts[r["doc_id"]], items)
            assert (r["n_words"], r["n_hit"], r["n_items"]) == (len(hit), sum(hit), len(names))
