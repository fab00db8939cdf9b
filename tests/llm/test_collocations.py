"""Phrase statistics against counting every phrase of every text."""

import random

import pytest

from keyedflow.llm import collocations as cl
from keyedflow.llm import jobs

from .brute import collocations


def test_tries_burst_and_spill_without_losing_counts(monkeypatch):
    monkeypatch.setattr(cl, "TABLE_SIZE", 5)
    monkeypatch.setattr(cl, "PHRASES_HELD", 40)
    rnd = random.Random(1)
    phrases = [bytes(rnd.choice(b"ab") if i % 4 == 3 else 0 for i in range(4 * rnd.randint(2, 5))) for _ in range(3000)]
    phrases += [b"\0\0\0a" + rnd.randbytes(4) for _ in range(200)]
    trie, found = cl.PhraseTrie(), {}
    runs = [*trie.add(iter(phrases)), *trie.spill()]
    assert len(runs) > 2 and trie.held == 0
    for run in runs:
        assert run == sorted(run)
        for phrase, n in run:
            found[phrase] = found.get(phrase, 0) + n
    assert found == {p: phrases.count(p) for p in phrases}


ODD = [(None, "a b a b. A B"), (None, None), ("", "a b"), ("en", ""), ("en", " ,. \t;"), ("en", "a\tb  a b\nb a b"),
       ("en", "é ü é ü é ü"), ("und", "a b"), ("en", "x x x x x x"), ("en", "l m n o p q l m n o p q"),
       ("en", "a b " * 2000), ("en", "one, two! one two; one\rtwo")]


@pytest.mark.parametrize("longest, best", [(5, 2000), (2, 3), (3, 5)])
def test_odd_texts_in_small_chunks(spark, monkeypatch, longest, best):
    monkeypatch.setattr(cl, "BYTES_PER_CHUNK", 30)
    docs = spark.createDataFrame([(lang, text, 1, 2) for lang, text in ODD], "lang string, text string, phrase int, n int")
    found = cl.find_collocations(docs, longest=longest, least=2, best=best)
    assert sorted(map(tuple, found.collect())) == sorted(collocations(ODD, longest, 2, best))


def test_no_rows_and_no_frequent_phrase(spark):
    docs = spark.createDataFrame(ODD, "lang string, text string")
    for rows in (docs.limit(0), docs.limit(2)):
        assert cl.find_collocations(rows).collect() == []


def test_job_on_stored_tables(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("lang", "text").collect()]
    found = jobs.phrase_collocations(spark, odd_dir)
    assert sorted(map(tuple, found.collect())) == sorted(collocations(rows, 5, 100, 2000)) != []
