"""Runs of repeated words, against trying every period at every place."""

import random

import pytest
from pyspark.sql import functions as F

from keyedflow.llm import periodic

from .brute import periodic_runs


def made_up(rnd: random.Random) -> list[str]:
    """Words of a small alphabet with stretches that repeat, whole and in part."""
    words = []
    for _ in range(rnd.randint(0, 6)):
        stretch = [rnd.choice("abc"[:rnd.randint(1, 3)]) for _ in range(rnd.randint(1, 14))]
        words += stretch * rnd.randint(1, 8) + stretch[:rnd.randint(0, len(stretch))]
    return words


@pytest.mark.parametrize("least, times", [(6, 4), (1, 3), (20, 4), (9, 5)])
def test_runs_of_many_texts_at_once(least, times):
    rnd = random.Random(least * times)
    for _ in range(400):
        texts = [made_up(rnd) for _ in range(rnd.randint(0, 4))]
        expected, start = [], 0
        for words in texts:
            expected += [(start + s, length, period) for s, length, period in periodic_runs(words, least, times)]
            start += len(words)
        assert periodic.runs(periodic.numbered(texts), least, times) == expected


def test_odd_texts(spark):
    long = " ".join(f"w{i % 70_000}" for i in range(300_000))
    texts = [None, "", " \t\n", "one", "a a a a a", "A a\ta\na  a a a", "é   é   é   é  ", long,
             "x y " * 4 + "x z", "x y " * 4 + "x z"]
    rows = spark.createDataFrame(list(enumerate(texts)), "runs long, text string")
    found = {r["id"]: r["f"] for r in rows.select(
        F.col("runs").alias("id"), periodic.find_runs("text").alias("f")).collect()}
    for i, text in enumerate(texts[:7] + texts[8:]):
        i += i > 6
        words = (text or "").encode().split()
        assert [tuple(r) for r in found[i]["runs"]] == periodic_runs(words)
    assert [tuple(r) for r in found[7]["runs"]] == [(0, 300_000, 70_000)]
    assert len(found[7]["collapsed"].split()) == 70_000
    assert [found[i]["collapsed"] for i in (0, 1, 2, 4, 5, 8)] == ["", "", "", "a a a a a", "A a", "x y z"]
    assert rows.limit(0).select(periodic.find_runs("text").alias("f")).collect() == []


def test_refuses_runs_of_two_periods():
    with pytest.raises(ValueError, match="three periods"):
        periodic.find_runs("text", times=2)
