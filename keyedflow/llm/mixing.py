"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a fixed pseudo-random order, run
through several times if its target asks for it.  A document's virtual
finish time is the number of words its source has served by then, divided by
the source's target, so every source reaches its target at time 1.  Sorting
all documents by finish time and cutting at the word budget gives the mix.

Nothing is sorted or summed in one piece: running totals come from totals of
small slices (of the shuffled order, and of time) plus a running sum inside
each slice, so a source with a third of all rows spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.common import WORD
from keyedflow.session import materialize

ROWS_PER_SLICE = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """Target words of each source, from one row per (source, source_size).

    Sources in code-point order (null last) take the weights in turn and
    share the total of all sizes in that proportion.  No target exceeds
    ``most_repeats`` times its source's size; the excess goes to the other
    sources by weight.  With sources sorted by cap over weight, the fair
    level is the largest of the levels found by capping each prefix.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes
            .withColumn("source_no", F.row_number().over(by_name))
            .withColumn("weight", F.element_at(turn, (F.col("source_no") - 1) % len(weights) + 1))
            .withColumn("cap", (F.col("source_size") * most_repeats).cast("double"))
            .withColumn("level",
                        (F.sum("source_size").over(everything)
                         - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
                        / (F.sum("weight").over(everything)
                           - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_no", "source_size", "target"))


def _words(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def _slice_starts(totals: DataFrame, partition: list[str], order: str, out: str) -> DataFrame:
    before = (Window.partitionBy(*partition).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return totals.withColumn(out, F.coalesce(F.sum("total").over(before), F.lit(0)))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 7) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (of its source), ``copies`` (0 to
    ``most_repeats``) and ``taken`` (``copies * size``).  Documents are taken
    whole.  The word budget is the size of the input.

    A null text has size 0; a null source is a source of its own.  Rows that
    agree in id, source and size share one decision.  Reruns agree: the order
    depends only on ids and ``seed``.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       _words(text_col).alias("size"))
    units = materialize(rows.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("n"))
                        .withColumn("words", F.col("size") * F.col("n")), "mix-units")
    slices = max(1, -(-units.count() // ROWS_PER_SLICE))
    targets = materialize(
        source_targets(units.groupBy("source").agg(F.sum("words").alias("source_size")),
                       weights, most_repeats), "mix-targets")

    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    queued = (units.withColumnRenamed("source", "unit_source")
              .join(targets, F.col("unit_source").eqNullSafe(F.col("source")))
              .withColumn("place", place)
              .withColumn("slice", F.floor(F.col("place") * slices)))
    starts = _slice_starts(queued.groupBy("source_no", "slice").agg(F.sum("words").alias("total")),
                           ["source_no"], "slice", "served").drop("total")
    inside = (Window.partitionBy("source_no", "slice").orderBy("place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    queued = materialize(
        queued.join(starts, ["source_no", "slice"])
        .withColumn("served", F.col("served") + F.sum("words").over(inside))
        .select("doc_id", "source", "size", "n", "words", "source_size", "target", "served"),
        "mix-queue")

    def finish(turn: Column | int) -> Column:
        return F.try_divide(F.col("served") + F.col("source_size") * turn, F.col("target"))

    turns = F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1)))
    served = (queued.filter("words > 0 AND target > 0").withColumn("turn", turns)
              .select("words", finish(F.col("turn")).alias("finish"))
              .withColumn("tick", F.floor(F.col("finish") * slices)))
    budget = queued.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    ticks = _slice_starts(served.groupBy("tick").agg(F.sum("words").alias("total")),
                          [], "tick", "before")
    cut = ticks.filter(F.col("before") + F.col("total") > budget).orderBy("tick").first()
    if cut is None:
        taken = [F.lit(1)] * most_repeats
    else:
        upto = Window.orderBy("finish")
        last = (served.filter(F.col("tick") == cut["tick"])
                .withColumn("sum", F.sum("words").over(upto))
                .filter(F.col("sum") <= budget - cut["before"])
                .agg(F.max("finish")).first()[0])
        taken = [F.when((F.floor(finish(t) * slices) < cut["tick"])
                        | (finish(t) <= F.lit(last).cast("double")), 1).otherwise(0)
                 for t in range(most_repeats)]
    copies = F.when(F.col("target") > 0, sum(taken[1:], taken[0])).otherwise(0)
    return (queued.withColumn("copies", copies)
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n"))))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).cast("long").alias("taken")))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` takes it."""
    mix = (mix_sources(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
           .filter("copies > 0").select("doc_id", "source", "size", "copies").distinct()
           .select(F.struct("*").alias("mix")))
    rows = docs.select(F.struct("*").alias("row"), _words(text_col).alias("row_size"))
    same = (F.col(f"row.{id_col}").eqNullSafe(F.col("mix.doc_id"))
            & F.col(f"row.{source_col}").eqNullSafe(F.col("mix.source"))
            & (F.col("row_size") == F.col("mix.size")))
    return (rows.join(mix, same).withColumn("turn", F.explode(F.sequence(F.lit(1), F.col("mix.copies"))))
            .select("row.*"))
