"""Approximate monitoring aggregates: distinct counts, heavy hitters and
quantiles, each with a stated error and bounded memory per task."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T


def approx_distinct(df: DataFrame, group_cols: list, value: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct ``value`` per group from mergeable HLL sketches.

    ``lg_config_k`` = 14 gives about 0.8% relative standard error; small
    groups are counted nearly exactly by the sketch's sparse mode.  A fixed
    character goes before each value, since the sketch skips empty strings.
    """
    marked = F.concat(F.lit("="), F.col(value))
    return (df.groupBy(*group_cols)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_config_k)).cast("double")
                 .alias("distinct_count")))


HEAVY_HITTER_SCHEMA = T.StructType([
    T.StructField("group", T.LongType()),
    T.StructField("item", T.StringType()),
    T.StructField("count", T.LongType()),
])


def _reduce_counters(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: keep counters above the (k+1)-th largest,
    minus that value."""
    if len(counts) <= k:
        return counts
    top = counts.nlargest(k + 1)
    cut = top.iloc[-1]
    kept = top.iloc[:-1] - cut
    return kept[kept > 0]


def heavy_hitters(df: DataFrame, group: str, item: str, min_share: float = 0.01,
                  error_share: float = 0.0005) -> DataFrame:
    """Items holding at least ``min_share`` of their group's rows.

    Misra-Gries summaries with ``k = 1/error_share`` counters per group are
    built inside each task (an Arrow batch at a time) and summed per group
    and item; the sum underestimates any count by at most
    ``error_share * n``, and each task ships at most ``k`` items per group.  Items whose estimated share reaches
    ``min_share - 2.5 * error_share`` are reported with that estimate, so
    every item at ``min_share`` appears, none below
    ``min_share - 2.5 * error_share`` does, and reported shares are within
    ``error_share / threshold`` relative.  Group totals are exact counts.
    Output: ``group, item, share``.  ``group`` must be a BIGINT column.
    """
    k = int(round(1.0 / error_share))

    def summarize(batches):
        acc: dict[int, pd.Series] = {}
        for pdf in batches:
            for g, part in pdf.groupby("group", sort=False):
                counts = part["item"].value_counts()
                prev = acc.get(g)
                merged = counts if prev is None else prev.add(counts, fill_value=0)
                acc[g] = _reduce_counters(merged.astype("int64"), k)
        for g, counts in acc.items():
            yield pd.DataFrame({"group": g, "item": counts.index.astype(object),
                                "count": counts.to_numpy(dtype="int64")})

    rows = df.select(F.col(group).cast("long").alias("group"), F.col(item).alias("item"))
    summaries = rows.mapInPandas(summarize, HEAVY_HITTER_SCHEMA)
    # Summed per-task counters underestimate by at most the sum of the
    # per-task errors, error_share * n in total; no global reduction needed.
    merged = summaries.groupBy("group", "item").agg(F.sum("count").alias("count"))
    totals = rows.groupBy("group").agg(F.count(F.lit(1)).alias("_n"))
    threshold = min_share - 2.5 * error_share
    return (merged.join(totals, "group")
            .withColumn("share", F.col("count") / F.col("_n"))
            .where(F.col("share") >= threshold)
            .select("group", "item", "share"))


def approx_quantiles(df: DataFrame, group_cols: list, value: str, quantiles: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles of ``value`` per group with rank error about 1/accuracy.

    Each result is a value of the group (Spark's percentile sketch).
    """
    return (df.groupBy(*group_cols)
            .agg(F.percentile_approx(value, quantiles, accuracy).alias("_q")))
