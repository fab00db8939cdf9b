"""Checks and analyses of configured stream jobs (the ``job_steps`` table).

A job is a graph of steps: edges run from a step to each of its children.
Validation reports every problem before a job runs; delivery counting
tells, for sound jobs, how many copies of one source record reach each
sink.  Both are relational: reachability and path counts are iterated
joins over the edge table, never a graph walk on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import materialize
from ..sources.schemas import TABLE_SCHEMAS
from ..sources.tables import read_table

#: Window kind names a step may declare, compared without regard to case.
KNOWN_WINDOW_TYPES = ["tumbling", "sliding", "session", "tumblingevent", "slidingevent",
                      "sessionevent"]

PROBLEM_COLUMNS = ["job_id", "step_id", "problem", "detail"]


def job_edges(steps: DataFrame) -> DataFrame:
    """Distinct edges ``job_id, src, dst`` (a repeated child counts once)."""
    return (steps.select("job_id", F.col("step_id").alias("src"),
                         F.explode("child_ids").alias("dst")).distinct())


def reachability(edges: DataFrame, max_steps: int) -> DataFrame:
    """All pairs ``job_id, src, dst`` joined by a directed path.

    Repeated squaring: after i rounds every path of length up to 2^i is
    covered, so ``ceil(log2(max_steps))`` rounds reach every path of a
    job with ``max_steps`` steps.  Each round is checkpointed: the next
    round reads it instead of re-planning all earlier rounds.
    """
    reach = edges
    rounds = max(1, int(max_steps - 1).bit_length())
    for _ in range(rounds):
        step = (reach.alias("a").join(reach.alias("b"),
                                      (F.col("a.job_id") == F.col("b.job_id"))
                                      & (F.col("a.dst") == F.col("b.src")))
                .select(F.col("a.job_id").alias("job_id"), F.col("a.src").alias("src"),
                        F.col("b.dst").alias("dst")))
        reach = materialize(reach.unionByName(step).distinct())
    return reach


def on_cycles_or_between(edges: DataFrame) -> DataFrame:
    """Edges left after peeling off, round by round, those from steps without
    parents and those to steps without children; none for a job without cycle."""
    left, before = materialize(edges), -1
    while (now := left.count()) not in (0, before):
        before = now
        ends = left.select("job_id", F.col("dst").alias("src")).distinct()
        starts = left.select("job_id", F.col("src").alias("dst")).distinct()
        left = materialize(left.join(ends, ["job_id", "src"], "left_semi")
                           .join(starts, ["job_id", "dst"], "left_semi").select("job_id", "src", "dst"))
    return left


def _max_steps(steps: DataFrame) -> int:
    row = steps.groupBy("job_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()
    return int(row[0] or 1)


def setting_problems(steps: DataFrame) -> DataFrame:
    """Every problem of single steps and links: ``job_id, step_id, problem, detail``."""
    declared = steps.select("job_id", "step_id").distinct()
    dup = (steps.groupBy("job_id", "step_id").agg(F.count(F.lit(1)).alias("n"))
           .where("n > 1").select("job_id", "step_id", F.lit("duplicate_step_id").alias("problem"),
                                  F.lit(None).cast("string").alias("detail")))
    unknown = (job_edges(steps).join(declared.withColumnRenamed("step_id", "dst"), ["job_id", "dst"], "left_anti")
               .select("job_id", F.col("src").alias("step_id"),
                       F.lit("unknown_child").alias("problem"), F.col("dst").alias("detail")))
    bad_par = steps.where(F.col("parallelism") < 1).select(
        "job_id", "step_id", F.lit("bad_parallelism").alias("problem"),
        F.lit(None).cast("string").alias("detail"))
    no_size = steps.where((F.col("kind") == "window") & (F.col("window_size_ms").isNull()
                                                         | (F.col("window_size_ms") <= 0))).select(
        "job_id", "step_id", F.lit("missing_window_size").alias("problem"),
        F.lit(None).cast("string").alias("detail"))
    bad_type = steps.where(F.col("window_type").isNotNull()
                           & ~F.lower("window_type").isin(KNOWN_WINDOW_TYPES)).select(
        "job_id", "step_id", F.lit("unknown_window_type").alias("problem"),
        F.col("window_type").alias("detail"))
    return (dup.unionByName(unknown).unionByName(bad_par)
            .unionByName(no_size).unionByName(bad_type).distinct())


def job_problems(steps: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Every problem of every job: those of its settings, and its steps on a cycle.

    ``max_steps`` (the largest job's step count) is computed when not given.
    """
    looped = on_cycles_or_between(job_edges(steps))
    reach = looped if looped.isEmpty() else reachability(
        looped, max_steps if max_steps is not None else _max_steps(steps))
    cycle = (reach.where(F.col("src") == F.col("dst"))
             .select("job_id", F.col("src").alias("step_id"), F.lit("cycle").alias("problem"),
                     F.lit(None).cast("string").alias("detail"))).distinct()
    return setting_problems(steps).unionByName(cycle)


def job_config_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of all configured jobs; a job with no rows is sound."""
    return job_problems(read_table(spark, tables_dir, "job_steps"))


def steps_on_cycles(children: dict[str, set[str]]) -> list[str]:
    """The steps of one job that can be reached from themselves."""
    found = []
    for step in children:
        seen, ahead = set(), [step]
        while ahead:
            for child in children.get(ahead.pop(), set()) - seen:
                seen.add(child)
                ahead.append(child)
        if step in seen:
            found.append(step)
    return found


def require_sound_job(spark: SparkSession, tables_dir: str, job_id: str) -> None:
    """Refuse to run ``job_id`` when its configuration has any problem.

    The few steps of this one job are read once; its links are followed here."""
    steps = spark.createDataFrame(read_table(spark, tables_dir, "job_steps").where(F.col("job_id") == job_id).collect(),
                                  TABLE_SCHEMAS["job_steps"])
    children: dict[str, set[str]] = {}
    for step, child in steps.select("step_id", F.explode("child_ids")).collect():
        children.setdefault(step, set()).add(child)
    problems = [(r["step_id"], r["problem"], r["detail"]) for r in setting_problems(steps).collect()]
    problems += [(step, "cycle", None) for step in steps_on_cycles(children)]
    if problems:
        listed = "; ".join(f"{step}: {problem}" + (f" ({detail})" if detail else "")
                           for step, problem, detail in sorted(problems, key=lambda p: [x or "" for x in p]))
        raise ValueError(f"job {job_id} is not sound: {listed}")


def _matmul(x: DataFrame, y: DataFrame) -> DataFrame:
    """Path-count product: paths src -> mid in ``x`` followed by mid -> dst
    in ``y``, counts multiplied and summed per (job, src, dst)."""
    return (x.alias("x").join(y.alias("y"), (F.col("x.job_id") == F.col("y.job_id"))
                              & (F.col("x.dst") == F.col("y.src")))
            .groupBy(F.col("x.job_id").alias("job_id"), F.col("x.src").alias("src"),
                     F.col("y.dst").alias("dst"))
            .agg(F.sum(F.col("x.n") * F.col("y.n")).alias("n")))


def delivery_counts(steps: DataFrame) -> DataFrame:
    """Copies of one source record reaching each sink of each sound job.

    Jobs with a repeated step id, an unknown child or a cycle are left out.
    With A the edge matrix, the copies from s to t are the entries of
    A + A^2 + ... ; repeated squaring (S <- S + P.S, P <- P.P, starting from
    S = P = A) covers paths of up to 2^k edges after k rounds and stops once
    P is empty, which an acyclic job reaches after about log2 of its
    longest path.  Each round is written to the checkpoint folder.  A step
    that is both a source and a sink receives its own record once.
    """
    max_steps = _max_steps(steps)
    problems = job_problems(steps, max_steps).where(
        F.col("problem").isin("duplicate_step_id", "unknown_child", "cycle"))
    bad_jobs = materialize(problems.select("job_id").distinct())
    sound = steps.join(bad_jobs, "job_id", "left_anti")
    edges = job_edges(sound).withColumn("n", F.lit(1).cast("bigint"))
    children = edges.select("job_id", F.col("dst").alias("step_id")).distinct()
    sources = (sound.select("job_id", "step_id").distinct()
               .join(children, ["job_id", "step_id"], "left_anti"))
    sinks = sound.where(F.size("child_ids") == 0).select("job_id", "step_id").distinct()
    total, power = materialize(edges), materialize(edges)
    for _ in range(max(1, int(max_steps).bit_length())):
        if power.isEmpty():
            break
        total, power = (materialize(total.unionByName(_matmul(power, total))
                                    .groupBy("job_id", "src", "dst").agg(F.sum("n").alias("n"))),
                        materialize(_matmul(power, power)))
    itself = (sources.join(sinks, ["job_id", "step_id"])
              .select("job_id", F.col("step_id").alias("src"), F.col("step_id").alias("dst"),
                      F.lit(1).cast("bigint").alias("n")))
    paths = total.unionByName(itself)
    return (paths.join(sources.withColumnRenamed("step_id", "src"), ["job_id", "src"])
            .join(sinks.withColumnRenamed("step_id", "dst"), ["job_id", "dst"])
            .select("job_id", F.col("src").alias("source_id"), F.col("dst").alias("sink_id"),
                    F.col("n").cast("bigint").alias("copies")))


def job_delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies per (job, source, sink) over all paths of each sound job."""
    return delivery_counts(read_table(spark, tables_dir, "job_steps"))
