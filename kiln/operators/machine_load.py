"""How long machines are busy each day, and when most of their jobs overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def machine_daily_load(silver_jobs: DataFrame) -> DataFrame:
    """Per machine and day with any occupied time: jobs, busy minutes and peak.

    A job occupies its machine from its actual start up to its actual end, on
    every day in between. Jobs are told apart by id: times that rows of one job
    share count once, so repeated rows change nothing. ``peak_start`` is the
    first instant at which ``peak_jobs`` jobs overlap.

    Times are cut at midnight, and equal starts and instants are combined before
    each shuffle. A window thus covers one machine and day, and holds at most one
    row per distinct instant, however many jobs a machine has.
    """
    start, end = F.col("actual_start_ts"), F.col("actual_end_ts")
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    pieces = (
        silver_jobs.where(start < end)
        .select("machine_id", "job_id", start, end, F.explode(F.sequence(start.cast("date"), end.cast("date"))).alias("day"))
        .where(midnight < end)
        .groupBy("machine_id", "day", "job_id", F.greatest(start, midnight).alias("start"))
        .agg(F.max(F.least(end, next_midnight)).alias("end"))
    )
    # What each piece adds to the time that its job's earlier pieces cover.
    earlier = Window.partitionBy("machine_id", "day", "job_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    added = (
        pieces.withColumn("covered", F.max("end").over(earlier))
        .withColumn("begin", F.greatest("start", "covered"))
        .where(F.col("begin") < F.col("end"))
    )
    step = lambda at, change, job: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"), job.alias("job"))
    steps = F.array(step("begin", 1, F.col("covered").isNull().cast("int")), step("end", -1, F.lit(0)))
    instants = (
        added.select("machine_id", "day", F.inline(steps))
        .groupBy("machine_id", "day", "at")
        .agg(F.sum("change").alias("change"), F.sum("job").alias("jobs"))
    )
    by_time = Window.partitionBy("machine_id", "day").orderBy("at")
    running = instants.select(
        "machine_id", "day", "at", "jobs", F.sum("change").over(by_time).alias("now"), F.lead("at").over(by_time).alias("until")
    )
    busy = F.sum(F.when(F.col("now") > 0, F.timestamp_diff("MICROSECOND", F.col("at"), F.col("until"))))
    return (
        running.groupBy("machine_id", "day")
        .agg(F.sum("jobs").alias("job_count"), busy.alias("busy"), F.min(F.struct((-F.col("now")).alias("low"), "at")).alias("peak"))
        .select(
            "machine_id",
            "day",
            "job_count",
            (F.col("busy") / 60_000_000).alias("busy_minutes"),
            (-F.col("peak.low")).alias("peak_jobs"),
            F.col("peak.at").alias("peak_start"),
        )
    )
