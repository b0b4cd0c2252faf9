"""Reports that follow the service through time: load, backlog, outages and late sheets.

Each is a sweep over events in time order. Running sums are carried from one range of time to the
next, so a busy day, or the whole history, never lies in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdock.functions import hours_between, run_folder, utc_day
from seqdock.operators.ranking import global_row_number, global_running_sum
from seqdock.operators.reports import distinct_attempts

_DAY = 86_400_000_000  # microseconds


def peak_parallel_attempts(outcomes: DataFrame) -> DataFrame:
    """Per UTC date: the most attempts running at one moment, the earliest such moment, and the hours
    that attempts ran within the date.

    An attempt runs from its start up to, but not at, its end; one that doesn't end after its start
    never runs. Attempts are split at midnight, so each date's sweep begins and ends with none.
    """
    start, end = F.unix_micros("started_at"), F.unix_micros("finished_at")
    ran = distinct_attempts(outcomes).select(start.alias("start"), end.alias("end")).where("end > start")
    number = lambda micros: F.floor(micros / _DAY)
    parts = ran.withColumn("date", F.explode(F.sequence(number(F.col("start")), number(F.col("end") - 1)))).select(
        "date", F.greatest("start", F.col("date") * _DAY).alias("start"), F.least("end", (F.col("date") + 1) * _DAY).alias("end")
    )
    event = lambda at, change, ran: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"), ran.alias("ran"))
    events = parts.select(
        "date", F.inline(F.array(event("start", 1, F.lit(0).cast("long")), event("end", -1, F.col("end") - F.col("start"))))
    )
    moments = events.groupBy("date", "at").agg(F.sum("change").alias("change"), F.sum("ran").alias("ran"))
    running = global_running_sum(moments, [F.col("date"), F.col("at")], "change", "running")
    return running.groupBy("date").agg(
        F.min(F.struct(-F.col("running"), "at")).alias("top"), F.sum("ran").alias("ran")
    ).select(
        F.date_from_unix_date(F.col("date").cast("int")).alias("day"), (-F.col("top.col1")).alias("peak"),
        F.timestamp_micros("top.at").alias("peak_at"), (F.col("ran") / 3.6e9).alias("busy_hours"),
    )


def failure_outages(outcomes: DataFrame, least_samples: int = 5) -> DataFrame:
    """Stretches of time in which every attempt failed, with at least ``least_samples`` different samples:
    first and last start, the next start that went well (NULL if none follows), attempts and samples.

    Attempts that start at the same moment count together; one success makes the moment good. Between
    two good moments the number of good ones so far stays the same, which names the stretch.
    """
    attempts = distinct_attempts(outcomes)
    moments = attempts.groupBy("started_at").agg(F.max(F.col("success").cast("int")).alias("good"))
    counted = global_running_sum(moments, [F.col("started_at")], "good", "stretch")
    names = attempts.select("started_at", "sample").join(counted.where("good = 0"), "started_at")
    stretches = names.groupBy("stretch").agg(
        F.min("started_at").alias("started_at"), F.max("started_at").alias("last_started_at"),
        F.count(F.lit(1)).alias("n_attempts"), F.count_distinct("sample").alias("n_samples"),
    ).where(F.col("n_samples") >= least_samples)
    resumed = counted.where("good = 1").select((F.col("stretch") - 1).alias("stretch"), F.col("started_at").alias("resumed_at"))
    return stretches.join(resumed, "stretch", "left").select(
        "started_at", "last_started_at", "resumed_at", "n_attempts", "n_samples"
    )


def _arrivals(lines: DataFrame, ingests: DataFrame) -> DataFrame:
    """The lines with the time of their first ingest, NULL without one."""
    first = ingests.groupBy("row_id").agg(F.min("ingested_at").alias("arrived"))
    return lines.join(first, "row_id", "left")


def backlog_history(lines: DataFrame, ingests: DataFrame, registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per UTC date from the first delivery on: samples delivered, samples done, and samples still
    waiting for a successful analysis at its end.

    A sample is delivered when the first of its sheet lines is taken in and done at its first success,
    or on delivery if that is later. Samples marked as processed without a recorded success are left
    out, as nobody knows when they were done. Dates without events have a row too.
    """
    delivered = _arrivals(lines, ingests).where("sample is not null and arrived is not null").groupBy("sample").agg(
        F.min("arrived").alias("delivered")
    )
    succeeded = outcomes.where("success").groupBy("sample").agg(F.min("finished_at").alias("succeeded"))
    marked = registry.where("processed").select("sample").distinct().withColumn("marked", F.lit(True))
    samples = delivered.join(succeeded, "sample", "left").join(marked, "sample", "left").where("marked is null or succeeded is not null")
    done = F.when(F.col("succeeded").isNotNull(), F.greatest("succeeded", "delivered"))
    event = lambda at, n, m: F.struct(utc_day(at).alias("day"), F.lit(n).alias("came"), F.lit(m).alias("went"))
    events = samples.select(F.inline(F.array(event("delivered", 1, 0), event(done, 0, 1)))).where("day is not null")
    daily = events.groupBy("day").agg(F.sum("came").alias("n_delivered"), F.sum("went").alias("n_done"))
    dates = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = dates.select(F.explode(F.sequence("first", "last")).alias("day"))
    filled = calendar.join(daily, "day", "left").na.fill(0).withColumn("change", F.col("n_delivered") - F.col("n_done"))
    return global_running_sum(filled, [F.col("day")], "change", "n_waiting").select("day", "n_delivered", "n_done", "n_waiting")


def sheet_delivery_lag(listed: DataFrame, lines: DataFrame, ingests: DataFrame) -> DataFrame:
    """Per run folder and sheet: when the folder's files had landed, when the last of the sheet's lines
    arrived, how many lines never did, and the hours between.

    Files have landed when half of them were written; old copies and reruns distort the first and the
    last. That time is read off the files' order, which is worked out without gathering a folder.
    Folders without a sheet and sheets without a folder have rows with NULLs.
    """
    # The hash only deals out files of the same time, whose order doesn't matter; a path would take far more room.
    files = listed.select(
        run_folder("path").alias("run_folder"), "modification_time", F.hash("path").alias("spread")
    ).where("run_folder is not null")
    numbered = global_row_number(files, [F.col("run_folder"), F.col("modification_time"), F.col("spread")], "number")
    middle = numbered.groupBy("run_folder").agg((F.min("number") + F.ceil(F.count(F.lit(1)) / 2) - 1).alias("number"))
    landed = numbered.select("number", F.col("modification_time").alias("landed")).join(middle, "number").drop("number")
    sheet_folder = F.regexp_extract("sheet", "(?:^|/)sheets/([^/]+)/", 1)
    sheets = _arrivals(lines.select("row_id", "sheet"), ingests).where(sheet_folder != "").groupBy("sheet").agg(
        F.max("arrived").alias("arrived"), F.count_if(F.col("arrived").isNull()).alias("n_missing")
    ).withColumn("run_folder", sheet_folder)
    return landed.join(sheets, "run_folder", "full").select(
        "run_folder", "sheet", "landed", "arrived", F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
        hours_between("landed", "arrived").alias("hours"),
    )
