"""Dividing samples among workers by the volume of their reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdock.functions import strip_scheme
from seqdock.operators.ranking import global_row_number


def balance_load(samples: DataFrame, listed: DataFrame, workers: int) -> DataFrame:
    """``sample``, ``worker`` (from 0) and ``n_bytes``, the size of the sample's listed read files.

    The samples are dealt in the order of their size, largest first, to workers 0, 1, ... and back again.
    All sizes of one turn are at least those of the next, so the differences between two workers add up
    to no more than the size of the largest sample, however many samples there are.
    """
    if workers < 1:
        raise ValueError("workers must be at least 1")
    sizes = listed.select(strip_scheme("path").alias("local_path"), "length")
    named = samples.select("sample", F.explode(F.array_distinct(F.array("r1", "r2"))).alias("local_path")).distinct()
    volumes = named.join(sizes, "local_path", "left").groupBy("sample").agg(F.coalesce(F.sum("length"), F.lit(0)).alias("n_bytes"))
    place = F.col("place") - 1
    turn, seat = F.floor(place / workers), place % workers
    worker = F.when(turn % 2 == 0, seat).otherwise(workers - 1 - seat)
    ranked = global_row_number(volumes, [F.desc("n_bytes"), F.asc("sample")], "place")
    return ranked.select("sample", worker.cast("int").alias("worker"), "n_bytes")
