"""Row numbers and running sums over a whole table without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task. Instead the rows are
range-partitioned and sorted by the order, the partitioning is cut from its lineage with a
reliable checkpoint (so a recomputation after an executor loss sees the same partitions), and
each row's number is its partition's offset plus its position in the partition. A running sum is
carried from one partition to the next in the same way. Only one number per partition reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqdock.session import shared_dir


def global_row_number(
    df: DataFrame, order: list[Column], name: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """``df`` with ``name`` = position (1, 2, ...) in ``order``, which must be a total order."""
    spark = df.sparkSession
    shared_dir(spark)  # reliable checkpoints need the shared folder
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id is (partition << 33) + position within the partition.
    placed = placed.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    ).checkpoint(eager=True)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size")).collect()
    offsets, total = [], 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((row["_part"], total))
        total += row["_size"]
    if not offsets:
        return placed.select(*df.columns, F.lit(None).cast("bigint").alias(name))
    offset_df = spark.createDataFrame(offsets, "_part int, _offset bigint")
    return placed.join(F.broadcast(offset_df), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_local") + 1).alias(name)
    )


def global_running_sum(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """``df`` with ``name`` = sum of the whole numbers in ``value`` up to each row in ``order``, which must
    be a total order."""
    spark = df.sparkSession
    shared_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sums = placed.groupBy("_part").agg(F.sum(value).alias("_sum")).collect()
    offsets, total = [], 0
    for row in sorted(sums, key=lambda r: r["_part"]):
        offsets.append((row["_part"], total))
        total += row["_sum"] or 0
    offset_df = spark.createDataFrame(offsets, "_part int, _offset bigint")
    so_far = F.sum(value).over(
        Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return placed.withColumn(name, so_far).join(F.broadcast(offset_df), "_part").select(
        *df.columns, (F.col("_offset") + F.col(name)).alias(name)
    )
