"""Global ranks and running totals without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. :func:`global_rank` instead range-partitions the rows on the sort key,
ranks and sums inside each range, and adds the counts and sums of all
earlier ranges, which form a table with one row per range partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import checkpoint_dir


def global_rank(df: DataFrame, order_by: list[Column], running_sum: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add ``_rank`` (1-based position under ``order_by``) and, optionally, ``_running``.

    ``_running`` is the inclusive running sum of ``running_sum`` in that order.
    ``order_by`` must be a total order (end it with a unique key) so that
    ranges never split ties. The dealt-out rows are saved once in the checkpoint
    folder: a second run of the range partitioning could draw other borders.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = df.repartitionByRange(n, *order_by).withColumn("_part", F.spark_partition_id()) \
        .checkpoint()
    w = Window.partitionBy("_part").orderBy(*order_by)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = parted.withColumn("_lrank", F.row_number().over(w))
    per_part = [F.count(F.lit(1)).alias("_cnt")]
    if running_sum:
        local = local.withColumn("_lsum", F.sum(running_sum).over(upto))
        per_part.append(F.sum(running_sum).alias("_psum"))
    totals = local.groupBy("_part").agg(*per_part)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offs = [F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_roff")]
    if running_sum:
        offs.append(F.coalesce(F.sum("_psum").over(before), F.lit(0)).alias("_soff"))
    # One row per range partition: its size is bounded by ``n``, not the data.
    offsets = F.broadcast(totals.select("_part", *offs))
    out = local.join(offsets, "_part").withColumn("_rank", (F.col("_lrank") + F.col("_roff"))
                                                  .cast("bigint"))
    if running_sum:
        out = out.withColumn("_running", F.col("_lsum") + F.col("_soff"))
    drop = ["_part", "_lrank", "_roff"] + (["_lsum", "_soff"] if running_sum else [])
    return out.drop(*drop)
