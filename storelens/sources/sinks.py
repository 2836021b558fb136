"""Writers of result tables (marts, dimensions, quarantines)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Save a result table; by default fail if the path already exists.

    Partitioned writes first cluster rows by the partition columns, so that each
    task writes few files; adaptive execution splits values with very many rows.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_split(df: DataFrame, flag: str, path: str, quarantine_path: str,
                partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> tuple[str, str]:
    """Write rows with a null ``flag`` to ``path`` and the others to ``quarantine_path``.

    The input is persisted so both outputs come from one computation; lost
    blocks are recomputed from lineage, so the split stays whole.
    """
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = cached.filter(cached[flag].isNull()).drop(flag)
        bad = cached.filter(cached[flag].isNotNull())
        write_table(good, path, partition_by, mode=mode)
        write_table(bad, quarantine_path, None, mode=mode)
    finally:
        cached.unpersist()
    return path, quarantine_path
