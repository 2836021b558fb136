"""Shared pieces of the corpus jobs: intermediate tables and word lookups."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storelens.session import checkpoint_dir


def shared_dir(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, which all executors can reach.

    Local sessions without that setting get a scratch folder; on a cluster a
    missing setting raises.
    """
    if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext.master.startswith("local["):
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return checkpoint_dir(spark).rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it from there.

    Later steps then start from files that survive the loss of an executor.
    """
    path = new_path(df.sparkSession, name)
    df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


class WordCache(dict):
    """word -> value, computed on first use.

    It holds ``limit`` words at most, which bounds its memory and never changes a
    value. Whenever half of them are new, it drops the others, so that words in use stay.
    """

    def __init__(self, compute: Callable[[str], object], limit: int = 150_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


_kept: list[tuple] = []


def kept(make: Callable, *args):
    """The result of ``make(*args)``, kept for later tasks of this Python process.

    A worker process outlives its tasks and serves other jobs too. It keeps only what
    it was last asked for, so that lookups of finished jobs don't fill an executor's memory.
    """
    if not _kept or _kept[0][:2] != (make, args):
        _kept.clear()
        _kept.append((make, args, make(*args)))
    return _kept[0][2]
