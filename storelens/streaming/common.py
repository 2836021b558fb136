"""Building blocks of the streaming jobs.

Every job writes the result of micro-batch ``N`` into the partition
``batch_id=N`` of its output folder with dynamic partition overwrite. When
Spark replays a batch after a failure (same input offsets, same state
version) it rewrites exactly that partition, so outputs are exactly-once
without a transactional table format. Readers then keep, per key, the rows
of the latest batch that wrote the key.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.session import checkpoint_dir

BATCH = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed_stream(spark: SparkSession, path: str, schema: StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet deliveries under ``path`` (a folder or one file) with an explicit schema.

    The path is given to the file source as a one-name glob, which lets a
    single file be streamed as well as a landing folder of many files.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    parent, name = os.path.split(path.rstrip("/"))
    return reader.load(f"{parent}/{{{name}}}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path``."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def write_batch(df: DataFrame, path: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites them."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH, *(partition_by or [])).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None,
                 before: int | None = None) -> DataFrame | None:
    """Rows written by earlier batches (all batches if ``before`` is None)."""
    if not path_exists(spark, path):
        return None
    df = spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
    if before is not None:
        df = df.filter(F.col(BATCH) < before)
    return df


def read_written(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Rows of all batches; an empty table of ``columns`` if no batch has written any yet."""
    df = read_batches(spark, path)
    return spark.createDataFrame([], f"{columns}, {BATCH} long") if df is None else df


def latest_batch_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep, per key, all rows of the latest batch that wrote that key."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_last", F.max(BATCH).over(w)) \
             .filter(F.col(BATCH) == F.col("_last")).drop("_last")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, so that it needn't fit in the executors' memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def follow_versions(rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Keep all versions of the rows of each ``key`` in streaming state; return those of the keys that a batch touches.

    A row is known by ``line_no`` within its key and has a ``version``. The time of its batch tells
    :func:`version_changes` which versions are new. Needs the output mode "update".
    """
    seen = rows.withColumn("seen", F.current_timestamp())
    return seen.groupBy(key).agg(F.collect_list(F.struct("line_no", "version", "seen", *values)).alias("versions")) \
        .withColumn("now", F.current_timestamp())


def version_changes(batch: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per row of the touched keys its latest version ``new`` and, as of the batch before, ``old``.

    Either is a struct of ``values``; ``old`` is null if the row was not known before.
    """
    value, earlier = F.struct(*values), F.when(F.col("seen") != F.col("now"), F.col("version"))
    return batch.select(key, "now", F.inline("versions")).groupBy(key, "line_no").agg(
        F.max_by(value, "version").alias("new"), F.max_by(value, earlier).alias("old"))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
