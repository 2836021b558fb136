"""Streaming merge of the member change feed into the member table.

Changes arrive in ``received_at`` order but must apply in ``changed_at`` order. A member's changes are few and
are kept in keyed state. Each micro-batch gets all changes so far of the members it touches and folds them anew, so
a late change lands in its place in event order. Replaying a batch rewrites the same rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans.members import MEMBER_COLUMNS, applicable_changes, fold_changes
from storelens.sources.raw import read_raw, table_path
from storelens.sources.schemas import MEMBER_UPDATES
from storelens.streaming.common import (job_folder, latest_batch_rows, read_batches,
                                        read_feed_stream, run_to_end, write_batch)

TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _follow_member(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Keep a member's changes, one for each change_id, and return them all."""
    changes = json.loads(state.get[0]) if state.exists else {}
    for frame in frames:
        changes |= dict(zip(frame["change_id"].astype(str), frame["change"], strict=True))
    state.update((json.dumps(changes),))
    yield pd.DataFrame({"change": list(changes.values())})


def start_member_updates_merge(spark: SparkSession, source: str, members: DataFrame, out: str,
                               checkpoint: str, available_now: bool = True,
                               max_files_per_trigger: int | None = None):
    """Merge the change feed at ``source`` into ``members``; results go under ``out``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        history = batch.select(F.from_json("change", MEMBER_UPDATES, TIMES).alias("c")).select("c.*").persist()
        base = members.join(history.select("member_id"), "member_id", "left_semi")
        write_batch(fold_changes(base, applicable_changes(history, members)), f"{out}/members", batch_id)
        history.unpersist()

    histories = read_feed_stream(spark, source, MEMBER_UPDATES, max_files_per_trigger) \
        .select("member_id", "change_id", F.to_json(F.struct("*"), TIMES).alias("change")) \
        .groupBy("member_id").applyInPandasWithState(_follow_member, "change string", "changes string", "append", "NoTimeout")
    writer = histories.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_member_table(spark: SparkSession, members: DataFrame, out: str) -> DataFrame:
    """Members with the merged state where changes arrived, sign-up values elsewhere."""
    merged = read_batches(spark, f"{out}/members")
    untouched = members.select(
        *[c for c in members.columns], F.lit(False).alias("erased"),
        F.col("joined_at").alias("last_changed_at")).select(*MEMBER_COLUMNS)
    if merged is None:
        return untouched
    merged = latest_batch_rows(merged, ["member_id"]).select(*MEMBER_COLUMNS)
    return untouched.join(merged.select("member_id"), "member_id", "left_anti").unionByName(merged)


def stream_member_updates_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stream the change feed of ``root`` into its member table and return the result."""
    folder = job_folder(spark, "member-merge")
    members = read_raw(spark, root, "members")
    run_to_end(start_member_updates_merge(spark, table_path(root, "member_updates"), members,
                                          f"{folder}/out", f"{folder}/checkpoint"))
    return read_member_table(spark, members, f"{folder}/out")
