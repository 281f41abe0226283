"""Upsert (merge) of ordered change batches into a target table, as one set-based job.

A change batch is one landed file. Applying files one by one in order of
(received_at, file_name) is equivalent to this composition, per non-NULL key:

* inside a file, the key's rows reduce to one by ``reduce_order``;
* a key already in the target gets the ``update_columns`` of the key's last file;
* a new key is inserted with the columns of its first file, then takes the
  ``update_columns`` of its last file (later files update what the first one inserted);
* rows with a NULL key never match and are always inserted.

So any number of files (a micro-batch, or all change batches since the last snapshot)
merge with one shuffle of the changes and one join with the target, instead of one merge
per file. ``batch_order`` names the columns that order the batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailkit.operators.latest import latest_per_key

BATCH_ORDER = ("received_at", "file_name")


def reduce_changes(changes: DataFrame, key: str, columns: Sequence[str],
                   update_columns: Sequence[str], reduce_order: Sequence[Column],
                   batch_order: Sequence[str] = BATCH_ORDER) -> DataFrame:
    """One row per non-NULL key: columns of its first batch overlaid with its last batch's
    ``update_columns``."""
    keyed = changes.where(F.col(key).isNotNull())
    per_batch = latest_per_key(keyed, [key, *batch_order], reduce_order)
    order = F.struct(*[F.col(c) for c in batch_order])
    first_row = F.struct(*[F.col(c) for c in columns])
    last_values = F.struct(*[F.col(c) for c in update_columns])
    final = per_batch.groupBy(key).agg(
        F.min_by(first_row, order).alias("_first"),
        F.max_by(last_values, order).alias("_last"),
    )
    return final.select(*[
        (F.col(f"_last.{c}") if c in update_columns else F.col(f"_first.{c}")).alias(c)
        for c in columns
    ])


def ordered_upsert(target: DataFrame, changes: DataFrame, key: str,
                   update_columns: Sequence[str], reduce_order: Sequence[Column],
                   batch_order: Sequence[str] = BATCH_ORDER) -> DataFrame:
    """Merge ``changes`` (target columns plus ``batch_order`` columns) into ``target``.

    Matched target rows (all of them, if the key repeats in the target) take the final
    ``update_columns``; other target columns stay. The choice is made by a match flag, so an
    update may write NULL. Returns the new target with the target's columns.
    """
    columns = target.columns
    final = reduce_changes(changes, key, columns, update_columns, reduce_order, batch_order)

    updates = final.select(
        F.col(key).alias("_key"),
        *[F.col(c).alias(f"_new_{c}") for c in update_columns],
        F.lit(True).alias("_matched"),
    )
    # Target rows without a key match nothing; they stay out of the join and of its hot NULL key.
    joined = target.where(F.col(key).isNotNull()).join(updates, F.col(key) == F.col("_key"), "left")
    updated = joined.select(*[
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in update_columns else F.col(c)
        for c in columns
    ])

    target_keys = target.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull())
    inserted = final.join(target_keys, F.col(key) == F.col("_key"), "left_anti")
    null_keys = changes.where(F.col(key).isNull()).select(*columns)
    kept = target.where(F.col(key).isNull())
    return updated.unionByName(kept).unionByName(inserted.select(*columns)).unionByName(null_keys)
