"""As-of join: what held at a row's time, from the versions of its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailkit.sources.storage import staged

DAY_MICROS = 86_400_000_000


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, at: str, columns: Sequence[str],
               width: int = DAY_MICROS) -> DataFrame:
    """Every row of ``rows`` with the ``columns`` of the newest version at or before its time.

    Both sides have the key and ``at``, a long that orders time; a key has one version per time.
    Rows without a key, a time or a version so far get NULLs. The number of rows never changes.

    Rows and versions are united and sorted by time within a key, and the last version is carried
    forward: no row is compared with more than one version. Time is cut into stretches of
    ``width``, so a key that owns a large share of the rows is spread over as many tasks as it has
    stretches. What held at the start of a stretch comes from one summary row per key and stretch.
    Both sides are read several times for this, so they are written first and computed only once.
    """
    rows, versions = staged(rows, "as-of-rows"), staged(versions, "as-of-versions")
    stretch = F.floor(F.col(at) / F.lit(width))
    placed = F.col(key).isNotNull() & F.col(at).isNotNull()
    events = versions.where(placed).select(
        F.col(key).alias("_key"), stretch.alias("_stretch"), F.col(at).alias("_at"), F.lit(1).alias("_kind"),
        F.struct(*columns).alias("_then"))
    asked = rows.where(placed).select(
        F.col(key).alias("_key"), stretch.alias("_stretch"), F.col(at).alias("_at"), F.lit(2).alias("_kind"),
        F.struct(*rows.columns).alias("_row"))

    latest = events.groupBy("_key", "_stretch").agg(F.max_by("_then", "_at").alias("_then"))
    begun = asked.select("_key", "_stretch", F.lit(0).alias("_kind")).distinct()
    earlier = Window.partitionBy("_key").orderBy("_stretch").rangeBetween(Window.unboundedPreceding, -1)
    openings = latest.unionByName(begun, allowMissingColumns=True).withColumn(
        "_then", F.last("_then", ignorenulls=True).over(earlier)).where("_kind = 0 and _then is not null")

    so_far = Window.partitionBy("_key", "_stretch").orderBy(F.col("_at").asc_nulls_first(), "_kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = asked.unionByName(events, allowMissingColumns=True).unionByName(openings, allowMissingColumns=True) \
        .withColumn("_held", F.last("_then", ignorenulls=True).over(so_far)).where(F.col("_kind") == 2)
    found = joined.select("_row.*", *[F.col(f"_held.{c}").alias(c) for c in columns])
    return found.unionByName(rows.where(~placed), allowMissingColumns=True)
