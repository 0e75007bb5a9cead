"""Finding the nearest row of another kind in a sorted order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.session import shared_folder


def with_neighbours(rows: DataFrame, groups: Sequence[str], order: Sequence[str], wanted: Column, value: Column) -> DataFrame:
    """``rows`` with ``before`` and ``after``: ``value`` of the nearest ``wanted`` rows of the same groups on either side.

    Sides without such a row are NULL. ``order`` has no ties within the groups,
    ``groups`` no NULLs. Rows are sorted across all tasks into ranges of about
    equal size, however large one group is, and each range hands one row on.
    """
    spark = rows.sparkSession
    shared_folder(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so that a repeated task finds the same ranges.
    ranged = (rows.withColumn("_value", F.when(wanted, value)).repartitionByRange(parts, *groups, *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))
    within = Window.partitionBy(*groups, "_range").orderBy(*order)
    across = Window.partitionBy(*groups).orderBy("_range")
    earlier, later = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)
    position = F.struct(*order)
    known = F.col("_value").isNotNull()
    edges = (ranged.groupBy(*groups, "_range")
             .agg(F.max_by("_value", F.when(known, position)).alias("_last"), F.min_by("_value", F.when(known, position)).alias("_first"))
             .select(*groups, "_range", F.last("_last", True).over(across.rowsBetween(*earlier)).alias("_before"),
                     F.first("_first", True).over(across.rowsBetween(*later)).alias("_after")))
    return (ranged.withColumn("before", F.last("_value", True).over(within.rowsBetween(*earlier)))
            .withColumn("after", F.first("_value", True).over(within.rowsBetween(*later)))
            .join(edges, [*groups, "_range"])
            .withColumn("before", F.coalesce("before", "_before")).withColumn("after", F.coalesce("after", "_after"))
            .drop("_value", "_range", "_before", "_after"))
