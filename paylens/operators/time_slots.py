"""Splitting long histories into slots of time.

A window over a customer's whole history puts all of it into one task. These
operators cut time into slots of fixed length, work slot by slot, and carry
only one small row per slot from one to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = 3600


def slot_of(time: Column, seconds: int) -> Column:
    """The number of the slot that a wall-clock time lies in, counted from 1970."""
    days = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long")
    return F.floor((days * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)) / seconds)


def latest_before(rows: DataFrame, keys: Sequence[str], time: str, value: str, name: str, slot_seconds: int = HOUR) -> DataFrame:
    """``rows`` with ``name``: the latest non-NULL ``value`` at a strictly earlier ``time`` of the same keys.

    Of the rows of the same keys and time, one at most has a value. No key or
    time is NULL. Rows are sorted within slots of ``slot_seconds``; the latest
    value from earlier slots comes in as the first row of a slot.
    """
    slotted = rows.withColumn("_slot", slot_of(F.col(time), slot_seconds))
    known = slotted.where(F.col(value).isNotNull()).groupBy(*keys, "_slot").agg(F.max_by(value, time).alias("_latest"))
    earlier = F.expr(f"""last(_latest, true) OVER (PARTITION BY {', '.join(keys)} ORDER BY _slot
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")
    carried = (slotted.select(*keys, "_slot").distinct().unionByName(known, allowMissingColumns=True)
               .withColumn(value, earlier).where(F.col("_latest").isNull() & F.col(value).isNotNull()).drop("_latest"))
    # NULLs sort first: what is carried in has no time, and rows without a value come before one of the same time.
    before = F.expr(f"""last({value}, true) OVER (PARTITION BY {', '.join(keys)}, _slot ORDER BY {time}, {value}
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")
    return (slotted.unionByName(carried, allowMissingColumns=True).withColumn(name, before)
            .where(F.col(time).isNotNull()).drop("_slot"))
