"""Data-quality checks on the star.

The exports are dirty: rows repeat, retried transactions reuse their ids,
some rows sit in the next year's table, and some lookup ids are unknown.
These jobs measure each of those so that the analyses' treatment of them
can be checked, and stop a run whose lookups are not functions of their
keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.columns import is_success, month_of, year_of
from paylens.sources.star import FACT_COLUMNS, LOOKUP_KEYS, Star


class LookupKeyError(ValueError):
    """A lookup has NULL or repeated keys, so joins would drop or repeat rows."""


def dimension_key_check(star: Star) -> DataFrame:
    """Rows, NULL keys and repeated keys of each of the four lookups."""
    parts = []
    for name, key in LOOKUP_KEYS.items():
        dim = star.lookup(name)
        counts = dim.agg(F.count(F.lit(1)).alias("rows"),
                         F.count(F.when(F.col(key).isNull(), F.lit(1))).alias("null_keys"))
        repeated = (dim.where(F.col(key).isNotNull()).groupBy(key).count()
                    .agg(F.count(F.when(F.col("count") > 1, F.lit(1))).alias("repeated_keys")))
        parts.append(counts.crossJoin(repeated)
                     .select(F.lit(name).alias("table_name"), "rows", "null_keys",
                             "repeated_keys"))
    return reduce(DataFrame.unionByName, parts)


DIMENSION_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE {key} IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {name} WHERE {key} IS NOT NULL
        GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys FROM {name}"""
    for name, key in LOOKUP_KEYS.items())


def assert_lookup_keys(check: DataFrame) -> list:
    """Return the rows of :func:`dimension_key_check` and raise
    LookupKeyError after them when any lookup has a NULL or repeated key.
    The result has one row per lookup, so collecting it is safe."""
    rows = check.collect()
    bad = [r for r in rows if r["null_keys"] or r["repeated_keys"]]
    if bad:
        raise LookupKeyError("; ".join(
            f"{r['table_name']}: {r['null_keys']} null keys, {r['repeated_keys']} repeated keys"
            for r in bad))
    return rows


def orphan_fact_keys(star: Star) -> DataFrame:
    """Per yearly table and lookup id column: all rows, rows with a NULL id,
    rows whose id the lookup lacks and the number of such ids.

    Facts are counted per combination of the four ids first. Only these few
    combinations are unpivoted into (key_column, id) pairs and matched to the
    lookup keys.
    """
    key_columns = list(LOOKUP_KEYS.values())
    known = reduce(DataFrame.unionByName, [
        star.lookup(name).select(F.lit(key).alias("key_column"),
                                 F.col(key).cast("bigint").alias("id"),
                                 F.lit(True).alias("known")).distinct()
        for name, key in LOOKUP_KEYS.items()])
    facts = star.facts(columns=key_columns, with_source_year=True)
    combined = facts.groupBy("source_year", *key_columns).agg(F.count(F.lit(1)).alias("n"))
    pairs = combined.select(
        "source_year", "n",
        F.explode(F.array(*[F.struct(F.lit(k).alias("key_column"),
                                     F.col(k).cast("bigint").alias("id"))
                            for k in key_columns])).alias("p")
    ).select("source_year", "n", "p.key_column", "p.id")
    per_id = (pairs.groupBy("source_year", "key_column", "id")
              .agg(F.sum("n").alias("n"))
              .join(known, ["key_column", "id"], "left"))
    unknown = F.col("id").isNotNull() & F.col("known").isNull()
    counted = (per_id.groupBy("source_year", "key_column")
               .agg(F.sum("n").alias("total_rows"),
                    F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
                    F.sum(F.when(unknown, F.col("n")).otherwise(0)).alias("unknown_rows"),
                    F.count(F.when(unknown, F.lit(1))).alias("unknown_values")))
    # Every (table, column) pair appears even for an empty table.
    frame = star.spark.createDataFrame(
        [(year, k) for year in star.years for k in key_columns],
        "source_year int, key_column string")
    return (frame.join(counted, ["source_year", "key_column"], "left")
            .select("source_year", "key_column",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("total_rows", "null_rows", "unknown_rows", "unknown_values")]))


ORPHAN_FACT_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT {year} AS source_year, '{key}' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE f.{key} IS NULL) AS null_rows,
       count(*) FILTER (WHERE f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT {key} FROM {dim})) AS unknown_rows,
       count(DISTINCT f.{key}) FILTER (WHERE f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT {key} FROM {dim})) AS unknown_values
       FROM fact_transaction_{year} f"""
    for year in (2019, 2020) for dim, key in LOOKUP_KEYS.items())


def repeated_fact_rows(star: Star) -> DataFrame:
    """Rows that occur more than once across both yearly tables (all nine
    columns equal, NULL equal to NULL), with their number of copies."""
    return (star.facts().groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


REPEATED_FACT_ROWS_SQL = f"""
SELECT {', '.join(FACT_COLUMNS)}, count(*) AS copies
FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020)
GROUP BY ALL HAVING count(*) > 1
"""


def write_quarantine(repeated: DataFrame, path: str) -> None:
    """Write the repeated rows to a quarantine table, replacing the previous
    run's."""
    repeated.write.mode("overwrite").parquet(path)


def conflicting_transaction_ids(star: Star) -> DataFrame:
    """Transaction ids carried by more than one distinct fact row, such as
    retried attempts, with their statuses and time span."""
    rows = star.facts().dropDuplicates(FACT_COLUMNS)
    return (rows.groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("status_id").alias("statuses"),
                 F.min("transaction_time").alias("first_time"),
                 F.max("transaction_time").alias("last_time"),
                 F.coalesce(F.bool_or(is_success()), F.lit(False)).alias("has_success"))
            .where(F.col("versions") > 1))


CONFLICTING_TRANSACTION_IDS_SQL = """
WITH f AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020)
SELECT transaction_id, count(*) AS versions, count(DISTINCT status_id) AS statuses,
       min(transaction_time) AS first_time, max(transaction_time) AS last_time,
       coalesce(bool_or(status_id = 1), false) AS has_success
FROM f GROUP BY 1 HAVING count(*) > 1
"""


def late_rows_report(star: Star) -> DataFrame:
    """Rows whose transaction time falls outside the year of their table,
    per table and calendar month of the time."""
    facts = star.facts(columns=["transaction_id", "transaction_time"], with_source_year=True)
    late = facts.where(year_of() != F.col("source_year"))
    return (late.groupBy("source_year", year_of().alias("event_year"),
                         month_of().alias("event_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("transaction_id").alias("transactions")))


LATE_ROWS_REPORT_SQL = """
WITH f AS (SELECT *, 2019 AS source_year FROM fact_transaction_2019
           UNION ALL SELECT *, 2020 AS source_year FROM fact_transaction_2020)
SELECT CAST(source_year AS INTEGER) AS source_year, CAST(year(transaction_time) AS INTEGER) AS event_year,
       CAST(month(transaction_time) AS INTEGER) AS event_month, count(*) AS rows,
       count(DISTINCT transaction_id) AS transactions
FROM f WHERE year(transaction_time) <> source_year GROUP BY 1, 2, 3
"""
