"""DuckDB SQL fragments for the reference queries that test the analyses.

The reference queries restate each analysis in plain SQL over the stored
tables, independently of the DataFrame code. These helpers spell the shared
rules once: label comparison, percentage text and week numbers.
"""

from __future__ import annotations


def key(expr: str) -> str:
    """Label comparison key: case and trailing spaces ignored."""
    return f"lower(rtrim({expr}))"


def pct(numerator: str, denominator: str) -> str:
    """Percentage text with halves away from zero, exact in HUGEINT."""
    n = f"CAST({numerator} AS HUGEINT)"
    d = f"CAST({denominator} AS HUGEINT)"
    b = f"((20000 * abs({n}) + abs({d})) // (2 * abs({d})))"
    sign = f"CASE WHEN ({n} < 0) <> ({d} < 0) AND {b} > 0 THEN '-' ELSE '' END"
    return (
        f"(CASE WHEN {numerator} IS NULL OR {denominator} IS NULL "
        f"OR {denominator} = 0 THEN NULL ELSE "
        f"{sign} || format('{{:,}}', {b} // 100) || '.' || "
        f"lpad(CAST({b} % 100 AS VARCHAR), 2, '0') || '%' END)"
    )


def sunday_week(ts: str) -> str:
    """Week 1 holds 1 January; weeks start on Sunday (DuckDB numbers Sunday 0)."""
    d = f"CAST({ts} AS DATE)"
    return f"CAST((dayofyear({d}) + dayofweek(date_trunc('year', {d})) - 1) // 7 + 1 AS INTEGER)"


def promotional(expr: str = "promotion_id") -> str:
    return f"coalesce(rtrim({expr}) <> '0', false)"


SUCCESS_STATUS_IDS = (
    "(SELECT status_id FROM dim_status WHERE lower(rtrim(status_description)) = 'success')"
)
