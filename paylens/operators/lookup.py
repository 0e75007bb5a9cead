"""Joining facts to the lookups.

Lookups are small and do not grow with the facts, so Spark's planner
broadcasts them: the size check is the planner's own estimate against
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks
it with runtime statistics. No hint forces a broadcast, so an unexpectedly
large lookup falls back to a shuffle join instead of failing the driver.

Labels are compared without case and trailing spaces. Before a fact is
grouped by a label, the lookup is rewritten so that all spellings of one
label show its least spelling (binary order); grouping by that canonical
label is then the same as grouping by the comparison key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.columns import is_success, label_is, label_key


def keys_with_label(lookup: DataFrame, key: str, label: str, value: str) -> DataFrame:
    """Keys of the lookup rows whose ``label`` equals ``value`` (no case, no
    trailing spaces)."""
    return lookup.where(label_is(label, value)).select(key)


def restrict_to_label(facts: DataFrame, lookup: DataFrame, key: str, label: str,
                      value: str) -> DataFrame:
    """Facts whose lookup label matches ``value``; unknown and NULL keys drop."""
    return facts.join(keys_with_label(lookup, key, label, value), key, "left_semi")


def canonical_labels(lookup: DataFrame, key: str, labels: list[str]) -> DataFrame:
    """The lookup with each label replaced by the least spelling of its key.

    Runs on the lookup only (a few dozen rows). A NULL label stays NULL.
    """
    return lookup.select(key, *[
        F.min(label).over(Window.partitionBy(label_key(label))).alias(label)
        for label in labels])


def with_labels(facts: DataFrame, lookup: DataFrame, key: str, labels: list[str],
                how: str = "left", canonical: bool = True) -> DataFrame:
    """Add lookup labels to the facts. ``how='left'`` keeps unknown keys with
    NULL labels; ``how='inner'`` drops them."""
    dim = canonical_labels(lookup, key, labels) if canonical else lookup.select(key, *labels)
    return facts.join(dim, key, how)


def successful_by_description(facts: DataFrame, status: DataFrame) -> DataFrame:
    """Facts whose status description reads 'success' (no case, no trailing
    spaces); NULL and unknown status ids drop out."""
    return restrict_to_label(facts, status, "status_id", "status_description", "Success")


def successful(facts: DataFrame) -> DataFrame:
    """Facts with status_id 1."""
    return facts.where(is_success())
