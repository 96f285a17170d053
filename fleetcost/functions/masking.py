"""Masking sensitive text with an ordered dictionary of (ord, plain, masked) rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def rules_in_order(rules: DataFrame) -> Column:
    """The dictionary as one sorted array value, as a scalar subquery.

    Spark evaluates the subquery once and ships the array to the tasks; its size
    is that of the hand-kept dictionary, not of the texts.
    """
    packed = rules.select(
        F.array_sort(F.collect_list(F.struct(F.col("ord"), F.col("plain"), F.col("masked")))).alias("rules")
    )
    return packed.scalar()


def replace_in_order(text: Column, rules: Column) -> Column:
    """Apply each rule in order, replacing every non-overlapping occurrence.

    Later rules see the output of earlier ones, so rules cascade.  NULL stays NULL.
    """
    return F.aggregate(rules, text, lambda acc, r: F.replace(acc, r["plain"], r["masked"]))


def whole_value_dictionary(rules: DataFrame) -> DataFrame:
    """One row per ``plain``: the masked text of its lowest-``ord`` rule."""
    return rules.groupBy("plain").agg(F.min_by("masked", "ord").alias("masked"))


def reverse_dictionary(rules: DataFrame) -> DataFrame:
    """One row per non-empty ``masked``: the plain text of its lowest-``ord`` rule."""
    return (
        rules.where(F.col("masked") != "")
        .groupBy("masked")
        .agg(F.min_by("plain", "ord").alias("plain"))
    )
