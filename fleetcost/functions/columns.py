"""Scalar column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_utc(ms: Column | str) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``TIMESTAMP_NTZ`` cut to whole seconds.

    Computed by adding seconds to the NTZ epoch, so the result does not depend on
    the session time zone.
    """
    seconds = F.floor(col_or_name(ms) / F.lit(1000))
    return F.timestamp_add("SECOND", seconds, F.expr(EPOCH_NTZ))


def utc_to_epoch_ms(ts: Column | str) -> Column:
    """A UTC wall-clock ``TIMESTAMP_NTZ`` back to epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", F.expr(EPOCH_NTZ), col_or_name(ts))


def instant_to_epoch_ms(ts: Column | str) -> Column:
    """A ``TIMESTAMP`` instant (such as ``fetched_at``) to epoch milliseconds."""
    return F.unix_millis(col_or_name(ts))


def null_if_empty(c: Column | str) -> Column:
    """NULL for the empty string, otherwise the value unchanged."""
    c = col_or_name(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def cut_text(c: Column | str, longest_kept: int, keep: int) -> Column:
    """Texts longer than ``longest_kept`` characters become ``keep`` characters plus '..'."""
    c = col_or_name(c)
    return F.when(F.length(c) > longest_kept, F.concat(F.substring(c, 1, keep), F.lit(".."))).otherwise(c)


def ms_to_minutes(ms: Column | str) -> Column:
    return col_or_name(ms).cast("double") / F.lit(float(MS_PER_MINUTE))


def join_key_values(*cols: Column | str) -> Column:
    """Key values as text joined by '|', with NULL shown as the empty string."""
    return F.concat_ws("|", *[F.coalesce(col_or_name(c).cast("string"), F.lit("")) for c in cols])
