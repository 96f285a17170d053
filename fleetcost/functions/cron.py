"""Quartz cron expressions: weekday/hour/minute slots and an English description.

Quartz fields are: second, minute, hour, day of month, month, weekday (optional
year).  Weekdays are 1-7 with 1 = Sunday, or three-letter names in any case.
Everything here is a Spark column expression, so a job table of any size is
described inside the JVM without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcost.functions.columns import col_or_name

# English weekday names in Quartz order (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# Quartz three-letter weekday names, in the same order.
WEEKDAY_ABBREVIATIONS = ["SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT"]

EVERYDAY = "Everyday"
NO_SLOT = "NA"


def _names() -> Column:
    return F.array(*[F.lit(n) for n in WEEKDAY_NAMES])


def _abbreviations() -> Column:
    return F.array(*[F.lit(n) for n in WEEKDAY_ABBREVIATIONS])


def cron_fields(expr: Column | str) -> Column:
    """The expression's fields: trimmed, split on runs of white space."""
    trimmed = F.regexp_replace(col_or_name(expr), r"^\s+|\s+$", "")
    return F.split(trimmed, r"\s+")


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _plain_int(field: Column) -> Column:
    """The field's value when it is one plain integer, else -1."""
    return F.coalesce(F.when(field.rlike(r"^[0-9]+$"), field.try_cast("int")), F.lit(-1))


def weekday_name(token: Column) -> Column:
    """English name of one Quartz weekday token (number or name), else NULL."""
    upper = F.upper(token)
    by_number = F.when(upper.rlike(r"^[1-7]$"), F.element_at(_names(), upper.try_cast("int")))
    position = F.array_position(_abbreviations(), upper)
    by_name = F.when(position > 0, F.element_at(_names(), position.cast("int")))
    return F.coalesce(by_number, by_name)


def schedule_slots(expr: Column | str) -> tuple[Column, Column, Column]:
    """(day, hour, minute) slots of a Quartz expression.

    hour and minute are the field's value when it is one plain integer, else -1.
    day is the weekday name when the weekday field names one day; 'Everyday' when
    hour and minute are plain, the weekday is '?' or '*' and the day of month is
    '*' or '?'; else 'NA'.  NULL, empty or short (< 6 fields) text gives
    ('NA', -1, -1).
    """
    expr = col_or_name(expr)
    fields = cron_fields(expr)
    valid = expr.isNotNull() & (F.size(fields) >= 6)
    minute = _plain_int(_field(fields, 1))
    hour = _plain_int(_field(fields, 2))
    dom = _field(fields, 3)
    weekday = _field(fields, 5)
    every_day = (hour >= 0) & (minute >= 0) & weekday.isin("?", "*") & dom.isin("*", "?")
    day = (
        F.when(~valid, F.lit(NO_SLOT))
        .when(weekday_name(weekday).isNotNull(), weekday_name(weekday))
        .when(every_day, F.lit(EVERYDAY))
        .otherwise(F.lit(NO_SLOT))
    )
    return (
        day,
        F.when(valid, hour).otherwise(F.lit(-1)),
        F.when(valid, minute).otherwise(F.lit(-1)),
    )


def _two_digits(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def _weekday_phrase(weekday: Column) -> Column:
    """'only on Monday', 'Monday through Friday', 'only on Monday, Wednesday and Friday'."""
    single = weekday_name(weekday)
    bounds = F.split(weekday, "-")
    range_phrase = F.when(
        weekday.rlike(r"^[A-Za-z1-7]+-[A-Za-z1-7]+$"),
        F.concat(weekday_name(F.get(bounds, 0)), F.lit(" through "), weekday_name(F.get(bounds, 1))),
    )
    items = F.transform(F.split(weekday, ","), weekday_name)
    list_phrase = F.when(
        weekday.rlike(r"^[A-Za-z1-7]+(,[A-Za-z1-7]+)+$") & F.forall(items, lambda x: x.isNotNull()),
        F.concat(
            F.lit("only on "),
            F.array_join(F.slice(items, 1, F.size(items) - 1), ", "),
            F.lit(" and "),
            F.element_at(items, -1),
        ),
    )
    return F.coalesce(F.when(single.isNotNull(), F.concat(F.lit("only on "), single)), range_phrase, list_phrase)


def describe_schedule(expr: Column | str) -> Column:
    """A readable English description of a Quartz expression; NULL when unscheduled.

    Covers fixed times, minute steps, hour ranges, single weekdays, weekday
    ranges and lists and days of the month.  Anything else is described by the
    expression text itself.
    """
    expr = col_or_name(expr)
    fields = cron_fields(expr)
    valid = F.size(fields) >= 6
    sec_f, min_f, hour_f = _field(fields, 0), _field(fields, 1), _field(fields, 2)
    dom_f, mon_f, wd_f = _field(fields, 3), _field(fields, 4), _field(fields, 5)
    minute, hour = _plain_int(min_f), _plain_int(hour_f)
    step = F.regexp_extract(min_f, r"^(?:0|\*)/([0-9]+)$", 1)
    hour_range = F.regexp_extract(hour_f, r"^([0-9]+)-([0-9]+)$", 0)
    time_part = (
        F.when((hour >= 0) & (minute >= 0), F.concat(F.lit("At "), _two_digits(hour), F.lit(":"), _two_digits(minute)))
        .when((step != "") & (hour_f == "*"), F.concat(F.lit("Every "), step, F.lit(" minutes")))
        .when((minute >= 0) & (hour_f == "*"), F.concat(F.lit("At "), minute.cast("string"), F.lit(" minutes past the hour")))
        .when(
            (minute >= 0) & (hour_range != ""),
            F.concat(
                F.lit("At "), minute.cast("string"), F.lit(" minutes past the hour, between "),
                _two_digits(F.split(hour_f, "-").getItem(0).try_cast("int")), F.lit(":00 and "),
                _two_digits(F.split(hour_f, "-").getItem(1).try_cast("int")), F.lit(":59"),
            ),
        )
    )
    seconds_part = F.when(sec_f.rlike(r"^[1-9][0-9]*$"), F.concat(F.lit(", at second "), sec_f)).otherwise(F.lit(""))
    day_part = (
        F.when(wd_f.isin("?", "*") & dom_f.isin("?", "*"), F.lit(", every day"))
        .when(wd_f.isin("?", "*") & dom_f.rlike(r"^[0-9]+$"), F.concat(F.lit(", on day "), dom_f, F.lit(" of the month")))
        .when(dom_f.isin("?", "*"), F.concat(F.lit(", "), _weekday_phrase(wd_f)))
    )
    month_part = F.when(mon_f == "*", F.lit("")).otherwise(F.concat(F.lit(", in month "), mon_f))
    described = F.concat(time_part, seconds_part, day_part, month_part)
    return F.when(expr.isNull(), F.lit(None).cast("string")).when(valid, F.coalesce(described, expr)).otherwise(expr)
