"""Strict day-first sale dates and the calendar fields derived from them.

A sale day is valid only when its stored text is exactly ``d.m.yyyy`` (one or
two digit day and month, four digit year, no white space) and names a real
calendar day.  ``02.01.2013`` and ``2.1.2013`` are the same day; ISO text,
padded text, ``31.02.2013`` and blanks are invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid stored sale day: day.month.year with ASCII digits only.
DAY_FIRST_SHAPE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def parse_day_first(text: Column) -> Column:
    """The DATE a stored sale-day text names, or null when it is invalid.

    The shape test rejects padding and other layouts; the cast then rejects
    impossible days such as the 31st of February.  Casting the parts in ISO
    order takes a fraction of the time that a date pattern does.
    """
    iso = F.concat_ws("-", F.substring_index(text, ".", -1),
                      F.substring_index(F.substring_index(text, ".", 2), ".", -1), F.substring_index(text, ".", 1))
    return F.when(text.rlike(DAY_FIRST_SHAPE), iso.try_cast("date"))


def invalid_date_reason(text: Column) -> Column:
    """Why a stored sale-day text is rejected; null when it is valid."""
    return (
        F.when(text.isNull(), F.lit("null date"))
        .when(text.rlike(r"^\s*$"), F.lit("blank date"))
        .when(~text.rlike(DAY_FIRST_SHAPE), F.lit("not d.m.yyyy"))
        .when(parse_day_first(text).isNull(), F.lit("not a calendar day"))
    )


def month_label(day: Column) -> Column:
    """'yyyy-MM' of a date."""
    text = day.cast("string")
    return F.substring(text, F.lit(1), F.length(text) - 3)


def month_index(year: Column, month: Column, base_year: Column) -> Column:
    """Month index counting January of ``base_year`` as 1."""
    return ((year - base_year) * 12 + month).cast("bigint")


def weekday_monday0(day: Column) -> Column:
    """Day of the week with Monday 0 through Sunday 6."""
    return F.weekday(day).cast("int")
