"""Block-time parsing and weekly period keys as built-in Column expressions.

Every measure is keyed by ``period`` = ISO week-numbering year x 100 + ISO
week.  Integer periods sort correctly (202110 after 202109) and a date such as
2021-01-02, which belongs to ISO week 53 of 2020, lands in period 202053.
The calendar-year key of older exports (year text followed by the unpadded
ISO week) is kept as ``legacy_key`` for comparison only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block times are UTC wall-clock text with an optional fraction of 1 to 6 digits.
BLOCK_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_block_time(text: str | Column) -> Column:
    """Trimmed text read as 'yyyy-MM-dd HH:mm:ss[.f]'; anything else is null."""
    return F.try_to_timestamp(F.trim(_col(text)), F.lit(BLOCK_TIME_FORMAT))


def iso_year(ts: str | Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), _col(ts)).cast("int")


def iso_week(ts: str | Column) -> Column:
    return F.weekofyear(_col(ts)).cast("int")


def iso_period(ts: str | Column) -> Column:
    """ISO week-numbering year x 100 + ISO week, null for a null time."""
    return (iso_year(ts) * 100 + iso_week(ts)).cast("int")


def legacy_key(ts: str | Column) -> Column:
    """Calendar year followed by the unpadded ISO week, as text."""
    t = _col(ts)
    return F.concat(F.year(t).cast("string"), F.weekofyear(t).cast("string"))


def period_week_start(period: str | Column) -> Column:
    """Monday of the ISO week a period names (week 1 holds 4 January)."""
    p = _col(period)
    jan4 = F.make_date(F.floor(p / 100).cast("int"), F.lit(1), F.lit(4))
    monday_week1 = F.date_sub(jan4, F.weekday(jan4))
    return F.date_add(monday_week1, ((p % 100) - 1).cast("int") * 7)


def period_legacy_date(period: str | Column) -> Column:
    """Older approximate axis: 1 January of the year plus 7 x week days."""
    p = _col(period)
    jan1 = F.make_date(F.floor(p / 100).cast("int"), F.lit(1), F.lit(1))
    return F.date_add(jan1, ((p % 100) * 7).cast("int"))


def clean_key(c: str | Column) -> Column:
    """Account key trimmed of surrounding blanks; empty text means missing."""
    return F.nullif(F.trim(_col(c)), F.lit(""))
