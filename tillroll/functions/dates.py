"""Invoice-date parsing and calendar parts.

Invoice dates arrive as text in several spellings. The rule that decides how a
spelling is read depends only on its character length:

* 16 characters: day/month/four-digit year, hour:minute (``07/03/2023 09:05``)
* 14 characters or fewer: month/day/two-digit year, hour:minute, each field one
  or two digits (``3/7/23 9:05``); years 00-68 are 20xx and 69-99 are 19xx
* any other length: not read (NULL)

A string of a handled length that is not a valid date in its reading gives
NULL, or raises an error when ``strict=True``. All timestamps are
``timestamp_ntz``: invoice minutes carry no time zone, so daylight-saving gaps
never move them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_LENGTH = 16
MONTH_FIRST_MAX_LENGTH = 14
# Two-digit years below this pivot belong to the 2000s, the rest to the 1900s.
TWO_DIGIT_YEAR_PIVOT = 69

_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"
_MONTH_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field(s: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(s, pattern, i).try_cast("int")


def date_rule(s: Column | str) -> Column:
    """Name of the rule that reads a spelling: day_first, month_first or none."""
    s = _col(s)
    n = F.length(s)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(n == DAY_FIRST_LENGTH, F.lit("day_first"))
        .when(n <= MONTH_FIRST_MAX_LENGTH, F.lit("month_first"))
        .otherwise(F.lit("none"))
    )


def _day_first(s: Column) -> Column:
    return F.when(
        s.rlike(_DAY_FIRST),
        F.try_make_timestamp_ntz(
            _field(s, _DAY_FIRST, 3),
            _field(s, _DAY_FIRST, 2),
            _field(s, _DAY_FIRST, 1),
            _field(s, _DAY_FIRST, 4),
            _field(s, _DAY_FIRST, 5),
            F.lit(0),
        ),
    )


def _month_first(s: Column) -> Column:
    yy = _field(s, _MONTH_FIRST, 3)
    year = F.when(yy < TWO_DIGIT_YEAR_PIVOT, yy + 2000).otherwise(yy + 1900)
    return F.when(
        s.rlike(_MONTH_FIRST),
        F.try_make_timestamp_ntz(
            year,
            _field(s, _MONTH_FIRST, 1),
            _field(s, _MONTH_FIRST, 2),
            _field(s, _MONTH_FIRST, 4),
            _field(s, _MONTH_FIRST, 5),
            F.lit(0),
        ),
    )


def parse_invoice_datetime(s: Column | str, strict: bool = False) -> Column:
    """Read an invoice-date spelling as a ``timestamp_ntz`` minute.

    With ``strict=True`` a spelling of a handled length that does not read as a
    valid date stops the query with an error, as a loader that refuses bad
    dates would; otherwise it gives NULL.
    """
    s = _col(s)
    n = F.length(s)
    parsed = (
        F.when(n == DAY_FIRST_LENGTH, _day_first(s))
        .when(n <= MONTH_FIRST_MAX_LENGTH, _month_first(s))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )
    if not strict:
        return parsed
    handled = (n == DAY_FIRST_LENGTH) | (n <= MONTH_FIRST_MAX_LENGTH)
    return F.when(
        s.isNotNull() & handled & parsed.isNull(),
        F.raise_error(F.concat(F.lit("invoice date does not parse: "), s)).cast("timestamp_ntz"),
    ).otherwise(parsed)


def weekday_sunday_zero(ts: Column | str) -> Column:
    """Day of week numbered 0 for Sunday to 6 for Saturday, as bigint."""
    return (F.dayofweek(_col(ts)) - 1).cast("bigint")


def calendar_parts(ts: Column | str) -> list[Column]:
    """year, month, day, hour, minute and weekday of a timestamp, as bigint columns."""
    t = _col(ts)
    return [
        F.year(t).cast("bigint").alias("year"),
        F.month(t).cast("bigint").alias("month"),
        F.dayofmonth(t).cast("bigint").alias("day"),
        F.hour(t).cast("bigint").alias("hour"),
        F.minute(t).cast("bigint").alias("minute"),
        weekday_sunday_zero(t).alias("weekday"),
    ]


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price as an unrounded double."""
    return (_col(quantity) * _col(price)).cast("double")


def epoch_micros_utc(ts_ntz: Column | str) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` read as UTC.

    Independent of the session time zone.
    """
    t = _col(ts_ntz)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(t).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(t).cast("bigint") * F.lit(60_000_000)
        + (F.second(t).cast("bigint") * F.lit(1_000_000))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of a ``timestamp`` (instant), whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
