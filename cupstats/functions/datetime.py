"""Kick-off time parsing and truncation, as built-in expressions."""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupstats.functions._util import ColumnOrName, col

# English month names and their three-letter abbreviations, lower case, to
# month numbers: january/jan -> 1 ... december/dec -> 12.
MONTHS: dict[str, int] = {}
for _number in range(1, 13):
    MONTHS[calendar.month_name[_number].lower()] = _number
    MONTHS[calendar.month_abbr[_number].lower()] = _number



def _month_map() -> Column:
    return F.create_map(*[x for name, number in MONTHS.items()
                          for x in (F.lit(name), F.lit(number))])


# Runs of anything that is not a letter or a digit.
_SEPARATORS = r"[^\p{L}\p{N}]+"


def parse_dmy_hm(c: ColumnOrName) -> Column:
    """Leniently parse day-first kick-off text into a TIMESTAMP_NTZ.

    Separators (any run of characters other than letters and digits) are
    collapsed to one space and the text is trimmed.  It must then hold exactly
    day, month, four-digit year, hour and minute; the month may be a number or
    an English name or three-letter abbreviation in any case.  ``01 Jun 2001 -
    15:00``, ``1 June 2001 15:00`` and ``01/06/2001 15.00`` are the same
    instant.  Other shapes and impossible dates (``31 Jun``) give NULL.
    """
    text = F.trim(F.regexp_replace(col(c), _SEPARATORS, " "))
    parts = F.split(text, " ")
    day, month, year, hour, minute = (F.get(parts, i) for i in range(5))
    month_number = F.coalesce(
        F.element_at(_month_map(), F.lower(month)),
        F.when(month.rlike(r"^[0-9]{1,2}$"), month.cast("int")),
    )
    well_formed = (
        (F.size(parts) == 5)
        & day.rlike(r"^[0-9]{1,2}$")
        & year.rlike(r"^[0-9]{4}$")
        & hour.rlike(r"^[0-9]{1,2}$")
        & minute.rlike(r"^[0-9]{1,2}$")
    )
    return F.when(
        well_formed,
        F.try_make_timestamp_ntz(
            years=year.cast("int"), months=month_number, days=day.cast("int"),
            hours=hour.cast("int"), mins=minute.cast("int"), secs=F.lit(0),
        ),
    )


# The text form of timestamps in exported files.
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_ymd_hms(c: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text; other shapes give NULL."""
    return F.try_to_timestamp(col(c), F.lit(EXPORT_TIMESTAMP_FORMAT)).cast("timestamp_ntz")


def format_ymd_hms(c: ColumnOrName) -> Column:
    """Write a timestamp as ``yyyy-MM-dd HH:mm:ss``; NULL stays NULL."""
    return F.date_format(col(c), EXPORT_TIMESTAMP_FORMAT)


def floor_to_day(c: ColumnOrName) -> Column:
    """Calendar date of a TIMESTAMP_NTZ, with no time-zone shift."""
    return F.to_date(col(c))
