"""Date column functions: mixed-format order dates and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlark.functions.text import _col, trim_ws

# Order-date layouts tried in this order; the first one that gives a real
# calendar date wins, so ambiguous text is read day first.
DATE_LAYOUTS = ("yyyy-M-d", "yyyy/M/d", "d-M-yyyy", "d/M/yyyy", "M-d-yyyy", "M/d/yyyy")

# Year-first and year-last text with one separator used twice.
_YEAR_FIRST = r"^[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}$"
_YEAR_LAST = r"^[0-9]{1,2}([-/])[0-9]{1,2}\1[0-9]{4}$"

MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")


def date_text(c: Column | str) -> Column:
    """The trimmed text before the first space (a time of day is dropped)."""
    return F.substring_index(trim_ws(c), " ", 1)


def parse_order_date(c: Column | str) -> Column:
    """Parse a mixed-format date by the ordered layouts in DATE_LAYOUTS.

    Year-first text is year, month, day.  Year-last text is day first and
    falls back to month first when that is no real date (``12/25/2024``).
    Anything else, or an impossible day (``31-02-2024``), gives null.  The
    parts are reordered into ISO text and cast, which rejects days that do not
    exist and, unlike a parser with a pattern, costs little when it does.
    """
    t = date_text(c)
    iso = F.translate(t, "/", "-")
    first, second = F.substring_index(iso, "-", 1), F.substring_index(F.substring_index(iso, "-", 2), "-", -1)
    year = F.substring_index(iso, "-", -1)
    day_first, month_first = (F.concat_ws("-", year, *parts).try_cast("date") for parts in ((second, first), (first, second)))
    return (F.when(t.rlike(_YEAR_FIRST), iso.try_cast("date"))
            .when(t.rlike(_YEAR_LAST), F.coalesce(day_first, month_first)))


def date_key(c: Column | str) -> Column:
    """The yyyyMMdd integer key of a date."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("long")


def month_name(month: Column | str) -> Column:
    """English month name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), _col(month).cast("int"))


# There is no year 0000.
_DROP_PATH = r"(?:^|/)((?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$"


def drop_date(path: Column | str) -> Column:
    """The drop day encoded in a landing path ``landing/YYYY/MM/DD/<name>``; null if it names no real day."""
    day = F.regexp_extract(_col(path), _DROP_PATH, 1)
    return F.translate(day, "/", "-").try_cast("date")


def coerce_timestamp(c: Column | str) -> Column:
    """Stored ISO text back to a zone-less timestamp; junk gives null."""
    return _col(c).try_cast("timestamp_ntz")
