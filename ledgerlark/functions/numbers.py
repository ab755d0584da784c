"""Number column functions: strict parsing of text measures and order keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlark.functions.text import _col, is_missing, trim_ws

# A number is an optional sign, digits with an optional fraction and an
# optional exponent.  Anything else (`1,000`, `inf`, `NaN`, `15%`, `1d`) is
# junk, including the forms Spark's cast would accept on its own.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Nearly all values look like these.  One look at the text then settles what takes
# several for others: trimming, missing tokens, exponents and numbers too large for a double.
PLAIN_NUMBER = r"^[+-]?[0-9]{1,300}(\.[0-9]+)?$"
PLAIN_WHOLE_NUMBER = r"^(0|[1-9][0-9]*)$"

# A whole number without an exponent: its minus sign, unless it is zero, and its digits without padding.
WHOLE_NUMBER = r"^(?:\+|(-)(?=0*[1-9])|-)?0*([0-9]+?)(?:\.0+)?$"


def number_text(c: Column | str) -> Column:
    """The trimmed text when it is a well-formed number, else null; no missing token is one."""
    t = trim_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t)


def parse_number(c: Column | str) -> Column:
    """Parse a text measure into a double; junk, missing tokens and numbers too large for a double give null."""
    c = _col(c)
    value = number_text(c).try_cast("double")
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double")).when(F.abs(value) < float("inf"), value)


def whole_number_text(c: Column | str) -> Column:
    """The digits of a whole number of any length, without padding (`` +012.0 `` -> ``12``).

    The text never becomes a floating-point number, so long order numbers stay
    distinct.  Numbers with an exponent are read as decimals of up to 38 digits.
    """
    c = _col(c)
    text = trim_ws(c)
    exact = number_text(c).try_cast("decimal(38,10)")
    scaled = F.when(exact == F.floor(exact), exact.cast("decimal(38,0)").cast("string"))
    return (F.when(c.rlike(PLAIN_WHOLE_NUMBER), c)
            .when(text.rlike(WHOLE_NUMBER), F.regexp_replace(text, WHOLE_NUMBER, "$1$2"))
            .when(c.rlike("[eE]"), scaled))


def parse_whole_number(c: Column | str) -> Column:
    """Parse text into a long when it is a whole number that fits one (``12.0`` -> 12)."""
    return whole_number_text(c).try_cast("long")


def order_key(c: Column | str) -> Column:
    """The key that groups sale rows of one order.

    The trimmed Order_ID read as a whole number when it is one (``12.0`` and
    `` 12 `` are the same order), else the trimmed text.  All missing values
    share one key, which is null.
    """
    c = _col(c)
    whole = whole_number_text(c)
    return F.when(~is_missing(c), F.coalesce(whole, trim_ws(c)))
