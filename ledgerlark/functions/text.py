"""Text column functions: missing tokens, Unicode trimming, title case, regions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "no value" in the sales feeds.  They match exactly:
# a padded " NA" is an ordinary value.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN", "None", "#N/A", "n/a", "nan")

# Every character Python's str.isspace() accepts: ASCII blanks and controls
# 0x1C-0x1F, NEL, no-break space and the Unicode space separators.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Runs of letters and runs of non-letters: title case capitalizes each
# letter run.
RUN_PATTERN = r"(\p{L}+|\P{L}+)"

# A letter that follows a non-letter other than the space: the only place
# where title case differs from Spark's space-delimited initcap.
INNER_WORD_START = r"[^\p{L} ]\p{L}"

# Text that is trimmed and title-cased as it stands; most names are.
TITLED = r"^[A-Z][a-z]*+(?: (?:[A-Z][a-z]*+|[0-9]++)){0,9}+$"

# Spelling variants of the sales regions and the city each one stands for.
REGION_ALIASES = {
    "delhi": "Delhi",
    "mumbai": "Mumbai",
    "kolkata": "Kolkata",
    "pune": "Pune",
    "bengaluru": "Bengaluru",
    "bangalore": "Bengaluru",
    "hyderbad": "Hyderabad",
    "hyd": "Hyderabad",
    "hyderabad": "Hyderabad",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the raw text is null or exactly one of the missing tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def present(c: Column | str) -> Column:
    """The raw text, or null when it is a missing value."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def trim_ws(c: Column | str) -> Column:
    """Strip Unicode white space (tabs, newlines, no-break spaces) at both ends.

    Spark's one-argument ``trim`` removes only the ASCII space, so the full
    set of white-space characters is passed; a blank value becomes the empty
    string, not null.
    """
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def title_case(c: Column | str) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter.

    Every other letter is lower-cased: ``air-max 2x`` -> ``Air-Max 2X`` and
    ``men's`` -> ``Men'S``.  ``initcap`` only starts words after spaces, so
    such text is cut into runs of letters and non-letters and each run is
    capitalized (a non-letter run has no case to change).  Text where every
    word starts after a space - most names - takes the cheaper ``initcap``,
    which gives the same result there.
    """
    c = _col(c)
    pieces = F.regexp_extract_all(c, F.lit(RUN_PATTERN), 1)
    capitalized = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(c.rlike(INNER_WORD_START), F.array_join(capitalized, "")).otherwise(F.initcap(c))


def standard_text(c: Column | str) -> Column:
    """Missing tokens to null, then trimmed and title-cased."""
    c = _col(c)
    return F.when(c.rlike(TITLED) & ~is_missing(c), c).otherwise(title_case(trim_ws(present(c))))


def standard_size(c: Column | str) -> Column:
    """Missing tokens to null, then trimmed; sizes keep their case."""
    return trim_ws(present(c))


def canonical_region(c: Column | str) -> Column:
    """Map a raw region spelling to its canonical city name.

    Missing tokens become null; the trimmed, lower-cased text is looked up in
    the aliases and any other value is title-cased (``navi mumbai`` ->
    ``Navi Mumbai``).
    """
    lowered = F.lower(trim_ws(present(c)))
    cities = F.create_map(*[F.lit(text) for pair in REGION_ALIASES.items() for text in pair])
    return (F.when(_col(c).isin(*set(REGION_ALIASES.values())), _col(c))
            .otherwise(F.coalesce(F.try_element_at(cities, lowered), title_case(lowered))))
