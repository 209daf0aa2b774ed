"""Parsers for text fields: integers, decimal numbers, ISO-8601 instants, archive paths.

All parsers are native Spark expressions: character-set checks (``translate``),
``try_`` casts and one anchored pattern for instants, so a malformed field
gives NULL instead of failing the task and no row pays for a backtracking regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space a number may carry around it (the ASCII white-space characters).
WHITESPACE = " \t\n\x0b\x0c\r"
INTEGER_CHARS = "0123456789+-"
# Characters of a decimal number; letters are allowed only in NaN / Inf / Infinity.
DECIMAL_CHARS = "0123456789+-.eE"

# An ISO-8601 local date-time that carries its UTC offset or Z.
INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"
)


def _stripped(col: Column) -> Column:
    return F.trim(col, F.lit(WHITESPACE))


def _only(col: Column, chars: str) -> Column:
    """True when every character of ``col`` is one of ``chars`` (a character map, no regex)."""
    return F.translate(col, chars, "") == F.lit("")


def parse_integer(col: Column) -> Column:
    """The 64-bit integer written in the text (optional sign, ASCII digits, white space
    around); NULL when it is not one or does not fit.

    Spark's ANSI cast refuses fractions, exponents and overflow. It would drop control
    characters around the digits, so the text may hold none but white space.
    """
    return F.when(_only(col, INTEGER_CHARS + WHITESPACE), col.try_cast("bigint"))


def parse_number(col: Column) -> Column:
    """The double written in the text: a decimal number (sign, digits, fraction,
    exponent) or NaN / Inf / Infinity in any case; NULL when NULL, empty or not a number.

    The cast decides validity; the character check only refuses what the cast
    would also take but is not a decimal number (hex floats, d/f suffixes).
    A signed NaN is read here, as the cast knows it in some spellings only.
    """
    letters = F.translate(F.lower(col), DECIMAL_CHARS.lower() + WHITESPACE, "")
    signed = F.lower(_stripped(col)).isin("nan", "+nan", "-nan")
    return F.when(letters.isin("", "inf", "infinity"), col.try_cast("double")).when(
        (letters == "nan") & signed, F.lit(float("nan"))
    )


def parse_instant(col: Column) -> Column:
    """The UTC instant of an ISO-8601 time with offset; NULL when empty or not a real time."""
    text = _stripped(col)
    return F.when(text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))


def path_station_id(path: Column) -> Column:
    """Station id named by an archive path (the number after 'locationid=')."""
    first = F.substring_index(path, "/", 1)
    return F.when(first.startswith("locationid="), F.substring_index(first, "=", -1).try_cast("bigint"))


def path_file_date(path: Column) -> Column:
    """The YYYYMMDD date in an archive file name (location-{id}-{YYYYMMDD}.csv.gz), as a date."""
    digits = F.substring(path, -15, 8)
    named = (F.substring(path, -16, 1) == "-") & path.endswith(".csv.gz") & _only(digits, "0123456789")
    parts = [F.substring(digits, at, size) for at, size in ((1, 4), (5, 2), (7, 2))]
    return F.when(named, F.concat_ws("-", *parts).try_cast("date"))


def archive_path(station_id: Column, file_date: Column) -> Column:
    """Archive path of one station-day file, zero-padded month and day."""
    return F.format_string(
        "locationid=%d/year=%s/month=%s/location-%d-%s.csv.gz",
        station_id,
        F.date_format(file_date, "yyyy"),
        F.date_format(file_date, "MM"),
        station_id,
        F.date_format(file_date, "yyyyMMdd"),
    )
