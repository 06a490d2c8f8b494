"""Column expressions shared by the operators and analyses.

All of them are built-in Spark expressions, so they run inside whole-stage codegen
and never raise under ANSI mode: bad text becomes NULL instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

INT_NUMERAL = r"^[+-]?[0-9]+$"
#: The first day of year 1 and the last of year 9999, counted from 1970.
FIRST_DAY, LAST_DAY = -719162, 2932896


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_numeral(c: ColumnOrName, type_: str = "int") -> Column:
    """Text that is a base-10 integer numeral, cast to ``type_``; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(INT_NUMERAL), c.try_cast(type_))


def trimmed_int_numeral(c: ColumnOrName, type_: str = "bigint") -> Column:
    """Like :func:`int_numeral` after trimming spaces, tabs and newlines."""
    return int_numeral(strip_ws(c), type_)


def strip_ws(c: ColumnOrName) -> Column:
    """Strip leading and trailing white space (``trim`` alone keeps tabs and newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def rstrip_ws(c: ColumnOrName) -> Column:
    return F.regexp_replace(_col(c), r"\s+$", "")


def round_half_even_2(c: ColumnOrName, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals the way C's ``printf('%.Nf')`` and Python's
    ``round`` do: on the exact binary value.  ``round``/``bround`` work on the decimal
    text and disagree on values such as 2.675."""
    text = F.format_number(_col(c), digits)
    return F.regexp_replace(text, ",", "").cast("double")


def match_score(kill: ColumnOrName, death: ColumnOrName, assist: ColumnOrName) -> Column:
    """Player score ``2*kill + assist - 3*death`` over integer-numeral text, NULL when any
    count is not a numeral or the score does not fit an int."""
    k, d, a = (int_numeral(c).cast("bigint") for c in (kill, death, assist))
    return (F.lit(2) * k + a - F.lit(3) * d).try_cast("int")


def first_digit_run(c: ColumnOrName, width: int = 5) -> Column:
    """The first run of ``width`` consecutive ASCII digits, NULL when there is none."""
    c = _col(c)
    pattern = "[0-9]{%d}" % width
    return F.when(c.rlike(pattern), F.regexp_extract(c, "(" + pattern + ")", 1))


def regex_extract_or_null(c: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """First match of ``pattern`` (or one of its groups), NULL when it does not match.
    Spark's bare ``regexp_extract`` returns '' on a miss."""
    c = _col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def split_literal(c: ColumnOrName, sep: str) -> Column:
    """Split text on a literal separator (the separator is regex-escaped)."""
    return F.split(_col(c), re.escape(sep), -1)


def field(c: ColumnOrName, sep: str, index: int) -> Column:
    """Field ``index`` of delimited text (negative counts from the end), NULL if absent."""
    parts = split_literal(c, sep)
    pos = index + 1 if index >= 0 else index
    return F.try_element_at(parts, F.lit(pos))


def epoch_to_ntz(c: ColumnOrName, unit: str = "s") -> Column:
    """Epoch seconds or milliseconds as a zone-less timestamp of UTC wall time,
    independent of the session time zone; NULL outside the years 1 to 9999."""
    c = _col(c).cast("bigint")
    per_day = {"s": 86400, "ms": 86400000}[unit]
    per_sec = {"s": 1, "ms": 1000}[unit]
    c = F.when(c.between(FIRST_DAY * per_day, (LAST_DAY + 1) * per_day - 1), c)
    days = F.floor(c / F.lit(per_day)).cast("int")
    rest = (c - days.cast("bigint") * F.lit(per_day)).cast("decimal(18,6)") / F.lit(per_sec)
    base = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return base + F.make_dt_interval(days, F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))


def parse_ntz(c: ColumnOrName, regex: str, length: int = 19) -> Column:
    """Text whose shape matches ``regex`` read as a zone-less timestamp from its first
    ``length`` characters; anything unparsable is NULL."""
    c = _col(c)
    return F.when(c.rlike(regex), F.substring(c, 1, length).try_cast("timestamp_ntz"))


def parse_ratio(c: ColumnOrName) -> tuple[Column, Column]:
    """``a/b`` text to its integer numerator and denominator (NULL unless both parse)."""
    c = _col(c)
    ok = c.rlike(r"^[+-]?[0-9]+/[+-]?[0-9]+$")
    num = F.when(ok, F.split_part(c, F.lit("/"), F.lit(1)).try_cast("bigint"))
    den = F.when(ok, F.split_part(c, F.lit("/"), F.lit(2)).try_cast("bigint"))
    return num, den


def clean_string(c: ColumnOrName, remove: str = "'", lower: bool = False) -> Column:
    """Strip white space, remove the characters in ``remove``, optionally lower-case."""
    out = strip_ws(c)
    if remove:
        out = F.regexp_replace(out, "[" + re.escape(remove) + "]", "")
    return F.lower(out) if lower else out


def parse_number(c: ColumnOrName, remove: str = ",", type_: str = "double") -> Column:
    """Remove thousands separators or a unit suffix, then cast; bad text is NULL."""
    out = strip_ws(c)
    if remove:
        out = F.regexp_replace(out, re.escape(remove), "")
    return out.try_cast(type_)


def decade(year: ColumnOrName) -> Column:
    """Round a year down to its decade with integer division (1999 -> 1990)."""
    y = _col(year).cast("bigint")
    return (F.floor(y / F.lit(10)) * F.lit(10)).cast("bigint")


def month_key(c: ColumnOrName, sep: str = "-") -> Column:
    """``YYYY-MM`` (or ``YYYYMM`` with ``sep=''``) from timestamp text, no zone shift."""
    out = F.substring(_col(c), 1, 7)
    return out if sep == "-" else F.regexp_replace(out, "-", sep)


def one_hot(c: ColumnOrName, labels: list[str], names: list[str] | None = None) -> list[Column]:
    """A 0/1 int column per label; NULL gives zeros everywhere."""
    names = names or [str(v) for v in labels]
    c = _col(c)
    return [F.coalesce(c == F.lit(v), F.lit(False)).cast("int").alias(n) for v, n in zip(labels, names)]


def starts_with(c: ColumnOrName, prefix: str) -> Column:
    """Case-sensitive prefix test (NULL text gives NULL)."""
    return _col(c).startswith(prefix)


def tokenize(c: ColumnOrName, min_len: int = 4) -> Column:
    """All ASCII words of at least ``min_len`` letters, as an array, in text order; a
    run of letters glued to an accented letter, a digit or an underscore is no word."""
    pattern = r"(?<![\p{L}\p{N}_])[a-zA-Z]{%d,}(?![\p{L}\p{N}_])" % min_len
    return F.regexp_extract_all(_col(c), F.lit(pattern), 0)


def split_list(c: ColumnOrName, sep: str = ",", trim: bool = False, drop_empty: bool = False) -> Column:
    """Delimited text to an array; optionally trim pieces and drop empty ones."""
    parts = split_literal(c, sep)
    if trim:
        parts = F.transform(parts, lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    if drop_empty:
        parts = F.filter(parts, lambda p: p != "")
    return parts


def array_pick(c: ColumnOrName, start: int, n: int | None = None, sep: str | None = None) -> Column:
    """Element ``start`` (0-based, NULL when out of range) or, with ``n``, the slice of
    up to n elements from there, optionally joined into text with ``sep``."""
    arr = _col(c)
    if n is None:
        return F.try_element_at(arr, F.lit(start + 1))
    out = F.slice(arr, start + 1, n)
    return F.array_join(out, sep) if sep is not None else out


def round_numbers(c: ColumnOrName, mode: str = "round", digits: int = 0) -> Column:
    """``floor``, ``ceil``, ``abs``, or ``round`` (half-even on the exact binary value,
    as Python and C do) to ``digits`` decimals."""
    c = _col(c)
    if mode == "floor":
        return F.floor(c)
    if mode == "ceil":
        return F.ceil(c)
    if mode == "abs":
        return F.abs(c)
    return round_half_even_2(c, digits)


def json_path(c: ColumnOrName, path: str) -> Column:
    """The JSON value at ``path`` in JSON text: strings unquoted, other values as
    compact JSON, NULL when missing or not valid JSON."""
    return F.get_json_object(_col(c), path)
