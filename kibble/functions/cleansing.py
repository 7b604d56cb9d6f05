"""Column expressions that trim and type raw export text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never throw on bad input (ANSI mode or not): anything that
does not parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z ends the text itself; $ would also match before a final line break.
# Plain integer text after trimming: optional sign, digits and an optional
# point with digits, or sign, point and digits.
INTEGER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# Plain or exponent number text after trimming.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# month/day/year with one or two digit month and day and a four digit year.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "M/d/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: str | Column) -> Column:
    """Remove leading and trailing ASCII spaces (U+0020) only; '' stays ''.

    Spark's one-argument ``trim`` strips exactly U+0020 (tabs, no-break spaces
    and other whitespace stay) and takes a faster path than ``trim(c, ' ')``.
    """
    return F.trim(_col(c))


def blank_to_null(c: str | Column) -> Column:
    """Trim, then turn an empty result into NULL."""
    return F.nullif(trim_text(c), F.lit(""))


def parse_int(c: str | Column) -> Column:
    """Trimmed integer text to int, truncating a fraction toward zero.

    '12.7' -> 12, '-12.7' -> -12, '.5' -> 0; '1e2', 'abc' and values outside
    the 32-bit range -> NULL.  Truncation is done on the text, so no rounding
    can creep in through an intermediate decimal.
    """
    t = trim_text(c)
    whole = F.regexp_replace(t, r"[.][0-9]*\z", "")
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(t.rlike(INTEGER_PATTERN), whole.try_cast("int"))


def parse_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Trimmed number text to decimal(precision, scale).

    Rounds half away from zero to the scale; text that is not a plain or
    exponent number, or that does not fit, becomes NULL.
    """
    t = trim_text(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def parse_mixed_date(
    c: str | Column, formats: list[str] | str = DATE_FORMAT, pattern: str | None = DATE_PATTERN
) -> Column:
    """Trimmed date text to a date: the first of ``formats`` that parses wins.

    By default only month/day/year with a four digit year is accepted
    (``M/d/yyyy`` reads padded and unpadded month and day alike); other forms
    and impossible days are NULL.  ``pattern`` is the shape text must have
    before any format is tried (None: no shape check).
    """
    t = trim_text(c)
    fmts = [formats] if isinstance(formats, str) else list(formats)
    parsed = F.coalesce(*[F.try_to_date(t, f) for f in fmts]) if len(fmts) > 1 else F.try_to_date(t, fmts[0])
    # Year 0000 does not exist in the calendar; treat it as an impossible date.
    shape = ~t.endswith("/0000")
    if pattern is not None:
        shape = shape & t.rlike(pattern)
    return F.when(shape, parsed)
