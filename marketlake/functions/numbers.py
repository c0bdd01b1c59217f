"""Numeric helpers: exact sums, guarded ratios, text-to-number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type for order-independent sums of prices and volumes.
EXACT = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c) -> Column:
    """A double as an exact decimal, so sums do not depend on row order."""
    return _col(c).cast(EXACT)


def exact_sum(c) -> Column:
    """Sum of a double column computed in decimal, returned as double."""
    return F.sum(exact(c)).cast("double")


def exact_mean(c) -> Column:
    """Mean computed as exact decimal sum over count; NULL for no values."""
    return F.try_divide(F.sum(exact(c)).cast("double"), F.count(_col(c)).cast("double"))


def ratio(num, den) -> Column:
    """num / den, NULL when either side is NULL or the divisor is zero."""
    d = _col(den)
    return F.when(d != 0, F.try_divide(_col(num), d))


def number(c) -> Column:
    """Text to double; text that a cast takes although it is no plain number,
    such as ``NaN`` or ``1d``, gives NULL.

    Text without any letters is the same in both cases, which is faster to tell than a pattern."""
    text = _col(c)
    return F.when((F.lower(text) == F.upper(text)) | ~text.rlike("[A-DF-Za-df-z]"), text.try_cast("double"))


def text_number(c) -> Column:
    """Text with comma grouping to double; blank or unreadable gives NULL."""
    cleaned = F.trim(F.regexp_replace(_col(c), ",", ""))
    return F.when(cleaned != "", number(cleaned))


def text_integer(c) -> Column:
    """Comma-grouped integer text to bigint; blank or unreadable gives NULL."""
    cleaned = F.trim(F.regexp_replace(_col(c), ",", ""))
    return F.when(cleaned != "", cleaned.try_cast("bigint"))


def korean_money(c) -> Column:
    """Korean money text to whole won.

    ``1.5조원`` is 1.5 x 10^12, ``35억원`` is 35 x 10^8, plain digits pass as
    they are; the product is exact in decimal, then truncated. Anything else
    (empty, ``n/a``) is NULL.
    """
    txt = F.trim(F.regexp_replace(_col(c), ",", ""))
    m = F.regexp_extract(txt, r"^([0-9]+(?:\.[0-9]+)?)(조원|억원)$", 1)
    unit = F.regexp_extract(txt, r"^([0-9]+(?:\.[0-9]+)?)(조원|억원)$", 2)
    num = m.try_cast("decimal(38,10)")
    scaled = (F.when(unit == "조원", num * F.lit(10 ** 12).cast("decimal(38,0)"))
              .when(unit == "억원", num * F.lit(10 ** 8).cast("decimal(38,0)")))
    plain = F.when(txt.rlike(r"^[0-9]+$"), txt.try_cast("bigint"))
    return F.coalesce(F.floor(scaled).cast("bigint"), plain)
