"""Numbers stored as text, and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Optional sign, digits with an optional decimal point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column, precision: int = 38, scale: int = 6) -> Column:
    """Trimmed text read as a decimal; anything that is not a plain number gives NULL.

    ``1e3`` reads as 1000; ``$5``, ``abc`` and blank give NULL.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(DecimalType(precision, scale)))


def percent_hundredths(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator * 100`` in hundredths, rounded half up, exactly.

    Whole decimals only, so any count is exact; NULL
    when the denominator is 0 or NULL.  Both inputs must be non-negative.
    """
    n = _col(numerator).cast(DecimalType(19, 0))
    d = _col(denominator).cast(DecimalType(19, 0))
    twice = n * 20000 + d
    # exact floor division: the difference is a multiple of 2d, so the
    # quotient of the two integers has no fraction to lose.
    return F.when(d > 0, ((twice - F.pmod(twice, d * 2)) / (d * 2)).cast("long"))


def percent_decimal(hundredths: str | Column) -> Column:
    """Hundredths as decimal(18,2)."""
    return (_col(hundredths).cast(DecimalType(20, 0)) / F.lit(100)).cast(DecimalType(18, 2))


def percent_text(hundredths: str | Column, symbol: bool = True) -> Column:
    """Hundredths written with exactly two decimals, optionally followed by ``%``; NULL stays NULL."""
    h = _col(hundredths)
    text = F.format_string("%d.%02d", F.floor(h / 100).cast("long"), F.pmod(h, F.lit(100)))
    text = F.concat(text, F.lit("%")) if symbol else text
    return F.when(h.isNotNull(), text)
