"""Text-to-number conversion for vendor values.

Vendors send every number as text and mark gaps in several ways ('n/a', '',
'NaN', '-', 'None', '.'). A value counts as a number only when the trimmed
text spells a finite decimal number; everything else is missing. NaN is never
produced, because Spark treats NaN as an ordinary value (``last`` with
``ignorenulls`` would carry it forward and ``max`` would return it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, surrounded by
# optional white space. Java-only spellings such as '1.5d', hex floats, 'NaN'
# and 'Infinity' do not match.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

_INF = float("inf")


def decimal_value(text: Column) -> Column:
    """The number a decimal ``text`` spells, infinite where it is too large for a double; null for any other text.

    The cast trims surrounding white space itself; the pattern rules out the
    spellings the cast would also accept.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def finite(value: Column) -> Column:
    """``value``, or null when it is infinite."""
    return F.when(F.abs(value) < F.lit(_INF), value)


def coerce_number(text: Column) -> Column:
    """The number ``text`` spells, or null when it is not a finite decimal number."""
    return finite(decimal_value(text))


def is_decimal_text(text: Column) -> Column:
    """True when ``text`` spells a finite decimal number (null text is false)."""
    return F.coalesce(coerce_number(text).isNotNull(), F.lit(False))


def strict_number(text: Column) -> Column:
    """The number ``text`` spells; raises when it is not a finite decimal number."""
    return F.coalesce(coerce_number(text), F.raise_error(
        F.concat(F.lit("not a number: "), F.coalesce(text, F.lit("NULL")))))
