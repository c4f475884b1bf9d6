"""Lenient number parsing for feed fields.

Feed numbers arrive as text that may carry spaces, a trailing ``.0``, a
leading zero, or junk such as ``--``, ``n/a`` and ``NaN``. Only plain decimal
notation is accepted; anything else becomes NULL, never NaN. All of it is
built-in column expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction, and an
# optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trimmed(text: Column) -> Column:
    return F.trim(text)


def parse_double(text: Column) -> Column:
    """Decimal text to DOUBLE; empty, non-numeric and NaN text give NULL."""
    t = _trimmed(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_integer(text: Column, kind: str = "bigint") -> Column:
    """Decimal text to an integer type.

    ``010`` and ``10.0`` both give 10; a value with a nonzero fraction, or one
    outside the target type, gives NULL.
    """
    t = _trimmed(text)
    d = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(38,18)"))
    return F.when(d == F.floor(d), d.try_cast(kind))
