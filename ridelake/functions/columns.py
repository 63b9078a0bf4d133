"""Schema-drift-tolerant column access for raw month files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def lenient_cast(c: Column, source: DataType, target: DataType) -> Column:
    """Cast that never fails: unparsable or out-of-range values become null.

    Floating values headed for an integer type are first rounded half to even,
    so 2.5 -> 2, 3.5 -> 4, 2.7 -> 3; NaN becomes null.
    """
    if isinstance(target, _INTEGRAL):
        if isinstance(source, (FloatType, DoubleType)):
            return F.rint(c).try_cast(target)
        if isinstance(source, DecimalType):
            return F.bround(c, 0).try_cast(target)
        if isinstance(source, StringType):
            return F.rint(c.try_cast("double")).try_cast(target)
    if source == target:
        return c
    return c.try_cast(target)


def optional_column(df: DataFrame, name: str, target: DataType) -> Column:
    """Column ``name`` of df matched without regard to case, leniently cast to
    ``target``; a typed null when the file has no such column."""
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    field = by_lower.get(name.lower())
    if field is None:
        return F.lit(None).cast(target)
    return lenient_cast(df[field.name], field.dataType, target)
