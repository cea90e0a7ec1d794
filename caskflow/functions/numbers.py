"""Numeric coercion, zero-filled sums and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from caskflow.functions.text import clean_text

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"


def as_long(col: Column, source_type: DataType | None = None) -> Column:
    """Whole numbers as ``bigint``; text that is not a number becomes NULL."""
    if isinstance(source_type, IntegralType):
        return col.cast("long")
    if isinstance(source_type, FractionalType):
        return F.when(col == F.floor(col), col.try_cast("long"))
    if source_type is None or isinstance(source_type, StringType):
        text = clean_text(col)
        as_dec = text.try_cast("decimal(38,6)")
        return F.when(as_dec == F.floor(as_dec), as_dec.try_cast("long"))
    return col.try_cast("long")


def as_money(col: Column, source_type: DataType | None = None) -> Column:
    """Money as ``decimal(18,2)``; NaN, infinity or text that is not a number is NULL."""
    if source_type is None or isinstance(source_type, StringType):
        col = clean_text(col)
    return col.try_cast(MONEY)


def qty_sum(col: Column | str) -> Column:
    """Sum of a quantity, NULLs ignored, 0 when empty."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def money_sum(col: Column | str) -> Column:
    """Exact decimal sum of money, NULLs ignored, 0 when empty."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def _as_col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """numerator / divisor as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_as_col(numerator).cast("double"), _as_col(divisor).cast("double"))


def ratio_or_zero(numerator: Column | str, divisor: Column | str) -> Column:
    """As :func:`ratio`, but 0 where the ratio is undefined."""
    return F.coalesce(ratio(numerator, divisor), F.lit(0.0))


def pct(numerator: Column | str, divisor: Column | str) -> Column:
    """100 * numerator / divisor as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_as_col(numerator).cast("double") * F.lit(100.0),
                        _as_col(divisor).cast("double"))
