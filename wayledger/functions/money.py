"""Money arithmetic on decimals with scale 9, to avoid accumulating floating-point error."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce
from pyspark.sql.types import DecimalType

from wayledger.schemas import MONEY

_NARROW_MONEY_TYPE = DecimalType(MONEY.precision - 1, MONEY.scale)


def to_money(amount: Column) -> Column:
    """Cast to `MONEY`, rounding half away from zero. NaN, infinite and out-of-range amounts become null."""
    return amount.try_cast(MONEY)


def money_change(before: Column, after: Column) -> Column:
    """Compute `after - before`, preserving all nine decimal places.

    When subtracting decimals with precision 38, Spark reduces the scale by one to allow for a carry.
    To avoid this, the operands are first cast to one less digit of precision whenever they fit.
    """
    exact_diff = after.try_cast(_NARROW_MONEY_TYPE) - before.try_cast(
        _NARROW_MONEY_TYPE
    )
    return coalesce(exact_diff, to_money(after - before))
