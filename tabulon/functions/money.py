"""Exact money arithmetic.

Amounts are doubles, but they are summed as whole micro-units (``bigint``,
one millionth of the currency unit, rounded half to even) and turned back
into doubles at the end. Integer addition is associative, so a total does not
depend on how rows are ordered or partitioned, a set of components that
cancels out sums to exactly zero, and the sums run on Spark's fixed-width hash
aggregation. ANSI mode makes an overflow (beyond about 9.2 trillion units in
one group) fail instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

MONEY = LongType()
FINE = DecimalType(38, 18)
UNITS = 1_000_000


def clean(amount: Column) -> Column:
    """A double with NaN read as missing."""
    return F.nanvl(amount.cast("double"), F.lit(None).cast("double"))


def exact(amount: Column) -> Column:
    """The amount in whole micro-units, ready for an order-independent sum."""
    return F.rint(clean(amount) * F.lit(float(UNITS))).cast(MONEY)


def exact_sum(amount: Column) -> Column:
    """Sum with nulls skipped; null when every value is null or there are no rows."""
    return F.sum(exact(amount))


def sum_or_zero(amount: Column) -> Column:
    """Sum that treats a null amount as 0 (a group of null amounts gives 0.0)."""
    return F.sum(F.coalesce(exact(amount), F.lit(0).cast(MONEY)))


def as_double(total: Column) -> Column:
    """A micro-unit total back as a double amount."""
    return total.cast("double") / F.lit(float(UNITS))


def fine_total(amount: Column) -> Column:
    """Sum of amounts that were computed, not billed, and so have digits beyond a millionth.

    Fixed decimals add up to the same total in any order too. They are slower than whole
    micro-units, so this is for sums over pre-aggregated rows.
    """
    return F.sum(clean(amount).cast(FINE)).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator of two totals, null when either is null or the denominator is 0."""
    return F.try_divide(as_double(numerator), as_double(denominator))
