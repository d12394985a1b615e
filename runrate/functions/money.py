"""Fixed-point monetary amounts with deterministic, order-independent sums.

A floating-point sum depends on the order of its terms, which varies between runs on a cluster.
A one-bit error would classify an unchanged account as an upgrade, or leave a churned account with
residual ARR. Amounts are therefore summed as integer micros (millionths of a dollar).

A single ``bigint`` of micros overflows at nine trillion dollars, and Spark aggregates wider
decimals through byte arrays, which is significantly slower. Each amount is therefore split into
``bigint`` *parts* of decreasing magnitude, like dollars and cents. The parts are summed separately
and then recombined.

The most significant part counts whole trillions and is a double, so no finite amount overflows. It
is exact up to 1e28 dollars. Mistyped amounts above that are rounded, but the error is limited to
such outliers: normal amounts in the same running total stay exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, rint

from runrate.functions import ColumnOrName

MICROS_PER_DOLLAR = 10**6

# Scale factors between adjacent parts. Scaling a double by a power of two is exact.
_PART_RATIO = 2**20
_TOP_RATIO = 2**40


@dataclass(frozen=True, eq=False)
class Exact:
    """An amount column split into parts by ``to_rounded_amount`` or ``to_precise_amount``."""

    parts: Sequence[Column]

    def __mul__(self, count: Column) -> "Exact":
        return Exact([part * count for part in self.parts])

    def __sub__(self, other: "Exact") -> "Exact":
        return Exact(
            [left - right for left, right in zip(self.parts, other.parts, strict=True)]
        )

    def sum(self) -> Column:
        """Sum the amounts and return the total in dollars."""
        return from_parts([F.sum(part) for part in self.parts])

    def sum_in_micros(self) -> Column:
        """Sum ``to_rounded_amount`` values and return the total in decimal micros, up to 1e37."""
        top, high, low = (F.sum(part).cast("decimal(19, 0)") for part in self.parts)
        return (top * _TOP_RATIO + high) * _PART_RATIO + low


def to_rounded_amount(amount: ColumnOrName) -> Exact:
    """Convert dollars to ``Exact``, rounded half up to the six decimals used for account ARR."""
    return _split_into_parts(amount, with_fraction=False)


def to_precise_amount(amount: ColumnOrName) -> Exact:
    """Convert dollars to ``Exact`` with twelve decimals, for summing unrounded source amounts."""
    return _split_into_parts(amount, with_fraction=True)


def from_parts(parts: Sequence[Column]) -> Column:
    """Recombine an amount's parts, or their sums, into dollars as a double."""
    top, high, low, *fraction = parts
    units = top * _TOP_RATIO + high + low / _PART_RATIO
    if fraction:
        units += fraction[0] / _PART_RATIO**2
    return units / (MICROS_PER_DOLLAR / _PART_RATIO)


def _split_into_parts(amount: ColumnOrName, with_fraction: bool) -> Exact:
    dollars = col(amount) if isinstance(amount, str) else amount
    units = dollars * (MICROS_PER_DOLLAR / _PART_RATIO)
    top = rint(units * (1 / _TOP_RATIO))
    leading_parts = [top]
    remainder = units - top * _TOP_RATIO
    for _ in range(1 + with_fraction):
        leading_parts.append(remainder.cast("bigint"))
        remainder = (remainder - leading_parts[-1]) * _PART_RATIO
    return Exact([*leading_parts, floor(remainder + 0.5)])
