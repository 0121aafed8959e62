"""Exact comparison of ratios of counts.

With doubles, rounding errors could affect tie-breaking between rules and whether a rule meets its threshold.
"""

from fractions import Fraction
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import expr, pandas_udf

# Denominators are below 2**127, so any two distinct ratio differences are more than 2**-508 apart.
_FRACTION_BITS = 512
_KEY_BYTES = (_FRACTION_BITS + 128) // 8


class Ratio(NamedTuple):
    """A fraction of two integer SQL expressions. The denominator must be positive."""

    numerator: str
    denominator: str

    def value(self) -> str:
        return f"(double({self.numerator}) / double({self.denominator}))"

    def at_least(self, threshold: float) -> str:
        """Build a ``>=`` predicate that treats the threshold as a decimal, so 0.1 is exactly 1/10."""
        bound = Fraction(str(threshold)).limit_denominator(10**9)
        return f"{product(self.numerator, bound.denominator)} >= {product(self.denominator, bound.numerator)}"


ZERO = Ratio("0", "1")


def product(left: str | int, right: str | int) -> str:
    """Multiply two counts as decimals to avoid 64-bit overflow."""
    return f"(CAST({left} AS DECIMAL(38, 0)) * {right})"


def fraction_sort_key(value: Fraction) -> bytes:
    """Encode a non-negative fraction as an order-preserving binary sort key."""
    return ((value.numerator << _FRACTION_BITS) // value.denominator).to_bytes(
        _KEY_BYTES, "big"
    )


def abs_diff_sort_key(left: Ratio, right: Ratio = ZERO) -> Column:
    """Return the ``fraction_sort_key`` of ``|left - right|``.

    The cross products can exceed Spark's maximum decimal precision, so this uses Python integers in a pandas UDF.
    Intended for aggregated rows such as rules, not for fact tables.
    """

    @pandas_udf("binary")
    def abs_diff_key(
        left_num: pd.Series,
        left_den: pd.Series,
        right_num: pd.Series,
        right_den: pd.Series,
    ) -> pd.Series:
        terms = zip(
            *(map(int, column) for column in (left_num, left_den, right_num, right_den))
        )
        return pd.Series(
            [
                fraction_sort_key(abs(Fraction(p, q) - Fraction(r, s)))
                for p, q, r, s in terms
            ]
        )

    return abs_diff_key(*(expr(term) for term in (*left, *right)))
