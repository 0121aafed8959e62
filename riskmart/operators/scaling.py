"""Feature scaling for clustering: log-transform the money features, then standardise all eight features."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from riskmart.functions.expressions import double, named_columns, signed_log
from riskmart.functions.features import FEATURES, MONEY_FEATURES

Z_COLUMNS = (
    "z_amount",
    "z_orig_delta",
    "z_dest_delta",
    "z_payment",
    "z_transfer",
    "z_cash_out",
    "z_debit",
    "z_cash_in",
)
# Features before standardisation: money values get a signed log transform; type indicators are unchanged.
LOG_FEATURES = {
    f"damped_{name.lower()}": (
        signed_log(expression) if name in MONEY_FEATURES else expression
    )
    for name, expression in FEATURES.items()
}
LOG_MONEY_COLUMNS = tuple(LOG_FEATURES)[: len(MONEY_FEATURES)]


def damp(rows: DataFrame) -> DataFrame:
    """Add the ``LOG_FEATURES`` columns. Logarithms are expensive, so materialize the result before repeated scans."""
    return rows.select("*", *named_columns(**LOG_FEATURES))


@dataclass(frozen=True)
class ScaledRows:
    """Log-transformed rows with the ``Z_COLUMNS`` added, and their row count."""

    rows: DataFrame
    count: int

    def has_distinct_vectors(self, min_count: int) -> bool:
        return len(self.rows.select(*Z_COLUMNS).distinct().take(min_count)) == min_count


def standardise(features_df: DataFrame) -> ScaledRows:
    """Scale each ``LOG_FEATURES`` column to mean 0 and population variance 1; a constant feature becomes 0."""
    stat_exprs = (
        f"array({', '.join(f'coalesce({agg_function}({column}), 0)' for column in LOG_FEATURES)})"
        for agg_function in ("avg", "stddev_pop", "min", "max")
    )
    row_count, *statistics = features_df.selectExpr("count(*)", *stat_exprs).first()
    means, stddevs, min_values, max_values = map(np.array, statistics)
    scale_factors = np.divide(
        1,
        stddevs,
        out=np.zeros_like(means),
        where=(min_values < max_values) & (stddevs > 0),
    )
    z_score_exprs = {
        name: f"({column} - {double(mean)}) * {double(factor)}" if factor else "0D"
        for name, column, mean, factor in zip(
            Z_COLUMNS, LOG_FEATURES, means, scale_factors
        )
    }
    return ScaledRows(
        features_df.select("*", *named_columns(**z_score_exprs)), row_count
    )
