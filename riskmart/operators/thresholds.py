"""Find the exact best split threshold for each feature: the first step of CART, as an exhaustive search."""

from pyspark.sql import DataFrame

from riskmart.functions.expressions import sql_string_list, double, named_columns
from riskmart.functions.features import FEATURES
from riskmart.functions.impurity import IMPURITIES, weighted_impurity
from riskmart.operators.joins import lookup
from riskmart.operators.ordering import order_by_value
from riskmart.operators.splitting import CLASS_COUNTS, TimeSplit
from riskmart.sources.workspace import materialize


def find_best_thresholds(split: TimeSplit, min_samples_leaf: int = 5) -> DataFrame:
    """Return the threshold with the highest gain on the class-weighted training set, per criterion and feature.

    Each feature's distinct values are range-partitioned and sorted, and cumulative class counts give the
    gain of splitting after each value. Ties go to the lowest threshold.
    """
    stack_args = ", ".join(
        f"{feature_no}, {expr}" for feature_no, expr in enumerate(FEATURES.values())
    )
    value_counts = (
        split.train_rows()
        .selectExpr(
            "is_fraud_actual",
            f"stack({len(FEATURES)}, {stack_args}) AS (feature_no, value)",
        )
        .groupBy("feature_no", "value")
        .agg(*named_columns(**CLASS_COUNTS))
    )
    ordered = order_by_value(value_counts, ["value"], within=["feature_no"])
    train_counts = split.train.counts
    best_splits = materialize(
        ordered.running_totals(left_honest="honest", left_fraud="fraud")
        .selectExpr("*", "left_honest + left_fraud AS left_rows")
        .filter(
            f"left_rows BETWEEN {min_samples_leaf:d} AND {train_counts.rows - min_samples_leaf}"
        )
        .select(
            "feature_no",
            "value",
            "left_rows",
            *named_columns(
                **{name: _impurity_gain(name, split) for name in IMPURITIES}
            ),
        )
        .groupBy("feature_no")
        .agg(
            *named_columns(
                **{
                    name: f"min(struct(-{name} AS loss, value, left_rows))"
                    for name in IMPURITIES
                }
            )
        )
        .unpivot("feature_no", list(IMPURITIES), "criterion", "cut")
        .selectExpr(
            "criterion",
            "feature_no",
            "-cut.loss AS gain",
            "cut.value AS last_left",
            "cut.left_rows",
        )
    )
    return (
        lookup(ordered.rows, best_splits, "feature_no", row_id="value")
        .filter("value > last_left")
        .groupBy(best_splits.columns)
        .agg(*named_columns(first_right="min(value)"))
        .selectExpr(
            "criterion",
            f"get(array({sql_string_list(FEATURES)}), feature_no) AS feature",
            "last_left / 2 + first_right / 2 AS threshold",
            "gain",
            "left_rows",
            f"{train_counts.rows}L - left_rows AS right_rows",
        )
    )


def _impurity_gain(criterion: str, split: TimeSplit) -> str:
    """Return SQL for a split's impurity decrease, given the left child's ``left_honest`` and ``left_fraud`` counts."""
    legit_weight, fraud_weight = map(double, split.class_weights())
    n_legit, n_fraud = split.train.counts

    def impurity_sql(legit_count: object, fraud_count: object) -> str:
        return weighted_impurity(
            criterion,
            f"({fraud_count}) * {fraud_weight}",
            f"({legit_count}) * {legit_weight}",
        )

    child_impurity = f"{impurity_sql('left_honest', 'left_fraud')} + {impurity_sql(f'{n_legit} - left_honest', f'{n_fraud} - left_fraud')}"
    return f"try_divide({impurity_sql(n_legit, n_fraud)} - ({child_impurity}), {n_legit} * {legit_weight} + {n_fraud} * {fraud_weight})"
