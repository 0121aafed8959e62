"""Frequent itemsets and association rules between transaction categories.

A basket has at most five items, each from a low-cardinality category. Rows are therefore first counted per distinct
basket in a single aggregation, and all later steps work on those few hundred counts. This approach is exact and,
unlike MLlib's FP-growth, supports multi-item consequents and mines any number of windows at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnull, when

from riskmart.domain import require_between
from riskmart.functions.categories import (
    amount_band,
    balance_direction,
    label_name,
    time_band,
)
from riskmart.functions.expressions import named_columns
from riskmart.functions.ratios import (
    Ratio,
    abs_diff_sort_key,
    fraction_sort_key,
    product,
)
from riskmart.operators.joins import force_repartition
from riskmart.operators.ordering import top_ranked

CATEGORIES = {
    "tx_type": "coalesce(upper(type_name), 'NONE')",
    "amount_bin": amount_band("amount"),
    "time_period": time_band("step_number"),
    "drain_type": balance_direction("orig_balance_delta"),
    "fraud_item": label_name("is_fraud_actual"),
}
# The item name prefix for each category, listed in item sort order.
ITEM_PREFIXES = {
    "amount_bin": "amount_bin=",
    "drain_type": "drain_type=",
    "fraud_item": "isFraud=",
    "time_period": "time_period=",
    "tx_type": "type=",
}
MAX_ITEMS = 3
_HAS_LABEL_ANTECEDENT = "contains(',' || antecedents, ',isFraud=')"

# A rule present both before and after a drift has shifted if its confidence or lift changed by more than this.
CONFIDENCE_SHIFT = Fraction(1, 10)
LIFT_SHIFT = Fraction(1, 2)

_COUNTS = ("row_count", "antecedent_rows", "consequent_rows", "all_rows")


def _measures(prefix: str = "") -> dict[str, Ratio]:
    joint_count, antecedent_count, consequent_count, total_count = (
        prefix + name for name in _COUNTS
    )
    return {
        "support": Ratio(joint_count, total_count),
        "confidence": Ratio(joint_count, antecedent_count),
        "lift": Ratio(
            product(joint_count, total_count),
            product(antecedent_count, consequent_count),
        ),
    }


MEASURES = _measures()


@dataclass(frozen=True)
class RuleSettings:
    min_support: float = 0.01
    min_confidence: float = 0.5
    min_lift: float = 1.2

    def __post_init__(self) -> None:
        require_between("min_support", self.min_support, 0.001, 0.5)
        require_between("min_confidence", self.min_confidence, 0.1, 1)
        require_between("min_lift", self.min_lift, 1, 20)


DRIFT_SETTINGS = RuleSettings(min_lift=1.5)


def build_baskets(facts: DataFrame) -> DataFrame:
    """Keep the facts or transactions with a non-null step, and add the five category columns."""
    return facts.filter("step_number IS NOT NULL").select(
        "*", *named_columns(**CATEGORIES)
    )


def count_baskets(facts: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Return the ``row_count`` of each distinct basket in each group."""
    return (
        build_baskets(facts)
        .groupBy(*group_columns, *CATEGORIES)
        .agg(*named_columns(row_count="count(*)"))
    )


def merge_counts(basket_counts: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Sum basket counts into coarser groups."""
    return basket_counts.groupBy(*group_columns, *CATEGORIES).agg(
        *named_columns(row_count="sum(row_count)")
    )


def _count_itemsets(
    basket_counts: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Count rows for every itemset of up to three items, including the empty set. Unused categories are null."""
    subset_masks = [
        mask for mask in range(1 << len(ITEM_PREFIXES)) if mask.bit_count() <= MAX_ITEMS
    ]
    in_subset = {
        column: f"getbit(subset, {position}) = 1"
        for position, column in enumerate(ITEM_PREFIXES)
    }
    item_exprs = {
        column: f"IF({condition}, {column}, NULL)"
        for column, condition in in_subset.items()
    }
    return (
        basket_counts.selectExpr(
            "*", f"explode(array({', '.join(map(str, subset_masks))})) AS subset"
        )
        .filter(f"fraud_item IS NOT NULL OR NOT {in_subset['fraud_item']}")
        .select(
            *group_columns,
            "row_count",
            *named_columns(item_count="bit_count(subset)", **item_exprs),
        )
        .groupBy(*group_columns, "item_count", *item_exprs)
        .agg(*named_columns(row_count="sum(row_count)"))
    )


def _generate_candidate_rules(
    basket_counts: DataFrame, group_columns: Sequence[str], fraud_only: bool = False
) -> DataFrame:
    """Return every split of each itemset into ``antecedents`` and ``consequents``, with the four ``_COUNTS``.

    Including rules with an empty side avoids a join: among rules that share one side, the rule whose other side is
    empty has the maximum count, which is the shared side's support count. With ``fraud_only``, keep only rules
    with fraud in the consequent and the rows that supply their antecedent counts.
    """

    def build_rule_side_sql(bit: int) -> str:
        item_exprs = (
            f"IF(getbit(choice, {position}) = {bit}, get(items, {position}), NULL)"
            for position in range(MAX_ITEMS)
        )
        return f"concat_ws(',', {', '.join(item_exprs)})"

    def build_window_sql(column: str) -> str:
        return f"OVER (PARTITION BY {', '.join([*group_columns, column])})"

    items = ", ".join(
        f"'{prefix}' || {column}" for column, prefix in ITEM_PREFIXES.items()
    )
    candidates = (
        _count_itemsets(basket_counts, group_columns)
        .selectExpr("*", f"array_compact(array({items})) AS items")
        .selectExpr("*", "explode(sequence(0, shiftleft(1, item_count) - 1)) AS choice")
        .selectExpr(
            "*",
            f"{build_rule_side_sql(1)} AS antecedents",
            f"{build_rule_side_sql(0)} AS consequents",
        )
    )
    if fraud_only:
        is_antecedent_only = f"consequents = '' AND item_count < {MAX_ITEMS}"
        candidates = candidates.filter("fraud_item IS DISTINCT FROM 'LEGIT'")
        candidates = candidates.filter(
            f"IF(fraud_item IS NULL, {is_antecedent_only}, NOT {_HAS_LABEL_ANTECEDENT})"
        )
    return candidates.selectExpr(
        "*", f"max(row_count) {build_window_sql('antecedents')} AS antecedent_rows"
    ).selectExpr(
        *group_columns,
        "antecedents",
        "consequents",
        "item_count",
        "row_count",
        "antecedent_rows",
        f"max(row_count) {build_window_sql('consequents')} AS consequent_rows",
        f"max(antecedent_rows) {build_window_sql('consequents')} AS all_rows",
    )


def frequent_itemsets(
    basket_counts: DataFrame, min_support: float = RuleSettings.min_support
) -> DataFrame:
    """Return itemsets of one to three items that meet ``min_support`` over all rows, including unlabelled ones."""
    support = Ratio("row_count", "antecedent_rows")
    return (
        _generate_candidate_rules(basket_counts, ())
        .filter(
            f"antecedents = '' AND item_count > 0 AND {support.at_least(min_support)}"
        )
        .selectExpr(
            "consequents AS itemset",
            "item_count",
            "row_count",
            f"{support.value()} AS support",
        )
    )


def confident_rules(
    basket_counts: DataFrame,
    settings: RuleSettings,
    group_columns: Sequence[str] = (),
    *,
    fraud_only: bool = False,
) -> DataFrame:
    """Return each group's rules that meet the minimum support and confidence, optionally only fraud rules."""
    return (
        _generate_candidate_rules(basket_counts, group_columns, fraud_only)
        .filter("antecedents != '' AND consequents != ''")
        .filter(MEASURES["support"].at_least(settings.min_support))
        .filter(MEASURES["confidence"].at_least(settings.min_confidence))
        .selectExpr("*", "antecedents || ' -> ' || consequents AS rule_id")
        .select(
            "*",
            *named_columns(**{name: ratio.value() for name, ratio in MEASURES.items()}),
        )
    )


def get_top_rules(
    basket_counts: DataFrame, settings: RuleSettings, limit: int = 30
) -> DataFrame:
    """Return the highest-lift rules with no label in the antecedent, along with the number of matching rules."""
    matching_rules = confident_rules(basket_counts, settings).filter(
        f"{MEASURES['lift'].at_least(settings.min_lift)} AND NOT {_HAS_LABEL_ANTECEDENT}"
    )
    sort_order = [desc("exact_lift"), desc("row_count"), "rule_id"]
    return top_ranked(
        matching_rules.withColumn("exact_lift", abs_diff_sort_key(MEASURES["lift"])),
        sort_order,
        limit,
    ).select(
        "rule_id",
        "rank_no",
        *MEASURES,
        matching_rules.selectExpr("count(*)").scalar().alias("matching_rules"),
        col("all_rows").alias("mined_rows"),
    )


def find_changed_rules(
    basket_counts: DataFrame,
    key: str,
    settings: RuleSettings = DRIFT_SETTINGS,
    limit: int = 10,
) -> DataFrame:
    """Return the top fraud rules that emerged, disappeared or shifted between the two windows of each ``key``.

    ``basket_counts`` holds counts per ``key`` and ``is_after``; it is repartitioned by ``key`` once for all
    later steps. Rules are ranked by absolute change in lift, treating lift as 0 in a window that lacks the rule.
    """
    fraud_rules = confident_rules(
        force_repartition(basket_counts, key),
        settings,
        [key, "is_after"],
        fraud_only=True,
    )
    fraud_rules = fraud_rules.filter(MEASURES["lift"].at_least(settings.min_lift))
    window_filters = {"pre_": "NOT is_after", "post_": "is_after"}
    count_exprs = {
        prefix + name: f"max({name}) FILTER (WHERE {window_filters[prefix]})"
        for prefix in window_filters
        for name in _COUNTS
    }
    pivoted_rules = fraud_rules.groupBy(key, "rule_id").agg(
        *named_columns(**count_exprs)
    )

    def build_change_sort_key(measure: str) -> Column:
        ratios = (_measures(prefix)[measure] for prefix in window_filters)
        return abs_diff_sort_key(
            *(
                Ratio(f"coalesce({numerator}, 0)", f"coalesce({denominator}, 1)")
                for numerator, denominator in ratios
            )
        )

    has_shifted = (col("lift_gap") > fraction_sort_key(LIFT_SHIFT)) | (
        col("confidence_gap") > fraction_sort_key(CONFIDENCE_SHIFT)
    )
    status = (
        when(isnull("pre_row_count"), "emerged")
        .when(isnull("post_row_count"), "extinct")
        .when(has_shifted, "shifted")
    )
    partition_clause = f"PARTITION BY {key}, status"
    return (
        pivoted_rules.withColumns(
            {
                "lift_gap": build_change_sort_key("lift"),
                "confidence_gap": build_change_sort_key("confidence"),
            }
        )
        .withColumn("status", status)
        .selectExpr(
            key,
            "rule_id",
            "status",
            f"row_number() OVER ({partition_clause} ORDER BY lift_gap DESC, rule_id) AS rank_no",
            f"count(status) OVER ({partition_clause}) AS status_total",
            *(
                f"{ratio.value()} AS {prefix}{name}"
                for prefix in window_filters
                for name, ratio in _measures(prefix).items()
            ),
        )
        # Stable rules have a null status and therefore a status_total of 0, so this filter drops them.
        .filter(f"rank_no <= least(status_total, {limit:d})")
    )
