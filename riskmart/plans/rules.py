"""Queries for transaction categorization and association rule mining."""

from pyspark.sql import DataFrame, SparkSession

from riskmart.domain import InsufficientDataError
from riskmart.jobs.association import mine_rules
from riskmart.operators import rules
from riskmart.operators.scenario import drain_profile
from riskmart.operators.validation import with_feed_names
from riskmart.plans.inputs import read_valid_feed, branch_warehouse
from riskmart.sources.warehouse import Warehouse
from riskmart.sources.workspace import create_small_df
from riskmart.views import read_mining_rows, typed_facts


def _basket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.count_baskets(read_mining_rows(Warehouse(spark, data_dir)))


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five categorical basket items for each fact with a non-null step."""
    return rules.build_baskets(typed_facts(Warehouse(spark, data_dir), "left")).select(
        "tx_id", *rules.CATEGORIES
    )


def balance_drain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's fraud distribution by transaction type and origin balance depletion."""
    return with_feed_names(drain_profile(read_valid_feed(spark, data_dir)))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of up to three items with at least 1% support in the mining rows."""
    return rules.frequent_itemsets(_basket_counts(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all association rules with at least 1% support and 50% confidence."""
    rules_df = rules.confident_rules(
        _basket_counts(spark, data_dir), rules.RuleSettings()
    )
    return rules_df.select("rule_id", "antecedents", "consequents", *rules.MEASURES)


def association_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine, save and return the top 30 rules (empty if data is insufficient)."""
    try:
        return mine_rules(branch_warehouse(spark, data_dir)).rules
    except InsufficientDataError:
        return create_small_df(
            spark,
            [],
            "rule_id string, rank_no int, support double, confidence double, lift double, "
            "matching_rules bigint, mined_rows bigint",
        )
