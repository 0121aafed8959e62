"""Validation rules that raw transactions must pass before scoring and loading."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskmart.domain import MAX_VALID_STEP, TYPE_NAMES
from riskmart.functions.expressions import sql_string_list, is_valid_amount

BALANCES = (
    "old_balance_orig",
    "new_balance_orig",
    "old_balance_dest",
    "new_balance_dest",
)

# One rule per feed column, in the order failures are reported. A null result counts as a failure.
RULES = {
    "step": f"step >= 1 AND step <= {MAX_VALID_STEP}",
    "tx_type": f"tx_type IN ({sql_string_list(TYPE_NAMES)})",
    **{column: is_valid_amount(column) for column in ("amount", *BALANCES)},
    "name_orig": "name_orig IS NOT NULL",
    "name_dest": "name_dest IS NOT NULL",
    "is_fraud": "is_fraud IS NULL OR is_fraud IN (0, 1)",
}
IS_VALID = " AND ".join(f"({rule})" for rule in RULES.values())

# Maps feed column names to warehouse column names, where they differ.
_WAREHOUSE_NAMES = {
    "step": "step_number",
    "tx_type": "type_name",
    "is_fraud": "is_fraud_actual",
}


def failed_rules_sql(rules: Mapping[str, str]) -> str:
    """Return SQL for the comma-separated names of the rules a row fails; an empty string if all pass."""
    failure_exprs = (f"IF({rule}, NULL, '{name}')" for name, rule in rules.items())
    return f"concat_ws(',', {', '.join(failure_exprs)})"


def validate_feed(feed: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``reasons`` to every raw row."""
    return feed.selectExpr(
        "*",
        f"({IS_VALID}) IS TRUE AS is_valid",
        f"{failed_rules_sql(RULES)} AS reasons",
    )


def to_valid_transactions(feed: DataFrame) -> DataFrame:
    """Filter a batch or streaming feed to valid rows, apply the warehouse column names and add both balance deltas."""
    return (
        feed.filter(IS_VALID)
        .withColumnsRenamed(_WAREHOUSE_NAMES)
        .selectExpr(
            "*",
            "new_balance_orig - old_balance_orig AS orig_balance_delta",
            "new_balance_dest - old_balance_dest AS dest_balance_delta",
        )
    )


def with_feed_names(transactions: DataFrame) -> DataFrame:
    """Rename the step, type and label columns back to their feed names."""
    return transactions.withColumnsRenamed(
        {
            warehouse_col: feed_col
            for feed_col, warehouse_col in _WAREHOUSE_NAMES.items()
        }
    )
