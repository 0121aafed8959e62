"""Determine which dimension rows to insert or repair. Existing surrogate keys never change."""

from itertools import count

from pyspark.sql import DataFrame

from riskmart.domain import STANDARD_TYPES, TYPE_NAMES, TransactionType
from riskmart.functions.calendar import calendar_columns
from riskmart.functions.expressions import named_columns
from riskmart.operators.joins import MAX_HOT_KEYS
from riskmart.operators.ordering import order_by_id

# The time dimension always covers at least 31 days.
MIN_TIME_STEPS = 744
# An account with fewer rows than this fits comfortably in one task and needs no salting.
_HOT_KEY_THRESHOLD = 10_000


def missing_steps(time_dim: DataFrame, last_step: int = 0) -> DataFrame:
    """Build the missing time dimension rows for steps 1 through ``max(last_step, MIN_TIME_STEPS)``."""
    expected_keys = time_dim.sparkSession.range(
        1, max(last_step, MIN_TIME_STEPS) + 1, numPartitions=1
    ).toDF("time_key")
    missing_keys = expected_keys.join(time_dim, "time_key", "left_anti")
    return missing_keys.select(
        "time_key", *named_columns(step="int(time_key)", **calendar_columns("time_key"))
    )


def repair_calendar(time_dim: DataFrame) -> DataFrame:
    """Recompute the calendar columns from ``step``, setting ``change_kind`` to 'corrected' on changed rows."""
    calendar_exprs = calendar_columns("step")
    matches_calendar = " AND ".join(
        f"{name} <=> {expr}" for name, expr in calendar_exprs.items()
    )
    return time_dim.select(
        "time_key",
        "step",
        *named_columns(
            change_kind=f"IF(step < 1 OR {matches_calendar}, NULL, 'corrected')"
        ),
        *named_columns(
            **{
                name: f"IF(step < 1, {name}, {expr})"
                for name, expr in calendar_exprs.items()
            }
        ),
    )


def standard_type_keys(
    type_dim: DataFrame,
) -> tuple[dict[str, int], list[TransactionType]]:
    """Return the existing keys of the five standard types by name, and the rows to insert for missing types.

    A missing type gets its standard key, or the next available key if another type already uses it.
    """
    key_stats = type_dim.selectExpr(
        "max(type_key) AS largest",
        f"collect_set(type_key) FILTER (WHERE type_key BETWEEN 1 AND {len(STANDARD_TYPES)}) AS taken",
        *(
            f"min(type_key) FILTER (WHERE type_name = '{name}') AS {name}"
            for name in TYPE_NAMES
        ),
    ).first()
    existing_keys = {
        name: key_stats[name] for name in TYPE_NAMES if key_stats[name] is not None
    }
    available_keys = count(max(key_stats.largest or 0, len(STANDARD_TYPES)) + 1)
    missing_types = [
        (
            tx_type._replace(type_key=next(available_keys))
            if tx_type.type_key in key_stats.taken
            else tx_type
        )
        for tx_type in STANDARD_TYPES
        if tx_type.type_name not in existing_keys
    ]
    return existing_keys, missing_types


def first_mentions(transactions: DataFrame) -> DataFrame:
    """Return one row per account with the ``seq_no`` and step of its first transaction, whether it was only the
    destination of that transaction, its occurrence count (``mentions``) and its ``last_step``.

    Partial aggregation runs before the shuffle, so a high-volume merchant does not cause skew.
    """
    unpivot_expr = (
        "stack(2, name_orig, true, name_dest, false) AS (account_id, is_origin)"
    )
    return (
        transactions.selectExpr("seq_no", "step_number", unpivot_expr)
        .groupBy("account_id")
        .agg(
            *named_columns(
                seq_no="min(seq_no)",
                as_destination="NOT (min(seq_no) FILTER (WHERE is_origin) <=> min(seq_no))",
                step_number="min_by(step_number, seq_no)",
                mentions="count(*)",
                last_step="max(step_number)",
            )
        )
    )


def find_hot_account_names(account_stats: DataFrame) -> DataFrame:
    """Return the account IDs that are frequent enough to need salting in a join."""
    hot_accounts = account_stats.filter(f"mentions >= {_HOT_KEY_THRESHOLD}")
    return (
        hot_accounts.orderBy("mentions", ascending=False)
        .limit(MAX_HOT_KEYS)
        .select("account_id")
    )


def lookup_existing_accounts(
    accounts: DataFrame, account_stats: DataFrame
) -> DataFrame:
    """Look up the stored row for each account in ``account_stats``, deduplicating to the lowest ``acc_key``."""
    matched_accounts = accounts.join(account_stats, "account_id", "left_semi")
    dedup_exprs = {
        column: f"min_by({column}, acc_key)"
        for column in accounts.columns
        if column != "account_id"
    }
    return (
        matched_accounts.groupBy("account_id")
        .agg(*named_columns(**dedup_exprs))
        .select(accounts.columns)
    )


def build_new_accounts(
    new_account_stats: DataFrame, max_existing_key: int
) -> DataFrame:
    """Build rows for new accounts, assigning surrogate keys in order of first occurrence, origin before destination."""
    prefix = "IF(account_id = '', 'U', left(account_id, 1))"
    numbered = order_by_id(
        new_account_stats, "seq_no", then=["as_destination"]
    ).row_numbers("acc_key", max_existing_key)
    return numbered.selectExpr(
        "acc_key",
        "account_id",
        f"CASE {prefix} WHEN 'C' THEN 'CUSTOMER' WHEN 'M' THEN 'MERCHANT' ELSE 'UNKNOWN' END AS account_type",
        f"{prefix} AS name_prefix",
        "step_number AS first_seen_step",
        "'LOW' AS risk_tier",
    )
