"""Data quality checks for the warehouse. Parquet does not enforce keys, so these checks replace constraints."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from riskmart.domain import SIGNATURE_COLUMNS
from riskmart.functions.expressions import named_columns, total
from riskmart.operators.joins import lookup, combine_aggregates, union_by_name
from riskmart.operators.mining_rows import IS_MINABLE
from riskmart.sources.workspace import create_small_df

# The status that each check reports when it finds violations.
SEVERITIES = {
    "null_required": "FAIL",
    "orphan_time_key": "FAIL",
    "negative_amount": "FAIL",
    "duplicate_tx_id": "FAIL",
    "balance_anomaly": "WARNING",
}

# Facts are categorised by whether their time and type keys match a dimension row. Each view includes some categories.
_KEY_MATCH_CONDITIONS = {
    "both": "has_time_key AND has_type_key",
    "only_time": "has_time_key AND has_type_key IS NULL",
    "only_type": "has_time_key IS NULL AND has_type_key",
    "neither": "has_time_key IS NULL AND has_type_key IS NULL",
}
_KEY_MATCHES_BY_VIEW = {
    "facts": tuple(_KEY_MATCH_CONDITIONS),
    "typed": ("both", "only_type"),
    "timed": ("both", "only_time"),
    "star": ("both",),
    "star_with_origin": ("origin_too",),
}
_RECONCILIATION_MEASURES = {
    "tx_count": "1L",
    "total_amount": "amount",
    "fraud_count": "is_fraud_actual",
}


def _flag_key_match(facts: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
    """Add ``has_<key>``: true if the key exists in the dimension, otherwise null."""
    return lookup(
        facts,
        dimension.selectExpr(key, f"true AS has_{key}"),
        key,
        "left",
        row_id="tx_id",
    )


def _flag_time_and_type_matches(
    facts: DataFrame, times: DataFrame, types: DataFrame
) -> DataFrame:
    return _flag_key_match(_flag_key_match(facts, "time_key", times), "type_key", types)


def run_checks(facts: DataFrame, times: DataFrame) -> DataFrame:
    """Return one row per check, with its violation count and status."""
    row_checks = named_columns(
        null_required="count_if(time_key IS NULL OR type_key IS NULL OR amount IS NULL)",
        orphan_time_key="count_if(has_time_key IS NULL)",
        negative_amount="count_if(amount < 0)",
        balance_anomaly="count_if(orig_balance_delta > amount)",
    )
    violation_counts = combine_aggregates(
        _flag_key_match(facts, "time_key", times).agg(*row_checks),
        facts.groupBy("tx_id")
        .count()
        .selectExpr("count_if(count > 1) AS duplicate_tx_id"),
    )
    stack_args = ", ".join(
        f"'{name}', {name}, IF({name} = 0, 'PASS', '{status}')"
        for name, status in SEVERITIES.items()
    )
    return violation_counts.selectExpr(
        f"stack({len(SEVERITIES)}, {stack_args}) AS (check_name, bad_count, status)"
    )


def find_orphan_keys(
    facts: DataFrame, times: DataFrame, types: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row per fact and null or orphaned foreign key, checking all four keys in one scan.

    Rows for an unmatched time or type key have a null account key, so the anti join with the accounts retains them.
    """
    unpivot_expr = """stack(4,
        'time_key', time_key, has_time_key, NULL,
        'type_key', type_key, has_type_key, NULL,
        'orig_acc_key', orig_acc_key, NULL, orig_acc_key,
        'dest_acc_key', dest_acc_key, NULL, dest_acc_key) AS (key_name, key_value, is_found, acc_key)"""
    candidates = (
        _flag_time_and_type_matches(facts, times, types)
        .selectExpr("tx_id", unpivot_expr)
        .filter("is_found IS NULL")
    )
    unmatched = lookup(
        candidates, accounts.select("acc_key"), "acc_key", "left_anti", row_id="tx_id"
    )
    return unmatched.selectExpr(
        "tx_id",
        "key_name",
        "key_value",
        "IF(key_value IS NULL, 'null', 'orphan') AS problem",
    )


def reconcile(
    facts: DataFrame, times: DataFrame, types: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each reporting view's totals and the number of facts it drops because of unmatched keys.

    Facts are pre-aggregated by origin account, so the input to the accounts join has one row per join key and is
    already partitioned by it.
    """
    flagged_facts = _flag_time_and_type_matches(facts, times, types)
    sum_exprs = {
        f"{category}_{measure}": f"sum({expression}) FILTER (WHERE {condition})"
        for category, condition in _KEY_MATCH_CONDITIONS.items()
        for measure, expression in _RECONCILIATION_MEASURES.items()
    }
    origin_totals = flagged_facts.groupBy(
        *named_columns(
            acc_key=f"IF({_KEY_MATCH_CONDITIONS['both']}, orig_acc_key, NULL)"
        )
    ).agg(*named_columns(**sum_exprs))
    origin_totals = origin_totals.join(
        accounts.selectExpr("acc_key", "true AS is_known"), "acc_key", "left"
    ).select(
        "*",
        *named_columns(
            **{
                f"origin_too_{measure}": f"IF(is_known, both_{measure}, NULL)"
                for measure in _RECONCILIATION_MEASURES
            }
        ),
    )

    def build_total_sql(measure: str, categories: Iterable[str]) -> str:
        return (
            f"({' + '.join(total(f'{category}_{measure}') for category in categories)})"
        )

    view_structs = ", ".join(
        f"""struct('{name}' AS view_name,
            {", ".join(f"{build_total_sql(measure, categories)} AS {measure}" for measure in _RECONCILIATION_MEASURES)},
            {build_total_sql("tx_count", _KEY_MATCH_CONDITIONS)} - {build_total_sql("tx_count", categories)} AS lost_rows)"""
        for name, categories in _KEY_MATCHES_BY_VIEW.items()
    )
    view_totals = origin_totals.selectExpr(
        f"array({view_structs}) AS views"
    ).selectExpr("inline(views)")
    return view_totals.selectExpr("*", "lost_rows = 0 AS reconciles")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``, including empty tables."""
    counts = (
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return union_by_name(*counts)


def build_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table, with its data type and the table's row count."""
    counts = row_counts(tables)
    columns = [
        (name, field.name, position, field.dataType.simpleString())
        for name, df in tables.items()
        for position, field in enumerate(df.schema, start=1)
    ]
    schema = "table_name string, column_name string, column_no int, data_type string"
    return create_small_df(counts.sparkSession, columns, schema).join(
        counts, "table_name"
    )


def profile(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row with source and warehouse row counts, step ranges and the number of facts valid for mining.

    ``facts`` must have a ``type_name``, null if unknown. All warehouse metrics derive from per-signature counts.
    """
    source_metrics = named_columns(
        source_rows="count(*)",
        source_fraud="count_if(is_fraud = 1)",
        source_first_step="min(step)",
        source_last_step="max(step)",
    )
    warehouse_metrics = named_columns(
        warehouse_rows=total("copies"),
        confirmed=total("copies * is_fraud_actual"),
        pending_labels=total("IF(is_fraud_actual IS NULL, copies, 0)"),
        first_step="min(step_number)",
        last_step="max(step_number)",
        typed_rows=total("IF(type_name IS NULL, 0, copies)"),
        invalid_excluded=total("IF(type_name IS NULL OR is_usable, 0, copies)"),
        duplicates_excluded=total("IF(is_usable, copies - 1, 0)"),
        unique_rows="count_if(is_usable)",
    )
    signature_metrics = named_columns(
        copies="count(*)", is_usable=f"type_name IS NOT NULL AND {IS_MINABLE}"
    )
    return combine_aggregates(
        feed.agg(*source_metrics),
        facts.groupBy(*SIGNATURE_COLUMNS)
        .agg(*signature_metrics)
        .agg(*warehouse_metrics),
    )


def mining_quality(typed_facts: DataFrame, mining_rows: DataFrame) -> DataFrame:
    """Return one row that breaks the typed facts down into invalid, duplicate and unique row counts."""
    return combine_aggregates(
        typed_facts.selectExpr(
            "count(*) AS typed_rows", f"count_if({IS_MINABLE}) AS usable"
        ),
        mining_rows.selectExpr("count(*) AS unique_rows"),
    ).selectExpr(
        "typed_rows",
        "typed_rows - usable AS invalid_excluded",
        "usable - unique_rows AS duplicates_excluded",
        "unique_rows",
    )
