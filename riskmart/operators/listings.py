"""User-facing listings: latest facts, search results, imports, runs and drift events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    from_json,
    get,
    lit,
    md5,
    when,
)

from riskmart.operators.joins import lookup
from riskmart.operators.ordering import order_by_id, order_by_value, top_ranked
from riskmart.operators.star import with_account_names, with_time, with_type
from riskmart.sources.workspace import materialize

_PASSTHROUGH_COLUMNS = (
    "is_fraud_pred",
    "fraud_probability",
    "is_fraud_actual",
    "ingested_at",
    "model_version",
)
_RULE_TOTALS = ("total_emerged", "total_extinct", "total_shifted")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def get_latest_facts(
    facts_df: DataFrame, limit: int = 20, flagged_only: bool = False
) -> DataFrame:
    """Return the ``limit`` facts with the highest ids, optionally considering only those flagged as fraud.

    Only the ids are ranked. The other columns are then read with a filter that skips older data.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")
    candidates_df = facts_df.filter("is_fraud_pred = 1") if flagged_only else facts_df
    min_tx_id = (
        candidates_df.select("tx_id")
        .orderBy(desc("tx_id"))
        .limit(limit)
        .agg(F.min("tx_id"))
        .first()[0]
    )
    return candidates_df.filter(col("tx_id") >= min_tx_id)


def enrich_with_dimensions(
    facts_df: DataFrame,
    times_df: DataFrame,
    types_df: DataFrame,
    accounts_df: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join dimension attributes onto the output of ``get_latest_facts``, using defaults for missing dimension rows.

    The account dimension is scanned once for both roles, and is not shuffled when the input is small.
    """
    account_keys_df = materialize(
        facts_df.selectExpr(
            "explode(array(orig_acc_key, dest_acc_key)) AS acc_key"
        ).distinct()
    )
    matched_accounts_df = materialize(
        accounts_df.select("acc_key", "account_id").join(
            account_keys_df, "acc_key", "left_semi"
        )
    )

    def build_account_name_expr(role: str, prefix: str) -> str:
        name_expr = f"coalesce(name_{role}, concat('{prefix}', {role}_acc_key))"
        return f"coalesce(nullif({name_expr}, ''), '{prefix}1000')"

    fill_exprs = {
        "step": "coalesce(nullif(coalesce(step_number, step), 0), 1)",
        "type_name": "coalesce(type_name, 'TRANSFER')",
        "amount": "coalesce(amount, 0)",
        "name_orig": build_account_name_expr("orig", "C"),
        "name_dest": build_account_name_expr("dest", "M"),
    }
    has_short_name = "least(length(name_orig), length(name_dest)) < 4"
    return (
        with_account_names(
            with_type(with_time(facts_df, times_df, "left"), types_df, "left"),
            matched_accounts_df,
        )
        .withColumns({column: F.expr(expr) for column, expr in fill_exprs.items()})
        .selectExpr(
            "*",
            f"IF({has_short_name}, 'C→M', left(name_orig, 4) || '→' || left(name_dest, 4)) AS flow",
        )
        .select(*keep, "tx_id", *fill_exprs, "flow", *_PASSTHROUGH_COLUMNS)
    )


def search(facts_df: DataFrame, types_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per ``search_term`` and fact of a known type whose id or type contains the term, ignoring case."""
    type_variants_expr = (
        "lower(concat(' ', type_name, ' ', replace(type_name, '_', ' '))) AS spellings"
    )
    typed_facts_df = lookup(
        facts_df,
        types_df.selectExpr("type_key", "type_name", type_variants_expr),
        "type_key",
        row_id="tx_id",
    )
    matched_terms = (
        when(col("search_text").contains(term.lower()), term)
        for term in dict.fromkeys(terms)
    )
    return (
        typed_facts_df.selectExpr("*", "tx_id || spellings AS search_text")
        .withColumn("search_term", explode(array(*matched_terms)))
        .filter("search_term IS NOT NULL")
        .select(
            "search_term",
            "tx_id",
            "type_name",
            "step_number",
            "amount",
            "is_fraud_pred",
        )
    )


def get_latest_imports(ingestion_runs_df: DataFrame, limit: int = 8) -> DataFrame:
    ranked_df = top_ranked(
        ingestion_runs_df, [desc("created_at"), desc("batch_id")], limit
    )
    return ranked_df.selectExpr("batch_id", "rank_no", "* EXCEPT (batch_id, rank_no)")


def get_run_status(mining_runs_df: DataFrame, history_limit: int = 15) -> DataFrame:
    """Return the most recent runs, plus the latest run of each kind with its report, regardless of age."""
    runs_df = mining_runs_df.select("run_id", "kind", "created_at")
    ranked_df = order_by_value(
        runs_df, [desc("created_at"), desc("run_id")]
    ).row_numbers("rank_no")
    latest_df = (
        mining_runs_df.groupBy("kind")
        .agg(F.expr("max(struct(created_at, run_id, report_json)) AS run"))
        .selectExpr("run.run_id", "run.report_json", "true AS is_latest")
    )
    return (
        ranked_df.join(latest_df, "run_id", "left")
        .selectExpr(
            *runs_df.columns,
            "int(rank_no) AS rank_no",
            f"rank_no <= {history_limit:d} AS in_history",
            "is_latest IS TRUE AS is_latest",
            "report_json",
        )
        .filter("in_history OR is_latest")
    )


def build_drift_log(drift_events_df: DataFrame) -> DataFrame:
    """Rank drift events newest first and extract the rule totals from their JSON; unparseable totals are null."""

    def build_total_expr(name: str) -> str:
        field_path = f"document.summary.{name}"
        return f"IF(schema_of_variant({field_path}) = 'BIGINT', bigint({field_path}), NULL) AS {name}"

    totals_schema = ", ".join(f"{name}: variant" for name in _RULE_TOTALS)
    events_df = drift_events_df.selectExpr("*", "~drift_id AS age")
    return (
        order_by_id(events_df, "age")
        .row_numbers("rank_no")
        .withColumn(
            "document",
            _parse_strict_json_object(
                col("rules_json"), f"summary struct<{totals_schema}>"
            ),
        )
        .selectExpr(
            "drift_id",
            "int(rank_no) AS rank_no",
            "detected_at_step",
            "detected_at_ts",
            "model_version",
            "coalesce(error_rate_before, 0) AS error_rate_before",
            "coalesce(error_rate_after, 0) AS error_rate_after",
            "is_injected IS TRUE AS is_injected",
            *map(build_total_expr, _RULE_TOTALS),
        )
    )


def _parse_strict_json_object(text: Column, schema: str) -> Column:
    """Parse a string containing exactly one JSON object; return null for anything else.

    The parser ignores content after the first value. To detect it, the string is also parsed as the first element
    of a two-element array. The second is a sentinel that the input cannot forge: its own digest.
    """
    digest = md5(text)
    parsed_array = from_json(
        concat(lit("["), text, lit(',"'), digest, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return when(
        get(parsed_array, 1) == digest, from_json(text, schema, _STRICT_JSON_OPTIONS)
    )
