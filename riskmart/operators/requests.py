"""Validate and execute a batch of OLAP requests with a single scan of the fact table."""

from pyspark.sql import DataFrame

from riskmart.domain import TYPE_NAMES
from riskmart.functions.expressions import sql_string_list, named_columns
from riskmart.operators.joins import lookup
from riskmart.operators.measures import MEASURES, totals_by
from riskmart.operators.olap import (
    DEFAULT_DICE_TYPES,
    DEFAULT_SLICE_TYPE,
    DRILL_PATH,
    PERIODS,
)

OPERATIONS = ("ROLLUP", "DRILLDOWN", "SLICE", "DICE")

# Rejection reasons and their conditions; the first match is reported.
_REJECTION_RULES = {
    "operation": f"(op_name IN ({sql_string_list(OPERATIONS)})) IS NOT TRUE",
    "granularity": f"(granularity IN ({sql_string_list(PERIODS)})) IS NOT TRUE",
    "type": (
        f"type_filter NOT IN ({sql_string_list(TYPE_NAMES)}) "
        f"OR array_size(array_except(type_filters, array({sql_string_list(TYPE_NAMES)}))) > 0"
    ),
    "start": "step_range_start < 0",
    "end": "step_range_end < 1",
    "range": "op_name != 'DRILLDOWN' AND step_range_end < step_range_start",
    "depth": f"op_name = 'DRILLDOWN' AND granularity NOT IN ({sql_string_list(DRILL_PATH)})",
    "empty_dice": "op_name = 'DICE' AND array_size(type_filters) = 0",
}

# Join key between requests and facts: the type's 1-based position in TYPE_NAMES, or 0 for any other stored type.
_TYPE_POSITION = f"array_position(array({sql_string_list(TYPE_NAMES)}), type_name)"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` (null for a valid request) and ``is_accepted``."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in _REJECTION_RULES.items()
    )
    return requests.selectExpr("*", f"CASE {cases} END AS reason").selectExpr(
        "*", "reason IS NULL AS is_accepted"
    )


def execute_requests(requests: DataFrame, star: DataFrame) -> DataFrame:
    """Return the measures per accepted request, period and, for DICE, type. Rejected requests produce no rows.

    Facts are pre-aggregated into a cube over every dimension that a request can filter or group by. The cube grows
    with the calendar rather than the number of facts, and each request joins only to the cells for its types.
    """
    derived_columns = named_columns(
        is_fraud="is_fraud_actual <=> 1", type_place=_TYPE_POSITION
    )
    cube_cells = totals_by(
        star,
        "step_number",
        *PERIODS.values(),
        "is_night",
        "type_name",
        *derived_columns,
    )
    return (
        lookup(
            cube_cells,
            _normalise_requests(requests),
            "type_place",
            row_id="step_number",
        )
        .filter("is_fraud OR fraud_only IS NOT TRUE")
        .filter("night IS NULL OR is_night = night")
        .filter("first_step IS NULL OR step_number >= first_step")
        .filter("last_step IS NULL OR step_number <= last_step")
        .filter(f"parent IS NULL OR {_period_case_sql('granularity')} = parent")
        .groupBy(
            "request_id",
            *named_columns(
                period_no=_period_case_sql("grouped_by"),
                type_name="IF(by_type, type_name, NULL)",
            ),
        )
        .agg(*named_columns(**MEASURES))
    )


def _period_case_sql(granularity_column: str) -> str:
    cases = " ".join(f"WHEN '{name}' THEN {column}" for name, column in PERIODS.items())
    return f"CASE {granularity_column} {cases} END"


def _normalise_requests(requests: DataFrame) -> DataFrame:
    """Convert accepted requests to a common schema for all four operations, with one row per selected type."""
    is_drilldown = "op_name = 'DRILLDOWN'"
    drill_cases = " ".join(
        f"WHEN '{parent}' THEN '{child}'" for parent, child in DRILL_PATH.items()
    )
    selected_types = f"""CASE
        WHEN op_name = 'DICE' AND type_filters IS NOT NULL THEN array_distinct(type_filters)
        WHEN type_filter IS NOT NULL THEN array(type_filter)
        WHEN op_name = 'DICE' THEN array({sql_string_list(DEFAULT_DICE_TYPES)})
        WHEN op_name = 'SLICE' THEN array('{DEFAULT_SLICE_TYPE}') END"""
    type_positions = f"coalesce(transform({selected_types}, type_name -> {_TYPE_POSITION}), sequence(0L, {len(TYPE_NAMES)}L))"
    return (
        validate_requests(requests)
        .filter("is_accepted")
        .selectExpr(
            "request_id",
            "granularity",
            "fraud_only",
            "is_night AS night",
            "op_name = 'DICE' AS by_type",
            f"IF({is_drilldown}, CASE granularity {drill_cases} END, granularity) AS grouped_by",
            f"IF({is_drilldown}, coalesce(step_range_start, 0), NULL) AS parent",
            f"IF({is_drilldown}, scope_start, step_range_start) AS first_step",
            f"IF({is_drilldown}, scope_end, step_range_end) AS last_step",
            f"explode({type_positions}) AS type_place",
        )
    )
