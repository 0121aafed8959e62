"""Join per-step totals to the windows around events with an equi-join instead of a range join.

A *bucket* is a single step or an aligned block of 16 steps. Each total is replicated to both buckets containing its
step. Each window is exploded into the few buckets that cover it exactly: full blocks inside, single steps at the edges.
"""

from pyspark.sql import DataFrame

from riskmart.domain import require_between

BUCKET_KEYS = ["slot_start", "slot_steps"]
_STEPS_PER_BUCKET = 16


def _bucket_start(step_expr: str) -> str:
    return f"({step_expr} - pmod({step_expr}, {_STEPS_PER_BUCKET}))"


def explode_step_buckets(step_totals: DataFrame) -> DataFrame:
    """Emit each row with a non-null ``step_number`` twice: for its single-step bucket and for its enclosing block."""
    buckets_sql = f"stack(2, bigint(step_number), 1, {_bucket_start('bigint(step_number)')}, {_STEPS_PER_BUCKET})"
    return step_totals.filter("step_number IS NOT NULL").selectExpr(
        "*", f"{buckets_sql} AS ({', '.join(BUCKET_KEYS)})"
    )


def explode_event_buckets(events: DataFrame, window_steps: int) -> DataFrame:
    """Explode each event into one row per bucket of its before and after windows, each ``window_steps`` long.

    The before window ends just before ``detected_at_step`` and is clipped at step 0. The after window starts at
    ``detected_at_step`` and is marked ``is_after``.
    """
    require_between("window", window_steps, 10, 500)
    bounds_sql = f"""stack(2,
        false, greatest(detected_at_step - {window_steps:d}L, 0), detected_at_step - 1L,
        true, bigint(detected_at_step), detected_at_step + {window_steps:d}L - 1) AS (is_after, first_step, last_step)"""
    block_start = _bucket_start("slot_start")
    return (
        events.selectExpr("*", bounds_sql)
        .filter("first_step <= last_step")
        .selectExpr("*", "explode(sequence(first_step, last_step)) AS slot_start")
        .selectExpr(
            "*",
            f"IF({block_start} >= first_step AND {block_start} + {_STEPS_PER_BUCKET - 1} <= last_step, {_STEPS_PER_BUCKET}, 1) AS slot_steps",
        )
        .filter("pmod(slot_start, slot_steps) = 0")
        .select(*events.columns, "is_after", *BUCKET_KEYS)
    )
