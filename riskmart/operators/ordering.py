"""Row numbers, running totals and lags over groups too large for one task.

A plain window would sort each whole group in a single task. Here each group is split into ordered
blocks. Every block is summed independently, then offset by the totals of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
)

from riskmart.functions.expressions import group_key, named_columns
from riskmart.operators.joins import fits_broadcast, union_by_name
from riskmart.sources.workspace import materialize

# A 64-bit id splits into 24 bits of span, 24 bits of block and 16 bits within the block, so no window
# partition exceeds 2**16 ids or 2**24 subtotals, regardless of how the ids are distributed.
_ROW_BITS = 16
_BLOCK_BITS = 24
_LAG_CHUNK_ROWS = 1 << 16
_POSITION_COLUMN = "_place"


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by ``within`` and ordered by an integer id. Created by ``order_by_id`` or ``order_by_value``."""

    rows: DataFrame
    id_column: str
    within: Sequence[str] = ()
    then: Sequence[str] = ()
    summed_rows: DataFrame | None = None

    def counted_on(self, equivalent_df: DataFrame) -> OrderedRows:
        """Use a cheaper DataFrame with the same rows for the block totals, such as the input to a one-to-one join."""
        return replace(self, summed_rows=equivalent_df)

    def row_numbers(self, name: str, after: int = 0) -> DataFrame:
        """Add consecutive row numbers within each group, starting at ``after + 1``."""
        return self.running_totals({name: after}, **{name: "1"})

    def running_totals(
        self, initial_values: Mapping[str, int] | None = None, /, **exprs: str
    ) -> DataFrame:
        """Add a column per keyword: the cumulative sum of its non-null integer expression up to and including the
        current row, plus its entry in ``initial_values``, if any.
        """
        block_expr = f"shiftright(bigint({self.id_column}), {_ROW_BITS})"
        partition_keys = {"_block": block_expr} | (
            {"_sequence": group_key(self.within)} if self.within else {}
        )
        window = _cumulative_window_sql(partition_keys, [self.id_column, *self.then])
        local_totals_df = self.rows.select(
            "*", *named_columns(**partition_keys)
        ).selectExpr(
            "*",
            *(
                f"sum({expr}) {window} AS _inside_{name}"
                for name, expr in exprs.items()
            ),
        )
        return local_totals_df.join(
            self._offsets(block_expr, exprs), list(partition_keys)
        ).selectExpr(
            *(
                f"`{column}`"
                for column in self.rows.columns
                if column != _POSITION_COLUMN
            ),
            *(
                f"{(initial_values or {}).get(name, 0):d}L + _before_{name} + _inside_{name} AS {name}"
                for name in exprs
            ),
        )

    def _offsets(self, block_expr: str, exprs: Mapping[str, str]) -> DataFrame:
        """Compute each block's offsets: the totals of all preceding blocks in its group."""

        def build_prefix_sums(
            partition_by: Sequence[str], order_by: str, alias_prefix: str
        ) -> list[str]:
            return [
                f"sum({name}) {_cumulative_window_sql(partition_by, [order_by])} - {name} AS {alias_prefix}{name}"
                for name in exprs
            ]

        source_df = self.summed_rows or self.rows
        blocks_df = (
            source_df.groupBy(
                *named_columns(
                    _key=f"struct({block_expr} AS _block, {group_key(self.within)} AS _sequence)"
                )
            )
            .agg(
                *named_columns(**{name: f"sum({expr})" for name, expr in exprs.items()})
            )
            .selectExpr("_key.*", *exprs)
        )
        if fits_broadcast(source_df):
            # There are no more blocks than rows, so a small input needs no second aggregation level.
            return broadcast(
                blocks_df.selectExpr(
                    "_block",
                    "_sequence",
                    *build_prefix_sums(["_sequence"], "_block", "_before_"),
                )
            )

        # Each span's offset is added as a row with a null block, which sorts first.
        span_keys = ["_sequence", "_span"]
        blocks_df = blocks_df.selectExpr(
            "*", f"shiftright(_block, {_BLOCK_BITS}) AS _span"
        )
        spans_df = blocks_df.groupBy(span_keys).agg(
            *named_columns(**{name: f"sum({name})" for name in exprs})
        )
        span_offsets_df = spans_df.selectExpr(
            *span_keys, *build_prefix_sums(["_sequence"], "_span", "")
        )
        offsets_df = union_by_name(blocks_df, span_offsets_df).selectExpr(
            "_block", "_sequence", *build_prefix_sums(span_keys, "_block", "_before_")
        )
        # The window already partitions and sorts the rows by block, so a sort-merge join shuffles only the offsets.
        return offsets_df.hint("merge")


def _cumulative_window_sql(partition_by: Iterable[str], order_by: Iterable[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"


def order_by_id(
    df: DataFrame, id_column: str, within: Sequence[str] = (), then: Sequence[str] = ()
) -> OrderedRows:
    """Order each ``within`` group by a non-null integer id that is unique or nearly so; ``then`` breaks ties.

    Blocks are derived from the id alone, so nothing is sampled, collected or materialized. The input is read twice
    and must be deterministic.
    """
    return OrderedRows(df, id_column, within, then)


def order_by_value(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> OrderedRows:
    """Order each ``within`` group by any columns that uniquely identify its rows.

    A range sort spreads a large group over many partitions, and its rows get monotonically increasing ids. The range
    boundaries are sampled, so the ids are materialized before use to keep them stable.
    """
    indexed_df = df.orderBy(*within, *order_by).withColumn(
        _POSITION_COLUMN, monotonically_increasing_id()
    )
    return OrderedRows(materialize(indexed_df), _POSITION_COLUMN, within)


def with_lags(
    numbered_df: DataFrame, within: Sequence[str], **lags: tuple[str, int]
) -> DataFrame:
    """Add a column per keyword ``name=(column, n)``: ``column`` lagged by ``n`` rows, or 0 if there is no such row.

    ``numbered_df`` must have a consecutive ``row_no`` in each group. It is processed in fixed-size chunks, each of
    which gets a copy of the preceding rows that the lags need.
    """
    max_lag = max(offset for _, offset in lags.values())
    chunk_expr = f"row_no div {_LAG_CHUNK_ROWS}"
    window = f"OVER (PARTITION BY {', '.join([*within, '_chunk'])} ORDER BY row_no)"
    return (
        numbered_df.selectExpr(
            "*",
            f"explode(sequence({chunk_expr}, (row_no + {max_lag}) div {_LAG_CHUNK_ROWS})) AS _chunk",
        )
        .selectExpr(
            "*",
            *(
                f"lag({column}, {n}, 0) {window} AS {name}"
                for name, (column, n) in lags.items()
            ),
        )
        .filter(f"_chunk = {chunk_expr}")
        .drop("_chunk")
    )


def split_by_id_range(
    df: DataFrame, id_column: str, max_rows: int
) -> Iterator[tuple[DataFrame, int | None]]:
    """Split materialized rows into ascending id ranges of up to about ``max_rows`` rows, each with its upper bound.

    The last range is unbounded and is always yielded, even if it is empty.
    """
    if max_rows < 1:
        raise ValueError("A slice needs at least one row")
    num_ranges = -(-df.count() // max_rows)
    upper_bounds = []
    if num_ranges > 1:
        quantiles = [index / num_ranges for index in range(1, num_ranges)]
        upper_bounds = sorted(
            set(
                df.agg(
                    percentile_approx(id_column, quantiles, 100 * num_ranges)
                ).first()[0]
            )
        )
    remaining_df = df
    for upper_bound in upper_bounds:
        yield remaining_df.filter(col(id_column) <= upper_bound), upper_bound
        remaining_df = df.filter(col(id_column) > upper_bound)
    yield remaining_df, None


def top_ranked(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank_no``. Each task keeps only its local top ``limit`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("rank_no", row_number().over(Window.orderBy(*order_by)))
    )
