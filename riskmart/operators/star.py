"""Join the fact table to its dimensions in the star schema."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from riskmart.functions.calendar import period_number
from riskmart.operators.joins import fits_broadcast, frequent_keys, lookup


def with_type(facts: DataFrame, types: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``type_name``. The default inner join drops facts with an unmatched type key."""
    return lookup(
        facts, types.select("type_key", "type_name"), "type_key", how, row_id="tx_id"
    )


def with_time(facts: DataFrame, times: DataFrame, how: str = "inner") -> DataFrame:
    """Add the time dimension's columns, and derive ``month_number`` from the fact's own ``step_number``."""
    joined = lookup(facts, times, "time_key", how, row_id="tx_id")
    return joined.selectExpr(
        "*", f"{period_number('step_number', 'MONTH')} AS month_number"
    )


def with_origin(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the origin account's ``account_type`` and ``risk_tier``, dropping facts with an unmatched origin key.

    Nothing downstream needs the rows partitioned by origin, so adaptive query execution can split skewed partitions.
    This avoids salting and an extra scan of the facts to detect hot keys.
    """
    origins = accounts.selectExpr(
        "acc_key AS orig_acc_key", "account_type", "risk_tier"
    )
    return facts.join(
        broadcast(origins) if fits_broadcast(origins) else origins.hint("merge"),
        "orig_acc_key",
    )


def with_account_names(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``name_orig`` and ``name_dest``, which are null for unmatched account keys."""
    enriched = facts
    for role in ("orig", "dest"):
        join_key = f"{role}_acc_key"
        names = accounts.selectExpr(
            f"acc_key AS {join_key}", f"account_id AS name_{role}"
        )
        enriched = lookup(
            enriched,
            names,
            join_key,
            "left",
            row_id="tx_id",
            hot=frequent_keys(facts, join_key),
        )
    return enriched


class Selection(NamedTuple):
    """Filter predicates combined with AND: on the time dimension, the type dimension, and any joined column."""

    on_period: tuple[Column, ...] = ()
    on_type: tuple[Column, ...] = ()
    on_rows: tuple[Column, ...] = ()

    def __and__(self, other: "Selection") -> "Selection":
        return Selection(*map(add, self, other))

    def condition(self) -> Column:
        return _all_of(*self.on_period, *self.on_type, *self.on_rows)


@dataclass(frozen=True)
class StarSchema:
    """The input to OLAP reports: facts with their measures, optionally pre-aggregated, and the dimension tables."""

    measured_rows: DataFrame
    times: DataFrame
    types: DataFrame
    accounts: DataFrame | None = None

    def rows(self, *selections: Selection) -> DataFrame:
        """Inner-join the dimensions and return the rows matching any selection, or all rows if none is given.

        Spark does not push a dimension filter down to an unpartitioned fact table. The matching dimension keys are
        therefore collected first and pushed into the scan, where Parquet statistics enable data skipping.
        """
        joined = with_type(with_time(self.measured_rows, self.times), self.types)
        if self.accounts is not None:
            joined = with_origin(joined, self.accounts)
        conditions = [
            _all_of(*self._key_conditions(selection), selection.condition())
            for selection in selections
        ]
        return joined.filter(reduce(or_, conditions)) if conditions else joined

    def _key_conditions(self, selection: Selection) -> Iterator[Column]:
        """Yield foreign key predicates for the selection's dimension filters.

        The keys are safe to collect: a period spans at most a month of steps, and a type name has one key.
        """
        if selection.on_period:
            keys = [
                key
                for (key,) in self.times.filter(_all_of(*selection.on_period))
                .select("time_key")
                .collect()
            ]
            yield col("time_key").between(min(keys), max(keys)) if keys else lit(False)
        if selection.on_type:
            keys = [
                key
                for (key,) in self.types.filter(_all_of(*selection.on_type))
                .select("type_key")
                .collect()
            ]
            yield col("type_key").isin(keys)


def _all_of(*conditions: Column) -> Column:
    return reduce(and_, conditions) if conditions else lit(True)
