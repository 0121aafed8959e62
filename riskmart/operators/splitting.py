"""Split labelled rows chronologically, so that a model is always tested on later steps than it was trained on."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskmart.domain import InsufficientDataError
from riskmart.functions.expressions import double, named_columns
from riskmart.operators.mining_rows import IS_LABELLED
from riskmart.operators.ordering import order_by_id
from riskmart.sources.workspace import materialize

MIN_LABELLED_ROWS = 40
MIN_STEPS = 4

CLASS_COUNTS = {
    "honest": "count_if(is_fraud_actual = 0)",
    "fraud": "count_if(is_fraud_actual = 1)",
}


class ClassCounts(NamedTuple):
    honest: int = 0
    fraud: int = 0

    @property
    def rows(self) -> int:
        return self.honest + self.fraud

    def plus(self, other: "ClassCounts") -> "ClassCounts":
        return ClassCounts(self.honest + other.honest, self.fraud + other.fraud)


class SplitSubset(NamedTuple):
    """Summary of the training or test set; ``first_step`` and ``last_step`` are None if it is empty."""

    counts: ClassCounts
    steps: int
    first_step: int | None
    last_step: int | None


@dataclass(frozen=True)
class TimeSplit:
    """Labelled rows and their train/test split. Both sets are empty if there are fewer than two steps."""

    labelled: DataFrame
    train: SplitSubset
    test: SplitSubset

    @property
    def cutoff_step(self) -> int:
        """The first test step."""
        return self.test.first_step or 0

    def class_weights(self) -> tuple[float, float]:
        """Return balanced (legitimate, fraud) training weights, which give both classes the same total weight."""
        legit_weight, fraud_weight = (
            self.train.counts.rows / (2 * max(class_count, 1))
            for class_count in self.train.counts
        )
        return legit_weight, fraud_weight

    def rows(self) -> DataFrame:
        """Return all labelled rows with ``cutoff_step``, ``side`` and ``class_weight`` (null for test rows)."""
        legit_weight, fraud_weight = map(double, self.class_weights())
        is_train = f"step_number < {self.cutoff_step}"
        return self.labelled.selectExpr(
            "*",
            f"{self.cutoff_step} AS cutoff_step",
            f"IF({is_train}, 'train', 'test') AS side",
            f"IF({is_train}, IF(is_fraud_actual = 1, {fraud_weight}, {legit_weight}), NULL) AS class_weight",
        )

    def train_rows(self) -> DataFrame:
        return self.rows().filter(f"step_number < {self.cutoff_step}")

    def test_rows(self) -> DataFrame:
        return self.rows().filter(f"step_number >= {self.cutoff_step}")

    def require_trainable(self) -> None:
        if self.train.counts.rows + self.test.counts.rows < MIN_LABELLED_ROWS:
            raise InsufficientDataError(
                f"Training needs {MIN_LABELLED_ROWS} labelled rows on more than one step"
            )
        if self.train.steps + self.test.steps < MIN_STEPS:
            raise InsufficientDataError(
                f"Training needs labelled rows on {MIN_STEPS} steps"
            )
        if not all(self.train.counts):
            raise InsufficientDataError(
                "The training steps must hold both fraudulent and honest rows"
            )


def split_by_time(mining_rows: DataFrame, test_fraction: float = 0.25) -> TimeSplit:
    """Hold out the last ``test_fraction`` of the labelled steps as the test set. No step appears in both sets."""
    labelled = mining_rows.filter(IS_LABELLED)
    counts_by_step = materialize(
        labelled.groupBy("step_number").agg(*named_columns(**CLASS_COUNTS))
    )
    step_count = counts_by_step.count()
    if step_count < 2:
        empty_subset = SplitSubset(ClassCounts(), 0, None, None)
        return TimeSplit(labelled.limit(0), empty_subset, empty_subset)

    train_step_count = min(
        max(int(step_count * (1 - test_fraction)), 1), step_count - 1
    )
    subset_stats = (
        order_by_id(counts_by_step, "step_number")
        .row_numbers("place")
        .groupBy(*named_columns(is_test=f"place > {train_step_count}"))
        .agg(
            F.sum("honest"),
            F.sum("fraud"),
            count("*"),
            F.min("step_number"),
            F.max("step_number"),
        )
        .collect()
    )
    train, test = (
        SplitSubset(ClassCounts(legit_count, fraud_count), *step_stats)
        for _, legit_count, fraud_count, *step_stats in sorted(subset_stats)
    )
    return TimeSplit(labelled, train, test)
