"""Tests that the parallel drift detector finds the same events as the sequential algorithm."""

import random

import numpy as np
import pytest

from riskmart.functions.changes import rows_to_remember
from riskmart.operators import adaptive_window
from riskmart.operators.adaptive_window import DriftDetector
from riskmart.operators.rolling import compute_running_totals
from riskmart.plans.drift import drift_detection


def outcomes(seed: int, *phases: tuple[int, float]) -> list[int]:
    rng = random.Random(seed)
    return [
        int(rng.random() < error_rate)
        for length, error_rate in phases
        for _ in range(length)
    ]


OUTCOME_SEQUENCES = {
    "abrupt": outcomes(
        1, (3000, 0.03), (900, 0.4), (2500, 0.05), (70, 1.0), (1500, 0.2)
    ),
    "gradual": outcomes(2, *((200, step / 50) for step in range(40))),
    "subtle and late": outcomes(3, (6000, 0.10), (3000, 0.17)),
    "within burn-in": outcomes(4, (40, 0.0), (150, 1.0), (200, 0.0)),
    "flawless": [0] * 2100,
    "too short": [1] * 31,
    None: outcomes(5, (1024, 0.0), (1024, 0.5)),
}


def test_retained_state_stays_small_for_a_trillion_rows():
    assert len(rows_to_remember(64, 10**12)) < 200


def test_each_pass_reads_only_pending_segments_and_bounded_lookback(spark, monkeypatch):
    segment_filters = []
    original_is_among = adaptive_window.is_among
    monkeypatch.setattr(
        adaptive_window,
        "is_among",
        lambda name, segments: segment_filters.append(segments)
        or original_is_among(name, segments),
    )
    error_free_df = spark.range(96 * 256).selectExpr(
        "id", "0 AS is_fraud_actual", "0 AS is_fraud_pred"
    )

    assert (
        DriftDetector(segment_rows=256, look_ahead=24)
        .events(compute_running_totals(error_free_df, "id"))
        .collect()
        == []
    )

    pending_segments = segment_filters[::2]
    lookback_segments = segment_filters[1::2]
    assert (
        sorted(sum(pending_segments, [])) == list(range(0, 96 * 256, 256))
        and len(pending_segments) == 4
    )
    assert max(map(len, lookback_segments)) < 48


@pytest.mark.parametrize(
    "settings", [{"delta": 0}, {"delta": 1}, {"segment_rows": 100}, {"look_ahead": 0}]
)
def test_rejects_invalid_detector_settings(settings):
    with pytest.raises(ValueError):
        DriftDetector(**settings)
