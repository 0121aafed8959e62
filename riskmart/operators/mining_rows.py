"""Cleaned, deduplicated facts used as the input to all training and mining."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from riskmart.domain import SIGNATURE_COLUMNS
from riskmart.functions.expressions import is_finite, is_valid_amount, named_columns
from riskmart.functions.features import FEATURES

HAS_VALID_FEATURES = f"{is_valid_amount('amount')} AND {is_finite('orig_balance_delta')} AND {is_finite('dest_balance_delta')}"
IS_MINABLE = f"step_number >= 1 AND {HAS_VALID_FEATURES}"
IS_LABELLED = "is_fraud_actual IN (0, 1)"


def build_mining_rows(typed_facts_df: DataFrame) -> DataFrame:
    """Deduplicate valid facts by signature, keeping the lowest ``tx_id`` and the row count as ``copies``.

    Replayed transactions would otherwise be overweighted in a model. Duplicates are aggregated before the shuffle,
    so even a transaction replayed a billion times does not become a hot key.
    """
    grouped = typed_facts_df.filter(IS_MINABLE).groupBy(*SIGNATURE_COLUMNS)
    return grouped.agg(*named_columns(tx_id="min(tx_id)", copies="count(*)")).select(
        "tx_id", *SIGNATURE_COLUMNS, "copies"
    )


def encode(df: DataFrame) -> DataFrame:
    """Return ``tx_id`` and the eight model features, with lowercase column names."""
    return df.selectExpr(
        "tx_id", *(f"{expr} AS {name.lower()}" for name, expr in FEATURES.items())
    )


def mark_sample(df: DataFrame, sample_size: int, seed: int = 42) -> DataFrame:
    """Add ``in_sample``, true for the ``sample_size`` rows with the lowest ``tx_id`` hashes.

    Distinct ids have distinct hashes, so the sample has exactly that size and does not depend on
    the storage layout. ``df`` is read several times.
    """
    if sample_size < 1:
        raise ValueError("A sample holds at least one row")
    row_count = df.count()
    if row_count <= sample_size:
        return df.withColumn("in_sample", lit(True))

    id_hash = xxhash64(lit(seed), "tx_id")
    # Hashes are uniform, so filtering on an estimated threshold leaves little more than the sample to sort.
    for doublings in range(1, 65):
        threshold = (
            min(2**64 * (sample_size << doublings) // row_count, 2**64 - 1) - 2**63
        )
        lowest_hashes_df = (
            df.select(id_hash.alias("ticket"))
            .filter(col("ticket") <= threshold)
            .orderBy("ticket")
            .limit(sample_size)
        )
        sampled_count, max_hash = lowest_hashes_df.selectExpr(
            "count(*)", "max(ticket)"
        ).first()
        if sampled_count == sample_size:
            break
    return df.withColumn("in_sample", id_hash <= max_hash)
