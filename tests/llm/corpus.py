"""Synthetic documents and DataFrame helpers for the tests."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskmart.sources.workspace import create_small_df

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = [
    *"doc original digest run runs kept text_hash line size label bucket rank part score n_tokens piece_ids".split(),
    *"is_toxic removed_lines component_id stays _salt _place dotted.name".split(),
]


def generate_text(seed: object, n_words: int, alphabet: str = "etaoinshrdlu") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


LONG_TEXT = "\n".join(generate_text(("long", line), 12) for line in range(15_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\n"),
    (4, generate_text("repeated", 40)),
    (4, generate_text("repeated", 40)),
    (5, generate_text("repeated", 40)),
    (None, generate_text("repeated", 40)),
    (None, None),
    (6, generate_text("one of two texts with this id", 30)),
    (6, generate_text("the other", 30)),
    (7, "12345 !?"),
    (-(2**63), "Ünï▁cödé 𝔘 \0 漢字 x"),
    (2**63 - 1, LONG_TEXT),
]


def create_documents_df(spark, rows) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))
