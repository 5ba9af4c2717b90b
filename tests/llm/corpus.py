"""Test data builders for the corpus operators. All texts and vectors are synthetic."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

TEXT_SCHEMA = "doc_id bigint, text string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One",
    "ÄRGER ärger \u00a0 no\u2003break \x1c 😀😀 a\x00b",
    "a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a",
    "  spaced \t out\r\nover   lines \n",
    "x" * 5000,
]

NAN, INFINITY = float("nan"), float("inf")

# Column names that the operators also use, for testing name collisions.
_CONFLICTING_COLUMNS = (
    "block rows score held_out n_tokens path host epoch row node component rank spans secrets "
    "token_ids lang_pred shard copies tokens rules"
)


def generate_text(seed: int, n_words: int, vocab_size: int = 300) -> str:
    """Generate random text with Zipf-distributed word frequencies."""
    weights = [1 / rank for rank in range(1, vocab_size + 1)]
    word_ids = random.Random(seed).choices(range(vocab_size), weights, k=n_words)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of the text with random words replaced or deleted."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "w0", f"new{seed}"])
    return " ".join(words)


def assign_ids(values: list) -> list[tuple]:
    """Return (id, value) rows with unique, unordered ids that may be negative."""
    ids = random.Random(0).sample(range(-50, 3 * len(values)), len(values))
    return list(zip(ids, values))


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    rows = make_df(spark, schema, rows).repartition(3)
    return rows.withColumns(
        {name: F.lit("extra") for name in _CONFLICTING_COLUMNS.split()}
    )


def make_vector_at_cosine(
    centre: np.ndarray, cosine: float, rng: np.random.Generator
) -> list[float]:
    """Return a random unit vector with the given cosine similarity to `centre`."""
    centre = centre / np.linalg.norm(centre)
    orthogonal = rng.standard_normal(len(centre))
    orthogonal -= (orthogonal @ centre) * centre
    return as_floats(
        cosine * centre
        + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    )


def as_floats(vector: np.ndarray) -> list[float]:
    """Return the vector as a list of values rounded to float32 precision."""
    return vector.astype(np.float32).tolist()
