"""Tests for word hashing and hash factorization."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from routelake.llm.arrays import factorize_hashes
from routelake.llm.words import WordBatch


def test_word_hashes_are_unique_and_independent_of_position_and_case():
    stems = ["a" * length for length in range(80)]
    words = [
        *{
            word
            for s in stems
            for word in (f"{s}a", f"{s}b", f"b{s}", f"{s}\x00", f"{s}é")
        }
    ]
    texts = pa.array([" ".join(words), "\n\t".join(words).replace("a", "A"), *words])
    lowercase_hashes, mixed_case_hashes, single_word_hashes = (
        WordBatch(texts, fold_case=True).hashes.reshape(3, -1).tolist()
    )
    assert lowercase_hashes == mixed_case_hashes == single_word_hashes and len(
        set(single_word_hashes)
    ) == len(words)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)))
def test_factorize_hashes_matches_numpy_unique(values):
    hashes = np.array(values, np.uint64)
    for actual, expected in zip(
        factorize_hashes(hashes), np.unique(hashes, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()
