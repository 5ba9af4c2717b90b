"""Tests for Arrow batch size limits and memory release in Spark tasks."""

import platform
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from routelake.llm.tasks import (
    SMALL_BATCH_CONF,
    prefer_small_batches,
    slice_text_batches,
)
from tests.support import assert_rows, get_data_dir, collect_sorted_rows

((BATCH_SETTING, BATCH_BYTES),) = SMALL_BATCH_CONF.items()


@pytest.fixture
def session(spark):
    """Yield the Spark session, unsetting the batch size config before and after the test."""
    spark.conf.unset(BATCH_SETTING)
    yield spark
    spark.conf.unset(BATCH_SETTING)


def test_limits_batch_size_without_splitting_oversized_text(session):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [list(map(len, batch["text"].to_pylist()))]}
            )

    short_length = 50_000
    long_length = 3 * int(BATCH_BYTES)
    text_col = F.expr(
        f"repeat('x', if(id = 70, {long_length}, {short_length})) AS text"
    )
    prefer_small_batches(session)
    texts_df = session.range(200, numPartitions=1).select(text_col)
    batches = [
        row.lengths
        for row in texts_df.mapInArrow(
            get_text_lengths, "lengths array<bigint>"
        ).collect()
    ]
    assert sorted(length for batch in batches for length in batch) == [
        short_length
    ] * 199 + [long_length]
    assert all(sum(batch[:-1]) <= int(BATCH_BYTES) for batch in batches)


def test_preserves_explicitly_configured_batch_size(session):
    session.conf.set(BATCH_SETTING, "12345")
    prefer_small_batches(session)
    assert session.conf.get(BATCH_SETTING) == "12345"


def test_pipeline_restores_config_and_output_is_independent_of_batch_size(session):
    rows = collect_sorted_rows(corpus_pipeline.run(session, get_data_dir("sf0.001")))
    assert rows and session.conf.get(BATCH_SETTING, None) is None
    session.conf.set(BATCH_SETTING, "20000")
    assert_rows(corpus_pipeline.run(session, get_data_dir("sf0.001")), rows)


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc can trim its heap"
)
def test_releases_freed_memory_to_os_after_last_slice():
    def get_resident_pages():
        return int(Path("/proc/self/statm").read_text().split()[1])

    list(slice_text_batches(iter([]), 1))
    baseline_pages = get_resident_pages()
    arrays = [np.ones(10_000) for _ in range(1000)]
    allocated_pages = get_resident_pages() - baseline_pages
    # Keep the last array alive so the heap is not trimmed automatically.
    del arrays[:-1]
    list(slice_text_batches(iter([]), 1))
    assert get_resident_pages() - baseline_pages < allocated_pages / 4
