"""Tests for packet serialisation and the exchange that groups keys across blocks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from routelake.llm import exchange as routing
from routelake.llm.exchange import Tally, run_exchange
from routelake.llm.packets import pack_columns, unpack
from routelake.llm.workspace import store
from tests.support import assert_rows, make_df

_INT64_LISTS = st.lists(st.integers(-(2**63), 2**63 - 1))


@given(_INT64_LISTS, st.lists(st.binary()), st.lists(st.integers(0, 10**6)).map(sorted))
def test_pack_unpack_round_trip(ints, strings, sorted_ints):
    columns = (
        np.array(ints, np.int64),
        pa.array(strings, pa.binary()),
        np.array(sorted_ints, int),
    )
    assert [column.tolist() for column in unpack(pack_columns(*columns))] == [
        ints,
        strings,
        sorted_ints,
    ]


def make_tallies_df(spark, blocks):
    packed = (
        Tally.of(pa.array(keys, pa.large_binary()))[0].packed() for keys in blocks
    )
    return make_df(spark, "block bigint, tally binary", enumerate(packed))


def exchange_totals(tallies_df, n_blocks, materialise=store):
    def get_totals(tally, shard, n_shards):
        return tally.counts, [tally.keys, tally.counts]

    def to_columns(block, totals):
        keys = unpack(block["tally"])[0]
        return [[block["block"]] * len(keys), keys, [] if totals is None else totals]

    responses = run_exchange(tallies_df, n_blocks, get_totals, materialise)
    by_block_df = responses.map(
        tallies_df, to_columns, "block bigint, key binary, total bigint"
    )
    return by_block_df, responses.notes("key binary, total bigint")


@pytest.mark.parametrize("fan_out", [2, 3, 256])
def test_aggregates_each_key_once_and_returns_totals_to_its_blocks(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(routing, "FAN_OUT", fan_out)
    blocks = [
        [b"", b"hot", b"hot", *(b"%d" % (n * n % 97) for n in range(b))]
        for b in range(23)
    ]
    blocks.append([])
    totals = Counter(key for keys in blocks for key in keys)
    by_block_df, totals_df = exchange_totals(
        make_tallies_df(spark, blocks), len(blocks)
    )
    assert_rows(totals_df, totals.items())
    assert_rows(
        by_block_df,
        [(b, k, totals[k]) for b, keys in enumerate(blocks) for k in set(keys)],
    )


def test_packets_per_sender_stay_bounded_with_a_million_shards(spark):
    stored_dfs = []

    def store_and_record(df):
        stored_dfs.append(store(df))
        return stored_dfs[-1]

    keys = [b"%d" % n for n in range(2000)]
    n_blocks = 10**6 * routing.BLOCKS_PER_SHARD
    by_block_df, _ = exchange_totals(
        make_tallies_df(spark, [keys]), n_blocks, store_and_record
    )
    assert_rows(by_block_df, [(0, key, 1) for key in keys])
    for packets_df in stored_dfs:
        sender_counts_df = (
            packets_df.filter("asker IS NOT NULL").groupBy("asker").count()
        )
        assert sender_counts_df.filter(f"count > {routing.FAN_OUT}").isEmpty()
