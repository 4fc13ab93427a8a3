"""Test that records reach their destination with their sender ID over any number of hops."""

import numpy as np
import pyarrow as pa
import pytest

from newslens.llm import blocks, routing
from newslens.llm.routing import Network, unpack_packets
from newslens.llm.substring_dedup import remove_repeated_windows
from newslens.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import test_substring_dedup as windows
from tests.llm import test_suffix_dedup as suffixes
from tests.llm.support import documents
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("count", "hops"),
    [(1, 1), (208, 1), (8_192, 1), (8_193, 2), (25 * 10**6, 2), (10**8, 3)],
)
def test_packets_per_block_are_bounded_by_fan_out_at_any_corpus_size(count, hops):
    network = Network.between(count, 1)
    keys = np.arange(50_000, dtype=np.uint64)
    addresses = np.random.default_rng(0).integers(count, size=len(keys))
    packets = network.send(count - 1, addresses, keys, -addresses)
    assert network.hops == hops and len(packets["address"]) <= routing.FAN_OUT
    records = unpack_packets(pa.table(packets), 1)
    assert (
        sorted(records.keys) == keys.tolist()
        and (records.values[0] == -addresses[records.keys]).all()
    )


def test_multi_hop_routing_delivers_records_exactly_once_with_sender_id(
    session, monkeypatch
):
    monkeypatch.setattr(routing, "FAN_OUT", 3)
    network = Network.between(20, 1)
    all_addresses = np.arange(20)
    extreme_values = np.where(
        all_addresses % 2, np.iinfo(np.int64).max, np.iinfo(np.int64).min
    )
    keys = all_addresses.astype(np.uint64)
    sent_packets = [
        network.send(sender, all_addresses, 100 * sender + keys, extreme_values)
        for sender in range(20)
    ]
    packets_df = session.createDataFrame(pa.concat_tables(map(pa.table, sent_packets)))
    delivered_packets = network.deliver(packets_df).toArrow()
    records = unpack_packets(delivered_packets, 1)
    addresses = np.repeat(
        delivered_packets["address"].to_numpy(), np.diff(records.offsets)
    )
    assert network.hops == 3 and len(set(records.keys)) == len(records.keys) == 400
    assert (records.keys == 100 * records.labels + addresses).all()
    assert (records.values[0] == extreme_values[addresses]).all()


@pytest.fixture
def several_hops(monkeypatch):
    """Reduce the fan-out, block size and shard size so that a small corpus needs multiple hops."""
    monkeypatch.setattr(routing, "FAN_OUT", 3)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(suffixes.suffix_dedup, "SHARD_BYTES", 1_500)


def test_multi_hop_window_removal_matches_brute_force(session, several_hops):
    docs = suffixes.corpus(100)
    cleaned_df = remove_repeated_windows(documents(session, docs), 20)
    assert_same_rows(cleaned_df, windows.brute_force(docs, 20))


@pytest.mark.parametrize("keep_first", [False, True])
def test_multi_hop_byte_removal_matches_brute_force(session, several_hops, keep_first):
    docs = suffixes.corpus(100)
    cleaned_df = remove_repeated_bytes(documents(session, docs), 100, keep_first, False)
    binary_df = cleaned_df.withColumn("text", cleaned_df["text"].cast("binary"))
    assert_same_rows(binary_df, suffixes.brute_force(docs, 100, keep_first))
