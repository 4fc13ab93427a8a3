"""Test the conversation trie against a dictionary of all prefixes. All chat turns are synthetic."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newslens.llm import centroids
from newslens.llm.prefix_trie import build_prefix_trie
from newslens.llm.queries import trie_report
from newslens.operators import skew
from tests.llm.conversations import (
    group_by_conversation,
    generate_edge_case_turns,
    reference_trie,
    sha256,
    create_turns_df,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, rows


def turn_hashes_by_conversation(turns: list[tuple]) -> dict:
    return group_by_conversation(
        turns, lambda role, text: sha256(f"{len(role.encode())}:{role}:{text}")
    )


@given(
    st.lists(
        st.tuples(
            st.integers(0, 10**6), st.integers(1, 40), st.integers(-(2**50), 2**50)
        )
    )
)
def test_subtree_totals_match_bottom_up_aggregation(nodes):
    parents = np.array(
        [
            max(n - 1 - offset % max_distance, -1)
            for n, (offset, max_distance, _) in enumerate(nodes)
        ]
    )
    values = np.array([(1, value) for _, _, value in nodes], np.int64).reshape(-1, 2)
    expected = values.copy()
    for node in reversed(np.flatnonzero(parents >= 0)):
        expected[parents[node]] += expected[node]
    assert np.array_equal(
        centroids.centroid_subtree_totals(parents.astype(np.int64), values), expected
    )


def test_centroid_decomposition_halves_chain_at_each_level(monkeypatch):
    max_sizes = []
    original_subtree_sizes = centroids._subtree_sizes

    def subtree_sizes_spy(parents):
        sizes = original_subtree_sizes(parents)
        max_sizes.append(sizes.max())
        return sizes

    monkeypatch.setattr(centroids, "_subtree_sizes", subtree_sizes_spy)
    totals = centroids.centroid_subtree_totals(
        np.arange(4095) - 1, np.ones((4095, 1), np.int64)
    )
    assert totals[:, 0].tolist() == list(range(4095, 0, -1))
    assert max_sizes == [2**level - 1 for level in range(12, 0, -1)]


def test_edge_case_turns_match_reference_trie(session):
    turns = generate_edge_case_turns(1)
    turns_df = with_conflicting_columns(
        create_turns_df(session, turns), "node", "depth", "digest", "parent", "tokens"
    )
    conversations_df = create_turns_df(
        session, [(7_000, None, None, None), (None,) * 4, (5, 0, "", "")]
    )
    expected = reference_trie(turn_hashes_by_conversation(turns) | {7_000: []})
    assert_same_rows(trie_report(turns_df, conversations_df), expected)


def test_trees_exceeding_task_size_match_reference_trie(session, monkeypatch):
    monkeypatch.setattr(centroids, "MIN_TASK_NODES", 1)
    monkeypatch.setattr(centroids, "MAX_TASK_NODES", 40)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 5)
    split_calls, original_split = [], centroids._split
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    long_conversation = [(9_999, turn, "user", f"Line {turn}") for turn in range(100)]
    forks = [
        (3_000 * fork, turn, role, text if turn < fork else "Another")
        for fork in (1, 2, 30, 31, 80)
        for _, turn, role, text in long_conversation[: fork + 3]
    ]
    duplicates = [
        (conv_id, 0, "user", "Line 0") for conv_id in range(-9_001, 9_000, 500)
    ]
    turns = long_conversation + forks + duplicates
    assert_same_rows(
        trie_report(create_turns_df(session, turns)),
        reference_trie(turn_hashes_by_conversation(turns)),
    )
    assert len(split_calls) == 2


def test_deduplicates_shared_turns_and_uses_custom_token_count(session):
    system_turn = "system", "Be brief, be kind."
    turns = [
        (1, 0, *system_turn),
        (1, 1, "user", "a"),
        (2, 5, *system_turn),
        (2, 9, "user", "b c"),
    ]
    trie = build_prefix_trie(
        create_turns_df(session, turns), tokens=F.size(F.split("text", " "))
    )
    assert_same_rows(
        trie.texts(), [(1, 1, *system_turn), (1, 2, "user", "a"), (2, 2, "user", "b c")]
    )
    assert rows(trie.nodes.filter("depth = 0").select("n_leaves", "saved_tokens")) == [
        (2, 4)
    ]


@pytest.mark.parametrize("turnless", [[], [4, 2]])
def test_empty_turns_return_at_most_root_node(session, turnless):
    conversations_df = create_turns_df(
        session, [(conv_id, None, None, None) for conv_id in turnless]
    )
    report_df = trie_report(create_turns_df(session, []), conversations_df)
    assert rows(report_df) == (
        [(2, 0, None, 2, 0, 1, 0, sha256("2,4"))] if turnless else []
    )
