"""Test the removal of repeated word windows against a brute-force index of all windows."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from newslens.llm import arrays, blocks
from newslens.llm.substring_dedup import remove_repeated_windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    nulls_last_key,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


def brute_force(docs: list[tuple], window_size: int) -> list[tuple]:
    def sliding_windows(words: list[str]) -> list[tuple]:
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    first_seen = {}
    for doc_id, text in sorted(docs, key=lambda doc: nulls_last_key(doc[0])):
        for window in sliding_windows(split_words(text)):
            first_seen.setdefault(window, nulls_last_key(doc_id))
    expected = []
    for doc_id, text in docs:
        words = split_words(text)
        duplicate_starts = [
            i
            for i, window in enumerate(sliding_windows(words))
            if first_seen[window] < nulls_last_key(doc_id)
        ]
        removed_indices = {
            i + offset for i in duplicate_starts for offset in range(window_size)
        }
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        starts, ends = sorted(
            removed_indices - {i + 1 for i in removed_indices}
        ), sorted({i + 1 for i in removed_indices} - removed_indices)
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        expected.append(
            (doc_id, None if text is None else cleaned_text, len(words), spans)
        )
    return expected


@pytest.mark.parametrize("window", [1, 4, 50])
def test_removes_repeated_windows_only_from_later_documents(
    session, monkeypatch, window
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 50_000)
    passage = generate_text("passage", 70)
    long_text = generate_text("long", 30_000)
    texts = [
        f"{generate_text(n, n)}\n{passage.replace(' ', ' \t', n)} {generate_text(-n, 9)}"
        for n in range(1, 30)
    ]
    texts += [generate_text(f"own {n}", 60) for n in range(50)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[70_000:],
        passage.upper(),
        "so " * 200,
        "so " * 49,
    ]
    ids = random.Random(1).sample(range(-(2**62), 2**62, 2**40), len(texts))
    docs = [
        *zip(ids, texts),
        (None, passage),
        *[(7, generate_text("twice", 60))] * 2,
        (7, generate_text("twice", 55)),
    ]
    cleaned_df = remove_repeated_windows(documents(session, docs), window)
    assert_same_rows(cleaned_df, brute_force(docs, window))


def test_preserves_extra_columns_and_overwrites_output_columns(session):
    cleaned_df = remove_repeated_windows(
        with_conflicting_columns(documents(session, [(1, "a b")]), "N_WORDS")
    )
    assert_conflicting_columns_preserved(cleaned_df)
    assert (
        cleaned_df.columns[-2:] == ["n_words", "removed"]
        and cleaned_df.first().n_words == 2
    )


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, ""), (2, " ")]])
def test_preserves_row_count_for_input_without_words(session, docs):
    assert len(rows(remove_repeated_windows(documents(session, docs)))) == len(docs)


@given(st.lists(st.integers(0, 2**64 - 1), min_size=3, max_size=30))
def test_rolling_hashes_match_polynomial_definition(values):
    starts = np.arange(len(values) - 2)
    hashes = arrays.rabin_karp(
        np.array(values, np.uint64), starts, starts + 3, base=1_001
    )
    assert hashes.tolist() == [
        (a + b * 1_001 + c * 1_001**2) % 2**64
        for a, b, c in zip(values, values[1:], values[2:])
    ]


def test_span_hashes_match_only_for_identical_bytes():
    byte_strings = [
        b"a",
        b"a\0",
        b"\0a",
        b"12345678",
        b"123456789",
        b"abcdefgh12345678",
        b"12345678abcdefgh",
    ]
    offsets = arrays.lengths_to_offsets(
        np.array([len(value) for value in byte_strings * 2])
    )
    hashes = arrays.hash_spans(
        np.frombuffer(b"".join(byte_strings * 2), np.uint8), offsets[:-1], offsets[1:]
    )
    assert hashes[:7].tolist() == hashes[7:].tolist() and len(set(hashes.tolist())) == 7
