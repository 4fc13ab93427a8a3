"""Test suffix arrays against naive sorting, and repeated-byte removal against brute force."""

import random
from collections import defaultdict
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newslens.llm import suffix_dedup
from newslens.llm.suffix_array import build_lcp_array, build_suffix_array
from newslens.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    nulls_last_key,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"abab" * 9]), max_size=60
).map(b"".join)


@given(REPETITIVE_BYTES | st.binary(max_size=80), st.none() | st.integers(1, 40))
def test_suffix_array_is_sorted_and_lcp_array_is_exact(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert sorted(suffix_array) == list(range(len(text)))
    prefixes = [text[start:][:depth] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert (
        build_lcp_array(data, suffix_array).tolist() == [0, *expected_lcp][: len(text)]
    )


def brute_force(docs: list[tuple], min_length: int, keep_first: bool) -> list[tuple]:
    docs = sorted(docs, key=lambda doc: nulls_last_key(doc[0]))
    texts = [(text or "").encode() for _, text in docs]
    occurrences_by_substring = defaultdict(list)
    for row, text in enumerate(texts):
        for start in range(len(text) - min_length + 1):
            occurrences_by_substring[text[start : start + min_length]].append(
                (row, start)
            )
    removal_masks = [np.zeros(len(text), bool) for text in texts]
    for occurrences in occurrences_by_substring.values():
        for row, start in occurrences[keep_first:] if len(occurrences) > 1 else []:
            removal_masks[row][start : start + min_length] = True
    expected = []
    for (doc_id, original), text, mask in zip(docs, texts, removal_masks):
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), mask.item)
            if is_removed
        ]
        cleaned_bytes = (
            None if original is None else np.frombuffer(text, np.uint8)[~mask].tobytes()
        )
        expected.append(
            (
                doc_id,
                cleaned_bytes,
                len(text),
                [{"start": r[0], "end": r[-1] + 1} for r in runs],
            )
        )
    return expected


def corpus(min_length: int) -> list[tuple]:
    """Build a corpus with a shared passage, exact and edited copies, periodic text and edge cases."""
    rng = random.Random(min_length)
    passage = generate_text("passage", 90)
    long_text = generate_text("long", 9_000)
    boundary_text = "".join(rng.choices("xyz", k=min_length))
    texts = [
        f"{generate_text(n, n % 40)}{passage[n % 7 :]}{generate_text(-n, n % 30)}"
        for n in range(1, 40)
    ]
    texts += [generate_text(f"own {n}", 120) for n in range(40)]
    for text in texts[-12:]:
        edit_pos = rng.randrange(len(text))
        texts += [text, f"{text[:edit_pos]}#{text[edit_pos:]}"]
    texts += [
        long_text,
        f"{long_text[9_000:30_000]} {long_text[200:2_000]}",
        "ab" * 3_000,
        "q" * min_length,
    ]
    texts += [
        "w" * (min_length + 1),
        f"<{boundary_text}>",
        f"[{boundary_text}]",
        f"({boundary_text[1:]})",
        boundary_text[:9],
        boundary_text[9:],
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    return [
        *zip(ids, texts),
        (None, passage),
        (900, None),
        (901, ""),
        *[(902, generate_text(0, 80))] * 2,
    ]


@pytest.mark.parametrize(
    ("length", "keep_first", "shard_bytes"),
    [
        (400, False, 2**18),
        (400, True, 1_500),
        (100, False, 700),
        (100, True, 2**18),
        (12, False, 9_000),
    ],
)
def test_finds_repeats_within_and_across_shards(
    session, monkeypatch, length, keep_first, shard_bytes
):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(suffix_dedup, "RUN_BYTES", shard_bytes // 4)
    docs = corpus(length)
    cleaned_df = remove_repeated_bytes(
        documents(session, docs), length, keep_first, False
    )
    binary_df = cleaned_df.withColumn("text", F.col("text").cast("binary"))
    assert_same_rows(binary_df, brute_force(docs, length, keep_first))


def test_respects_utf8_boundaries_and_preserves_extra_columns(session):
    docs_df = documents(session, [(1, "xé0123456789éx"), (2, "yĩ0123456789èy")])
    cleaned_df = remove_repeated_bytes(with_conflicting_columns(docs_df, "removed"), 10)
    assert_conflicting_columns_preserved(cleaned_df)
    assert_same_rows(
        cleaned_df.select("text", F.size("removed")), [("xx", 1), ("yy", 1)]
    )


def test_empty_input_returns_no_rows(session):
    assert rows(remove_repeated_bytes(documents(session, []))) == []
