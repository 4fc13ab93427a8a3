"""Tests for patience diff and the removal of aligned lines from later documents."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from newslens.llm import line_dedup, queries
from newslens.llm.line_dedup import patience_matches, remove_aligned_lines
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    write_input_tables,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

LINES = st.lists(st.integers(0, 12), max_size=25)


def text(*lines: object) -> str:
    """Join lines into a document, expanding each integer into a long line seeded by it."""
    return "\n".join(
        generate_text(line, 14) if isinstance(line, int) else line for line in lines
    )


@given(LINES, LINES)
def test_alignment_matches_equal_lines_in_order(a, b):
    matches = patience_matches(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    assert all(i < k and j < l for (i, j), (k, l) in zip(matches, matches[1:]))


@given(st.permutations(range(12)))
def test_unique_lines_align_as_longest_common_subsequence(shuffled):
    lcs_lengths = []
    for idx, line in enumerate(shuffled):
        lcs_lengths.append(
            1
            + max(
                (n for n, x in zip(lcs_lengths, shuffled[:idx]) if x < line), default=0
            )
        )
    assert len(patience_matches(list(range(12)), shuffled)) == max(lcs_lengths)


def test_repeated_lines_align_around_unique_anchors():
    assert patience_matches("x}A}By", "z}}A}Bw") == [(1, 2), (2, 3), (3, 4), (4, 5)]


def test_removes_common_blocks_from_later_document(session):
    long_lines = [f"line {n} of a very long text" for n in range(30_000)]
    cases = [
        (1, text(1, 2, "", "ok", 3, 4, 5), []),
        (2, text(10, 2, "", "ok", 3, 11), [1, 2, 3, 4]),
        (3, text(1, 2, "", "ok", 3, 4, 5), [0, 1, 2, 3, 4, 5, 6]),
        # Two source documents, then a short line, a moved line and a within-document duplicate.
        (4, text(11, 12, 4, 5), [0, 2, 3]),
        (5, text(13, "ok", 14), []),
        (6, text(5, 15, 1, 2), [0, 2, 3]),
        (7, text(16, 17, 16), []),
        (8, None, []),
        (9, "", []),
        (10, "\n" * 50, []),
        (11, "\n" * 50, []),
        (None, text(1, 2), []),
        *[(12, text(20, 1), [1])] * 2,
        (12, text(20, 21), []),
        (13, text(*long_lines), []),
        (14, text("new", *long_lines[5:]), list(range(1, 29_996))),
    ]
    cleaned_df = remove_aligned_lines(documents(session, [case[:2] for case in cases]))
    expected = []
    for doc_id, original, removed in cases:
        lines, removed_indices = [] if original is None else original.split("\n"), set(
            removed
        )
        cleaned_text = "\n".join(
            line for idx, line in enumerate(lines) if idx not in removed_indices
        )
        expected.append(
            (doc_id, None if original is None else cleaned_text, len(lines), removed)
        )
    assert_same_rows(cleaned_df, expected)


def test_lines_too_frequent_for_pairing_are_kept_only_in_first_document(session):
    docs = [(n, text(n, 1_000, "", "Share", 500 + n, "Share")) for n in range(90)]
    docs += [(n, text(2_000, 2_001)) for n in range(100, 150)]
    cleaned_df = remove_aligned_lines(
        with_conflicting_columns(documents(session, docs), "n_lines"), rare_holders=8
    )
    assert_conflicting_columns_preserved(cleaned_df)
    expected = [
        (n, [1, 2, 3] * (n > 0) if n < 100 else [0, 1] * (n > 100)) for n, _ in docs
    ]
    assert_same_rows(cleaned_df.select("doc_id", "removed_lines"), expected)


@pytest.mark.parametrize("holders", [64, 65])
def test_removes_block_that_occurs_twice_in_first_document(session, holders):
    docs = [(1, text("x", 1_000, "y", 1_000, "z"))]
    docs += [(n, text(n, 1_000, 500 + n)) for n in range(2, holders + 1)]
    cleaned_df = remove_aligned_lines(documents(session, docs))
    expected = [(n, [1] * (n > 1)) for n, _ in docs]
    assert_same_rows(cleaned_df.select("doc_id", "removed_lines"), expected)


def test_removes_blocks_in_any_order_only_if_contiguous_in_an_earlier_document(session):
    a, b, c, d = (f"short line {name} of a poem" for name in "abcd")
    blank_lines = [""] * 50_000
    cases = [
        (1, text(1, 2, 3), []),
        (2, text(3, 10, 1, 2), [0, 2, 3]),
        (3, text(11, 2, 12, 2, 13), [1, 3]),
        # These short lines are first adjacent in the second document that contains them.
        (4, text(a, 20, b, 21, c, 22, d), []),
        (5, text(23, a, b, 24), []),
        (6, text(25, a, b, 26), [1, 2]),
        (7, text(27, d, c, 28), []),
        (8, text(30, *blank_lines, 31, 32, 33), []),
        (9, text(32, 33, 34, *blank_lines, 31), [0, 1, *range(3, 50_004)]),
    ]
    cleaned_df = remove_aligned_lines(documents(session, [case[:2] for case in cases]))
    expected = [(doc_id, removed) for doc_id, _, removed in cases]
    assert_same_rows(cleaned_df.select("doc_id", "removed_lines"), expected)


def test_keeps_short_lines_not_previously_adjacent_regardless_of_document_frequency(
    session,
):
    docs = []
    for doc_freq in 64, 65:
        a, b = (f"line {name} of {doc_freq} documents" for name in "ab")
        docs += [
            (1_000 * doc_freq + n, text(a, 100 * doc_freq + n, b))
            for n in range(1, doc_freq)
        ]
        docs.append((1_000 * doc_freq + 999, text(a, b)))
    assert_same_rows(
        remove_aligned_lines(documents(session, docs)).select("doc_id", "text"), docs
    )


def test_keeps_lines_not_aligned_by_patience_diff(session, monkeypatch):
    monkeypatch.setattr(line_dedup, "patience_matches", lambda a, b: [])
    docs = [(n, text(1_000, n // 2)) for n in range(70)]
    assert_same_rows(
        remove_aligned_lines(documents(session, docs)).select("doc_id", "text"), docs
    )


def test_query_matches_brute_force_block_search(session, tmp_path):
    rng = random.Random(5)
    line_pool = [
        f"{n:02}".ljust(rng.choice([2, 9, 20, 39, 40]), "x") for n in range(25)
    ]
    line_pool += ["", "", " "]
    docs = [(n, rng.choices(line_pool, k=rng.randint(1, 16))) for n in range(200)]
    seen_blocks, expected = set(), []
    for doc_id, lines in docs:
        spans = [
            range(start, end) for end in range(len(lines) + 1) for start in range(end)
        ]
        blocks = [(span, tuple(lines[idx] for idx in span)) for span in spans]
        duplicate_spans = [span for span, block in blocks if block in seen_blocks]
        expected.append(
            (doc_id, sorted({idx for span in duplicate_spans for idx in span}))
        )
        seen_blocks |= {
            block
            for _, block in blocks
            if sum(len(line.strip()) for line in block) >= 40
        }
    docs_df = documents(session, [(doc_id, text(*lines)) for doc_id, lines in docs])
    cleaned_df = queries.aligned_line_removal(
        session, write_input_tables(tmp_path, documents=docs_df)
    )
    assert_same_rows(cleaned_df.select("doc_id", "removed_lines"), expected)


def test_empty_input_returns_no_rows(session):
    assert rows(remove_aligned_lines(documents(session, []))) == []
