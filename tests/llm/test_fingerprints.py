"""Test scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from newslens.llm import fingerprints as fp
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows


def shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def test_sketch_keeps_all_hashes_below_threshold(session):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        "a b c d e " * 9,
        "A  b\nc d e " * 9,
    ]
    docs_df = fp.with_sketch(
        with_conflicting_columns(documents(session, enumerate(texts)), "sketch")
    )
    assert_conflicting_columns_preserved(docs_df)
    assert "Python" not in physical_plan(docs_df) and "Arrow" not in physical_plan(
        docs_df
    )
    actual = sorted(
        rows(
            docs_df.select(
                "doc_id", "sketch", fp.sketch("text", 1.0), fp.to_hex("sketch")
            )
        )
    )
    for text, (_, sketch, all_hashes, hex_string) in zip(texts, actual):
        assert len(all_hashes) == len(shingles(text))
        assert sketch == sorted(value for value in all_hashes if value < 2**60)
        assert hex_string == "".join(f"{value:016x}" for value in sketch)
    assert (
        len(actual[-3][1]) == pytest.approx(60_000 / 8, rel=0.05)
        and actual[-2][2] == actual[-1][2]
    )


def test_estimates_containment_for_unequal_lengths_and_merged_sketches(session):
    book = generate_text("book", 50_000)
    unrelated = generate_text("other", 600)
    excerpt = " ".join(book.split()[9_000:9_600])
    texts_df = session.createDataFrame(
        [(book, excerpt, f"{excerpt} {unrelated}", unrelated, None)],
        "a string, b string, c string, d string, e string",
    )
    book, excerpt, half_overlap, unrelated, empty = (F.col(name) for name in "abcde")
    sketches_df = texts_df.select(
        *(fp.sketch(name).alias(name) for name in texts_df.columns)
    )
    estimates_df = sketches_df.select(
        fp.containment(excerpt, book),
        fp.containment(half_overlap, book),
        fp.containment(fp.rescale(half_overlap, 1 / 16), fp.rescale(book, 1 / 16)),
        fp.containment(unrelated, book),
        fp.containment(half_overlap, fp.merge(book, unrelated)),
        fp.estimate_jaccard(excerpt, book),
        fp.estimate_jaccard(empty, book),
        fp.estimate_jaccard(empty, empty),
    )
    assert list(estimates_df.first()) == pytest.approx(
        [1, 0.5, 0.5, 0, 1, 0.012, 0, 1], abs=0.12
    )


def test_computes_containment_against_merged_corpus(session):
    corpus_df = fp.with_sketch(
        documents(session, [(n, generate_text(n, 400)) for n in range(9)] + [(9, None)])
    )
    query_docs = [
        *[(1, generate_text(3, 400))] * 2,
        (2, generate_text("new", 400)),
        (3, None),
        (None, generate_text(4, 300)),
    ]
    result_df = fp.compute_containment(
        fp.with_sketch(documents(session, query_docs)), fp.merge_sketches(corpus_df)
    )
    containment_by_id = dict(rows(result_df.select("doc_id", "containment")))
    assert containment_by_id == {
        1: 1.0,
        2: 0.0,
        3: None,
        None: pytest.approx(1, abs=0.05),
    }


def test_empty_input_returns_no_rows(session):
    docs_df = fp.with_sketch(documents(session, []))
    assert (
        rows(docs_df)
        == rows(fp.compute_containment(docs_df, fp.merge_sketches(docs_df)))
        == []
    )
