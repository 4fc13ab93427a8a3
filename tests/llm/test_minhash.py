"""Test near-duplicate classes against an all-pairs comparison, and MinHash estimate accuracy."""

import random
import string
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newslens.llm import minhash, queries
from newslens.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from newslens.llm.rows import map_batches
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    write_input_tables,
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force(docs: list[tuple], width: int) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in docs]
    component = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        if (
            None not in (a, b)
            and left
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            min_id, max_id = sorted([component[a], component[b]])
            component = {
                key: min_id if value == max_id else value
                for key, value in component.items()
            }
    return [
        (doc_id, len(doc_shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, doc_shingles in shingle_sets
    ]


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("width", [4, 5])
def test_classes_match_all_pairs_comparison(session, monkeypatch, width):
    monkeypatch.setattr(minhash, "TILE_DOCUMENTS", 7 if width == 4 else 256)
    monkeypatch.setattr(minhash, "MAX_BROADCAST_IDS", 0 if width == 4 else 1_000)
    rng = random.Random(width)
    base_text = generate_text("base", 150)
    long_text = generate_text("long", 40_000)
    # Edited copies of one text, some below the similarity threshold, plus copies of those copies.
    texts = [apply_random_edits(base_text, n % 8, rng) for n in range(60)]
    texts += [apply_random_edits(text, 1, rng) for text in texts[:24]]
    texts += [numbered_words(9 * n, 9 * n + 100) for n in range(25)]
    # Pairs with a Jaccard similarity of exactly 0.8 and just below it.
    texts += [numbered_words(1_000, 999 + size + width) for size in (80, 100)]
    texts += [numbered_words(2_000, 1_999 + size + width) for size in (79, 100)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\nwords",
        "É",
        "é",
        long_text,
        long_text[3_000:],
    ]
    ids = rng.sample(range(-999, 999), len(texts))
    docs = [
        *zip(ids, texts),
        (None, base_text),
        *[(1_000, "x y")] * 2,
        (1_000, base_text),
        (1_001, "x y"),
    ]
    classes_df = near_duplicate_classes(
        documents(session, docs), MinHashConfig(shingle_words=width)
    )
    assert_same_rows(classes_df, brute_force(docs, width))


def test_finds_pairs_not_involving_first_bucket_member(session):
    # Use one hash per band. The first document shares the bucket but has no near-duplicate.
    config = MinHashConfig(shingle_words=1, minima=64, band_size=1)
    shared_text = numbered_words(0, 300)
    docs = [
        (0, f"{shared_text} {numbered_words(900, 1_000)}"),
        (1, f"{shared_text} a"),
        (2, f"{shared_text} b"),
    ]
    classes_df = near_duplicate_classes(documents(session, docs), config)
    assert_same_rows(
        classes_df.select("doc_id", "component_id"), [(0, 0), (1, 1), (2, 1)]
    )


def test_large_near_duplicate_cluster_needs_few_comparisons(session, monkeypatch):
    rng = random.Random(0)
    base_text = generate_text("base", 400)
    pair_counts = []
    original_confirmed = minhash._confirmed

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(minhash, "_confirmed", confirmed_spy)
    docs = [(n, apply_random_edits(base_text, 1, rng)) for n in range(1_000)]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(session, docs), "kept", "component_id")
    )
    assert_conflicting_columns_preserved(deduped_df)
    assert rows(deduped_df.select("doc_id", "kept")) == [(0, "kept")] and sum(
        pair_counts
    ) < 10 * len(docs)


@pytest.mark.parametrize("bits", [1, 4])
def test_jaccard_estimate_corrects_for_random_collisions(session, bits):
    config = MinHashConfig(shingle_words=1, minima=2_048, bits=bits)
    docs_df = documents(
        session,
        [(shift, numbered_words(shift, shift + 300)) for shift in (0, 30, 100, 300)],
    )
    signatures_df = map_batches(docs_df, config.sketches, minhash._SKETCH_SCHEMA)
    first_signature = signatures_df.filter("doc_id = 0").select("signature").scalar()
    signatures_df = signatures_df.withColumn("first", first_signature)
    for shift, estimate in rows(
        signatures_df.select(
            "doc_id", config.estimate(F.col("signature"), F.col("first"))
        )
    ):
        assert estimate == pytest.approx((300 - shift) / (300 + shift), abs=0.07)


def test_minhash_values_are_independent_of_batching():
    config = MinHashConfig()
    texts = [generate_text(1, 50_000), "", generate_text(2, 30)]
    batch_minima = config.minima_of(config.shingle_sets(pa.array(texts)))
    for text, minima in zip(texts, batch_minima):
        assert (
            config.minima_of(config.shingle_sets(pa.array([text])))[0] == minima
        ).all()


def test_empty_input_returns_no_rows(session):
    assert rows(near_duplicate_classes(documents(session, []))) == []


def test_query_clusters_templated_pages_with_minimal_tiling(
    session, monkeypatch, tmp_path
):
    monkeypatch.setattr(minhash, "TILE_DOCUMENTS", 16)
    tile_row_counts = []
    original_tiles = minhash._tiles

    def tiles_spy(*args):
        tile_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(minhash, "_tiles", tiles_spy)
    template = generate_text("template", 150)
    docs = [(n, f"{template} {generate_text(n, 50)}") for n in range(300)]
    docs += [(300 + n, f"{docs[7 * n][1]} again") for n in range(10)]
    input_dir = write_input_tables(tmp_path, documents=documents(session, docs))
    assert_same_rows(
        queries.near_duplicate_classes(session, input_dir), brute_force(docs, 4)
    )
    assert tile_row_counts[0] < len(docs) / 10


def test_shuffles_shingles_only_for_groups_with_many_unmatched_documents(
    session, monkeypatch
):
    monkeypatch.setattr(minhash, "TILE_DOCUMENTS", 8)
    shingled_ids = set()
    original_open_members = minhash.open_members

    def open_members_spy(members, *args):
        shingled_ids.update(doc_id for (doc_id,) in rows(members.select("doc_id")))
        return original_open_members(members, *args)

    def generate_group(
        first_id: int, num_distinct: int, num_similar: int
    ) -> list[tuple]:
        """Generate pages from one template. The first matches none, so only tiling finds pairs."""
        template = numbered_words(10 * first_id, 10 * first_id + 300)
        return [
            (
                doc_id,
                " ".join([template, *(f"own{doc_id}-{n}" for n in range(num_words))]),
            )
            for doc_id, num_words in enumerate(
                [100] * num_distinct + [1] * num_similar, first_id
            )
        ]

    monkeypatch.setattr(minhash, "open_members", open_members_spy)
    large_group = generate_group(0, 30, 2)
    small_group = generate_group(100, 2, 2)
    # The near-duplicates exceed the tile size but sort first, leaving only three unmatched pages.
    duplicate_group = [(-doc_id, text) for doc_id, text in generate_group(200, 3, 20)]
    edge_cases = [
        large_group[-1],
        small_group[-1],
        (30, None),
        (102, ""),
        (None, small_group[-1][1]),
        (900, None),
    ]
    docs = [*large_group, *small_group, *duplicate_group, *edge_cases]
    config = MinHashConfig(shingle_words=1, minima=64, band_size=1)
    assert_same_rows(
        near_duplicate_classes(documents(session, docs), config), brute_force(docs, 1)
    )
    assert {30, 31} <= shingled_ids <= {doc_id for doc_id, _ in large_group}
