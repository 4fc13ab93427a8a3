"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newslens.llm import arrays, jaccard_join, queries
from newslens.llm.jaccard_join import (
    JaccardConfig,
    Tile,
    jaccard_classes,
    jaccard_pairs,
)
from newslens.llm.rows import map_batched_groups
from newslens.llm.shingles import shingle_sets
from newslens.llm.size_bands import SizeBands
from newslens.operators import skew
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    documents,
    reference_clusters,
    reference_similar_pairs,
    reference_shingles,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

RULE = JaccardConfig(3, 90)


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [
            f"w{rng.random()}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_duplicates(
    seed: int, originals: int = 8, each: int = 25
) -> list[tuple]:
    """Generate chains of edited copies, so many pairs fall just above and below any threshold."""
    rng, texts = random.Random(seed), []
    for original_index in range(originals):
        variants = [
            generate_text(
                f"{seed} {original_index}", rng.choice([12, 30, 43, 65, 99, 150])
            )
        ]
        while len(variants) < each:
            variants.append(
                apply_random_edits(rng.choice(variants), rng, rng.randint(0, 2))
            )
        texts += variants
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def make_tile(texts: list[str]) -> Tile:
    sets = shingle_sets(pa.array(texts), RULE.shingle_words)
    return Tile(
        np.concatenate(sets),
        arrays.lengths_to_offsets([len(shingles) for shingles in sets]),
        RULE,
    )


@pytest.fixture
def small_chunks(monkeypatch):
    monkeypatch.setattr(jaccard_join, "CHUNK_WEIGHT", 5 * jaccard_join.SET_WEIGHT)
    monkeypatch.setattr(jaccard_join, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 5)


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_sets_at_threshold_share_screening_key(percent):
    bands = SizeBands(percent)
    rng = np.random.default_rng(percent)
    for overlap in [*range(1, 160), 1_000, 5_000]:
        slack = bands.slack(overlap)
        values = rng.integers(0, 2**64, overlap + slack, np.uint64)
        for left_only_count in {0, slack // 2}:
            pair = [
                np.sort(values[: overlap + left_only_count]),
                np.sort(values[left_only_count:]),
            ]
            keys, (_, split_offset, _) = bands.screening_keys(pair)
            assert set(keys[:split_offset]) & set(keys[split_offset:])


def test_bitmaps_give_tight_upper_bound_on_overlap():
    texts = [text for _, text in generate_near_duplicates(1, originals=2, each=40)]
    tile = make_tile(texts)
    sets = [reference_shingles(text, 3) for text in texts]
    all_rows = np.arange(len(texts))
    relative_errors = []
    for row, shingles in enumerate(sets):
        overlaps = tile.overlaps(row, all_rows)
        assert overlaps.tolist() == [len(shingles & other) for other in sets]
        relative_errors += list(
            (tile.overlap_bounds(row, all_rows) - overlaps) / len(shingles)
        )
    assert min(relative_errors) == 0 and np.median(relative_errors) < 0.1


def test_computes_one_intersection_per_near_duplicate_and_none_for_dissimilar_texts(
    monkeypatch,
):
    original = generate_text("original", 200)
    compared_rows = []
    real_overlaps = Tile.overlaps
    monkeypatch.setattr(
        Tile,
        "overlaps",
        lambda *args: compared_rows.extend(args[2]) or real_overlaps(*args),
    )
    tile = make_tile(
        [f"{original} {n}" for n in range(100)]
        + [generate_text(n, 200) for n in range(50)]
    )
    cluster_ids = np.arange(150)
    for row in range(150):
        list(tile.links(row, np.arange(row + 1, 150), cluster_ids))
    assert sorted(compared_rows) == list(range(1, 100)) and len(set(cluster_ids)) == 51


def test_query_matches_brute_force(session, tmp_path):
    words = [f"w{n}" for n in range(22)]
    threshold_docs = [
        (600, " ".join(words)),
        (601, " ".join(words[:20])),
        (602, " ".join(words[3:])),
    ]
    long_text = generate_text("long", 30_000)
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS * 2, 700),
        (800, "A  b"),
        (801, "a\tB"),
        (802, "É"),
        (803, "é"),
    ]
    docs = (
        generate_near_duplicates(2)
        + threshold_docs
        + edge_cases
        + [(900, long_text), (901, long_text[900:])]
    )
    data_dir = write_input_tables(tmp_path, documents=documents(session, docs))
    clusters = rows(queries.jaccard_classes(session, data_dir))
    assert_same_rows(clusters, reference_clusters(docs, 3, 90))
    assert {(601, 18, 600), (602, 17, 602), (801, 1, 800), (803, 1, 803)} <= set(
        clusters
    )


def test_groups_spanning_many_chunks_stay_connected(session, small_chunks):
    docs = generate_near_duplicates(3, originals=4, each=50)
    docs += [
        (None, docs[0][1]),
        (docs[1][0], docs[60][1]),
        docs[2],
        docs[2],
        (999, None),
    ]
    docs_df = with_conflicting_columns(
        documents(session, docs), "seat", "family", "keys", "digest", "component"
    )
    assert_same_rows(jaccard_classes(docs_df), reference_clusters(docs, 5, 80))


def test_representative_pairs_account_for_all_similar_pairs(session, small_chunks):
    docs = [*generate_near_duplicates(4, originals=5, each=30), (700, None), (701, "")]
    result = jaccard_pairs(documents(session, docs), RULE)
    similar_pairs = reference_similar_pairs(docs, 3, 90)
    min_id_by_shingles = {}
    for doc_id, text in sorted(docs):
        min_id_by_shingles.setdefault(reference_shingles(text, 3) or doc_id, doc_id)
    representative_ids = set(min_id_by_shingles.values())
    assert {row[2] for row in rows(result.members)} == representative_ids
    assert_same_rows(
        result.pairs,
        [pair for pair in similar_pairs if representative_ids.issuperset(pair[:2])],
    )
    counts = Counter(doc_id for pair in similar_pairs for doc_id in pair[:2])
    assert_same_rows(
        result.link_counts(), [(doc_id, counts[doc_id]) for doc_id, _ in docs]
    )


def test_skips_cross_chunk_comparison_for_near_duplicates_and_templated_texts(
    session, small_chunks, monkeypatch
):
    original = generate_text("original", 120)
    template = generate_text("template", 150)
    docs = [(n, f"{original} {n}") for n in range(150)]
    docs += [(n, f"{template} {generate_text(n, 12)}") for n in range(150, 300)]
    calls = []
    real_cross_tiles = jaccard_join._cross_tiles

    def spy_cross_tiles(members_df, size):
        calls.append(members_df.count())
        return real_cross_tiles(members_df, size)

    monkeypatch.setattr(jaccard_join, "_cross_tiles", spy_cross_tiles)
    assert_same_rows(
        jaccard_classes(documents(session, docs), RULE), reference_clusters(docs, 3, 90)
    )
    assert not calls


def test_empty_input_has_no_clusters_and_invalid_config_raises(session):
    assert jaccard_classes(documents(session, [])).isEmpty()
    with pytest.raises(ValueError):
        JaccardConfig(percent=0)


def test_groups_are_not_split_across_arrow_batches(session):
    def count_by_key(table: pa.Table) -> dict:
        counts = table.group_by("key").aggregate([("key", "count")])
        return {"key": counts["key"], "size": counts["key_count"]}

    isolated_session = session.newSession()
    isolated_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    isolated_session.conf.set("spark.sql.shuffle.partitions", 2)
    keyed_df = isolated_session.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    result_df = map_batched_groups(keyed_df, "key", count_by_key, "key long, size long")
    assert_same_rows(result_df, [(key, 2 * key + 1) for key in range(20)])
