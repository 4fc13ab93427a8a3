"""Test that similar word sets share a signature and templated texts do not cause bucket skew."""

import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import permutations

import pytest

from newslens.operators import signatures, similarity
from newslens.operators.similarity import SimilarityCriteria, cluster_similar_sets
from newslens.sources.scratch import materialize
from tests.support import at, rows


def stored(spark, word_sets):
    records = [(n, sorted(words), at()) for n, words in enumerate(word_sets)]
    return materialize(
        spark.createDataFrame(records, "id long, words array<string>, time timestamp")
    )


@pytest.mark.parametrize(
    ("share", "ranked"),
    [("4/5", 1_000), ("4/5", 60), ("4/5", 0), ("9/10", 1_000), ("1/2", 1_000)],
)
def test_similar_sets_of_any_size_share_a_signature(spark, monkeypatch, share, ranked):
    monkeypatch.setattr(signatures, "MAX_RANKED_WORDS", ranked)
    rng = random.Random(1)
    min_similarity = Fraction(share)
    word_sets = []
    for size in range(1, 56):
        base_words = rng.sample(range(150), size)
        for _ in range(12):
            retained_words = rng.sample(base_words, size - rng.randint(0, size // 6))
            added_words = rng.sample(range(400), rng.randint(0, (size + 5) // 8))
            word_sets.append({f"w{n}" for n in retained_words + added_words})
    signatures_by_set = defaultdict(set)
    signatures_df = signatures.generate_signatures(
        stored(spark, word_sets), min_similarity, rare_uses=2
    )
    for set_id, is_probe, signature in rows(signatures_df.drop("time")):
        signatures_by_set[set_id, is_probe].add(signature)
    similar_pairs = [
        (a, b)
        for (a, words_a), (b, words_b) in permutations(enumerate(word_sets), 2)
        if len(words_a) >= len(words_b)
        and len(words_a & words_b) >= min_similarity * len(words_a | words_b)
    ]
    assert len(similar_pairs) > 500
    assert [
        (a, b)
        for a, b in similar_pairs
        if not signatures_by_set[a, True] & signatures_by_set[b, False]
    ] == []


def test_templated_texts_do_not_create_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_CROWDED_PAIRS", 0)
    monkeypatch.setattr(similarity, "_merge_through_crowded_buckets", None)
    # Each text has two unique names, a subject and ten template slot words.
    # Texts on the same subject share at most two slot words.
    word_sets = [
        {
            f"name{n}",
            f"place{n}",
            *(f"subject{n % 10}-{k}" for k in range(6)),
            *(
                f"slot{k}-{(n // 10 + k * (n // 50)) % 5}-{m}"
                for k in range(5)
                for m in range(2)
            ),
        }
        for n in range(250)
    ]
    word_sets.append(word_sets[0] - {"name0"} | {"other"})
    clusters_df = cluster_similar_sets(
        stored(spark, word_sets),
        SimilarityCriteria(Fraction(4, 5), timedelta(hours=48)),
    )
    assert sorted(rows(clusters_df)) == [(0, 0), (250, 0)]
