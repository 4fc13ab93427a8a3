"""Test that large-scale operators match reference implementations and balance work across tasks."""

import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from newslens.operators import graph, similarity
from newslens.operators.graph import connected_components, pagerank
from newslens.operators.ordering import with_previous, with_running_total
from newslens.operators.similarity import SimilarityCriteria, cluster_similar_sets
from newslens.operators.skew import (
    build_hot_key_predicate,
    join_with_grid_salting,
    join_skewed,
)
from newslens.operators.themes import Watchlist
from newslens.schemas import WATCH_TERM_SCHEMA
from newslens.sources.scratch import materialize
from tests.support import assert_same_rows, at, exact_pagerank, make_df, rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 30,000 rows, a third with key 0 and another sixth with a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id") % 500)
    value = F.pmod(F.hash("id"), 7).alias("value")
    return materialize(spark.range(30_000).select(key.alias("key"), "id", value))


def reference_components(edges) -> set[frozenset]:
    """Compute the connected components of undirected `edges` without Spark."""
    component_by_node: dict = {}
    for a, b in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(n, {n}) for n in (a, b)), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {frozenset(component) for component in component_by_node.values()}


def group_by_component(components_df) -> set[frozenset]:
    nodes_by_component: dict = {}
    for node, component in rows(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert all(len(set(nodes)) == len(nodes) for nodes in nodes_by_component.values())
    return set(map(frozenset, nodes_by_component.values()))


def test_hot_key_predicate_matches_only_skewed_keys(spark, skewed):
    is_hot = build_hot_key_predicate(skewed, ["key"])
    assert_same_rows(skewed.filter(is_hot).select("key").distinct(), [(0,), (None,)])
    assert build_hot_key_predicate(skewed, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 400).select(
        (F.col("id") - F.col("id") % 2).alias("key"), F.lit("x")
    )
    assert_same_rows(
        join_skewed(skewed, lookup_df, ["key"], how),
        rows(skewed.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = skewed.groupBy("key").count().hint("merge")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = join_skewed(skewed, lookup_df, ["key"]).select(
            F.spark_partition_id(), "key"
        )
        partition_counts = Counter(
            partition_id for partition_id, key in rows(joined_df) if key == 0
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(partition_counts.values()) < 0.5 * partition_counts.total()


def test_grid_salted_join_emits_each_pair_once_and_balances_partitions(
    spark, large_data_paths
):
    base_df = spark.range(120).select(F.least("id", F.lit(40)).alias("key"), "id")
    left_df = base_df.toDF("key", "a")
    right_df = base_df.filter("id != 5").toDF("key", "b")
    joined_df = join_with_grid_salting(left_df, right_df, "key")
    assert_same_rows(joined_df, rows(left_df.join(right_df, "key")))
    partition_counts = Counter(rows(joined_df.select(F.spark_partition_id())))
    assert max(partition_counts.values()) < 0.25 * partition_counts.total()


@pytest.mark.parametrize("keys", [["key"], []])
def test_blockwise_windows_match_native_window_functions(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("id")
    totals_df = with_running_total(skewed, "total", F.col("value"), keys, ["id"])
    assert_same_rows(
        totals_df, rows(skewed.withColumn("total", F.sum("value").over(window)))
    )
    lagged_df = with_previous(skewed, "before", "value", keys, ["id"])
    assert_same_rows(
        lagged_df, rows(skewed.withColumn("before", F.lag("value").over(window)))
    )


def test_watchlist_enforces_byte_limit_when_terms_share_first_word(spark):
    terms_df = make_df(
        spark, [("power", f"wind farm {n}") for n in range(100)], WATCH_TERM_SCHEMA
    )
    with pytest.raises(ValueError, match="over the limit"):
        Watchlist(terms_df, max_bytes=1_000)


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(2)
    chain = [(n, n + 1) for n in range(400)]
    star = [(-1, n) for n in range(1_000, 1_200)]
    random_edges = [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(200)
    ]
    edges = [*chain, *star, *random_edges, *random_edges[:9], (5_000, 5_000)]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert group_by_component(components_df) == reference_components(edges)


@pytest.mark.parametrize(
    "edges",
    [
        [("a", "b", 1)],
        [("a", "b", 1), ("b", "a", 5), ("c", "a", 1), ("c", "d", 3)],
        [(f"n{n}", f"n{n + 1}", 1) for n in range(15)]
        + [(f"m{n}", "n0", 2) for n in range(30)],
    ],
    ids=["one edge", "cycle and dead end", "hub and chain"],
)
def test_pagerank_is_within_tolerance_when_hubs_are_split(spark, edges, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_LANE", 1)
    ranks_df = pagerank(
        spark.createDataFrame(edges, "origin string, target string, weight long")
    )
    assert dict(rows(ranks_df)) == pytest.approx(exact_pagerank(edges), rel=1e-3)


def test_pagerank_raises_if_not_converged(spark):
    chain_df = spark.createDataFrame(
        [(n, n + 1, 1) for n in range(40)], "origin int, target int, weight int"
    )
    with pytest.raises(RuntimeError, match="after 1 passes"):
        pagerank(chain_df, tolerance=1e-12, max_passes=1)


def generate_word_sets(seed: int) -> list[tuple]:
    """Generate near-duplicate word sets of varying sizes, a third derived from one base set."""
    rng = random.Random(seed)

    def mutate_words(words: set) -> list[str]:
        edits = range(rng.randrange(2 + len(words) // 6))
        mutated = words ^ {rng.choice([*sorted(words), *range(100)]) for _ in edits}
        return [f"w{word}" for word in mutated or words]

    sizes = [1, 2, 3, 4, 5, 6, 9, 10, 15, 36, 40, 41, 45, 50, 70]
    base_sets = [set(rng.sample(range(100), size)) for size in sizes * 2]
    sampled_sets = [*rng.choices(base_sets, k=300), *[base_sets[7]] * 150]
    return [
        (n, mutate_words(words), at(hours=12 * rng.randrange(40)))
        for n, words in enumerate(sampled_sets)
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_meet_strangers", None)
    words = F.concat(
        F.lit([f"w{n}" for n in range(12)]), F.array(F.col("id").cast("string"))
    )
    # One near-duplicate per minute for two weeks, then a second cluster after a three-day gap.
    minute = F.col("id") + F.when(F.col("id") >= 20_000, 3 * 24 * 60).otherwise(0)
    near_duplicates_df = spark.range(25_000).select(
        "id", words.alias("words"), F.timestamp_seconds(minute * 60).alias("time")
    )
    clusters_df = cluster_similar_sets(
        materialize(near_duplicates_df),
        SimilarityCriteria(Fraction(4, 5), timedelta(hours=48)),
    )
    assert group_by_component(clusters_df) == {
        frozenset(range(20_000)),
        frozenset(range(20_000, 25_000)),
    }


def test_comparison_count_is_linear_for_dissimilar_clusters_in_one_bucket(
    spark, monkeypatch
):
    size = 2_000
    pair_counts = []
    original_compare = similarity._meet_strangers

    def compare_and_count(*args):
        pairs_df = original_compare(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(similarity, "_meet_strangers", compare_and_count)
    shared_words = [f"shared{n}" for n in range(6)]
    cluster_words = {cluster: [f"{cluster}{n}" for n in range(6)] for cluster in "ab"}
    # Longer texts make cluster-specific words frequent, so both clusters bucket on the shared words.
    word_sets = [
        *(
            [*shared_words, *cluster_words[cluster], f"{cluster}-{n}"]
            for cluster in "ab"
            for n in range(size)
        ),
        *(
            [*cluster_words["a"], *cluster_words["b"], *(f"{n}-{k}" for k in range(12))]
            for n in range(3 * size)
        ),
        # Two sets include words from the other cluster but are not similar enough to join it.
        [*shared_words, *cluster_words["a"], *cluster_words["b"][:2]],
        [*shared_words, *cluster_words["b"], *cluster_words["a"][:2]],
    ]
    word_sets_df = materialize(
        spark.createDataFrame(
            [(n, words, at(hours=0)) for n, words in enumerate(word_sets)],
            "id long, words array<string>, time timestamp",
        )
    )
    clusters_df = cluster_similar_sets(
        word_sets_df, SimilarityCriteria(Fraction(4, 5), timedelta(hours=48))
    )
    assert group_by_component(clusters_df) == {
        frozenset([*range(size), 5 * size]),
        frozenset([*range(size, 2 * size), 5 * size + 1]),
    }
    assert len(pair_counts) == 1 and pair_counts[0] <= 20 * size


@pytest.mark.parametrize(
    ("share", "crowded"), [("4/5", False), ("4/5", True), ("1/2", False), ("1", False)]
)
def test_cluster_similar_sets_matches_brute_force(spark, request, share, crowded):
    if crowded:
        request.getfixturevalue("large_data_paths")
    criteria = SimilarityCriteria(Fraction(share), timedelta(hours=48))
    records = generate_word_sets(seed=3)
    similar_pairs = [
        (id_a, id_b)
        for (id_a, words_a, time_a), (id_b, words_b, time_b) in combinations(records, 2)
        if abs(time_a - time_b) <= criteria.within
        and len(set(words_a) & set(words_b))
        >= criteria.similarity * len({*words_a, *words_b})
    ]
    word_sets_df = materialize(
        spark.createDataFrame(records, "id long, words array<string>, time timestamp")
    )
    assert group_by_component(
        cluster_similar_sets(word_sets_df, criteria)
    ) == reference_components(similar_pairs)
