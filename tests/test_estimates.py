"""Test approximate and ML queries against exact counts, held-out data or synthetic ground truth."""

import bisect
import random
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from newslens.jobs.feed import load_seen_filter, save_seen_filter
from newslens.operators import sketches, stories, timeline, tone
from newslens.operators.learning import SentimentClassifier
from newslens.operators.themes import Watchlist, source_segments
from newslens.plans.catalog import all_queries
from newslens.schemas import WATCH_TERM_SCHEMA
from tests.support import (
    article,
    make_articles_df,
    assert_same_rows,
    at,
    exact_pagerank,
    make_df,
    collect_records,
    rows,
    read_table_records,
    words_of,
)

QUERIES = all_queries()


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def run(spark, data_dir):
    return lambda name: collect_records(QUERIES[name](spark, data_dir))


@pytest.fixture
def history(data_dir):
    return read_table_records(data_dir, "articles_enriched")


def is_known_source(source: str | None) -> bool:
    return source not in (None, "", "unknown")


def is_scored(row: dict) -> bool:
    score = row["sentiment_score"]
    return row["detected_lang"] == "en" and score is not None and -1 <= score <= 1


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    payload = F.format_string('{"article_id":"%d"}', F.col("id") % 90_000)
    messages = spark.range(120_000).select(
        F.col("id").alias("msg_offset"),
        payload.cast("binary").alias("msg_value"),
        F.timestamp_seconds(F.floor(F.col("id") / 60_000) * 86_400).alias(
            "msg_timestamp"
        ),
    )
    baseline, with_duplicates = (
        sorted(
            rows(
                sketches.rolling_distinct(sketches.daily_distinct_sketches(df)).drop(
                    "messages"
                )
            )
        )
        for df in (messages, messages.union(messages).repartition(5))
    )
    assert baseline == with_duplicates
    assert baseline[1][1:] == pytest.approx((60_000, 0, 90_000, 0), rel=0.03)


def test_quantiles_are_within_rank_error(run, history):
    scores = defaultdict(list)
    for row in filter(is_scored, history):
        bisect.insort(scores[row["source_country"]], row["sentiment_score"])
    estimates = run("approx_score_quantiles")
    assert {row["source_country"]: row["scored"] for row in estimates} == {
        country: len(values) for country, values in scores.items()
    }
    for row in estimates:
        values = scores[row["source_country"]]
        for q in sketches.QUANTILES:
            estimate = row[f"p{round(q * 100):02d}"]
            assert bisect.bisect_left(values, estimate) <= (q + 0.001) * len(values) + 1
            assert (
                bisect.bisect_right(values, estimate) >= (q - 0.001) * len(values) - 1
            )


def check_frequent_terms(estimates: list[dict], counts: dict[str, Counter]) -> None:
    reported_terms = {(row["detected_lang"], row["term"]) for row in estimates}
    for lang, word_counts in counts.items():
        total = word_counts.total()
        assert {
            (lang, word) for word, n in word_counts.items() if n >= 0.005 * total
        } <= reported_terms
    for row in estimates:
        word_counts = counts[row["detected_lang"]]
        assert row["total_words"] == word_counts.total()
        assert word_counts[row["term"]] >= 0.003 * word_counts.total()
        assert (
            abs(row["estimate"] - word_counts[row["term"]])
            <= 0.001 * word_counts.total()
        )


def test_frequent_terms(run, history):
    counts = defaultdict(Counter)
    for row in history:
        counts[row["detected_lang"]].update(words_of(row["title"]))
    check_frequent_terms(run("approx_frequent_terms"), counts)


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    samples = np.random.default_rng(0).zipf(1.1, (6_000, 50))
    articles = [article(title=" ".join(map(str, sample))) for sample in samples]
    estimates = collect_records(
        sketches.frequent_terms(make_articles_df(spark, articles))
    )
    check_frequent_terms(estimates, {"en": Counter(map(str, samples.ravel()))})


def test_seen_filter_has_no_false_negatives(run, data_dir):
    seen = {row["url"] for row in read_table_records(data_dir, "seen_urls")}
    entry_counts = Counter(
        row["url"] for row in read_table_records(data_dir, "feed_entries") if row["url"]
    )
    results = run("approx_seen_filter")
    assert {row["url"]: row["entries"] for row in results} == entry_counts
    assert all(row["maybe_seen"] for row in results if row["url"] in seen)


def test_seen_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    def make_urls_df(start: int):
        return spark.range(start, start + 50_000).select(
            F.concat(F.lit("u"), "id").alias("url")
        )

    save_seen_filter(make_urls_df(0).union(make_urls_df(0)), str(tmp_path / "filter"))
    assert (
        sum(file.stat().st_size for file in Path(tmp_path, "filter").iterdir())
        < 3 * 50_000
    )
    bloom_filter = load_seen_filter(spark, str(tmp_path / "filter"))
    assert (
        sketches.probe_bloom_filter(make_urls_df(0), bloom_filter)
        .filter("NOT maybe_seen")
        .isEmpty()
    )
    assert (
        sketches.probe_bloom_filter(make_urls_df(50_000), bloom_filter)
        .filter("maybe_seen")
        .count()
        < 0.015 * 50_000
    )


def test_review_sample_takes_up_to_100_titles_per_stratum(run, history):
    strata = defaultdict(set)
    for row in history:
        if row["title"] is not None:
            strata[row["detected_lang"], row["sentiment"]].add(row["title"])
    sampled = defaultdict(list)
    for row in run("sample_for_review"):
        stratum = row["detected_lang"], row["sentiment"]
        assert row["title"] in strata[stratum] and row["stratum_titles"] == len(
            strata[stratum]
        )
        sampled[stratum].append(row["title"])
    assert {key: len(set(titles)) for key, titles in sampled.items()} == {
        key: min(100, len(titles)) for key, titles in strata.items()
    }


def test_review_sample_is_unbiased_and_ignores_order_and_duplicates(spark):
    articles = [article(title=f"{n:04d}") for n in range(2_000)]
    sampled = rows(tone.review_sample(make_articles_df(spark, articles)))
    assert_same_rows(
        tone.review_sample(
            make_articles_df(spark, articles[::-1] + articles[:50] * 20)
        ),
        sampled,
    )
    assert 30 <= sum(row[2] < "1000" for row in sampled) <= 70


def test_influence_matches_pagerank_over_follower_to_leader_edges(run, history):
    first_published = defaultdict(dict)
    for row in sorted(history, key=lambda row: row["event_time"], reverse=True):
        words = tuple(words_of(row["title"]))
        if len(words) >= 4 and is_known_source(row["source"]):
            first_published[words][row["source"]] = row["event_time"]
    weights = Counter()
    for time_by_source in first_published.values():
        leader = min(
            time_by_source, key=lambda source: (time_by_source[source], source)
        )
        weights.update(
            (source, leader) for source in time_by_source if source != leader
        )
    edges = [(*pair, weight) for pair, weight in weights.items()]

    ranked = run("source_influence")
    assert {r["source"]: r["influence"] for r in ranked} == pytest.approx(
        exact_pagerank(edges), rel=1e-3
    )
    for row in ranked:
        assert row["led"] == sum(w for _, target, w in edges if target == row["source"])
        assert row["followed"] == sum(
            w for origin, _, w in edges if origin == row["source"]
        )


def test_segments_are_converged_kmeans_clusters_of_theme_profiles(
    run, data_dir, history
):
    terms = [
        (t["theme"], words_of(t["term"]))
        for t in read_table_records(data_dir, "watch_terms")
    ]
    theme_vectors = defaultdict(list)
    for row in history:
        title = f" {' '.join(words_of(row['title']))} "
        matched = {
            theme for theme, words in terms if words and f" {' '.join(words)} " in title
        }
        if matched and is_known_source(row["source"]):
            theme_vectors[row["source"]].append(
                [theme in matched for theme in sorted(dict(terms))]
            )
    segments = run("source_segments")
    assert {row["source"]: row["themed_rows"] for row in segments} == {
        source: len(vectors)
        for source, vectors in theme_vectors.items()
        if len(vectors) >= 10
    }
    profiles = np.array(
        [np.mean(theme_vectors[row["source"]], axis=0) for row in segments]
    )
    segment_ids, labels = np.unique(
        [row["segment"] for row in segments], return_inverse=True
    )
    centroids = np.array(
        [profiles[labels == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert set(segment_ids) <= set(range(8))
    assert [row["distance"] for row in segments] == pytest.approx(distances.min(axis=1))
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert (distances.min(axis=1) ** 2).sum() <= 0.7 * total_sum_of_squares
    rerun_segments = {row["source"]: row["segment"] for row in run("source_segments")}
    assert rerun_segments == {row["source"]: row["segment"] for row in segments}


@pytest.mark.parametrize("kinds", [1, 3])
def test_segments_with_fewer_distinct_profiles_than_clusters(spark, kinds):
    watchlist = Watchlist(
        make_df(spark, [(f"theme {n}", f"w{n}") for n in range(3)], WATCH_TERM_SCHEMA)
    )
    articles = [article(source=f"s{n}", title=f"w{n % kinds}") for n in range(12)] * 10
    segments = collect_records(
        source_segments(make_articles_df(spark, articles), watchlist)
    )
    assert len({row["segment"] for row in segments}) == kinds
    assert [row["distance"] for row in segments] == [0.0] * 12


def test_forecast_beats_mean_baseline_on_held_out_week(spark, sample_dir):
    hourly_rows = sorted(rows(QUERIES["forecast_hourly_volume"](spark, sample_dir)))
    times = [
        row["event_time"] for row in read_table_records(sample_dir, "articles_enriched")
    ]
    counts = Counter(time.replace(minute=0, second=0, microsecond=0) for time in times)
    test_hours = [max(counts) - timedelta(hours=lag) for lag in reversed(range(168))]
    assert [row[:2] for row in hourly_rows] == [
        (hour, counts[hour]) for hour in test_hours
    ]
    actual, forecast = np.array([row[1:] for row in hourly_rows]).T
    mean = (len(times) - actual.sum()) / (
        (test_hours[0] - min(counts)) / timedelta(hours=1)
    )
    assert np.abs(actual - forecast).mean() < 0.7 * np.abs(actual - mean).mean()


def test_forecast_ignores_test_week_and_is_zero_without_history(spark):
    def forecast(hours: list[int]) -> list[float]:
        articles_df = make_articles_df(
            spark, [article(event_time=at(hours=hour)) for hour in hours]
        )
        return [row[2] for row in sorted(rows(timeline.forecast_volume(articles_df)))]

    train_hours = [hour for hour in range(336) for _ in range(hour % 24)]
    assert forecast([0, *train_hours, 503]) == forecast(
        [0, *train_hours, *[400] * 500, 503]
    )
    assert forecast([0, 5]) == [0.0] * 168


def test_learned_weights_recover_lexicon(spark, sample_dir):
    lexicon = {
        row["token"]: row for row in read_table_records(sample_dir, "sentiment_lexicon")
    }
    learned = collect_records(QUERIES["learn_sentiment_lexicon"](spark, sample_dir))
    assert all(
        row["in_lexicon"] == (row["token"] in lexicon) and row["titles"] >= 10
        for row in learned
    )
    valence_rows = [
        row for row in learned if lexicon.get(row["token"], {}).get("kind") == "valence"
    ]
    actual, expected = np.array(
        [(r["learned_weight"], lexicon[r["token"]]["weight"]) for r in valence_rows]
    ).T
    assert (
        len(valence_rows) >= 30
        and (np.sign(actual) == np.sign(expected)).mean() >= 0.95
    )
    assert np.corrcoef(actual, expected)[0, 1] >= 0.9


def test_tokens_in_at_least_ten_titles_get_finite_weights(spark, awkward_dir):
    titles = {
        r["title"]
        for r in read_table_records(awkward_dir, "articles_enriched")
        if is_scored(r)
    }
    token_sets = (
        set(map(str.lower, regex.findall(r"[\p{L}']+", title or "")))
        for title in titles
    )
    counts = Counter(token for tokens in token_sets for token in tokens)
    learned = collect_records(QUERIES["learn_sentiment_lexicon"](spark, awkward_dir))
    assert {r["token"]: r["titles"] for r in learned} == {
        t: n for t, n in counts.items() if n >= 10
    }
    assert np.isfinite([row["learned_weight"] for row in learned]).all()


def test_predictions_cover_last_week(run, history, data_dir, sample_dir):
    last_day = max(row["event_time"] for row in history).date()
    expected = Counter(
        (row["title"], row["sentiment"])
        for row in history
        if row["detected_lang"] == "en"
        and row["title"] is not None
        and row["sentiment"] in ("positive", "negative", "neutral")
        and (last_day - row["event_time"].date()).days < 7
    )
    predicted = run("predict_sentiment")
    assert {
        (row["title"], row["sentiment"]): row["test_rows"] for row in predicted
    } == expected
    assert {row["predicted"] for row in predicted} <= {
        "positive",
        "negative",
        "neutral",
    }
    if data_dir == sample_dir:
        assert (
            np.mean([row["predicted"] == row["sentiment"] for row in predicted]) >= 0.85
        )


def test_classifier_trained_on_single_label_predicts_that_label(spark):
    train_rows = [article(title=f"a b {n}", sentiment="negative") for n in range(5)]
    classifier = SentimentClassifier(make_articles_df(spark, train_rows))
    titles = make_articles_df(spark, [article(title="a"), article(title="")]).select(
        "title"
    )
    assert rows(classifier.predict(titles)) == [("a", "negative"), ("", "negative")]


def test_links_languages_by_trending_name_but_not_by_place_or_misdetected_duplicate(
    spark,
):
    def make_article(title: str | None, lang: str, hours: int) -> dict:
        return article(
            title=title, detected_lang=lang, event_time=at(days=10, hours=hours)
        )

    articles = [
        make_article("Zorvak plant closes in Parisol", "en", 0),
        make_article("Zorvak plant closes in Parisol!", "en", 9),
        make_article("fermeture de l'usine Zorvak", "fr", 2),
        make_article("工場Zorvak閉鎖速報", "ja", 30),
        make_article("Zorvak工厂关闭", "zh-cn", 31),
        make_article("Quillon bank raises its dividend", "en", 0),
        make_article("watch: Quillon bank raises its dividend", "nl", 1),
        make_article("Zorvak mentioned by nobody known", "unknown", 1),
        make_article(None, "de", 1),
        *(
            make_article(f"une nuit à Parisol {day}", "fr", 24 * day)
            for day in range(-9, 9, 3)
        ),
    ]
    linked = stories.cross_language_stories(make_articles_df(spark, articles))
    actual = linked.select(
        "story", "lang", "hours_behind", "articles", "first_lang", "story_languages"
    )
    story = "zorvak 2026-03-12"
    assert_same_rows(
        actual,
        [
            (story, "en", 0.0, 2, "en", 4),
            (story, "unknown", 1.0, 1, "en", 4),
            (story, "fr", 2.0, 1, "en", 4),
            (story, "ja", 30.0, 1, "en", 4),
            (story, "zh-cn", 31.0, 1, "en", 4),
        ],
    )


def test_linked_headlines_contain_story_name(run):
    linked = run("cross_language_stories")
    assert len({row["headline"] for row in linked}) == len(linked)
    languages = defaultdict(set)
    for row in linked:
        assert (
            row["story"].split()[0] in row["headline"]
            and 0 <= row["hours_behind"] < 4 * 24
        )
        languages[row["story"]] |= {row["lang"]} - {"unknown"}
    assert all(
        row["story_languages"] == len(languages[row["story"]]) > 1 for row in linked
    )
