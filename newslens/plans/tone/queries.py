"""Sentiment queries on English articles: trends, source bias and sentiment drivers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.articles import count_rows
from newslens.functions.clock import utc_date
from newslens.operators import learning, sketches, timeline, tone
from newslens.plans import inputs
from newslens.sources.scratch import scratch_path
from newslens.sources.tables import load_table
from newslens.streaming import live, merges
from newslens.streaming.replay import run_replay, run_replay_with_restart

_TEST_DAYS = 7


def rolling_tone_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's tone with the preceding 24 hours to detect sentiment shifts."""
    return timeline.tone_shifts(inputs.articles(spark, data_dir))


def sentiment_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiment labels under narrower and wider neutral thresholds."""
    return tone.threshold_sweep(inputs.articles(spark, data_dir))


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten positive and top ten negative words by headline count."""
    return tone.top_opinion_words(
        inputs.articles(spark, data_dir), inputs.lexicon(spark, data_dir)
    )


def extreme_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most positive and ten most negative headlines."""
    return tone.extreme_headlines(inputs.articles(spark, data_dir))


def source_tone_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's tone with that of all other sources on the same days."""
    return tone.source_bias(inputs.articles(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per country to show the distribution behind the three labels."""
    return sketches.score_quantiles(inputs.articles(spark, data_dir))


def learn_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word weights from stored scores and flag the words already in the lexicon."""
    weights = learning.learn_word_weights(inputs.articles(spark, data_dir))
    lexicon = load_table(spark, data_dir, "sentiment_lexicon").select("token", "kind")
    in_lexicon = F.col("kind").isNotNull().alias("in_lexicon")
    return weights.join(lexicon, "token", "left").select(
        "token", "titles", in_lexicon, "learned_weight"
    )


def predict_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on stored labels and predict on a holdout of the last seven days."""
    articles = inputs.articles(spark, data_dir)
    last_day = utc_date(timeline.latest(articles, "event_time"))
    is_test = F.datediff(last_day, utc_date("event_time")) < _TEST_DAYS
    labelled = learning.filter_labelled_titles(articles)
    test_df = (
        labelled.filter(is_test)
        .groupBy("title", "sentiment")
        .agg(count_rows("test_rows"))
    )
    return learning.SentimentClassifier(labelled.filter(~is_test)).predict(test_df)


def stream_sliding_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay articles and aggregate volume and tone in one-hour windows sliding by 15 minutes."""
    work_dir = scratch_path(spark, "sliding-tone")
    replay = inputs.build_article_replay(spark, data_dir)
    table = f"{work_dir}/windows"
    run_replay(
        lambda: live.start_sliding_tone(
            replay.stream(), table, f"{work_dir}/checkpoint"
        ),
        replay,
    )
    return live.read_sliding_tone(spark, table)


def stream_source_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay articles, with a restart, and maintain each source's recency-weighted tone."""
    work_dir = scratch_path(spark, "source-tone")
    replay = inputs.build_article_replay(spark, data_dir)
    run_replay_with_restart(
        lambda: merges.start_source_tone(
            replay.stream(), work_dir, f"{work_dir}/checkpoint"
        ),
        replay,
    )
    return merges.read_source_tone(spark, work_dir)


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay articles and return the hours in which a watchlist theme was mostly negative."""
    work_dir = scratch_path(spark, "alerts")
    replay = inputs.build_article_replay(spark, data_dir)
    table = f"{work_dir}/alerts"
    watchlist = inputs.load_watchlist(spark, data_dir)
    run_replay(
        lambda: merges.start_negative_alerts(
            replay.stream(), watchlist, table, f"{work_dir}/checkpoint"
        ),
        replay,
    )
    return merges.read_alerts(spark, table)
