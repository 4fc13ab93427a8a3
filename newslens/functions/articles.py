"""Column expressions and constants for enriched articles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslens.functions.clock import HOUR, floor_to_period, utc_date
from newslens.functions.columns import ColumnOrName, as_column, is_non_empty

ENGLISH = "en"
UNKNOWN = "unknown"
NEGATIVE, NEUTRAL, POSITIVE = LABELS = ("negative", "neutral", "positive")
NEUTRAL_THRESHOLD = 0.05


def label_sentiment(
    score: ColumnOrName, threshold: float = NEUTRAL_THRESHOLD
) -> Column:
    """Label a score positive if >= `threshold`, negative if <= -`threshold`, else neutral."""
    # Spark orders NaN above every number, so it would otherwise be labelled positive.
    score = F.nanvl(as_column(score), F.lit(0.0))
    return (
        F.when(score >= threshold, POSITIVE)
        .when(score <= -threshold, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def is_english() -> Column:
    """Return whether the detected language is English."""
    return F.col("detected_lang") == ENGLISH


def is_scored() -> Column:
    """Return whether the row is English and has a sentiment score in [-1, 1]."""
    return is_english() & F.col("sentiment_score").between(-1, 1)


def valid_score() -> Column:
    """Return the score if `is_scored`, else null, so that aggregates skip unscored rows."""
    return F.when(is_scored(), F.col("sentiment_score"))


def expected_sentiment_label(threshold: float = NEUTRAL_THRESHOLD) -> Column:
    """Derive the expected sentiment label from the row's language and score."""
    return label_sentiment(F.when(is_english(), F.col("sentiment_score")), threshold)


def is_known(column: ColumnOrName) -> Column:
    """Return whether a source or country value is not null, empty or "unknown"."""
    return is_non_empty(column) & (as_column(column) != UNKNOWN)


def null_if_unknown(column: ColumnOrName) -> Column:
    """Replace empty and "unknown" values with null."""
    return F.when(is_known(column), as_column(column))


def count_label(label: str) -> Column:
    """Return an aggregate, aliased as `label`, that counts rows with that `sentiment` value."""
    return F.count_if(F.col("sentiment") == label).alias(label)


def count_rows(name: str = "articles") -> Column:
    """Return an aggregate that counts all rows."""
    return F.count(F.lit(1)).alias(name)


def event_day(name: str = "day") -> Column:
    """Return the UTC date of `event_time`."""
    return utc_date("event_time").alias(name)


def event_hour(name: str = "hour") -> Column:
    """Return `event_time` truncated to the UTC hour."""
    return floor_to_period("event_time", HOUR).alias(name)
