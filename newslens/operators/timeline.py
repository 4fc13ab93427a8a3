"""Time series analysis of volume and tone: gaps, spikes, shifts and forecasts.

Each job first aggregates to one row per period, so later steps scale with the time range rather
than the number of articles.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.articles import NEGATIVE, count_rows, is_known, valid_score
from newslens.functions.clock import (
    DAY,
    HOUR,
    to_micros,
    to_period_index,
    seconds_between,
    shift_timestamp,
    from_period_index,
)
from newslens.operators.ordering import with_previous
from newslens.sources.scratch import materialize

MIN_GAP = timedelta(minutes=5)
SPIKE_FACTOR, MIN_SPIKE_ARTICLES = 1.5, 10
DAY_HOURS, WEEK_DAYS = 24, 7
WEEK_HOURS = DAY_HOURS * WEEK_DAYS


def latest(df: DataFrame, time_col: str) -> Column:
    """Return the maximum of `time_col` in `df` as a scalar subquery."""
    return df.agg(F.max(time_col)).scalar()


def ingestion_gaps(articles: DataFrame, min_gap: timedelta = MIN_GAP) -> DataFrame:
    """Find gaps longer than `min_gap` between consecutive event times."""
    # A gap over `min_gap` cannot fit within one period, so each period's min and max are enough.
    periods = articles.groupBy(
        to_period_index("event_time", min_gap).alias("period")
    ).agg(F.min("event_time").alias("gap_end"), F.max("event_time").alias("last_time"))
    gaps = with_previous(periods, "gap_start", "last_time", [], ["period"])
    gap_micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.filter(gap_micros > to_micros(min_gap)).select(
        "gap_start",
        "gap_end",
        seconds_between("gap_start", "gap_end").alias("gap_seconds"),
    )


def _aggregate_hourly_with_zero_fill(articles: DataFrame, *aggs: Column) -> DataFrame:
    """Compute `aggs` per hour index `n`, zero-filled from the `first` to the `last` active hour."""
    hour = to_period_index("event_time", HOUR).alias("n")
    active_hours = materialize(articles.groupBy(hour).agg(*aggs))
    bounds = active_hours.agg(F.min("n").alias("first"), F.max("n").alias("last"))
    weeks = bounds.withColumn(
        "n", F.explode(F.sequence("first", "last", F.lit(WEEK_HOURS)))
    )
    week_end = F.least(F.col("n") + WEEK_HOURS - 1, F.col("last"))
    hours = weeks.withColumn("n", F.explode(F.sequence("n", week_end)))
    return hours.join(active_hours, "n", "left").fillna(0)


def _hour_start() -> Column:
    return from_period_index("n", HOUR).alias("hour")


def volume_spikes(
    articles: DataFrame,
    factor: float = SPIKE_FACTOR,
    min_articles: int = MIN_SPIKE_ARTICLES,
) -> DataFrame:
    """Compare each hour's volume with the median for that hour over the previous seven days."""
    hour_window = Window.partitionBy(F.pmod("n", DAY_HOURS)).orderBy("n")
    prior_counts = F.collect_list("articles").over(
        hour_window.rowsBetween(-WEEK_DAYS, -1)
    )
    hours = _aggregate_hourly_with_zero_fill(articles, count_rows()).withColumn(
        "before", F.sort_array(prior_counts)
    )
    baseline = F.col("before")[WEEK_DAYS // 2]
    is_spike = (F.col("articles") >= min_articles) & (
        F.col("articles") > factor * baseline
    )
    return hours.filter(F.size("before") == WEEK_DAYS).select(
        _hour_start(),
        "articles",
        baseline.alias("baseline"),
        is_spike.alias("is_spike"),
    )


def tone_shifts(articles: DataFrame, prior_hours: int = DAY_HOURS) -> DataFrame:
    """Compare each hour's mean score with that of all scored rows in the previous `prior_hours`."""
    hours = _aggregate_hourly_with_zero_fill(
        articles,
        F.count(valid_score()).alias("scored"),
        F.sum(valid_score()).alias("total"),
    )
    # Explode each hour's sums so they count toward that hour and the next `prior_hours` hours.
    exploded = hours.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(prior_hours)))
    )
    is_current = F.col("ahead") == 0

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    means = (
        exploded.withColumn("n", F.col("n") + F.col("ahead"))
        .filter(F.col("n") <= F.col("last"))
        .groupBy(_hour_start())
        .agg(
            sum_if("scored", is_current).alias("scored"),
            F.try_divide(
                sum_if("total", is_current), sum_if("scored", is_current)
            ).alias("mean_score"),
            sum_if("scored", ~is_current).alias("prior_scored"),
            F.try_divide(
                sum_if("total", ~is_current), sum_if("scored", ~is_current)
            ).alias("prior_mean"),
        )
    )
    return means.withColumn("tone_shift", F.col("mean_score") - F.col("prior_mean"))


def forecast_volume(articles: DataFrame, test_hours: int = WEEK_HOURS) -> DataFrame:
    """Forecast the last `test_hours` hours from earlier data and return forecasts with actuals.

    The forecast is an hour-of-day baseline multiplied by a day-of-week factor.
    Both are medians, which makes the forecast robust to past spikes and outages.
    """
    hours = _aggregate_hourly_with_zero_fill(articles, count_rows("actual"))
    hour_of_day = F.pmod("n", DAY_HOURS).alias("of_day")
    weekday = F.floor(F.pmod("n", WEEK_HOURS) / DAY_HOURS).alias("weekday")
    train_df = hours.filter(F.col("n") <= F.col("last") - test_hours).select(
        hour_of_day, weekday, "actual"
    )
    baselines = train_df.groupBy("of_day").agg(F.median("actual").alias("usual"))
    weekday_factors = (
        train_df.join(baselines, "of_day")
        .groupBy("weekday")
        .agg(F.median(F.try_divide("actual", "usual")).alias("factor"))
    )
    last_hour = hours.filter(F.col("n") == F.col("last"))
    test_df = last_hour.select(
        F.explode(F.sequence(F.col("n") - test_hours + 1, "n")).alias("n")
    )
    forecast = F.coalesce("usual", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))
    return (
        test_df.select("n", hour_of_day, weekday)
        .join(hours.select("n", "actual"), "n", "left")
        .join(baselines, "of_day", "left")
        .join(weekday_factors, "weekday", "left")
        .select(
            _hour_start(),
            F.coalesce("actual", F.lit(0)).alias("actual"),
            forecast.alias("forecast"),
        )
    )


def compare_to_previous_period(
    articles: DataFrame, as_of: Column, period: timedelta = DAY
) -> DataFrame:
    """Count total and negative articles per source for the last two periods ending at `as_of`."""
    event_time = F.col("event_time")
    recent = articles.filter(
        (event_time > shift_timestamp(as_of, -2 * period)) & (event_time <= as_of)
    )
    flagged = recent.withColumn(
        "is_current", event_time > shift_timestamp(as_of, -period)
    )
    is_current = F.col("is_current")
    is_negative = F.col("sentiment") == NEGATIVE
    counts = flagged.groupBy("source").agg(
        F.count_if(is_current).alias("articles"),
        F.count_if(~is_current).alias("previous_articles"),
        F.count_if(is_current & is_negative).alias("negative"),
        F.count_if(~is_current & is_negative).alias("previous_negative"),
    )
    return counts.withColumn("growth", F.try_divide("articles", "previous_articles"))


def source_heartbeat(
    articles: DataFrame, as_of: Column, min_articles: int = 20, factor: float = 5.0
) -> DataFrame:
    """Compute the idle time at `as_of` of each source with at least `min_articles` articles.

    `is_quiet` is true when it exceeds `factor` times the source's mean interval between articles.
    """
    sources = (
        articles.filter(is_known("source") & (F.col("event_time") <= as_of))
        .groupBy("source")
        .agg(
            count_rows(),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last_time"),
        )
        .filter(F.col("articles") >= max(min_articles, 2))
    )
    mean_interval = seconds_between("first", "last_time") / (F.col("articles") - 1)
    activity = sources.select(
        "source",
        "articles",
        "last_time",
        mean_interval.alias("usual_seconds"),
        seconds_between("last_time", as_of).alias("silent_seconds"),
    )
    return activity.withColumn(
        "is_quiet", F.col("silent_seconds") > factor * F.col("usual_seconds")
    )
