"""Grouping headlines into stories, so that trends count events rather than wordings."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.articles import UNKNOWN, count_rows, event_day, null_if_unknown
from newslens.functions.clock import DAY, to_period_index, seconds_between
from newslens.functions.text import words
from newslens.operators.ordering import first_per_key, top_per_group
from newslens.operators.similarity import SimilarityCriteria, cluster_similar_sets
from newslens.operators.skew import join_skewed
from newslens.operators.syndication import with_headline
from newslens.sources.scratch import materialize, release

NEAR_DUPLICATE_CRITERIA = SimilarityCriteria(
    similarity=Fraction(4, 5), within=timedelta(hours=48)
)

# A capitalised run of letters that have case. Scripts without spaces embed names that way too.
_PROPER_NOUN_PATTERN = r"(?<![\p{Lu}\p{Ll}])\p{Lu}[\p{Lu}\p{Ll}]+"
# A name may go unused for this many days within one flare.
_MAX_GAP_DAYS = 1


def story_clusters(
    articles: DataFrame, likeness: SimilarityCriteria = NEAR_DUPLICATE_CRITERIA
) -> DataFrame:
    """Each distinct headline with its story: the earliest one that a chain of links reaches."""
    headlines = materialize(
        with_headline(articles)
        .groupBy("headline")
        .agg(F.min("event_time").alias("first_time"), count_rows())
        .withColumn("id", F.monotonically_increasing_id())
    )
    word_sets = headlines.select(
        "id",
        F.array_distinct(F.split("headline", " ")).alias("words"),
        F.col("first_time").alias("time"),
    )
    groups = cluster_similar_sets(word_sets, likeness).withColumnRenamed("node", "id")
    # An inner join adds this filter and an anti join does not. With it, both read one shuffle.
    headlines = headlines.filter(F.col("id").isNotNull())
    linked = headlines.join(groups, "id")
    stories = linked.groupBy("component").agg(
        F.min_by("headline", F.struct("first_time", "headline")).alias("story"),
        count_rows("story_headlines"),
        F.sum("articles").alias("story_articles"),
    )
    own = "headline", "first_time", "articles"
    told = join_skewed(linked, stories, ["component"], keyed_like=groups)
    alone = headlines.join(groups, "id", "left_anti")
    return told.select(*own, *stories.columns[1:]).union(
        alone.select(*own, "headline", F.lit(1).cast("long"), "articles")
    )


def daily_top_stories(
    articles: DataFrame,
    k: int = 10,
    likeness: SimilarityCriteria = NEAR_DUPLICATE_CRITERIA,
) -> DataFrame:
    """Each day's `k` stories with the most articles that day, in whatever wording."""
    # Most headlines are their own story. The others are stored, so that a hot one's task is split.
    linked = story_clusters(articles, likeness).filter(F.col("story_headlines") > 1)
    retold = materialize(linked.select("headline", "story"))
    source = null_if_unknown("source").alias("source")
    runs = with_headline(articles).select("headline", event_day(), source)
    told = materialize(runs.join(retold, "headline", "left"))
    release(retold)
    told = told.withColumn("story", F.coalesce("story", "headline"))
    days = told.groupBy("day", "story").agg(count_rows())
    top = materialize(top_per_group(days, ["day"], [F.desc("articles"), "story"], k))

    # Distinct counts shuffle every row several times, so only the winners get them.
    is_same_day = F.col("day").eqNullSafe(F.col("told_on"))
    winners = (
        told.withColumnRenamed("day", "told_on").join(top, "story").filter(is_same_day)
    )
    return winners.groupBy("day", "rank", "story", "articles").agg(
        F.count_distinct("headline").alias("headlines"),
        F.count_distinct("source").alias("sources"),
    )


def cross_language_stories(
    articles: DataFrame,
    max_days: int = 4,
    context_days: int = 14,
    min_focus: float = 0.75,
) -> DataFrame:
    """The headlines of events that were reported in several languages, one row for each.

    Names survive translation, so an event is a name that flares up: it is used in several
    languages for at most `max_days` days, and those uses are at least `min_focus` of all its uses
    within `context_days`. Places and common words, which are always around, link nothing.
    A `story` is called after its name and first day. A title of any length takes part, and so
    does one of unknown language, which only does not count as a language.
    """
    headlines = materialize(_extract_headline_names(articles))
    mentions = headlines.select(
        "headline",
        "detected_lang",
        to_period_index("first_time", DAY).alias("day"),
        F.explode("names").alias("name"),
    )
    flares = materialize(
        _detect_mention_bursts(mentions, max_days, context_days, min_focus)
    )
    candidates = join_skewed(mentions.drop("detected_lang"), flares, ["name", "day"])
    # A headline with several flaring names follows the one that reached most languages.
    chosen = first_per_key(candidates, "headline", ("weakness", "name"))
    story = F.concat_ws(
        " ", "name", F.date_from_unix_date(F.col("first_day").cast("int"))
    )
    members = materialize(
        headlines.drop("names").join(
            chosen.select("headline", story.alias("story")), "headline"
        )
    )

    told = _compare_to_first_headline(members)
    stories = told.groupBy("story").agg(
        F.count_distinct(null_if_unknown("lang")).alias("story_languages"),
        count_rows("story_headlines"),
        F.sum("articles").alias("story_articles"),
    )
    multilingual = stories.filter(F.col("story_languages") > 1)
    return join_skewed(told, multilingual, ["story"], keyed_like=members)


def _compare_to_first_headline(members: DataFrame) -> DataFrame:
    """Each headline's language, and its delay after the story's first headline.

    One that mostly repeats the first headline's words is in its language, whatever was detected.
    """
    first = F.min(F.struct("first_time", "headline", "detected_lang")).alias("first")
    compared = join_skewed(members, members.groupBy("story").agg(first), ["story"])
    own = F.split("headline", " ")
    original = F.split("first.headline", " ")
    common = F.array_intersect(own, original)
    together = F.array_union(own, original)
    is_rewording = 2 * F.size(common) > F.size(together)
    lang = F.when(is_rewording, F.col("first.detected_lang")).otherwise(
        F.col("detected_lang")
    )
    return compared.select(
        "story",
        lang.alias("lang"),
        "headline",
        "first_time",
        (seconds_between("first.first_time", "first_time") / 3600).alias(
            "hours_behind"
        ),
        "articles",
        F.col("first.detected_lang").alias("first_lang"),
    )


def _extract_headline_names(articles: DataFrame) -> DataFrame:
    """Each headline in its most often detected language, so one mistake does not make two."""
    versions = (
        articles.withColumn("headline", F.array_join(words("title"), " "))
        .filter(F.col("title").isNotNull())
        .groupBy("headline", "detected_lang")
        .agg(
            count_rows(),
            F.min("event_time").alias("first_time"),
            F.min("title").alias("title"),
        )
    )
    is_unknown = F.col("detected_lang") == UNKNOWN
    most_often = F.struct(is_unknown, -F.col("articles"), "first_time", "detected_lang")
    headlines = versions.groupBy("headline").agg(
        F.min_by("detected_lang", most_often).alias("detected_lang"),
        F.min("first_time").alias("first_time"),
        F.sum("articles").alias("articles"),
        F.min("title").alias("title"),
    )
    names = F.transform(
        F.regexp_extract_all("title", F.lit(_PROPER_NOUN_PATTERN), 0),
        lambda name: F.lower(name),
    )
    return headlines.withColumn("names", F.array_distinct(names)).drop("title")


def _detect_mention_bursts(
    mentions: DataFrame, max_days: int, context_days: int, min_focus: float
) -> DataFrame:
    """(name, day, first_day, weakness) for the days of each flare. A name has one row per day."""
    daily = mentions.groupBy("name", "day").agg(
        count_rows("uses"),
        F.collect_set(null_if_unknown("detected_lang")).alias("languages"),
    )
    calendar = Window.partitionBy("name").orderBy("day")
    pause = F.col("day") - F.lag("day").over(calendar) - 1
    starts = pause.isNull() | (pause > _MAX_GAP_DAYS)
    around = F.sum("uses").over(calendar.rangeBetween(-context_days, context_days))
    marked = daily.withColumns({"starts": starts, "around": around}).withColumn(
        "first_day", F.max(F.when(F.col("starts"), F.col("day"))).over(calendar)
    )
    runs = marked.groupBy("name", "first_day").agg(
        F.collect_list("day").alias("days"),
        F.sum("uses").alias("uses"),
        F.max("around").alias("around"),
        F.size(F.array_distinct(F.flatten(F.collect_list("languages")))).alias(
            "languages"
        ),
    )
    is_flare = (
        (F.col("languages") > 1)
        & (F.array_max("days") - F.col("first_day") < max_days)
        & (F.col("uses") >= min_focus * F.col("around"))
    )
    weakness = F.struct(
        (-F.col("languages")).alias("languages"), (-F.col("uses")).alias("uses")
    )
    return runs.filter(is_flare).select(
        "name", F.explode("days").alias("day"), "first_day", weakness.alias("weakness")
    )
