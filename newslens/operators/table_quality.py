"""Data quality checks and repairs for the enriched table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.articles import (
    LABELS,
    count_rows,
    expected_sentiment_label,
    event_day,
    null_if_unknown,
    is_english,
    is_known,
    valid_score,
)
from newslens.operators.sentiment import Lexicon, score_sentiment
from newslens.schemas import STORED_COLUMNS
from newslens.session import get_shuffle_partitions

EXACT_REPEAT = "exact_repeat"
_COPIES_PER_TASK = 100_000


def row_rules() -> dict[str, Column]:
    """Return the row-level quality rules, mapping each name to its violation predicate."""
    score = F.col("sentiment_score")
    return {
        "bad_label": ~F.col("sentiment").isin(*LABELS),
        "score_out_of_range": ~score.between(-1, 1),
        "english_without_score": is_english() & score.isNull(),
        "foreign_with_score": ~is_english() & score.isNotNull(),
        "label_mismatch": F.col("sentiment") != expected_sentiment_label(),
        "no_content": F.coalesce("title", "source", "source_country").isNull(),
    }


def collapse_duplicates(articles: DataFrame) -> DataFrame:
    """Deduplicate rows, adding `event_date` and the occurrence count `copies`."""
    deduplicated = articles.groupBy(*STORED_COLUMNS).agg(count_rows("copies"))
    return deduplicated.select(*STORED_COLUMNS, event_day("event_date"), "copies")


def find_rule_violations(articles: DataFrame) -> DataFrame:
    """Return each invalid row once per `rule` that it violates."""
    violated_rules = F.array(
        *(F.when(predicate, rule) for rule, predicate in row_rules().items())
    )
    row_violations = articles.select(
        *STORED_COLUMNS, F.explode(violated_rules).alias("rule")
    ).dropna(subset="rule")

    # Expand duplicates back into rows in batches, since a single row may have millions of copies.
    duplicate_count = F.col("copies") - 1
    batches = (
        collapse_duplicates(articles)
        .filter(duplicate_count > 0)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), duplicate_count, F.lit(_COPIES_PER_TASK))),
        )
        .repartition(
            get_shuffle_partitions(articles.sparkSession),
            "event_time",
            "title",
            "first",
        )
    )
    batch_size = F.least(
        duplicate_count - F.col("first") + 1, F.lit(_COPIES_PER_TASK)
    ).cast("int")
    duplicate_rule = F.explode(F.array_repeat(F.lit(EXACT_REPEAT), batch_size)).alias(
        "rule"
    )
    return row_violations.unionByName(batches.select(*STORED_COLUMNS, duplicate_rule))


def summarize_violations(articles: DataFrame, violations: DataFrame) -> DataFrame:
    """Return the violation count and number of rows checked per rule, including passing rules."""
    counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(F.col("rule") == rule).alias("violations"),
        )
        for rule in (*row_rules(), EXACT_REPEAT)
    ]
    per_rule = violations.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
    return per_rule.withColumn("checked", articles.agg(count_rows()).scalar())


def repair(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Fix invalid scores, recompute sentiment labels and drop exact duplicates.

    Valid scores are kept. English rows without one are rescored from the title, treating a null
    title as empty. Rows without content are kept, since each represents a message.
    """
    validated = articles.withColumn("sound_score", valid_score())
    needs_score = is_english() & F.col("sound_score").isNull()
    scored = score_sentiment(
        validated, lexicon, F.when(needs_score, F.coalesce("title", F.lit("")))
    )
    repaired = scored.withColumn(
        "sentiment_score", F.coalesce("sound_score", "sentiment_score")
    )
    return (
        repaired.withColumn("sentiment", expected_sentiment_label())
        .select(*STORED_COLUMNS)
        .distinct()
    )


def infer_source_countries(articles: DataFrame) -> DataFrame:
    """Propose the most frequent known country for each source that has unknown-country rows."""
    counts = (
        articles.filter(is_known("source"))
        .groupBy("source", null_if_unknown("source_country").alias("country"))
        .count()
    )
    has_country = F.col("country").isNotNull()
    known_rows = F.when(has_country, F.col("count")).otherwise(0)
    return (
        counts.groupBy("source")
        .agg(
            F.sum(F.col("count") - known_rows).alias("unknown_rows"),
            F.min_by("country", F.struct(-known_rows, "country")).alias(
                "proposed_country"
            ),
            F.max(known_rows).alias("support"),
            F.sum(known_rows).alias("known_rows"),
        )
        .filter(F.col("unknown_rows") > 0)
    )
