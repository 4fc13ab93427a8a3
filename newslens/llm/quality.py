"""Document quality filtering by perplexity under a language model trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.kneser_ney import ORDER, KneserNey
from newslens.llm.rows import (
    broadcast_if_small,
    pack_extra_columns,
    unpack_extra_columns,
)
from newslens.sources.scratch import materialize, release

# Broadcast limit for trusted ids. Rejected keys are wider, so their limit is a quarter of this.
MAX_BROADCAST_IDS = 2**22
# Number of histogram bins per unit of log perplexity, used to approximate quantiles.
_HISTOGRAM_RESOLUTION = 1000


@dataclass(frozen=True)
class QualityConfig:
    """Settings for model training and the perplexity threshold.

    One in `folds` of the trusted texts is held out of training. A language's threshold is `margin`
    times the `quantile` of its held-out perplexities. Small samples underestimate a high quantile,
    so if the pooled threshold across all languages is higher, the two are averaged on a log scale,
    with the pooled one weighted as `prior_documents` documents. This shrinkage applies at every
    sample size and diminishes as the sample grows.

    A single unusual name or number can double a short text's perplexity, so `allowance` nats are
    subtracted from each text's total loss, both when estimating the quantile and when filtering.
    If the trusted texts are short, this would make the threshold too low for long texts, so the
    unadjusted median is used as a lower bound.
    """

    order: int = ORDER
    folds: int = 5
    quantile: float = 0.99
    margin: float = 1.1
    prior_documents: int = 100
    allowance: float = 200.0


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the `doc_id`s for which every label has `quality` = 1 and none has `toxic` = 1."""
    is_good = F.col("quality").eqNullSafe(1) & ~F.col("toxic").eqNullSafe(1)
    doc_labels = labels.groupBy("doc_id").agg(F.bool_and(is_good).alias("is_good"))
    return doc_labels.filter("is_good").select("doc_id")


def score_quality(
    docs: DataFrame, trusted_ids: DataFrame, rule: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return (doc_id, lang, text_hash, perplexity, threshold, keep) for every row of `docs`.

    The model is trained on the documents in `trusted_ids`, excluding the held-out fold. Folds are
    assigned by text hash so that duplicates cannot leak across the split. A document is kept if its
    perplexity is at most the threshold for its language and length; a null `lang` is treated as a
    separate language.

    Null or empty texts have no perplexity and are rejected. If there are no held-out documents,
    the threshold is null and all other texts are kept. Rows with a null id are scored but never
    trusted. Duplicate rows are each scored and each count in training. Texts are never truncated.
    Other columns are ignored. Empty input returns an empty result.
    """
    rows = pack_extra_columns(docs, "doc_id", "lang", "text").drop("rest")
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    trusted_ids = materialize(
        pack_extra_columns(trusted_ids, "doc_id").select("doc_id")
    )
    id_lookup = broadcast_if_small(trusted_ids, MAX_BROADCAST_IDS)
    is_held_out = F.pmod("text_hash", F.lit(rule.folds)) == 0
    model = KneserNey.fit(
        rows.filter(~is_held_out).join(id_lookup, "doc_id", "left_semi"), rule.order
    )
    scores = model.perplexity(rows)

    held_out = scores.filter(is_held_out).join(id_lookup, "doc_id", "left_semi")
    allowance_per_byte = rule.allowance / (F.col("n_bytes") + 1)
    log_perplexity = F.log("perplexity")

    def to_bin(value: Column, quantile: float) -> Column:
        bin_index = F.ceil(F.greatest(value, F.lit(0.0)) * _HISTOGRAM_RESOLUTION)
        return F.struct(
            F.lit(float(quantile)).alias("quantile"), bin_index.alias("step")
        )

    bins = F.inline(
        F.array(
            to_bin(log_perplexity - allowance_per_byte, rule.quantile),
            to_bin(log_perplexity, 0.5),
        )
    )
    binned = held_out.filter("perplexity is not null").select("lang", bins)
    histogram = materialize(binned.groupBy("lang", "quantile", "step").count())
    pooled = _compute_thresholds(histogram.withColumn("lang", F.lit("")), rule).first()
    pooled = F.lit(pooled and pooled.threshold).cast("double")
    lang_thresholds = materialize(
        _compute_thresholds(histogram, rule).withColumnRenamed("lang", "of")
    )
    release(trusted_ids, histogram, model.contexts, model.hot_grams)

    lang_weight = F.col("documents") / (F.col("documents") + rule.prior_documents)
    upper_bound = F.greatest("threshold", pooled)
    threshold = upper_bound * F.coalesce(
        F.pow(F.col("threshold") / upper_bound, lang_weight), F.lit(1.0)
    )
    threshold *= F.exp(allowance_per_byte)
    passes_filter = F.coalesce(
        F.col("perplexity") <= threshold, F.col("perplexity").isNotNull()
    )
    return scores.join(
        lang_thresholds, F.col("lang").eqNullSafe(F.col("of")), "left"
    ).select(
        "doc_id",
        "lang",
        "text_hash",
        "perplexity",
        threshold.alias("threshold"),
        passes_filter.alias("keep"),
    )


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, rule: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows of `docs` that pass `score_quality`, preserving all columns."""

    def build_join_key(text_hash: Column) -> Column:
        return F.struct("doc_id", F.xxhash64("lang", text_hash).alias("content"))

    scores = score_quality(docs, trusted_ids, rule)
    rejected_keys = materialize(
        scores.filter("not keep").select(
            build_join_key(F.col("text_hash")).alias("row")
        )
    )
    rows = pack_extra_columns(docs, "doc_id", "lang", "text").withColumn(
        "row", build_join_key(F.xxhash64("text"))
    )
    filtered = rows.join(
        broadcast_if_small(rejected_keys, MAX_BROADCAST_IDS // 4), "row", "left_anti"
    )
    return unpack_extra_columns(filtered.drop("row"), docs)


def _compute_thresholds(histogram: DataFrame, rule: QualityConfig) -> DataFrame:
    """Return (lang, documents, threshold). Each language has at most a few thousand bins."""
    bin_counts = histogram.groupBy("lang", "quantile", "step").agg(
        F.sum("count").alias("count")
    )
    quantile_window = Window.partitionBy("lang", "quantile")
    cumulative = bin_counts.withColumns(
        {
            "documents": F.sum("count").over(quantile_window),
            "so_far": F.sum("count").over(quantile_window.orderBy("step")),
        }
    )
    upper_bins = cumulative.filter(
        F.col("so_far") >= F.col("quantile") * F.col("documents")
    )
    quantile_bins = upper_bins.groupBy("lang", "quantile", "documents").agg(
        F.min("step").alias("step")
    )
    return quantile_bins.groupBy("lang").agg(
        F.min("documents").alias("documents"),
        (F.exp(F.max("step") / _HISTOGRAM_RESOLUTION) * rule.margin).alias("threshold"),
    )
