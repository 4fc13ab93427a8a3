"""Train sentiment models on stored scores and labels.

The models are linear and trained with Spark ML. No terms are dropped: feature hashing maps them
to a fixed number of features, which bounds the amount of data sent to tasks.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.articles import (
    LABELS,
    NEUTRAL,
    count_rows,
    is_english,
    is_scored,
)
from newslens.functions.columns import bind_once
from newslens.functions.text import tokens
from newslens.operators.sentiment import CONTRAST_WORD, NORMALISER
from newslens.schemas import DOUBLE, LONG, STRING, struct_schema
from newslens.sources.scratch import materialize, release
from newslens.sources.tables import create_empty_df

NUM_FEATURES = 2**18
MIN_TITLES = 10
# Pseudo-count: weights shrink towards zero as if this many extra titles had shown no effect.
_PRIOR_TITLES = 2.0
# Scores saturate, so they are clipped to this magnitude.
_MAX_ABS_SCORE = 0.95
# The classifier's L2 regularisation strength, before dividing by the number of examples.
_CLASSIFIER_REG_PARAM = 0.2
_MAX_ITERATIONS = 30
_WORD_WEIGHT_SCHEMA = struct_schema(token=STRING, titles=LONG, learned_weight=DOUBLE)
# English negation words. The classifier only marks the tokens after them and learns the effect.
_NEGATION_PATTERN = r"^(no|not|nor|never|without|hardly|cannot|.+n't)$"


def _hash_terms(df: DataFrame, num_features: int) -> DataFrame:
    """Hash the `terms` array into a binary `features` vector."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", binary=True, numFeatures=num_features
    )
    return hashing_tf.transform(df)


def learn_word_weights(
    articles_df: DataFrame,
    min_titles: int = MIN_TITLES,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Return (token, titles, learned_weight) for tokens in at least `min_titles` distinct titles.

    Scores are denormalised to their raw sums and regressed on the titles' hashed tokens. Each
    token's weight is its feature's coefficient, adjusted by the residuals of the titles that
    contain the token. This distinguishes tokens whose hashes collide.
    """
    clipped_score = F.greatest(
        F.lit(-_MAX_ABS_SCORE), F.least("score", F.lit(_MAX_ABS_SCORE))
    )
    scored_df = (
        articles_df.filter(is_scored() & F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.avg("sentiment_score").alias("score"))
        .select(
            F.array_distinct(tokens("title")).alias("terms"),
            (
                clipped_score * F.sqrt(NORMALISER / (1 - clipped_score * clipped_score))
            ).alias("label"),
        )
    )
    examples_df = materialize(_hash_terms(scored_df, num_features))
    num_examples = examples_df.count()
    if not num_examples:
        return create_empty_df(articles_df.sparkSession, _WORD_WEIGHT_SCHEMA)
    regression = LinearRegression(
        solver="l-bfgs", maxIter=_MAX_ITERATIONS, standardization=False, tol=1e-4
    )
    model = regression.setRegParam(_PRIOR_TITLES / num_examples).fit(examples_df)
    residuals_df = (
        model.transform(examples_df)
        .select(F.explode("terms").alias("token"), "label", "prediction")
        .groupBy("token")
        .agg(
            count_rows("titles"),
            F.sum(F.col("label") - F.col("prediction")).alias("unexplained"),
        )
        .filter(F.col("titles") >= min_titles)
    )
    token_predictions_df = model.transform(
        _hash_terms(residuals_df.withColumn("terms", F.array("token")), num_features)
    )
    explained = (F.col("prediction") - model.intercept) * F.col("titles")
    weight = (explained + F.col("unexplained")) / (F.col("titles") + _PRIOR_TITLES)
    return token_predictions_df.select(
        "token", "titles", weight.alias("learned_weight")
    )


def _title_features(title: Column) -> Column:
    """Tokenize the title, prefixing negated tokens and appending prefixed copies of those after "but"."""

    def with_negation(title_tokens: Column) -> Column:
        def mark_negated_tokens(negation_flags: Column) -> Column:
            def mark_token(token: Column, index: Column) -> Column:
                lag_1, lag_2, lag_3 = (
                    F.get(negation_flags, index - offset) for offset in (1, 2, 3)
                )
                return F.when(
                    lag_1 | lag_2 | lag_3, F.concat(F.lit("not "), token)
                ).otherwise(token)

            return F.transform(title_tokens, mark_token)

        return bind_once(
            F.transform(title_tokens, lambda token: token.rlike(_NEGATION_PATTERN)),
            mark_negated_tokens,
        )

    def with_contrast(terms: Column) -> Column:
        contrast_pos = F.array_position(terms, CONTRAST_WORD).cast("int")
        trailing_terms = F.slice(
            terms,
            contrast_pos + 1,
            F.when(contrast_pos > 0, F.size(terms)).otherwise(0),
        )
        return F.concat(
            terms,
            F.transform(trailing_terms, lambda term: F.concat(F.lit("but "), term)),
        )

    return bind_once(bind_once(tokens(title), with_negation), with_contrast)


def filter_labelled_titles(articles_df: DataFrame) -> DataFrame:
    """Keep English articles with a title and a valid sentiment label."""
    return articles_df.filter(
        is_english() & F.col("title").isNotNull() & F.col("sentiment").isin(*LABELS)
    )


class SentimentClassifier:
    """Logistic regression classifier that predicts sentiment from title tokens without a lexicon."""

    def __init__(
        self, training_df: DataFrame, num_features: int = NUM_FEATURES
    ) -> None:
        label = F.array_position(F.lit(list(LABELS)), F.col("sentiment")) - 1.0
        distinct_df = training_df.select("title", "sentiment").distinct()
        tokenized_df = distinct_df.select(
            _title_features(F.col("title")).alias("terms"), label.alias("label")
        )
        examples_df = materialize(_hash_terms(tokenized_df, num_features).drop("terms"))
        self._features, self._model = num_features, None
        if num_examples := examples_df.count():
            regression = LogisticRegression(
                family="multinomial",
                maxIter=_MAX_ITERATIONS,
                standardization=False,
                tol=1e-4,
            )
            self._model = regression.setRegParam(
                _CLASSIFIER_REG_PARAM / num_examples
            ).fit(examples_df)
        release(examples_df)

    def predict(self, titles_df: DataFrame) -> DataFrame:
        """Add a `predicted` label, which is always neutral if the training set was empty."""
        if self._model is None:
            return titles_df.withColumn("predicted", F.lit(NEUTRAL))
        tokenized_df = titles_df.withColumn("terms", _title_features(F.col("title")))
        predictions_df = self._model.transform(
            _hash_terms(tokenized_df, self._features)
        )
        label = F.lit(list(LABELS))[F.col("prediction").cast("int")]
        return predictions_df.select(*titles_df.columns, label.alias("predicted"))
