"""Test the language model against a reference, and the quality filter on held-out documents."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from newslens.llm import quality, queries
from newslens.llm.kneser_ney import END, FALLBACK_DISCOUNTS, START, KneserNey
from newslens.llm.quality import drop_low_quality, score_quality, get_trusted_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    write_input_tables,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts: list[str], order: int) -> None:
        self.order = order
        self.next = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for size in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[size] = FALLBACK_DISCOUNTS
            if all(n[k] for k in range(1, 5)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                self.discounts[size] = (
                    estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS
                )
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.next[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += (
                    count if ngram[1:2] == bytes([START]) else 1
                )
            counts = lower_order_counts

    def grams(self, text: str) -> list[bytes]:
        padded = bytes([START] * (self.order - 1)) + text.encode() + bytes([END])
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        next_counts = self.next.get(ngram[:-1])
        backoff_prob = self.probability(ngram[1:])
        if not next_counts:
            return backoff_prob
        discounts = {
            byte: self.discounts[len(ngram)][min(count, 3) - 1]
            for byte, count in next_counts.items()
        }
        discounted_count = next_counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * backoff_prob) / sum(
            next_counts.values()
        )

    def perplexity(self, text: str) -> float:
        ngram_counts = Counter(self.grams(text))
        neg_log_likelihood = -sum(
            count * math.log(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        return math.exp(neg_log_likelihood / ngram_counts.total())


@pytest.mark.parametrize(("order", "hot_grams"), [(5, 300), (2, 0)])
def test_perplexity_matches_reference_model(session, order, hot_grams):
    training_texts = [
        *(generate_text(n, 60) for n in range(25)),
        generate_text(0, 60),
        *EDGE_CASE_TEXTS[2:6],
    ]
    model = KneserNey.fit(
        documents(session, enumerate([*training_texts, None, ""])), order, hot_grams
    )
    reference = ReferenceKneserNeyModel(training_texts, order)
    assert sum(
        reference.probability(b"tion"[-order + 1 :] + bytes([b])) for b in range(256)
    ) == pytest.approx(1)
    texts = [
        training_texts[0],
        generate_text("new", 80),
        generate_text("long", 50_000),
        *EDGE_CASE_TEXTS,
    ]
    scores_df = model.perplexity(
        with_conflicting_columns(documents(session, enumerate(texts)), "perplexity")
    )
    assert "text" not in scores_df.columns and scores_df.first().rest == "rest"
    assert dict(rows(scores_df.select("doc_id", "perplexity"))) == {
        n: pytest.approx(reference.perplexity(text), rel=1e-5) if text else None
        for n, text in enumerate(texts)
    }


def test_applies_per_language_thresholds_and_handles_edge_cases(session, monkeypatch):
    monkeypatch.setattr(quality, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(3)

    def random_text(alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=600))

    russian_alphabet = "абвгдежзиклмнопрстуфхцчшщ "
    trusted_docs = [(n, generate_text(n, 100), "en") for n in range(60)] + [
        (n, random_text(russian_alphabet), "ru") for n in range(60, 120)
    ]
    cases = [
        (200, generate_text(200, 100), "en", True),
        (201, random_text(russian_alphabet), "ru", True),
        (202, random_text(russian_alphabet), "en", False),
        (203, generate_text(203, 100).upper().replace(" ", "!!! "), "en", False),
        (204, "Zq7.", "en", True),
        (205, generate_text(205, 100), None, True),
        (206, random_text("#$%&*+@"), "unheard of", False),
        (207, None, "en", False),
        (208, "", None, False),
        (None, generate_text(209, 100), "en", True),
        (None, random_text("#$%&*+@"), None, False),
        *[(210, generate_text(210, 100), "en", True)] * 2,
        (210, random_text("#$%&*+@"), "en", False),
    ]
    docs_df = session.createDataFrame(
        [*trusted_docs, *(case[:3] for case in cases)],
        "doc_id long, text string, lang string",
    )
    docs_df = with_conflicting_columns(docs_df, "keep")
    trusted_ids_df = session.range(120).toDF("doc_id")
    filtered_df = drop_low_quality(
        docs_df, trusted_ids_df, quality.QualityConfig(order=3, prior_documents=5)
    )
    assert_conflicting_columns_preserved(filtered_df)
    assert_same_rows(
        filtered_df.select("doc_id", "text", "lang"),
        [*trusted_docs, *(case[:3] for case in cases if case[3])],
    )


def test_rejects_only_empty_texts_without_trusted_documents(session):
    docs_df = documents(session, [(1, "anything"), (2, None)]).withColumn(
        "lang", F.lit("en")
    )
    scores_df = score_quality(docs_df, docs_df.limit(0), quality.QualityConfig(order=2))
    assert_same_rows(
        scores_df.select("doc_id", F.round("perplexity"), "keep"),
        [(1, 256.0, True), (2, None, False)],
    )


def test_empty_input_returns_no_rows(session):
    docs_df = documents(session, []).withColumn("lang", F.lit("en"))
    assert (
        rows(drop_low_quality(docs_df, docs_df, quality.QualityConfig(order=2))) == []
    )


def test_trusts_only_documents_with_all_good_labels(session):
    labels = [
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, None, 0),
        (6, 1, 0),
        (6, 0, 0),
        (1, 1, 0),
    ]
    trusted_ids_df = get_trusted_ids(
        session.createDataFrame(labels, "doc_id long, quality int, toxic int")
    )
    assert_same_rows(trusted_ids_df, [(1,), (2,)])


def test_query_agrees_with_held_out_labels(session, sample_dir, tmp_path):
    docs_df, labels_df = (
        queries.read_input(session, sample_dir, name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    input_dir = write_input_tables(
        tmp_path, documents=docs_df, labels=labels_df.filter(~is_held_out)
    )
    scores_df = queries.perplexity_quality(session, input_dir)
    held_out_by_label = scores_df.join(labels_df.filter(is_held_out), "doc_id").groupBy(
        "quality"
    )
    keep_rates = dict(rows(held_out_by_label.agg(F.avg(F.col("keep").cast("int")))))
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.15
