"""Test the bundled models and the detector's confidence threshold."""

import pytest

from newslens.jobs.models import load_detector, train_calibrated_model
from newslens.sources.shipped import generate_inflections, load_bundled_lexicon
from tests.support import rows

OPPOSITE = {"positive": "negative", "negative": "positive"}


def share(flags) -> float:
    flags = list(flags)
    return sum(flags) / len(flags)


def test_bundled_lexicon_generates_inflections_without_duplicates(spark):
    assert {"worries", "worried", "worrying"} <= generate_inflections("worry")
    for word, inflection in (
        ("slam", "slammed"),
        ("crash", "crashes"),
        ("praise", "praising"),
    ):
        assert inflection in generate_inflections(word)
    tokens = [token for token, _, _ in rows(load_bundled_lexicon(spark))]
    assert len(tokens) == len(set(tokens))


def test_confidence_threshold_requires_calibrated_model(spark):
    with pytest.raises(ValueError, match="calibration"):
        load_detector(spark, min_confidence=0.5)
