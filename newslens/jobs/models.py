"""Train, save and load the models used for enrichment."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators.confidence import Calibration, CautiousDetector, calibrate
from newslens.operators.enrich import Models
from newslens.operators.language import LanguageDetector, fit_language_profiles
from newslens.operators.sentiment import Lexicon
from newslens.schemas import LANGUAGE_PROFILE_SCHEMA
from newslens.sources.lexicon import read_lexicon
from newslens.sources.shipped import load_bundled_lexicon, load_bundled_samples
from newslens.sources.tables import read_table, write_table
from newslens.sources.versions import VersionedJsonStore

_CALIBRATION_SAMPLE_MODULUS = 5


def train_language_model(samples: DataFrame, path: str) -> DataFrame:
    """Fit language profiles on labelled `samples`, save them as a new table and return it."""
    write_table(fit_language_profiles(samples), path)
    return read_table(samples.sparkSession, path, LANGUAGE_PROFILE_SCHEMA)


def train_calibrated_model(samples: DataFrame, path: str) -> Calibration:
    """Fit profiles on about 80% of `samples`, calibrate on the rest and save both to a new path."""
    spark = samples.sparkSession
    is_held_out = F.xxhash64("text") % _CALIBRATION_SAMPLE_MODULUS == 0
    profiles = train_language_model(samples.filter(~is_held_out), path)
    calibration = calibrate(LanguageDetector(profiles), samples.filter(is_held_out))
    _calibration_metadata(path).write(spark, asdict(calibration))
    return calibration


def load_detector(
    spark: SparkSession, path: str | None = None, min_confidence: float | None = None
) -> LanguageDetector | CautiousDetector:
    """Load a language detector from the profiles at `path`, or from the bundled word lists.

    If `min_confidence` is set, predictions below it are labelled "unknown". This requires a
    calibrated model.
    """
    calibration_params = (
        _calibration_metadata(path).read(spark)
        if path and min_confidence is not None
        else None
    )
    if min_confidence is not None and not calibration_params:
        raise ValueError(
            "a confidence threshold needs a model that was trained with calibration"
        )
    if path is None:
        return LanguageDetector(fit_language_profiles(load_bundled_samples(spark)))
    detector = LanguageDetector(read_table(spark, path, LANGUAGE_PROFILE_SCHEMA))
    return (
        CautiousDetector(detector, Calibration(**calibration_params), min_confidence)
        if calibration_params
        else detector
    )


def load_lexicon(spark: SparkSession, path: str | None = None) -> Lexicon:
    """Load the lexicon at `path`, defaulting to the bundled one."""
    return Lexicon(
        load_bundled_lexicon(spark) if path is None else read_lexicon(spark, path)
    )


def load_models(
    spark: SparkSession,
    profiles_path: str | None = None,
    lexicon_path: str | None = None,
    min_confidence: float | None = None,
) -> Models:
    """Load the enrichment models, using the bundled default for any path not provided."""
    return Models(
        load_detector(spark, profiles_path, min_confidence),
        load_lexicon(spark, lexicon_path),
    )


def _calibration_metadata(profiles_path: str) -> VersionedJsonStore:
    return VersionedJsonStore(f"{profiles_path}/_calibration")
