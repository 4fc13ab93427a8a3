"""Bundled word lists that let the library work without any training data.

The lists are handwritten from general knowledge. Custom samples and lexicons give better results.
"""

import re
from collections.abc import Iterator
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from newslens.schemas import LEXICON_ENTRY_SCHEMA, string_schema
from newslens.sources.lexicon import MODIFIER_ENTRIES
from newslens.sources.tables import create_local_df

# Each sample has about _TEXT_WORDS words, with frequencies proportional to 1 / (rank + _FLATNESS).
_TEXT_WORDS, _FLATNESS = 400, 30


def load_bundled_samples(spark: SparkSession) -> DataFrame:
    """Return (lang, text) samples for 30 languages, with common words at Zipf-like frequencies."""

    def build_sample_text(words: list[str]) -> str:
        weights = [1 / (rank + _FLATNESS) for rank in range(len(words))]
        scale = _TEXT_WORDS / sum(weights)
        counts = (max(round(weight * scale), 1) for weight in weights)
        return "".join(f"{word} " * count for word, count in zip(words, counts))

    samples = [
        (lang, build_sample_text(words))
        for lang, words in _read_sections("common_words.txt")
    ]
    return create_local_df(spark, samples, string_schema("lang", "text"))


def load_bundled_lexicon(spark: SparkSession) -> DataFrame:
    """Return (token, kind, weight) rows for English opinion words, inflections and modifiers."""
    base_valences = {
        word: float(valence)
        for valence, words in _read_sections("opinion_words.txt")
        for word in words
    }
    inflected = {
        form: valence
        for word, valence in base_valences.items()
        for form in generate_inflections(word)
    }
    valences = [
        (word, "valence", valence)
        for word, valence in (inflected | base_valences).items()
    ]
    return create_local_df(spark, [*valences, *MODIFIER_ENTRIES], LEXICON_ENTRY_SCHEMA)


def generate_inflections(word: str) -> set[str]:
    """Generate regular English inflections of `word`. Some are not real words and never match."""
    if re.search("[^aeiou]y$", word):
        return {word[:-1] + suffix for suffix in ("ies", "ied", "ily", "ying")}
    stems = {word.removesuffix("e")}
    if re.search("[^aeiou][aeiou][bdglmnprt]$", word):
        stems.add(word + word[-1])
    plural = word + ("es" if re.search("(s|x|z|ch|sh)$", word) else "s")
    return {
        plural,
        word + "ly",
        *(stem + suffix for stem in stems for suffix in ("ed", "ing")),
    }


def _read_sections(filename: str) -> Iterator[tuple[str, list[str]]]:
    """Parse a bundled word list into (header, words) pairs, one per `[header]` section."""
    text = (resources.files("newslens") / "data" / filename).read_text("utf-8")
    _, *parts = re.split(r"^\[(.+)\]$", text, flags=re.MULTILINE)
    return zip(parts[::2], map(str.split, parts[1::2]))
