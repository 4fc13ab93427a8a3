"""Tokenization and phrase matching.

A word is a maximal run of Unicode letters and decimal digits, lowercased. A token, the unit used
for sentiment scoring, is a maximal run of letters and ASCII apostrophes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslens.functions.columns import ColumnOrName, as_column, bind_once

MIN_HEADLINE_WORDS = 4
_WORD_PATTERN = r"\p{javaLetterOrDigit}+"
_TOKEN_PATTERN = r"[\p{javaLetter}']+"


def analysis_text(title: ColumnOrName, text: ColumnOrName) -> Column:
    """Join title and text with a space, skipping nulls; empty if both are null."""
    return F.concat_ws(" ", title, text)


def has_letter(text: ColumnOrName) -> Column:
    """Return whether `text` contains a Unicode letter; false for null input."""
    return F.coalesce(as_column(text).rlike(r"\p{L}"), F.lit(False))


def _extract_matches(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_lowercase_matches(text: ColumnOrName, pattern: str) -> Column:
    # Lowercasing before extraction is faster and equivalent except for two letters: U+0130 gains a
    # combining mark, and the lowercase form of U+03A3 depends on the characters that follow it.
    text = as_column(text)
    extracted_first = F.split(
        F.lower(F.array_join(_extract_matches(text, pattern), " ")), " "
    )
    has_special_casing = text.contains("İ") | text.contains("Σ")
    return F.when(has_special_casing, extracted_first).otherwise(
        _extract_matches(F.lower(text), pattern)
    )


def words(text: ColumnOrName) -> Column:
    """Return the words of `text` in order; null for null input."""
    return _extract_lowercase_matches(text, _WORD_PATTERN)


def distinct_words(text: ColumnOrName) -> Column:
    """Return the distinct words of `text`."""
    return F.array_distinct(words(text))


def tokens(text: ColumnOrName) -> Column:
    """Return the lowercased tokens of `text` in order; null for null input."""
    return _extract_lowercase_matches(text, _TOKEN_PATTERN)


def case_preserving_tokens(text: ColumnOrName) -> Column:
    """Return the same tokens as `tokens`, in their original case."""
    return _extract_matches(text, _TOKEN_PATTERN)


def headline(title: ColumnOrName) -> Column:
    """Normalize a title to space-joined words so duplicates match despite case and punctuation.

    Returns null for titles too short to identify a story, such as "Untitled".
    """
    return bind_once(
        words(title),
        lambda title_words: F.when(
            F.size(title_words) >= MIN_HEADLINE_WORDS, F.array_join(title_words, " ")
        ),
    )


def join_with_padding(word_list: Column) -> Column:
    """Join words with a space around each, so substring checks match only whole words."""
    return F.concat(F.lit(" "), F.array_join(word_list, " "), F.lit(" "))


def bigrams(word_list: Column) -> Column:
    """Return each pair of consecutive words, joined by a space."""

    def build_pairs(word_array: Column) -> Column:
        next_words = F.slice(word_array, 2, F.size(word_array))
        return F.transform(
            next_words, lambda word, index: F.concat_ws(" ", word_array[index], word)
        )

    return bind_once(word_list, build_pairs)


def find_matching_terms(terms: tuple[str, ...], *texts: ColumnOrName) -> Column:
    """Return the `terms` whose words appear consecutively in any of `texts`, in the order given."""
    search_text = F.concat_ws("|", *(join_with_padding(words(text)) for text in texts))

    def collect_matches(haystack: Column) -> Column:
        def match_term(term: str) -> Column:
            needle = words(F.lit(term))
            return F.when(
                (F.size(needle) > 0) & haystack.contains(join_with_padding(needle)),
                term,
            )

        return F.array_compact(F.array(*map(match_term, terms)).cast("array<string>"))

    return bind_once(search_text, collect_matches)
