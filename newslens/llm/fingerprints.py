"""FracMinHash sketches: fingerprint a document by its shingle hashes below a fixed threshold.

Sampling depends only on the hash value. As a result, sketch size grows with text length, the
sketch of several texts is the union of their sketches, and the overlap between sketches estimates
containment even for texts of very different sizes. See Irber et al., "Lightweight compositional
analysis of metagenomes with FracMinHash" (2022). Implemented entirely in Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.columns import ColumnOrName, as_column, bind_once
from newslens.llm.rows import pack_extra_columns, unpack_extra_columns

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sketch(
    text: ColumnOrName,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return the sorted, distinct 63-bit shingle hashes in the lowest `fraction` of the hash range.

    The text is lowercased and split on ASCII whitespace. A text shorter than a shingle counts as
    one shingle. The sketch is empty for null or blank texts, and often for very short ones.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )

    def hash_shingles(word_hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(word_hashes) - shingle_words + 1, F.lit(1))
        )
        shingle_hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(word_hashes, start, shingle_words)), 1
            ),
        )
        return F.when(F.size(word_hashes) > 0, shingle_hashes).otherwise(
            F.array().cast("array<long>")
        )

    hashes = bind_once(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles)
    return F.sort_array(F.array_distinct(rescale(hashes, fraction)))


def rescale(hashes: ColumnOrName, fraction: float) -> Column:
    """Downsample a sketch to a smaller `fraction`, to compare it with sketches of that fraction."""
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    max_hash = int(fraction * 2**63) - 1
    return F.filter(hashes, lambda value: value <= max_hash)


def merge(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(a, b))


def containment(
    query: ColumnOrName, reference: ColumnOrName, if_empty: Column | float = 1.0
) -> Column:
    """Estimate the fraction of the `query` text's shingles that occur in the `reference` text.

    Returns `if_empty` if the `query` sketch is empty, as it carries no information about its text.
    """
    return _size_ratio(F.array_intersect(query, reference), as_column(query), if_empty)


def estimate_jaccard(
    a: ColumnOrName, b: ColumnOrName, if_empty: Column | float = 1.0
) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches.

    Returns `if_empty` if both sketches are empty. This is common for unrelated short texts, so
    callers that have the texts should pass an equality check on them as `if_empty`.
    """
    return _size_ratio(F.array_intersect(a, b), F.array_union(a, b), if_empty)


def to_hex(hashes: ColumnOrName) -> Column:
    """Encode a sketch as a hexadecimal string with 16 digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )


def with_sketch(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "sketch",
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add the `sketch` of `text_col` as `output_col`, replacing any existing column of that name.

    Rows are processed independently, so null ids, ties and duplicates have no effect.
    """
    packed_df = pack_extra_columns(df, text_col)
    return unpack_extra_columns(
        packed_df.withColumn(output_col, sketch(text_col, fraction, shingle_words)), df
    )


def merge_sketches(docs: DataFrame) -> DataFrame:
    """Return the union of the `sketch` column as a DataFrame with one row per distinct `hash`."""
    return (
        pack_extra_columns(docs, "sketch")
        .select(F.explode("sketch").alias("hash"))
        .distinct()
    )


def compute_containment(docs: DataFrame, merged_sketch: DataFrame) -> DataFrame:
    """Compute the containment of each document's `sketch` in the output of `merge_sketches`.

    Returns (doc_id, n_hashes, containment). Rows with the same id count as one document. The
    estimate is null for a document with an empty sketch.
    """
    doc_hashes = pack_extra_columns(docs, "doc_id", "sketch").select(
        "doc_id", F.explode_outer("sketch").alias("hash")
    )
    joined = doc_hashes.distinct().join(
        merged_sketch.select("hash", F.lit(True).alias("found")), "hash", "left"
    )
    return joined.groupBy("doc_id").agg(
        F.count("hash").alias("n_hashes"),
        F.try_divide(F.count("found"), F.count("hash")).alias("containment"),
    )


def _size_ratio(subset: Column, superset: Column, if_empty: Column | float) -> Column:
    return F.coalesce(
        F.try_divide(F.size(subset), F.size(superset)), F.lit(if_empty).cast("double")
    )
