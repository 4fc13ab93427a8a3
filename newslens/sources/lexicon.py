"""Sentiment lexicon loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.schemas import LEXICON_ENTRY_SCHEMA
from newslens.sources.tables import create_local_df, read_table

# English modifiers that change the intensity or polarity of a following opinion word.
BOOSTERS = (
    "absolutely deeply especially extremely highly hugely really totally utterly very"
)
DAMPENERS = "barely marginally mildly partly scarcely slightly somewhat"
NEGATORS = (
    "aren't can't cannot didn't doesn't don't hardly isn't neither never no nor not wasn't "
    "weren't without won't"
)
_MODIFIERS = (
    (BOOSTERS, "booster", 0.293),
    (DAMPENERS, "booster", -0.293),
    (NEGATORS, "negator", -0.74),
)
MODIFIER_ENTRIES = [
    (word, kind, weight) for words, kind, weight in _MODIFIERS for word in words.split()
]
_TEXT_SUFFIXES = (".txt", ".tsv")


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a (token, kind, weight) lexicon from a Parquet table with that schema or a text file.

    A .txt or .tsv file has a tab-separated word and valence on each line, as in published lexicons;
    extra fields are ignored. Common English boosters and negators are added to text lexicons.
    """
    if not path.endswith(_TEXT_SUFFIXES):
        return read_table(spark, path, LEXICON_ENTRY_SCHEMA)
    fields = F.split("value", "\t")
    parsed_lines = spark.read.text(path).select(
        F.lower(fields[0]).alias("token"),
        F.get(fields, 1).try_cast("double").alias("weight"),
    )
    valences = (
        parsed_lines.dropna()
        .filter(~F.col("token").isin([word for word, _, _ in MODIFIER_ENTRIES]))
        .groupBy("token")
        .agg(F.lit("valence").alias("kind"), F.avg("weight").alias("weight"))
    )
    return valences.union(
        create_local_df(spark, MODIFIER_ENTRIES, LEXICON_ENTRY_SCHEMA)
    )
