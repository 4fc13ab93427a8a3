"""Tests for syndicated headlines with missing values, duplicates and ties, using synthetic data."""

from newslens.operators.syndication import syndicated_headlines
from tests.support import article, make_articles_df, assert_same_rows, at, rows

HEADLINE = "river floods old town"


def run(
    source: str | None, country: str | None, hour: int, title: str | None = HEADLINE
) -> dict:
    return article(
        title=title, source=source, source_country=country, event_time=at(hours=hour)
    )


def test_counts_duplicate_articles_but_not_missing_sources_or_countries(spark):
    records = [
        *[run("b", "FR", 1)] * 3,
        run("a", "DE", 1, "River floods: OLD town!"),
        *(run("c", country, 2) for country in ("FR", None, "", "unknown")),
        *(run(source, "US", 0) for source in (None, "", "unknown")),
        *(
            run(source, "US", 0, title)
            for source in "ab"
            for title in (None, "", "too short")
        ),
        *(run(source, None, 3, "nobody knows from where") for source in "ab"),
        *[run("a", "DE", 4, "one outlet ran this")] * 2,
    ]
    articles_df = make_articles_df(spark, records).repartition(3)
    syndicated_rows = [
        (HEADLINE, 8, 3, 2, "a", at(hours=1), at(hours=2)),
        ("nobody knows from where", 2, 2, 0, "a", at(hours=3), at(hours=3)),
    ]
    single_source_row = ("one outlet ran this", 2, 1, 1, "a", at(hours=4), at(hours=4))
    assert_same_rows(syndicated_headlines(articles_df), syndicated_rows)
    assert_same_rows(
        syndicated_headlines(articles_df, min_sources=1),
        [*syndicated_rows, single_source_row],
    )


def test_empty_input_returns_no_headlines(spark):
    assert rows(syndicated_headlines(make_articles_df(spark, []))) == []
