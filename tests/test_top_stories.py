"""Tests for the daily top stories ranking."""

from newslens.operators import stories
from tests.support import article, make_articles_df, assert_same_rows, at


def test_stories_are_ranked_before_their_headlines_and_sources_are_counted(
    spark, few_tasks, monkeypatch, capsys
):
    original_top_per_group = stories.top_per_group

    def explain_and_rank(daily_stories_df, *args):
        daily_stories_df.explain()
        return original_top_per_group(daily_stories_df, *args)

    monkeypatch.setattr(stories, "top_per_group", explain_and_rank)
    records = [
        article(title="a b c d e", source="x", event_time=at()),
        article(title="a b c d e", source="y", event_time=at()),
        article(title="a b c d e f", source="y", event_time=at(hours=1)),
        article(title="a b c d e f", source="unknown", event_time=at(hours=24)),
        article(title="p q r s", source="x", event_time=at()),
        article(title="p q r s", source="x", event_time=None),
    ]
    top_stories_df = stories.daily_top_stories(make_articles_df(spark, records), k=1)
    assert "Expand" not in capsys.readouterr().out
    expected = [
        (at().date(), 1, "a b c d e", 3, 2, 2),
        (at(hours=24).date(), 1, "a b c d e", 1, 1, 0),
        (None, 1, "p q r s", 1, 1, 1),
    ]
    assert_same_rows(top_stories_df, expected)
