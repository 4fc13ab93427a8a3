"""CLI tests covering the pipeline from landed responses to the dashboard."""

import json
import re

import pytest

from newslens.cli import main
from newslens.plans import inputs
from newslens.plans.catalog import all_queries
from newslens.sources.feed import land_responses
from newslens.sources.tables import table_path
from tests.support import assert_same_rows, make_messages_df, rows


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a CLI runner that expands @name to a temp path and +name to an input table path."""

    def resolve_arg(arg: str) -> str:
        if arg.startswith("+"):
            return table_path(awkward_dir, arg[1:])
        return str(tmp_path / arg[1:]) if arg.startswith("@") else arg

    return lambda command: main([resolve_arg(arg) for arg in command.split()], spark)


def test_pipeline_runs_from_responses_to_dashboard(
    spark, awkward_dir, tmp_path, run, capsys
):
    def count_rows(name: str, condition: str = "true") -> int:
        return spark.read.parquet(str(tmp_path / name)).filter(condition).count()

    land_responses(inputs.responses(spark, awkward_dir), str(tmp_path / "landed"))
    model_args = "--profiles @profiles --lexicon +sentiment_lexicon"
    run("train --samples +language_samples --profiles @profiles")
    for _ in range(2):
        run("ingest --responses @landed --topic @topic --checkpoint @ingest --once")
        run(
            f"monitor --topic @topic {model_args} --table @table --checkpoint @monitor --once"
        )
    run("ingest --responses @landed --topic @batch-topic")
    run(f"backfill-table --topic @topic {model_args} --output @backfilled")
    run("rescore --table @table --lexicon +sentiment_lexicon --output @rescored")
    run("repair --table @table --lexicon +sentiment_lexicon --output @repaired")
    run("compact --table @table --output @compacted")
    run("audit --table @table --output @offenders")
    run("dashboard --table @table --output @panels")

    row_counts = {
        count_rows(name)
        for name in ("topic", "batch-topic", "table", "backfilled", "rescored")
    }
    assert (
        len(row_counts) == 1
        and 0 < count_rows("compacted") == count_rows("repaired") <= row_counts.pop()
    )
    assert count_rows("offenders", "rule != 'exact_repeat'") == 0
    assert count_rows("panels", "panel = 'sentiment_distribution'") == 3
    assert "sentiment, batch 0" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "follow-table hourly-rollup --table @table",
        "follow-topic current-articles --topic @topic",
        "alerts --table @table --terms +watch_terms",
        "deliveries --entries @entries --topic @topic --max-batch 5",
        "validate --topic @topic --quarantine @quarantine",
    ],
)
def test_streaming_command_processes_backlog_and_exits(
    spark, awkward_dir, tmp_path, run, command
):
    inputs.articles(spark, awkward_dir).write.parquet(str(tmp_path / "table"))
    inputs.messages(spark, awkward_dir).write.parquet(str(tmp_path / "topic"))
    inputs.entries(spark, awkward_dir).write.parquet(str(tmp_path / "entries"))
    run(f"{command} --output @output --checkpoint @checkpoint --once")
    assert spark.read.parquet(str(tmp_path / "output")).count() > 0


def test_monitor_uses_default_models_and_supports_state_rescaling(spark, tmp_path, run):
    titles = [
        "The new plan is a great success for the city",
        "Die Regierung will mehr Sicherheit",
    ]
    messages = make_messages_df(
        spark, [json.dumps({"title": title}) for title in titles]
    )
    messages.write.parquet(str(tmp_path / "topic"))
    run(
        "monitor --topic @topic --table @table --checkpoint @monitor --progress @log --once"
    )
    run(
        "rescale language --checkpoint @monitor/language --output @moved --partitions 3"
    )
    enriched_df = spark.read.parquet(str(tmp_path / "table")).select(
        "detected_lang", "sentiment"
    )
    assert_same_rows(enriched_df, [("en", "positive"), ("de", "neutral")])
    assert (
        spark.read.parquet(str(tmp_path / "log")).filter("input_rows = 2").count() == 4
    )
    assert spark.read.format("statestore").load(str(tmp_path / "moved")).count() == 2


def test_backfill_topic_writes_messages(spark, tmp_path, run):
    run("backfill-topic --entries +feed_entries --topic @topic")
    assert spark.read.parquet(str(tmp_path / "topic")).count() > 0


def test_list_queries_prints_all_queries_with_descriptions(capsys):
    main(["list-queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(all_queries())
    assert all(line.endswith(".") for line in lines)
