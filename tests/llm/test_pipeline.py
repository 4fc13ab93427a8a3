"""Test the corpus pipeline on injected defects and the predefined queries on realistic tables."""

import hashlib
import zlib

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from newslens.llm import queries
from newslens.sources.scratch import materialize
from newslens.sources.tables import table_path
from tests.llm import test_substring_dedup, test_suffix_dedup
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    decode_ids,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows, read_table_records

PASSAGE = generate_text("passage", 55)
CLEAN_DOCS = {
    n: f"{generate_text(n, 70)}\n{generate_text(1_000 + n, 70)}" for n in range(60)
}
DEFECTIVE_DOCS = {
    100: generate_text(100, 140).upper().replace(" ", "!!! "),
    101: CLEAN_DOCS[1],
    102: f"{CLEAN_DOCS[2].splitlines()[1]}\n{generate_text(102, 70)}",
    103: CLEAN_DOCS[3].replace("\n", " ") + " Anon.",
    104: f"{generate_text(104, 90)} {PASSAGE} {generate_text(204, 90)}",
    105: f"{generate_text(105, 90)} {PASSAGE} {generate_text(205, 90)}",
    106: None,
    107: "",
    108: generate_text(108, 20_000),
}


@pytest.fixture(scope="module")
def labelled_dir(session, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels_df = session.createDataFrame(
        [(n, 1, 0) for n in CLEAN_DOCS], "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(table_path(data_dir, "labels"))
    return data_dir


def test_each_stage_removes_its_defects_and_preserves_clean_documents(
    session, labelled_dir, word_tokenizer
):
    input_rows = [
        *CLEAN_DOCS.items(),
        *DEFECTIVE_DOCS.items(),
        (None, generate_text("no id", 90)),
        *[(109, generate_text(109, 90))] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(session, input_rows), "n_bytes", "removed", "kept", "lang"
    )
    docs_df, dropped_ids = docs_df.withColumn("n_chars", docs_df.doc_id * 0), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(session, docs_df, labelled_dir))
        assert result_df.dtypes == docs_df.dtypes
        assert_conflicting_columns_preserved(result_df)
        texts = dict(rows(result_df.select("doc_id", "text")))
        dropped_ids.append(
            {doc_id for (doc_id,) in rows(docs_df.select("doc_id"))} - set(texts)
        )
        docs_df = result_df

    assert dropped_ids == [
        {100, 106, 107},
        {101},
        {103},
        set(),
    ] and docs_df.count() == len(texts)
    assert all(
        texts[n] == text
        for n, text in [
            *CLEAN_DOCS.items(),
            (104, DEFECTIVE_DOCS[104]),
            (108, DEFECTIVE_DOCS[108]),
        ]
    )
    assert (
        texts[102] == generate_text(102, 70)
        and PASSAGE[:99] not in texts[105]
        and len(texts[105]) > 900
    )
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    packed_df = corpus_pipeline.pack_sequences(session, docs_df, labelled_dir).orderBy(
        "piece"
    )
    ids_by_doc = {doc_id: [] for doc_id in texts}
    for doc_id, piece in rows(packed_df.select("doc_id", "ids")):
        ids_by_doc[doc_id] += decode_ids(piece)
    assert list(ids_by_doc.values()) == [
        [*ids, 0] for ids in reference_token_ids(word_tokenizer, texts.values())
    ]


def test_pipeline_handles_empty_input(session, labelled_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    session.createDataFrame([], schema).write.parquet(
        table_path(labelled_dir, "documents")
    )
    assert rows(corpus_pipeline.run(session, labelled_dir)) == []


def test_rerun_resumes_from_failed_stage(session, tmp_path, monkeypatch, capsys):
    documents(session, CLEAN_DOCS.items()).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    argv = ["--data", str(tmp_path), "--output", str(tmp_path / "stages")]
    executed = []

    def make_filter_stage(condition: str):
        def stage(spark, docs, sf_dir):
            executed.append(condition)
            return docs.filter(condition)

        return stage

    first = "doc_id < 40"
    failing = "assert_true(doc_id < 30) is null"
    second = "doc_id >= 30"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("a", make_filter_stage(first)), ("b", make_filter_stage(failing))],
    )
    with pytest.raises(PySparkException, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.main(argv, session)
    corpus_pipeline.STAGES[1] = "b", make_filter_stage(second)
    corpus_pipeline.main(argv, session)
    assert executed == [first, failing, second]
    assert capsys.readouterr().out.splitlines()[-2:] == ["a: 40 rows", "b: 10 rows"]


@pytest.fixture(scope="module")
def sample(sample_dir):
    return sorted(
        (row["doc_id"], row["text"] or "")
        for row in read_table_records(sample_dir, "documents")
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def total(spans: list[dict]) -> int:
    return sum(span["end"] - span["start"] for span in spans)


def test_removal_queries_match_brute_force(session, sample_dir, sample):
    expected_by_bytes = test_suffix_dedup.brute_force(sample, 400, keep_first=False)
    assert_same_rows(
        queries.repeated_byte_removal(session, sample_dir),
        [
            (
                doc_id,
                size,
                total(spans),
                len(spans),
                sha256(cleaned),
                cleaned.decode(errors="replace"),
            )
            for doc_id, cleaned, size, spans in expected_by_bytes
        ],
    )
    expected_by_words = test_substring_dedup.brute_force(sample, 50)
    assert_same_rows(
        queries.repeated_window_removal(session, sample_dir),
        [
            (doc_id, size, total(spans), sha256(cleaned.encode()))
            for doc_id, cleaned, size, spans in expected_by_words
        ],
    )


def test_token_queries_match_reference_tokenizer(
    session, sample_dir, sample, byte_tokenizer
):
    def pack_ids(ids: list[int]) -> bytes:
        return b"".join(id_.to_bytes(4, "little") for id_ in ids)

    expected_bpe = []
    expected_token_file = []
    offset = 0
    for (doc_id, text), ids in zip(
        sample, reference_token_ids(byte_tokenizer, (text for _, text in sample))
    ):
        expected_bpe.append(
            (doc_id, len(ids), sha256(pack_ids(ids)), sha256(text.encode()))
        )
        expected_token_file.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(pack_ids([*ids, 2])))
        )
        offset += len(ids) + 1
    assert_same_rows(queries.bpe_round_trip(session, sample_dir), expected_bpe)
    assert_same_rows(
        queries.token_file_round_trip(session, sample_dir), expected_token_file
    )
