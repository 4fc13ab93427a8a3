"""Tests for BPE, token files and packing, using round trips and `tokenizers` as a reference."""

import json
import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newslens.llm import bpe, packing, queries, token_files, tokenization
from newslens.llm.packing import SequenceCapacity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    write_input_tables,
    documents,
    decode_ids,
    nulls_last_key,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text("long", 40_000),
    *(generate_text(n, 11 * n) for n in range(40)),
]
DOCS = [
    *zip(random.Random(0).sample(range(-99, 999), len(TEXTS)), TEXTS),
    *[(1_000, "said twice")] * 2,
    (None, "no id"),
]
EDGE_CASE_TEXT = st.lists(
    st.sampled_from([*" \n\t.,'!sta1éΣ́ \u0085 　風", "<|endoftext|>", "'ll"])
    | st.characters(exclude_categories=["Cs"]),
    max_size=25,
).map("".join)


def split_ids(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module", params=["numpy", "byte_tokenizer", "word_tokenizer"])
def encoder_and_library(request, byte_tokenizer):
    use_numpy = request.param == "numpy"
    definition = Path(
        byte_tokenizer if use_numpy else request.getfixturevalue(request.param)
    ).read_text()
    assert tokenization.supports_word_splitting(json.loads(definition))
    cache = (
        bpe.BytePairCodec(definition).words
        if use_numpy
        else tokenization._build_hf_word_cache(definition)
    )
    return cache, Tokenizer.from_str(definition)


@settings(deadline=None, max_examples=150)
@given(st.lists(EDGE_CASE_TEXT, max_size=12))
def test_per_word_encoding_matches_full_text_encoding(encoder_and_library, texts):
    cache, hf_tokenizer = encoder_and_library
    expected = [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert split_ids(*cache.encode(pa.array(texts, pa.string()))) == expected


def test_ids_match_reference_with_full_cache_or_unrecognized_tokenizer(
    byte_tokenizer, tmp_path, monkeypatch
):
    monkeypatch.setattr(tokenization, "CACHE_WORDS", 20)
    config = json.loads(Path(byte_tokenizer).read_text())
    for prefix_space in False, True:
        config["pre_tokenizer"]["add_prefix_space"] = prefix_space
        file = tmp_path / "tokenizer.json"
        file.write_text(json.dumps(config))
        cache = tokenization._build_hf_word_cache(file.read_text())
        expected = reference_token_ids(str(file), EDGE_CASE_TEXTS)
        for _ in range(2):
            assert split_ids(*cache.encode(pa.array(EDGE_CASE_TEXTS))) == expected


def test_bpe_matches_reference_ids_and_round_trips(session, byte_tokenizer):
    encoded = bpe.encode(
        with_conflicting_columns(documents(session, DOCS), "ids"), byte_tokenizer
    )
    decoded = bpe.decode(encoded, byte_tokenizer)
    assert_conflicting_columns_preserved(decoded)
    actual = [
        (*row[:2], decode_ids(row[2]), row[3])
        for row in rows(decoded.select("doc_id", "text", "ids", "decoded"))
    ]
    ids = reference_token_ids(byte_tokenizer, (text for _, text in DOCS))
    assert_same_rows(
        actual, [(*doc, tokens, doc[1] or "") for doc, tokens in zip(DOCS, ids)]
    )


def test_decoding_partial_characters_and_unknown_ids_matches_reference(
    session, byte_tokenizer
):
    id_lists = [
        reference_token_ids(byte_tokenizer, ["a 🙂"])[0][:-1],
        [64, 999_999, 50_256],
        [],
    ]
    encoded = session.createDataFrame(
        [(np.array(ids, "<u4").tobytes(),) for ids in id_lists] + [(None,)],
        "ids binary",
    )
    hf_tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = [
        (hf_tokenizer.decode(ids, skip_special_tokens=False),)
        for ids in [*id_lists, []]
    ]
    assert rows(bpe.decode(encoded, byte_tokenizer).select("decoded")) == expected


def test_bpe_rejects_unsupported_tokenizer(session, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(session, []), word_tokenizer)


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=70), st.booleans())
def test_plane_encoding_round_trips(ids, bit_planes):
    planes = token_files.encode_planes(
        np.array(ids), bit_planes, zstandard.ZstdCompressor()
    )
    assert len(planes) == (32 if bit_planes else 4)
    assert token_files.decode_planes(planes, len(ids)).tolist() == ids


@pytest.mark.parametrize(("chunk_ids", "bit_planes"), [(2**16, False), (333, True)])
def test_token_files_store_all_documents_in_order(
    session, tmp_path, byte_tokenizer, chunk_ids, bit_planes
):
    path = str(tmp_path / "tokens")
    docs = sorted(DOCS, key=lambda doc: nulls_last_key(doc[0]))
    source_df = with_conflicting_columns(documents(session, DOCS), "part", "ids")
    token_files.write_token_files(
        source_df, path, byte_tokenizer, 2, chunk_ids, bit_planes
    )
    ids = [
        [*tokens, 2]
        for tokens in reference_token_ids(byte_tokenizer, (text for _, text in docs))
    ]
    starts = [0, *accumulate(map(len, ids))]
    flat_ids = [id_ for tokens in ids for id_ in tokens]
    actual = [
        (doc_id, start, decode_ids(encoded))
        for doc_id, start, encoded in rows(token_files.read_token_files(session, path))
    ]
    assert_same_rows(
        actual,
        [(doc[0], start, tokens) for doc, start, tokens in zip(docs, starts, ids)],
    )

    index = token_files.read_chunk_index(session, path).orderBy("start").collect()
    assert [chunk.start for chunk in index] == [
        0,
        *accumulate(chunk.n_ids for chunk in index),
    ][:-1]
    assert all(
        a.n_ids == chunk_ids for a, b in zip(index, index[1:]) if a.part == b.part
    )
    pieces = sorted(rows(token_files.read_token_range(session, path, 700, 1_900)))
    assert [id_ for _, piece in pieces for id_ in decode_ids(piece)] == flat_ids[
        700:1_900
    ]


def test_empty_input_produces_no_tokens(session, tmp_path, byte_tokenizer):
    empty_df = documents(session, [])
    path = str(tmp_path / "tokens")
    token_files.write_token_files(empty_df, path, byte_tokenizer, 2)
    assert rows(token_files.read_token_files(session, path)) == []
    assert rows(token_files.read_token_range(session, path, 0, 9)) == []
    assert rows(bpe.decode(bpe.encode(empty_df, byte_tokenizer), byte_tokenizer)) == []
    assert (
        rows(
            packing.pack_pieces(packing.split_into_pieces(empty_df, byte_tokenizer, 0))
        )
        == []
    )
    assert rows(packing.pack_documents(empty_df, byte_tokenizer, 0)) == []


def test_packed_sequences_contain_all_pieces_without_gaps(
    session, word_tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "SHARD_PIECES", 100)
    capacity = SequenceCapacity(tokens=512)
    pieces = packing.split_into_pieces(
        with_conflicting_columns(documents(session, DOCS)), word_tokenizer, 0, capacity
    )
    packed = packing.pack_pieces(pieces, capacity)
    expected = [
        (doc_id, start // 512, start, len(piece), piece)
        for (doc_id, _), ids in zip(
            DOCS, reference_token_ids(word_tokenizer, (text for _, text in DOCS))
        )
        for start in range(0, len(ids) + 1, 512)
        for piece in [[*ids, 0][start : start + 512]]
    ]
    packed_rows = rows(packed.orderBy("offset"))
    sequences = defaultdict(list)
    assert_same_rows([(*row[:4], decode_ids(row[4])) for row in packed_rows], expected)
    for *_, ids, sequence_id, offset in packed_rows:
        assert offset == len(sequences[sequence_id])
        sequences[sequence_id] += decode_ids(ids)
    assert max(map(len, sequences.values())) == 512
    assert len(sequences) <= 1.03 * sum(map(len, sequences.values())) / 512
    assembled = rows(packing.assemble_sequences(packed).select("sequence_id", "ids"))
    assert {sequence_id: decode_ids(ids) for sequence_id, ids in assembled} == sequences


def test_single_pass_packing_matches_two_step_without_materializing(
    session, word_tokenizer, monkeypatch
):
    docs = with_conflicting_columns(documents(session, DOCS))
    capacity = SequenceCapacity(tokens=512)
    two_step = packing.pack_pieces(
        packing.split_into_pieces(docs, word_tokenizer, 0, capacity), capacity
    )
    monkeypatch.setattr(packing, "materialize", None)
    single_pass = packing.pack_documents(docs, word_tokenizer, 0, capacity)
    assert_same_rows(
        single_pass.drop("sequence_id", "offset"), [row[:5] for row in rows(two_step)]
    )
    placement_cols = "length", "sequence_id", "offset"
    assert_same_rows(
        single_pass.select(*placement_cols), rows(two_step.select(*placement_cols))
    )


def test_invalid_lengths_get_null_offsets_and_other_columns_are_preserved(session):
    lengths = session.createDataFrame(
        [(1, 5), (2, None), (3, 9_999), (4, -1)], "doc_id long, length long"
    )
    packed = packing.pack_pieces(
        with_conflicting_columns(lengths, "offset").withColumn("piece", F.lit(0))
    )
    assert_conflicting_columns_preserved(packed)
    assert_same_rows(
        packed.select("doc_id", "offset"), [(1, 0), (2, None), (3, None), (4, None)]
    )


@given(st.lists(st.integers(0, 60), max_size=80), st.sampled_from(["norm", "dot"]))
def test_best_fit_respects_capacity_and_opens_sequences_only_when_needed(lengths, rule):
    capacity = SequenceCapacity(
        tokens=100, documents=4, attention=4_000, weights=(1, 1, 1), rule=rule
    )
    sequences = defaultdict(list)

    def fits(pieces: list[int]) -> bool:
        return (
            sum(pieces) <= 100
            and len(pieces) <= 4
            and sum(n * n for n in pieces) <= 4_000
        )

    for length, seq_id, offset in zip(
        lengths, *packing.best_fit(np.array(lengths, int), capacity)
    ):
        assert seq_id in sequences or not any(
            fits([*pieces, length]) for pieces in sequences.values()
        )
        assert offset == sum(sequences[seq_id]) and fits([*sequences[seq_id], length])
        sequences[seq_id].append(length)


def test_weights_select_among_candidate_sequences():
    def select_sequence(*weights: float) -> int:
        capacity = SequenceCapacity(tokens=100, documents=4, weights=weights)
        return packing.best_fit(np.array([90, 30, 20, 20, 5]), capacity)[0][-1]

    assert (
        select_sequence(1, 0, 0),
        select_sequence(0, 1, 0),
        select_sequence(0, 0, 1),
    ) == (0, 1, 0)
    assert SequenceCapacity(attention=10_000).longest_piece == math.isqrt(10_000)


def test_tokenization_matches_reference_across_unicode_code_points(byte_tokenizer):
    # Unicode planes after the fourth contain no letters or digits, so sampling them is enough.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0x40000, 0x110000, 97),
    ]
    words = [f"{chr(code_point)}'s" for code_point in code_points]
    texts = [
        " ".join(words[start : start + 1_000]) for start in range(0, len(words), 1_000)
    ]
    codec = bpe.BytePairCodec(Path(byte_tokenizer).read_text("utf-8"))
    assert split_ids(*codec.words.encode(pa.array(texts))) == reference_token_ids(
        byte_tokenizer, texts
    )


def test_packing_query_uses_no_more_sequences_than_best_fit_decreasing(
    session, word_tokenizer, tmp_path
):
    data_dir = write_input_tables(
        tmp_path, documents=documents(session, enumerate(TEXTS))
    )
    packed = queries.best_fit_packing(session, data_dir)
    pieces = []
    for doc_id, ids in enumerate(reference_token_ids(word_tokenizer, TEXTS)):
        for start in range(0, len(ids) + 1, 2_048):
            piece = np.array([*ids, 0][start : start + 2_048], "<u4")
            pieces.append(
                (doc_id, start // 2_048, start, len(piece), zlib.crc32(piece))
            )
    actual = rows(packed)
    assert_same_rows([row[:5] for row in actual], pieces)

    free_capacities = []
    sequence_lengths = defaultdict(int)
    for length in sorted((piece[3] for piece in pieces), reverse=True):
        best_capacity = min(
            (free for free in free_capacities if free >= length), default=None
        )
        if best_capacity is not None:
            free_capacities.remove(best_capacity)
        free_capacities.append((best_capacity or 2_048) - length)
    for _, _, _, length, _, sequence_id, offset in sorted(
        actual, key=lambda row: row[5:]
    ):
        assert offset == sequence_lengths[sequence_id] <= 2_048 - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= len(free_capacities)
