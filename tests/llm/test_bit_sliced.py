"""Test bit-sliced index search against brute-force dot products."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from newslens.llm import bit_sliced, queries
from newslens.llm.bit_sliced import build_index, search
from tests.llm.support import write_input_tables, with_conflicting_columns
from tests.support import assert_same_rows, rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    expected = []
    for query_id in query_ids:
        scores = [
            (-sum(map(int.__mul__, quantized[query_id], candidate)), vec_id)
            for vec_id, candidate in quantized.items()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return expected


@pytest.mark.parametrize(("spread", "k"), [(0.02, 20), (0.5, 3), (1e6, 500)])
def test_top_k_is_exact_with_ties_and_edge_case_vectors(
    session, monkeypatch, spread, k
):
    monkeypatch.setattr(bit_sliced, "SHARD_ROWS", 150)
    monkeypatch.setattr(bit_sliced, "BLOCK_QUERIES", 20)
    rng = random.Random(k)
    valid = {3 * n: [rng.gauss(0, spread) for _ in range(7)] for n in range(-50, 250)}
    valid |= {1_000 + n: valid[0] for n in range(100)} | {
        2_000: [],
        2_010: [0.0] * 7,
        2_020: [spread] * 9,
    }
    invalid = [None, [1.0, None], [math.nan], [math.inf, 0.0]]
    edge_cases = [
        *zip(range(3_000, 4_000, 10), invalid),
        (None, valid[0]),
        (0, valid[0]),
        (30, [x + 1 for x in valid[30]]),
    ]
    vectors_df = with_conflicting_columns(
        session.createDataFrame([*valid.items(), *edge_cases], SCHEMA),
        "scaled",
        "score",
    )
    result_df = search(build_index(vectors_df), vectors_df.filter("vec_id % 10 = 0"), k)
    assert_same_rows(
        result_df,
        brute_force(valid, [vec_id for vec_id in valid if vec_id % 10 == 0], k),
    )


def test_supports_large_vectors_and_raises_on_score_overflow(session):
    vectors_df = session.createDataFrame(
        [(0, [1.0, 0.0]), (1, [4e7, 0.0]), (2, [0.5, 0.5])], SCHEMA
    )
    query_df = session.createDataFrame(
        [(0, [1.0, 0.0]), (8, [1.0, 1e15]), (9, [1e8, 0.0])], SCHEMA
    )
    index = build_index(vectors_df)
    expected = [(0, 1, 1, 163_840_000_000), (8, 1, 2, 2_048 * (10**15 + 1))]
    assert_same_rows(search(index, query_df.filter("vec_id < 9"), 1), expected)
    with pytest.raises(PythonException, match="does not fit 64 bits"):
        search(index, query_df, 1).collect()


def test_nearest_vectors_returns_top_20_for_every_20th_vector(session, tmp_path):
    rng = random.Random(0)
    vectors = {n: [rng.gauss(0, 1) for _ in range(5)] for n in range(-20, 50)}
    data_dir = write_input_tables(
        tmp_path, embeddings=session.createDataFrame([*vectors.items()], SCHEMA)
    )
    expected = brute_force(vectors, [-20, 0, 20, 40], 20)
    assert_same_rows(queries.nearest_vectors(session, data_dir), expected)


def test_weighted_sums_match_matrix_product():
    rng = np.random.default_rng(0)
    values = rng.integers(-128, 128, (5, 64))
    weights = rng.integers(-300, 300, (9, 5))
    slices = np.stack(
        [bit_sliced._bitmaps(values >> bit & 1) for bit in range(8)], axis=1
    )
    bits = np.unpackbits(
        bit_sliced.weighted_sums(slices, weights, 20).view(np.uint8),
        axis=2,
        bitorder="little",
    )
    place_values = np.append(2 ** np.arange(19), -(2**19))
    assert (np.tensordot(place_values, bits, 1) == weights @ values).all()


def test_empty_input_or_self_match_returns_no_rows(session):
    empty_df, single_df = (
        session.createDataFrame(data, SCHEMA) for data in ([], [(1, [1.0])])
    )
    for vectors_df, query_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert rows(search(build_index(vectors_df), query_df, 5)) == []
