from math import inf, nan

import numpy as np
import pytest

from tests.llm.support import read_sample_table
from tests.support import get_data_dir, collect_rows, table
from tillhouse.llm import queries
from tillhouse.llm.neighbours import (
    MultiIndex,
    fit_quantizer,
    measure_recall,
    find_nearest_neighbours,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def as_queries(vectors_df):
    return vectors_df.withColumnRenamed("vec_id", "query_id")


def reference_recall(neighbours, vectors):
    hits = 0
    for row in neighbours:
        distances = np.linalg.norm(vectors - vectors[row.query_id], axis=1)
        assert row.score == pytest.approx(distances[row.vec_id], rel=1e-12)
        hits += row.vec_id in np.argsort(distances)[1:11]
    return hits / len(neighbours)


@pytest.mark.parametrize("wanted, slack", [(1, 0), (5, 0), (5, 3), (40, 9), (9999, 0)])
def test_search_returns_exactly_the_codes_within_hamming_radius(wanted, slack):
    rng = np.random.default_rng(0)
    codes = np.packbits(rng.random((2000, 64)) < rng.random((2000, 1)), axis=1).view(
        np.uint64
    )[:, 0]
    index = MultiIndex(codes)
    for code in codes[:20]:
        distances = np.bitwise_count(codes ^ code)
        radius = np.sort(distances)[:wanted][-1] + slack
        assert (
            index.search(code, wanted, slack).tolist()
            == np.flatnonzero(distances <= radius).tolist()
        )


def test_query_recall(spark):
    rows = sorted(
        read_sample_table("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    neighbours = queries.nearest_embeddings(spark, get_data_dir("sf0.1")).collect()
    assert len(neighbours) == len(rows) // 10
    assert (
        reference_recall(neighbours, np.array([row["embedding"] for row in rows]))
        >= 0.9
    )


def test_recall_across_multiple_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 100))
    points = (
        centres[rng.integers(20, size=1500)] + rng.normal(5, 0.5, (1500, 100))
    ).astype(np.float32)
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    queries_df = as_queries(vectors_df.where("vec_id < 40"))
    quantizer = fit_quantizer(vectors_df, sample_size=500)
    neighbours = find_nearest_neighbours(
        vectors_df, queries_df, coder=quantizer, shard_size=400, block_size=16
    ).collect()
    assert (
        len(neighbours) == 400
        and reference_recall(neighbours, points.astype(float)) >= 0.9
    )
    assert measure_recall(vectors_df, queries_df, quantizer) >= 0.9


def test_handles_edge_case_rows_and_ties(spark):
    rows = [
        (0, [1, 0]),
        (5, [1, 1]),
        (4, [1, -1]),
        (4, [1, -1]),
        (4, [9, 9]),
        (6, [1, 0]),
        (None, [1, 0]),
    ]
    rows += [
        (7, None),
        (8, [0, 0]),
        (9, [1, None]),
        (10, [nan, 1]),
        (11, [inf, 1]),
        (12, []),
        (13, [1, 0, 0]),
    ]
    vectors_df = table(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "'x' AS id", "'x' AS shard"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, as_queries(vectors_df.where("vec_id = 0 OR vec_id > 6"))
    )
    assert collect_rows(neighbours_df) == [
        (0, 1, 6, 0.0),
        (0, 2, 4, 1.0),
        (0, 3, 5, 1.0),
    ]


def test_handles_empty_input(spark):
    assert (
        find_nearest_neighbours(
            table(spark, VECTORS_SCHEMA), as_queries(table(spark, VECTORS_SCHEMA))
        ).collect()
        == []
    )
