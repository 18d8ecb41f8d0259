"""Approximate nearest neighbours by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are quantized to 64-bit codes using a learned rotation. Each code is split into four substrings, each with its
own hash table. Two codes that differ in r bits differ in at most r / 4 bits of some substring, so probing the tables to
that distance retrieves every code within the radius. Candidates are then re-ranked by exact distance.

The index is sharded and each query block is cogrouped with each shard, so a task holds at most one of each at a time.
"""

import math
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import list_array_to_matrix, lengths_to_offsets, concat_ranges
from tillhouse.llm.corpus import sample_by_hash
from tillhouse.llm.workers import ship_library

CODE_BITS = 64
_NUM_SUBSTRINGS = 4
_SUBSTRING_CARDINALITY = 2 ** (CODE_BITS // _NUM_SUBSTRINGS)
_ITQ_ITERATIONS = 30
_CALIBRATION_QUERIES = 256
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class BinaryQuantizer:
    """A learned binary quantizer. Searches extend `slack` bits beyond the radius that yields enough candidates."""

    centre: np.ndarray
    projection: np.ndarray
    slack: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.projection > 0, axis=1).view(
            np.uint64
        )[:, 0]


class MultiIndex:
    """An index with one hash table per substring, mapping each substring value to the rows that contain it."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        substrings = (
            np.ascontiguousarray(codes).view(np.uint16).reshape(-1, _NUM_SUBSTRINGS).T
        )
        self._rows = np.argsort(substrings, axis=1, kind="stable")
        self._sizes = [
            np.bincount(values, minlength=_SUBSTRING_CARDINALITY).astype(np.int32)
            for values in substrings
        ]
        self._starts = [lengths_to_offsets(sizes) for sizes in self._sizes]

    def search(self, code: np.uint64, min_candidates: int, slack: int) -> np.ndarray:
        """Return all rows up to `slack` bits beyond the smallest Hamming radius containing `min_candidates` rows."""
        distances = np.full(len(self._codes), CODE_BITS + 1, np.uint8)
        substrings = np.array([code]).view(np.uint16).tolist()
        max_radius = CODE_BITS
        for radius in range(CODE_BITS + 1):
            # Each step probes one table one bit further, which covers every code within `radius` bits.
            num_flips, table = divmod(radius, _NUM_SUBSTRINGS)
            probes = _bit_flip_masks(num_flips) ^ substrings[table]
            probes = probes[self._sizes[table][probes] > 0]
            rows = self._rows[table][
                concat_ranges(self._starts[table][probes], self._sizes[table][probes])
            ]
            distances[rows] = np.bitwise_count(self._codes[rows] ^ code)
            if (
                radius + slack < max_radius
                and np.count_nonzero(distances <= radius) >= min_candidates
            ):
                max_radius = radius + slack
            if radius == max_radius:
                break
        return np.flatnonzero(distances <= max_radius)


def fit_quantizer(
    vectors: DataFrame, k: int = 10, recall: float = 0.98, sample_size: int = 8192
) -> BinaryQuantizer:
    """Fit a quantizer on at most `sample_size` vectors and calibrate its slack to the target `recall` at k.

    The quantizer uses the most common `embedding` dimension, preferring the smaller one on a tie.
    """
    valid_df = _filter_valid_vectors(vectors, "vec_id")
    mode_row = (
        valid_df.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if mode_row is None:
        return BinaryQuantizer(np.zeros(0), np.zeros((0, CODE_BITS)), CODE_BITS)
    sample_df = sample_by_hash(
        valid_df.where(F.size("embedding") == mode_row.length), "id", sample_size
    )
    sample = list_array_to_matrix(
        sample_df.toArrow()["embedding"], mode_row.length
    ).astype(np.float64)
    centre = sample.mean(axis=0)
    coder = BinaryQuantizer(centre, _iterative_quantization(sample - centre), CODE_BITS)
    return replace(
        coder, slack=_calibrate_radius_slack(sample, coder.encode(sample), k, recall)
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    coder: BinaryQuantizer | None = None,
    shard_size: int = 16384,
    block_size: int = 4096,
) -> DataFrame:
    """Find the approximate k nearest vectors (`vec_id`, `embedding`) for each query (`query_id`, `embedding`).

    Returns `query_id`, a one-based `rank`, `vec_id` and `score`, the Euclidean distance in double precision. Ties are
    broken by the smaller id, and vectors with the query's own id are excluded. If there are fewer than k candidates,
    all are returned.

    Rows are ignored if the id is null or the vector is null, is all zeros, doesn't match the quantizer's dimension, or
    contains a null or non-finite value. Duplicate ids are returned once, with their smallest distance.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    coder = coder or fit_quantizer(vectors, k)
    dim_matches = F.size("embedding") == len(coder.centre)
    index_df = _filter_valid_vectors(vectors, "vec_id").where(dim_matches)
    query_df = _filter_valid_vectors(queries, "query_id").where(dim_matches)
    num_shards = math.ceil(vectors.count() / shard_size) or 1
    num_blocks = math.ceil(queries.count() / block_size) or 1
    index_df = _assign_shards_and_blocks(
        index_df,
        shard=_hash_partition_id(num_shards),
        block=_explode_partition_ids(num_blocks),
    )
    query_df = _assign_shards_and_blocks(
        query_df,
        shard=_explode_partition_ids(num_shards),
        block=_hash_partition_id(num_blocks),
    )

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, coder, k)

    cogrouped = index_df.groupBy("shard", "block").cogroup(
        query_df.groupBy("shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        search_cogroup, "query_id long, vec_id long, score double"
    )
    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def measure_recall(
    vectors: DataFrame, queries: DataFrame, coder: BinaryQuantizer, k: int = 10
) -> float:
    """Measure the quantizer's recall at k against an exhaustive search."""
    approx = find_nearest_neighbours(vectors, queries, k, coder).select(
        "query_id", "vec_id", F.lit(1.0).alias("found")
    )
    exact = find_nearest_neighbours(
        vectors, queries, k, replace(coder, slack=CODE_BITS)
    )
    recall = (
        exact.join(approx, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.coalesce("found", F.lit(0.0))))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return (F.abs(value) < math.inf).eqNullSafe(True)

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    return df.select(F.col(id_column).cast("long").alias("id"), "embedding").where(
        F.col("id").isNotNull() & is_valid
    )


def _assign_shards_and_blocks(df: DataFrame, shard: Column, block: Column) -> DataFrame:
    return df.distinct().select(
        "id", "embedding", shard.alias("shard"), block.alias("block")
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.hash("id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _search_shard(
    shard: pa.Table, block: pa.Table, coder: BinaryQuantizer, k: int
) -> pa.Table:
    if not len(shard) or not len(block):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    ids = shard["id"].to_numpy()
    vectors, queries = (
        list_array_to_matrix(table["embedding"], len(coder.centre))
        for table in (shard, block)
    )
    index = MultiIndex(coder.encode(vectors))
    min_candidates = k + 1 + len(ids) - len(np.unique(ids))
    results = []
    for query_id, query, code in zip(
        block["id"].to_numpy(), queries.astype(np.float64), coder.encode(queries)
    ):
        rows = index.search(code, min_candidates, coder.slack)
        rows = rows[ids[rows] != query_id]
        differences = vectors[rows] - query
        distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
        if len(rows) > min_candidates:
            within_cutoff = (
                distances <= np.partition(distances, min_candidates)[min_candidates]
            )
            rows = rows[within_cutoff]
            distances = distances[within_cutoff]
        nearest = np.lexsort((ids[rows], distances))[: min_candidates - 1]
        results.append(
            (np.full(len(nearest), query_id), ids[rows[nearest]], distances[nearest])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        schema=_SEARCH_RESULT_SCHEMA,
    )


def _iterative_quantization(centred: np.ndarray) -> np.ndarray:
    """Rotate the principal components to minimize binary quantization error (ITQ; Gong and Lazebnik, 2011)."""
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
    reduced = centred @ components
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(CODE_BITS, CODE_BITS))
    ).Q[: reduced.shape[1]]
    for _ in range(_ITQ_ITERATIONS):
        u, _, vh = np.linalg.svd(
            reduced.T @ np.sign(reduced @ rotation), full_matrices=False
        )
        rotation = u @ vh
    return components @ rotation


def _calibrate_radius_slack(
    sample: np.ndarray, codes: np.ndarray, k: int, recall: float
) -> int:
    """Return the `recall` quantile of how many bits the true k nearest neighbours lie beyond the k-th nearest code."""
    if len(sample) <= k + 1:
        return CODE_BITS
    squared_norms = np.square(sample).sum(axis=1)
    excess_bits = []
    for query_idx in range(min(len(sample), _CALIBRATION_QUERIES)):
        nearest = np.argpartition(squared_norms - 2 * (sample @ sample[query_idx]), k)[
            : k + 1
        ]
        hamming_distances = np.bitwise_count(codes ^ codes[query_idx]).astype(int)
        excess_bits.extend(
            hamming_distances[nearest[nearest != query_idx]]
            - np.partition(hamming_distances, k)[k]
        )
    return max(0, int(np.quantile(excess_bits, recall, method="higher")))


@cache
def _bit_flip_masks(count: int) -> np.ndarray:
    """Return all substring values with exactly `count` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(_SUBSTRING_CARDINALITY)) == count)
