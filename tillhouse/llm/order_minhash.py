"""Near-duplicate detection by Order MinHash (Marçais et al., 2019), verified by banded alignment."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.alignment import is_within_edit_distance
from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    count_prior_occurrences,
    matrix_to_list_array,
    mix64,
)
from tillhouse.llm.corpus import named
from tillhouse.llm.linking import (
    PairVerifier,
    CandidateFilter,
    assign_document_clusters,
    find_similarity_edges,
    split_exact_duplicates,
)
from tillhouse.llm.words import Words
from tillhouse.llm.workers import compute_columns, map_texts
from tillhouse.scratch import keeps_only_result

_PARITY_LONGS = 64
_POSITION_BITS = np.uint64(2**32 - 1)
_SKETCH_SCHEMA = "node long, digest binary, sketch array<long>"
# Prevents floating-point rounding from rejecting a similarity that equals the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Computes Order MinHash sketches of texts.

    Each k-mer of `shingle_words` words is labelled with its number of prior occurrences in the text. Each of the
    `permutations` hash permutations selects the `sampled` smallest k-mers, which are then hashed in text order. Two
    texts are a candidate pair if they collide under any permutation. If they share a fraction J of their k-mers in the
    same order, the collision probability is 1 - (1 - J ** sampled) ** permutations. With the defaults, that is nearly
    100% for J >= 0.5, 99% when a tenth of the words are randomly edited, and 38% when a fifth are.
    """

    shingle_words: int = 5
    sampled: int = 3
    permutations: int = 64

    def sketch(self, words: Words) -> np.ndarray:
        """Return one hash per text and permutation. A text shorter than a k-mer is treated as a single k-mer."""
        kmer_starts = np.flatnonzero(
            (words.remaining >= self.shingle_words) | (words.positions == 0)
        )
        kmers = words.grams(self.shingle_words)[kmer_starts]
        text_ids = words.owners[kmer_starts]
        labelled = mix64(
            kmers + count_prior_occurrences(kmers, text_ids) * GOLDEN_GAMMA
        )
        text_starts = np.flatnonzero(words.positions[kmer_starts] == 0)
        multipliers = (
            mix64(np.arange(1, self.permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA)
            | 1
        )
        positions = np.arange(len(kmer_starts), dtype=np.uint64)
        ranks = np.empty_like(labelled)
        selected = np.empty(
            (self.sampled, self.permutations, len(text_starts)), np.int64
        )
        for permutation, multiplier in enumerate(multipliers):
            np.multiply(labelled, multiplier, out=ranks)
            ranks &= ~_POSITION_BITS
            ranks |= positions
            for min_positions in selected[:, permutation]:
                min_positions[:] = (
                    np.minimum.reduceat(ranks, text_starts) & _POSITION_BITS
                )
                ranks[min_positions] |= ~_POSITION_BITS
        sketches = np.tile(multipliers, (len(words.counts), 1))
        for kmer_positions in np.sort(selected, axis=0):
            sketches[text_ids[text_starts]] = mix64(
                sketches[text_ids[text_starts]] + labelled[kmer_positions].T
            )
        return sketches


@keeps_only_result
def near_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`, the smallest id in its connected component of near duplicates.

    Two texts are near duplicates if their sketches collide and their edit similarity is at least `threshold`. Edit
    similarity is 1 - (word-level edit distance / word count of the longer text). Case and whitespace differences are
    ignored. Bucket sizes are not capped, and a candidate pair is skipped only if it can't change the clusters.

    Null, empty and blank texts are duplicates of each other. Rows that share an id are treated as one document, which
    can match on any of its texts. Rows with a null id are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is above 0 and at most 1")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").where(
        "node IS NOT NULL"
    )
    distinct, duplicates = split_exact_duplicates(
        map_texts(texts, partial(_compute_sketches, method=method), _SKETCH_SCHEMA)
    )
    bucket_members = distinct.select("node", F.explode("sketch").alias("bucket"))
    prefilter = CandidateFilter(
        partial(_parity_signature_column, docs.sparkSession),
        partial(_passes_edit_lower_bound, threshold),
    )
    verifier = PairVerifier(
        texts.withColumnRenamed("text", "value"),
        partial(_meets_edit_similarity, docs.sparkSession, threshold),
    )
    return assign_document_clusters(
        distinct, duplicates, find_similarity_edges(bucket_members, prefilter, verifier)
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster, and all rows with a null id."""
    duplicates = near_duplicate_classes(docs, threshold, method).where(
        "doc_id <> class_id"
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


def _compute_sketches(docs: pa.RecordBatch, method: OrderMinHash) -> dict[str, object]:
    words = Words(pc.utf8_lower(docs["text"]))
    return {
        "node": docs["node"],
        "digest": [
            xxhash.xxh3_128_digest(hashes.tobytes())
            for hashes in _split_hashes_by_text(words)
        ],
        "sketch": matrix_to_list_array(method.sketch(words).view(np.int64)),
    }


def _parity_signature_column(spark: SparkSession, text: Column) -> Column:
    return F.struct(
        *named(
            compute_columns(
                spark,
                _compute_parity_signatures,
                "length long, parity array<long>",
                text=text,
            )
        )
    )


def _compute_parity_signatures(docs: pa.RecordBatch) -> dict[str, object]:
    words = Words(pc.utf8_lower(docs["text"]))
    num_bins = 64 * _PARITY_LONGS
    labelled = mix64(
        words.hashes
        + count_prior_occurrences(words.hashes, words.owners) * GOLDEN_GAMMA
    )
    counts = np.bincount(
        words.owners * num_bins + (labelled % num_bins).view(np.int64),
        minlength=len(docs) * num_bins,
    )
    parity = (
        np.packbits(counts.astype(np.uint8) & 1).view(np.int64).reshape(len(docs), -1)
    )
    return {"length": words.counts, "parity": matrix_to_list_array(parity)}


def _passes_edit_lower_bound(threshold: float, one: Column, other: Column) -> Column:
    """Check whether a lower bound on the edit distance is within the limit implied by `threshold`.

    Each `parity` bit records whether an odd number of the text's words hash to it. Words are labelled by occurrence so
    that repeats don't cancel out. An insertion or deletion flips one bit and changes the length by one; a substitution
    flips at most two bits.
    """
    max_edits = F.greatest(one.length, other.length) * (1 - threshold + _TOLERANCE)
    length_difference = F.abs(one.length - other.length)
    flips_per_long = F.zip_with(
        one.parity, other.parity, lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    hamming_distance = F.aggregate(
        flips_per_long, F.lit(0), lambda total, count: total + count
    )
    return (length_difference <= max_edits) & (
        hamming_distance + length_difference <= 2 * max_edits
    )


def _meets_edit_similarity(
    spark: SparkSession, threshold: float, one: Column, other: Column
) -> Column:
    kernel = partial(_align_pairs, threshold=threshold)
    return compute_columns(spark, kernel, "aligns boolean", one=one, other=other)[
        "aligns"
    ]


def _align_pairs(pairs: pa.RecordBatch, threshold: float) -> dict[str, object]:
    left, right = (
        _split_hashes_by_text(Words(pc.utf8_lower(texts))) for texts in pairs.columns
    )
    max_edit_ratio = 1 - threshold + _TOLERANCE
    return {
        "aligns": [
            is_within_edit_distance(a, b, int(max(len(a), len(b)) * max_edit_ratio))
            for a, b in zip(left, right)
        ]
    }


def _split_hashes_by_text(words: Words) -> list[np.ndarray]:
    return np.split(words.hashes, words.bounds[1:-1])
