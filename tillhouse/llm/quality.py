"""Document quality scoring by weighted k-nearest neighbours in a latent semantic analysis (LSA) space."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    list_array_to_matrix,
    count_prior_occurrences,
    matrix_to_list_array,
    mix64,
)
from tillhouse.llm.corpus import sample_by_hash
from tillhouse.llm.words import Words
from tillhouse.llm.workers import compute_columns, map_texts
from tillhouse.scratch import materialize, scratch_scope

_WORD_TERMS, _SHAPE_TERMS = 1024, 510
_REPEAT_LENGTHS = (1, 3)
_NUM_FEATURES = _WORD_TERMS + _SHAPE_TERMS + len(_REPEAT_LENGTHS)
_BLOCK_ROWS = 128
_SVD_ITERATIONS = 4
# Similarities within this tolerance are treated as ties, regardless of floating-point summation order.
_TIE_TOLERANCE = 1e-9


def _classify_byte(byte: bytes) -> int:
    """Return the byte's character class. Symbols share one class so that noise features generalize across symbols."""
    class_matches = (
        byte.isdigit(),
        byte.isupper(),
        byte.islower() or not byte.isascii(),
        byte in b".,:;?'\"()",
        True,
    )
    return class_matches.index(True)


_BYTE_CLASSES = np.array(
    [_classify_byte(bytes([byte])) for byte in range(256)], np.uint64
)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding labelled unit vectors and the `projection` from term weights into their latent space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the mean label of each text's nearest examples, including ties, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        latent = _normalize_rows(_compute_term_weights(texts) @ self.projection)
        kth = max(0, len(self.labels) - self.neighbours)
        scores = np.full(len(texts), self.labels.mean())
        for start in range(0, len(texts), _BLOCK_ROWS):
            similarities = latent[start : start + _BLOCK_ROWS] @ self.vectors.T
            cutoffs = np.maximum(
                np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE,
                _TIE_TOLERANCE,
            )
            rows, neighbour_idx = np.divmod(
                np.flatnonzero(similarities >= cutoffs[:, None]), len(self.labels)
            )
            weights = similarities[rows, neighbour_idx]
            weight_sums, label_sums = (
                np.bincount(rows, values, len(similarities))
                for values in (weights, weights * self.labels[neighbour_idx])
            )
            np.divide(
                label_sums,
                weight_sums,
                out=scores[start : start + _BLOCK_ROWS],
                where=weight_sums > 0,
            )
        return scores.round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a model on at most `max_examples` documents with a `quality` of 0 or 1 in `labels`, joined on `doc_id`.

    `max_examples` also limits the data collected and broadcast. Null labels are ignored, and multiple labels for one id
    are averaged. Small training sets use fewer neighbours so that rare types of low-quality text aren't outvoted.
    """
    mean_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    with scratch_scope():
        matched_labels = materialize(
            mean_labels.join(docs.select("doc_id"), "doc_id", "semi")
        )
        sampled_labels = sample_by_hash(matched_labels, "doc_id", max_examples)
        labelled = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        texts = labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        examples = map_texts(
            texts, _featurize_examples, "doc_id long, label double, terms array<float>"
        ).toArrow()
    examples = examples.sort_by("doc_id")
    terms = list_array_to_matrix(examples["terms"], _NUM_FEATURES)
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))).astype(
        np.float32
    )
    projection = idf[:, None] * _top_singular_vectors(
        _normalize_rows(terms * idf), dimensions
    )
    k = min(neighbours, max(1, round(len(terms) ** 0.5 / 4)))
    vectors = _normalize_rows((terms @ projection).astype(np.float64))
    return QualityModel(
        projection.astype(np.float64), vectors, examples["label"].to_numpy(), k
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` from 0 to 1, computed solely from the full `text`. Higher is better.

    Texts with no similar example, including null, empty and blank texts, get the mean label. If the model has no
    examples, every score is 0.5.
    """
    return docs.withColumn("score", _build_score_column(docs.sparkSession, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Filter to rows whose `text` scores at least `min_score`, leaving their columns unchanged."""
    return docs.where(_build_score_column(docs.sparkSession, model) >= min_score)


def _build_score_column(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def score_batch(docs: pa.RecordBatch) -> dict[str, object]:
        return {"score": broadcast_model.value.score(docs["text"])}

    return compute_columns(spark, score_batch, "score double", text=F.col("text"))[
        "score"
    ]


def _featurize_examples(examples: pa.RecordBatch) -> dict[str, object]:
    terms = matrix_to_list_array(
        _compute_term_weights(examples["text"]).astype(np.float32)
    )
    return {"doc_id": examples["doc_id"], "label": examples["label"], "terms": terms}


def _compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of hashed term counts for words, word shapes and repeated n-grams.

    Shape and repetition features capture all-caps text, markup and spam, so they generalize to topics and languages
    missing from the training examples.
    """
    words = Words(texts)
    data = np.frombuffer(words.data, np.uint8)
    length_bucket = np.minimum((words.ends - words.starts + 1) // 3, 4).view(np.uint64)
    shapes = (
        _BYTE_CLASSES[data[words.starts]] << 16
        | _BYTE_CLASSES[data[words.ends - 1]] << 8
        | length_bucket
    )
    row_offsets = words.owners * _NUM_FEATURES
    flat_indices = [
        row_offsets + (words.hashes % _WORD_TERMS).view(np.int64),
        row_offsets + _WORD_TERMS + (mix64(shapes) % _SHAPE_TERMS).view(np.int64),
    ]
    for feature_idx, length in enumerate(_REPEAT_LENGTHS, _WORD_TERMS + _SHAPE_TERMS):
        flat_indices.append(
            row_offsets[count_prior_occurrences(words.grams(length), words.owners) > 0]
            + feature_idx
        )
    return np.sqrt(
        np.bincount(
            np.concatenate(flat_indices), minlength=len(texts) * _NUM_FEATURES
        ).reshape(len(texts), _NUM_FEATURES)
    )


def _top_singular_vectors(matrix: np.ndarray, num_components: int) -> np.ndarray:
    """Return the leading right singular vectors as columns, using randomized subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * num_components), np.float32
    )
    for _ in range(_SVD_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:num_components].T
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in place. All-zero rows are left unchanged."""
    matrix /= np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-30)[:, None]
    return matrix
