import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, generate_text, read_sample_table
from tests.support import get_data_dir, collect_rows, table
from tillhouse.llm import quality, queries
from tillhouse.llm.quality import drop_low_quality, fit_quality_model, score_quality

LABELS_SCHEMA = "doc_id bigint, quality int"


def shouting(seed):
    # Synthetic low-quality text.
    return " ".join(f"{word.upper()}!!!" for word in generate_text(seed, 80).split())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 80) if seed % 4 else shouting(seed))
        for seed in range(400)
    ]
    labels = [
        *[(seed, int(seed % 4 > 0)) for seed in range(400)],
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    docs = documents(spark, [*rows, rows[0]], "label")
    return fit_quality_model(
        docs, table(spark, LABELS_SCHEMA, labels), max_examples=200
    )


def test_accuracy_on_held_out_labels(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_table("labels", "sf0.01")
    }
    scored = queries.quality_scores(spark, get_data_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    held_out_pairs = [
        (row.predicted, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    predictions, true_labels = np.array(held_out_pairs).T
    assert np.mean(predictions == true_labels) > max(0.9, true_labels.mean())


def test_blockwise_knn_scores_match_reference(model):
    texts = pa.array(
        [
            f"{generate_text(seed, seed % 160)} {shouting(seed)}"
            for seed in range(1000, 1300)
        ]
    )
    expected = []
    for latent in quality._compute_term_weights(texts) @ model.projection:
        cosines = model.vectors @ latent / np.linalg.norm(latent)
        nearest = np.argsort(-cosines)[: model.neighbours]
        expected.append(np.average(model.labels[nearest], weights=cosines[nearest]))
    assert len(model.labels) == 200
    assert model.score(texts) == pytest.approx(expected, abs=1e-8)


def test_handles_edge_case_rows(spark, model):
    mostly_low_quality = " ".join(
        [generate_text(1, 200), *map(shouting, range(500, 1000))]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(900, 50_000)),
        (4, mostly_low_quality),
        (None, shouting(901)),
        (2, ""),
    ]
    docs = documents(spark, rows, "score")
    mean_label = pytest.approx(model.labels.mean())
    expected = [
        (None, 0),
        (1, mean_label),
        (2, mean_label),
        (2, mean_label),
        (3, 1),
        (4, 0),
    ]
    assert collect_rows(score_quality(docs, model), "doc_id", "score") == expected
    assert collect_rows(drop_low_quality(docs, model, 0.3), "doc_id", "score") == [
        (n, "score") for n in (1, 2, 2, 3)
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    untrained = fit_quality_model(documents(spark, []), table(spark, LABELS_SCHEMA))
    assert collect_rows(
        score_quality(documents(spark, [(1, "text")]), untrained), "score"
    ) == [(0.5,)]
    assert score_quality(documents(spark, []), untrained).collect() == []
