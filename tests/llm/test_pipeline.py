from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import apply_random_edits, read_sample_table, words_of
from tests.support import make_arrow_table
from tillhouse.llm.queries import load_multilingual_codec

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
JUNK, COPY, NEAR_COPY, QUOTER, NULLS = range(1000, 1005)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return each stage's output for sample data injected with low-quality text, duplicates and a repeated passage."""
    corpus_dir, docs, labels = (
        tmp_path_factory.mktemp("corpus"),
        read_sample_table("documents"),
        read_sample_table("labels"),
    )
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"]}
    original, other = [
        row["text"]
        for row in docs
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 2000
    ][:2]
    text_with_quote = " ".join(
        [*reversed(words_of(other)), *words_of(original)[40:100]]
    )
    injected_texts = {
        JUNK: "$$$ ".join(words_of(other)),
        COPY: original,
        NEAR_COPY: apply_random_edits(original, 0, 5),
        QUOTER: text_with_quote,
    }
    docs += [
        {"doc_id": doc_id, "text": text, "source": "planted"}
        for doc_id, text in injected_texts.items()
    ]
    docs.append({"doc_id": NULLS})
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, docs), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int, toxic int", labels),
        corpus_dir / "labels.parquet",
    )
    assert (
        corpus_pipeline.run(spark, str(corpus_dir), str(corpus_dir / "out")).columns[-1]
        == "ids"
    )
    return {"folder": corpus_dir} | {
        name: pq.read_table(corpus_dir / "out" / name).to_pylist()
        for name in STAGE_NAMES
    }


def test_each_filter_takes_effect(results):
    injected_ids = {
        name: {row["doc_id"] for row in results[name] if row["doc_id"] >= JUNK}
        for name in STAGE_NAMES
    }
    assert injected_ids["quality_classifier"] == {COPY, NEAR_COPY, QUOTER, NULLS}
    assert (
        injected_ids["near_dedup"] == injected_ids["substring_dedup"] == {QUOTER, NULLS}
    )
    assert len(results["substring_dedup"]) > 0.7 * len(read_sample_table("documents"))
    before, after = (
        words_of(row["text"])
        for name in STAGE_NAMES[1:3]
        for row in results[name]
        if row["doc_id"] == QUOTER
    )
    assert after == before[:-60]


def test_mixed_output_meets_target_size_and_is_encoded(results):
    before, after = (
        sum(len(words_of(row["text"])) for row in results[name])
        for name in STAGE_NAMES[2:4]
    )
    assert after == pytest.approx(1.5 * before, abs=2)
    assert all(row["n_chars"] == len(row["text"]) for row in results["source_mixing"])
    codec = load_multilingual_codec()
    decoded = Counter(
        (row["doc_id"], codec.decode(row["ids"]))
        for row in results["byte_pair_encoding"]
    )
    assert decoded == Counter(
        (row["doc_id"], row["text"]) for row in results["source_mixing"]
    )


def test_rerun_skips_completed_stages(spark, results, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    resumed_df = corpus_pipeline.run(
        spark, str(results["folder"]), str(results["folder"] / "out")
    )
    assert resumed_df.count() == len(results["byte_pair_encoding"])
