"""Convert raw documents to token ids: quality filtering, near and substring deduplication, source mixing, encoding.

Each stage takes a Spark session, the output of the previous stage and the corpus directory. Run the pipeline with
`spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import build_session
from tillhouse.folders import HadoopDirectory
from tillhouse.llm.byte_pairs import encode_texts
from tillhouse.llm.corpus import Corpus
from tillhouse.llm.order_minhash import drop_near_duplicates
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import (
    MIN_QUALITY,
    load_multilingual_codec,
    build_default_mix,
    fit_default_quality_model,
)
from tillhouse.llm.repeats import remove_repeated_passages
from tillhouse.scratch import create_scratch_dir, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a model trained on the corpus labels. Null texts score the mean label."""
    return _select_document_columns(
        drop_low_quality(
            docs, fit_default_quality_model(Corpus(spark, sf_dir)), MIN_QUALITY
        )
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per cluster. Null and empty texts form one cluster."""
    return _select_document_columns(drop_near_duplicates(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier passages and drop documents that lose all their words. Null texts stay null."""
    cleaned_df = remove_repeated_passages(docs)
    # Use explode because a filter would be pushed below the projection and evaluate the removal twice for every text.
    keep_row = F.expr(
        "explode(if(n_removed = 0 OR n_removed < n_words, array(true), array()))"
    )
    return _recompute_n_chars(cleaned_df.withColumn("stays", keep_row))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the default mix. Documents without words are dropped."""
    return _recompute_n_chars(build_default_mix(docs).apply(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's text as token ids. Null texts produce an empty array."""
    encoded_df = encode_texts(docs, load_multilingual_codec())
    return encoded_df.select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents, checkpointing each stage's output as Parquet.

    Each stage writes to its own subdirectory of `output_dir`, so a rerun resumes after the last completed stage.
    Without `output_dir`, output goes to the shared scratch directory and is kept until the application ends.
    """
    output = HadoopDirectory(spark, output_dir or create_scratch_dir(spark, "corpus"))
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        if not output.exists(f"{name}/_SUCCESS"):
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(f"{output.path}/{name}")
        docs = spark.read.parquet(f"{output.path}/{name}")
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select("doc_id", "text", "lang", "source", "n_chars")


def _recompute_n_chars(df: DataFrame) -> DataFrame:
    return _select_document_columns(
        df.withColumn("n_chars", F.length("text").cast("long"))
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for each stage's result")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
