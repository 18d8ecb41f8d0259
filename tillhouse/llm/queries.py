"""Queries that run each operator on a full table in a corpus directory, using the corpus pipeline's settings.

Results that would be as large as the corpus are reported as digests, which is enough to audit or compare runs.
Queries that can be expressed in SQL are followed by a constant with the DuckDB equivalent, which tests compare against.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.byte_pairs import BytePairCodec, encode_texts
from tillhouse.llm.corpus import (
    SPACE_PATTERN,
    Corpus,
    null_to_empty,
    get_vocabulary_path,
)
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.mixing import MixPlan, plan_mix, cyclic_weights
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.order_minhash import near_duplicate_classes
from tillhouse.llm.quality import QualityModel, fit_quality_model, score_quality
from tillhouse.llm.repeats import remove_repeated_passages
from tillhouse.llm.token_files import DocumentEncoder, TokenStore
from tillhouse.llm.web.extraction import extract_main_text, fit_block_labeller
from tillhouse.llm.workers import compute_columns
from tillhouse.scratch import create_scratch_dir

MIN_QUALITY = 0.3
END_OF_DOCUMENT_ID = 2


def is_held_out() -> Column:
    """Return a predicate matching the 20% of ids held out of training for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_default_quality_model(corpus: Corpus) -> QualityModel:
    return fit_quality_model(corpus.documents, corpus.labels.where(~is_held_out()))


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the total word count, with cyclic source weights 5, 2, 1 and at most two epochs per source."""
    return plan_mix(docs, cyclic_weights([5, 2, 1]), share=1.5, max_epochs=2)


def load_multilingual_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    return BytePairCodec.from_file(
        get_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the smallest id in its cluster of exact and near duplicates."""
    return near_duplicate_classes(Corpus(spark, data_dir).documents)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = Corpus(spark, data_dir).embeddings
    return find_nearest_neighbours(
        vectors,
        vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, and flag whether it was held out of training and meets the quality threshold."""
    corpus = Corpus(spark, data_dir)
    scored = score_quality(corpus.documents, fit_default_quality_model(corpus))
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through the BPE codec and return digests of the token ids and the decoded text."""
    encoded = encode_texts(
        Corpus(spark, data_dir).documents,
        load_multilingual_codec(tokenizer_dir),
        decode_again=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each matched license text or notice with its coverage and span. Unmatched documents get a row of nulls."""
    return scan_licenses(Corpus(spark, data_dir).documents).select(
        "doc_id", F.inline_outer("licenses")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    return build_default_mix(Corpus(spark, data_dir).documents).amounts()


def token_file_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to temporary token files, read them back, and return each one's location and checksum."""
    encoder = DocumentEncoder(
        get_vocabulary_path("word_bpe_49k.json", tokenizer_dir), END_OF_DOCUMENT_ID
    )
    store = TokenStore(spark, create_scratch_dir(spark, "tokens"))
    store.write(Corpus(spark, data_dir).documents, encoder)
    checksum = compute_columns(
        spark, _compute_checksums, "ids_crc32 long", ids=F.col("ids")
    )
    return store.documents().withColumns(checksum).drop("ids")


def _compute_checksums(rows: pa.RecordBatch) -> dict[str, object]:
    return {
        "ids_crc32": [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in rows["ids"]
        ]
    }


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = Corpus(spark, data_dir).pages
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and return per-document word counts and digests."""
    cleaned = remove_repeated_passages(Corpus(spark, data_dir).documents)
    normalized_text = F.trim(
        F.regexp_replace(
            null_to_empty("text"), rf"{SPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
           unnest([md5_number(array_to_string(words[i:i + 19], ' ')) FOR i IN range(1, len(words) - 18)]) AS phrase
    FROM texts
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, start) > 1
), removed AS (
    SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept.text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
