"""Corpus table readers, and the key, join and sampling helpers shared by the operators."""

import os
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace only.
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class Corpus:
    """A read-only folder with one Parquet file or dataset per table, named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        return self._read(
            "documents",
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        )

    @property
    def labels(self) -> DataFrame:
        return self._read("labels", "doc_id bigint, quality int, toxic int")

    @property
    def embeddings(self) -> DataFrame:
        return self._read("embeddings", "vec_id bigint, embedding array<float>")

    @property
    def pages(self) -> DataFrame:
        return self._read("pages", "page_id bigint, url string, html string")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file on the submitting machine. `folder` defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def null_to_empty(text: str | Column) -> Column:
    return F.coalesce(text, F.lit(""))


def document_key() -> dict[str, Column]:
    """Return the document identity and sort key: `id` (nulls last) and `variant`, a text hash for duplicate ids."""
    return {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)),
        "variant": F.hash("text"),
    }


def named(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def left_join_as_struct(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left-join `lookup_df` as a single struct column whose name is unused in `df`. Returns the result and that name.

    `join_keys` maps the key columns of `lookup_df` to expressions over `df`.
    """
    struct_name = "attached"
    while struct_name in map(str.lower, df.columns):
        struct_name += "_"
    join_conditions = [
        expr == F.col(struct_name)[field] for field, expr in join_keys.items()
    ]
    return (
        df.join(
            lookup_df.select(F.struct("*").alias(struct_name)), join_conditions, "left"
        ),
        struct_name,
    )


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to `size` rows for model fitting. Rows are selected by a hash of `key`, so reruns are deterministic."""
    normalized_hash = F.pmod(F.xxhash64(key), F.lit(2**52)) / 2**52
    # Pre-filter so that a very large number of tasks don't each contribute `size` rows to the global limit.
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.where(normalized_hash < fraction)
        .orderBy(normalized_hash, *df.columns)
        .limit(size)
    )
