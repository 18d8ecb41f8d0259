"""Store token ids as Parquet list columns, laid out for predicate pushdown and column pruning.

A store has two tables. `tokens` has one file per shard and one row per document, sorted by id, with its `shard`, its
`offset` within the shard, `n_tokens` and the `ids` list. Row groups and pages are small and Parquet indexes the pages,
so a filter on id or offset skips unrelated data, and a query that omits `ids` reads no tokens. `shards` records each
shard's start offset in the global token stream. It is written last, so its presence marks the store as complete.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from tillhouse.llm.arrays import make_list_array
from tillhouse.llm.word_cache import IdLists, WordCache, unpack
from tillhouse.llm.words import Words
from tillhouse.llm.workers import map_batches, slice_batches
from tillhouse.operators.lookups import lookup_join
from tillhouse.operators.ordering import TotalOrder
from tillhouse.scratch import scratch_scope

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start long, shard_tokens long"
_WORDS_PER_CALL = 64
_SPACING_PROBE = " It's  a\tsmall,\r\nsmall\vworld\f: 12 ́é\n\n"


@dataclass(frozen=True)
class Layout:
    """Parquet storage settings for token ids.

    Dictionary encoding suits small vocabularies. Delta encoding avoids loading a dictionary page to read a few rows.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 256

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": "snappy",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


class DocumentEncoder:
    """Tokenizes full texts using a `tokenizers` file, appending `end_id` to each and no other special tokens."""

    def __init__(self, path: str | Path, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = (
            self._by_word(texts) if self._ignores_spacing else self._by_text(texts)
        )
        return make_list_array(
            offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], self._end_id)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        """Whether the tokenizer drops whitespace and encodes words independently, which allows per-word caching."""
        text_ids, *word_ids = self._packed_ids(
            [_SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        return self._tokenizer.pre_tokenizer is not None and text_ids == b"".join(
            word_ids
        )

    @cached_property
    def _line_break_id(self) -> int:
        """The newline token id. Words never contain a newline, so it can delimit many words encoded in one call."""
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return self._tokenizer.token_to_id("\n")

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()

    def _by_text(self, texts: pa.Array) -> IdLists:
        return unpack(self._packed_ids(texts.fill_null("").to_pylist()))

    def _by_word(self, texts: pa.Array) -> IdLists:
        words = Words(texts)
        ids, offsets = self._cache.encode(
            words.data, words.starts, words.ends, self._encode_words
        )
        return ids, offsets[words.bounds]

    def _encode_words(self, words: list[bytes]) -> IdLists:
        delimiter_id = self._line_break_id
        chunks = [
            b"\n".join([*batch, b""]).decode()
            for batch in batched(words, _WORDS_PER_CALL)
        ]
        ids, _ = unpack(self._packed_ids(chunks))
        return ids[ids != delimiter_id], np.append(
            0, np.flatnonzero(ids == delimiter_id) - np.arange(len(words))
        )

    def _packed_ids(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<i4").tobytes() for encoding in encodings]


@dataclass(frozen=True)
class TokenStore:
    """A directory of token files on any file system that Spark can access."""

    spark: SparkSession
    path: str

    def write(
        self, docs: DataFrame, encoder: DocumentEncoder, layout: Layout = Layout()
    ) -> None:
        """Tokenize each row's `text` and write the ids in ascending `doc_id` order. The store must not already exist.

        A null text is treated as empty and produces only the end id. Null ids sort last. Duplicate rows are preserved,
        and texts that share an id are ordered by hash. Empty input produces an empty store.
        """
        broadcast_encoder = self.spark.sparkContext.broadcast(encoder)

        def encode_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[dict[str, object]]:
            tokens_written = 0
            for batch in slice_batches(batches):
                ids = broadcast_encoder.value.encode(batch["text"])
                offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
                tokens_written = offsets[-1]
                locations = {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": offsets[:-1],
                }
                yield {**locations, "n_tokens": np.diff(offsets), "ids": ids}

        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        shards = (
            docs.select("doc_id", "text")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        tokens = map_batches(
            shards.withColumn("shard", F.spark_partition_id()),
            encode_shard,
            _TOKENS_SCHEMA,
        )
        tokens.write.options(**layout.writer_options()).parquet(f"{self.path}/tokens")
        with scratch_scope():
            shard_sizes = (
                self._tokens()
                .groupBy("shard")
                .agg(F.sum("n_tokens").alias("shard_tokens"))
            )
            ordered_shards = TotalOrder(shard_sizes, ["shard"], ["shard_tokens"])
            start = ordered_shards.running_total("shard_tokens") - F.col("shard_tokens")
            ordered_shards.with_columns(shard_start=start).write.parquet(
                f"{self.path}/shards"
            )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, global `start` offset, `n_tokens` and `ids`, ready to project or filter."""
        return self._placed(self._tokens())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the token ids at global positions [`start`, `end`), one row per document, clipped to that range."""
        overlapping_shards = self._shards().where(
            (F.col("shard_start") < end)
            & (F.expr("shard_start + shard_tokens") > start)
        )
        first, last = overlapping_shards.agg(
            F.min(F.struct("*")), F.max(F.struct("*"))
        ).first()
        if first is None or end <= start:
            return self.documents().limit(0)
        shard, offset = F.col("shard"), F.col("offset")
        docs_up_to_start = self._tokens().where(
            (shard == first.shard) & (offset <= start - first.shard_start)
        )
        first_offset = docs_up_to_start.agg(F.max(offset)).first()[0] or 0
        from_start = (shard > first.shard) | (shard == first.shard) & (
            offset >= first_offset
        )
        before_end = (shard < last.shard) | (shard == last.shard) & (
            offset < end - last.shard_start
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.expr("start + n_tokens"), F.lit(end)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        documents = self._placed(self._tokens().where(from_start & before_end))
        return documents.select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("ids"),
        )

    def _placed(self, tokens: DataFrame) -> DataFrame:
        joined = lookup_join(tokens, self._shards(), ["shard"])
        return joined.select(
            "doc_id", F.expr("shard_start + offset").alias("start"), "n_tokens", "ids"
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.path}/shards")
