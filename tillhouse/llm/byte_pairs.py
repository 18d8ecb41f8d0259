"""Byte-level BPE encoding with a finite-state transducer, and streaming decoding."""

import base64
import codecs
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import make_list_array, lengths_to_offsets
from tillhouse.llm.transducer import Transducer
from tillhouse.llm.word_cache import IdLists, WordCache, unpack
from tillhouse.llm.words import concat_text_bytes
from tillhouse.llm.workers import compute_columns

# The GPT-2 pre-tokenization pattern. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
# Lookup table of the bytes that cannot start a UTF-8 whitespace character.
_IS_NON_SPACE_START_BYTE = ~np.isin(
    np.arange(256), list(b" \t\n\v\f\r\xc2\xe1\xe2\xe3")
)
_IDS_PER_BATCH = 8192


class BytePairCodec:
    """A BPE encoder and decoder over token ranks. Its transducer is built lazily and grows as it processes input."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a .tiktoken file, in which each line has a base64-encoded token and its rank."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Special tokens are encoded as ordinary text.

        The pre-tokenizer always splits at a space followed by non-whitespace. Texts are chunked at those boundaries
        first, and only chunks that miss the cache are split further and run through the transducer.
        """
        data, offsets = concat_text_bytes(texts)
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(byte_values[:-1] == ord(" "))
        is_boundary[spaces] = _IS_NON_SPACE_START_BYTE[byte_values[spaces + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, id_offsets = self._cache.encode(
            data, boundaries[:-1], boundaries[1:], self._encode_chunks
        )
        return make_list_array(id_offsets[np.searchsorted(boundaries, offsets)], ids)

    def decode(self, ids: Sequence[int]) -> str:
        return "".join(
            self.decode_stream(
                ids[i : i + _IDS_PER_BATCH] for i in range(0, len(ids), _IDS_PER_BATCH)
            )
        )

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the decoded text of each chunk of ids as it arrives, then flush any buffered bytes.

        A token may end in the middle of a character. The incremental UTF-8 decoder buffers those bytes until a later
        chunk completes it. Null ids, unknown ids and invalid byte sequences decode to U+FFFD.
        """
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        unknown_id = len(self._spellings) - 1
        for chunk in chunks:
            ids = np.asarray(chunk, np.int64)
            tokens = self._spellings.take(np.minimum(ids.view(np.uint64), unknown_id))
            yield decoder.decode(
                pc.binary_join(make_list_array(np.array([0, len(ids)]), tokens), b"")[
                    0
                ].as_py()
            )
        yield decoder.decode(b"", final=True)

    def _encode_chunks(self, chunks: list[bytes]) -> IdLists:
        encode_piece = self._transducer.encode
        pieces_by_chunk = (_SPLIT_REGEX.findall(chunk.decode()) for chunk in chunks)
        return unpack(
            [
                b"".join([encode_piece(piece.encode()) for piece in pieces])
                for pieces in pieces_by_chunk
            ]
        )

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self._ranks)

    @cached_property
    def _cache(self) -> WordCache:
        # Limit the cache size to leave memory for the transducer's states.
        return WordCache(slot_bits=20, max_ids=4_000_000)

    @cached_property
    def _spellings(self) -> pa.Array:
        tokens = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens.get(rank, "�".encode()) for rank in range(max(tokens) + 2)]
        )


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, decode_again: bool = False
) -> DataFrame:
    """Add the token `ids` of each full `text` (empty for null). Rows are encoded independently, even duplicates.

    With `decode_again`, also add the text `decoded` from those ids, which avoids a second round trip to Python.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(batch: pa.RecordBatch) -> dict[str, object]:
        ids = codec_bc.value.encode(batch["text"])
        return (
            {"ids": ids, "decoded": _decode_lists(ids, codec_bc.value)}
            if decode_again
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded string" if decode_again else "ids array<int>"
    return docs.withColumns(
        compute_columns(docs.sparkSession, encode_batch, schema, text=F.col("text"))
    )


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add the text `decoded` from each row's `ids`. A null array decodes to an empty string."""
    codec_bc = df.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(batch: pa.RecordBatch) -> dict[str, object]:
        return {"decoded": _decode_lists(batch["ids"], codec_bc.value)}

    return df.withColumns(
        compute_columns(
            df.sparkSession, decode_batch, "decoded string", ids=F.col("ids")
        )
    )


def _decode_lists(id_lists: pa.ListArray, codec: BytePairCodec) -> list[str]:
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return [
        codec.decode(ids)
        for ids in np.split(id_lists.flatten().fill_null(-1).to_numpy(), offsets[1:-1])
    ]
