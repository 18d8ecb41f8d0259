"""Vectorized word splitting for batches of texts, using NumPy arrays instead of Python strings."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    runs,
    mix64,
)

NOT_WHITE_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        content[offsets[0] : offsets[-1]].to_pybytes() if content else b""
    ), offsets - offsets[0]


class Words:
    """The words of a batch of texts, in order. Null texts have none. `word_bytes` flags the byte values that form words.

    Word i is `data[starts[i]:ends[i]]`. Text t is `data[offsets[t]:offsets[t + 1]]`, and its word indices range from
    `bounds[t]` to `bounds[t + 1]`, exclusive.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE):
        self.data, self.offsets = concat_text_bytes(texts)
        self._in_word = np.frombuffer(self.data.translate(word_bytes), bool)
        is_text_start = np.zeros(len(self.data) + 1, bool)
        is_text_start[self.offsets] = True
        self.starts, self.ends = runs(self._in_word, is_text_start[:-1])
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return concat_ranges(0, self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.counts, self.counts) - self.positions

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        byte_windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            chunks = (
                byte_windows[starts] & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        tail_counts = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        tail_hashes = hash_chunks(
            np.repeat(self.starts[long_words], tail_counts)
            + 8 * concat_ranges(1, tail_counts),
            np.repeat(self.ends[long_words], tail_counts),
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(tail_hashes, lengths_to_offsets(tail_counts)[:-1])
        )
        return hashes

    def grams(self, length: int) -> np.ndarray:
        """Hash the n-gram of `length` words starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        for step in range(1, length):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes[:-step] += self.hashes[step:] * (self.remaining[:-step] > step)
        return mix64(ngram_hashes)

    def dictionary(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded Arrow array."""
        content = np.frombuffer(self.data, np.uint8)[self._in_word]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(content),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
