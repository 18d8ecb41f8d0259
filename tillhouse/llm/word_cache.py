"""A cache of token ids per word, so the tokenizer only runs on cache misses."""

from collections.abc import Callable

import numpy as np

from tillhouse.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges, mix64

# Lists of ids, stored as flattened values and list offsets.
type IdLists = tuple[np.ndarray, np.ndarray]
type WordEncoder = Callable[[list[bytes]], IdLists]

_KEY_BYTES = 24
# A key is the word itself, padded with a byte that never occurs in UTF-8.
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_COUNT_BITS = 31


class WordCache:
    """A fixed-size, direct-mapped cache with vectorized lookups, about 100 MB by default.

    Each word maps to one slot and evicts any existing entry. Words too long for a key are encoded every time.
    """

    def __init__(self, slot_bits: int = 21, max_ids: int = 10_000_000):
        self._slot_bits = slot_bits
        self._max_ids = max_ids
        self._slots = np.zeros((1 << slot_bits, 4), np.uint64)
        self._ids = np.empty(max_ids, np.int32)
        self._used = 0

    def encode(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray, encoder: WordEncoder
    ) -> IdLists:
        """Return the token ids of each word `data[start:end]`, using `encoder` for cache misses."""
        key_windows = np.ndarray(
            len(data) + 1, f"V{_KEY_BYTES}", data + bytes(_KEY_BYTES), strides=(1,)
        )
        keys = key_windows[starts].view(np.uint64).reshape(-1, 3) | _PADDING_MASKS.take(
            ends - starts, axis=0, mode="clip"
        )
        hashes = mix64(
            (keys[:, 2] * GOLDEN_GAMMA + keys[:, 1]) * GOLDEN_GAMMA + keys[:, 0]
        )
        slots = (hashes >> (64 - self._slot_bits)).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        is_cacheable = ends - starts <= _KEY_BYTES
        spans = entries[:, 3].astype(np.int64)
        key_matches = (
            (entries[:, 0] == keys[:, 0])
            & (entries[:, 1] == keys[:, 1])
            & (entries[:, 2] == keys[:, 2])
        )
        misses = np.flatnonzero(~(key_matches & is_cacheable & (spans > 0)))
        words = [
            data[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        spans[misses] = self._store(words, encoder)
        misses = misses[is_cacheable[misses]]
        self._slots[slots[misses]] = np.column_stack(
            [keys[misses], spans[misses].view(np.uint64)]
        )
        counts = spans & (2**_COUNT_BITS - 1)
        ids = self._ids.take(concat_ranges(spans >> _COUNT_BITS, counts))
        if self._used > 0.9 * self._max_ids:
            self._slots[:], self._used = 0, 0
        return ids, lengths_to_offsets(counts)

    def _store(self, words: list[bytes], encoder: WordEncoder) -> np.ndarray:
        """Encode words and append their ids. Return each word's offset and id count, packed into one integer."""
        word_to_index: dict[bytes, int] = {}
        indices = [word_to_index.setdefault(word, len(word_to_index)) for word in words]
        ids, offsets = encoder(list(word_to_index))
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        return ((start + offsets[:-1]) << _COUNT_BITS | np.diff(offsets))[indices]


def unpack(packed: list[bytes]) -> IdLists:
    """Decode lists of little-endian 32-bit ids."""
    sizes = np.fromiter(map(len, packed), np.int64, len(packed))
    return np.frombuffer(b"".join(packed), "<i4"), lengths_to_offsets(sizes // 4)
