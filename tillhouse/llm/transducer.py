"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer from bytes to tokens.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, 2023). This defines a nondeterministic transducer that chooses where the current token
starts and validates it against the previous token. Each deterministic state is the set of remaining candidate
tokenizations. Their common prefix is emitted, so a state is identified by the bytes still pending, and the lookahead is
bounded by the vocabulary rather than by the text.
"""

from collections.abc import Mapping
from math import inf

# Token ids are packed as little-endian integers of this many bytes, so outputs can be concatenated.
ID_BYTES = 4


class Transducer:
    """BPE encoder for `ranks`, which maps each token to its id. Lower ids have higher merge priority.

    Caches about `max_states` states. At that limit the cache is cleared and rebuilt, which does not affect results.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_states: int = 340_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for every single byte"
            )
        self._ranks = ranks
        self._max_states = max_states
        self._ids = {
            token: rank.to_bytes(ID_BYTES, "little") for token, rank in ranks.items()
        }
        self._tokens = {packed_id: token for token, packed_id in self._ids.items()}
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._longest = max(map(len, ranks))
        self._bytes = [bytes([byte]) for byte in range(256)]
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Return the packed token ids for one piece of text, skipping merges if it is already in the vocabulary."""
        if (token_id := self._ids.get(piece)) is not None:
            return token_id
        state, output = b"", []
        for byte in piece:
            buffer = state + self._bytes[byte]
            state, emitted = self._transitions.get(buffer) or self._determinise(buffer)
            output.append(emitted)
        output.append(self._ending(state))
        return b"".join(output)

    def _determinise(self, buffer: bytes) -> tuple[bytes, bytes]:
        """Build and cache the transition for `buffer`, emitting the common prefix of all candidate tokenizations."""
        if (
            len(self._transitions) >= self._max_states
            or len(self._neighbours) >= self._max_states
        ):
            self._forget()
        common_prefix = b""
        if buffer not in self._prefixes:
            starts = range(max(1, len(buffer) - self._longest), len(buffer))
            candidates = [
                self._ending(buffer[:start])
                for start in starts
                if buffer[start:] in self._prefixes
            ]
            common_prefix = self._ending(buffer)
            for candidate in candidates:
                while not candidate.startswith(common_prefix):
                    common_prefix = common_prefix[:-ID_BYTES]
        pending = buffer
        for i in range(0, len(common_prefix), ID_BYTES):
            pending = pending[len(self._tokens[common_prefix[i : i + ID_BYTES]]) :]
        transition = self._transitions[buffer] = pending, common_prefix
        return transition

    def _ending(self, pending: bytes) -> bytes:
        """Return a state's end-of-input output: the only candidate whose last token can follow the previous one."""
        if (cached := self._endings.get(pending)) is not None:
            return cached
        for start in range(max(0, len(pending) - self._longest), len(pending)):
            if (last_id := self._ids.get(pending[start:])) is not None:
                prefix_ids = self._ending(pending[:start])
                if self._stand_together(prefix_ids[-ID_BYTES:] + last_id):
                    final_output = self._endings[pending] = prefix_ids + last_id
                    return final_output
        raise AssertionError("every byte string has an encoding")

    def _stand_together(self, pair: bytes) -> bool:
        """Check whether re-encoding the bytes of a token pair, or of a lone first token, yields the same tokens."""
        if (is_valid := self._neighbours.get(pair)) is None:
            tokens = [
                self._tokens[pair[i : i + ID_BYTES]]
                for i in range(0, len(pair), ID_BYTES)
            ]
            is_valid = self._neighbours[pair] = self._merge(b"".join(tokens)) == tokens
        return is_valid

    def _merge(self, text: bytes) -> list[bytes]:
        get_rank = self._ranks.get
        parts = [self._bytes[byte] for byte in text]
        ranks = [get_rank(text[i : i + 2], inf) for i in range(len(text) - 1)]
        while ranks and (min_rank := min(ranks)) < inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], inf)
        return parts

    def _forget(self) -> None:
        self._transitions: dict[bytes, tuple[bytes, bytes]] = {}
        self._endings: dict[bytes, bytes] = {b"": b""}
        self._neighbours: dict[bytes, bool] = {}
