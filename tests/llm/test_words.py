import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import edit_distance, generate_text, words_of
from tillhouse.llm.alignment import find_best_local_alignment, is_within_edit_distance
from tillhouse.llm.word_cache import WordCache, unpack
from tillhouse.llm.words import Words
from tillhouse.llm.workers import slice_batches, rebatch_by_key

SEQUENCES = st.lists(st.integers(0, 3), max_size=70)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\n\t\0 ", max_size=40), max_size=8))
def test_words_and_hashes_match_regex_tokenizer(texts):
    words = Words(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert words.dictionary().to_pylist() == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    ngrams = [
        tuple(tokens[i : i + 3])
        for tokens in map(words_of, texts)
        for i in range(len(tokens))
    ]
    for values, hashes in (
        (expected, words.hashes.tolist()),
        (ngrams, words.grams(3).tolist()),
    ):
        assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_banded_edit_distance_is_exact_at_threshold(left, right):
    distance = edit_distance(left, right)
    arrays = [np.array(sequence, np.uint64) for sequence in (left, right)]
    assert is_within_edit_distance(*arrays, distance)
    assert not is_within_edit_distance(*arrays, distance - 1)


def test_edit_distance_band_widens_for_large_offset():
    left = np.arange(1000, dtype=np.uint64)
    right = np.arange(100, 1100, dtype=np.uint64)
    assert is_within_edit_distance(left, right, 200) and not is_within_edit_distance(
        left, right, 199
    )


def test_local_alignment_spans_gaps_only_within_band():
    pattern = [1, 2, 3, 4, 5]
    text = [9, 1, 2, 3, 8, 8, 4, 5, 9]
    assert find_best_local_alignment(pattern, text, 0, 4) == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 6),
        (4, 7),
    ]
    assert find_best_local_alignment(pattern, text, 0, 2) == [(0, 1), (1, 2), (2, 3)]


def test_slice_batches_limits_size_and_preserves_rows():
    texts = [None, "x" * 2_000_000, *["y" * 1000] * 3000]
    slices = list(slice_batches([pa.record_batch({"text": texts})]))
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert max(map(len, slices)) < 600


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3], [4], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1],
        [2, 2, 2],
        [3],
        [4, 4],
    ]


def test_word_cache_encodes_correctly_despite_slot_collisions():
    def encode_bytes(words):
        return unpack(
            [np.frombuffer(word, np.uint8).astype("<i4").tobytes() for word in words]
        )

    cache = WordCache(slot_bits=3, max_ids=900)
    for text in [
        "",
        "\0" * 24,
        "x" * 24,
        "x" * 25,
        "x x\0",
        "y" * 5000,
        *[generate_text(seed % 3, 30) for seed in range(20)],
    ]:
        words = Words(pa.array([text]))
        ids, offsets = cache.encode(words.data, words.starts, words.ends, encode_bytes)
        assert [
            bytes(ids[start:end].tolist()).decode()
            for start, end in zip(offsets, offsets[1:])
        ] == words_of(text)
