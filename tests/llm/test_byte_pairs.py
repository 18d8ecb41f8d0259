import base64
import unicodedata
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, generate_text, read_sample_table
from tests.support import get_data_dir, collect_rows, table
from tillhouse.llm import queries
from tillhouse.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from tillhouse.llm.corpus import get_vocabulary_path
from tillhouse.llm.transducer import Transducer

VOCAB_LINES = (
    get_vocabulary_path("byte_bpe_multi_50k.tiktoken").read_bytes().splitlines()
)
MERGEABLE_RANKS = {
    base64.b64decode(token): int(rank) for token, rank in map(bytes.split, VOCAB_LINES)
}
CODEC = BytePairCodec(MERGEABLE_RANKS)
TIKTOKEN_ENCODING = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=MERGEABLE_RANKS, special_tokens={}
)


def encode(text):
    return CODEC.encode(pa.array(["before ", text]))[1].as_py()


@settings(deadline=None, max_examples=300)
@given(st.text(" \n\t\r\x1c\x85 　'stredaA09=-.éß漢字🙂́\0", max_size=60))
def test_encoding_matches_tiktoken_and_round_trips(text):
    assert encode(text) == TIKTOKEN_ENCODING.encode_ordinary(text)
    assert CODEC.decode(encode(text)) == text


def test_unicode_pretokenization_matches_tiktoken():
    characters = [
        chr(code)
        for code in [
            *range(0x3400),
            *range(0xA000, 0xAC00),
            *range(0x10000, 0x33500, 7),
        ]
    ]
    # Skip unassigned code points: the two libraries disagree on new Unicode letters that only one of them supports.
    text = "".join(
        f"{character}'s  {character}"
        for character in characters
        if unicodedata.category(character) != "Cn"
    )
    assert encode(text) == TIKTOKEN_ENCODING.encode_ordinary(text)


def test_transducer_matches_tiktoken_with_random_ranks_and_state_eviction():
    rng = Random(0)
    for _ in range(30):
        merged_tokens = dict.fromkeys(
            bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)
        )
        ranks = {
            token: rank
            for rank, token in enumerate(
                [*(bytes([byte]) for byte in range(256)), *merged_tokens]
            )
        }
        transducer = Transducer(ranks, max_states=20)
        reference = tiktoken.Encoding(
            "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
        )
        for text in ("".join(rng.choices("abc", k=length)) for length in range(1, 60)):
            assert np.frombuffer(
                transducer.encode(text.encode()), "<i4"
            ).tolist() == reference.encode_ordinary(text)


def test_lookahead_is_bounded_for_long_pieces():
    transducer = Transducer(MERGEABLE_RANKS)
    for piece in ("=" * 20_001, "a" * 20_001, generate_text(0, 3000).replace(" ", "")):
        assert np.frombuffer(
            transducer.encode(piece.encode()), "<i4"
        ).tolist() == TIKTOKEN_ENCODING.encode_ordinary(piece)
    assert max(map(len, transducer._transitions)) < 100


def test_decode_stream_buffers_characters_split_across_chunks():
    ids = [MERGEABLE_RANKS[bytes([byte])] for byte in "a🙂".encode()]
    assert list(CODEC.decode_stream([token_id] for token_id in ids)) == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
    ]
    assert list(CODEC.decode_stream([ids[:3], []])) == ["a", "", "�"]


def test_query_matches_tiktoken(spark):
    expected = []
    for row in read_sample_table("documents"):
        ids = TIKTOKEN_ENCODING.encode_ordinary(row["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_rows(
        queries.byte_pair_digests(spark, get_data_dir("sf0.001"))
    ) == sorted(expected)


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|> \r\n"),
        (3, "🙂" * 9000 + generate_text(0, 30_000)),
        (2, ""),
    ]
    result = decode_ids(
        encode_texts(documents(spark, rows, "ids", "decoded"), CODEC), CODEC
    ).collect()
    assert [(row.ids, row.decoded) for row in result] == [
        (TIKTOKEN_ENCODING.encode_ordinary(t or ""), t or "") for _, t in rows
    ]


def test_handles_unknown_ids_and_empty_input(spark):
    ids_df = table(
        spark, "ids array<int>", [(None,), ([MERGEABLE_RANKS[b"a"], None, -1, 10**6],)]
    )
    assert collect_rows(decode_ids(ids_df, CODEC), "decoded") == [("",), ("a���",)]
    assert encode_texts(documents(spark, []), CODEC).collect() == []
