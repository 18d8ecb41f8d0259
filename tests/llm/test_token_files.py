import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests import support
from tests.llm.support import documents, generate_text, read_sample_table
from tests.support import NO_COALESCING, get_data_dir, get_physical_plan, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.corpus import get_vocabulary_path
from tillhouse.llm.token_files import DocumentEncoder, Layout, TokenStore

TOKENIZER_FILES = [
    get_vocabulary_path("word_bpe_49k.json"),
    get_vocabulary_path("byte_bpe_50k.json"),
]
TOKENIZERS = [Tokenizer.from_file(str(path)) for path in TOKENIZER_FILES]
ENCODERS = [DocumentEncoder(path, 2) for path in TOKENIZER_FILES]
ROWS = [
    (-1, None),
    (0, ""),
    (0, ""),
    *[(seed, generate_text(seed, 300)) for seed in range(1, 200)],
    (None, generate_text(0, 40_000)),
]


def reference_token_ids(text, tokenizer=TOKENIZERS[0]):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text(" \n\t\x1c 'stΣİé<|>09🙂", max_size=30),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_reference_tokenizer(texts):
    for encoder, tokenizer in zip(ENCODERS, TOKENIZERS):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
            reference_token_ids(text, tokenizer) for text in texts
        ]


def test_query_matches_reference_tokenizer(spark):
    expected, start = [], 0
    for row in sorted(read_sample_table("documents"), key=lambda row: row["doc_id"]):
        ids = reference_token_ids(row["text"])
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert (
        collect_rows(queries.token_file_checksums(spark, get_data_dir("sf0.001")))
        == expected
    )


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_round_trips_edge_case_rows_with_range_reads_and_pushdown(
    spark, tmp_path, encoding, stored_as
):
    store = TokenStore(spark, str(tmp_path))
    layout = Layout(encoding, row_group_bytes=8192, page_bytes=2048)
    with support.settings(spark, NO_COALESCING):
        store.write(
            documents(spark, ROWS[::-1], "shard", "ids"),
            DocumentEncoder(TOKENIZER_FILES[0], 2),
            layout,
        )
    expected_ids = [
        token_id for _, text in ROWS for token_id in reference_token_ids(text)
    ]
    assert [
        token_id
        for _, ids in collect_rows(store.documents(), "start", "ids")
        for token_id in ids
    ] == expected_ids
    for start, end in (
        (0, 1),
        (5000, 60_000),
        (len(expected_ids) - 5, len(expected_ids) + 5),
        (7, 7),
    ):
        result = collect_rows(store.token_range(start, end), "start", "ids")
        assert [token_id for _, ids in result for token_id in ids] == expected_ids[
            start:end
        ]

    file_metadata = [
        pq.read_metadata(path)
        for path in sorted(Path(tmp_path, "tokens").glob("*.parquet"))
    ]
    ids_column = file_metadata[0].row_group(0).column(4)
    assert len(file_metadata) > 1 and file_metadata[0].num_row_groups > 1
    assert stored_as in ids_column.encodings and ids_column.has_offset_index
    plan = get_physical_plan(store.documents().where("doc_id = 7").select("start"))
    assert "EqualTo(doc_id,7)" in plan and "ids:" not in plan


def test_handles_empty_input(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), DocumentEncoder(TOKENIZER_FILES[0], 2))
    assert store.documents().collect() == store.token_range(0, 9).collect() == []
