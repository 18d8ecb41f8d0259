import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_text,
    read_sample_table,
)
from tests.support import get_data_dir
from tillhouse.llm import queries
from tillhouse.llm.license_templates import COMMON_LICENSES
from tillhouse.llm.licenses import TemplateIndex, scan_licenses, winnow

TEMPLATE_INDEX = TemplateIndex(COMMON_LICENSES, min_coverage=0.8)
MIT = COMMON_LICENSES[0].text


def find_licenses(text):
    return TEMPLATE_INDEX.scan(pa.array([text]))[0]


def test_winnow_selects_rightmost_minimum_of_each_window():
    hashes = np.random.default_rng(0).integers(50, size=500)
    expected = {
        max(range(start, start + 4), key=lambda pos: (-hashes[pos], pos))
        for start in range(497)
    }
    assert set(winnow(hashes, 4)) == expected


def test_each_template_matches_only_its_own_license():
    for template in COMMON_LICENSES:
        matches = find_licenses(
            f"{generate_text(1, 30)}\n{template.text.upper()}\n{generate_text(2, 30)}"
        )
        assert [
            (match["license"], match["kind"], match["coverage"]) for match in matches
        ] == [(*template[:2], 1.0)]


def test_edited_license_matches_with_partial_coverage():
    for seed in range(20):
        (match,) = find_licenses(
            f"{generate_text(seed, 40)} {apply_random_edits(MIT, seed, 20)}"
        )
        assert match["license"] == "MIT" and 0.85 < match["coverage"] < 1


@pytest.mark.parametrize(
    "text",
    [
        MIT[:500],
        "Released under the Zlib License.",
        "all rights were reserved",
        generate_text(0, 999),
    ],
    ids=len,
)
def test_no_false_positives(text):
    assert find_licenses(text) == []


def test_finds_all_occurrences_with_code_point_offsets():
    text = "İ🙂 “All rights—reserved”. " * 40
    assert [text[match["start"] : match["end"]] for match in find_licenses(text)] == [
        "All rights—reserved"
    ] * 40


def test_query_finds_license_notices_in_sample_data(spark):
    markers = {
        "MIT": "MIT Lic",
        "Apache-2.0": "Apache Lic",
        "GPL-3.0": "GNU General",
        "CC-BY-NC-4.0": "CC BY-NC",
    }
    markers["LicenseRef-All-Rights-Reserved"] = "All rights reserved"
    docs = read_sample_table("documents", "sf0.01")
    expected = {
        (row["doc_id"], name)
        for row in docs
        for name in markers
        if markers[name] in row["text"]
    }
    matches = queries.license_matches(spark, get_data_dir("sf0.01")).collect()
    assert (
        expected
        and {(row.doc_id, row.license) for row in matches if row.license} == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, f"{generate_text(0, 100_000)} {MIT}"),
        (3, "All rights"),
        (3, "reserved"),
        (2, ""),
    ]
    result = scan_licenses(documents(spark, rows, "licenses")).collect()
    assert [[match.license for match in row.licenses] for row in result] == [
        [],
        [],
        ["MIT"],
        [],
        [],
        [],
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
