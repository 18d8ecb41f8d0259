from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_text, words_of
from tests.support import NO_BROADCAST, get_physical_plan, collect_rows, settings, table
from tillhouse.llm.mixing import plan_mix, cyclic_weights, weights_by_name

DOCS_SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["B", "a", "hot", "é", None]
ROWS = [
    (doc_id, generate_text(doc_id, doc_id % 37), (SOURCES + ["hot"] * 3)[doc_id % 8])
    for doc_id in range(240)
]


def build_mix_plan(spark, rows=ROWS, seed=0):
    return plan_mix(
        table(spark, DOCS_SCHEMA, rows),
        cyclic_weights([5, 2, 1]),
        1.5,
        2,
        blocks_per_shard=500,
        seed=seed,
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(spark)


def reference_targets():
    sizes = {
        source: sum(len(words_of(text)) for _, text, src in ROWS if src == source)
        for source in SOURCES
    }
    weights, capped_targets = dict(zip(SOURCES, [5, 2, 1, 5, 2])), {}
    while True:
        scale = (
            Fraction(3, 2) * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        if not (
            over_cap := [
                source
                for source in weights
                if scale * weights[source] > 2 * sizes[source]
            ]
        ):
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        capped_targets |= {source: Fraction(2 * sizes[source]) for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def test_targets_and_quotas_match_reference(mix):
    targets = reference_targets()
    allocated = Counter()
    quotas = Counter()
    for rank in range(round(sum(targets.values()))):
        next_source = max(
            SOURCES, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        allocated[next_source] += 1
        quotas[rank // 500, next_source] += 1
    assert dict(collect_rows(mix.sources, "source", "target")) == pytest.approx(
        {s: float(t) for s, t in targets.items()}
    )
    assert {
        (shard, source): blocks for shard, source, blocks in collect_rows(mix.quotas())
    } == quotas


def test_amounts_meet_targets_without_python_udfs(mix):
    words_by_source = Counter()
    amounts = mix.amounts().collect()
    for row in amounts:
        assert 0 <= row.taken <= 2 * row.size
        words_by_source[ROWS[row.doc_id][2]] += row.taken
    assert len(amounts) == len(ROWS)
    assert all(
        abs(words_by_source[source] - target) <= 1
        for source, target in reference_targets().items()
    )
    assert "Python" not in get_physical_plan(mix.amounts())


def test_mixed_rows_match_planned_word_counts(spark, mix):
    word_counts = Counter()
    for row in mix.apply(
        table(spark, DOCS_SCHEMA, ROWS).withColumns(
            {"id": F.lit("x"), "size": F.lit("x")}
        )
    ).collect():
        assert ROWS[row.doc_id][1].startswith(row.text) and row.id == row.size == "x"
        word_counts[row.doc_id] += len(words_of(row.text))
    assert word_counts == Counter(dict(collect_rows(mix.amounts(), "doc_id", "taken")))


def test_sampling_depends_on_seed_not_row_order_or_join_strategy(spark, mix):
    with settings(spark, NO_BROADCAST):
        assert collect_rows(
            build_mix_plan(spark, ROWS[::-1]).amounts()
        ) == collect_rows(mix.amounts())
    assert collect_rows(build_mix_plan(spark, seed=1).amounts()) != collect_rows(
        mix.amounts()
    )


def test_handles_edge_case_rows_with_equal_sized_blocks(spark):
    rows = [
        (1, "word " * 400_000, "a"),
        (2, None, "a"),
        (None, "one two", "b"),
        *[(3, "x y", "b")] * 2,
        (4, "z", "c"),
    ]
    mix = plan_mix(
        table(spark, DOCS_SCHEMA, rows),
        weights_by_name({"a": 1, "b": 1}),
        share=0.5,
        max_block_words=2,
    )
    assert collect_rows(mix.amounts(), "doc_id", "taken") == [
        (None, 2),
        (1, 199_998),
        (2, 0),
        (3, 2),
        (3, 2),
        (4, 0),
    ]
    assert collect_rows(
        mix.pieces()
        .groupBy("shard", "place")
        .sum("words")
        .select("sum(words)")
        .distinct()
    ) == [(2,)]


def test_handles_empty_input(spark):
    assert build_mix_plan(spark, []).apply(table(spark, DOCS_SCHEMA)).collect() == []
