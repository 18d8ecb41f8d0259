from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    edit_distance,
    apply_random_edits,
    generate_text,
    reference_connected_components,
    words_of,
)
from tests.support import NO_BROADCAST, collect_rows, settings, table
from tillhouse.llm import linking
from tillhouse.llm.order_minhash import (
    OrderMinHash,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tillhouse.llm.words import Words


def agreement(left, right):
    sketches = OrderMinHash().sketch(Words(pa.array([left, right])))
    return (sketches[0] == sketches[1]).mean()


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [generate_text(seed, 200) for seed in range(6)]
    assert agreement(" ".join(parts), "\n".join(parts)) == 1
    assert agreement(" ".join(parts), apply_random_edits(" ".join(parts), 0, 5)) > 0.7
    assert agreement(" ".join(parts), " ".join(reversed(parts))) < 0.15
    assert agreement(parts[0], " ".join([parts[0]] * 6)) < 0.15


def test_candidate_recall_with_ten_percent_of_words_edited():
    hits = [
        agreement(
            generate_text(seed, 200),
            apply_random_edits(generate_text(seed, 200), seed, 20),
        )
        > 0
        for seed in range(200)
    ]
    assert sum(hits) >= 194


def test_clusters_match_brute_force(spark):
    texts = [
        apply_random_edits(generate_text(seed, 60), variant, variant % 4)
        for seed in range(5)
        for variant in range(6)
    ]
    texts += [
        f"{generate_text(50, 40)} {generate_text(seed, 20)}" for seed in range(60, 70)
    ]
    # A chain of texts with consecutive pairs exactly at the edit distance threshold, plus a text one edit beyond it.
    texts += [
        " ".join(generate_text(80, 100).split()[start : start + 60])
        for start in (0, 6, 12, 19)
    ]
    rows = list(zip(Random(0).sample(range(1000), len(texts)), texts))
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(
            [(doc_id, words_of(text)) for doc_id, text in rows], 2
        )
        if edit_distance(a, b) * 5 <= max(len(a), len(b))
    ]
    expected = reference_connected_components(dict(rows), edges)
    assert len(set(expected.values())) == 17
    assert (
        dict(collect_rows(near_duplicate_classes(documents(spark, rows)))) == expected
    )


def test_oversized_bucket_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(linking, "_BLOCK_SIZE", 16)
    values = {
        node: 0 if node % 3 == 0 else 10 * (node // 6 + 1) + node % 6
        for node in range(300)
    }
    values_df = table(spark, "node bigint, value bigint", values.items())
    members_df = values_df.select("node", F.explode(F.lit([1, 2])).alias("bucket"))
    candidate_filter = linking.CandidateFilter(
        lambda value: F.floor(value / 3), lambda a, b: F.abs(a - b) <= 1
    )
    verifier = linking.PairVerifier(values_df, lambda a, b: F.abs(a - b) <= 1)
    with settings(spark, NO_BROADCAST):
        edges = collect_rows(
            linking.find_similarity_edges(members_df, candidate_filter, verifier)
        )
    expected_edges = [
        (src, dst)
        for src, dst in combinations(values, 2)
        if abs(values[src] - values[dst]) <= 1
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, expected_edges)


def test_duplicates_similar_only_to_original_are_clustered_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(
        linking,
        "_screened_pairs",
        lambda *_: table(spark, "node bigint, other bigint", []),
    )
    # The smallest ids form a separate cluster, which is therefore the largest one after the first round of pivots.
    unrelated_nodes = range(20)
    original = 317
    nodes = range(600)
    buckets = {
        node: range(8) if node == original else Random(node).sample(range(8), 7)
        for node in nodes
    }
    members_df = table(
        spark,
        "node bigint, bucket bigint",
        [(node, bucket) for node in nodes for bucket in buckets[node]],
    )
    values = (
        dict.fromkeys(nodes, 1) | dict.fromkeys(unrelated_nodes, 0) | {original: -1}
    )
    verifier = linking.PairVerifier(
        table(spark, "node bigint, value bigint", values.items()),
        lambda a, b: a + b == 0,
    )
    edges_df = linking.find_similarity_edges(
        members_df, linking.CandidateFilter(F.abs, lambda a, b: a == b), verifier
    )
    assert reference_connected_components(
        nodes, collect_rows(edges_df)
    ) == dict.fromkeys(nodes, 20) | dict.fromkeys(unrelated_nodes, 0)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two Words"),
        (4, "Two Words"),
        (5, "two\twords"),
        (6, "two others"),
    ]
    rows += [
        (None, "two words"),
        (7, long_text),
        (8, apply_random_edits(long_text, 0, 600)),
        (9, f"{long_text[:20_000]} {generate_text(2, 57_000)}"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows, "node", "class_id"))
    assert collect_rows(deduped_df, "doc_id", "node", "class_id") == [
        (n, "node", "class_id") for n in (None, 1, 4, 4, 6, 7, 9)
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
