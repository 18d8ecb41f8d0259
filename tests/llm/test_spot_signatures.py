from itertools import combinations

import regex

from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_text,
    reference_connected_components,
)
from tests.support import get_physical_plan, collect_rows, table
from tillhouse.llm.spot_signatures import (
    COMMON_WORDS,
    SpotSigs,
    compare_texts,
    similar_document_classes,
)


def reference_spot_signatures(text, chain=2, distance=1):
    spots, anchors = [], []
    for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()):
        if word in COMMON_WORDS:
            anchors.append(word)
        else:
            spots.append((tuple(anchors), word))
            anchors = []
    spots += [(tuple(anchors), "")] if anchors else []
    has_anchors = any(spot_anchors for spot_anchors, _ in spots)
    starts = [
        pos
        for pos, (spot_anchors, _) in enumerate(spots)
        if spot_anchors or pos == 0 or not has_anchors
    ]
    return {
        (
            spots[pos][0],
            *[word for _, word in spots[pos : pos + chain * distance : distance]],
        )
        for pos in starts
    }


def jaccard(left, right):
    return len(left & right) / len(left | right) if left | right else 1.0


def test_similarity_matches_reference(spark):
    long_text = generate_text(3, 50_000)
    pairs = [
        (
            generate_text(seed, 150),
            apply_random_edits(generate_text(seed, 150), seed, 3 * seed),
        )
        for seed in range(12)
    ]
    pairs += [
        (None, ""),
        (None, "word"),
        ("The CAT, sat!", "the cat sat"),
        ("of the", "of"),
    ]
    pairs += [(long_text, apply_random_edits(long_text, 0, 9))]
    pairs += [
        ("red green blue pink", "red green blue grey"),
        ("red green blue pink", "red green blue grey"),
    ]
    pairs_df = table(spark, "text string, fingerprint string", pairs)
    for chain, distance in ((2, 1), (3, 2)):
        result_df = compare_texts(
            pairs_df,
            {"other": "fingerprint"},
            method=SpotSigs(chain=chain, distance=distance),
        )
        for row, texts in zip(result_df.collect(), pairs, strict=True):
            left, right = (
                reference_spot_signatures(text, chain, distance) for text in texts
            )
            assert row.near_other == jaccard(left, right)
            assert len(row.fingerprint.split()) == len(left)
            assert (row.fingerprint == row.other_fingerprint) == (left == right)
    assert "Python" not in get_physical_plan(result_df)


def test_tolerates_boilerplate_and_prunes_size_mismatches(spark):
    article = generate_text(1, 300)
    menu = " | ".join(f"Item{i}" for i in range(300))
    df = table(
        spark,
        "text string, framed string, part string",
        [(article, f"{menu}\n{article}", article[:900])],
    )
    result = compare_texts(
        df, {"framed": "framed", "part": "part"}, threshold=0.8
    ).first()
    assert result.near_framed > 0.9 and result.near_part == 0


def test_clusters_match_brute_force(spark):
    texts = [
        apply_random_edits(generate_text(seed, 40 + 30 * seed), variant, 2 * variant)
        for seed in range(6)
        for variant in range(8)
    ]
    rows = list(enumerate([*texts, *texts[:3], None, "", "?!"]))
    signatures = {doc_id: reference_spot_signatures(text) for doc_id, text in rows}
    edges = [
        pair
        for pair in combinations(signatures, 2)
        if jaccard(*map(signatures.get, pair)) >= 0.8
    ]
    clusters_df = similar_document_classes(
        documents(spark, [*rows, rows[5], (None, texts[0])], "value", "node")
    )
    assert collect_rows(clusters_df) == sorted(
        reference_connected_components(signatures, edges).items()
    )


def test_handles_empty_input(spark):
    assert compare_texts(documents(spark, []), {"same": "text"}).collect() == []
