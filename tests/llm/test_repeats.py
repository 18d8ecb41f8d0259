from random import Random

import duckdb
import pytest

from tests.llm.support import documents, apply_random_edits, generate_text, words_of
from tests.support import NO_BROADCAST, get_data_dir, sort_rows, collect_rows, settings
from tillhouse.llm import queries, repeats
from tillhouse.llm.repeats import remove_repeated_passages


def reference_retained_words(rows, window):
    seen, retained = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return retained


def assert_matches_reference(spark, rows, window):
    result = remove_repeated_passages(documents(spark, rows), window).collect()
    expected = reference_retained_words(rows, window)
    assert {row.doc_id: words_of(row.text) for row in result} == expected
    for row in result:
        assert row.n_words - row.n_removed == len(expected[row.doc_id])
        assert sum(end - start for start, end in row.removed_spans) == row.n_removed


def test_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.001")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(queries.REPEATED_PASSAGES_SQL).fetchall()
    assert collect_rows(queries.repeated_passages(spark, data_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("window", [1, 7])
def test_removes_overlapping_repeats_with_small_vocabulary(spark, window):
    rng = Random(window)
    separators = [" ", "\n", " \t"]
    texts = [
        "".join(rng.choice("abé") + rng.choice(separators) for _ in range(size))
        for size in range(70)
    ]
    assert_matches_reference(
        spark, list(zip(rng.sample(range(-50, 50), 70), texts)), window
    )


def test_all_frequency_tiers_match_reference(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_FEW_OCCURRENCES", 3)
    monkeypatch.setattr(repeats, "_MANY_OCCURRENCES", 30)
    monkeypatch.setattr(repeats, "_SAMPLED_SHARE", 0.5)
    hot_text = generate_text(-1, 22)
    frequent_text = generate_text(9002, 60)
    rare_text = generate_text(9003, 300)
    long_text = generate_text(9004, 40_000)
    texts = [
        f"{generate_text(i + 2, 3)} {hot_text} {generate_text(i + 500, 2)}"
        for i in range(4000)
    ]
    texts += [apply_random_edits(frequent_text, seed, 1) for seed in range(50)] + [
        apply_random_edits(rare_text, seed, 5) for seed in range(8)
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 0, 20),
        "again " * 5000,
        "again " * 19,
        "only here " * 11,
    ]
    with settings(spark, NO_BROADCAST):
        assert_matches_reference(spark, list(enumerate(texts)), 20)


def test_handles_edge_case_rows(spark):
    text = "one two\nthree"
    rows = [
        (1, text),
        (1, text),
        (None, f"{text} tail"),
        (2, None),
        (3, ""),
        (4, f"head  {text}\nend"),
        (4, "a b c"),
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows, "id", "attached", "n_words"), window=3
    )
    assert collect_rows(result_df, "doc_id", "text", "n_words", "n_removed") == [
        (None, "tail", 4, 3),
        (1, text, 3, 0),
        (1, text, 3, 0),
        (2, None, 0, 0),
        (3, "", 0, 0),
        (4, "a b c", 3, 0),
        (4, "head  end", 5, 3),
    ]
    assert set(collect_rows(result_df, "id", "attached")) == {("id", "attached")}


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
