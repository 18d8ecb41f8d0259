from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST,
    collect_rows,
    settings,
    table,
    collect_formatted_rows,
)
from tillhouse.folders import HadoopDirectory
from tillhouse.scratch import (
    keeps_only_result,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import create_literal_df
from tillhouse.sources.manifests import Batch, Manifest
from tillhouse.sources.specs import NOW, Field, TableSpec

NOTES_SPEC = TableSpec(
    "notes",
    (
        Field("note_id", "bigint"),
        Field("text", "string", required=True),
        Field("price", "decimal(4,2)"),
        Field("day", "date", default=NOW),
        Field("length", "int", computed=lambda: F.length("text")),
    ),
    surrogate_key="note_id",
)
COUNTS_SPEC = TableSpec(
    "counts",
    (Field("part", "int"), Field("key", "int"), Field("n", "bigint")),
    partition_by="part",
    sort_by=("key",),
    row_key="key",
    fold=lambda df: df.groupBy("part", "key").agg(F.sum("n").alias("n")),
)


def notes(spark, *texts):
    return create_literal_df(spark, ["text"], [(text,) for text in texts])


@pytest.fixture
def counts(spark, warehouse):
    counts_table = warehouse.table(COUNTS_SPEC)
    counts_table.append(
        table(spark, COUNTS_SPEC, [(1, 1, 10), (1, 2, 20), (2, 3, 30), (3, 4, 40)])
    )
    return counts_table


def test_new_table_is_empty_with_declared_schema(warehouse):
    df = warehouse.read(NOTES_SPEC)
    assert df.dtypes == [(field.name, field.type) for field in NOTES_SPEC.fields]
    assert df.isEmpty()


def test_write_applies_casts_defaults_computed_columns_and_surrogate_keys(
    spark, warehouse
):
    notes_table = warehouse.table(NOTES_SPEC)
    notes_table.append(
        create_literal_df(
            spark, ["text", "price"], [("ab", Decimal("1.005")), ("c", None)]
        )
    )
    notes_table.append(
        create_literal_df(
            spark, ["day", "text"], [(None, "kept null"), (date(2020, 1, 1), "")]
        )
    )
    assert collect_formatted_rows(notes_table.read()) == [
        (1, "ab", "1.01", "2025-06-30", 2),
        (2, "c", None, "2025-06-30", 1),
        (3, "kept null", None, None, 9),
        (4, "", None, "2020-01-01", 0),
    ]


def test_undeclared_column_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="notes has no column colour"):
        warehouse.table(NOTES_SPEC).append(
            notes(spark, "a").withColumn("colour", F.lit("red"))
        )


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        (["if(id < 99, 'a', NULL) AS text"], "must not be null"),
        (["'a' AS text", "id + 1 AS price"], "does not fit"),
    ],
)
def test_write_failing_on_last_row_leaves_table_unchanged(
    spark, warehouse, columns, message
):
    notes_table = warehouse.table(NOTES_SPEC)
    notes_table.append(notes(spark, "first"))
    with pytest.raises(PySparkException, match=message):
        notes_table.replace(spark.range(100, numPartitions=4).selectExpr(*columns))
    assert collect_rows(warehouse.reopened().read(NOTES_SPEC), "text") == [("first",)]


def test_uncommitted_files_are_not_read(spark, warehouse, monkeypatch):
    notes_table = warehouse.table(NOTES_SPEC)
    with monkeypatch.context() as patch:
        patch.setattr(Manifest, "publish", lambda *_: None)
        notes_table.append(notes(spark, "lost"))
    notes_table.append(notes(spark, "kept"))
    assert collect_rows(notes_table.read(), "note_id", "text") == [(1, "kept")]


def test_batch_appends_are_idempotent_per_source(spark, warehouse):
    for source, batch_id in (("a", 1), ("a", 2), ("a", 2), ("a", 1), ("b", 1)):
        warehouse.reopened().table(NOTES_SPEC).append(
            notes(spark, f"{source}{batch_id}"), Batch(source, batch_id)
        )
    assert collect_rows(warehouse.read(NOTES_SPEC), "text") == [
        ("a1",),
        ("a2",),
        ("b1",),
    ]


def test_surrogate_keys_are_unique_across_tasks_and_never_reused(spark, warehouse):
    notes_table = warehouse.table(NOTES_SPEC)
    df = spark.range(100, numPartitions=5).selectExpr("'a' AS text")
    first_keys, second_keys = (
        collect_rows(notes_table.read_written(notes_table.replace(df)), "note_id")
        for _ in range(2)
    )
    assert len({*first_keys, *second_keys}) == 200 and max(first_keys) < min(
        second_keys
    )


def test_ordered_surrogate_keys_are_contiguous_across_appends(spark, warehouse):
    notes_table = warehouse.table(NOTES_SPEC)
    for texts in ("cab", "", "ba"):
        notes_table.append(
            table(spark, "text string", [(text,) for text in texts]).repartition(3),
            key_order=["text"],
        )
    assert collect_rows(notes_table.read(), "note_id", "text") == list(
        enumerate("abcab", start=1)
    )


def test_table_supports_self_overwrite_and_time_travel(counts):
    counts.replace(counts.read().where("key = 1").withColumn("n", F.col("n") + 1))
    assert collect_rows(counts.read()) == [(1, 1, 11)]
    assert counts.read(version=1).count() == 4


def test_added_column_defaults_apply_to_existing_rows_only(spark, warehouse):
    old_spec = replace(NOTES_SPEC, fields=NOTES_SPEC.fields[:2])
    new_fields = (
        Field("day", "date", default=NOW),
        Field("done", "boolean", default=True),
        Field("size", "int"),
    )
    notes_table = warehouse.table(old_spec)
    notes_table.append(notes(spark, "old"))
    original_files = notes_table.read().inputFiles()
    notes_table.add_fields(*new_fields)
    assert notes_table.read().inputFiles() == original_files
    notes_table.append(
        create_literal_df(
            spark, ["text", "day", "done", "size"], [("new", None, None, 3)]
        )
    )
    assert collect_formatted_rows(
        warehouse.reopened().read(old_spec.extended(*new_fields))
    ) == [
        (1, "old", "2025-06-30", True, None),
        (2, "new", None, None, 3),
    ]


def test_rows_are_sorted_within_files(spark, warehouse):
    counts_table = warehouse.table(COUNTS_SPEC)
    counts_table.append(
        spark.range(500).selectExpr("id % 2 AS part", "id * 37 % 101 AS key", "id AS n")
    )
    keys_per_file = [
        pq.ParquetFile(file).read()["key"].to_pylist()
        for file in Path(counts_table.path).rglob("*.parquet")
    ]
    assert len(keys_per_file) >= 2 and all(
        keys == sorted(keys) for keys in keys_per_file
    )


def test_upsert_moves_row_between_partitions_without_rewriting_files(spark, counts):
    original_files = counts.read().inputFiles()
    counts.correct(
        counts.read().where("key = 1"),
        table(spark, COUNTS_SPEC, [(2, 1, 11), (4, 5, 50)]),
    )
    assert collect_rows(counts.read()) == [
        (1, 2, 20),
        (2, 1, 11),
        (2, 3, 30),
        (3, 4, 40),
        (4, 5, 50),
    ]
    assert set(original_files) <= set(counts.read().inputFiles())


def test_upsert_can_delete(spark, counts):
    counts.correct(counts.read().where("key IN (1, 4)"), table(spark, COUNTS_SPEC))
    assert collect_rows(counts.read(), "key") == [(2,), (3,)]
    counts.compact()
    assert counts.partitions() == {1, 2}


def test_replayed_batch_does_not_double_count_totals(spark, counts):
    for _ in range(2):
        counts.append(
            table(spark, COUNTS_SPEC, [(1, 1, 5), (1, 7, None)]), Batch("test", 1)
        )
    assert collect_rows(counts.read([1])) == [(1, 1, 15), (1, 2, 20), (1, 7, None)]


@pytest.mark.parametrize(
    "session_settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"]
)
def test_small_changes_to_a_large_table(spark, warehouse, session_settings):
    counts_table = warehouse.table(COUNTS_SPEC)
    counts_table.append(
        spark.range(5000).selectExpr("id % 3 AS part", "id AS key", "1 AS n")
    )
    with settings(spark, session_settings):
        changes_df = table(spark, COUNTS_SPEC, [(0, 3, 10), (1, 4, 20)])
        assert counts_table.append(changes_df, Batch("test", 1)).rows == 2
        counts_table.correct(
            table(spark, COUNTS_SPEC, [(0, 0, 1), (2, 2, 1)]),
            table(spark, COUNTS_SPEC, [(1, 0, 7)]),
        )
    expected = {key: 1 for key in range(5000) if key != 2} | {0: 7, 3: 11, 4: 21}
    assert collect_rows(counts_table.read(), "key", "n") == sorted(expected.items())


def test_compaction_preserves_rows_and_is_idempotent(spark, counts):
    counts.append(table(spark, COUNTS_SPEC, [(1, 1, 5)]), Batch("test", 1))
    counts.correct(
        table(spark, COUNTS_SPEC, [(2, 3, 30)]), table(spark, COUNTS_SPEC, [(2, 3, 33)])
    )
    assert counts.compact(min_pieces=3).rows == 1
    write_result = counts.compact()
    counts.append(table(spark, COUNTS_SPEC, [(1, 1, 5)]), Batch("test", 1))
    assert collect_rows(counts.read()) == [
        (1, 1, 15),
        (1, 2, 20),
        (2, 3, 33),
        (3, 4, 40),
    ]
    assert len(counts.read().inputFiles()) == len(counts.manifest().folders) == 3
    assert counts.compact() is None and counts.changes_of(write_result.version) == (
        None,
        None,
    )


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    intermediate_dfs = []

    @keeps_only_result
    def duplicate_rows(df):
        intermediate_dfs.append(materialize(df))
        return intermediate_dfs[0].union(intermediate_dfs[0])

    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    input_df = materialize(spark.range(3))
    with scratch_scope():
        result_df = duplicate_rows(input_df)
        assert result_df.count() == 6 and not exists_on_disk(intermediate_dfs[0])
    assert exists_on_disk(input_df) and not exists_on_disk(result_df)


def test_concurrent_appends_are_serialized(spark, warehouse):
    run_concurrently(
        spark, *[lambda: warehouse.table(NOTES_SPEC).append(notes(spark, "a"))] * 4
    )
    assert collect_rows(warehouse.read(NOTES_SPEC), "note_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_latest_manifest_is_found_and_never_overwritten(spark, tmp_path):
    log_dir = HadoopDirectory(spark, str(tmp_path))
    for version in range(1, 12):
        assert Manifest.latest(log_dir).version == version - 1
        Manifest(version).publish(log_dir)
    with pytest.raises(FileExistsError):
        Manifest(11).publish(log_dir)


def test_intermediate_results_are_written_to_scratch_root(spark):
    assert all(
        get_scratch_root(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
