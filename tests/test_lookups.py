import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
    settings,
    table,
)
from tillhouse.operators.lookups import (
    flag_matching,
    lookup_join,
    lookup_join_for_sums,
    semi_join,
    not_in,
    anti_join,
)
from tillhouse.operators.skew import detect_hot_keys


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a third have a null key."""
    return spark.range(30_000, numPartitions=4).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    )


@pytest.fixture
def names(spark):
    """Return a lookup table with half the join keys missing, the first 100 duplicated, and a narrower key type."""
    return spark.range(600).selectExpr("CAST(id % 500 AS int) AS key", "id AS name")


def test_detect_hot_keys_finds_frequent_keys_including_null(skewed):
    assert collect_rows(
        skewed.where(detect_hot_keys(skewed, ["key"])).select("key").distinct()
    ) == [(None,), (7,)]
    assert detect_hot_keys(skewed, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, names, how):
    with settings(spark, NO_BROADCAST):
        joined_df = lookup_join(skewed, names, ["key"], how)
        assert "_salt" in get_physical_plan(joined_df)
        assert_same_rows(
            joined_df, skewed.join(names, "key", how).select(*joined_df.columns)
        )


def test_salting_distributes_hot_key_across_partitions(spark, skewed, names):
    with settings(spark, NO_BROADCAST):
        assert max_partition_fraction(skewed.join(names, "key", "left")) > 0.4
        assert max_partition_fraction(lookup_join(skewed, names, ["key"])) < 0.25


def test_salting_distributes_duplicate_rows_across_partitions(spark, names):
    duplicates_df = spark.range(30_000, numPartitions=40).select(F.lit(7).alias("key"))
    with settings(spark, NO_BROADCAST):
        assert max_partition_fraction(lookup_join(duplicates_df, names, ["key"])) < 0.4


def test_lookup_join_respects_broadcast_threshold(spark, skewed, names):
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(skewed, names, ["key"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_physical_plan(lookup_join(skewed, names, ["key"]))


def test_lookup_join_for_sums_preaggregates_before_shuffle_join(spark, skewed, names):
    expected_df = skewed.join(names, "key", "left").groupBy("name").sum("id")
    with settings(spark, NO_BROADCAST):
        joined_df = lookup_join_for_sums(skewed, names, ["key"], ["id"])
        assert joined_df.where("key = 7").count() == 2
        assert_same_rows(joined_df.groupBy("name").sum("id"), expected_df)


def test_semi_and_anti_joins_are_complementary(spark):
    df = table(spark, "key int", [(1,), (1,), (2,), (None,)])
    lookup_df = table(spark, "key int", [(1,), (1,), (None,)])
    assert collect_rows(semi_join(df, lookup_df, ["key"])) == [(1,), (1,)]
    assert collect_rows(anti_join(df, lookup_df, ["key"])) == [(None,), (2,)]
    assert collect_rows(flag_matching(df, lookup_df, ["key"], "known")) == [
        (None, False),
        (1, True),
        (1, True),
        (2, False),
    ]


@pytest.mark.parametrize(("lacking", "avoids_shuffle"), [(10, True), (9_000, False)])
def test_semi_join_with_large_lookup_avoids_shuffle_when_few_keys_are_missing(
    spark, lacking, avoids_shuffle
):
    df = spark.range(10_001).selectExpr("id", "nullif(id, 10000) AS key")
    lookup_df = spark.range(lacking, 20_000).toDF("key")
    has_match = F.coalesce(F.col("key") >= lacking, F.lit(False))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        matched_df = semi_join(df, lookup_df, ["key"])
        assert (
            "hashpartitioning" not in get_physical_plan(matched_df)
        ) == avoids_shuffle
        assert_same_rows(matched_df, df.where(has_match))
        assert_same_rows(anti_join(df, lookup_df, ["key"]), df.where(~has_match))
        assert_same_rows(
            flag_matching(df, lookup_df, ["key"], "known"),
            df.withColumn("known", has_match),
        )


@pytest.mark.parametrize(
    ("listed", "kept"), [([1], [2]), ([], [None, 1, 2]), ([1, None], [])]
)
def test_not_in_follows_sql_null_semantics(spark, listed, kept):
    df = table(spark, "key int", [(1,), (2,), (None,)])
    assert collect_rows(
        not_in(df, table(spark, "key int", [(k,) for k in listed]), "key")
    ) == [(k,) for k in kept]
