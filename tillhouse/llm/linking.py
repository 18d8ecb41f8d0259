"""Clustering of similar items that share a bucket, without enumerating all pairs in each bucket.

The clusters are identical to those from an all-pairs comparison within every bucket. Pairs already in the same cluster
can be skipped, so each item is first compared with individual pivots, which resolves a large group of near-duplicates
in one or two comparisons per item. The first pivot is the bucket's smallest item, the second is its most central, and
later ones are sampled by hash. The remaining cross-cluster pairs are joined in blocks distributed across executors,
where a cheap filter with no false negatives selects the candidates whose full values are fetched for verification.
"""

from collections.abc import Callable
from itertools import count
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.lookups import lookup_join
from tillhouse.operators.skew import coalesce_for_write
from tillhouse.scratch import keeps_only_result, materialize

_BLOCK_SIZE = 256
# At or below this many unresolved pairs per member, another pivot round would cost more than it saves.
_FEW_PAIRS_PER_MEMBER = 64
_CARRIED_BUCKETS = 16


class PairVerifier(NamedTuple):
    """A DataFrame with a `value` for each `node`, and a similarity predicate on two such values."""

    values: DataFrame
    holds: Callable[[Column, Column], Column]


class CandidateFilter(NamedTuple):
    """A pre-filter: `outline` builds a compact sketch of a value, and `holds` must accept any similar pair's sketches."""

    outline: Callable[[Column], Column]
    holds: Callable[[Column, Column], Column]


def split_exact_duplicates(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by `digest`. Returns the row with the smallest `node` per digest, and edges from its duplicates."""
    rows = _group_exact_duplicates(items)
    return rows.where("other IS NULL").select(items.columns), rows.where(
        "other IS NOT NULL"
    ).select("node", "other")


def find_similarity_edges(
    members: DataFrame, candidate_filter: CandidateFilter, verifier: PairVerifier
) -> DataFrame:
    """Return edges (`node`, `other`) connecting the nodes that share a bucket and pass `verifier`.

    `members` has columns `node` and `bucket`. Only values of nodes that share a bucket are materialized and sketched.
    """
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("lead")
    )
    candidates = _get_bucket_members(
        buckets.where("size > 1"), members, source=verifier.values
    )
    unresolved = candidates.withColumns(
        {"label": F.col("node"), "pivot": F.col("lead")}
    )
    # Use a shuffle hash join on the ids to avoid sorting the much larger values.
    candidate_values = verifier.values.join(
        candidates.select("node").distinct().hint("shuffle_hash"), "node", "semi"
    )
    verifier = verifier._replace(
        values=materialize(
            coalesce_for_write(candidate_values.distinct(), verifier.values)
        )
    )
    edges = members.select("node", F.col("node").alias("other")).limit(0)
    previous_num_pairs = inf
    for iteration in count(1):
        pivot_pairs = (
            unresolved.where("label <> lead")
            .groupBy("node")
            .agg(F.mode("pivot", True).alias("other"))
        )
        verified_pairs = _verify_pairs(
            coalesce_for_write(pivot_pairs, unresolved), verifier
        )
        edges = connected_components(edges.union(verified_pairs)).toDF("node", "other")
        unresolved = _relabel_bucket_members(unresolved, edges, iteration)
        num_rows, num_pairs = unresolved.agg(
            F.count("*"), F.sum(F.expr("if(label <> lead, double(size), 0)"))
        ).first()
        if not num_rows:
            return edges
        if (
            num_pairs <= _FEW_PAIRS_PER_MEMBER * num_rows
            or num_pairs > previous_num_pairs / 2
        ):
            return edges.union(
                _verify_pairs(
                    _screened_pairs(unresolved, verifier.values, candidate_filter),
                    verifier,
                )
            )
        previous_num_pairs = num_pairs


def assign_document_clusters(
    representatives: DataFrame, duplicate_edges: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each distinct `node` as `doc_id`, with the smallest id in its connected component as `class_id`."""
    nodes = (
        representatives.select("node").union(duplicate_edges.select("node")).distinct()
    )
    clusters = nodes.join(
        connected_components(duplicate_edges.union(edges)), "node", "left"
    )
    return clusters.select(
        F.col("node").alias("doc_id"), F.coalesce("root", "node").alias("class_id")
    )


@keeps_only_result
def _group_exact_duplicates(items: DataFrame) -> DataFrame:
    items = materialize(items)
    first_exprs = [
        F.first(name).alias(name)
        for name in items.columns
        if name not in ("node", "digest")
    ]
    deduplicated = items.groupBy("digest").agg(
        F.min("node").alias("node"), *first_exprs
    )
    duplicates = (
        items.groupBy("digest")
        .agg(F.min("node").alias("other"))
        .where(F.count("*") > 1)
    )
    edges = lookup_join(
        items.select("node", "digest"),
        materialize(coalesce_for_write(duplicates, items)),
        ["digest"],
        "inner",
    )
    return coalesce_for_write(
        deduplicated.unionByName(
            edges.where("node <> other"), allowMissingColumns=True
        ),
        items,
    )


def _relabel_bucket_members(
    members: DataFrame, roots: DataFrame, iteration: int
) -> DataFrame:
    """Return members of buckets that still span multiple clusters, with the bucket's `size`, `pivot` and `lead`.

    `lead` is the pivot's cluster. After the first iteration a cluster may be the largest by chance, so the pivot is
    the most central member of any cluster. Later pivots are sampled from the largest cluster.
    """
    score, size_weight = (
        (_centrality(), 0) if iteration == 1 else (_hash_tiebreaker(iteration), 1)
    )
    label = F.coalesce("other", "node").alias("label")
    labelled = members.join(roots, "node", "left").select(
        "bucket", "node", label, score.alias("merit")
    )
    clusters = labelled.groupBy("bucket", "label").agg(
        F.count("*").alias("size"),
        (size_weight * F.count("*") + F.max("merit")).alias("standing"),
        F.max_by("node", "merit").alias("pivot"),
    )
    buckets = clusters.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.max_by("label", "standing").alias("lead"),
        F.max_by("pivot", "standing").alias("pivot"),
    )
    return _get_bucket_members(
        buckets.where(F.count("*") > 1), labelled.drop("merit"), source=members
    )


def _get_bucket_members(
    buckets: DataFrame, members: DataFrame, source: DataFrame
) -> DataFrame:
    materialized_buckets = materialize(coalesce_for_write(buckets, source))
    return materialize(
        coalesce_for_write(
            lookup_join(members, materialized_buckets, ["bucket"], "inner"), source
        )
    )


def _centrality() -> Column:
    """Sum a node's bucket sizes, breaking ties by hash. Near-duplicates share the most buckets with their original."""
    return F.sum("size").over(Window.partitionBy("node")) + _hash_tiebreaker(0)


def _hash_tiebreaker(seed: int) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(2**40)) / 2**40


def _screened_pairs(
    members: DataFrame, values: DataFrame, candidate_filter: CandidateFilter
) -> DataFrame:
    """Return filtered candidate pairs by joining each member outside the `lead` cluster to all blocks of its bucket."""
    node_window = Window.partitionBy("node")
    first_buckets = F.slice(
        F.sort_array(F.collect_set("bucket").over(node_window)), 1, _CARRIED_BUCKETS
    )
    sketches = values.select(
        "node", candidate_filter.outline(F.col("value")).alias("value")
    )
    enriched = members.join(sketches, "node").withColumn("earlier", first_buckets)
    earlier_buckets = F.filter("earlier", lambda bucket: bucket < F.col("bucket"))
    enriched = materialize(
        coalesce_for_write(enriched.withColumn("earlier", earlier_buckets), values)
    )
    num_blocks = F.ceil(F.col("size") / _BLOCK_SIZE)
    salted = enriched.withColumn("block", F.pmod(F.xxhash64("node"), num_blocks)).alias(
        "host"
    )
    probes = enriched.where("label <> lead").withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    is_cross_cluster = F.expr(
        "guest.label <> host.label AND (host.label = host.lead OR guest.node > host.node)"
    )
    already_compared = F.arrays_overlap("guest.earlier", "host.earlier")
    cond = (
        is_cross_cluster
        & ~already_compared
        & candidate_filter.holds(F.col("guest.value"), F.col("host.value"))
    )
    pairs = probes.alias("guest").join(
        salted, F.expr("guest.bucket = host.bucket AND guest.block = host.block") & cond
    )
    return coalesce_for_write(
        pairs.select("guest.node", F.col("host.node").alias("other")).distinct(),
        members,
    )


def _verify_pairs(pairs: DataFrame, verifier: PairVerifier) -> DataFrame:
    other_values = verifier.values.selectExpr("node AS other", "value AS others")
    with_other_value = lookup_join(materialize(pairs), other_values, ["other"], "inner")
    with_both_values = with_other_value.join(verifier.values, "node")
    return materialize(
        with_both_values.where(verifier.holds(F.col("value"), F.col("others"))).select(
            "node", "other"
        )
    )
