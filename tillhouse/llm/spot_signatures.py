"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008), using only built-in Spark functions.

Stopwords are frequent in prose but rare in menus, tables and ads. A spot signature is a stopword anchor plus the
content words that follow it, so a document's signature set represents its prose rather than its boilerplate.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import null_to_empty
from tillhouse.llm.linking import (
    PairVerifier,
    CandidateFilter,
    assign_document_clusters,
    find_similarity_edges,
    split_exact_duplicates,
)
from tillhouse.operators.lookups import lookup_join
from tillhouse.scratch import keeps_only_result, materialize

# Stopwords: articles, auxiliaries, conjunctions and prepositions in English, German, French and Spanish.
COMMON_WORDS = frozenset("""
    a an the is are was were be been have has had of and to in that it for on with as by at from this
    der die das den dem des ein eine ist sind war hat und zu von mit auf für im sich nicht als
    le la les un une du de est sont et en que qui pour par dans avec sur au pas
    el los las una del al es son y se por con para su lo no
    """.split())
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Extracts signatures: a run of `anchors` followed by `chain` content words, taken at a stride of `distance`."""

    anchors: frozenset[str] = COMMON_WORDS
    chain: int = 2
    distance: int = 1

    def signatures(self, text: str | Column) -> Column:
        """Return the full text's sorted, distinct signature hashes. Words are lowercased runs of letters and digits.

        The start of the text also counts as an anchor, and chains are truncated at the end of the text. If a text has
        no stopwords, every word starts a chain, so lists and texts in other languages can still be distinguished. A
        null text has no signatures.
        """
        words = F.regexp_extract_all(
            F.lower(null_to_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
        anchors = sorted(self.anchors)
        delimited = F.transform(
            words,
            lambda word: F.concat(word, F.when(word.isin(anchors), ":").otherwise(" ")),
        )
        # Each content word is now prefixed with its preceding anchors, e.g. "of:the:house".
        spots = F.array_remove(F.split(F.array_join(delimited, ""), " "), "")
        return F.sort_array(F.array_distinct(_let(spots, self._chains)))

    def _chains(self, spots: Column) -> Column:
        def hash_chain(start: Column) -> Column:
            next_spots = [
                F.get(spots, start + step * self.distance)
                for step in range(1, self.chain)
            ]
            return F.xxhash64(
                F.get(spots, start),
                *[F.substring_index(spot, ":", -1) for spot in next_spots],
            )

        def hash_chains_where(
            starts_chain: Callable[[Column, Column], Column],
        ) -> Column:
            return F.array_compact(
                F.transform(
                    spots, lambda spot, i: F.when(starts_chain(spot, i), hash_chain(i))
                )
            )

        anchored_chains = hash_chains_where(
            lambda spot, i: spot.contains(":") | (i == 0)
        )
        all_chains = hash_chains_where(lambda spot, i: F.lit(True))
        return F.when(
            F.exists(spots, lambda spot: spot.contains(":")), anchored_chains
        ).otherwise(all_chains)


def fingerprint(signatures: Column) -> Column:
    """Serialize a signature set as space-separated hexadecimal values."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def pruned_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if their sizes rule out reaching `threshold`.

    Two empty sets are equal, so their similarity is 1.
    """
    total_size = F.size(left) + F.size(right)
    jaccard = _let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (total_size - overlap),
    )
    return (
        F.when(total_size == 0, 1.0)
        .when(_passes_size_filter(F.size(left), F.size(right), threshold), jaccard)
        .otherwise(0.0)
    )


def compare_texts(
    df: DataFrame,
    other_columns: Mapping[str, str],
    threshold: float = 0.0,
    method: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Add the `fingerprint` of each row's `text` and compare it with other text columns in the same row.

    `other_columns` maps a name to a text column. Each entry adds `<name>_fingerprint` and `near_<name>`, the pruned
    Jaccard similarity. Null texts are treated as empty, and duplicate rows are preserved.
    """
    signature_cols = {
        f"{name}_fingerprint": method.signatures(column)
        for name, column in other_columns.items()
    }
    signature_cols["fingerprint"] = method.signatures("text")
    similarity_cols = {
        f"near_{name}": pruned_jaccard(
            F.col("fingerprint"), F.col(f"{name}_fingerprint"), threshold
        )
        for name in other_columns
    }
    return (
        df.withColumns(signature_cols)
        .withColumns(similarity_cols)
        .withColumns({name: fingerprint(F.col(name)) for name in signature_cols})
    )


@keeps_only_result
def similar_document_classes(
    docs: DataFrame, threshold: float = 0.8, method: SpotSigs = SpotSigs()
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per `doc_id` with its `class_id`.

    Documents are linked when their Jaccard similarity is at least `threshold`, and `class_id` is the smallest id in
    the connected component. The result is exact. Signature sets are partitioned by size so that only the same or
    adjacent partitions can match, then prefix-filtered: each is indexed by just enough of its rarest signatures that
    similar sets must share one.

    Texts with no words, including nulls, form one cluster. Rows that share an id count as one document, linked through
    any of its texts. Rows with a null id are dropped. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is above 0 and at most 1")
    signature_sets = docs.select(
        F.col("doc_id").cast("long").alias("node"),
        method.signatures("text").alias("value"),
    )
    signature_sets = signature_sets.where("node IS NOT NULL").withColumn(
        "digest", F.md5(fingerprint(F.col("value")))
    )
    distinct, duplicates = split_exact_duplicates(signature_sets)
    size_filter = CandidateFilter(
        F.size, lambda left, right: _passes_size_filter(left, right, threshold)
    )
    verifier = PairVerifier(
        distinct.drop("digest"),
        lambda left, right: pruned_jaccard(left, right, threshold) >= threshold,
    )
    return assign_document_clusters(
        distinct,
        duplicates,
        find_similarity_edges(
            _build_pruned_index(distinct, threshold), size_filter, verifier
        ),
    )


def _build_pruned_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of each set's rarest signatures, with a `bucket` for its size partition and the next."""
    postings = signature_sets.select(
        "node",
        "digest",
        F.size("value").alias("size"),
        F.explode("value").alias("signature"),
    )
    frequencies = materialize(postings.groupBy("signature").count())
    frequency_rank = F.dense_rank().over(
        Window.partitionBy("digest").orderBy("count", "signature")
    )
    ranked = lookup_join(postings, frequencies, ["signature"], "inner").withColumn(
        "rarity", frequency_rank
    )
    prefixes = ranked.where(
        F.col("rarity") <= F.col("size") * (1 - threshold + _TOLERANCE) + 1
    ).where("count > 1")
    partition = F.floor(F.log("size") / math.log(1.001 / threshold))
    buckets = F.array(
        F.xxhash64("signature", partition), F.xxhash64("signature", partition + 1)
    )
    return materialize(prefixes.select("node", F.explode(buckets).alias("bucket")))


def _passes_size_filter(
    left_size: Column, right_size: Column, threshold: float
) -> Column:
    return F.least(left_size, right_size) >= F.greatest(left_size, right_size) * (
        threshold - _TOLERANCE
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise recompute it every time a lambda uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
