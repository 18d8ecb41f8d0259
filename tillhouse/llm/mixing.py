"""Mix sources to target weights by Sainte-Laguë apportionment, using only built-in Spark functions.

The mix consists of blocks with a fixed number of tokens (here, words). A source with target t gets the quotients t/1,
t/3, t/5, ... for its successive blocks, and the highest quotients are each allocated a seat, i.e. a slot for one block.
Every prefix of the allocation is itself an apportionment, so splitting it into shards gives each shard integer quotas
close to the targets. The seed determines how each source's documents are shuffled into a stream of blocks, and which
block is sampled for each seat.

Sorts and running totals over sources, blocks and documents are range-partitioned, so neither a very large source nor a
very large number of sources ends up in a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    SPACE_PATTERN,
    WORD_PATTERN,
    left_join_as_struct,
    document_key,
    named,
    null_to_empty,
)
from tillhouse.operators.lookups import lookup_join
from tillhouse.operators.ordering import TotalOrder
from tillhouse.scratch import materialize

# Maps a source's name and zero-based index (sorted by code point, nulls last) to its weight.
type Weights = Callable[[Column, Column], Column]

_ROW_KEY_COLUMNS = ["id", "variant", "source_key"]
_MIN_BLOCKS = 65536
_BIDS_PER_ROW = 4096
# A prime larger than any block count, so striding by it visits each of a source's blocks exactly once.
_STRIDE = 2**61 - 1


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    def get_weight(source: Column, index: Column) -> Column:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
        )
        return F.coalesce(F.try_element_at(weight_map, source), F.lit(default))

    return get_weight


def cyclic_weights(weights: Sequence[float]) -> Weights:
    return lambda source, index: F.get(
        F.lit([float(weight) for weight in weights]), (index % len(weights)).cast("int")
    )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: per-source targets (`sources`), selected blocks (`seats`) and document offsets (`stream`)."""

    sources: DataFrame
    seats: DataFrame
    stream: DataFrame
    block_words: int
    max_epochs: int

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` per `shard` and `source`."""
        return self.seats.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def pieces(self) -> DataFrame:
        """Return spans to read: `words` words of `doc_id` from `first_word`, for the block at `place` in `shard`."""
        spans = self._pieces().where("shard IS NOT NULL AND words > 0")
        return spans.select("shard", "place", "source", "doc_id", "first_word", "words")

    def amounts(self) -> DataFrame:
        """Return each input row's `doc_id`, `size` and words `taken`, with its source's `source_size` and `target`."""
        return self._amounts().select(
            "doc_id", "size", "source_size", "target", "taken"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the rows it was built from, emitting each row as many times as it is sampled.

        A partial copy keeps the leading words of `text`. Rows with the same id, source and text split their sampled
        word count evenly.
        """
        allocations = (
            self._amounts()
            .groupBy(*_ROW_KEY_COLUMNS, "size")
            .agg(F.floor(F.avg("taken")).alias("taken"))
        )
        joined, tmp_col = left_join_as_struct(
            docs, materialize(allocations.where("taken > 0")), _row_key()
        )
        size = F.col(tmp_col).size
        taken = F.col(tmp_col).taken
        limits = F.transform(
            F.sequence(taken, F.lit(1), -size),
            lambda remaining: F.when(remaining < size, remaining.cast("int")),
        )
        copies = joined.withColumn(tmp_col, F.explode(limits))
        words = F.regexp_extract_all(
            "text", F.lit(f"{WORD_PATTERN}{SPACE_PATTERN}*"), 0
        )
        truncated = F.rtrim(
            F.array_join(F.slice(words, 1, F.col(tmp_col)), ""), F.lit(" \t\n\v\f\r")
        )
        return copies.withColumn(
            "text", F.when(F.col(tmp_col).isNull(), F.col("text")).otherwise(truncated)
        ).drop(tmp_col)

    def _amounts(self) -> DataFrame:
        taken = F.sum(F.expr("if(shard IS NULL, 0, words)")).alias("taken")
        return (
            self._pieces()
            .groupBy(
                "row", *_ROW_KEY_COLUMNS, "doc_id", "size", "source_size", "target"
            )
            .agg(taken)
        )

    def _pieces(self) -> DataFrame:
        """Return each document's overlap with each block per epoch, with the block's shard position if selected."""
        epochs = self.stream.withColumn(
            "pass", F.explode(F.expr(f"sequence(0, {self.max_epochs - 1})"))
        )
        epochs = epochs.withColumn("start", F.expr("offset + pass * source_size"))
        width = self.block_words
        # Give each empty document a unique negative block id to avoid skewing the join onto one task.
        blocks = F.expr(
            f"if(size = 0, array(-row), sequence(start DIV {width}, (start + size - 1) DIV {width}))"
        )
        overlaps = epochs.withColumn("block", F.explode(blocks)).withColumns(
            {
                "first_word": F.expr(f"greatest(block * {width} - start, 0)"),
                "words": F.expr(
                    f"least(start + size, (block + 1) * {width}) - greatest(start, block * {width})"
                ),
            }
        )
        return overlaps.join(self.seats.drop("source"), ["source_key", "block"], "left")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 1,
    max_block_words: int = 2048,
    blocks_per_shard: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the total word count of `text`, allocated across `source` values by weight.

    Each target is capped at `max_epochs` times its source's size, and the excess is redistributed by weight. Sources
    with a null or non-positive weight are not sampled. A small mix uses smaller blocks so that it has enough of them to
    meet its targets. The result is deterministic for the same rows and seed, regardless of partitioning.

    A null source is treated as its own source, and null text has zero words. All rows are counted, including duplicates
    and rows with a null id. Empty input produces an empty mix.
    """
    if share < 0 or min(max_epochs, max_block_words, blocks_per_shard) < 1:
        raise ValueError(
            "the share can't be negative, and epochs, block and shard sizes are at least 1"
        )
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        docs.select(*named(_row_key()), "doc_id", "source", word_count.alias("size"))
    )
    sources, target_words = _compute_source_targets(
        doc_sizes, weights, share, max_epochs
    )
    block_words = max(1, min(max_block_words, int(target_words) // _MIN_BLOCKS))
    seats = _allocate_blocks(
        sources, round(target_words / block_words), block_words, max_epochs
    )
    seats = materialize(_sample_blocks(seats, blocks_per_shard, seed))
    shuffled = TotalOrder(
        doc_sizes,
        ["source_key", F.xxhash64(F.lit(seed), "id", "variant"), "id", "variant"],
        ["size"],
    )
    doc_offsets = shuffled.with_columns(
        row=shuffled.position(), offset=shuffled.running_total("size") - F.col("size")
    )
    stream = lookup_join(doc_offsets, sources.drop("source"), ["source_key"], "inner")
    stream = stream.withColumn("offset", F.expr("offset - source_offset"))
    return MixPlan(
        sources.select("source", "source_size", "target"),
        seats,
        stream,
        block_words,
        max_epochs,
    )


def _row_key() -> dict[str, Column]:
    """Return the row key columns. `source_key` is never null and sorts like `source` with nulls last."""
    return {
        **document_key(),
        "source_key": F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")),
    }


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each source's `target` and `source_offset` (words in preceding sources), and the sum of the targets.

    Uses water-filling: sources reach their cap in order of supply per unit weight. Assuming that a prefix of them is
    capped gives a level (words per unit weight) for the rest, and the correct prefix is the one with the highest level.
    """
    source_sizes = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    by_name = TotalOrder(source_sizes, ["source_key"], ["source_size"])
    weighted = by_name.with_columns(
        weight=F.greatest(weights(F.col("source"), by_name.position(0)), F.lit(0)).cast(
            "decimal(28, 12)"
        ),
        supply=F.col("source_size") * max_epochs,
        source_offset=by_name.running_total("source_size") - F.col("source_size"),
    )
    supply_ratio = F.try_divide("supply", "weight").asc_nulls_last()
    by_ratio = TotalOrder(weighted, [supply_ratio, "source_key"], ["supply", "weight"])
    remaining_words = share * by_name.total("source_size") - (
        by_ratio.running_total("supply") - F.col("supply")
    )
    remaining_weight = (
        F.lit(by_ratio.total("weight"))
        - by_ratio.running_total("weight")
        + F.col("weight")
    )
    levels = by_ratio.with_columns(
        level=F.try_divide(
            remaining_words.cast("double"), remaining_weight.cast("double")
        )
    )
    level = levels.where("weight > 0").agg(F.max("level")).first()[0] or 0.0
    target = F.least(
        F.col("supply").cast("double"), level * F.col("weight").cast("double")
    )
    sources = by_ratio.with_columns(target=target).drop("weight", "supply")
    return sources, float(
        sources.agg(F.sum(F.col("target").cast("decimal(28, 6)"))).first()[0] or 0
    )


def _allocate_blocks(
    sources: DataFrame, num_blocks: int, block_words: int, max_epochs: int
) -> DataFrame:
    """Select the `num_blocks` highest quotients, with a per-source `seat` and a global `rank`, both zero-based."""
    last_seat = F.expr(f"(source_size * {max_epochs} - 1) DIV {block_words}")
    chunk_starts = F.explode(F.sequence(F.lit(0), last_seat, F.lit(_BIDS_PER_ROW)))
    chunks = (
        sources.where("target > 0")
        .withColumn("first", chunk_starts)
        .repartition("source_key", "first")
    )
    seat = F.explode(
        F.sequence("first", F.least(F.col("first") + _BIDS_PER_ROW - 1, last_seat))
    )
    candidates = chunks.select("source_key", "source", "target", seat.alias("seat"))
    by_quotient = TotalOrder(
        candidates, [F.expr("target / (2 * seat + 1)").desc(), "source_key"]
    )
    return by_quotient.with_columns(rank=by_quotient.position(0)).where(
        F.col("rank") < num_blocks
    )


def _sample_blocks(seats: DataFrame, blocks_per_shard: int, seed: int) -> DataFrame:
    """Fill each source's n seats by sampling the first n blocks of its shuffled stream without replacement."""
    seat_counts = materialize(
        seats.groupBy("source_key").agg(F.count("*").alias("won"))
    )
    strided_index = F.col("seat").cast("decimal(18, 0)") * _STRIDE + F.xxhash64(
        F.lit(seed), "source_key"
    )
    return lookup_join(seats, seat_counts, ["source_key"], "inner").select(
        "source_key",
        "source",
        F.pmod(strided_index, "won").cast("long").alias("block"),
        F.expr(f"rank DIV {blocks_per_shard}").alias("shard"),
        (F.col("rank") % blocks_per_shard).alias("place"),
    )
