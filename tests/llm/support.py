"""Synthetic text generators and reference implementations for testing the corpus operators."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir, table

_STOP_WORDS = "the of and to a in is".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a mix of random words and English stop words. Texts from different seeds share no long phrase."""
    rng = Random(seed)
    words = (
        rng.choice(_STOP_WORDS) if rng.random() < 0.3 else _random_word(rng)
        for _ in range(num_words)
    )
    return " ".join(words)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` random word insertions, deletions or substitutions."""
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + num_removed] = [_random_word(rng)] * num_added
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *extra_columns: str,
) -> DataFrame:
    """Create a DataFrame of ids and texts. Each extra column contains its own name as a literal."""
    return table(spark, "doc_id bigint, text string", rows).withColumns(
        {name: F.lit(name) for name in extra_columns}
    )


def read_sample_table(name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{name}.parquet").to_pylist()


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        components = {
            node: low if component == high else component
            for node, component in components.items()
        }
    return components


def _random_word(rng: Random) -> str:
    return "".join(rng.choices("abcdefghiklmnoprstuéñ", k=rng.randint(4, 11)))
