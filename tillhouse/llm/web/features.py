"""Feature vectors for the block labeller: each block's tag path, hashed bag of words and position in the page."""

from collections import Counter
from collections.abc import Iterator, Sequence
from math import log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.web.blocks import (
    IN_COMMENTS,
    NEAREST_CLUTTER,
    PATH_BITS,
    Block,
    Element,
)
from tillhouse.llm.words import Words

_WORD_BUCKETS = 32
_NUM_NUMERIC_FEATURES = 11
NUM_FEATURES = PATH_BITS + _WORD_BUCKETS + _NUM_NUMERIC_FEATURES
# Text in these elements is attributed to the enclosing container.
_FLOW_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())


def featurize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a feature matrix with one row of NUM_FEATURES values per block, concatenated in page order."""
    blocks = [block for page in pages for block in page]
    path_features = (
        np.array([block.path for block in blocks], np.int64)[:, None]
        >> np.arange(PATH_BITS)
        & 1
    )
    words = Words(
        pc.utf8_lower(pa.array([block.text for block in blocks], pa.large_string()))
    )
    flat_indices = words.owners * _WORD_BUCKETS + (words.hashes % _WORD_BUCKETS).view(
        np.int64
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(len(blocks), _WORD_BUCKETS)
    numeric_features = np.array(
        [row for page in pages if page for row in _compute_numeric_features(page)]
    ).reshape(len(blocks), _NUM_NUMERIC_FEATURES)
    return np.hstack(
        [path_features, bucket_counts / (words.counts[:, None] + 2), numeric_features],
        dtype=np.float32,
    )


def _compute_numeric_features(page: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    containers = [_find_container(block.element) for block in page]
    content_scores: Counter[Element] = Counter()
    for block, container in zip(page, containers):
        weight = 0.02 if block.path & (NEAREST_CLUTTER | IN_COMMENTS) else 1
        content_scores[container] += (
            len(block.text) * (1.01 - block.link_share) * weight
        )
    best_container, max_score = content_scores.most_common(1)[0]
    best_range, parent_range = (
        range(element.first_block, element.end_block or len(page))
        for element in (best_container, best_container.box or best_container)
    )
    for i, (block, container) in enumerate(zip(page, containers)):
        prev_container = containers[max(i - 1, 0)]
        yield (
            min(log1p(len(block.text)), 7) / 4,
            block.link_share,
            block.text[-1] in ".!?:;",
            "©" in block.text,
            content_scores[container] / max_score,
            i in best_range,
            i in parent_range,
            i >= best_range.stop,
            container is prev_container,
            container.box is prev_container.box,
            max(-3, min(3, container.depth - best_container.depth)) / 3,
        )


def _find_container(element: Element) -> Element:
    for _ in range(4):
        if element.tag not in _FLOW_TAGS:
            break
        element = element.box
    return element
