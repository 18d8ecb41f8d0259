"""Train the block labeller and apply it to web pages, following BoilerNet (Leonhardt et al., 2020)."""

from collections.abc import Iterable, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import sample_by_hash
from tillhouse.llm.web.blocks import (
    IN_CLUTTER,
    IN_COMMENTS,
    IN_CONTENT,
    Block,
    extract_blocks,
)
from tillhouse.llm.web.features import NUM_FEATURES, featurize_blocks
from tillhouse.llm.web.layouts import generate_page
from tillhouse.llm.web.network import BiLSTM
from tillhouse.llm.workers import compute_columns

# Placeholder vocabulary for synthetic pages, in case the crawl contains no words.
_FILLER = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()


def fit_block_labeller(
    pages: DataFrame,
    labelled_pages: Iterable[tuple[str, str]] = (),
    max_pages: int = 128,
    max_page_chars: int = 200_000,
    composed_pages: int = 1200,
    epochs: int = 8,
) -> BiLSTM:
    """Train a block labeller on a crawl with `page_id` and `html` columns. Training is deterministic.

    The training data comes from three sources:

    - A sample of at most `max_pages` pages of up to `max_page_chars` characters, weakly labelled from their markup.
      Pages whose markup identifies no main content are skipped.
    - `composed_pages` synthetic pages with random layouts, filled with words from the sample.
    - Any (HTML, main text) pairs in `labelled_pages`.

    The limits apply only to training; extraction processes every page in full.
    """
    eligible_pages = pages.select("page_id", "html").where(
        F.length("html") <= max_page_chars
    )
    sampled_pages = [
        extract_blocks(row.html)
        for row in sample_by_hash(eligible_pages, "page_id", max_pages).collect()
    ]
    vocabulary = [
        word
        for page in sampled_pages
        for block in page
        for word in block.text.split()
        if len(word) < 30
    ]
    synthetic_pages = [
        generate_page(vocabulary + _FILLER, seed) for seed in range(composed_pages)
    ]
    examples = [
        (page, labels)
        for page in sampled_pages
        if any(labels := _labels_from_markup(page))
    ]
    for html, text in [*synthetic_pages, *labelled_pages]:
        if page := extract_blocks(html):
            main_blocks = set(text.split("\n"))
            examples.append((page, [block.text in main_blocks for block in page]))
    if not examples:
        raise ValueError(
            "nothing to learn from: allow composed pages or give labelled ones"
        )
    features = featurize_blocks([page for page, _ in examples])
    sequences = np.split(features, np.cumsum([len(page) for page, _ in examples])[:-1])
    labeller = BiLSTM(NUM_FEATURES)
    labeller.fit(sequences, [np.array(labels) for _, labels in examples], epochs)
    return labeller


def extract_main_text(pages: DataFrame, labeller: BiLSTM) -> DataFrame:
    """Add a `text` column with every `html` block labelled as main content, in document order and one per line.

    Character references are decoded, and whitespace and <br> within a block collapse to a single space. Malformed
    markup is parsed on a best-effort basis. Null pages, empty pages and pages with no main content produce an empty
    string. No shuffle is required, and duplicate rows are preserved.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict[str, object]:
        return {"text": extract_main_text_batch(batch["html"].to_pylist(), labeller)}

    return pages.withColumns(
        compute_columns(
            pages.sparkSession, extract_batch, "text string", html=F.col("html")
        )
    )


def extract_main_text_batch(
    html_pages: Sequence[str | None], labeller: BiLSTM
) -> list[str]:
    pages = [extract_blocks(html or "") for html in html_pages]
    lengths = np.array([len(page) for page in pages])
    content_masks = np.split(
        labeller.logits(featurize_blocks(pages), lengths) > 0, np.cumsum(lengths)[:-1]
    )
    return [
        "\n".join(block.text for block in compress(page, mask))
        for page, mask in zip(pages, content_masks)
    ]


def _labels_from_markup(page: Sequence[Block]) -> list[bool]:
    return [
        block.path & (IN_CONTENT | IN_CLUTTER | IN_COMMENTS) == IN_CONTENT
        for block in page
    ]
