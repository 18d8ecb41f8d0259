import html
import re

import numpy as np
import pytest

from tests.llm.support import generate_text, read_sample_table
from tests.support import get_data_dir, collect_rows, table
from tillhouse.llm.corpus import Corpus
from tillhouse.llm.web.blocks import extract_blocks
from tillhouse.llm.web.extraction import (
    extract_main_text,
    fit_block_labeller,
    extract_main_text_batch,
)
from tillhouse.llm.web.layouts import generate_page
from tillhouse.llm.web.network import BiLSTM

# The pages in this file are synthetic test data.
ARTICLE_BLOCKS = [
    "Harbour bridge reopens",
    *[f"{generate_text(seed, length)}." for seed, length in enumerate([40, 3, 70, 25])],
]
ARTICLE_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{text}</p>" for text in ARTICLE_BLOCKS[1:]
)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "World", "Sport")
    )
    + "</ul>"
)
BOILERPLATE_HTML = f"<p>{generate_text(9, 35)}.</p>"
PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1><nav>{NAV_LINKS_HTML}</nav></header>
        <main><article>{ARTICLE_HTML}<footer>{BOILERPLATE_HTML}</footer></article>
        <section id=comments><h2>Comments</h2><article>{BOILERPLATE_HTML}</article></section></main><aside>{BOILERPLATE_HTML}</aside>
        <form>{BOILERPLATE_HTML}<button>Go</button></form><footer>{BOILERPLATE_HTML}</footer>""",
    "named": f"""<body class="has-sidebar"><div id=cookieNotice>{BOILERPLATE_HTML}</div><div class="top-menu">{NAV_LINKS_HTML}</div>
        <div class="row"><div class="post-body">{ARTICLE_HTML}<div class="ad-slot">Buy it now, while stocks last.</div></div>
        <div class="sidebar">{BOILERPLATE_HTML}</div></div><div class="comment-list"><div>{BOILERPLATE_HTML}</div><div>{BOILERPLATE_HTML}</div></div>""",
    "unnamed": f"""<div class=x1>{NAV_LINKS_HTML}</div>
        <div class=q7><div class=k2>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div></div>
        <div class=z>&copy; 2020 Daily</div>""",
    "cells": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; 2020 Daily</table>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_block_labeller(Corpus(spark, get_data_dir("sf0.001")).pages)


def test_extract_blocks_handles_malformed_html():
    page = """<title>t</title><script>var t="</p>"</script><p><b>a &amp;\n b<br>c<p>un<i>cut</b></i> &#233;<!-- x -->
        <ul><li>one<li>two<svg><text>x</text></svg> three</ul><div hidden><p>x</div></span><![if x]>tail"""
    assert [block.text for block in extract_blocks(page)] == [
        "a & b c",
        "uncut é",
        "one",
        "two three",
        "tail",
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLSTM(3, units=2)
    lengths = np.array([2, 0, 5, 1])
    network.weights = {
        name: rng.normal(size=value.shape) for name, value in network.weights.items()
    }
    features = rng.normal(size=(8, 3))
    labels = rng.integers(2, size=8)

    def compute_loss():
        logits = network.logits(features, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(features, lengths, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            network.weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


@pytest.mark.parametrize("name", PAGE_LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, name):
    assert (
        extract_main_text_batch([PAGE_LAYOUTS[name]], labeller)[0].split("\n")
        == ARTICLE_BLOCKS
    )


def test_accuracy_on_unseen_layouts(labeller):
    pages = [
        generate_page(generate_text(0, 500).split(), seed)
        for seed in range(10_000, 10_300)
    ]
    is_correct = []
    for (page, expected), actual in zip(
        pages, extract_main_text_batch([page for page, _ in pages], labeller)
    ):
        misclassified = set(expected.split("\n")) ^ set(actual.split("\n"))
        is_correct += [
            block.text not in misclassified for block in extract_blocks(page)
        ]
    assert np.mean(is_correct) > 0.96


def test_extracts_exact_article_text_from_unseen_pages(spark, labeller):
    expected = []
    for row in read_sample_table("pages", "sf0.1"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        expected.append(
            (
                row["page_id"],
                "\n".join(
                    filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
                ),
            )
        )
    pages_df = Corpus(spark, get_data_dir("sf0.1")).pages
    assert collect_rows(
        extract_main_text(pages_df, labeller), "page_id", "text"
    ) == sorted(expected)


def test_extraction_handles_edge_cases_and_empty_input(spark, labeller):
    lines = [f"{generate_text(seed, 20)}." for seed in range(3000)]
    schema = "page_id bigint, html string, text int"
    large_html = "<div>" * 5000 + "<article>" + "".join(f"<p>{line}" for line in lines)
    rows = [
        (None, large_html, 0),
        (1, None, 0),
        (2, "", 0),
        (2, "", 0),
        (3, f"<nav>{NAV_LINKS_HTML}</nav><script>", 0),
    ]
    expected = [(None, "\n".join(lines)), (1, ""), (2, ""), (2, ""), (3, "")]
    assert (
        collect_rows(
            extract_main_text(table(spark, schema, rows), labeller), "page_id", "text"
        )
        == expected
    )
    empty_df = table(spark, schema)
    assert (
        extract_main_text(
            empty_df, fit_block_labeller(empty_df, composed_pages=20, epochs=1)
        ).collect()
        == []
    )
