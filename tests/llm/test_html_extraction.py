"""Tests for HTML block parsing, tree model marginals, and main text extraction on held-out pages."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.dom import parse_page
from riskframe.llm.html_extraction import extract_main_text, fit_content_model
from riskframe.llm.tree_model import TreeModel, Trees
from riskframe.operators.frames import create_small_dataframe
from tests.llm.corpus import CONFLICTING_COLUMNS, prose, table
from tests.support import assert_rows_equal

LABELLED_SCHEMA = "html string, main_text string"


def page(paragraphs: list[str], seed: int = 0) -> tuple[str, str]:
    """Return ``(html, main_text)`` for a synthetic page containing an article and typical boilerplate."""
    rng = random.Random(seed)
    boilerplate = [
        "<nav><ul>"
        + "".join(f'<li><a href="/">{prose((seed, i), 1)}</a>' for i in range(4))
        + "</ul></nav>",
        f'<div class="ad">{prose((seed, "ad"), 12)}</div>',
        '<div id="comments">'
        + f"<p>{prose((seed, 'comment'), rng.randint(5, 90))}</p>" * 3
        + "</div>",
        f"<footer>&copy; {prose((seed, 'footer'), 6)}</footer>",
    ]
    tag = rng.choice(["article", "div"])
    sections = [
        f"<{tag}>{''.join(f'<p>{text}</p>' for text in paragraphs)}</{tag}>",
        *rng.sample(boilerplate, 3),
    ]
    return f"<html><body>{''.join(rng.sample(sections, 4))}</body></html>", "\n".join(
        paragraphs
    )


def random_page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    return page(
        [
            prose((seed, "text", i), rng.randint(2, 60))
            for i in range(rng.randint(1, 9))
        ],
        seed,
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "text"), ("<p>text</p>", None)]
    return fit_content_model(
        create_small_dataframe(
            spark,
            [*map(random_page, range(80)), page([]), *invalid_rows],
            LABELLED_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n  d</p>e", ["a bc d", "e"]),
        ("<p>&lt;x&gt; &amp;amp; &#233;&#x41;&nbsp;z", ["<x> &amp; éA z"]),
        (
            '<title>t</title><script>var a="</p>x"</script><style>p{}</style>a<!-- <p>c -->b',
            ["ab"],
        ),
        ("<p><b>one<br>two<br><p>three</div></span>four", ["one", "two", "threefour"]),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "a<svg><text>no</text></svg><noscript><p>no</p></noscript>b <![odd]>c",
            ["ab c"],
        ),
        ("<div>a<video><div>no</div>never closed</div>b", ["a", "b"]),
        ('1 < 2 <p>cut <a href="of', ["1 < 2", "cut"]),
    ],
)
def test_parses_text_blocks(html, blocks):
    assert [node.text for node in parse_page(html) if node.text] == blocks


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;![-\"' x9",
                "<p",
                "</p>",
                "<svg>",
                "<li>",
                "<a href>",
                "&#" + "9" * 5000,
            ]
        )
    )
)
def test_parses_arbitrary_markup_into_valid_tree(fragments):
    nodes = parse_page("".join(fragments))
    assert nodes[0].parent == -1 and all(
        0 <= node.parent < i for i, node in enumerate(nodes[1:], start=1)
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, -1, 5])
    edge_types = np.array([0, 1, 0, 1, 1, 0, 0])
    model = TreeModel(rng.normal(size=(3, 7)), rng.normal(size=(3, 3, 2)))
    nodes = np.arange(7)
    children = np.flatnonzero(parents >= 0)
    expected_nodes = np.zeros((3, 7))
    expected_edges = np.zeros((3, 3, 7))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_states = states[children], states[parents[children]]
        weight = np.exp(
            model.unary[states, nodes].sum()
            + model.pairwise[*edge_states, edge_types[children]].sum()
        )
        expected_nodes[states, nodes] += weight
        expected_edges[*edge_states, children] += weight
    node_marginals, edge_marginals = model.marginals(
        Trees(parents, edge_types, nodes, nodes)
    )
    total = expected_nodes[:, 0].sum()
    assert node_marginals == pytest.approx(
        expected_nodes / total
    ) and edge_marginals == pytest.approx(expected_edges / total)


def test_extracts_main_text_from_held_out_pages(spark, model):
    extracted = extract_main_text(
        create_small_dataframe(
            spark, map(random_page, range(1000, 1100)), LABELLED_SCHEMA
        ),
        model,
    )
    assert extracted.filter("text = main_text").count() >= 98


def test_handles_edge_case_pages(spark, model):
    long_page = page([prose(i, 20) for i in range(4000)])
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, *page([])),
        (None, *long_page),
        *[(4, *random_page(4))] * 2,
    ]
    pages = table(spark, [(doc_id, html) for doc_id, html, _ in cases])
    extracted = extract_main_text(pages.withColumn("html", pages.text), model)
    assert extracted.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "html"]
    assert_rows_equal(
        extracted.select("doc_id", "text"),
        [(doc_id, text) for doc_id, _, text in cases],
    )
    assert [
        text for text, _ in next(model.block_marginals(["<div>" * 5000 + "deep"]))
    ] == ["deep"]


def test_handles_empty_inputs(spark, model):
    assert extract_main_text(
        create_small_dataframe(spark, [], LABELLED_SCHEMA), model
    ).isEmpty()
    with pytest.raises(ValueError, match="no labelled page"):
        fit_content_model(create_small_dataframe(spark, [], LABELLED_SCHEMA))
