"""Extract the main text of web pages with a graphical model over their DOM trees.

Each node is boilerplate, content, or a frame containing both. Parent and child states are inferred jointly,
so a short line inside an article counts as content, while a long line in the comments section does not.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from riskframe.llm.dom import TEXT, Node, parse_page
from riskframe.llm.dom_features import extract_node_features
from riskframe.llm.groups import bounded_sample
from riskframe.llm.tree_model import TreeModel, Trees, fit_tree_model
from riskframe.workers import split_batch, ship_package

_STATES = _BOILERPLATE, _FRAME, _CONTENT = range(3)
# Edges are classified by their child node: a text block, a prose element, or any other element.
_EDGE_KINDS = _TO_TEXT, _TO_PROSE, _TO_OTHER = range(3)
_EDGE_KIND_BY_TAG = {TEXT: _TO_TEXT} | dict.fromkeys(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote".split(), _TO_PROSE
)

_CHUNK_BYTES = 512 * 1024
_MIN_FEATURE_PAGES = 2


def _build_trees(pages: list[list[Node]], vocabulary: Mapping[tuple, int]) -> Trees:
    parents = []
    edge_kinds = []
    feature_counts = []
    feature_ids = []
    for nodes in pages:
        offset = len(parents)
        parents += [-1, *(offset + node.parent for node in nodes[1:])]
        edge_kinds += [_EDGE_KIND_BY_TAG.get(node.tag, _TO_OTHER) for node in nodes]
        for node_features in extract_node_features(nodes):
            known_ids = [
                idx for idx in map(vocabulary.get, node_features) if idx is not None
            ]
            feature_counts.append(len(known_ids))
            feature_ids += known_ids
    node_indices = np.repeat(np.arange(len(parents)), feature_counts)
    return Trees(
        np.array(parents),
        np.array(edge_kinds),
        node_indices,
        np.array(feature_ids, np.intp),
    )


@dataclass(frozen=True)
class ContentModel:
    """The feature vocabulary and potentials learned during training."""

    vocabulary: dict[tuple, int]
    potentials: TreeModel

    def block_marginals(
        self, htmls: list[str | None]
    ) -> Iterator[list[tuple[str, float]]]:
        """Yield each page's text blocks in order, as (text, content probability) pairs."""
        pages = [parse_page(html) for html in htmls]
        content_marginals = iter(
            self.potentials.marginals(_build_trees(pages, self.vocabulary))[0][
                _CONTENT
            ].tolist()
        )
        for nodes in pages:
            yield [
                (node.text, marginal)
                for node, marginal in zip(nodes, content_marginals)
                if node.text
            ]


def _label_nodes(nodes: list[Node], main_text: str) -> list[int]:
    """Label each node. The smallest subtree containing all main text lines is the article; its ancestors are frames."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")} - {""}
    match_counts = [int(node.text in lines) for node in nodes]
    for idx in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[idx].parent] += match_counts[idx]
    article_idx = max(
        idx
        for idx, node in enumerate(nodes)
        if match_counts[idx] == match_counts[0] and not node.text
    )
    return [
        _BOILERPLATE if not count else _FRAME if idx < article_idx else _CONTENT
        for idx, count in enumerate(match_counts)
    ]


def _fit_on_sample(sample: list[tuple[str, str]]) -> ContentModel:
    pages = [parse_page(html) for html, _ in sample]
    page_counts = Counter(
        feature
        for nodes in pages
        for feature in set().union(*extract_node_features(nodes))
    )
    frequent_features = (
        feature
        for feature, count in page_counts.items()
        if count >= min(_MIN_FEATURE_PAGES, len(pages))
    )
    vocabulary = {
        feature: idx for idx, feature in enumerate(sorted(frequent_features, key=repr))
    }
    labels = np.concatenate(
        [_label_nodes(nodes, main_text) for nodes, (_, main_text) in zip(pages, sample)]
    )
    return ContentModel(
        vocabulary,
        fit_tree_model(
            _build_trees(pages, vocabulary), labels, len(_STATES), len(_EDGE_KINDS)
        ),
    )


def fit_content_model(
    labelled_pages: DataFrame, max_pages: int = 1000, max_page_bytes: int = 256 * 1024
) -> ContentModel:
    """Fit a content model on ``html`` pages labelled with their ``main_text``, one block per line.

    Uses a hash-based sample of up to ``max_pages`` distinct pages, each at most ``max_page_bytes``, to bound the
    data collected to the driver. Rows with a null in either column are ignored; an empty main text labels the
    page as all boilerplate. Raises ``ValueError`` if no usable pages remain.
    """
    within_size_limit = (
        octet_length("html") + octet_length("main_text") <= max_page_bytes
    )
    usable_pages = (
        labelled_pages.select("html", "main_text").filter(within_size_limit).distinct()
    )
    sample = bounded_sample(usable_pages, max_pages, usable_pages.columns).collect()
    if not sample:
        raise ValueError("There is no labelled page to learn from")
    return _fit_on_sample(sample)


def extract_main_text(
    pages: DataFrame, model: ContentModel, min_marginal: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the content blocks of each row's full ``html``, in order, one per line.

    Blocks scoring at least ``min_marginal`` are kept. Null, empty and all-boilerplate pages yield an empty string.
    Malformed HTML is parsed best-effort. Rows, including duplicates, are processed independently with no shuffle.
    An existing ``text`` column is replaced, all other columns pass through, and empty input gives an empty result.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        batch = pa.record_batch({"html": htmls.fill_null("")})
        texts = []
        for chunk in split_batch(batch, pc.binary_length(batch["html"]), _CHUNK_BYTES):
            marginals = model.block_marginals(chunk["html"].to_pylist())
            main_texts = (
                "\n".join(text for text, marginal in blocks if marginal >= min_marginal)
                for blocks in marginals
            )
            texts.append(pa.array(main_texts, pa.string()))
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    ship_package(pages.sparkSession)
    return pages.withColumn("text", arrow_udf(extract_batch, "string")("html"))
