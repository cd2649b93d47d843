"""Extract per-node features for the content model from markup, text statistics and DOM context."""

from __future__ import annotations

from dataclasses import dataclass

from riskframe.llm.dom import TEXT, Node

_LANDMARK_TAGS = ("h1", "article", "main")
_MAX_INHERITED_NAMES = 8


@dataclass(slots=True)
class _SubtreeStats:
    chars: int
    link_chars: int
    blocks: int
    landmarks: frozenset[str]
    heaviest_child: int = 0

    @property
    def prose(self) -> int:
        return self.chars - self.link_chars


def _compute_subtree_stats(nodes: list[Node]) -> list[_SubtreeStats]:
    stats = [
        _SubtreeStats(
            len(node.text),
            node.link_chars,
            int(node.tag == TEXT),
            frozenset([node.tag]).intersection(_LANDMARK_TAGS),
        )
        for node in nodes
    ]
    for node, node_stats in zip(nodes[:0:-1], stats[:0:-1]):
        parent_stats = stats[node.parent]
        parent_stats.chars += node_stats.chars
        parent_stats.link_chars += node_stats.link_chars
        parent_stats.blocks += node_stats.blocks
        parent_stats.landmarks |= node_stats.landmarks
        parent_stats.heaviest_child = max(parent_stats.heaviest_child, node_stats.prose)
    return stats


def extract_node_features(nodes: list[Node]) -> list[list[tuple]]:
    """Return each node's active features. They are purely descriptive; weights are learned from labelled pages."""
    stats = _compute_subtree_stats(nodes)
    page_prose_chars = max(stats[0].prose, 1)
    heading_idx = next(
        (idx for idx, node in enumerate(nodes) if node.tag == "h1"), None
    )
    features = [[("page",)]]
    inherited_names = [()]
    inherited_landmarks = [frozenset()]
    for idx, (node, node_stats) in enumerate(zip(nodes[1:], stats[1:]), start=1):
        is_text, parent, parent_stats = (
            node.tag == TEXT,
            nodes[node.parent],
            stats[node.parent],
        )
        link_density_bin = -(-4 * node_stats.link_chars // node_stats.chars)
        prose_share_bin = 5 * node_stats.prose // page_prose_chars
        block_size_bin = min((node_stats.chars // node_stats.blocks).bit_length(), 10)
        enclosing_landmarks = (
            inherited_landmarks[node.parent] | {node.tag}
            if node.tag in _LANDMARK_TAGS
            else inherited_landmarks[node.parent]
        )
        node_features = [
            ("tag", node.tag),
            ("under", parent.tag, node.tag),
            ("links", is_text, link_density_bin, block_size_bin > 6),
            ("share", is_text, prose_share_bin),
            ("block size", is_text, block_size_bin),
            (
                "before heading",
                is_text,
                (
                    None
                    if heading_idx is None or "h1" in node_stats.landmarks
                    else idx < heading_idx
                ),
            ),
            *(("named", is_text, hint) for hint in node.hints),
            *(("in", name) for name in inherited_names[node.parent]),
            *(
                (
                    "landmark",
                    tag,
                    tag in enclosing_landmarks,
                    tag in node_stats.landmarks,
                )
                for tag in stats[0].landmarks
            ),
        ]
        if is_text:
            node_features += [
                ("sentence", node.text[-1] in ".!?"),
                ("copyright", "©" in node.text),
            ]
        else:
            node_features += [
                ("blocks", min(node_stats.blocks.bit_length(), 4), link_density_bin),
                (
                    "heaviest",
                    node_stats.prose == parent_stats.heaviest_child,
                    node_stats.blocks > 1,
                ),
                (
                    "beside",
                    node.tag,
                    bool(node.hints),
                    "h1" in parent_stats.landmarks - node_stats.landmarks,
                ),
            ]
        features.append(node_features)
        # Don't propagate names from article wrappers, such as "with-sidebar": they don't describe the descendants.
        names = dict.fromkeys(
            (*node.hints, f"<{node.tag}>", *inherited_names[node.parent])
        )
        wraps_article = (
            "h1" in node_stats.landmarks
            or "main" in node_stats.landmarks
            or node_stats.chars == stats[0].chars
        )
        inherited_names.append(
            () if wraps_article else tuple(names)[:_MAX_INHERITED_NAMES]
        )
        inherited_landmarks.append(enclosing_landmarks)
    return features
