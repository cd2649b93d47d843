"""Candidate pair generation for text similarity search, using a forest of MinHash prefix tries.

Each signature is split into one path of labels per tree (Bawa, Condie and Ganesan, "LSH Forest", 2005). A trie is
stored as its members sorted by path, so members sharing a prefix of any length are adjacent. The search starts
with full paths and shortens the prefix until the estimated recall reaches the target.

The search never needs a prefix shorter than the one at which pairs exactly at the threshold reach the target
recall, so only the subtrees from that depth down are stored. A large subtree is split into blocks, and each pair
of blocks is a *tile* of bounded size. Pairs are expanded only within a task; a row holds one text and its candidates.

Tiling alone would compare all pairs in a large group of near duplicates, so each of its texts is first compared
with a *hub*, the most central text in its subtrees. Texts verified as close to the same hub form a cluster (the
``clan`` column), and pairs within a cluster are skipped.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from riskframe.llm.groups import salted_join, disable_broadcast, with_group_aggregates
from riskframe.llm.minhash import LABEL_TYPE, combine_hashes
from riskframe.llm.workspace import Store
from riskframe.workers import map_batches, split_batch

_log = logging.getLogger(__name__)

_SUBTREE_KEYS = ["root", "tree"]
_MEMBERS_PER_CHUNK = 16_384
# Fraction of the false negative budget reserved for pruning pairs by signature agreement.
_DISMISSED_SHARE = 0.01


@dataclass(frozen=True)
class ForestConfig:
    """Similarity threshold, target recall and dimensions of an LSH forest.

    A block holds about ``block_texts`` texts or ``block_bytes`` of text, whichever is less. This bounds task
    memory and does not affect the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999999
    trees: int = 32
    depth: int = 6
    block_texts: int = 512
    block_bytes: int = 2 * 1024**2

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.target_recall < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], the recall in (0, 1), and a shingle needs a word"
            )
        if self.miss_chance(self.threshold, 1) > self.allowed_misses:
            raise ValueError(
                f"{self.trees} trees are too few for a recall of {self.target_recall}"
            )

    @property
    def labels(self) -> int:
        """The number of labels in a signature."""
        return self.trees * self.depth

    @property
    def allowed_misses(self) -> float:
        """The maximum fraction of similar pairs that prefix matching may miss."""
        return (1 - self.target_recall) * (1 - _DISMISSED_SHARE)

    def miss_chance(
        self, similarity: float | np.ndarray, prefix: int
    ) -> float | np.ndarray:
        """Return the probability that two texts do not share a prefix of length ``prefix`` in any tree."""
        return (1 - similarity**prefix) ** self.trees

    @property
    def prefixes(self) -> range:
        """The prefix lengths that a search may need, longest first."""
        lengths = range(1, self.depth + 1)
        min_prefix = max(
            prefix
            for prefix in lengths
            if self.miss_chance(self.threshold, prefix) <= self.allowed_misses
        )
        return range(self.depth, min_prefix - 1, -1)

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching labels for a candidate pair; similar pairs almost never have fewer."""
        binomial_pmf = np.ones(1)
        for _ in range(self.labels):
            binomial_pmf = np.convolve(
                binomial_pmf, [1 - self.threshold, self.threshold]
            )
        return sum(
            int(cdf <= (1 - self.target_recall) * _DISMISSED_SHARE)
            for cdf in accumulate(binomial_pmf)
        )


def _block_count(n_texts: Column, n_bytes: Column, forest: ForestConfig) -> Column:
    """Return the number of blocks needed for ``n_texts`` texts totalling ``n_bytes``."""
    return least(
        ceil(greatest(n_texts / forest.block_texts, n_bytes / forest.block_bytes)),
        n_texts,
    ).cast("int")


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("text_no"), col(block_count_col)).cast("int")


def build_forest_leaves(texts: DataFrame, forest: ForestConfig) -> DataFrame:
    """Build the forest's leaves from texts with a unique ``text_no``, a ``signature`` and a ``size`` in bytes.

    Returns a row for each subtree that a text shares with other texts, with the subtree's ``n_texts`` and a
    ``crowded`` flag that is set if the subtree needs more than one block.
    """
    path_bytes, root_bytes = (
        n_labels * LABEL_TYPE.itemsize
        for n_labels in (forest.depth, forest.prefixes[-1])
    )
    root = xxhash64(substring("signature", col("tree") * path_bytes + 1, root_bytes))
    leaves = texts.withColumn("tree", explode(sequence(lit(0), lit(forest.trees - 1))))
    return with_group_aggregates(
        leaves.select(root.alias("root"), "tree", "text_no", "size"),
        _SUBTREE_KEYS,
        ["text_no"],
        count("*").alias("n_texts"),
        (_block_count(count("*"), F.sum("size"), forest) > 1).alias("crowded"),
        then=lambda subtrees: subtrees.filter("n_texts > 1"),
    )


def find_hub_candidates(
    leaves: DataFrame, forest: ForestConfig, store: Store
) -> DataFrame:
    """Pair each text in a multi-block subtree with a single hub, in the row format of :func:`search`.

    Centrality (``company``) is the total text count of a text's multi-block subtrees across all trees. A text's
    hub is the most central text in any of those subtrees.
    """
    by_text = leaves.filter("crowded").groupBy("text_no", "size")
    centrality = by_text.agg(
        F.sum("n_texts").alias("company"),
        collect_list(struct(*_SUBTREE_KEYS)).alias("subtrees"),
    )
    members = centrality.select("text_no", "size", "company", inline("subtrees"))
    with_best = with_group_aggregates(
        members,
        _SUBTREE_KEYS,
        ["text_no"],
        F.max(struct("company", "text_no")).alias("best"),
    )
    hubs = store(
        with_best.groupBy("text_no", "size")
        .agg(F.max("best")["text_no"].alias("hub"))
        .filter("hub != text_no")
    )
    with_blocks = with_group_aggregates(
        hubs,
        ["hub"],
        ["text_no"],
        _block_count(count("*"), F.sum("size"), forest).alias("blocks"),
    )
    tile_id = struct("hub", _assign_block("blocks").alias("block")).alias("tile_no")
    candidates = store(
        with_blocks.select(tile_id, "text_no", array("hub").alias("partners"))
    )
    return candidates.union(
        candidates.select("tile_no")
        .distinct()
        .select("tile_no", "tile_no.hub", array())
    )


def _plan_block_layouts(members: DataFrame, forest: ForestConfig) -> DataFrame:
    """Per subtree, allocate ``clan_blocks`` to the largest oversized cluster (``apart``) and ``mixed_blocks`` to the rest."""
    n_texts, n_bytes = col("texts"), col("size")
    clusters = members.groupBy(*_SUBTREE_KEYS, "clan").agg(
        count("*").alias("texts"), F.sum("size").alias("size")
    )
    oversized_cluster = when(
        _block_count(n_texts, n_bytes, forest) > 1, struct("texts", "size", "clan")
    )
    totals = clusters.groupBy(*_SUBTREE_KEYS).agg(
        F.sum(n_texts).alias("texts"),
        F.sum(n_bytes).alias("size"),
        F.max(oversized_cluster).alias("largest"),
    )
    cluster_texts = zeroifnull("largest.texts")
    cluster_bytes = zeroifnull("largest.size")
    return totals.filter(n_texts > cluster_texts).select(
        *_SUBTREE_KEYS,
        col("largest.clan").alias("apart"),
        _block_count(cluster_texts, cluster_bytes, forest).alias("clan_blocks"),
        _block_count(n_texts - cluster_texts, n_bytes - cluster_bytes, forest).alias(
            "mixed_blocks"
        ),
    )


def _build_tiles(
    texts: DataFrame, leaves: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Split subtrees into tiles with ``members`` sorted by path in ``tree``, skipping block pairs within one cluster."""
    members = leaves.join(disable_broadcast(texts.select("text_no", "clan")), "text_no")
    in_isolated_cluster = col("clan") == col("apart")
    n_mixed = col("mixed_blocks")
    assignment = struct(
        *_SUBTREE_KEYS,
        when(in_isolated_cluster, n_mixed + _assign_block("clan_blocks"))
        .otherwise(_assign_block("mixed_blocks"))
        .alias("block"),
        when(in_isolated_cluster, n_mixed)
        .otherwise(n_mixed + col("clan_blocks"))
        .alias("faced_blocks"),
    )
    tile_members = (
        salted_join(
            members, _plan_block_layouts(members, forest), _SUBTREE_KEYS, ["text_no"]
        )
        .groupBy("text_no", "clan")
        .agg(collect_list(assignment).alias("places"))
        .join(disable_broadcast(texts.select("text_no", "signature")), "text_no")
        .select("text_no", "clan", "signature", inline("places"))
        .withColumn("facing", explode(sequence(lit(0), col("faced_blocks") - 1)))
    )
    path_bytes = forest.depth * LABEL_TYPE.itemsize
    path = substring("signature", col("tree") * path_bytes + 1, path_bytes).alias(
        "path"
    )
    block_pair = least("block", "facing").alias("low"), greatest(
        "block", "facing"
    ).alias("high")
    return (
        tile_members.groupBy(*_SUBTREE_KEYS, *block_pair)
        .agg(
            sort_array(
                collect_list(struct(path, "text_no", "clan", "block", "signature"))
            ).alias("members")
        )
        .selectExpr(
            "monotonically_increasing_id() as tile_no",
            "tree",
            "low = high as one_block",
            "members",
        )
    )


def _iter_neighbour_pairs(
    matches_next: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs under the same node, nearest first, given a mask of members sharing a prefix with the next."""
    left, gap = np.flatnonzero(matches_next), 1
    while len(left):
        yield left, left + gap
        left = left[matches_next[left + gap]]
        gap = gap + 1


def _iter_new_pairs(
    forest: ForestConfig, prefix: int, searched: int | None, tiles: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield pairs that match at length ``prefix`` but not at the previously ``searched`` length.

    Each array column holds two member indices and their number of matching labels. A pair that matches in several
    trees is emitted only for the first, so it is found exactly once.
    """
    members = tiles["members"].flatten()
    tile_idx = tiles["members"].value_parent_indices().to_numpy()
    signatures = np.frombuffer(
        b"".join(members.field("signature").to_pylist()), LABEL_TYPE
    ).reshape(len(members), -1)
    by_depth = signatures.reshape(-1, forest.trees, forest.depth).transpose(2, 0, 1)
    nodes, searched_nodes = (
        combine_hashes(by_depth[:length], by_depth.shape[1:])
        for length in (prefix, searched)
    )
    tree = tiles["tree"].to_numpy()[tile_idx]
    block = members.field("block").to_numpy()
    is_single_block = tiles["one_block"].to_numpy(zero_copy_only=False)[tile_idx]
    cluster = members.field("clan").to_numpy()
    node_hash = nodes[np.arange(len(members)), tree]
    min_agreement = forest.min_agreement
    for indices in _iter_neighbour_pairs(
        np.append(
            (node_hash[1:] == node_hash[:-1]) & (tile_idx[1:] == tile_idx[:-1]), False
        )
    ):
        pairs = np.array(indices)
        pairs = pairs[
            :,
            (is_single_block[pairs[0]] | np.not_equal(*block[pairs]))
            & np.not_equal(*cluster[pairs]),
        ]
        pairs = pairs[:, np.equal(*nodes[pairs]).argmax(axis=1) == tree[pairs[0]]]
        if searched:
            pairs = pairs[:, ~np.equal(*searched_nodes[pairs]).any(axis=1)]
        agreement = np.equal(*signatures[pairs]).sum(axis=1)
        yield np.vstack([pairs, agreement]).astype(np.int32)[
            :, agreement >= min_agreement
        ]


def _generate_candidates(
    forest: ForestConfig, prefix: int, searched: int | None, batch: pa.RecordBatch
) -> Iterator[dict]:
    """Emit a row for each tile member in a new pair. Each pair is listed under only one of its members.

    ``unseen`` estimates, for each prefix length, how many equally similar pairs a search at that length would miss.
    """
    for tiles in split_batch(
        batch, batch["members"].value_lengths(), _MEMBERS_PER_CHUNK
    ):
        pairs = np.hstack(
            [
                np.empty((3, 0), np.int32),
                *_iter_new_pairs(forest, prefix, searched, tiles),
            ]
        )
        left, right, agreement = pairs[:, pairs[0].argsort()]
        member_idx = np.union1d(left, right)
        similarity = np.maximum(
            np.arange(forest.labels + 1) / forest.labels, forest.threshold
        )
        miss_probs, row_idx = (
            forest.miss_chance(similarity, length) for length in forest.prefixes
        ), member_idx.searchsorted(left)
        expected_misses = [
            np.bincount(row_idx, (p / (1 - p))[agreement], len(member_idx))
            for p in miss_probs
        ]
        text_ids = tiles["members"].flatten().field("text_no")
        offsets = np.append(left.searchsorted(member_idx), len(left))
        yield {
            "tile_no": tiles["tile_no"].take(
                tiles["members"].value_parent_indices().take(member_idx)
            ),
            "text_no": text_ids.take(member_idx),
            "partners": pa.ListArray.from_arrays(offsets, text_ids.take(right)),
            "unseen": list(np.transpose(expected_misses)),
        }


def _select_prefix_length(candidates: DataFrame, forest: ForestConfig) -> int:
    """Return the longest prefix length that reaches the target recall, estimated from the pairs found so far.

    Assumes one extra pair exactly at the threshold, so that finding few pairs does not stop the search early.
    """
    miss_sums = (F.sum(col("unseen")[i]) for i in range(len(forest.prefixes)))
    n_found, *expected_misses = (
        total or 0
        for total in candidates.agg(F.sum(size("partners")), *miss_sums).first()
    )
    for prefix, n_missed in zip(forest.prefixes, expected_misses):
        if n_missed + forest.miss_chance(
            forest.threshold, prefix
        ) <= forest.allowed_misses * (n_found + n_missed + 1):
            return prefix
    return forest.prefixes[-1]


def search(
    texts: DataFrame, leaves: DataFrame, forest: ForestConfig, store: Store
) -> tuple[DataFrame, int]:
    """Find candidate pairs of texts in different clusters (``clan``), using leaves from :func:`build_forest_leaves`.

    Returns rows of ``tile_no``, ``text_no`` and ``partners``, and the prefix length at which the search ended.
    Both texts of a pair have a row in the tile where the pair is listed.
    """
    tiles = store(_build_tiles(texts, leaves, forest))
    results = []
    schema = (
        "tile_no bigint, text_no bigint, partners array<bigint>, unseen array<double>"
    )
    prefix, searched = forest.depth, None
    while searched is None or prefix < searched:
        results.append(
            store(
                map_batches(
                    tiles,
                    partial(_generate_candidates, forest, prefix, searched),
                    schema,
                )
            )
        )
        candidates = reduce(DataFrame.unionByName, results)
        searched = prefix
        prefix = _select_prefix_length(candidates, forest)
        _log.info(
            "Searched prefixes of %d labels; the target recall takes %d",
            searched,
            prefix,
        )
    return candidates.drop("unseen"), searched
