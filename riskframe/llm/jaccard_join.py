"""Self-join a corpus on the Jaccard similarity of word shingles, and group matches into connected components.

Identical texts are deduplicated before the search, so a million copies produce no more pairs than a single text.
The LSH forest generates candidate pairs among the distinct texts, and each pair is verified on its exact shingles.
Large groups of near duplicates are compared with one hub rather than pairwise: Jaccard distance is a metric, so
texts within half the maximum distance of the hub are all linked, and their links can be counted without comparison.

Words are split on ASCII whitespace and compared without normalization. A text shorter than a shingle matches
only texts with the same words, so null, empty and blank texts all match each other. Duplicate rows count as one
document. Null ids, ties, other columns and empty inputs follow the package conventions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    length,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from riskframe.llm.components import connected_components
from riskframe.llm.documents import (
    select_keyed_texts,
    select_distinct_documents,
    get_column_type,
)
from riskframe.llm.groups import salted_join, disable_broadcast, with_group_aggregates
from riskframe.llm.lsh_forest import (
    ForestConfig,
    find_hub_candidates,
    build_forest_leaves,
    search,
)
from riskframe.llm.minhash import shingles, signature
from riskframe.llm.workspace import Store, materialize, workspace
from riskframe.operators.bloom import filter_bloom_matches
from riskframe.workers import map_batches

_LINK_SCHEMA = {
    "text_no": "bigint",
    "partners": "array<struct<text_no:bigint,jaccard:double>>",
    "linked_texts": "bigint",
    "linked_documents": "bigint",
    "leader": "bigint",
}
_LINK_ROWS_PER_BATCH = 2048
# Upper bound on the floating-point error in a distance.
_ROUNDING_TOLERANCE = 1e-12


def _compute_signatures(forest: ForestConfig, batch: pa.RecordBatch) -> Iterator[dict]:
    signatures = [
        signature(text.as_py(), forest.shingle_words, forest.labels).tobytes()
        for text in batch["text"]
    ]
    yield {
        "doc": batch["doc"],
        "digest": batch["digest"],
        "size": batch["size"],
        "signature": signatures,
    }


def _build_shingle_bitsets(
    texts: dict[int, bytes], shingle_size: int
) -> dict[int, int]:
    """Encode each text's shingles as an integer bitset, using ids local to these texts rather than hashes."""
    vocabulary = defaultdict(count().__next__)
    bitsets = {}
    for text_id, text in texts.items():
        shingle_ids = np.fromiter(
            map(vocabulary.__getitem__, shingles(text, shingle_size)), np.intp
        )
        present = np.zeros(len(vocabulary), bool)
        present[shingle_ids] = True
        bitsets[text_id] = int.from_bytes(
            np.packbits(present, bitorder="little"), "little"
        )
    return bitsets


def _verify_tile_candidates(
    members: list[dict], forest: ForestConfig
) -> Iterator[tuple]:
    """Verify a tile's candidate pairs. Each linked text's edge to its union-find root (``leader``) preserves connectivity."""
    bitsets = _build_shingle_bitsets(
        {member["text_no"]: member["text"] for member in members}, forest.shingle_words
    )
    shingle_counts = {text_id: bits.bit_count() for text_id, bits in bitsets.items()}
    copy_counts = {member["text_no"]: member["copies"] for member in members}
    matches = defaultdict(list)
    linked_texts = Counter()
    linked_documents = Counter()
    parent = {text_id: text_id for text_id in bitsets}

    def find_root(text_id: int) -> int:
        while parent[text_id] != text_id:
            parent[text_id] = parent[parent[text_id]]
            text_id = parent[text_id]
        return text_id

    for left, right in (
        (member["text_no"], right) for member in members for right in member["partners"]
    ):
        intersection_size = (bitsets[left] & bitsets[right]).bit_count()
        if (
            jaccard := intersection_size
            / (shingle_counts[left] + shingle_counts[right] - intersection_size)
        ) >= forest.threshold:
            matches[left].append((right, jaccard))
            for src, dst in ((left, right), (right, left)):
                linked_texts[src] += 1
                linked_documents[src] += copy_counts[dst]
            min_root, max_root = sorted((find_root(left), find_root(right)))
            parent[max_root] = min_root
    return (
        (
            text_id,
            matches[text_id],
            link_count,
            linked_documents[text_id],
            find_root(text_id),
        )
        for text_id, link_count in linked_texts.items()
    )


def _verify_batch(forest: ForestConfig, batch: pa.RecordBatch) -> Iterator[dict]:
    rows = []
    for tiles_processed, tile in enumerate(batch["members"], start=1):
        rows.extend(_verify_tile_candidates(tile.as_py(), forest))
        if rows and (
            len(rows) >= _LINK_ROWS_PER_BATCH or tiles_processed == len(batch)
        ):
            yield dict(zip(_LINK_SCHEMA, zip(*rows)))
            rows = []


def _build_verified_links(
    candidates: DataFrame, texts: DataFrame, bodies: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Group texts by tile and keep the candidate pairs that meet the similarity threshold."""
    candidate_texts = candidates.join(
        disable_broadcast(texts.select("text_no", "digest", "copies")), "text_no"
    )
    tiles = (
        candidate_texts.join(
            disable_broadcast(bodies.drop("doc").dropDuplicates(["digest"])), "digest"
        )
        .groupBy("tile_no")
        .agg(
            collect_list(struct("text_no", "copies", "partners", "text")).alias(
                "members"
            )
        )
    )
    return map_batches(
        tiles,
        partial(_verify_batch, forest),
        ", ".join(f"{name} {dtype}" for name, dtype in _LINK_SCHEMA.items()),
    )


def _with_hub_clusters(
    texts: DataFrame,
    leaves: DataFrame,
    bodies: DataFrame,
    forest: ForestConfig,
    radius: float,
    store: Store,
) -> DataFrame:
    """Add the cluster id ``clan``: the text's hub if their Jaccard distance is below ``radius``, otherwise its own id."""
    crowded_text_ids = leaves.filter("crowded").select("text_no")
    if radius <= 0 or crowded_text_ids.isEmpty():
        return texts.withColumn("clan", col("text_no"))
    candidate_bodies = filter_bloom_matches(
        bodies,
        texts.join(disable_broadcast(crowded_text_ids), "text_no", "left_semi"),
        xxhash64("digest"),
    )
    hub_links = _build_verified_links(
        find_hub_candidates(leaves, forest, store), texts, candidate_bodies, forest
    )
    links_in_radius = hub_links.select(
        "text_no", explode("partners").alias("hub")
    ).filter(1 - col("hub.jaccard") < radius)
    clusters = disable_broadcast(
        links_in_radius.selectExpr("text_no", "hub.text_no as clan")
    )
    return store(
        texts.join(clusters, "text_no", "left").withColumn(
            "clan", coalesce("clan", "text_no")
        )
    )


def _similarity_join(
    documents: DataFrame, forest: ForestConfig, radius: float, store: Store
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return documents with their text ``digest``, distinct texts with their cluster (``clan``), and cross-cluster links."""
    bodies = select_keyed_texts(documents).selectExpr(
        "doc", "unhex(md5(text)) as digest", "binary(text) as text"
    )
    schema = f"doc {get_column_type(bodies, 'doc')}, digest binary, size int, signature binary"
    signatures = store(
        map_batches(
            bodies.withColumn("size", length("text")),
            partial(_compute_signatures, forest),
            schema,
        )
    )
    doc_digests = store(signatures.select("doc", "digest").distinct())
    digest_stats = doc_digests.groupBy("digest").agg(
        F.min("doc").alias("first"), F.count("*").alias("copies")
    )
    distinct_texts = (
        signatures.drop("doc")
        .dropDuplicates(["digest"])
        .join(disable_broadcast(digest_stats), "digest")
    )
    texts = store(distinct_texts.withColumn("text_no", monotonically_increasing_id()))

    leaves = store(build_forest_leaves(texts, forest))
    clustered_texts = _with_hub_clusters(texts, leaves, bodies, forest, radius, store)
    candidates, _ = search(clustered_texts, leaves, forest, store)
    return (
        doc_digests,
        clustered_texts,
        store(_build_verified_links(candidates, texts, bodies, forest)),
    )


def _with_components(texts: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """Add each text's connected ``component`` in the similarity graph."""
    edges = links.selectExpr("text_no as node", "leader as other").union(
        texts.select("text_no", "clan")
    )
    components = disable_broadcast(
        connected_components(edges, store).withColumnRenamed("node", "text_no")
    )
    return texts.join(components, "text_no", "left").withColumn(
        "component", coalesce("component", "text_no")
    )


def find_similar_pairs(
    documents: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return one row per pair of distinct, similar texts: ``doc_id``, the later ``other_doc_id``, and ``jaccard``.

    Each text is represented by its first document; :func:`assign_similarity_classes` maps exact duplicates to it.
    """
    with workspace(documents.sparkSession) as store:
        _, texts, links = _similarity_join(documents, forest, 0, store)
        representatives = texts.select("text_no", "first")
        exploded_links = salted_join(
            links, representatives, ["text_no"], ["partners"]
        ).select(col("first").alias("own"), inline("partners"))
        pairs = salted_join(exploded_links, representatives, ["text_no"], ["own"])
        id_exprs = (
            "least(own, first).doc_id as doc_id",
            "greatest(own, first).doc_id as other_doc_id",
        )
        return materialize(pairs.selectExpr(*id_exprs, "jaccard"))


def assign_similarity_classes(
    documents: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return one row per document with its ``doc``, ``doc_id`` and similarity class (connected component).

    - ``class_id``: the id of the class's first document, the only one marked ``kept``.
    - ``class_size``: the number of documents in the class.
    - ``n_links``: the number of other documents directly similar to this one, including exact duplicates.
    - ``n_text_links``: the number of other distinct texts directly similar to this one.
    - ``first_copy_id``: the id of the first document with identical text.
    """
    with workspace(documents.sparkSession) as store:
        doc_digests, texts, links = _similarity_join(
            documents, forest, (1 - forest.threshold) / 2 - _ROUNDING_TOLERANCE, store
        )
        link_aggs = (
            F.sum(name).alias(name) for name in ("linked_texts", "linked_documents")
        )
        with_link_counts = _with_components(texts, links, store).join(
            disable_broadcast(links.groupBy("text_no").agg(*link_aggs)),
            "text_no",
            "left",
        )
        cluster_aggs = F.count("*").alias("clan_texts"), F.sum("copies").alias(
            "clan_documents"
        )
        text_stats = with_group_aggregates(
            store(with_link_counts.drop("signature")),
            ["clan"],
            ["digest"],
            *cluster_aggs,
        ).selectExpr(
            "digest",
            "first",
            "copies",
            "component",
            "clan_documents - 1 + coalesce(linked_documents, 0) as n_links",
            "clan_texts - 1 + coalesce(linked_texts, 0) as n_text_links",
        )
        class_aggs = F.min("first").alias("class_first"), F.sum("copies").alias(
            "class_size"
        )
        classes = with_group_aggregates(
            store(text_stats), ["component"], ["digest"], *class_aggs
        )
        return materialize(
            salted_join(doc_digests, classes, ["digest"], ["doc"]).selectExpr(
                "doc",
                "doc.doc_id",
                "class_first.doc_id as class_id",
                "n_links",
                "n_text_links",
                "class_size",
                "first.doc_id as first_copy_id",
                "doc = class_first as kept",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Keep one row, with all columns, for the first document of each class (see :func:`assign_similarity_classes`).

    Link counts are not needed here, so texts linked to the same hub are not compared with each other.
    """
    with workspace(documents.sparkSession) as store:
        _, texts, links = _similarity_join(
            documents, forest, 1 - forest.threshold + _ROUNDING_TOLERANCE, store
        )
        representatives = (
            _with_components(texts, links, store)
            .groupBy("component")
            .agg(F.min("first").alias("doc"))
        )
        return select_distinct_documents(
            documents, materialize(representatives.select("doc"))
        )
