"""Near-duplicate document detection using a multi-index Hamming join of MinHash signatures.

Documents whose signatures share an index key are candidates, and each edge is verified against the Jaccard
similarity of the full shingle sets. Only connected components are needed, so no step enumerates all pairs in a group:

1. Deduplicate documents with identical shingle sets.
2. Compare each remaining candidate with its *hub*, the best-connected document it shares a key with.
   This resolves most of a near-duplicate group in linear time.
3. Partition each hub's documents into *cells* of bounded size. Cells that share a key are compared in pairs
   (*tiles*), unless step 2 already connected them. Each tile returns a spanning forest of the edges it finds.

These steps preserve connectivity. Cost can be superlinear only in the tiles of a large group where many
documents fall just below the similarity threshold.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import flatten_lists, lengths_to_offsets, concat_ranges
from tillhouse.llm.components import connected_components
from tillhouse.llm.frames import (
    Workspace,
    broadcast_if_small,
    join_wide_rows,
    repartition_if_needed,
    stored,
    prepare_texts,
)
from tillhouse.llm.minhash import HammingIndex, compute_sketches, with_shingles
from tillhouse.operators.joins import lookup_join

SHINGLES_PER_CELL = 500_000

# Fixed per-document overhead, in shingles. Limits how many very short documents fit in a cell.
_DOCUMENT_WEIGHT = 250


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: HammingIndex = HammingIndex(),
    shingles_per_cell: int = SHINGLES_PER_CELL,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest doc_id in the component) and kept for each document.

    Two documents match if the Jaccard similarity of their word shingles is at least `threshold`, and matches are
    grouped transitively. The smallest id in each component is kept, including among identical texts. A text shorter
    than a shingle counts as one shingle. A null or blank text has no shingles, matches nothing and is kept. Rows
    with a null id are dropped, and the rest are deduplicated by id. A lower threshold requires an `index` with a
    larger distance. Shingles are compared by their 64-bit hashes.
    """
    texts = prepare_texts(docs)
    min_similarity = Fraction(str(threshold))
    sketches = stored(
        compute_sketches(repartition_if_needed(texts), shingle_words, index)
    )
    with Workspace(docs.sparkSession) as workspace:
        distinct_sets = workspace.store(
            sketches.filter("n_shingles > 0")
            .groupBy("set_id")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.first("signature").alias("signature"),
                F.count("*").alias("copies"),
            )
        )
        hubs = _assign_hubs(distinct_sets, index, workspace).join(
            distinct_sets.select("doc_id", "signature"), "doc_id"
        )
        candidates = workspace.store(
            with_shingles(
                join_wide_rows(texts, workspace.store(hubs), "doc_id"), shingle_words
            )
        )
        hub_comparisons = workspace.store(_compare_with_hub(candidates, min_similarity))
        hub_edges = hub_comparisons.filter("settled").select(
            F.col("doc_id").alias("a"), F.col("hub").alias("b")
        )
        cells = _assign_cells(hub_comparisons, shingles_per_cell, workspace)
        tile_edges = _find_edges_in_tiles(
            cells,
            _build_tiles(_find_cell_pairs(cells, index, workspace)),
            index,
            min_similarity,
        )
        components = connected_components(
            hub_edges.unionByName(tile_edges)
        ).withColumnRenamed("node", "doc_id")
        duplicate_sets = distinct_sets.join(components, "doc_id", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
        set_components = stored(
            duplicate_sets.select(
                "set_id", F.coalesce("component", "doc_id").alias("component")
            )
        )
    component = F.coalesce("component", "doc_id")
    return lookup_join(sketches, set_components, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def _assign_hubs(
    signatures: DataFrame, index: HammingIndex, workspace: Workspace
) -> DataFrame:
    """Return (doc_id, hub) for documents that share a key, choosing the hub with the highest total key frequency."""
    postings = index.keys(signatures, "doc_id")
    shared_keys = postings.groupBy("key").count().filter("count > 1")
    shared_postings = workspace.store(
        lookup_join(postings, shared_keys, "key")
        .groupBy("doc_id")
        .agg(F.collect_list("key").alias("keys"), F.sum("count").alias("reach"))
    ).select("doc_id", "reach", F.explode("keys").alias("key"))
    best_per_key = shared_postings.groupBy("key").agg(
        F.min(F.struct(-F.col("reach"), "doc_id")).alias("best")
    )
    return (
        lookup_join(shared_postings, best_per_key, "key")
        .groupBy("doc_id")
        .agg(F.min("best")["doc_id"].alias("hub"))
    )


def _is_similar(
    overlap: Column | np.ndarray,
    size_sum: Column | np.ndarray,
    min_similarity: Fraction,
) -> Column | np.ndarray:
    """Check the Jaccard threshold in exact integer arithmetic, given two sets' intersection size and summed sizes."""
    return (
        overlap * min_similarity.denominator
        >= (size_sum - overlap) * min_similarity.numerator
    )


def _compare_with_hub(candidates: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Add a `settled` column that is true if the document matches its hub or is its own hub."""
    hubs = candidates.select(
        F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_shingles")
    )
    overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("bigint")
    matches_hub = _is_similar(
        overlap,
        F.size("shingles").cast("bigint") + F.size("hub_shingles"),
        min_similarity,
    )
    return lookup_join(candidates, hubs.hint("merge"), "hub").select(
        *candidates.columns, matches_hub.alias("settled")
    )


def _assign_cells(
    hub_comparisons: DataFrame, shingles_per_cell: int, workspace: Workspace
) -> DataFrame:
    """Add a `cell` column that splits each (hub, settled) group into hash partitions of bounded size."""
    weight = F.sum(F.size("shingles") + _DOCUMENT_WEIGHT)
    part_counts = hub_comparisons.groupBy("hub", "settled").agg(
        F.ceil(weight / shingles_per_cell).alias("parts")
    )
    oversized = broadcast_if_small(workspace.store(part_counts.filter("parts > 1")))
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))).alias("part")
    cell = F.struct("hub", "settled", part).alias("cell")
    return lookup_join(hub_comparisons, oversized, ["hub", "settled"], "left").select(
        cell, "doc_id", "signature", "shingles"
    )


def _find_cell_pairs(
    cells: DataFrame, index: HammingIndex, workspace: Workspace
) -> DataFrame:
    """Return (cell, other) for cells that share a key. A pair may appear in one or both orders.

    For each key, the hub with the most settled cells has those cells excluded from the probe side. They are already
    connected and all other cells still match them, so a large group's row count is linear in its cells, not quadratic.
    """
    overflow_postings = index.keys(
        cells.filter("cell.settled AND cell.part > 0"), "cell"
    ).distinct()
    cell_counts = overflow_postings.groupBy("key", "cell.hub").count()
    largest_hubs = workspace.store(
        cell_counts.groupBy("key").agg(F.max_by("hub", "count").alias("settled_with"))
    )
    postings = index.keys(cells, "cell").distinct()
    probes = postings.withColumn(
        "settled_with", F.when(F.col("cell.settled"), F.col("cell.hub"))
    )
    probes = lookup_join(
        probes, broadcast_if_small(largest_hubs), ["key", "settled_with"], "left_anti"
    )
    return probes.join(postings.withColumnRenamed("cell", "other"), "key").select(
        "cell", "other"
    )


def _build_tiles(cell_pairs: DataFrame) -> DataFrame:
    """Return distinct unordered cell pairs, excluding those where both cells are settled with the same hub."""
    unresolved_pairs = cell_pairs.filter(
        "NOT (cell.hub = other.hub AND cell.settled AND other.settled)"
    )
    tile = F.struct(
        F.least("cell", "other").alias("left"),
        F.greatest("cell", "other").alias("right"),
    )
    return unresolved_pairs.select(tile.alias("tile")).distinct()


def _find_edges_in_tiles(
    cells: DataFrame, tiles: DataFrame, index: HammingIndex, min_similarity: Fraction
) -> DataFrame:
    """Return edges (a, b) that, together with the hub edges, span every component of matching candidates."""
    tile_cells = tiles.select(
        "tile",
        F.explode(F.array_distinct(F.array("tile.left", "tile.right"))).alias("cell"),
    )
    tile_docs = (
        cells.hint("merge")
        .join(tile_cells, "cell")
        .select(
            "tile",
            "doc_id",
            "signature",
            "shingles",
            (F.col("cell") == F.col("tile.left")).alias("is_left"),
            (F.col("cell") == F.col("tile.right")).alias("is_right"),
            F.when(F.col("cell.settled"), F.col("cell.hub"))
            .otherwise(F.col("doc_id"))
            .alias("group"),
        )
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, index, min_similarity)

    return tile_docs.groupBy("tile").applyInArrow(find_edges, "a bigint, b bigint")


def _find_spanning_edges(
    tile: pa.Table, index: HammingIndex, min_similarity: Fraction
) -> pa.Table:
    """Return edges between a tile's left and right documents, skipping pairs that are already connected."""
    ids, group, is_right = (
        np.asarray(tile[name]).copy() for name in ("doc_id", "group", "is_right")
    )
    signatures = np.ascontiguousarray(
        flatten_lists(tile["signature"])[0].reshape(len(ids), -1).T
    )
    shingles, offsets = flatten_lists(tile["shingles"])
    _, codes, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    sizes = np.diff(offsets)
    max_overlap = np.add.reduceat(doc_freqs[codes] > 1, offsets[:-1], dtype=np.int64)
    in_left_doc = np.zeros(len(doc_freqs), bool)
    edges = []
    for left in np.flatnonzero(np.asarray(tile["is_left"])):
        can_match = _is_similar(
            np.minimum(max_overlap, max_overlap[left]),
            sizes + sizes[left],
            min_similarity,
        )
        candidates = np.flatnonzero(is_right & (group != group[left]) & can_match)
        candidates = candidates[
            index.share_a_key(signatures[:, left], signatures[:, candidates])
        ]
        if not len(candidates):
            continue
        left_codes = codes[offsets[left] : offsets[left + 1]]
        in_left_doc[left_codes] = True
        hits = in_left_doc[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
        in_left_doc[left_codes] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            _is_similar(overlap, sizes[candidates] + sizes[left], min_similarity)
        ]
        matched_groups, first_indices = np.unique(group[matches], return_index=True)
        edges += [(ids[left], right_id) for right_id in ids[matches[first_indices]]]
        group[np.isin(group, matched_groups)] = group[left]
    pairs = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
