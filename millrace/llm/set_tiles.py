"""Exact comparison of shingle sets in bounded-size tiles, without materializing a table of pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from millrace.llm.batches import release_memory
from millrace.llm.minhash import SimilarityConfig
from millrace.operators.joins import salted_join
from millrace.storage import materialize

# Target number of shingles per block. Each set counts as at least `_MIN_SET_WEIGHT`, which also
# bounds the number of sets in a block.
BLOCK_SHINGLES = 500_000
_MIN_SET_WEIGHT = 500
_COLUMN_CHUNK_SIZE = 4096


def _compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute all pairwise intersection sizes as a product of incidence matrices."""
    left_values, right_values = (sets.flatten().to_numpy() for sets in (left, right))
    common = np.intersect1d(left_values, right_values)

    def iter_incidence_chunks(sets: pa.ListArray, values: np.ndarray):
        is_common = np.isin(values, common)
        rows = sets.value_parent_indices().to_numpy()[is_common]
        chunk_ids, columns = np.divmod(
            np.searchsorted(common, values[is_common]), _COLUMN_CHUNK_SIZE
        )
        for chunk_id, start in enumerate(range(0, len(common), _COLUMN_CHUNK_SIZE)):
            matrix = np.zeros(
                (len(sets), min(_COLUMN_CHUNK_SIZE, len(common) - start)), np.float32
            )
            matrix[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
            yield matrix

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for a, b in zip(
        iter_incidence_chunks(left, left_values),
        iter_incidence_chunks(right, right_values),
    ):
        intersection_sizes += (a @ b.T).astype(np.int64)
    return intersection_sizes


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce the edges from `src` to `dst` to a forest with the same connected components."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        root = root[root]
    is_child = root != np.arange(len(nodes))
    return pa.table({"label": nodes[is_child], "other_label": nodes[root[is_child]]})


def _compare_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    block_ids = tile["block"].to_numpy()
    left, right = (
        tile.filter(block_ids == tile[side][0].as_py()) for side in ("left", "right")
    )
    intersection_sizes = _compute_intersection_sizes(
        left["shingles"].combine_chunks(), right["shingles"].combine_chunks()
    )
    set_sizes = left["n_shingles"].to_numpy()[:, None], right["n_shingles"].to_numpy()
    rows, columns = np.nonzero(similarity.links(intersection_sizes, *set_sizes))
    return _build_spanning_forest(
        left["label"].to_numpy()[rows], right["label"].to_numpy()[columns]
    )


def _plan_block_layout(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Return each area's highest-weight (core) label and block counts for it and for the rest."""

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / block_shingles)

    weight = F.sum(greatest("n_shingles", lit(_MIN_SET_WEIGHT))).alias("weight")
    return (
        sets.groupBy("area", "label")
        .agg(weight)
        .groupBy("area")
        .agg(
            F.max(struct("weight", "label")).alias("core"),
            F.sum("weight").alias("weight"),
        )
        .select(
            "area",
            col("core.label").alias("core_label"),
            count_blocks(col("core.weight")).alias("core_blocks"),
            count_blocks(col("weight") - col("core.weight")).alias("outer_blocks"),
        )
        .filter(col("outer_blocks") > 0)
    )


def links_between_labels(
    sets: DataFrame, similarity: SimilarityConfig, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return `label, other_label` edges that connect all labels with similar sets in the same area.

    `sets` is a materialized table of `area, label, doc_id, n_shingles, shingles`; sets that share a
    label are already known to be connected. Each area is split into blocks, and a tile is a pair of
    blocks. Blocks of the highest-weight label are not compared with each other, so the cost of a
    very large near-duplicate group is linear in its size for each block of other labels.
    """
    outer_blocks = col("outer_blocks")
    doc_hash = xxhash64("doc_id")
    in_core = col("label") == col("core_label")
    core_block_id = outer_blocks + pmod(doc_hash, "core_blocks")
    block_id = when(in_core, core_block_id).otherwise(pmod(doc_hash, outer_blocks))
    partner_blocks = sequence(
        lit(0), outer_blocks + when(in_core, 0).otherwise(col("core_blocks")) - 1
    )
    tiles = (
        salted_join(sets, materialize(_plan_block_layout(sets, block_shingles)), "area")
        .withColumn("block", block_id)
        .withColumn("partner", explode(partner_blocks))
        .select(
            "area",
            least("block", "partner").alias("left"),
            greatest("block", "partner").alias("right"),
            "block",
            "label",
            "n_shingles",
            "shingles",
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = _compare_tile(tile, similarity)
        release_memory()
        return edges

    # Repartition explicitly, or Spark would reuse the join's partitioning and send a whole area to
    # one task.
    tile_keys = "area", "left", "right"
    grouped_tiles = tiles.repartition(*tile_keys).groupBy(*tile_keys)
    return grouped_tiles.applyInArrow(
        find_tile_edges, "label bigint, other_label bigint"
    )
