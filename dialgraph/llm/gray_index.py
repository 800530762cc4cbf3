"""An exact Hamming-distance self-join of 64-bit codes using a Gray-order hierarchical index.

Based on Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce" (2015). Codes that are close in Gray order share many bits. A *node* represents a run of
them: ``code`` is the first, and ``mask`` marks the bits that all share. A child inherits its
parent's bits and adds more, so the distance between two nodes never decreases with depth, and a
pair of nodes that exceeds the maximum distance is pruned along with its descendants.

The index is stored like a B-tree. A *page* is one row with a bounded number of nodes and is itself
a node of the next level. Spark joins the pages level by level, and tasks search within each page
pair. Dense regions of codes produce more pages rather than larger ones.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned

from dialgraph.llm.tasks import Batches, map_batches
from dialgraph.sources.workspace import ScratchSpace

PAGE_SIZE = 1 << 14

_PAGES_PER_TASK = 64
_PAGE_PAIRS_PER_TASK = 512
_NODE_PAIRS_PER_BATCH = 1 << 14
_PAGE_SCHEMA = "code BIGINT, mask BIGINT, codes BINARY, masks BINARY"
_PAIR_SCHEMA = "src BIGINT, dst BIGINT"

Nodes = tuple[np.ndarray, np.ndarray]


def gray_rank(code: Column) -> Column:
    """Return a code's rank in the reflected Gray sequence, starting from the minimum BIGINT."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(lit(-(2**63)))


def find_spanning_links(
    codes: DataFrame,
    max_distance: int,
    scratch: ScratchSpace,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``src``-``dst`` edges spanning each connected component of codes within ``max_distance``.

    ``codes`` must be unique on ``code``. Each task reduces its matching pairs to a spanning forest,
    so a dense cluster produces about as many edges as it has codes.
    """
    if page_size < 4:
        raise ValueError("a page must hold at least 4 nodes")
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    nodes, count = scratch.save_counted(
        codes.select("code", lit(-1).cast("long").alias("mask"))
    )
    levels = []
    while count > 1 or not levels:
        nodes, count = scratch.save_counted(
            _build_pages(nodes, count, page_size, parallelism)
        )
        levels.append(nodes)
    pairs = nodes.select(col("code").alias("src"), col("code").alias("dst"))
    for pages in reversed(levels):
        num_partitions = max(
            1, min(parallelism, count), math.ceil(count / _PAGE_PAIRS_PER_TASK)
        )
        for side in ("src", "dst"):
            page_data = pages.drop("mask").toDF(side, f"{side}_codes", f"{side}_masks")
            pairs = (
                pairs.repartition(num_partitions, side) if num_partitions > 1 else pairs
            ).join(page_data, side)
        search = partial(
            _search_page_pairs, max_distance=max_distance, at_leaves=pages is levels[0]
        )
        pairs, count = scratch.save_counted(map_batches(pairs, search, _PAIR_SCHEMA))
    return pairs


def _build_pages(
    nodes: DataFrame, count: int, page_size: int, parallelism: int
) -> DataFrame:
    ranked = nodes.select("code", "mask", gray_rank(col("code")).alias("rank"))
    if count <= page_size:
        partitioned = ranked.coalesce(1)
    else:
        num_partitions = max(
            min(parallelism, count // page_size),
            math.ceil(count / page_size / _PAGES_PER_TASK),
        )
        partitioned = ranked.repartitionByRange(num_partitions, "rank")
    sorted_nodes = partitioned.sortWithinPartitions("rank").drop("rank")
    return map_batches(
        sorted_nodes, partial(_split_into_pages, page_size=page_size), _PAGE_SCHEMA
    )


def _split_into_pages(batches: Batches, page_size: int) -> Batches:
    """Fill pages at least halfway, splitting at the highest bit change to maximise shared bits."""
    buffer = np.empty((2, 0), np.uint64)
    min_size = page_size // 2
    for batch in batches:
        buffer = np.hstack(
            [buffer, [column.to_numpy().view(np.uint64) for column in batch.columns]]
        )
        while buffer.shape[1] > page_size:
            bit_diffs = (
                buffer[0, min_size - 1 : page_size]
                ^ buffer[0, min_size : page_size + 1]
            )
            split_index = min_size + bit_diffs.argmax()
            yield _encode_page(*buffer[:, :split_index])
            buffer = buffer[:, split_index:]
    if buffer.size:
        yield _encode_page(*buffer)


def _encode_page(codes: np.ndarray, masks: np.ndarray) -> pa.RecordBatch:
    shared_mask = np.bitwise_and.reduce(masks & ~(codes ^ codes[0]), keepdims=True)
    return pa.record_batch(
        {
            "code": codes[:1].view(np.int64),
            "mask": shared_mask.view(np.int64),
            "codes": [codes.tobytes()],
            "masks": [(masks[:1] if (masks == masks[0]).all() else masks).tobytes()],
        }
    )


def _search_page_pairs(batches: Batches, max_distance: int, at_leaves: bool) -> Batches:
    for batch in batches:
        for row in range(batch.num_rows):
            pair = batch.slice(row, 1).to_pylist()[0]
            left, right = _decode_nodes(pair, "src"), _decode_nodes(pair, "dst")
            is_same_page = pair["src"] == pair["dst"]
            matches = _find_near_node_pairs(left, right, is_same_page, max_distance)
            codes = left[0] if is_same_page else np.concatenate([left[0], right[0]])
            edges = (
                (left_idx, right_idx + (len(codes) - len(right[0])))
                for left_idx, right_idx in matches
            )
            for endpoints in (
                [_build_spanning_forest(edges, len(codes))] if at_leaves else edges
            ):
                if len(endpoints[0]):
                    yield pa.record_batch(
                        [codes[idx].view(np.int64) for idx in endpoints], ["src", "dst"]
                    )


def _decode_nodes(pair: dict, side: str) -> Nodes:
    codes = np.frombuffer(pair[f"{side}_codes"], np.uint64)
    return codes, np.broadcast_to(
        np.frombuffer(pair[f"{side}_masks"], np.uint64), codes.shape
    )


def _tree(nodes: Nodes, height: int) -> list[Nodes]:
    """Build a page's binary tree levels bottom-up. Each parent holds its children's shared bits."""
    levels = [nodes]
    for _ in range(height):
        codes, masks = levels[-1]
        right_idx = np.minimum(np.arange(1, len(codes) + 1, 2), len(codes) - 1)
        levels.append(
            (
                codes[::2],
                masks[::2] & masks[right_idx] & ~(codes[::2] ^ codes[right_idx]),
            )
        )
    return levels


def _find_near_node_pairs(
    left: Nodes, right: Nodes, is_same_page: bool, max_distance: int
) -> Iterator[Nodes]:
    """Yield the indices of node pairs within ``max_distance``, using a dual-tree traversal."""
    height = max(len(left[0]), len(right[0])).bit_length()
    left_tree = _tree(left, height)
    right_tree = _tree(right, height)
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        if level == 0:
            yield a, b
            continue
        (a_codes, a_masks), (b_codes, b_masks) = (
            left_tree[level - 1],
            right_tree[level - 1],
        )
        a = (2 * a[:, None] + (0, 0, 1, 1)).ravel()
        b = (2 * b[:, None] + (0, 1, 0, 1)).ravel()
        is_valid = (b < len(b_codes)) & (a <= b if is_same_page else a < len(a_codes))
        a, b = a[is_valid], b[is_valid]
        distances = np.bitwise_count(
            (a_codes[a] ^ b_codes[b]) & a_masks[a] & b_masks[b]
        )
        matches = np.flatnonzero(distances <= max_distance)
        for start in range(0, len(matches), _NODE_PAIRS_PER_BATCH):
            batch = matches[start : start + _NODE_PAIRS_PER_BATCH]
            stack.append((level - 1, a[batch], b[batch]))


def _build_spanning_forest(edges: Iterator[Nodes], num_nodes: int) -> Nodes:
    """Pair each non-root index with the smallest index in its connected component (union-find)."""
    roots = np.arange(num_nodes)
    for a, b in edges:
        while (roots[a] != roots[b]).any():
            np.minimum.at(
                roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
    members = np.flatnonzero(roots != np.arange(num_nodes))
    return members, roots[members]
