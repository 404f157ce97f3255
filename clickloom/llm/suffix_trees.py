"""Constant-time longest common extension (LCE) queries using suffix trees over a batch of texts.

The longest common prefix of two suffixes has length equal to the string depth of their leaves'
lowest common ancestor (LCA). In an Euler tour of the tree, the LCA is the minimum-depth node
between the two leaves (Bender and Farach-Colton, "The LCA problem revisited", 2000).
"""

from itertools import pairwise

import numpy as np

from clickloom.llm.arrays import run_start_mask

_BLOCK_BITS = 4


def build_suffix_tree(text: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Build the suffix tree of a text that ends in a unique terminator symbol.

    Uses Ukkonen's algorithm ("On-line construction of suffix trees", 1995). With n symbols, node
    i < n is the leaf for the suffix starting at i, node n is the root, and the remaining internal
    nodes follow. Returns the parent of every node, plus the string depth of each internal node and
    a position in the text where its path label starts.
    """
    root = len(text)
    parent = [root] * (root + 1)
    suffix_link = [root] * (root + 1)
    depth = list(range(root, -1, -1))
    start = list(range(root + 1))
    root_edges = {}
    children = [root_edges] * (root + 1)
    # `suffix` is the first suffix without a leaf. The path for text[suffix:end] goes via `node`.
    node, suffix = root, 0
    for end, symbol in enumerate(text):
        if suffix == end:
            if symbol not in root_edges:
                root_edges[symbol] = suffix
                suffix += 1
            continue
        # Leaves need no suffix link, so leaf 0 is the sentinel for "no node is awaiting a link".
        pending_node = 0
        while suffix <= end:
            edge_pos = suffix + depth[node]
            edges, edge_key = children[node], text[edge_pos]
            if edge_pos == end:
                suffix_link[pending_node], pending_node = node, 0
                if edge_key in edges:
                    break
                edges[edge_key], parent[suffix] = suffix, node
            else:
                child = edges[edge_key]
                match_length = end - suffix
                if depth[child] <= match_length:
                    node = child
                    continue
                next_symbol = text[start[child] + match_length]
                if next_symbol == symbol:
                    break
                new_node = len(parent)
                parent.append(node)
                suffix_link.append(root)
                depth.append(match_length)
                start.append(suffix)
                children.append({next_symbol: child, symbol: suffix})
                edges[edge_key] = parent[child] = parent[suffix] = suffix_link[
                    pending_node
                ] = new_node
                pending_node = new_node
            node = suffix_link[node]
            suffix += 1
    return parent, depth[root:], start[root:]


class RangeMinimumQuery:
    """Range minimum queries in constant time and near-linear space.

    One sparse table answers short ranges. Longer ranges combine lookups at both ends with a second
    sparse table over the blocks in between.
    """

    def __init__(self, values: np.ndarray):
        self._short = self._sparse_table(values, _BLOCK_BITS + 1)
        block_minima = self._short[_BLOCK_BITS, :: 1 << _BLOCK_BITS]
        self._blocks = self._sparse_table(block_minima, len(block_minima).bit_length())

    @staticmethod
    def _sparse_table(values: np.ndarray, num_levels: int) -> np.ndarray:
        table = np.tile(values, (num_levels, 1))
        for level, (prev_row, next_row) in enumerate(pairwise(table)):
            half = 1 << level
            np.minimum(prev_row[:-half], prev_row[half:], out=next_row[:-half])
        return table

    @staticmethod
    def _ends(table: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        level = np.minimum(np.frexp(ends - starts)[1], len(table)).astype(np.int64) - 1
        offset = level * table.shape[1]
        return np.minimum(
            table.take(offset + starts), table.take(offset + ends - (1 << level))
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range [start, end). Ranges must be non-empty."""
        minima = self._ends(self._short, starts, ends)
        long_idx = np.flatnonzero(ends - starts > 2 << _BLOCK_BITS)
        block_ranges = (starts[long_idx] >> _BLOCK_BITS) + 1, ends[
            long_idx
        ] >> _BLOCK_BITS
        minima[long_idx] = np.minimum(
            minima[long_idx], self._ends(self._blocks, *block_ranges)
        )
        return minima


def _build_forest(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Build a suffix tree per text and return each node's parent, depth, start and leaf flag."""
    parents, depths, starts, counts = [], [], [], []
    for text_start, text_end in pairwise(bounds.tolist()):
        parent, depth, start = build_suffix_tree(symbols[text_start:text_end].tolist())
        parents += parent
        depths += depth
        starts += start
        counts += text_end - text_start, len(depth)
    leaf_counts, internal_counts = np.reshape(counts, (-1, 2)).T
    sizes = leaf_counts + internal_counts
    is_leaf = np.repeat(np.tile([True, False], len(sizes)), counts)
    parent = np.array(parents, np.int64) + np.repeat(np.cumsum(sizes) - sizes, sizes)
    depth = np.empty(len(parent), np.int32)
    start = np.empty(len(parent), np.int64)
    depth[is_leaf] = np.repeat(bounds[1:], leaf_counts) - np.arange(len(symbols))
    depth[~is_leaf] = depths
    start[is_leaf] = np.arange(len(symbols))
    start[~is_leaf] = starts + np.repeat(bounds[:-1], internal_counts)
    return parent, depth, start, is_leaf


def _subtree_sizes(
    parent: np.ndarray, depth: np.ndarray, is_leaf: np.ndarray
) -> np.ndarray:
    sizes = 1 + np.bincount(parent[is_leaf], minlength=len(parent))
    internal_nodes = np.flatnonzero(~is_leaf & (depth > 0))
    internal_nodes = internal_nodes[np.argsort(-depth[internal_nodes])]
    for level in np.split(
        internal_nodes, np.flatnonzero(run_start_mask(depth[internal_nodes]))
    ):
        np.add.at(sizes, parent[level], sizes[level])
    return sizes


def _euler_tour_entry_times(
    parent: np.ndarray,
    is_root: np.ndarray,
    tour_lengths: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return each node's Euler tour entry time, visiting trees in order and siblings by label.

    A node's offset from its parent is one plus the `tour_lengths` of its preceding siblings. The
    offsets are summed along each path to the root by pointer jumping.
    """
    virtual_root = len(parent)
    ancestor = np.append(np.where(is_root, virtual_root, parent), virtual_root)
    labels = np.where(is_root, np.arange(virtual_root), labels)
    order = np.argsort(ancestor[:virtual_root] << 32 | labels)
    prefix_sum = np.cumsum(tour_lengths[order]) - tour_lengths[order]
    offset = np.zeros(virtual_root + 1, np.int64)
    offset[order] = (
        1
        + prefix_sum
        - np.maximum.accumulate(prefix_sum * run_start_mask(ancestor[order]))
    )
    while (ancestor != virtual_root).any():
        offset += offset[ancestor]
        ancestor = ancestor[ancestor]
    return offset[:virtual_root] - 1


class SuffixForest:
    """One suffix tree per text. Each text must end in a terminator that is unique within it.

    Positions index into the concatenated `symbols`. Within a text, `rank` orders the suffixes
    lexicographically.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        parent, depth, start, is_leaf = _build_forest(symbols, bounds)
        tour_lengths = 2 * _subtree_sizes(parent, depth, is_leaf)
        parent_depth = depth[parent]
        labels = symbols.take(start + parent_depth, mode="clip")
        entry_times = _euler_tour_entry_times(parent, depth == 0, tour_lengths, labels)
        tour_depths = np.empty(2 * len(parent), np.int32)
        tour_depths[entry_times] = depth
        tour_depths[entry_times + tour_lengths - 1] = parent_depth
        self.rank = entry_times[is_leaf]
        self._shallowest = RangeMinimumQuery(tour_depths)

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of positions. Both must lie in the same text."""
        left, right = self.rank[left], self.rank[right]
        return self._shallowest.between(
            np.minimum(left, right), np.maximum(left, right) + 1
        )
