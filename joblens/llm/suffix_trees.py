"""Suffix trees over integer sequences, for constant-time longest common extension (LCE) queries.

The LCE of two suffixes is the depth of their leaves' lowest common ancestor, which is the shallowest node that an
Euler tour visits between them (Bender and Farach-Colton, "The LCA Problem Revisited", 2000).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from joblens.llm.batches import find_run_starts

# Terminates each sequence and sorts before all other symbols.
END = 0


class RangeMinimumTable:
    """A sparse table that answers range minimum queries over up to ``reach`` values with two lookups."""

    def __init__(self, values: np.ndarray, reach: int):
        # Ranges that extend past the end hold a sentinel smaller than any value.
        self._table = np.full(
            (max(reach, 1).bit_length(), len(values) + 1),
            np.iinfo(np.int32).min,
            np.int32,
        )
        self._table[0, :-1] = values
        for level, minima in enumerate(self._table[:-1]):
            step = 1 << level
            np.minimum(
                minima[:-step], minima[step:], out=self._table[level + 1, :-step]
            )

    def least(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        level = np.frexp(stops - starts)[1] - 1
        return np.minimum(
            self._table[level, starts], self._table[level, stops - (1 << level)]
        )

    def next_lesser(self) -> np.ndarray:
        """Return the index of the next smaller value for each value.

        If there is none within ``reach``, the result is the end of the array or some index beyond ``reach``.
        """
        values = self._table[0, :-1]
        indices = np.arange(1, len(values) + 1)
        for level in reversed(range(len(self._table))):
            indices += (self._table[level].take(indices) >= values) << level
        return indices


class SuffixTrees:
    """One suffix tree for each of the `END`-terminated sequences concatenated in ``symbols``.

    ``order`` holds a sort key for each position, which orders the suffixes of a sequence lexicographically.
    """

    def __init__(self, symbols: np.ndarray):
        nodes = _build_suffix_trees(symbols.tolist())
        entry_times, sizes = _euler_tour(nodes, symbols)
        depths = np.empty(2 * len(entry_times), np.int32)
        depths[entry_times], depths[entry_times + 2 * sizes - 1] = (
            nodes.depths,
            nodes.depths[nodes.parents],
        )
        self._tour = RangeMinimumTable(
            depths, reach=2 * int(sizes[len(symbols) + 1 :].max(initial=0))
        )
        self.order = entry_times[: len(symbols)]

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of positions, which must be distinct and in the same sequence."""
        left, right = self.order[left], self.order[right]
        return self._tour.least(np.minimum(left, right), np.maximum(left, right))


class _Nodes(NamedTuple):
    """Node arrays, ordered as one leaf per position, then a super-root, then the roots and internal nodes.

    A node's path label is the ``depth`` symbols starting at position ``head``. Leaves are open-ended.
    """

    parents: np.ndarray
    heads: np.ndarray
    depths: np.ndarray


def _build_suffix_trees(symbols: list[int]) -> _Nodes:
    """Build the trees in linear time with Ukkonen's algorithm ("On-line Construction of Suffix Trees", 1995)."""
    super_root = len(symbols)
    parents = [super_root] * (super_root + 1)
    heads = [*range(super_root), 0]
    depths = [super_root] * super_root + [0]
    children: list = [None] * (super_root + 1)
    suffix_links = [super_root] * (super_root + 1)
    suffix = 0
    symbol = END

    def add_node(
        parent: int, head: int, depth: int, edges: dict[int, int], suffix_link: int
    ) -> None:
        parents.append(parent)
        heads.append(head)
        depths.append(depth)
        children.append(edges)
        suffix_links.append(suffix_link)

    for position in range(super_root):
        if symbol == END:
            root = node = len(parents)
            add_node(super_root, position, 0, {}, root)
        symbol = symbols[position]
        unlinked_node = super_root
        # Add a leaf for each pending suffix, stopping at the first that the tree already extends with the new symbol.
        while suffix <= position:
            match_length = position - suffix
            child = children[node].get(symbols[suffix + depths[node]])
            while child is not None and depths[child] <= match_length:
                node = child
                child = children[child].get(symbols[suffix + depths[child]])
            if child is None:
                suffix_links[unlinked_node] = parents[suffix] = node
                children[node][symbol], unlinked_node = suffix, super_root
            elif (edge_symbol := symbols[heads[child] + match_length]) == symbol:
                suffix_links[unlinked_node] = node
                break
            else:
                split_node = children[node][symbols[suffix + depths[node]]] = len(
                    parents
                )
                add_node(
                    node,
                    suffix,
                    match_length,
                    {edge_symbol: child, symbol: suffix},
                    root,
                )
                suffix_links[unlinked_node] = parents[child] = parents[suffix] = (
                    split_node
                )
                unlinked_node = split_node
            node = suffix_links[node]
            suffix += 1
    return _Nodes(
        *(
            np.fromiter(values, np.int64, len(values))
            for values in (parents, heads, depths)
        )
    )


def _euler_tour(nodes: _Nodes, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's entry time and subtree size, for an Euler tour that visits edges in symbol order.

    The tour takes two steps per node of a subtree, so both can be computed from sums without a stack.
    """
    super_root = len(symbols)
    internal_nodes = np.argsort(nodes.depths[super_root:], kind="stable")[1:]
    top_down_edges = list(
        zip(
            internal_nodes.tolist(),
            (nodes.parents[super_root + internal_nodes] - super_root).tolist(),
        )
    )

    sizes = np.bincount(nodes.parents[:super_root], minlength=len(nodes.parents)) + 1
    internal_sizes = sizes[super_root:].tolist()
    for node, parent in reversed(top_down_edges):
        internal_sizes[parent] += internal_sizes[node]
    sizes[super_root:] = internal_sizes

    descendants = np.delete(np.arange(len(sizes)), super_root)
    parents = nodes.parents[descendants]
    siblings = descendants[
        np.argsort(
            parents << 32 | symbols[nodes.heads[descendants] + nodes.depths[parents]]
        )
    ]
    prefix_sums = np.cumsum(sizes[siblings]) - sizes[siblings]
    group_starts = find_run_starts(nodes.parents[siblings])
    entry_times = np.zeros_like(sizes)
    entry_times[siblings] = 1 + 2 * (
        prefix_sums
        - np.repeat(
            prefix_sums[group_starts], np.diff(group_starts, append=len(siblings))
        )
    )

    internal_entry_times = entry_times[super_root:].tolist()
    for node, parent in top_down_edges:
        internal_entry_times[node] += internal_entry_times[parent]
    entry_times[super_root:] = internal_entry_times
    entry_times[:super_root] += entry_times[nodes.parents[:super_root]]
    return entry_times, sizes
