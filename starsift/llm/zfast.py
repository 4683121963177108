"""A z-fast trie, built per task from a batch of keys (Belazzougui, Boldi and Vigna, 2010).

A key is a list of prefix signatures, so equal entries imply equal prefixes. The trie is compacted:
each node covers the depths ``low < d <= high`` of a non-branching path. A node's handle is its
prefix at the two-fattest of those depths, the one with the most trailing zero bits. Fat binary
search always probes the two-fattest depth in the remaining interval and cannot skip a node's
handle, so it finds a key's exit node in a logarithmic number of probes.
"""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from typing import NamedTuple

from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

Key = Sequence[Hashable]


class Node(NamedTuple):
    """A trie node covering the depths ``low < d <= high`` on the path of ``key``."""

    low: int
    high: int
    key: Key


def two_fattest_number(low: int, high: int) -> int:
    """Return the integer in ``(low, high]`` with the most trailing zero bits."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """A compacted trie whose nodes are indexed by handle and by the prefix at their first depth."""

    def __init__(self):
        self.handles: dict[Hashable, Node] = {}
        self.children: dict[Hashable, Node] = {}

    def exit(self, key: Key) -> tuple[Node, int]:
        """Return the exit node of ``key`` and the length of its longest prefix in the trie."""
        node, high = Node(0, 0, ()), len(key)
        while node.high < high:
            depth = two_fattest_number(node.high, high)
            if match := self.handles.get(key[depth - 1]):
                node = match
            else:
                high = depth - 1
        # The key may diverge inside a child node before reaching that node's handle.
        if node.high < len(key):
            node = self.children.get(key[node.high], node)
        edge = range(node.low, min(node.high, len(key)))
        return node, node.low + bisect_left(
            edge, True, key=lambda i: key[i] != node.key[i]
        )

    def insert(self, key: Key) -> int:
        """Insert a key, splitting its exit node if needed; return the existing prefix length."""
        node, depth = self.exit(key)
        if depth < node.high:
            self._add(node._replace(high=depth))
            self._add(node._replace(low=depth))
        if depth < len(key):
            self._add(Node(depth, len(key), key))
        return depth

    def _add(self, node: Node) -> None:
        self.handles[node.key[two_fattest_number(node.low, node.high) - 1]] = node
        self.children[node.key[node.low]] = node
