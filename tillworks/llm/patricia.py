"""A compressed radix trie of byte strings, with subtree eviction to limit memory usage."""

from collections.abc import Iterator
from dataclasses import dataclass, field

# Approximate Python object overhead in bytes, added to string lengths in the trie's size estimate.
_STRING_OVERHEAD = 500
_ENTRY_OVERHEAD = 150


@dataclass(slots=True)
class Terminal:
    """A distinct string with its smallest identifier, occurrence count and associated entries."""

    text: bytes
    owner: int | None = None
    copies: int = 0
    entries: list = field(default_factory=list)

    @property
    def size(self) -> int:
        return _STRING_OVERHEAD + len(self.text) + _ENTRY_OVERHEAD * len(self.entries)


@dataclass(slots=True)
class _Node:
    """A trie node whose prefix is ``witness[:depth]``, so no edge labels need to be stored."""

    witness: bytes
    depth: int
    children: dict[int, "_Node"] = field(default_factory=dict)
    terminal: Terminal | None = None


class PatriciaTrie:
    """A trie with one terminal per distinct byte string. ``size`` estimates its memory usage."""

    def __init__(self) -> None:
        self._root = _Node(b"", 0)
        self.size = 0
        self.strings = 0

    def insert(
        self, text: bytes, identifier: int | None, copies: int, entry: object
    ) -> None:
        """Insert ``entry`` under the key ``text``, tracking the smallest non-null identifier."""
        node = self._node_for(text)
        if node.terminal is None:
            node.terminal = Terminal(text)
            self.size += node.terminal.size
            self.strings += 1
        terminal = node.terminal
        if identifier is not None and (
            terminal.owner is None or identifier < terminal.owner
        ):
            terminal.owner = identifier
        terminal.copies += copies
        terminal.entries.append(entry)
        self.size += _ENTRY_OVERHEAD

    def terminals(self) -> Iterator[Terminal]:
        return _iter_terminals(self._root)

    def evict_last_subtree(self) -> tuple[bytes, list[Terminal]]:
        """Evict the last subtree of the first branching node. Requires at least two strings.

        Returns the subtree's prefix and terminals. All remaining strings sort before that prefix.
        """
        parent = self._root
        while parent.terminal is None and len(parent.children) == 1:
            (parent,) = parent.children.values()
        subtree = parent.children.pop(max(parent.children))
        evicted = list(_iter_terminals(subtree))
        self.size -= sum(terminal.size for terminal in evicted)
        self.strings -= len(evicted)
        return subtree.witness[: parent.depth + 1], evicted

    def _node_for(self, text: bytes) -> _Node:
        node = self._root
        while node.depth < len(text):
            byte = text[node.depth]
            child = node.children.get(byte)
            if child is None:
                child = node.children[byte] = _Node(text, len(text))
            elif (
                prefix_len := _common_prefix_length(text, child, node.depth)
            ) < child.depth:
                child = node.children[byte] = _Node(
                    text, prefix_len, {child.witness[prefix_len]: child}
                )
            node = child
        return node


def _common_prefix_length(text: bytes, node: _Node, matched_len: int) -> int:
    """Return the common prefix length of ``text`` and the path to ``node``.

    Assumes the first ``matched_len`` bytes already match.
    """
    path, limit = memoryview(node.witness), node.depth
    if text.startswith(path[matched_len:limit], matched_len):
        return limit
    while limit - matched_len > 1:
        mid = (matched_len + limit) // 2
        if text.startswith(path[matched_len:mid], matched_len):
            matched_len = mid
        else:
            limit = mid
    return matched_len


def _iter_terminals(root: _Node) -> Iterator[Terminal]:
    stack = [root]
    while stack:
        node = stack.pop()
        stack.extend(node.children.values())
        if node.terminal is not None:
            yield node.terminal
