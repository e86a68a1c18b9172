"""Compressed tries of whole texts: beginnings that texts share are held once."""

from __future__ import annotations

from collections.abc import Iterator


def shared_length(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings have in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """The distinct texts added so far, each with the least value it was added with.

    A node is a list: the bytes on the way to it, the least value of the text
    that ends there (None if none does), and its children by their first byte.
    """

    def __init__(self) -> None:
        self.root: list = [b"", None, {}]
        self.held = 0  # bytes on all nodes

    def add(self, text: bytes, value) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[2].get(text[at])
            if child is None:
                node[2][text[at]] = [text[at:], value, {}]
                self.held += len(text) - at
                return
            label = child[0]
            if not text.startswith(label, at):
                same = shared_length(label, text[at : at + len(label)])
                child[0] = label[same:]
                child = node[2][text[at]] = [label[:same], None, {label[same]: child}]
            node, at = child, at + len(child[0])
        if node[1] is None or value < node[1]:
            node[1] = value

    def __iter__(self) -> Iterator[tuple[bytes, object]]:
        """Every distinct text with its least value."""
        waiting = [(b"", self.root)]
        while waiting:
            before, (label, value, children) = waiting.pop()
            text = before + label
            if value is not None:
                yield text, value
            waiting += [(text, child) for child in children.values()]
