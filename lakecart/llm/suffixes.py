"""Long common prefixes inside groups of similar strings, by deep-shallow suffix sorting."""

from __future__ import annotations

from collections.abc import Iterator

# Bytes that the multikey quicksort looks at beyond the known common prefix.
SHALLOW = 64
_STEP = 8


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def _shallow(items: list[tuple[int, bytes]], depth: int, end: int) -> Iterator[list[tuple[int, bytes]]]:
    """Multikey quicksort, eight bytes to a character: groups that agree from ``depth`` to ``end``."""
    todo = [(depth, items)]
    while todo:
        at, group = todo.pop()
        if len(group) < 2:
            continue
        if at >= end:
            yield group
            continue
        pivot = group[len(group) // 2][1][at : min(at + _STEP, end)]
        less, equal, more = [], [], []
        for item in group:
            char = item[1][at : min(at + _STEP, end)]
            (equal if char == pivot else less if char < pivot else more).append(item)
        todo += [(at, less), (at, more), (at + _STEP, equal)]


class _Trie:
    """Blind trie: nodes know only where strings branch and on which byte.

    A new string is led down by its branching bytes alone, compared once with
    any string below, and hung in at the depth where the two part.
    """

    __slots__ = ("depth", "below")

    def __init__(self, depth: int, below: dict):
        self.depth, self.below = depth, below


def _char(text: bytes, at: int, own: int) -> int:
    return text[at] if at < len(text) else -1 - own  # every end is a branch of its own


def _deep(items: list[tuple[int, bytes]]) -> Iterator[tuple[int, int]]:
    """For each string the longest prefix it shares with another one of the group."""
    texts = dict(items)
    (first, text), *rest = items
    root: _Trie | int = first
    for own, text in rest:
        path: list[_Trie] = []
        node = root
        while isinstance(node, _Trie):
            path.append(node)
            node = node.below.get(_char(text, node.depth, own), next(iter(node.below.values())))
        depth = common_prefix(text, texts[node])
        while path and path[-1].depth > depth:
            path.pop()
        if path and path[-1].depth == depth:
            path[-1].below[_char(text, depth, own)] = own
            continue
        key = _char(text, path[-1].depth, own) if path else None
        under = path[-1].below[key] if path else root
        leaf = under
        while isinstance(leaf, _Trie):
            leaf = next(iter(leaf.below.values()))
        new = _Trie(depth, {_char(texts[leaf], depth, leaf): under, _char(text, depth, own): own})
        if path:
            path[-1].below[key] = new
        else:
            root = new
    todo = [root]
    while todo:
        node = todo.pop()
        for under in node.below.values():
            if isinstance(under, _Trie):
                todo.append(under)
            else:
                yield under, node.depth


def longest_shared(suffixes: list[tuple[int, bytes]], known: int, least: int) -> Iterator[tuple[int, int]]:
    """``(number, length)`` of suffixes that share at least ``least`` leading bytes with another one.

    All suffixes are known to share their first ``known`` bytes.
    """
    if len(suffixes) == 2:
        length = common_prefix(suffixes[0][1], suffixes[1][1])
        if length >= least:
            yield from ((number, length) for number, _ in suffixes)
        return
    for group in _shallow(suffixes, known, min(known + SHALLOW, least)):
        yield from ((number, length) for number, length in _deep(group) if length >= least)


def prefix_groups(texts: list[bytes]) -> Iterator[tuple[int, list[int]]]:
    """Every ``(length, members)`` where two or more strings share exactly that much, as far as all members do."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    shared = [common_prefix(texts[a], texts[b]) for a, b in zip(order, order[1:])] + [-1]
    open_at: list[tuple[int, int]] = []
    for at, length in enumerate(shared):
        start = at
        while open_at and open_at[-1][0] > length:
            depth, start = open_at.pop()
            yield depth, order[start : at + 1]
        if length >= 0 and (not open_at or open_at[-1][0] < length):
            open_at.append((length, start))
