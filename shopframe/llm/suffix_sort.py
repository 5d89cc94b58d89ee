"""Deep-shallow sorting of byte strings with long common prefixes.

Strings are first split by eight bytes at a time, as multikey quicksort does,
down to a shallow depth. Strings that still agree there share a long prefix;
each such group is ordered by a blind trie. It stores only the depth at which
strings part and the byte each takes there, so inserting one compares a single
full string.
"""

from __future__ import annotations

SHALLOW_BYTES = 32
_STEP = 8


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the longest common prefix, of which ``known`` bytes are known to agree."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class _Node:
    __slots__ = ("depth", "children", "leaf")

    def __init__(self, depth: int, leaf: int):
        self.depth, self.leaf, self.children = depth, leaf, None


def _byte(text: bytes, at: int) -> int:
    """The byte at a position; the end of the string sorts before all bytes."""
    return text[at] if at < len(text) else -1


def _blind_trie_order(texts: list[bytes], members: list[int], known: int) -> list[int]:
    root = _Node(len(texts[members[0]]), members[0])
    equal: dict[int, list[int]] = {}
    for new in members[1:]:
        text, node = texts[new], root
        while node.children is not None:
            node = node.children.get(_byte(text, node.depth)) or next(iter(node.children.values()))
        other = texts[node.leaf]
        depth = common_prefix(text, other, known)
        if depth == len(text) == len(other):
            equal.setdefault(node.leaf, []).append(new)
            continue
        node = root
        while node.children is not None and node.depth < depth:
            node = node.children[_byte(text, node.depth)]
        if node.children is None or node.depth > depth:
            below = _Node(node.depth, node.leaf)
            below.children = node.children
            node.depth, node.children = depth, {_byte(other, depth): below}
        node.children[_byte(text, depth)] = _Node(len(text), new)
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.children is None:
            order += [node.leaf, *equal.get(node.leaf, ())]
        else:
            stack += [node.children[key] for key in sorted(node.children, reverse=True)]
    return order


def deep_shallow_sort(texts: list[bytes]) -> list[int]:
    """Positions of ``texts`` in ascending order of their bytes; equal ones in any order."""
    order, stack = [], [(list(range(len(texts))), 0)]
    while stack:
        members, depth = stack.pop()
        if len(members) == 1:
            order += members
        elif depth >= SHALLOW_BYTES:
            order += _blind_trie_order(texts, members, depth)
        else:
            parts: dict[bytes, list[int]] = {}
            for i in members:
                parts.setdefault(texts[i][depth:depth + _STEP], []).append(i)
            for key in sorted(parts, reverse=True):
                # A short key means that its strings end here, so they are all equal.
                if len(key) < _STEP:
                    stack.append((parts[key], SHALLOW_BYTES))
                else:
                    stack.append((parts[key], depth + _STEP))
    return order
