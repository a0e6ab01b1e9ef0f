"""Deep-shallow sorting of byte strings.

Strings are first split by multikey quicksort, eight bytes at a time, down to a
shallow depth.  The few groups that still share so long a prefix are ordered in
blind tries, which look at one byte per branch and compare whole strings once.
"""

from __future__ import annotations

import numpy as np

#: Eight-byte steps that the quicksort takes before tries take over.
SHALLOW_STEPS = 3


class BlindTrie:
    """Strings of one length in order; a branch knows only the position at which its strings differ."""

    def __init__(self) -> None:
        self._root: tuple | None = None

    def add(self, text: bytes, row: int) -> None:
        leaf = (text, [row])
        if self._root is None:
            self._root = leaf
            return
        node = self._root
        while isinstance(node[1], dict):  # any string below will do to find the common prefix
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        differs = int.from_bytes(text, "big") ^ int.from_bytes(node[0], "big")
        if not differs:
            node[1].append(row)
            return
        shared, other = len(text) - (differs.bit_length() + 7) // 8, node[0]
        above, node = None, self._root
        while isinstance(node[1], dict) and node[0] < shared:
            above, node = node, node[1][text[node[0]]]
        if isinstance(node[1], dict) and node[0] == shared:
            node[1][text[shared]] = leaf
            return
        branch = (shared, {text[shared]: leaf, other[shared]: node})
        if above is None:
            self._root = branch
        else:
            above[1][text[above[0]]] = branch

    def rows(self) -> list[int]:
        """Rows in the order of their strings."""
        found, waiting = [], [self._root] if self._root else []
        while waiting:
            node = waiting.pop()
            if isinstance(node[1], dict):
                waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                found += node[1]
        return found


def deep_shallow_order(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of a byte matrix, and the length of the prefix each shares with the row before it."""
    count, width = strings.shape
    padded = np.zeros((count, -(-width // 8) * 8), dtype=np.uint8)
    padded[:, :width] = strings
    steps = padded.view(">u8").astype(np.uint64)
    order = np.argsort(steps[:, 0])
    tied = np.append(False, steps[order[1:], 0] == steps[order[:-1], 0])[:count]
    for step in range(1, min(SHALLOW_STEPS, steps.shape[1])):
        inside = np.flatnonzero(tied | np.append(tied[1:], False)[:count])
        own = order[inside]
        order[inside] = own[np.lexsort((steps[own, step], np.cumsum(~tied)[inside]))]
        tied[1:] &= steps[order[1:], step] == steps[order[:-1], step]
    if width > 8 * SHALLOW_STEPS:
        tails = strings[:, 8 * SHALLOW_STEPS :]
        same = np.append(False, (tails[order[1:]] == tails[order[:-1]]).all(axis=1))[:count]
        groups = np.cumsum(~tied) - 1
        begins = np.append(np.flatnonzero(~tied), count)
        for group in np.unique(groups[tied & ~same]).tolist():
            trie, (low, high) = BlindTrie(), begins[group : group + 2]
            for row in order[low:high].tolist():
                trie.add(tails[row].tobytes(), row)
            order[low:high] = trie.rows()
    differ = strings[order[1:]] != strings[order[:-1]]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, np.append(0, shared)[:count]
