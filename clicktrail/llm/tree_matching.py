"""Alignment of two labelled, ordered trees using simple tree matching (Yang, 1991).

Finds a maximum matching in which matched nodes have the same label, their parents are also matched, and
sibling order is preserved. A tree is represented as a ``(label, children)`` pair.
"""

from collections.abc import Sequence
from itertools import takewhile
from operator import eq


def max_matching_size(left: Sequence, right: Sequence) -> int:
    """Return the number of node pairs in a maximum matching."""
    return 1 + _table(left[1], right[1])[-1][-1] if left[0] == right[0] else 0


def align(tree: Sequence, seed: Sequence) -> dict[tuple[int, ...], str]:
    """Map each node path in ``tree`` to a name derived from its matching node in ``seed``. The roots always match.

    An unmatched node is named from its parent's name and its own label, so equivalent insertions in different
    trees get the same name. Nodes are listed in preorder.
    """
    names = {}

    def visit(
        children: Sequence, seed_children: Sequence, path: tuple[int, ...], name: str
    ) -> None:
        names[path], matches = name, _backtrack_matching(children, seed_children)
        for idx, (label, grandchildren) in enumerate(children):
            if idx in matches:
                visit(
                    grandchildren,
                    seed_children[matches[idx]][1],
                    (*path, idx),
                    f"{name}/{matches[idx]}",
                )
            else:
                visit(grandchildren, (), (*path, idx), f"{name}/{label}")

    visit(tree[1], seed[1], (), "")
    return names


def _table(left_trees: Sequence, right_trees: Sequence) -> list[list[int]]:
    """Build the DP table of maximum matching sizes, where ``[i][j]`` covers the first ``i`` and ``j`` trees."""
    table = [[0] * (len(right_trees) + 1)]
    for left in left_trees:
        prev_row, row = table[-1], [0]
        for j, right in enumerate(right_trees):
            row.append(
                max(
                    row[j],
                    prev_row[j + 1],
                    prev_row[j] + max_matching_size(left, right),
                )
            )
        table.append(row)
    return table


def _backtrack_matching(left_trees: Sequence, right_trees: Sequence) -> dict[int, int]:
    """Backtrack through the DP table to recover a maximum matching. Ties go to the earlier trees."""
    # A common prefix always matches, so skip it to keep the table small for large pages that resemble their seed.
    prefix_len = sum(takewhile(bool, map(eq, left_trees, right_trees)))
    left_trees = left_trees[prefix_len:]
    right_trees = right_trees[prefix_len:]
    matches = {idx: idx for idx in range(prefix_len)}
    table = _table(left_trees, right_trees)
    i = len(left_trees)
    j = len(right_trees)
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            matches[prefix_len + i] = prefix_len + j
    return matches
