"""Simple tree matching (Yang, 1991): the maximum top-down, order-preserving matching of two labelled trees."""

from collections.abc import Iterable, Sequence
from itertools import groupby
from math import ceil

# Longer child lists are aligned in chunks, which keeps the cost linear in their length.
_ALIGNMENT_CHUNK_SIZE = 200


class ShapeRegistry:
    """Assigns an id to each distinct tree shape and memoizes pairwise alignments.

    Consecutive siblings with the same shape collapse into one child, so lists and articles of different
    lengths share a shape, and most pages of a site reuse a cached alignment.
    """

    def __init__(self):
        self._numbers: dict[tuple[str, tuple[int, ...]], int] = {}
        self._shapes: list[tuple[str, tuple[int, ...]]] = []
        self._matches: dict[tuple[int, int], tuple[int, dict[int, int]]] = {}

    def number(self, label: str, child_shapes: Iterable[int]) -> int:
        """Return the id of the shape with this label and these child shapes, registering it if new."""
        shape = label, tuple(child for child, _ in groupby(child_shapes))
        if shape not in self._numbers:
            self._numbers[shape] = len(self._shapes)
            self._shapes.append(shape)
        return self._numbers[shape]

    def children(self, shape_id: int) -> tuple[int, ...]:
        """Return the child shape ids, with consecutive duplicates collapsed."""
        return self._shapes[shape_id][1]

    def match(self, left: int, right: int) -> tuple[int, dict[int, int]]:
        """Return the number of matched nodes and a mapping of matched child indices from ``left`` to ``right``."""
        (left_label, left_children), (right_label, right_children) = (
            self._shapes[left],
            self._shapes[right],
        )
        if left_label != right_label:
            return 0, {}
        if (left, right) not in self._matches:
            n_chunks, alignment = (
                ceil(
                    max(len(left_children), len(right_children)) / _ALIGNMENT_CHUNK_SIZE
                ),
                {},
            )
            for rows, columns in zip(
                _split_range(len(left_children), n_chunks),
                _split_range(len(right_children), n_chunks),
            ):
                weights = [
                    [
                        self.match(left_children[row], right_children[column])[0]
                        for column in columns
                    ]
                    for row in rows
                ]
                alignment |= {
                    rows[row]: columns[column]
                    for row, column in _find_best_alignment(weights, len(columns))
                }
            n_matched = 1 + sum(
                self.match(left_children[row], right_children[column])[0]
                for row, column in alignment.items()
            )
            self._matches[left, right] = n_matched, alignment
        return self._matches[left, right]


def _split_range(length: int, n_chunks: int) -> list[range]:
    return [
        range(length * i // n_chunks, length * (i + 1) // n_chunks)
        for i in range(n_chunks)
    ]


def _find_best_alignment(
    weights: Sequence[Sequence[int]], width: int
) -> list[tuple[int, int]]:
    """Find the maximum-weight, order-preserving set of (row, column) pairs by dynamic programming."""
    scores = [[0] * (width + 1)]
    for row_weights in weights:
        previous, current = scores[-1], [0]
        for column, weight in enumerate(row_weights):
            current.append(
                max(current[column], previous[column + 1], previous[column] + weight)
            )
        scores.append(current)
    pairs, row, column = [], len(weights), width
    while row and column:
        if scores[row][column] == scores[row - 1][column]:
            row -= 1
        elif scores[row][column] == scores[row][column - 1]:
            column -= 1
        else:
            row, column = row - 1, column - 1
            pairs.append((row, column))
    return pairs
