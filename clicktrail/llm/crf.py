"""Batched forward-backward algorithm for a linear-chain conditional random field."""

import numpy as np

from clicktrail.llm.arrays import offsets_from_lengths, segment_ids, segment_positions


class Posterior:
    """The posterior over label sequences. ``scores`` has a column per label, and ``offsets`` delimits the sequences.

    ``transitions[a, b]`` is the score of label ``b`` following ``a``. Elements are packed in time-major order,
    longest sequence first, so each recursion step is a single matrix product over all sequences still active.
    """

    def __init__(
        self, scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
    ):
        positions = segment_positions(offsets)
        length_rank = np.argsort(np.argsort(-np.diff(offsets), kind="stable"))
        step_offsets = offsets_from_lengths(np.bincount(positions))
        self._place = step_offsets[positions] + length_rank[segment_ids(offsets)]
        self._is_later = positions > 0
        self._moves = np.exp(transitions - transitions.max())
        # Both recursions include the element's own emission score, and are rescaled at each step to avoid underflow.
        self._forward = np.empty(scores.shape)
        self._forward[self._place] = np.exp(scores - scores.max(axis=1, keepdims=True))
        self._backward = self._forward.copy()
        step_offsets, ones = step_offsets.tolist(), np.ones((len(transitions), 1))
        steps = range(1, len(step_offsets) - 1)

        def get_step_slices(step: int) -> tuple[slice, slice]:
            """Return the row slices at the previous and current step for the sequences active at ``step``."""
            prev_start, start, end = step_offsets[step - 1 : step + 2]
            return slice(prev_start, prev_start + end - start), slice(start, end)

        for prev_rows, curr_rows in map(get_step_slices, steps):
            message = self._forward[prev_rows].dot(self._moves)
            self._forward[curr_rows] *= message / message.dot(ones)
        for prev_rows, curr_rows in map(get_step_slices, reversed(steps)):
            message = self._backward[curr_rows].dot(self._moves.T)
            self._backward[prev_rows] *= message / message.dot(ones)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each element."""
        joint = self._backward.take(self._place, axis=0)
        forward_messages = self._forward.take(self._place[:-1], axis=0).dot(self._moves)
        forward_messages[~self._is_later[1:]] = 1
        joint[1:] *= forward_messages
        return joint / np.einsum("ij->i", joint)[:, None]

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all sequences."""
        non_initial = np.flatnonzero(self._is_later)
        forward = self._forward[self._place[non_initial - 1]]
        backward = self._backward[self._place[non_initial]]
        normalizers = np.einsum("ij,ij->i", forward.dot(self._moves), backward)
        return (forward / normalizers[:, None]).T.dot(backward) * self._moves
