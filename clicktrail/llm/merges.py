"""Byte-pair encoding (BPE) merges: merge the lowest-ranked adjacent pair, leftmost first, until no rule applies."""

import heapq
from collections.abc import Sequence

import numpy as np

from clicktrail.llm.arrays import offsets_from_lengths, segment_ids

# Longer words are merged individually with a heap, since rescanning all pairs for each merge takes quadratic time.
_VECTORIZE_THRESHOLD = 64
_ID_BITS = 32


class MergeRules:
    """BPE merge rules in rank order, each a tuple of (left, right, merged) token ids."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        left, right, self.made = np.array(rules, np.int64).reshape(-1, 3).T
        self.no_rank = len(rules)
        pairs = np.append(left << _ID_BITS | right, np.iinfo(np.int64).max)
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]

    def apply(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges within each word and return the resulting token ids and offsets."""
        ids = ids.astype(np.int64)
        word_ids = segment_ids(offsets)
        keep_mask = np.ones(len(ids), bool)
        is_long = np.diff(offsets) > _VECTORIZE_THRESHOLD
        self._merge_side_by_side(
            ids, keep_mask, word_ids, np.flatnonzero(~is_long[word_ids])
        )
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            self._merge_by_heap(ids[start:end], keep_mask[start:end])
        return ids[keep_mask], offsets_from_lengths(
            np.bincount(word_ids[keep_mask], minlength=len(offsets) - 1)
        )

    def _rank(self, left, right):
        pairs = left << _ID_BITS | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], self.no_rank)

    def _merge_side_by_side(
        self,
        ids: np.ndarray,
        keep_mask: np.ndarray,
        word_ids: np.ndarray,
        active: np.ndarray,
    ) -> None:
        """Apply one merge per word in each vectorized pass. ``active`` indexes the tokens of unfinished words."""
        ranks = np.full(len(ids), self.no_rank)
        is_dirty = np.ones(len(ids), bool)
        while len(active):
            is_last = np.append(np.diff(word_ids[active]) > 0, True)
            stale = np.flatnonzero(is_dirty[active] & ~is_last)
            ranks[active[stale]] = self._rank(
                ids[active[stale]], ids[active[stale + 1]]
            )
            ranks[active[is_last]], is_dirty[active] = self.no_rank, False
            offsets = np.append(0, np.flatnonzero(is_last) + 1)
            sort_keys = ranks[active] * len(active) + np.arange(len(active))
            best_ranks, positions = np.divmod(
                np.minimum.reduceat(sort_keys, offsets[:-1]), len(active)
            )
            has_merge = best_ranks < self.no_rank
            positions = positions[has_merge]
            ids[active[positions]], keep_mask[active[positions + 1]] = (
                self.made[best_ranks[has_merge]],
                False,
            )
            is_dirty[active[positions]] = is_dirty[active[positions - 1]] = True
            active = active[np.repeat(has_merge, np.diff(offsets)) & keep_mask[active]]

    def _merge_by_heap(self, ids: np.ndarray, keep_mask: np.ndarray) -> None:
        num_tokens = len(ids)
        prev_pos = list(range(-1, num_tokens))
        next_pos = list(range(1, num_tokens + 1))
        ranks = [*self._rank(ids[:-1], ids[1:]).tolist(), self.no_rank]
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank < self.no_rank
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if not keep_mask[pos] or ranks[pos] != rank:
                continue
            ids[pos], keep_mask[next_pos[pos]] = self.made[rank], False
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]], ranks[pos] = pos, self.no_rank
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < num_tokens:
                    ranks[left] = int(self._rank(ids[left], ids[next_pos[left]]))
                    if ranks[left] < self.no_rank:
                        heapq.heappush(heap, (ranks[left], left))
