"""A lexicon mapping byte strings to id lists, stored as a minimal acyclic transducer (Mihov and Maurel, 2001).

Each arc consumes one byte and emits the ids determined by the prefix so far. Emitting outputs as early as possible
lets words with a common suffix share states. Arcs are stored in a flat integer array that is read without copying,
so all processes on a host can share a single memory-mapped file.
"""

from collections.abc import Mapping
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from clicktrail.llm.arrays import to_list_array, offsets_from_lengths

# End-of-word sentinel, outside the byte range. Its arc leads to the final state (state 0).
_END_LABEL = 256
_NUM_LABELS = 257
_HEADER_SIZE = 3


def compile_lexicon(entries: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Build and serialize a transducer for :class:`Lexicon`. Intended for a bounded number of short words."""
    states: dict[tuple, int] = {(): 0}
    outputs: dict[tuple, int] = {(): 0}

    def build_state(words: list[bytes], depth: int, num_emitted: int) -> int:
        """Return the state id for the suffixes of the sorted words, deduplicating states with identical arcs."""
        arcs = []
        for label, group in groupby(
            words, lambda word: word[depth] if depth < len(word) else _END_LABEL
        ):
            group = list(group)
            output_prefix = tuple(
                commonprefix([entries[word][num_emitted:] for word in group])
            )
            target = (
                0
                if label == _END_LABEL
                else build_state(group, depth + 1, num_emitted + len(output_prefix))
            )
            arcs.append(
                (label, target, outputs.setdefault(output_prefix, len(outputs)))
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start = build_state(sorted(entries), 0, 0)
    rows = (
        (state * _NUM_LABELS + label, *rest)
        for arcs, state in states.items()
        for label, *rest in arcs
    )
    arcs = np.fromiter(chain.from_iterable(rows), np.int64).reshape(-1, 3)
    ids = np.fromiter(chain.from_iterable(outputs), np.int64)
    sections = [
        [start, len(arcs), len(outputs)],
        *arcs.T,
        offsets_from_lengths(list(map(len, outputs))),
        ids,
    ]
    return np.concatenate(sections).astype("<i8").tobytes()


class Lexicon:
    """A zero-copy view of a compiled transducer in a buffer."""

    def __init__(self, buffer):
        data = np.frombuffer(buffer, "<i8")
        self.start, num_arcs, num_outputs = data[:_HEADER_SIZE]
        sections = np.split(
            data[_HEADER_SIZE:],
            np.cumsum([num_arcs, num_arcs, num_arcs, num_outputs + 1]),
        )
        self.keys, self.targets, self.outputs, output_offsets, ids = sections
        self._id_lists = pa.LargeListArray.from_arrays(output_offsets, ids)

    @classmethod
    def mapped(cls, path: str) -> "Lexicon":
        """Load a lexicon by memory-mapping a local file."""
        return cls(np.memmap(path, mode="r"))

    def look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Look up a batch of words, given as bytes and offsets. Return a mask of the words found and their ids."""
        labels = np.insert(data.astype(np.int64), offsets[1:], _END_LABEL)
        offsets = offsets + np.arange(len(offsets))
        output_idx = np.zeros(len(labels), np.int64)
        accepted = np.zeros(len(labels), bool)
        pos = offsets[:-1]
        state = np.full(len(offsets) - 1, self.start)
        while len(pos) and len(self.keys):
            lookup_keys = state * _NUM_LABELS + labels[pos]
            arc = np.searchsorted(self.keys, lookup_keys).clip(max=len(self.keys) - 1)
            has_arc = self.keys[arc] == lookup_keys
            pos, arc = pos[has_arc], arc[has_arc]
            output_idx[pos], accepted[pos] = self.outputs[arc], True
            has_next = labels[pos] != _END_LABEL
            pos = pos[has_next] + 1
            state = self.targets[arc[has_next]]
        found = accepted[offsets[1:] - 1]
        output_positions = np.flatnonzero(
            np.repeat(found, np.diff(offsets)) & (output_idx > 0)
        )
        id_lists = self._id_lists.take(output_idx[output_positions])
        word_offsets = np.searchsorted(
            output_positions, np.append(0, offsets[1:][found])
        )
        return found, to_list_array(
            id_lists.offsets.to_numpy()[word_offsets], id_lists.values.cast(pa.int32())
        )
