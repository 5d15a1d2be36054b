"""Test the array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrail.llm.arrays import to_star_edges
from clicktrail.llm.text import NON_SPACE, iter_chunks, split_words
from tests import brute_force

TEXTS = st.lists(
    st.text(st.sampled_from(" \n\tab.é 日😀") | st.characters(codec="utf-8")),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from([NON_SPACE, r"[\p{L}\p{N}]"]))
def test_split_words_matches_regex_findall(texts, char_class):
    words = split_words(pa.array(["skipped", *texts])[1:], char_class)
    actual = [
        words.strings[start:end].to_pylist()
        for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [regex.findall(f"{char_class}+", text) for text in texts]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_iter_chunks_keeps_every_text_intact(texts):
    assert [
        text
        for chunk in iter_chunks(pa.array(texts, pa.string()), 5)
        for text in chunk.to_pylist()
    ] == texts


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9))))
def test_star_edges_map_each_node_to_component_minimum(edges):
    actual = to_star_edges(np.array(edges, np.int64).reshape(-1, 2).T)
    assert list(zip(*actual.tolist())) == brute_force.components(edges)
