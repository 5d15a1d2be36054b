"""Test BPE encoding and decoding against the tokenizers library, and the transducer against a dictionary."""

import os
import random
from functools import cache
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicktrail.llm import bpe, plans
from clicktrail.llm.text import to_utf8_bytes
from clicktrail.llm.transducer import Lexicon, compile_lexicon
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    records,
    read_table_records,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
SHORT_WORDS = st.binary(max_size=4)
TEXT_FRAGMENTS = [
    *" \n\t\r \u0085  　́'sΣİé7.!",
    "  ",
    "'ll",
    "the",
    "aaaaa",
    "<|endoftext|>",
    "<|startoftext|>",
]


@cache
def both(file: str) -> tuple[bpe.BpeTokenizer, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    return bpe.BpeTokenizer(path), Tokenizer.from_file(path)


def encode_decode_with_reference(
    reference: Tokenizer, texts: list[str | None]
) -> list[tuple[list[int], str]]:
    encoded = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [(ids, reference.decode(ids, skip_special_tokens=False)) for ids in encoded]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(SHORT_WORDS, st.lists(st.integers(0, 3), max_size=3).map(tuple)),
    st.lists(SHORT_WORDS),
)
def test_transducer_lookup_matches_dict(entries, extra_words):
    words = [*extra_words, *entries, *[word[:-1] for word in entries]]
    is_known, ids = Lexicon(compile_lexicon(entries)).look_up(
        *to_utf8_bytes(pa.array(words, pa.binary()))
    )
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [list(entries[word]) for word in words if word in entries]


def test_common_suffixes_share_arcs():
    stems = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"alked": 8, b"alking": 9}
    lexicon = Lexicon(
        compile_lexicon(
            {
                stem + suffix: (a, b)
                for stem, a in stems.items()
                for suffix, b in suffixes.items()
            }
        )
    )
    assert len(lexicon.keys) == len("wtb" + "alk" + "ed" + "ing") + 1


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
        ).map("".join),
        max_size=5,
    )
)
def test_encode_and_decode_match_reference(file, texts):
    tokenizer, reference = both(file)
    ids = bpe.encode_texts(
        pa.array(texts, pa.string()), tokenizer, Lexicon(compile_lexicon({}))
    )
    assert list(
        zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist())
    ) == encode_decode_with_reference(reference, texts)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_edge_cases_and_long_words_match_reference_with_partial_lexicon(spark, file):
    tokenizer, reference = both(file)
    texts = [
        *EDGE_CASE_TEXTS,
        "the cat <|endoftext|>the dog",
        "".join(random.Random(0).choices("etaoinshr", k=20_000)),
    ] * 2
    lexicon = bpe.build_lexicon(
        create_documents_df(spark, ["one the cat the <|endoftext|>the"]), tokenizer
    )
    encoded_df = bpe.encode(
        with_conflicting_columns(create_documents_df(spark, texts)),
        tokenizer,
        lexicon=lexicon,
    )
    actual = records(encoded_df.withColumn("decoded", bpe.decode("ids", tokenizer)))
    assert [
        (row["ids"], row["decoded"]) for row in actual
    ] == encode_decode_with_reference(reference, texts)


def test_handles_empty_input_null_lists_and_unknown_ids(spark):
    tokenizer, reference = both(TOKENIZER_FILES[0])
    assert bpe.encode(create_documents_df(spark, []), tokenizer).isEmpty()
    assert tokenizer.decode(
        pa.array([None, [], [5, None, -1, 10**6, 6]])
    ).to_pylist() == ["", "", reference.decode([5, 6])]


def test_job_digests_match_reference(spark, sample_dir):
    texts = [doc["text"] for doc in read_table_records(sample_dir, "documents")]
    digests = [
        (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        for ids, decoded in encode_decode_with_reference(
            both(plans.TOKENIZER_FILE)[1], texts
        )
    ]
    assert [
        tuple(row.values())[1:]
        for row in records(plans.token_digests(spark, sample_dir))
    ] == digests
