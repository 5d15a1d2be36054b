"""Test forward-backward against brute-force enumeration, and the language tagger on unseen texts."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from clicktrail.llm import plans
from clicktrail.llm.crf import Posterior
from clicktrail.llm.language import drop_unidentified, tag_languages, train_tagger
from tests.helpers import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    records,
    read_table_records,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    labelled_rows = [
        (generate_text(rng, 40, language), language)
        for language in SYLLABLES
        for _ in range(40)
    ]
    invalid_rows = [(None, "aa"), ("1 2 3", "digits"), ("no label", None)]
    docs = create_df(
        spark, "text string, lang string", labelled_rows * 2 + invalid_rows
    )
    return train_tagger(with_conflicting_columns(docs), steps=40)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = 3 * rng.standard_normal((10, 3))
    transitions = rng.standard_normal((3, 3))
    offsets = np.array([0, 1, 1, 6, 10])
    marginals = np.zeros((10, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        positions = np.arange(start, end)
        weights = np.exp(
            scores[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = Posterior(scores, offsets, transitions)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)


def test_detects_code_switched_spans_and_tags_unknown_words_from_context(spark, tagger):
    rng = random.Random(1)
    with_unknown_word = (
        f"{generate_text(rng, 15, 'bb')} 日本 {generate_text(rng, 14, 'bb')}"
    )
    passages = {
        "cc": generate_text(rng, 10, "cc"),
        "bb": with_unknown_word,
        "aa": generate_text(rng, 10),
    }
    text = "! ".join(passages.values())
    [actual] = records(tag_languages(create_documents_df(spark, [text]), tagger))
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in actual["spans"]
    ] == list(passages.items())
    assert (actual["lang_pred"], actual["score"]) == (
        "bb",
        pytest.approx(0.6, abs=0.03),
    )
    assert (np.diag(tagger.transitions) == tagger.transitions.max(axis=1)).all()


def test_only_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, tagger
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "́ ½ ٣",
        f"{generate_text(rng, 20_000)} {generate_text(rng, 30_000, 'cc')}",
    ]
    actual = records(
        tag_languages(
            with_conflicting_columns(create_documents_df(spark, texts)), tagger
        )
    )
    assert [row["lang_pred"] != "und" for row in actual] == [
        any(map(str.isalpha, text or "")) for text in texts
    ]
    assert all(0 <= row["score"] <= 1 for row in actual)
    assert tagger.languages == list(SYLLABLES) and actual[-1]["lang_pred"] == "cc"


def test_drops_texts_without_dominant_language(spark, tagger):
    rng = random.Random(3)
    texts = [
        generate_text(rng, 9),
        None,
        "1234",
        " ".join(generate_text(rng, 20, language) for language in SYLLABLES),
    ]
    identified_df = drop_unidentified(
        with_conflicting_columns(create_documents_df(spark, texts)), tagger
    )
    assert [row["doc_id"] for row in records(identified_df)] == [0]


def test_learns_all_labels_when_label_count_exceeds_max_rows(spark):
    rng = random.Random(4)
    # Synthetic languages with disjoint three-letter alphabets.
    alphabets = {
        f"l{n:03}": [chr(0x4E00 + 3 * n + k) for k in range(3)] for n in range(131)
    }

    def make_text(language: str) -> str:
        return " ".join(
            "".join(rng.choices(alphabets[language], k=2)) for _ in range(30)
        )

    docs = create_df(
        spark,
        "text string, lang string",
        [(make_text(lang), lang) for lang in alphabets for _ in range(2)],
    )
    tagger = train_tagger(docs, max_rows=130, steps=5)
    assert tagger.languages == list(alphabets)
    actual = records(
        tag_languages(
            create_documents_df(spark, [make_text(lang) for lang in alphabets]), tagger
        )
    )
    assert [row["lang_pred"] for row in actual] == list(alphabets)


def test_predicts_undetermined_without_training_labels(spark):
    tagger = train_tagger(
        create_df(spark, "text string, lang string", [("text", None)])
    )
    assert [
        row["lang_pred"]
        for row in records(tag_languages(create_documents_df(spark, ["text"]), tagger))
    ] == ["und"]
    assert [
        row["text"]
        for row in records(
            drop_unidentified(create_documents_df(spark, ["text", "1", None]), tagger)
        )
    ] == ["text"]


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    docs = read_table_records(sample_dir, "documents")
    actual = records(plans.document_languages(spark, sample_dir))
    assert [row["held_out"] for row in actual] == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1 for doc in docs
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == doc["lang"]
                for row, doc in zip(actual, docs)
                if row["held_out"]
            ]
        )
        > 0.98
    )
