"""Test the language model's base scores, probability normalisation and improvement on held-out texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clicktrail.llm import maxent, plans
from tests.helpers import NO_BROADCAST, create_df, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    records,
    read_table_records,
    with_conflicting_columns,
)


def tokens(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b" end"]


def compute_expected_base_scores(
    texts: list[str | None], train_texts: list[str | None]
) -> list[tuple]:
    token_counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = token_counts.total() + 0.1 * (len(token_counts) + 1)
    counts_per_text = [
        [token_counts[token] for token in tokens(text)] for text in texts
    ]
    scores = [
        sum(math.log10((count + 0.1) / smoothed_total) for count in counts)
        for counts in counts_per_text
    ]
    return [
        (len(counts), sum(map(bool, counts)), pytest.approx(score))
        for counts, score in zip(counts_per_text, scores)
    ]


def digest(scored: list[dict]) -> list[tuple]:
    return [(row["n_tokens"], row["n_known"], row["base_score"]) for row in scored]


def test_job_has_exact_counts_and_outperforms_baseline_on_held_out_texts(
    spark, sample_dir
):
    docs = read_table_records(sample_dir, "documents")
    scored = records(plans.language_model_scores(spark, sample_dir))
    held_out_mask = [zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0 for doc in docs]
    train_texts = [
        doc["text"] for doc, is_held_out in zip(docs, held_out_mask) if not is_held_out
    ]
    assert [row["held_out"] for row in scored] == held_out_mask
    assert digest(scored) == compute_expected_base_scores(
        [doc["text"] for doc in docs], train_texts
    )
    assert {row["train_tokens"] for row in scored} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    gain, n_tokens = np.sum(
        [
            (row["score"] - row["base_score"], row["n_tokens"])
            for row in scored
            if row["held_out"]
        ],
        0,
    )
    assert gain / n_tokens > 0.3


def test_scores_edge_case_and_duplicate_rows_without_broadcast(spark):
    train_texts = [*EDGE_CASE_TEXTS, "one one two"]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "two new words"]),
        (50, "one"),
        (50, "two"),
        (None, "two"),
        (None, "two"),
    ]
    with settings(spark, NO_BROADCAST):
        model = maxent.train(
            with_conflicting_columns(create_documents_df(spark, train_texts)),
            frequent=2,
            phases=1,
        )
        scored = records(
            maxent.score(
                with_conflicting_columns(
                    create_df(spark, "doc_id long, text string", rows)
                ),
                model,
            )
        )
    scored[-4:-2] = sorted(scored[-4:-2], key=lambda row: -row["base_score"])
    assert digest(scored) == compute_expected_base_scores(
        [text for _, text in rows], train_texts
    )
    assert all(-math.inf < row["score"] <= 0 for row in scored)


def test_learns_skip_features_and_next_token_probabilities_sum_to_one(spark):
    fillers = "pqrstu"
    texts = [
        f"{first} {a} {b} {last}"
        for first, last in ("ax", "by")
        for a in fillers
        for b in fillers
    ] * 150
    model = maxent.train(create_documents_df(spark, texts), classes=3)
    likely, unlikely = records(
        maxent.score(create_documents_df(spark, ["a new new x", "a new new y"]), model)
    )
    assert (
        likely["base_score"] == pytest.approx(unlikely["base_score"])
        and likely["score"] > unlikely["score"] + 0.5
    )

    oov_words = {
        model.softmaxes.endings[1 + 257 * ord(char)]: f"new{char}{char}"
        for char in "abxypqrstuz"
    }
    counts = dict(model.counts.collect()) | dict.fromkeys(oov_words.values(), 0)
    vocab = pa.array(list(counts), pa.large_string())
    context_ids = [list(counts).index(word) for word in "apq"]

    def compute_lift(token_ids: list[int]) -> float:
        return model.softmaxes.lift(
            vocab, np.array(token_ids), np.array([0, len(token_ids)])
        )[0]

    base_probs = (np.array(list(counts.values())) + 0.1) / (
        model.tokens + 0.1 * (model.types + 1)
    )
    lifts = np.array(
        [
            compute_lift([*context_ids, token_id]) - compute_lift(context_ids)
            for token_id in range(len(vocab))
        ]
    )
    assert (base_probs * 10**lifts).sum() == pytest.approx(1, abs=1e-5)


def test_context_predicts_suffix_of_rare_or_unknown_word(spark):
    texts = [
        f"{context} {stem}{suffix}"
        for context, suffix in (("is", "ing"), ("has", "ed"))
        for stem in range(3000)
    ]
    model = maxent.train(create_documents_df(spark, texts), classes=4)
    scored = records(
        maxent.score(
            create_documents_df(
                spark, ["is 777ing", "is 777ed", "has newed", "has newing"]
            ),
            model,
        )
    )
    for likely, unlikely in (scored[:2], scored[2:]):
        assert (
            likely["base_score"] == pytest.approx(unlikely["base_score"])
            and likely["score"] > unlikely["score"] + 0.5
        )


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    model = maxent.train(create_documents_df(spark, []), phases=1)
    assert maxent.score(create_documents_df(spark, []), model).isEmpty()
    assert [
        tuple(row.values())
        for row in records(maxent.score(create_documents_df(spark, ["a b"]), model))
    ] == [(0, 3, 0, 0, 0)]
