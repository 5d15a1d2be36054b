"""Word-level language identification with a linear-chain conditional random field (CRF).

A word is a sequence of Unicode letters and marks. Its features are its prefixes, suffixes, character n-grams, and
membership in each language's lexicon of frequent words. Learned transition weights link adjacent words, so
ambiguous words take the language of their neighbours, while passages in another language are still detected.

Training needs only document-level labels. Code-switched sequences are synthesised by concatenating passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.arrays import (
    to_list_array,
    to_struct_array,
    hash_combine,
    offsets_from_lengths,
    offsets_from_keys,
    segment_ids,
    segment_positions,
    segment_sums,
)
from clicktrail.llm.crf import Posterior
from clicktrail.llm.frames import with_struct_fields
from clicktrail.llm.text import (
    distinct,
    map_texts,
    python_strings,
    split_words,
    to_utf8_bytes,
    sanitize_text,
)

UNDETERMINED = "und"

AFFIX_LENGTH = 4
NGRAM_LENGTH = 3
HASHED_FEATURES = 2**16
LEXICON_WORDS = 1000

_LETTER = r"\p{L}"
_MIN_LEXICON_COUNT = 3
_MEAN_PASSAGE_WORDS = 16
_PASSAGES_PER_SEQUENCE = 4
_PASSAGES_PER_STEP = 256
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1.0

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start long, end long, lang string>>"


@dataclass(frozen=True)
class LanguageTagger:
    """A trained CRF. ``weights`` has one column per language, and one row per hashed feature, then per lexicon."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract features from lowercase words, as parallel arrays of word indices and ``weights`` row indices."""
        lengths = pc.utf8_length(words).to_numpy()
        offsets = offsets_from_lengths(lengths)
        code_points = np.frombuffer(
            to_utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_ids = segment_ids(offsets)
        positions = segment_positions(offsets)
        ngram_hashes = np.zeros(len(code_points), np.uint64)
        pairs = []
        for length in range(1, AFFIX_LENGTH + 1):
            ngram_hashes = hash_combine(np.roll(ngram_hashes, 1), code_points)
            eligible_ids = np.flatnonzero(lengths >= length)
            pairs.append(
                (
                    eligible_ids,
                    hash_combine(
                        ngram_hashes[offsets[eligible_ids] + length - 1], ord("^")
                    ),
                )
            )
            pairs.append(
                (
                    eligible_ids,
                    hash_combine(ngram_hashes[offsets[eligible_ids + 1] - 1], ord("$")),
                )
            )
            if length <= NGRAM_LENGTH:
                pairs.append(
                    (
                        word_ids[positions >= length - 1],
                        ngram_hashes[positions >= length - 1],
                    )
                )
        pairs = [
            (ids, (hashes % np.uint64(HASHED_FEATURES)).astype(np.int64))
            for ids, hashes in pairs
        ]
        for feature_id, lexicon in enumerate(self.lexicons, HASHED_FEATURES):
            matched_ids = np.flatnonzero(
                pc.is_in(words, lexicon).to_numpy(zero_copy_only=False)
            )
            pairs.append((matched_ids, np.full(len(matched_ids), feature_id)))
        return tuple(map(np.concatenate, zip(*pairs)))

    def posterior(
        self,
        features: tuple[np.ndarray, np.ndarray],
        codes: np.ndarray,
        offsets: np.ndarray,
    ) -> Posterior:
        """Run forward-backward over word sequences. ``codes`` holds the word indices used in ``features``."""
        word_ids, feature_ids = features
        scores = np.column_stack(
            [
                np.bincount(word_ids, column.take(feature_ids))
                for column in self.weights.T
            ]
        )
        return Posterior(scores.take(codes, axis=0), offsets, self.transitions)


def train_tagger(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_rows: int = 6000,
    max_chars: int = 500,
    min_quota: int = 46,
    steps: int = 150,
) -> LanguageTagger:
    """Train a tagger on a bounded sample of the labelled rows whose text contains a letter.

    Every label is learned. ``max_rows`` distinct texts are sampled by hash and split evenly across labels, with a
    quota of at least ``min_quota`` per label. If the sample then exceeds ``max_rows``, ``steps`` scales up with it.
    Each text contributes one substring of up to ``max_chars``. The sample, and therefore the tagger, is independent
    of row order and partitioning. With no eligible rows, the tagger has no languages. Weights take 0.5 MB per language.
    """
    sample = _sample_training_texts(docs, text, label, max_rows, max_chars, min_quota)
    steps = max(steps, steps * len(sample) // max_rows)
    languages, text_labels = distinct(sample["label"].combine_chunks())
    vocab, codes, offsets, _ = _tokenize_words(sample["text"].combine_chunks())
    labels = text_labels[segment_ids(offsets)]
    n_languages = len(languages)
    lexicons = [
        _build_lexicon(vocab, codes[labels == language])
        for language in range(n_languages)
    ]
    weights = np.zeros((HASHED_FEATURES + n_languages, n_languages), order="F")
    tagger = LanguageTagger(
        languages.to_pylist(), lexicons, weights, np.zeros((n_languages, n_languages))
    )
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones((n_languages, n_languages))
    for indices, sequence_offsets in _sample_training_sequences(offsets, steps):
        weight_grad, transition_grad = _compute_gradients(
            tagger, vocab, codes[indices], labels[indices], sequence_offsets
        )
        _adagrad_update(
            tagger.weights,
            weight_grad + _WEIGHT_DECAY * tagger.weights,
            weight_accumulator,
            _LEARNING_RATE,
        )
        # A word has about 20 features but only one transition, so scale the transition learning rate to match.
        _adagrad_update(
            tagger.transitions,
            transition_grad,
            transition_accumulator,
            20 * _LEARNING_RATE,
        )
    return tagger


def tag_languages(
    docs: DataFrame, tagger: LanguageTagger, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` for each full text, replacing existing columns with those names.

    ``lang_pred`` is the language with the largest expected fraction of the words, with ties broken by name, and
    ``score`` is that fraction. ``spans`` are runs of consecutive words with the same most likely language, given
    as zero-based character offsets with an exclusive ``end``. A text that is null or has no letters gets ``und``,
    a score of zero and no spans, as does every text if the tagger has no languages.
    """
    tagger_broadcast = docs.sparkSession.sparkContext.broadcast(vars(tagger))
    chunk_bytes = 2**23 // max(len(tagger.languages), 4)
    tags = map_texts(
        text,
        lambda texts: _tag_texts(texts, LanguageTagger(**tagger_broadcast.value)),
        _RESULT_SCHEMA,
        chunk_bytes,
    )
    return with_struct_fields(docs, tags)


def drop_unidentified(
    docs: DataFrame, tagger: LanguageTagger, text: str = "text", min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, in which one language accounts for at least ``min_score`` of the words.

    A tagger with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not tagger.languages:
        return docs.filter(F.col(text).rlike(_LETTER))
    tagged = tag_languages(
        docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), tagger
    )
    return tagged.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _sample_training_texts(
    docs: DataFrame,
    text: str,
    label: str,
    max_rows: int,
    max_chars: int,
    min_quota: int,
) -> pa.Table:
    labelled = docs.select(
        F.col(label).cast("string").alias("label"), F.col(text).alias("text")
    )
    labelled = labelled.filter(
        F.col("label").isNotNull() & F.col("text").rlike(_LETTER)
    )
    hashed = labelled.withColumn("hash", F.shiftrightunsigned(F.xxhash64("text"), 1))
    label_counts = hashed.groupBy("label").agg(
        F.approx_count_distinct("hash").alias("texts")
    )
    label_counts = dict(label_counts.collect())
    if not label_counts:
        return labelled.limit(0).toArrow()
    quota = max(max_rows // len(label_counts), min_quota)
    # Downsample each language to about twice its quota before ranking.
    fraction = (
        2
        * (quota + 10)
        / F.create_map(*[F.lit(x) for item in label_counts.items() for x in item])[
            F.col("label")
        ]
    )
    start = 1 + F.pmod("hash", F.greatest(F.length("text") - max_chars + 1, F.lit(1)))
    return (
        hashed.filter(F.col("hash") / 2.0**63 <= fraction)
        .select(
            "label",
            "hash",
            F.substring(sanitize_text("text"), start.cast("int"), max_chars).alias(
                "text"
            ),
        )
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("label").orderBy("hash"))
        )
        .filter(F.col("rank") <= quota)
        .toArrow()
        .sort_by([("label", "ascending"), ("hash", "ascending")])
    )


def _tokenize_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Return the lowercase vocabulary, each word's index in it, per-text word offsets, and each word's byte range."""
    words = split_words(texts, r"[\p{L}\p{M}]")
    vocab, codes = distinct(words.strings)
    lower_vocab, lower_codes = distinct(pc.utf8_lower(vocab))
    has_letter = pc.utf8_is_alpha(vocab).to_numpy(zero_copy_only=False)
    has_letter[~has_letter] = [
        bool(regex.search(_LETTER, w))
        for w in python_strings(vocab.filter(~has_letter))
    ]
    valid_indices = np.flatnonzero(has_letter[codes])
    starts = words.starts[valid_indices]
    codes = codes[valid_indices]
    ends = starts + pc.binary_length(vocab).to_numpy()[codes]
    return (
        lower_vocab,
        lower_codes[codes],
        np.searchsorted(valid_indices, words.offsets),
        (starts, ends),
    )


def _build_lexicon(vocab: pa.Array, codes: np.ndarray) -> pa.Array:
    counts = np.bincount(codes)
    top_codes = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    return vocab.take(top_codes[counts[top_codes] >= _MIN_LEXICON_COUNT])


def _sample_training_sequences(
    offsets: np.ndarray, steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one mini-batch of concatenated random passages per step, as word indices and sequence offsets."""
    rng = np.random.default_rng(0)
    nonempty_ids = np.flatnonzero(np.diff(offsets))
    for _ in range(steps if len(nonempty_ids) else 0):
        text_ids = rng.choice(nonempty_ids, _PASSAGES_PER_STEP)
        word_counts = offsets[text_ids + 1] - offsets[text_ids]
        lengths = np.minimum(
            rng.geometric(1 / _MEAN_PASSAGE_WORDS, len(text_ids)), word_counts
        )
        passage_offsets = offsets_from_lengths(lengths)
        starts = offsets[text_ids] + rng.integers(word_counts - lengths + 1)
        yield np.repeat(starts, lengths) + segment_positions(
            passage_offsets
        ), passage_offsets[::_PASSAGES_PER_SEQUENCE]


def _compute_gradients(
    tagger: LanguageTagger,
    vocab: pa.Array,
    codes: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute negative log-likelihood gradients: expected minus observed feature and transition counts."""
    unique_codes, codes = np.unique(codes, return_inverse=True)
    word_ids, feature_ids = features = tagger.features(vocab.take(unique_codes))
    posterior = tagger.posterior(features, codes, offsets)
    emission_grad = posterior.marginals()
    transition_grad = posterior.expected_transitions()
    emission_grad[np.arange(len(labels)), labels] -= 1
    successor_indices = np.flatnonzero(segment_positions(offsets))
    np.subtract.at(
        transition_grad, (labels[successor_indices - 1], labels[successor_indices]), 1
    )
    weight_grads = [
        np.bincount(
            feature_ids, np.bincount(codes, column)[word_ids], len(tagger.weights)
        )
        for column in emission_grad.T
    ]
    return np.stack(weight_grads).T, transition_grad


def _adagrad_update(
    parameters: np.ndarray,
    gradient: np.ndarray,
    accumulator: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator += gradient**2
    parameters -= learning_rate * gradient / np.sqrt(accumulator)


def _tag_texts(texts: pa.Array, tagger: LanguageTagger) -> pa.Array:
    if not tagger.languages:
        texts = pa.array([""] * len(texts))
    vocab, codes, offsets, (byte_starts, byte_ends) = _tokenize_words(texts)
    marginals = (
        tagger.posterior(tagger.features(vocab), codes, offsets).marginals()
        if len(codes)
        else np.ones((0, 1))
    )
    languages = pa.array([*tagger.languages, UNDETERMINED])
    word_counts = np.diff(offsets)
    scores = segment_sums(marginals, offsets) / np.maximum(word_counts, 1)[:, None]
    predictions = marginals.argmax(axis=1)
    text_ids = segment_ids(offsets)
    span_offsets = offsets_from_keys(text_ids, predictions)
    first_word = span_offsets[:-1]
    last_word = span_offsets[1:] - 1
    start, end = _byte_to_char_offsets(
        texts,
        text_ids[first_word],
        np.stack([byte_starts[first_word], byte_ends[last_word]]),
    )
    spans = to_struct_array(
        start=start, end=end, lang=languages.take(predictions[first_word])
    )
    return to_struct_array(
        lang_pred=languages.take(
            np.where(word_counts > 0, scores.argmax(axis=1), len(tagger.languages))
        ),
        score=scores.max(axis=1).clip(0, 1),
        spans=to_list_array(np.searchsorted(first_word, offsets), spans),
    )


def _byte_to_char_offsets(
    texts: pa.Array, text_ids: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets within a chunk to character offsets within each text."""
    data, bounds = to_utf8_bytes(texts)
    continuations = np.flatnonzero(data >> 6 == 0b10)
    return (
        byte_offsets
        - bounds[text_ids]
        - (
            np.searchsorted(continuations, byte_offsets)
            - np.searchsorted(continuations, bounds[text_ids])
        )
    )
