"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

Each text is tokenized into ASCII-lowercased words followed by an EOS token. The probability of a token is that of
its class given the context, times that of its *symbol* within the class. Both factors are softmaxes over hashed
n-gram and skip-gram features. Each frequent word has its own symbol. The remaining words share one symbol per
suffix, a good indicator of language and part of speech, and split its probability by their exact corpus counts.

The softmaxes are initialized from a smoothed unigram *base* model, so a score is the base score plus the lift from
the features. Only the base model needs the full vocabulary, which grows with the corpus and stays in a DataFrame.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.arrays import (
    to_list_array,
    to_struct_array,
    hash_combine,
    offsets_from_lengths,
    segment_positions,
    segment_sums,
)
from clicktrail.llm.text import (
    CHUNK_BYTES,
    iter_chunks,
    distinct,
    map_texts,
    split_words,
    to_utf8_bytes,
    sanitize_text,
)
from clicktrail.llm.vocabulary import count_words, collect_top_words
from clicktrail.sources.files import materialize

# End-of-sequence token. Words never contain whitespace, so it cannot collide with one.
EOS_TOKEN = "\n"

# Additive smoothing for the base model. Also the pseudo-count of an out-of-vocabulary word.
SMOOTHING = 0.1

# Lags of the context words in each feature: a bigram, a trigram, and skip-grams over one and two words.
FEATURES = ((1,), (1, 2), (2,), (3,))

# Percentage of classes reserved for frequent words. The rest hold suffixes.
_WORD_CLASS_PERCENT = 75
_NUM_SUFFIXES = 1 + 256**2

_TOKENS_PER_STEP = 2048
_ROWS_PER_BLOCK = 128
_MAX_LOGIT = 30


@dataclass(frozen=True)
class HierarchicalSoftmax:
    """The fixed-size part of the model.

    A word's symbol is its index in ``words``, falling back to the entry for its suffix in ``endings``.
    ``divmod(symbol, classes)`` gives the class and the index within it. Row 0 of ``prior`` is the base distribution
    over classes, and row ``1 + c`` is the distribution within class ``c``. Each shared symbol reserves probability
    for an out-of-vocabulary word, so the base probabilities sum to a ``mass`` slightly above one. ``weights`` has
    one row of logits per hashed feature.
    """

    words: pa.Array
    endings: np.ndarray
    prior: np.ndarray
    mass: float
    weights: np.ndarray
    visits: np.ndarray

    def lift(
        self, tokens: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the features' contribution to the log10 probability of each text."""
        lifts = np.full(len(codes), -np.log10(self.mass))
        for token_slice, prior_rows, targets, rows in self._choices(
            tokens, codes, offsets
        ):
            scores, totals = self._odds(prior_rows, rows)
            lifts[token_slice] += np.log10(
                scores.take(_flat_indices(scores, targets))
                / (totals * self.prior[prior_rows, targets])
            )
        return segment_sums(lifts, offsets)

    def descend(
        self,
        tokens: pa.Array,
        codes: np.ndarray,
        offsets: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Run mini-batch gradient descent in place. A feature's step size decays with its visit count."""
        accumulator = _GradientAccumulator(*self.weights.shape)
        for _, prior_rows, targets, rows in self._choices(tokens, codes, offsets):
            scores, totals = self._odds(prior_rows, rows)
            gradient = np.einsum("ij,i->ij", scores, 1 / totals)
            gradient.ravel()[_flat_indices(gradient, targets)] -= 1
            for feature_rows in rows:
                unique_rows, visits, gradient_sums = accumulator.by_row(
                    feature_rows, gradient
                )
                prev_visits = self.visits.take(unique_rows)
                self.visits[unique_rows] = prev_visits + visits
                # The first term caps the change in a logit at one, even if the feature occurs throughout the batch.
                step_sizes = -1 / (visits + np.sqrt(prev_visits + 100) / learning_rate)
                new_weights = np.einsum(
                    "ij,i->ij", gradient_sums, step_sizes.astype(np.float32)
                )
                new_weights += self.weights.take(unique_rows, axis=0)
                _as_row_view(self.weights).put(unique_rows, _as_row_view(new_weights))

    def _odds(
        self, prior_rows: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unnormalized outcome probabilities and their sum for each prediction."""
        logits = self.weights.take(rows[0], axis=0)
        for row in rows[1:]:
            logits += self.weights.take(row, axis=0)
        scores = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
        scores *= self.prior.take(prior_rows, axis=0)
        return scores, np.einsum("ij->i", scores)

    def _choices(
        self, tokens: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield sparse mini-batches as (token slice, prior rows, targets, feature rows)."""
        width = self.weights.shape[1]
        rows_per_feature = len(self.weights) // (2 * len(FEATURES))
        ranks = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        suffix_ids = _suffix_ids(tokens)
        symbols = np.where(ranks < 0, self.endings[suffix_ids], ranks).astype(np.int64)
        classes, members = (part.take(codes) for part in np.divmod(symbols, width))
        context_hashes = _hash_context_features(
            np.where(ranks < 0, -suffix_ids, ranks), codes, offsets, rows_per_feature
        )
        feature_offsets = rows_per_feature * np.arange(len(FEATURES))[:, None]
        wrapped_rows = np.arange(rows_per_feature + width) % rows_per_feature
        token_slices = [
            slice(start, start + _TOKENS_PER_STEP)
            for start in range(0, len(codes), _TOKENS_PER_STEP)
        ]
        # The two softmaxes share no weights. Processing one at a time keeps its rows in the CPU cache.
        for token_slice in token_slices:
            yield token_slice, np.zeros_like(classes[token_slice]), classes[
                token_slice
            ], context_hashes[:, token_slice] + feature_offsets
        for token_slice in token_slices:
            rows = wrapped_rows.take(
                context_hashes[:, token_slice] + classes[token_slice]
            ) + (feature_offsets + rows_per_feature * len(FEATURES))
            yield token_slice, 1 + classes[token_slice], members[token_slice], rows


class _GradientAccumulator:
    """Sums a mini-batch's gradients per weight row, in arrays no larger than the batch."""

    def __init__(self, rows: int, width: int):
        # np.add.at costs the same per element for either dtype, so pack pairs of floats as complex numbers.
        self._cell, cells_per_row = (
            (np.float32, width) if width % 2 else (np.complex64, width // 2)
        )
        self._numbers = np.arange(_TOKENS_PER_STEP * cells_per_row).reshape(
            -1, cells_per_row
        )
        self._marks = np.zeros(rows, np.int32)

    def by_row(
        self, rows: np.ndarray, gradient: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unique rows, their occurrence counts and their summed gradients."""
        self._marks[rows] = positions = np.arange(len(rows), dtype=np.int32)
        is_representative = self._marks.take(rows) == positions
        representatives = np.flatnonzero(is_representative)
        duplicates = np.flatnonzero(~is_representative)
        unique_rows = rows.take(representatives)
        self._marks[unique_rows] = positions[: len(unique_rows)]
        sum_indices = self._marks.take(rows.take(duplicates))
        sums = gradient.take(representatives, axis=0)
        duplicate_gradients = gradient.take(duplicates, axis=0).view(self._cell)
        np.add.at(
            sums.view(self._cell).ravel(),
            self._numbers.take(sum_indices, axis=0).ravel(),
            duplicate_gradients.ravel(),
        )
        return (
            unique_rows,
            1 + np.bincount(sum_indices, minlength=len(unique_rows)),
            sums,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: materialized token ``counts``, in-memory counts of ``frequent`` tokens, and the softmaxes."""

    counts: DataFrame
    frequent: pa.Table
    tokens: int
    types: int
    softmaxes: HierarchicalSoftmax


def train(
    docs: DataFrame,
    text_column: str = "text",
    classes: int = 32,
    rows_per_feature: int = 2**13,
    frequent: int = 2**18,
    phases: int = 3,
    learning_rate: float = 1.0,
) -> LanguageModel:
    """Train on every token of every row. Null texts are treated as empty, and rows are not deduplicated.

    The texts are split by hash into ``phases`` shards. In each phase, all tasks run gradient descent from the same
    weights, and their updates are averaged per feature, weighted by each task's visit count. The weights therefore
    depend slightly on the input partitioning; the counts don't. With empty input, every token is out of vocabulary.

    Every task holds the weights (``32 * classes * rows_per_feature`` bytes) and the ``frequent`` words' counts.
    """
    counts = materialize(count_words(docs, text_column, _tokens_with_eos))
    num_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    top_words = collect_top_words(counts, frequent)
    symbol_words = top_words[: classes * _WORD_CLASS_PERCENT // 100 * classes]
    softmax = _init_softmax(
        symbol_words, counts, classes, rows_per_feature, num_tokens, vocab_size
    )
    texts = docs.select(F.col(text_column).alias("text"))
    # Each task reads `phases` partitions, so it trains on about one partition's worth of text after filtering.
    num_tasks = max(
        texts.rdd.getNumPartitions() // phases,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    for phase in range(phases):
        shard = texts.filter(F.pmod(F.xxhash64("text"), F.lit(phases)) == phase)
        softmax = _train_phase(
            shard.select(sanitize_text("text").alias("text")).coalesce(num_tasks),
            softmax,
            learning_rate,
        )
    return LanguageModel(counts, top_words, num_tokens, vocab_size, softmax)


def score(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known`` and the log10 probabilities ``base_score`` and ``score``.

    A null or empty text is scored as a single EOS token. Ids are passed through, so they may be null or duplicated.
    Frequent words use a broadcast lookup. Only rare words are joined with the counts, which avoids hot join keys.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (vars(model.softmaxes), model.frequent)
    )
    num_tokens, vocab_size = model.tokens, model.types

    def score_chunk(texts: pa.Array) -> pa.Array:
        softmax = HierarchicalSoftmax(**broadcast_model.value[0])
        frequent = broadcast_model.value[1]
        tokens, codes, offsets = _tokenize(texts)
        counts = (
            frequent["count"]
            .take(pc.index_in(tokens, frequent["word"]))
            .fill_null(0)
            .to_numpy()
        )
        base_scores = np.where(
            counts > 0, np.log10(_base_probability(counts, num_tokens, vocab_size)), 0
        )
        is_rare = (counts == 0)[codes]
        return to_struct_array(
            n_tokens=np.diff(offsets),
            base=segment_sums(base_scores[codes], offsets),
            lift=softmax.lift(tokens, codes, offsets),
            rare=to_list_array(
                offsets_from_lengths(segment_sums(is_rare, offsets)),
                tokens.cast(pa.string()).take(codes[is_rare]),
            ),
        )

    # Use larger chunks because Arrow rebuilds its index of the frequent words for each one.
    scores = map_texts(
        text_column,
        score_chunk,
        "n_tokens long, base double, lift double, rare array<string>",
        2 * CHUNK_BYTES,
    )
    partial_scores = docs.select(
        F.col(id_column).alias("id"), scores.alias("scored")
    ).select("id", "scored.*")
    # Generated row ids are nondeterministic, so materialize them before using them as a join key.
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    count = F.coalesce("count", F.lit(0))
    rare_scores = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .join(model.counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(_base_probability(count, num_tokens, vocab_size))).alias(
                "rest"
            ),
            F.count_if(count == 0).alias("new"),
        )
    )
    return (
        partial_scores.join(rare_scores, "row", "left")
        .fillna(0, ["rest", "new"])
        .select(
            F.col("id").alias(id_column),
            "n_tokens",
            (F.col("n_tokens") - F.col("new")).alias("n_known"),
            (F.col("base") + F.col("rest")).alias("base_score"),
            (F.col("base") + F.col("rest") + F.col("lift")).alias("score"),
        )
    )


def _flat_indices(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the flat index of the given column in each row."""
    return np.arange(0, matrix.size, matrix.shape[1]) + columns


def _as_row_view(matrix: np.ndarray) -> np.ndarray:
    """Return a view with one element per row, which NumPy copies much faster than a row of numbers."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}")


def _base_probability(count, num_tokens: int, vocab_size: int):
    return (count + SMOOTHING) / (num_tokens + SMOOTHING * (vocab_size + 1))


def _init_softmax(
    frequent: pa.Table,
    counts: DataFrame,
    classes: int,
    rows_per_feature: int,
    num_tokens: int,
    vocab_size: int,
) -> HierarchicalSoftmax:
    """Initialize the softmax with a symbol per frequent word, one per common suffix, and one catch-all symbol."""
    words = frequent["word"].combine_chunks().cast(pa.large_string())
    word_counts = frequent["count"].to_numpy()
    suffix_counts = _smoothed_counts_by_suffix(counts, words, word_counts)
    top_suffixes = np.argsort(-suffix_counts, kind="stable")[
        : min(classes**2 - len(words) - 1, np.count_nonzero(suffix_counts))
    ]
    suffix_symbols = np.full(_NUM_SUFFIXES, len(top_suffixes), np.int32)
    suffix_symbols[top_suffixes] = np.arange(len(top_suffixes))
    probs = _base_probability(
        np.concatenate([word_counts, np.bincount(suffix_symbols, suffix_counts)]),
        num_tokens,
        vocab_size,
    )
    num_rows = 2 * len(FEATURES) * rows_per_feature
    weights = np.zeros((num_rows, classes), np.float32)
    return HierarchicalSoftmax(
        words,
        len(words) + suffix_symbols,
        _build_prior(probs, classes),
        probs.sum(),
        weights,
        np.zeros(num_rows),
    )


def _smoothed_counts_by_suffix(
    counts: DataFrame, excluded_words: pa.Array, excluded_counts: np.ndarray
) -> np.ndarray:
    """Sum smoothed word counts by suffix into a fixed-size array, omitting ``excluded_words``."""
    last_bytes = F.substring(F.col("word").cast("binary"), -2, 2)
    suffixes, *sums = (
        counts.groupBy(last_bytes).agg(F.sum("count"), F.count("*")).toArrow().columns
    )
    totals = np.zeros((_NUM_SUFFIXES, 2), np.int64)
    np.add.at(totals, _suffix_ids(suffixes.combine_chunks()), np.column_stack(sums))
    np.subtract.at(
        totals,
        _suffix_ids(excluded_words),
        np.column_stack([excluded_counts, np.ones_like(excluded_counts)]),
    )
    return totals @ [1, SMOOTHING]


def _build_prior(probs: np.ndarray, classes: int) -> np.ndarray:
    """Build the initial class and within-class distributions from the symbols' base probabilities."""
    table = np.zeros((1 + classes, classes))
    table.flat[classes : classes + len(probs)] = probs
    table[0] = table[1:].sum(axis=1)
    totals = table.sum(axis=1, keepdims=True)
    return (table / np.where(totals > 0, totals, 1)).astype(np.float32)


def _tokens_with_eos(texts: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(texts)).strings
    return pa.concat_arrays([words, pa.array([EOS_TOKEN] * len(texts), words.type)])


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the dictionary code of each occurrence, and the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    unique_words, codes = distinct(words.strings)
    codes = np.insert(codes, words.offsets[1:], len(unique_words))
    return (
        pa.concat_arrays([unique_words, pa.array([EOS_TOKEN], unique_words.type)]),
        codes,
        words.offsets + np.arange(len(texts) + 1),
    )


def _suffix_ids(tokens: pa.Array) -> np.ndarray:
    """Encode the last two bytes of each token as a positive id, used to represent infrequent words."""
    data, offsets = to_utf8_bytes(tokens)
    return (
        1
        + 256 * data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(np.int64)
        + data[offsets[1:] - 1]
    )


def _hash_context_features(
    context_ids: np.ndarray, codes: np.ndarray, offsets: np.ndarray, rows: int
) -> np.ndarray:
    """Hash each token's context words to one row index per feature. Context never crosses a text boundary."""
    positions = segment_positions(offsets)
    lagged_hashes = {}
    for lag in set().union(*FEATURES):
        lagged_hashes[lag] = np.roll(
            hash_combine(context_ids, lag).astype(np.uint32).take(codes), lag
        )
        lagged_hashes[lag][positions < lag] = 0
    hashes = np.stack([sum(lagged_hashes[lag] for lag in lags) for lags in FEATURES])
    return hashes.astype(np.int64) * rows >> 32


def _train_phase(
    texts: DataFrame, softmax: HierarchicalSoftmax, learning_rate: float
) -> HierarchicalSoftmax:
    broadcast_softmax = texts.sparkSession.sparkContext.broadcast(vars(softmax))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial = HierarchicalSoftmax(**broadcast_softmax.value)
        local = replace(
            initial, weights=initial.weights.copy(), visits=initial.visits.copy()
        )
        for chunk in (chunk for batch in batches for chunk in iter_chunks(batch[0])):
            local.descend(*_tokenize(chunk), learning_rate)
        visits = (local.visits - initial.visits).astype(np.float32)[:, None]
        updates = np.hstack([visits, (local.weights - initial.weights) * visits])
        blocks = {
            first_row: updates[first_row : first_row + _ROWS_PER_BLOCK]
            for first_row in range(0, len(updates), _ROWS_PER_BLOCK)
        }
        yield _to_record_batch(
            {first_row: block for first_row, block in blocks.items() if block.any()}
        )

    schema = "first_row int, updates binary"
    summed_updates = (
        texts.mapInArrow(train_partition, schema)
        .repartition("first_row")
        .mapInArrow(_sum_block_updates, schema)
    )
    totals = np.zeros((len(softmax.weights), softmax.weights.shape[1] + 1), np.float32)
    for first_row, updates in summed_updates.collect():
        totals[first_row : first_row + _ROWS_PER_BLOCK].flat = np.frombuffer(
            updates, np.float32
        )
    broadcast_softmax.destroy()
    visits = totals[:, :1]
    weighted_deltas = totals[:, 1:]
    return replace(
        softmax,
        weights=softmax.weights + weighted_deltas / np.maximum(visits, 1),
        visits=softmax.visits + visits[:, 0],
    )


def _sum_block_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for first_row, updates in zip(batch["first_row"].to_pylist(), batch["updates"]):
            totals[first_row] = totals.get(first_row, 0) + np.frombuffer(
                updates.as_buffer(), np.float32
            ).astype(np.float64)
    yield _to_record_batch(totals)


def _to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    updates = pa.array(
        [block.astype(np.float32).tobytes() for block in blocks.values()], pa.binary()
    )
    return pa.record_batch(
        {"first_row": pa.array(list(blocks), pa.int32()), "updates": updates}
    )
