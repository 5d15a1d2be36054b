"""Cross-document line deduplication that uses log template mining to match lines with variable fields.

As in the Drain log parser (He et al., 2017), tokens containing a digit are masked as variables up front, and a
fixed-depth tree routes each line to a *leaf* by its token count and then its leading tokens. Within a leaf, a
token's *support* is the number of distinct lines with that token at the same position. A line's *template* keeps
its highest-support tokens and treats the rest as wildcards. For example, "Posted by Ann in the sports section" and
"Posted by Bob in the travel section" share a template. Lines with the same template always match on most tokens.

Unlike Drain's clustering, this doesn't depend on the order of the lines, so any partitioning gives the same result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktrail.llm.arrays import (
    to_list_array,
    to_struct_array,
    hash_combine,
    offsets_from_lengths,
    segment_ids,
    segment_positions,
    segment_sums,
)
from clicktrail.llm.frames import TEXT_KEY, join_lookup, map_groups, named, text_key
from clicktrail.llm.text import (
    distinct,
    hash_strings,
    map_texts,
    split_words,
    to_utf8_bytes,
)
from clicktrail.operators.skew import look_up, with_group_totals
from clicktrail.sources.files import materialize, scratch_dir, store

# Templates in a leaf may differ by a single token, so tokens are shuffled as full 64-bit hashes.
_TOKEN_DTYPE = np.dtype("<u8")


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Configuration for line parsing and template mining.

    Attributes:
        depth: Number of leading tokens used to route a line to a leaf.
        constant_percent: Percentage of a line's tokens kept in its template, rounded up, minimum ``depth + 1`` tokens.
        tokens_per_task: Leaves with more tokens are processed with joins instead of in one task, with the same result.
    """

    depth: int = 2
    constant_percent: int = 70
    tokens_per_task: int = 500_000


def clean_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_docs: int = 3,
    keep_first: bool = True,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    long_line_tokens: int = 50,
) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_docs`` distinct texts.

    Lines longer than ``long_line_tokens`` are unlikely to match by chance, so they need only two distinct texts.

    With ``keep_first``, the text with the lowest id for each template keeps its lines, so that one copy of a
    near-duplicate article is retained. Null ids sort last, and ties are broken by text hash. Exact duplicates
    count as one text and are treated identically; removing them is left to document deduplication.

    All rows and columns are preserved. Adds ``dropped_lines``, the zero-based numbers of the removed lines.
    Texts are split on line feeds, blank lines are always kept, and a null text stays null.
    """
    parsed_lines = map_texts(
        text,
        partial(_parse_lines, depth=tree.depth),
        "array<struct<line int, leaf long, tokens binary>>",
    )
    parsed_docs = docs.select(
        F.col(id_column).alias("id"),
        *named(text_key(text)),
        parsed_lines.alias("lines"),
    )
    with scratch_dir(docs.sparkSession, "lines") as scratch:
        # The token hashes are larger than the text, so re-parse the lines instead of persisting them.
        lines = parsed_docs.select("id", *TEXT_KEY, F.inline("lines"))
        is_long = F.length("tokens") > long_line_tokens * _TOKEN_DTYPE.itemsize
        lines = lines.withColumn(
            "min_docs", F.when(is_long, min(min_docs, 2)).otherwise(min_docs)
        )
        occurrences = _with_templates(lines, tree, scratch).groupBy(
            "template", "min_docs", *TEXT_KEY
        )
        occurrences = store(
            occurrences.agg(
                F.min("id").alias("id"), F.collect_set("line").alias("lines")
            ),
            f"{scratch}/held",
        )
        lines_to_drop = materialize(_find_lines_to_drop(occurrences, keep_first))
    line_numbers = F.coalesce("dropped", F.array().cast("array<int>"))
    keys = text_key(text) | {"text": F.col(text)}
    return join_lookup(
        docs,
        keys,
        lines_to_drop,
        _remove_lines("text", "dropped").alias(text),
        line_numbers.alias("dropped_lines"),
    )


def remove_recurring_lines(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Apply :func:`clean_lines` without adding a column, and drop rows that become blank as a result."""
    row_without_text = F.struct("*").withField(text, F.lit(""))
    packed = docs.select(
        row_without_text.alias("row"),
        F.col(id_column).alias("id"),
        F.col(text).alias("text"),
    )
    cleaned = clean_lines(packed, "id", "text", **options)
    filtered = cleaned.filter(
        (F.size("dropped_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered.select(
        F.col("row").withField(text, F.col("text")).alias("row")
    ).select("row.*")


def _parse_lines(texts: pa.Array, depth: int) -> pa.Array:
    """Return the line number, leaf and token hashes of each non-blank line."""
    lines = pc.split_pattern(texts, "\n")
    words = split_words(lines.flatten())
    line_offsets = lines.offsets.to_numpy()
    vocab, codes = distinct(words.strings)
    data, bounds = to_utf8_bytes(vocab)
    has_digit = (segment_sums((data >= ord("0")) & (data <= ord("9")), bounds) > 0)[
        codes
    ]
    lengths = np.diff(words.offsets)
    # Don't mask lines in which every token has a digit, or unrelated numeric table rows would share a template.
    is_variable = has_digit & np.repeat(
        segment_sums(has_digit, words.offsets) < lengths, lengths
    )
    tokens = np.where(is_variable, 0, hash_strings(vocab)[codes])
    nonblank_ids = np.flatnonzero(lengths)
    lengths = lengths[nonblank_ids]
    starts = words.offsets[nonblank_ids]
    leaves = hash_combine(lengths, 0)
    for level in range(depth):
        leaves = hash_combine(leaves, tokens[starts + np.minimum(level, lengths - 1)])
    buffers = [
        None,
        pa.py_buffer(offsets_from_lengths(lengths) * _TOKEN_DTYPE.itemsize),
        pa.py_buffer(tokens.astype(_TOKEN_DTYPE)),
    ]
    packed_tokens = pa.Array.from_buffers(
        pa.large_binary(), len(nonblank_ids), buffers
    ).cast(pa.binary())
    line_numbers = segment_positions(line_offsets)[nonblank_ids].astype(np.int32)
    parsed_lines = to_struct_array(
        line=line_numbers, leaf=leaves.view(np.int64), tokens=packed_tokens
    )
    return to_list_array(np.searchsorted(nonblank_ids, line_offsets), parsed_lines)


def _with_templates(
    lines: DataFrame, tree: TemplateTreeConfig, scratch: str
) -> DataFrame:
    """Replace ``leaf`` and ``tokens`` with ``template``, skipping leaves with too few lines to reach ``min_docs``."""
    leaf_sizes = lines.groupBy("leaf", "min_docs").agg(
        F.sum(F.length("tokens")).alias("bytes"), F.count("*").alias("lines")
    )
    skewed_leaves = leaf_sizes.filter(
        F.col("bytes") > tree.tokens_per_task * _TOKEN_DTYPE.itemsize
    ).filter("lines >= min_docs")
    skewed_leaves = store(
        skewed_leaves.select("leaf", F.lit(True).alias("crowded")), f"{scratch}/crowded"
    )
    schema = StructType([*lines.drop("leaf", "tokens").schema]).add("template", "long")
    mine_templates = partial(_mine_templates_in_task, tree=tree)
    if skewed_leaves.isEmpty():
        return map_groups(lines, ["leaf"], mine_templates, schema)
    flagged_lines = look_up(lines, skewed_leaves, ["leaf"])
    regular_results = map_groups(
        flagged_lines.filter(F.col("crowded").isNull()).drop("crowded"),
        ["leaf"],
        mine_templates,
        schema,
    )
    skewed_results = _mine_templates_with_joins(
        store(flagged_lines.filter("crowded"), f"{scratch}/crowded-lines"),
        tree,
        scratch,
    )
    return regular_results.union(skewed_results.select(*schema.names))


def _mine_templates_in_task(
    lines: pa.RecordBatch, leaves: np.ndarray, tree: TemplateTreeConfig
) -> Iterator[pa.RecordBatch]:
    lines = lines.filter(
        np.repeat(np.diff(leaves), np.diff(leaves)) >= lines["min_docs"].to_numpy()
    )
    data, bounds = to_utf8_bytes(lines["tokens"])
    offsets = bounds // _TOKEN_DTYPE.itemsize
    line_ids = segment_ids(offsets)
    positions = segment_positions(offsets)
    field_hashes = hash_combine(
        hash_combine(lines["leaf"].to_numpy()[line_ids], positions),
        data.view(_TOKEN_DTYPE),
    )
    is_first_occurrence = np.zeros(len(lines), bool)
    is_first_occurrence[
        np.unique(segment_sums(field_hashes, offsets), return_index=True)[1]
    ] = True
    field_ids = np.unique(field_hashes, return_inverse=True)[1]
    support = np.bincount(field_ids, is_first_occurrence[line_ids])[field_ids]
    n_constants = np.maximum(
        (np.diff(offsets) * tree.constant_percent + 99) // 100, tree.depth + 1
    )
    constant_hashes = np.where(
        positions < n_constants[line_ids],
        field_hashes[np.lexsort((positions, -support, line_ids))],
        0,
    )
    yield lines.drop_columns(["leaf", "tokens"]).append_column(
        "template", segment_sums(constant_hashes, offsets).view(np.int64)
    )


def _mine_templates_with_joins(
    lines: DataFrame, tree: TemplateTreeConfig, scratch: str
) -> DataFrame:
    """Mine templates like :func:`_mine_templates_in_task`, using one row per token to spread a leaf across tasks."""
    lines = lines.withColumn("wording", F.xxhash64("leaf", "tokens"))
    token_bytes = _TOKEN_DTYPE.itemsize
    starts = F.sequence(F.lit(1), F.length("tokens"), F.lit(token_bytes))
    tokens = F.transform(
        starts, lambda start: F.substring("tokens", start, token_bytes)
    )
    fields = lines.dropDuplicates(["wording"]).select(
        "wording", "leaf", F.posexplode(tokens).alias("place", "token")
    )
    fields_with_support = with_group_totals(
        fields, ["leaf", "place", "token"], ["wording"], {"support": (F.sum, F.lit(1))}
    )
    sortable_field = F.struct(
        -F.col("support"), "place", F.xxhash64("leaf", "place", "token").alias("hash")
    )
    n_constants = F.greatest(
        F.ceil(F.count("*") * tree.constant_percent / 100), F.lit(tree.depth + 1)
    ).cast("int")
    constant_hashes = F.slice(
        F.sort_array(F.collect_list(sortable_field)), 1, n_constants
    )["hash"]
    templates = fields_with_support.groupBy("wording").agg(
        F.xxhash64(F.sort_array(constant_hashes)).alias("template")
    )
    return look_up(lines, store(templates, f"{scratch}/templates"), ["wording"])


def _find_lines_to_drop(occurrences: DataFrame, keep_first: bool) -> DataFrame:
    """Return the ``dropped`` line numbers of each affected text, given one row per (template, text) pair."""
    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", *TEXT_KEY)
    totals = with_group_totals(
        occurrences,
        ["template"],
        TEXT_KEY,
        {"texts": (F.sum, F.lit(1)), "first": (F.min, sort_key)},
    )
    recurring = totals.filter(F.col("texts") >= F.col("min_docs"))
    if keep_first:
        recurring = recurring.filter(sort_key != F.col("first"))
    return recurring.groupBy(*TEXT_KEY).agg(
        F.sort_array(F.flatten(F.collect_list("lines"))).alias("dropped")
    )


def _remove_lines(text: str, dropped_column: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_column
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    # Bind the split result to a lambda argument so the text is split once instead of once per line.
    return F.when(F.col(dropped_column).isNull(), F.col(text)).otherwise(
        F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    )
