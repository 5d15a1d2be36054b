"""Utilities for processing text in bounded-size Arrow chunks and for vectorized word tokenization."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.llm.arrays import offsets_from_keys

# Default word character pattern: anything except ASCII whitespace.
NON_SPACE = r"[^\x20\x09-\x0D]"

# Approximate amount of text a task processes at a time. A longer text is never split, so its chunk exceeds this size.
CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class TokenizedChunk:
    """A flat array of words with per-text ``offsets``. ``starts`` holds each word's byte offset in the chunk."""

    strings: pa.Array
    offsets: np.ndarray
    starts: np.ndarray


def sanitize_text(column: Column | str) -> Column:
    """Normalize operator input by converting nulls to empty strings and replacing invalid UTF-8 bytes."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def map_texts(
    column: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to chunks of a text column as an Arrow UDF. It must return one value per text."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(kernel, iter_chunks(texts, chunk_bytes))

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF twice when its result is filtered.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()(
        sanitize_text(column)
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slice an array of texts into chunks of about ``chunk_bytes``."""
    chunk_offsets = offsets_from_keys(to_utf8_bytes(texts)[1][:-1] // chunk_bytes)
    return (
        texts[start:end] for start, end in zip(chunk_offsets[:-1], chunk_offsets[1:])
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string array, which must not contain nulls."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a byte buffer and offsets. Inverse of :func:`to_utf8_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array, char_pattern: str = NON_SPACE) -> TokenizedChunk:
    """Tokenize texts into maximal runs of characters matching ``char_pattern``."""
    data, offsets = to_utf8_bytes(texts)
    is_word_byte = _matching_byte_mask(data, char_pattern)
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]
    starts = np.flatnonzero(is_word_start)
    word_bytes = data[is_word_byte]
    strings = from_utf8_bytes(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return TokenizedChunk(strings, np.searchsorted(starts, offsets), starts)


def distinct(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode strings, returning the distinct values and each input's index into them."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def python_strings(strings: pa.Array) -> list[str]:
    """Convert an Arrow string array to a Python list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, python_strings(strings.cast(pa.large_binary()))),
        np.uint64,
    )


def _matching_byte_mask(data: np.ndarray, char_pattern: str) -> np.ndarray:
    """Return a mask of the bytes of matching characters. The regex is evaluated once per distinct character."""
    match_char = regex.compile(char_pattern).match
    ascii_table = bytes(
        code < 0x80 and bool(match_char(chr(code))) for code in range(256)
    )
    mask = np.frombuffer(bytearray(data).translate(ascii_table), bool)
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    offsets = np.append(np.flatnonzero(data[non_ascii_idx] >= 0xC0), len(non_ascii_idx))
    characters, codes = distinct(from_utf8_bytes(data[non_ascii_idx], offsets))
    matches = np.array(
        [bool(match_char(char)) for char in python_strings(characters)], bool
    )
    mask[non_ascii_idx] = np.repeat(matches[codes], np.diff(offsets))
    return mask
