"""Byte-pair encoding and decoding from a published tokenizer file, producing the same ids as the ``tokenizers`` library.

Texts are split into *words* before whitespace, at boundaries that no token can span. Spark counts the words in
the corpus, and the most frequent ones are encoded once and compiled into a finite-state transducer that every
executor memory-maps. Only words missing from this lexicon are normalised, split and merged. The lexicon is
therefore just a cache: it affects encoding speed, never the output.
"""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicktrail.llm.arrays import to_list_array, to_struct_array, offsets_from_lengths
from clicktrail.llm.frames import with_struct_fields
from clicktrail.llm.merges import MergeRules
from clicktrail.llm.text import (
    from_utf8_bytes,
    iter_chunks,
    distinct,
    map_texts,
    python_strings,
    to_utf8_bytes,
)
from clicktrail.llm.transducer import Lexicon, compile_lexicon
from clicktrail.llm.vocabulary import count_words, collect_top_words
from clicktrail.sources.files import Folder, new_work_dir, scratch_dir, store

# Tokenizer file options that affect the output ids and that this encoder doesn't implement.
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

# Matches a visible character followed by a space or line feed, either literal or in its byte-level representation.
_CROSS_WORD_PATTERN = re.compile("[!-~][ \nĠĊ]")

# Byte-level vocabularies map these bytes to themselves, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CODEPOINT_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(_NON_PRINTABLE_BYTES, 256)
)


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a file. No token may contain whitespace after a visible character.

    The file's truncation, padding and special token template are not applied. Special tokens in a text are recognised.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        _check_supported(spec)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.merges = MergeRules(
            [
                (vocabulary[a], vocabulary[b], vocabulary[a + b])
                for a, b in spec["model"]["merges"]
            ]
        )
        codepoints = range(max(_CODEPOINT_TO_BYTE) + 1)
        self.inner_ids = np.array(
            [vocabulary.get(chr(codepoint), -1) for codepoint in codepoints]
        )
        self.final_ids = np.array(
            [vocabulary.get(chr(codepoint) + suffix, -1) for codepoint in codepoints]
        )
        self.decodes_bytes = spec["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self.special).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words without using the lexicon."""
        special_re = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.special, key=len, reverse=True))) or '(?!)'})"
        )
        pieces_per_word = [
            self._pieces(special_re.split(word)) for word in python_strings(words)
        ]
        pieces = list(chain.from_iterable(pieces_per_word))
        # Special tokens go through the merges as one-character placeholders. Their ids are filled in afterwards.
        piece_texts = [piece if isinstance(piece, str) else "!" for piece in pieces]
        codepoints = np.frombuffer("".join(piece_texts).encode("utf-16-le"), "<u2")
        offsets = offsets_from_lengths(list(map(len, piece_texts)))
        ids = self.inner_ids[codepoints]
        ids[offsets[1:] - 1] = self.final_ids[codepoints[offsets[1:] - 1]]
        ids, offsets = self.merges.apply(ids, offsets)
        special_indices = [
            index for index, piece in enumerate(pieces) if not isinstance(piece, str)
        ]
        ids[offsets[special_indices]] = [pieces[index] for index in special_indices]
        return to_list_array(
            offsets[offsets_from_lengths(list(map(len, pieces_per_word)))],
            ids.astype(np.int32),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids into texts. Null and out-of-vocabulary ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        valid_offsets = offsets_from_lengths(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        token_lists = to_list_array(
            valid_offsets[offsets_from_lengths(ids.value_lengths().fill_null(0))],
            tokens.drop_null(),
        )
        if not self.decodes_bytes:
            return pc.binary_join(token_lists, " ")
        latin1_texts = (
            text.translate(_CODEPOINT_TO_BYTE)
            for text in python_strings(pc.binary_join(token_lists, ""))
        )
        return pa.array(
            [text.encode("latin-1").decode(errors="replace") for text in latin1_texts],
            pa.string(),
        )

    def _pieces(self, parts: list[str]) -> list[str | int]:
        """Normalise and pre-tokenize the text parts of a word, and map the special tokens between them to ids."""
        pieces = []
        for index, part in enumerate(parts):
            if index % 2:
                pieces.append(self.special[part])
            else:
                part = (
                    self.normalizer.normalize_str(part)
                    if self.normalizer is not None
                    else part
                )
                pieces += [
                    piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(part)
                ]
        return pieces


def build_lexicon(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    text: str = "text",
    max_words: int = 100_000,
) -> str:
    """Compile the most frequent words in the corpus into a lexicon file in the shared folder and return its path."""
    with scratch_dir(docs.sparkSession, "word-counts") as scratch:
        counts = store(
            count_words(docs, text, lambda texts: _pretokenize(texts)[0]), scratch
        )
        top_words = collect_top_words(counts, max_words)["word"].combine_chunks()
    entries = {}
    for words in iter_chunks(top_words, 2**17):
        entries.update(
            zip(
                words.cast(pa.binary()).to_pylist(),
                map(tuple, tokenizer.encode_words(words).to_pylist()),
            )
        )
    folder = Folder(docs.sparkSession, new_work_dir(docs.sparkSession, "lexicon"))
    return folder.write_note(f"{folder.name}.fst", compile_lexicon(entries)).uri


def encode(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    text: str = "text",
    lexicon: str | None = None,
    round_trip: bool = False,
) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of each full text. A null text produces no tokens.

    ``lexicon`` must come from :func:`build_lexicon` with the same tokenizer; by default it is built from ``docs``.
    ``round_trip`` also adds ``decoded``, avoiding the second Python process per task that :func:`decode` would need.
    """
    lexicon = lexicon or build_lexicon(docs, tokenizer, text)
    # Spark distributes the file to every executor, including replacements for lost executors.
    docs.sparkSession.sparkContext.addFile(lexicon)
    filename = lexicon.rpartition("/")[2]

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, tokenizer, Lexicon.mapped(SparkFiles.get(filename)))
        return (
            to_struct_array(ids=ids, decoded=tokenizer.decode(ids))
            if round_trip
            else to_struct_array(ids=ids)
        )

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_struct_fields(docs, map_texts(text, encode_chunk, schema))


def decode(ids: Column | str, tokenizer: BpeTokenizer) -> Column:
    """Decode token ids into text, keeping special tokens. Null decodes to an empty string; unknown ids are skipped.

    If the tokenizer file defines no decoder, the result is the raw vocabulary tokens joined by spaces.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    return F.arrow_udf(decode_batch, "string")(ids)


def encode_texts(
    texts: pa.Array, tokenizer: BpeTokenizer, lexicon: Lexicon
) -> pa.ListArray:
    """Encode a chunk of texts. Each distinct word is encoded once, by lexicon lookup or, on a miss, by BPE merges."""
    words, offsets = _pretokenize(texts)
    words, word_indices = distinct(words)
    in_lexicon, lexicon_ids = lexicon.look_up(*to_utf8_bytes(words))
    encoded = pa.concat_arrays(
        [lexicon_ids, tokenizer.encode_words(words.filter(~in_lexicon))]
    )
    encoded_indices = (
        np.where(
            in_lexicon, np.cumsum(in_lexicon), len(lexicon_ids) + np.cumsum(~in_lexicon)
        )
        - 1
    )
    ids_per_word = encoded.take(encoded_indices[word_indices])
    return to_list_array(ids_per_word.offsets.to_numpy()[offsets], ids_per_word.values)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or line feed that follows a character known not to be whitespace."""
    data, text_offsets = to_utf8_bytes(texts)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    is_non_space = data > 0x20
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_utf8_bytes(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
    ):
        raise ValueError(
            "Only byte-level BPE tokenizers that add no leading space are supported"
        )
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    for token in spec["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token[option]
        ]
        unsupported += (
            ["normalized"] if token["normalized"] and spec["normalizer"] else []
        )
    if spec["decoder"] is not None and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append("decoder")
    if unsupported:
        raise ValueError(
            f"The tokenizer's setting of {', '.join(unsupported)} is not supported"
        )
    if any(
        map(
            _CROSS_WORD_PATTERN.search,
            chain(model["vocab"], (token["content"] for token in spec["added_tokens"])),
        )
    ):
        raise ValueError("Tokenizers whose tokens reach across words are not supported")
