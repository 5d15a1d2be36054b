"""Text canonicalization that replaces numbers, names, units and pronouns with typed placeholders (slots)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicktrail.llm.arrays import hash_combine, segment_positions, segment_sums
from clicktrail.llm.text import distinct, hash_strings, split_words

LITERAL, NUMBER, NAME, UNIT, PRONOUN = range(5)

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc. Plurals formed with "s" are matched without being listed.
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft
    yard mile mg g kg milligram gram kilogram kilo ton tonne ounce oz pound lb ml l milliliter millilitre liter litre
    gallon quart pint cup second sec minute min hour hr day week month year cent dollar euro yen rupee peso franc
    usd eur gbp mph kph percent degree celsius fahrenheit watt volt joule calorie acre hectare kb mb gb tb
""".split()

# Gendered pronouns, which can change when a name is substituted.
PRONOUNS = "he him his himself she her hers herself".split()

# Common sentence-initial words that should not be classified as names when capitalized.
SENTENCE_STARTERS = """
    a after an and are as at before but by calculate compute determine do does during each every find for from given
    how i if in is it let now of on since so suppose that the then there these they this to we what when where which
    while who why with you
""".split()


@dataclass(frozen=True)
class CanonicalForm:
    """Flat token arrays with per-text offsets. ``shapes`` holds word hashes or slot types, ``values`` slot values."""

    shapes: np.ndarray
    values: np.ndarray
    is_literal: np.ndarray
    offsets: np.ndarray


def canonicalize(texts: pa.Array) -> tuple[CanonicalForm, CanonicalForm]:
    """Return the verbatim form (ignoring only case, punctuation and whitespace) and the template form of the texts.

    The template form merges adjacent slots of the same type separated by at most one byte, as in "3.5",
    "twenty-five" or "Mary Ann". Literal words and pronouns have a value of zero.
    """
    words = split_words(texts, r"[\p{L}\p{M}\p{N}]")
    unique_words, codes = distinct(words.strings)
    lowercase = pc.utf8_lower(unique_words)
    singular = pc.utf8_rtrim(lowercase, "s")
    types = _classify_slots(unique_words, lowercase, singular)
    word_hashes = hash_strings(lowercase)
    value_hashes = word_hashes.copy()
    value_hashes[types == UNIT] = hash_strings(singular.filter(types == UNIT))
    verbatim = CanonicalForm(
        word_hashes[codes],
        np.zeros(len(codes), np.uint64),
        np.ones(len(codes), bool),
        words.offsets,
    )

    types = types[codes]
    ends = words.starts + pc.binary_length(unique_words).to_numpy()[codes]
    is_boundary = np.ones(len(codes) + 1, bool)
    is_boundary[1:-1] = (
        (types[1:] == LITERAL)
        | (types[1:] != types[:-1])
        | (words.starts[1:] > ends[:-1] + 1)
    )
    is_boundary[words.offsets] = True
    token_offsets = np.flatnonzero(is_boundary)
    values = segment_sums(
        hash_combine(value_hashes[codes], segment_positions(token_offsets)),
        token_offsets,
    )
    types = types[token_offsets[:-1]]
    shapes = np.where(
        types == LITERAL, verbatim.shapes[token_offsets[:-1]], types.astype(np.uint64)
    )
    values[(types == LITERAL) | (types == PRONOUN)] = 0
    return verbatim, CanonicalForm(
        shapes, values, types == LITERAL, np.searchsorted(token_offsets, words.offsets)
    )


def _classify_slots(
    unique_words: pa.Array, lowercase: pa.Array, singular: pa.Array
) -> np.ndarray:
    def is_in(words: pa.Array, word_list: list[str]) -> pa.Array:
        return pc.is_in(words, pa.array(word_list, words.type))

    rules = {
        NUMBER: pc.or_(
            pc.utf8_is_numeric(pc.utf8_slice_codeunits(lowercase, 0, 1)),
            is_in(lowercase, NUMBER_WORDS),
        ),
        UNIT: pc.or_(is_in(lowercase, UNITS), is_in(singular, UNITS)),
        PRONOUN: is_in(lowercase, PRONOUNS),
        NAME: pc.and_not(
            pc.utf8_is_title(unique_words), is_in(lowercase, SENTENCE_STARTERS)
        ),
    }
    return np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in rules.values()],
        list(rules),
        LITERAL,
    )
