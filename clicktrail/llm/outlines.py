"""Web page outlines: the DOM shape and a few numeric features per text block, the only input a wrapper needs."""

import json
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column

from clicktrail.llm import dom
from clicktrail.llm.text import map_texts, python_strings

_to_json = json.JSONEncoder(separators=(",", ":"), check_circular=False).encode


class OutlineEntry(NamedTuple):
    """A block of text in an outline.

    Attributes:
        number: Index of the block within the page.
        node: Pre-order index of the block's element in the page's DOM shape.
        text: Hash of the block's text.
        size: Length of the block's text.
        region: Page region inferred from the markup.
        is_mostly_links: Whether links make up over half of the text.
        is_headline: Whether the block is an ``h1`` heading.
        container: Sequence number of the innermost enclosing container, if any.
        labels: Page-local label ids of all enclosing containers, outermost first.
    """

    number: int
    node: int
    text: int
    size: int
    region: int
    is_mostly_links: bool
    is_headline: bool
    container: int | None
    labels: list[int]


def outline(html: Column | str, with_texts: bool = False) -> Column:
    """Return a struct of a page's ``shape`` and ``entries``, both as JSON, and optionally its blocks' ``texts``.

    Boilerplate (``dom.FURNITURE``) is never main content, so its blocks have an entry but null text.
    A null page is treated as empty.
    """
    kernel = partial(_build_outlines, with_texts=with_texts)
    return map_texts(html, kernel, "shape string, entries string, texts array<string>")


def read_entries(entries: str) -> list[OutlineEntry]:
    """Parse an outline's JSON-encoded entries."""
    return [
        OutlineEntry(index, *fields) for index, fields in enumerate(json.loads(entries))
    ]


def hash_key(text: str) -> int:
    """Return a 63-bit hash, which fits in Spark's signed long type."""
    return xxhash.xxh64_intdigest(text.encode()) >> 1


def _build_outlines(pages: pa.Array, with_texts: bool) -> pa.Array:
    outlines, shape_cache = [], {}
    for shape, blocks in map(dom.parse, python_strings(pages)):
        if shape not in shape_cache:
            shape_cache[shape] = _to_json(shape), {
                path: index for index, path in enumerate(_iter_paths(shape))
            }
        shape_json, index_by_path = shape_cache[shape]
        texts = (
            [None if block.region == dom.FURNITURE else block.text for block in blocks]
            if with_texts
            else None
        )
        outlines.append(
            (
                shape_json,
                _to_json(list(_iter_entry_fields(blocks, index_by_path))),
                texts,
            )
        )
    return pa.array(
        outlines,
        pa.struct(
            {
                "shape": pa.string(),
                "entries": pa.string(),
                "texts": pa.list_(pa.string()),
            }
        ),
    )


def _iter_paths(
    shape: dom.Shape, path: tuple[int, ...] = ()
) -> Iterator[tuple[int, ...]]:
    yield path
    for index, child in enumerate(shape[1]):
        yield from _iter_paths(child, (*path, index))


def _iter_entry_fields(
    blocks: list[dom.Block], index_by_path: dict[tuple[int, ...], int]
) -> Iterator[tuple]:
    """Yield the ``OutlineEntry`` fields of each block, excluding ``number``."""
    label_ids = {}
    for block in blocks:
        node, text = block.node, block.text
        labels = [
            label_ids.setdefault(label, len(label_ids)) for label, _ in node.containers
        ]
        container = node.containers[-1][1] if labels else None
        flags = int(block.is_mostly_links), int(node.tag == "h1")
        yield index_by_path[node.path], hash_key(text), len(
            text
        ), block.region, *flags, container, labels
