"""Main-text extraction from web pages using per-host wrapper induction.

Each page's DOM tree is aligned with its host's *seed* tree, which assigns every text block to a *slot*. Spark
then counts slot values across all pages of the host. A text is constant if most pages have it in the same slot. A
slot that rotates through only a few texts, such as adverts, is treated as constant too. Both are *template*.

The remaining blocks are content only if they belong to the article: reader comments and teasers also vary, and
counts cannot distinguish them. A non-template block is therefore kept only if it is in the region that the page's
markup ranks highest, and inside the container that holds both the headline and the bulk of the text.

Pages are parsed map-side, so HTML is never shuffled. Induction runs on their outlines. Templates are stored as
table rows and may be any size. If they are too large to broadcast, they are joined with the block keys, and
only the outlines and the non-boilerplate blocks are shuffled to join with the matches.
"""

import json
from collections import Counter
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm import dom
from clicktrail.llm.arrays import (
    to_list_array,
    offsets_from_lengths,
    segment_ids,
    segment_positions,
    segment_sums,
)
from clicktrail.llm.frames import TEXT_KEY, join_lookup, named, text_key
from clicktrail.llm.outlines import OutlineEntry, hash_key, outline, read_entries
from clicktrail.llm.text import python_strings
from clicktrail.llm.tree_matching import align
from clicktrail.operators.skew import fits_broadcast, look_up, with_group_totals
from clicktrail.sources.files import materialize, scratch_dir, store

# A text is constant if it appears on at least this fraction of the pages that have its slot...
CONSTANT_SHARE = 0.6
# ...and on this many pages (or that fraction of a small host's). Also the minimum pages per text of a rotating slot.
MIN_EVIDENCE_PAGES = 5
# Inside a marked-up article, a text is template only if it is on this fraction of the pages with that article slot.
FIXED_SHARE = 0.9

# Sentinel key for the rollup rows emitted per page, article and slot, so that one aggregation counts every level.
_WILDCARD = 0

# Hash keys of a block's enclosing article slot (if any), its own slot, and its text.
_SLOT_VALUE_COLUMNS = ["article", "slot", "text"]

_SELECTION_SCHEMA = "numbers array<int>, n_template int"


@dataclass(frozen=True)
class Wrappers:
    """Materialized tables: ``seeds`` has one row per host, ``template`` one per constant text or rotating slot."""

    seeds: DataFrame
    template: DataFrame


def induce_wrappers(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> Wrappers:
    """Induce and materialize each host's wrapper. A slot is evaluated on the pages that have it, even if it is rare.

    Pages with the same non-boilerplate text count once, so duplicates don't turn an article into template.
    """
    with scratch_dir(pages.sparkSession, "wrappers") as scratch:
        seeds, aligned_pages = _align_pages(pages, url_col, html_col, None, scratch)
        return Wrappers(seeds, _build_template(aligned_pages, scratch))


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    wrappers: Wrappers | None = None,
) -> DataFrame:
    """Add ``blocks`` (main-text blocks in page order) and ``n_template`` (the number of template blocks removed).

    Existing columns with those names are replaced. ``wrappers`` come from :func:`induce_wrappers`, by default run on
    the same pages. A null page has no blocks. A page with no URL, or the only page of its host, has no template, so
    extraction relies on its markup alone. Duplicate rows get the same result.
    """
    with scratch_dir(pages.sparkSession, "wrappers") as scratch:
        aligned_pages = None
        if wrappers is None:
            seeds, aligned_pages = _align_pages(pages, url_col, html_col, None, scratch)
            wrappers = Wrappers(seeds, _build_template(aligned_pages, scratch))
        if fits_broadcast(wrappers.template):
            keys, lookup, selection = (
                {"host": _host_key(url_col)},
                wrappers.seeds,
                _select_blocks_broadcast(wrappers.template),
            )
        else:
            if aligned_pages is None:
                _, aligned_pages = _align_pages(
                    pages, url_col, html_col, wrappers, scratch
                )
            keys, lookup = _page_key(url_col, html_col), materialize(
                _matches(aligned_pages, wrappers.template)
            )
            selection = F.arrow_udf(
                _select_blocks, _SELECTION_SCHEMA
            ).asNondeterministic()("page.entries", "template", "fixed")

    def resolve_texts(selected: Column) -> Column:
        blocks = F.transform(
            selected["numbers"], lambda index: F.col("page.texts")[index]
        )
        return F.struct(
            blocks.alias("blocks"), selected["n_template"].alias("n_template")
        )

    keys |= {"page": outline(html_col, with_texts=True)}
    # Binding the selection to a lambda argument evaluates the UDF once for both of its fields.
    return join_lookup(
        pages,
        keys,
        lookup,
        F.transform(F.array(selection), resolve_texts)[0],
        unpack=True,
    )


def _host_key(url_col: str) -> Column:
    """Return a hash of the URL's hostname, or null if it has none."""
    hostname = F.lower(
        F.regexp_extract(
            url_col, r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    )
    return F.when(hostname != "", F.xxhash64(hostname))


def _page_key(url_col: str, html_col: str) -> dict[str, Column]:
    """Return the hash key columns that identify a page by its host and HTML."""
    key = text_key(html_col)
    return key | {"text_hash": F.xxhash64(_host_key(url_col), key["text_hash"])}


def _align_pages(
    pages: DataFrame,
    url_col: str,
    html_col: str,
    wrappers: Wrappers | None,
    scratch: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the seeds (given or computed) and the ``content`` and ``blocks`` keys of each page that has a host."""
    host_pages = pages.filter(_host_key(url_col).isNotNull())
    host_pages = host_pages.select(
        _host_key(url_col).alias("host"),
        *named(_page_key(url_col, html_col)),
        outline(html_col).alias("page"),
    )
    outlines = store(
        host_pages.select("host", *TEXT_KEY, "page.shape", "page.entries"),
        f"{scratch}/outlines",
    )
    seeds = (
        materialize(_select_seeds(outlines, scratch))
        if wrappers is None
        else wrappers.seeds
    )
    assign_udf = F.arrow_udf(
        _assign_blocks_to_slots,
        "content long, blocks array<struct<article long, slot long, text long>>",
    )
    assignments = assign_udf.asNondeterministic()("shape", "entries", "seed")
    aligned_pages = (
        look_up(outlines, seeds, ["host"])
        .withColumn("filled", assignments)
        .select("host", *TEXT_KEY, "filled.*")
    )
    return seeds, store(aligned_pages, f"{scratch}/slotted")


def _select_seeds(outlines: DataFrame, scratch: str) -> DataFrame:
    """Select each host's most frequent shape, of any size. Counting by hash avoids shuffling the other shapes."""
    shapes = outlines.select("host", "shape", F.xxhash64("host", "shape").alias("hash"))
    counts = shapes.groupBy("host", "hash").count()
    top_hashes = (
        counts.groupBy("host")
        .agg(F.max(F.struct("count", "hash")).alias("best"))
        .select("best.*")
    )
    top_shapes = look_up(
        shapes, store(top_hashes, f"{scratch}/winners"), ["hash"]
    ).filter(F.col("count").isNotNull())
    return top_shapes.groupBy("host").agg(F.max("shape").alias("seed"))


def _count_pages(aligned_pages: DataFrame) -> DataFrame:
    """Count distinct pages at each rollup level: host, article, slot, and text within a slot."""

    def rollup_key(*keys: Column) -> Column:
        padded = [*keys, *[F.lit(_WILDCARD).cast("long")] * len(_SLOT_VALUE_COLUMNS)]
        return F.struct(*named(dict(zip(_SLOT_VALUE_COLUMNS, padded))))

    def block_rollup_keys(block: Column) -> Column:
        article, slot, text = (block[name] for name in _SLOT_VALUE_COLUMNS)
        return F.array(
            rollup_key(article),
            rollup_key(article, slot),
            rollup_key(article, slot, text),
        )

    all_keys = F.array_append(
        F.flatten(F.transform("blocks", block_rollup_keys)), rollup_key()
    )
    return (
        aligned_pages.select("host", "content", F.inline(all_keys))
        .distinct()
        .groupBy("host", *_SLOT_VALUE_COLUMNS)
        .count()
    )


def _build_template(aligned_pages: DataFrame, scratch: str) -> DataFrame:
    """Materialize the ``host``, ``slot`` and ``text`` of constant texts and of rotating slots, which match any text."""
    counts = store(_count_pages(aligned_pages), f"{scratch}/counts")
    page_count = F.col("count")
    is_slot = F.col("text") == _WILDCARD
    slot_aggs = {
        "slot_pages": (F.max, page_count),
        "slot_texts": (F.sum, (~is_slot).cast("long")),
    }
    recurring = with_group_totals(
        counts, ["host", "slot"], ["article", "text"], slot_aggs
    ).filter(page_count > 1)
    stats = store(recurring, f"{scratch}/recurring")
    stats = with_group_totals(
        stats,
        ["host", "article"],
        _SLOT_VALUE_COLUMNS,
        {"article_pages": (F.max, page_count)},
    )
    stats = with_group_totals(
        stats, ["host"], _SLOT_VALUE_COLUMNS, {"host_pages": (F.max, page_count)}
    )
    min_pages = F.lit(MIN_EVIDENCE_PAGES)
    is_rotating = F.col("slot_texts") * min_pages <= page_count
    has_evidence = page_count >= F.least(
        min_pages, CONSTANT_SHARE * F.col("host_pages")
    )
    is_constant = has_evidence & (page_count >= CONSTANT_SHARE * F.col("slot_pages"))
    is_fixed = ~is_slot & (
        page_count >= F.greatest(min_pages, FIXED_SHARE * F.col("article_pages"))
    )
    template = stats.filter(
        (F.col("slot") != _WILDCARD)
        & F.when(is_slot, is_rotating).otherwise(is_constant)
    )
    return materialize(
        template.select("host", "slot", "text", is_fixed.alias("is_fixed"))
    )


def _matches(aligned_pages: DataFrame, template: DataFrame) -> DataFrame:
    """Collect the ``template`` and ``fixed`` block indices of each page that has a template match."""
    blocks = aligned_pages.select(
        "host", *TEXT_KEY, F.posexplode("blocks").alias("number", "block")
    )
    texts = F.explode(F.array("block.text", F.lit(_WILDCARD))).alias("text")
    blocks = blocks.select("host", *TEXT_KEY, "number", "block.slot", texts)
    # Salting uses the first join key. A composite hash replicates only a hot text's row, not its host's whole template.
    join_keys = ["host", "slot", "text"]
    blocks, template = (
        df.withColumn("key", F.xxhash64(*join_keys)) for df in (blocks, template)
    )
    matched = look_up(blocks, template, ["key", *join_keys]).filter(
        F.col("is_fixed").isNotNull()
    )
    fixed = F.when(F.col("is_fixed"), F.col("number"))
    return matched.groupBy(TEXT_KEY).agg(
        F.collect_set("number").alias("template"), F.collect_set(fixed).alias("fixed")
    )


def _select_blocks_broadcast(template: DataFrame) -> Column:
    """Select a page's blocks, matching like :func:`_matches` but broadcasting the template to avoid shuffling text."""
    table = template.toArrow()
    keys, first_indices = np.unique(
        _pack_keys(table["host"], table["slot"], table["text"]), return_index=True
    )
    broadcast_keys = template.sparkSession.sparkContext.broadcast(
        (keys, keys[table["is_fixed"].to_numpy()[first_indices]])
    )

    def select_batch(
        hosts: pa.Array, shapes: pa.Array, entries: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        blocks = _assign_blocks_to_slots(shapes, entries, seeds).field("blocks")
        offsets, (_, slots, texts) = (
            blocks.offsets.to_numpy(),
            blocks.flatten().flatten(),
        )
        hosts = hosts.fill_null(_WILDCARD).take(segment_ids(offsets))
        probe_keys = np.stack(
            [
                _pack_keys(hosts, slots, hashes)
                for hashes in (texts, np.full(len(texts), _WILDCARD))
            ]
        )

        def find_matches(sorted_keys: np.ndarray) -> pa.Array:
            is_match = (
                sorted_keys.searchsorted(probe_keys, "right")
                > sorted_keys.searchsorted(probe_keys)
            ).any(axis=0)
            return to_list_array(
                offsets_from_lengths(segment_sums(is_match, offsets)),
                segment_positions(offsets)[is_match],
            )

        return _select_blocks(entries, *map(find_matches, broadcast_keys.value))

    return F.arrow_udf(select_batch, _SELECTION_SCHEMA).asNondeterministic()(
        "host", "page.shape", "page.entries", "seed"
    )


def _pack_keys(*keys) -> np.ndarray:
    """Pack each row of 64-bit keys into one byte string that NumPy can sort and search."""
    return np.column_stack(keys).view(f"S{8 * len(keys)}").ravel()


def _slot_keys(shape: dom.Shape, seed: dom.Shape) -> list[tuple[int, int]]:
    """Return two slot keys per node: that of its outermost article (possibly the node itself), and its own."""
    nodes, slots = {}, []
    for path, name in align(shape, seed).items():
        node = shape
        article = _WILDCARD
        slot = hash_key(name)
        if path:
            parent, article = nodes[path[:-1]]
            node = parent[1][path[-1]]
        if article == _WILDCARD and node[0].startswith("article."):
            article = slot
        nodes[path] = node, article
        slots.append((article, slot))
    return slots


def _assign_blocks_to_slots(
    shapes: pa.Array, entries: pa.Array, seeds: pa.Array
) -> pa.Array:
    """Assign each page's blocks to slots, caching the alignment per seed and shape."""
    alignments, assignments = {}, []
    for shape, page_entries, seed in zip(
        *map(python_strings, (shapes, entries, seeds.fill_null('["", []]')))
    ):
        if (slots := alignments.get((seed, shape))) is None:
            slots = alignments[seed, shape] = _slot_keys(
                json.loads(shape), json.loads(seed)
            )
        blocks = read_entries(page_entries)
        content_texts = [
            block.text for block in blocks if block.region != dom.FURNITURE
        ]
        assignments.append(
            (
                hash_key(str(content_texts)),
                [(*slots[block.node], block.text) for block in blocks],
            )
        )
    block_type = pa.struct(dict.fromkeys(_SLOT_VALUE_COLUMNS, pa.int64()))
    return pa.array(
        assignments, pa.struct({"content": pa.int64(), "blocks": pa.list_(block_type)})
    )


def _select_blocks(
    entries: pa.Array, templates: pa.Array, fixed_blocks: pa.Array
) -> pa.Array:
    indices = (
        lists.fill_null([]).to_numpy(zero_copy_only=False)
        for lists in (templates, fixed_blocks)
    )
    selections = []
    for blocks, template, fixed in zip(
        map(read_entries, python_strings(entries)), *indices
    ):
        candidates = _drop_template_blocks(
            blocks, set(template.tolist()), set(fixed.tolist())
        )
        selections.append(
            (
                [block.number for block in _select_main_blocks(candidates)],
                len(blocks) - len(candidates),
            )
        )
    return pa.array(
        selections,
        pa.struct({"numbers": pa.list_(pa.int32()), "n_template": pa.int32()}),
    )


def _drop_template_blocks(
    blocks: list[OutlineEntry], template: set[int], fixed: set[int]
) -> list[OutlineEntry]:
    """Drop template blocks. An article of mostly fixed text is one of many near-duplicates and is kept intact."""
    article = [
        (block.size, block.number in fixed)
        for block in blocks
        if block.region == dom.ARTICLE
    ]
    if 2 * sum(size for size, is_fixed in article if is_fixed) > sum(
        size for size, _ in article
    ):
        fixed = set()
    return [
        block
        for block in blocks
        if block.number not in (fixed if block.region == dom.ARTICLE else template)
    ]


def _select_main_blocks(candidates: list[OutlineEntry]) -> list[OutlineEntry]:
    """Select the top-ranked region's non-menu blocks in containers labelled like the one with the headline and body."""
    top_region = max([dom.UNMARKED, *(block.region for block in candidates)])
    blocks = [
        block
        for block in candidates
        if block.region == top_region
        and (top_region == dom.ARTICLE or not block.is_mostly_links)
    ]
    sizes = Counter()
    for block in blocks:
        sizes[block.container] += 0 if block.is_headline else block.size
    labels = {block.container: block.labels for block in blocks}
    headlines = [block.labels for block in blocks if block.is_headline]
    scope = (
        commonprefix([*headlines, labels[max(sizes, key=sizes.get)]])
        if headlines
        else []
    )
    return [block for block in blocks if block.labels[: len(scope)] == scope]
