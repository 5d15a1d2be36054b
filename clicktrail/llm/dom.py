"""Parse possibly malformed HTML into a tree of block elements and the text blocks they contain."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import count, groupby

# A node's label and the shapes of its children. Consecutive children with the same shape are collapsed into one.
Shape = tuple[str, tuple]

# Region types inferred from the markup, from least to most likely to be main content. FURNITURE means boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# Elements nested deeper than this are flattened, much as in browsers.
MAX_DEPTH = 100

# Elements that delimit a text block, the subset that divides a page into sections, and elements without content.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
CONTAINER_TAGS = frozenset("article div main section td".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The open elements that each start tag implicitly closes. Every block element also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar sponsor sponsored subscribe""".split()
)
# A class with one of these words describes the layout around the element, as in "has-sidebar".
LAYOUT_WORDS = frozenset("has no with without layout category tag".split())
# A header with one of these words in its class belongs to the main content.
ARTICLE_WORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""<(?: (script|style|title|textarea|noscript|iframe) (?![^\s>]) [^>]*+ (?<!/)> .*? (?:</\1\b[^>]*+>?|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)
           | !-- (?:-?>|.*?(?:--!?>|\Z))
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile("[a-z]+")
# Page-specific numeric ids, as in "post-1234", are stripped from labels.
_NUMERIC_ID = re.compile(r"[-_]\d+|\d{3,}")


@dataclass(slots=True)
class Node:
    """A block element. ``path`` holds the child indices from the root to its position in the page's shape.

    ``containers`` holds the label and serial number of each enclosing container, including the node itself if it
    is one. An article counts as a single container.
    """

    tag: str
    label: str
    containers: tuple[tuple[str, int], ...] = ()
    children: list = field(default_factory=list)
    path: tuple[int, ...] = ()
    shape: Shape = ("", ())


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with HTML entities decoded and whitespace collapsed."""

    text: str
    node: Node
    region: int
    is_mostly_links: bool


def parse(page: str) -> tuple[Shape, list[Block]]:
    """Return a page's shape and its text blocks in document order, skipping scripts, styles, titles and comments."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(page)
    builder.text(parts[0])
    for closing_slash, tag, raw_attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), raw_attributes)
        if text:
            builder.text(text)
    builder.end_block()
    _set_shapes(builder.root)
    _set_paths(builder.root)
    return builder.root.shape, builder.blocks


class _TreeBuilder:
    """Builds the tree using a stack of open elements, each stored as (tag, nearest block node, region)."""

    def __init__(self):
        self.root = Node("", "")
        self.blocks: list[Block] = []
        self._open = [("", self.root, UNMARKED)]
        self._open_tags = Counter()
        self._block_regions = [UNMARKED]
        self._pieces: list[str] = []
        self._linked = 0
        self._serials = count()

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in ("br", "hr"):
            self.text(" ")
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (raw_attributes.endswith("/") and tag == "svg")
        ):
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, "").split():
                self.end(open_tag)
        _, node, parent_region = self._open[-1]
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes.lower())
        }
        region = _classify_region(tag, attributes, parent_region)
        if tag in BLOCK_TAGS:
            self._block_regions.append(region)
            if len(self._block_regions) <= MAX_DEPTH:
                node = self._add_node(
                    node, tag, attributes, in_article=parent_region == ARTICLE
                )
        self._open.append((tag, node, region))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close an element and all its open descendants. An inline end tag never closes a block element."""
        if tag in BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag] and (
            tag in BLOCK_TAGS or self._open[-1][0] not in BLOCK_TAGS
        ):
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self._block_regions.pop()
            if closed_tag == tag:
                break

    def text(self, text: str) -> None:
        """Append text to the current block, unless it is inside inline boilerplate such as a button."""
        if self._open[-1][2] != FURNITURE or self._block_regions[-1] == FURNITURE:
            self._pieces.append(html.unescape(text))
            self._linked += len(self._pieces[-1].strip()) if self._open_tags["a"] else 0

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                is_mostly_links = 2 * self._linked > len(text)
                self.blocks.append(
                    Block(
                        text,
                        self._open[-1][1],
                        self._block_regions[-1],
                        is_mostly_links,
                    )
                )
            self._pieces, self._linked = [], 0

    def _add_node(
        self, parent: Node, tag: str, attributes: dict[str, str], in_article: bool
    ) -> Node:
        label = ".".join(
            [
                tag,
                _NUMERIC_ID.sub(
                    "",
                    attributes.get("class", attributes.get("id", "")).partition(" ")[0],
                ),
            ]
        )
        new_containers = (
            ((label, next(self._serials)),)
            if tag in CONTAINER_TAGS and not in_article
            else ()
        )
        parent.children.append(Node(tag, label, parent.containers + new_containers))
        return parent.children[-1]


def _classify_region(tag: str, attributes: dict[str, str], parent_region: int) -> int:
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_region, MAIN)
    if parent_region == FURNITURE or tag in BOILERPLATE_TAGS:
        return FURNITURE
    words = {tag}
    if attributes:
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            return FURNITURE
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        ).split()
        words.update(
            *(
                name_words
                for name_words in map(_WORD.findall, names)
                if LAYOUT_WORDS.isdisjoint(name_words)
            )
        )
    # An article header contains the article's title, whereas a page header contains the site's.
    is_page_header = (
        "header" in words
        and parent_region == UNMARKED
        and ARTICLE_WORDS.isdisjoint(words)
    )
    if is_page_header or not BOILERPLATE_WORDS.isdisjoint(words):
        return FURNITURE
    return ARTICLE if tag == "article" else parent_region


def _set_shapes(node: Node) -> Shape:
    node.shape = node.label, tuple(
        shape for shape, _ in groupby(map(_set_shapes, node.children))
    )
    return node.shape


def _set_paths(node: Node) -> None:
    for index, (_, siblings) in enumerate(
        groupby(node.children, lambda child: child.shape)
    ):
        for child in siblings:
            child.path = (*node.path, index)
            _set_paths(child)
