"""Extract the main text of web pages using wrapper induction.

Each host's pages are partitioned into cohorts of bounded size, so even very large hosts are distributed
across the cluster. Within a cohort, each page tree is aligned with a shared tree, the wrapper, using
simple tree matching (Yang, 1991), and unmatched nodes are added to the wrapper. A wrapper slot whose text
repeats across pages is classified as template. The slot with the most distinct text locates the article,
and the non-template slots around it are classified as content.

Ads and comments also vary between pages, and a single-page host has nothing to compare against, so
elements marked up as menus, ads or comments are always excluded.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.corpus import unicode_text
from cartlens.llm.page_trees import (
    CONTENT,
    DOUBTFUL,
    GROUPING_TAGS,
    HEADER,
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Node,
    Shape,
    parse_page,
)
from cartlens.llm.tasks import Batches, column_values, map_batches
from cartlens.sources.files import ScratchDir

# A slot is classified as template if the page-specific fraction of its distinct text is below this ratio.
_MIN_UNIQUE_TEXT_RATIO = 0.25
# Below this page count, all articles may share a line by chance, so article markup takes precedence.
_MIN_CONSTANT_PAGES = 5
_MAX_LINK_DENSITY = 0.7
# Weight multiplier, applied once per signal: article markup, following a title, sharing the title's container.
_ARTICLE_BONUS = 4
_MAX_TITLE_DISTANCE = 4
_TEXT_TAGS = PROSE_TAGS | GROUPING_TAGS


class Slot:
    """A wrapper tree node that accumulates text statistics from the page nodes aligned with it."""

    def __init__(self, label: tuple) -> None:
        self.label, self.shape = label, Shape(label)
        self.children: list[Slot] = []
        self.pages_with: Counter[str] = Counter()
        self.pages = self.blocks = self.chars = self.link_chars = 0
        self.repeats = False

    def absorb(self, node: Node) -> None:
        """Merge a page node and its subtree into this slot, creating slots for unmatched nodes."""
        node.slot = self
        self.repeats |= node.elements > 1
        if node.blocks:
            self.pages += 1
            self.blocks += len(node.blocks)
            self.pages_with.update({block.text for block in node.blocks})
            self.chars += sum(len(block.text) for block in node.blocks)
            self.link_chars += sum(block.link_chars for block in node.blocks)
        matches = match_children(node, self)[1]
        next_index = 0
        for child in node.children:
            if child not in matches:
                self.children.insert(
                    next_index, matches.setdefault(child, Slot(child.label))
                )
            next_index = self.children.index(matches[child], next_index) + 1
            matches[child].absorb(child)
        if node.children:
            self.shape = Shape(
                self.label, tuple(child.shape for child in self.children)
            )

    @cached_property
    def distinct_chars(self) -> int:
        """The total length of the slot's texts, deduplicated across pages."""
        return sum(map(len, self.pages_with))

    @cached_property
    def is_template(self) -> bool:
        """Whether the slot's text is identical on all pages or drawn from a small set of values."""
        unique_chars = sum(
            len(text)
            for text, count in self.pages_with.items()
            if count < min(self.pages, 3)
        )
        return (
            self.pages > 1
            and unique_chars < _MIN_UNIQUE_TEXT_RATIO * self.distinct_chars
        )

    @cached_property
    def constant_lines(self) -> set[str]:
        """The lines shared by every page. Empty if they make up most of the text, which indicates near-duplicates."""
        lines = {
            text for text, count in self.pages_with.items() if count == self.pages > 1
        }
        return lines if 2 * self.pages * sum(map(len, lines)) < self.chars else set()

    @property
    def link_share(self) -> float:
        """The link density: the fraction of the slot's text that is inside links."""
        return self.link_chars / self.chars


@lru_cache(maxsize=100_000)
def _match_shapes(
    left: tuple[Shape, ...], right: tuple[Shape, ...]
) -> tuple[int, list[tuple[int, int]]]:
    """Return the size and index pairs of the maximum matching between two sequences of subtrees.

    Results are cached because menus and tables repeat a few shapes many times.
    """
    scores = [[0] * (len(right) + 1)]
    for label, children in left:
        prev_row, row = scores[-1], [0]
        for col, other in enumerate(right):
            match_score = (
                prev_row[col] + 1 + _match_shapes(children, other.children)[0]
                if label == other.label
                else 0
            )
            row.append(max(match_score, row[-1], prev_row[col + 1]))
        scores.append(row)

    pairs, row, col = [], len(left), len(right)
    while scores[row][col]:
        if scores[row][col] == scores[row][col - 1]:
            col -= 1
        elif scores[row][col] == scores[row - 1][col]:
            row -= 1
        else:
            row, col = row - 1, col - 1
            pairs.append((row, col))
    return scores[-1][-1], pairs


def match_children(node: Node, slot: Slot) -> tuple[int, dict[Node, Slot]]:
    """Align the descendants of two roots using simple tree matching, preserving labels, depth and order.

    Returns the size of the maximum matching and a mapping from child nodes to their matched slots.
    """
    size, pairs = _match_shapes(node.shape.children, slot.shape.children)
    return size, {node.children[row]: slot.children[col] for row, col in pairs}


def _count_chars(nodes: Iterable[Node]) -> int:
    return sum(len(block.text) for node in nodes for block in node.blocks)


def _is_content_paragraph(node: Node) -> bool:
    return (
        node.tag == "p"
        and bool(node.blocks)
        and all(ancestor.role == CONTENT for ancestor in node.ancestors())
    )


def _wraps_article(node: Node, page: Node) -> bool:
    """Return whether an element contains the article despite its role, e.g. a form around the whole page."""
    descendants = node.descendants()
    tags = {descendant.tag for descendant in descendants}
    if "main" in tags:
        return True
    title_tags = {"h1", "h2", "article"} if node.role == DOUBTFUL else {"h1"}
    if (
        "p" not in tags
        or not title_tags & tags
        or 2 * _count_chars(descendants) <= _count_chars(page.descendants())
    ):
        return False
    return "h1" in tags or not any(map(_is_content_paragraph, page.descendants()))


def _find_readable_nodes(page: Node) -> list[Node]:
    """Return the nodes that have text and are not marked up as boilerplate. Within headers, keep only headings."""
    queue, candidates = [page], []
    for node in queue:
        if node.role == CONTENT or _wraps_article(node, page):
            queue += node.children
            candidates.append(node)
        elif node.role == HEADER:
            candidates += [
                descendant
                for descendant in node.descendants()
                if descendant.tag in HEADING_TAGS
            ]
    return [node for node in candidates if node.blocks]


def _is_article_title(node: Node) -> bool:
    """Return whether a node is the article's ``h1`` rather than the site name.

    Site names repeat across pages or, if there is only one page, appear in the page header.
    """
    if node.tag != "h1" or node.slot.is_template:
        return False
    ancestors = list(node.ancestors())
    return (
        node.slot.pages > 1
        or all(ancestor.role != HEADER for ancestor in ancestors)
        or _has_article_markup(ancestors)
    )


def _has_article_markup(ancestors: Iterable[Node]) -> bool:
    return any(ancestor.tag in ("article", "main") for ancestor in ancestors)


def _article_weights(readable_nodes: Sequence[Node]) -> Iterator[tuple[Node, float]]:
    """Yield each node with its weight as an article candidate.

    Distinct text increases the weight. Repeated containers suggest a comment list and reduce it.
    """
    title = min(
        filter(_is_article_title, readable_nodes),
        key=lambda node: node.blocks[0].place,
        default=None,
    )
    for node in readable_nodes:
        ancestors = list(node.ancestors())
        signals = _has_article_markup(ancestors)
        if title:
            signals += (
                0 <= node.blocks[0].place - title.blocks[0].place <= _MAX_TITLE_DISTANCE
            ) + (title.parent in ancestors)
        max_repeats = max(
            ancestor.elements if ancestor.tag not in _TEXT_TAGS else 1
            for ancestor in ancestors
        )
        weight = (
            node.slot.distinct_chars
            * (1 - node.slot.link_share)
            / math.sqrt(max_repeats)
        )
        yield node, weight * _ARTICLE_BONUS**signals


def _find_article_subtrees(main: Node) -> list[Node]:
    """Return the subtrees that make up the article around its main node."""
    ancestors = list(main.ancestors())
    container = next(
        node
        for node in ancestors
        if node.tag not in _TEXT_TAGS and not node.slot.repeats
    )
    root = next((node for node in ancestors if node.tag == "article"), container)
    if (
        root.parent
        and main.slot.blocks == main.slot.pages
        and _count_chars(root.descendants()) == _count_chars([main])
    ):
        # The container has only one paragraph, so look for the rest in its siblings.
        same_shape = [node for node in root.parent.children if node.shape == root.shape]
        return same_shape + [
            node
            for node in root.parent.children
            if len(same_shape) > 1 and node.tag in _TEXT_TAGS
        ]
    return [root]


def _non_template_blocks(node: Node) -> list[Block]:
    if node.slot.pages < _MIN_CONSTANT_PAGES and _has_article_markup(node.ancestors()):
        return node.blocks
    return [
        block for block in node.blocks if block.text not in node.slot.constant_lines
    ]


def _build_main_text(
    readable_nodes: Sequence[Node], weights: dict[Node, float], article_slot: Slot
) -> str:
    candidates = (
        node
        for node in readable_nodes
        if node.slot is article_slot or not node.slot.is_template
    )
    main = max(filter(weights.get, candidates), key=weights.get, default=None)
    if not main:
        return ""
    subtrees = _find_article_subtrees(main)
    main_ancestors = set(main.ancestors())
    article_nodes = {node for subtree in subtrees for node in subtree.descendants()}
    main_end = (_non_template_blocks(main) or main.blocks)[-1].place

    def is_content(node: Node) -> bool:
        if node not in article_nodes:
            return _is_article_title(node) and not any(
                article_node.tag == "h1" for article_node in article_nodes
            )
        # If the article itself repeats, the pages are duplicates and repetition does not imply boilerplate.
        if node.slot.is_template and not main.slot.is_template:
            return (
                node.tag == "h1"
                and node.slot.pages < 3
                and subtrees[0].parent is not None
            )
        in_repeated_div = any(
            a.tag == "div" and a.slot.repeats
            for a in set(node.ancestors()) - main_ancestors
        )
        if in_repeated_div and node.blocks[0].place > main_end:
            return False
        return (
            node is main
            or node.tag in HEADING_TAGS
            or node.slot.link_share <= _MAX_LINK_DENSITY
        )

    blocks = sorted(
        block
        for node in filter(is_content, readable_nodes)
        for block in _non_template_blocks(node)
    )
    return "\n".join(block.text for block in blocks)


def extract_cohort(htmls: Sequence[str]) -> list[str]:
    """Induce one wrapper from the deduplicated pages and return the main text of each input page."""
    pages = {html: parse_page(html) for html in dict.fromkeys(htmls)}
    wrapper = Slot(())
    for page in pages.values():
        wrapper.absorb(page)
    _match_shapes.cache_clear()
    readable_nodes = {html: _find_readable_nodes(page) for html, page in pages.items()}
    weights = {
        node: weight
        for nodes in readable_nodes.values()
        for node, weight in _article_weights(nodes)
    }
    article_slot = max(weights, key=weights.get).slot if weights else wrapper
    texts = {
        html: _build_main_text(nodes, weights, article_slot)
        for html, nodes in readable_nodes.items()
    }
    return [texts[html] for html in htmls]


def _extract_batches(batches: Batches, max_pages: int) -> Batches:
    slices = (
        batch.slice(start, max_pages)
        for batch in batches
        for start in range(0, batch.num_rows, max_pages)
    )
    for _cohort, rows in groupby(
        column_values(slices, "cohort", "page_id", "url", "html"), itemgetter(0)
    ):
        while pages := list(islice(rows, max_pages)):
            _cohorts, ids, urls, htmls = zip(*pages)
            columns = [
                pa.array(ids, pa.int64()),
                pa.array(urls, pa.string()),
                pa.array(extract_cohort(htmls)),
            ]
            yield pa.record_batch(columns, ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each row of ``pages``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines in document order; ``<br>`` ends a block. Pages are never truncated, and every
    page contributes to wrapper induction for its cohort of about ``cohort_pages`` pages.

    The text is empty if ``html`` is null, empty or has no article. A page whose ``url`` is null or has
    no host is processed on its own. Duplicate rows each get a result but count once during induction,
    and null IDs are passed through. Ties between slots of equal weight go to the outermost, then the first.
    """
    host = F.regexp_extract(
        F.lower(unicode_text("url")),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)",
        1,
    )
    pages_with_host = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        unicode_text("html"),
    ).withColumn("host", host)
    # List only hosts that need multiple cohorts. Stage the result so Spark can decide whether to broadcast it.
    large_hosts = (
        pages_with_host.groupBy("host")
        .count()
        .filter((F.col("count") > cohort_pages) & (F.col("host") != ""))
    )
    cohort_counts = ScratchDir(pages.sparkSession, "hosts").stage(
        large_hosts.select(
            "host", F.ceil(F.col("count") / cohort_pages).alias("cohorts")
        )
    )
    salt = F.when(F.col("host") == "", F.xxhash64("html")).otherwise(
        F.pmod(F.xxhash64("page_id", "html"), "cohorts")
    )
    partitioned_pages = (
        pages_with_host.join(cohort_counts, "host", "left")
        .select(F.xxhash64("host", salt).alias("cohort"), "page_id", "url", "html")
        .repartition("cohort")
        .sortWithinPartitions("cohort", "page_id", F.xxhash64("html"))
    )
    texts = map_batches(
        partitioned_pages,
        _extract_batches,
        "page_id long, url string, text string",
        4 * cohort_pages,
    )
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
