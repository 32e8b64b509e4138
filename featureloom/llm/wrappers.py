"""Extract the main text of web pages by wrapper induction.

Pages on the same host share a template. Their trees are aligned by simple tree matching
(Yang, 1991) and merged into a *wrapper* tree. Text that is constant within a wrapper node belongs to
the template. Nodes whose text varies hold the content, unless they are link lists or the markup
identifies them as boilerplate, since rotating adverts and reader comments vary too.

Each page is parsed once into its text and a text-free *outline*. Outlines are deduplicated, and
constant lines are identified across all distinct pages of a host. Only the alignment runs on
size-bounded *cohorts*, so a skewed host with a third of all pages parallelizes as well as the rest.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.llm.frames import id_column, materialize_frame, text_column
from featureloom.llm.page_trees import (
    PROSE_TAGS,
    Block,
    Element,
    ElementSignature,
    Page,
)
from featureloom.llm.shipping import prepare_executors
from featureloom.llm.words import text_slices
from featureloom.operators.lookup import look_up
from featureloom.sources.datasets import repartition_small_scan

COHORT_BYTES = 1 << 20
_PAGE_OVERHEAD_BYTES = 1 << 10
_MIN_COHORT_PAGES = 16
_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"

# Text is constant if it appears under the same tag path in this fraction of a host's distinct pages.
# Removing it from the content requires more pages, since a few articles may share a paragraph.
_CONSTANT_FRACTION = 0.9
_MIN_PAGES_FOR_CONSTANT_CONTENT = 5

# A node with this fraction of its parent's varying text is the content; its siblings are excluded.
_DOMINANT_FRACTION = 0.7

# Lower threshold for a node whose title is inside an ``article`` or ``main`` element.
_DECLARED_CONTENT_RATIO = 0.5

# Above this count, siblings with the same label are treated as a list and merged into one node.
_MAX_LAYOUT_SIBLINGS = 6

# Maximum distinct labels per wrapper; other elements are matched by tag only. Otherwise, generated
# ids would create a node for every element of every page and make the alignment quadratic.
_MAX_LABELS = 512

# Line classes. Constant prose within the content is kept or dropped for a host as a whole.
_TEMPLATE, _CONSTANT_PROSE, _CONTENT = range(3)

_PARSED_SCHEMA = (
    "page_id long, url string, host string, weight long, "
    "text string, outline string, marks array<long>"
)
_CLASSIFIED_SCHEMA = "host string, digest binary, verdicts array<tinyint>, constant_chars long, chars long"


def extract_main_text(
    pages: DataFrame,
    *,
    cohort_bytes: int = COHORT_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row (``page_id``, ``url``, ``text``) per page, with one line per content block.

    Null or empty HTML yields empty text. Pages whose URL is null or has no host are grouped as one
    host. Null and duplicate ids are kept, and other columns are dropped. Duplicate pages count once
    in template detection; a host with a single page is classified from that page's markup alone.
    """
    prepare_executors()
    url = text_column(url_col)
    html = F.coalesce(text_column(html_col), F.lit(""))
    max_weight = F.lit(max(cohort_bytes // _MIN_COHORT_PAGES, 1))
    df = repartition_small_scan(pages).select(
        id_column(id_col).alias("page_id"),
        url.alias("url"),
        F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1)).alias(
            "host"
        ),
        F.least(F.octet_length(html) + _PAGE_OVERHEAD_BYTES, max_weight)
        .cast("long")
        .alias("weight"),
        html.alias("html"),
    )
    digest = F.unhex(F.md5(F.col("marks").cast("string")))
    parsed = materialize_frame(
        df.mapInArrow(_parse_pages, _PARSED_SCHEMA).withColumn("digest", digest)
    )
    by_digest = parsed.filter(F.size("marks") > 0).groupBy("host", "digest")
    distinct_pages = materialize_frame(
        by_digest.agg(*(F.min(c).alias(c) for c in ("weight", "outline", "marks")))
    )
    classified = materialize_frame(
        _classify_lines_by_host(distinct_pages, cohort_bytes)
    )

    df = look_up(
        parsed.drop("outline", "marks"),
        _build_line_masks(classified),
        ["host", "digest"],
        "left",
    )
    content_lines = F.filter(
        F.split("text", "\n"), lambda _, position: F.get("kept", position)
    )
    text = F.when(F.col("kept").isNull(), F.col("text")).otherwise(
        F.array_join(content_lines, "\n")
    )
    return df.select("page_id", "url", text.alias("text"))


class Line(NamedTuple):
    """A block without its text. ``mark`` is a hash of the text and its tag path."""

    element: Element
    mark: int
    chars: int
    link_chars: int


class PageOutline(NamedTuple):
    """The parts of a page needed for wrapper induction: its elements and candidate content lines."""

    elements: list[Element]
    lines: list[Line]

    @classmethod
    def of(cls, page: Page, blocks: list[Block]) -> PageOutline:
        """Build the outline of a page, with one line for each of the given blocks."""
        paths, lines = {None: ""}, []
        for element in page.elements:
            paths[element] = f"{paths[element.parent]}/{element.label.tag}"
        for element, text, link_chars in blocks:
            line_hash = blake2b(
                f"{paths[element]} {text}".encode(), digest_size=8
            ).digest()
            lines.append(
                Line(
                    element,
                    int.from_bytes(line_hash, signed=True),
                    len(text),
                    link_chars,
                )
            )
        return cls(page.elements, lines)

    @property
    def marks(self) -> tuple[int, ...]:
        """The line hashes. Pages with identical hashes are duplicates."""
        return tuple(line.mark for line in self.lines)

    def to_json(self) -> str:
        """Serialize the outline to JSON, excluding the line hashes."""
        indices = {element: index for index, element in enumerate(self.elements)}
        elements = [
            (indices.get(element.parent), *element.label) for element in self.elements
        ]
        lines = [
            (indices[line.element], line.chars, line.link_chars) for line in self.lines
        ]
        return json.dumps([elements, lines], separators=(",", ":"), default=sorted)

    @classmethod
    def from_json(cls, text: str, line_hashes: Sequence[int]) -> PageOutline:
        """Deserialize an outline from ``to_json`` output and its line hashes."""
        (nodes, lines), elements = json.loads(text), []
        for parent_index, tag, words, is_boilerplate in nodes:
            parent = None if parent_index is None else elements[parent_index]
            elements.append(
                Element(ElementSignature(tag, frozenset(words), is_boilerplate), parent)
            )
            if parent:
                parent.children.append(elements[-1])
        lines = [
            Line(elements[index], line_hash, *sizes)
            for (index, *sizes), line_hash in zip(lines, line_hashes)
        ]
        return cls(elements, lines)


class LayoutNode(NamedTuple):
    """A node of a page's text-free layout tree, in which repeated siblings are merged."""

    label: ElementSignature
    children: tuple[LayoutNode, ...]


@dataclass(eq=False)
class WrapperNode:
    """A node of a wrapper tree, with text statistics aggregated across pages."""

    label: ElementSignature
    parent: WrapperNode | None = None
    children: list[WrapperNode] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    varying_chars: int = 0
    """Like ``varying_titles``, this includes descendant nodes."""
    varying_titles: int = 0
    is_declared: bool = False
    """Whether this node or a descendant is an ``article`` or ``main`` with a varying title."""

    @property
    def is_link_list(self) -> bool:
        """Whether most of the node's own text is link text."""
        return 2 * self.link_chars > self.chars and self.label.tag != "h1"

    def absorb(
        self, layout: LayoutNode, tables: dict | None = None
    ) -> Iterator[WrapperNode]:
        """Align a layout, insert unmatched nodes, and yield each node's wrapper node in preorder."""
        tables = {} if tables is None else tables
        scores = _build_alignment_table(layout, self, tables)
        aligned_nodes = []
        row = len(layout.children)
        column = len(self.children)
        while row:
            if column and scores[row][column] == scores[row][column - 1]:
                column -= 1
                continue
            if scores[row][column] > scores[row - 1][column]:
                column -= 1
            else:
                self.children.insert(
                    column, WrapperNode(layout.children[row - 1].label, self)
                )
            aligned_nodes.append(self.children[column])
            row -= 1
        yield self
        for child, node in zip(layout.children, reversed(aligned_nodes)):
            yield from node.absorb(child, tables)


def matching_size(layout: LayoutNode, node: WrapperNode, tables: dict) -> int:
    """Return the simple tree matching score: the most node pairs that preserve order and ancestry."""
    left, right = layout.label, node.label
    if (
        left.tag != right.tag
        or left.words != right.words
        and left.words.isdisjoint(right.words)
    ):
        return 0
    return 1 + _build_alignment_table(layout, node, tables)[-1][-1]


def extract_host_texts(pages: Sequence[Page]) -> list[str]:
    """Induce a wrapper from all the pages of a host, and return the main text of each."""
    blocks = list(map(_get_candidate_blocks, pages))
    outlines = list(map(PageOutline.of, pages, blocks))
    distinct_pages = {outline.marks: outline for outline in outlines if outline.lines}
    hash_counts = Counter(chain.from_iterable(map(set, distinct_pages)))
    constant = {
        line_hash
        for line_hash, n in hash_counts.items()
        if n >= max(2, _CONSTANT_FRACTION * len(distinct_pages))
    }
    line_classes, constant_chars, chars = _classify_page_lines(
        list(distinct_pages.values()), constant, len(distinct_pages) == 1
    )

    is_mostly_constant = 2 * sum(constant_chars) > sum(chars)
    keep_prose = (
        is_mostly_constant or len(distinct_pages) < _MIN_PAGES_FOR_CONSTANT_CONTENT
    )
    min_class, line_classes = _CONSTANT_PROSE if keep_prose else _CONTENT, dict(
        zip(distinct_pages, line_classes)
    )
    return [
        "\n".join(
            b.text
            for b, c in zip(page_blocks, line_classes.get(outline.marks, ()))
            if c >= min_class
        )
        for page_blocks, outline in zip(blocks, outlines)
    ]


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["html"]):
            texts, outlines, line_hashes = [], [], []
            for page in map(Page, batch["html"][row_slice].to_pylist()):
                blocks = _get_candidate_blocks(page)
                outline = PageOutline.of(page, blocks)
                texts.append("\n".join(block.text for block in blocks))
                outlines.append(outline.to_json())
                line_hashes.append(outline.marks)
            parsed = batch[row_slice].drop_columns("html")
            parsed = parsed.append_column("text", pa.array(texts, pa.string()))
            parsed = parsed.append_column("outline", pa.array(outlines, pa.string()))
            yield parsed.append_column(
                "marks", pa.array(line_hashes, pa.list_(pa.int64()))
            )


def _classify_lines_by_host(distinct_pages: DataFrame, cohort_bytes: int) -> DataFrame:
    """Find each host's constant line hashes and replicate them to its cohorts to classify lines."""
    cohort_count = F.ceil(F.sum("weight") / cohort_bytes).alias("cohorts")
    host_stats = materialize_frame(
        distinct_pages.groupBy("host").agg(F.count("*").alias("pages"), cohort_count)
    )
    line_hashes = distinct_pages.select(
        "host", F.explode(F.array_distinct("marks")).alias("mark")
    )
    hash_counts = look_up(
        line_hashes.groupBy("host", "mark").count().filter("count > 1"),
        host_stats,
        ["host"],
    )
    cohort_ids = F.explode(F.sequence(F.lit(0), F.col("cohorts") - 1)).alias("cohort")
    constant = hash_counts.filter(F.col("count") >= _CONSTANT_FRACTION * F.col("pages"))
    constant = constant.select(F.col("host").alias("of_host"), cohort_ids, "mark")

    def classify_cohort(pages: pa.Table, template: pa.Table) -> pa.Table:
        pages = pages.sort_by("digest")
        outlines = map(
            PageOutline.from_json,
            pages["outline"].to_pylist(),
            pages["marks"].to_pylist(),
        )
        constant_hashes = set(template["mark"].to_pylist())
        is_single_page = pages["pages"].to_pylist() == [1]
        line_classes, constant_chars, chars = _classify_page_lines(
            list(outlines), constant_hashes, is_single_page
        )
        classified = pages.select(["host", "digest"])
        classified = classified.append_column(
            "verdicts", pa.array(line_classes, pa.list_(pa.int8()))
        )
        classified = classified.append_column(
            "constant_chars", pa.array(constant_chars, pa.int64())
        )
        return classified.append_column("chars", pa.array(chars, pa.int64()))

    cohort = F.pmod(F.xxhash64("digest"), F.col("cohorts"))
    cohort_pages = look_up(distinct_pages, host_stats, ["host"]).withColumn(
        "cohort", cohort
    )
    grouped = cohort_pages.groupBy("host", "cohort").cogroup(
        constant.groupBy("of_host", "cohort")
    )
    return grouped.applyInArrow(classify_cohort, _CLASSIFIED_SCHEMA)


def _build_line_masks(classified: DataFrame) -> DataFrame:
    """Materialize a boolean line mask, ``kept``, for each distinct page that has lines to drop."""
    # Mostly constant content indicates several versions of one article rather than a template.
    is_mostly_constant = 2 * F.sum("constant_chars") > F.sum("chars")
    keep_prose = is_mostly_constant | (F.count("*") < _MIN_PAGES_FOR_CONSTANT_CONTENT)
    min_class = F.when(keep_prose, _CONSTANT_PROSE).otherwise(_CONTENT).alias("least")
    pages = look_up(
        classified,
        materialize_frame(classified.groupBy("host").agg(min_class)),
        ["host"],
    )
    line_mask = F.transform(
        "verdicts", lambda line_class: line_class >= F.col("least")
    ).alias("kept")
    pages_to_mask = pages.filter(F.array_min("verdicts") < F.col("least"))
    return materialize_frame(pages_to_mask.select("host", "digest", line_mask))


def _classify_page_lines(
    pages: Sequence[PageOutline], constant: set[int], is_single_page: bool
) -> tuple[list[list[int]], list[int], list[int]]:
    """Align distinct pages; return per-page line classes and constant and total content lengths."""
    root = WrapperNode(ElementSignature("body"))
    alignments = {}
    aligned_lines = []
    labels = _build_label_mapping(pages)
    for page in pages:
        element_groups: list[list[Element]] = []
        layout = _merge_elements(page.elements[:1], labels, element_groups)
        if layout not in alignments:
            alignments[layout] = list(root.absorb(layout))
        node_by_element = {
            e: node
            for group, node in zip(element_groups, alignments[layout])
            for e in group
        }
        aligned_lines.append(
            [(node_by_element[line.element], line) for line in page.lines]
        )
    main_nodes, article_nodes = _find_content_nodes(
        root, list(chain.from_iterable(aligned_lines)), constant, is_single_page
    )

    line_classes, constant_chars, chars = [], [], []
    for lines in aligned_lines:
        has_main_content = any(
            node in main_nodes and line.mark not in constant for node, line in lines
        )
        content_nodes = main_nodes if has_main_content else main_nodes | article_nodes
        content_lines = [line for node, line in lines if node in content_nodes]
        line_classes.append(
            [
                _classify_line(node, line, content_nodes, constant)
                for node, line in lines
            ]
        )
        constant_chars.append(
            sum(line.chars for line in content_lines if line.mark in constant)
        )
        chars.append(sum(line.chars for line in content_lines))
    return line_classes, constant_chars, chars


def _classify_line(
    node: WrapperNode, line: Line, content_nodes: set[WrapperNode], constant: set[int]
) -> int:
    if node not in content_nodes:
        return _TEMPLATE
    if line.mark not in constant:
        return _CONTENT
    return _CONSTANT_PROSE if node.label.tag in PROSE_TAGS else _TEMPLATE


def _build_alignment_table(
    layout: LayoutNode, node: WrapperNode, tables: dict
) -> list[list[int]]:
    """Return the memoized table of maximum matching sizes for all prefixes of the two child lists."""
    if (id(layout), node) not in tables:
        scores = [[0] * (len(node.children) + 1)]
        for child in layout.children:
            prev_row, row = scores[-1], [0]
            for column, wrapper_child in enumerate(node.children):
                match_score = prev_row[column] + matching_size(
                    child, wrapper_child, tables
                )
                row.append(max(row[column], prev_row[column + 1], match_score))
            scores.append(row)
        tables[id(layout), node] = scores
    return tables[id(layout), node]


def _build_label_mapping(
    pages: Sequence[PageOutline],
) -> dict[ElementSignature, ElementSignature]:
    """Map the labels found on the most pages to themselves, and the rest to tag-only labels."""
    per_page = (
        dict.fromkeys(element.label for element in page.elements) for page in pages
    )
    ranked = enumerate(
        label for label, _ in Counter(chain.from_iterable(per_page)).most_common()
    )
    return {
        label: label if rank < _MAX_LABELS else ElementSignature(label.tag)
        for rank, label in ranked
    }


def _merge_elements(
    elements: list[Element],
    labels: dict[ElementSignature, ElementSignature],
    element_groups: list[list[Element]],
) -> LayoutNode:
    """Merge elements into one layout; append each node's elements to ``element_groups`` in preorder."""
    element_groups.append(elements)
    node_label = labels[elements[0].label]
    children = {
        child: labels[child.label] for element in elements for child in element.children
    }
    if not children:
        return LayoutNode(node_label, ())
    label_counts = Counter(children.values())
    groups: dict[ElementSignature | Element, list[Element]] = {}
    for child, label in children.items():
        is_repeating = (
            label.tag in PROSE_TAGS or label_counts[label] > _MAX_LAYOUT_SIBLINGS
        )
        groups.setdefault(
            label if is_repeating or len(elements) > 1 else child, []
        ).append(child)
    return LayoutNode(
        node_label,
        tuple(
            _merge_elements(group, labels, element_groups) for group in groups.values()
        ),
    )


def _get_candidate_blocks(page: Page) -> list[Block]:
    """Return the non-boilerplate blocks. A header in an ``article`` or ``main`` is not boilerplate.

    An element with the title and most of the text is a page container, regardless of its label.
    """
    chars, title_containers = Counter(), set()
    for block in page.blocks:
        chars[block.element] += len(block.text)
    for element in reversed(page.elements):
        chars[element.parent] += chars[element]
        if element in title_containers or element.label.tag in ("h1", "main"):
            title_containers.update((element, element.parent))

    boilerplate, declared_content = set(), set()
    for element in page.elements:
        tag, words, is_boilerplate = element.label
        is_boilerplate |= (
            tag == "header" or "header" in words
        ) and element.parent not in declared_content
        is_page_container = (
            element in title_containers and 2 * chars[element] > chars[None]
        )
        if element.parent in boilerplate or is_boilerplate and not is_page_container:
            boilerplate.add(element)
        elif element.parent in declared_content or tag in ("article", "main"):
            declared_content.add(element)
    return [block for block in page.blocks if block.element not in boilerplate]


def _find_content_nodes(
    root: WrapperNode,
    lines: list[tuple[WrapperNode, Line]],
    constant: set[int],
    is_single_page: bool,
) -> tuple[set[WrapperNode], set[WrapperNode]]:
    """Return the content nodes, and all article nodes as a fallback for pages with no content there.

    The content is the subtree of the deepest node that dominates the varying text. Overlapping
    articles are included in full. Others are dropped as teasers only if the content has a title.
    """
    for node, line in lines:
        node.chars += line.chars
        node.link_chars += line.link_chars
    for node, line in lines:
        if line.mark not in constant and not node.is_link_list:
            node.varying_chars += line.chars
            node.varying_titles += node.label.tag == "h1"
    nodes = [root]
    for node in nodes:
        nodes += node.children
    for node in reversed(nodes[1:]):
        node.is_declared |= (
            node.label.tag in ("article", "main") and node.varying_titles > 0
        )
        node.parent.is_declared |= node.is_declared
        node.parent.varying_chars += node.varying_chars
        node.parent.varying_titles += node.varying_titles

    # On a single-page host, template text also counts as varying, so trust markup over text length.
    declared_share = (
        0 if is_single_page and root.varying_titles == 1 else _DECLARED_CONTENT_RATIO
    )
    content_root = root
    for node in nodes:
        share = declared_share if node.is_declared else _DOMINANT_FRACTION
        if node.parent is content_root and _contains_main_content(node, share):
            content_root = node
    subtree, article_by_node = {content_root}, {}
    for node in nodes:
        if node.parent in subtree:
            subtree.add(node)
        if node.parent in article_by_node or node.label.tag == "article":
            article_by_node[node] = article_by_node.get(node.parent, node)
    overlapping = {article_by_node.get(node) for node in subtree}
    article_nodes = {
        n
        for n in article_by_node
        if not n.is_link_list or n.label.tag in PROSE_TAGS - {"li"}
    }
    content_nodes = {
        n
        for n in article_nodes
        if article_by_node[n] in overlapping or not content_root.varying_titles
    }
    return (
        content_nodes | {node for node in subtree if not node.is_link_list},
        article_nodes,
    )


def _contains_main_content(node: WrapperNode, share: float) -> bool:
    """Check that a node dominates its parent's varying text, with no sibling title or varying prose."""
    siblings = node.parent.children
    return (
        node.varying_chars > share * node.parent.varying_chars
        and node.varying_titles == node.parent.varying_titles
        and not any(
            sibling.varying_chars and sibling.label.tag == "p" for sibling in siblings
        )
    )
