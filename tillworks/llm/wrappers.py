"""Wrapper induction: learn a template from one host's pages and use it to extract their main text.

Every page is aligned with the most common page shape, which assigns each of its nodes to a *slot*. Text
that appears in a slot on nearly all pages is template text. Text that varies is content, unless it is marked
up as boilerplate or consists of links, since ads, comments and menus can also vary between pages. The
article is the smallest region whose slots hold most of the host's content.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from tillworks.llm.page_tree import (
    ARTICLE,
    FURNITURE,
    HEADING_TAGS,
    MAIN,
    SUSPECT,
    TEXT_TAG,
    Node,
)
from tillworks.llm.tree_matching import ShapeRegistry

# Minimum (count, fraction) of a slot's pages that must contain a text for it to count as template. The
# thresholds are higher inside an explicitly marked article, since authors repeat themselves.
_TEMPLATE_THRESHOLDS = (2, 0.6)
_TEMPLATE_THRESHOLDS_IN_ARTICLE = (5, 0.9)
_DOMINANT_SHARE = 2 / 3
_PROSE_TAGS = HEADING_TAGS | {"p", TEXT_TAG}


@dataclass(eq=False)
class _TemplateSlot:
    """A position in the host's page template, with statistics on the text found there."""

    inner: defaultdict[int | str, _TemplateSlot] = field(
        default_factory=lambda: defaultdict(_TemplateSlot)
    )
    pages: set[int] = field(default_factory=set)
    pages_by_text: defaultdict[str, set[int]] = field(
        default_factory=lambda: defaultdict(set)
    )
    content_length: int = 0
    uses: int = 0

    def is_constant(self, text: str, in_article: bool) -> bool:
        min_pages, min_fraction = (
            _TEMPLATE_THRESHOLDS_IN_ARTICLE if in_article else _TEMPLATE_THRESHOLDS
        )
        return len(self.pages_by_text[text]) >= max(
            min_pages, min_fraction * len(self.pages)
        )

    @property
    def usual_content(self) -> float:
        return self.content_length / max(self.uses, 1)


class _PageNode:
    """A page's DOM node, annotated with its shape and template slot."""

    __slots__ = (
        "node",
        "children",
        "shape",
        "slot",
        "holds_title",
        "holds_article",
        "is_furniture",
        "content",
    )

    def __init__(self, node: Node, shapes: ShapeRegistry):
        self.node = node
        self.children = [_PageNode(child, shapes) for child in node.children]
        self.shape = shapes.number(node.label, [child.shape for child in self.children])
        non_boilerplate = [child for child in self.children if not child.is_furniture]
        self.holds_title = (
            node.role == MAIN
            or node.tag == "h1"
            or any(child.holds_title for child in non_boilerplate)
        )
        self.holds_article = node.role in (ARTICLE, MAIN) or any(
            child.holds_article for child in non_boilerplate
        )
        encloses_article = self.holds_title and (
            self.holds_article or node.tag in ("article", "form")
        )
        self.is_furniture = (
            node.role == FURNITURE or node.role == SUSPECT and not encloses_article
        )
        self.slot: _TemplateSlot | None = None
        self.content = 0

    def walk(self) -> Iterator[_PageNode]:
        stack = [self]
        while stack:
            yield (subtree := stack.pop())
            stack += reversed(subtree.children)


def extract_article_texts(trees: Sequence[Node]) -> list[str]:
    """Extract each page's main text, one line per block, using a wrapper induced from these pages.

    If none of a page's text varies, the other pages are duplicates that add no signal, so it is processed alone.
    """
    shapes = ShapeRegistry()
    root_slot = _TemplateSlot()
    pages = [_PageNode(tree, shapes) for tree in trees]
    template_shape = Counter(page.shape for page in pages).most_common(1)[0][0]
    dedup_ids: dict[tuple[str, ...], int] = {}
    for page in pages:
        _align_subtree(
            page,
            template_shape,
            root_slot,
            dedup_ids.setdefault(_get_dedup_key(page), len(dedup_ids)),
            shapes,
        )
    for page in pages:
        _count_content_chars(page, in_article=False)
    texts = []
    for page in pages:
        blocks = (
            subtree.node.text
            for root in _find_article_nodes(page)
            for subtree in root.walk()
            if subtree.content and subtree.node.text
        )
        texts.append(
            "\n".join(blocks)
            if page.content or len(pages) == 1
            else extract_article_texts([page.node])[0]
        )
    return texts


def _get_dedup_key(page: _PageNode) -> tuple[str, ...]:
    """Return the page's deduplication key: the title of a marked article, falling back to the full text."""
    articles = (
        subtree
        for subtree in page.walk()
        if subtree.node.role == ARTICLE and subtree.holds_title
    )
    titles = (
        subtree
        for article in articles
        for subtree in article.walk()
        if subtree.node.tag == "h1"
    )
    return tuple(subtree.node.text for subtree in next(titles, page).walk())


def _align_subtree(
    subtree: _PageNode,
    template_shape: int | None,
    slot: _TemplateSlot,
    dedup_id: int,
    shapes: ShapeRegistry,
) -> None:
    """Assign template slots to a subtree. Unmatched children are treated as optional and keyed by label."""
    subtree.slot = slot
    if subtree.node.text:
        slot.pages.add(dedup_id)
        slot.pages_by_text[subtree.node.text].add(dedup_id)
        return
    alignment = (
        {} if template_shape is None else shapes.match(subtree.shape, template_shape)[1]
    )
    for index, (_, siblings) in enumerate(
        groupby(subtree.children, key=lambda child: child.shape)
    ):
        child_template = (
            shapes.children(template_shape)[alignment[index]]
            if index in alignment
            else None
        )
        for child in siblings:
            _align_subtree(
                child,
                child_template,
                slot.inner[alignment.get(index, child.node.label)],
                dedup_id,
                shapes,
            )


def _count_content_chars(
    subtree: _PageNode, in_article: bool, in_prose: bool = False
) -> int:
    """Count a subtree's content characters, updating both the page's nodes and the host's slot totals."""
    node = subtree.node
    if subtree.is_furniture:
        return 0
    if node.text:
        is_menu = node.linked and not (in_article or in_prose)
        subtree.content = (
            0
            if is_menu or subtree.slot.is_constant(node.text, in_article)
            else len(node.text)
        )
    else:
        in_article, in_prose = in_article or node.role == ARTICLE, node.tag in (
            "h1",
            "p",
        )
        subtree.content = sum(
            [
                _count_content_chars(child, in_article, in_prose)
                for child in subtree.children
            ]
        )
    subtree.slot.content_length += subtree.content
    subtree.slot.uses += 1
    return subtree.content


def _find_article_nodes(subtree: _PageNode) -> list[_PageNode]:
    """Find the article by descending while one child is marked as it, or its slot holds most content on average."""
    while subtree.node.role != ARTICLE:
        content_children = [child for child in subtree.children if child.content]
        article_children = [child for child in content_children if child.holds_article]
        candidates = article_children or content_children
        if (
            not candidates
            or not article_children
            and any(child.node.tag in _PROSE_TAGS for child in content_children)
        ):
            break
        best = max(candidates, key=lambda child: child.slot.usual_content)
        if best.slot.usual_content < _DOMINANT_SHARE * sum(
            child.slot.usual_content for child in candidates
        ):
            return candidates
        preceding = content_children[: content_children.index(best)]
        if not best.holds_title and (
            title_nodes := [child for child in preceding if child.holds_title]
        ):
            return preceding[preceding.index(title_nodes[-1]) :] + _find_article_nodes(
                best
            )
        subtree = best
    return [subtree]
