"""Parse HTML into a tree of block elements, with the visible text in the leaves."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

TEXT_TAG = "#text"
# Element roles inferred from the markup. FURNITURE is boilerplate, as is SUSPECT unless it contains the article.
PLAIN, ARTICLE, MAIN, FURNITURE, SUSPECT = range(5)

# Standard HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_TRANSPARENT_TAGS = frozenset("html head body".split())
# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Keywords commonly found in the class or id of non-article elements.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Matches a comment, tag or declaration. As in the HTML standard, unterminated markup runs to the end of
# the page, so the search never needs to backtrack.
_MARKUP = re.compile(
    r"""<(?:!(?=--).*?(?:-->|\Z)
          |(?P<ends>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?
          |[!?/][^>]*>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Cap the nesting depth, as browsers do. Text beyond the limit is attached to the deepest node.
_MAX_DEPTH = 100


class Node(NamedTuple):
    """An element labelled by its tag and first class, or a ``text`` block with ``linked`` set if it is mostly links."""

    label: str
    role: int
    children: list[Node]
    text: str = ""
    linked: bool = False

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]


class _OpenElement(NamedTuple):
    """An entry on the open element stack: the node that receives its text and the state its children inherit."""

    tag: str
    node: Node
    depth: int = 0
    unseen: bool = False
    in_link: bool = False
    in_article: bool = False


def parse_page(html: str) -> Node:
    """Parse arbitrary text as HTML in linear time. Missing end tags are inferred and unmatched ones are ignored."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        is_self_closing = tag in _SKIPPED_TAGS and markup["attributes"].endswith("/")
        if markup["ends"]:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not is_self_closing:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag and not is_self_closing:
            builder.start(tag, markup["attributes"])
    builder.add_text(html[position:])
    builder.end_block()
    return builder.root


class _TreeBuilder:
    def __init__(self):
        self.root = Node("body", PLAIN, [])
        self._open = [_OpenElement("", self.root)]
        self._open_tags = Counter()
        self._pieces, self._linked_length = [], 0

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _TRANSPARENT_TAGS:
            return
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].unseen:
                self.end_block()
            return
        self._imply_ends(tag)
        attributes = {
            name.lower(): value.strip("\"' ")
            for name, value in _ATTRIBUTE.findall(attribute_text)
        }
        parent = self._open[-1]
        role = _classify_element(tag, attributes, parent.in_article)
        is_hidden = "hidden" in attributes or bool(
            _HIDING_STYLE.search(attributes.get("style", ""))
        )
        is_inline_boilerplate = tag not in _BLOCK_TAGS and role == FURNITURE
        is_skipped = (
            parent.unseen or tag in _SKIPPED_TAGS or is_hidden or is_inline_boilerplate
        )
        node, depth = parent.node, parent.depth
        if tag in _BLOCK_TAGS and not is_skipped:
            self.end_block()
            if depth < _MAX_DEPTH:
                words = _NAME_WORD.findall(
                    (attributes.get("class") or attributes.get("id", "")).partition(
                        " "
                    )[0]
                )
                node = Node(".".join([tag, *words]), role, [])
                depth = depth + 1
                parent.node.children.append(node)
        in_link = parent.in_link or tag == "a" and "href" in attributes
        self._open.append(
            _OpenElement(
                tag,
                node,
                depth,
                is_skipped,
                in_link,
                parent.in_article or role in (ARTICLE, MAIN),
            )
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        if (
            tag not in _BLOCK_TAGS
            and tag not in _SKIPPED_TAGS
            and not self._nearest({tag}, _BLOCK_TAGS)
        ):
            return
        while True:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].unseen:
            self._pieces.append(unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)))
            if self._open[-1].in_link:
                self._linked_length += len(self._pieces[-1].strip())

    def _imply_ends(self, tag: str) -> None:
        if (
            tag in _BLOCK_TAGS
            and self._open_tags["p"]
            and self._nearest({"p"}, _SKIPPED_TAGS)
        ):
            self.end("p")
        if tag in _IMPLIED_END_TAGS and (
            tag_to_close := self._nearest(*_IMPLIED_END_TAGS[tag])
        ):
            self.end(tag_to_close)

    def _nearest(self, target_tags: set[str], boundary_tags: set[str]) -> str | None:
        for element in self._open[:-_MAX_DEPTH:-1]:
            if element.tag in target_tags:
                return element.tag
            if element.tag in boundary_tags:
                break
        return None

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._open[-1].node.children.append(
                Node(TEXT_TAG, PLAIN, [], text, 2 * self._linked_length > len(text))
            )
        self._pieces, self._linked_length = [], 0


def _classify_element(tag: str, attributes: dict[str, str], in_article: bool) -> int:
    aria_role = attributes.get("role", "").lower()
    words = (
        _NAME_WORD.findall(f"{attributes.get('class', '')} {attributes.get('id', '')}")
        if attributes
        else ()
    )
    # A header inside an article contains its title, so it is not boilerplate.
    exempt = {"header"} if in_article else set()
    if (
        tag in _BOILERPLATE_TAGS
        and tag not in exempt
        or aria_role in _BOILERPLATE_ROLES
    ):
        return FURNITURE
    if "main" in (tag, aria_role):
        return MAIN
    if (
        tag == "form"
        or _BOILERPLATE_KEYWORDS.intersection(map(str.lower, words)) - exempt
    ):
        return SUSPECT
    return ARTICLE if "article" in (tag, aria_role) else PLAIN
