"""Parse HTML into a tree of blocks with the character, tag and link counts used to compute text density."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
# Block-level elements, plus elements that never render as inline text.
_BLOCK_TAGS = HEADINGS | _name_set(
    "address article aside audio blockquote button canvas caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup iframe legend li main menu nav noscript object ol p pre section "
    "select summary svg table tbody td template textarea tfoot th thead title tr ul video"
)
_HIDDEN_TAGS = _name_set(
    "audio button canvas dialog iframe noscript object select svg template textarea title video"
)
_VOID_TAGS = _name_set("area base br col embed hr img input link meta source track wbr")
# Open elements that each start tag implicitly closes. Every visible block also closes an open paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
    "tbody": _name_set("td th tr thead tbody"),
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = _name_set("aside footer form header menu nav")
_BOILERPLATE_WORDS = _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget"
)
# Classes such as "has-sidebar" or "tag-cookies" describe an element's context or topic, not the element itself.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:category|tag)-\S*|(?<![^\s_-])(?:has|no|with|without)[-_]\S*"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Unterminated markup extends to the end of the page, as in a browser. Python's built-in parser would instead emit it
# as text and rescan from each "<" in it, which takes minutes on a malformed page.
_MARKUP = re.compile(
    r"""<(?:!-(?=-).*?(?:-->|\Z)|[!?][^>]*>?|(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}|\Z", re.IGNORECASE) for tag in ("script", "style")
}
_OVERLONG_REFERENCE = re.compile("&#0*([0-9]{8})[0-9]*")


@dataclass(slots=True, eq=False)
class Node:
    """A block element or, if ``tag`` is empty, a run of ``text`` and inline elements within a block.

    Nodes are stored in document order, so a node's subtree is ``nodes[index:end]``. Counts cover the whole subtree.
    """

    tag: str
    index: int
    parent: int | None
    name: str = ""
    text: str = ""
    unseen: bool = False
    furniture: frozenset[str] = frozenset()
    children: list[Node] = field(default_factory=list)
    end: int = 0
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    has_title: bool = False


def parse_page(html: str) -> list[Node]:
    """Parse HTML into a list of nodes, starting with the body. Handles malformed and arbitrarily nested markup."""
    builder = _TreeBuilder()
    builder.read(html)
    nodes = builder.nodes
    for node in reversed(nodes):
        node.end = node.children[-1].end if node.children else node.index + 1
        if node.parent is not None and not node.unseen:
            parent = nodes[node.parent]
            parent.chars += node.chars
            parent.tags += node.tags + bool(node.tag)
            parent.link_chars += node.link_chars
            parent.links += node.links
            parent.has_title |= node.has_title
    return nodes


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", 0, None)]
        self._open = [self.nodes[0]]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._tags = self._links = self._link_chars = 0
        self._in_link = False
        # Tag of the inline element being skipped, with one entry per nesting level.
        self._skipping: list[str] = []

    def read(self, html: str) -> None:
        """Parse a complete page and add its nodes to the tree."""
        pos = 0
        while match := _MARKUP.search(html, pos):
            self._text(html[pos : match.start()])
            pos, (closing_slash, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            elif tag:
                self._start_tag(
                    tag,
                    {
                        key.lower(): value.strip("\"'")
                        for key, value in _ATTRIBUTE.findall(attributes)
                    },
                )
                if attributes.endswith("/") and tag != "a":
                    self._end_tag(tag)
        self._text(html[pos:])
        self._end_run()

    def _start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        class_name, is_hidden, boilerplate_markers = (
            _parse_attributes(attributes) if attributes else ("", False, frozenset())
        )
        if tag in _BLOCK_TAGS and not (tag in _HIDDEN_TAGS and self._run):
            self._start_block(tag, class_name, is_hidden, boilerplate_markers)
        elif tag in ("br", "hr"):
            self._end_run()
        elif tag not in ("html", "head", "body"):
            self._tags += tag not in ("meta", "link")
            if tag == "a" and "href" in attributes:
                self._links += 1
                self._in_link = True
            should_skip = is_hidden or tag in _HIDDEN_TAGS
            if tag in self._skipping[:1] or (
                should_skip and not self._skipping and tag not in _VOID_TAGS
            ):
                self._skipping.append(tag)

    def _end_tag(self, tag: str) -> None:
        if tag in self._skipping[:1]:
            self._skipping.pop()
        elif self._open_tags[tag]:
            self._end_inline()
            while self._close_block() != tag:
                pass
        elif tag == "p":
            self._end_run()
        if tag == "a":
            self._in_link = False

    def _text(self, data: str) -> None:
        if data and not self._skipping and (self._run or not data.isspace()):
            data = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", data))
            self._run.append(data)
            if self._in_link:
                self._link_chars += len(" ".join(data.split()))

    def _end_run(self) -> None:
        """Flush the text and inline elements buffered since the last block boundary into a text node."""
        if self._run or self._tags:
            run = self._add("")
            run.text = " ".join("".join(self._run).split())
            run.chars, run.tags, run.link_chars, run.links = (
                len(run.text),
                self._tags,
                self._link_chars,
                self._links,
            )
            self._run = []
            self._tags = self._links = self._link_chars = 0

    def _start_block(
        self,
        tag: str,
        class_name: str,
        is_hidden: bool,
        boilerplate_markers: frozenset[str],
    ) -> None:
        self._end_inline()
        if tag not in _HIDDEN_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close_block()
        block = self._add(tag)
        block.name, block.has_title = class_name, tag in ("h1", "main")
        block.unseen |= is_hidden or tag in _HIDDEN_TAGS
        block.furniture = (
            boilerplate_markers | {tag}
            if tag in _BOILERPLATE_TAGS
            else boilerplate_markers
        )
        self._open.append(block)
        self._open_tags[tag] += 1

    def _end_inline(self) -> None:
        """Flush the text run at a block boundary, closing any skipped element and any open link that has text."""
        self._in_link &= not self._link_chars
        self._skipping.clear()
        self._end_run()

    def _close_block(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _add(self, tag: str) -> Node:
        parent = self._open[-1]
        node = Node(tag, len(self.nodes), parent.index, unseen=parent.unseen)
        self.nodes.append(node)
        parent.children.append(node)
        return node


def _parse_attributes(attributes: dict[str, str]) -> tuple[str, bool, frozenset[str]]:
    """Return an element's class, whether it is hidden, and the boilerplate keywords in its class, id and role."""
    labels = " ".join(
        attributes[key] for key in ("class", "id", "role") if attributes.get(key)
    )
    words = _NAME_WORD.findall(_MODIFIER_CLASS.sub("", labels)) if labels else ()
    style = attributes.get("style")
    is_hidden = "hidden" in attributes or bool(style and _HIDING_STYLE.search(style))
    return (
        attributes.get("class") or "",
        is_hidden,
        _BOILERPLATE_WORDS.intersection(map(str.lower, words)),
    )
