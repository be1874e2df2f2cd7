"""Extract the main content of a web page using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, weighted up when it has a lower link density than the page overall. The
article is the subtree with the highest sum of child densities. The minimum density on the path from that subtree to
the body is the threshold for including additional content. Elements marked as boilerplate, such as ``<nav>`` or
``class="comments"``, contribute to the densities but are never selected, since a long comment is as dense as prose.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.frames import require_columns
from loanlab.llm.page_tree import HEADINGS, Node, parse_page
from loanlab.workspace import ship_library

# Minimum fraction of the densest subtree's density sum for a sibling with different markup to be included.
CONTINUATION_RATIO = 0.3
# Block tags that can be part of an article but never its root.
_CONTENT_TAGS = (
    HEADINGS
    | frozenset("blockquote dd dl dt figure hgroup li ol p pre ul".split())
    | {""}
)
_BYLINE_CHARS = 60
_ARTICLE_NAME = re.compile("article|entry|post|story")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column by applying :func:`main_text` to ``html``.

    Null, empty and boilerplate-only pages produce an empty string. Rows are processed independently without a
    shuffle, so duplicate rows are preserved and other columns, including nulls, are unchanged.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py() or "") for html in html_batch], pa.string()
        )

    ship_library(pages.sparkSession)
    return require_columns(pages, ["html"]).withColumn("text", extract("html"))


def main_text(html: str) -> str:
    """Return the article's blocks in document order, one per line, with entities decoded and whitespace collapsed."""
    page = _Page(parse_page(html))
    return "\n".join(line for subtree in page.article() for line in page.lines(subtree))


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, weighted by a log factor that favours nodes with fewer and shorter links."""
    if not node.chars or not body.chars:
        return 0.0
    chars, tags = node.chars, max(node.tags, 1)
    link_penalty = (
        chars / max(chars - node.link_chars, 1) * node.link_chars
        + max(body.link_chars, 1) / body.chars * chars
    )
    inverse_link_ratio = chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    # Clamp the log base: on a page with few links it would approach 1 and favour the shortest nodes without bound.
    return (
        chars
        / tags
        * math.log(inverse_link_ratio, math.log(max(link_penalty, math.e) + math.e))
    )


class _Page:
    def __init__(self, nodes: list[Node]) -> None:
        self.nodes = nodes
        self.eligible = _flag_eligible_nodes(nodes)
        self.density = [
            composite_density(node, nodes[0]) if self.eligible[node.index] else 0.0
            for node in nodes
        ]
        self.density_sum = [0.0] * len(nodes)
        for node in nodes[1:]:
            self.density_sum[node.parent] += self.density[node.index]
        self.best = self._densest(nodes[0])
        self.threshold = min(self.density[node.index] for node in self._path(self.best))
        self.titled = self._title_path()

    def article(self) -> list[Node]:
        """Return the subtrees that make up the article, in document order."""
        path = list(self._path(self.best))
        if article_node := next((node for node in path if node.tag == "article"), None):
            return [article_node]
        root = next(node for node in path if node.tag not in _CONTENT_TAGS)
        root = self._declared_within(root) or root
        if root.tag == "article":
            return [root]
        while inner_root := self._framed_article(root):
            root = inner_root
        subtrees = [root]
        for node in self._path(root):
            if node.tag == "main" or node.parent is None:
                break
            parent = self.nodes[node.parent]
            has_title_sibling = parent.parent is not None and any(
                child.tag in HEADINGS and child in self.titled
                for child in parent.children
            )
            subtrees += [
                sibling
                for sibling in parent.children
                if sibling is not node
                and self._continues(sibling, node, has_title_sibling)
            ]
        return sorted(subtrees, key=lambda subtree: subtree.index)

    def lines(self, root: Node) -> Iterator[str]:
        """Yield a subtree's text, skipping boilerplate and link lists at or below the density threshold."""
        index = root.index
        while index < root.end:
            node = self.nodes[index]
            mostly_links = node.links > 1 and 3 * node.link_chars > 2 * node.chars
            if not self.eligible[index] or (
                mostly_links and self.density[index] <= self.threshold
            ):
                index = node.end
                continue
            if node.text:
                yield node.text
            index += 1

    def _title_path(self) -> set[Node]:
        """Return the title node and its ancestors. With multiple ``<h1>`` tags, earlier ones are site titles."""
        candidates = self.nodes[: self.best.end]
        headings = [
            node
            for node in candidates
            if node.tag in HEADINGS and self.density[node.index]
        ]
        titles = [node for node in headings if node.tag == "h1"][-1:] or headings
        return (
            set(self._path(min(titles, key=lambda node: node.tag))) if titles else set()
        )

    def _declared_within(self, root: Node) -> Node | None:
        """Find the ``<article>`` or ``<main>`` in ``root`` containing the page title or most of the subtree's text."""
        eligible_nodes = [
            node
            for node in self.nodes[root.index : root.end]
            if self.eligible[node.index]
        ]
        total_chars = sum(len(node.text) for node in eligible_nodes)
        semantic_nodes = [
            node for node in eligible_nodes if node.tag in ("article", "main")
        ]
        candidates = [
            node
            for node in semantic_nodes
            if (node.has_title and node.chars) or 2 * node.chars > total_chars
        ]
        articles = [node for node in candidates if node.tag == "article"]
        return (
            articles[0]
            if len(articles) == 1
            else next((node for node in candidates if node.tag == "main"), None)
        )

    def _framed_article(self, root: Node) -> Node | None:
        """Return the child containing the title if ``root`` is only a layout wrapper and the child has enough prose."""
        children = [child for child in root.children if child.chars]
        title_child = next((child for child in children if child in self.titled), None)
        if title_child is None or any(
            child.tag in _CONTENT_TAGS and child.link_chars < child.chars
            for child in children
        ):
            return None
        siblings = [child for child in children if child is not title_child]
        if root.parent is not None and not any(
            child.links for child in siblings if self.eligible[child.index]
        ):
            return None
        scores = {
            child: self.density_sum[self._densest(child).index] for child in children
        }
        standalone_chars = sum(
            child.chars
            for child in siblings
            if len(child.children) == 1 and self.eligible[child.index]
        )
        return (
            title_child
            if scores[title_child] >= CONTINUATION_RATIO * max(scores.values())
            and 2 * title_child.chars > standalone_chars
            else None
        )

    def _continues(
        self, sibling: Node, selected: Node, has_title_sibling: bool
    ) -> bool:
        """Return whether ``sibling`` belongs to the same article as ``selected``."""
        if sibling in self.titled:
            return sibling.index < selected.index and (
                sibling.has_title or (selected.parent != 0 and not sibling.links)
            )
        if not self.density[sibling.index]:
            return False
        if sibling.tag in _CONTENT_TAGS:
            return selected.parent != 0 and sibling.tag != ""
        if (
            has_title_sibling
            and any(child.tag == "p" for child in sibling.children)
            and 4 * sibling.link_chars < sibling.chars
        ):
            return True
        if self.density[sibling.index] < min(
            self.threshold, CONTINUATION_RATIO * self.density[selected.index]
        ):
            return False
        if (sibling.tag, sibling.name) == (selected.tag, selected.name) and (
            sibling.name or sibling.tag == "section"
        ):
            return True
        densest = self._densest(sibling)
        return (
            self.density[sibling.index] >= self.threshold
            and sum(child.tag == "p" for child in densest.children) > 1
            and self.density_sum[densest.index]
            >= CONTINUATION_RATIO * self.density_sum[self.best.index]
        )

    def _densest(self, root: Node) -> Node:
        return self.nodes[
            max(range(root.index, root.end), key=self.density_sum.__getitem__)
        ]

    def _path(self, node: Node) -> Iterator[Node]:
        yield node
        while node.parent is not None:
            node = self.nodes[node.parent]
            yield node


def _flag_eligible_nodes(nodes: list[Node]) -> list[bool]:
    """Flag the nodes that are visible and not inside boilerplate or a comment thread.

    Boilerplate markers are ignored on an element that contains the page title and either is an article header or
    wraps most of the prose.
    """
    prose_chars = [0 if node.tag else node.chars - node.link_chars for node in nodes]
    for node in reversed(nodes[1:]):
        if not node.unseen and (node.has_title or not node.furniture):
            prose_chars[node.parent] += prose_chars[node.index]

    eligible = [True] * len(nodes)
    in_article = [False] * len(nodes)
    headings_seen = False
    for node in nodes[1:]:
        in_article[node.index] = in_article[node.parent] or node.tag in (
            "article",
            "main",
        )
        is_boilerplate = bool(node.furniture) or (
            headings_seen and not in_article[node.index] and _is_comment_thread(node)
        )
        headings_seen |= node.tag in HEADINGS
        if is_boilerplate and node.has_title:
            is_article_header = node.furniture == {"header"} and (
                in_article[node.parent] or _ARTICLE_NAME.search(node.name)
            )
            is_content_wrapper = (
                node.tag != "header" and 2 * prose_chars[node.index] > prose_chars[0]
            )
            is_boilerplate = not (is_article_header or is_content_wrapper)
        eligible[node.index] = (
            eligible[node.parent] and not node.unseen and not is_boilerplate
        )
    return eligible


def _is_comment_thread(node: Node) -> bool:
    """Detect an unlabelled comment thread: apart from headings, it contains only entries that start with a byline."""
    if node.has_title or node.tag not in ("div", "section"):
        return False
    entries = [
        child
        for child in node.children
        if child.chars and child.tag not in HEADINGS and not child.furniture
    ]
    return len(entries) > 1 and all(map(_starts_with_byline, entries))


def _starts_with_byline(entry: Node) -> bool:
    if entry.tag in _CONTENT_TAGS or len(entry.children) < 2:
        return False
    first = entry.children[0]
    return 0 < first.chars <= _BYLINE_CHARS and (
        first.tag in ("", "div") or (first.tag == "p" and first.links > 0)
    )
