"""Extract the main text of web pages using composite text density.

Implements Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011): main content
has a high character-to-tag ratio and low link density. Pages are processed independently, so no
shuffle is required.
"""

from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from ultralake.llm import dom, texts
from ultralake.llm.dom import Node

# Elements that can contain a whole article. Paragraphs, lists and quotations are only part of one.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
# Maximum number of ancestor containers of the densest node to search for a title.
_MAX_WIDENING = 2


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Extract each page's main text from `html`, returning `page_id`, `url`, `text` and `n_chars`.

    `text` contains the article's blocks in document order, one per line, with character references
    decoded and whitespace collapsed. It is empty if the page is null, empty or has no article.
    Density ties go to the first subtree. Duplicate rows and null IDs or URLs are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html) for html in html_batch.to_pylist()], pa.string()
        )

    text_col = texts.map_text_batches(extract_batch, pa.string(), "html").alias("text")
    return pages_df.select("page_id", "url", text_col).withColumn(
        "n_chars", length("text").cast("long")
    )


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    nodes = dom.parse(html)
    link_ratio = sum(node.link_chars for node in nodes) / max(
        sum(node.chars for node in nodes), 1
    )
    _remove_boilerplate(nodes)
    for node in reversed(nodes[1:]):
        if node.chars:
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
            node.parent.tags += node.tags + bool(node.tag)
            node.parent.link_tags += node.link_tags

    densities = [composite_density(node, link_ratio) for node in nodes]
    return "\n".join(
        nodes[index].text for index in sorted(_select_content_nodes(nodes, densities))
    )


def composite_density(node: Node, link_ratio: float) -> float:
    """Return characters per tag, penalized by the node's link density relative to the page's."""
    if node.chars == node.link_chars:
        return 0.0
    chars, tags = node.chars, max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    link_tags = max(node.link_tags, 1)
    log_base = log(
        chars / (chars - node.link_chars) * link_chars + link_ratio * chars + e
    )
    return chars / tags * log(1 + chars / link_chars * tags / link_tags, log_base)


def _remove_boilerplate(nodes: list[Node]) -> None:
    """Clear the text of elements marked as boilerplate, such as menus, ads and comments.

    If this would remove every `main`, `article` and `h1`, a form or marked container that holds
    one of them and most of the page's text is treated as a page wrapper and kept.
    """

    def propagate_boilerplate_flags() -> list[bool]:
        flags = [False] * len(nodes)
        for node in nodes[1:]:
            flags[node.index] = node.is_chrome or flags[node.parent.index]
        return flags

    boilerplate_mask = propagate_boilerplate_flags()
    cumulative_chars = [0]
    for node in nodes:
        cumulative_chars.append(cumulative_chars[-1] + node.chars)
    landmarks = [node for node in nodes if node.tag in ("main", "article", "h1")]
    if landmarks and all(boilerplate_mask[node.index] for node in landmarks):
        for node in _path_to_body(max(landmarks, key=lambda node: node.tag == "main")):
            size = cumulative_chars[node.end] - cumulative_chars[node.index]
            node.is_chrome &= (
                node.tag not in _CONTAINER_TAGS or 2 * size <= cumulative_chars[-1]
            )
        boilerplate_mask = propagate_boilerplate_flags()
    for node, is_boilerplate in zip(nodes, boilerplate_mask):
        if is_boilerplate:
            node.text, node.chars, node.link_chars = "", 0, 0


def _path_to_body(node: Node) -> list[Node]:
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _density_sums(
    nodes: list[Node], densities: list[float]
) -> tuple[list[float], list[Node]]:
    """Return each node's sum of child densities and the node with the top sum in its subtree."""
    sums = [0.0] * len(nodes)
    for node in nodes[1:]:
        parent = node.parent
        # Treat a container with a single text node as a paragraph.
        is_paragraph = parent.tag in ("div", "td") and parent.end == parent.index + 2
        if parent.tag in _CONTAINER_TAGS and not is_paragraph:
            sums[parent.index] += densities[node.index]
    densest = list(nodes)
    for node in reversed(nodes[1:]):
        if sums[densest[node.index].index] >= sums[densest[node.parent.index].index]:
            densest[node.parent.index] = densest[node.index]
    return sums, densest


def _select_content_nodes(nodes: list[Node], densities: list[float]) -> set[int]:
    """Return text node indices for the subtree with the top density sum and other dense subtrees.

    The threshold for the others is the minimum density on the path from that subtree to the body.
    """
    sums, densest = _density_sums(nodes, densities)
    top_candidate = densest[0]
    if not sums[top_candidate.index]:
        return set()
    threshold = min(densities[node.index] for node in _path_to_body(top_candidate))

    roots = {_expand_to_article(nodes, top_candidate)}
    if titled_article := _find_titled_article(nodes):
        roots.add(titled_article)
    index = 1
    while index < len(nodes):
        node = nodes[index]
        meets_threshold = densities[index] >= threshold
        if meets_threshold and node not in roots:
            keep_subtree = node.tag == "article" or not sums[densest[index].index]
            roots.add(node if keep_subtree else densest[index])
        index = index + 1 if meets_threshold and node not in roots else node.end

    # If the content starts with its title, exclude standalone text that precedes the title.
    start = min(root.index for root in roots if sums[root.index])
    if next(node for node in nodes[start:] if node.text).parent.tag == "h1":
        roots = {root for root in roots if root.index >= start}

    content_indices = set()
    for root in roots:
        index = (
            _find_heading_start(nodes, root.index)
            if root.tag != "article"
            else root.index
        )
        while index < root.end:
            node = nodes[index]
            if node.text:
                content_indices.add(index)
            skip_subtree = (
                index > root.index and _is_menu(node) and densities[index] < threshold
            )
            index = node.end if skip_subtree else index + 1
    return content_indices


def _is_menu(node: Node) -> bool:
    return (
        node.tag in ("div", "ol", "ul")
        and node.link_tags > 1
        and node.link_chars > 0.7 * node.chars
    )


def _find_titled_article(nodes: list[Node]) -> Node | None:
    """Find the `article` containing the first title. It counts as content regardless of length."""
    title = next((node for node in nodes if node.tag == "h1" and node.chars), nodes[0])
    return next((node for node in _path_to_body(title) if node.tag == "article"), None)


def _expand_to_article(nodes: list[Node], candidate: Node) -> Node:
    """Expand a dense node to its enclosing `article` or a nearby ancestor starting with a title."""
    path = _path_to_body(candidate)
    if article := next((node for node in path if node.tag == "article"), None):
        return article
    content_root = candidate
    for ancestor in [node for node in path[1:-1] if node.tag in _CONTAINER_TAGS][
        :_MAX_WIDENING
    ]:
        preceding = [
            node
            for node in nodes[ancestor.index + 1 : content_root.index]
            if node.chars
        ]
        has_title = any(
            node.tag == "h1" for node in nodes[content_root.index : content_root.end]
        )
        if has_title or any(map(_is_menu, preceding)):
            break
        first_text = next((node for node in preceding if node.text), None)
        if (
            first_text
            and first_text.parent.tag in ("h1", "h2")
            and not first_text.link_chars
        ):
            content_root = ancestor
    return content_root


def _find_heading_start(nodes: list[Node], start: int) -> int:
    """Return the start index of the headings directly before `start`, or `start` if none."""
    for node in map(nodes.__getitem__, range(start - 1, 0, -1)):
        if node.text:
            if node.parent.tag not in dom.HEADING_TAGS or node.link_chars == node.chars:
                break
            start = node.index
    return start
