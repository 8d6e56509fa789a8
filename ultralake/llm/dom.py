"""Parse possibly malformed HTML into a tree of block elements with text runs as leaves."""

import re
from collections import Counter
from html.parser import HTMLParser

# Block-level elements start a new line. All other elements are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Elements whose content is never part of the page text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template"
    " textarea title video".split()
)
# Boilerplate (page chrome) is identified by tag, ARIA role, or a token in the class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs"
    " comment comments consent cookie cookies copyright disqus footer gdpr masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies reply share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" describe content, not boilerplate.
_MODIFIER_PREFIX_PATTERN = re.compile(r"(?:has|with|no|is|tag|category)[-_]")
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}


class Node:
    """A block element, or a text run if `text` is set. Its subtree is `nodes[index:end]`."""

    def __init__(
        self, tag: str, parent: "Node | None", index: int, is_chrome: bool = False
    ):
        self.tag = tag
        self.parent = parent
        self.index = index
        self.end = index + 1
        self.is_chrome = is_chrome
        self.text = ""
        self.chars = self.link_chars = self.tags = self.link_tags = 0


def parse(html: str) -> list[Node]:
    """Return all nodes in document order, body first. Inline elements count in their run's `tags`."""
    builder = _TreeBuilder()
    # An unterminated comment extends to the end of the page.
    builder.feed(html + "-->" if html.rfind("<!--") > html.rfind("-->") else html)
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", None, 0)]
        self._block = self.nodes[0]
        self._open = Counter()
        self._run = []
        self._linked = []
        self._tags = 0
        self._link_tags = 0
        self._link_in: Node | None = None
        # The tag whose content is being skipped, its nesting depth, and its enclosing block.
        self._skipped, self._skipped_depth, self._skipped_in = "", 0, self._block

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._skipped:
            self._skipped_depth += tag == self._skipped
            if self._skipped in _NON_TEXT_TAGS or tag not in BLOCK_TAGS:
                return
        if tag in BLOCK_TAGS:
            self._open_block(tag, dict(attrs))
        elif tag in ("br", "hr"):
            self._end_run()
        elif tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            self._tags += tag == "img"
        elif tag in _NON_TEXT_TAGS or attrs and self._marks_chrome(tag, dict(attrs)):
            self._skipped, self._skipped_depth, self._skipped_in = tag, 1, self._block
        else:
            self._tags += 1
            if tag == "a" and "href" in dict(attrs):
                self._link_tags, self._link_in = self._link_tags + 1, self._block

    def handle_endtag(self, tag: str) -> None:
        if tag == self._skipped:
            self._skipped_depth -= 1
            self._skipped = tag if self._skipped_depth else ""
        elif self._skipped in _NON_TEXT_TAGS:
            return
        elif tag == "a":
            self._link_in = None
        elif tag in BLOCK_TAGS:
            self._end_run()
            depth = self._open[tag]
            while depth and self._open[tag] == depth:
                self._close_block()

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._run.append(data)
            if self._link_in:
                self._linked.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class raises on unknown types."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finalize the tree, dropping any truncated tag at the end of the input."""
        if re.match("</?[a-zA-Z]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_run()
        while self._block.parent:
            self._close_block()
        self._block.end = len(self.nodes)

    def _marks_chrome(self, tag: str, attrs: dict) -> bool:
        in_article = self._open["article"] or self._open["main"]
        if (
            tag in _BOILERPLATE_TAGS
            and not (tag == "header" and in_article)
            or tag == "form"
        ):
            return True
        style = (attrs.get("style") or "").replace(" ", "").lower()
        if (
            "hidden" in attrs
            or "display:none" in style
            or attrs.get("role") in _BOILERPLATE_ROLES
        ):
            return True
        names = f"{attrs.get('class') or ''} {tag not in HEADING_TAGS and attrs.get('id') or ''}"
        filtered_names = " ".join(
            name for name in names.split() if not _MODIFIER_PREFIX_PATTERN.match(name)
        )
        tokens = {
            token.lower() for token in re.findall("[A-Z]?[a-z]+|[A-Z]+", filtered_names)
        }
        is_code = tag not in BLOCK_TAGS and self._open["pre"]
        return bool(
            tokens & _BOILERPLATE_NAMES
            and not is_code
            or "header" in tokens
            and not in_article
        )

    def _open_block(self, tag: str, attrs: dict) -> None:
        self._end_run()
        while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_block()
        may_be_chrome = attrs or tag in _BOILERPLATE_TAGS or tag == "form"
        is_chrome = bool(may_be_chrome and self._marks_chrome(tag, attrs))
        self._block = Node(tag, self._block, len(self.nodes), is_chrome)
        self.nodes.append(self._block)
        self._open[tag] += 1

    def _close_block(self) -> None:
        """Close the innermost block and any unclosed inline elements inside it."""
        block = self._block
        block.end = len(self.nodes)
        self._open[block.tag] -= 1
        if self._link_in is block:
            self._link_in = None
        if self._skipped and self._skipped_in is block:
            self._skipped = ""
        self._block = block.parent

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            leaf = Node("", self._block, len(self.nodes))
            leaf.text, leaf.chars = text, len(text)
            leaf.link_chars = min(
                len(" ".join("".join(self._linked).split())), len(text)
            )
            leaf.tags, leaf.link_tags = self._tags, self._link_tags
            self.nodes.append(leaf)
        self._run, self._linked, self._tags, self._link_tags = [], [], 0, 0
