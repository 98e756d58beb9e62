"""Parse HTML into a flat list of elements in document order, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML element categories: void elements have no content, and block elements start a new line.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Truncate long numeric character references, since Python rejects integers with thousands of
# digits. Eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. `block` is the nearest block element's index in the open-element stack."""

    tag: str
    attributes: dict[str, str | None]
    number: int
    parent: int
    block: int


class Page(HTMLParser):
    """A parsed HTML page, with the body at `elements[0]`.

    `texts` holds (element index, line number, text) tuples. Block elements start new lines.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("body", {}, 0, 0, 0)]
        self.texts: list[tuple[int, int, str]] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._line = 0
        self.feed(_LONG_REFERENCE.sub(r"&#\1", html))
        # If the page is truncated inside a tag or comment, don't flush the remainder as text.
        if not self.rawdata.startswith("<"):
            self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        self._line += tag in BLOCK_TAGS or tag == "br"
        if tag in BLOCK_TAGS:
            while (block := self._open[self._open[-1].block].tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(block)
        elif tag == "a":
            self.handle_endtag("a")
        if tag not in VOID_TAGS:
            parent = self._open[-1]
            block = len(self._open) if tag in BLOCK_TAGS else parent.block
            element = Element(
                tag, dict(attrs), len(self.elements), parent.number, block
            )
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._line += tag in BLOCK_TAGS
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        self.texts.append((self._open[-1].number, self._line, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class would raise."""
        return self.parse_bogus_comment(i, report)
