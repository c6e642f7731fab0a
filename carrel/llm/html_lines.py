"""Parse HTML, including malformed pages, into text lines annotated with structural features."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from carrel.llm.markup import (
    BLOCK_TAGS,
    LABEL_TAGS,
    PROSE_TAGS,
    RAW_TEXT_TAGS,
    IMPLIED_END_TAGS,
    VOID_TAGS,
    TagInfoCache,
    ElementRole,
)

# Matches a start or end tag with its attributes, a comment, or any other declaration. The standard
# library's parser finds the same tokens but is several times slower.
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"|'[^']*+')? )*+) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/\Z""")


class Line(NamedTuple):
    """The text of one block and its position in the document structure."""

    text: str
    # Hash of the path of containers and named blocks. Each page template slot has a single path.
    path: int
    # Depths of the innermost container and of the lowest common ancestor with the previous line.
    depth: int
    meets: int
    # 2 inside an article, 1 inside the page's main content, otherwise 0.
    marking: int
    is_headline: bool
    is_prose: bool
    is_label: bool
    is_link: bool
    is_aside: bool
    # Ids of the innermost element that may be an aside and of the outermost element that contains
    # only repeated records, such as a comment thread. Each is 0 if there is no such element.
    doubt: int
    thread: int


def parse_lines(html: str, tag_cache: TagInfoCache | None = None) -> list[Line]:
    """Return visible lines in document order, with entities decoded and whitespace collapsed.

    Reuse ``tag_cache`` across pages to speed up parsing.
    """
    parser = _LineParser(TagInfoCache() if tag_cache is None else tag_cache)
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        is_end, tag, attributes = match.groups()
        if is_end:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag := tag.lower(), attributes)
            if attributes.endswith("/") and _SELF_CLOSED.search(attributes):
                parser.end(tag)
            elif tag in RAW_TEXT_TAGS:
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
    parser.text(html[position:])
    return parser.lines()


@dataclass(slots=True, eq=False)
class _Block:
    tag: str
    number: int = 0
    parent: "_Block | None" = None
    role: ElementRole = ElementRole.TEXT
    level: int = 0
    # Path and depth of the block's own text, followed by those of its child blocks.
    path: int = 0
    depth: int = 0
    inner_path: int = 0
    inner_depth: int = 0
    marking: int = 0
    in_story: bool = False
    cells: int = 0
    # Aggregated bottom-up after the block is closed.
    chars: int = 0
    holds_headline: bool = False
    holds_section: bool = False
    records: int = 0
    record_path: int | None = None
    is_mixed: bool = False
    # Propagated top-down after aggregation.
    is_aside: bool = False
    doubt: int = 0
    thread: int = 0

    def report_to_parent(self) -> None:
        parent = self.parent
        parent.chars += self.chars
        parent.holds_headline |= self.holds_headline
        parent.holds_section |= self.holds_section
        if self.tag in ("div", "article") and not self.holds_section:
            parent.is_mixed |= parent.record_path not in (None, self.inner_path)
            parent.records, parent.record_path = parent.records + 1, self.inner_path
        elif self.tag not in LABEL_TAGS:
            parent.is_mixed = True

    def inherit(self, page_chars: int) -> None:
        parent = self.parent
        # A block with the headline and most of the text is a page wrapper, regardless of its name.
        wraps_page = self.holds_headline and self.chars > page_chars / 2
        self.is_aside = parent.is_aside or (
            self.role is ElementRole.ASIDE and not wraps_page
        )
        is_possible_aside = (
            self.role is ElementRole.DOUBTFUL and not self.holds_headline
        )
        self.doubt = self.number if is_possible_aside else parent.doubt
        is_thread = self.records > 1 and not (self.is_mixed or self.holds_headline)
        self.thread = parent.thread or self.number * (
            is_thread and self.chars < page_chars
        )


class _OpenElement(NamedTuple):
    tag: str
    block: _Block
    is_unseen: bool


class _LineParser:
    def __init__(self, tag_cache: TagInfoCache):
        self._meanings = tag_cache
        self._blocks = [_Block("")]
        self._stack = [_OpenElement("", self._blocks[0], False)]
        self._open: Counter[str] = Counter()
        self._found: list[tuple[str, _Block, int, bool, bool]] = []
        self._pieces: list[str] = []
        self._holder: _Block | None = None
        self._only_links, self._after_break = True, False
        # Minimum nesting level since the last line began, and its value when the current one began.
        self._shallowest = self._meets = 0

    def start(self, tag: str, attributes: str) -> None:
        if (
            tag == "br"
        ):  # A single <br> is whitespace; two in a row separate paragraphs.
            if self._after_break:
                self._end_line()
            self._pieces.append(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS and (
            self._stack[-1].tag == "p" or not self._stack[-1].is_unseen
        ):
            self._end_line()
            self._close("p")
        while self._stack[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._stack[-1].tag)
        if tag not in VOID_TAGS:
            self._enter(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._stack[-1].is_unseen:
            self._end_line()
        self._close(tag)

    def text(self, text: str) -> None:
        _, block, is_hidden = self._stack[-1]
        if is_hidden:
            return
        self._pieces.append(text := unescape(text))
        if text.strip():
            if not self._holder:
                self._holder, self._meets, self._shallowest = (
                    block,
                    self._shallowest,
                    block.level,
                )
            self._only_links &= self._open["a"] > 0
            self._after_break = False

    def lines(self) -> list[Line]:
        self._end_line()
        root, *descendants = self._blocks
        for block in reversed(descendants):
            if block.chars:
                block.report_to_parent()
        for block in descendants:
            block.inherit(root.chars)
        return [
            Line(
                *(
                    text,
                    block.path,
                    block.depth,
                    common_depth,
                    block.marking,
                    is_headline,
                    block.tag in PROSE_TAGS,
                ),
                *(
                    block.tag in LABEL_TAGS,
                    is_link,
                    block.is_aside,
                    block.doubt,
                    block.thread,
                ),
            )
            for text, block, common_depth, is_headline, is_link in self._found
        ]

    def _enter(self, tag: str, attributes: str) -> None:
        _, block, is_hidden = self._stack[-1]
        tag_info = self._meanings[tag, attributes]
        if tag in BLOCK_TAGS:
            parent, level = block, block.level + 1
            path = inner_path = parent.inner_path
            if tag_info.step:
                # Distinguish cells by their position in the row, since they act as layout columns.
                parent.cells += tag == "td"
                inner_path = zlib.crc32(tag_info.step, path + parent.cells)
            block = _Block(tag, len(self._blocks), parent, tag_info.role, level)
            # A header inside story content belongs to that content and is not a site header.
            block.in_story = parent.in_story or tag_info.is_story
            if tag_info.is_header and not block.in_story:
                block.role = ElementRole.ASIDE
            block.path, block.inner_path = (
                inner_path if tag_info.is_named else path
            ), inner_path
            block.inner_depth = level if tag_info.is_container else parent.inner_depth
            block.depth = block.inner_depth if tag_info.is_named else parent.inner_depth
            block.marking = max(parent.marking, tag_info.marking)
            block.holds_headline, block.holds_section = (
                tag in ("h1", "main"),
                tag == "h2",
            )
            self._blocks.append(block)
        self._stack.append(_OpenElement(tag, block, is_hidden or tag_info.is_unseen))
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            self._shallowest = min(self._shallowest, self._stack[-1].block.level)

    def _end_line(self) -> None:
        if block := self._holder:
            text = " ".join("".join(self._pieces).split())
            self._found.append(
                (text, block, self._meets, self._open["h1"] > 0, self._only_links)
            )
            block.chars, block.is_mixed = block.chars + len(text), True
        self._pieces, self._holder, self._only_links = [], None, True
