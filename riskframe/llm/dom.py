"""Parse an HTML page into a tree of block elements, with text runs as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT, ROOT = "#text", "#page"

# Elements that style a run of text without ending it.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rt ruby s samp small"
    " source span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no end tag, and elements whose content is not rendered as page text.
_VOID_TAGS = frozenset("area base br col embed hr input link meta param track".split())
_IGNORED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps elements with optional end tags to the start tags that close them. Any block element closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "head": {"body"},
}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# No valid code point exceeds eight digits, and Python rejects integer strings with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Node:
    """An element or text block. ``hints`` holds the class, id and role tokens of the node or its inline wrappers."""

    tag: str
    parent: int
    hints: tuple[str, ...] = ()
    text: str = ""
    link_chars: int = 0


def _extract_hints(attributes: list[tuple[str, str | None]]) -> tuple[str, ...]:
    hints = []
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop"):
            hints += [part.lower() for part in _NAME_PART.findall(value or "")]
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE.search(value or "")
        ):
            hints.append("hidden")
    return tuple(dict.fromkeys(hints))


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(ROOT, -1)]
        self._open = [0]
        self._open_tags = Counter()
        self._unseen_depth = 0
        self._run = []
        self._run_hints = []
        self._link_chars = 0
        self._in_link = False

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            hints = tuple(dict.fromkeys(self._run_hints))
            self.nodes.append(
                Node(
                    TEXT, self._open[-1], hints, text, min(self._link_chars, len(text))
                )
            )
        self._run, self._run_hints, self._link_chars = [], [], 0

    def _leave(self) -> str:
        if not self._unseen_depth:
            self._end_run()
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        self._unseen_depth -= tag in _IGNORED_TAGS
        self._in_link &= tag in _IGNORED_TAGS
        return tag

    def _enter(self, tag: str, hints: tuple[str, ...]) -> None:
        self.nodes.append(Node(tag, self._open[-1], hints))
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1
        self._unseen_depth += tag in _IGNORED_TAGS

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IGNORED_TAGS or self._unseen_depth:
            if tag not in _INLINE_TAGS and tag not in _VOID_TAGS:
                self._enter(tag, ())
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
            if not self._run:
                self._run_hints += _extract_hints(attrs)
        else:
            self._end_run()
            if tag not in _VOID_TAGS:
                while (
                    current_tag := self.nodes[self._open[-1]].tag
                ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(current_tag, ()):
                    self._leave()
                self._enter(tag, _extract_hints(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link &= tag != "a"
        elif self._open_tags[tag]:
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen_depth and (self._run or not data.isspace()):
            self._run.append(data)
            self._link_chars += len(data) * self._in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the standard parser raises an error on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_run()


def parse_page(html: str | None) -> list[Node]:
    """Return the nodes containing visible text in document order, parents first, starting with the page root.

    Character references are decoded, and whitespace within a block is collapsed. A line break ends a block.
    Missing and unmatched end tags are tolerated, and a truncated tag or comment at the end of the page is dropped.
    """
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html or "").removeprefix("\ufeff"))
    if re.match(r"<[a-zA-Z/!?]", builder.rawdata):
        builder.rawdata = ""
    builder.close()
    nodes = builder.nodes
    retained_indices = {0} | {idx for idx, node in enumerate(nodes) if node.text}
    for idx in range(len(nodes) - 1, 0, -1):
        if idx in retained_indices:
            retained_indices.add(nodes[idx].parent)
    index_map = {
        old_idx: new_idx for new_idx, old_idx in enumerate(sorted(retained_indices))
    }
    for old_idx in index_map:
        nodes[old_idx].parent = index_map.get(nodes[old_idx].parent, -1)
    return [nodes[old_idx] for old_idx in index_map]
