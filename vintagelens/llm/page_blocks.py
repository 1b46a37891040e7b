"""Cut web pages into leaf blocks: stretches of text with the elements around them."""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass

#: Elements whose content is not text of the page.
HIDDEN = frozenset("script style noscript template svg math iframe object canvas title select textarea button datalist audio video head".split())
#: Elements that stand in a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that starts closes an open one of these, up to the element that bounds it.
CLOSES = {
    "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "tr": (("tr", "td", "th"), ("table",)),
    "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "option": (("option",), ("select",)),
}

_TAG = re.compile(
    r"""<!--.*?(?:-->|(?P<comment>\Z))"""
    r"""|<(?P<raw>script|style|noscript|template|svg|iframe|title|textarea|select)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|(?P<open>\Z))"""
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<has>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?][^>]*+>"""
    r"""|<(?P<end_>/?)(?P<name_>[a-zA-Z][^\s/>]*+)(?P<has_>[^>]*+)>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Block:
    """Text of a leaf block, its element, the names around it and the signs inside links."""

    text: str
    tag: str
    around: frozenset[str]
    linked: int


def page_blocks(page: str | None) -> list[Block]:
    """The leaf blocks of a page in order; blocks without text are left out.

    Character references are decoded, white space becomes one space. Elements
    that are not closed end with the element around them or with the page.
    """
    blocks: list[Block] = []
    if not page:
        return blocks
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    depths: defaultdict[str, list[int]] = defaultdict(list)  # by name, where its open elements are in the stack
    pieces: list[str] = []
    linked, hidden, link_from = 0, 0, -1

    def flush() -> None:
        nonlocal linked, link_from
        if link_from >= 0:
            linked += sum(map(len, pieces[link_from:]))
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, stack[-1][0], stack[-1][1], min(linked, len(text))))
        pieces.clear()
        linked, link_from = 0, 0 if link_from >= 0 else -1

    def close(depth: int) -> None:
        nonlocal hidden
        while len(stack) > depth:
            name = stack.pop()[0]
            depths[name].pop()
            hidden -= name in HIDDEN

    # No tag ends after the last ">", so tags are looked for up to there only.
    at, last = 0, page.rfind(">") + 1
    for m in _TAG.finditer(page, 0, last):
        if m.start() > at and not hidden:
            pieces.append(page[at : m.start()])
        at = m.end() if m["comment"] is None and m["open"] is None else len(page)
        name = (m["name"] or m["name_"] or "").lower()
        if not name:
            continue
        ends = m["end"] or m["end_"]
        if name in INLINE:
            if name == "a":
                if link_from >= 0:
                    linked += sum(map(len, pieces[link_from:]))
                link_from = -1 if ends else len(pieces)
            elif name == "br":
                pieces.append(" ")
            continue
        flush()
        if ends:
            if depths[name]:
                close(depths[name][-1])
            link_from = -1
            continue
        if name in VOID:
            continue
        if depths["p"]:  # a paragraph ends where the next block starts
            close(depths["p"][-1])
        if name in CLOSES:
            closed, bounds = CLOSES[name]
            bound = max((depths[b][-1] for b in bounds if depths[b]), default=0)
            inside = [depths[c][bisect_right(depths[c], bound)] for c in closed if depths[c] and depths[c][-1] > bound]
            if inside:
                close(min(inside))
        attributes = m["has"] or m["has_"] or ""
        words = {name}
        if "=" in attributes:
            for found in _NAMES.finditer(attributes):
                words.update(f".{w}" for w in _PARTS.findall((found[1] or found[2] or found[3] or "").lower()))
        hidden += name in HIDDEN
        depths[name].append(len(stack))
        stack.append((name, stack[-1][1] | words))
    if not hidden:
        pieces.append(page[at:].partition("<!--")[0])
    flush()
    return blocks
