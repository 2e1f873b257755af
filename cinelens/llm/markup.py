"""Blocks of text in a web page and the elements around them; tolerant of broken markup."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)"""
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.S,
)
_ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements whose content is no text.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "object", "select"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that run inside a line of text; all others start and end a block.
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
# Elements that another one of the same group closes, as far as the nearest container.
_CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
                   "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}


@dataclass(slots=True)
class Block:
    """White space is single, character references are decoded."""

    path: tuple[str, ...]
    text: str


def parse(html: str) -> list[Block]:
    """The blocks of a page in order.

    An element's name in a path carries its class, id and role words.
    """
    blocks: list[Block] = []
    path: tuple[str, ...] = ()
    parts: list[str] = []
    at = 0

    def flush() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(Block(path, text))
            parts.clear()

    while m := _MARKUP.search(html, at):
        parts.append(html[at : m.start()])
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        if not name:
            continue
        closing, attributes = m[1] or m[4], m[3] or m[6] or ""
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
            continue
        flush()
        if closing:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth].partition(".")[0] == name:
                    path = path[:depth]
                    break
            continue
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in _VOID or attributes.endswith("/"):
            continue
        ended = _CLOSED_BY_NEXT.get(name, {"p"})
        while path and path[-1].partition(".")[0] in ended:
            path = path[:-1]
        roles = ".".join(sorted({w for found in _ROLE.findall(attributes) for w in "".join(found).lower().split()}))
        path = (*path, f"{name}.{roles}" if roles else name)
    parts.append(html[at:])
    flush()
    return blocks
