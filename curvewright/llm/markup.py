"""Extract the title, visible text, links and meta tags from an HTML page in a single pass.

Unclosed tags, comments and scripts extend to the end of the page, so parsing takes linear time on
any input.
"""

import html
import re
from typing import NamedTuple

# Elements that start a new line of text.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body br caption dd div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th tr ul
    """.split())

# The attribute that holds the target URL of each linking element.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

# Matches a comment, declaration or tag. For raw-text elements the match includes the content,
# unless the tag is self-closing, as XHTML allows.
MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
        | (?P<name>(?P<raw>script|style|template|title)(?![^\s/>])|/?[a-z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
          (?(raw)(?:(?<=/>)|(?P<content>.*?)(?:</(?P=raw)[^>]*+>?|\Z))) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)

# Python refuses to parse integers with thousands of digits; eight already exceed any code point.
NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Page(NamedTuple):
    """A parsed page. ``text`` has one line per block, title first; ``metas`` has one dict per tag."""

    title: str | None
    text: str
    links: list[dict[str, str]]
    metas: list[dict[str, str]]


def parse_page(source: str) -> Page:
    """Parse an HTML page, decoding entities and collapsing whitespace within each line."""
    title = None
    links = []
    metas = []
    lines = [[]]
    position = 0
    for tag in MARKUP.finditer(source):
        lines[-1].append(source[position : tag.start()])
        name = (tag["name"] or "").lower()
        position = tag.end()
        if name.lstrip("/") in BLOCK_TAGS:
            lines.append([])
        elif name in LINK_ATTRIBUTES:
            if url := _parse_attributes(tag).get(LINK_ATTRIBUTES[name]):
                links.append(
                    {"path": f"{name.upper()}@/{LINK_ATTRIBUTES[name]}", "url": url}
                )
        elif name == "meta":
            metas.append(_parse_attributes(tag))
        elif name == "title" and title is None:
            title = _normalise_text(tag["content"] or "")
    lines[-1].append(source[position:])
    visible_lines = (_normalise_text(line) for line in map("".join, lines) if line)
    return Page(title, "\n".join(filter(None, [title, *visible_lines])), links, metas)


def _normalise_text(text: str) -> str:
    return " ".join(_unescape(text).split())


def _unescape(text: str) -> str:
    return html.unescape(NUMERIC_ENTITY.sub(r"&#\1", text) if "&#" in text else text)


def _parse_attributes(tag: re.Match) -> dict[str, str]:
    matches = ATTRIBUTE.findall(tag["attributes"])
    return {name.lower(): _unescape("".join(values)) for name, *values in matches}
