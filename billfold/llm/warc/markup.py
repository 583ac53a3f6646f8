"""Extract the text, title, meta tags and links from HTML in one pass, tolerating invalid markup."""

import re
from contextlib import suppress
from html import unescape
from typing import NamedTuple

# Every alternative consumes what it scans, so matching stays linear even on unclosed markup.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (?P<hidden>script|style|template|title)(?![^\s/>])[^>]*+>?
          (?P<content>.*?)(?:</(?P=hidden)[^>]*+>?|\Z)
        | (?P<tag>/?[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
        | [!?][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)

# Elements that start a new line of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table
    td th tr ul""".split()
)
# Elements that link to another resource, mapped to the attribute that holds the URL.
_LINK_ATTRIBUTES = {"a": "href", "area": "href", "base": "href", "link": "href"}
_LINK_ATTRIBUTES |= {"form": "action", "iframe": "src", "img": "src", "source": "src"}


class Page(NamedTuple):
    """A parsed HTML page. Each link is an (element/attribute path, raw URL, anchor text) tuple."""

    title: str | None
    metas: list[tuple[str, str | None]]
    links: list[tuple[str, str, str | None]]
    text: str


def parse_page(html: str) -> Page:
    """Parse an HTML page. Its text is the title followed by one line per block of visible text."""
    title, metas, links, lines = None, [], [], [[]]
    anchor_parts, position = None, 0
    for match in _MARKUP.finditer(html):
        if position < match.start():
            lines[-1].append(html[position : match.start()])
            if anchor_parts is not None:
                anchor_parts.append(lines[-1][-1])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            lines.append([])
        elif tag in _LINK_ATTRIBUTES:
            text_parts = []
            anchor_parts = text_parts if tag == "a" else anchor_parts
            if (url := _parse_attributes(match).get(_LINK_ATTRIBUTES[tag])) is not None:
                links.append(
                    (f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", url, text_parts)
                )
        elif tag == "/a":
            anchor_parts = None
        elif tag == "meta":
            attrs = _parse_attributes(match)
            if (
                name := attrs.get("name")
                or attrs.get("property")
                or attrs.get("http-equiv")
            ):
                metas.append((name, attrs.get("content")))
        elif title is None and (match["hidden"] or "").lower() == "title":
            title = _to_plain_text([match["content"]])
    lines[-1].append(html[position:])
    links = [
        (path, url, _to_plain_text(text_parts) or None)
        for path, url, text_parts in links
    ]
    return Page(
        title,
        metas,
        links,
        "\n".join(filter(None, [title, *map(_to_plain_text, lines)])),
    )


def _parse_attributes(tag_match: re.Match) -> dict[str, str]:
    attr_matches = reversed(_ATTRIBUTE.findall(tag_match["attributes"]))
    return {
        name.lower(): _unescape_html("".join(values)) for name, *values in attr_matches
    }


def _to_plain_text(parts: list[str]) -> str:
    return " ".join(_unescape_html("".join(parts)).split()) if parts else ""


def _unescape_html(text: str) -> str:
    """Unescape HTML entities. Return the text unchanged if one exceeds Python's int digit limit."""
    if "&" in text:
        with suppress(ValueError):
            return unescape(text)
    return text
