"""Extract the text, title and links from an HTTP response body."""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass, field

CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
# zlib wbits values to try per encoding. Servers send "deflate" both with and without a header.
WBITS_BY_ENCODING = {"gzip": [31], "x-gzip": [31], "deflate": [15, -15]}

# To keep matching linear, unclosed comments and scripts extend to the end of the input, and tags
# cannot contain "<".
HIDDEN_CONTENT_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
TAG_PATTERN = re.compile(
    r"""<([/!?]?[a-zA-Z][\w:-]*)(?![\w:-])([^<>"]*(?:"[^<"]*"[^<>"]*)*|[^<>]*)>"""
)
URL_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE
)

# Block tags become line breaks, link tags supply URLs, and table cell tags become spaces.
BLOCK_TAGS = """address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hr li main nav ol p pre section table title tr ul""".split()
LINK_TAGS = frozenset("a area audio embed iframe img link source video".split())
CELL_TAGS = ("td", "th")
LINE_BREAK = "\0"
TAG_REPLACEMENTS = {
    **{tag: LINE_BREAK for name in BLOCK_TAGS for tag in (name, f"/{name}")},
    **dict.fromkeys(CELL_TAGS, " "),
}


@dataclass(frozen=True)
class Page:
    text: str
    title: str | None = None
    links: list[str] = field(default_factory=list)


def decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding. An already decoded body is returned unchanged."""
    chunks, position = [], 0
    while match := CHUNK_SIZE_PATTERN.match(body, position):
        position = match.end() + int(match[1], 16)
        if position == match.end():
            return b"".join(chunks)
        chunks.append(body[match.end() : position])
        position = min(position, len(body))
    return body


def decompress(payload: bytes, encoding: str, max_bytes: int) -> bytes:
    """Decompress a payload according to its content encoding.

    Raises ValueError for an unknown encoding, corrupt data or output larger than ``max_bytes``.
    """
    if encoding in ("", "identity"):
        return payload
    for wbits in WBITS_BY_ENCODING.get(encoding, ()):
        try:
            content = zlib.decompressobj(wbits).decompress(payload, max_bytes + 1)
        except zlib.error:
            continue
        if len(content) > max_bytes:
            raise ValueError(f"content unpacks to more than {max_bytes} bytes")
        return content
    raise ValueError(f"cannot undo content coding {encoding}")


def decode(content: bytes, content_type: str) -> str:
    """Decode using the header's charset, falling back to the page's charset and then UTF-8."""
    charset_match = CHARSET_PATTERN.search(content_type) or CHARSET_PATTERN.search(
        content[:1024].decode("latin-1")
    )
    try:
        text = content.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = content.decode("utf-8", "replace")
    return text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")


def parse_html(markup: str) -> Page:
    """Extract the visible text (one line per block), title and unresolved link URLs."""
    parts = TAG_PATTERN.split(
        HIDDEN_CONTENT_PATTERN.sub("", markup.replace(LINE_BREAK, ""))
    )
    tags = [tag.lower() for tag in parts[1::3]]
    attributes = parts[2::3]
    title = parts[3 * tags.index("title") + 3] if "title" in tags else None
    url_matches = (
        URL_ATTRIBUTE_PATTERN.search(attrs)
        for tag, attrs in zip(tags, attributes)
        if tag in LINK_TAGS
    )
    links = [
        html.unescape(match[match.lastindex]).strip() for match in url_matches if match
    ]

    parts[1::3] = [TAG_REPLACEMENTS.get(tag, "") for tag in tags]
    del parts[2::3]
    lines = (
        " ".join(line.split())
        for line in html.unescape("".join(parts)).split(LINE_BREAK)
    )
    text = "\n".join(filter(None, lines))
    return Page(text, title and " ".join(html.unescape(title).split()), links)
