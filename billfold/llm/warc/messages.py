"""Parse an archived HTTP response: split its headers, verify digests and decode the body."""

import base64
import codecs
import hashlib
import re
import zlib
from contextlib import suppress

Headers = list[tuple[str, str]]

_BLANK_LINE = re.compile(rb"\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\r?\n?([0-9a-fA-F]{1,16})[ \t]*+(?:;[^\n]*+)?\r?\n")
_CHARSET = re.compile(r"""charset\s*+=\s*+["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Number of leading bytes that browsers scan for a charset declaration.
_PRESCAN_BYTES = 1024


class UnreadableError(ValueError):
    """Raised when a record or payload cannot be parsed or decoded."""


def split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a message into its start line, headers (in order, including duplicates) and body."""
    separator = _BLANK_LINE.search(message)
    if not separator:
        raise UnreadableError("headers without an end")
    header_block = message[: separator.start()]
    try:
        start_line, *lines = header_block.decode().split("\n")
    except UnicodeDecodeError:
        start_line, *lines = header_block.decode("latin-1").split("\n")
    headers = []
    for line in lines:
        if line.startswith((" ", "\t")) and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip(" \t\r")))
    return start_line.strip(), headers, message[separator.end() :]


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def digest_matches(digest: str | None, content: bytes) -> bool | None:
    """Verify a labelled base32 or hex digest. Return None if it is missing or unsupported."""
    algorithm, _, expected = (
        (digest or "").lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return expected.rstrip("=") in (actual_base32.rstrip("="), actual.hex())


def decode_chunked_body(body: bytes, headers: dict[str, str]) -> bytes:
    """Decode chunked transfer encoding, if any. Some crawlers dechunk but keep the header."""
    if "chunked" not in headers.get(
        "transfer-encoding", ""
    ).lower() or not _CHUNK_SIZE.match(body):
        return body
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE.match(body, position)) and (
        size := int(size_match[1], 16)
    ):
        position = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks)


def decode_payload(payload: bytes, headers: dict[str, str], max_bytes: int) -> str:
    """Decompress and decode a payload, replacing undecodable bytes with U+FFFD."""
    content = _decompress_payload(
        payload, headers.get("content-encoding", "").lower(), max_bytes
    )
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    for charset in (
        bom_charsets
        or _CHARSET.findall(headers.get("content-type", ""))
        or _find_declared_charsets(content)
    ):
        with suppress(LookupError, ValueError):
            # Browsers decode ASCII and ISO-8859-1 as their superset, Windows-1252.
            is_legacy = codecs.lookup(charset).name in ("ascii", "iso8859-1")
            text = content.decode("cp1252" if is_legacy else charset, "replace")
            return (
                text
                if charset.lower() == "utf-8"
                else text.encode(errors="replace").decode()
            )
    return content.decode(errors="replace")


def _find_declared_charsets(content: bytes) -> list[str]:
    return _CHARSET.findall(content[:_PRESCAN_BYTES].decode("latin-1"))


def _decompress_payload(payload: bytes, content_encoding: str, max_bytes: int) -> bytes:
    if content_encoding in ("", "identity"):
        return payload
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (zlib.MAX_WBITS + 32, -zlib.MAX_WBITS):
            with suppress(zlib.error):
                content = zlib.decompressobj(wbits).decompress(payload, max_bytes + 1)
                if len(content) > max_bytes:
                    raise UnreadableError(f"payload inflates beyond {max_bytes} bytes")
                return content
    raise UnreadableError(f"payload can't be read as {content_encoding}")
