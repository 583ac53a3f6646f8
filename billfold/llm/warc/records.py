"""Column expressions for building WARC records."""

import uuid
from collections.abc import Callable, Mapping
from string import ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    replace,
    sha1,
    substring,
    transform,
    translate,
)

# The base-32 digits produced by ``conv``, and the RFC 4648 base32 alphabet.
_CONV_DIGITS = digits + ascii_uppercase[:22]
_BASE32 = ascii_uppercase + "234567"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def sha1_digest(content: Column) -> Column:
    """Return a WARC labelled digest: ``sha1:`` followed by the base32-encoded hash."""

    def to_base32(hex_digest: Column) -> Column:
        groups = (
            conv(substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 41, 10)
        )
        return translate(
            concat(*(lpad(g, 8, "0") for g in groups)), _CONV_DIGITS, _BASE32
        )

    return concat(lit("sha1:"), _evaluate_once(sha1(content), to_base32))


def record_id(name: Column) -> Column:
    """Build a record ID from the UUIDv5 of ``name``, so it is deterministic across task retries."""

    def to_uuid(hex_digest: Column) -> Column:
        variant = translate(substring(hex_digest, 17, 1), digits + "abcdef", "89ab" * 4)
        a, b, c, d, e = (
            substring(hex_digest, *span)
            for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        )
        return concat_ws("-", a, b, concat(lit("5"), c), concat(variant, d), e)

    name_hash = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    return concat(lit("<urn:uuid:"), _evaluate_once(name_hash, to_uuid), lit(">"))


def warc_record(
    record_type: str, headers: Mapping[str, Column], block: Column
) -> Column:
    """Serialize a record to bytes with its block digest and length; null if the block is null.

    Null headers are omitted, and line breaks in header values are percent-encoded.
    """

    def format_header(name: str, value: Column) -> Column:
        for character, escaped in (("\r", "%0D"), ("\n", "%0A")):
            value = replace(value, lit(character), lit(escaped))
        return concat(lit(f"{name}: "), value, lit("\r\n"))

    def serialize(content: Column) -> Column:
        fields = {
            **headers,
            "WARC-Block-Digest": sha1_digest(content),
            "Content-Length": length(content).cast("string"),
        }
        prefix = lit(f"WARC/1.1\r\nWARC-Type: {record_type}\r\n")
        header = concat_ws(
            "",
            prefix,
            *(format_header(*field) for field in fields.items()),
            lit("\r\n"),
        )
        return concat(header.cast("binary"), content, lit(b"\r\n\r\n"))

    return _evaluate_once(block.cast("binary"), serialize)
