"""Derive metadata (WAT) and plain-text conversion (WET) records from WARC response records.

Both reference the response through ``WARC-Refers-To``. The metadata record contains a JSON envelope
with all of the source's WARC and HTTP headers and digests, the page's title, meta tags and links,
and the conversion record's id. The job is a single projection and needs no shuffle.
"""

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from billfold.llm.runtime import map_by_bytes, unwrap_struct
from billfold.llm.warc import messages
from billfold.llm.warc.markup import parse_page
from billfold.llm.warc.records import record_id, warc_record

_HEADER_PAIRS_TYPE = "array<struct<name string, value string>>"
_PARSED_RECORD_SCHEMA = f"""
    kind string, record_id string, target_uri string, date string, block_digest string,
    payload_digest string, digests_valid boolean, warc_headers {_HEADER_PAIRS_TYPE}, status int,
    http_headers {_HEADER_PAIRS_TYPE}, payload_bytes long, title string, metas {_HEADER_PAIRS_TYPE},
    links array<struct<path string, url string, text string>>, text string, problem string"""
_STATUS_LINE = re.compile(r"HTTP/[0-9.]+ +([0-9]{3})\b")
_HTML_MEDIA_TYPES = ("text/html", "application/xhtml+xml")


def derive_records(
    records_df: DataFrame, max_inflated_bytes: int = 1 << 27
) -> DataFrame:
    """Replace the binary ``record`` column with derived columns, returning one row per response.

    Adds ``refers_to``, ``target_uri``, ``status``, ``digests_valid``, ``text``,
    ``metadata_record``, ``conversion_record`` and ``problem`` (the error message, if any).
    Existing columns with these names are overwritten, and other columns are preserved.

    Other record types are filtered out. Only HTML and plain-text payloads produce a conversion
    record, which may be empty. A response whose payload is unreadable, or decompresses to more than
    ``max_inflated_bytes``, still produces a metadata record. A null, truncated or malformed record
    produces a row with only ``problem`` set. Ids and dates are derived from the source record, so
    duplicate rows and task retries produce identical records.
    """
    parsed_schema = StructType.fromDDL(_PARSED_RECORD_SCHEMA)
    arrow_type = to_arrow_type(parsed_schema)
    parse_record = partial(_parse_record, max_inflated_bytes=max_inflated_bytes)

    def parse_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        parsed_records = pa.array(
            map(parse_record, batch["record"].to_pylist()), arrow_type
        )
        return pa.record_batch({"row": batch["row"], "source": parsed_records})

    passthrough_struct = struct("*").withField("record", lit(True)).alias("row")
    wrapped_df = records_df.select(passthrough_struct, "record")
    schema = StructType(
        [wrapped_df.schema["row"], StructField("source", parsed_schema)]
    )
    parsed_df = (
        map_by_bytes(wrapped_df, "record", parse_batch, schema)
        .select("row", "source.*")
        .where("kind = 'response' OR problem IS NOT NULL")
        .withColumn("conversion_id", when(isnotnull("text"), _derived_id("conversion")))
    )
    envelope = when(isnotnull("record_id"), to_json(_build_wat_envelope()))
    derived_columns = {
        "refers_to": col("record_id"),
        **{
            name: col(name)
            for name in ("target_uri", "status", "digests_valid", "text")
        },
        "metadata_record": _build_derived_record(
            "metadata", _derived_id("metadata"), "application/json", envelope
        ),
        "conversion_record": _build_derived_record(
            "conversion", col("conversion_id"), "text/plain; charset=utf-8", col("text")
        ),
        "problem": col("problem"),
    }
    return unwrap_struct(
        parsed_df.withColumns(derived_columns), "row", *derived_columns
    ).drop("record")


def _derived_id(record_type: str) -> Column:
    return record_id(concat("record_id", lit(f"#{record_type}")))


def _build_derived_record(
    record_type: str, derived_id: Column, content_type: str, block: Column
) -> Column:
    headers = {
        "WARC-Record-ID": derived_id,
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("record_id"),
        "Content-Type": lit(content_type),
    }
    return warc_record(record_type, headers, block)


def _build_wat_envelope() -> Column:
    return expr("""
        named_struct('Envelope', named_struct(
            'WARC-Headers', warc_headers,
            'Block-Digest', block_digest,
            'Payload-Digest', payload_digest,
            'Digests-Valid', digests_valid,
            'HTTP-Response', named_struct(
                'Status', status, 'Headers', http_headers, 'Entity-Length', payload_bytes),
            'HTML', named_struct('Title', title, 'Metas', metas, 'Links', links),
            'Conversion-Record-ID', conversion_id,
            'Problem', problem))""")


def _parse_record(record: bytes | None, max_inflated_bytes: int) -> dict:
    """Parse a WARC record. If unreadable, return the fields parsed so far and set ``problem``."""
    parsed = {}
    try:
        version, headers, body = messages.split_message(record or b"")
        header_map = messages.headers_to_dict(headers)
        content_length = header_map.get("content-length", "")
        if not version.startswith("WARC/") or not re.fullmatch(
            "[0-9]{1,18}", content_length
        ):
            raise messages.UnreadableError("not a WARC record")
        if len(body) < int(content_length):
            raise messages.UnreadableError("truncated record")
        parsed["kind"] = header_map.get("warc-type", "").lower()
        if parsed["kind"] == "response":
            for name in (
                "record_id",
                "target_uri",
                "date",
                "block_digest",
                "payload_digest",
            ):
                parsed[name] = header_map.get(f"warc-{name.replace('_', '-')}")
            if parsed["record_id"] is None:
                raise messages.UnreadableError("response without an id")
            parsed["warc_headers"] = headers
            _parse_response(body[: int(content_length)], parsed, max_inflated_bytes)
    except messages.UnreadableError as error:
        parsed["problem"] = str(error)
    return parsed


def _parse_response(block: bytes, parsed: dict, max_inflated_bytes: int) -> None:
    parsed["digests_valid"] = messages.digest_matches(parsed["block_digest"], block)
    status_line, headers, body = messages.split_message(block)
    if not (status_match := _STATUS_LINE.match(status_line)):
        raise messages.UnreadableError("not an HTTP response")
    header_map = messages.headers_to_dict(headers)
    payload = messages.decode_chunked_body(body, header_map)
    parsed.update(
        status=int(status_match[1]), http_headers=headers, payload_bytes=len(payload)
    )

    # Crawlers differ on whether the payload digest covers the transfer encoding.
    expected_digest = parsed["payload_digest"]
    payload_valid = messages.digest_matches(
        expected_digest, payload
    ) or messages.digest_matches(expected_digest, body)
    if payload_valid is not None:
        parsed["digests_valid"] = payload_valid and parsed["digests_valid"] is not False

    media_type = header_map.get("content-type", "").partition(";")[0].strip().lower()
    if media_type == "text/plain":
        parsed["text"] = messages.decode_payload(
            payload, header_map, max_inflated_bytes
        )
    elif media_type in _HTML_MEDIA_TYPES or (
        not media_type and payload.lstrip().startswith(b"<")
    ):
        page = parse_page(
            messages.decode_payload(payload, header_map, max_inflated_bytes)
        )
        parsed.update(page._asdict())
