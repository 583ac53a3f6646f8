"""Match headers to line items from the same extraction run, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions.money import MONEY, MONEY_SUM
from billfold.functions.text import is_non_empty
from billfold.operators.joins import null_safe_join, union_all
from billfold.plans.current import (
    LINE_KEY,
    EXTRACTION_KEY,
    line_amounts,
    totals_by_extraction,
)
from billfold.plans.silver import conform_headers
from billfold.sources.merge_table import MergeTable, invoice_number_range
from billfold.sources.schemas import Schema
from billfold.sources.scratch import cached
from billfold.streaming.job import StreamingJob
from billfold.streaming.ledger import DeduplicationStore

# Lines are timestamped up to ten minutes after the headers of their extraction run.
MAX_LINE_DELAY_MICROS = 10 * 60 * 1_000_000

_HEADER_SCHEMA: Schema = {
    "file_name": "string",
    "extracted_at": "timestamp",
    "invoice_number": "string",
    "subtotal": MONEY,
}
_EXTRACTION_KEY_SCHEMA: Schema = {
    "invoice_number": "string",
    "extracted_at": "timestamp",
    "file_name": "string",
}
_LINE_SCHEMA: Schema = {
    **_EXTRACTION_KEY_SCHEMA,
    "line_number": "bigint",
    "line_total": MONEY,
}
_LINE_TOTALS_SCHEMA: Schema = {"line_count": "bigint", "line_sum": MONEY_SUM}
_EXTRACTION_TOTALS_SCHEMA: Schema = _EXTRACTION_KEY_SCHEMA | _LINE_TOTALS_SCHEMA
_MATCHES_SCHEMA: Schema = _HEADER_SCHEMA | _LINE_TOTALS_SCHEMA


class HeaderLineMatch(StreamingJob):
    """Maintains the line count and line sum for every header that has an invoice number.

    A stream-stream outer join would require a watermark, which would drop late rows and delay the
    latest headers. Instead, the line stream is aggregated to one row per extraction and persisted,
    and the headers of every invoice affected by a micro-batch are rematched.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._lines = DeduplicationStore(
            spark, f"{folder}/lines", _LINE_SCHEMA, LINE_KEY
        )
        partitioning = invoice_number_range()
        self._line_runs = MergeTable(
            spark,
            f"{folder}/line_runs",
            _EXTRACTION_TOTALS_SCHEMA,
            EXTRACTION_KEY,
            partitioning,
        )
        self._matches = MergeTable(
            spark, f"{folder}/matches", _MATCHES_SCHEMA, EXTRACTION_KEY, partitioning
        )

    def changes(self, headers: DataFrame, lines: DataFrame) -> DataFrame:
        numbered_headers = conform_headers(
            headers.filter(is_non_empty("invoice_number"))
        ).select(*_HEADER_SCHEMA)
        return union_all([numbered_headers, line_amounts(lines)])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_lines = self._lines.admit(batch.filter("line_number IS NOT NULL"), batch_id)
        self._line_runs.merge(totals_by_extraction(new_lines), _add_up, batch_id)

        incoming_headers = batch.filter("line_number IS NULL").select(*_HEADER_SCHEMA)
        affected_matches = self._matches.read_matching(
            new_lines.select("invoice_number")
        )
        with cached(
            affected_matches.select(*_HEADER_SCHEMA)
            .unionByName(incoming_headers)
            .distinct()
        ) as headers:
            self._matches.merge(
                join_headers_to_line_totals(headers, self._line_runs.read_near(headers))
            )

    def result(self) -> DataFrame:
        return self._matches.read()


def join_headers_to_line_totals(
    headers: DataFrame, line_totals: DataFrame
) -> DataFrame:
    """Join each header to the totals of its invoice's lines extracted within the allowed delay.

    Lines with a file name match only that file's header. Timestamps are bucketed by the maximum
    delay, which turns the range join into an equi-join and avoids a many-to-many blowup when an
    invoice number recurs across many runs or files.
    """
    bucket_expr = f"unix_micros(extracted_at) div {MAX_LINE_DELAY_MICROS}"
    header_join_keys = headers.selectExpr(
        *EXTRACTION_KEY, f"explode(array({bucket_expr}, {bucket_expr} + 1)) AS slot"
    ).selectExpr("*", "explode(array_distinct(array(file_name, ''))) AS source")
    bucketed_totals = line_totals.selectExpr(
        "invoice_number",
        f"{bucket_expr} AS slot",
        "file_name AS source",
        "unix_micros(extracted_at) AS stamped",
        *_LINE_TOTALS_SCHEMA,
    )
    matched_totals = header_join_keys.join(
        bucketed_totals, ["invoice_number", "slot", "source"]
    ).filter(
        f"stamped - unix_micros(extracted_at) BETWEEN 0 AND {MAX_LINE_DELAY_MICROS}"
    )
    return null_safe_join(headers, _add_up(matched_totals), EXTRACTION_KEY).fillna(
        {"line_count": 0}
    )


def _add_up(line_totals: DataFrame) -> DataFrame:
    return line_totals.groupBy(*EXTRACTION_KEY).agg(
        *(F.sum(name).alias(name) for name in _LINE_TOTALS_SCHEMA)
    )
