"""Estimate the probability that an extracted header is correct, using issuer records as labels.

Incorrect headers tend to show error indicators: inconsistent amounts, blank fields, or a name never
seen on a correct header. The model learns a weight for each indicator, so new headers can be scored
before their issuer records are available.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from billfold import statuses
from billfold.audits.issuer import COMPARED_FIELDS, conform_issuer_records
from billfold.concurrency import run_concurrently
from billfold.learning.logistic import PersistedLogisticModel
from billfold.operators.joins import lookup_join
from billfold.plans.current import get_latest_headers
from billfold.plans.silver import PARTIES, AMOUNT_TOLERANCE, PartyColumns
from billfold.sources.warehouse import FolderWarehouse

_OUTCOMES = {"right": "is_right", "wrong": "NOT is_right"}

# Matches all-uppercase names, a digit next to a letter, extra whitespace or a trailing period.
_MALFORMED_NAME_PATTERN = r"^\P{Ll}*$|\p{L}[0-9]|[0-9]\p{L}|\s\s|^\s|[\s.]$"

# Each indicator is a SQL predicate on a header; a null result is treated as false.
_ERROR_INDICATORS = {
    "odd_number": "invoice_number NOT RLIKE '^[A-Za-z]*-?[0-9]+$'",
    "number_not_in_file_name": "NOT contains(file_name, invoice_number)",
    "digits_not_in_file_name": "NOT contains(file_name, regexp_substr(invoice_number, '[0-9]+$'))",
    "no_date": "invoice_date IS NULL",
    "dated_after_extraction": "unix_date(invoice_date) * 86400L > unix_seconds(extracted_at)",
    "extracted_late": "(unix_date(invoice_date) + 30) * 86400L < unix_seconds(extracted_at)",
    "no_currency": "stated_currency IS NULL",
    "odd_currency": "stated_currency NOT RLIKE '^[A-Z]{3}$'",
    "no_subtotal": "subtotal IS NULL",
    "no_tax": "tax_amount IS NULL",
    "total_withheld": f"total_amount IS NULL AND extraction_status = '{statuses.PARTIAL}'",
    "total_lost": f"total_amount IS NULL AND extraction_status <> '{statuses.PARTIAL}'",
    "tax_off": f"abs(subtotal * tax_rate_pct / 100 - tax_amount) > {AMOUNT_TOLERANCE}",
    "total_off": "subtotal + tax_amount <> total_amount",
} | {
    f"{party.name}_{indicator}": condition
    for party in PARTIES
    for indicator, condition in {
        "blank": f"coalesce({party.name}, '') = ''",
        "unproven": f"{party.name}_right = 0",
        "refuted": f"{party.name}_right = 0 AND {party.name}_wrong > 0",
        "mangled": f"{party.name}_right = 0 AND {party.name} RLIKE r'{_MALFORMED_NAME_PATTERN}'",
    }.items()
}


def build_header_features(headers: DataFrame) -> DataFrame:
    """Return the latest header for each invoice number, with the model's input columns."""
    return get_latest_headers(
        headers.withColumn("stated_currency", col("currency")),
        *COMPARED_FIELDS.values(),
        "file_name",
        "stated_currency",
        "tax_rate_pct",
        "extraction_status",
        "extracted_at",
    )


def with_labels(features: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add the ``is_right`` label: an issuer record exists and every compared field matches it."""
    fields_match = " AND ".join(
        f"issued.{column} <=> {column}" for column in COMPARED_FIELDS.values()
    )
    joined = features.join(conform_issuer_records(metadata), "invoice_number", "left")
    return joined.withColumn(
        "is_right", expr(f"issued IS NOT NULL AND {fields_match}")
    ).drop("issued")


class ConfidenceModel:
    """Confidence model persisted in ``folder`` as per-name label counts and indicator weights."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = FolderWarehouse(spark, folder)
        self._weights = PersistedLogisticModel(f"{folder}/weights", _ERROR_INDICATORS)

    def train(self, labelled: DataFrame) -> None:
        """Train on the output of ``with_labels``, overwriting the saved model."""

        def write_label_counts(party: PartyColumns) -> None:
            counts = [
                expr(f"count_if({condition}) AS {party.name}_{outcome}")
                for outcome, condition in _OUTCOMES.items()
            ]
            self._tables.overwrite(
                party.name, labelled.groupBy(party.name).agg(*counts)
            )

        run_concurrently(
            self._tables.spark,
            *(partial(write_label_counts, party) for party in PARTIES),
        )
        self._weights.fit(self._with_signs(labelled, training=True), "is_right")

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``confidence``, the predicted probability that each header is correct."""
        scored = self._weights.with_chance(self._with_signs(features), "confidence")
        return scored.select(*features.columns, "confidence")

    def _with_signs(self, features: DataFrame, training: bool = False) -> DataFrame:
        """Add the error indicators. Training uses leave-one-out counts to avoid target leakage."""
        label_counts = {}
        for party in PARTIES:
            features = lookup_join(features, self._tables.read(party.name), party.name)
            for outcome, condition in _OUTCOMES.items():
                count_col = f"{party.name}_{outcome}"
                contribution = f"int({condition})" if training else "0"
                label_counts[count_col] = expr(
                    f"coalesce({count_col} - {contribution}, 0)"
                )
        indicators = {
            name: expr(f"({condition}) IS TRUE")
            for name, condition in _ERROR_INDICATORS.items()
        }
        return features.withColumns(label_counts).withColumns(indicators)
