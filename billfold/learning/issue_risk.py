"""Predict the risk that an invoice is issued without a total, based on issuer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from billfold import statuses
from billfold.learning.logistic import PersistedLogisticModel
from billfold.operators.joins import with_scalar_columns, lookup_join
from billfold.sources.warehouse import FolderWarehouse

_NUM_FOLDS = 5
_FOLD_EXPR = f"int(pmod(xxhash64(invoice_number), {_NUM_FOLDS}))"

# Smooth each vendor's issue rate with this many pseudo-observations at the overall rate.
_PRIOR_INVOICES = 20

# Rounding keeps feature cardinality low regardless of the number of invoices.
_FEATURES = {
    "vendor_effect": "round(ln(coalesce(relative_risk, 1)), 1)",
    "is_foreign": f"currency <> '{statuses.DEFAULT_CURRENCY}'",
    "item_scale": "round(log1p(greatest(num_line_items, 0)), 1)",
    "amount_scale": "round(log10(1 + IF(abs(subtotal) < double('inf'), abs(subtotal), 0)))",
}


class IssueRiskModel:
    """Issue risk model persisted in ``folder`` as per-vendor relative risks and feature weights."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = FolderWarehouse(spark, folder)
        self._weights = PersistedLogisticModel(f"{folder}/weights", _FEATURES)

    def train(self, records: DataFrame) -> None:
        """Train on the records' ``has_issue`` label, overwriting the saved model.

        Vendor risk uses out-of-fold target encoding. Otherwise each invoice's own label would leak
        into the feature and the model would overweight it.
        """
        vendor_risks = self._tables.overwrite("vendors", _compute_vendor_risks(records))
        examples = lookup_join(records, vendor_risks, "vendor_name").withColumn(
            "relative_risk", F.expr(f"risk_without_fold[{_FOLD_EXPR}]")
        )
        self._weights.fit(_with_features(examples), "has_issue")

    def score(self, invoices: DataFrame) -> DataFrame:
        """Add ``risk``, the predicted issue probability. Unseen vendors are treated as average."""
        with_vendor_risk = lookup_join(
            invoices, self._tables.read("vendors"), "vendor_name"
        )
        scored = self._weights.with_chance(_with_features(with_vendor_risk), "risk")
        return scored.select(*invoices.columns, "risk")


def _compute_vendor_risks(records: DataFrame) -> DataFrame:
    """Compute each vendor's smoothed issue rate relative to the overall rate.

    The ratio is computed once over all records and once with each fold held out.
    """

    def build_risk_expr(issue_count: str, invoice_count: str) -> str:
        return f"(({issue_count}) / overall + {_PRIOR_INVOICES}) / ({invoice_count} + {_PRIOR_INVOICES})"

    fold_counts = ", ".join(
        f"struct(count_if(fold = {fold}) AS invoices, count_if(fold = {fold} AND has_issue) AS issues)"
        for fold in range(_NUM_FOLDS)
    )
    vendor_counts = (
        records.withColumn("fold", F.expr(_FOLD_EXPR))
        .groupBy("vendor_name")
        .agg(
            count("*").alias("invoices"),
            count_if("has_issue").alias("issues"),
            F.expr(f"array({fold_counts}) AS folds"),
        )
    )
    overall_rate = records.selectExpr(
        "(count_if(has_issue) + 1) / (count(*) + 2) AS overall"
    )
    out_of_fold_risk = build_risk_expr(
        "issues - fold.issues", "invoices - fold.invoices"
    )
    return with_scalar_columns(vendor_counts, overall_rate).selectExpr(
        "vendor_name",
        f"{build_risk_expr('issues', 'invoices')} AS relative_risk",
        f"transform(folds, fold -> {out_of_fold_risk}) AS risk_without_fold",
    )


def _with_features(invoices: DataFrame) -> DataFrame:
    return invoices.withColumns(
        {name: F.expr(expr) for name, expr in _FEATURES.items()}
    )
