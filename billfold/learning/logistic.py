"""Logistic regression over low-cardinality features.

Rows with identical features and label are aggregated into one weighted row before fitting. The
input is therefore scanned once regardless of the number of iterations, and the training set size
depends on feature cardinality rather than on the number of invoices.
"""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, lit

from billfold.sources.scratch import checkpoint

_L2_PENALTY = 1e-3


class PersistedLogisticModel:
    """Binary logistic regression over the given feature columns, persisted at ``path``."""

    def __init__(self, path: str, feature_cols: Iterable[str]):
        self._path = path
        self._features = list(feature_cols)
        self._model: LogisticRegressionModel | None = None

    def fit(self, df: DataFrame, label_col: str) -> None:
        """Fit and overwrite the saved model. The weights do not depend on input row order."""
        counts = df.groupBy(*self._features, label_col).count()
        observed = counts.select(self._values(), col(label_col).cast("double"), "count")
        # Add one synthetic example per class so the fit is defined even if either or both are absent.
        synthetic = df.sparkSession.range(2, numPartitions=1).select(
            array_repeat(lit(0.0), len(self._features)),
            col("id").cast("double"),
            lit(1),
        )
        examples = (
            observed.union(synthetic).toDF("values", "label", "count").repartition(1)
        )
        sorted_examples = checkpoint(examples.sortWithinPartitions(*examples.columns))

        estimator = LogisticRegression(
            weightCol="count", regParam=_L2_PENALTY, tol=1e-4
        )
        self._model = estimator.fit(
            sorted_examples.withColumn("features", array_to_vector("values"))
        )
        self._model.write().overwrite().save(self._path)

    def with_chance(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability of the positive class as ``output_col``."""
        model = self._model or LogisticRegressionModel.load(self._path)
        scored = model.transform(
            df.withColumn("features", array_to_vector(self._values()))
        )
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )

    def _values(self) -> Column:
        return array(*(col(name).cast("double") for name in self._features))
