"""Logistic regression over named numeric columns, with a fallback for empty or single-class training data."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import materialize

_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class LogisticModel:
    """Logistic model fitted with Spark ML, evaluated as a column expression and saved as readable JSON."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> "LogisticModel":
        """Fit to the boolean `label_col`. If either class is missing, always predict the smoothed positive rate."""
        train_df = materialize(
            train_df.select(
                *feature_cols, F.col(label_col).cast("double").alias("label")
            )
        )
        count, positives = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if positives in (0, count):
            return cls(math.log((positives + 1) / (count - positives + 1)), {})
        assembled_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(train_df)
        model = LogisticRegression(regParam=1 / count, maxIter=50, tol=1e-4).fit(
            assembled_df
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)),
        )

    @classmethod
    def load(cls, folder: Folder) -> "LogisticModel | None":
        """Load the latest model version from `folder`, or return None if there is none."""
        version = folder.latest("version", holding=_MODEL_FILE)
        return cls(**json.loads(version.read_note(_MODEL_FILE))) if version else None

    def save(self, folder: Folder) -> None:
        """Save this model to `folder` as a new version."""
        folder.claim_next("version").write_note(
            _MODEL_FILE, json.dumps(asdict(self), indent=2)
        )

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        margin = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-margin))
