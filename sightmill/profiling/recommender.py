"""Train a product recommender on historical buyer data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    FeatureHasher,
    IndexToString,
    SQLTransformer,
    StringIndexer,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sightmill.functions.text import named

PREDICTION = "predicted_product"

# With 12 bins per natural log unit, each is about 9% wide. Every rating or year of education gets its own bin,
# and incomes of any size fall into a few dozen, without scanning the data for bin edges.
_BINS_PER_LOG_UNIT = 12
_HASH_BUCKETS = 2**14


@dataclass(frozen=True)
class Recommender:
    """A product recommender. ``model`` supports MLlib save and load, and is None if no training row had a label."""

    model: PipelineModel | None

    def recommend(self, customers_df: DataFrame) -> DataFrame:
        """Add the predicted product column. Missing features and unseen values are supported."""
        if self.model is None:
            return customers_df.withColumn(PREDICTION, lit(None).cast("string"))
        return self.model.transform(customers_df).select(
            *map(named, customers_df.columns), PREDICTION
        )


def fit_recommender(
    df: DataFrame, label_column: str, numeric: Sequence[str], categorical: Sequence[str]
) -> Recommender:
    """Fit a naive Bayes classifier on categorical and log-binned numeric features.

    Training is count-based, so it takes two scans regardless of table size and gives the same model for any
    partitioning. An iterative classifier would scan the table dozens of times.
    """
    training_df = df.where(named(label_column).isNotNull())
    if training_df.isEmpty():
        return Recommender(None)
    label_indexer = StringIndexer(
        inputCol=label_column, outputCol="_label", stringOrderType="alphabetAsc"
    ).fit(training_df)

    bin_exprs = {
        f"_band_{index}": f"string(floor(sign(`{name}`) * log1p(abs(double(`{name}`))) * {_BINS_PER_LOG_UNIT}))"
        for index, name in enumerate(numeric)
    }
    select_list = ", ".join(
        ["*", *(f"{expr} AS {name}" for name, expr in bin_exprs.items())]
    )
    stages = [
        SQLTransformer(statement=f"SELECT {select_list} FROM __THIS__"),
        FeatureHasher(
            inputCols=[*bin_exprs, *categorical],
            outputCol="_traits",
            numFeatures=_HASH_BUCKETS,
        ),
        NaiveBayes(
            featuresCol="_traits",
            labelCol="_label",
            predictionCol="_choice",
            rawPredictionCol="",
            probabilityCol="",
            # Smoothing is added to every hash bucket, used or not, so it must be small.
            smoothing=1e-3,
        ),
        IndexToString(
            inputCol="_choice", outputCol=PREDICTION, labels=label_indexer.labels
        ),
    ]
    return Recommender(
        Pipeline(stages=stages).fit(label_indexer.transform(training_df))
    )
