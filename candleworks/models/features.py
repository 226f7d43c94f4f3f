"""Assembly of Spark ML feature vectors from column expressions."""

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame


def assemble_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add the vector column `features`, assembled from named expressions."""
    columns = {f"feature_{name}": feature for name, feature in features.items()}
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(
        df.withColumns(columns)
    )
