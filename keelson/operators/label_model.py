"""A stored model that labels rows by their features, for tables too large to compare every row with every other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame


def train_label_model(labeled: DataFrame, features: Sequence[str], label: str, path: str, trees: int = 30, depth: int = 10, seed: int = 7) -> None:
    """Train a random forest on labeled rows and store it in the new folder ``path``.

    Labels are taken as written. Trees are grown on the executors from counts of binned features, so no task
    needs all rows. A table without rows can't be learned from and raises an error.
    """
    if labeled.isEmpty():
        raise ValueError("there are no labeled rows to learn from")
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    indexer = StringIndexer(inputCol=label, outputCol="_label").fit(labeled)
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", predictionCol="_predicted", numTrees=trees, maxDepth=depth, seed=seed)
    trained = forest.fit(assembler.transform(indexer.transform(labeled)))
    names = IndexToString(inputCol="_predicted", outputCol="_name", labels=indexer.labels)
    PipelineModel([assembler, trained, names]).save(path)


def predict_labels(df: DataFrame, label: str, path: str) -> DataFrame:
    """``df`` with ``label`` replaced by what the model stored at ``path`` predicts; each row is judged on its own."""
    predicted = PipelineModel.load(path).transform(df)
    return predicted.select(*[c for c in df.columns if c != label], predicted["_name"].alias(label))
