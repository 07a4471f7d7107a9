"""Sample CSV files: an id, four measurements and a species label that may be empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SAMPLE_FEATURES = ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]
SAMPLE_SCHEMA = (
    "sample_id bigint, sepal_length_cm double, sepal_width_cm double, "
    "petal_length_cm double, petal_width_cm double, species string"
)
# Header of sample CSV files, in column order.
SAMPLE_CSV_HEADER = ["Id", "SepalLengthCm", "SepalWidthCm", "PetalLengthCm", "PetalWidthCm", "Species"]


def read_samples_csv(spark: SparkSession, path: str) -> DataFrame:
    """Samples from CSV files with a header line, read with a declared schema (no inference).

    An empty species field reads as null. A malformed line or a non-numeric feature fails the read.
    """
    return (
        spark.read.schema(SAMPLE_SCHEMA)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def write_samples_csv(samples: DataFrame, path: str) -> None:
    """Write samples as CSV with the sample header; a null species becomes an empty field."""
    renamed = samples.select([samples[c].alias(h) for c, h in zip(["sample_id", *SAMPLE_FEATURES, "species"], SAMPLE_CSV_HEADER)])
    # Spark trims values on writing unless told not to.
    exact = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    renamed.write.options(**exact).option("header", True).option("quote", '"').option("escape", '"').mode("errorifexists").csv(path)
