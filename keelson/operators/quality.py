"""Catalog validation: rules that decide whether a movie row can feed the keyword job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.text import is_blank, split_keep_empty

# Reasons a movie is quarantined, in the order the rules are checked.
TITLE_MISSING = "title_missing"
GENRES_MISSING = "genres_missing"
GENRE_MALFORMED = "genre_malformed"


def quarantine_reason(title: str = "title", genres: str = "genres") -> Column:
    """The first failed rule for a movie row, or null when it passes every rule."""
    malformed = F.exists(
        split_keep_empty(genres, "|"), lambda g: (g == "") | g.rlike(r"^(?U)\s") | g.rlike(r"(?U)\s$")
    )
    return (
        F.when(F.col(title).isNull() | is_blank(title), F.lit(TITLE_MISSING))
        .when(F.col(genres).isNull() | (F.col(genres) == ""), F.lit(GENRES_MISSING))
        .when(malformed, F.lit(GENRE_MALFORMED))
    )


def split_quarantine(movies: DataFrame, key: str = "movie_id") -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(clean, quarantine)``; the quarantine holds the key and the reason."""
    flagged = movies.withColumn("_reason", quarantine_reason())
    clean = flagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantine = flagged.where(F.col("_reason").isNotNull()).select(key, F.col("_reason").alias("reason"))
    return clean, quarantine
