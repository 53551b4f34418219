"""Declared schemas of the corpus tables and their reader."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(base, f"{name}.parquet"))


def columns_but(df: DataFrame, *names: str) -> list[Column]:
    """The columns other than those named, which an operator is about to add."""
    return [F.col(f"`{c}`") for c in df.columns if c not in names]
