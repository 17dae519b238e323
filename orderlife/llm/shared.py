"""Storing intermediate tables where every executor can read them, and dropping rejected documents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlife.sources.store import shared_root


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return the written table.

    Later steps read the files instead of computing ``df`` again, also after an executor is lost,
    and Spark knows their size when it chooses a join.
    """
    path = f"{shared_root(df.sparkSession)}/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, rejected: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in the first column of ``rejected``; rows without an id stay."""
    ids = rejected.select(F.col(rejected.columns[0]).alias("_rejected_id")).where("_rejected_id IS NOT NULL").distinct()
    return docs.join(ids, docs[doc_id] == ids["_rejected_id"], "left_anti")


def text_of(docs: DataFrame, column: str) -> Column:
    """A text column as string, whatever type an empty or all-null input gave it."""
    return docs[column].cast("string")
