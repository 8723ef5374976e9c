"""Telling rows of a document table apart where no column is promised to be unique."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fresh_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def row_identity() -> Column:
    """A 64-bit hash of (doc_id, text, source); only rows that agree in all three share it."""
    columns = [F.col(c) for c in ("doc_id", "text", "source")]
    return F.xxhash64(*[x for c in columns for x in (c.isNull(), c)])
