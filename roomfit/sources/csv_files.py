"""Delimited-file readers and writers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Header names, every column as text; spaces kept, empty fields NULL."""
    return (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )


def _exact_reader(spark: SparkSession, null: str) -> DataFrameReader:
    """Reads text as it was: outer spaces, doubled quotes and quoted line breaks; ``null`` and empty fields are missing.

    A file whose fields may hold line breaks can't be cut, so one task reads
    each file; write large tables as many files.
    """
    options = {"multiLine": True, "quote": '"', "escape": '"', "nullValue": null, "emptyValue": null}
    return spark.read.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **options)


def read_csv_inferred(spark: SparkSession, path: str, null: str = "NA") -> DataFrame:
    """Header names and inferred types; ``null`` and empty fields are missing.

    Inference needs an extra pass over the data, and takes text of digits for
    numbers; prefer ``read_csv_typed`` where the types are known.
    """
    return _exact_reader(spark, null).option("header", True).option("inferSchema", True).csv(path)


def read_csv_typed(spark: SparkSession, path: str, types: Mapping[str, str], null: str = "NA") -> DataFrame:
    """Header names, with the types that ``types`` declares by column name; other columns stay text.

    Nothing is guessed from the values, so text of digits keeps its leading
    zeros.  A value that its type can't hold is missing.
    """
    rows = _exact_reader(spark, null).option("header", True).csv(path)
    columns = [F.col(f"`{c}`") for c in rows.columns]
    return rows.select(*[c.try_cast(types[n]).alias(n) if n in types else c for n, c in zip(rows.columns, columns)])


def read_csv_named(spark: SparkSession, path: str, schema: StructType | str, skip_header: bool = False, null: str = "NA") -> DataFrame:
    """Columns named and typed by a supplied schema, bound by position."""
    return _exact_reader(spark, null).schema(schema).option("header", skip_header).csv(path)


def _writer(df: DataFrame) -> DataFrameWriter:
    """Writes a header, keeps spaces at the ends of values, and doubles quotes inside them."""
    writer = df.write.mode("overwrite").option("header", True).option("escape", '"')
    return writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Publish a small result as one CSV file with a header, replacing the folder.

    All rows pass through one writer task, so use it for bounded results only;
    the computation before the final exchange keeps its parallelism.
    """
    _writer(df.repartition(1)).csv(path)


def write_csv_null_token(df: DataFrame, path: str, null: str = "NA") -> None:
    """CSV with a header, no index column, and ``null`` for missing values."""
    _writer(df).option("nullValue", null).csv(path)
