"""I/O for external files: CSV, JSON Lines landing files and datasets referenced by path."""

import re
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.sources import files
from ledgerloom.sources.table import Table

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, quoting all values so no row becomes a blank line."""
    df.write.options(**_CSV_OPTIONS, quoteAll=True).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a CSV file or directory, treating empty values as null.

    If ``schema`` is given, every file's header must match it; otherwise types are inferred.
    ``line_breaks`` enables multiline values, which requires one task to read each whole file.
    Disable it for large files without multiline values so Spark can split them.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=line_breaks, mode="FAILFAST")
    if line_breaks and len(line_endings := _detect_line_endings(spark, path)) == 1:
        # When it auto-detects the line ending, the parser also normalizes it inside quoted values.
        reader = reader.option("lineSep", *line_endings)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(path, schema=schema, enforceSchema=False)


def _detect_line_endings(spark: SparkSession, path: str) -> set[str | None]:
    """Return the distinct header line endings, with None if undetectable (e.g. when compressed)."""

    def detect_line_ending(file: str) -> str | None:
        match = re.search(rb"\r\n|\r|\n", files.read_first_bytes(spark, file, 4096))
        return match[0].decode() if match and file.lower().endswith(".csv") else None

    return {
        detect_line_ending(unquote(file)) for file in spark.read.text(path).inputFiles()
    }


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV if the path ends in ``.csv``, otherwise a Parquet file, directory, glob or table."""
    if PurePosixPath(path).suffix.lower() == ".csv":
        return read_csv(spark, path, schema, line_breaks)
    return Table(spark, path, schema).read()


def dataset_name(path: str) -> str:
    """Return the final path component without its extension."""
    return PurePosixPath(path).stem


def write_documents(responses: DataFrame, output_dir: str) -> None:
    """Write text files to a new directory, with one line per non-null ``body``."""
    bodies = responses.filter(F.isnotnull("body"))
    bodies.select(F.regexp_replace("body", r"[\r\n]", " ")).write.text(output_dir)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read landing text files into a ``body`` column, one row per line."""
    return spark.read.schema("body STRING").text(path)
