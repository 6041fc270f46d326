"""Shared definitions for corpus operators: words, document keys and passthrough columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY_COLUMNS = ["id", "version"]

_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> list[Column]:
    """Return a non-null, two-column composite key that identifies and orders documents.

    Rows with the same ``doc_id`` and ``text`` share a key. Documents sort by id, nulls last; a hash
    of the text distinguishes and orders different texts with the same id.
    """
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(doc_id, text_or_empty()).alias("version"),
    ]


def null_last_key(name: Column) -> Column:
    """Return a non-null join key for a nullable name that sorts by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("+"), name.cast("string")), F.lit("~"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; inlined in a lambda it is evaluated per element."""
    return F.transform(F.array(value), body)[0]


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid clashes with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Select the fields of ``row``, then ``added_cols``, which replace fields of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols], *added_cols
    )
