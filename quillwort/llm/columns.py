"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel for null ids, so those documents sort last.
MAX_ID = (1 << 63) - 1


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, the only whitespace Java's ``\\s`` matches."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def has_word(text: Column) -> Column:
    """Return whether the text contains any character other than ASCII whitespace."""
    return text.rlike(r"\S")


def document_key() -> Column:
    """Return a document's identity and sort key: its id, then a text hash for duplicate ids."""
    position = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return F.struct(
        position.alias("position"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def packed(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions, and add ``columns``."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(n) for n, c in columns.items())
    )


def unpack_columns(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Reverse :func:`packed`. ``columns`` overwrite columns of the same name or are appended."""
    fields = rows.schema["row"].dataType.names
    restored = {name.lower(): F.col("row")[name].alias(name) for name in fields}
    return rows.select(
        *(restored | {n: c.alias(n) for n, c in columns.items()}).values()
    )
