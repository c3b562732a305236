"""Decode substitution-cipher messages using the cipher table in each message's folder."""

from pyspark.sql import DataFrame, SparkSession

from quillwort.operators.decoding import decode_messages
from quillwort.plans.concurrency import map_concurrently
from quillwort.plans.workspace import resolve_output_dir
from quillwort.sources.catalog import Database
from quillwort.sources.formats import parse_cipher, parse_message
from quillwort.sources.tables import TableSource, read_table

PARSERS = {"message": parse_message, "cipher": parse_cipher}


def cipher_decode_messages(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    database: str = "notes",
) -> DataFrame:
    """Load every folder's ``cipher.txt`` and ``message.txt`` into tables and decode the message."""
    db = Database(spark, database, resolve_output_dir(spark, output, database))

    def load_table(name: str) -> DataFrame:
        lines_df = read_table(spark, source, "dump_lines", file_name=f"{name}.txt")
        return db.load_table(
            name, PARSERS[name](lines_df.select("folder", "line"))
        ).read()

    messages_df, ciphers_df = map_concurrently(spark, load_table, PARSERS)
    return decode_messages(messages_df, ciphers_df, "folder")
