"""Column expressions and settings shared by several operators."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

# ASCII whitespace, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def wrap_in_struct(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each document in a `row` struct and add `columns` alongside it, avoiding column name collisions."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)
