"""Corpus table schemas and helpers, and the word definition shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import staged
from footfall.sources.tables import DataDir, read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Words are delimited by ASCII whitespace, matching Python's `bytes.split`.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# Small row groups limit memory usage when reading large values back.
BULK_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}


def read_corpus(
    spark: SparkSession, data_dir: DataDir, table: str = "documents"
) -> DataFrame:
    """Read a corpus table with the columns declared in its schema."""
    return read_table(spark, data_dir, table, schemas=SCHEMAS)


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def staged_bulk(rows: DataFrame, label: str) -> DataFrame:
    """Call `staged` with write options suited to rows containing full texts or their token ids."""
    return staged(rows, label, BULK_WRITE_OPTIONS)


def isolate_columns(
    rows: DataFrame, *used_cols: str, **temp_cols: Column
) -> tuple[DataFrame, list[Column]]:
    """Add `temp_cols` to `rows` and alias input columns not in `used_cols` to avoid collisions.

    Also returns the select expressions that restore the original columns.
    """
    aliases = [
        name.lower() if name.lower() in used_cols else f"input_{position}"
        for position, name in enumerate(rows.columns)
    ]
    renamed_df = rows.select("*", *temp_cols.values()).toDF(*aliases, *temp_cols)
    return renamed_df, [
        F.col(alias).alias(name) for alias, name in zip(aliases, rows.columns)
    ]
