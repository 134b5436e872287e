"""Shared helpers for corpus operators: table loading, word patterns and document keys."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    xxhash64,
)

from fadeout.session import materialize, settings
from fadeout.sources.files import repartition_single_file

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

KEY = "doc_key"


def read_dataset_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``, repartitioning a single file across all cores."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return repartition_single_file(spark.read.parquet(path), path)


def resolve_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path to a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def document_key() -> Column:
    """Build a key distinguishing documents with duplicate or null ids. Sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(sanitized_text()).alias("digest"),
    ).alias(KEY)


def join_selected_documents(
    docs: DataFrame, selected_df: DataFrame, *order_by: Column
) -> DataFrame:
    """Join ``selected_df`` to ``docs`` on ``KEY``, adding the matched row as struct ``document``.

    Rows with the same id and text are deduplicated, keeping the first by ``order_by`` and breaking
    ties on the remaining columns.
    """
    # Cast to string because some column types are not orderable.
    tiebreaker = struct("*").dropFields("text").cast("string")
    first_row = min_by(struct("*"), struct(*order_by, tiebreaker)).alias("document")
    return docs.groupBy(document_key()).agg(first_row).join(selected_df, KEY)


def materialize_and_release_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and let Spark clean up its shuffle files immediately."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with settings(rows.sparkSession, cleanup_conf):
        return materialize(rows.select("*"))
