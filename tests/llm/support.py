"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from fadeout.llm.corpus import read_dataset_table
from fadeout.session import create_small_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "  leading and trailing  ",
    "line\r\nbreaks\n\nand\ttabs\n",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}space\x85and\x1cmore",
    "ÉCOLE Straße İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT}",
    "日本語のテキストには空白がありません😀\U0010fffd",
    "nul\x00byte ▁marker <s></s> <0x41> <|endoftext|>it's<|startoftext|> <|ENDOFTEXT|>",
    "a" * 3000,
    " " * 70 + "indented",
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "ids decoded signals trusted row s words removed tally count size target turn part message "
    "doc_key document fingerprint tree spans vector cell weight component"
).split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri po ve da".split()
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and, optionally, source."""
    records = (dict(zip(("doc_id", "text", "source"), row)) for row in rows)
    return create_small_df(
        spark, records, "doc_id long, text string, source string"
    ).repartition(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("x") for name in CONFLICTING_COLUMNS if name not in rows.columns
    }
    return rows.withColumns(extra_columns | {"unordered": expr("map('a', 1)")})


def load_sample_texts(spark: SparkSession, folder: str) -> dict[int, str]:
    return dict(
        read_dataset_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
