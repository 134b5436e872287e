"""Command-line interface for the corpus operators: ``python -m fadeout.llm JOB INPUT OUTPUT ...``.

Each job reads one Parquet table and writes another, and fails if the output already exists.
Job docstrings are used as help text.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fadeout.llm.chat import format_conversations
from fadeout.llm.merkle import fingerprint_documents
from fadeout.llm.mixing import plan_mix
from fadeout.llm.multi_index import nearest_neighbours, filter_valid_vectors
from fadeout.llm.pii import redact_pii
from fadeout.llm.quality import THRESHOLD, build_quality_examples, train_quality_model
from fadeout.llm.sentence_pieces import decode_ids, encode_texts
from fadeout.llm.simhash import drop_near_duplicates
from fadeout.llm.substring_dedup import remove_duplicate_substrings
from fadeout.llm.token_counts import count_tokens
from fadeout.session import build_session, create_small_df
from fadeout.sources.files import repartition_single_file
from fadeout.sources.folders import SharedPath

Arguments = argparse.Namespace


def sift(docs: DataFrame, args: Arguments) -> DataFrame:
    """Filter documents by quality, using the trusted documents as positive examples."""
    examples_df = build_quality_examples(docs, _read(docs.sparkSession, args.trusted))
    return train_quality_model(examples_df, args.prior).accepted(docs, args.threshold)


def deduplicate(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs, args.shingle_words, args.radius)


def cut(docs: DataFrame, args: Arguments) -> DataFrame:
    """Remove duplicate passages that appear earlier in the corpus."""
    return remove_duplicate_substrings(docs, args.window)


def redact(docs: DataFrame, args: Arguments) -> DataFrame:
    """Replace addresses, card numbers and phone numbers with placeholders, even if obfuscated."""
    return redact_pii(docs)


def mix(docs: DataFrame, args: Arguments) -> DataFrame:
    """Sample and interleave documents to match the given source weights."""
    weights_df = create_small_df(
        docs.sparkSession, args.weight, "source string, weight double"
    )
    return plan_mix(docs, weights_df, args.budget, args.epochs, args.seed).apply(docs)


def count(docs: DataFrame, args: Arguments) -> DataFrame:
    """Count each document's bytes and tokens."""
    return count_tokens(docs, args.tokenizer)


def encode(docs: DataFrame, args: Arguments) -> DataFrame:
    """Replace each text with its SentencePiece ids."""
    return encode_texts(docs, args.model).drop("text")


def decode(rows: DataFrame, args: Arguments) -> DataFrame:
    """Replace SentencePiece ids with the decoded text."""
    return (
        decode_ids(rows, args.model)
        .drop("ids", "text")
        .withColumnRenamed("decoded", "text")
    )


def fingerprint(docs: DataFrame, args: Arguments) -> DataFrame:
    """Replace each text with its Merkle tree and fingerprint."""
    return fingerprint_documents(docs).drop("text")


def render(messages: DataFrame, args: Arguments) -> DataFrame:
    """Render conversations as ChatML, dropping duplicates and prefixes of other conversations."""
    return format_conversations(messages)


def search(embeddings: DataFrame, args: Arguments) -> DataFrame:
    """Find the embeddings with the largest inner product for each query."""
    queries_df = filter_valid_vectors(_read(embeddings.sparkSession, args.queries))
    return nearest_neighbours(
        filter_valid_vectors(embeddings), queries_df, args.neighbours, args.recall
    )


def source_weight(text: str) -> dict:
    """Parse a "source=weight" argument."""
    source, weight = text.rsplit("=", 1)
    return {"source": source, "weight": float(weight)}


OPTIONS = {
    "input": {"help": "Parquet file or folder to read"},
    "output": {"help": "Parquet folder to create"},
    "--trusted": {
        "required": True,
        "help": "Parquet table with the doc_id of good documents",
    },
    "--prior": {
        "type": float,
        "help": "share of good documents; estimated if left out",
    },
    "--threshold": {
        "type": float,
        "default": THRESHOLD,
        "help": "least score that is kept",
    },
    "--shingle-words": {"type": int, "default": 3, "help": "words of a shingle"},
    "--radius": {
        "type": int,
        "default": 2,
        "help": "most bits in which near duplicates differ",
    },
    "--window": {
        "type": int,
        "default": 20,
        "help": "words of the shortest passage that is cut",
    },
    "--weight": {
        "type": source_weight,
        "nargs": "+",
        "required": True,
        "help": "as source=weight",
    },
    "--budget": {
        "type": float,
        "default": 1.0,
        "help": "words to take, as a multiple of all",
    },
    "--epochs": {
        "type": int,
        "default": 2,
        "help": "most times that a document is taken",
    },
    "--seed": {
        "type": int,
        "default": 0,
        "help": "decides the order within each source",
    },
    "--tokenizer": {"required": True, "help": "a BPE tokenizer's JSON file"},
    "--model": {"required": True, "help": "a SentencePiece BPE model file"},
    "--queries": {"required": True, "help": "Parquet table of vec_id and embedding"},
    "--neighbours": {"type": int, "default": 20, "help": "results per query"},
    "--recall": {
        "type": float,
        "default": 0.95,
        "help": "share of true neighbours to aim for",
    },
}
JOBS = {
    sift: ("--trusted", "--prior", "--threshold"),
    deduplicate: ("--shingle-words", "--radius"),
    cut: ("--window",),
    redact: (),
    mix: ("--weight", "--budget", "--epochs", "--seed"),
    count: ("--tokenizer",),
    encode: ("--model",),
    decode: ("--model",),
    fingerprint: (),
    render: (),
    search: ("--queries", "--neighbours", "--recall"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, reusing the ``spark`` session if provided."""
    args = _parser().parse_args(argv)
    spark = spark or build_session(args.job.__name__)
    # Fail fast: Spark only rejects an existing path after the operator has done most of its work.
    if SharedPath(spark, args.output).exists():
        raise FileExistsError(f"{args.output} exists already")
    args.job(_read(spark, args.input), args).write.parquet(args.output)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return repartition_single_file(spark.read.parquet(path), path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fadeout.llm", fromfile_prefix_chars="@")
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in JOBS.items():
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for option in ("input", "output", *options):
            command.add_argument(option, **OPTIONS[option])
    return parser
