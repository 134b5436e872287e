"""Convert raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes a session, the previous stage's output, and the dataset folder. Every stage except
the last preserves its input columns, including arbitrary extra ones. All stages process full texts
of any length, and return an empty DataFrame for empty input.

Run with ``python corpus_pipeline.py DATASET OUTPUT``, or the equivalent spark-submit command.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from fadeout.llm.corpus import read_dataset_table, resolve_tokenizer_file
from fadeout.llm.pii import redact_pii
from fadeout.llm.quality import build_quality_examples, train_quality_model
from fadeout.llm.queries import (
    SENTENCEPIECE_MODEL,
    plan_standard_mix,
    trusted_positives,
)
from fadeout.llm.sentence_pieces import encode_texts
from fadeout.llm.simhash import drop_near_duplicates
from fadeout.session import build_session
from fadeout.sources.folders import SharedPath, VersionedFolder
from fadeout.sources.workspace import Workspace

logger = logging.getLogger("fadeout.corpus_pipeline")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier with trusted documents as positives, and drop rejected documents.

    Classification uses only the text, treating null as empty, so duplicate rows get the same
    result. If there are no trusted documents, all rows are kept.
    """
    examples = build_quality_examples(docs, trusted_positives(spark, sf_dir))
    return train_quality_model(examples).accepted(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates.

    Null ids sort last. Duplicate rows form one group, as do all texts with no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plain or obfuscated PII with placeholders, and recompute ``n_chars``.

    All rows are kept, including duplicates. Empty text is unchanged; null text has a null length.
    """
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Copies keep their id. Duplicate rows count once, null text counts as zero words, and null is
    treated as a regular source or id value.
    """
    return plan_standard_mix(docs).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids, retaining only its id and source, even if null.

    Returns one row per input row, including duplicates. Null or empty text yields only the EOS id.
    """
    encoded = encode_texts(docs, resolve_tokenizer_file(SENTENCEPIECE_MODEL))
    return encoded.select(
        "doc_id", "source", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the dataset's documents, writing each stage's result under ``output``.

    ``output`` defaults to a new folder under ``spark.checkpoint.dir``. Each completed stage records
    its input path, so an interrupted run resumes at the first incomplete stage. Only paths are
    compared: use a new ``output`` if the documents were modified in place.
    """
    workspace = Workspace(spark, output) if output else Workspace.scratch(spark)
    docs = read_dataset_table(spark, sf_dir, "documents")
    input_path = str(SharedPath(spark, sf_dir))
    for name, stage in STAGES:
        stage_folder = VersionedFolder(spark, workspace.path(name))
        version_path = stage_folder.current()
        if version_path is None or stage_folder.note(version_path) != input_path:
            version_path = stage_folder.next()
            stage(spark, docs, sf_dir).write.parquet(version_path)
            stage_folder.finish(version_path, input_path)
        docs = spark.read.parquet(version_path)
        input_path = version_path
        logger.info("%s left %d rows in %s", name, docs.count(), version_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="shared folder for the stages' results; reuse it to resume"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    run(build_session("corpus pipeline"), args.dataset, args.output)


if __name__ == "__main__":
    main()
