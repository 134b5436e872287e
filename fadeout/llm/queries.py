"""Queries that run each corpus operator on a full dataset table with production settings.

The dataset folder holds ``documents``, ``labels``, ``embeddings`` and ``conversations`` as Parquet.
Large outputs are reported as SHA-256 digests so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from fadeout.llm.chat import format_conversations
from fadeout.llm.corpus import SPACE, read_dataset_table, resolve_tokenizer_file
from fadeout.llm.mixing import Mix, assign_cyclic_weights, plan_mix
from fadeout.llm.multi_index import nearest_neighbours, filter_valid_vectors
from fadeout.llm.pii import KINDS, find_pii
from fadeout.llm.quality import THRESHOLD, build_quality_examples, train_quality_model
from fadeout.llm.sentence_pieces import encode_texts
from fadeout.llm.simhash import near_duplicate_classes
from fadeout.llm.substring_dedup import remove_duplicate_substrings
from fadeout.llm.token_counts import count_tokens

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_ID_STRIDE = 20


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used to evaluate the classifier."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def trusted_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids marked as high quality in ``labels``, excluding the holdout set."""
    labels = read_dataset_table(spark, folder, "labels")
    return labels.filter((col("quality") == 1) & ~is_held_out()).select("doc_id")


def plan_standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5 times the corpus size, using ``SOURCE_WEIGHTS`` and at most two epochs."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, epochs=2
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document to SentencePiece ids and decode them again."""
    docs = read_dataset_table(spark, folder, "documents")
    return encode_texts(
        docs, resolve_tokenizer_file(SENTENCEPIECE_MODEL), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a classifier trained on positives and the unlabelled corpus."""
    docs = read_dataset_table(spark, folder, "documents")
    examples = build_quality_examples(docs, trusted_positives(spark, folder))
    score = train_quality_model(examples).score(col("signals"))
    scored = examples.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations as ChatML, dropping duplicates and prefixes of other conversations."""
    return format_conversations(read_dataset_table(spark, folder, "conversations"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document any 20-word sequence that occurs earlier in the corpus."""
    deduplicated = remove_duplicate_substrings(
        read_dataset_table(spark, folder, "documents"), window=20
    )
    # Skip single spaces, which make up nearly all whitespace and need no replacement.
    normalised_text = trim(
        regexp_replace("text", f"{SPACE}{{2,}}|[{SPACE}&&[^ ]]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = filter_valid_vectors(read_dataset_table(spark, folder, "embeddings"))
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0), k=20
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    docs = read_dataset_table(spark, folder, "documents")
    counts = count_tokens(docs, resolve_tokenizer_file(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id among its near duplicates."""
    docs = read_dataset_table(spark, folder, "documents")
    clusters = near_duplicate_classes(docs, shingle_words=3, radius=2)
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    return plan_standard_mix(read_dataset_table(spark, folder, "documents")).report()


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's plain PII matches and list all spans, including obfuscated ones."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        matches = F.filter("plain", lambda span: span["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    with_spans = find_pii(read_dataset_table(spark, folder, "documents"))
    return with_spans.withColumn(
        "plain", F.filter("spans", lambda span: ~span["disguised"])
    ).select(
        "doc_id",
        *map(count_matches, KINDS),
        sha2(format_spans(col("plain")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size("plain")).cast("long").alias("n_disguised"),
    )
