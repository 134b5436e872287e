"""End-to-end tests for each CLI command. The texts, chat turns and email address are synthetic."""

import itertools

import pytest

from fadeout.llm.cli import main
from fadeout.llm.corpus import resolve_tokenizer_file
from fadeout.llm.queries import COUNTING_TOKENIZER, SENTENCEPIECE_MODEL
from fadeout.session import create_small_df
from tests.llm.support import corpus, generate_text
from tests.support import collect_sorted_rows


@pytest.fixture
def store(tmp_path):
    table_counter = itertools.count()

    def write_table(df) -> str:
        path = str(tmp_path / f"table{next(table_counter)}")
        df.write.parquet(path)
        return path

    return write_table


@pytest.fixture
def run(spark, store):
    def run_job(job, df, *options):
        input_path = store(df)
        main([job, input_path, f"{input_path}_result", *map(str, options)], spark)
        return spark.read.parquet(f"{input_path}_result")

    return run_job


def test_jobs_can_be_chained(spark, run):
    model_path = resolve_tokenizer_file(SENTENCEPIECE_MODEL)
    docs = corpus(
        spark,
        [(1, "a b c kim@example.org"), (2, "A B C kim@example.org"), (3, "a b d")],
    )
    cleaned_df = run("cut", run("redact", run("deduplicate", docs)), "--window", 2)
    decoded_df = run(
        "decode",
        run("encode", cleaned_df, "--model", model_path),
        "--model",
        model_path,
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        (1, "a b c [EMAIL]"),
        (3, "d"),
    ]


def test_sift_filters_out_documents_unlike_trusted_set(spark, run, store):
    texts = [
        generate_text(200, doc_id) if doc_id < 200 else "BUY!! NOW!! " * 50
        for doc_id in range(240)
    ]
    trusted_path = store(spark.range(120).toDF("doc_id"))
    filtered_df = run(
        "sift", corpus(spark, enumerate(texts)), "--trusted", trusted_path
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(200)
    ]


def test_mix_samples_listed_sources_by_weight(spark, run):
    docs = corpus(spark, [(doc_id, "word", "abc"[doc_id % 3]) for doc_id in range(24)])
    mixed_df = run("mix", docs, "--weight", "a=2", "b=1")
    assert collect_sorted_rows(mixed_df.groupBy("source").count()) == [
        ("a", 16),
        ("b", 8),
    ]


def test_count_and_fingerprint_commands(spark, run):
    docs = corpus(spark, [(1, "a cat"), (2, "a cat"), (3, None)])
    counts = run(
        "count", docs, "--tokenizer", resolve_tokenizer_file(COUNTING_TOKENIZER)
    )
    assert collect_sorted_rows(counts) == [(1, 5, 2), (2, 5, 2), (3, 0, 0)]
    fingerprints = dict(
        collect_sorted_rows(run("fingerprint", docs), "doc_id", "fingerprint")
    )
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]


def test_render_applies_chat_template(spark, run):
    turn = {"conv_id": 1, "turn": 0, "role": "user", "text": "Hi"}
    messages = create_small_df(
        spark, [turn], "conv_id long, turn int, role string, text string"
    )
    assert collect_sorted_rows(run("render", messages), "text") == [
        ("<|im_start|>user\nHi<|im_end|>\n",)
    ]


def test_search_reads_queries_from_separate_table(spark, run, store):
    embeddings = spark.range(1, 5).selectExpr(
        "id AS vec_id", "array(double(id), 1D) AS embedding"
    )
    queries_path = store(spark.sql("SELECT 9L AS vec_id, array(2D, 0D) AS embedding"))
    neighbours = run("search", embeddings, "--queries", queries_path, "--neighbours", 2)
    assert collect_sorted_rows(neighbours) == [(9, 1, 4, 8.0), (9, 2, 3, 6.0)]


def test_rejects_existing_output_path(spark, store):
    input_path = store(corpus(spark, [(1, "kept")]))
    with pytest.raises(FileExistsError):
        main(["redact", input_path, input_path], spark)
