"""Per-stage and end-to-end tests for the corpus pipeline. All clean and junk texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    BYTE_FILE,
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
)
from tickloom.llm.encoding import load_tokenizer
from tickloom.session import materialize

CLEAN = range(100)
JUNK = range(100, 130)
COPIES = range(130, 150)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    clean = [
        generate_text(rng, 3000 if n == 0 else rng.randint(100, 200)) for n in CLEAN
    ]
    junk = [
        (
            generate_text(rng, 120).upper().replace(" ", "!! ")
            if n % 2
            else f"spam{n} " * 150
        )
        for n in JUNK
    ]
    return (
        clean + junk + [replace_random_words(rng, clean[n % 7], n % 2) for n in COPIES]
    )


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = make_documents(
        spark, [(n, text, ["a", "b", None][n % 3]) for n, text in enumerate(texts)]
    )
    documents.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, int(n not in JUNK)) for n in range(len(texts)) if n % 3]
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_stages_filter_deduplicate_mix_and_pack_documents(spark, texts, data_dir):
    outputs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        assert outputs[-1].schema == outputs[0].schema
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    filtered, deduplicated, mixed = (
        [row[0] for row in collect_sorted_rows(output, "doc_id")]
        for output in outputs[1:4]
    )
    assert (filtered, deduplicated) == ([*CLEAN, *COPIES], list(CLEAN))
    assert set(Counter(mixed).values()) == {1, 2}
    word_counts = [len(text.split()) for text in texts]
    assert sum(word_counts[n] for n in mixed) == pytest.approx(
        1.5 * sum(word_counts[n] for n in CLEAN), rel=0.05
    )

    token_counts = [
        len(encoded.ids) + 1
        for encoded in load_tokenizer(BYTE_FILE).encode_batch(texts)
    ]
    expected = sorted(
        (n, occurrences * token_counts[n]) for n, occurrences in Counter(mixed).items()
    )
    for pieces in (outputs[-1], corpus_pipeline.run(spark, data_dir)):
        assert collect_sorted_rows(pieces.groupBy("doc_id").sum("length")) == expected


@pytest.mark.parametrize(
    "split_bytes", ["128m", "16k"], ids=["files share a task", "tasks share a file"]
)
def test_packing_preserves_mix_order(spark, set_conf, data_dir, tmp_path, split_bytes):
    # Later files are larger, so Spark reads them first.
    text = F.repeat(
        F.concat(F.md5(F.hex("id")), F.lit(" ")), (F.col("id") / 300 + 1).cast("int")
    ).alias("text")
    mix = spark.range(0, 1200, 1, 4).select(F.col("id").alias("doc_id"), text)
    mix.write.option("parquet.block.size", 4096).parquet(
        f"{tmp_path}/mix", compression="none"
    )
    set_conf("spark.sql.files.minPartitionNum", "1")
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    pieces = materialize(
        corpus_pipeline.pack_documents(
            spark, spark.read.parquet(f"{tmp_path}/mix"), data_dir
        )
    )
    assert [
        doc_id for _, doc_id in collect_sorted_rows(pieces, "stretch", "doc_id")
    ] == list(range(1200))
    splits_per_sequence = pieces.groupBy("sequence_id").agg(
        F.count_distinct("stretch", F.floor(F.col("doc_id") / 300))
    )
    assert {count for _, count in collect_sorted_rows(splits_per_sequence)} == {1}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, texts, data_dir, name, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (600, texts[0] * 20),
        *[(None, texts[1], None)] * 2,
        (None, None, None),
    ]
    documents = make_documents(spark, rows)
    result = stage(spark, documents, data_dir)
    compared_columns = ["doc_id"] if name == "best_fit_packing" else []
    assert (
        set()
        < set(collect_sorted_rows(result, *compared_columns))
        <= set(collect_sorted_rows(documents, *compared_columns))
    )
    assert stage(spark, documents.limit(0), data_dir).isEmpty()
