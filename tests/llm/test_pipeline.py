"""End-to-end pipeline tests on the smallest dataset, with synthetic cases injected for each stage."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from nightyield.llm.frames import materialise
from nightyield.llm.language import LanguageModel
from tests.building import make_df, values
from tests.comparing import data_dir
from tests.llm.building import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def results(spark) -> list:
    """Run the stages in sequence and return the input DataFrame followed by each stage's output."""
    input_dir = data_dir("sf0.001")
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    benchmark_text = spark.read.parquet(f"{input_dir}/benchmark.parquet").first().text
    source_text = (
        docs_df.where((col("lang") == "en") & (col("n_chars") > 2000))
        .orderBy("doc_id")
        .first()
        .text
    )
    reversed_text = " ".join(reversed(source_text.split()))
    injected_texts = [
        None,
        "12 34 !!",
        source_text,
        f"{reversed_text[:900]} {benchmark_text}",
        f"{reversed_text[900:]} made.up@mail.example",
    ]
    rows = [
        {"doc_id": 10_000 + i, "text": text} for i, text in enumerate(injected_texts)
    ]
    results = [docs_df.unionByName(make_df(dict(docs_df.dtypes), rows))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], input_dir)))
    return results


def test_each_stage_drops_its_injected_cases_and_keeps_most_documents(results):
    kept_ids = [{doc_id for (doc_id,) in values(df, "doc_id")} for df in results]
    injected_ids = [
        sorted(doc_id - 10_000 for doc_id in ids if doc_id >= 10_000)
        for ids in kept_ids
    ]
    assert injected_ids == [[0, 1, 2, 3, 4], [2, 3, 4], [3, 4], [4], [4], [4]]
    assert kept_ids[3] == kept_ids[4] == kept_ids[5] and len(kept_ids[5]) > 0.75 * len(
        kept_ids[0]
    )
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])


def test_text_is_redacted_before_packing(results):
    redacted = results[4].where(col("doc_id") == 10004).first()
    assert redacted.text.endswith(" [EMAIL]") and redacted.n_chars == len(redacted.text)
    sequence_lengths = (
        results[5].groupBy("sequence_id").sum("length").toPandas().iloc[:, 1]
    )
    assert (
        sequence_lengths.max() <= 2048
        and len(sequence_lengths) <= sequence_lengths.sum() / 2048 + 2
    )


@pytest.mark.parametrize(
    "rows",
    [[], [*EDGE_CASE_ROWS, (1, random_text(1, 60_000, "abcdefg"))]],
    ids=["none", "odd"],
)
def test_pipeline_handles_empty_input_and_edge_cases_with_colliding_columns(
    spark, tmp_path, rows
):
    labelled_rows = [
        {"doc_id": doc_id, "text": text, "lang": "xx" if doc_id == 903 else None}
        for doc_id, text in rows
    ]
    schema = dict(spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").dtypes)
    docs_df = with_colliding_columns(make_df(schema, labelled_rows))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    make_df("item_id bigint, text string", [(None, None), (1, "one")]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    first_chunks_df = corpus_pipeline.run(spark, str(tmp_path)).where(col("piece") == 0)
    assert values(first_chunks_df, "doc_id") == (
        [(None,), (1,), (903,), (904,)] if rows else []
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [None, 903, 903, 904, 904]),
        ("simhash_near_dedup", [None, 900, 903, 904, 904]),
        ("decontamination", [None, 900, 901, 902, 903, 903, 904, 904]),
        ("pii", [None, 900, 901, 902, 903, 903, 904, 904]),
        ("best_fit_packing", [None, 900, 901, 902, 903, 903, 904, 904]),
    ],
)
def test_standalone_stage_handles_edge_cases_with_minimal_schema(spark, name, kept):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_documents(EDGE_CASE_ROWS), data_dir("sf0.001")
    )
    assert [doc_id for (doc_id,) in values(result_df, "doc_id")] == kept


def test_unlabelled_corpus_is_filtered_only_when_model_is_provided(spark, caplog):
    docs_df = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    cyrillic_df = make_df(
        dict(docs_df.dtypes), [{"doc_id": -1, "text": random_text(1, 50, "абвгд")}]
    )
    unlabelled_df = docs_df.unionByName(cyrillic_df).withColumn(
        "lang", lit(None).cast("string")
    )
    assert (
        corpus_pipeline.identify_language(spark, unlabelled_df, "").count()
        == docs_df.count() + 1
    )
    assert "No document is labelled" in caplog.text
    kept_ids = values(
        corpus_pipeline.identify_language(
            spark, unlabelled_df, "", LanguageModel.fit(docs_df)
        ),
        "doc_id",
    )
    assert (-1,) not in kept_ids and len(kept_ids) > 0.95 * docs_df.count()
