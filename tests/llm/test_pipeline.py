"""End-to-end corpus pipeline tests and query plan checks for its row-wise operators."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from assaynet.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import REFERENCE_ENCODER

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_text = generate_text(1, 200)
    benchmark_text = generate_text(2, 15)
    secret_context = generate_text(3, 80)
    # The password is a dummy test value.
    texts = [
        clean_text,
        clean_text,
        replace_random_words(clean_text, 0, 1),
        f"{generate_text(4, 80)} {benchmark_text}",
        f"{secret_context} password=abcdef1",
    ]
    texts += [
        generate_text(5, 90),
        generate_text(6, 90).replace(" ", "### "),
        *EDGE_CASE_TEXTS,
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(
        pa.concat_tables([table, table[5:6]]), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    rows = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    expected = [(0, clean_text), (4, f"{secret_context} [SECRET]"), (5, texts[5])]
    assert [(row.doc_id, REFERENCE_ENCODER.decode(row.ids)) for row in rows] == expected
    assert [(row.n_chars, row.n_tokens) for row in rows] == [
        (len(text), len(REFERENCE_ENCODER.encode_ordinary(text)))
        for _, text in expected
    ]


@pytest.mark.parametrize("name", ["quality_rules", "decontamination"])
def test_filter_stages_leave_passing_rows_unchanged(spark, lab_tables, name):
    rows = [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (None, generate_text(2, 80)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "n_words", "contaminated"
    )
    filtered_df = STAGES[name](spark, docs, lab_tables)
    assert filtered_df.columns == docs.columns
    assert sorted(filtered_df.collect(), key=str) == sorted(docs.collect(), key=str)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, lab_tables, name):
    docs = read_table(spark, lab_tables, "documents").limit(0)
    result = STAGES[name](spark, docs, lab_tables)
    assert result.collect() == []
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes


@pytest.mark.parametrize(
    ("name", "python_steps"),
    [
        ("quality_rules", 0),
        ("secret_scan", 0),
        ("decontamination", 1),
        ("bpe_encoding", 1),
    ],
)
def test_row_wise_stage_avoids_shuffles_and_redundant_udf_evaluation(
    spark, lab_tables, name, python_steps
):
    result = STAGES[name](spark, read_table(spark, lab_tables, "documents"), lab_tables)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("EvalPython") == python_steps
