import pytest

import corpus_pipeline
from daylake.operators.inline import inline_table
from tests.llm.support import EDGE_CASE_ROWS, as_documents, make_corpus, generate_text
from tests.support import session_settings

# Synthetic data: clean text, low-quality text, a duplicate, a near-duplicate and a leaked benchmark item.
CLEAN_DOCS = {n: generate_text(n, 80, 300) for n in range(100, 160)}
LOW_QUALITY_DOCS = {
    n: generate_text(n, 80, 300).replace(" ", "$$$ ") for n in range(200, 220)
}
BENCHMARK_ITEM = generate_text(999, 20, 300)
INJECTED_DOCS = {
    300: CLEAN_DOCS[100].capitalize(),
    301: f"{CLEAN_DOCS[101]} wa",
    302: f"{generate_text(302, 60, 300)} {BENCHMARK_ITEM}",
}


@pytest.fixture
def data_dir(spark, tmp_path):
    def write_input_tables(rows):
        labels = [
            (n, int(n in CLEAN_DOCS), 0) for n in CLEAN_DOCS | LOW_QUALITY_DOCS if n % 3
        ]
        make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
        inline_table(
            spark, labels, "doc_id long, quality int, toxic int"
        ).write.parquet(f"{tmp_path}/labels.parquet")
        inline_table(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_input_tables


def test_removes_low_quality_duplicate_and_contaminated_documents(spark, data_dir):
    packed_df = corpus_pipeline.run(
        spark, data_dir(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS)
    )
    assert sorted(row.doc_id for row in packed_df.collect()) == [*range(101, 160), 300]


def test_results_are_unchanged_without_broadcast_joins(spark, data_dir, monkeypatch):
    monkeypatch.setattr("daylake.llm.documents.BROADCAST_KEYS", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        packed_rows = corpus_pipeline.run(
            spark, data_dir(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS)
        ).collect()
    assert sorted(row.doc_id for row in packed_rows) == [*range(101, 160), 300]


@pytest.mark.parametrize(
    "stage, dropped", [(1, {1, 4, -(2**63)}), (2, {5, 2**63 - 1}), (3, set())]
)
def test_filter_stages_preserve_schema_on_edge_cases(spark, data_dir, stage, dropped):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    filtered_df = corpus_pipeline.PIPELINE_STAGES[stage][1](
        spark, docs_df, data_dir([])
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        as_documents(EDGE_CASE_ROWS).keys() - dropped
    )


def test_empty_corpus_produces_empty_output(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir([])).count() == 0
