"""Corpus pipeline tests. All documents, including their toxic content and PII, are synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from riskgrove.sources.scratch import materialize
from riskgrove.sources.tables import local_table
from tests.llm import made_up_texts as made_up

BENCHMARK_ITEM = made_up.prose(30, seed=1000)
CLEAN_DOCS = {doc_id: made_up.prose(60, doc_id) for doc_id in range(100, 180)}
TOXIC_DOCS = {
    doc_id: f"idiot {made_up.prose(60, doc_id)} idiot" for doc_id in range(200, 230)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: CLEAN_DOCS[101].upper()}
CONTAMINATED_DOCS = {
    400: f"{made_up.prose(60, 400)} {BENCHMARK_ITEM.replace(' ', ' well ', 3)}"
}
PII_DOCS = {
    500: f"{made_up.prose(60, 500)} born 1 May 1980, write to jo.doe@example.com"
}


def with_metadata(docs):
    return docs.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text")}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(110, 225)]
    tables = {
        "documents": with_metadata(made_up.make_documents(spark, texts.items())),
        "labels": local_table(spark, "doc_id bigint, toxic int", labels),
        "benchmark": local_table(
            spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_targeted_rows(spark, folder):
    edge_case_docs = with_metadata(
        made_up.make_documents(spark, made_up.EDGE_CASE_ROWS)
    )
    docs = made_up.with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet").union(edge_case_docs)
    )
    affected_ids_by_stage = [
        [*TOXIC_DOCS],
        [2, 3, 5, *DUPLICATE_DOCS],
        [*CONTAMINATED_DOCS],
        [*PII_DOCS],
    ]
    for (_, stage), affected_ids in zip(corpus_pipeline.STAGES, affected_ids_by_stage):
        stage_output = materialize(stage(spark, docs, folder))
        assert stage_output.dtypes == docs.dtypes
        assert (
            sorted(row.doc_id for row in docs.exceptAll(stage_output).collect())
            == affected_ids
        )
        docs = stage_output

    (redacted,) = docs.filter("doc_id = 500").collect()
    assert "jo.doe" not in redacted.text and "1 May 1980" not in redacted.text
    assert redacted.n_chars == len(redacted.text) and redacted.n_replaced == "extra"
    segments = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert segments.filter("start = 0").count() == docs.count()


def test_run_packs_exactly_the_retained_documents(spark, folder):
    segments = corpus_pipeline.run(spark, folder).collect()
    assert sorted(segment.doc_id for segment in segments) == [*CLEAN_DOCS, *PII_DOCS]
    assert all(len(segment.ids) == 4 * segment.length for segment in segments)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_handles_empty_input(spark, folder, name):
    empty_docs = with_metadata(made_up.make_documents(spark, []))
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_docs, folder).collect() == []
