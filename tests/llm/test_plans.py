"""Tests for the predefined plans against their reference SQL, plus end-to-end pipeline tests."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationwatch import scratch
from stationwatch.llm import plans, plans_sql
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support import assert_same_rows, collect_as_arrow, query, collect_sorted_rows

SQL_BY_PLAN = {
    plans.url_verdicts: plans_sql.URL_VERDICTS,
    plans.warc_round_trip: plans_sql.WARC_ROUND_TRIP,
    plans.language_model_scores: plans_sql.UNIGRAM_BASELINE,
    plans.near_duplicates: plans_sql.NEAR_DUPLICATES,
    plans.exact_duplicates: plans_sql.EXACT_DUPLICATES,
}
PLANS_WITHOUT_SQL = [
    plans.main_texts,
    plans.benchmark_contamination,
    plans.license_scan,
    plans.quality_grades,
    plans.source_mix,
]


@pytest.fixture(scope="module")
def corpora(sample_dir, odd_corpus, empty_corpus) -> dict[str, str]:
    return {"sample": sample_dir, "odd": odd_corpus, "empty": empty_corpus}


@pytest.fixture(scope="module")
def runs(request, spark, corpora) -> Iterator[dict[tuple, Future[pa.Table]]]:
    """Run the plans for all selected tests concurrently, since a single plan leaves most cores idle."""

    def run_plan(plan, corpus: str) -> pa.Table:
        return collect_as_arrow(plan(spark, corpora[corpus]))

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "runs" in item.fixturenames
    ]
    selected_cases = [
        (test.callspec.params["plan"], test.callspec.params["corpus"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_plan, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(runs, corpora, plan, corpus):
    expected = query(corpora[corpus], SQL_BY_PLAN[plan])
    assert_same_rows(
        runs[plan, corpus].result().select(expected.column_names), expected
    )


@pytest.mark.parametrize("corpus", ["odd", "empty"])
@pytest.mark.parametrize("plan", PLANS_WITHOUT_SQL)
def test_plan_without_sql_returns_one_row_per_input_row(runs, corpora, plan, corpus):
    ids = runs[plan, corpus].result().select([0])
    input_sql = (
        "SELECT page_id FROM pages"
        if "page_id" in ids.column_names
        else "SELECT doc_id FROM documents"
    )
    assert_same_rows(ids, query(corpora[corpus], input_sql))


@pytest.mark.parametrize("plan, corpus", [(corpus_pipeline.run, "empty")])
def test_pipeline_returns_no_rows_for_empty_corpus(runs, plan, corpus):
    assert runs[plan, corpus].result().num_rows == 0


def test_stages_drop_expected_documents_and_mix_samples_the_rest(spark, odd_corpus):
    docs_df = plans.read_table(spark, odd_corpus, "documents")
    docs_df = docs_df.union(docs_df.filter("doc_id = 5")).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )
    docs_df = docs_df.union(
        docs_df.filter("doc_id = 6").withColumn("doc_id", F.lit(None))
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    dropped_ids = []
    for _, stage in filter_stages:
        filtered_df = scratch.materialize(stage(spark, docs_df, odd_corpus))
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs_df.exceptAll(filtered_df), "doc_id"
                )
            }
        )
        docs_df = filtered_df

    low_quality_ids = set(range(60, 85))
    edge_case_ids = set(range(85, 94))
    assert [ids - edge_case_ids for ids in dropped_ids] == [
        low_quality_ids | {None},
        {0, 5, 95},
        {96},
        {98},
    ]
    segments = mix_stage(spark, docs_df, odd_corpus).collect()
    text_by_id = {row.doc_id: row.text or "" for row in docs_df.collect()}
    assert all(segment.text in text_by_id[segment.doc_id] for segment in segments)
    total_words = sum(len(text.encode().split()) for text in text_by_id.values())
    assert sum(segment.words for segment in segments) == pytest.approx(
        plans.MIX_VOLUME * total_words, abs=4
    )
