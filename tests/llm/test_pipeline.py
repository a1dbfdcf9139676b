"""End-to-end pipeline tests, and query tests on edge-case and empty tables. All low-quality text is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    frame,
    make_edge_case_documents,
    prose,
)
from tillworks.llm import queries
from tillworks.llm.frames import checkpoint_to_storage
from tillworks.llm.recipe import table
from tillworks.llm.token_store import TokenStore
from tillworks.storage.tables import create_small_df

QUESTION = prose(-1, 30)


def write_tables(folder, docs, benchmark_rows) -> str:
    spark = docs.sparkSession
    tables = {
        "documents": docs,
        "labels": docs.selectExpr("doc_id", "IF(doc_id = 3, NULL, 1) AS quality"),
        "benchmark": create_small_df(
            spark, benchmark_rows, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        make_edge_case_documents(spark),
        [(None, QUESTION), (1, None)],
    )


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), frame(spark, []), [])


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mixing,
        queries.secret_scan,
        queries.quality_rules,
        queries.language_id,
        queries.personal_data,
        queries.decontamination,
        queries.substring_dedup,
        queries.token_output,
        queries.jaccard_join,
    ],
)
def test_query_returns_one_row_per_document(spark, odd_folder, empty_folder, query):
    edge_case_df = query(spark, odd_folder)
    empty_df = query(spark, empty_folder)
    assert Counter(row.doc_id for row in edge_case_df.collect()) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert empty_df.dtypes == edge_case_df.dtypes and empty_df.collect() == []


def test_pipeline_handles_edge_case_and_empty_tables(spark, odd_folder, empty_folder):
    edge_case_df, empty_df = (
        corpus_pipeline.run(spark, folder) for folder in (odd_folder, empty_folder)
    )
    assert row_multiset(edge_case_df, "doc_id") <= Counter(
        {(1,): 2, (None,): 1, (-(2**63),): 1, (2**63 - 1,): 1}
    )
    assert empty_df.dtypes == edge_case_df.dtypes and empty_df.collect() == []


def test_each_stage_drops_expected_documents_and_output_is_tokenized(spark, tmp_path):
    rows = [
        (doc_id, prose(doc_id, lang=lang), lang, "s")
        for doc_id, lang in enumerate(["en"] * 80 + ["de"] * 10)
    ]
    texts_to_drop = {
        100: "too short",
        101: prose(101).upper(),
        102: prose(1),
        103: apply_random_edits(prose(2), 1, 0),
        104: f"{prose(104)} {QUESTION}",
    }
    docs = frame(
        spark,
        [*rows, *((doc_id, text, "en", "s") for doc_id, text in texts_to_drop.items())],
    )
    folder = write_tables(tmp_path, docs, [(1, QUESTION)])

    docs, dropped_ids = table(spark, folder, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = checkpoint_to_storage(stage(spark, docs, folder))
        assert stage_df.dtypes == docs.dtypes
        dropped_ids.append(
            {row[0] for row in row_multiset(docs) - row_multiset(stage_df)}
        )
        docs = stage_df
    assert dropped_ids[:3] == [{100, 101}, {102, 103}, {104}]
    assert 20 < len(dropped_ids[3]) < 50 and max(dropped_ids[3]) < 80

    output_df = corpus_pipeline.run(spark, folder, output=f"{folder}/tokens")
    assert row_multiset(output_df, "doc_id") == row_multiset(docs, "doc_id")
    assert TokenStore(f"{folder}/tokens").get(85)[-1] == 2
