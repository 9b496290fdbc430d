"""Pipeline tests on a synthetic corpus with low-quality text, duplicates and a benchmark leak."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.test_packing import encode_document
from tests.support import rows_of
from txnwatch.sources import scratch

FOOTER = "Subscribe to our newsletter for more"
BENCHMARK_ITEM = corpus.random_words(900, 30)

CLEAN = {n: corpus.text(n, 100 + n) for n in range(60)}
JUNK = {n: corpus.text(n, 80).replace(" ", "$$$ ") for n in range(60, 90)}
PLANTED = {
    100: f"{corpus.text(100, 90)}\n{FOOTER}",
    101: f"{corpus.text(101, 90)}\n{FOOTER.lower()}",
    102: CLEAN[1],
    103: " ".join(CLEAN[2].split()[:50]) + "\n" + " ".join(CLEAN[2].split()[51:]),
    104: " ".join(
        corpus.random_words(104, 50) + BENCHMARK_ITEM[15:] + BENCHMARK_ITEM[:15]
    ),
}


def make_documents(spark, rows):
    columns = "*", "'en' AS lang", "'web' AS source", "bigint(length(text)) AS n_chars"
    return corpus.documents(spark, rows).selectExpr(*columns)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n in CLEAN)) for n in CLEAN | JUNK]
    tables = {
        "documents": make_documents(spark, (CLEAN | JUNK | PLANTED).items()),
        "labels": corpus.table(spark, labels, doc_id=pa.int64(), quality=pa.int32()),
        "benchmark": corpus.documents(spark, [(1, " ".join(BENCHMARK_ITEM))]).toDF(
            "item_id", "text"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_packed_token_ids_reflect_every_stage(spark, folder):
    expected = CLEAN | {100: PLANTED[100], 101: corpus.text(101, 90)}
    chunks = rows_of(corpus_pipeline.run(spark, folder), "doc_id", "ids")
    actual = {doc_id: np.frombuffer(ids, "<u4").tolist() for doc_id, ids in chunks}
    assert actual == {
        doc_id: encode_document(text) for doc_id, text in expected.items()
    }


def test_drops_contaminated_documents_after_line_dedup_removes_inner_lines(
    spark, tmp_path
):
    item = "\n".join(
        corpus.text(910 + n, count) for n, count in enumerate((11, 15, 15, 11))
    )
    benchmark_df = corpus.documents(spark, [(1, item)]).toDF("item_id", "text")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    contaminated_rows = [(n, f"{CLEAN[n]} {item} {CLEAN[n + 10]}") for n in (1, 2)]
    df = make_documents(spark, [*contaminated_rows, (3, CLEAN[3])])
    for name in ("line_dedup", "near_dedup", "decontamination"):
        df = dict(corpus_pipeline.STAGES)[name](spark, df, str(tmp_path))
    assert rows_of(df, "doc_id") == [(3,)]


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup"])
def test_deduplication_releases_intermediate_results_while_running(
    spark, folder, monkeypatch, name
):
    gc_calls = []
    monkeypatch.setattr(scratch, "_collect_garbage", gc_calls.append)
    dict(corpus_pipeline.STAGES)[name](
        spark, make_documents(spark, CLEAN.items()), folder
    )
    calls_during_stage = len(gc_calls)
    for _ in range(3):
        scratch.materialize(spark.range(1))
    assert len(gc_calls) == calls_during_stage >= 3


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    rows = [
        (1, None),
        (2, ""),
        (None, CLEAN[4]),
        (3, CLEAN[3]),
        (3, CLEAN[3]),
        (61, JUNK[61]),
    ]
    df = corpus.with_clashing_columns(
        make_documents(spark, [*rows, (5, corpus.text(0, 50_000))])
    )
    df = df.selectExpr("0 AS lines_removed", "*")
    result = stage(spark, df, folder)
    assert {3, 5} <= {doc_id for (doc_id,) in rows_of(result, "doc_id")}
    if name != "packing":
        assert result.dtypes == df.dtypes
        assert result.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
        corpus.assert_clashing_columns_kept(result)
    assert stage(spark, df.limit(0), folder).isEmpty()
