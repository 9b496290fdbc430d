"""Tests that retrying partially completed tasks does not change results. All texts are synthetic."""

from __future__ import annotations

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.llm import corpus
from tests.support import rows_of
from txnwatch.llm.fuzzy_lines import drop_duplicate_lines
from txnwatch.llm.near_duplicates import find_duplicate_clusters
from txnwatch.llm.packing import pack_chunks
from txnwatch.llm.queries import tokenize_with_checksums
from txnwatch.llm.warc import read_warc, write_warc
from txnwatch.session import get_session
from txnwatch.sources.scratch import materialize

TEXTS = {n: corpus.text(n % 30, 200) for n in range(40)}


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it yields one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("stopped by the test")

    return df.mapInArrow(inject_failure, df.schema)


def results_with_failures(folder: str) -> dict:
    """Run jobs with injected failures. Needs its own process: the shared session never retries."""
    conf = {
        "spark.master": "local[4,2]",
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.sql.warehouse.dir": f"{folder}/warehouse",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    with get_session(conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        baseline_df = materialize(corpus.documents(spark, TEXTS.items()).repartition(2))
        flaky_df = fail_first_attempt(baseline_df)
        pages = flaky_df.selectExpr(
            "doc_id AS page_id", "string(NULL) AS url", "text AS html"
        )
        write_warc(pages, f"{folder}/archives")
        outputs = {
            "records": read_warc(spark, f"{folder}/archives").select(
                "page_id", "refers_to"
            ),
            "lines": drop_duplicate_lines(flaky_df).select("doc_id", "text"),
            "classes": find_duplicate_clusters(flaky_df).select("doc_id", "class_id"),
            "pieces": pack_chunks(tokenize_with_checksums(flaky_df).drop("ids")),
            "steady_pieces": pack_chunks(
                tokenize_with_checksums(baseline_df).drop("ids")
            ),
        }
        results = {name: sorted(rows_of(df)) for name, df in outputs.items()}
        tracker = spark.sparkContext.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup())
        stages = map(
            tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
        )
        return results | {
            "failures": sum(stage.numFailedTasks for stage in stages if stage)
        }


def test_task_retries_do_not_drop_or_duplicate_rows(tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        results = pool.submit(results_with_failures, str(tmp_path)).result()
    assert results["failures"] >= 8
    assert results["records"] == [(n, n + 30 if n < 10 else None) for n in TEXTS]
    assert results["lines"] == [
        (n, text if n < 30 else "") for n, text in TEXTS.items()
    ]
    assert results["classes"] == [(n, n % 30) for n in TEXTS]
    assert results["pieces"] == results["steady_pieces"] != []
