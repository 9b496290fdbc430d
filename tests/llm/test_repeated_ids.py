"""Tests for duplicate ids with different content, e.g. from merged crawls. All data is synthetic."""

from __future__ import annotations

import pyarrow as pa

from tests.llm import corpus
from tests.llm.test_embedding_duplicates import embeddings
from tests.support import rows_of
from txnwatch.llm.embedding_duplicates import embedding_components
from txnwatch.llm.fuzzy_lines import drop_duplicate_lines
from txnwatch.llm.near_duplicates import drop_near_duplicates
from txnwatch.llm.warc import read_warc, write_warc


def test_line_dedup_edits_texts_with_same_id_independently(spark):
    before_and_after = [
        (1, "home\ncontact us", "home\ncontact us"),
        (2, "home\nred\ngreen\nblue\ncontact us", "red\ngreen\nblue"),
        (2, "a single line", "a single line"),
        (2, "first\nhome\nlast", "first\nlast"),
    ]
    deduped_df = drop_duplicate_lines(corpus.documents(spark, before_and_after))
    expected = [(doc_id, after) for doc_id, _, after in before_and_after]
    assert sorted(rows_of(deduped_df, "doc_id", "text")) == sorted(expected)


def test_near_dedup_keeps_each_distinct_text_when_shared_id_is_dropped(spark):
    first = corpus.text(1, 60)
    second = corpus.text(2, 60)
    rows = [(1, first), (5, first), (5, second), (7, second)]
    deduped_df = drop_near_duplicates(corpus.documents(spark, rows))
    assert sorted(text for (text,) in rows_of(deduped_df, "text")) == sorted(
        [first, second]
    )


def test_representative_vector_is_independent_of_row_order(spark):
    unit_x, unit_y = [1, 0], [0, 1]
    rows = [
        (1, unit_y, 0),
        (2, unit_x, 0),
        (2, unit_y, 0),
        (3, unit_y, 0),
        (3, unit_x, 0),
        (4, unit_x, 0),
    ]
    actual = rows_of(
        embedding_components(embeddings(spark, rows)), "vec_id", "component_id"
    )
    assert sorted(actual) == [(1, 1), (2, 1), (3, 1), (4, 4)]


def test_stores_payload_when_another_page_with_same_id_is_a_revisit(spark, tmp_path):
    rows = [(1, None, "shared"), (1, None, "its own"), (2, None, "shared")]
    pages = corpus.table(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    write_warc(pages, str(tmp_path / "archives"))
    records = read_warc(spark, str(tmp_path / "archives"))
    actual = rows_of(
        records.selectExpr("page_id", "record_type", "refers_to", "string(payload)")
    )
    assert sorted(actual) == [
        (1, "response", None, "its own"),
        (1, "revisit", 2, None),
        (2, "response", None, "shared"),
    ]
