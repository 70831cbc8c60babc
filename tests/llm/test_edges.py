"""Time zones, clashing columns and tables without rows."""

from __future__ import annotations

import datetime as dt

import pytest

import corpus_pipeline
from pesaflow.llm import benchmarks, languages, pieces, quality, urls, warc
from pesaflow.llm.passages import remove_repeated
from tests.llm.conftest import prose


@pytest.mark.parametrize("zone", ["+03:00", "America/Lima", "UTC"])
def test_archives_state_universal_time(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        written = spark.range(1).select(warc.time_written()).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    assert abs(dt.datetime.strptime(written, "%Y-%m-%dT%H:%M:%SZ") - now) < dt.timedelta(minutes=5)


def test_passages_leave_a_column_of_their_own_name(spark):
    shared = prose(1, 90).replace("\n", " ")
    rows = [(1, shared, "kept"), (2, f"{prose(2, 30)} {shared}", None)]
    docs = remove_repeated(spark.createDataFrame(rows, "doc_id long, text string, passage_spans string"))
    got = {r.doc_id: r for r in docs.collect()}
    assert got[1] == rows[0] and got[2].passage_spans is None and got[2].text.split() == prose(2, 30).split()


TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id string, text string",
    "pages": "page_id long, url string, html string",
}
QUERIES = [urls.page_verdicts, benchmarks.passage_report, languages.document_languages, quality.document_quality, warc.archived_pages, pieces.piece_digests, corpus_pipeline.run]


def test_no_rows_give_no_rows(spark, scratch):
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert [query(spark, scratch).collect() for query in QUERIES] == [[]] * len(QUERIES)
