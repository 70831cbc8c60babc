"""The corpus pipeline from raw documents to token ids."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(300)
    docs.write.parquet(f"{scratch}/start")
    docs = spark.read.parquet(f"{scratch}/start")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        counts.append(docs.count())
        assert docs.columns == columns or i == len(corpus_pipeline.STAGES) - 1
    assert counts[0] > counts[1] > counts[2] == counts[3] == counts[4] == counts[5] > 0
    assert docs.where("not exact or size(ids) = 0 and n_chars > 0").isEmpty()
