"""The corpus pipeline over whole tables, odd rows included."""

import corpus_pipeline
from furrow.session import saved
from furrow.sources.tables import read_table


def test_every_stage_keeps_the_document_columns(spark, tables):
    first = docs = read_table(spark, tables, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, tables), "stage")
        assert docs.schema == first.schema and docs.count() > 0, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.agg({"length": "max"}).first()[0] <= 4096
