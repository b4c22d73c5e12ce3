"""The corpus pipeline on the smallest tables."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from sparkmine.llm import mixing
from sparkmine.llm.queries import table
from sparkmine.session import cut_lineage


def test_stages_keep_columns_and_take_effect(spark, small):
    docs = table(spark, small, "documents")
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = cut_lineage(stage(spark, docs, small))
        assert after.columns == docs.columns
        docs = after
        left.append(docs.count())
    assert left[0] > left[1] > left[2] == left[3] == left[4] > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert tokens.count() == left[-1] and tokens.where("octet_length(ids) <> 4 * n_tokens").isEmpty()


def test_written_tokens_follow_the_mixture(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    corpus_pipeline.run(spark, small).write.parquet(str(tmp_path / "tokens"))
    files = sorted((tmp_path / "tokens").glob("part-*.parquet"))
    got = [(r["slot"], r["doc_id"]) for f in files for r in pq.ParquetFile(f).read(["slot", "doc_id"]).to_pylist()]
    docs = table(spark, small, "documents")
    mixed = mixing.mix_sources(docs, mixing.smoothed_weights(docs))
    assert got == sorted((r.slot, r.doc_id) for r in mixed.collect()) and len(got) == docs.count()


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = spark.range(0, 60, 1, 1).selectExpr("repeat('long text ', 50000 + id) AS text")
    got = [r["size"] for r in cut_lineage(texts.mapInArrow(sizes, "size long"), batch_bytes="4m").collect()]
    assert sum(got) > 30_000_000 and max(got) < 6_000_000
