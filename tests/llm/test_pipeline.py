"""End-to-end tests for the pipeline stages on the sample corpus and edge-case rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from monthloom.llm import frames, queries
from monthloom.sources.scratch import materialize
from tests.llm.test_simhash import reference_components, reference_fingerprint


def run_stages(spark, docs, corpus_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in results
    ]


def test_every_stage_transforms_sample_corpus(spark, corpus_dir, sample_texts):
    # The sample's near-duplicates all have a Hamming distance above 2, so add a lowercase copy.
    docs = queries.read_table(spark, corpus_dir, "documents")
    sample_texts = sample_texts | {5000: sample_texts[0].encode().lower().decode()}
    overrides = {"doc_id": F.lit(5000), "text": F.lit(sample_texts[5000])}
    docs = docs.union(docs.filter("doc_id = 0").withColumns(overrides))
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = run_stages(
        spark, docs, corpus_dir
    )
    assert (
        raw.keys()
        > filtered.keys()
        > exact_deduped.keys()
        > near_deduped.keys()
        >= mixed.keys()
    )
    normalized = ["".join(sample_texts[doc].split()) for doc in exact_deduped]
    assert sorted(normalized) == sorted(
        {"".join(sample_texts[doc].split()) for doc in filtered}
    )
    components = reference_components(
        {doc: reference_fingerprint(sample_texts[doc]) for doc in exact_deduped}
    )
    assert near_deduped.keys() == set(components.values())
    assert set(mixed.values()) == {1, 2} and encoded == mixed

    def count_words(doc_counts):
        return sum(
            len(sample_texts[doc].split()) * copies
            for doc, copies in doc_counts.items()
        )

    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(near_deduped), rel=0.02
    )


def test_all_stages_handle_edge_case_rows(spark, make_docs, corpus_dir, sample_texts):
    text = sample_texts[0]
    rows = [
        (1, text, None),
        (1, text, None),
        (2, text),
        (None, text),
        (3, None),
        (4, ""),
    ]
    counts = run_stages(spark, make_docs(rows), corpus_dir)
    assert counts[1:] == [{1: 2, 2: 1, None: 1}, {1: 1}, {1: 1}, {1: 1}, {1: 1}]


def test_empty_corpus_returns_no_tokens(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        empty_df = queries.read_table(spark, corpus_dir, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_excludes_documents_when_id_list_exceeds_broadcast_threshold(
    spark, make_docs, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 1)
    docs = make_docs([(1, "a"), (2, "b"), (2, "c"), (3, "d"), (3, "d")])
    excluded_df = spark.range(3, 5).toDF("doc_id")
    assert frames.broadcast_if_small(excluded_df) is excluded_df
    result_df = frames.exclude_documents(
        docs.selectExpr("*", "map('a', 1) AS tags"), excluded_df
    )
    assert sorted(result_df.select("doc_id", "text").collect()) == [(1, "a"), (2, "c")]


def test_interrupted_run_resumes_from_failed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name, condition):
        def apply(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, apply

    even_stage = make_stage("even", "doc_id % 2 = 0")
    checkpoint_dir = str(tmp_path)
    failing_stage = make_stage("long", "assert_true(doc_id < 500, 'stopped') IS NULL")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [even_stage, failing_stage])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, checkpoint_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [even_stage, make_stage("long", "n_chars > 999")]
    )
    resumed_df = corpus_pipeline.run_with_checkpoints(spark, corpus_dir, checkpoint_dir)
    assert started_stages == ["even", "long", "long"]
    assert sorted(resumed_df.collect()) == sorted(
        corpus_pipeline.run(spark, corpus_dir).collect()
    )

    resumed_df.write.parquet(f"{checkpoint_dir}/other/documents.parquet")
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.run_with_checkpoints(
            spark, f"{checkpoint_dir}/other", checkpoint_dir
        )
