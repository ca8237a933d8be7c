"""Tests for the corpus jobs and pipeline, run on the sample tables."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import index_by_id, lowered, generate_text, table
from tickfold.llm import jobs, jobs_sql
from tickfold.llm.tables import read_corpus_table

SCHEMA = "doc_id bigint, text string, lang string, source string"


def run_sql(documents, sql):
    with duckdb.connect() as conn:
        conn.register("documents", documents.toArrow())
        return sorted(conn.sql(sql).fetchall())


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.exact_dedup, jobs_sql.EXACT_DUPLICATES),
        (jobs.ngram_jaccard_join, jobs_sql.JACCARD_CLASSES),
        (jobs.source_divergence_audit, jobs_sql.SOURCE_DIVERGENCE),
        (jobs.phrase_collocations, jobs_sql.PHRASE_COLLOCATIONS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_reference_sql(spark, learning_dir, job, sql):
    expected = run_sql(read_corpus_table(spark, learning_dir, "documents"), sql)
    assert sorted(job(spark, learning_dir).collect()) == expected


@pytest.mark.parametrize("job", [jobs.exact_dedup, jobs.source_mix])
def test_sql_only_job_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, job, capsys
):
    job(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_models_generalize_to_held_out_documents(spark, learning_dir):
    docs = read_corpus_table(spark, learning_dir, "documents")
    predictions = (
        jobs.language_id(spark, learning_dir).where("held_out").join(docs, "doc_id")
    )
    assert (
        predictions.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
    score, base_score = (
        jobs.lm_scores(spark, learning_dir)
        .where("held_out")
        .groupBy()
        .sum("score", "base_score")
        .first()
    )
    assert score > 0.96 * base_score

    labels = read_corpus_table(spark, learning_dir, "labels")
    selection = jobs.quality_selection(spark, learning_dir, target_documents=150).join(
        labels, "doc_id"
    )
    keep_rates = dict(
        selection.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_pipeline_applies_every_stage(spark, learning_dir, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_steps = set(checkpoint_dir.glob("*/steps/*"))
    result = corpus_pipeline.run(spark, learning_dir, out_dir=str(tmp_path))
    assert set(checkpoint_dir.glob("*/steps/*")) == existing_steps
    docs = read_corpus_table(spark, learning_dir, "documents")
    filtered, exact_deduped, near_deduped, mixed, _ = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    )
    assert all(
        stage_df.dtypes == docs.dtypes
        for stage_df in (filtered, exact_deduped, near_deduped, mixed)
    )
    assert (
        docs.count() > filtered.count() > exact_deduped.count() > near_deduped.count()
    )
    assert exact_deduped.count() == len(
        {lowered(row.text) for row in filtered.collect()}
    )
    assert set(index_by_id(near_deduped)) == {
        doc_id
        for doc_id, *_, is_kept in run_sql(exact_deduped, jobs_sql.JACCARD_CLASSES)
        if is_kept
    }
    word_counts = [
        sum(len(row.text.split()) for row in stage_df.collect())
        for stage_df in (near_deduped, mixed)
    ]
    assert word_counts[1] / word_counts[0] == pytest.approx(jobs.MIX_BUDGET, rel=0.05)
    text_hashes = mixed.select("doc_id", F.sha2("text", 256))
    assert sorted(result.select("doc_id", "decoded_sha256").collect()) == sorted(
        text_hashes.collect()
    )


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_classifier", [1, 1, 2, 5]),
        ("exact_dedup", [2, 4, 5]),
        ("ngram_jaccard_join", [1, 3, 4, 5]),
        ("source_mixing", [0, 0, 1, 1, 1, 1, 2, 2, 5]),
        ("bpe_encoding", [0, 1, 1, 2, 3, 4, 5]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path, name, ids):
    labels = [(1, 1, None), (2, None, 0), (None, 1, 0), (5, 1, 0), (5, 1, 0)]
    table(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [(doc_id, generate_text(0), None, "a") for doc_id in (1, 1, 2, None)]
    rows += [
        (3, None, "xa", "a"),
        (4, "", "xa", None),
        (5, generate_text(1, 50_000), "xa", None),
    ]
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    conflicting_columns = "kept size doc n_tokens"
    result = stage(
        spark, table(spark, rows, SCHEMA, conflicting_columns), str(tmp_path)
    )
    assert sorted(row.doc_id or 0 for row in result.collect()) == ids
    assert stage(spark, table(spark, [], SCHEMA), str(tmp_path)).collect() == []
