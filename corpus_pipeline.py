"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result
is written to Parquet and read back, so losing an executor never recomputes more than one stage.
Every stage except the last preserves its input columns. The first stage drops rows with a null id or
no words, the second drops duplicate rows, and empty input gives empty output. Distinct texts that share
an id are evaluated independently. Texts are never truncated, and extra columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfold.llm import jobs
from tickfold.llm.exact_dedup import drop_exact_duplicates
from tickfold.llm.jaccard_join import drop_near_duplicates
from tickfold.llm.mixing import mix_sources, round_robin_weights
from tickfold.llm.pieces import tokenizer_path
from tickfold.llm.quality import drop_low_quality
from tickfold.llm.tables import read_corpus_table
from tickfold.runtime import new_run_dir, scratch_scope


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by similarity to those labelled good, keeping the same fraction as is labelled good.

    Rows with a null id or no words are dropped.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_low_quality(
        docs,
        jobs.sample_trusted_documents(docs, labels),
        share=jobs.good_label_fraction(labels),
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping one row with the largest id. Null text counts as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (word 5-gram Jaccard similarity of at least 0.8).

    Texts with no words are all kept.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Repeats keep their id, and texts with no words are dropped."""
    weighting = round_robin_weights(jobs.MIX_WEIGHTS)
    return mix_sources(
        docs, weighting, budget=jobs.MIX_BUDGET, max_epochs=jobs.MIX_MAX_EPOCHS
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token ids, with digests of the ids and the decoded text. Null text counts as empty."""
    return jobs.encode_with_digests(docs, tokenizer_path(jobs.BYTE_TOKENIZER))


PIPELINE_STAGES = [
    ("quality_classifier", select_quality),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run the stages in order, write each output under its stage name in a new ``out_dir``, and return the last.

    A stage's intermediate tables are cleaned up once its output is written.
    """
    run_dir = out_dir or new_run_dir(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
