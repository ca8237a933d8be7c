"""Corpus jobs. Each job applies one operator to a full table with production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.bit_search import build_bit_index
from tickfold.llm.bpe import encode_texts
from tickfold.llm.collocations import collocations
from tickfold.llm.divergence import compute_source_divergence
from tickfold.llm.embedding_dedup import find_near_duplicate_vectors
from tickfold.llm.exact_dedup import find_exact_duplicates
from tickfold.llm.jaccard_join import jaccard_join
from tickfold.llm.language import train_language_identifier
from tickfold.llm.language_model import train_language_model
from tickfold.llm.mixing import compute_mix_repetitions, round_robin_weights
from tickfold.llm.pieces import tokenizer_path
from tickfold.llm.quality import resample_by_importance
from tickfold.llm.sampling import bounded_sample
from tickfold.llm.tables import read_corpus_table
from tickfold.llm.token_files import read_token_files, write_token_files
from tickfold.runtime import new_run_dir

__all__ = [
    "bpe_round_trip",
    "embedding_near_dedup",
    "exact_dedup",
    "language_id",
    "lm_scores",
    "nearest_neighbours",
    "ngram_jaccard_join",
    "phrase_collocations",
    "quality_selection",
    "source_divergence_audit",
    "source_mix",
    "token_id_files",
]

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MIX_WEIGHTS = (5.0, 2.0, 1.0)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2.0
TARGET_DOCUMENTS = 100_000


def exact_dedup(
    spark: SparkSession, data_dir: str, *, keep: str = "largest"
) -> DataFrame:
    """Flag exact duplicate documents, ignoring ASCII case. By default, keep the largest id in each group."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep=keep
    )


def quality_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float | None = None,
    target_documents: int = TARGET_DOCUMENTS,
) -> DataFrame:
    """Select documents by importance resampling, weighted by similarity to those labelled good.

    The target model is fitted on at most ``target_documents`` labelled documents, and the raw model on the
    full corpus. ``share`` is the fraction to select and defaults to the fraction of labels that are good.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target = sample_trusted_documents(docs, labels, target_documents)
    return resample_by_importance(
        docs, target, share=good_label_fraction(labels) if share is None else share
    )


def language_id(
    spark: SparkSession, data_dir: str, *, documents_per_language: int = 2000
) -> DataFrame:
    """Predict each document's language. One of three folds is excluded from training and flagged ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = train_language_identifier(
        docs.where(~held_out), documents_per_language=documents_per_language
    )
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def embedding_near_dedup(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.98, recall: float = 0.99
) -> DataFrame:
    """Find near-duplicate vectors within each label by cosine similarity, and keep one per connected component."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        threshold=threshold,
        recall=recall,
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = MIX_WEIGHTS,
    budget: float = MIX_BUDGET,
    max_epochs: float = MIX_MAX_EPOCHS,
) -> DataFrame:
    """Compute how many words each document contributes to a training mix, assigning source weights round-robin."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return compute_mix_repetitions(
        docs, round_robin_weights(weights), budget=budget, max_epochs=max_epochs
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_with_digests(
        docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    ).drop("token_ids")


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds. The seventh is flagged ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(7) == 2
    scores = train_language_model(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    *,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files, then read them back and return each document's offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_dir = out_dir or new_run_dir(spark)
    write_token_files(
        docs, token_dir, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=end_id
    )
    stored = read_token_files(spark, token_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def ngram_jaccard_join(
    spark: SparkSession, data_dir: str, *, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link documents by the Jaccard similarity of their word n-grams, and keep one per connected component."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), n=n, threshold=threshold
    )


def source_divergence_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
) -> DataFrame:
    """Compute pairwise vocabulary divergence between sources per language, and each source's distinctive terms."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return compute_source_divergence(
        docs, min_documents=min_documents, smoothing=smoothing, top_terms=top_terms
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Index all vectors and find the top ``k`` neighbours by inner product for ids divisible by ``query_step``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return build_bit_index(vectors).search(
        vectors.where(F.col("vec_id") % query_step == 0), k
    )


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
) -> DataFrame:
    """Rank each language's collocations by the ratio of observed frequency to that expected from their parts.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    lowest-scoring split, and ``n`` is the language's total word count.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    ranked = collocations(docs, top=top, min_count=min_count, max_words=max_words)
    return ranked.withColumnsRenamed(
        {"n_phrase": "a", "n_left": "l", "n_right": "r", "n_total": "n"}
    )


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = TARGET_DOCUMENTS
) -> DataFrame:
    """Return the texts for a seeded sample of at most ``max_documents`` ids labelled good and not toxic."""
    good_ids = labels.where(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    return docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(good_ids, "doc_id", max_documents, 0)),
        "doc_id",
        "semi",
    )


def good_label_fraction(labels: DataFrame) -> float:
    """Return the fraction of quality labels that are good, or 1 if there are no quality labels."""
    return labels.agg(
        F.coalesce(F.avg((F.col("quality") == 1).cast("int")), F.lit(1.0))
    ).first()[0]


def encode_with_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's packed ``token_ids``, token count, and SHA-256 digests of the ids and decoded text."""
    decoded = encode_texts(docs, tokenizer_file, packed=True, decoded=True)
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests, "token_ids")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
