"""Each operator applied to the whole tables of a corpus folder, with digests of its results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import (
    decontamination,
    labelled,
    language_model,
    line_templates,
    metric_tree,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeated_passages,
    secret_scan,
    source_divergence,
    toxicity,
)
from quoteflow.llm.tables import read_corpus


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each basic kind, and where all of them are."""
    found = read_corpus(spark, tables_dir, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("s"))
    kinds = [r.kind for r in secret_scan.BASE_RULES]

    def of(*kinds: str) -> Column:
        return F.filter("s", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in kinds),
        F.sha2(secret_scan.span_digest(of(*kinds)), 256).alias("base_sha256"),
        secret_scan.span_digest(F.col("s")).alias("spans"),
    )


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenised and packed into training sequences."""
    return packing.pack_documents(read_corpus(spark, tables_dir, "documents"))


def deduplicate_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses as repeated passages, and a digest of the others."""
    kept = repeated_passages.remove_repeated_passages(read_corpus(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, by shingles of four words."""
    return near_duplicates.near_duplicates(read_corpus(spark, tables_dir, "documents"), shingle_words=4)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document. One fold of three is held out from learning."""
    documents, labels = (read_corpus(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = labelled.fold(F.col("doc_id"), 3) == 1
    model = quality.fit_quality(documents, labels.filter(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is toxic, predicted after and from that of being junk.
    One fold of three is held out from learning."""
    documents, labels = (read_corpus(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = labelled.fold(F.col("doc_id"), 3) == 1
    known = labels.filter(~held_out).select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = toxicity.fit_toxicity(documents, known, ["junk", "toxic"])
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), chain).alias("p"))
    return scored.select("doc_id", "held_out", F.col("p.junk").alias("p_junk"), F.col("p.toxic").alias("p_toxic"), (F.col("p.toxic") >= 0.5).alias("toxic"))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document, and whether they cover too much of it."""
    documents, benchmark = (read_corpus(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return decontamination.with_benchmark_hits(documents.select("doc_id", "text"), benchmark).select(
        "row.doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("hits")).alias("contaminated"),
    )


def find_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector."""
    embeddings = read_corpus(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"))


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    cleaned = line_templates.drop_recurring_lines(read_corpus(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_dropped", "text")


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every whole document. One fold of seven is held out from learning."""
    documents = read_corpus(spark, tables_dir, "documents")
    held_out = labelled.fold(F.col("doc_id"), 7) == 2
    scored = language_model.score_documents(documents, documents.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and which words do it."""
    return source_divergence.source_divergence(read_corpus(spark, tables_dir, "documents"))


def find_largest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the largest inner products for every hundredth vector, exactly."""
    vectors = metric_tree.whole_vectors(read_corpus(spark, tables_dir, "embeddings"))
    return metric_tree.exact_top_k(vectors, vectors.filter("vec_id % 100 = 0"))
