"""Every operator over the tables of one folder: ``query(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangekit.session import scratch_path

from .alignment import align_tokens, score_links
from .decontamination import find_benchmark_passages
from .hard_negatives import mine_hard_negatives
from .language_model import score_texts
from .mixing import mix_sources
from .neighbours import nearest_vectors
from .odd_sketches import near_copies
from .passages import remove_repeats
from .simhash import simhash_groups
from .text import in_fold, stored
from .token_counts import count_tokens
from .toxicity import fit_toxicity, labelled_sample, score_toxicity
from .url_rules import judge_urls
from .warc import normalise_archives, read_archives, write_archives

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
MIX_WEIGHTS = (3.0, 1.0, 2.0)
TOXIC_FROM = 0.7


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{table}.parquet"))


def simhash_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents, with their fingerprints."""
    return simhash_groups(read(spark, base_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from each document for a weighted mixture of 150% of all words."""
    return mix_sources(read(spark, base_dir, "documents"), MIX_WEIGHTS, share=1.5).select(
        "doc_id", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, base_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document under a public vocabulary."""
    return count_tokens(read(spark, base_dir, "documents")).select("doc_id", "n_tokens")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    found = score_texts(read(spark, base_dir, "documents"), ~in_fold("doc_id", 5, 1))
    return found.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector id."""
    return nearest_vectors(read(spark, base_dir, "embeddings"), F.col("id") % 20 == 0, k=20)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's record, read back from normalised WARC archives."""
    pages = read(spark, base_dir, "pages")
    whole = write_archives(pages, scratch_path(spark, "archives"))
    kept = read_archives(normalise_archives(whole, scratch_path(spark, "normalised")), with_payload=False)
    kind = pages.schema["page_id"].dataType
    return kept.select(F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type",
                       F.col("refers_to").cast(kind))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that repeat passages of the benchmark."""
    found = find_benchmark_passages(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages that other texts have before it."""
    found = remove_repeats(read(spark, base_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_model(spark: SparkSession, base_dir: str):
    """Toxicity model learned from the labels outside the held-out third."""
    documents = read(spark, base_dir, "documents").filter(~in_fold("doc_id", 3, 1)).select("doc_id", "text")
    labels = read(spark, base_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return fit_toxicity(labelled_sample(documents, labels))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document."""
    documents = read(spark, base_dir, "documents").select("doc_id", "text")
    return score_toxicity(documents, toxicity_model(spark, base_dir), score="score").select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh label is moved on, so that labels and vectors disagree."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    table = read(spark, base_dir, "embeddings").withColumn("label", moved)
    return mine_hard_negatives(table, F.col("id") % 100 == 0)


def word_pair_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    found = near_copies(read(spark, base_dir, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how usual each link is."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(read(spark, base_dir, "documents").select(F.col("doc_id").cast("long"), "text"))
    kept = stored(aligned.withColumn("groups_sha256", digest).drop("text", "groups"), "aligned-tokens")
    return score_links(kept).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
