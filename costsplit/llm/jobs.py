"""The package's jobs over a folder of tables, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costsplit.llm.benchmark_leaks import benchmark_leaks
from costsplit.llm.byte_pairs import decode_texts, encode_texts
from costsplit.llm.language_model import score_texts
from costsplit.llm.languages import fit_languages, identify_languages
from costsplit.llm.near_duplicates import near_duplicates
from costsplit.llm.repeated_passages import remove_repeated_passages
from costsplit.llm.reply_trees import format_reply_trees, formatted_text, loss_text, read_turns
from costsplit.llm.source_mix import mix_sources
from costsplit.llm.token_alignment import align_tokens, pieces_in, with_link_strength
from costsplit.llm.toxicity import fit_toxicity, score_toxicity
from costsplit.llm.url_templates import judge_urls
from costsplit.llm.vector_clusters import cluster_vectors
from costsplit.llm.vector_search import top_inner_products
from costsplit.llm.work import WorkFolder

# One crawl supplies a third of all documents; the rest comes from collected sources.
CRAWL_SOURCES = ["src0"]
MIX_WEIGHTS = {("crawl",): 1.0, ("collected",): 4.0, ("crawl", "en"): 2.0, ("collected", "en"): 2.0}
MIX_EPOCHS = 2.0

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED = 8, 10, 3
DIMENSIONS = 64


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def remainder(key: str, divisor: int) -> Column:
    """CRC-32 of the key's text modulo ``divisor``: a fold that does not depend on the data's order."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def mix_domain() -> Column:
    return F.when(F.col("source").isin(CRAWL_SOURCES), "crawl").otherwise("collected")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shingle count and the smallest document reachable through near duplicates."""
    return near_duplicates(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from two thirds of the labelled documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 3) == 1
    model = fit_languages(docs.where(~held_out))
    result = identify_languages(docs.select("doc_id", "text"), model)
    return result.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages that start earlier, and a digest of what stays."""
    docs = remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mix of the corpus' size, once per epoch in which they are read."""
    docs = table(spark, data_dir, "documents")
    chosen = mix_sources(docs, MIX_WEIGHTS, mix_domain(), epochs=MIX_EPOCHS)
    return chosen.select("doc_id", mix_domain().alias("domain"), "lang", "source", "n_words", "epoch")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being toxic, learned from four fifths of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 5) == 0
    weights = fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    score = F.col("toxicity")
    return score_toxicity(docs, weights).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a language model learned from six sevenths of the documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 7) == 2
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *[c for c in scores.columns if c != "doc_id"])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product with every fiftieth one, in steps of 1/256."""
    scaled = "CASE WHEN forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity')) THEN transform(embedding, x -> floor(256 * double(x))) END"
    vectors = table(spark, data_dir, "embeddings").select("vec_id", F.expr(scaled).alias("vector"))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict from the url rules and, where none fits, its host's path templates."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training, with digests of what its formatted text and loss mask read back.

    Turns follow ``turn``; each answers the one before, so a conversation is a tree with one branch.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text", F.lit(0.0).alias("score")
    ).withColumn("parent", F.col("node") - 1)
    talks = format_reply_trees(messages).select("tree", formatted_text(F.col("parts")).alias("formatted"), loss_text(F.col("parts")).alias("loss"))
    talks = talks.select("*", read_turns(F.col("formatted")).alias("turns"))
    content = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return talks.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(content, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster, with the cluster's and the whole clustering's summed squared distances, in steps of 1/1024."""
    scaled = (
        f"CASE WHEN size(embedding) = {DIMENSIONS} AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
        " THEN transform(embedding, x -> floor(1024 * double(x))) END"
    )
    vectors = table(spark, data_dir, "embeddings").select("vec_id", F.expr(scaled).alias("vector"))
    assigned, clusters = cluster_vectors(vectors, CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED, WorkFolder(spark, "clusters"))
    digests = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(clusters.agg(F.sum("inertia")).first()[0]).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    return assigned.join(F.broadcast(digests), "cluster").select("vec_id", "cluster", "distance", *digests.columns[1:])


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of byte-pair tokens, with digests of the tokens and of the text that they decode to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = encode_texts(docs, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "ids",
    )
    return decode_texts(encoded, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual its pairs of tokens are in the corpus."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = tokenizer_file("piece_bpe_32k.model")
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    digests = aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links")
    return with_link_strength(digests, pieces_in(pieces), WorkFolder(spark, "alignment"))
