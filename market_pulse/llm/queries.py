"""Ready-made corpus queries over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from market_pulse.llm import (credentials, fingerprints, lexical_search, line_dedup, mixing, near_duplicates, nearest, packing,
                              passages, quality, substring_dedup, token_alignment, toxicity)
from market_pulse.llm.common import documents, n_words
from market_pulse.sources.tables import read_table


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeats, and the hash of what is left."""
    kept = line_dedup.drop_repeated_lines(documents(spark, root, "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words the mix takes."""
    docs = documents(spark, root)
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("words"))
    return mixing.mix(sized, F.col("words")).select("doc_id", "size", "source_size", "target", "taken")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its toxicity by a model that never saw the labels of the held-out third."""
    docs = documents(spark, root, "doc_id", "text")
    labels = read_table(spark, root, "labels").filter(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted",
                         "offending")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: credentials by kind, a hash of the pattern spans, and all spans; a source is an owner."""
    found = credentials.find_secrets(documents(spark, root, "doc_id", "text", "source"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "owned")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document (or piece of a long one): its bucket and batch; lengths are counted in words."""
    docs = documents(spark, root, "doc_id", "text").select("doc_id", n_words(F.col("text")).alias("words"))
    return packing.pack(docs, F.col("words")).drop("words")


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: fingerprints of its text and of an edited copy, and their likeness.

    The edited copy has its last quarter replaced by the beginning of the
    next document, so its likeness shows how the fingerprint follows an edit.
    """
    docs = documents(spark, root, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    docs = fingerprints.with_sketch(docs, F.col("text"), "own")
    docs = fingerprints.with_next(docs, "doc_id", {"next_text": "text", "next": "own"})
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), "own", "next", F.concat(
        F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter)).alias("edited_text"))
    docs = fingerprints.with_sketch(docs, F.col("edited_text"), "edited")
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("own")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("own"), F.col("edited")).alias("near_edited"),
        fingerprints.resemblance(F.col("own"), F.col("next")).alias("near_next"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of distinct shingles and the smallest id among its near duplicates."""
    return near_duplicates.near_duplicate_groups(documents(spark, root, "doc_id", "text"))


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes removed as parts of repeated 400-byte strings, and the hash of what is left."""
    kept = substring_dedup.remove_repeats(documents(spark, root, "doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, by integer inner product, of every fiftieth vector among all others."""
    return nearest.top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that several documents share, and whether it is a later copy."""
    return passages.shared_passages(documents(spark, root, "doc_id", "text"))


def align_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how the tokens of two vocabularies correspond, and a hash of the groups they form.

    ``tokenizers`` is the folder of the vocabulary files (default: the environment variable TOKENIZER_DIR).
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = token_alignment.align_tokens(
        documents(spark, root, "doc_id", "text"), token_alignment.byte_level_vocabulary(f"{folder}/byte_bpe_50k.json"),
        token_alignment.piece_vocabulary(f"{folder}/piece_bpe_32k.model"),
        groups=lambda written: F.when(written == "", "").otherwise(F.sha2(written, 256)))
    return found.withColumnRenamed("groups", "groups_sha256")


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by the words they share."""
    return lexical_search.search(documents(spark, root, "doc_id", "text"), read_table(spark, root, "benchmark"))


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its quality by rules that never saw the labels of the held-out quarter."""
    docs = documents(spark, root, "doc_id", "text")
    labels = read_table(spark, root, "labels").filter(~quality.held_out(F.col("doc_id")))
    scored = quality.score(docs, quality.fit(docs, labels))
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
