"""Whole jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synscope.llm.embeddings import near_embeddings
from synscope.llm.language import identify_language, train_language_kernel
from synscope.llm.licenses import find_licenses
from synscope.llm.lines import drop_common_lines
from synscope.llm.merkle import fold, leaf_digest, proof_text, prove_documents
from synscope.llm.mixing import mix_sources
from synscope.llm.packing import pack_documents
from synscope.llm.quality import judge_quality
from synscope.llm.repeats import drop_repeated_passages
from synscope.llm.search import search_documents
from synscope.llm.segments import encode_texts
from synscope.llm.simhash import near_duplicates
from synscope.llm.toxicity import score_toxicity, train_toxicity
from synscope.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share: line counts and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, beside its size and its source's target."""
    sized, pieces = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    taken = pieces.groupBy("id").agg(F.sum("length").alias("taken"))
    return sized.join(taken, "id", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), default_tokenizer())


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_kernel(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth training on, with the measures behind the verdict."""
    judged = judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in each document, and where the exact phrases stand."""
    scanned, blocks = find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    close = blocks.groupBy("id", "copy").agg(F.flatten(F.collect_set("labels")).alias("close"), F.max("containment").alias("containment"))
    at, named = F.col("places.at"), F.col("places.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.join(close, ["id", "copy"], "left").select(
        F.col("id").alias("doc_id"), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, F.coalesce("close", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document of its near-duplicate group."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every embedding to near ones, and whether it stands for its group."""
    found = near_embeddings(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def toxicity_scores(spark: SparkSession, data_dir: str, flag_from: float = 0.3) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = train_toxicity(docs, labels.where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= flag_from).cast("int").alias("predicted"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents hold: byte counts and a digest of the rest."""
    found = drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    coded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks, decode=True)
    n_tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return coded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seal all documents under one root, and find those that have lost their line breaks since.

    Documents whose id has an even CRC-32 are read again without line breaks;
    their proofs then no longer lead to the root.
    """
    docs = read_table(spark, data_dir, "documents")
    *others, text = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    now = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    rows = docs.select("doc_id", "source", leaf_digest(*others, text).alias("leaf"), leaf_digest(*others, now).alias("leaf_now"))
    proved = prove_documents(rows, F.col("source"), F.col("doc_id"), F.col("leaf"))
    folded = proved.select("doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("path")), 256).alias("proof_sha256"), fold(F.col("leaf_now"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents most like each benchmark item, to see what a model may have read of it."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
