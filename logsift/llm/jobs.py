"""Corpus jobs: each applies one operator to a landed table and returns one row per document."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import (
    conversation_repair,
    decontamination,
    manifest,
    packed_tokens,
    personal_data,
    quality,
    repeated_text,
    secret_scan,
    sentencepieces,
    simhash,
    spans,
    toxicity,
    warc,
)
from logsift.llm.tables import read_corpus, staged


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file, from ``folder`` or the one that ``TOKENIZER_DIR`` names.

    The driver reads it and ships its bytes, so executors need no copy.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it is kept."""
    docs = read_corpus(spark, tables_dir, "documents")
    return docs.select("doc_id", quality.assess(F.col("text")).alias("report")).select("doc_id", "report.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near duplicates."""
    docs = read_corpus(spark, tables_dir, "documents")
    prints = docs.select(F.col("doc_id").alias("id"), simhash.fingerprint(F.col("text")).alias("fingerprint"))
    return simhash.near_duplicates(staged(prints, "fingerprints")).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they come from."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_corpus(spark, tables_dir, "benchmark"))
    hits = F.col("contamination")
    return found.select(
        "doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        hits["contaminated"].alias("contaminated"), hits["spans"].alias("spans"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in each document, by kind, with their positions."""
    docs = read_corpus(spark, tables_dir, "documents")
    base = ("assign", "access", "hex")
    found = docs.select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    return found.select(
        "doc_id", *(spans.count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in base),
        F.sha2(spans.listed(spans.of_kinds(F.col("found"), base)), 256).alias("base_sha256"),
        spans.listed(F.col("found")).alias("spans"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document, checked against the sentencepiece library."""
    docs = read_corpus(spark, tables_dir, "documents")
    encoded = sentencepieces.encode_pieces(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", F.size("encoded.ids").cast("long").alias("n_tokens"), "encoded.*")


def packed_token_files(spark: SparkSession, tables_dir: str, end_id: int = 2) -> DataFrame:
    """Token ids of all documents, written to bit-packed files and read back from them."""
    docs = read_corpus(spark, tables_dir, "documents")
    files = packed_tokens.write_tokens(docs, tokenizer_file("word_bpe_49k.json"), end_id)
    return packed_tokens.read_tokens(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to WARC archives and assembled from them, one row per capture."""
    pages = read_corpus(spark, tables_dir, "pages")
    files = warc.write_archives(pages, "page_id", "url", "html")
    return listed_pages(staged(warc.assemble(staged(warc.read_records(files, with_payload=False), "records")), "captures"))


def listed_pages(captures: DataFrame) -> DataFrame:
    """One row per capture, with the payload length as read.

    A revisit has the length of the response it refers to, or NULL if that is missing.
    """
    key = F.expr("cast(metadata.fields['key'] as bigint)")
    pages_by_record = captures.select(
        F.col("capture_id").alias("refers"), key.alias("refers_to"), F.col("response.payload_bytes").alias("first_bytes"))
    return captures.select(
        key.alias("page_id"),
        F.col("response.payload_bytes").alias("own_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.col("response.refers_to").alias("refers"),
    ).join(pages_by_record, "refers", "left").select(
        "page_id", F.when(F.col("record_type") == "revisit", F.col("first_bytes")).otherwise(F.col("own_bytes")).alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to")


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in each document, by kind, with its positions."""
    docs = read_corpus(spark, tables_dir, "documents")
    base = ("email", "ip", "card", "phone")
    found = personal_data.find_personal_data(docs, "doc_id", "text")
    return found.select(
        "doc_id", *(spans.count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in base),
        F.sha2(spans.listed(spans.of_kinds(F.col("found"), base)), 256).alias("base_sha256"),
        spans.listed(F.col("found")).alias("spans"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what stays."""
    docs = read_corpus(spark, tables_dir, "documents")
    return repeated_text.remove_repeats(docs, "doc_id", "text").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def verified_documents(docs: DataFrame, received_text: Column) -> DataFrame:
    """Documents checked against a manifest of their rows, one tree per source.

    ``received_text`` is the text as it is now; the manifest holds the column ``text``.
    """
    def row(text: Column) -> Column:
        return manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    rows = docs.select("doc_id", "source", row(F.col("text")).alias("digest"), row(received_text).alias("received"))
    built = manifest.build(rows, "source", ["doc_id"], keep=("doc_id", "received"))
    checked = manifest.verify(built, "received", keep=("doc_id",))
    text = {c: F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot", "root")}
    return checked.select(
        "doc_id", *text.values(), F.sha2(F.lower(F.hex("siblings")), 256).alias("proof_sha256"),
        F.lower(F.hex("folded")).alias("folded_root"), "verified")


def repaired_conversations(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend them.

    ``conversations`` lists the ids to report, also those without messages.
    """
    plan = conversation_repair.plan_repairs(messages, "conv_id", "turn", "role", "text")
    return conversation_repair.repair_report(plan, conversations).withColumnRenamed("conversation", "conv_id")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, from a classifier that learns from two thirds of the labels."""
    docs, labels = (read_corpus(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    known = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    model = toxicity.train(*toxicity.labelled_sample(docs, known, "doc_id", "text", "toxic"))
    scored = staged(docs.select("doc_id", "lang", toxicity.toxicity(F.col("text"), model).alias("score")), "scores")
    limits = toxicity.language_thresholds(scored.join(known, "doc_id"), "lang", "score", "toxic")
    limit = F.coalesce("threshold", F.lit(toxicity.THRESHOLD))
    return scored.join(limits, F.col("lang").eqNullSafe(F.col("language")), "left").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        (F.col("score") >= limit).alias("toxic_for_language"))
