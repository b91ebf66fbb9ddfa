"""Corpus preparation in five stages: rules, near duplicates, benchmarks, secrets, token ids.

``run`` applies ``STAGES`` to the documents table.  Every stage takes the rows its
predecessor kept, as stored Parquet, and all but the last return the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import decontamination, quality, secret_scan, sentencepieces, simhash
from logsift.llm.jobs import tokenizer_file
from logsift.llm.tables import read_corpus, staged


def fresh(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    report = fresh(docs, "report")
    return docs.withColumn(report, quality.assess(F.col("text"))).filter(F.col(report)["kept"]).drop(report)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows get numbers of their own, so missing and repeated document ids do no harm.
    """
    row, code = fresh(docs, "row_number"), fresh(docs, "fingerprint_code")
    marked = staged(
        docs.withColumn(row, F.monotonically_increasing_id()).withColumn(code, simhash.fingerprint(F.col("text"))),
        "fingerprints")
    groups = simhash.near_duplicates(marked.select(F.col(row).alias("id"), F.col(code).alias("fingerprint")))
    first = groups.filter("id = component").select(F.col("id").alias(row))
    return marked.join(first, row, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    into = fresh(docs, "contamination")
    found = decontamination.find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"), into=into)
    return found.filter(~F.col(into)["contaminated"]).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` brought in line."""
    masked = docs.withColumn("text", secret_scan.redact_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the struct ``pieces`` of their token ids and checks."""
    encoded = sentencepieces.encode_pieces(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return docs.withColumn(fresh(docs, "pieces"), encoded)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next reads it."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
