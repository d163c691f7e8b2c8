"""Corpus jobs over the tables of a folder; each takes ``(spark, folder)`` and returns a DataFrame.

The operators themselves are in the other modules, with more options and with
their full outputs.  Tokenizer files are looked for in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrends.llm.collocations import collocations
from searchtrends.llm.exact_dedup import exact_duplicates
from searchtrends.llm.license_scan import license_notices
from searchtrends.llm.line_dedup import dedup_lines
from searchtrends.llm.near_dedup import near_duplicates
from searchtrends.llm.packing import packed_sequences
from searchtrends.llm.repeated_passages import drop_repeated_passages
from searchtrends.llm.secret_scan import KINDS, find_secrets, span_text
from searchtrends.llm.sentence_pieces import encode_pieces
from searchtrends.llm.token_store import read_documents, write_tokens
from searchtrends.llm.toxicity import ToxicityModel
from searchtrends.llm.vector_dedup import near_vectors
from searchtrends.sources.clicks import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_model() -> str:
    """JSON of the tokenizer whose words the token store and the packing count."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are kept back to measure a model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in ``documents``, with its place and how much of the known wording it has."""
    return license_notices(read_table(spark, folder, "documents"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of ``documents`` to a new store, read it back and describe each document's ids."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    store = os.path.join(shared, f"tokens-{uuid.uuid4().hex}")
    write_tokens(read_table(spark, folder, "documents"), store, word_model())
    return read_documents(spark, store).select("doc_id", "start", "n_tokens", "ids_crc32")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """A model learned from ``labels``, without the held-out fifth."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    return ToxicityModel.fit(texts.join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text of ``documents`` is toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity_model(spark, folder).score(docs)
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 4096 tokens from all ``documents``."""
    return packed_sequences(read_table(spark, folder, "documents"), word_model())


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that it shares with others."""
    cleaned = dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all ``documents`` with a SentencePiece model and decode them again."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    encoded = encode_pieces(read_table(spark, folder, "documents"), model, decode=True)
    return encoded.select("doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"), "n_differing", F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share three quarters of their five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``embeddings`` with a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def exact_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` with the same text up to white space."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text of ``documents``: how many of each known format, and the places of all."""

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    found = find_secrets(read_table(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    counts = [count(kind) for kind in range(KINDS.index("random"))]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(span_text(known), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language in ``documents`` whose words belong together most."""
    return collocations(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that stand elsewhere too."""
    cleaned = drop_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
