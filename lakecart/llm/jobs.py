"""Each operator of this package run over a whole table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakecart.jobs.common import load
from lakecart.llm.decontaminate import benchmark_leaks
from lakecart.llm.exact_copies import exact_copies
from lakecart.llm.licenses import license_notices
from lakecart.llm.main_text import extract_main_text
from lakecart.llm.near_copies import near_copies
from lakecart.llm.packing import pack, tokenised_pieces
from lakecart.llm.repeats import without_repeats
from lakecart.llm.token_alignment import align_tokens
from lakecart.llm.token_counts import token_counts
from lakecart.llm.toxicity import fit_severity, with_severity
from lakecart.llm.whitening import whiten
from lakecart.session import Workspace


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, learned from the labelled ones."""
    docs = load(spark, tables_dir, "documents")
    model = fit_severity(docs, load(spark, tables_dir, "labels"), Workspace(spark, "toxicity"))
    return with_severity(docs, model)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold questions of the benchmark, reworded parameters included."""
    docs, benchmark = (load(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return benchmark_leaks(docs, benchmark, Workspace(spark, "leaks"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in documents."""
    return license_notices(load(spark, tables_dir, "documents"))


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group that differs in white space only."""
    return exact_copies(load(spark, tables_dir, "documents"), Workspace(spark, "copies"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, placed in as few sequences as possible."""
    pieces = tokenised_pieces(load(spark, tables_dir, "documents"), vocabulary())
    return pack(pieces, Workspace(spark, "packing"))


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose word shingles mostly agree."""
    return near_copies(load(spark, tables_dir, "documents"), Workspace(spark, "near-copies"))


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere too."""
    return without_repeats(load(spark, tables_dir, "documents"), Workspace(spark, "repeats"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(load(spark, tables_dir, "pages"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary."""
    docs = load(spark, tables_dir, "documents")
    return token_counts(docs, vocabulary("byte_bpe_50k.json"), Workspace(spark, "token-counts"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's byte-level tokens line up with its word pieces."""
    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    return align_tokens(load(spark, tables_dir, "documents"), *files, Workspace(spark, "alignment"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the leading components, scaled to unit variance."""
    return whiten(load(spark, tables_dir, "embeddings"), Workspace(spark, "whitening"))
