"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.llm.alignment import align
from learnlens.llm.byte_pairs import library_ids, tokenizer_file
from learnlens.llm.chunk_recipes import exact_duplicates
from learnlens.llm.language import learn_languages, predict_language
from learnlens.llm.mixing import mix
from learnlens.llm.notices import find_notices
from learnlens.llm.records import read_records, write_records
from learnlens.llm.reputation import judge_urls
from learnlens.llm.scoring import score_documents
from learnlens.llm.simhash import near_duplicates
from learnlens.llm.tables import crc_fold, table
from learnlens.llm.top_k import top_k, whole_vector
from learnlens.llm.transducer import transcode
from learnlens.llm.wrappers import extract_text
from learnlens.session import work_path

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/")]


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents of two folds of three."""
    docs = table(spark, folder, "documents", "doc_id", "text", "lang").withColumn("held_out", crc_fold("doc_id", 3) == 1)
    model = learn_languages(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", predict_language(model, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as binary records and report them as read back from the files."""
    out, path = work_path(spark, "llm", "token_records", unique=True), tokenizer_file()
    index = write_records(table(spark, folder, "documents", "doc_id", "text"), out, lambda: library_ids(path).ids)
    return read_records(index, out, lambda ids: (len(ids) // 4, zlib.crc32(ids)), "n_tokens long, ids_crc32 long").select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by url rules, else by its host's reputation.

    A page's outcome is the label with its number: bad if toxic or of low quality.
    """
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = table(spark, folder, "labels", F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return judge_urls(table(spark, folder, "pages", "page_id", "url"), URL_RULES, labels)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the word transducer; digests of the ids and of the decoded text."""
    def digests(ids: np.ndarray, decoded: str) -> tuple:
        listed = ",".join(map(str, ids.tolist()))
        return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    docs = table(spark, folder, "documents", "doc_id", "text")
    return transcode(docs, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string").select("doc_id", "coded.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of sources by weights 5, 2, 1 takes."""
    docs = table(spark, folder, "documents", "doc_id", "text", "source")
    return mix(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target",
                            (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    rows = table(spark, folder, "embeddings", F.col("vec_id").alias("id"), whole_vector(F.col("embedding")).alias("v"))
    return top_k(rows, F.col("id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = near_duplicates(table(spark, folder, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stands for its exact copies."""
    return exact_duplicates(table(spark, folder, "documents", "doc_id", "text"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from the documents of six folds of seven."""
    docs, held = table(spark, folder, "documents", "doc_id", "text"), crc_fold("doc_id", 7) == 2
    scores = score_documents(docs, ~held)
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, folder, "pages", "page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names in short notices, and where."""
    found = table(spark, folder, "documents", "doc_id", find_notices(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common their links are."""
    aligned = align(table(spark, folder, "documents", "doc_id", "text"))
    return aligned.select("row.doc_id", *aligned.columns[1:])
