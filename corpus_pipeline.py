"""From raw documents to token ids: five stages, each written as Parquet before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.llm.chunk_recipes import exact_duplicates
from learnlens.llm.language import learn_languages, predict_language
from learnlens.llm.mixing import mix
from learnlens.llm.simhash import near_duplicates
from learnlens.llm.tables import table, written
from learnlens.llm.transducer import transcode


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows, each as one struct with a number of its own: ids may be missing or repeated."""
    return written(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row")), "numbered_rows")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(dropped.select("number"), "number", "left_anti").select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is clear; those without letters or below the calibrated bound go.

    Null and empty texts have no letters. Each row is judged by its text alone, whatever its id.
    """
    return docs.where(predict_language(learn_languages(docs), F.col("text")).accepted)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of texts that are equal but for white space.

    The longest text stays, of equally long ones the first row. Ids do not matter: they may be null or repeated.
    """
    rows = _numbered(docs)
    return _without(rows, exact_duplicates(rows.select("number", "row.text"), "number").where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate group. Ids do not matter: they may be null or repeated."""
    rows = _numbered(docs)
    return _without(rows, near_duplicates(rows.select("number", "row.text"), "number").where("number != component_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    Null sources form one source. Rows of one source that share an id, or have none, and are of like length are repeated
    or left out together. Texts without words go.
    """
    mixed = mix(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row")))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("mix.copies").cast("int")))).select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, as little-endian 4-byte integers, and the length of the text that they decode to.

    Null texts have no tokens. Every row is encoded by itself, so repeated rows and ids stay.
    """
    coded = transcode(docs, lambda ids, decoded: (len(ids), len(decoded), ids.astype("<u4").tobytes()),
                      "n_tokens long, decoded_chars long, ids binary")
    return coded.select("doc_id", "lang", "source", "coded.*")


STAGES = [
    ("language", known_language),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("source_mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents", "*")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
