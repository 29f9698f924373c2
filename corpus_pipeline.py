"""From raw documents to packed training sequences.

Five stages run in order, each on what the one before it kept. Every stage is
written as a Parquet table under the shared checkpoint folder and read again, so
a lost executor never sends the work back further than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import languages, line_rules, packing, passages, queries, simhash
from claimlens.session import stored

# Texts whose words follow no known language at least this well are rejected. Texts that
# mix three languages in equal parts still pass.
MIN_LANGUAGE_SCORE = 0.3


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language; documents without a language get the predicted one."""
    found = languages.with_language(docs, queries.language_model(docs), out="_language", score="_score")
    known = found.filter((F.col("_language") != languages.UNKNOWN) & (F.col("_score") >= MIN_LANGUAGE_SCORE))
    return known.withColumn("lang", F.coalesce("lang", "_language")).select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and boilerplate lines from the others."""
    return line_rules.clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; other texts stay as they are."""
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = passages.with_passages_removed(docs.select(F.struct(*others).alias("_others"), "doc_id", "text"))
    left = cut.select("_others.*", "doc_id", text.alias("text"))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024 tokens."""
    return packing.pack(docs, queries.tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("language identification", identify_languages),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
