"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage takes (spark, docs, data folder) and returns the documents that the next one works
on. `run` applies all of them and writes every stage's result below the shared checkpoint
folder, so a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.llm import bpe, language, mixing, quality, simhash
from capstan.llm.queries import QUALITY_CUT, language_model, quality_model
from capstan.llm.tables import read_table, stored

#: Documents whose language is less sure than this go, as do those without any letter.
LANGUAGE_CUT = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likelier junk than the quality cut allows; empty texts count as scored."""
    scored = quality.score(docs, quality_model(spark, data_dir), to="_score")
    return scored.where(F.col("_score") >= QUALITY_CUT).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or in no language that the model is sure of."""
    named = language.predict(docs, language_model(spark, data_dir), to="_lang", score="_score")
    return named.where((F.col("_lang") != language.UNDETERMINED) & (F.col("_score") >= LANGUAGE_CUT)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows without an id stay, as nothing can tell which of them to keep. Rows that repeat an id
    are the same document and stay or go together.
    """
    groups = simhash.near_duplicates(docs, shingle=3, radius=2)
    repeats = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of words: documents repeat by epochs, the last one cut to the word."""
    sized = docs.withColumn("_size", mixing.n_words("text"))
    plan = mixing.budgets(stored(sized.select("doc_id", "source", "_size"), "mixing"), size="_size")
    mixed = mixing.take(mixing.with_shares(sized, plan, size="_size", taken="_taken"), size="_size", taken="_taken")
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document; the ids decode to exactly its text."""
    tokens = bpe.encode(docs.select("doc_id", "lang", "source", "text"))
    return tokens.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline")
    return docs
