"""The operators applied to the tables of a data folder, one function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.llm import (
    archives,
    bpe,
    language,
    main_text,
    merkle,
    mixing,
    near_vectors,
    packing,
    quality,
    ranked_search,
    simhash,
    top_k,
    url_filter,
    vectors,
)
from capstan.llm.tables import read_table, stored
from capstan.sources.tables import workspace

#: Documents of at least this quality are kept.
QUALITY_CUT = 0.3


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests show that nothing was lost."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = bpe.decode(bpe.encode(documents))
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _key_hash(key: str, parts: int):
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """The quality model learned from labelled documents outside the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").where(_key_hash("doc_id", 5) != 0)
    return quality.train(read_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one fifth of them is never learned from, to measure on."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score(documents, quality_model(spark, data_dir))
    return scored.select(
        "doc_id",
        (_key_hash("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"),
    )


def language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """The language model learned from labelled documents outside the held-out quarter."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return language.train(documents.where("lang is not null").where(_key_hash("doc_id", 4) != 2))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the language of every document; one quarter is never learned from, to measure on."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    named = language.predict(documents, language_model(spark, data_dir))
    return named.select("doc_id", (_key_hash("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose fingerprints over three-word shingles differ in two bits or fewer."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 5, 2, 1, repeating."""
    documents = read_table(spark, data_dir, "documents")
    sized = stored(documents.select("doc_id", "source", mixing.n_words("text").alias("size")), "mixing")
    shares = mixing.with_shares(sized, mixing.budgets(sized))
    return shares.select("doc_id", "size", "source_size", "target", "taken", "source")


#: Verdict, host and path of the rules that decide URLs before the language models do.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = url_filter.judge(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    found = main_text.extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every page into an ARC archive, convert it to WARC, and list what the result holds."""
    folder = workspace(spark, "archives")
    archives.write_arc(read_table(spark, data_dir, "pages"), f"{folder}/arc")
    archives.write_warc(archives.read_arc(spark, f"{folder}/arc"), f"{folder}/warc", least=0)
    entries = stored(archives.read_warc(spark, f"{folder}/warc", payloads=False).drop("payload"), "archives")
    originals = entries.where("record_type = 'response'").select(F.col("record_id").alias("refers_to_id"), F.col("key").alias("refers_to")).distinct()
    revisits = entries.where("record_type = 'revisit'").join(originals, "refers_to_id", "left")
    whole = entries.where("record_type <> 'revisit'").withColumn("refers_to", F.lit(None).cast("long"))
    return whole.unionByName(revisits).select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings with a cosine of 0.95 or more; the first of each group is kept."""
    found = near_vectors.near_duplicates(read_table(spark, data_dir, "embeddings"), least=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by whole-number weights."""
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = read_table(spark, data_dir, "embeddings").where(vectors.is_finite("embedding"))
    rows = finite.select("vec_id", weights.alias("embedding"))
    return top_k.top_k(rows, rows.where("vec_id % 50 = 0"), k=5)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document that it belongs to the corpus, and what the proofs say of an altered copy.

    In the copy, about half of the documents have lost their line breaks. Only those that had any
    no longer lead to the root.
    """
    columns = ["doc_id", "source", "lang", "n_chars"]
    joined = F.replace(F.col("text"), F.lit("\n"), F.lit(""))
    altered = F.when(_key_hash("doc_id", 2) == 0, merkle.row_digest([*columns, joined]))
    documents = read_table(spark, data_dir, "documents").withColumn("copy", altered)
    proofs = merkle.manifest(documents, [*columns, "text"], keep=["copy"])
    folded = merkle.fold(F.coalesce("copy", "leaf"), "proof").alias("folded_root")
    checked = proofs.select("doc_id", "leaf", "subroot", "root", merkle.siblings_digest("proof").alias("proof_sha256"), folded)
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in windows of 2,048, nearly without padding."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, to look for leaked test data."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
