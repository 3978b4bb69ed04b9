"""The package's operations over a folder of corpus tables, one function per named query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import (
    decontamination,
    host_trust,
    language_model,
    licenses,
    mixing,
    packing,
    quality,
    simhash,
    toxicity,
    warc,
    wordpiece,
)
from tickframe.llm.text import fold
from tickframe.storage import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, links at 3 bits or fewer."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    groups = simhash.near_groups(simhash.fingerprints(docs, shingle=3), max_bits=3)
    fingerprint = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, equal payloads once, and describe the records read back.

    Length and digest of a response are taken from the payload that comes back,
    those of a revisit from its headers.
    """
    warc.register(spark)
    pages = _table(spark, tables_dir, "pages", "page_id", "url", "html")
    path = scratch_path(spark, "archives")
    warc.records(pages, "page_id", "url", F.col("html").cast("binary")).write.format("warc").mode("append").save(path)
    back = spark.read.format("warc").load(path)
    kind = pages.schema["page_id"].dataType
    own, stored = F.col("record_type") == "response", F.substring_index("payload_digest", ":", -1)
    return back.select(
        warc.page_id(F.col("record_id")).cast(kind).alias("page_id"),
        F.when(own, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(own, warc.payload_digest(F.col("payload"))).otherwise(stored).alias("payload_digest"),
        "record_type",
        warc.page_id(F.col("refers_to")).cast(kind).alias("refers_to"),
        "target_uri",
    )


def held_out_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a word model learnt from four fifths of them."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    return language_model.score(docs, fold("doc_id", 5) == 1)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the fixed limits and is no outlier of its language and source."""
    return quality.judge(_table(spark, tables_dir, "documents", "doc_id", "text", "lang", "source"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them, with the offending sentences."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    labels = _table(spark, tables_dir, "labels", "doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.train(docs, labels, fold("doc_id", 4) != 2))
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "sentences")


#: Verdict, host and path of the rules that come before what links say.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL: rules first, then trust and distrust from host links."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return host_trust.judge(_table(spark, tables_dir, "pages", "page_id", "url", "html"), rules)


#: Phrases that name a license by themselves, beside the signature rules.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, with the places of fixed phrases and of all signatures."""
    found = licenses.scan(_table(spark, tables_dir, "documents", "doc_id", "text"), LICENSE_PHRASES)
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def word_piece_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and word pieces of every document, by the pieces of a public 32,000-piece vocabulary."""
    pieces = wordpiece.vocabulary(_tokenizer(tokenizer_dir, "piece_bpe_32k.model"))
    return wordpiece.token_counts(_table(spark, tables_dir, "documents", "doc_id", "text"), pieces)


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain passages of benchmark items, with the items; a few replaced words don't hide a passage."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    return decontamination.leaks(docs, _table(spark, tables_dir, "benchmark", "item_id", "text")).drop("key")


#: The tree to mix by: the crawl on its own, and all other sources as curated text.
MIX_LEVELS = {
    "domain": "CASE WHEN source = 'src0' THEN 'crawl' ELSE 'curated' END",
    "language": "lang",
    "origin": "source",
}
#: Weights among siblings; what isn't named weighs 1.
MIX_WEIGHTS = {
    **{("crawl",): 1.0, ("curated",): 2.0},
    **{(d, lang): w for d in ("crawl", "curated") for lang, w in (("en", 6.0), ("de", 1.5), ("fr", 1.5), ("es", 1.0))},
}


def weighted_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mix of the corpus's own size by domain, language and source, with how often each is taken."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text", "lang", "source")
    return mixing.mix(docs, MIX_LEVELS, MIX_WEIGHTS)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as packed matrices of 2,048 token ids a row."""
    return packing.pack(_table(spark, tables_dir, "documents", "doc_id", "text"), token_ranks(tokenizer_dir))


def token_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The file of the byte-level vocabulary for many languages."""
    with open(_tokenizer(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()
