"""Corpus jobs over a folder of Parquet tables, with the parameters they run with in production."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import language, token_files
from ledgerlens.llm.backoff import score_texts
from ledgerlens.llm.decontamination import find_benchmark_passages
from ledgerlens.llm.license_templates import LICENSE_NAMES, LICENSE_TEXTS
from ledgerlens.llm.licenses import find_licenses
from ledgerlens.llm.mixture import mix_sources
from ledgerlens.llm.near_vectors import similar_vectors
from ledgerlens.llm.phrases import collocations
from ledgerlens.llm.shingle_join import similar_texts
from ledgerlens.llm.token_counts import token_counts
from ledgerlens.llm.url_reputation import judge_pages
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import read_table

#: Hosts with the start of a path, and what is decided for them without looking at reputation.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: A page with fewer words in its article than this turned out bad: there is little text to learn from.
THIN_PAGE_WORDS = 100


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label that are almost the same, with the one of each group that stays."""
    return similar_vectors(read_table(spark, folder, "embeddings"), 0.98)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and a digest of which items those are."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "spans")


def token_id_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids and return where each one lies in the files, with a checksum read from them."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_json("word_bpe_49k.json", tokenizer_dir))
    return token_files.document_digests(spark, path)


def held_out() -> Column:
    """A fifth of the documents, chosen by id, from which language models learn nothing."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    return language.predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to at least 90%."""
    return similar_texts(read_table(spark, folder, "documents"), percent=90, n=3)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_json("byte_bpe_50k.json", tokenizer_dir), limit=512)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rule or by how often pages of its host turned out thin."""
    article = F.regexp_replace(F.regexp_extract("html", r"(?s)<article>(.*)</article>", 1), "<[^>]*+>", " ")
    thin = F.regexp_count(article, F.lit(r"\S++")) < THIN_PAGE_WORDS
    return judge_pages(read_table(spark, folder, "pages"), thin, URL_RULES)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a training mix in which sources weigh 1, 2 and 3 in turn."""
    return mix_sources(read_table(spark, folder, "documents"), (1, 2, 3)).select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How expected the wording of every document is, given all others."""
    return score_texts(read_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of each language whose words stand together far more often than by chance."""
    return collocations(read_table(spark, folder, "documents"), longest=5, least=100, top=2000)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or whose wording it holds; the score nears 1 as more words match in a row."""
    names = {label for label, _ in LICENSE_NAMES}
    found = find_licenses(read_table(spark, folder, "documents"), LICENSE_NAMES + LICENSE_TEXTS)
    named = F.filter("found", lambda m: m["label"].isin(names))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    longest = F.coalesce(F.array_max(F.transform("found", lambda m: m["end"] - m["begin"])), F.lit(0))
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda m: m["begin"])).alias("first_word"),
        F.array_max(F.transform(named, lambda m: m["begin"])).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("found")).alias("labels"), (longest / (longest + 1)).alias("score"), "found")
