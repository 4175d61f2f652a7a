"""From raw documents to token files: identify languages, drop near duplicates, remove documents that
repeat benchmark items, mix the sources and write token ids. Each stage works on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import language, queries, token_files
from ledgerlens.llm.decontamination import find_benchmark_passages
from ledgerlens.llm.mixture import mix_sources, repeat_documents
from ledgerlens.llm.shingle_join import similar_texts
from ledgerlens.llm.tables import written
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that resemble one of the languages learnt from labelled documents."""
    model = language.fit_languages(docs.where(~queries.held_out()))
    return language.predict_languages(docs, model, whole_rows=True).where("not rejected").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group whose five-word shingles agree to at least 80%.

    Documents without an id are in no group and stay, as do repeated rows of a document that stays.
    """
    dropped = similar_texts(docs, percent=80, n=5).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark"), whole_rows=True)
    return found.where("size(spans) = 0").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have the sizes that their weights ask for."""
    return repeat_documents(docs, mix_sources(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' token ids and return where each document lies in the files."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(docs, path, queries.tokenizer_json("word_bpe_49k.json"))
    return token_files.document_digests(spark, path)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again by the next stage."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = written(stage(spark, docs, folder), f"corpus-stage-{number}")
    return docs
