"""Jobs over web text: each reads tables in one folder and returns its result.

Every job takes ``(spark, tables_dir)``, wires the folder's tables to an operator
of this package and adds the columns that describe its result briefly.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelens.llm.decontamination import find_benchmark_passages
from vintagelens.llm.filter_audit import audit_filters
from vintagelens.llm.jaccard_join import near_duplicate_classes
from vintagelens.llm.language_id import identify_languages, learn_languages
from vintagelens.llm.link_trust import Rule, judge_urls
from vintagelens.llm.main_text import extract_main_text
from vintagelens.llm.nearest_neighbours import nearest_neighbours
from vintagelens.llm.secret_scan import find_secrets
from vintagelens.llm.source_mixing import mix_sources
from vintagelens.llm.token_files import token_index, write_token_files
from vintagelens.llm.toxicity import learn_toxicity, score_toxicity
from vintagelens.llm.vector_links import link_vectors
from vintagelens.session import scratch_path

#: Which URLs are wanted for training, by host and start of the path.
URL_RULES: tuple[Rule, ...] = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer that token files are written with, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(id: str, folds: int) -> Column:
    """A fixed fold of a row, from 0, that depends on its id only."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % folds


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(table(spark, tables_dir, "pages"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids, and return where each one lies in the files."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_file())
    return token_index(spark, path)


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings of the same label."""
    return link_vectors(table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fold of them is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    found = identify_languages(docs, learn_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is; a fold of them is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    scored = score_toxicity(docs, learn_toxicity(docs, table(spark, tables_dir, "labels"), ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that each document quotes, and how many of its words they cover."""
    found = find_benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, and how many of them look live."""
    return find_secrets(table(spark, tables_dir, "documents"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_classes(table(spark, tables_dir, "documents"), n=3, percent=90)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their URL."""
    return judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the training mix takes each document."""
    mixed = mix_sources(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each text filter removes from each source, in every order of the filters."""
    return audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
