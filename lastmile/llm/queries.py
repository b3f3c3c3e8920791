"""Training-data jobs over the tables of one folder: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm.chunk_recipes import exact_duplicates
from lastmile.llm.decision_list import judge_quality
from lastmile.llm.fuzzy_lines import dedup_lines
from lastmile.llm.language_id import identify_language, learn_letters, page_records
from lastmile.llm.lexical_search import search_documents
from lastmile.llm.ngram_join import ngram_join
from lastmile.llm.packing import pack
from lastmile.llm.personal_data import find_personal_data, fit
from lastmile.llm.quality_model import score_quality
from lastmile.llm.sampled_pieces import read_vocabulary, sample_pieces
from lastmile.llm.token_files import read_tokens, write_tokens
from lastmile.sources.outputs import run_folder
from lastmile.sources.tables import read_table


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data or credentials."""
    documents = read_table(spark, tables_dir, "documents")
    return find_personal_data(documents, fit(documents))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    sequences = pack(read_table(spark, tables_dir, "documents"))
    return sequences.select("sequence_id", "used", F.posexplode("pieces").alias("place", "piece")).select("piece.*", "sequence_id", "place", "used")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A calibrated quality score for every document."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def unique_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat a line elsewhere."""
    return dedup_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines", "n_dropped")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the fixed limits and the learnt decision list."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs overlap by 85 % or more."""
    return ngram_join(read_table(spark, tables_dir, "documents"))


def sampled_segmentations(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """A reproducible random segmentation of every document.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_pieces(read_table(spark, tables_dir, "documents"), read_vocabulary(model_file))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document and web page, as (doc_id, page_id, lang, probability); one id is null.

    A document's source serves as its host.
    """
    documents = read_table(spark, tables_dir, "documents")
    none = lambda kind: F.lit(None).cast(kind)
    pages = page_records(read_table(spark, tables_dir, "pages")).withColumn("doc_id", none("long"))
    own = [none("string").alias(c) for c in ("suffix", "section", "declared")]
    records = documents.select("doc_id", none("long").alias("page_id"), "text", F.col("source").alias("host"), *own)
    return identify_language(records.unionByName(pages), ["doc_id", "page_id"], *learn_letters(documents))


def token_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files, and describe every document as those files hold it.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = run_folder(spark, "token_files")
    write_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file, path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share the most telling words with each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
