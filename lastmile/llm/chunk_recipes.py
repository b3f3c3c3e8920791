"""Exact de-duplication of documents by the chunks that they are made of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.columns import SPACES, bind
from lastmile.llm.stored import stored


def _recipe(words: Column, mean_words: int) -> Column:
    """The chunks of a word list as (fingerprint, check) pairs of two independent 64-bit hashes.

    A chunk ends after each word whose own hash falls in one of ``mean_words``
    classes, so equal passages give equal chunks wherever they stand.
    """
    ends = F.filter(
        F.sequence(F.lit(1), F.size(words)),
        lambda i: (i == F.size(words)) | (F.pmod(F.xxhash64(F.get(words, i - 1)), F.lit(mean_words)) == 0),
    )

    def chunk(ends: Column) -> Column:
        def one(end: Column, i: Column) -> Column:
            start = F.when(i == 0, 0).otherwise(F.get(ends, i - 1))
            return bind(
                F.slice(words, start + 1, end - start),
                lambda part: F.struct(F.xxhash64(part).alias("print"), F.xxhash64(F.lit("check"), part).alias("check")),
            )

        return F.transform(ends, one)

    return bind(ends, chunk)


def exact_duplicates(documents: DataFrame, mean_words: int = 64) -> DataFrame:
    """For every document, the one that stays of all with the same text.

    Texts are equal when they are after each run of ASCII white space is
    replaced by one space; null counts as empty.  A text is read once and turned
    into its recipe, a list of chunk fingerprints.  Only recipes move: distinct
    fingerprints are checked to stand for one chunk each (a clashing one is
    replaced by a longer identifier), and documents with the same ordered
    identifiers are copies.

    Returns (doc_id, keep_id, group_size, kept, text_sha256), one row per input
    row.  ``keep_id`` is the smallest doc_id of the group, null only if all are;
    rows that repeat that doc_id are all kept.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    read = documents.select(
        "doc_id",
        bind(text, lambda t: F.struct(F.sha2(t, 256).alias("sha"), bind(F.split(t, " "), lambda w: _recipe(w, mean_words)).alias("chunks"))).alias("r"),
    )
    rows = stored(read.select("doc_id", "r.*", F.monotonically_increasing_id().alias("row")))
    chunks = rows.select("row", F.posexplode("chunks").alias("at", "chunk")).select("row", "at", "chunk.*")
    known = chunks.groupBy("print").agg(F.min("check").alias("low"), F.max("check").alias("high"))
    identifier = F.when(F.col("low") == F.col("high"), F.col("print")).otherwise(F.xxhash64("print", "check"))
    named = chunks.join(known, "print").select("row", F.struct("at", identifier.alias("chunk")).alias("chunk"))
    recipes = named.groupBy("row").agg(F.sort_array(F.collect_list("chunk"))["chunk"].alias("recipe"))
    whole = rows.select("row", "doc_id", "sha").join(recipes, "row").select("doc_id", "sha", "recipe")
    groups = whole.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return (
        whole.join(groups, "recipe")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"))
    )
