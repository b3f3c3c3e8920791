"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that the
next one reads back from Parquet; all but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm.decision_list import judge_quality
from lastmile.llm.fuzzy_lines import dedup_lines
from lastmile.llm.ngram_join import ngram_join
from lastmile.llm.packing import pack
from lastmile.llm.personal_data import fit, mask_personal_data
from lastmile.llm.row_keys import with_row_key
from lastmile.sources.outputs import run_folder
from lastmile.sources.tables import read_table


_ROW = "_row_key"


def _kept(keyed: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows that ``judged`` keeps, each decided by its own key: ids may be missing or repeated."""
    return keyed.join(judged.where("kept").select(_ROW), _ROW, "left_semi").drop(_ROW)


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    keyed = with_row_key(docs, _ROW)
    return _kept(keyed, judge_quality(keyed, read_table(spark, tables_dir, "labels"), [_ROW]))


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat others; those with nothing left of their own go."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    rest = dedup_lines(docs.select("doc_id", "text", row)).where("n_lines = 0 or n_dropped < n_lines")
    return rest.select(*["text" if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word runs overlap by 80 % or more."""
    keyed = with_row_key(docs, _ROW)
    return _kept(keyed, ngram_join(keyed, words=5, percent=80, row_key=_ROW))


def privacy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data and credentials masked."""
    return mask_personal_data(docs, fit(docs))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed training sequences with their text."""
    return pack(docs, with_text=True)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("n-gram join", near_copies),
    ("personal data", privacy),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written to the shared output folder and read again."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
