"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it left and returns them
with the same columns; the last one returns token ids. Verdicts are matched by a
row's place in its file, so documents whose id is missing or repeated are judged
each by its own text. Between stages the
documents are written as Parquet in the cluster's shared folder, so a lost
executor never sets the run back by more than one stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.llm.decontaminate import find_contamination
from leitura.llm.pieces import encode_texts, standard_model
from leitura.llm.privacy import redact_documents
from leitura.llm.quality import judge_quality
from leitura.llm.similar import group_similar
from leitura.sources.workspace import materialize


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and the name of that column, which no
    other has. It is a hash of the row's file and place there, the same however
    often and in whatever parts the files are read. Rows that come from no file are
    written to one first."""
    row = "corpus_row"
    while row in docs.columns:
        row += "_"
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(row)
    try:
        return docs.select("*", place), row
    except AnalysisException:
        return materialize(docs, "corpus-documents").select("*", place), row


def _only(numbered: DataFrame, row: str, passed: DataFrame) -> DataFrame:
    """The documents whose row number is the ``doc_id`` of a row in ``passed``."""
    return numbered.join(passed.select(F.col("doc_id").alias(row)), row, "left_semi").drop(row)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    docs, row = _numbered(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    labels = docs.select("doc_id", row).join(labels, "doc_id").select(F.col(row).alias("doc_id"), "quality")
    return _only(docs, row, judge_quality(docs, labels, id_col=row).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id; one
    without an id only where none has any."""
    docs, row = _numbered(docs)
    groups = group_similar(docs, id_col=row).select(F.col("doc_id").alias(row), "component_id").join(docs.select(row, "doc_id"), row)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))
    return _only(docs, row, groups.groupBy("component_id").agg(first.alias("first")).select(F.col(f"first.{row}").alias("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents free of benchmark passages."""
    docs, row = _numbered(docs)
    return _only(docs, row, find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=row).where("not contaminated"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by what kind it was."""
    redacted = redact_documents(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encode_texts(docs, standard_model())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("token_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
