"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  All stages but
the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm import decontamination, line_dedup, near_duplicates, packing, quality
from cellwise.llm.tables import load, rows_with_ids, written
from cellwise.llm.tokens import default_tokenizer


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good."""
    model = quality.fit(load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels"))
    scored = quality.with_scores(docs, model, score="__score")
    return scored.where(F.col("__score") >= quality.ACCEPTED_SCORE).drop("__score")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that fill their source; n_chars follows the text.

    Documents that consist of such lines only leave: one of each kind stays whole.
    """
    cleaned = line_dedup.drop_boilerplate(docs)
    emptied = (F.col("n_dropped") > 0) & (F.trim("text") == "")
    cleaned = cleaned.where(~F.coalesce(emptied, F.lit(False))).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    kept = near_duplicates.near_duplicate_groups(docs).where("kept").select("doc_id")
    return rows_with_ids(docs, kept, "doc_id").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no notable part of a benchmark."""
    return decontamination.without_contaminated(docs, load(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all tokens in sequences of up to 2048."""
    return packing.pack(packing.token_pieces(docs, default_tokenizer()))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
