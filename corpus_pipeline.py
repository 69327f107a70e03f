"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps, with all their
columns; the last returns packed pieces. `run` writes every stage's result to the cluster's shared
folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from particula.llm.exact_duplicates import exact_duplicates
from particula.llm.language import UNKNOWN, fit_language_model, predicted_language
from particula.llm.mixing import repeat_mixed
from particula.llm.near_duplicates import jaccard_components
from particula.llm.packing import pack_pieces, token_pieces, tokenizer_path
from particula.llm.queries import TOKENIZER, repeating_weights, table
from particula.llm.storage import written


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in which a language can be recognised.

    Where no labels teach any language, that is every document with a letter.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(predicted_language("text", model, spark)["lang"] != UNKNOWN)


def with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique id per row, and return the name of its column, which the table did not have before.

    It is the doc_id, or a new number above all of them in rows that share theirs.
    """
    row_id = "row_id"
    while row_id in docs.columns:
        row_id += "_"
    shared = written(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn(row_id, F.col("doc_id")), row_id
    above = docs.agg(F.max("doc_id")).first()[0] + 1
    sharing = docs.join(shared, "doc_id", "left_semi").withColumn(row_id, F.monotonically_increasing_id() + F.lit(above))
    alone = docs.join(shared, "doc_id", "left_anti").withColumn(row_id, F.col("doc_id"))
    return alone.unionByName(written(sharing, "sharing-rows")), row_id


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts."""
    rows, row_id = with_row_ids(docs)
    dropped = exact_duplicates(rows.select(F.col(row_id).alias("doc_id"), "text")).where("not kept")
    return rows.join(dropped.select(F.col("doc_id").alias(row_id)), row_id, "left_anti").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group linked by 80% of their five-word shingles."""
    rows, row_id = with_row_ids(docs)
    groups = jaccard_components(rows.select(F.col(row_id).alias("doc_id"), "text"), words=5, percent=80)
    dropped = groups.where("component_id <> doc_id").select(F.col("doc_id").alias(row_id))
    return rows.join(dropped, row_id, "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take every document once, and half as many words again from sources by weight.

    A document taken twice is there as two rows.
    """
    return repeat_mixed(docs, repeating_weights(docs), share=1.5, most=2.0, least=1.0)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in sequences of 1024."""
    pieces = token_pieces(docs, tokenizer_file=tokenizer_path(TOKENIZER))
    return pack_pieces(pieces).select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


STAGES = [
    ("language", known_language),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
