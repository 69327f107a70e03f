"""Ready-made jobs over a folder of training-data tables.

Each function takes a SparkSession and the folder that holds the tables, applies one operator to
the whole table with production settings, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from particula.llm.alignment import align_tokenizers
from particula.llm.best_fit import best_fit_plan
from particula.llm.exact_duplicates import exact_duplicates
from particula.llm.language import fit_language_model, predicted_language
from particula.llm.mixing import mix_sources
from particula.llm.near_duplicates import jaccard_components
from particula.llm.nearest import nearest_neighbours
from particula.llm.packing import pack_pieces, token_pieces, tokenizer_path
from particula.llm.pages import main_text
from particula.llm.whitening import fit_whitening, whitened
from particula.llm.wordpieces import word_coder

TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles, one row per document."""
    return jaccard_components(table(spark, tables_dir, "documents"), words=3, percent=90)


def repeating_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2 and 1 in turn for the sources in code-point order, null last."""
    order = Window.orderBy(F.asc_nulls_last("source"))
    place = (F.row_number().over(order) - 1) % len(SOURCE_WEIGHTS)
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return docs.select("source").distinct().select("source", F.get(weights, place).alias("weight"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes from each document, at most twice its size."""
    docs = table(spark, tables_dir, "documents")
    mix = mix_sources(docs, repeating_weights(docs), share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a third of them is kept out of training."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language("text", model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal texts, and which of each group stays."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 1024 tokens."""
    pieces = token_pieces(table(spark, tables_dir, "documents"), tokenizer_file=tokenizer_path(TOKENIZER))
    digested = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(digested).select(
        "doc_id", "start", F.col("length").cast("long"), "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = table(spark, tables_dir, "pages").select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the 16 strongest whitened components of the distinct vectors."""
    vectors = table(spark, tables_dir, "embeddings")
    return whitened(vectors, fit_whitening(vectors, components=16))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers go together in every document."""
    docs = table(spark, tables_dir, "documents")
    return align_tokenizers(docs, byte_file=tokenizer_path(TOKENIZER), piece_file=tokenizer_path(PIECE_TOKENIZER))


def best_fit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in as few sequences of 4096 tokens as possible, cut only if longer."""
    docs = table(spark, tables_dir, "documents")
    pieces = token_pieces(docs, tokenizer_file=tokenizer_path(WORD_TOKENIZER), window=4096, end_id=1, coder=word_coder)
    placed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), window=4096, planner=best_fit_plan)
    piece = F.expr("start div 4096").cast("int").alias("piece")
    return placed.select("doc_id", piece, "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset")
