"""Exact deduplication by content-defined chunk recipes.

A text is cut where its own content says so, so equal passages give equal chunks wherever they
stand. A chunk becomes a short identifier, and a document becomes the ordered list of its chunks'
identifiers. Equal texts have equal lists, so texts are read once and only lists are shuffled.
Every identifier is verified by a SHA-256 digest of the chunk. Documents that hold an identifier
shared by different chunks are compared by their lists of digests instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from particula.llm.storage import written

#: Cut after a line break that follows a full stop or a vowel, or after a sentence ending in these letters.
CUT = r"(?<=[.aeiou]\n)|(?<=[aeiou]nd?[.!?] )"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: str | Column) -> Column:
    """Lower-case A-Z only. A text of one-byte characters takes the faster way to the same result."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_duplicates(docs: DataFrame, *, identifier_bits: int = 64) -> DataFrame:
    """Find documents whose texts are equal after lower-casing A-Z; the largest doc_id stays.

    `docs` has `doc_id` (unique, not null) and `text`; other columns are ignored. A null text
    counts as empty. Returns one row per document: `doc_id`, `keep_id` (the document of its group
    that stays), `group_size`, `kept`, and `text_sha256` of the lower-cased text. An empty table
    gives an empty result. Fewer `identifier_bits` only make shared identifiers more likely.
    """
    texts = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("text"))
    parts = F.transform(F.split("text", CUT, -1), lambda c: F.struct(
        F.shiftrightunsigned(F.xxhash64(c), 64 - identifier_bits).alias("id") if identifier_bits < 64 else F.xxhash64(c).alias("id"),
        F.unhex(F.sha2(c, 256)).alias("digest"),
    ))
    recipes = written(texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), parts.alias("parts")), "recipes")
    chunks = recipes.select(F.explode("parts").alias("part")).groupBy("part.id")
    shared = chunks.agg(F.min("part.digest").alias("low"), F.max("part.digest").alias("high")).where("low <> high").select("id")
    unsure = [row.id for row in shared.toLocalIterator()]
    ids = F.transform("parts", lambda p: p["id"])
    digests = F.transform("parts", lambda p: p["digest"])
    if unsure:
        digests = F.when(F.arrays_overlap(ids, F.array(*map(F.lit, unsure))), digests)
    else:
        digests = F.lit(None).cast("array<binary>")
    listed = recipes.select("doc_id", "text_sha256", F.struct(ids.alias("ids"), digests.alias("digests")).alias("recipe"))
    groups = listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    keep = F.coalesce("keep_id", "doc_id")
    return listed.join(groups, "recipe", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"), "text_sha256",
    )
