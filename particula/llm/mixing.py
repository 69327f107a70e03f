"""Mix sources to target weights without sorting any documents.

Every document has a fixed hash of its id. A source takes each document a whole number of times,
and those with a hash under the source's threshold once more. The threshold comes from sums of
sizes by source and hash bucket. Only the bucket in which the target falls is split further, until
one hash value is left. A larger budget gives a higher threshold, so mixes are nested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from particula.llm.storage import written

HASH_BITS = 63
BUCKET_BITS = 12


def mixing_hash(doc_id: str | Column = "doc_id") -> Column:
    """The document's fixed place in every mix: a number under 2**63."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 1)


def word_count(text: str | Column = "text") -> Column:
    """Words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, *, share: float, most: float = 1.0, least: float = 0.0) -> DataFrame:
    """What each source should give: `source`, `source_size` and `target`.

    `sizes` has `source` and `size`; `weights` has one row per source with a positive `weight`
    (a null source counts as a source). The budget is `share` times all sizes. Each source gives
    at least `least` and at most `most` times its size. The rest of the budget is shared by
    weight, and what one source cannot give goes to the others by weight. Works on one row per
    source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    room = totals.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "source_size", F.col("weight").cast("double").alias("weight"), ((most - least) * F.col("source_size")).alias("room")
    )
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "source")
    before = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = (share - least) * F.sum("source_size").over(everything)
    return (
        room.withColumn("level", (budget - before) / after)
        .withColumn("level", F.max(F.when(F.col("room") > F.col("level") * F.col("weight"), F.col("level"))).over(everything))
        .select(
            "source", "source_size",
            (least * F.col("source_size") + F.least("room", F.coalesce(F.col("level") * F.col("weight"), "room"))).alias("target"),
        )
    )


def source_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How to take each source's target: `copies` of every document, one more under `threshold`.

    `sizes` has `source`, `size` and `place` (see `mixing_hash`); `targets` comes from
    `source_targets`. What is taken differs from the target by at most half the documents that
    share the last hash value. A source without words is taken once. Returns the columns of `targets` with `copies` and `threshold`.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    state = written(
        targets.withColumn("copies", F.floor(ratio))
        .withColumn("want", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumns({"threshold": F.lit(0).cast("long"), "open": F.col("want") > 0, "bucket": F.lit(0).cast("long")}),
        "mix",
    )
    bits = HASH_BITS
    while bits and state.where("open").limit(1).count():
        step = min(BUCKET_BITS, bits)
        edge = state.where("open").select(F.col("source").alias("of"), "want", F.col("bucket").alias("inside"))
        inside = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("place", bits) == F.col("inside"))
        sums = (
            sizes.join(edge, inside).groupBy("of", "want", F.shiftright("place", bits - step).alias("next"))
            .agg(F.sum("size").alias("words"), F.min("place").alias("low"), F.max("place").alias("high"))
        )
        so_far = F.sum("words").over(Window.partitionBy("of").orderBy("next"))
        found = (
            sums.withColumn("so_far", so_far).where("so_far >= want").groupBy("of")
            .agg(F.min_by(F.struct("next", "low", "high", "words", (F.col("so_far") - F.col("words")).alias("before")), "next").alias("at"))
            .select("of", "at.*")
        )
        left = F.col("want") - F.col("before")
        single = F.col("low") == F.col("high")
        hit = F.col("next").isNotNull()
        state = written(
            state.join(found, F.col("source").eqNullSafe(F.col("of")) & F.col("open"), "left").select(
                "source", "source_size", "target", "copies",
                F.when(hit, left).otherwise(F.col("want")).alias("want"),
                F.when(hit & single, F.col("low") + (2 * left >= F.col("words")).cast("long"))
                .when(hit, F.col("low")).when(F.col("open"), F.lit(2**63 - 1)).otherwise(F.col("threshold")).alias("threshold"),
                (hit & ~single).alias("open"),
                F.coalesce("next", "bucket").alias("bucket"),
            ),
            "mix",
        )
        bits -= step
    return state.select("source", "source_size", "target", "copies", "threshold")


def mix_sources(docs: DataFrame, weights: DataFrame, *, share: float, most: float = 1.0, least: float = 0.0) -> DataFrame:
    """Decide how often the mix takes each document.

    `docs` has `doc_id`, `text` and `source`; `weights` and the other settings are those of
    `source_targets`. A document's size is its number of words. Returns one row per document:
    `doc_id`, `size`, `source_size`, `target`, and `copies`, how often it is taken. Documents
    without words take part and change no total. Rows with one doc_id are decided alike. An empty
    table gives an empty result.
    """
    sizes = written(docs.select("doc_id", "source", word_count().alias("size"), mixing_hash().alias("place")), "sizes")
    thresholds = source_thresholds(sizes, source_targets(sizes, weights, share=share, most=most, least=least))
    return taken(sizes, thresholds).select("doc_id", "size", "source_size", "target", "copies")


def taken(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each row's `source_size`, `target` and `copies`; rows have `source` and `place`."""
    per_source = thresholds.withColumnsRenamed({"source": "of", "copies": "whole"})
    extra = (F.col("place") < F.col("threshold")).cast("long")
    return rows.join(per_source, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", F.col("whole") + extra)


def repeat_mixed(docs: DataFrame, weights: DataFrame, *, share: float, most: float = 1.0, least: float = 0.0) -> DataFrame:
    """The mixed table itself: each row of `docs` as often as `mix_sources` takes it.

    Keeps all columns, whatever their names. Texts are read again and never shuffled.
    """
    sizes = written(docs.select("source", word_count().alias("size"), mixing_hash().alias("place")), "sizes")
    thresholds = source_thresholds(sizes, source_targets(sizes, weights, share=share, most=most, least=least))
    rows = docs.select(F.struct("*").alias("row"), "source", mixing_hash().alias("place"))
    return taken(rows, thresholds).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
