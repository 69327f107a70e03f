"""N-gram Jaccard join: documents whose word shingles overlap, and the groups they form.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
The join never compares all pairs:

1. Shingles are ordered rare-first by a corpus histogram of fixed size. If two sets are
   similar enough, their prefixes in that order share a shingle, so only prefixes are joined.
2. Set sizes, the position of the shared shingle, and a parity bitmap that bounds how far two
   sets differ rule out most pairs where they meet.
   The suffix filter then cuts both sets at the same 255 pivots. The parts' differences in size
   add up to a bound that also holds for long texts, and no set is read until a pair has passed it.
3. A large family of near copies has quadratically many links but needs few of them to be
   connected. So neighbours within each prefix shingle are verified first, a quarter of them and
   then the others, and after that all pairs; each time only those that lie in different
   components so far. Members of a family that are too far apart to link also share shingles.
   A longer parity bitmap tells them apart where they meet, so they never become pairs.

Each candidate pair is verified once, on the complete sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from particula.llm.components import connected_components
from particula.llm.storage import discard, written
from particula.llm.wordhash import mix, row_slices, shingle_hashes, text_buffer, word_hashes

HISTOGRAM_BITS = 20
HISTOGRAM_PARTS = 8
NEIGHBOURS = 8
MARK_WORDS = 8
SPLIT_ABOVE = 50_000

#: Bits of the bitmap that tells which documents' sets are needed.
NEEDED_BITS = 26

_BUCKET = np.uint64(64 - HISTOGRAM_BITS)
_ROWS_OUT = 200_000


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a text column: first row, all shingle hashes, and the rows' offsets in them."""
    data, offsets = text_buffer(texts)
    for i, j in row_slices(offsets):
        words, at = word_hashes(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        hashes, rows = shingle_hashes(words, at, size)
        yield i, hashes, np.searchsorted(rows, np.arange(j - i + 1))


def _part_sizes(members: np.ndarray) -> bytes:
    """Shingles of a set between each two pivots; 255 stands for more, which keeps the bound below valid."""
    return np.minimum(np.bincount((members >> np.uint64(56)).astype(np.int64), minlength=256), 255).astype(np.uint8).tobytes()


def _marks(members: np.ndarray) -> np.ndarray:
    """A parity bitmap of 64 * MARK_WORDS bits. Two sets differ in at least as many shingles as their bitmaps in bits."""
    odd = np.bincount((members & np.uint64(64 * MARK_WORDS - 1)).astype(np.int64), minlength=64 * MARK_WORDS) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def _similar_parts(percent: int):
    """The suffix filter: pairs whose parts don't differ too much in size for a link."""

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, 256).astype(np.int16) for k in (4, 5))
            apart = np.abs(x - y).sum(axis=1, dtype=np.int64)
            keep = (100 + percent) * (sizes - apart) >= 2 * percent * sizes
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))

    return similar


def _describe(size: int):
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << HISTOGRAM_BITS, np.int64)
        for batch in batches:
            sizes, digests, parts, marks = [], [], [], []
            for _, hashes, at in _sets(batch.column(1), size):
                counts += np.bincount((hashes >> _BUCKET).astype(np.int64), minlength=len(counts))
                for k in range(len(at) - 1):
                    members = np.unique(hashes[at[k] : at[k + 1]])
                    sizes.append(len(members))
                    digests.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest())
                    parts.append(_part_sizes(members))
                    marks.append(_marks(members))
            none = pa.nulls(len(sizes))
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(parts, pa.binary()), pa.array(marks, pa.list_(pa.int64())), none.cast(pa.int32()), none.cast(pa.binary())],
                ["doc", "size", "digest", "parts", "marks", "part", "counts"],
            )
        parts = np.split(counts.astype("<i8"), HISTOGRAM_PARTS)
        none = pa.nulls(HISTOGRAM_PARTS)
        yield pa.record_batch(
            [none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.binary()), none.cast(pa.binary()), none.cast(pa.list_(pa.int64())), pa.array(range(HISTOGRAM_PARTS), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())],
            ["doc", "size", "digest", "parts", "marks", "part", "counts"],
        )

    return describe


def _add_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), "<i8")
    yield pa.record_batch(
        [pa.array(list(totals), pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())], ["part", "counts"]
    )


def _histogram(described: DataFrame) -> np.ndarray:
    """Shingle occurrences by hash bucket: 2**HISTOGRAM_BITS numbers, whatever the corpus size."""
    parts = described.where("part is not null").select("part", "counts").repartition(HISTOGRAM_PARTS, "part")
    found = {r.part: np.frombuffer(r.counts, "<i8") for r in parts.mapInArrow(_add_counts, "part int, counts binary").collect()}
    if not found:
        return np.zeros(1 << HISTOGRAM_BITS, np.int64)
    return np.concatenate([found[k] for k in range(HISTOGRAM_PARTS)])


def _prefixes(size: int, percent: int, frequencies):
    """Postings of every set's prefix. Equal sets within one task give postings once.

    A shingle that may occur in very many prefixes is split over several tasks.
    """

    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, splits = frequencies.value
        seen: set[bytes] = set()
        columns: list[list[np.ndarray]] = [[] for _ in range(7)]
        held = 0

        def out() -> pa.RecordBatch:
            kinds = (np.int64, np.int32, np.int64, np.int32, np.int32, np.int64, np.int64)
            arrays = [pa.array(np.concatenate(c).astype(k)) for c, k in zip(columns, kinds, strict=True)]
            for c in columns:
                c.clear()
            return pa.record_batch(arrays, ["gram", "split", "doc", "size", "place", "parity", "same"])

        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            for i, hashes, at in _sets(batch.column(1), size):
                for k in range(len(at) - 1):
                    members = np.unique(hashes[at[k] : at[k + 1]])
                    n = len(members)
                    if not n or (digest := hashlib.blake2b(members.tobytes(), digest_size=16).digest()) in seen:
                        continue
                    seen.add(digest)
                    p = n + (-percent * n) // 100 + 1
                    bucket = (members >> _BUCKET).astype(np.int64)
                    first = np.argsort(classes[bucket], kind="stable")[:p]
                    odd = np.flatnonzero(np.bincount((members & np.uint64(63)).astype(np.int64), minlength=64) & 1)
                    parity = np.bitwise_or.reduce(np.uint64(1) << odd.astype(np.uint64), initial=np.uint64(0))
                    same = np.frombuffer(digest, np.int64)[0]
                    ways = splits[bucket[first]]
                    for c, x in zip(columns, (members[first].view(np.int64), np.where(ways > 1, 1 + same % ways, 0), docs[i + k], n, np.arange(p), parity.view(np.int64), same), strict=True):
                        c.append(x if isinstance(x, np.ndarray) and x.ndim else np.full(p, x))
                    held += p
                if held >= _ROWS_OUT:
                    yield out()
                    held = 0
        if held:
            yield out()

    return prefixes


def _may_link(size_a, size_b, place_a, place_b, parity, percent: int):
    """Whether sizes, places of a shared shingle and parity bits leave room for a link.

    Works on Spark columns and on numpy arrays alike; `parity` is the number of differing bits.
    """
    both = size_a + size_b
    short = (100 + percent) * (size_a - place_a) >= percent * both
    return (
        (100 * size_a >= percent * size_b) & (100 * size_b >= percent * size_a)
        & short & ((100 + percent) * (size_b - place_b) >= percent * both)
        & ((100 + percent) * (both - parity) >= 2 * percent * both)
    )


def _neighbours(percent: int):
    """Postings of shingles that several sets have, each with the neighbours it may link to.

    Rows arrive sorted by shingle and then in an order that differs between shingles, so a set has
    other neighbours in each and families connect soon. Equal sets collapse to their smallest document. Only a few rows are held
    from one batch to the next, however often a shingle occurs.
    """
    names = ["gram", "split", "doc", "size", "place", "parity", "same"]

    def neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = {c: np.zeros(0, np.int64) for c in names}, 0

        def out(rows: dict, begin: int, end: int) -> pa.RecordBatch:
            n = len(rows["gram"])
            near = []
            shared = np.zeros(n, bool)
            for k in range(1, NEIGHBOURS + 1):
                found = np.full(n, -1, np.int64)
                alike = np.flatnonzero(rows["gram"][k:] == rows["gram"][:-k]) + k
                if k == 1:
                    shared[alike] = shared[alike - 1] = True
                x, y = alike, alike - k
                bits = np.bitwise_count((rows["parity"][x] ^ rows["parity"][y]).view(np.uint64)).astype(np.int64)
                ok = _may_link(rows["size"][x], rows["size"][y], rows["place"][x], rows["place"][y], bits, percent)
                found[x[ok]] = y[ok]
                near.append(found)
            keep = np.flatnonzero(shared | (rows["split"] > 0))
            keep = keep[(keep >= begin) & (keep < end)]
            columns = [pa.array(rows[c][keep]) for c in ("gram", "doc", "size", "place", "parity")]
            for found in near:
                at = found[keep]
                columns.append(pa.array(rows["doc"][np.maximum(at, 0)], mask=at < 0))
            return pa.record_batch(columns, ["gram", "doc", "size", "place", "parity", *(f"near{k}" for k in range(1, NEIGHBOURS + 1))])

        for batch in batches:
            new = {c: np.concatenate([held[c], batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)]) for c in names}
            first = np.ones(len(new["gram"]), bool)
            first[1:] = (new["gram"][1:] != new["gram"][:-1]) | (new["size"][1:] != new["size"][:-1]) | (new["same"][1:] != new["same"][:-1])
            new = {c: x[first] for c, x in new.items()}
            end = max(done, len(new["gram"]) - 1)
            yield out(new, done, end)
            start = max(0, end - NEIGHBOURS)
            held, done = {c: x[start:] for c, x in new.items()}, end - start
        yield out(held, done, len(held["gram"]))

    return neighbours


def _place(docs: np.ndarray) -> np.ndarray:
    return mix(docs.astype(np.int64).view(np.uint64)) >> np.uint64(64 - NEEDED_BITS)


def _bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = np.unique(_place(batch.column(0).to_numpy(zero_copy_only=False))).astype(np.int64)
        yield pa.record_batch([pa.array(places >> 6), pa.array(np.int64(1) << (places & 63))], ["word", "bits"])


def _needed(docs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for every document in `docs`, and few others."""
    words = docs.mapInArrow(_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (NEEDED_BITS - 6), np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _only(needed):
    """Rows of the needed documents. A document that shares its bit with one gives a spare row."""

    def only(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _place(batch.column(0).to_numpy(zero_copy_only=False)).astype(np.int64)
            yield batch.filter(pa.array((needed.value[places >> 6] >> (places & 63) & 1).astype(bool)))

    return only


def _set_rows(size: int, needed):
    """Sets of the needed documents."""

    def set_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _only(needed)(batches):
            for i, hashes, at in _sets(batch.column(1), size):
                sets = [np.unique(hashes[at[k] : at[k + 1]]).tobytes() for k in range(len(at) - 1)]
                yield pa.record_batch([batch.column(0).slice(i, len(sets)), pa.array(sets, pa.binary())], ["doc", "members"])

    return set_rows


def _links(percent: int):
    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                merged = np.sort(np.concatenate([a, b]), kind="stable")
                common = int(np.count_nonzero(merged[1:] == merged[:-1]))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return links


def across_components(pairs: DataFrame, stars: DataFrame) -> DataFrame:
    """The pairs whose documents do not lie in one component yet."""
    for side in ("a", "b"):
        pairs = pairs.join(stars.select(F.col("node").alias(side), F.col("component").alias(f"in_{side}")), side, "left")
    return pairs.where(F.coalesce("in_a", "a") != F.coalesce("in_b", "b")).select("a", "b")


def in_several_components(placed: DataFrame) -> DataFrame:
    """The postings of shingles whose documents do not all lie in one component."""
    ends = placed.groupBy("gram").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return placed.join(ends.where("least < most").select("gram"), "gram", "left_semi")


def pairs_apart(met: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in different components that share a shingle and may link.

    `met` has a row per shingle and document: `gram`, `doc`, `component`, `size`, `place` and `marks`.
    """
    a, b = met.alias("a"), met.alias("b")
    unlike = sum(F.bit_count(F.col("a.marks")[k].bitwiseXOR(F.col("b.marks")[k])) for k in range(MARK_WORDS))
    return a.join(
        b,
        (F.col("a.gram") == F.col("b.gram")) & (F.col("a.doc") < F.col("b.doc")) & (F.col("a.component") != F.col("b.component"))
        & _may_link(F.col("a.size"), F.col("b.size"), F.col("a.place"), F.col("b.place"), unlike, percent),
    ).select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")).distinct()


def jaccard_components(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    `docs` has `doc_id` (unique, not null) and `text`; other columns are ignored. A text's set
    holds its distinct runs of `words` words (white-space separated, A-Z lower-cased), or its
    whole word sequence if it has fewer. Two documents link when
    100 * |intersection| >= percent * |union|. A document without words, or with a null text,
    has an empty set and links with nothing, not even with another such document.

    Returns one row per document: `doc_id`, `n_shingles` and `component_id`, the smallest
    doc_id it can reach. An empty table gives an empty result. Shingles are compared by 64-bit
    hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text"))
    described = written(
        texts.mapInArrow(_describe(words), "doc long, size long, digest binary, parts binary, marks array<long>, part int, counts binary"), "shingle-sets"
    )
    counts = _histogram(described)
    classes = np.minimum(255, 8 * np.log2(1 + counts)).astype(np.uint8)
    frequencies = spark.sparkContext.broadcast((classes, 1 + counts // SPLIT_ABOVE))
    postings = texts.mapInArrow(
        _prefixes(words, percent, frequencies), "gram long, split int, doc long, size int, place int, parity long, same long"
    )
    near = ", ".join(f"near{k} long" for k in range(1, NEIGHBOURS + 1))
    shared = written(
        postings.repartition("gram", "split").sortWithinPartitions(F.col("gram"), F.xxhash64("gram", "same"), F.col("size"), F.col("same"), F.col("doc"))
        .mapInArrow(_neighbours(percent), f"gram long, doc long, size long, place long, parity long, {near}"),
        "shared-prefixes",
    )

    def both_sides(pairs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
        """Each pair with these columns of both documents."""
        for side in ("a", "b"):
            pairs = pairs.join(rows.select(F.col("doc").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return pairs.select("a", "b", *[f"{c}_{side}" for c in columns for side in ("a", "b")])

    def needed(pairs: DataFrame) -> Broadcast[np.ndarray]:
        return spark.sparkContext.broadcast(_needed(pairs.select(F.explode(F.array("a", "b")).alias("doc"))))

    def verified(candidates: DataFrame) -> DataFrame:
        """The pairs that link. Only documents in pairs that pass the suffix filter have their sets built."""
        parts = described.where("doc is not null").select("doc", "size", "parts").mapInArrow(_only(needed(candidates)), "doc long, size long, parts binary")
        pairs = written(both_sides(candidates, parts, "size", "parts").mapInArrow(_similar_parts(percent), "a long, b long"), "similar-pairs")
        sets = written(texts.mapInArrow(_set_rows(words, needed(pairs)), "doc long, members binary"), "candidate-sets")
        links = written(both_sides(pairs, sets, "members").mapInArrow(_links(percent), "a long, b long"), "links")
        discard(sets, pairs)
        return links

    beside = F.explode(F.array(*(f"near{k}" for k in range(1, NEIGHBOURS + 1))))
    tried = written(
        shared.select("doc", beside.alias("other")).where("other is not null")
        .select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct(),
        "neighbour-pairs",
    )
    # A quarter of these pairs connects most families, and only pairs across what it leaves apart are verified after it.
    first = F.pmod(F.xxhash64("a", "b"), F.lit(4)) == 0
    stars = connected_components(verified(tried.where(first)))
    across = written(across_components(tried.where(~first), stars), "neighbours-apart")
    stars = connected_components(verified(across).union(stars.select("node", "component")))
    discard(across)
    placed = written(
        shared.drop(*(f"near{k}" for k in range(1, NEIGHBOURS + 1)))
        .join(stars.withColumnRenamed("node", "doc"), "doc", "left")
        .withColumn("component", F.coalesce("component", "doc")),
        "placed-prefixes",
    )
    discard(shared)
    marks = described.where("doc is not null").select("doc", "marks")
    met = written(in_several_components(placed).join(marks, "doc"), "shingles-apart")
    apart = written(pairs_apart(met, percent).join(tried, ["a", "b"], "left_anti"), "other-pairs")
    discard(tried, placed, met)
    members = described.where("doc is not null").select("doc", "size", "digest")
    copies = members.where("size > 0").groupBy("digest").agg(F.min("doc").alias("least"), F.count("*").alias("n")).where("n > 1")
    equal = members.join(copies, "digest").select(F.col("doc").alias("a"), F.col("least").alias("b"))
    links = stars.select(F.col("node").alias("a"), F.col("component").alias("b")).union(verified(apart)).union(equal)
    groups = connected_components(links).withColumnRenamed("node", "doc")
    discard(apart)
    return members.join(groups, "doc", "left").select(
        F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )
