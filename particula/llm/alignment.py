"""Align the tokens of two tokenizers over the same texts, and count which ids go together.

Where a token of each tokenizer ends at the same byte, both texts are cut. The tokens between two
cuts form a group, and every token of one side is linked with every token of the other in it.

The work in a task is done on Arrow tables: lists of ids are flattened beside the document each
came from, cumulative sums of token lengths give the bytes where tokens end, and hash joins on
these ends and on groups give cuts and links. A task adds up in how many of its documents each
pair of ids is linked. Spark merges these counts, and joins them with the documents' own pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from particula.llm.pretokens import PretokenCoder, byte_ranks, coder
from particula.llm.storage import written
from particula.llm.wordhash import row_slices, text_buffer

#: A pair of ids is one number: the first id times this, plus the second.
PAIR_BASE = 1 << 24
#: Pairs whose counts a task holds before it hands them over.
PAIRS_HELD = 500_000
#: Links of one group that are made one by one.
LINKS_APART = 2_000

ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, links array<long>,"
    " counted array<long>, documents array<long>"
)


class PieceCoder(PretokenCoder):
    """Ids of a sentencepiece model for texts that begin with a space.

    No piece goes on after a space that follows another character, or holds a line end. Text
    between those is encoded on its own, once for each distinct run. A run that its pieces don't
    spell byte for byte gets no ids.
    """

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        spelt = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]
        self.lengths = pa.array(map(len, spelt), pa.int64())
        self.known = {}
        space = model.piece_to_id("▁")

        def merged(runs: list[str]) -> Iterator[list[int]]:
            # The model puts a space before each text, so a run without one follows a line end here.
            found = model.encode([run[1:] if run[0] == " " else "\n" + run for run in runs], num_threads=1)
            return ([space] if run == " " else ids if run[0] == " " else ids[2:] for run, ids in zip(runs, found, strict=True))

        self.merged = merged

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some rows of UTF-8 text, and each row's offsets among them."""
        space, line = data == 0x20, data == 0x0A
        begins = np.ones(len(data), bool)
        begins[1:] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
        begins[offsets[:-1]] = True
        starts = np.flatnonzero(begins)
        flat, counts, code, rows = self._coded(data, offsets, starts, np.searchsorted(starts, offsets))
        return self._spread(flat, counts, code, rows)


@cache
def piece_coder(model_file: str) -> PieceCoder:
    """This process's coder for a sentencepiece model."""
    return PieceCoder(model_file)


@cache
def byte_lengths(tokenizer_file: str) -> pa.Array:
    """The bytes that each id of a byte-level BPE file stands for, as a number."""
    ranks = byte_ranks(tokenizer_file)
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = list(map(len, ranks))
    return pa.array(lengths)


@cache
def _digits(n: int) -> pa.Array:
    return pa.array(map(str, range(n)))


def _totals(lengths: pa.Array, ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Bytes that the tokens of each row spell."""
    return np.diff(np.append(0, np.cumsum(lengths.to_numpy()[ids]))[rows])


def _token_table(ids: np.ndarray, rows: np.ndarray, lengths: pa.Array, keep: pa.Array) -> pa.Table:
    """Tokens of the kept documents: document, id, and the byte where it ends.

    Ends run on from one document to the next, so an end also tells the document.
    """
    lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids, pa.int64())).filter(keep)
    flat = lists.flatten()
    return pa.table({"doc": pc.list_parent_indices(lists).cast(pa.int64()), "id": flat, "end": pc.cumulative_sum(lengths.take(flat))})


def _joined_lists(items: pa.Array, owner: np.ndarray, owners: int, mark: str) -> pa.Array:
    """One string per owner, of its items in order. Every owner has an item."""
    offsets = np.searchsorted(owner, np.arange(owners + 1))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items), mark)


def align(texts: pa.Array, byte_file: str, piece_file: str) -> tuple[pa.Table, pa.Table]:
    """Counts and digest of each text, and the distinct linked pairs of each with their links.

    Both tokenizers read a space and the text. A null or empty text, and one that either of them
    doesn't spell byte for byte, has no tokens.
    """
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    data, offsets = text_buffer(pc.binary_join_element_wise(nothing, texts.cast(pa.large_string()).fill_null(""), space))
    sizes = np.diff(offsets)
    first, second = coder(byte_file).encode(data, offsets, control=False), piece_coder(piece_file).encode(data, offsets)
    lengths = byte_lengths(byte_file), piece_coder(piece_file).lengths
    whole = (_totals(lengths[0], *first) == sizes) & (_totals(lengths[1], *second) == sizes) & (sizes > 1)
    keep = pa.array(whole)
    a, b = _token_table(*first, lengths[0], keep), _token_table(*second, lengths[1], keep)
    cuts = np.sort(a.select(["end"]).join(b.select(["end"]), "end", join_type="left semi", use_threads=False)["end"].to_numpy())
    docs = int(whole.sum())
    doc = np.searchsorted(np.cumsum(sizes[whole]), cuts)

    sides, spelt = [], []
    for name, side, known in (("a", a, lengths[0]), ("b", b, lengths[1])):
        group = np.searchsorted(cuts, side["end"].to_numpy())
        ids = side["id"].combine_chunks()
        spelt.append(_joined_lists(_digits(len(known)).take(ids), group, len(cuts), ","))
        sides.append(pa.table({"group": group, name: ids, f"n_{name}": np.ones(len(ids), np.int64)}))
    if (np.bincount(sides[0]["group"]) * np.bincount(sides[1]["group"])).max(initial=0) > LINKS_APART:
        # Long groups repeat ids, so equal ones are counted before they meet.
        sides = [
            side.group_by(["group", name], use_threads=False).aggregate([(f"n_{name}", "sum")]).rename_columns(["group", name, f"n_{name}"])
            for side, name in zip(sides, ("a", "b"), strict=True)
        ]
    groups = _joined_lists(pc.binary_join_element_wise(*spelt, "|"), doc, docs, ";")

    links = sides[0].join(sides[1], "group", join_type="inner", use_threads=False)
    pairs = pa.table({
        "doc": pa.array(doc).take(links["group"]),
        "pair": pc.add(pc.multiply(links["a"], PAIR_BASE), links["b"]),
        "links": pc.multiply(links["n_a"], links["n_b"]),
    }).group_by(["doc", "pair"], use_threads=False).aggregate([("links", "sum")]).rename_columns(["doc", "pair", "links"]).sort_by("doc")

    def placed(values: np.ndarray) -> pa.Array:
        every = np.zeros(len(texts), np.int64)
        every[whole] = values
        return pa.array(every)

    digests = np.full(len(texts), "", object)
    digests[whole] = [hashlib.sha256(g.as_buffer()).hexdigest() for g in groups]
    count = lambda table: np.bincount(table["doc"].to_numpy(), minlength=docs)
    stats = pa.table({
        "n_a": placed(count(a)), "n_b": placed(count(b)), "n_groups": placed(np.bincount(doc, minlength=docs)),
        "n_links": placed(np.bincount(pairs["doc"].to_numpy(), pairs["links"].to_numpy(), docs).astype(np.int64)), "groups_sha256": pa.array(digests, pa.string()),
    })
    return stats, pairs.set_column(0, "doc", pa.array(np.flatnonzero(whole)).take(pairs["doc"]))


def aligned_documents(docs: DataFrame, *, byte_file: str, piece_file: str) -> DataFrame:
    """Align every document once, and write what the later steps need.

    Rows with a `row` describe a document and its distinct pairs; the others hold how many of one
    task's documents link some pairs.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, pa.int64()) for n in ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links")] + [("groups_sha256", pa.string())]
            + [(n, pa.list_(pa.int64())) for n in ("pairs", "links", "counted", "documents")]
        )
        row, held = TaskContext.get().partitionId() << 40, []

        def merged() -> pa.Table:
            return pa.concat_tables(held).group_by("pair", use_threads=False).aggregate([("documents", "sum")]).rename_columns(["pair", "documents"])

        def counts(table: pa.Table) -> Iterator[pa.RecordBatch]:
            for begin in range(0, table.num_rows, 10_000):
                part = table.slice(begin, 10_000).to_pydict()
                yield pa.RecordBatch.from_pylist([{"counted": part["pair"], "documents": part["documents"]}], schema)

        for batch in batches:
            _, offsets = text_buffer(batch.column(1))
            for i, j in row_slices(offsets):
                stats, pairs = align(batch.column(1).slice(i, j - i), byte_file, piece_file)
                bounds = pa.array(np.searchsorted(pairs["doc"].to_numpy(), np.arange(j - i + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pairs[c].combine_chunks()) for c in ("pair", "links")]
                columns = [pa.array(np.arange(row, row + j - i)), batch.column(0).slice(i, j - i), *(c.combine_chunks() for c in stats.columns), *lists]
                yield pa.record_batch([*columns, *(pa.nulls(j - i, pa.list_(pa.int64())) for _ in range(2))], schema=schema)
                row += j - i
                held.append(pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "documents"]))
                if sum(t.num_rows for t in held) > PAIRS_HELD:
                    held = [merged()]
                    if held[0].num_rows > PAIRS_HELD // 2:
                        yield from counts(held.pop())
        if held:
            yield from counts(merged())

    return written(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED), "aligned")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair is linked, and whether no other pair of its first id is in more."""
    parts = aligned.where("counted is not null").select(F.explode(F.arrays_zip("counted", "documents")).alias("part"))
    counts = parts.groupBy(F.col("part.counted").alias("pair")).agg(F.sum("part.documents").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", PAIR_BASE.bit_length() - 1)))
    return written(counts.withColumn("best", F.col("documents") == most), "pair-counts")


def align_tokenizers(docs: DataFrame, *, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a sentencepiece model go together, one row per document.

    `docs` has `doc_id` and `text`; other columns are ignored, and repeated rows stay apart.
    Returns numbers of tokens on both sides, groups and links; `n_best`, the links whose pair is
    in as many documents as any pair of its first id; `count_sum`, the documents that share each
    link's pair, added up; and a digest of the groups. Documents without tokens (null or empty
    texts, or such that a tokenizer changes) have zeros and an empty digest.

    The table of pair counts grows with the corpus, so it is never broadcast: it and the documents'
    pairs are shuffled, and each task looks its share up in memory.
    """
    aligned = aligned_documents(docs, byte_file=byte_file, piece_file=piece_file)
    counts = pair_counts(aligned)
    links = aligned.where("row is not null").select("row", F.explode(F.arrays_zip("pairs", "links")).alias("of"))
    scores = links.select("row", F.col("of.pairs").alias("pair"), F.col("of.links").alias("links")).join(counts.hint("shuffle_hash"), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum")
    )
    stats = aligned.where("row is not null").select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    score = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return stats.join(scores, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *score, "groups_sha256")
