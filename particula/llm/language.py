"""Language identification with a string kernel.

The blended-spectrum kernel counts the distinct character n-grams of one to three letters that
two texts share, divided by the root of the product of their own counts. A bounded sample of
labelled texts supplies landmarks (Nyström approximation) and trains one ridge regression per
language against the rest. The kernel is linear in the n-grams present, so landmarks and
regressions fold into one weight matrix, and a batch of texts is scored by one product with it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from particula.llm.pretokens import LETTER, character_classes
from particula.llm.wordhash import row_slices, text_buffer

SYMBOL_BITS = 6
GRAMS = (1 << SYMBOL_BITS) + (1 << 2 * SYMBOL_BITS) + (1 << 3 * SYMBOL_BITS)
UNKNOWN = "und"
#: Rows of the training sample held as dense vectors at once.
BLOCK_ROWS = 512


def _symbols() -> np.ndarray:
    """A six-bit symbol per code point: a-z have their own, other letters share 36, all else is 0."""
    if not hasattr(_symbols, "table"):
        table = np.zeros(0x110000, np.int32)
        for point in np.flatnonzero(character_classes() == LETTER).tolist():
            low = ord(chr(point).lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % 36
        _symbols.table = table
    return _symbols.table


def present_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each row and the rows' offsets among them; none without letters."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    rows = offsets if len(points) == len(data) else np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), offsets)
    one = _symbols()[points]
    two = (one[:-1] << SYMBOL_BITS | one[1:]) + (1 << SYMBOL_BITS)
    three = (one[:-2] << 2 * SYMBOL_BITS | one[1:-1] << SYMBOL_BITS | one[2:]) + (1 << SYMBOL_BITS) + (1 << 2 * SYMBOL_BITS)
    found = []
    for a, b in zip(rows[:-1], rows[1:], strict=True):
        if b > a and one[a:b].any():
            every = np.sort(np.concatenate([one[a:b], two[a : max(a, b - 1)], three[a : max(a, b - 2)]]))
            found.append(every[np.append(True, every[1:] != every[:-1])])
        else:
            found.append(one[:0])
    return np.concatenate([*found, np.zeros(0, np.int32)]), np.cumsum([0, *map(len, found)])


def _texts_grams(texts: pa.Array):
    data, offsets = text_buffer(texts)
    for i, j in row_slices(offsets):
        yield present_grams(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])


@dataclass(frozen=True)
class LanguageModel:
    """Weights of every n-gram for every language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, grams: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """One value per row and language: the batch's presence matrix times the weights."""
        total = np.zeros((len(rows) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(rows))
        if len(full):
            total[full] = np.add.reduceat(self.weights[grams], rows[full]) / np.sqrt(np.diff(rows)[full])[:, None]
        return total + self.bias


def fit_language_model(texts: DataFrame, *, per_language: int = 250, landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Train on about `per_language` labelled texts per language, picked by a hash of `doc_id`.

    `texts` has `doc_id`, `text` and `lang`; rows with a null lang or without letters are left
    out, and other columns are ignored. Every label that occurs is learned. The driver gets the
    sample's distinct n-grams, whose number per text is bounded. Without labelled rows, the model
    knows no language.
    """
    labelled = texts.where("lang is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((GRAMS, 0), np.float32), np.zeros(0))
    chance = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)

    @F.arrow_udf("array<int>")
    def grams_of(column: pa.Array) -> pa.Array:
        parts = [pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(grams)) for grams, rows in _texts_grams(column)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    sample = labelled.where(drawn < chance[F.col("lang")]).select("doc_id", "lang", grams_of("text").alias("grams")).where("size(grams) > 0")
    rows = sorted(sample.collect(), key=lambda r: (r.doc_id, r.lang))
    if not rows:
        return LanguageModel([], np.zeros((GRAMS, 0), np.float32), np.zeros(0))
    used = np.unique(np.concatenate([r.grams for r in rows]))
    languages = sorted({r.lang for r in rows})
    codes = np.searchsorted(np.array(languages, object), np.array([r.lang for r in rows], object))
    sizes = np.bincount(codes)
    # Landmarks are dealt to the languages in turn, and each language gets one at least.
    grouped = np.argsort(codes, kind="stable")
    turn = np.empty(len(rows), np.int64)
    turn[grouped] = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.argsort(turn, kind="stable")[: max(landmarks, len(languages))]

    def present(picked: Iterable[int]) -> np.ndarray:
        """Each picked row's n-grams as a vector of length one."""
        found = [np.searchsorted(used, rows[k].grams) for k in picked]
        dense = np.zeros((len(found), len(used)), np.float32)
        for vector, at in zip(dense, found, strict=True):
            vector[at] = 1 / np.sqrt(len(at))
        return dense

    marks = present(order)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    root = vectors[:, kept] / np.sqrt(values[kept])
    blocks = (range(k, min(k + BLOCK_ROWS, len(rows))) for k in range(0, len(rows), BLOCK_ROWS))
    features = np.vstack([present(block) @ marks.T for block in blocks]) @ root
    target = np.where(codes[:, None] == np.arange(len(languages)), 1.0, -1.0)
    features = np.hstack([features, np.ones((len(rows), 1))])
    share = (1 / sizes[codes])[:, None]
    fitted = np.linalg.solve(features.T @ (share * features) + ridge * np.eye(features.shape[1]) / len(languages), features.T @ (share * target))
    weights = np.zeros((GRAMS, len(languages)), np.float32)
    weights[used] = marks.T @ (root @ fitted[:-1])
    return LanguageModel(languages, weights, fitted[-1])


def predicted_language(text: str | Column, model: LanguageModel, spark) -> Column:
    """The best language of each whole text and its score from 0 to 1, as a struct (lang, score).

    A text that is null or has no letter gets `und` and 0, as does every text if the model knows
    no language. Equal scores go to the first language in code-point order.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for grams, rows in _texts_grams(texts):
            if not shared.value.languages:
                langs += [UNKNOWN] * (len(rows) - 1)
                scores += [0.0] * (len(rows) - 1)
                continue
            every = shared.value.scores(grams, rows)
            best, known = every.argmax(axis=1), np.diff(rows) > 0
            langs += [shared.value.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
            scores += np.where(known, np.clip((every.max(axis=1) + 1) / 2, 0, 1), 0).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)
