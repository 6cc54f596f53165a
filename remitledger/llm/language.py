"""Language identification by unigram pieces, summed over all segmentations."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from remitledger.llm.tables import checkpointed

START = "▁"  # begins a word
CHUNK = 500  # runs of more letters, which no language has, are scored in parts
EXACT = 24  # longer words need numbers with a wider range of exponents
LETTERS = re.compile(r"[^\W\d_]+")


class Pieces:
    """Pieces of a SentencePiece model that hold letters only, found by the hash of their characters.

    Number 0 stands for any letter that is no piece of its own.
    """

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        known = (model.id_to_piece(i) for i in range(model.vocab_size()))
        self.names = sorted({p for p in known if p == p.lower() and (p == START or p.removeprefix(START).isalpha())})
        self.count, self.longest = len(self.names) + 1, max(map(len, self.names))
        keys = np.array([self.keys(p)[-1] for p in self.names])
        self.order = np.argsort(keys)
        self.sorted = keys[self.order]

    @staticmethod
    def step(key: np.ndarray, letter: np.ndarray) -> np.ndarray:
        return (key + letter + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ key >> np.uint64(31)

    def keys(self, piece: str) -> list[np.uint64]:
        key, out = np.zeros(1, "u8"), []
        for letter in piece:
            key = self.step(key, np.uint64(ord(letter)))
            out.append(key[0])
        return out

    def find(self, key: np.ndarray, other: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.sorted, key), len(self.sorted) - 1)
        return np.where(self.sorted[at] == key, self.order[at] + 1, other)


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Pieces:
    """Read once in the life of a worker."""
    return Pieces(model_file)


class Lattice:
    """All segmentations of words of one length into pieces."""

    def __init__(self, words: list[str], pieces: Pieces) -> None:
        self.length, self.count = len(words[0]), len(words)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(self.count, -1).T.astype("u8")
        found = {}
        for i in range(self.length):
            key = np.zeros(self.count, "u8")
            for j in range(i + 1, min(self.length, i + pieces.longest) + 1):
                key = pieces.step(key, letters[j - 1])
                piece = pieces.find(key, 0 if j == i + 1 else -1)
                rows = np.flatnonzero(piece >= 0)  # few words have a long piece at any place
                if len(rows):
                    found[i, j] = (slice(None), piece) if len(rows) == self.count else (rows, piece[rows])
        self.spans = sorted(found.items(), key=lambda span: span[0][::-1])
        self.kind = "f8" if self.length <= EXACT else np.longdouble

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Sums by end position; ``chances`` has a row for each piece and any further axes."""
        sums = np.zeros((self.length + 1, self.count, *chances.shape[1:]), self.kind)
        sums[0] = 1
        for (i, j), (rows, piece) in self.spans:
            sums[j, rows] += sums[i, rows] * chances[piece]
        return sums

    def expected(self, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used, on average over segmentations, if word k occurs ``times[k]`` times."""
        ahead, behind = self.forward(chances), np.zeros((self.length + 1, self.count), self.kind)
        behind[-1] = times / ahead[-1]
        used = np.zeros(len(chances))
        for (i, j), (rows, piece) in reversed(self.spans):
            share = chances[piece] * behind[j, rows]
            behind[i, rows] += share
            used += np.bincount(piece, (ahead[i, rows] * share).astype("f8"), len(chances))
        return used


def _lattices(words: list[str], pieces: Pieces) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Lattices for the words of each length, with the words' positions."""
    length = np.fromiter(map(len, words), "i4", len(words))
    order = np.argsort(length, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
        for at in range(0, len(part), 20_000):
            some = part[at:at + 20_000]
            yield some, Lattice([words[i] for i in some], pieces)


def _units(word: str) -> list[str]:
    word = START + "".join(filter(str.isalpha, word))
    return [word[i:i + CHUNK] for i in range(0, len(word), CHUNK)] if len(word) > 1 else []


def piece_chances(labelled: DataFrame, model_file: str, rounds: int = 2) -> tuple[list[str], np.ndarray]:
    """Learns ``(languages, chances)`` from all texts with a language: P(piece) in each, one column a language.

    Words are counted once over the whole corpus. Each round sums, over all
    segmentations of each counted word, how often pieces are expected
    (expectation maximisation from equal chances). Only one number for each
    piece and language reaches the driver.
    """
    text = F.explode(F.regexp_extract_all(F.lower("text"), F.lit("(\\p{L}+)")))
    counts = labelled.where("lang is not null and text is not null").select("lang", text.alias("word"))
    counts = checkpointed(counts.groupBy("lang", "word").agg(F.count("*").alias("n")))
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    number, size = {lang: k for k, lang in enumerate(languages)}, vocabulary(model_file).count
    chances = np.full((size, len(languages)), 1 / size)
    for _ in range(rounds):
        present = chances

        def expect(batches: Iterator[pa.RecordBatch], present: np.ndarray = present) -> Iterator[pa.RecordBatch]:
            pieces, used = vocabulary(model_file), np.zeros((len(languages), size))
            held: list[tuple[list[str], list[int]]] = [([], []) for _ in languages]

            def count(k: int) -> None:
                (words, times), held[k] = held[k], ([], [])
                for some, lattice in _lattices(words, pieces) if words else ():
                    used[k] += lattice.expected(present[:, k], np.array(times, float)[some])

            for batch in batches:
                for lang, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    k = number[lang]
                    for unit in _units(word):
                        held[k][0].append(unit)
                        held[k][1].append(n)
                    if len(held[k][0]) > 200_000:
                        count(k)
            for k in range(len(languages)):
                count(k)
            k, piece = np.nonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(piece), pa.array(used[k, piece])], names=["k", "piece", "used"])

        found = counts.select("lang", "word", "n").mapInArrow(expect, "k bigint, piece bigint, used double")
        used = np.full((size, len(languages)), 0.1)
        for r in found.groupBy("k", "piece").agg(F.sum("used").alias("used")).toLocalIterator():
            used[r.piece, r.k] += r.used
        chances = used / np.maximum(used.sum(axis=0), 1)
    return languages, chances


def identify(documents: DataFrame, languages: list[str], chances: np.ndarray, model_file: str) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text.

    A text's likelihood in a language is the product over its words of the sum
    over all segmentations into pieces. ``score`` is the share of the best
    language in the sum of all, ties go to the first in order. Texts that are NULL or
    have no letter are ``und`` with score 0, and so is every text if no language was
    learned. Texts of any length are scored whole, repeated rows alike; an empty
    table gives no rows.
    """
    def scored(ids: list, texts: list[list[str]]) -> pa.RecordBatch:
        pieces, index = vocabulary(model_file), {}
        lengths = np.array([len(t) for t in texts])
        at = np.fromiter((index.setdefault(w, len(index)) for t in texts for w in t), "i4", lengths.sum())
        units, owner = [], []
        for k, word in enumerate(index):
            for unit in _units(word):
                units.append(unit)
                owner.append(k)
        logs = np.zeros((len(index) + 1, len(languages)))
        for some, lattice in _lattices(units, pieces) if units else ():
            np.add.at(logs, np.array(owner)[some], np.log(lattice.forward(chances)[-1]).astype("f8"))
        sums = np.add.reduceat(np.vstack([logs[at], logs[-1:]]), np.cumsum(lengths) - lengths, axis=0)
        known = (lengths > 0) & (sums != 0).any(axis=1)
        best = sums.argmax(axis=1)
        share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        names = [languages[b] if k else "und" for b, k in zip(best, known, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(names), pa.array(np.where(known, share, 0.0))],
                                          names=["doc_id", "lang_pred", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                texts.append(LETTERS.findall((text.as_py() or "").lower()))
                held += len(texts[-1])
                if held >= 1_000_000:
                    yield scored(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield scored(ids, texts)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if not languages:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(run, "doc_id bigint, lang_pred string, score double")
