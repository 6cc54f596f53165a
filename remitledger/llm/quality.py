"""Quality rules for documents, with repetition measured by a suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
WORDS_AT_ONCE = 400_000


def _ranks(key: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts suffixes that hold the suffix-array places ``place``: their order and the first place of each equal key."""
    order = np.argsort(key, kind="stable")
    new = np.concatenate(([True], key[order][1:] != key[order][:-1]))
    return order, place[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]


class SuffixArray:
    """Suffixes of word sequences that stand one after the other, sorted by prefix doubling.

    ``levels[k]`` numbers the runs of ``2**k`` words from each position; equal
    numbers mean equal runs within the same text. Only suffixes that are not yet
    told apart are sorted again. Words are ordered by their hash, which is as
    good as any order for finding repeats.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray) -> None:
        size = len(words)
        rank = np.empty(size, "i8")
        order, first = _ranks(words + text.astype("u8") * np.uint64(0x9E3779B97F4A7C15), np.arange(size))
        rank[order] = first
        self.levels, width = [rank], 1
        while True:
            shared = np.bincount(rank, minlength=size)[rank] > 1
            open_ = np.flatnonzero(shared)
            if not len(open_):
                break
            after = open_ + width
            inside = after < size
            inside[inside] = text[after[inside]] == text[open_[inside]]
            follow = np.where(inside, rank[np.minimum(after, size - 1)] + 1, 0)
            place = np.sort(rank[open_])
            place = place + np.arange(len(place)) - np.searchsorted(place, place)
            order, first = _ranks(rank[open_] * (size + 1) + follow, place)
            rank = rank.copy()
            rank[open_[order]] = first
            self.levels.append(rank)
            width *= 2

    def same_run(self, size: int) -> np.ndarray:
        """A number for the run of ``size`` words at each position, equal for equal runs within a text; -1 where none fits."""
        key, done = np.zeros(len(self.levels[0]), "u8"), 0
        for k in reversed(range(size.bit_length())):
            if size >> k & 1:
                level = self.levels[min(k, len(self.levels) - 1)]
                key[:len(level) - done] = (key[:len(level) - done] + level[done:].astype("u8") + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
                done += 1 << k
        return key

    def longest_repeats(self) -> np.ndarray:
        """For each position, the longest run from it that also starts elsewhere in its text.

        Neighbours in the suffix array share the longest prefixes; their common
        length is read off the levels from the longest runs down.
        """
        size = len(self.levels[0])
        order = np.argsort(self.levels[-1])
        a, b = order[:-1], order[1:]
        common = np.zeros(max(0, size - 1), "i8")
        for k in reversed(range(len(self.levels))):
            level = np.concatenate((self.levels[k], [-1, -2]))
            equal = level[np.minimum(a + common, size)] == level[np.where(b + common < size, b + common, size + 1)]
            common += equal.astype("i8") << k
        longest = np.zeros(size, "i8")
        np.maximum.at(longest, a, common)
        np.maximum.at(longest, b, common)
        return longest


def _covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in one of the spans."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(edges)[:size] > 0


def quality_signals(documents: DataFrame, window: int = 5, span: int = 10) -> DataFrame:
    """Counts for quality rules, one row for each document.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols``;
    ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (words in runs of ``window`` words that stand in the text
    twice or more); ``n_span_words`` (words in maximal repeated passages of at
    least ``span`` words) and ``longest_repeat`` (words of the longest repeated
    passage). All are 0 for NULL and empty texts. Texts are measured whole; a
    worker holds some hundred thousand words, or one longer text, at a time.
    """
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_span_words", "longest_repeat"]

    def measured(rows: list[tuple]) -> pa.RecordBatch:
        lengths = np.array([len(row[-1]) for row in rows])
        total, begin = int(lengths.sum()), np.cumsum(lengths) - lengths
        repeated, spanned, longest = (np.zeros(len(rows), "i8") for _ in range(3))
        if total:
            digest, text = xxhash.xxh3_64_intdigest, np.repeat(np.arange(len(rows)), lengths)
            array = SuffixArray(np.fromiter((digest(w) for row in rows for w in row[-1]), "u8", total), text)
            fits = np.flatnonzero(np.arange(total) + window <= (begin + lengths)[text])
            _, run, count = np.unique(array.same_run(window)[fits], return_inverse=True, return_counts=True)
            twice = fits[count[run] > 1] if len(fits) else fits
            repeated = np.bincount(text[_covered(twice, np.full(len(twice), window), total)], minlength=len(rows))
            repeat = array.longest_repeats()
            long = np.flatnonzero(repeat >= span)
            spanned = np.bincount(text[_covered(long, repeat[long], total)], minlength=len(rows))
            np.maximum.at(longest, text, repeat)
        columns = [*map(list, zip(*(row[:-1] for row in rows), strict=True)), repeated, spanned, longest]
        columns.insert(1, lengths)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = value.as_py() or ""
                lines = [line for line in text.split("\n") if line.strip(SPACES)]
                rows.append((doc_id, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                             len(lines) - len(set(lines)), text.encode().split()))
                held += len(rows[-1][-1])
                if held >= WORDS_AT_ONCE:
                    yield measured(rows)
                    rows, held = [], 0
        if rows:
            yield measured(rows)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, ", ".join(f"{name} bigint" for name in names))


def quality_verdicts(documents: DataFrame, max_span_share: float = 0.1, max_repeat: int = 100, sentence: int = 20) -> DataFrame:
    """``quality_signals`` with ``base_failed`` and ``kept``.

    A document fails the base rules with under 10 words or with over a fifth of
    them in repeated five-word runs. It is kept if it passes, if at most
    ``max_span_share`` of its words lie in long repeated passages and none of
    these is longer than ``max_repeat`` words. The share does not count against a
    text that repeats nothing of ``sentence`` words or more: one sentence said
    twice is much of a short text and no sign of a bad one.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    covered = (F.col("n_span_words") > max_span_share * F.col("n_words")) & (F.col("longest_repeat") >= sentence)
    calm = ~covered & (F.col("longest_repeat") <= max_repeat)
    return quality_signals(documents).withColumn("base_failed", failed).withColumn("kept", ~failed & calm)
