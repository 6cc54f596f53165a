"""Removal of long passages that repeat across documents, found by recompression."""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitledger.llm.tables import loosened, squeezed

WORDS_AT_ONCE = 150_000
NEVER = np.uint64(0xFFFF_FFFF_FFFF_FFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The global name of two neighbours: equal for equal pairs, wherever they stand."""
    return _mixed(a * np.uint64(0x9E3779B97F4A7C15) + _mixed(b + np.uint64(0x632BE59BD9B4E019)))


def window_names(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit name for each run of ``size`` words, by its start; runs past the end are left out."""
    done, names, power, width = 0, None, words, 1
    while True:
        if size & width:
            names = power.copy() if names is None else _pair(names[:len(power) - done], power[done:])
            done += width
        if 2 * width > size:
            return names[:max(0, len(words) - size + 1)]
        power = _pair(power[:max(0, len(power) - width)], power[width:])
        width *= 2


class Parse:
    """Recompression of word sequences that stand one after the other.

    Every round gives each maximal run of one symbol a name, then each pair of a
    left-handed and a right-handed symbol (which hand follows from the symbol's
    name). Names are hashes of what they stand for, so all tasks name equal runs
    and pairs alike without a shared dictionary. ``low`` and ``high`` bound the
    words that a symbol's borders were decided by; two equal passages that hold
    these words hold the same symbol there. Next to the ends of a text this
    range reaches past them, as another text may go on.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray) -> None:
        self.name, self.text = words, text
        self.low = np.arange(len(words))
        self.high = self.low + 1

    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Up to where each symbol's left neighbour and its right one were decided."""
        same = self.text[1:] == self.text[:-1]
        left = np.concatenate((self.low[:1] - 1, np.where(same, self.low[:-1], self.low[1:] - 1)))
        right = np.concatenate((np.where(same, self.high[1:], self.high[:-1] + 1), self.high[-1:] + 1))
        return left, right

    def round(self) -> Parse:
        """The symbols after naming runs and then pairs."""
        out = copy(self)
        left, right = out._neighbours()
        alike = (out.name[1:] == out.name[:-1]) & (out.text[1:] == out.text[:-1])
        first = np.flatnonzero(np.concatenate(([True], ~alike)))
        last = np.concatenate((first[1:], [len(out.name)])) - 1
        count = (last - first + 1).astype("u8")
        out.name = np.where(count > 1, _pair(out.name[first], count), out.name[first])
        out.text, out.low, out.high = out.text[first], left[first], right[last]

        left, right = out._neighbours()
        hand = (_mixed(out.name ^ np.uint64(0x5851F42D4C957F2D)) & np.uint64(1)).astype(bool)
        opens = np.concatenate((hand[:-1] & ~hand[1:] & (out.text[1:] == out.text[:-1]), [False]))
        closes = np.concatenate(([False], opens[:-1]))
        low = np.where(hand | closes, out.low, left)
        high = np.where(hand & ~opens, right, out.high)
        after = np.flatnonzero(closes)
        out.name[after - 1] = _pair(out.name[after - 1], out.name[after])
        high[after - 1] = high[after]
        out.name, out.text, out.low, out.high = out.name[~closes], out.text[~closes], low[~closes], high[~closes]
        return out


def anchors(words: np.ndarray, text: np.ndarray, starts: np.ndarray, size: int, rounds: int) -> tuple[np.ndarray, ...]:
    """Chooses one interior symbol for every window of ``size`` words.

    ``text`` numbers the text of each word; ``starts`` marks where a window fits.
    A window takes the symbol with the least name among those of the highest
    round whose deciding words all lie within it, so equal windows take equal
    symbols. Returns the name, first and last window start of each symbol taken;
    the name covers all deciding words.
    """
    levels = [Parse(words, text)]
    for _ in range(rounds):
        levels.append(levels[-1].round())
    weight = _mixed(np.arange(1, size + 1, dtype="u8"))
    free, found = starts.copy(), []
    for level in reversed(levels):
        before = np.concatenate(([0], np.cumsum(free)))
        low, high = level.low, level.high
        first, last = np.maximum(high - size, 0), low
        use = np.flatnonzero((last >= first) & (high <= len(words)))
        use = use[before[last[use] + 1] > before[first[use]]]
        first, last, low, span = first[use], last[use], low[use], (high - low)[use]
        name = np.zeros(len(use), "u8")
        for k in range(int(span.max(initial=0))):
            inside = np.flatnonzero(span > k)
            name[inside] += _mixed(words[low[inside] + k] ^ weight[k])
        name = np.minimum(_mixed(name), NEVER - np.uint64(1))
        best, reach = np.full(len(words), NEVER), int((last - first).max(initial=-1)) + 1
        for k in range(reach):
            inside = np.flatnonzero(first + k <= last)
            np.minimum.at(best, first[inside] + k, name[inside])
        lowest, highest = np.full(len(use), len(words)), np.full(len(use), -1)
        for k in range(reach):
            inside = np.flatnonzero(first + k <= last)
            at = first[inside] + k
            won = free[at] & (best[at] == name[inside])
            inside, at = inside[won], at[won]
            lowest[inside] = np.minimum(lowest[inside], at)
            highest[inside] = at
        taken = highest >= 0
        found.append((name[taken], lowest[taken], highest[taken]))
        free &= best == NEVER
    return tuple(map(np.concatenate, zip(*found, strict=True)))


class Batch:
    """The words of some texts, one text after the other, in the order of their ids."""

    def __init__(self, rows: list[tuple], size: int) -> None:
        rows.sort(key=lambda row: row[0])
        self.rows = rows
        lengths = np.array([len(words) for _, words, *_ in rows])
        digest = xxhash.xxh3_64_intdigest
        self.words = np.fromiter((digest(w) for _, words, *_ in rows for w in words), "u8", lengths.sum())
        self.text = np.repeat(np.arange(len(rows)), lengths)
        self.begin = np.cumsum(lengths) - lengths
        self.ids = np.array([row[0] for row in rows], "i8")
        self.starts = np.zeros(len(self.words), bool)
        for begin, length in zip(self.begin.tolist(), lengths.tolist(), strict=True):
            self.starts[begin:max(begin, begin + length - size + 1)] = True


def _batches(arrow: Iterator[pa.RecordBatch], size: int) -> Iterator[Batch]:
    """Texts (squeezed) of at least one window, some hundred thousand words at a time; a longer text stands alone."""
    rows, total = [], 0
    for batch in arrow:
        for i, doc_id in enumerate(batch.column(0).to_pylist()):
            words = loosened(batch.column(1)[i].as_py()).split()
            if doc_id is None or len(words) < size:
                continue
            rows.append((doc_id, words, *(column[i].values for column in batch.columns[2:])))
            total += len(words)
            if total >= WORDS_AT_ONCE:
                yield Batch(rows, size)
                rows, total = [], 0
    if rows:
        yield Batch(rows, size)


def _told_apart(name: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first of its name here, is there another here, a key): repeats get their document as key, so that no name is frequent."""
    order = np.argsort(name, kind="stable")
    new = np.concatenate(([True], name[order][1:] != name[order][:-1])) if len(name) else np.empty(0, bool)
    first, again = np.empty(len(name), bool), np.empty(len(name), bool)
    first[order] = new
    again[order] = ~(new & np.concatenate((new[1:], [True]))) if len(name) else new
    return first, again, np.where(first, name.view("i8"), doc_id)


def _out(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))


def without_repeats(documents: DataFrame, window: int = 20, rounds: int = 2) -> DataFrame:
    """Documents without the long passages that stand earlier in the corpus.

    A word goes if it lies in a run of ``window`` words that also starts earlier,
    that is, in a document with a smaller ``doc_id`` or before in the same one;
    runs are judged on the input. Returns ``doc_id``, ``n_words``, ``n_removed``
    and ``kept`` (the words that stay, joined by one space).

    Recompression gives equal passages the same interior symbols. Each window is
    represented by one of them, one for six words or so, and only windows whose
    symbol occurs again are compared as a whole, by names of 96 bits. Both times a
    task sends one row for each name it meets, whatever the number of repeats, so
    a passage that a third of all documents share is no hot key.

    NULL or wordless texts have no words and ``kept`` is empty; texts shorter
    than the window stay whole. Rows without a ``doc_id`` stay whole and remove
    nothing elsewhere. Rows with the same ``doc_id`` count as one document.
    """
    texts = documents.select(F.col("doc_id").cast("long"), squeezed(F.col("text").cast("string")).alias("text"))

    def symbols(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _batches(arrow, window):
            name, first, last = anchors(b.words, b.text, b.starts, window, rounds)
            text = b.text[first]
            _, again, key = _told_apart(name, b.ids[text])
            yield _out(key=key, again=again, doc_id=b.ids[text], first=(first - b.begin[text]).astype("i4"),
                       last=(last - b.begin[text]).astype("i4"))

    def windows(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _batches(arrow, window):
            edges = np.zeros(len(b.words) + 1, "i4")
            for begin, (_, _, ranges) in zip(b.begin.tolist(), b.rows, strict=True):
                if ranges is None:
                    continue
                np.add.at(edges, ranges.field("first").to_numpy() + begin, 1)
                np.add.at(edges, ranges.field("last").to_numpy() + begin + 1, -1)
            at = np.flatnonzero((np.cumsum(edges)[:-1] > 0) & b.starts)
            first, _, key = _told_apart(window_names(b.words, window)[at], b.ids[b.text[at]])
            second = np.where(first, window_names(_mixed(b.words ^ NEVER), window)[at].astype("u4").view("i4"), 0).astype("i4")
            yield _out(key=key, second=second, again=~first, doc_id=b.ids[b.text[at]], start=(at - b.begin[b.text[at]]).astype("i4"))

    def cut(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow:
            rows = []
            for i, text in enumerate(batch.column(1)):
                words = loosened(text.as_py()).split()
                n, starts = len(words), batch.column(2)[i].values
                if starts is not None:
                    edges = np.zeros(n + window + 1, "i8")
                    starts = np.unique(starts.to_numpy(zero_copy_only=False))
                    edges[starts] += 1
                    edges[starts + window] -= 1
                    words = list(compress(words, np.cumsum(edges)[:n] == 0))
                rows.append((n, n - len(words), b" ".join(words)))
            total, removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])

    named = texts.mapInArrow(symbols, "key bigint, again boolean, doc_id bigint, first int, last int")
    shared = (named.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("again or n > 1")
              .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    # Both joins keep all texts, so that they read the same exchange.
    compared = (texts.join(shared.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "ranges")
                .mapInArrow(windows, "key bigint, second int, again boolean, doc_id bigint, start int"))
    earliest = Window.partitionBy("again", "key", "second").orderBy("doc_id", "start")
    repeated = (compared.withColumn("n", F.row_number().over(earliest)).where("again or n > 1")
                .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))
    return (texts.join(repeated.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "starts")
            .mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string"))
