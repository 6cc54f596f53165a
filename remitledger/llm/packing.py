"""Packing tokenized documents into as few fixed-size sequences as possible."""

from __future__ import annotations

import re
import zlib
from base64 import b64decode
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from remitledger.llm.tables import checkpointed, with_offsets

# How the byte-level BPE vocabulary cuts a text before merging bytes.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A marker in a text that is one token of its own; its id follows those of the vocabulary.
MARKER = "<|endoftext|>"
LONG_SPACE = re.compile(r"\s{10000}")


@lru_cache(maxsize=2)
def encoder(ranks_file: str) -> tiktoken.Encoding:
    """The vocabulary of a ``.tiktoken`` file: base64 bytes and rank on each line. Kept while a worker lives."""
    with open(ranks_file, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={MARKER: len(ranks)})


@lru_cache(maxsize=2)
def patient_encoder(vocabulary_file: str) -> Tokenizer:
    """The same vocabulary in ``tokenizers``, which is slower but cuts white space of any length."""
    return Tokenizer.from_file(vocabulary_file)


def token_ids(text: str, ranks_file: str) -> list[int]:
    """The ids of a text. The vocabulary's ``.json`` file lies beside its ranks, for texts with very long white space."""
    if LONG_SPACE.search(text):
        return patient_encoder(ranks_file.removesuffix(".tiktoken") + ".json").encode(text, add_special_tokens=False).ids
    return encoder(ranks_file).encode(text, allowed_special="all")


def token_pieces(documents: DataFrame, ranks_file: str, max_tokens: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``max_tokens`` ids, each document closed by ``end_id``.

    Only longer documents are cut, so that all pieces but the first are full.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids_crc32`` over its little-endian 32-bit ids and, if
    asked for, ``ids`` (these bytes). A NULL text is empty. ``ranks_file``
    must lie at the same path on every machine.
    """
    schema = "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.slice(at, 500), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    ids = np.array([*token_ids(text.as_py() or "", ranks_file), end_id], "<u4").tobytes()
                    n = len(ids) // 4
                    begins = [0, *range(n % max_tokens or max_tokens, n, max_tokens)]
                    for k, (a, b) in enumerate(zip(begins, [*begins[1:], n], strict=True)):
                        piece = ids[4 * a:4 * b]
                        rows.append((doc_id, k, a, b - a, zlib.crc32(piece), piece))
                columns = list(zip(*rows, strict=True))[:6 if with_ids else 5]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(columns)])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema + ", ids binary" * with_ids)


def configurations(sizes: list[int], wanted: list[int], capacity: int, rounds: int = 400) -> list[tuple[np.ndarray, float]]:
    """How often to use which combination of a few sizes, in fractions of a sequence.

    The linear program of the cutting-stock problem: while some combination is
    worth more than a sequence at the present prices of the sizes, it enters the
    basis. The best combination is found by dynamic programming over capacity.
    """
    basis = np.diag([capacity // s for s in sizes]).astype(float)
    used = np.linalg.solve(basis, np.array(wanted, float))
    size = np.array(sizes)
    for _ in range(rounds):
        price = np.linalg.solve(basis.T, np.ones(len(sizes)))
        worth, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(size.min()), capacity + 1):
            fits = np.flatnonzero(size <= room)
            values = worth[room - size[fits]] + price[fits]
            k = int(values.argmax())
            worth[room], choice[room] = (values[k], fits[k]) if values[k] > worth[room - 1] else (worth[room - 1], -1)
        if worth[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                column[choice[room]] += 1
                room -= sizes[choice[room]]
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        used = used - step * change
        basis[:, out], used[out] = column, step
    return [(basis[:, i].astype(int), used[i]) for i in range(len(sizes))]


class Plan:
    """Where to put how many pieces of each length: ``rows`` of (length, first rank, count, first sequence, offset)."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left, self.rank, self.capacity = dict(counts), defaultdict(int), capacity
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: (first sequence, count)
        self.rooms: list[int] = []

    def put(self, length: int, sequence: int, count: int, offset: int) -> None:
        self.rows.append((length, self.rank[length], count, sequence, offset))
        self.rank[length] += count
        self.left[length] -= count

    def keep(self, sequence: int, count: int, room: int) -> None:
        if count and room:
            if not self.open[room]:
                insort(self.rooms, room)
            self.open[room].append((sequence, count))

    def configure(self, lengths: list[int], groups: int) -> None:
        """Rounds lengths up within groups of equal cardinality and fills the best configurations with real pieces."""
        run = [(length, self.left[length]) for length in sorted(lengths, reverse=True) if self.left[length]]
        each, members = -(-sum(n for _, n in run) // groups), [[]]
        for length, n in run:
            while n:
                if (room := each - sum(c for _, c in members[-1])) == 0:
                    members.append([])
                    room = each
                members[-1].append([length, min(n, room)])
                n -= min(n, room)
        by_size: dict[int, list[list[int]]] = defaultdict(list)
        for group in members:
            by_size[group[0][0]] += group
        sizes = list(by_size)
        stock = [by_size[s][::-1] for s in sizes]
        for pattern, used in configurations(sizes, [sum(n for _, n in by_size[s]) for s in sizes], self.capacity):
            slots, times = [g for g, k in enumerate(pattern) for _ in range(k)], int(used + 1e-6)
            while times and slots:
                if any(not stock[g] for g in slots):
                    break
                need = {g: slots.count(g) for g in slots}
                count = min([times, *(stock[g][-1][1] // need[g] for g in need)])
                if count:
                    chosen = [stock[g][-1] for g in slots]
                else:  # a length runs out: one sequence takes the last of it and the next ones
                    count, chosen = 1, []
                    taken: dict[int, int] = defaultdict(int)
                    for g in slots:
                        at = taken[g]
                        taken[g] += 1
                        chosen.append(next((x for i, x in enumerate(reversed(stock[g])) if (at := at - x[1]) < 0), None))
                    if None in chosen:
                        break
                offset = 0
                for item in chosen:
                    self.put(item[0], self.sequences, count, offset)
                    item[1] -= count
                    offset += item[0]
                for g in need:
                    stock[g] = [x for x in stock[g] if x[1]]
                self.keep(self.sequences, count, self.capacity - offset)
                self.sequences += count
                times -= count

    def best_fit(self) -> None:
        """Puts what is left, longest first, where the least room stays."""
        for length in sorted(self.left, reverse=True):
            while n := self.left[length]:
                at = bisect_left(self.rooms, length)
                if at == len(self.rooms):
                    count = -(-n // (self.capacity // length))
                    self.keep(self.sequences, count, self.capacity)
                    self.sequences += count
                    continue
                room = self.rooms[at]
                sequence, count = self.open[room].pop()
                if not self.open[room]:
                    self.rooms.pop(at)
                each = min(room // length, n)
                filled = min(count, n // each)
                for k in range(each):
                    self.put(length, sequence, filled, self.capacity - room + k * length)
                self.keep(sequence, filled, room - each * length)
                self.keep(sequence + filled, count - filled, room)


def plan_packing(counts: dict[int, int], capacity: int, groups: int = 40, small: float = 0.125) -> Plan:
    """Packs pieces, given how many there are of each length.

    Lengths above ``small`` of the capacity are grouped linearly and packed by
    configurations; the rest and what rounding left over are best-fitted. The
    work depends on the number of lengths, not of pieces.
    """
    plan = Plan(counts, capacity)
    if n := plan.left.get(capacity):
        plan.put(capacity, 0, n, 0)
        plan.sequences = n
    large = [length for length, n in plan.left.items() if n and length > small * capacity]
    if large:
        plan.configure(large, groups)
    plan.best_fit()
    return plan


def pack(pieces: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Gives each piece its ``sequence_id`` and ``offset``; offsets in a sequence have no gaps.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``max_tokens``);
    other columns are kept. Only the number of pieces of each length reaches the
    driver. The plan speaks of the n-th piece of a length, and pieces are
    numbered in parallel, however common a length is.
    """
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    rows = np.array(sorted(plan_packing(counts, max_tokens).rows), "i8").reshape(-1, 5)
    key = rows[:, 0] << 44 | rows[:, 1]
    ranked = with_offsets(pieces.withColumn("_one", F.lit(1)), "length", pieces.columns, "_one", "_rank").drop("_one")

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length, rank):
        import pandas as pd
        length, rank = length.to_numpy("i8"), rank.to_numpy("i8")
        row = rows[np.searchsorted(key, length << 44 | rank, side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + rank - row[:, 1], "offset": row[:, 4]})

    return ranked.withColumn("_at", place("length", "_rank")).select(*pieces.columns, "_at.sequence_id", "_at.offset")


def packed_documents(documents: DataFrame, ranks_file: str, max_tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenizes, cuts and packs whole documents; see ``token_pieces`` and ``pack``."""
    return pack(checkpointed(token_pieces(documents, ranks_file, max_tokens, end_id)), max_tokens)
