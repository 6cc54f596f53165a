"""Near-duplicate lines by MinHash: one line of each group stays."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remitledger.llm.components import components
from remitledger.llm.tables import checkpointed, loosened, squeezed

LETTERS_AT_ONCE = 2_000_000
LETTERS_SIGNED = 100_000  # signatures of so many letters are made in the processor's cache
MAP_WORDS = 16  # 64-bit words in the map of a line's runs
COUNT_BITS = 12  # the last bits of a bucket's key, which order its lines


def _run_keys(text: str, shingle: int) -> np.ndarray:
    """A 32-bit key for the run of ``shingle`` characters at each place of a text."""
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    key = np.zeros(len(letters) - shingle + 1, "u4")
    for k in range(shingle):
        key = key * np.uint32(0x01000193) + letters[k:len(key) + k]
    key ^= key >> np.uint32(15)
    key *= np.uint32(0x2C1B3C6D)
    return key ^ (key >> np.uint32(12))


def run_sets(lines: list[str], shingle: int) -> list[np.ndarray]:
    """The different runs of each line, as 64-bit names in order; a shorter line is one run."""
    lengths = [max(shingle, len(line)) for line in lines]
    letters = np.frombuffer("".join(line.ljust(shingle, "\0") for line in lines).encode("utf-32-le", "surrogatepass"), "<u4").astype("u8")
    names = np.zeros(len(letters) - shingle + 1, "u8")
    for k in range(shingle):
        names *= np.uint64(0x9E3779B97F4A7C15)
        names += letters[k:len(names) + k]
    names ^= names >> np.uint64(32)
    out, at = [], 0
    for length in lengths:
        own = np.sort(names[at:at + length - shingle + 1])
        out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        at += length
    return out


def in_parts(lines: list[tuple[str, ...]]) -> Iterator[slice]:
    """Consecutive parts of about ``LETTERS_SIGNED`` letters."""
    begin = letters = 0
    for n, line in enumerate(lines, 1):
        letters += sum(map(len, line))
        if letters > LETTERS_SIGNED or n == len(lines):
            yield slice(begin, n)
            begin, letters = n, 0


def run_map(runs: np.ndarray) -> list[int]:
    """A map of 1024 bits in which every run of a line's set turns one over.

    Runs that two lines share turn over the same bits in both, so each bit that
    differs stands for at least one run that only one of them has: the bits that
    differ never outnumber the runs that differ, and come close to them.
    """
    turned = np.bincount((runs % np.uint64(64 * MAP_WORDS)).view("i8"), minlength=64 * MAP_WORDS) % 2
    return np.packbits(turned.astype(bool)).view("i8").tolist()


def signatures(lines: list[str], shingle: int, bands: int, rows: int) -> np.ndarray:
    """MinHash signatures over runs of ``shingle`` characters: a key for each band, one row for each line; a shorter line is one run."""
    lengths = np.array([max(shingle, len(line)) for line in lines])
    key = _run_keys("".join(line.ljust(shingle, "\0") for line in lines), shingle)
    begin = np.cumsum(lengths) - lengths
    edges = np.stack([begin, begin + lengths - shingle + 1], axis=1).ravel()[:-1]
    dice = np.random.default_rng(7).integers(1, 2**32, (bands * rows, 2), dtype="u4") | np.array([1, 0], "u4")
    out = np.zeros((bands, len(lines)), "u8")
    for i, (a, b) in enumerate(dice):
        least = np.minimum.reduceat(key * a + b, edges)[::2]
        out[i // rows] = (out[i // rows] ^ least) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i)
        out[i // rows] ^= out[i // rows] >> np.uint64(29)
    return out.T


def _in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets of more than one line, from rows (``key``, ``node``) ordered by key: each line with the first of its bucket.

    The last ``COUNT_BITS`` of a key only order the lines of a bucket.

    Only the bucket that a batch ends in is carried over, by its first line.
    """
    last, told = (None, None), False
    for batch in batches:
        key, node = (batch.column(i).to_numpy() for i in range(2))
        key = key >> COUNT_BITS
        if not len(key):
            continue
        begins = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        heads, bucket = node[begins], np.repeat(np.arange(len(begins)), np.diff(np.r_[begins, len(key)]))
        if goes_on := key[0] == last[0]:
            heads[0] = last[1]
        other = node != heads[bucket]
        shared = np.bincount(bucket[other], minlength=len(begins)) > 0
        new = shared.copy()
        new[0] &= not (goes_on and told)
        told = bool(shared[-1]) or bool(goes_on and told and len(begins) == 1)
        last = key[-1], heads[-1]
        columns = (np.r_[key[other], key[begins][new]], np.r_[node[other], heads[new]], np.r_[heads[bucket[other]], heads[new]])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "node", "head"])


def _name(line: str) -> int:
    """A line's 64-bit name."""
    return xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) - 2**63


def _worded_lines(doc_id: int | None, text: str | None) -> Iterator[tuple[int, str]]:
    """The numbered lines of a text that hold a word."""
    return ((n, line) for n, line in enumerate((text or "").split("\n")) if doc_id is not None and line and not line.isspace())


def _table(names: str, kinds: tuple, rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names.split())


def unique_lines(documents: DataFrame, similarity: float = 0.8, shingle: int = 7, bands: int = 10, rows: int = 4) -> DataFrame:
    """Documents without the lines that nearly equal an earlier line of the corpus.

    Lines are alike when the Jaccard similarity of their runs of ``shingle``
    characters is at least ``similarity``. Of all lines that are linked by alike
    lines only the first stays: the one with the smallest ``doc_id``, then the
    first in its text. Lines without a word always stay. Returns the documents
    with the lines that stay in ``text``, and adds ``n_lines`` and ``n_removed``
    (in place of columns of these names). A NULL text stays NULL. Rows with the
    same ``doc_id`` count as one document.

    Equal lines are collapsed first. Two lines that agree in one of ``bands``
    parts of their MinHash signature are candidates (at the default values 99.5 %
    of pairs at the similarity asked for, more above it). Candidates are compared
    exactly: first every line with the commonest one of its bucket, of which the
    others tend to be variants, then only pairs of a bucket that are not yet
    connected and whose maps of runs allow the similarity (no pair is lost by this).
    So a bucket of thousands of alike lines costs as many comparisons as it has
    lines. Texts travel compressed, and documents of any length are cut up line by line.
    """
    others = [c for c in documents.columns if c not in ("doc_id", "text", "n_lines", "n_removed")]
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                             F.struct(F.lit(None).cast("int").alias("_"), *others).alias("rest"))
    rest_type = texts.schema["rest"].dataType

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [(_name(line), doc_id, n) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                      for n, line in _worded_lines(doc_id, text.as_py())]
            yield _table("node doc_id line", (pa.int64(), pa.int64(), pa.int32()), places)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(lines: Counter[str]) -> Iterator[pa.RecordBatch]:
            part, letters, left = [], 0, len(lines)
            for line in lines:
                part.append(line)
                letters, left = letters + len(line), left - 1
                if letters > LETTERS_SIGNED or not left:
                    most = 2**COUNT_BITS - 1
                    rare = np.array([most - min(lines[x], most) for x in part])
                    keys = signatures(part, shingle, bands, rows).view("i8") >> COUNT_BITS << COUNT_BITS | rare[:, None]
                    yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat([_name(x) for x in part], bands))], names=["key", "node"])
                    part, letters = [], 0

        seen: Counter[str] = Counter()
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = {line for _, line in _worded_lines(doc_id, text.as_py())}
                held += sum(len(line) for line in own if line not in seen)
                seen.update(own)
                if held > LETTERS_AT_ONCE:
                    yield from out(seen)
                    seen, held = Counter(), 0
        yield from out(seen)

    lines = texts.select("doc_id", "text")
    held = checkpointed(lines.mapInArrow(placed, "node bigint, doc_id bigint, line int"))
    first = held.groupBy("node").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
    # The commonest line of a bucket comes first.
    keyed = lines.mapInArrow(signed, "key bigint, node bigint").repartition(F.shiftright("key", COUNT_BITS)).sortWithinPartitions("key")
    buckets = keyed.mapInArrow(_in_buckets, "key bigint, node bigint, head bigint")
    buckets = checkpointed(buckets.dropDuplicates(["key", "node"]))

    wanted = (buckets.select("node").distinct().join(first, "node").select(F.col("first.doc_id").alias("doc_id"), F.struct("first.line", "node").alias("at"))
              .groupBy("doc_id").agg(F.collect_list("at").alias("at")))

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, lines = [], []
            for value, places in zip(batch.column(0), batch.column(1), strict=True):
                own = loosened(value.as_py()).decode().split("\n")
                for place in places.as_py():
                    nodes.append(place["node"])
                    lines.append(own[place["line"]])
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(lines, pa.string())], names=["node", "content"])

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch.column(1).to_pylist()
            sets = [(len(own), run_map(own)) for part in in_parts([(line,) for line in lines]) for own in run_sets(lines[part], shingle)]
            yield _table("runs map", (pa.int32(), pa.list_(pa.int64())), sets).add_column(0, "node", batch.column(0))

    small = texts.select("doc_id", squeezed(F.col("text")).alias("packed"), "rest")
    contents = checkpointed(small.select("doc_id", "packed").join(wanted.hint("shuffle_hash"), "doc_id").select("packed", "at")
                            .mapInArrow(picked, "node bigint, content string").dropDuplicates(["node"]))

    def alike(pairs: DataFrame) -> DataFrame:
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:  # ordered by the second line, with which many others are compared
                pairs, same = list(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)), []
                for part in in_parts(pairs):
                    lines = list({line for pair in pairs[part] for line in pair})
                    runs = dict(zip(lines, run_sets(lines, shingle), strict=True))
                    for first, second in pairs[part]:
                        own, other = len(runs[first]), len(runs[second])
                        both = 0
                        if min(own, other) >= similarity * max(own, other):
                            joined = np.sort(np.concatenate((runs[first], runs[second])))
                            both = np.count_nonzero(joined[1:] == joined[:-1])
                        same.append(bool(both >= similarity * (own + other - both)))
                yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(same, pa.bool_()))

        own, other = (contents.toDF(*names) for names in (("a", "x"), ("b", "y")))
        return pairs.join(own, "a").join(other, "b").select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint")

    links = checkpointed(alike(buckets.where("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()))
    groups = components(links)
    member = buckets.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("group"))
    apart = member.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    member = checkpointed(member.join(apart, "key"))
    maps = contents.join(member.select("node").distinct(), "node", "left_semi").mapInArrow(mapped, "node bigint, runs int, map array<bigint>")
    member = checkpointed(member.join(maps, "node").select("key", "node", "group", "runs", "map"))
    near = F.least("xruns", "yruns") >= F.greatest("xruns", "yruns") * similarity - 1e-6
    apart_runs = sum((F.bit_count(F.col("xmap")[k].bitwiseXOR(F.col("ymap")[k])) for k in range(MAP_WORDS)), F.lit(0))
    may = apart_runs * (1 + similarity) <= (F.col("xruns") + F.col("yruns")) * (1 - similarity) + 1e-6
    rest = (member.toDF("key", "a", "i", "xruns", "xmap").join(member.toDF("key", "b", "j", "yruns", "ymap"), "key")
            .where((F.col("i") < F.col("j")) & near & may).select("a", "b").distinct()
            .join(buckets.select(F.col("node").alias("a"), F.col("head").alias("b")), ["a", "b"], "left_anti"))
    groups = components(links.unionByName(alike(rest)))

    named = first.join(groups, "node", "left").select("node", "first", "n", F.coalesce("component", "node").alias("group"))
    kept = named.groupBy("group").agg(F.min("first").alias("kept"), F.sum("n").alias("size")).where("size > 1")
    removed = (held.select("node", "doc_id", "line").join(named.join(kept, "group").select("node", "kept"), "node")
               .where(F.struct("doc_id", "line") != F.col("kept")).groupBy("doc_id").agg(F.collect_list("line").alias("removed")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, gone in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                if value.as_py() is None:
                    rows.append((None, 0, 0))
                    continue
                lines, gone = loosened(value.as_py()).decode().split("\n"), set(gone or ())
                rows.append(("\n".join(line for n, line in enumerate(lines) if n not in gone), len(lines), len(gone)))
            text, total, less = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text, pa.string()), batch.column(3), pa.array(total, pa.int32()), pa.array(less, pa.int32())],
                                             names=["doc_id", "text", "rest", "n_lines", "n_removed"])

    out = StructType().add("doc_id", "long").add("text", "string").add("rest", rest_type).add("n_lines", "integer").add("n_removed", "integer")
    stay = (small.join(removed.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "packed", "removed", "rest").mapInArrow(cut, out))
    return stay.select(*(F.col(f"rest.{c}") if c in others else c for c in documents.columns if c not in ("n_lines", "n_removed")),
                       "n_lines", "n_removed")
