"""Mixing sources to target weights in fixed-length blocks of words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitledger.llm.tables import WORD, checkpointed, with_offsets, word_count


def target_words(sizes: Sequence[int], weights: Sequence[float], share: float = 1.5, limit: float = 2.0) -> list[float]:
    """Words wanted of each source: ``share`` of all words, dealt out by weight.

    A target stops at ``limit`` times its source's size; what is over goes to
    the other sources by weight, until none is above.
    """
    targets, rest = [0.0] * len(sizes), share * sum(sizes)
    free = [i for i, size in enumerate(sizes) if size]
    while free:
        each = rest / sum(weights[i] for i in free)
        full = [i for i in free if each * weights[i] > limit * sizes[i]]
        if not full:
            for i in free:
                targets[i] = each * weights[i]
            break
        for i in full:
            targets[i] = limit * sizes[i]
            rest -= targets[i]
        free = [i for i in free if i not in full]
    return targets


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where pseudorandom permutations, one for each ``key``, send numbers below ``size``.

    A four-round Feistel network over the next power of four, walked on until
    the number falls below ``size``.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))) + 1).astype("u8") // np.uint64(2))
    mask, out, todo = (np.uint64(1) << half) - np.uint64(1), index.astype("u8"), np.arange(len(index))
    while len(todo):
        h, m, x, k = half[todo], mask[todo], out[todo], key[todo].astype("u8")
        left, right = x >> h, x & m
        for salt in np.arange(1, 5, dtype="u8") * np.uint64(0x9E3779B97F4A7C15):
            mixed = (right + (k ^ salt)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) >> np.uint64(33) & m)
        out[todo] = left << h | right
        todo = todo[out[todo] >= size[todo].astype("u8")]
    return out.astype("i8")


def mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
        block_words: int = 128, shard_blocks: int = 4096, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Draws a mixed corpus: ``(sizes, pieces)``.

    Sources in code point order, NULL last, take ``weights`` in turn and have the
    targets of ``target_words``. The words of a source stand one document after
    the other and are cut into blocks of ``block_words``. Each output shard draws
    how many of its ``shard_blocks`` slots each source fills from a multinomial
    distribution; slots drawn beyond a source's target go to sources that fell
    short. A source's slots run through its blocks in pseudorandom order, and
    only a source that is used up begins anew, in another order. Slots and
    documents then meet on source and block number. All draws follow from
    ``seed``, so reruns agree.

    ``sizes`` has ``doc_id``, ``size``, ``source_size`` and ``target``, one row
    for each document. ``pieces`` has one row for each part of a document in a
    slot: ``shard``, ``doc_id``, ``turn`` (0 for the first use of a block),
    ``first`` (word) and ``words``. A document without words has no pieces. Rows
    with the same ``doc_id`` count as one document. One row for each source is
    held on the driver.
    """
    spark = documents.sparkSession
    sizes = checkpointed(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).dropDuplicates(["doc_id"]))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    size = np.array([r.size for r in totals], "i8")
    target = np.array(target_words(size.tolist(), [weights[i % len(weights)] for i in range(len(size))], share, limit))
    blocks = -(-size // block_words)
    wanted = np.rint(target * blocks / np.maximum(size, 1)).astype("i8")
    slots = int(wanted.sum())
    sources = spark.createDataFrame([(r.source, i, int(size[i]), float(target[i])) for i, r in enumerate(totals)],
                                    "source string, source_no int, source_size bigint, target double")
    sizes = sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    def draw(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards:
            for shard in batch.column(0).to_pylist():
                dice = np.random.Generator(np.random.Philox(key=[seed, shard]))
                drawn = dice.multinomial(min(shard_blocks, slots - shard * shard_blocks), wanted / slots)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(drawn), shard)), pa.array(np.arange(len(drawn), dtype="i4")),
                                                  pa.array(drawn.astype("i8"))], names=["shard", "source_no", "slots"])

    drawn = spark.range(-(-slots // shard_blocks)).mapInArrow(draw, "shard bigint, source_no int, slots bigint")
    drawn = checkpointed(with_offsets(drawn, "source_no", ["shard"], "slots", "used"))
    got = np.zeros(len(size), "i8")
    for r in drawn.groupBy("source_no").agg(F.sum("slots").alias("n")).collect():
        got[r.source_no] = r.n
    over, short = np.cumsum(np.maximum(got - wanted, 0)), np.cumsum(np.maximum(wanted - got, 0))

    def place(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in counts:
            shard, source, n, used = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            row = np.repeat(np.arange(len(n)), n)
            no, source = used[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n), source[row].astype("i8")
            late = np.flatnonzero(no >= wanted[source])
            spare = over[source[late]] - got[source[late]] + no[late]
            source[late] = np.searchsorted(short, spare, side="right")
            no[late] = wanted[source[late]] - short[source[late]] + spare
            turn = no // blocks[source]
            block = permuted(no % blocks[source], blocks[source], (seed * 1_000_003 + source) * 1_009 + turn)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (shard[row], source.astype("i4"), block, turn.astype("i4"))],
                                             names=["shard", "source_no", "block", "turn"])

    filled = drawn.select("shard", "source_no", "slots", "used").mapInArrow(place, "shard bigint, source_no int, block bigint, turn int")
    placed = with_offsets(sizes.where("size > 0"), "source_no", ["doc_id"], "size", "begin")
    parts = placed.select("source_no", "doc_id", "begin", "size", F.explode(
        F.expr(f"sequence(begin div {block_words}, (begin + size - 1) div {block_words})")).alias("block"))
    first = F.greatest(F.col("block") * block_words - F.col("begin"), F.lit(0))
    last = F.least((F.col("block") + 1) * block_words - F.col("begin"), F.col("size"))
    parts = parts.select("source_no", "block", "doc_id", first.alias("first"), (last - first).alias("words"))
    pieces = filled.join(parts, ["source_no", "block"]).select("shard", "doc_id", "turn", "first", "words")
    return sizes.select("doc_id", "size", "source_size", "target"), pieces


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mixed corpus as documents: a row for each turn in which a document is used, with the columns of ``documents``.

    A document whose blocks are all taken in a turn is unchanged; else its text
    is the words taken, in order, joined by spaces. See ``mix`` for the settings.
    """
    sizes, pieces = mix(documents, **settings)
    used = pieces.groupBy("doc_id", "turn").agg(F.sum("words").alias("words"), F.array_sort(F.collect_list(F.struct("first", "words"))).alias("parts"))
    used = used.join(sizes.select("doc_id", "size"), "doc_id").select(
        "doc_id", F.when(F.col("words") < F.col("size"), F.col("parts")).alias("parts"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    some = F.array_join(F.flatten(F.transform("parts", lambda p: F.slice(words, (p["first"] + 1).cast("int"), p["words"].cast("int")))), " ")
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    packed = documents.select("doc_id", "text", F.struct(F.lit(None).cast("int").alias("_"), *others).alias("rest"))  # their names may be any
    joined = packed.join(used.hint("shuffle_hash"), "doc_id").withColumn("text", F.when(F.col("parts").isNull(), F.col("text")).otherwise(some))
    return joined.select(*(F.col(f"rest.`{c}`") if c in others else F.col(c) for c in documents.columns))
