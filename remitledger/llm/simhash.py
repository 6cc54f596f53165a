"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitledger.llm.components import components
from remitledger.llm.tables import checkpointed

BITS = 64
# For each byte, its eight bits in eight one-byte lanes of a 64-bit number, so
# that up to 255 hashes are counted with eight additions each.
LANES = np.unpackbits(np.arange(256, dtype="u1")[:, None], axis=1, bitorder="little").view("<u8")[:, 0]


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 without words.

    A-Z is lower-cased; each run of ``shingle_words`` words, joined by one
    space, votes with the bits of its XXH64, repeats included. A text with
    fewer words is one shingle. A bit is set if over half the shingles set it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:n - 1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, ends, strict=True)), "<u8", n)
    lanes = np.add.reduceat(LANES[hashes.view("u1")].reshape(n, 8), np.arange(0, n, 255), axis=0)
    counts = lanes.view("u1").reshape(-1, BITS).sum(axis=0, dtype="i8")
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = [fingerprint(t.as_py(), shingle_words, seed) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, fingerprint bigint")


def close_fingerprints(nodes: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Pairs (``a``, ``b``) of nodes whose fingerprints differ in 1 to ``max_bits`` bits.

    ``nodes`` has ``node`` and distinct ``fingerprint`` values. Two fingerprints
    within ``max_bits`` differ in at most ``max_bits // segments`` bits in one of
    the segments. So a table holds every fingerprint under each of its segment
    values, every fingerprint looks up all values in that small ball around its
    own, and what it fetches is compared over all 64 bits. With two segments a
    look-up key has 32 bits, which stays selective for billions of documents.
    """
    width = -(-BITS // segments)
    ball = [sum(1 << b for b in bits) for r in range(max_bits // segments + 1) for bits in combinations(range(width), r)]
    values = [F.struct(F.lit(s).alias("segment"),
                       F.shiftrightunsigned("fingerprint", s * width).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
              for s in range(segments)]
    table = nodes.select("node", "fingerprint", F.explode(F.array(*values)).alias("s")).select("node", "fingerprint", "s.*")
    probes = table.select(F.col("node").alias("a"), F.col("fingerprint").alias("own"), "segment", "value",
                          F.explode(F.array(*map(F.lit, ball))).alias("flip"))
    probes = probes.select("a", "own", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    differ = F.bit_count(F.col("own").bitwiseXOR(F.col("fingerprint")))
    return (probes.join(table.withColumnRenamed("node", "b"), ["segment", "value"])
            .where((F.col("own") < F.col("fingerprint")) & (differ <= max_bits)).select("a", "b"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3, seed: int = 42) -> DataFrame:
    """Every document with its ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included. Equal fingerprints are collapsed before the
    search, so thousands of copies cost one look-up. Texts that are NULL or have
    no words have fingerprint 0 and are linked like any other. Other columns are
    ignored. An empty table gives no rows.
    """
    prints = checkpointed(fingerprints(documents, shingle_words, seed))
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    found = components(close_fingerprints(nodes, max_bits))
    classes = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
