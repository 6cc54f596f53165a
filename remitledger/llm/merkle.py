"""A Merkle manifest of a corpus: one hash tree for each language and one over all of them."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitledger.llm.tables import checkpointed

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK = FANOUT ** BLOCK_LEVELS  # nodes that one task takes up four levels at once
RANGES = 12  # bits: ranges of ids that a directory sums up in one of the next level

NODE = "tree int, pos bigint, size bigint, digest string"
PATH = "tree int, pos bigint, subroot string, path array<string>"


def leaf_digest(*values: Column) -> Column:
    """The digest of one row: each value as its length in bytes, a colon and its text; ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def id_ranks(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Bitmaps of the ids of each language with all that a rank query needs.

    Every 64 neighbouring ids of a language are one bitmap word (``range``,
    ``bits``); words without an id don't exist. Directories hold the number of ids
    in 4,096 words, in 4,096 times as many and so on, until the top one covers all
    ids, so ``before`` (how many ids of the language lie in earlier words) takes
    only windows of at most 4,096 rows. ``tree`` numbers the languages in byte
    order, NULL first, and ``size`` counts their ids. Also returns the number of
    languages (which one task numbers, a row for each) and the largest size.
    """
    ids = rows.where("doc_id is not null")
    low, high = ids.agg(F.min("doc_id"), F.max("doc_id")).first()
    words = ids.groupBy("lang", F.shiftright("doc_id", 6).alias("range")).agg(F.expr("bit_or(shiftleft(1L, cast(doc_id & 63 as int)))").alias("bits"))
    directories, shift = [checkpointed(words.withColumn("n", F.bit_count("bits").cast("long")))], 6
    while low is not None and (high >> shift) - (low >> shift) >= 1 << RANGES:
        directories.append(directories[-1].groupBy("lang", F.shiftright("range", RANGES).alias("range")).agg(F.sum("n").alias("n")))
        shift += RANGES
    by_language = Window.orderBy(F.col("lang").asc_nulls_first())
    languages = checkpointed(directories[-1].groupBy("lang").agg(F.sum("n").alias("size"))
                             .withColumn("tree", F.row_number().over(by_language) - 1))
    count, largest = languages.agg(F.count("*"), F.max("size")).first()

    placed = languages.withColumns({"range": F.lit(0), "before": F.lit(0)})
    for directory in reversed(directories):
        above = placed.select(F.col("lang").alias("_lang"), F.col("range").alias("_range"), F.col("before").alias("_before"), "tree", "size")
        directory = directory.withColumn("_above", F.lit(0) if directory is directories[-1] else F.shiftright("range", RANGES))
        earlier = Window.partitionBy("lang", "_above").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        placed = (directory.withColumn("_inner", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
                  .join(above, F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("_above") == F.col("_range")))
                  .withColumn("before", F.col("_before") + F.col("_inner")).drop("_lang", "_range", "_before", "_above", "_inner"))
    return placed, count, largest or 0


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(block: pa.Table) -> list[list[str]]:
    """The nodes of a block by their slots and the levels above them, as far as the tree or the block goes."""
    slots: list[str] = [""] * (max(pos % BLOCK for pos in block["pos"].to_pylist()) + 1)
    for pos, digest in zip(block["pos"].to_pylist(), block["digest"].to_pylist(), strict=True):
        slots[pos % BLOCK] = min(digest, slots[pos % BLOCK] or digest)
    levels, size = [slots], block["size"][0].as_py()
    while size > 1 and len(levels) <= BLOCK_LEVELS:
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def _siblings(levels: list[list[str]], slot: int) -> Iterator[str]:
    """What stands left and right of a node in its run, then of the run's node, up to the top of the block."""
    for level in levels[:-1]:
        run = slot - slot % FANOUT
        yield "".join(level[run:slot])
        yield "".join(level[slot + 1:run + FANOUT])
        slot //= FANOUT


def _top(block: pa.Table) -> pa.Table:
    """The node above a whole block."""
    row = {"tree": block["tree"][0].as_py(), "pos": block["pos"][0].as_py() // BLOCK,
           "size": -(-block["size"][0].as_py() // BLOCK), "digest": _levels(block)[-1][0]}
    return pa.Table.from_pylist([row], pa.schema([("tree", pa.int32()), ("pos", pa.int64()), ("size", pa.int64()), ("digest", pa.string())]))


def _paths(block: pa.Table, above: pa.Table) -> pa.Table:
    """The path to the root of each node of a block, from the path of the node above it."""
    levels, rest, subroot = _levels(block), above["path"][0].as_py(), above["subroot"][0].as_py()
    pos = block["pos"].to_pylist()
    return pa.table({"tree": block["tree"], "pos": block["pos"], "subroot": pa.array([subroot] * len(pos), pa.string()),
                     "path": pa.array([[*_siblings(levels, p % BLOCK), *rest] for p in pos], pa.list_(pa.string()))})


def _proofs(block: pa.Table, above: pa.Table) -> pa.Table:
    """The proof of each leaf of a block, and the root that follows from the leaf presented for it."""
    levels, rest = _levels(block), above["path"][0].as_py()
    proofs, folded = [], []
    for pos, node in zip(block["pos"].to_pylist(), block["presented"].to_pylist(), strict=True):
        path = [*_siblings(levels, pos % BLOCK), *rest]
        proofs.append(_hash("".join(path)))
        for left, right in zip(path[::2], path[1::2], strict=True):
            node = _hash(left + node + right)
        folded.append(node)
    return pa.table({"doc_id": block["doc_id"], "leaf": block["digest"], "subroot": pa.array([above["subroot"][0].as_py()] * len(folded), pa.string()),
                     "proof": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def _block() -> Column:
    return F.floor(F.col("pos") / BLOCK).alias("block")


def _climb(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The nodes, those above their blocks, and so on, up to one node for each tree."""
    stages = [nodes]
    while len(stages) == 1 or largest > 1:
        stages.append(checkpointed(stages[-1].select("tree", "pos", "size", "digest").groupBy("tree", _block()).applyInArrow(_top, NODE)))
        largest = -(-largest // BLOCK)
    return stages


def _below(nodes: DataFrame, paths: DataFrame, step, schema: str) -> DataFrame:
    return (nodes.groupBy("tree", _block()).cogroup(paths.groupBy("tree", F.col("pos").alias("block"))).applyInArrow(step, schema))


def proofs(leaves: DataFrame) -> DataFrame:
    """The manifest's roots and, for every row, its proof and whether what was presented agrees with it.

    ``leaves`` has ``doc_id``, ``lang``, ``leaf`` (the digest that the manifest
    records) and ``presented`` (the digest of the row as it is now). The leaves of
    a language stand in order of ``doc_id``; eight neighbours at a time are hashed
    into one node until one is left, its subroot, and the subroots likewise give
    the root. Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` (digest of all
    siblings on the way up, left to right), ``folded_root`` (the root that follows
    from ``presented``) and ``verified``.

    A leaf finds its place by a rank query on bitmaps of the ids, so no language is
    sorted as a whole. Blocks of 4,096 neighbouring leaves are keyed by their place
    and climb four levels in one task; a language with most of the corpus is only
    more blocks.

    Equal rows verify alike. Of different rows with one ``doc_id`` and language the
    one with the least digest is in the tree, and the others aren't verified. Rows
    without a ``doc_id`` have no place: they are returned with NULLs and not verified.
    An empty table gives no rows. Texts of any length only count as their digest.
    """
    leaves = leaves.selectExpr("cast(doc_id as bigint) doc_id", "cast(lang as string) lang", "leaf", "presented")
    words, languages, largest = id_ranks(leaves)
    at = words.select(F.col("lang").alias("_lang"), "range", "bits", "before", "tree", "size")
    own = F.expr("bit_count(bits & ~shiftleft(-1L, cast(doc_id & 63 as int)))")
    placed = checkpointed(leaves.join(at, F.col("lang").eqNullSafe(F.col("_lang")) & (F.shiftright("doc_id", 6) == F.col("range")))
                          .select("tree", (F.col("before") + own).alias("pos"), "size", F.col("leaf").alias("digest"), "doc_id", "presented"))
    trees = _climb(placed, largest)
    tops = _climb(trees[-1].select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("pos"), F.lit(languages).cast("long").alias("size"), "digest"), languages)
    root = tops[-1].first()
    paths = tops[-1].select("tree", "pos", F.col("digest").alias("subroot"), F.array().cast("array<string>").alias("path"))
    for nodes in reversed(tops[:-1]):
        paths = _below(nodes, paths, _paths, PATH)
    paths = (paths.select(F.col("pos").cast("int").alias("tree"), F.lit(0).cast("long").alias("pos"), "path")
             .join(trees[-1].select("tree", F.col("digest").alias("subroot")), "tree"))
    for nodes in reversed(trees[1:-1]):
        paths = _below(nodes, paths, _paths, PATH)
    proved = _below(placed, paths, _proofs, "doc_id bigint, leaf string, subroot string, proof string, folded_root string")
    nothing = F.lit(None).cast("string")
    unplaced = leaves.where("doc_id is null").select("doc_id", "leaf", nothing.alias("subroot"), nothing.alias("proof"), nothing.alias("folded_root"))
    known = F.lit(root and root["digest"]).cast("string")
    return (proved.unionByName(unplaced).withColumn("root", known)
            .select("doc_id", "leaf", "subroot", "root", "proof", "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")))
