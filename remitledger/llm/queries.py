"""The operators applied to a folder of corpus tables, one function each."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitledger.llm import language, licenses, lines, merkle, mixing, neighbours, packing, quality, simhash, substrings, toxicity, urls, whitening
from remitledger.llm.tables import corpus_table


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash over three-word shingles and its group of near copies (3 bits or fewer apart)."""
    return simhash.near_duplicates(corpus_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words, those removed as repeats of 20 words or more, and a digest of the rest."""
    kept = substrings.without_repeats(corpus_table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and licence-like lines of each document."""
    scanned = licenses.license_scan(corpus_table(spark, folder, "documents"))
    starts = F.transform("places", lambda p: p["start"])
    return scanned.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, next to its source's size and target."""
    sizes, pieces = mixing.mix(corpus_table(spark, folder, "documents"))
    taken = pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 1024."""
    packed = packing.packed_documents(corpus_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packed.withColumn("length", F.col("length").cast("long"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbol and repetition counts of each document, and whether it is kept."""
    judged = quality.quality_verdicts(corpus_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "n_span_words", "longest_repeat")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = corpus_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them and held out for the rest."""
    documents, model = corpus_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(documents, *language.piece_chances(documents.where(~held_out), model), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labelled ones."""
    documents, labels = (corpus_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    score = toxicity.scorer(*toxicity.learn(documents, labels.where(~held_out)))
    scored = documents.select("doc_id", score("text").alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the lines that nearly equal no earlier line."""
    return lines.unique_lines(corpus_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the eight leading principal components, scaled to unit variance."""
    return whitening.whitened(corpus_table(spark, folder, "embeddings"), components=8)


URL_RULES = [
    urls.Rule("com", "/", "allow"),
    urls.Rule("example.com", "/en/", "block"),
    urls.Rule("www.example.com", "/en/", "allow"),
    urls.Rule("net", "/es/", "block"),
    urls.Rule("net", "/fr/", "block"),
]


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rules or else by its words."""
    return urls.url_verdicts(corpus_table(spark, folder, "pages"), URL_RULES)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as a Merkle tree, checked against a copy in which a third of the texts is lower-cased."""
    documents = corpus_table(spark, folder, "documents")
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    received = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = documents.select("doc_id", "lang", merkle.leaf_digest(*fields, F.col("text")).alias("leaf"),
                              merkle.leaf_digest(*fields, received).alias("presented"))
    return merkle.proofs(leaves).withColumnRenamed("proof", "proof_sha256")
