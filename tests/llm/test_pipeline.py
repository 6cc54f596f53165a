"""The corpus pipeline from raw documents to packed sequences, with odd rows and a clashing column."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline


def test_all_stages(spark, small_dir, tmp_path):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame([(10**6, None), (10**6 + 1, ""), (10**6 + 2, "word" + " " * 1_000_000 + "word")], "doc_id bigint, text string")
    documents.unionByName(odd, allowMissingColumns=True).withColumn("_id", F.lit("x")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{small_dir}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert os.environ["TOKENIZER_DIR"] and {r.doc_id for r in packed} <= {r.doc_id for r in documents.collect()} | set(range(10**6, 10**6 + 3))
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= 1.1 * sum(r.length for r in packed) / 1024 + 1
