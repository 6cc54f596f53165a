"""Language identification: sums over all segmentations, and accuracy on held-out texts."""

from __future__ import annotations

import os

import numpy as np
import pytest

from remitledger.llm import language
from remitledger.llm.queries import languages


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_sum_over_segmentations(model_file):
    pieces = language.vocabulary(model_file)
    number = {name: k + 1 for k, name in enumerate(pieces.names)}
    chances = np.random.default_rng(1).random((pieces.count, 2)) / 100

    def plain(word: str) -> np.ndarray:
        sums = [np.ones(2, np.longdouble)]
        for j in range(1, len(word) + 1):
            sums.append(sum(sums[i] * chances[number.get(word[i:j], 0)] for i in range(j) if word[i:j] in number or i == j - 1))
        return np.log(sums[-1]).astype("f8")

    assert max(map(len, number)) > 8
    for word in ("▁international", "▁a", "▁дом", "▁ſtraße", "▁" + "donaudampfschifffahrt" * 20):
        assert np.allclose(np.log(language.Lattice([word, word], pieces).forward(chances)[-1]).astype("f8"), plain(word), rtol=1e-12)


def test_held_out_texts_and_odd_ones(spark, small_dir, model_file):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    held_out = [r for r in languages(spark, small_dir).collect() if r.held_out and truth[r.doc_id]]
    assert len(held_out) > 20 and np.mean([r.lang_pred == truth[r.doc_id] for r in held_out]) > 0.95
    # Made-up texts.
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 !?", "de"), (5, "", None), (6, "y" * 2000, None)]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    found = {r.doc_id: r for r in language.identify(table, *language.piece_chances(table, model_file), model_file).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["en", "de", "und", "und", "und"] and 0 < found[6].score <= 1
    none = table.limit(0)
    assert language.identify(none, *language.piece_chances(none, model_file), model_file).isEmpty()
