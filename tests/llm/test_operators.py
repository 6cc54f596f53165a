"""Each operator against a plain version of what it promises, on small rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from remitledger.llm import components, licenses, lines, mixing, neighbours, packing, quality, simhash, substrings, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, node string, key int, n_words string"


def made_up_texts() -> dict[int, str | None]:
    dice = random.Random(3)
    words = [f"w{i}é" for i in range(40)]
    texts = {i: "\n".join(" ".join(dice.choices(words, k=dice.randint(1, 40))) for _ in range(3)) for i in range(1, 30)}
    texts |= {30: None, 31: "", 32: " \n\t ", 33: "one", 34: "a b " * 3000, 35: texts[1], 36: texts[2] + " more", 37: "x\n" + texts[3],
              38: "Under The MIT  License.", 39: "Licensed under the Apache License, Version 2.0.", 40: "a  b   c #$\n\na  b   c #$"}
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Columns beyond those of a document have names that operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else "en", [None, "a", "b"][i % 3], None, "x", i, "y") for i, t in texts.items()], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("at_once", [10, 100_000])
def test_components_of_a_long_chain(spark, monkeypatch, at_once):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", at_once)
    links = [(i + 1, i) for i in range(1, 60)] + [(100, 101), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {101: 100}


def test_fingerprints_and_groups(documents, texts):
    def plain(text):
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints, group = {i: plain(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_repeated_passages_go(documents, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        words = words_of(text)
        stay = [True] * len(words)
        for k in range(len(words) - 19):
            run = tuple(words[k:k + 20])
            if run in seen:
                stay[k:k + 20] = [False] * 20
            seen.add(run)
        want[i] = (len(words), stay.count(False), " ".join(w for w, s in zip(words, stay, strict=True) if s))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substrings.without_repeats(documents).collect()} == want


def test_first_of_similar_lines_stays(documents, texts):
    got = {r.doc_id: r for r in lines.unique_lines(documents).collect()}
    assert got[30].text is None and got[32].text == texts[32]
    assert got[35].text == "" and got[35].n_removed == 3
    assert got[37].text == "x" and got[1].text == texts[1]
    assert got[40].n_removed == 1 and got[5].node == "x" and got[5].key == 5


def test_license_labels(documents):
    got = {r.doc_id: ([tuple(p) for p in r.places], r.labels) for r in licenses.license_scan(documents).collect()}
    assert got[38] == ([(0, "mit")], ["mit"])
    assert got[39] == ([(3, "apache-2")], ["apache-2"])
    assert got[30] == got[33] == ([], [])


def test_a_licence_that_is_only_mentioned_is_no_notice(spark):
    table = spark.createDataFrame([(1, "For details see the MIT License"), (2, "Free under the MIT License")], "doc_id bigint, text string")
    got = {r.doc_id: ([tuple(p) for p in r.places], r.labels, r.score) for r in licenses.license_scan(table).collect()}
    assert got == {1: ([], [], 0.0), 2: ([(1, "mit")], ["mit"], 1.0)}


def test_notices_wrapped_over_lines(spark):
    """The last text has the words of a notice, but too far apart."""
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           'of this software and associated documentation files (the "Software"), to deal\nin the Software')
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
           "#\n# the Free Software Foundation, either version 3")
    texts = ["Copyright\n\n" + mit, mit.replace(" ", "\r\n"), gpl, "x\nLicensed under\nCC BY-SA 4.0", "Licensed under" + "\nw" * 9 + "\nCC BY-SA 4.0"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.labels for r in licenses.license_scan(table).collect()} == {0: ["mit"], 1: ["mit"], 2: ["gpl"], 3: ["cc-by-sa"], 4: []}


def test_targets_stop_at_twice_the_size():
    assert mixing.target_words([100, 100, 1000], [5, 2, 1]) == [200, 200, 1400]
    assert mixing.target_words([0, 0], [5, 2]) == [0, 0]


def test_permutations_hit_every_index_once():
    for size in (1, 2, 5, 64, 1000):
        index = np.arange(size)
        assert sorted(mixing.permuted(index, np.full(size, size), np.full(size, 9))) == index.tolist()


def test_mix_meets_targets_and_repeats(documents, texts):
    sizes, pieces = mixing.mix(documents, block_words=8, shard_blocks=64)
    taken = Counter()
    for r in pieces.collect():
        taken[r.doc_id] += r.words
    got, want = defaultdict(int), {}
    for r in sizes.collect():
        assert r.size == len(words_of(texts[r.doc_id])) and taken[r.doc_id] <= 2 * r.size
        got[r.source_size] += taken[r.doc_id]
        want[r.source_size] = r.target
    assert all(abs(got[s] - want[s]) <= 16 for s in want)
    again = Counter()
    for r in mixing.mix(documents, block_words=8, shard_blocks=64)[1].collect():
        again[r.doc_id] += r.words
    assert again == taken


def test_quality_counts(documents, texts):
    for r in quality.quality_verdicts(documents).collect():
        text, words = texts[r.doc_id] or "", words_of(texts[r.doc_id])
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        twice = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        full = [x for x in text.split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(full) - len(set(full)), len(twice))
        if r.doc_id == 34:
            assert r.longest_repeat == 5998 and not r.kept


def test_a_long_passage_said_twice_fails_by_its_share_alone(spark):
    words = [f"w{i}" for i in range(1000)]
    texts = [words[:905] + words[:95], words[:117] + words[:13], words]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: (r.n_span_words, r.longest_repeat, r.base_failed, r.kept) for r in quality.quality_verdicts(table).collect()}
    assert got == {0: (190, 95, False, False), 1: (26, 13, False, True), 2: (0, 0, False, True)}


def test_token_ids_equal_those_of_the_full_tokenizer(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = texts | {50: "one <|endoftext|> two", 51: "<|endoftext|><|endoftext|>\n", 52: "<|endoftext |> it's  12 Ünï\t\n x"}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = defaultdict(list)
    for r in sorted(packing.token_pieces(table, os.path.join(folder, "byte_bpe_50k.tiktoken"), with_ids=True).collect(), key=lambda r: r.piece):
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == {i: [*full.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    assert got[50].count(50256) == 1


def test_packing_leaves_no_gap_and_little_room():
    counts = {1024: 3, 700: 500, 300: 450, 511: 77, 20: 900, 1: 5}
    plan, used, placed = packing.plan_packing(counts, 1024), defaultdict(list), Counter()
    for length, _, count, sequence, offset in plan.rows:
        placed[length] += count
        for k in range(count):
            used[sequence + k].append((offset, length))
    assert placed == counts and len(used) == plan.sequences
    for parts in used.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert plan.sequences <= 1.03 * max(580, sum(a * b for a, b in counts.items()) / 1024)


def test_nearest_vectors(spark):
    dice = np.random.default_rng(1)
    table = {i: dice.standard_normal(16).astype("f4").tolist() for i in range(300)}
    table |= {300: None, 301: [0.0] * 16, 302: [float("nan")] * 16, 303: [None] * 16, 304: table[0], 305: table[0]}
    vectors = spark.createDataFrame(list(table.items()), "vec_id bigint, embedding array<float>")
    got = defaultdict(list)
    for r in sorted(neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5, block_rows=100).collect(), key=lambda r: r.rank):
        got[r.query_id].append(r.vec_id)
    good = {i: np.array(v, "f8") for i, v in table.items() if i < 300 or i > 303}
    hits = [len(set(sorted((j for j in good if j != q), key=lambda j: (-good[j] @ good[q], j))[:5]) & set(got[q])) / 5 for q in range(0, 300, 20)]
    assert len(got) == 15 and np.mean(hits) >= 0.9 and got[0].index(305) == got[0].index(304) + 1


def test_toxicity_is_learned_from_labels(spark):
    """The insults are made up for the test."""
    dice = random.Random(5)
    rows = [(i, " ".join([*dice.choices("abcdefghij", k=30), *(["zorky", "blimfoo"][i % 2:][:1] if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows + [(400, None, None), (401, "", 0)], "doc_id bigint, text string, toxic int")
    score = toxicity.scorer(*toxicity.learn(table, table.select("doc_id", "toxic").where("doc_id % 3 > 0")))
    assert all((r.s >= 0.7) == (r.toxic == 1) for r in table.select("toxic", score("text").alias("s")).collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(none).isEmpty() and substrings.without_repeats(none).isEmpty() and lines.unique_lines(none).isEmpty()
    assert licenses.license_scan(none).isEmpty() and quality.quality_verdicts(none).isEmpty()
    assert mixing.mix(none)[1].isEmpty()


def test_run_maps_never_differ_in_more_bits_than_runs():
    base = "The quick brown fox jumps over the lazy dog. " * 3
    for a, b in [(base, base.replace("fox", "cat")), ("", "x"), ("ab", "ab"), (base, base[20:] + "Ünï"), ("a" * 500, "a" * 7)]:
        own, other = (np.array(lines.run_map(x), "i8").view("u1") for x in lines.run_sets([a, b], 7))
        apart = len({a[i:i + 7] for i in range(max(1, len(a) - 6))} ^ {b[i:i + 7] for i in range(max(1, len(b) - 6))})
        assert np.unpackbits(own ^ other).sum() <= apart


def test_label_model_overrules_wrong_labels():
    """A tenth of the labels is wrong: most of these are corrected, and few right ones change."""
    dice = np.random.default_rng(5)
    toxic, wrong = dice.random(3000) < 0.15, dice.random(3000) < 0.1
    votes = np.where(toxic[:, None], dice.random((3000, 30)) < 0.15, dice.random((3000, 30)) < 0.001)
    found = toxicity.label_model(np.hstack([votes, votes[:, :10]]), toxic ^ wrong) > 0.5
    assert (found == toxic)[wrong].mean() > 0.9 and (found == toxic)[~wrong].mean() > 0.95


def test_nearest_vectors_of_differing_length(spark):
    """The longest vectors have the largest inner products; at least nine in ten of the nearest are found."""
    dice = np.random.default_rng(3)
    vectors = dice.standard_normal((6000, 32)) * np.exp(dice.standard_normal((6000, 1)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, table.where("vec_id % 50 = 0")).collect()}
    scores = vectors[::50] @ vectors.T
    scores[np.arange(120), np.arange(120) * 50] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([(50 * q, v) in found for q, row in enumerate(best.tolist()) for v in row]) >= 0.9
