"""Near-duplicate lines against a comparison of all pairs, on made-up lines that share long passages."""

from __future__ import annotations

import random

import numpy as np

from remitledger.llm import lines

LETTERS = "abcdefghijklmnopqrstuvwxyz "


def made_up_lines() -> list[str]:
    dice = random.Random(5)

    def some(n: int) -> str:
        return "".join(dice.choices(LETTERS, k=n)).strip() or "x"

    passage = some(120)
    own = [some(60) for _ in range(150)]
    out = [passage + line for line in own]                                  # alike only in their first two thirds
    out += [passage + line[:-1] + "!" for line in own[::3]]                 # and a variant of every third
    out += [some(dice.randint(1, 90)) for _ in range(200)]
    out += [line[:len(line) // 2] + "é" + line[len(line) // 2 + 1:] for line in out[-60:] if len(line) > 85]
    out += ["", " ", "a", "ab", "ab", out[0], out[0] * 30]
    dice.shuffle(out)
    return out


def stay(all_lines: list[str]) -> set[int]:
    """The first line of each group, and lines without a word."""
    runs = [{line[i:i + 7] for i in range(max(1, len(line) - 6))} for line in all_lines]
    group = list(range(len(all_lines)))
    for i in range(len(all_lines)):
        for j in range(i):
            both = len(runs[i] & runs[j])
            if all_lines[i].strip() and all_lines[j].strip() and both >= 0.8 * (len(runs[i]) + len(runs[j]) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i for i, line in enumerate(all_lines) if group[i] == i or not line.strip()}


def test_lines_that_stay(spark):
    made_up = made_up_lines()
    documents = spark.createDataFrame([(k, "\n".join(made_up[k * 10:k * 10 + 10])) for k in range(-(-len(made_up) // 10))], "doc_id bigint, text string")
    kept = [line for r in sorted(lines.unique_lines(documents).collect()) for line in r.text.split("\n") if line.strip()]
    expected = [made_up[i] for i in sorted(stay(made_up)) if made_up[i].strip()]
    assert kept == expected


def test_maps_rule_out_lines_that_share_a_passage():
    """Of long lines that are three quarters alike, hardly any pair is left to compare in full."""
    dice = random.Random(3)
    passage = "".join(dice.choices(LETTERS, k=430))
    sets = lines.run_sets([passage + "".join(dice.choices(LETTERS, k=70)) for _ in range(60)], 7)
    maps = np.array([lines.run_map(own) for own in sets], "i8")
    left = 0
    for i in range(60):
        for j in range(i):
            assert len(np.intersect1d(sets[i], sets[j])) < 0.8 * len(np.union1d(sets[i], sets[j]))
            left += np.bitwise_count((maps[i] ^ maps[j]).view("u8")).sum() * 1.8 <= (len(sets[i]) + len(sets[j])) * 0.2
    assert left < 60
