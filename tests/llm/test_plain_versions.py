"""Similarity groups, packing plans, secrets and model probabilities against plain versions, on made-up rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cinestar.llm.jaccard_join import similar_groups
from cinestar.llm.packing import plan_best_fit
from cinestar.llm.pitman_yor import score_texts


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_are_those_of_all_pairs(spark, words, percent):
    rng = random.Random(percent)
    texts = [None, "", " \n", "One two", "one  TWO", "one"]
    for base in range(25):
        first = [f"w{rng.randrange(60)}" for _ in range(rng.choice((4, 12, 40, 90)))]
        for _ in range(6):
            text = list(first)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = f"v{rng.randrange(9)}"
            texts.append(" ".join(text + ["end"] * rng.randrange(2)))
    rows = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, component int")

    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    expected = Counter(frozenset(k for k in range(len(texts)) if group[k] == g and sets[k]) for g in set(group))

    members = defaultdict(set)
    for row in similar_groups(rows, words, percent).collect():
        assert row["n_shingles"] == len(sets[row["doc_id"]])
        assert (row["component"] is None) == (not sets[row["doc_id"]])
        if row["component"] is not None:
            members[row["component"]].add(row["doc_id"])
    assert Counter(map(frozenset, members.values())) == Counter(g for g in expected if g)


def test_plan_puts_every_piece_where_best_fit_does():
    rng = random.Random(2)
    for _ in range(200):
        size = rng.choice((7, 50, 4096))
        counts = Counter(rng.randint(1, size) for _ in range(rng.randrange(120)))
        rooms: list[int] = []
        for length in sorted(counts.elements(), reverse=True):
            fitting = [k for k, room in enumerate(rooms) if room >= length]
            if fitting:
                rooms[min(fitting, key=rooms.__getitem__)] -= length
            else:
                rooms.append(size - length)
        filled: dict[int, list[tuple[int, int]]] = defaultdict(list)
        plan = plan_best_fit(dict(counts), size).tolist()
        for length, count in counts.items():
            own = [slot for slot in plan if slot[0] == length]
            for rank in range(count):
                _, start, first, fit, offset = max(slot for slot in own if slot[1] <= rank)
                ahead = rank - start
                filled[first + ahead // fit].append((offset + ahead % fit * length, length))
        for parts in filled.values():
            parts.sort()
            assert all(at == sum(n for _, n in parts[:k]) for k, (at, _) in enumerate(parts))
        assert Counter(size - sum(n for _, n in parts) for parts in filled.values()) == Counter(rooms)


@pytest.mark.parametrize("share", [0.2, 0.9])
def test_probabilities_add_up_to_one(spark, share):
    held_out = (k for k in range(10_000) if zlib.crc32(str(k).encode()) % 7 == 2)
    training = (k for k in range(10_000) if zlib.crc32(str(k).encode()) % 7 != 2)
    words = [f"w{k}" for k in range(20)]
    rng = random.Random(11)
    # "often" makes up more than a fifth of all tokens; the others are rare contexts.
    rows = [(next(training), " ".join(x for w in rng.choices(words, range(1, 21), k=12) for x in ("often", w))) for _ in range(60)]
    rows += [(next(training), " ".join(words))]
    names = ["often", *words, "unseen"]
    asked = ["", *names, *(f"{a} {b}" for a in names for b in names)]
    ids = dict(zip(asked, held_out))
    docs = spark.createDataFrame(rows + [(k, t) for t, k in ids.items()], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in score_texts(docs, share=share).collect()}
    p = {text: 10 ** scores[k] for text, k in ids.items()}
    # A word more multiplies a text's probability by a factor of the last two words alone,
    # so the texts of all lengths together are a geometric series of matrices.
    first = np.array([p[a] for a in names])
    more = np.array([[p[f"{a} {b}"] / p[a] for b in names] for a in names])
    assert p[""] + first @ np.linalg.solve(np.eye(len(names)) - more, np.ones(len(names))) == pytest.approx(1, abs=1e-3)


def test_what_follows_a_rare_word_is_learned(spark):
    held_out = [k for k in range(100) if zlib.crc32(str(k).encode()) % 7 == 2]
    training = [k for k in range(1000) if zlib.crc32(str(k).encode()) % 7 != 2]
    rng = random.Random(3)
    rows = [(k, " ".join(f"w{rng.randrange(400)}" for _ in range(60))) for k in training]
    rows += [(k + 5000, "rare pair") for k in range(5000) if zlib.crc32(str(k + 5000).encode()) % 7 != 2][:6]
    rows += [(held_out[0], "w1 rare pair"), (held_out[1], "w1 pair rare")]
    scores = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert scores[held_out[0]] > scores[held_out[1]] + 2
