"""Fingerprint links, hard negatives and phrases, against plain versions on small rows.

All texts, vectors and labels are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postpulse.llm import fingerprint_trees, hard_negatives, phrase_counts

ODD_TEXTS = [None, "", " ", "\n\t", "one", "Two words", "é😀 ẞ z", "x " * 4000]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or \
        ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values, near):
    """The smallest position that each value reaches over links."""
    labels = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if labels[j] < labels[i] and near(a, b):
                    labels[i], changed = labels[j], True
    return labels


def test_fingerprints_and_components_equal_brute_force(spark):
    pick = random.Random(5)
    words = [f"W{i}" for i in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = pick.choices(words, k=300)
        for _ in range(8):
            changed = list(base)
            for _ in range(pick.randint(0, 4)):
                changed[pick.randrange(300)] = pick.choice(words)
            texts.append(" ".join(changed))
    rows = [(i, t, "x", -1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1] + [(None, "one", "x", -1)],
                                 "doc_id long, text string, fingerprint string, id int")
    got = fingerprint_trees.linked_fingerprints(docs).collect()
    assert len(got) == len(rows) + 2
    prints = [plain_fingerprint(t) for t in texts]
    labels = components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert 12 <= len(set(labels)) < len(set(prints))
    expected = {(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, labels))}
    assert set(map(tuple, got)) == expected | {(None, f"{prints[4]:016x}", 4)}


@pytest.mark.parametrize("block", [5, 2048])
def test_close_fingerprints_link_whatever_the_size_of_a_shard(spark, block):
    pick = random.Random(6)
    centre = pick.getrandbits(64)
    values = {centre} | {pick.getrandbits(64) for _ in range(20)}
    for _ in range(60):  # up to six bits away from the centre, often linked over others
        values.add(centre ^ sum(1 << bit for bit in pick.sample(range(64), pick.randint(1, 6))))
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    marks = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    plan = fingerprint_trees.FingerprintPlan(block=block)
    links = {(r.src, r.dst) for r in fingerprint_trees.links_of_shards(marks, plan).collect()}
    mask = (1 << 64) - 1
    expected = components(values, lambda a, b: ((a ^ b) & mask).bit_count() <= 3)
    assert components(values, lambda a, b: (a, b) in links or (b, a) in links) == expected


def test_tree_search_finds_all_within_the_radius():
    values = np.random.default_rng(1).integers(0, 1 << 12, 300).astype(np.uint64)
    values = np.unique(values)
    for search in values[:20]:
        labels = fingerprint_trees.link_near(values, np.array([search]), 2)
        near = np.bitwise_count(values ^ search) <= 2
        assert ((labels[:-1] == labels[-1]) == near).all()


def plain_negatives(rows, anchors, plan):
    score = {(a, b): sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
             for a in anchors for b in rows}

    def first(anchor, allowed, k):
        return sorted((b for b in rows if b != anchor and allowed(b)),
                      key=lambda b: (-score[anchor, b], b))[:k]

    return {(a, p, rank, n, score[a, p], score[a, n]) for a in anchors
            for p in first(a, lambda b: rows[b][0] == rows[a][0], plan.positives)
            for rank, n in enumerate(first(a, lambda b: rows[b][0] != rows[a][0] and (
                plan.low * score[a, p] <= 100 * score[a, b] <= plan.high * score[a, p]),
                plan.negatives), 1)}


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 50, "anchor_rows": 4, "leaf_rows": 3,
                                        "split_points": 3}])
def test_hard_negatives_equal_brute_force(spark, sizes):
    pick = random.Random(7)
    plan = hard_negatives.MiningPlan(positives=3, negatives=4, **sizes)
    centres = [[pick.randint(-9, 9) for _ in range(6)] for _ in range(5)]
    rows = {i: (pick.randrange(3), [x + pick.randint(-3, 3) for x in pick.choice(centres)])
            for i in range(150)}
    rows |= {i: (i % 3, [4, 4, 4, 4, 4, 4]) for i in range(150, 200)}  # equal vectors tie
    rows |= {200: (9, [1, 2, 3, 4, 5, 6]), 201: (1, [5, 5]), 202: (2, [])}
    odd = [(300, None, [1, 2]), (301, 1, None), (302, 1, [1, None]), (None, 1, [1, 1]),
           (0, *rows[0])]
    table = spark.createDataFrame([(i, *row, "x") for i, row in rows.items()]
                                  + [(*row, "x") for row in odd],
                                  "vec_id long, label int, weights array<long>, score string")
    got = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0, plan)
    expected = plain_negatives(rows, [i for i in rows if i % 10 == 0], plan)
    assert len(expected) > 100
    assert got.count() == len(expected) and set(map(tuple, got.collect())) == expected


def test_trees_leave_out_what_is_too_far():
    rng = np.random.default_rng(2)
    centres = rng.integers(-200, 200, (20, 8)).astype(float)
    vectors = np.repeat(centres, 100, 0) + rng.integers(-3, 4, (2000, 8))
    plan = hard_negatives.MiningPlan(leaf_rows=50)
    labels = np.arange(2000) % 7
    search = hard_negatives.Search(
        np.arange(2000), labels, vectors, (np.array([5]), labels[5:6], vectors[5:6]),
        (np.array([0]), np.array([-np.inf]), np.array([np.inf])), 5, True, plan)
    search.visit(hard_negatives.grow_tree(vectors, np.arange(2000), plan), np.array([0]))
    own = np.flatnonzero((labels == labels[5]) & (np.arange(2000) != 5))
    scores = vectors[own] @ vectors[5]
    assert search.best_rows[0].tolist() == own[np.lexsort((own, -scores))][:5].tolist()
    assert search.scored < 1000


def plain_phrases(rows, plan):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + size])) for size in range(1, plan.longest + 1)
                          for i in range(len(words) - size + 1))
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= plan.fewest}
    result = []
    for (lang, words), a in found.items():
        if any(len(other) > len(words) and own == lang and 100 * b >= plan.absorbed * a
               and f" {' '.join(words)} " in f" {' '.join(other)} "
               for (own, other), b in found.items()):
            continue
        n = totals[lang]
        score, _, left, right = min(
            (1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k,
             counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
        result.append((lang, -score, -a, " ".join(words).encode(), left, right, n))
    ranked, ranks = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(result):
        ranks[lang] += 1
        if ranks[lang] <= plan.kept:
            ranked.append((lang, ranks[lang], phrase.decode(), -a, left, right, n, -score))
    return ranked


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 500, "bucket_words": 200,
                                        "sent_phrases": 40}])
def test_phrases_equal_brute_force(spark, sizes):
    pick = random.Random(8)
    plan = phrase_counts.PhrasePlan(fewest=4, kept=60, **sizes)
    words = ["New", "york", "CITY", "is", "a", "big", "place", "é", "a", "a"]
    rows = [("".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t ", ", ", "\n", ".x "])
                     for _ in range(pick.randint(0, 60))), pick.choice(["en", "de", None]))
            for _ in range(60)]
    rows += [(None, "en"), ("", None), (" \n", "fr"), ("new york city hall " * 50, "en")]
    table = spark.createDataFrame([(*row, -1) for row in rows], "text string, lang string, n int")
    got = sorted(map(tuple, phrase_counts.collocations(table, plan).collect()))
    assert got == plain_phrases(rows, plan) and len(got) > 80


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(3)
    keys = np.minimum(rng.zipf(1.3, 20_000), 5000).astype(np.uint32)
    summary = phrase_counts.Summary(20_000 // 100 + 1)
    for some in np.array_split(keys, 30):
        summary.merge(*np.unique(some, return_counts=True))
    found, counts = np.unique(keys, return_counts=True)
    assert 0 < summary.lost < 100 and len(summary.keys) <= 201
    assert set(found[counts >= 100]) <= set(summary.frequent(100))


def test_empty_tables_give_empty_results(spark):
    empty = "doc_id long, text string, lang string, vec_id long, label int, weights array<long>"
    table = spark.createDataFrame([], empty)
    assert fingerprint_trees.linked_fingerprints(table).count() == 0
    assert hard_negatives.mine_negatives(table, F.lit(True)).count() == 0
    assert phrase_counts.collocations(table).count() == 0
