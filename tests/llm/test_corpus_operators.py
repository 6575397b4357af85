"""Operators over whole tables, against plain versions on small rows.

All texts are made up for the tests; some hold marks and odd characters on purpose.
"""

from __future__ import annotations

import math
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

import corpus_pipeline
from postpulse.llm import (
    chat_grammar,
    katz_model,
    order_minhash,
    piece_spans,
    source_mixing,
    term_topk,
)

ODD_TEXTS = [None, "", " ", "\n\t", "a  b ", "▁x ▁", "é😀 ẞ \x00z", "ﬁne  ①② Ａ１ ㍿", "x" * 5000]


def texts(n=60, size=80, seed=1):
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    return [" ".join(pick.choices(words, k=size)) for _ in range(n)]


def documents(spark, rows):
    """Rows of (id, text) with further columns whose names clash with results."""
    return spark.createDataFrame(
        [(i, t, "x", -1) for i, t in rows], "doc_id long, text string, score string, id int")


def test_language_model_equals_a_plain_one(spark):
    pool = texts(40, 30)
    rows = [(i, t) for i, t in enumerate([*pool, pool[0], None, "", "unseen words only", "W1 w1"])]
    got = {r.doc_id: r for r in katz_model.score_documents(
        documents(spark, rows), F.col("doc_id") % 3 != 2,
        plan=katz_model.KatzPlan(block_bytes=2000)).collect()}
    tokens = {i: (t or "").lower().split() + [""] for i, t in rows}
    single, pairs = Counter(), Counter()
    for i, own in tokens.items():
        if i % 3 != 2:
            single.update(own)
            pairs.update(zip(["", *own], own))
    n = sum(single.values())

    def factors(counts):
        few = Counter(counts.values())
        return katz_model.discounts(np.array([0, *(few[c] for c in range(1, 7))]), 5)

    one, two = factors(single), factors(pairs)

    def kept(count, by):
        return count * (by[count] if count <= 5 else 1)

    unknown = 1 - sum(kept(c, one) for c in single.values()) / (n + 1)
    alone = defaultdict(lambda: unknown, {w: kept(c, one) / (n + 1) for w, c in single.items()})
    after = defaultdict(dict)
    for (first, second), count in pairs.items():
        after[first][second] = kept(count, two) / (single[first] + 1)
    weight = defaultdict(lambda: 1.0, {
        first: (1 - sum(seen.values())) / (1 - sum(alone[w] for w in seen))
        for first, seen in after.items()})
    for first, seen in after.items():  # probabilities after a word add up to one
        rest = unknown + sum(p for w, p in list(alone.items()) if w in single and w not in seen)
        assert math.isclose(sum(seen.values()) + weight[first] * rest, 1)
    assert set(got) == set(tokens)
    for i, own in tokens.items():
        score = sum(math.log10(after[a].get(b) or weight[a] * alone[b]) if a in after
                    else math.log10(alone[b]) for a, b in zip(["", *own], own))
        base = sum(math.log10((single[w] + 1) / (n + len(single) + 1)) for w in own)
        assert math.isclose(got[i].score, score, rel_tol=1e-6)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-6)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(own), n)
        assert got[i].n_known == sum(w in single for w in own)


def test_pieces_equal_the_library_and_cover_the_text(spark):
    path = piece_spans.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = list(enumerate([*ODD_TEXTS, *texts(5)]))
    encoded = piece_spans.encode_documents(documents(spark, rows), path)
    for row in piece_spans.decode_ids(encoded, path).collect():
        text = rows[row.doc_id][1] or ""
        assert row.ids == library.encode(text) and row.decoded == library.decode(row.ids)
        data = text.encode()
        assert b"".join(data[s:e] for s, e in zip(row.starts, row.ends)) == data


def test_character_map_equals_the_library():
    model = sentencepiece_model_pb2.ModelProto()
    with open(piece_spans.default_model(), "rb") as file:
        model.ParseFromString(file.read())
    rules = sentencepiece_model_pb2.ModelProto()
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True,
        remove_extra_whitespaces=True)
    rules.ParseFromString(normalizer.serialized_model_proto())
    model.normalizer_spec.CopyFrom(rules.normalizer_spec)
    blob = model.SerializeToString()
    encoder, library = piece_spans.SpanEncoder(blob), piece_spans.decoder_of(blob)
    for text in [*ODD_TEXTS[1:], "ｶﾞ é ​ x"]:
        assert encoder.encode(text)[0].tolist() == library.encode(text)


@pytest.mark.parametrize("block_rows", [7, 4096])
def test_top_k_equals_brute_force(spark, block_rows):
    pick = random.Random(3)
    rows = [(i, [pick.randint(-2, 2) for _ in range(4)]) for i in range(60)]
    rows += [(60, None), (61, [1, None, 1, 1]), (62, []), (5, rows[5][1])]
    found = term_topk.top_k(
        spark.createDataFrame(rows, "vec_id long, weights array<long>"), F.col("vec_id") % 10 == 0,
        k=4, block_rows=block_rows, query_rows=3)
    usable = {i: w for i, w in rows if w is not None and None not in w}
    expected = set()
    for query in (i for i in usable if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[query], w)), i)
                        for i, w in usable.items() if i != query)
        expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:4], 1)}
    assert {tuple(row) for row in found.collect()} == expected


def test_near_duplicates_form_classes(spark):
    base = texts(20, 200)
    one_edit = [" ".join(["new", *t.split()[1:]]) for t in base[:5]]
    middle = [t.replace(t.split()[100], "changed", 1) for t in base[:5]]
    half = [" ".join(t.split()[:100] + texts(1, 100, 9)[0].split()) for t in base[5:10]]
    rows = list(enumerate([*base, *one_edit, *middle, *half, base[7], "", "", "short", "short", None]))
    got = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(documents(spark, rows)).collect()}
    expected = {i: i for i, _ in rows}
    expected |= {20 + i: i for i in range(5)} | {25 + i: i for i in range(5)} | {35: 7, 37: 36, 39: 38}
    assert got == expected


def test_ids_do_not_decide_which_documents_are_dropped(spark):
    a, b, c, d, e, f = texts(6, 100)
    rows = [(None, a), (None, b), (7, c), (7, d), (9, e), (8, e), (None, e), (5, f), (5, f)]
    kept = corpus_pipeline.keep_one_of_each(spark, documents(spark, rows), "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(
        [(None, a), (None, b), (7, c), (7, d), (8, e), (5, f)])


def variants(n=160, size=300, edits=4, seed=5):
    """Texts that differ from one base in a few words each."""
    pick = random.Random(seed)
    base = texts(1, size)[0].split()
    found = []
    for number in range(n):
        words = list(base)
        for at in pick.sample(range(size), edits):
            words[at] = f"new{number}x{at}"
        found.append(" ".join(words))
    return found


@pytest.mark.parametrize("block_texts", [30, 1000])
def test_no_similar_candidates_stay_apart(spark, block_texts):
    plan = order_minhash.SketchPlan(block_texts=block_texts)
    family = variants()
    sketches = [order_minhash.sketch_windows(
        order_minhash.window_hashes(t.encode().split(), plan.window), plan) for t in family]
    expected = list(range(len(family)))
    for b in range(len(family)):
        for a in range(b):
            if (sketches[a] == sketches[b]).any() and order_minhash.similar(family[a], family[b], plan):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if label == high else label for label in expected]
    got = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(
        documents(spark, enumerate(family)), plan).collect()}
    assert 1 < len(set(expected)) < len(family)
    assert got == dict(enumerate(expected))


def test_classes_equal_brute_force_over_all_pairs(spark):
    plan = order_minhash.SketchPlan()
    pick = random.Random(9)
    family = [v for seed in range(6) for v in variants(12, 120, pick.randint(1, 3), seed)]
    expected = list(range(len(family)))
    for b in range(len(family)):
        for a in range(b):
            if order_minhash.similar(family[a], family[b], plan):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if label == high else label for label in expected]
    got = order_minhash.near_duplicates(documents(spark, enumerate(family)), plan).collect()
    assert 6 <= len(set(expected)) < 40
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(expected))


def test_long_texts_in_another_order_are_ruled_out_fast():
    words = [f"w{i}" for i in range(100_000)]
    moved = [*words[50_000:], *words[:50_000]]
    assert order_minhash.most_in_order(words, moved, 5) == 49_996
    began = time.monotonic()
    assert not order_minhash.similar(" ".join(words), " ".join(moved), order_minhash.SketchPlan())
    assert time.monotonic() - began < 10


def test_alignment_counts_shared_windows():
    a, b = list("abcdefghijklmnop"), list("abcdefghXjklmnop")
    assert order_minhash.aligned_windows(a, a, 5, 0) == 12
    assert order_minhash.aligned_windows(a, b, 5, 2) == 4 + 3
    assert order_minhash.aligned_windows(a, b, 5, 1) == 0


def test_chats_read_back_exactly(spark):
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<s>a\n</s>\n<\\s><\\\\/s>"),
            (1, 2, "a%0A\n<s>", ""), (1, 3, "assistant", "b"), (2, 0, None, None), (None, None, "user", "x")]
    formatted = chat_grammar.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    read = {r.conv_id: r for r in formatted.withColumn(
        "turns", chat_grammar.parse_conversation(F.col("formatted"))).collect()}
    for conversation in (1, 2, None):
        assert [tuple(t) for t in read[conversation].turns] == [
            (role or "", text or "") for conv, _, role, text in rows if conv == conversation]
    learned = [read[1].formatted[s:s + n] for s, n in read[1].loss_mask]
    assert learned[1] == "b" and len(learned) == 2


@pytest.mark.parametrize("text", [
    "</s>[INST] ok [/INST]", "a <s> b", "<s>", "</s>", "a</s>", "</s>\n", "x<s>user\ny", "\n</s><s>",
    "<", "</", "</s", "<\\s> <s>", "<\\/s>"])
def test_no_bare_mark_stays_inside_a_text(spark, text):  # made-up turns
    row = chat_grammar.format_conversations(spark.createDataFrame(
        [(1, 0, "user", text), (1, 1, "assistant", text)],
        "conv_id long, turn int, role string, text string")) \
        .withColumn("turns", chat_grammar.parse_conversation(F.col("formatted"))).first()
    assert row.formatted.count("<s>") == row.formatted.count("</s>") == 2
    assert [tuple(turn) for turn in row.turns] == [("user", text), ("assistant", text)]


def test_targets_share_the_excess():
    assert source_mixing.capped_targets([100, 100, 100], [5, 2, 1], 450, 2) == [200, 500 / 3, 250 / 3]
    assert source_mixing.capped_targets([10, 10], [1, 1], 100, 2) == [20, 20]
    assert source_mixing.capped_targets([], [], 0, 2) == []


def test_mix_meets_its_targets(spark):
    rows = [(i, t, ["a", "b", None][i % 3]) for i, t in enumerate(texts(300, 20))]
    rows += [(300, None, "a"), (301, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mixing.mix_sources(docs).collect()
    assert len(mix) == len(rows)
    taken, target = Counter(), {}
    for row in mix:
        assert row.taken <= 2 * row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
    assert all(abs(taken[source] - target[source]) <= 20 for source in target)
    assert source_mixing.draw_mix(docs).where("source = 'a'").count() >= taken["a"] / 20


@pytest.mark.parametrize("operator", [
    lambda docs: order_minhash.near_duplicates(docs),
    lambda docs: source_mixing.mix_sources(docs.withColumn("source", F.lit("a"))),
    lambda docs: katz_model.score_documents(docs, F.lit(True)),
    lambda docs: piece_spans.encode_documents(docs, piece_spans.default_model()),
])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, [(1, "a")]).where("doc_id = 2")).count() == 0
