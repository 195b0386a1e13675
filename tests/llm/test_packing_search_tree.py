"""Packing, ranked search and the prefix tree against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm.packing import Cutter, Schedule, build_sequences, pack_documents
from tidewater.llm.prefix_tree import prefix_tree
from tidewater.llm.search import search_documents

DOCS = "doc_id long, source string, text string, ids string, queue int, score string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: null and empty texts, repeated rows, a very long text, one large source, clashing columns."""
    rows = [(i, f"s{i % 3}" if i % 2 else "big", f"Tide {i} and salt, tide {i % 7}! " * (i % 11), "x", 1, "y") for i in range(60)]
    rows += [(60, None, None, "x", 1, "y"), (61, "s1", "", "x", 1, "y"), (62, "s2", "é wide  river\n" * 4000, "x", 1, "y"),
             (5, "s2", "again", "x", 1, "y"), (5, "s2", "again", "x", 1, "y"), (None, "s0", "no id, salt", "x", 1, "y")]
    return spark.createDataFrame(rows, DOCS).repartition(5, "doc_id")


def test_every_token_is_packed_once(spark, docs, scratch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(docs, scratch, sequence_tokens=64, window_tokens=2048).cache()
    expected = Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1])) for r in docs.collect())
    sequences = defaultdict(list)
    for p in pieces.collect():
        sequences[p.sequence_id].append(p)
    assert sorted(sequences) == list(range(len(sequences)))
    sizes = []
    for number, parts in sorted(sequences.items()):
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *[p.length for p in parts]])[:-1].tolist()
        sizes.append(sum(p.length for p in parts))
    full = sum(map(lambda e: len(e[0][1]) * e[1], expected.items())) // 64
    assert sizes[:full] == [64] * full and all(s & (s - 1) == 0 for s in sizes)
    # Whole documents again, from their pieces; equal rows are told apart by their count only.
    got = defaultdict(list)
    for p in pieces.collect():
        got[p.doc_id, p.doc_tokens].append((p.start, np.frombuffer(p.token_ids, "<u4").tolist()))
    for (doc, tokens), n in expected.items():
        parts = sorted(got[doc, len(tokens)])
        ids = [i for start, part in parts for i in part]
        assert len(ids) == n * len(tokens) and (n > 1 or tuple(ids) == tokens)
    whole = build_sequences(pieces).collect()
    assert sum(len(r.token_ids) // 4 for r in whole) == sum(sizes) and {r.n_tokens for r in whole} == set(sizes)


@pytest.mark.parametrize("weights", [[9000.0, 500.0, 30.0, 40000.0], [1.0, 1.0, 5.0, 2.0]])
def test_windows_keep_the_target_proportions(weights):
    sizes, window, unit = [9000, 500, 30, 40000], 1000, 50
    schedule, places, before = Schedule(sizes, weights, window, unit), [], np.zeros(4)
    for queue, size in enumerate(sizes):
        for at in range(0, size, 70):
            places += [p for _, start, n in schedule.places(queue, at, min(70, size - at)) for p in range(start, start + n)]
    assert sorted(places) == list(range(sum(sizes)))
    for n in range(1, -(-sum(sizes) // window)):
        # The level at which all queues together have handed over n windows, by bisection.
        low, high = 0.0, max(size / weight for size, weight in zip(sizes, weights))
        for _ in range(80):
            level = (low + high) / 2
            shares = [min(size, weight * level) for size, weight in zip(sizes, weights)]
            low, high = (level, high) if sum(shares) < n * window else (low, level)
        now = schedule.served(n)
        assert (now >= before).all() and (np.abs(now - shares) <= unit / 2 + 1e-6).all()
        before = now
    assert [c[2] for c in Cutter(64 + 13, 64).cut(0, 77)] == [64, 8, 4, 1]


def ranked(docs, items, k=10):
    """The best documents by the scoring formula, every document with every question."""
    words = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(i, Counter(words.findall((t or "").lower()))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    number, total = len(counted), sum(n for *_, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scores = [(-sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * n * number // total)))
                        for t in set(words.findall((text or "").lower())) if t in c), i is not None, i or 0) for i, c, n in counted]
        out += [(item, rank, i if filled else None, -s) for rank, (s, filled, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return out


@pytest.mark.parametrize("block_docs", [7, 1000])
def test_search_equals_scoring_everything(spark, docs, block_docs):
    items = [(1, "Tide and salt"), (2, "wide RIVER é 3"), (3, None), (4, "..."), (5, "nowhere"), (6, "tide 6 again no id")]
    found = search_documents(docs, spark.createDataFrame(items, "item_id long, text string"), block_docs=block_docs, pass_bytes=20)
    assert sorted(map(tuple, found.collect())) == sorted(ranked([(r.doc_id, r.text) for r in docs.collect()], items), key=lambda r: r[:2])


def tree_of(rows):
    """Every node with its figures, from lists of turns."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    nodes = defaultdict(list)
    for conv, own in turns.items():
        for depth in range(len(own) + 1):
            nodes[tuple(own[:depth])].append(conv)
    out, leaves, saved = [], {}, {}
    for node in sorted(nodes, key=len, reverse=True):
        children = [n for n in nodes if n and n[:-1] == node]
        leaves[node] = sum(leaves[n] for n in children) or 1
        saved[node] = sum(saved[n] for n in children) + ((len(nodes[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(nodes[node]) if len(turns[c]) == len(node))
        out.append((min(nodes[node]), len(node), min(nodes[node[:-1]]) if node else None, len(nodes[node]), len(children),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("stretches, rows_each", [(None, 100_000), (9, 3), (1, 1)])
def test_tree_equals_counting_every_beginning(spark, stretches, rows_each):
    # Made-up chats: shared beginnings, a hot first turn, copies, a long one, nulls.
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", "hello" if t == 0 and c % 3 else f"text {c % 4 if t < 3 else c % 9}")
            for c in range(40) for t in range(c % 6 + 1)]
    rows += [(50, t, "user", "on and on") for t in range(60)] + [(51, t, "user", "on and on") for t in range(58)]
    rows += [(52, None, None, None), (52, 3, "user", None), (53, None, "", "")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, path string")
    assert sorted(map(tuple, prefix_tree(table, None, stretches, rows_each).collect()), key=str) == tree_of(rows)


def test_conversations_without_turns_and_empty_tables(spark, docs, scratch):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_tree(turns).count() == 0
    members = spark.createDataFrame([(7,), (4,)], "conv_id long")
    root = prefix_tree(turns, members).collect()
    assert [tuple(r) for r in root] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,7").hexdigest())]
    nothing, questions = docs.limit(0), spark.createDataFrame([(1, "tide")], "item_id long, text string")
    assert pack_documents(nothing, scratch).count() == 0
    assert search_documents(nothing, questions).count() == 0
    assert search_documents(docs, questions.limit(0)).count() == 0
