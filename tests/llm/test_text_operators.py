"""Text operators against plain Python versions, on small made-up documents."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import (
    bpe,
    chat,
    licenses,
    mixing,
    near_duplicates,
    neighbors,
    personal_data,
    quality,
    token_store,
    urls,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_words long"
WORD = re.compile("[^\x20\x09-\x0D]+")

# Made up: nulls, empty and blank texts, repeats, odd white space, a very long word and text.
TEXTS = [None, "", "  \n ", "one", "One TWO", "a b c d e f g h i j", "a b c d e f g h i j", "a b c d e f g h i k",
         "x " * 3000, "y" * 5000, "caf\u00e9 na\u00efve \u00a0 <|endoftext|> \u4e2d\u6587 it's  fine\t\n\n ok.", "line\nline\n\nline\n",
         "Released under the MIT License. Licensed under the Apache License, Version 2.0!", "# * | < > $$$"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id here", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_bpe_equals_the_library_and_decodes_back(docs, nothing, tokenizer):
    encoded = bpe.encode_texts(docs)
    back = {(r.doc_id, r.text): r.token_ids for r in bpe.decode_texts(encoded).collect()}
    for row in docs.collect():
        assert np.frombuffer(back[row.doc_id, row.text or ""], "<u4").tolist() == ids_of(tokenizer, row.text)
    assert encoded.count() == docs.count() and bpe.encode_texts(nothing).count() == 0


def test_bpe_on_random_strings(tokenizer):
    rng = random.Random(1)
    pieces = [" ", "  ", "\n", "a", "aa", "the", "'s", "12", "\u00e9", "\u4e2d", "\x1c", "\x85", "<|endoftext|>", "-", "ING", "tion", "\u0301"]
    _, encoder = bpe._compiled(bpe.tokenizer_source())
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(14)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids_of(tokenizer, text)


def test_token_store_round_trip(spark, docs, nothing, tokenizer, scratch):
    path = token_store.write_token_store(docs, f"{scratch}/store")
    stored = token_store.read_token_store(spark, path).withColumn("crc", F.crc32("token_ids")).collect()
    before = 0
    for row in sorted(stored, key=lambda r: r.start):
        assert row.start == before
        before += row.n_tokens
    expected = Counter((r.doc_id, zlib.crc32(np.array(ids_of(tokenizer, r.text) + [2], "<u4").tobytes()))
                       for r in docs.collect())
    assert Counter((r.doc_id, r.crc) for r in stored) == expected
    assert token_store.read_token_store(spark, token_store.write_token_store(nothing, f"{scratch}/none")).count() == 0


def test_code_lengths_are_short_and_complete():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144])
    assert token_store.code_lengths(counts, 18).tolist() == [11, 11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1]
    limited = token_store.code_lengths(counts, 5)
    assert limited.max() == 5 and (2.0 ** -limited).sum() == 1


def test_licence_phrases_and_spans(docs):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [(p.label, p["first"]) for p in found[12].phrases] == [("mit", 3), ("apache", 8)]
    assert [s.label for s in found[12].spans] == ["mit-statement", "apache-2.0-statement"]
    assert found[0].n_words == 0 and found[0].spans == [] and found[8].n_words == 3000


def test_licence_notice_with_foreign_words_and_a_gap():
    automaton = licenses.TemplateAutomaton(licenses.TEMPLATES, licenses.PHRASES)
    words = licenses.words_of("noise " + licenses.TEMPLATES["bsd-notice"].replace("binary forms", "binary INSERTED forms"))
    spans = automaton.spans(automaton.runs(words)[1], 4, 0.6, 12)
    assert [s[:3] for s in spans] == [("bsd-notice", 1, len(words))]


def test_quality_counts_equal_a_plain_count(docs, nothing):
    judged = quality.judge_documents(quality.measure_documents(docs)).collect()
    assert len(judged) == docs.count()
    for row in judged:
        text = row.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        m = row.measures
        assert (m.n_words, m.word_chars, m.n_repeat_words, m.n_dup_lines, m.n_symbols) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert row.verdict.base_failed == (len(words) < 50 or len(repeated) > 0.5 * len(words))
    assert quality.keep_good_documents(nothing).count() == 0
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r.doc_id for r in judged if r.verdict.kept)


def test_soft_limits_move_with_the_source(spark):
    # Made-up documents of 60 different words, six to a line.
    words = [f"word{i}" for i in range(60)]
    lines = [" ".join(words[i:i + 6]) for i in range(0, 60, 6)]
    texts = {"plain": lines, "junk": [*lines, "#" * 24], "some symbols": [*lines, "#" * 9],
             "repeated lines": [*lines, *["so", "it", "goes"] * 3]}
    rows = [(f"{source} {name}", source, "\n".join(text)) for source in ("good", "poor") for name, text in texts.items()]
    rows += [(f"more {i}", "good", "\n".join(lines)) for i in range(60)] + [(f"less {i}", "poor", "short") for i in range(60)]
    kept = quality.keep_good_documents(spark.createDataFrame(rows, "doc_id string, source string, text string"))
    assert {r.doc_id for r in kept.collect() if not r.doc_id.startswith("more")} == {
        "good plain", "good some symbols", "good repeated lines", "poor plain"}


def test_mix_meets_its_targets(spark, nothing):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', 1 + cast(id % 9 as int))").alias("text"),
        F.when(F.col("id") < 2000, "big").when(F.col("id") < 5900, "c").when(F.col("id") < 5950, "d").alias("source"))
    sized = mixing.size_documents(docs)
    mixed = mixing.apply_mix(sized, mixing.plan_mix(sized.select("sized.*")))
    rows = mixed.groupBy("source").agg(
        F.first("mix.target").alias("target"), F.sum(F.col("sized.size") * F.col("mix.takes")).alias("taken"),
        F.sum("sized.size").alias("size"), F.max("mix.takes").alias("most")).collect()
    total = sum(r["size"] for r in rows)
    assert abs(sum(r.target for r in rows) - total) < 1e-6 * total
    for r in rows:
        assert abs(r.taken - r.target) <= 9 and r.target <= 3 * r["size"] + 1e-9 and r.most <= 3
    taken = {r.doc_id: r["count"] for r in mixing.mix_documents(docs).groupBy("doc_id").count().collect()}
    assert taken == {r.doc_id: r.mix.takes for r in mixed.collect() if r.mix.takes}
    assert mixing.mix_documents(nothing).count() == 0


def test_near_duplicates_of_odd_documents(docs, nothing):
    found = {(r.doc_id, r.n_shingles): r.component_id for r in near_duplicates.find_near_duplicates(docs, words=2).collect()}
    # Documents 5 to 7 share eight of ten word pairs at least; documents without words stay alone.
    assert [found[i, 9] for i in (5, 6, 7)] == [5, 5, 5]
    assert found[0, 0] == 0 and found[1, 0] == 1 and found[2, 0] == 2 and found[None, 2] is None
    assert near_duplicates.drop_near_duplicates(nothing).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Made up: ids that repeat with equal and with other texts, and rows without id.
    long, other, third = ("".join(f"{w}{i} " for i in range(40)) for w in "abc")
    rows = [(1, long), (1, long), (1, other), (2, other + "more"), (None, third), (None, third), (None, long), (3, None), (4, "")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text.split()[0] for r in kept if r.text) == ["a0", "b0", "c0"]
    assert {r.doc_id for r in kept if not r.text} == {3, 4}
    assert (2, other + "more") in kept


def test_neighbours_in_full_cells_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)) * rng.uniform(0.5, 2, (300, 1))
    vectors[7] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0]), (904, [None] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbors.nearest_neighbors(table, F.col("vec_id") % 20 == 0, k=5, coverage=1.0).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 20):
        score = vectors @ vectors[q]
        expected += [(q, i) for i in sorted((i for i in range(300) if i != q), key=lambda i: (-round(score[i], 12), i))[:5]]
    assert [(r.query_id, r.vec_id) for r in found] == expected
    assert neighbors.nearest_neighbors(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_among_close_copies_and_repeated_ids(spark):
    # Made-up vectors: half of them stand in groups of ten close copies, one is stored 31 times.
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(8000, 24))
    vectors[4000:] = np.repeat(vectors[4000:4400], 10, axis=0) + rng.normal(size=(4000, 24)) * 0.02
    vectors[3] *= 2
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist())] * 30
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbors.nearest_neighbors(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    recall = []
    for q in range(0, 8000, 50):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        recall.append(len(found[q] & set(np.argsort(-score)[:20].tolist())) / 20)
    assert {len(f) for f in found.values()} == {20}
    assert np.mean(recall) >= 0.9 and min(recall) >= 0.5


def test_few_vectors_are_all_neighbours(spark):
    rng = np.random.default_rng(6)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(15, 8)))],
                                  "vec_id long, embedding array<double>")
    found = neighbors.nearest_neighbors(table, F.col("vec_id") < 3).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(q, i) for q in range(3) for i in range(15) if i != q}


def test_probes_find_most_neighbours():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(4000, 16))
    hashing = neighbors.CellHash(16, 4, np.linalg.norm(points, axis=1).max())
    cells, hit = hashing.cells(points), 0
    for q in points[:60]:
        score = points @ q
        near = np.argsort(-score)[1:21]
        cosine = score[near[-1]] / np.linalg.norm(q) / hashing.longest
        hit += np.isin(cells[near], hashing.probes(q, cosine, neighbors.COVERAGE)).any(axis=1).sum()
    assert hit / 1200 >= 0.9


def test_urls_by_longest_rule(spark):
    rules = spark.createDataFrame([("com/", "allow", 0), ("Example.com/en/", "block", 0), ("bad.org/", "block", 1)],
                                  "rule string, verdict string, rank int")
    cases = {"http://www.EXAMPLE.com/en/x?y": ("www.example.com", "/en/x", "block"), "https://a.com/": ("a.com", "/", "allow"),
             "http://example.com/EN/": ("example.com", "/EN/", "allow"), "x://bad.org": ("bad.org", "", "keep"),
             "x://sub.bad.org/1#2": ("sub.bad.org", "/1", "block"), "no url": ("", "", "keep"), None: ("", "", "keep")}
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*cases, "https://a.com/"])], "page_id int, url string, host string")
    judged = urls.judge_urls(pages, rules, default="keep").collect()
    assert len(judged) == 8 and all((r.host, r.path, r.verdict) == cases[r.url] for r in judged)


def test_chat_reads_back_any_text():
    rng = random.Random(4)
    pieces = [*chat._ALL, "\\", "<", "[", "/", "s>", "INST]", "x", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(8)))
        role = rng.choice(["user", "assistant", "system", "", text])
        piece, start, end = chat.render(role, text)
        assert [t[:2] for t in chat.parse(piece + piece)] == [(role, text)] * 2
        assert chat.unescape(piece[start:end]) == text


def test_chat_conversations(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, None, None, None), (None, 0, "user", "z")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_turns(table)).collect()}
    assert found[1].n_turns == 3 and found[1].loss_chars == 1 and found[None].n_turns == 1


def test_personal_data_equals_plain_patterns_and_judges_held_out_examples(docs):
    # Made-up contacts; the card number is a well-known test value.
    text = "x.y+1@mail.example.org 1.2.3.4 999.1.1.1 then 4111 1111 1111 1111 or +49 (30) 1234-567 a@b"
    assert [(k, text[s:e]) for k, s, e in personal_data.certain_spans(text)] == [
        (0, "x.y+1@mail.example.org"), (1, "1.2.3.4"), (2, "4111 1111 1111 1111"), (3, "+49 (30) 1234-567")]
    trees, bounds = personal_data.train_judge()
    rows = personal_data.labelled_examples(600, seed=77)
    right = sum((trees.chance(personal_data.features(*r[:4])) >= bounds[r[1]]) == r[4] for r in rows)
    assert right / len(rows) >= 0.97
    assert personal_data.redact_documents(docs).columns == docs.columns


def test_neighbouring_numbers_are_all_found():
    # Made-up numbers; the cards only pass the check digit.
    judge = personal_data.train_judge()
    for text, numbers in (
            ("one 4111111111111111 5500005555555559 two", ["4111111111111111", "5500005555555559"]),
            ("one +1 (826) 555-4081 190.137.223.204 two", ["+1 (826) 555-4081", "190.137.223.204"]),
            ("order 1234567812345678 4111111111111111 two", ["4111111111111111"])):
        found = personal_data.judged_spans(text, judge)
        assert [text[s:e] for _, s, e, _ in sorted(found, key=lambda c: c[1])] == numbers


def test_long_secrets_and_addresses_are_redacted_whole():
    # Made-up values: random letters and digits in the form of a signed token, and a long name.
    rng = random.Random(4)
    token = ".".join("".join(rng.choices("ABCDEFGHIJKLMabcdefghijklm0123456789_-", k=k)) for k in (36, 400, 43))
    name = ".".join(["maria", "anna", "luisa", "von", "und", "zu", "hohenberg", "lichtenau", "sales"])
    text = f'use token = "{token}" or contact {name} [at] example [dot] org today'
    redacted = personal_data.redact(text, personal_data.judged_spans(text, personal_data.train_judge()))
    assert len(name) > 40 and redacted == 'use token = "[SECRET]" or contact [EMAIL] today'


def test_span_search_equals_a_plain_comparison():
    rng = random.Random(6)
    for _ in range(500):
        spans = sorted((a, a + rng.randrange(1, 9)) for a in rng.choices(range(60), k=rng.randrange(8)))
        upto = [max(e for _, e in spans[:i + 1]) for i in range(len(spans))]
        start = rng.randrange(60)
        end = start + rng.randrange(1, 9)
        assert personal_data.overlaps([s for s, _ in spans], upto, start, end) == any(
            s < end and start < e for s, e in spans)
