"""Licence scan: which known licence texts a document quotes, and where.

The words of all licence templates form one generalised suffix automaton. A
document streams through it once; at every word the automaton knows the longest
run of words ending there that occurs in some template. Runs of ``min_match``
words or more are chained, template by template, into spans, and a span that
covers enough of its template is reported. Short phrases are found on the way:
each automaton state knows the phrases that end its run.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import map_rows, table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrases that name a licence family wherever they stand.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Licence notices as their authors word them, by label.
TEMPLATES = {
    "mit-notice": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions"),
    "apache-2.0-notice": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at"),
    "gpl-notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation"),
    "bsd-notice": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"),
    "mpl-2.0-notice": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    "mit-statement": "Released under the MIT License",
    "apache-2.0-statement": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0-statement": "licensed under the GNU General Public License, version 3",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-4.0": "Licensed under CC BY 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
}


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: digits, a-z after lower-casing A-Z, and all characters beyond ASCII."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


class TemplateAutomaton:
    """Generalised suffix automaton over the words of templates and phrases."""

    def __init__(self, templates: dict[str, str], phrases: dict[str, str]):
        self.names = list(templates)
        self.sizes = []
        self.arcs: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]
        self._ends = ends
        for number, text in enumerate(templates.values()):
            words = words_of(text)
            self.sizes.append(len(words))
            self._add(words, number)
        labels = {}
        for text, label in phrases.items():
            words = words_of(text)
            if words:
                labels[self._add(words, None)] = (len(words), label)
        # A state's run ends with whatever its suffix links stand for.
        self.phrases: list[tuple[tuple[int, str], ...]] = [()] * len(self.arcs)
        by_length = sorted(range(1, len(self.arcs)), key=self.length.__getitem__)
        for state in by_length:
            own = (labels[state],) if state in labels else ()
            self.phrases[state] = own + self.phrases[self.link[state]]
        for state in reversed(by_length):
            ends[self.link[state]] |= ends[state]
        self.ends = [sorted(e) for e in ends]
        self.ends[0] = []
        self.vocabulary = {w for arcs in self.arcs for w in arcs}

    def _state(self, length: int, link: int, arcs: dict[bytes, int]) -> int:
        self.arcs.append(arcs)
        self.link.append(link)
        self.length.append(length)
        self._ends.append(set())
        return len(self.arcs) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state of exactly ``parent``'s run plus ``word``; an existing one is split if longer."""
        there = self.arcs[parent][word]
        if self.length[there] == self.length[parent] + 1:
            return there
        short = self._state(self.length[parent] + 1, self.link[there], dict(self.arcs[there]))
        self.link[there] = short
        while parent >= 0 and self.arcs[parent].get(word) == there:
            self.arcs[parent][word] = short
            parent = self.link[parent]
        return short

    def _add(self, words: list[bytes], template: int | None) -> int:
        last = 0
        for position, word in enumerate(words, 1):
            if word in self.arcs[last]:
                last = self._split(last, word)
            else:
                new, at = self._state(self.length[last] + 1, 0, {}), last
                while at >= 0 and word not in self.arcs[at]:
                    self.arcs[at][word] = new
                    at = self.link[at]
                if at >= 0:
                    self.link[new] = self._split(at, word)
                last = new
            if template is not None:
                self._ends[last].add((template, position))
        return last

    def runs(self, words: list[bytes]):
        """Stream the words: phrase places, and the maximal runs found in templates.

        Returns ``(places, runs)``: places are ``(label, first word, end)``, runs
        are ``(first word, length, state)`` that no further word extends.
        """
        places, runs = [], []
        arcs, link, length, phrases, known = self.arcs, self.link, self.length, self.phrases, self.vocabulary
        state = size = 0
        before = -1
        for i in [i for i, w in enumerate(words) if w in known]:
            was, had, word = state, size, words[i]
            if i != before + 1:
                state = size = 0
            while state and word not in arcs[state]:
                state = link[state]
                size = length[state]
            if word in arcs[state]:
                state = arcs[state][word]
                size += 1
            if had and (size != had + 1 or i != before + 1):
                runs.append((before + 1 - had, had, was))
            for n, label in phrases[state]:
                if n <= size:
                    places.append((label, i + 1 - n, i + 1))
            before = i
        if size:
            runs.append((before + 1 - size, size, state))
        return places, runs

    def spans(self, runs, min_match: int, min_cover: float, max_gap: int):
        """Chain runs into template spans ``(label, first word, end, share of the template)``."""
        found, chains = [], {}

        def close(template: int) -> None:
            first, end, _, covered = chains.pop(template)
            share = covered / self.sizes[template]
            if share >= min_cover:
                found.append((self.names[template], first, end, share))

        for first, size, state in runs:
            if size < min(min_match, self.length[state]):
                continue
            ends = defaultdict(list)
            for template, end in self.ends[state]:
                ends[template].append(end)
            for template, places in ends.items():
                if size < min(min_match, self.sizes[template]):
                    continue
                chain = chains.get(template)
                if chain and first - chain[1] <= max_gap:
                    # The next part of the template; words that two runs share count once.
                    later = [e for e in places if e > chain[2]]
                    if later:
                        new = min(size, later[0] - chain[2], first + size - chain[1])
                        chains[template] = (chain[0], first + size, later[0], chain[3] + new)
                        continue
                if chain:
                    close(template)
                chains[template] = (first, first + size, places[0], size)
        for template in list(chains):
            close(template)
        return sorted(found, key=lambda s: (s[1], s[2], s[0]))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  min_match: int = 4, min_cover: float = 0.6, max_gap: int = 12) -> DataFrame:
    """Licence phrases and template spans of every document.

    Returns the id, ``n_words``, ``phrases`` (label, first word, end) and ``spans``
    (label, first word, end, share of the template's words covered). ``max_gap`` is
    the number of foreign words a span may bridge. A null or empty text has no
    words and empty lists; repeated rows and null ids come back as they are; other
    columns are not read.
    """
    def start():
        automaton = TemplateAutomaton(templates, phrases)

        def scan(key, text):
            words = words_of(text)
            places, runs = automaton.runs(words)
            return (key, len(words),
                    [dict(label=a, first=b, end=c) for a, b, c in places],
                    [dict(label=a, first=b, end=c, share=d)
                     for a, b, c, d in automaton.spans(runs, min_match, min_cover, max_gap)])
        return scan

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    kind = dict(docs.select(id_col).dtypes)[id_col]
    return map_rows(rows, f"`{id_col}` {kind}, n_words bigint, "
                    "phrases array<struct<label:string,first:bigint,end:bigint>>, "
                    "spans array<struct<label:string,first:bigint,end:bigint,share:double>>", start)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the phrases that name a licence."""
    found = scan_licenses(table(spark, tables_dir, "documents", "doc_id", "text"))
    base = F.array_sort(F.array_distinct("phrases.label"))
    labels = F.array_sort(F.array_distinct(F.concat("phrases.label", "spans.label")))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"),
        F.array_max("phrases.first").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max("spans.share"), F.lit(0.0))).alias("score"),
        "spans")
