"""Byte-pair encoding by a tokenization automaton, and decoding by its arc labels.

A sequence of tokens is what BPE makes of its text exactly if every neighbouring
pair is. That makes the set of correct sequences a deterministic automaton: its
state is the last token, and an arc for a next token exists if BPE would not have
merged across the two. The automaton grows merge by merge. Merging ``u v`` into
``uv`` adds an arc ``uv`` beside each arc ``u`` that ``v`` may follow, takes the
arc ``v`` out of the state of ``u``, and gives ``uv`` the state that ``v`` had.

With 50,000 merges the finished table would have 2.5 billion entries, so an arc is
worked out from the merges the first time a text asks for it, and then looked up.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import OUTPUT_ROWS, free_unused_memory, map_rows, table
from tidewater.llm.segments import SegmentEncoder

_NEVER = float("inf")
# Arcs remembered, about 150 bytes each; then they are worked out anew.
_MAX_ARCS = 500_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file, as letter to byte.

    Printable Latin-1 characters stand for themselves; the rest take the code
    points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


class TokenizationAutomaton:
    """Encoder and decoder compiled from a tokenizer file's text."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        steps = (spec.get("pre_tokenizer") or {})
        if (model["type"] != "BPE" or spec.get("normalizer") or steps.get("type") != "ByteLevel"
                or steps.get("add_prefix_space") or not steps.get("use_regex", True)
                or model.get("ignore_merges") or any(t["lstrip"] or t["rstrip"] or t["single_word"]
                                                     for t in spec["added_tokens"])):
            raise ValueError("not a plain byte-level BPE tokenizer file")
        letters = byte_letters()
        ids = model["vocab"]
        size = 1 + max([*ids.values(), *(t["id"] for t in spec["added_tokens"])])
        self.labels = [b""] * size
        for token, number in ids.items():
            self.labels[number] = bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content, number in self.special.items():
            self.labels[number] = content.encode()

        self._merge: dict[tuple[int, int], int] = {}
        self._born = [-1] * size
        self._parts: list[tuple[int, int]] = [(-1, -1)] * size
        self._arcs: dict[tuple[int, int], bool] = {}
        self.tokens = {bytes([b]): ids[c] for c, b in letters.items() if c in ids}
        made = set(self.tokens.values())
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            u, v, new = ids[left], ids[right], ids[left + right]
            self._merge[u, v] = rank
            # No arc is added for a token whose parts never meet.
            if new not in made and u in made and v in made and self._follows(u, v, rank):
                self._born[new], self._parts[new] = rank, (u, v)
                self.tokens[self.labels[new]] = new
                made.add(new)
        # Length of the longest label that starts with the same one or two bytes.
        self._reach: dict[bytes, int] = defaultdict(lambda: 1)
        for label in self.tokens:
            for start in (label[:1], label[:2]):
                self._reach[start] = max(self._reach[start], len(label))

    def _follows(self, left: int, right: int, before: float = _NEVER) -> bool:
        """Whether ``right`` may follow ``left`` once the merges up to ``before`` have been applied.

        Undoes merges from the latest back. On a tie the earlier place in the text
        merges first, so a merge across the pair wins against one inside ``right``.
        """
        born, parts, merge = self._born, self._parts, self._merge
        while True:
            if merge.get((left, right), _NEVER) < before:
                return False
            if born[left] > born[right]:
                before, left = born[left], parts[left][1]
            elif born[right] >= 0:
                before, right = born[right] + 0.5, parts[right][0]
            else:
                return True

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word: follow arcs, longest label first, and step back where none leads on.

        A prefix has one correct sequence only, so a place left once is not tried again.
        """
        tokens, arcs, reach, size = self.tokens, self._arcs, self._reach, len(word)
        if word in tokens:
            return [tokens[word]]
        ids, ends, left = [], [0], set()
        at, end = 0, min(size, reach[word[:2]])
        while at < size:
            while end > at:
                token = tokens.get(word[at:end])
                if token is not None and end not in left:
                    if not ids:
                        break
                    arc = (ids[-1], token)
                    there = arcs.get(arc)
                    if there is None:
                        there = arcs[arc] = self._follows(*arc)
                    if there:
                        break
                end -= 1
            if end > at:
                ids.append(token)
                ends.append(end)
                at = end
                end = min(size, at + reach[word[at:at + 2]])
            else:
                left.add(at)
                ids.pop()
                end = ends.pop() - 1
                at = ends[-1]
        if len(arcs) > _MAX_ARCS:
            arcs.clear()
        return ids

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; bytes that are no UTF-8 become replacement characters."""
        labels = self.labels
        return b"".join([labels[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _compiled(source: str) -> tuple[TokenizationAutomaton, SegmentEncoder]:
    """One automaton and its remembered segments for all tasks of a worker process."""
    automaton = TokenizationAutomaton(source)
    return automaton, SegmentEncoder(automaton.encode_word, automaton.special, "<u4")


def tokenizer_source(tokenizer: str | None = None) -> str:
    """Text of a tokenizer file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", decoded_col: str | None = None) -> DataFrame:
    """BPE ids of every text: the id column and ``token_ids`` (packed little-endian 32-bit).

    With ``decoded_col``, a column of that name holds what the ids decode to. A null text
    counts as empty and gets no ids. Repeated rows and null ids come back as they are;
    other columns are not read. The tokenizer file is read where the job is started and
    sent to the tasks.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_source(tokenizer))
    names = [id_col, "token_ids", *([decoded_col] if decoded_col else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, segments = _compiled(source.value)
        for batch in batches:
            for at in range(0, batch.num_rows, OUTPUT_ROWS * 2):
                part = batch.slice(at, OUTPUT_ROWS * 2)
                ids = segments.encode_all(part.column(1))
                columns = [part.column(0), pa.array(ids, pa.binary())]
                if decoded_col:
                    columns.append(pa.array(map(automaton.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)
            free_unused_memory()

    kind = dict(docs.select(id_col).dtypes)[id_col]
    return docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"`{id_col}` {kind}, token_ids binary" + (f", `{decoded_col}` string" if decoded_col else ""))


def decode_texts(encoded: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """Texts of packed ids: the columns of :func:`encode_texts` plus ``text``; null ids give null."""
    source = encoded.sparkSession.sparkContext.broadcast(tokenizer_source(tokenizer))

    def start():
        automaton, _ = _compiled(source.value)
        return lambda key, ids: (key, ids, None if ids is None else automaton.decode(ids))

    kind = dict(encoded.select(id_col).dtypes)[id_col]
    return map_rows(encoded.select(id_col, "token_ids"), f"`{id_col}` {kind}, token_ids binary, text string", start)


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    encoded = encode_texts(table(spark, tables_dir, "documents", "doc_id", "text"), tokenizer, decoded_col="text")
    return encoded.select(
        "doc_id", F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
