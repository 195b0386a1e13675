"""Fast encoding of whole texts: every distinct piece of text is encoded once.

Byte-level BPE never joins characters across a single space that stands between
two visible characters: the space opens the next word. A batch of texts is cut
there, its distinct segments are encoded, and the ids are put back in order.
"""

from __future__ import annotations

import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# How byte-level tokenizers cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

_SPACE = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

MARKS = tuple(".,;:!?")

# Longest piece that is remembered, in characters, and texts encoded at a time.
_MAX_KEY = 48
_TEXTS = 5000


class SegmentEncoder:
    """Texts to packed little-endian ids of ``kind`` (``<u2`` or ``<u4``).

    ``encode_word`` gives the ids of one word's bytes; ``special`` maps strings that
    are one token each to their ids. ``limit`` bounds the remembered segments and
    words (about 200 bytes each); when it is reached the memory starts afresh, which
    costs time but changes no result.
    """

    def __init__(self, encode_word: Callable[[bytes], list[int]], special: dict[str, int], kind: str,
                 limit: int = 200_000):
        self._encode_word, self._special, self._limit = encode_word, special, limit
        self._format = {"<u2": "H", "<u4": "I"}[kind]
        self._cut = regex.compile("(" + "|".join(
            regex.escape(s) for s in sorted(special, key=len, reverse=True)) + ")") if special else None
        self._words: dict[str, bytes] = {}
        self._segments: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            ids = self._pack(self._encode_word(word.encode("utf-8", "replace")))
            if len(self._words) >= self._limit:
                self._words.clear()
            if len(word) <= _MAX_KEY:
                self._words[word] = ids
        return ids

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._format}", *ids)

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        # Most pieces are one word, perhaps with a mark behind it.
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return self._word(text)
        if text[-1:] in MARKS and text[1:-1].isalpha() and (text[0] == " " or text[0].isalpha()):
            return self._word(text[:-1]) + self._word(text[-1])
        return b"".join(map(self._word, WORDS.findall(text)))

    def encode(self, text: str) -> bytes:
        """Ids of one text."""
        if self._cut is None or not self._cut.search(text):
            return self._plain(text)
        return b"".join(self._pack([self._special[part]]) if part in self._special
                        else self._plain(part) for part in self._cut.split(text))

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Ids of every text of an Arrow string array; null counts as empty."""
        return [ids for at in range(0, len(texts), _TEXTS) for ids in self._encode_some(texts.slice(at, _TEXTS))]

    def _encode_some(self, texts: pa.Array) -> list[bytes]:
        texts = pc.fill_null(texts, "")
        # A space beside other white space belongs to it: such texts are not cut.
        whole = pc.match_substring_regex(texts, f"{_SPACE}{{2}}")
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts = cut.offsets.to_numpy()
        segments = cut.flatten().dictionary_encode()
        known, keys = self._segments, segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        marked = any(pc.any(pc.match_substring(texts, s)).as_py() for s in self._special)
        encode = self.encode if marked else self._plain
        ids = list(map(known.get, keys))
        new = [i for i, found in enumerate(ids) if found is None]
        for i in new:
            ids[i] = encode(" " + keys[i])
        # A fresh start keeps this batch, which holds the frequent segments.
        if len(known) + len(new) > self._limit:
            known.clear()
            new = range(len(keys))
        known.update((keys[i], ids[i]) for i in new if len(keys[i]) <= _MAX_KEY)
        # The first segment of a text has no space before it.
        order = segments.indices.to_numpy().astype(np.int64)
        first = [keys[i] for i in order[starts[:-1] - starts[0]]]
        order[starts[:-1] - starts[0]] = len(ids) + np.arange(len(first))
        ids += [encode(text) if alone else encode(head)
                for text, alone, head in zip(texts.to_pylist(), whole.to_pylist(), first)]
        joined = pa.array(ids, pa.large_binary()).take(pa.array(order))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:][starts - starts[0]]
        data = memoryview(joined.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
