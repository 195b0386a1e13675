"""Token ids of many texts at once.

Byte-level BPE never joins characters across a single space that stands between two
visible characters. A batch of texts is cut there, its distinct segments are encoded
in one library call, and the ids are put back in order. Nothing is remembered between
batches, so memory depends on the batch alone.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewater.llm.bpe import byte_letters

# Text handled at a time, in bytes; a longer text is handled alone.
BATCH_BYTES = 16 << 20

# How byte-level tokenizers cut a text into words before merging.
_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
          r"|\s+(?!\S)|\s+")
_SPACE = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# White space next to a space belongs to it, also at the ends of a text.
_UNCUT = f"^ | $|{_SPACE} | {_SPACE}"


class BulkEncoder:
    """Encoder compiled from the text of a byte-level BPE tokenizer file.

    ``kind`` is the smallest little-endian unsigned type that holds every id.
    """

    def __init__(self, source: str):
        import tiktoken

        spec = json.loads(source)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in spec["model"]["merges"]]
        ranks = [vocab[token] for token in merged]
        if (spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel"
                or spec.get("normalizer") or ranks != sorted(ranks)):
            raise ValueError("not a plain byte-level BPE tokenizer file with ids in merge order")
        tokens = {bytes(letters[c] for c in token): number for token, number in vocab.items() if token not in special}
        self._library = tiktoken.Encoding("bulk", pat_str=_WORDS, mergeable_ranks=tokens, special_tokens=special)
        size = 1 + max([*tokens.values(), *special.values()])
        self.kind = "<u2" if size <= 1 << 16 else "<u4"
        self._bytes = np.zeros(size, np.int64)
        for label, number in [*tokens.items(), *((s.encode(), n) for s, n in special.items())]:
            self._bytes[number] = len(label)
        self._uncut = "|".join([_UNCUT, *(rf"\Q{s}\E" for s in special if " " in s)])

    def _encode(self, text: str) -> np.ndarray:
        return self._library.encode_to_numpy(text, allowed_special="all").astype(self.kind)

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Packed ids of every text of an Arrow string array, in order; null counts as empty."""
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(texts):
            limit = BATCH_BYTES + (ends[at - 1] if at else 0)
            upto = max(at + 1, int(np.searchsorted(ends, limit, "right")))
            yield from self._encode_some(texts.slice(at, upto - at))
            at = upto

    def _encode_some(self, texts: pa.Array) -> list[bytes]:
        whole = pc.match_substring_regex(texts, self._uncut)
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        segments = cut.flatten().dictionary_encode()
        order = segments.indices.to_numpy().astype(np.int64)
        distinct = segments.dictionary
        # Texts that are not cut leave an empty segment, which has no place in the joined text.
        filled = pc.not_equal(distinct, "")
        number = np.cumsum(filled.to_numpy(zero_copy_only=False)) - 1
        distinct = distinct.filter(filled)
        lengths = pc.binary_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), distinct), " ")
        ids = self._encode(" " + joined[0].as_py()) if len(distinct) else np.zeros(0, self.kind)
        # A segment's ids end where its bytes do; each has a space before it.
        ends = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum(lengths + 1), "left") + 1
        # The first segment of a text has no space before it.
        heads = starts[:-1]
        first = [self._encode(text if alone else head) for text, alone, head in zip(
            texts.to_pylist(), whole.to_pylist(), segments.take(pa.array(heads)).to_pylist())]
        order = number[order]
        order[heads] = len(ends) + np.arange(len(first))
        offsets = np.concatenate([[0], ends, (ends[-1] if len(ends) else 0) + np.cumsum([len(f) for f in first])])
        runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [
            None, pa.py_buffer((offsets * ids.itemsize).astype(np.int64)), pa.py_buffer(np.concatenate([ids, *first]))])
        placed = runs.take(pa.array(order))
        ends = np.frombuffer(placed.buffers()[1], np.int64)[placed.offset:][starts]
        data = memoryview(placed.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

