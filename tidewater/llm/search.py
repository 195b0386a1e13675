"""Ranked search of many questions over all documents.

The index holds, for each block of documents, a posting list for every term that a
question asks for. A block answers a question in two ways at once. Its short lists are
summed term by term into accumulators (one sorted list of documents and scores). Then
the accumulators count as one more list, and all lists are read document by document,
in spans: a span is skipped if the highest scores that its lists reach in it cannot lift
a document above the worst of the best found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import UPPER, table
from tidewater.session import ensure_checkpoint_dir

BEST = 10
BLOCK_DOCS = 1 << 14
SPAN_DOCS = 512
# Lists with at most this many documents a span, on average, are short.
SHORT_PER_SPAN = 4
# Question text handled in one pass over the documents, in bytes.
PASS_BYTES = 16 << 20

# Terms are runs of ASCII letters and digits and of everything beyond ASCII.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(UPPER.encode(), UPPER.lower().encode()))


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text in order, in UTF-8 with A-Z lower-cased; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(_LETTERS).split()


_BLOCK = "keys array<long>, n_terms array<long>, terms array<int>, ends array<int>, docs array<int>, counts array<int>"


def build_index(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
                block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Posting lists of the vocabulary's terms, one row per block of documents.

    ``keys`` and ``n_terms`` hold the documents with a term, in ascending order of id, null
    first; ``terms`` the numbers of the terms found, and ``ends`` where the list of each
    ends in ``docs`` (places in ``keys``) and ``counts``.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of, keys, sizes, found = known.value, [], [], []

        def block() -> pa.RecordBatch:
            order = sorted(range(len(keys)), key=lambda i: (keys[i] is not None, keys[i] or 0))
            place = np.empty(len(keys), np.int64)
            place[order] = np.arange(len(keys))
            doc = np.repeat(place, [len(f) for f in found])
            term = np.fromiter((t for f in found for t in f), np.int64, len(doc))
            count = np.fromiter((n for f in found for n in f.values()), np.int64, len(doc))
            by_term = np.lexsort((doc, term))
            terms, sizes_of = np.unique(term, return_counts=True)
            columns = [[keys[i] for i in order], [sizes[i] for i in order], terms, np.cumsum(sizes_of),
                       doc[by_term], count[by_term]]
            kinds = [pa.int64(), pa.int64(), *[pa.int32()] * 4]
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c, k))
                 for c, k in zip(columns, kinds)], ["keys", "n_terms", "terms", "ends", "docs", "counts"])

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = terms_of(text.as_py())
                if terms:
                    counts = Counter(map(number_of.get, terms))
                    counts.pop(None, None)
                    keys.append(key)
                    sizes.append(len(terms))
                    found.append(counts)
                if len(keys) == block_docs:
                    yield block()
                    keys, sizes, found = [], [], []
        if keys:
            yield block()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, _BLOCK)


def _document_counts(index: DataFrame) -> dict[int, int]:
    """In how many documents each term of the index stands."""
    lengths = F.expr("transform(ends, (e, i) -> e - if(i = 0, 0, ends[i - 1]))")
    return {r["term"]: r["n"] for r in index.select(F.explode(F.arrays_zip("terms", lengths.alias("n")))).groupBy(
        F.col("col.terms").alias("term")).agg(F.sum("col.n").alias("n")).toLocalIterator()}


class BlockSearch:
    """One block of the index, ready to answer questions.

    ``weights`` maps a term's number to its weight; ``mean`` is total terms and number of
    all documents, by which a document counts as long or short.
    """

    def __init__(self, block: dict, weights: dict[int, int], mean: tuple[int, int]):
        total, number = mean
        size = np.array(block["n_terms"], np.int64)
        length = 10 + 90 * size * number // total
        docs, counts = np.array(block["docs"], np.int64), np.array(block["counts"], np.int64)
        ends, terms = np.array(block["ends"], np.int64), np.array(block["terms"])
        weight = np.repeat(np.array([weights[t] for t in block["terms"]], np.int64), np.diff(ends, prepend=0))
        scores = weight * (1_000_000_000 * counts // (1000 * counts + 8 * length[docs]))
        self.n = len(size)
        self.spans = -(-self.n // SPAN_DOCS)
        self.lists = {t: (docs[a:b], scores[a:b]) for t, a, b in zip(
            terms.tolist(), [0, *ends[:-1].tolist()], ends.tolist())}
        self._bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _bounded(self, docs: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each span begins in a list, and the highest score in it."""
        starts = np.searchsorted(docs, np.arange(self.spans + 1) * SPAN_DOCS)
        highest = np.zeros(self.spans, np.int64)
        filled = np.flatnonzero(np.diff(starts))
        if len(filled):
            highest[filled] = np.maximum.reduceat(scores, starts[filled])
        return starts, highest

    def best(self, terms: list[int], floor: int = 0, k: int = BEST) -> list[tuple[int, int]]:
        """The ``k`` documents (place in the block, score) with the highest scores, at least ``floor`` and above 0.

        Of equal scores the first places count.
        """
        present = [t for t in terms if t in self.lists]
        short = [t for t in present if len(self.lists[t][0]) <= SHORT_PER_SPAN * self.spans]
        iterators = []
        if short:
            docs, place = np.unique(np.concatenate([self.lists[t][0] for t in short]), return_inverse=True)
            summed = np.zeros(len(docs), np.int64)
            np.add.at(summed, place, np.concatenate([self.lists[t][1] for t in short]))
            iterators.append((docs, summed, *self._bounded(docs, summed)))
        for t in present:
            if t not in short:
                if t not in self._bounds:
                    self._bounds[t] = self._bounded(*self.lists[t])
                iterators.append((*self.lists[t], *self._bounds[t]))
        if not iterators:
            return []
        reach = np.sum([highest for *_, highest in iterators], axis=0)
        top: list[tuple[int, int]] = []
        floor = max(floor, 1)
        for span in np.flatnonzero(reach >= floor).tolist():
            if reach[span] < floor:
                continue
            first = span * SPAN_DOCS
            summed = np.zeros(SPAN_DOCS, np.int64)
            for docs, scores, starts, _ in iterators:
                a, b = starts[span], starts[span + 1]
                summed[docs[a:b] - first] += scores[a:b]
            hits = np.flatnonzero(summed >= floor)
            if len(hits) > k:
                hits = np.sort(hits[np.argsort(-summed[hits], kind="stable")[:k]])
            if len(hits):
                top = sorted(top + [(first + h, s) for h, s in zip(hits.tolist(), summed[hits].tolist())],
                             key=lambda hit: (-hit[1], hit[0]))[:k]
                if len(top) == k:
                    # Later documents need more than the worst of them.
                    floor = max(floor, top[-1][1] + 1)
        return top


def _search(docs: DataFrame, asked: list[tuple[int, set[bytes]]], k: int, id_col: str, text_col: str,
            block_docs: int) -> DataFrame:
    """Best documents of each partition for some questions: ``question``, id, ``score``."""
    spark = docs.sparkSession
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*(terms for _, terms in asked))))}
    index = build_index(docs, vocabulary, id_col, text_col, block_docs).checkpoint()
    number, total = index.agg(F.coalesce(F.sum(F.size("keys")), F.lit(0)), F.coalesce(F.sum(
        F.expr("aggregate(n_terms, 0L, (a, n) -> a + n)")), F.lit(0))).first()
    weights = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * n + 1)))
               for t, n in _document_counts(index).items()}
    known = spark.sparkContext.broadcast((
        [(question, sorted(vocabulary[t] for t in terms)) for question, terms in asked], weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        questions, weights = known.value
        # The best of all blocks so far; ids of equal scores are in no order between blocks.
        best: dict[int, list[tuple[int, bool, int]]] = {question: [] for question, _ in questions}
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].values.to_numpy(zero_copy_only=False)
                         if name != "keys" else batch.column(name)[row].as_py() for name in batch.schema.names}
                search, keys = BlockSearch(block, weights, (total, number)), block["keys"]
                for question, terms in questions:
                    so_far = best[question]
                    found = search.best(terms, -so_far[-1][0] if len(so_far) == k else 0, k)
                    if found:
                        best[question] = sorted(so_far + [
                            (-score, keys[at] is not None, keys[at] or 0) for at, score in found])[:k]
        rows = [(question, key if filled else None, -score)
                for question, hits in best.items() for score, filled, key in hits]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["question", id_col, "score"])

    return index.mapInArrow(run, f"question long, `{id_col}` long, score long")


def search_documents(docs: DataFrame, questions: DataFrame, k: int = BEST, id_col: str = "doc_id",
                     text_col: str = "text", question_col: str = "item_id", question_text_col: str = "text",
                     block_docs: int = BLOCK_DOCS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every question.

    Returns the question's id, ``rank`` from 1, the document's id and ``score``; equal
    scores stand in ascending order of id, null first. A document's score rises with how
    often it holds the question's terms, more for rare terms and less in long documents.

    A null or empty text has no terms: such documents are never found and such questions
    find nothing. Every row is a document, also where rows or ids are repeated. Questions
    that share an id are one question with the terms of all. Either table may be empty.
    The documents are read once for every ``pass_bytes`` of question text.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    kind = dict(questions.dtypes)[question_col]
    parts, asked, numbers, size = [], {}, [], 0

    def flush() -> None:
        if asked:
            parts.append(_search(docs, [(n, terms) for n, terms in asked.values()], k, id_col, text_col, block_docs))
            numbers.extend((n, question) for question, (n, _) in asked.items())

    for question, text in questions.select(question_col, question_text_col).orderBy(question_col).toLocalIterator():
        if size > pass_bytes and question not in asked:
            flush()
            asked, size = {}, 0
        if terms := terms_of(text):
            asked.setdefault(question, (len(numbers) + len(asked), set()))[1].update(terms)
            size += len(text)
    flush()
    if not parts:
        return spark.createDataFrame([], f"`{question_col}` {kind}, rank int, `{id_col}` long, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    order = Window.partitionBy("question").orderBy(F.desc("score"), F.col(f"`{id_col}`").asc_nulls_first())
    names = spark.createDataFrame(numbers, f"question long, __name {kind}")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(
        F.broadcast(names), "question").select(F.col("__name").alias(question_col), "rank", f"`{id_col}`", "score")


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return search_documents(table(spark, tables_dir, "documents", "doc_id", "text"),
                            table(spark, tables_dir, "benchmark", "item_id", "text"))
