"""The tree of shared conversation beginnings, found by truncation peeling.

A node is a distinct sequence of first turns; its members are the conversations that
begin with it. Conversations are sorted by their turns, so every subtree is one stretch
of rows. A task walks along its stretch from the deepest turns up: a conversation that
ends at a node is merged with what survives there from below, then the last turn is
stripped and the node's totals go to the shorter beginning. Each node is found and
counted in that one pass.

Only the nodes along the two edges of a stretch can have members in a neighbouring one.
They are few, and are peeled once more, in fewer stretches, until a single one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir

# Rows of one stretch once the first round is done.
STRETCH_ROWS = 100_000
# Digits of a turn in a path: 32 of its digest, 8 of its text's length.
_STEP = 40
# Characters of a member list that are hashed at a time.
_PIECE = 1 << 16

_NODE = ("node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, path string")
_NAMES = [field.split()[0] for field in _NODE.split(", ")]
_TYPES = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.string()]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``path``, 40 digits for each turn in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 32)
    step = F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))
    # Equally numbered turns are ordered by their digests, so no text is shuffled.
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").isNotNull().alias("numbered"), "turn", step.alias("step")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(),
                                allowMissingColumns=True)
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.array_join("turns.step", "").alias("path"))


def _peel(whole: bool):
    """Task function: sorted rows of merged conversations and open nodes to finished and open nodes.

    Nodes that another stretch may share keep their ``path``; finished ones have none.
    ``whole`` tells that there is no other stretch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[tuple] = []
        # From the root to the current node: hash, smallest member, members, children, leaves, saved, on an edge.
        stack = [[hashlib.sha256(), None, 0, 0, 0, 0, not whole]]
        path, first = "", True

        def strip(on_edge: bool) -> None:
            """Close the deepest node and hand its totals to the one above, unless it is open to a neighbour."""
            state, smallest, members, children, leaves, saved, edge = stack.pop()
            above = stack[-1] if stack else None
            depth = len(stack)
            if edge or on_edge:
                if members or children:
                    made.append((None, None, depth, smallest, members, children, leaves, saved, path[:depth * _STEP]))
                return
            leaves = leaves if children else 1
            if depth:
                saved += (members - 1) * int(path[depth * _STEP - 8:depth * _STEP], 16)
            made.append((state.digest(), above[0].digest() if depth else None, depth, smallest, members, children,
                         leaves, saved, None))
            if depth:
                if smallest is not None:
                    above[1] = smallest if above[1] is None else min(above[1], smallest)
                above[2] += members
                above[3] += 1
                above[4] += leaves
                above[5] += saved

        def rows() -> pa.RecordBatch:
            columns = list(zip(*made)) or [[]] * len(_NAMES)
            made.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)

        for batch in batches:
            for new, smallest, members, children, leaves, saved in zip(*(c.to_pylist() for c in batch.columns)):
                shared = 0
                while shared < len(stack) - 1 and new.startswith(path[shared * _STEP:(shared + 1) * _STEP], shared * _STEP):
                    shared += 1
                while len(stack) > shared + 1:
                    strip(False)
                for at in range(shared * _STEP, len(new), _STEP):
                    state = stack[-1][0].copy()
                    state.update(new[at:at + _STEP].encode())
                    # Every beginning of the first row may also begin the stretch before.
                    stack.append([state, None, 0, 0, 0, 0, first and not whole])
                path, first, node = new, False, stack[-1]
                if smallest is not None:
                    node[1] = smallest if node[1] is None else min(node[1], smallest)
                for i, value in enumerate((members, children, leaves, saved), 2):
                    node[i] += value
            yield rows()
        if not first:
            # Every beginning of the last row may also begin the stretch after.
            while stack:
                strip(not whole)
        yield rows()
    return run


def _member_lists(paths: DataFrame) -> DataFrame:
    """Digest of the members that end at each node: their ids in ascending order, joined by commas.

    The ids are joined where they are sorted; only long pieces of text, not rows, meet at a node.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, start, ids, size = None, None, [], 0
        for batch in batches:
            made = []
            for node, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and (node != now or size > _PIECE):
                    made.append((now, start, ",".join(ids)))
                    ids, size = [], 0
                if not ids:
                    now, start = node, conv
                ids.append("" if conv is None else str(conv))
                size += len(ids[-1]) + 1
            yield pieces(made)
        if ids:
            yield pieces([(now, start, ",".join(ids))])

    def pieces(made: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*made)) or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.binary(), pa.int64(), pa.string()))], ["node", "start", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            made = []
            for node, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == now:
                    state.update(b",")
                else:
                    if now is not None:
                        made.append((now, state.hexdigest()))
                    now, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield digests(made)
        if now is not None:
            yield digests([(now, state.hexdigest())])

    def digests(made: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*made)) or [[]] * 2
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.string())], ["node", "ends_sha256"])

    ends = paths.select(F.unhex(F.sha2(F.col("path").cast("binary"), 256)).alias("node"), "conv_id")
    joined = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        join, "node binary, start long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "start").select("node", "ids").mapInArrow(
        digest, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, stretches: int | None = None,
                stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken by number, those without one first, ties in an order that depends on
    their contents alone. A null role or text counts as empty; rows without ``conv_id``
    form one conversation. ``conversations`` may name further ones (``conv_id``) that have
    no turn. Other columns are ignored. Without any conversation there is no row.

    Returns per node its smallest member ``conv_id``, ``depth`` in turns, ``parent_conv_id``
    (the parent's smallest member, null for the root), the numbers of members, children
    and leaves below (``n_convs``, ``n_children``, ``n_leaves``), ``saved_tokens`` (the
    characters that need not be stored or computed again when its subtree is shared) and
    ``ends_sha256`` over the ids of the conversations that end there.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    paths = conversation_paths(turns, conversations).checkpoint()
    # Equal conversations are one row from here on.
    zero = F.lit(0).cast("long")
    rows = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).select(
        "path", "conv_id", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_tokens"))
    finished, most = None, int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        dealt = rows.repartitionByRange("path") if stretches is None else rows.repartitionByRange(stretches, "path")
        peeled = dealt.sortWithinPartitions("path").mapInArrow(_peel(stretches == 1), _NODE).checkpoint()
        done = peeled.where(F.col("path").isNull()).drop("path")
        finished = done if finished is None else finished.union(done)
        if stretches == 1:
            break
        rows = peeled.where(F.col("path").isNotNull()).groupBy("path").agg(
            F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _NAMES[4:8]))
        most = max(1, (stretches or most) // 2)
        stretches = max(1, min(most, -(-rows.count() // stretch_rows)))

    parents = finished.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nobody = F.lit(hashlib.sha256().hexdigest())
    return finished.join(_member_lists(paths), "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
