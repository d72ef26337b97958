"""Shared beginnings of conversations, as the nodes of a trie.

This is a burst trie. Conversations lie in containers under the trie's heads, at first
all under the root. A container that holds too many is burst: its head becomes a node of
its own, and its conversations are dealt to one container for each turn that follows.
All other containers are small enough for one task, which sorts the conversations and
sweeps over them once to find the nodes. What the heads need from below is then added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recaudo.llm.digests import ordered_digests
from recaudo.session import run_folder

#: Most different conversations in a container.
CONTAINER = 1_000
#: Members of a node are listed by ranges of so many ids, so that no list grows without end.
RANGE_BITS = 12
NO_MEMBERS = sha256(b"").hexdigest()

SWEPT = ("head binary, above array<binary>, conv_id long, depth int, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each different conversation once: its ``turns`` (digest and length of each), how many
    ``copies`` there are, the smallest ``conv_id`` and a digest of all their ids."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    marked = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct(
        "turn", _digest(F.length(role).cast("string"), F.lit(":"), role, text).alias("id"), F.length(text).alias("size")).alias("own"))
    gathered = marked.groupBy("conv_id").agg(F.array_sort(F.collect_list("own")).alias("own"))
    listed = gathered.select("conv_id", F.transform("own", lambda turn: turn.dropFields("turn")).alias("turns"))
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(listed, "conv_id", "left").select(
            "conv_id", F.coalesce("turns", F.array()).alias("turns"))
    named = listed.select("*", F.unhex(F.md5(F.array_join(F.transform("turns.id", F.hex), ""))).alias("name"))
    # Copies meet by ranges of their ids first, so a conversation that very many share does no harm.
    ranges = named.groupBy("name", F.shiftright("conv_id", RANGE_BITS).alias("range")).agg(
        F.first("turns").alias("turns"), F.count("*").alias("copies"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    ranges = _stored(turns, ranges, "ranges")
    lists = ranges.join(ranges.groupBy("name").agg(F.min("range").alias("lowest")), "name").select(
        "name", "range", F.when(F.col("range") == F.col("lowest"), F.col("ids")).otherwise(F.concat(F.lit(","), "ids")).alias("ids"))
    folded = ranges.groupBy("name").agg(
        F.first("turns").alias("turns"), F.sum("copies").alias("copies"), F.min("conv_id").alias("conv_id"))
    return folded.join(ordered_digests(lists, "name", ["range"], ["ids"]), "name").select(
        "turns", "copies", "conv_id", F.col("ids_sha256").alias("ends"))


def _stored(any_frame: DataFrame, frame: DataFrame, label: str) -> DataFrame:
    path = f"{run_folder(any_frame.sparkSession, f'trie-{label}')}/rows"
    frame.write.parquet(path)
    return any_frame.sparkSession.read.schema(frame.schema).parquet(path)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """The nodes of all beginnings that conversations have, a row for each.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by
    ``turn``, null first, and by a digest of role and text where that ties. Two turns are
    equal if role and text are; a null role or text counts as empty. ``conversations``
    (``conv_id``) names all conversations if some may have no turns. Rows without ``conv_id``
    belong to none and are left out. Other columns are ignored.

    A node stands for a sequence of ``depth`` turns, from the root with none. Its members
    are the conversations that begin with it:

    * ``conv_id``: the smallest member; ``parent_conv_id``: that of the node above
    * ``n_convs``, ``n_children``, ``n_leaves``: members, children, childless nodes below or itself
    * ``saved_tokens``: characters that need no second reading if each node below, itself
      included, is read once for all of its members
    * ``ends_sha256``: digest of the ids of members that end here, ascending, with commas

    Without conversations there are no nodes, not even a root. The digests of one
    conversation's turns are held in memory together, 40 MB for a million turns.
    """
    here = F.element_at("heads", -1)
    waiting = _stored(turns, _sequences(turns, conversations).select("*", F.array(F.lit(b"")).alias("heads")), "waiting")
    small, heads, depth = [], [], 0
    while True:
        ends = F.size("turns") == depth
        burst = _stored(turns, waiting.groupBy("heads").agg(
            F.count("*").alias("held"), F.sum("copies").alias("n_convs"), F.min("conv_id").alias("conv_id"),
            F.max(F.when(ends, F.col("ends"))).alias("ends"),
            F.max(F.get("turns.size", F.lit(depth - 1)) if depth else F.lit(0)).alias("size"),
        ).where(F.col("held") > container).withColumn("depth", F.lit(depth)), "burst")
        if burst.isEmpty():
            small.append(waiting)
            break
        heads.append(burst)
        full = burst.select(here.alias("full"))
        small.append(waiting.join(full, here == F.col("full"), "left_anti"))
        following = _digest(here, F.get("turns.id", F.lit(depth)))
        waiting = _stored(turns, waiting.join(full, (here == F.col("full")) & ~ends).select(
            "turns", "copies", "conv_id", "ends", F.concat("heads", F.array(following)).alias("heads")), "waiting")
        depth += 1
    rows = _union(small).select(here.alias("head"), "heads", "turns.id", "turns.size", "copies", "conv_id", "ends")
    swept = _stored(turns, rows.repartition("head").sortWithinPartitions("head", "id").mapInArrow(_sweep, SWEPT), "swept")
    if not heads:
        return swept.select(*NODE)
    return _with_heads(swept, _union(heads))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out


def _with_heads(swept: DataFrame, heads: DataFrame) -> DataFrame:
    """All nodes: those found by sweeping, and the heads with what lies below them added up."""
    named = heads.select(F.element_at("heads", -1).alias("head"), F.col("heads").alias("above"), "*")
    tops = swept.where("head is not null")
    saved = (F.col("n_convs") - 1) * F.col("size")
    parent = F.get("above", F.size("above") - 2).alias("head")
    children = tops.select(parent).union(named.where("depth > 0").select(parent)).groupBy("head").agg(
        F.count("*").alias("n_children"))
    # Each container and head counts for every head above it, and a head for itself.
    below = tops.select(F.expr("slice(above, 1, size(above) - 1)").alias("above"), "n_leaves", "saved_tokens").union(
        named.select("above", F.lit(0).cast("long"), saved))
    sums = below.select(F.explode("above").alias("head"), "n_leaves", "saved_tokens").groupBy("head").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ids = named.select("head", F.col("conv_id").alias("parent_conv_id"))
    burst = (named.join(children, "head").join(sums, "head").withColumn("head", parent).join(ids, "head", "left")
             .withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_MEMBERS))))
    topped = tops.drop("parent_conv_id").withColumn("head", parent).join(ids, "head")
    return swept.where("head is null").select(*NODE).union(topped.select(*NODE)).union(burst.select(*NODE))


class _Node:
    """A node whose members are being read."""

    __slots__ = ("conv_id", "members", "leaves", "saved", "size", "ends", "children")

    def __init__(self, size: int):
        self.conv_id, self.members, self.leaves, self.saved, self.size = None, 0, 0, 0, size
        self.ends, self.children = NO_MEMBERS, []

    def row(self, depth: int) -> list:
        return [None, None, self.conv_id, depth, None, self.members, len(self.children), self.leaves, self.saved, self.ends]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each container; its rows come together, sorted by their turns.

    Conversations with a common beginning are neighbours, so a node is complete as soon as
    one comes that doesn't share it. The container's top node is returned with its heads.
    """
    schema = pa.schema([("head", pa.binary()), ("above", pa.list_(pa.binary())), *[
        (name, pa.string() if name == "ends_sha256" else pa.int32() if name == "depth" else pa.int64()) for name in NODE]])
    done: list[list] = []
    open_nodes: list[_Node] = []
    heads, last = [], []

    def close(depth: int) -> None:
        """Complete the open nodes below ``depth``."""
        while len(open_nodes) > depth:
            node = open_nodes.pop()
            node.leaves = node.leaves or 1
            node.saved += (node.members - 1) * node.size
            row = node.row(len(heads) - 1 + len(open_nodes))
            for child in node.children:
                child[4] = node.conv_id
            done.extend(node.children)
            if open_nodes:
                above = open_nodes[-1]
                above.children.append(row)
                above.leaves += node.leaves
                above.saved += node.saved
                above.members += node.members
                above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
            else:
                row[:2] = heads[-1], heads
                done.append(row)

    for batch in batches:
        for own_heads, ids, sizes, copies, conv_id, ends in zip(*[
                batch[name].to_pylist() for name in ("heads", "id", "size", "copies", "conv_id", "ends")], strict=True):
            if own_heads != heads:
                close(0)
                heads, last = own_heads, []
            start = len(heads) - 1
            common = start
            while common < min(len(ids), len(last)) and ids[common] == last[common]:
                common += 1
            close(common - start + 1)
            for depth in range(start + len(open_nodes), len(ids) + 1):
                open_nodes.append(_Node(sizes[depth - 1] if depth else 0))
            node = open_nodes[-1]
            node.members += copies
            node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
            node.ends, last = ends, ids
        yield _rows(done, schema)
        done = []
    close(0)
    yield _rows(done, schema)


def _rows(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)],
                                      schema=schema)
