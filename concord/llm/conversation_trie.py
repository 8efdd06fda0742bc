"""The prefix trie of a table of conversations: which openings they share, and what sharing saves.

A turn's digest takes in the digest of the turn before it, so equal digests mean equal openings.  The
conversations are sorted by their digests, which puts every subtree in one run of rows, and cut into
blocks of bounded size.  Each block enumerates its distinct prefix digests and gives each a slot by a
minimal perfect hash; a slot keeps its digest, which every lookup is checked against.  Counts are
scattered into flat arrays over the slots and added up along the parents' slots, deepest nodes first.

A subtree that lies inside one block is finished there.  Only the openings of a block's first and last
conversation can go on in other blocks: at most twice the depth of a block.  Their parts are added up
by Spark and go through the same arrays once more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import map_batches, mixed
from concord.session import materialize

BLOCK_TURNS = 500_000
ROOT = b"\0" * 16
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

_NODES = ("node binary, parent binary, open boolean, depth bigint, first {0}, parent_first {0}, n_convs bigint, "
          "n_children bigint, n_leaves bigint, size bigint, saved bigint, ends array<{0}>")


class SlotTable:
    """A minimal perfect hash of distinct 16-byte digests: each gets one of as many slots as there are.

    Digests that have a place of a level's bit array to themselves get the next slots; the others go on
    to the next level.  Each slot keeps its digest, so a digest that was never entered is found out.
    """

    def __init__(self, digests: np.ndarray):
        self.levels, self.held = [], np.zeros((0, 2), np.uint64)
        left = digests.view(np.uint64).reshape(-1, 2)
        while len(left):
            place = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append((alone, len(self.held) + np.cumsum(alone) - 1))
            own = alone[place]
            self.held = np.concatenate([self.held, left[own][np.argsort(place[own])]])
            left = left[~own]

    @staticmethod
    def _places(pairs: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed((pairs[:, 0] + np.uint64(level)) * _SPREAD ^ pairs[:, 1]) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that have none."""
        pairs = digests.view(np.uint64).reshape(-1, 2)
        found, left = np.full(len(pairs), -1), np.arange(len(pairs))
        for level, (alone, slot) in enumerate(self.levels):
            place = self._places(pairs[left], level, len(alone))
            found[left[alone[place]]] = slot[place[alone[place]]]
            left = left[~alone[place]]
        known = found >= 0
        known[known] = (self.held[found[known]] == pairs[known]).all(1)
        return np.where(known, found, -1)


def add_up(parent: np.ndarray, depth: np.ndarray, *values: np.ndarray) -> None:
    """Add every node's values to its parent's, the deepest nodes first; -1 stands for no parent."""
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        for value in values:
            np.add.at(value, parent[level], value[level])


def _paths(batches):
    """The digest of every opening of a conversation, from its turns' digests in order."""
    for batch in batches:
        found = []
        for turns in batch.column("turns").to_pylist():
            last, path = ROOT, []
            for turn in turns or ():
                last = hashlib.blake2b(last + turn["digest"], digest_size=16).digest()
                path.append(last)
            found.append(path)
        sizes = [[turn["size"] for turn in turns or ()] for turns in batch.column("turns").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv"), pa.array(found, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))],
            names=["conv", "path", "sizes"])


def _block_nodes(convs: list, paths: list[list[bytes]], sizes: list[list[int]]) -> pa.RecordBatch:
    """The nodes of a block of conversations in the order of their paths; those that may go on are open."""
    lengths = np.array([len(p) for p in paths])
    digests = np.frombuffer(b"".join([ROOT, *(d for p in paths for d in p)]), "V16")
    conv = np.repeat(np.arange(len(paths)), lengths)
    depth = np.concatenate([[0], np.arange(len(conv)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1])
    before = np.where(depth[1:] == 1, 0, np.arange(len(conv)))
    table = SlotTable(np.unique(digests))
    slot = table.slots(digests)
    n = len(table.held)

    at_depth, size, parent = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, -1)
    at_depth[slot], parent[slot[1:]] = depth, slot[before]
    size[slot[1:]] = np.fromiter((x for own in sizes for x in own), np.int64, len(conv))
    n_convs = np.bincount(slot[1:], minlength=n)
    n_convs[slot[0]] = len(paths)
    least = np.full(n, len(paths))
    rank = np.argsort(np.argsort(np.array(convs, object), kind="stable"), kind="stable")
    np.minimum.at(least, slot[1:], rank[conv])
    least[slot[0]] = 0
    n_children = np.bincount(parent[parent >= 0], minlength=n)

    is_open = np.zeros(n, bool)
    for path in (paths[0], paths[-1]):
        is_open[table.slots(np.frombuffer(b"".join([ROOT, *path]), "V16"))] = True
    # What is open is not a leaf, not counted and not a child until all its parts are together.
    leaves = ((n_children == 0) & ~is_open).astype(np.int64)
    saved = np.where(is_open, 0, (n_convs - 1) * size)
    n_children -= np.bincount(parent[is_open & (parent >= 0)], minlength=n)
    add_up(np.where(is_open, -1, parent), at_depth, leaves, saved)

    by_rank = sorted(convs)
    ends: list[list] = [[] for _ in range(n)]
    last = np.concatenate([[0], np.cumsum(lengths)])[1:]
    for k, own in enumerate(convs):
        ends[slot[last[k]] if lengths[k] else slot[0]].append(own)
    above = np.where(parent < 0, slot[0], parent)
    first = [by_rank[k] for k in least]
    held = [x.tobytes() for x in table.held]
    return pa.table({
        "node": pa.array(held, pa.binary()),
        "parent": pa.array([None if p < 0 else held[p] for p in parent], pa.binary()),
        "open": is_open, "depth": at_depth, "first": first,
        # The first conversation of an open parent is known when its parts are together.
        "parent_first": [None if is_open[p] else first[p] for p in above],
        "n_convs": n_convs, "n_children": n_children, "n_leaves": leaves, "size": size, "saved": saved,
        "ends": [sorted(x) for x in ends]})


def _blocks(schema: pa.Schema, block_turns: int):
    def blocks(batches) -> Iterator[pa.RecordBatch]:
        convs, paths, sizes, turns = [], [], [], 0
        for batch in batches:
            for conv, path, size in zip(*(batch.column(c).to_pylist() for c in ("conv", "path", "sizes"))):
                convs.append(conv)
                paths.append(path)
                sizes.append(size)
                turns += len(path) + 1
                if turns >= block_turns:
                    yield from _block_nodes(convs, paths, sizes).cast(schema).to_batches(10_000)
                    convs, paths, sizes, turns = [], [], [], 0
        if convs:
            yield from _block_nodes(convs, paths, sizes).cast(schema).to_batches(10_000)
    return blocks


def _crown(batches):
    """Finish the nodes that lay in several blocks: their parts have been added up, their subtrees not."""
    parts = list(batches)
    if not sum(map(len, parts)):
        return
    nodes = pa.Table.from_batches(parts)
    held = nodes["node"].to_pylist()
    table = SlotTable(np.frombuffer(b"".join(held), "V16"))
    order = table.slots(np.frombuffer(b"".join(held), "V16"))
    parent_of = np.frombuffer(b"".join(p or b"\xff" * 16 for p in nodes["parent"].to_pylist()), "V16")
    values = {c: np.zeros(len(nodes), np.int64) for c in ("depth", "n_convs", "n_children", "n_leaves", "size", "saved")}
    for name, value in values.items():
        value[order] = nodes[name].to_numpy()
    parent = np.full(len(nodes), -1)
    parent[order] = table.slots(parent_of)
    values["n_children"] += np.bincount(parent[parent >= 0], minlength=len(nodes))
    values["n_leaves"] += values["n_children"] == 0
    values["saved"] += (values["n_convs"] - 1) * values["size"]
    add_up(parent, values["depth"], values["n_leaves"], values["saved"])
    first = np.empty(len(nodes), object)
    first[order] = nodes["first"].to_pylist()
    done = {name: value[order] for name, value in values.items()}
    above = [None if p < 0 else first[p] for p in parent[order]]
    yield from pa.table({
        "node": nodes["node"], "parent": nodes["parent"], "depth": done["depth"], "first": nodes["first"],
        "parent_first": pa.array(above, nodes["first"].type), "n_convs": done["n_convs"],
        "n_children": done["n_children"], "n_leaves": done["n_leaves"], "saved": done["saved"]}).to_batches(10_000)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                      block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at each.

    A node is a distinct sequence of first turns (role and text); the root is the empty one.  ``nodes``
    has a row for each: ``node`` (its digest), ``parent``, ``depth``, ``first`` (the smallest conversation
    that starts with it), ``parent_first``, ``n_convs``, ``n_children``, and over its subtree ``n_leaves``
    and ``saved``: the bytes of text that need not be read again if shared openings are read once.
    ``ends`` has ``node``, ``first`` and ``convs``, ascending; the conversations of a node may be spread
    over several rows, in the order of ``first``.

    Turns are taken in the order of ``turn_col``, null first, then of role and the start of the text.  Repeated turns stay;
    null roles and texts are empty ones.  Turns without a conversation are left out.  ``conversations``
    may name further ones, which have no turns.  Without any conversation there are no nodes.  Other
    columns are not read.  The digests of one conversation, 16 bytes a turn, are held in memory.
    """
    kind = dict(turns.dtypes)[conv_col]
    role, text = (F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (role_col, text_col))
    told = turns.filter(F.col(f"`{conv_col}`").isNotNull()).select(
        F.col(f"`{conv_col}`").alias("conv"), F.struct(
            F.col(f"`{turn_col}`").alias("turn"), role.alias("role"), F.substring(text, 1, 64).alias("start"),
            F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("digest"),
            F.octet_length(text).cast("long").alias("size")).alias("told"))
    grouped = told.groupBy("conv").agg(F.transform(
        F.sort_array(F.collect_list("told")), lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns"))
    if conversations is not None:
        named = conversations.select(F.col(f"`{conv_col}`").alias("conv")).filter("conv is not null").distinct()
        grouped = named.join(grouped, "conv", "full")
    paths = materialize(map_batches(grouped, _paths, f"conv {kind}, path array<binary>, sizes array<bigint>"), "paths")
    schema = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("open", pa.bool_()), ("depth", pa.int64()),
                        ("first", arrow := _arrow_type(paths, "conv")), ("parent_first", arrow),
                        *((c, pa.int64()) for c in ("n_convs", "n_children", "n_leaves", "size", "saved")),
                        ("ends", pa.list_(arrow))])
    parts = materialize(map_batches(paths.repartitionByRange("path", "conv").sortWithinPartitions("path", "conv"),
                                    _blocks(schema, block_turns), _NODES.format(kind)), "nodes")
    joined = parts.filter("open").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("first").alias("first"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")], F.first("size").alias("size"))
    columns = ["node", "parent", "depth", "first", "parent_first", "n_convs", "n_children", "n_leaves", "saved"]
    crown = materialize(map_batches(joined.coalesce(1), _crown, (
        f"node binary, parent binary, depth bigint, first {kind}, parent_first {kind}, n_convs bigint, "
        "n_children bigint, n_leaves bigint, saved bigint")), "crown")
    closed = parts.filter("not open")
    under = closed.filter("parent_first is null").drop("parent_first").join(
        crown.select(F.col("node").alias("parent"), F.col("first").alias("parent_first")), "parent")
    nodes = (closed.filter("parent_first is not null").select(columns).unionByName(under.select(columns))
             .unionByName(crown.select(columns)))
    ends = parts.filter(F.size("ends") > 0).select("node", F.element_at("ends", 1).alias("first"), F.col("ends").alias("convs"))
    return nodes, ends


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(df.schema[column].dataType)


def _hash_ends(batches):
    """SHA-256 of each node's conversations, comma-joined; a node's rows follow each other in order."""
    node, sha = None, None
    for batch in batches:
        nodes, hashes = [], []
        for own, convs in zip(batch.column("node").to_pylist(), batch.column("convs").to_pylist()):
            listed = ",".join(map(str, convs)).encode()
            if own == node:
                sha.update(b"," + listed)
                continue
            if node is not None:
                nodes.append(node)
                hashes.append(sha.hexdigest())
            node, sha = own, hashlib.sha256(listed)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], names=["node", "sha"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([sha.hexdigest()])], names=["node", "sha"])


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie with its smallest conversation, its counts over members and subtree, and a
    hash of the conversations that end there."""
    nodes, ends = conversation_trie(turns, conversations)
    hashed = map_batches(ends.repartition("node").sortWithinPartitions("node", "first").select("node", "convs"),
                         _hash_ends, "node binary, sha string")
    return nodes.join(hashed, "node", "left").select(
        F.col("first").alias("conv_id"), "depth", F.col("parent_first").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("sha", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
