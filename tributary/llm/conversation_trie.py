"""A prefix tree of conversations, from vertical bitmaps.

Conversations that begin with the same turns share nodes of the tree, so it
shows how much text a cache of prefixes would save. The ids are cut into
shards. Within a shard an index maps (position, turn) to the bitset of the
conversations that have this turn there. A depth-first walk intersects the
bitset of a node with the postings of the next position: what is left of a
posting is a child. Popcounts and end lists follow from the bitsets.

Shards only share what they know of equal prefixes: one row per node and
shard. However many conversations begin alike, they meet as a few bitsets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.frames import whole_groups
from tributary.session import new_run_dir

#: Ids of a shard, as a power of two.
SHARD_BITS = 10
NODE = ("shard long, at int, size int, parent_at int, depth int, path1 long, path2 long, first_id long, n_convs long, "
        "tokens long, ends_from long, ends binary")
PART = ("depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_from long, ends binary")


def hashed_turns(turns: DataFrame, conversation_ids: DataFrame | None = None) -> DataFrame:
    """Turns as two hashes and a length, before anything is shuffled; ids without turns get a row without length."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].cast("long").alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("hash1"), F.xxhash64(F.lit(2), text, role).alias("hash2"),
        F.length(text).cast("long").alias("tokens"))
    if conversation_ids is not None:
        bare = conversation_ids.select(conversation_ids["conv_id"].cast("long").alias("conv_id"))
        rows = rows.unionByName(bare, allowMissingColumns=True)
    return rows.where("conv_id is not null").withColumn("shard", F.shiftright("conv_id", SHARD_BITS))


def _mixed(hashes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The hash of each turn at its place; their sums tell prefixes apart."""
    mixed = hashes.view(np.uint64) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


class _Shard:
    """The conversations of one shard; ``slot`` is an id's place in it, and its bit in the bitsets."""

    def __init__(self, shard: int, ids: np.ndarray, hashes: list[np.ndarray], tokens: np.ndarray, real: np.ndarray):
        self.shard, self.low_id = shard, shard << SHARD_BITS
        slots = ids - self.low_id
        self.members = np.unique(slots)
        slots, self.tokens = slots[real], tokens[real]
        self.length = np.bincount(slots, minlength=1 << SHARD_BITS)
        self.start = np.cumsum(self.length) - self.length
        place = np.arange(len(slots)) - self.start[slots]
        keys = [_mixed(h[real], place) for h in hashes]
        self.paths = [np.cumsum(k) for k in keys]
        self.before = [p - k for p, k in zip(self.paths, keys)]
        self._index(slots, keys, place)

    def _index(self, slots: np.ndarray, keys: list[np.ndarray], place: np.ndarray) -> None:
        """Postings of the (position, turn) pairs that several conversations have."""
        order = np.lexsort((*keys, place))
        fresh = np.ones(len(order), bool)
        fresh[1:] = np.any([x[order][1:] != x[order][:-1] for x in (*keys, place)], axis=0)
        group = np.cumsum(fresh) - 1
        self.pair = np.empty(len(order), np.int64)
        self.pair[order] = group
        self.postings: dict[int, int] = {}
        shared = np.bincount(group)[group] > 1 if len(group) else group.astype(bool)
        for pair, slot in zip(group[shared].tolist(), slots[order][shared].tolist()):
            self.postings[pair] = self.postings.get(pair, 0) | 1 << slot
        self.ending: dict[int, int] = {}
        for slot in self.members.tolist():
            depth = int(self.length[slot])
            self.ending[depth] = self.ending.get(depth, 0) | 1 << slot

    def walk(self) -> list[list]:
        """Nodes in depth-first order: [number, parent's number, depth, lowest slot, popcount, ends, subtree size].

        A conversation that is alone from some depth on gives one entry for the rest of its turns.
        """
        found: list[list] = []
        at = 0
        stack = [(sum(1 << s for s in self.members.tolist()), 0, -1, -1)]
        while stack:
            bits, depth, parent_at, parent = stack.pop()
            slot = (bits & -bits).bit_length() - 1
            count = bits.bit_count()
            if count == 1:
                size = int(self.length[slot]) - depth + 1
                found.append([at, parent_at, depth, slot, 1, bits, size, parent])
                at += size
                continue
            ends = bits & self.ending.get(depth, 0)
            here = len(found)
            found.append([at, parent_at, depth, slot, count, ends, 1, parent])
            rest = bits ^ ends
            while rest:
                slot = (rest & -rest).bit_length() - 1
                child = rest & self.postings.get(int(self.pair[self.start[slot] + depth]), 1 << slot)
                stack.append((child, depth + 1, at, here))
                rest ^= child
            at += 1
        for node in reversed(found):
            if node[7] >= 0:
                found[node[7]][6] += node[6]
        return found

    def nodes(self) -> pa.RecordBatch:
        found = self.walk()
        at, parent_at, depth, slot, count, size = (np.array([n[k] for n in found], np.int64) for k in (0, 1, 2, 3, 4, 6))
        # Entries of lone conversations unfold into a node per turn.
        runs = np.where(count == 1, size, 1)
        entry = np.repeat(np.arange(len(found)), runs)
        step = np.arange(len(entry)) - np.repeat(np.cumsum(runs) - runs, runs)
        depths, slots = depth[entry] + step, slot[entry]
        row = self.start[slots] + depths - 1
        deep = depths > 0

        def per_turn(values: np.ndarray) -> np.ndarray:
            out = np.zeros(len(entry), values.dtype)
            out[deep] = values[row[deep]]
            return out

        paths = []
        for path, before in zip(self.paths, self.before):
            origin = np.zeros(len(entry), np.uint64)
            origin[deep] = before[self.start[slots[deep]]]
            paths.append((per_turn(path) - origin).view(np.int64))
        last = step == runs[entry] - 1
        ends_from, ends = [None] * len(entry), [None] * len(entry)
        for k in np.flatnonzero(last).tolist():
            bits = found[entry[k]][5]
            if bits:
                low = (bits & -bits).bit_length() - 1
                bits >>= low
                ends_from[k], ends[k] = self.low_id + low, bits.to_bytes((bits.bit_length() + 7) // 8, "little")
        number = at[entry] + step
        columns = [
            np.full(len(entry), self.shard), number.astype(np.int32), (size[entry] - step).astype(np.int32),
            np.where(step > 0, number - 1, parent_at[entry]).astype(np.int32), depths.astype(np.int32), *paths,
            self.low_id + slots, count[entry], per_turn(self.tokens)]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.array(ends_from, pa.int64()), pa.array(ends, pa.binary())],
            [field.split()[0] for field in NODE.split(", ")])


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, "shard"):
        shards = batch.column("shard").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for a, b in zip(edges, edges[1:]):
            part = batch.slice(a, b - a)
            real = part.column("tokens").is_valid().to_numpy(zero_copy_only=False)
            hashes = [part.column(c).fill_null(0).to_numpy() for c in ("hash1", "hash2")]
            yield _Shard(int(shards[a]), part.column("conv_id").to_numpy(), hashes,
                         part.column("tokens").fill_null(0).to_numpy(), real).nodes()


def _subtree_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each shard adds to its nodes. A subtree is a range of numbers, so running totals give its sums.

    Of the shards that know a node, its owner counts it.
    """
    for batch in whole_groups(batches, "shard"):
        shard, at, size, parent_at, tokens, own, leaf, n_convs, conv_id = (
            batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
            for c in ("shard", "at", "size", "parent_at", "tokens", "own", "leaf", "n_convs", "conv_id"))
        here = np.arange(len(shard))
        parent = np.where(parent_at < 0, -1, here - at + parent_at)

        def in_subtree(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(values)])
            return total[here + size] - total[here]

        below = parent >= 0
        children = np.bincount(parent[below], weights=own[below], minlength=len(shard)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column("depth"), batch.column("conv_id"),
            pa.array(np.where(below, conv_id[parent], 0), mask=~below), batch.column("n_convs"), pa.array(children),
            pa.array(in_subtree(own * leaf)), pa.array(in_subtree((n_convs - own) * tokens)),
            batch.column("ends_from"), batch.column("ends")], [field.split()[0] for field in PART.split(", ")])


def tree_parts(turns: DataFrame, conversation_ids: DataFrame | None = None) -> DataFrame:
    """The tree as one row per node and shard, kept in shared storage.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are taken by number, null first, and those of one
    number in an order that depends on their content alone. Null roles and
    texts count as empty; rows without ``conv_id`` are left out.
    ``conversation_ids`` may name conversations that have no turns: they end
    at the root. The turns of one shard, as hashes, must fit into a task.

    A node is known by ``depth`` and ``conv_id``, its smallest member. Counts
    add up over its rows. ``ends`` is a bitmap (lowest bit first) of the
    conversations that end there; bit 0 stands for the id ``ends_from``.
    """
    folder = new_run_dir(turns.sparkSession, "conversation-tree")
    rows = hashed_turns(turns, conversation_ids).repartition("shard").sortWithinPartitions(
        "shard", "conv_id", F.asc_nulls_first("turn"), "hash1", "hash2")
    nodes = rows.select("shard", "conv_id", "hash1", "hash2", "tokens").mapInArrow(_shard_nodes, NODE)
    same = Window.partitionBy("path1", "path2", "depth")
    known = nodes.select(
        "*", F.min("first_id").over(same).alias("conv_id"),
        (F.col("shard") == F.min("shard").over(same)).cast("int").alias("own"),
        (F.max("size").over(same) == 1).cast("int").alias("leaf"))
    known.repartition("shard").sortWithinPartitions("shard", "at").mapInArrow(_subtree_sums, PART).write.parquet(folder)
    return turns.sparkSession.read.parquet(folder)


def tree_nodes(parts: DataFrame) -> DataFrame:
    """One row per node: its smallest member and parent, members, children, leaves below, and characters saved below."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return parts.groupBy("depth", "conv_id").agg(F.min("parent_conv_id").alias("parent_conv_id"), *sums)


def end_digests(parts: DataFrame) -> DataFrame:
    """(``depth``, ``conv_id``, ``ends_sha256``) of the nodes where conversations end.

    The digest is that of their ids in ascending order, comma-joined. Bitmaps
    stream through it one by one, so a node may end any number of conversations.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            depths, ids, digests = zip(*done) if done else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(depths, pa.int32()), pa.array(ids, pa.int64()), pa.array(digests, pa.string())],
                ["depth", "conv_id", "ends_sha256"])

        for batch in batches:
            done = []
            for depth, conv_id, low, bitmap in zip(*(batch.column(k).to_pylist() for k in range(4))):
                bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
                listed = ",".join(map(str, (np.flatnonzero(bits) + low).tolist())).encode()
                if (depth, conv_id) == node:
                    state.update(b"," + listed)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (depth, conv_id), hashlib.sha256(listed)
            yield rows(done)
        if node:
            yield rows([(*node, state.hexdigest())])

    ends = parts.where("ends is not null").select("depth", "conv_id", "ends_from", "ends")
    return ends.repartition("depth", "conv_id").sortWithinPartitions("depth", "conv_id", "ends_from").mapInArrow(
        digest, "depth int, conv_id long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversation_ids: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree with a digest of the conversations that end at each; see :func:`tree_parts`."""
    parts = tree_parts(turns, conversation_ids)
    return tree_nodes(parts).join(end_digests(parts), ["depth", "conv_id"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
