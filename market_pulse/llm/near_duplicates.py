"""Finding all near-duplicate texts by their word shingles (Jaccard similarity join).

Candidates come from PartEnum signatures.  Sets of similar size form a
band.  Two sets of a band that are similar enough differ in at most k
shingles, so when the space of hashes is cut into k + 1 parts, they agree
in at least one part.  A signature is a part's content: similar sets share
one.  A set also signs for the band below when a partner may be there.

Sets that signatures connect inside a band are a group of candidates, and are
compared exactly.  Bands don't join each other's groups: a set that signs for
two bands is a member of a group in each.  Before that, sets leave that share
too few signatures for any link, then those whose shingles are too rarely found
in other candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_pulse.llm.common import bit_filter, in_slices, maybe_in, stored
from market_pulse.llm.components import components
from market_pulse.llm.hashing import Powers, mix, shingles, texts

#: Sets below this size have too few shingles for parts; see ``signatures``.
SMALL = 40
BAND = 1.5
#: Turns the key of a set into the name that it has in the band below its own.
BELOW = 0x5851F42D4C957F2D
#: Shingles that one task compares at once.
BLOCK_SHINGLES = 2_000_000
#: Shingles that one task counts at once.
COUNTED_SHINGLES = 1_000_000


def bands(n: int, percent: int) -> list[tuple[int, int]]:
    """The bands that a set of ``n`` shingles signs for, its own first, and into how many parts each cuts the hashes."""
    s = percent / 100
    own = int(np.log(n / SMALL) / np.log(BAND) + 1e-9) if n >= SMALL else -1
    tops = [(band, SMALL * BAND ** (band + 1)) for band in (own, own - 1) if band >= -1]
    return [(band, int(top * (1 + 1 / s) * (1 - s) / (1 + s)) + 1) for band, top in tops if n <= top / s]


def part_of(members: np.ndarray, parts: int) -> np.ndarray:
    """The part that each hash falls into."""
    return (members >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def least_shared(members: np.ndarray, percent: int) -> list[int]:
    """For each list of ``signatures``, how many of them every similar set has too.

    Each signature that a similar set lacks takes at least one of the shingles on which the two may differ.
    """
    n, s = len(members), percent / 100
    differing = int(n * (1 + 1 / s) * (1 - s) / (1 + s) + 1e-9)
    return [1 if band == -1 else 1 + int(np.count_nonzero(np.diff(part_of(members, parts)))) - differing
            for band, parts in bands(n, percent)]


def signatures(members: np.ndarray, percent: int = 80) -> list[np.ndarray]:
    """Signatures of a set (ascending hashes) for its own band and, if a partner may be there, the one below.

    Any set at least ``percent`` similar shares one of them in one of the
    bands.  With similarity s the larger set has at most 1 / s times the
    shingles, and of n + n / s shingles at most (1 - s) / (1 + s) differ.
    The lowest band holds the small sets, which sign with single shingles: of
    the smallest hashes, one more than may be missing in the partner.
    """
    n, s = len(members), percent / 100
    found = []
    for band, parts in bands(n, percent):
        if band == -1:
            found.append(mix(members[:int(n * (1 - s) + 1e-9) + 1]))
            continue
        part = part_of(members, parts)
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        content = np.add.reduceat(mix(members), first)
        found.append(mix(content + mix(part[first] + np.uint64(band << 40))))
    return found


def set_key(members: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mix(np.array([mix(members).sum() + np.uint64(len(members))]))[0].astype(np.int64))


def link(sets: list[np.ndarray], percent: int = 80) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets as far as links of at least ``percent`` similarity reach.

    A set's overlap with all others is read off the lists of the sets that
    hold each shingle.  Not every set needs that: the neighbours of a center
    are connected through it.  Two such neighbourhoods can't touch when
    their centers are far enough apart (Jaccard distance is a metric), so
    only sets outside of them, and the centers, look up their partners.
    """
    sizes = np.array([len(s) for s in sets])
    joined = np.concatenate(sets)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    new = np.r_[True, joined[1:] != joined[:-1]]
    del joined
    starts, last = np.flatnonzero(new), np.cumsum(sizes)
    ends = np.r_[starts[1:], len(order)]
    holders = (ends - starts).astype(np.int32)
    shingle = np.empty(len(order), np.int32)
    shingle[order] = np.cumsum(new, dtype=np.int32) - 1
    by_shingle = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    del order, new

    def look_up(i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sets similar enough to set i; all that share a shingle with it, and how similar they are."""
        own = shingle[last[i] - sizes[i]:last[i]]
        own = own[holders[own] > 1]
        if not len(own):
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        touched, both = np.unique(np.concatenate([by_shingle[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist())]),
                                  return_counts=True)
        union = sizes[touched] + sizes[i] - both
        return touched[(100 * both >= percent * union) & (touched != i)], touched, both / union

    pairs, covered, looked = [], np.zeros(len(sets), bool), np.zeros(len(sets), bool)
    # A typical member of a large group shares its shingles with most others.
    typical = np.add.reduceat(holders[shingle], last - sizes, dtype=float) / sizes
    apart = 3 * (1 - percent / 100)
    most_centers = len(sets) if apart < 1 else 1
    barred = np.zeros(len(sets), bool)  # too close to a center to be one
    for i in np.argsort(-typical, kind="stable").tolist():
        if typical[i] < 8 or looked.sum() >= most_centers:
            break
        if barred[i] or covered[i]:
            continue
        near, touched, similarity = look_up(i)
        looked[i] = True
        pairs += [(i, j) for j in near.tolist()]
        covered[near] = True
        barred[touched[1 - similarity <= apart + 1e-9]] = True
    for i in np.flatnonzero(~covered & ~looked).tolist():
        pairs += [(i, j) for j in look_up(i)[0].tolist()]
    return pairs


def signed_sets(docs: DataFrame, text: str, percent: int) -> DataFrame:
    """(signature, key) of every text's set; for the band below, its key is changed by ``BELOW``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, known = Powers(), set()
        for batch in in_slices(batches):
            found, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for t in texts(batch, 0):
                members = shingles(t, powers)
                if len(members) and (key := set_key(members)) not in known:
                    known.add(key)
                    for node, signed in zip((key, key ^ BELOW), signatures(members, percent)):
                        found.append(signed)
                        nodes.append(np.full(len(signed), node))
            yield pa.record_batch({"signature": pa.array(np.concatenate(found).view(np.int64)),
                                   "key": pa.array(np.concatenate(nodes))})

    return docs.select(text).mapInArrow(sign, "signature bigint, key bigint")


def candidate_links(signed: DataFrame) -> DataFrame:
    """(a, b, shared): keys of sets that share signatures with b, the smallest of those sets' keys, and how many.

    A pair can come in several rows.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (None, 0)  # the signature that the previous batch ended with, and its smallest key
        for batch in batches:
            signature, key = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(key):
                continue
            first = np.flatnonzero(np.r_[True, signature[1:] != signature[:-1]])
            low = key[first].copy()
            if signature[0] == last[0]:
                low[0] = last[1]
            last = (signature[-1], low[-1])
            low = np.repeat(low, np.diff(np.r_[first, len(key)]))
            links, shared = np.unique(np.stack([key, low], 1)[key != low], axis=0, return_counts=True)
            yield pa.record_batch({"a": pa.array(links[:, 0].copy()), "b": pa.array(links[:, 1].copy()), "shared": pa.array(shared)})

    return (signed.repartition("signature").sortWithinPartitions("signature", "key")
            .mapInArrow(pair, "a bigint, b bigint, shared bigint"))


def candidate_groups(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, component, key, size) of the ``nodes`` that ``links`` connect and that share enough signatures for a partner.

    A node shares at most as many as all its links together.  It leaves after the groups are formed, so the
    others stay connected.
    """
    links = stored(links.groupBy("a", "b").agg(F.sum("shared").alias("shared")), "candidates")
    shared = links.select(F.explode(F.array("a", "b")).alias("node"), "shared").groupBy("node").agg(F.sum("shared").alias("shared"))
    return (components(links).join(nodes, "node").join(shared, "node")
            .filter(F.col("shared") >= F.col("needed")).select("node", "component", "key", "size"))


def rows_in(groups: DataFrame, sets: DataFrame) -> np.ndarray:
    """A filter of the hashed ids of texts whose sets are in ``groups``, so that other texts need no hashing again."""
    found = sets.join(groups.select("key").distinct(), "key", "left_semi")
    return bit_filter(found.select(F.xxhash64("id").alias("row")), "row")


def possible_partners(docs: DataFrame, id: str, text: str, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``groups`` whose sets have at least ``percent`` of their shingles in other sets of ``groups`` too.

    Sets with fewer can't have a link.  The shingles are counted by ranges of their
    hashes, so that each travels once; of those that many sets of a batch
    hold, two copies are enough.  Equal slots of different shingles can only
    keep a set too many.  What a batch has for a range, and what a range found, travels as a few packed
    rows: (keys, how many slots follow for each, slots), all as bytes.
    """
    n_shingles = groups.agg(F.sum("size")).first()[0] or 0
    ranges, buckets = 1 + n_shingles // COUNTED_SHINGLES, 1 + n_shingles // (16 * COUNTED_SHINGLES)
    candidates = docs.sparkSession.sparkContext.broadcast(rows_in(groups, sets))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, known = Powers(), set()
        for batch in in_slices(batches):
            keys, sets = [], []
            for t, row in zip(texts(batch, 0), batch.column(1).to_pylist()):
                members = shingles(t, powers) if maybe_in(candidates.value, row) else ()
                if len(members) and (key := set_key(members)) not in known:
                    known.add(key)
                    keys.append(key)
                    sets.append(members)
            if not sets:
                continue
            shingle, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(m) for m in sets])
            order = np.argsort(shingle, kind="stable")
            shingle, owner = shingle[order], owner[order]
            third = np.r_[False, False, shingle[2:] == shingle[:-2]][:len(shingle)]
            sure = np.bincount(owner[third], minlength=len(sets))
            shingle, owner = shingle[~third], owner[~third]
            part = ((shingle >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            order = np.lexsort((owner, part))
            part, owner, slot = part[order], owner[order], shingle[order].astype("<u4")
            first = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])])
            # One row for each range: its sets' keys and slots.  The sure ones join the first range.
            keys, lengths = np.array(keys, np.int64), np.diff(np.r_[first, len(slot)])
            new = np.flatnonzero(np.r_[True, part[first][1:] != part[first][:-1]]) if len(first) else np.zeros(0, int)
            held = np.split(keys[owner[first]], new[1:]) if len(new) else []
            yield pa.record_batch({
                "part": pa.array(np.r_[part[first][new], keys[:1] % ranges]),
                "keys": pa.array([x.tobytes() for x in held] + [keys.tobytes()], pa.binary()),
                "lengths": pa.array([x.astype("<i4").tobytes() for x in np.split(lengths, new[1:])[:len(new)]] + [bytes(4 * len(keys))], pa.binary()),
                "slots": pa.array([x.tobytes() for x in np.split(slot, first[new[1:]])[:len(new)]] + [b""], pa.binary()),
                "sure": pa.array([b""] * len(new) + [sure.astype("<i8").tobytes()], pa.binary())})

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        sure = np.concatenate([np.frombuffer(s or bytes(len(k)), "<i8") for k, s in zip(rows["keys"], rows["sure"])])
        keys, which = np.unique(np.frombuffer(b"".join(rows["keys"]), np.int64), return_inverse=True)
        owner = np.repeat(which, np.frombuffer(b"".join(rows["lengths"]), "<i4")).astype(np.uint64)
        held = np.frombuffer(b"".join(rows["slots"]), "<u4").astype(np.uint64) << np.uint64(32)
        held |= owner
        held = np.unique(held)
        slot, owner = held >> np.uint64(32), (held & np.uint64(0xFFFFFFFF)).astype(int)
        same = slot[1:] == slot[:-1]
        shared = (np.r_[False, same] | np.r_[same, False])[:len(slot)]
        total = np.bincount(owner[shared], minlength=len(keys)) + np.bincount(which, sure, len(keys)).astype(int)
        found = [np.flatnonzero(keys % buckets == bucket) for bucket in range(buckets)]
        return pd.DataFrame({"bucket": range(buckets), "keys": [keys[i].tobytes() for i in found],
                             "shared": [total[i].tobytes() for i in found]})

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        keys, which = np.unique(np.frombuffer(b"".join(rows["keys"]), np.int64), return_inverse=True)
        shared = np.frombuffer(b"".join(rows["shared"]), np.int64)
        return pd.DataFrame({"key": keys, "shared": np.bincount(which, shared, len(keys)).astype(int)})

    shared = (docs.select(text, F.xxhash64(id)).mapInArrow(deal, "part bigint, keys binary, lengths binary, slots binary, sure binary")
              .groupBy("part").applyInPandas(count, "bucket bigint, keys binary, shared binary")
              .groupBy("bucket").applyInPandas(add_up, "key bigint, shared bigint"))
    return groups.join(shared, "key").filter(100 * F.col("shared") >= percent * F.col("size")).drop("shared")


def gathered_sets(docs: DataFrame, id: str, text: str, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, key, members) of every text's set for each of its nodes in ``groups``, and a few others."""
    candidates = docs.sparkSession.sparkContext.broadcast(bit_filter(groups, "node"))
    rows = docs.sparkSession.sparkContext.broadcast(rows_in(groups, sets))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, known = Powers(), set()
        for batch in in_slices(batches):
            nodes, keys, sets = [], [], []
            for t, row in zip(texts(batch, 0), batch.column(1).to_pylist()):
                members = shingles(t, powers) if maybe_in(rows.value, row) else ()
                if len(members) and (key := set_key(members)) not in known:
                    known.add(key)
                    for node in (key, key ^ BELOW):
                        if maybe_in(candidates.value, node):
                            nodes.append(node)
                            keys.append(key)
                            sets.append(members.tobytes())
            yield pa.record_batch({"node": pa.array(nodes, pa.int64()), "key": pa.array(keys, pa.int64()),
                                   "members": pa.array(sets, pa.binary())})

    return docs.select(text, F.xxhash64(id)).mapInArrow(gather, "node bigint, key bigint, members binary")


def exact_links(gathered: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that connect the sets of each candidate group as far as similarity allows.

    ``gathered`` has each set's ``node``, ``key`` and ``members``, ``groups`` each
    node's ``component`` and ``size``.  A set can be in several groups.
    A group with more members than one task should hold is cut into blocks,
    and every pair of blocks is compared.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("key")
        keys = rows["key"].to_numpy()
        pairs = np.array(link([np.frombuffer(m, np.uint64) for m in rows["members"]], percent), int).reshape(-1, 2)
        return pd.DataFrame({"a": keys[pairs[:, 0]], "b": keys[pairs[:, 1]]})

    # Small groups share tasks: sets of different groups are never similar, so comparing them does no harm.
    half = BLOCK_SHINGLES // 2
    weights = groups.groupBy("component").agg(F.sum("size").alias("size"))
    pools = 1 + (groups.agg(F.sum("size")).first()[0] or 0) // half
    large = F.col("size") > half
    blocks = weights.select(
        "component", F.when(large, F.ceil(F.col("size") / half)).otherwise(1).cast("int").alias("blocks"),
        F.when(large, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(pools))).alias("pool"))
    placed = groups.join(blocks, "component").select("node", "pool", "blocks")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own))
    tasks = (gathered.join(placed, "node")
             .withColumn("other", F.explode(others))
             .select("pool", F.least(own, "other").alias("one"), F.greatest(own, "other").alias("two"),
                     "blocks", "key", "members"))
    return tasks.groupBy("pool", "blocks", "one", "two").applyInPandas(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``id``, ``n_shingles`` and ``component_id``.

    Texts are linked when their sets of five-word shingles (A-Z in lower
    case) have a Jaccard similarity of at least ``percent`` / 100;
    ``component_id`` is the smallest id that links lead to.  A text with fewer
    than five words is one shingle.  Null texts and texts without words have
    no shingles and no links.  Rows without an id don't name a component; one
    that has no other rows is named null.  Repeated rows are returned as
    often.  Further columns are ignored.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in in_slices(batches):
            sets = [shingles(t, powers) for t in texts(batch, 1)]
            yield pa.record_batch([batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                                   pa.array([least_shared(s, percent) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                                  names=["id", "size", "key", "needed"])

    schema = T.StructType([T.StructField("id", docs.schema[id].dataType), T.StructField("size", T.LongType()),
                           T.StructField("key", T.LongType()), T.StructField("needed", T.ArrayType(T.LongType()))])
    sets = stored(docs.select(id, text).mapInArrow(measure, schema), "sets")
    sizes = sets.dropna(subset="key").groupBy("key").agg(F.first("size").alias("size"), F.first("needed").alias("needed"))
    nodes = sizes.select("key", "size", F.posexplode("needed").alias("below", "needed")).withColumn(
        "node", F.when(F.col("below") == 1, F.col("key").bitwiseXOR(F.lit(BELOW))).otherwise(F.col("key")))
    groups = stored(candidate_groups(candidate_links(signed_sets(docs, text, percent)), nodes), "groups")
    groups = stored(possible_partners(docs, id, text, groups, sets, percent), "partners")
    linked = components(exact_links(gathered_sets(docs, id, text, groups, sets), groups, percent))

    # Sets without links stand for themselves.
    named = sets.join(linked, sets["key"] == linked["node"], "left").select(
        "id", "size", "key", F.coalesce("component", "key").alias("component"))
    names = stored(named.dropna(subset="key").groupBy("component").agg(F.min("id").alias("component_id")), "names")
    return named.join(names, "component", "left").select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"),
        F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
