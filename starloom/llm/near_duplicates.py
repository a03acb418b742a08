"""Joining documents whose sets of word n-grams are similar, and classing near duplicates.

Chosen-path join: at each node of a random tree a set goes down the branches of a few of its own
n-grams, chosen by a hash that all sets share, so similar sets tend to take the same paths.  Small
buckets are compared by brute force, larger ones are split further, and the runs are repeated
until a pair at the threshold is met with the target recall.  Comparisons in the buckets use short
sketches and only propose groups; then every group's n-gram sets are compared exactly, once.
Equal sets are one class throughout, so copies are never paired with each other, and a large
group is compared in tiles that go to different tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from ..operators.graph import connected_components
from ..session import run_dir
from . import arrays

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Least chance of meeting a pair at the threshold whose buckets had to be split once.
RECALL = 0.999
#: Branches that a set is expected to share with another at the threshold.
SHARED_BRANCHES = 1.5
#: Most sets compared with each other in one task, and most n-grams they may have.
TILE_SETS, TILE_SHINGLES = 1000, 2_000_000
#: N-grams of a comparison that are in memory as a matrix at a time.
PART_SHINGLES = 1 << 18
#: Parts of a sketch; each has the least n-gram hash of its part of the hash range.
SKETCH_PARTS = 64
_HASH_BITS = np.uint64(48)


def runs_for(recall: float) -> int:
    """Runs until a pair at the threshold shares a path of two steps at least once."""
    met = 0.0
    for _ in range(2):
        met = 1 - math.exp(-SHARED_BRANCHES * (met or 1))
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def shingle_sets(texts: arrays.Texts, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each document, and where those of each begin.

    A text of fewer words than ``length``, but not none, has one n-gram of all of them.
    """
    found = arrays.words(texts)
    hashes = arrays.segment_hashes(texts.data, found.starts, found.ends)
    first = arrays.windows(found, length)
    count = np.diff(found.offsets)
    few = np.flatnonzero((count > 0) & (count < length))
    begin = np.concatenate([first, found.offsets[few]])
    end = np.concatenate([first + length, found.offsets[few + 1]])
    document = np.searchsorted(found.offsets, begin, "right") - 1
    if len(texts) > 1 << 16:
        raise ValueError("set spark.sql.execution.arrow.maxRecordsPerBatch to 65536 at most")
    own = np.unique((document.astype(np.uint64) << _HASH_BITS) | (arrays.run_hashes(hashes, begin, end) >> np.uint64(16)))
    return own & np.uint64((1 << 48) - 1), np.searchsorted(own >> _HASH_BITS, np.arange(len(texts) + 1, dtype=np.uint64))


def set_keys(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(arrays.mix(sets), dtype=np.uint64)])
    return arrays.mix(total[offsets[1:]] - total[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _branches(sets: np.ndarray, offsets: np.ndarray, owner: np.ndarray, node: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The branches taken at ``node[i]`` by the set of ``owner[i]``: i and the node reached."""
    size = np.diff(offsets)[owner]
    ends = np.cumsum(size)
    each = np.repeat(np.arange(len(owner)), size)
    tokens = sets[np.arange(len(each)) + np.repeat(offsets[:-1][owner] - (ends - size), size)]
    drawn = arrays.mix(tokens ^ node[each])
    taken = np.flatnonzero(drawn < chance[owner][each])
    return each[taken], arrays.mix(drawn[taken] + node[each[taken]])


def sketches(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """16 bits of the least hash in each part of the range, 0 where a set has none."""
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    spread = arrays.mix(sets)
    part = (spread >> np.uint64(58)).astype(np.int64)
    order = np.lexsort((spread, part, document))
    cell = document[order] * SKETCH_PARTS + part[order]
    first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])[: len(cell)])
    out = np.zeros((len(offsets) - 1) * SKETCH_PARTS, np.uint16)
    out[cell[first]] = (spread[order[first]] & np.uint64(0xFFFF)).astype(np.uint16) | np.uint16(1)
    return out.reshape(-1, SKETCH_PARTS)


_SIGNATURE = StructType([
    StructField("set_key", LongType(), True), StructField("size", IntegerType(), False), StructField("sketch", BinaryType(), False),
    StructField("paths", ArrayType(StructType([StructField("node", LongType(), False), StructField("further", ArrayType(LongType(), False), False)]), False), False)])


def signatures(docs: DataFrame, text: str, similarity: float, runs: int) -> DataFrame:
    """``docs`` with, in place of the text, the key, size, sketch and paths of its n-gram set."""

    def make(column: pa.Array) -> list[pa.Array]:
        parts = []
        for texts in arrays.slices(column):
            sets, offsets = shingle_sets(texts)
            size = np.diff(offsets)
            share = np.minimum(SHARED_BRANCHES / (similarity * np.maximum(size, 1)), 1 - 2**-20)
            chance = (share * 2.0**64).astype(np.uint64)
            everyone = np.flatnonzero(size)
            owners, nodes = [], []
            for run in range(runs):
                root = np.full(len(everyone), arrays.mix(np.array([run + 1], np.uint64))[0])
                at, node = _branches(sets, offsets, everyone, root, chance)
                owners.append(everyone[at])
                nodes.append(node)
            owner, node = np.concatenate(owners), np.concatenate(nodes)
            order = np.argsort(owner, kind="stable")
            owner, node = owner[order], node[order]
            further = [_branches(sets, offsets, owner[lo : lo + 500], node[lo : lo + 500], chance) for lo in range(0, len(owner), 500)]
            at = np.concatenate([a + lo for (a, _), lo in zip(further, range(0, len(owner), 500), strict=True)]) if further else np.zeros(0, int)
            deeper = np.concatenate([n for _, n in further]) if further else np.zeros(0, np.uint64)
            below = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, np.arange(len(owner) + 1)), pa.int32()), pa.array(deeper.view(np.int64)))
            steps = pa.StructArray.from_arrays([pa.array(node.view(np.int64)), below], fields=[pa.field("node", pa.int64(), False), pa.field("further", below.type, False)])
            parts.append([
                pa.array(set_keys(sets, offsets), mask=size == 0), pa.array(size, pa.int32()),
                pa.array([s.tobytes() for s in sketches(sets, offsets)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()), steps)])
        return [pa.concat_arrays(c) for c in zip(*parts, strict=True)]

    return arrays.with_columns(docs, text, _SIGNATURE, make, keep_text=False)


def tiled(members: DataFrame, group: str, key: str, tiles: Column, payload: list[str]) -> DataFrame:
    """Members of each group, listed for every pair of its tiles; ``side`` tells the two tiles apart."""
    own = F.pmod(F.xxhash64(key), tiles)
    spread = members.withColumn("__tiles", tiles).withColumn("__own", own).withColumn("__other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__tiles").cast("long") - 1)))
    return spread.groupBy(group, F.least("__own", "__other").alias("low"), F.greatest("__own", "__other").alias("high")).agg(
        F.collect_list(F.struct(F.col("__own").alias("tile"), *payload)).alias("members"))


def _alike(sketch: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs may reach the similarity, by four standard errors of the sketches' estimate."""
    out = np.zeros((len(sketch), len(sketch)), bool)
    filled = sketch > 0
    for i in range(len(sketch)):
        used = (filled[i] | filled).sum(axis=1)
        same = ((sketch[i] == sketch) & filled[i]).sum(axis=1)
        out[i] = same >= used * similarity - 4 * np.sqrt(used * similarity * (1 - similarity))
    return out


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from products of blocks of the membership matrix.

    The sets are sorted hashes, so they are taken a part of the hash range at a time.
    """
    parts = 1 + sum(map(len, sets)) // PART_SHINGLES
    edges = (np.arange(1, parts, dtype=np.uint64) * np.uint64(2**48 // parts)).astype(np.uint64)
    cuts = np.array([[0, *np.searchsorted(s, edges), len(s)] for s in sets])
    out, width = np.zeros((len(sets), len(sets)), np.float32), 2048
    for part in range(parts):
        own = [s[lo:hi] for s, lo, hi in zip(sets, cuts[:, part], cuts[:, part + 1], strict=True)]
        row = np.repeat(np.arange(len(sets)), [len(s) for s in own])
        token = np.concatenate(own)
        order = np.argsort(token, kind="stable")
        row, token = row[order], token[order]
        new = np.append(True, token[1:] != token[:-1])[: len(token)]
        column = np.cumsum(new) - 1
        several = np.bincount(column, minlength=1) > 1
        row, column = row[several[column]], (np.cumsum(several) - 1)[column][several[column]]
        for lo in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [lo, lo + width])
            block = np.zeros((len(sets), min(width, int(column[b - 1]) - lo + 1)), np.float32)
            block[row[a:b], column[a:b] - lo] = 1
            out += block @ block.T
    return out


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets reach the similarity."""
    size, common = np.array([len(s) for s in sets]), _overlaps(sets)
    linked = np.zeros(common.shape, bool)
    for i, shared in enumerate(common):
        shared = shared.astype(np.float64)
        linked[i] = shared >= similarity * (size[i] + size - shared) - 1e-6
    return linked


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's connected part."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            root[i], front = i, np.array([i])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                root[front] = i
    return root


_LINK = "set_key long, root long, links long"


def compare(groups: DataFrame, similarity: float, exact: bool) -> DataFrame:
    """Links within each listed group: a row for every member that has any, and the root it hangs on."""

    def make(batches):
        for batch in batches:
            keys, roots, counts = [], [], []
            for k in range(batch.num_rows):  # one group's sets in memory at a time
                low, high, members = [batch.column(batch.schema.names.index(c))[k].as_py() for c in ("low", "high", "members")]
                # Repeated rows give a set more than once.
                members = list({m["set_key"]: m for m in members}.values())
                if len(members) < 2:
                    continue
                key = np.array([m["set_key"] for m in members], np.int64)
                tile = np.array([m["tile"] for m in members])
                if exact:
                    linked = _similar([np.frombuffer(m["shingles"], np.uint64) for m in members], similarity)
                else:
                    linked = _alike(np.stack([np.frombuffer(m["sketch"], np.uint16) for m in members]), similarity)
                    linked |= linked.T
                np.fill_diagonal(linked, False)
                if low != high:  # pairs within a tile are compared in the tile's own group
                    linked &= tile[:, None] != tile[None, :]
                any_link = np.flatnonzero(linked.any(axis=1))
                weight = np.array([m.get("copies", 1) for m in members])
                keys.append(key[any_link])
                roots.append(key[_roots(linked)][any_link])
                counts.append((linked * weight[None, :]).sum(axis=1)[any_link])
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (keys, roots, counts)], ["set_key", "root", "links"])
            members = linked = None
            arrays.freed()

    return groups.mapInArrow(make, _LINK)


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """For each row of ``docs``: its ``key``, ``class_id`` and ``n_links``.

    Documents are linked if the Jaccard similarity of their sets of five-word n-grams is at least
    ``similarity``.  ``n_links`` counts the other rows a row is linked to, copies included, and
    ``class_id`` is the smallest key among all that are linked to it, directly or over others.
    Null and empty texts have no n-grams and are linked to nothing: their class is their own key.
    A text of one to four words is linked to those with the same words.  Null keys take part, but
    name no class.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    source = docs.select(docs[f"`{key}`"].alias("key"), docs[f"`{text}`"].alias("text"))
    source = source.withColumn("row_key", F.xxhash64("key", "text"))
    rows = stored(signatures(source, "text", similarity, runs_for(recall)), "rows")
    sets = stored(rows.where("set_key is not null").groupBy("set_key").agg(
        F.min("key").alias("first"), F.count("*").alias("copies"), F.min("row_key").alias("row_key")), "sets")
    chosen = rows.join(sets.select("row_key", "set_key"), ["row_key", "set_key"], "left_semi").dropDuplicates(["set_key"])

    # Buckets at the first branch; those with too many sets are split by the second.
    steps = stored(chosen.select("set_key", F.explode("paths").alias("step")).select("set_key", "step.*"), "steps")
    first = stored(steps.groupBy("node").count().where("count > 1"), "first")
    deep = steps.join(first.where(F.col("count") > TILE_SETS), "node").select("set_key", F.explode("further").alias("node"))
    second = stored(deep.groupBy("node").count().where("count > 1"), "second")
    buckets = steps.join(first.where(F.col("count") <= TILE_SETS), "node").select("set_key", "node", "count").unionByName(
        deep.join(second, "node").select("set_key", "node", "count"))
    sketched = buckets.join(chosen.select("set_key", "sketch"), "set_key")
    proposed = compare(tiled(sketched, "node", "set_key", F.ceil(F.col("count") / TILE_SETS), ["set_key", "sketch"]), similarity, exact=False)
    groups = connected_components(proposed, "set_key", "root")

    # Every proposed group is compared once, with its whole sets.
    members = stored(groups.join(sets, "set_key").join(chosen.select("set_key", "size"), "set_key"), "members")
    weight = stored(members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / TILE_SETS), F.ceil(F.sum("size") / TILE_SHINGLES)).alias("tiles")), "weight")
    wanted = members.join(weight, "component").select("set_key", "row_key", "component", "copies", "tiles")
    # Rows that repeat key and text share a row_key; one of them gives the set.
    shingled = with_shingles(source.join(wanted, "row_key").dropDuplicates(["set_key"]).drop("set_key"))
    links = stored(compare(tiled(shingled, "component", "set_key", F.col("tiles"), ["set_key", "shingles", "copies"]), similarity, exact=True), "links")

    labels = connected_components(links, "set_key", "root")
    counts = links.groupBy("set_key").agg(F.sum("links").alias("links"))
    classes = sets.join(labels, "set_key", "left").join(counts, "set_key", "left").withColumn("label", F.coalesce("component", "set_key"))
    named = stored(classes, "classes")
    names = named.groupBy("label").agg(F.min("first").alias("class_id"))
    final = stored(named.join(names, "label").select("set_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "final")
    return rows.select("key", "set_key").join(final, "set_key", "left").select(
        F.col("key").alias(key), F.when(F.col("set_key").isNull(), F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def with_shingles(docs: DataFrame) -> DataFrame:
    """``docs`` with the whole n-gram set of each text, and its key, in place of the text."""

    def make(column: pa.Array) -> list[pa.Array]:
        keys, sets = [], []
        for texts in arrays.slices(column):
            own, offsets = shingle_sets(texts)
            keys.append(set_keys(own, offsets))
            sets += [own[lo:hi].tobytes() for lo, hi in zip(offsets[:-1], offsets[1:], strict=True)]
        return [pa.array(np.concatenate(keys) if keys else [], pa.int64()), pa.array(sets, pa.binary())]

    return arrays.with_columns(docs, "text", StructType([StructField("set_key", LongType(), False), StructField("shingles", BinaryType(), False)]), make, keep_text=False)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each class of near duplicates in ``docs``, unchanged, and all rows without words.

    The row with the smallest doc_id stays; null comes last, and ties fall to one of the rows.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "one-of-each")
    # A doc_id can be null or repeated, so each row gets an id of its own; stored, it is the same in every read.
    (docs.select(F.monotonically_increasing_id().alias("id"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
     .write.option("compression", "zstd").parquet(folder))
    rows = spark.read.parquet(folder)
    place = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), F.col("id"))
    classes = near_duplicates(rows.select(place.alias("place"), F.col("row.text").alias("text")), key="place")
    later = classes.where("place.id <> class_id.id").select("place.id")
    return rows.join(later, "id", "left_anti").select("row.*")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and how many documents it is linked to."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
