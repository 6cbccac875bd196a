"""Groups texts that share most of their word shingles with a chosen-path join.

A text is the set of its runs of ``SHINGLE`` words; texts with equal sets are one
from the start. Each set is split off along a path: at every node a token of the
set is sampled, and the sets that share it stay together. A bucket that has
become small is compared pair by pair; a large one is split again, and what is
still large at the end of the path is compared in blocks. A pair may
part on one path, so several runs are made, each with minima that no other run
samples: enough for ``RECALL`` of the pairs at the threshold itself and more above it.

The sampled tokens are minima of the set under random orders, kept as a
signature. Pairs whose signatures agree enough are confirmed on the
full sets, so that every reported link is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_analytics.llm.words import Words, hashed_words, run_hashes, stored

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.999
#: Buckets up to this size are compared pair by pair.
SMALL_BUCKET = 16
#: Larger buckets are compared in blocks of two parts of about this many sets.
PART = 256
#: Shingles compared at once in a block.
COLUMNS = 8192
#: Splits along a path. Sets that still share a bucket then are nearly equal and all compared.
DEPTH = 4
#: Runs needed when a pair stays together with probability THRESHOLD at each split.
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - THRESHOLD**DEPTH))
#: Sampled tokens per set: one for every split of every run, so that runs are independent.
TOKENS = RUNS * DEPTH
#: Tokens that must agree: the expectation at the threshold less five standard deviations.
AGREEING = math.floor(TOKENS * THRESHOLD - 5 * math.sqrt(TOKENS * THRESHOLD * (1 - THRESHOLD)))


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all rows, and the edges of each row among them.

    A row with fewer words than a shingle has one, of all its words.
    """
    counts = np.diff(words.edges)
    sizes = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    edges = np.concatenate(([0], np.cumsum(sizes)))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    starts = words.edges[rows] + np.arange(edges[-1]) - edges[rows]
    return run_hashes(words.hashes, starts, np.minimum(starts + SHINGLE, words.edges[rows + 1])), edges


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(11)
    factors = random.integers(1, 2**63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for words in hashed_words(batch["text"], lower=True):
            hashes, edges = _shingles(words)
            some = np.flatnonzero(np.diff(edges))  # rows without words belong to no set
            if not len(some):
                continue
            starts = edges[some]
            minima = np.empty((len(some), TOKENS), np.uint32)
            for k, factor in enumerate(factors):
                minima[:, k] = np.minimum.reduceat(hashes * factor, starts) >> np.uint64(32)
            sets = [np.unique(hashes[edges[r]:edges[r + 1]]) for r in some]
            with np.errstate(over="ignore"):
                set_ids = np.array([s.sum(dtype=np.uint64) ^ np.uint64(len(s)) for s in sets], np.uint64)
            offsets = np.arange(0, minima.size + 1, TOKENS, dtype=np.int32)
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(words.first + some)),
                "set_id": set_ids.view(np.int64),
                "tokens": pa.ListArray.from_arrays(offsets, minima.ravel().view(np.int32)),
            })


def _sets(texts: pa.Array) -> pa.ListArray:
    """The shingle set of each text, as hashes."""
    sets = []
    for words in hashed_words(texts, lower=True):
        hashes, edges = _shingles(words)
        sets += [np.unique(hashes[a:b]) for a, b in zip(edges, edges[1:])]
    offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.uint64), *sets]))


def _buckets(sets: DataFrame) -> DataFrame:
    """``node, doc_id, size``: the buckets in which each set is compared, one per run at most."""
    frontier = sets.select("doc_id", "tokens", F.explode(F.sequence(F.lit(1), F.lit(RUNS))).alias("run"))
    node, nodes = F.xxhash64("run"), []
    for depth in range(DEPTH):
        node = F.xxhash64(node, F.get("tokens", (F.col("run") - 1) * DEPTH + depth))
        nodes.append(node)
    frontier = stored(frontier.select("doc_id", F.array(*nodes).alias("path")), "paths")
    done = None
    for depth in range(DEPTH):
        here = frontier.select("doc_id", "path", F.get("path", F.lit(depth)).alias("node"))
        sizes = here.groupBy("node").agg(F.count("*").alias("size")).where(F.col("size") > 1)
        sized = here.join(sizes, "node")
        last = depth == DEPTH - 1
        ready = (sized if last else sized.where(F.col("size") <= SMALL_BUCKET)).select("node", "doc_id", "size")
        done = ready if done is None else done.unionByName(ready)
        if not last:
            frontier = stored(sized.where(F.col("size") > SMALL_BUCKET).select("doc_id", "path"), "paths")
    return done


def _candidates(small: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b`` for the pairs of small buckets whose signatures agree enough, ``a < b``, each pair once."""
    signed = small.join(sets.select("doc_id", "tokens"), "doc_id")
    left = signed.select("node", *(F.col(c).alias(f"{c}_a") for c in ("doc_id", "nodes", "tokens")))
    right = signed.select("node", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "nodes", "tokens")))
    agreeing = F.size(F.filter(F.zip_with("tokens_a", "tokens_b", lambda x, y: x == y), lambda same: same))
    first_meeting = F.array_min(F.array_intersect("nodes_a", "nodes_b")) == F.col("node")
    return left.join(right, "node").where(
        (F.col("doc_id_a") < F.col("doc_id_b")) & (agreeing >= AGREEING) & first_meeting
    ).select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose texts have a similarity of at least the threshold, compared on their whole sets."""
    for batch in batches:
        for k in range(0, batch.num_rows, PART):
            pairs = batch.slice(k, PART)
            in_a, in_b = ([s.values.to_numpy() for s in _sets(pairs[c])] for c in ("text_a", "text_b"))
            sizes = np.array([len(x) + len(y) for x, y in zip(in_a, in_b)])
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(in_a, in_b)])
            linked = (shared > 0) & (shared / np.maximum(sizes - shared, 1) >= THRESHOLD)
            yield pairs.select(["a", "b"]).filter(pa.array(linked))


def _small_links(candidates: DataFrame, compared: DataFrame) -> DataFrame:
    """``a, b`` for the linked pairs among the candidates."""
    both = candidates.join(compared.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        compared.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return both.mapInArrow(_linked, "a long, b long")


def _in_common(lists: pa.Array) -> np.ndarray:
    """How many values each two of the lists share; no list repeats a value."""
    values, which = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    order = np.argsort(which, kind="stable")
    which, rows = which[order], rows[order]
    common = np.zeros((len(lists), len(lists)))
    for first in range(0, len(values), COLUMNS):
        some = slice(*np.searchsorted(which, (first, first + COLUMNS)))
        holds = np.zeros((len(lists), COLUMNS), np.float32)
        holds[rows[some], which[some] - first] = 1
        common += holds @ holds.T
    return common


def _block_links(block: pa.Table) -> pa.Table:
    """The links of each set with the others of a block: copies linked, and the smallest id connected."""
    block = block.sort_by("doc_id").combine_chunks()
    ids, part, copies = (block[c].to_numpy() for c in ("doc_id", "part", "copies"))
    new = _in_common(block["earlier"].combine_chunks()) == 0  # else they have met before
    if part.min() != part.max():
        new &= part[:, None] != part  # sets of one part meet in a block of their own
    np.fill_diagonal(new, False)
    some = np.flatnonzero(new.any(axis=1))
    block, ids, copies, new = block.take(some), ids[some], copies[some], new[np.ix_(some, some)]
    if not len(some):
        return pa.table({"doc_id": ids, "near": np.empty(0, np.int64), "root": ids})
    shared = _in_common(_sets(block["text"].combine_chunks()))
    sizes = np.diag(shared)
    linked = new & (shared / (sizes[:, None] + sizes - shared) >= THRESHOLD)
    roots, before = np.arange(len(ids)), None
    while before is None or (roots != before).any():
        before = roots
        roots = np.minimum(roots, np.where(linked, roots, len(ids)).min(axis=1))
        roots = roots[roots]
    return pa.table({"doc_id": ids, "near": (linked @ copies).astype(np.int64), "root": ids[roots]})


def _large_links(large: DataFrame, sets: DataFrame, compared: DataFrame) -> DataFrame:
    """``doc_id, near, root`` for the sets of large buckets, which are compared block by block.

    A bucket is dealt into parts of about ``PART`` sets, and any two parts meet in
    one task. Only sums and connections leave it, never a row per pair.
    """
    parts = F.ceil(F.col("size") / PART).cast("int")
    dealt = large.select(
        "node", "doc_id", F.filter("nodes", lambda other: other < F.col("node")).alias("earlier"),
        F.pmod(F.xxhash64("doc_id"), parts).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"),
    )
    return (
        dealt.join(sets.select("doc_id", "copies"), "doc_id").join(compared, "doc_id")
        .groupBy("node", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .applyInArrow(_block_links, "doc_id long, near long, root long")
        .where("near > 0")
    )


def links(texts: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What links the different sets: ``doc_id, near`` and the connections ``a, b``.

    ``near`` counts the documents, copies included, of the other sets at or above the
    threshold, in one or more rows per set. The connections join all sets that links connect, but
    leave out links between sets that are connected already.
    """
    placed = stored(_buckets(sets), "text-buckets")
    placed = placed.join(placed.groupBy("doc_id").agg(F.collect_list("node").alias("nodes")), "doc_id")
    large = placed.where(F.col("size") > SMALL_BUCKET)
    candidates = stored(_candidates(placed.where(F.col("size") <= SMALL_BUCKET), sets), "text-candidates")
    # only texts that signatures cannot tell apart travel; they are smaller than their shingles
    ids = candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(large.select("doc_id"))
    compared = stored(
        texts.join(stored(ids.distinct(), "compared-ids"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "compared-texts"
    )
    pairs = stored(_small_links(candidates, compared), "text-pairs")
    blocks = stored(_large_links(large, sets, compared), "text-blocks")
    ways = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = sets.select(F.col("doc_id").alias("b"), F.col("copies").alias("near"))
    near = ways.join(copies, "b").select(F.col("a").alias("doc_id"), "near").unionByName(blocks.select("doc_id", "near"))
    connected = blocks.where("doc_id != root").select(F.col("root").alias("a"), F.col("doc_id").alias("b"))
    return near, pairs.unionByName(connected.distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node connected to each node of the edges ``a, b``.

    Every round takes the smallest root among the neighbours and then the
    root's own root, so that chains shrink by half; only sums and minima are
    combined per node, whatever its number of neighbours.
    """
    ways = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    roots = stored(ways.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "node"), "roots")
    while True:
        near = (
            ways.join(roots.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        )
        nearer = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        jump = roots.select(F.col("node").alias("next"), F.col("root").alias("beyond"))
        moved = stored(
            nearer.join(jump, "next").select("node", F.col("root").alias("old"), F.least("next", "beyond").alias("root")),
            "roots",
        )
        roots = moved.select("node", "root")
        if moved.where(F.col("old") != F.col("root")).isEmpty():
            return roots


def group_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``docs``.

    ``class_id`` is the smallest id among all documents connected by links;
    ``n_links`` counts the other documents whose shingle sets have a Jaccard
    similarity of at least ``THRESHOLD``, copies included. Words are
    compared with ASCII letters lower-cased. Texts without words, null or empty,
    have no links and are classes of their own. Rows that repeat an id count as
    copies.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = stored(
        texts.mapInArrow(_signatures, "doc_id long, set_id long, tokens array<int>"), "text-signatures"
    )
    sets = stored(
        signed.groupBy("set_id").agg(
            F.min_by("tokens", "doc_id").alias("tokens"), F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        ),
        "text-sets",
    )
    near, connections = links(texts, sets)
    near = near.groupBy("doc_id").agg(F.sum("near").alias("near"))
    classes = (
        sets.select("set_id", "doc_id", "copies")
        .join(near, "doc_id", "left")
        .join(components(connections).withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "set_id", F.coalesce("root", "doc_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
        )
    )
    grouped = signed.select("doc_id", "set_id").join(classes, "set_id").select("doc_id", "class_id", "n_links")
    without_words = texts.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")).select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links")
    )
    return grouped.unionByName(without_words)
