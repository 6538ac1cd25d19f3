"""N-gram Jaccard join: documents whose sets of word n-grams nearly coincide.

Two documents link when ``100 * |A & B| >= percent * |A | B|``. The join finds
the groups that such links connect, without listing all pairs of a group:

1. Every text becomes its set of hashed n-grams. They are counted within chunks
   of documents first. Each chunk sends one copy of an n-gram with its count to
   a range of the hash space, where the counts are added up, and those
   occurring more than once come back. N-grams of one document only cannot
   match, yet they come first in the rare-first order, so a document with
   enough of them has no partner and drops out here.
2. The others keep a prefix of their rarest n-grams. Linked documents share at
   least one of these. Documents joined on them form clusters; equal sets
   count as one document.
3. Within blocks of a cluster, each pair sharing a prefix n-gram passes the
   length, positional and suffix filters and is then verified once, unless its
   documents are connected already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.graph import components
from ledgerworks.llm.words import WordTable, owners, text_chunks
from ledgerworks.session import broadcast_if_small, fresh_path

HASH_BITS = 52
LOW = np.uint64((1 << HASH_BITS) - 1)
DOCS_PER_CHUNK = 1 << (64 - HASH_BITS)
# Documents compared with each other at once in a task.
BLOCK_DOCS = 2_000
ANCHORS = 64
SUFFIX_PARTS = 16


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _word_hashes(words: list[bytes]) -> tuple[np.ndarray]:
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)),)


def ngram_sets(table: WordTable, texts: list[bytes], size: int) -> np.ndarray:
    """Distinct n-grams of each text, as text number above the hash, in order.

    Words are lower-cased in A-Z. A text with fewer than ``size`` words has its
    whole sequence as its only n-gram; one without words has none.
    """
    slots, starts = table.look_up([t.lower().split() for t in texts])
    if not len(slots):
        return np.zeros(0, np.uint64)
    who, hashes = owners(starts), table[0][slots]
    left = starts[1:][who] - np.arange(len(slots))  # words from here to the end of the text
    grams = np.zeros(len(slots), np.uint64)
    for k in range(size):
        inside = left > k
        word = np.zeros(len(slots), np.uint64)
        word[: len(slots) - k] = hashes[k:]
        grams = np.where(inside, _mix(grams + word + np.uint64(k + 1)), grams)
    first = np.zeros(len(slots), bool)
    first[starts[:-1][starts[:-1] < starts[1:]]] = True
    keep = (left >= size) | first
    return np.unique((who[keep].astype(np.uint64) << np.uint64(HASH_BITS)) | (grams[keep] & LOW))


def _bytes(array: np.ndarray) -> pa.Array:
    return pa.array([array.tobytes()], pa.binary())


HASHED = "bucket int, chunk long, docs binary, grams binary, counts binary"
COUNTED = "chunk long, docs binary, grams binary, found binary"
PREFIXED = "doc_id long, n_shingles long, mark_a long, mark_b long, leads boolean, first int, prefix int, grams binary"


def _hash_texts(size: int, buckets: int):
    """Rows of counted n-grams for each hash range, and one row for each chunk.

    The latter holds its documents and all places of the n-grams that several of
    them share, so that a frequent n-gram is one entry of its range per chunk.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(_word_hashes)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, texts in text_chunks(batch):
                for a in range(0, len(texts), DOCS_PER_CHUNK):
                    some = texts[a : a + DOCS_PER_CHUNK]
                    ids = np.asarray(batch.column("doc_id")[part.start + a : part.start + a + len(some)].to_numpy(zero_copy_only=False), np.int64)
                    keys = ngram_sets(table, some, size)
                    who = (keys >> np.uint64(HASH_BITS)).astype(np.int64)
                    counts = np.bincount(who, minlength=len(some))
                    marks = np.zeros((2, len(some)), np.uint64)
                    filled = counts > 0
                    if len(keys):
                        at = (np.cumsum(counts) - counts)[filled]
                        marks[0, filled] = np.add.reduceat(_mix(keys & LOW), at)
                        marks[1, filled] = np.bitwise_xor.reduceat(_mix((keys & LOW) + np.uint64(977)), at)
                    _, firsts = np.unique(marks[0] ^ (marks[1] * np.uint64(3)), return_index=True)
                    leads = np.zeros(len(some), np.int64)
                    leads[firsts] = 1
                    leads &= filled
                    chunk += 1
                    docs = np.stack([ids, counts, *marks.view(np.int64), leads])
                    keys = keys[leads[who] > 0]
                    keys = keys[np.argsort(keys & LOW)]
                    hashes = keys & LOW
                    runs = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
                    here = np.diff(np.append(runs, len(keys)))
                    shared, keys, here = keys[np.repeat(here, here) > 1], keys[runs], here.astype(np.uint16)
                    bucket = (hashes[runs] >> np.uint64(20)) * np.uint64(buckets) >> np.uint64(HASH_BITS - 20)
                    ends = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))
                    filled = np.flatnonzero(np.diff(ends, prepend=0))
                    spans = [slice(ends[b - 1] if b else 0, ends[b]) for b in filled]
                    rows = len(filled) + 1
                    yield pa.RecordBatch.from_arrays([
                        pa.array([*filled.tolist(), chunk % buckets], pa.int32()), pa.array([chunk] * rows, pa.int64()),
                        pa.array([None] * (rows - 1) + [docs.tobytes()], pa.binary()),
                        pa.array([*(keys[s].tobytes() for s in spans), shared.tobytes()], pa.binary()), pa.array([*(here[s].tobytes() for s in spans), None], pa.binary()),
                    ], ["bucket", "chunk", "docs", "grams", "counts"])

    return run


def _count_range(rows: pa.Table) -> pa.Table:
    """Send back to each chunk the n-grams of this hash range found more than once."""
    about = rows.filter(rows["docs"].is_valid())
    blobs = rows.filter(rows["counts"].is_valid())
    parts = [np.frombuffer(b, np.uint64) for b in blobs["grams"].to_pylist()]
    out_grams: list[bytes | None] = []
    out_found: list[bytes | None] = []
    if parts:
        keys = np.concatenate(parts)
        hashes = keys & LOW
        order = np.argsort(hashes)
        runs = np.flatnonzero(np.diff(hashes[order], prepend=hashes[order[0]] ^ np.uint64(1)))
        here = np.frombuffer(b"".join(blobs["counts"].to_pylist()), np.uint16).astype(np.int64)
        found = np.empty(len(keys), np.uint32)
        found[order] = np.repeat(np.add.reduceat(here[order], runs), np.diff(np.append(runs, len(keys))))
        end = 0
        for part in parts:
            own = found[end : end + len(part)]
            end += len(part)
            out_grams.append(part[own > 1].tobytes())
            out_found.append(own[own > 1].tobytes())
    return pa.table({
        "chunk": pa.concat_arrays([*blobs["chunk"].chunks, *about["chunk"].chunks]) if len(rows) else pa.array([], pa.int64()),
        "docs": pa.array([None] * len(parts) + about["docs"].to_pylist(), pa.binary()),
        "grams": pa.array(out_grams + about["grams"].to_pylist(), pa.binary()),
        "found": pa.array(out_found + [None] * len(about), pa.binary()),
    })


def _take_prefixes(percent: int):
    """Order each document's shared n-grams rare-first and find its prefix."""

    def run(rows: pa.Table) -> pa.Table:
        docs = np.concatenate([np.frombuffer(b, np.int64).reshape(5, -1) for b in rows["docs"].to_pylist() if b is not None], axis=1)
        counted = rows.filter(rows["found"].is_valid())
        keys = np.frombuffer(b"".join(counted["grams"].to_pylist()), np.uint64)
        found = np.frombuffer(b"".join(counted["found"].to_pylist()), np.uint32)
        # N-grams shared within the chunk were counted through one copy; all their places take its count.
        shared = np.frombuffer(b"".join(rows.filter(rows["found"].is_null())["grams"].to_pylist()), np.uint64)
        order = np.argsort(keys & LOW)
        copy = order[np.searchsorted(keys & LOW, shared & LOW, sorter=order)]
        single = np.ones(len(keys), bool)
        single[copy] = False
        keys, found = np.concatenate([keys[single], shared]), np.concatenate([found[single], found[copy]])
        who = (keys >> np.uint64(HASH_BITS)).astype(np.int64)
        order = np.lexsort((keys, found, who))
        hashes = (keys & LOW)[order]
        ends = np.cumsum(np.bincount(who, minlength=docs.shape[1]))
        n = docs[1]
        alone = n - np.diff(ends, prepend=0)
        prefix = np.where(docs[4] > 0, n + (-percent * n) // 100 + 1 - alone, 0)
        grams = [hashes[(ends[i - 1] if i else 0) : ends[i]].tobytes() if p > 0 else None for i, p in enumerate(prefix)]
        return pa.table({
            "doc_id": docs[0], "n_shingles": n, "mark_a": docs[2], "mark_b": docs[3], "leads": docs[4] > 0,
            "first": pa.array(alone, pa.int32()), "prefix": pa.array(np.maximum(prefix, 0), pa.int32()), "grams": pa.array(grams, pa.binary()),
        })

    return run


def link_block(nodes: np.ndarray, n: np.ndarray, first: np.ndarray, prefix: np.ndarray, grams: list[np.ndarray], asks: np.ndarray, percent: int) -> np.ndarray:
    """Smallest node each node is connected with through links inside the block.

    Only pairs with at least one document that ``asks`` are looked at.
    """
    order = np.lexsort((nodes, n))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    lengths = np.fromiter(map(len, grams), np.int64, len(grams))
    _, ids = np.unique(np.concatenate(grams), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    who = np.repeat(np.arange(len(nodes)), lengths)
    place = np.arange(len(ids)) - starts[who]
    # Suffix filter: what two documents share is at most the sum of the smaller counts per part of the hash space.
    part = ids * SUFFIX_PARTS // max(int(ids.max()) + 1, 1)
    spread = np.bincount(who * SUFFIX_PARTS + part, minlength=len(nodes) * SUFFIX_PARTS).reshape(-1, SUFFIX_PARTS)
    inside = place < prefix[who]
    index = np.lexsort((rank[who[inside]], ids[inside]))
    gram, owner, at = ids[inside][index], who[inside][index], (place + first[who])[inside][index]
    low = np.searchsorted(gram, np.arange(int(ids.max()) + 2))
    group = np.arange(len(nodes))
    marked = np.zeros(int(ids.max()) + 1, bool)
    for x in order:
        own = ids[starts[x] : starts[x + 1]]
        mine = own[: prefix[x]]
        spans = [np.arange(low[g], low[g + 1]) for g in mine if low[g + 1] - low[g] > 1]
        if not spans:
            continue
        hits = np.concatenate(spans)
        own_place = np.repeat(first[x] + np.flatnonzero(low[mine + 1] - low[mine] > 1), [len(s) for s in spans])
        y, once = np.unique(owner[hits], return_index=True)
        px, py = own_place[once], at[hits][once]
        need = -(-percent * (n[x] + n[y]) // (100 + percent))
        keep = (rank[y] < rank[x]) & (group[y] != group[x]) & (asks[y] | asks[x])
        keep &= 100 * n[y] >= percent * n[x]
        keep &= np.minimum(n[x] - px, n[y] - py) >= need
        y, need = y[keep], need[keep]
        keep = np.minimum(spread[x], spread[y]).sum(1) >= need
        y, need = y[keep], need[keep]
        if not len(y):
            continue
        marked[own] = True
        others = np.concatenate([ids[starts[i] : starts[i + 1]] for i in y])
        common = np.add.reduceat(marked[others].astype(np.int64), np.concatenate([[0], np.cumsum(lengths[y])[:-1]]))
        marked[own] = False
        for root in np.unique(group[y[common >= need]]):
            group[group == root] = group[x]
    least = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(least, group, nodes)
    return least[group]


def _link_blocks(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        # Anchors may meet their own copy here; the copy that asks is kept.
        nodes, asks = rows["node"].to_numpy(), rows["asks"].to_numpy()
        order = np.lexsort((~asks, nodes))
        pick = order[np.diff(nodes[order], prepend=nodes[order[0]] - 1) != 0]
        blobs = rows["grams"].take(pa.array(pick)).to_pylist()
        take = lambda name: rows[name].to_numpy()[pick].astype(np.int64)
        least = link_block(nodes[pick], take("n_shingles"), take("first"), take("prefix"), [np.frombuffer(b, np.uint64) for b in blobs], asks[pick], percent)
        linked = least != nodes[pick]
        return pa.table({"a": nodes[pick][linked], "b": least[linked]})

    return run


def _blocks(rows: DataFrame, percent: int, units: int) -> DataFrame:
    """Links found in each block; ``unit`` gathers small blocks into tasks of useful size."""
    placed = rows.withColumn("unit", F.pmod(F.xxhash64("cluster", "block", "against"), F.lit(units)))
    return placed.groupBy("unit").applyInArrow(_link_blocks(percent), "a long, b long")


def _cluster_links(members: DataFrame, percent: int, block_docs: int) -> DataFrame:
    """Links that connect ``members(cluster, size, node, n_shingles, first, prefix, grams)`` within clusters.

    A cluster larger than a block is split at random, with some anchors in
    every block to connect them. Then only documents outside its largest
    component still have open pairs; they are compared with all blocks.
    """
    members = members.withColumn("blocks", F.ceil(F.col("size") / block_docs).cast("int"))
    total, most = members.agg(F.count(F.lit(1)), F.max("blocks")).first()
    if not total:
        return members.select(F.col("node").alias("a"), F.col("node").alias("b"))
    units = -(-total // block_docs) + 1
    draw = F.pmod(F.xxhash64("node"), F.lit(1_000_003))
    home = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")
    anchor = (F.col("blocks") > 1) & (draw * F.col("size") < ANCHORS * 1_000_003)
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = members.withColumn("block", F.explode(F.when(anchor, everywhere).otherwise(F.array(home)))).withColumns({"against": F.lit(0), "asks": F.lit(True)})
    links = _blocks(first, percent, units)
    if most <= 1:
        return links
    links = links.checkpoint()
    large = members.where("blocks > 1").join(components(links).withColumnRenamed("component", "group"), "node", "left").withColumn("group", F.coalesce("group", "node"))
    counts = large.groupBy("cluster", "group").agg(F.count(F.lit(1)).alias("here"))
    main = counts.groupBy("cluster").agg(F.max_by("group", F.struct("here", "group")).alias("main"), (F.sum("here") - F.max("here")).alias("outside"))
    large = large.join(main.where("outside > 0"), "cluster").withColumn("chunks", F.ceil(F.col("outside") / block_docs).cast("int"))
    every_chunk = F.sequence(F.lit(0), F.col("chunks") - 1)
    inner = large.withColumns({"block": home, "asks": F.lit(False)}).withColumn("against", F.explode(every_chunk))
    asking = large.where("group <> main").withColumns({"against": F.pmod(F.xxhash64("node", F.lit(2)), F.col("chunks")).cast("int"), "asks": F.lit(True)}).withColumn("block", F.explode(everywhere))
    columns = ["cluster", "block", "against", "asks", "node", "n_shingles", "first", "prefix", "grams"]
    return links.union(_blocks(inner.select(columns).union(asking.select(columns)), percent, units * 4))


def ngram_groups(docs: DataFrame, size: int = 3, percent: int = 90, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id reachable by links, itself included.
    Null and empty texts have no n-grams and link with nothing. Repeated rows
    are equal documents; rows without an id are left out. Other columns are not
    read.
    """
    spark = docs.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashed = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text").mapInArrow(_hash_texts(size, buckets), HASHED)
    counted = hashed.groupBy("bucket").applyInArrow(_count_range, COUNTED)
    path = fresh_path(spark, "ngrams")
    counted.groupBy("chunk").applyInArrow(_take_prefixes(percent), PREFIXED).write.parquet(path)
    texts = spark.read.parquet(path)

    marks = ["mark_a", "mark_b", "n_shingles"]
    equal = texts.where("n_shingles > 0").groupBy(*marks).agg(F.min("doc_id").alias("node"), F.min(F.when(F.col("leads"), F.col("doc_id"))).alias("doc_id"))
    open_sets = texts.where("prefix > 0").select("doc_id", "n_shingles", "first", "prefix", "grams").join(equal.select("doc_id", "node"), "doc_id").drop("doc_id").dropDuplicates(["node"])
    grams = open_sets.select("node", F.posexplode(F.expr("transform(sequence(0, prefix - 1), i -> substring(grams, 8 * i + 1, 8))")).alias("i", "gram")).select("node", "gram")
    shared = grams.groupBy("gram").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    stars = grams.join(shared, "gram").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    clusters = components(stars).withColumnRenamed("component", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    # N-grams are dealt by document, so a large cluster's do not meet in one task.
    members = open_sets.join(clusters.join(broadcast_if_small(sizes), "cluster"), "node")
    groups = components(_cluster_links(members, percent, block_docs))

    named = equal.select(*marks, "node").join(groups, "node", "left").select(*marks, F.coalesce("component", "node").alias("component_id"))
    found = texts.select("doc_id", *marks).join(named, marks, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents sharing 90 % of their 3-word n-grams: ``doc_id, n_shingles, component_id``."""
    return ngram_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
