"""Near-duplicate documents: banded MinHash candidates, Bayesian pruning, exact verification.

A document is the set of its distinct word shingles.  Documents with equal sets
are one class from the start.  Of the others,

1. those that share a band of their MinHash signatures become candidates;
2. candidates are compared signature batch by signature batch and dropped as soon
   as the posterior probability that their similarity reaches the threshold falls
   below ``MISS``; what stays connected is a cluster;
3. within each cluster the links are decided on the full shingle sets.

Buckets and clusters of any size are handled whole: beyond a number of members they
are cut into blocks and every pair of blocks is compared in a task of its own.
Only spanning links leave a task, never all pairs.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perispark.llm.components import connected_components
from perispark.llm.rows import map_rows, texts_of
from perispark.session import cut_lineage

BANDS, BAND_SLOTS = 25, 5
SLOTS = 128
# Signature slots compared at a time, and the chance of dropping a pair that is similar enough.
BATCH, MISS = 32, 1e-4
# Documents compared in one task by signature, and by their full texts; larger groups are cut into blocks.
SKETCH_BLOCK, TEXT_BLOCK = 2048, 512
# Distinct words whose hashes a task keeps at hand.
WORD_CACHE = 500_000

_MULTIPLIERS = np.random.default_rng(11).integers(0, 2**32, SLOTS, dtype=np.uint32) | np.uint32(1)
_MIX = np.random.default_rng(12).integers(0, 2**63, 64, dtype=np.uint64) | np.uint64(1)


class WordHashes(dict):
    """64-bit hash of each word, kept for words seen before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``size`` words.

    Words are split at ASCII blanks and compared with A-Z in lower case.  A text
    with fewer words is one shingle; a text without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)], np.uint64)
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    last = len(one) - size + 1
    mixed = one[:last] * _MIX[0]
    for k in range(1, size):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX[1] + one[k:last + k] * _MIX[k + 1]
    mixed = np.sort(mixed ^ (mixed >> np.uint64(32)))
    return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of ``SLOTS`` hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    found = np.full(SLOTS, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(found, (_MULTIPLIERS[:, None] * short[at:at + 4096]).min(axis=1), out=found)
    return found


def band_keys(slots: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    parts = slots[:BANDS * BAND_SLOTS].reshape(BANDS, BAND_SLOTS).astype(np.uint64) + np.uint64(1)
    keys = (parts * _MIX[8:8 + BAND_SLOTS]).sum(axis=1, dtype=np.uint64) + _MIX[20:20 + BANDS]
    keys = (keys ^ (keys >> np.uint64(29))) * _MIX[6]
    return (keys ^ (keys >> np.uint64(32))).astype(np.int64)


@cache
def fewest_matches(percent: int) -> dict[int, int]:
    """After each batch, the matching slots below which a pair is dropped.

    With ``m`` of ``n`` one-byte slots equal and every similarity equally likely at
    first, the posterior that the similarity reaches the threshold is the share of
    the likelihood above it; fewer matches than the returned ones leave less than ``MISS``.
    """
    likely = np.linspace(0.0005, 0.9995, 1000)
    equal = likely + (1 - likely) / 256
    bounds = {}
    for n in range(BATCH, SLOTS + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(equal) + (n - m) * np.log1p(-equal)
            weight = np.exp(log - log.max())
            if weight[likely >= percent / 100].sum() >= MISS * weight.sum():
                bounds[n] = m
                break
    return bounds


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each of ``n`` items' components under the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def plausible_pairs(sketches: np.ndarray, owner: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one owner that no signature batch rules out; each owner's rows are adjacent."""
    left, right, bounds = [], [], fewest_matches(percent)
    largest = int(np.bincount(owner).max(initial=0))
    for step in range(1, largest):
        a = np.flatnonzero(owner[:-step] == owner[step:])
        same = np.zeros(len(a), np.int32)
        for at in range(0, SLOTS, BATCH):
            same += (sketches[a, at:at + BATCH] == sketches[a + step, at:at + BATCH]).sum(axis=1, dtype=np.int32)
            keep = same >= bounds[at + BATCH]
            a, same = a[keep], same[keep]
        left.append(a)
        right.append(a + step)
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def exact_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component of each set under the links of sufficient exact similarity, as the place of its first member.

    A search from one set to all that are not reached yet, so each set is compared once with those left.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), sizes)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    label, held = np.full(len(sets), -1), np.zeros(int(codes.max(initial=-1)) + 1, bool)
    open_codes, open_owner = codes, owner
    for first in range(len(sets)):
        if label[first] >= 0:
            continue
        label[first], front = first, [first]
        while front:
            one = front.pop()
            own = codes[bounds[one]:bounds[one + 1]]
            held[own] = True
            shared = np.bincount(open_owner[held[open_codes]], minlength=len(sets))
            held[own] = False
            linked = np.flatnonzero((label < 0) & (100 * shared >= percent * (sizes + sizes[one] - shared)))
            label[linked] = first
            front += linked.tolist()
            if len(linked):
                left = label[open_owner] < 0
                open_codes, open_owner = open_codes[left], open_owner[left]
    return label


def in_blocks(rows: DataFrame, group: str, item: str, block: int) -> DataFrame:
    """Give each row of ``rows(group, size, item, ...)`` its block pairs ``lo``, ``hi`` within the group.

    A group of up to ``block`` rows is one block.  A larger one is cut by a hash of
    the item, and each block is copied once for every other block of the group.
    """
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64(item, group), blocks).cast("int")
    others = F.when(blocks == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), blocks - 1), F.col("own")))
    return (rows.withColumn("own", own).withColumn("other", F.explode(others))
            .withColumn("lo", F.least("own", "other")).withColumn("hi", F.greatest("own", "other")).drop("own", "other"))


def profile_documents(documents: DataFrame, shingle: int) -> DataFrame:
    """Per document its set size, a digest of its set, its band keys and a one-byte sketch of each signature slot."""
    def make():
        hashes = WordHashes()

        def handle(batch: pa.RecordBatch) -> dict:
            sizes, digests, bands, sketches = [], [], [], []
            for text in texts_of(batch["text"]):
                shingles = shingle_set(text, shingle, hashes)
                slots = signature(shingles)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                bands.append(band_keys(slots))
                sketches.append(slots.astype(np.uint8).tobytes())
            return {"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                    "set_key": pa.array(digests, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64())),
                    "sketch": pa.array(sketches, pa.binary())}
        return handle
    return map_rows(documents.select("doc_id", "text"), make,
                    "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary")


def candidate_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all documents with a shared band and a plausible similarity."""
    keys = classes.select(F.explode("bands").alias("band"), F.col("doc_id").alias("doc"))
    shared = keys.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    rows = keys.join(shared, "band").join(classes.select(F.col("doc_id").alias("doc"), "sketch"), "doc")
    groups = (in_blocks(rows, "band", "doc", SKETCH_BLOCK).groupBy("band", "lo", "hi")
              .agg(F.collect_list(F.struct("doc", "sketch")).alias("members")))

    def make():
        def handle(batch: pa.RecordBatch) -> dict:
            members, flat = batch["members"], batch["members"].flatten()
            owner = np.repeat(np.arange(len(members)), np.diff(members.offsets.to_numpy()))
            docs = flat.field("doc").to_numpy()
            sketches = np.frombuffer(b"".join(flat.field("sketch").to_pylist()), np.uint8).reshape(-1, SLOTS)
            label = local_components(len(docs), *plausible_pairs(sketches, owner, percent))
            linked = np.flatnonzero(label != np.arange(len(docs)))
            return {"a": pa.array(docs[label[linked]]), "b": pa.array(docs[linked])}
        return handle
    return map_rows(groups.select("members"), make, "a long, b long").distinct()


def verified_links(documents: DataFrame, clusters: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect each cluster's documents as far as their full shingle sets are similar."""
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    rows = clusters.join(sizes, "component").join(documents.select(F.col("doc_id").alias("node"), "text"), "node")
    groups = (in_blocks(rows, "component", "node", TEXT_BLOCK).groupBy("component", "lo", "hi")
              .agg(F.collect_list(F.struct("node", "text")).alias("members")))

    def make():
        hashes = WordHashes()

        def handle(batch: pa.RecordBatch) -> dict:
            a, b = [], []
            for members in batch["members"]:
                docs = members.values.field("node").to_numpy()
                sets = [shingle_set(t, shingle, hashes) for t in texts_of(members.values.field("text"))]
                label = exact_components(sets, percent)
                linked = np.flatnonzero(label != np.arange(len(docs)))
                a.append(docs[label[linked]])
                b.append(docs[linked])
            none = [np.zeros(0, np.int64)]
            return {"a": pa.array(np.concatenate(a + none)), "b": pa.array(np.concatenate(b + none))}
        return handle
    return map_rows(groups.select("members"), make, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shared shingles are at least ``percent`` per cent
    of all their shingles.  ``component_id`` is the smallest id reachable over links;
    the document with that id is the one kept.  Null and wordless texts have no
    shingles, are linked with nothing and are kept.  ``doc_id`` must be unique.
    """
    profile = cut_lineage(profile_documents(documents, shingle))
    sets = profile.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = sets.where("n > 1").select("set_key", "first")
    owner = cut_lineage(profile.select("doc_id", "n_shingles", "set_key").join(copies, "set_key", "left")
                        .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")))
    classes = profile.where("n_shingles > 0").join(owner.where("doc_id = first").select("doc_id"), "doc_id")
    clusters = connected_components(candidate_links(classes, percent))
    found = connected_components(verified_links(documents, clusters, shingle, percent))
    joined = owner.join(found.withColumnRenamed("node", "first"), "first", "left")
    component = F.coalesce("component", "first")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
