"""Near copies by SimHash fingerprints, linked through a hierarchical index in Gray code order."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.llm.tables import join_spread, saved
from quotelens.llm.words import releasing

PAIRS = 1 << 21
ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, words_per_shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles: each bit is set where over half of the shingles' XXH64 values have it."""
    words = (text or "").encode().translate(ASCII_LOWER).split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    many = len(words) - words_per_shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, many)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, many, 4096):
        ones += np.unpackbits(hashes[i : i + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > many).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """doc_id and the fingerprint as a signed long, for every row."""

    @releasing
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(text.as_py(), words_per_shingle) for text in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(compute, "doc_id long, fingerprint long")


def finer(mask: int, most: int) -> list[int]:
    """Masks that each add one part of the bits outside ``mask`` to it, cut into ``most + 1`` parts.

    Two fingerprints that agree on ``mask`` and differ in at most ``most``
    bits agree on all bits of at least one of them.
    """
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for i, b in enumerate(free) if i * (most + 1) // len(free) == part) for part in range(most + 1)]


def kept_bits(most: int) -> list[int]:
    """Masks selective enough that unrelated fingerprints rarely share one, while near ones always do."""
    return [mask for band in finer(0, most) for mask in finer(band, most)]


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def gray_rank(value: Column) -> Column:
    """The position of a bit pattern in the Gray code, where neighbours differ in one bit."""
    return reduce(lambda v, n: v.bitwiseXOR(F.shiftrightunsigned(v, n)), (1, 2, 4, 8, 16, 32), value)


def pairs_within(groups: np.ndarray, values: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of one group whose values differ in at most ``most`` bits; both arrays sorted by group and Gray rank.

    Values with equal leading bytes stand together in Gray order. Each such
    run is a node of the index and its pattern is compared once for all
    values below it. Pairs of nodes are followed from the root downwards and
    dropped with all below them as soon as their differences exceed ``most``.
    """
    patterns, starts = [], []
    for level in range(9):
        pattern = values >> np.uint64(64 - 8 * level) if level else np.zeros_like(values)
        new = np.ones(len(values), dtype=bool)
        new[1:] = (groups[1:] != groups[:-1]) | (pattern[1:] != pattern[:-1])
        starts.append(np.flatnonzero(new))
        patterns.append(pattern[starts[-1]])
    children = [np.append(np.searchsorted(starts[i + 1], starts[i]), len(starts[i + 1])) for i in range(8)]

    def below(level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if level == 8:
            yield starts[8][a[a < b]], starts[8][b[a < b]]
            return
        first_a, first_b = children[level][a], children[level][b]
        many_b = children[level][b + 1] - first_b
        many = (children[level][a + 1] - first_a) * many_b
        if many.sum() > PAIRS and len(a) > 1:
            half = len(a) // 2
            yield from below(level, a[:half], b[:half])
            yield from below(level, a[half:], b[half:])
            return
        step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        width = np.repeat(many_b, many)
        x, y = np.repeat(first_a, many) + step // width, np.repeat(first_b, many) + step % width
        near = (x <= y) & (np.bitwise_count(patterns[level + 1][x] ^ patterns[level + 1][y]) <= most)
        yield from below(level + 1, x[near], y[near])

    roots = np.arange(len(starts[0]))
    yield from below(0, roots, roots)


def join_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the sets that pairs (i, j) connect; each row's label ends as the smallest row of its set."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return label
        i, j = i[apart], j[apart]
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (label[label] != label).any():
            label = label[label]


def link_groups(most: int):
    """Sorted rows (mask, part, fingerprint) to links (a, b), b standing for all fingerprints that a group connects."""

    @releasing
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), dtype=np.int64)
        for batch in chain(batches, [None]):
            if batch is None:
                rows, held = held, held[:, :0]
            else:
                rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
                same = (rows[:2] == rows[:2, -1:]).all(axis=0)
                cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0  # the last group may go on
                rows, held = rows[:, :cut], rows[:, cut:]
            if not rows.shape[1]:
                continue
            groups = np.concatenate([[0], np.cumsum((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))])
            label = np.arange(rows.shape[1])
            for i, j in pairs_within(groups, rows[2].view(np.uint64), most):
                label = join_labels(label, i, j)
            moved = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(rows[2][moved]), pa.array(rows[2][label[moved]])], ["a", "b"])

    return link


def connected(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it is connected to: node, root. ``links`` has the columns a and b.

    Every round links all neighbours of a node to the smallest among them,
    first the larger ones, then the smaller ones, until nothing changes.
    """

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        if larger:
            pairs = pairs.union(pairs.select("b", "a")).toDF("a", "b")
        lows = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        joined = join_spread(pairs, lows, ["a"], "b", "inner")
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lows.select("a", "low")).where("a <> b")

    state = lambda pairs: pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    pairs = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = state(pairs)
    while before[0]:
        pairs = saved(star(star(pairs, True), False).distinct(), "links")
        after = state(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))


def grouped(prints: DataFrame, most: int, largest: int = 1 << 18) -> DataFrame:
    """(mask, part, fingerprint): distinct fingerprints in groups that agree on the bits of a mask, such that all near ones share a group.

    Pages of one template may agree on far more bits than chance allows. A
    group of more than ``largest`` is therefore split by further bits until
    none is. This ends, as few fingerprints can differ in few bits only.
    """
    largest = max(largest, 1 << most)
    signed_masks = lambda masks: [signed(m) for m in masks]
    part = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("part")
    masks = kept_bits(most)
    groups = prints.select("fingerprint", F.explode(F.array(*map(F.lit, signed_masks(masks)))).alias("mask")).select("mask", part, "fingerprint")
    settled = []
    while True:
        # Written, so Spark knows their size and sends them to the rows when they are few.
        large = saved(groups.groupBy("mask", "part").count().where(F.col("count") > largest).select("mask", "part"), "large-groups")
        if large.isEmpty():
            return reduce(DataFrame.union, [*settled, groups])
        settled.append(groups.join(large, ["mask", "part"], "left_anti"))
        split = {m: finer(m, most) for m in masks}
        steps = prints.sparkSession.createDataFrame(pa.table({"mask": pa.array(signed_masks(split), pa.int64()), "finer": pa.array(map(signed_masks, split.values()), pa.list_(pa.int64()))}))
        # At most a few thousand masks, whatever the corpus.
        rest = groups.join(large, ["mask", "part"]).join(F.broadcast(steps), "mask")
        groups = saved(rest.select("fingerprint", F.explode("finer").alias("mask")).select("mask", part, "fingerprint"), "split-groups")
        masks = [m for f in split.values() for m in f]


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, most: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id, the smallest id it is linked to.

    Fingerprints link at ``most`` or fewer differing bits, and components
    follow links to any length. Null and blank texts have fingerprint zero
    and link like any other. A null id is never the smallest unless it is
    alone. Repeated ids give repeated rows; an empty input an empty result.

    Links are sought among distinct fingerprints only, so exact copies cost
    one row, and each task returns its groups' connections, not all pairs.
    Groups are of bounded size, so templates with many pages don't fill a task.
    """
    prints = saved(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    classes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "distinct-fingerprints")
    keyed = grouped(classes.select("fingerprint"), most).repartition("mask", "part").sortWithinPartitions("mask", "part", gray_rank(F.col("fingerprint")))
    roots = connected(keyed.mapInArrow(link_groups(most), "a long, b long"))
    members = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", "n", F.coalesce("root", "fingerprint").alias("root"))
    members = saved(members, "fingerprint-classes")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"), F.sum("n").alias("total"))
    shared = members.join(smallest.where("total > 1"), "root").select("fingerprint", "component_id")
    rows = join_spread(prints, shared, ["fingerprint"], "doc_id")
    return rows.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id"))
