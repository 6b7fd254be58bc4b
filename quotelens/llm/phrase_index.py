"""Benchmark passages in a corpus, found through a positional inverted index.

The index is a table. Documents are taken in segments of bounded size, and
each segment has one row per distinct word with all places of that word, and
one row that lists its documents. Places count on over a segment's documents
with a gap after each one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.tables import saved
from quotelens.llm.words import ALPHANUMERIC, column, in_blocks, release_memory, releasing, split_words

SEGMENT_BYTES = 8 << 20
SPLIT_ROWS = 256
CANDIDATES = 1 << 20
INDEX_SCHEMA = "segment long, word binary, n int, places binary, doc_ids array<long>"
MATCH_SCHEMA = "doc_id long, n_words long, n_hit long, items array<string>, first array<int>, last array<int>"


def _arrow_schema(**types: pa.DataType) -> pa.Schema:
    return pa.schema(list(types.items()))


INDEX_ARROW = _arrow_schema(segment=pa.int64(), word=pa.binary(), n=pa.int32(), places=pa.binary(), doc_ids=pa.list_(pa.int64()))
MATCH_ARROW = _arrow_schema(doc_id=pa.int64(), n_words=pa.int64(), n_hit=pa.int64(), items=pa.list_(pa.string()), first=pa.list_(pa.int32()), last=pa.list_(pa.int32()))


def index_segment(block: pa.Table, segment: int) -> Iterator[pa.RecordBatch]:
    """A segment's rows: those of its words, and the one that lists its documents."""
    texts = column(block, "text")
    coded, lengths = [], []
    # Splitting takes many times a text's own memory, so only some rows are split at once and their words kept as codes.
    for row in range(0, len(texts), SPLIT_ROWS):
        words, before = split_words(texts.slice(row, SPLIT_ROWS), ALPHANUMERIC)
        coded.append(words.dictionary_encode())
        lengths.append(np.diff(before))
    del words
    rows = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
    coded = pa.chunked_array(coded).unify_dictionaries()
    distinct = coded.chunk(0).dictionary
    # Each word's code, then its place. Changed in place, as arrays of all words are large.
    ordered = np.concatenate([part.indices.to_numpy() for part in coded.chunks], dtype=np.int64)
    del coded
    ordered <<= 32
    ordered += np.arange(len(ordered), dtype=np.int32)
    ordered += np.repeat(np.arange(len(block), dtype=np.int32), np.diff(rows))
    ordered.sort()
    begins = np.searchsorted(ordered, np.arange(len(distinct) + 1, dtype=np.int64) << 32)
    ordered = ordered.astype(np.int32)  # the places alone
    places = pa.Array.from_buffers(pa.binary(), len(distinct), [None, pa.py_buffer((begins * 4).astype(np.int32)), pa.py_buffer(ordered)])
    yield pa.RecordBatch.from_arrays([pa.repeat(segment, len(distinct)).cast(pa.int64()), distinct, pa.array(np.diff(begins), pa.int32()), places, pa.nulls(len(distinct), pa.list_(pa.int64()))], schema=INDEX_ARROW)
    listed = {"segment": segment, "word": None, "n": len(block), "places": rows.astype(np.int32).tobytes(), "doc_ids": column(block, "doc_id").to_pylist()}
    yield pa.RecordBatch.from_pylist([listed], schema=INDEX_ARROW)


@releasing
def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of (doc_id, text) batches."""
    task = TaskContext.get().partitionId()
    for number, block in enumerate(in_blocks(batches, "text", SEGMENT_BYTES)):
        yield from index_segment(block, task << 32 | number)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the positional index of all words of ``docs`` to the work folder and return it as a table."""
    return saved(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(index_segments, INDEX_SCHEMA), "phrase-index")


def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item_id, text) to (item_id, at, word)."""
    for batch in batches:
        words, rows = split_words(batch.column("text"), ALPHANUMERIC)
        lengths = np.diff(rows)
        at = np.arange(len(words)) - np.repeat(rows[:-1], lengths)
        yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(np.repeat(np.arange(len(batch)), lengths))), pa.array(at, pa.int32()), words], ["item_id", "at", "word"])


def windows_of(lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For items of these lengths, one after another: each window's item, first word and number of words."""
    many = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    item = np.repeat(np.arange(len(lengths)), many)
    start = np.arange(len(item)) - np.repeat(np.cumsum(many) - many, many)
    return item, start + (np.cumsum(lengths) - lengths)[item], np.minimum(lengths, width)[item]


def rarest_first(counts: np.ndarray, first: np.ndarray, size: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's word offsets from the rarest word of the corpus to the most common, and whether all its words occur."""
    offsets = np.arange(width)
    within = offsets < size[:, None]
    found = np.where(within, counts[np.minimum(first[:, None] + offsets, len(counts) - 1)], np.iinfo(np.int64).max)
    return np.argsort(found, axis=1, kind="stable"), found.min(axis=1, initial=1) > 0


def seed_words(width: int):
    """(item_id, words, counts) to the (item_id, word) that searches start from: the rarest word of each window."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("words")).to_numpy(zero_copy_only=False).astype(np.int64)
            words, counts = batch.column("words").flatten(), batch.column("counts").flatten().to_numpy()
            item, first, size = windows_of(lengths, width)
            if not len(item):
                continue
            order, whole = rarest_first(counts, first, size, width)
            pairs = np.unique(np.stack([item, first + order[:, 0]])[:, whole], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(pairs[0])), words.take(pa.array(pairs[1]))], ["item_id", "word"])

    return seeds


def segment_matches(width: int, slop: int):
    """A function from one segment's index rows and the items to look for to its documents with their matches."""

    def search(index: pa.Table, items: pa.Table) -> pa.Table:
        listed = index.filter(pc.is_null(index["word"]))
        doc_ids = listed["doc_ids"].combine_chunks().flatten() if len(listed) else pa.array([], pa.int64())
        if not len(doc_ids):
            return MATCH_ARROW.empty_table()
        rows = np.frombuffer(listed["places"][0].as_py(), np.int32).astype(np.int64)
        doc_start = rows + np.arange(len(rows))  # in places
        hit = np.zeros(doc_start[-1] + 1, dtype=bool)
        found_in: set[tuple[int, int]] = set()

        postings = index.filter(pc.is_valid(index["word"]))
        if len(items) and len(postings):
            n = column(postings, "n").to_numpy()
            places = np.frombuffer(b"".join(column(postings, "places").to_pylist()), np.int32)
            keys = np.repeat(np.arange(len(n), dtype=np.int64) << 32, n)
            keys |= places
            begins = np.cumsum(n, dtype=np.int64) - n
            words = column(items, "words")
            codes = pc.index_in(words.flatten(), value_set=column(postings, "word")).fill_null(-1).to_numpy().astype(np.int64)
            item, first, size = windows_of(pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64), width)
            order, _ = rarest_first(column(items, "counts").flatten().to_numpy(), first, size, width)
            within = np.arange(width) < size[:, None]
            sought = np.where(within, codes[np.minimum(first[:, None] + np.arange(width), len(codes) - 1)], 0)
            here = np.flatnonzero((sought >= 0).all(axis=1))
            item, size, order, sought = item[here], size[here], order[here], np.take_along_axis(sought[here], order[here], axis=1)

            def lookup(window: np.ndarray, anchor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
                """Where the k-th rarest word stands, at most ``slop`` from its due place, and whether it does."""
                due = anchor + order[window, k] - order[window, 0]
                base = sought[window, k] << 32
                # Without slop no place of another document can fit, as a gap lies between.
                least = np.maximum(due - slop, doc_start[np.searchsorted(doc_start, anchor, side="right") - 1]) if slop else np.maximum(due, 0)
                at = np.searchsorted(keys, base + least)
                found = keys[np.minimum(at, len(keys) - 1)]
                return found - base, (at < len(keys)) & (found <= base + due + slop) & (due + slop >= 0)

            # Windows are taken together as long as their rarest words have a bounded number of places.
            seeds = n[sought[:, 0]] if len(sought) else np.zeros(0, np.int64)
            group = np.cumsum(seeds) // CANDIDATES
            for part in np.split(np.arange(len(seeds)), np.flatnonzero(np.diff(group)) + 1):
                window = np.repeat(part, seeds[part])
                step = np.arange(len(window)) - np.repeat(np.cumsum(seeds[part]) - seeds[part], seeds[part])
                anchor = places[begins[sought[window, 0]] + step].astype(np.int64)
                for k in range(1, width):
                    _, there = lookup(window, anchor, k)
                    there |= k >= size[window]
                    window, anchor = window[there], anchor[there]
                doc = np.searchsorted(doc_start, anchor, side="right") - 1
                marks = [anchor]
                same = np.ones(len(window), dtype=bool)
                for k in range(1, width):
                    place, _ = lookup(window, anchor, k)
                    place = np.where(k < size[window], place, anchor)
                    same &= (place >= doc_start[doc]) & (place < doc_start[doc + 1])
                    marks.append(place)
                for place in marks:
                    hit[place[same]] = True
                found_in.update(zip(doc[same].tolist(), item[window[same]].tolist()))

        names = column(items, "item_id").to_pylist() if len(items) else []
        by_doc: dict[int, set[str]] = {}
        for d, i in found_in:
            by_doc.setdefault(d, set()).add(names[i])
        change = np.flatnonzero(np.diff(hit, prepend=False, append=False))  # starts and ends of runs, which a gap ends with the document
        starts, ends = change[::2], change[1::2]
        doc_of_run = np.searchsorted(doc_start, starts, side="right") - 1
        offsets = pa.array(np.searchsorted(doc_of_run, np.arange(len(rows))), pa.int32())
        run = lambda places: pa.ListArray.from_arrays(offsets, pa.array(places - doc_start[doc_of_run], pa.int32()))
        total = np.concatenate([[0], np.cumsum(hit)])
        return pa.Table.from_arrays(
            [doc_ids, pa.array(np.diff(rows), pa.int64()), pa.array(total[doc_start[1:]] - total[doc_start[:-1]], pa.int64()), pa.array([sorted(x for x in by_doc.get(d, ()) if x is not None) for d in range(len(doc_ids))], pa.list_(pa.string())), run(starts), run(ends - 1)],
            schema=MATCH_ARROW,
        )

    def matches(index: pa.Table, items: pa.Table) -> pa.Table:
        found = search(index, items)
        release_memory()
        return found

    return matches


def find_passages(index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text", width: int = 10, slop: int = 0) -> DataFrame:
    """Where passages of ``items`` occur in the indexed documents: one row per document.

    Each ``width`` consecutive words of an item are looked for (all words of a
    shorter one). With ``slop`` 0 they must follow each other exactly. Else
    this is a proximity search: each word may stand up to ``slop`` words from
    its place relative to the window's rarest word, within one document.

    Returns doc_id, n_words, n_hit (words inside any match), items (ids of the
    items found, as sorted strings) and the runs of hit words as arrays first
    and last. Documents without matches have empty arrays. Null texts have no
    words. Items that share an id count as one; one without an id hits words
    but isn't listed.

    Only segments that hold a window's rarest word are searched for its item.
    """
    named = items.select(F.col(id_col).cast("string").alias("name"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("item_id"))
    names = saved(named, "items")
    words = names.select("item_id", "text").mapInArrow(split_items, "item_id long, at int, word binary")
    distinct = words.select("word").distinct()
    postings = index.join(distinct, "word", "left_semi")
    counts = postings.groupBy("word").agg(F.sum("n").alias("count"))
    entry = F.struct("at", "word", F.coalesce("count", F.lit(0)).alias("count"))
    whole = words.join(counts, "word", "left").groupBy("item_id").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    whole = saved(whole.join(names.select("item_id", "name"), "item_id").select("item_id", "name", F.col("entries.word").alias("words"), F.col("entries.count").alias("counts")), "item-words")
    seeds = whole.select("item_id", "words", "counts").mapInArrow(seed_words(width), "item_id long, word binary")
    wanted = index.select("segment", "word").join(seeds, "word").select("segment", "item_id").distinct()
    wanted = wanted.join(whole, "item_id").select(F.col("segment").alias("searched"), F.col("name").alias("item_id"), "words", "counts")
    listed = index.where("word IS NULL")
    return postings.unionByName(listed).groupBy("segment").cogroup(wanted.groupBy("searched")).applyInArrow(segment_matches(width, slop), MATCH_SCHEMA)
