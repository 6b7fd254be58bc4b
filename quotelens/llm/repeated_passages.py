"""Passages that stand in several documents, removed everywhere but where they stand first."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.llm.tables import saved

# Thai to Burmese, Khmer, kana and Chinese characters: scripts without spaces between words.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
# A word with its punctuation and the white space after it. Each character of an unspaced script is a word, with the marks on it.
WORD = re.compile(r"\S+\s*")
WORD_OR_CHARACTER = re.compile(rf"(?:[{UNSPACED}][^\s\w]*|[^\s{UNSPACED}]+)\s*")
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
# What ends a clause. Exclamation marks don't, as some texts put them after every word.
CLAUSE_END = re.compile(r"[.,;:?]\s+|[。，、；：？]\s*|\n\s*")
UNIT_SCHEMA = "doc_id long, unit int, start int, end int, word int, n_words int, edges int, high long, low long"
LEAST_UNIT = 5


def cuts(words: list[str], rank: np.ndarray) -> list[int]:
    """Where the units of a text begin, and its end.

    Lines and clauses of five words or more stand apart, as do the runs of
    shorter ones between them. All are cut further at each place that comes before all
    others within a unit's least length: by rank (0 where a line begins, 1 for
    a clause, 2 for other words), then by a hash of the next three words. Only
    nearby words decide, so a passage is cut alike wherever it is pasted.
    """
    many, near = len(words), LEAST_UNIT - 1
    apart = []
    for starts in (np.flatnonzero(rank == 0), np.flatnonzero(rank < 2)):
        long = np.diff(starts, append=many) >= LEAST_UNIT
        apart.extend(starts[long | np.append(True, long[:-1])])
    h = np.zeros(many + 2, np.int64)
    h[:many] = np.fromiter(map(zlib.crc32, map(str.encode, words)), np.int64, many)
    order = np.full(many + 2 * near, -1, np.int64)
    order[near : near + many] = rank << 32 | (h[:-2] * 3 + h[1:-1] * 5 + h[2:] * 7) * 0x9E3779B1 >> 16 & 0xFFFFFFFF
    order[near + np.array(apart)] = -1
    lowest = order[near : near + many].copy()
    for i in range(2 * near + 1):
        np.minimum(lowest, order[i : i + many], out=lowest)
    at: list[int] = []
    for i in np.flatnonzero(lowest == order[near : near + many]).tolist():
        if order[near + i] < 0 or i - at[-1] >= LEAST_UNIT:  # places are only closer when the same few words recur
            at.append(i)
    return [*at, many]


def find_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to one row per unit, with its offsets and a 128-bit digest of its lower-cased words. Units cover all words.

    ``edges`` is 1 where a line begins with the unit, 2 where one ends with it, 3 for both.
    """
    for batch in batches:
        rows, digests = [], []
        for doc, text in enumerate(batch.column("text")):
            text = text.as_py()
            if HAS_UNSPACED.search(text):
                pieces = WORD_OR_CHARACTER.findall(text)
                words = [p.rstrip().lower() for p in pieces]
            else:
                pieces, words = WORD.findall(text), text.lower().split()
            if not pieces:
                continue
            starts = np.cumsum([len(text) - len(text.lstrip()), *map(len, pieces)])
            breaks = [(m.end(), 0 if "\n" in m.group() else 1) for m in CLAUSE_END.finditer(text)]
            rank = np.full(len(starts), 2)
            if breaks:
                places, ranks = np.array(breaks).T
                rank[np.searchsorted(starts, places)] = ranks
            rank[0] = 0
            at = cuts(words, rank[:-1])
            offsets, lines = starts[at].tolist(), (rank[at] == 0).tolist()
            for number, (a, b) in enumerate(zip(at, at[1:])):
                # Line breaks stay.
                end = offsets[number + 1] - (len(pieces[b - 1]) - len(pieces[b - 1].rstrip()) if lines[number + 1] else 0)
                edges = lines[number] + 2 * (lines[number + 1] or b == len(words))
                rows.append((doc, number, offsets[number], end, a, b - a, edges))
                # Shorter units only count together with the words before them.
                digests.append(xxhash.xxh3_128_digest(" ".join(words[a if b - a >= LEAST_UNIT else max(0, a - LEAST_UNIT) : b]).encode()))
        table = np.array(rows, dtype=np.int32).reshape(-1, 7).T
        halves = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2).T
        numbers = [pa.array(np.ascontiguousarray(c)) for c in (*table[1:], *halves)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(table[0])), *numbers], ["doc_id", "unit", "start", "end", "word", "n_words", "edges", "high", "low"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 20) -> DataFrame:
    """Passages that an earlier document, or an earlier part of the same one, already has.

    Returns doc_id, start, end (character offsets in the original text),
    n_words, and kept_id and kept_start, where the passage's first unit stands
    first. Documents rank by id, units by position.

    Units are clauses, pieces of long ones and runs of short ones, compared
    without regard to case and white space. Together they make up the whole
    text, so nothing is removed that isn't repeated. A passage is a run of
    repeated units of ``least_words`` words or more, or the whole lines in a
    shorter run if they have five words or more. A stock phrase within a line
    is left where it is, as is a very short line among others. In scripts without spaces each character counts as a
    word. Documents without an id or text are left out; rows
    that repeat an id are taken as one document.
    """
    units = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    units = saved(units.mapInArrow(find_units, UNIT_SCHEMA), "units")
    # Document and offset in one number, of which a hash aggregate can keep the least.
    place = F.col("doc_id").cast("decimal(38,0)") * F.lit(2**31).cast("decimal(10,0)") + F.col("start")
    firsts = units.groupBy("high", "low").agg(F.min(place.cast("decimal(38,0)")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Written, so that the join below shuffles both sides itself and Spark can split a digest that fills a partition.
    firsts = saved(firsts.select("high", "low", "first"), "repeated-units")
    again = units.join(firsts, ["high", "low"]).where(place != F.col("first"))
    in_order = Window.partitionBy("doc_id").orderBy("unit")
    runs = again.dropDuplicates(["doc_id", "unit"]).withColumn("run", F.col("unit") - F.row_number().over(in_order))
    # Each run as a whole, and from the first line that begins in it to the last that ends.
    begins, ends = F.col("edges").bitwiseAND(1) > 0, F.col("edges").bitwiseAND(2) > 0

    def stretch(first: Column, last: Column) -> Column:
        words = F.max(F.when(last, F.col("word") + F.col("n_words"))) - F.min(F.when(first, F.col("word")))
        return F.struct(F.min(F.when(first, F.col("start"))).alias("start"), F.max(F.when(last, F.col("end"))).alias("end"), words.alias("n_words"), F.min_by("first", F.when(first, F.col("unit"))).alias("first"))

    found = runs.groupBy("doc_id", "run").agg(stretch(F.lit(True), F.lit(True)).alias("whole"), stretch(begins, ends).alias("lines"))
    passages = found.select("doc_id", F.when(F.col("whole.n_words") >= least_words, F.col("whole")).when(F.col("lines.n_words") >= LEAST_UNIT, F.col("lines")).alias("passage"))
    passages = passages.where("passage IS NOT NULL").select("doc_id", "passage.*")
    kept = F.floor(F.col("first") / F.lit(2**31).cast("decimal(10,0)")).cast("long")
    return passages.select("doc_id", "start", "end", "n_words", kept.alias("kept_id"), F.pmod("first", F.lit(2**31).cast("decimal(10,0)")).cast("int").alias("kept_start"))


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, the text without ``passages``, and what was removed as an array of passages in order; one row per row of ``docs``."""
    removed = F.array_sort(F.collect_list(F.struct("start", "end", "n_words", "kept_id", "kept_start")))
    removed = saved(passages.groupBy(F.col("doc_id").alias("_in")).agg(removed.alias("removed")), "passages")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(removed, F.col("doc_id") == F.col("_in"), "left")
    starts = F.concat(F.array(F.lit(0)), F.col("removed.end"))
    ends = F.concat(F.col("removed.start"), F.array(F.length("text")))
    pieces = F.zip_with(starts, ends, lambda a, b: F.substring(F.col("text"), a + 1, b - a))
    nothing = F.array().cast(removed.schema["removed"].dataType)
    return rows.select("doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(pieces, "")).alias("text"), F.coalesce("removed", nothing).alias("removed"))
