"""Rejects documents with bad form or with text that is too odd or too monotonous for its language.

Form is judged by counts of words, symbols and repeats. Oddness is the perplexity under a
language's own n-gram model of bytes in UTF-8 (interpolated modified Kneser-Ney, all documents
counted), five at a time and each as it is. N-grams that a single text has count as unseen,
so no text vouches for itself. A larger corpus has few new n-grams in common, so the model
fits in memory as sorted arrays of n-gram codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.tables import saved
from quotelens.llm.words import UNSPACED, bytes_except, column, in_blocks, split_words, text_bytes

ORDER = 5
BITS = 8
LANGUAGE = ORDER * BITS
BLOCK_BYTES = 4 << 20

SYMBOLS = ~bytes_except("#*$%&|<>")
LINES = bytes_except("\n")

WINDOW = 8
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code of each byte with the four before it, and where the codes of each text start and end. A text closes with a border, a zero byte."""
    closed = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), pa.scalar("\0" * (ORDER - 1), pa.large_string()), pa.scalar("", pa.large_string()))
    data, rows = text_bytes(closed)
    codes = data.astype(np.int64)
    for back in range(1, ORDER):
        codes[back:] |= data[:-back].astype(np.int64) << BITS * back
    return codes, rows[:-1], rows[1:] - ORDER + 2


def distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different codes, and the number in them of each code."""
    coded = pa.array(codes).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


def by_language(block: pa.Table, languages: dict[str, int]) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """The number of each language in a block, its rows and their texts."""
    names = column(block, "lang").dictionary_encode()
    numbers = names.indices.to_numpy()
    for i, name in enumerate(names.dictionary.to_pylist()):
        rows = np.flatnonzero(numbers == i)
        yield languages[name], rows, column(block, "text").take(pa.array(rows))


@dataclass
class Model:
    """Log10 probabilities of n-grams and weights of contexts, by length, under sorted codes. Every code carries its language."""

    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    contexts: dict[int, tuple[np.ndarray, np.ndarray]]

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Of the last byte of each n-gram of full length, given the others."""
        found = np.full(len(codes), -np.log10(1 << BITS))
        for length in self.grams:
            own = shortened(codes, length)
            at, seen = positions(self.contexts[length][0], own >> LANGUAGE << LANGUAGE | (own & (1 << LANGUAGE) - 1) >> BITS)
            found[seen] += self.contexts[length][1][at[seen]]
            at, seen = positions(self.grams[length][0], own)
            found[seen] = self.grams[length][1][at[seen]]
        return found


def shortened(codes: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of each n-gram, with its language."""
    return codes >> LANGUAGE << LANGUAGE | codes & (1 << BITS * length) - 1


def positions(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key would stand in sorted ``keys``, and whether it does."""
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def discounts(counts: np.ndarray, language: np.ndarray) -> np.ndarray:
    """What to take off counts of 1, 2 and more, for each language (rows)."""
    size = int(language.max()) + 1
    n = np.stack([np.bincount(language[counts == k], minlength=size) for k in range(1, 5)]).astype(float)
    share = n[0] / np.maximum(1, n[0] + 2 * n[1])
    # Where such counts are missing, half of what they would be.
    off = [np.where((n[k - 1] > 0) & (n[k] > 0), k - (k + 1) * share * n[k] / np.maximum(1, n[k - 1]), k / 2) for k in (1, 2, 3)]
    return np.stack([np.clip(o, 0.05, k) for k, o in zip((0.95, 1.9, 2.85), off)], axis=1)


def text_range(at: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest text in each group of n-grams, whose numbers are ``at``."""
    low, high = np.full(at.max() + 1, np.iinfo(np.int32).max, np.int32), np.full(at.max() + 1, np.iinfo(np.int32).min, np.int32)
    np.minimum.at(low, at, lowest)
    np.maximum.at(high, at, highest)
    return low, high


def fit(codes: np.ndarray, counts: np.ndarray, lowest: np.ndarray | None = None, highest: np.ndarray | None = None) -> Model:
    """A model from the counts of all n-grams of full length.

    ``lowest`` and ``highest`` are the hashes of the texts that have each. Where both are the same, the n-gram is left out in the end.
    """
    order = np.argsort(codes)
    levels = {ORDER: (codes[order], counts[order])}
    texts = {} if lowest is None else {ORDER: (lowest[order], highest[order])}
    for length in range(ORDER - 1, 0, -1):  # shorter n-grams count the bytes they follow
        own, at, times = np.unique(shortened(levels[length + 1][0], length), return_inverse=True, return_counts=True)
        levels[length] = own, times
        if texts:
            texts[length] = text_range(at, *texts[length + 1])
    model = Model({}, {})
    for length in range(1, ORDER + 1):
        own, times = levels[length]
        language = own >> LANGUAGE
        off = discounts(times, language)[language, np.minimum(times, 3) - 1]
        contexts, at = np.unique(language << LANGUAGE | (own & (1 << LANGUAGE) - 1) >> BITS, return_inverse=True)
        total, spared = np.bincount(at, times), np.bincount(at, off)
        weight = spared / total
        if length == 1:
            lower = np.full(len(own), 1 / (1 << BITS))
        else:
            keys, values = model.grams[length - 1]
            lower = 10 ** values[np.searchsorted(keys, shortened(own, length - 1))]
        model.grams[length] = own, np.log10((times - off) / total[at] + weight[at] * lower)
        model.contexts[length] = contexts, np.log10(weight)
        if texts:
            low, high = text_range(at, *texts[length])
            model.contexts[length] = contexts[low < high], np.log10(weight[low < high])
    for length, (low, high) in texts.items():
        own, values = model.grams[length]
        model.grams[length] = own[low < high], values[low < high]
    return model


def count_grams(languages: dict[str, int]):
    """(lang, text, hash) to (gram, times, lowest, highest), where codes carry their language and the last two are hashes of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches, "text", BLOCK_BYTES):
            for language, rows, texts in by_language(block, languages):
                hashes = column(block, "hash").to_numpy()[rows]
                order = np.argsort(hashes)
                codes, starts, _ = grams(texts.take(pa.array(order)))
                found, numbers = distinct(codes)
                text = np.repeat(hashes[order], np.diff(starts, append=len(codes)))
                lowest, highest = np.empty((2, len(found)), np.int32)
                highest[numbers] = text  # of several values the last one stays
                lowest[numbers[::-1]] = text[::-1]
                # Codes with two borders at the end lie between texts.
                inside = found & (1 << 2 * BITS) - 1 > 0
                columns = found | language << LANGUAGE, np.bincount(numbers, minlength=len(found)), lowest, highest
                yield pa.RecordBatch.from_arrays([pa.array(c[inside]) for c in columns], ["gram", "times", "lowest", "highest"])

    return count


def surprise(model: Model, language: int, texts: pa.Array) -> np.ndarray:
    """Minus the mean log10 probability of each text's bytes."""
    codes, starts, ends = grams(texts)
    found, numbers = distinct(codes)
    values = -model.log_probabilities(found | language << LANGUAGE)
    sums = np.concatenate([[0], np.cumsum(values[numbers])])
    return (sums[ends] - sums[starts]) / (ends - starts)


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive positions ``rows``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[rows])


def form(texts: pa.Array) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for a column of texts."""
    data, rows = text_bytes(texts)
    words, starts = split_words(texts, UNSPACED, lower=False)
    n_words = np.diff(starts)
    word_chars = row_sums(UNSPACED[data] & (data & 0xC0 != 0x80), rows)
    n_symbols = row_sums(SYMBOLS[data], rows)

    lines, line_starts = split_words(texts, LINES, lower=False)
    has_word = np.diff(split_words(lines.cast(pa.large_binary()).view(pa.large_string()), UNSPACED)[1]) > 0 if len(lines) else np.zeros(0, bool)
    line = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), np.diff(line_starts))
    distinct = np.unique((doc * (len(lines) + 1) + line)[has_word]) // (len(lines) + 1)
    n_dup_lines = np.bincount(doc[has_word], minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))

    # Windows of eight words are compared by 64-bit hashes, made from those of their halves.
    window = words.dictionary_encode().indices.to_numpy().astype(np.uint64) + np.uint64(1)
    for span in (1, 2, 4):
        window = (window ^ window >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        window = window[:-span] * np.uint64(0x9E3779B97F4A7C15) + window[span:]
    doc = np.repeat(np.arange(len(texts)), n_words)
    inside = np.flatnonzero(doc[: len(window)] == doc[WINDOW - 1 :])
    window = window[inside] ^ doc[inside].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    ordered = np.sort(window)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    first = inside[positions(repeated, window)[1]] if len(repeated) else inside[:0]
    covered = np.cumsum(np.bincount(first, minlength=len(words) + 1) - np.bincount(first + WINDOW, minlength=len(words) + 1)) > 0
    return [n_words, word_chars, n_symbols, n_dup_lines, row_sums(covered[: len(words)], starts)]


def measure(model: Model, languages: dict[str, int]):
    """(doc_id, lang, text) to doc_id, lang, ``MEASURES`` and log_perplexity (log10, per byte)."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches, "text", BLOCK_BYTES):
            mean = np.zeros(len(block))
            for language, rows, texts in by_language(block, languages):
                mean[rows] = surprise(model, language, texts)
            columns = [column(block, "doc_id"), column(block, "lang"), *(pa.array(c.astype(np.int64)) for c in form(column(block, "text"))), pa.array(mean)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", *(m.split()[0] for m in MEASURES.split(", ")), "log_perplexity"])

    return judge


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", least_words: int = 20, most_repeated: int = 30, reach: float = 10.0, least_spread: float = 0.03) -> DataFrame:
    """Judge every document by its form and by its perplexity.

    ``base_failed``: fewer than ``least_words`` words, or over ``most_repeated`` percent of them in
    passages of eight words that the text has more than once. Of the rest, ``kept`` are those whose
    log_perplexity lies in their language's band: from ``reach`` spreads below its first quartile to as
    many above its third. The spread is the distance of the quartiles, ``least_spread`` at least, so
    a few texts or many copies don't make the band too narrow.

    Returns doc_id, lang, the columns of ``MEASURES``, log_perplexity, base_failed and kept, one row per
    document. A null text is empty, and documents without a language form one of their own.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"), F.col(text_col).alias("text"))
    languages = {row.lang: i for i, row in enumerate(texts.select("lang").distinct().orderBy("lang").collect())}
    found = texts.select("lang", "text", F.hash("text").alias("hash")).mapInArrow(count_grams(languages), "gram long, times long, lowest int, highest int")
    counted = found.groupBy("gram").agg(F.sum("times").alias("times"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest")).toArrow()
    model = fit(*(counted[c].to_numpy() for c in counted.column_names)) if len(counted) else Model({}, {})
    measured = saved(texts.mapInArrow(measure(model, languages), f"doc_id long, lang string, {MEASURES}, log_perplexity double"), "text-quality")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    quartiles = judged.where("NOT base_failed").groupBy("lang").agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 10000).alias("_q"))
    low, high = F.col("_q")[0], F.col("_q")[1]
    margin = reach * F.greatest(high - low, F.lit(least_spread))
    inside = F.col("log_perplexity").between(low - margin, high + margin)
    return judged.join(F.broadcast(quartiles), "lang", "left").withColumn("kept", ~F.col("base_failed") & inside).drop("_q")
