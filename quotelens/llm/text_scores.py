"""Log probabilities of texts under an n-gram model of the corpus.

The probability of a word w after b mixes how often it followed b with how
often it occurs at all:

    P(w | b) = (c(b, w) + k(b) P(w)) / (c(b) + k(b)),    P(w) = (c(w) + 0.1) / (N + 0.1 (V + 1))

where k(b) is in proportion to c(b), so contexts count alike in a corpus of any size.

The logarithm splits into a part for the pair and one for b alone. A pair is
scored where all occurrences of its rarer word are counted, and texts cross the
network once. Counts of frequent words are known everywhere; where both words
are rare, the count of the first is sent to the place of the second.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.llm.ngram_trie import Trie
from quotelens.llm.tables import saved
from quotelens.llm.words import UNSPACED, column, in_blocks, split_words

BLOCK_BYTES = 8 << 20
SHARD_TOKENS = 1_000_000
FREQUENT = 300_000  # words with at least this fraction of all tokens: as many at most
ADDED = 0.1
# Sums travel as whole numbers of these parts of one: known tokens, and the logarithms of the base and of the model.
STEPS = np.array([[1], [1 << 28], [1 << 16]])
# No word contains a space.
START, END = (int(np.array(xxhash.xxh3_64_intdigest(mark), np.uint64).view(np.int64)) for mark in (b" start", b" end"))

PACKET = pa.schema([("shard", pa.int64()), ("block", pa.int64()), *((name, pa.binary()) for name in ("words", "uses", "contexts", "context", "doc", "times")), ("doc_ids", pa.list_(pa.int64()))])
PACKET_SCHEMA = "shard long, block long, words binary, uses binary, contexts binary, context binary, doc binary, times binary, doc_ids array<long>"
SUMS = pa.schema([("block", pa.int64()), ("doc", pa.binary()), ("sums", pa.binary()), ("doc_ids", pa.list_(pa.int64()))])
SUMS_SCHEMA = "block long, doc binary, sums binary, doc_ids array<long>"


@dataclass
class Totals:
    """What every task must know: sizes of the training text and the counts of its frequent words (sorted by hash).

    A frequent word's code is its number in that list, which takes little room
    on the network. Other words have their hash as code.
    """

    tokens: int
    words: int
    frequent: np.ndarray
    counts: np.ndarray
    smoothing: float
    shards: int

    def coded(self, hashes: np.ndarray) -> np.ndarray:
        """The code of each hashed word."""
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, at, hashes)

    def is_frequent(self, words: np.ndarray) -> np.ndarray:
        return (words >= 0) & (words < len(self.frequent))

    def known_count(self, words: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        """The counts of frequent words and ``otherwise`` for the rest."""
        known = self.is_frequent(words)
        return np.where(known, self.counts[np.where(known, words, 0)], otherwise)

    def places(self, words: np.ndarray) -> np.ndarray:
        """Over how many shards a word's occurrences are dealt, so that none gets more than a quarter of its size from one word."""
        return np.ceil(4 * self.shards * self.known_count(words, np.zeros(len(words))) / max(1, self.tokens)).clip(1, self.shards).astype(np.uint64)

    def weight_of_words(self, counts: np.ndarray) -> np.ndarray:
        """k(b) for contexts with these counts."""
        return self.smoothing * np.maximum(counts, 1.0)

    def place(self, words: np.ndarray) -> np.ndarray:
        """The shard in which a word's occurrences are counted, or the first of them."""
        return words.view(np.uint64) % np.uint64(self.shards)

    @property
    def scale(self) -> float:
        return self.tokens + ADDED * (self.words + 1)


def packed(array: np.ndarray) -> bytes:
    """An array compressed after its bytes are sorted by place, as the high ones are much alike."""
    return zstandard.compress(np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T.tobytes(), 1)


def unpacked(parts: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [np.frombuffer(zstandard.decompress(part), np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for part in parts.to_pylist()]


def packed_sums(sums: np.ndarray) -> bytes:
    """Rows of known tokens, base and model score, rounded to their steps. The sign goes last, so that small numbers have empty high bytes."""
    steps = np.rint(sums * STEPS).astype(np.int64)
    return packed(steps << 1 ^ steps >> 63)


def unpacked_sums(part: pa.ChunkedArray) -> list[np.ndarray]:
    return [((steps >> 1 ^ -(steps & 1)).reshape(3, -1) / STEPS) for steps in unpacked(part, np.int64)]


def tokenised(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct tokens as 64-bit hashes (END last), the number of each token in page order, and where each text starts. Each text closes with END."""
    words, rows = split_words(column(block, "text"), UNSPACED)
    coded = words.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary)).view(np.int64)
    codes = np.insert(coded.indices.to_numpy().astype(np.int64), rows[1:], len(hashes))
    return np.append(hashes, END), codes, rows + np.arange(len(rows))


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) to (token, times) of each block."""
    for block in in_blocks(batches, "text", 4 * BLOCK_BYTES):
        hashes, codes, _ = tokenised(block)
        yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.bincount(codes, minlength=len(hashes)))], ["token", "times"])


def send_contexts(totals: Totals):
    """(text) to (shard, token): the rare contexts of rare words that are counted in another shard."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches, "text", BLOCK_BYTES):
            hashes, codes, _ = tokenised(block)
            hashes = totals.coded(hashes)
            rare = ~totals.is_frequent(hashes)
            shards = totals.place(hashes).astype(np.int64)
            both = np.flatnonzero(rare[codes[1:]] & rare[codes[:-1]])  # texts end with a frequent mark
            word, context = shards[codes[both + 1]], codes[both]
            pairs = np.unique((word * len(hashes) + context)[word != shards[context]])
            yield pa.RecordBatch.from_arrays([pa.array(pairs // len(hashes)), pa.array(hashes[pairs % len(hashes)])], ["shard", "token"])

    return send


def send_pairs(totals: Totals):
    """(doc_id, text, learn) to packets: for each shard, a block's tokens with the ones before them and their texts."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, block in enumerate(in_blocks(batches, "text", BLOCK_BYTES)):
            name = task << 32 | number
            hashes, codes, rows = tokenised(block)
            hashes = totals.coded(np.append(hashes, START))
            before = np.concatenate([[0], codes[:-1]])
            before[rows[:-1]] = len(hashes) - 1
            doc = np.repeat(np.arange(len(block)), np.diff(rows))
            bits, doc_bits = int(len(hashes)).bit_length(), int(len(block)).bit_length()
            order = np.argsort(hashes)
            rank = np.argsort(order)
            keys = np.sort((rank[codes] << bits | rank[before]) << doc_bits | doc)
            starts = np.flatnonzero(np.diff(keys, prepend=-1))
            times = np.diff(starts, append=len(keys))
            keys = keys[starts]
            doc, pair = keys & ((1 << doc_bits) - 1), keys >> doc_bits
            word, context = hashes[order[pair >> bits]], hashes[order[pair & ((1 << bits) - 1)]]
            # A frequent word's occurrences are dealt out by the word before, and go to its place if it is rare.
            frequent, after_frequent = totals.is_frequent(word), totals.is_frequent(context)
            shard = (totals.place(word) + context.view(np.uint64) % totals.places(word)) % np.uint64(totals.shards)
            shard = np.where(frequent & ~after_frequent, totals.place(context), shard)
            by_shard = np.argsort(shard.astype(np.uint16) if totals.shards < 65536 else shard, kind="stable")
            learn = column(block, "learn").to_numpy(zero_copy_only=False).astype(np.int64)
            doc = doc << 1 | learn[doc]
            packets = []
            for part in np.split(by_shard, np.flatnonzero(np.diff(shard[by_shard])) + 1):
                if not len(part):
                    continue
                first = np.flatnonzero(np.diff(word[part], prepend=word[part[0]] + 1))
                contexts, at = np.unique(context[part], return_inverse=True)
                arrays = word[part[first]], np.diff(first, append=len(part)).astype(np.int32), contexts, at.astype(np.int32), doc[part].astype(np.int32), times[part].astype(np.int32)
                packets.append({"shard": int(shard[part[0]]), "block": name, **dict(zip(PACKET.names[2:8], (packed(a) for a in arrays)))})
            yield pa.RecordBatch.from_pylist(packets, schema=PACKET)
            listed = {"shard": -1 - name % totals.shards, "block": name, "times": np.diff(rows).tobytes(), "doc_ids": column(block, "doc_id").to_pylist()}
            yield pa.RecordBatch.from_pylist([listed], schema=PACKET)

    return send


def score_shard(totals: Totals):
    """One shard's packets, and counts of contexts from other shards, to sums for each text: known tokens, and the logarithms of the base and of the model."""

    end = totals.coded(np.array([END]))[0]

    def joined(packets: pa.Table, name: str, kind: type) -> np.ndarray:
        return np.concatenate(unpacked(packets[name], kind))

    def looked_up(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The value of each wanted key, of sorted ``keys``; 0 for others."""
        at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
        return np.where(keys[at] == wanted, values[at], 0) if len(keys) else np.zeros(len(wanted))

    def score(packets: pa.Table, others: pa.Table) -> pa.Table:
        if packets["doc_ids"].null_count == 0:  # the lists of texts pass through
            return pa.Table.from_arrays([packets["block"], pa.nulls(len(packets), pa.binary()), packets["times"], packets["doc_ids"]], schema=SUMS)
        uses, times, doc = joined(packets, "uses", np.int32), joined(packets, "times", np.int32), joined(packets, "doc", np.int32)
        words, word = np.unique(joined(packets, "words", np.int64), return_inverse=True)
        word = np.repeat(word, uses)
        contexts, context = np.unique(joined(packets, "contexts", np.int64), return_inverse=True)
        numbers = unpacked(packets["context"], np.int32)
        sizes, listed = np.array([len(x) for x in numbers]), np.array([len(x) for x in unpacked(packets["contexts"], np.int64)])
        context = context[np.concatenate(numbers) + np.repeat(np.cumsum(listed) - listed, sizes)]

        learned = times * (doc & 1)
        count = totals.known_count(words, np.bincount(word, learned, len(words)))
        share = (count + ADDED) / totals.scale
        sent, first = np.unique(others["token"].to_numpy(), return_index=True)
        here = looked_up(contexts, words, count)
        weight = totals.weight_of_words(totals.known_count(contexts, np.maximum(here, looked_up(contexts, sent, others["times"].to_numpy()[first]))))
        pairs, at = np.unique(word * len(contexts) + context, return_inverse=True)
        seen = np.bincount(at, learned, len(pairs))
        kept = seen > 0
        w, b = pairs // len(contexts), pairs % len(contexts)
        unseen = np.log10(weight[b] * share[w])
        with tempfile.TemporaryDirectory() as folder:
            trie = Trie(w[kept], b[kept], np.log10(seen[kept] + weight[b[kept]] * share[w[kept]]), len(words), len(contexts), Path(folder))
            followed = trie.values(w, b, unseen)[at]
        # Each token but END is also what the next one follows.
        as_context = np.where(words == end, 0.0, np.log10(count + totals.weight_of_words(count)))
        terms = np.stack([count[word] > 0, np.log10(count + ADDED)[word], followed - as_context[word]]) * times

        block = np.repeat(np.arange(len(sizes)), sizes)
        texts, at = np.unique(block << 32 | doc >> 1, return_inverse=True)
        sums = np.stack([np.bincount(at, t, len(texts)) for t in terms])
        cuts = np.searchsorted(texts >> 32, np.arange(len(sizes) + 1))
        parts = [(packed(np.diff(texts[a:b].astype(np.int32), prepend=np.int32(0))), packed_sums(sums[:, a:b])) for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.Table.from_arrays([packets["block"], pa.array([p[0] for p in parts], pa.binary()), pa.array([p[1] for p in parts], pa.binary()), packets["doc_ids"]], schema=SUMS)

    return score


def add_up(parts: pa.Table) -> pa.Table:
    """A block's sums from all shards to one row per text."""
    lists = parts.filter(pc.is_null(parts["doc"]))
    rest = parts.filter(pc.is_valid(parts["doc"]))
    n_tokens = np.frombuffer(lists["sums"][0].as_py(), np.int64)
    sums = np.zeros((3, len(n_tokens)))
    for steps, part in zip(unpacked(rest["doc"], np.int32), unpacked_sums(rest["sums"])):
        sums[:, np.cumsum(steps)] += part
    return pa.table({"doc_id": lists["doc_ids"].combine_chunks().flatten(), "n_tokens": n_tokens, "n_known": np.rint(sums[0]).astype(np.int64), "base": sums[1], "score": sums[2]})


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", smoothing: float = 1.0) -> DataFrame:
    """Score every text under a model of those rows for which ``learn`` holds.

    Returns doc_id, n_tokens, n_known (tokens that occur in the training
    texts), train_tokens, base_score (from the words' own frequencies) and
    score (the model's), both as log10 of the text's probability.

    Tokens are the words between white space with A-Z lower-cased, and one end
    per text. A null text is empty, a null ``learn`` false. Without training
    texts all words are equally unknown. Words are told apart by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = saved(texts.where("learn").select("text").mapInArrow(count_tokens, "token long, times long").groupBy("token").agg(F.sum("times").alias("times")), "token-counts")
    tokens, words = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    frequent = counts.where((F.col("times") >= tokens / FREQUENT) | (F.col("token") == END)).orderBy("token").toArrow()
    ends = counts.where(F.col("token") == END).agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    hashes = np.append(frequent["token"].to_numpy(), START)
    order = np.argsort(hashes)
    everything = docs.count() / max(1, ends) * tokens
    totals = Totals(tokens, words, hashes[order], np.append(frequent["times"].to_numpy(), ends)[order], smoothing, max(1, round(everything / SHARD_TOKENS)))

    packets = texts.mapInArrow(send_pairs(totals), PACKET_SCHEMA)
    contexts = texts.select("text").mapInArrow(send_contexts(totals), "shard long, token long").join(counts, "token")
    sums = packets.groupBy("shard").cogroup(contexts.groupBy("shard")).applyInArrow(score_shard(totals), SUMS_SCHEMA)
    scored = sums.groupBy("block").applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, base double, score double")
    opening = float(np.log10(ends + totals.weight_of_words(np.array([ends]))[0]))
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") - F.col("n_tokens") * float(np.log10(totals.scale))).alias("base_score"), (F.col("score") - opening).alias("score")
    )
