"""Language identification from averaged embeddings of hashed subwords."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.llm.words import LOWER, column, in_blocks, releasing, text_bytes

BUCKETS = 1 << 16
BLOCK_BYTES = 1 << 20
UNKNOWN = "und"
# ASCII characters other than letters all count as a word boundary.
SYMBOL = np.where(np.array([c < 128 and not chr(c).isalpha() for c in range(256)]), ord(" "), LOWER).astype(np.uint32)


def subwords(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that start at each position but the last two."""
    s = SYMBOL[data]
    return ((s[:-2] << 16 | s[1:-1] << 8 | s[2:]) * np.uint32(2654435761)) >> np.uint32(16)


@dataclass
class LanguageModel:
    """``scores`` holds each bucket's embedding times the output layer, so averaging rows of it gives a text's logits."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        data, rows = text_bytes(texts)
        lengths = np.maximum(np.diff(rows) - 2, 0)  # subwords that lie within the text
        out = np.tile(self.bias, (len(rows) - 1, 1))
        some = np.flatnonzero(lengths)
        if len(some):
            buckets = subwords(data)
            # Every other slice runs over the two positions between texts.
            cuts = np.stack([rows[some], rows[some] + lengths[some]], axis=1).ravel()
            cuts = cuts[:-1] if cuts[-1] >= len(buckets) else cuts
            for k in range(len(self.languages)):
                out[some, k] += np.add.reduceat(self.scores[k][buckets], cuts)[::2] / lengths[some]
        return out

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return softmax(self.logits(texts) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@releasing
def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, hash, text) to (lang, hash, buckets, counts)."""
    for block in in_blocks(batches, "text", BLOCK_BYTES):
        data, rows = text_bytes(column(block, "text"))
        found = [np.unique(subwords(data[a:b]), return_counts=True) if b - a > 2 else (np.zeros(0, np.uint32),) * 2 for a, b in zip(rows[:-1], rows[1:])]
        lists = [pa.array([f[i].astype(np.int32) for f in found], pa.list_(pa.int32())) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([column(block, "lang"), column(block, "hash"), *lists], ["lang", "hash", "buckets", "counts"])


def sample(rows: DataFrame, most_rows: int, least_rows: int) -> pa.Table:
    """The subwords of about ``most_rows`` different texts, shared out evenly among languages, but ``least_rows`` for each that has them.

    A language gives the texts whose hash is in the lowest part of all hashes, as large a part as it needs.
    """
    rows = rows.withColumn("hash", F.xxhash64("text"))
    sizes = rows.select("lang", "hash").distinct().groupBy("lang").count().collect()
    share = max(least_rows, most_rows // max(1, len(sizes)))
    lasts = [min(2**63 - 1, share * 2**64 // r["count"] - 2**63) for r in sizes]
    # From an Arrow table, as Spark starts further Python processes on the executors to read a list.
    lasts = rows.sparkSession.createDataFrame(pa.table({"lang": pa.array([r["lang"] for r in sizes], pa.string()), "last": pa.array(lasts, pa.int64())}))
    chosen = rows.join(F.broadcast(lasts), "lang").where("hash <= last").groupBy("lang", "hash").agg(F.min("text").alias("text"))
    return chosen.mapInArrow(count_subwords, "lang string, hash long, buckets array<int>, counts array<int>").toArrow().sort_by([("hash", "ascending"), ("lang", "ascending")])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", most_rows: int = 3000, dimensions: int = 16, epochs: int = 8, rate: float = 0.5, spared: float = 0.002, least_rows: int = 100) -> LanguageModel:
    """Fit a model to whole texts with a known language.

    About ``most_rows`` different texts are used, as many of each language and
    at least ``least_rows`` where there are so many, so rare languages are learned
    too; only their subword counts reach the driver. Four fifths train the
    embeddings by stochastic gradient descent. The rest sets the temperature
    that makes scores match how often predictions are right, and the least
    score that is accepted: one that spares all but ``spared`` of the correct
    predictions. Rows whose text or language is null are left out.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = sample(rows, most_rows, least_rows)
    names = chosen["lang"].to_pylist()
    languages = sorted(set(names))
    target = np.array([languages.index(x) for x in names], dtype=np.int64)
    texts = [(np.asarray(b.values, np.int64), np.asarray(c.values, np.float64) / max(1, sum(c.values.to_numpy()))) for b, c in zip(chosen["buckets"], chosen["counts"])]
    random = np.random.default_rng(0)
    embedding, output, bias = random.normal(0, 0.1, (BUCKETS, dimensions)), np.zeros((dimensions, max(1, len(languages)))), np.zeros(max(1, len(languages)))
    if not texts:
        return LanguageModel([UNKNOWN], np.zeros((1, BUCKETS), np.float32), np.zeros(1))
    order = random.permutation(len(texts))
    order = order[np.argsort(target[order], kind="stable")]
    # Every fifth text of each language, so that none is only held back.
    is_held = (np.arange(len(order)) - np.searchsorted(target[order], target[order])) % 5 == 4
    held, used = order[is_held], order[~is_held]
    for epoch in range(epochs):
        for i in random.permutation(used):
            buckets, share = texts[i]
            mean = share @ embedding[buckets]
            error = softmax(mean @ output + bias)
            error[target[i]] -= 1
            step = rate * (1 - epoch / epochs)
            # Subwords of one text share its step, so their rate is scaled by how many there are.
            embedding[buckets] -= step * np.sqrt(len(buckets)) * np.outer(share, output @ error)
            output -= step * np.outer(mean, error)
            bias -= 0.01 * step * error
    model = LanguageModel(languages, np.ascontiguousarray((embedding @ output).T.astype(np.float32)), bias)
    if len(held):
        logits = np.stack([texts[i][1] @ model.scores[:, texts[i][0]].T + bias for i in held])
        right = np.arange(len(held)), target[held]
        loss = lambda t: -np.log(np.maximum(softmax(logits / t)[right], 1e-12)).mean()
        model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
        scores = softmax(logits / model.temperature)
        correct = scores.max(axis=1)[scores.argmax(axis=1) == target[held]]
        model.least = float(min(np.quantile(correct, spared), 0.5)) if len(correct) else 0.0
    return model


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", returned: Sequence[str] | None = None) -> DataFrame:
    """``docs`` (only its columns ``returned``, if given) with lang_pred, score and accepted, which replace columns of these names.

    The prediction is the most likely language of the whole text and the score
    its calibrated probability. A null text, or one without a letter, is
    ``und`` with score 0. Texts under the model's least score aren't accepted,
    nor is ``und``. An empty table gives no rows.
    """
    columns = [c for c in returned or docs.columns if c.lower() not in ("lang_pred", "score", "accepted")]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few megabytes, whatever the corpus

    @releasing
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for block in in_blocks(batches, "_text", BLOCK_BYTES):
            scores = model.probabilities(column(block, "_text"))
            known = column(block, "_letters").to_numpy(zero_copy_only=False)
            best, score = scores.argmax(axis=1), np.where(known, scores.max(axis=1), 0.0)
            named = pa.array(np.where(known, np.array(model.languages, dtype=object)[best], UNKNOWN), pa.string())
            kept = [column(block, c) for c in block.column_names if c not in ("_text", "_letters")]
            yield pa.RecordBatch.from_arrays([*kept, named, pa.array(score), pa.array(known & (score >= model.least))], schema=pa.schema([*(block.schema.field(c) for c in columns), ("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())]))

    types = docs.select(*columns).schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    text = F.col(text_col)
    return docs.select(*columns, text.alias("_text"), has_letter(text).alias("_letters")).mapInArrow(predict, types)
