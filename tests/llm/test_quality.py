"""Document quality against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from quotelens.llm import perplexity

WORDS = "red green blue one two three four five six seven eight nine ten oak elm ash fir".split()


def forms(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.split()]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_odd_and_badly_formed_texts_go(spark):
    rng = random.Random(1)
    prose = lambda n: "".join(rng.choice(WORDS) + rng.choice("    \n.") for _ in range(n))
    texts = [prose(rng.randint(40, 300)) for _ in range(200)]
    odd = ["".join(rng.choice("zxqjvk0189=/+") for _ in range(9)) for _ in range(60)]
    special = [None, "", " \n ", "Été # 10%", "a a a a a a a a a\n a\n a\na\na", " ".join(odd), f"{texts[0]} {texts[0]}", prose(30000), *texts[:3]]
    rows = [(i, t, "en", 1) for i, t in enumerate([*texts, *special])] + [(None, texts[0], None, 1)]
    found = perplexity.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long").repartition(5)).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            continue
        text = rows[r.doc_id][1]
        measured = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert measured == forms(text)
        assert r.base_failed == (measured[0] < 20 or 100 * measured[4] > 30 * measured[0])
        assert r.kept == (not r.base_failed and text != " ".join(odd))
    empty = spark.createDataFrame([(1, None, None), (2, "", "en")], "doc_id long, text string, lang string")
    assert perplexity.quality(empty).where("kept").count() == 0 and perplexity.quality(empty.limit(0)).count() == 0


def test_probabilities_add_up_to_one():
    texts = pa.array(["red green blue", "green green", "oak and ash", ""] * 5)
    codes = np.concatenate([perplexity.grams(texts)[0], perplexity.grams(texts)[0] | 1 << perplexity.LANGUAGE])
    model = perplexity.fit(*np.unique(codes, return_counts=True))
    every = np.arange(1 << perplexity.BITS)
    for context in (*np.unique(codes)[::7] >> perplexity.BITS, 12345):
        assert abs(np.sum(10 ** model.log_probabilities(context << perplexity.BITS | every)) - 1) < 1e-9


def test_every_byte_counts():
    usual = pa.array(["Call 2021-04, room 17: Été à Orléans."] * 20)
    codes, times = np.unique(perplexity.grams(usual)[0], return_counts=True)
    inside = codes & (1 << 2 * perplexity.BITS) - 1 > 0
    model = perplexity.fit(codes[inside], times[inside])
    # Each differs in signs of one kind: digits, capitals, accents, the fifth byte back.
    changed = ["Call 1202-40, room 71: Été à Orléans.", "cALL 2021-04, ROOM 17: Été à Orléans.", "Call 2021-04, room 17: Ùtù é Orlàans."]
    first, *others = perplexity.surprise(model, 0, pa.array([usual[0].as_py(), *changed]))
    assert all(other > first + 0.1 for other in others)
    assert len(set(perplexity.grams(pa.array(["abcde", "xbcde"]))[0][[4, 13]])) == 2
