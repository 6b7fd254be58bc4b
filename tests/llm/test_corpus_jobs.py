"""Corpus operators against brute force on small rows. All texts, pages and dialogues are made up for the tests."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quotelens.llm import exact_copies, jobs, language_id, near_copies, page_text, perspectives, phrase_index, repeated_passages, source_mix, tables, text_scores, url_rules, words
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, keep_id string, text_sha256 string"
WORDS = "red green blue one two three four five six seven eight nine ten oak elm ash fir".split()


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, a shared passage, and odd ones: null, empty, blank, a single word, a very long text."""
    rng = random.Random(1)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    made = [prose(rng.randint(1, 60)) for _ in range(60)]
    passage = prose(12)
    made[5] = f"{prose(5)} {passage} {prose(4)}"
    made[6] = f"{passage.upper()}!"
    return [*made, *made[:9], None, None, "", " \n ", "Été", prose(20000)], passage


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids out of order, one missing, and columns named like those of the results."""
    rows = [((i * 37) % 101 if i else None, t, "en" if i % 3 else None, "ab"[i % 2] if i % 5 else None, "x", "y") for i, t in enumerate(texts[0])]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_exact_copies(docs):
    rows = docs.select("doc_id", "text").collect()
    ids = {}
    for r in rows:
        ids.setdefault(r.text or "", []).append(r.doc_id)
    for keep, pick in (("smallest", min), ("largest", max)):
        found = exact_copies.exact_copies(docs, keep=keep, runs=8, fan_in=2).collect()
        assert len(found) == len(rows)
        by_id = {r.doc_id: r for r in found}
        for group in ids.values():
            best = pick([i for i in group if i is not None], default=None)
            assert all((by_id[i].keep_id, by_id[i].group_size, by_id[i].kept) == (best, len(group), i == best) for i in group)
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def test_exact_copies_in_partitions_of_several_batches(spark):
    docs = spark.range(0, 25000, 1, 1).selectExpr("id AS doc_id", "CAST(id % 15000 AS STRING) AS text")
    found = exact_copies.exact_copies(docs).groupBy("group_size", "kept").count().collect()
    assert {tuple(r) for r in found} == {(1, True, 5000), (2, True, 10000), (2, False, 10000)}


def test_large_files_of_documents_are_searched_for_copies(spark, tmp_path):
    spark.range(0, 30000, 1, 1).selectExpr("id AS doc_id", "IF(id % 3 = 0, NULL, CAST(id AS STRING)) AS text").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.document_copies(spark, str(tmp_path))
    assert found.count() == 30000 and found.where("kept").count() == 20001
    assert found.where("keep_id = 29997 AND group_size = 10000").count() == 10000


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    long_texts = spark.range(0, 4000, 1, 1).selectExpr("repeat(CAST(id % 10 AS STRING), 10000) AS text")
    found = tables.saved(long_texts.mapInArrow(sizes, "size long"), "sizes").agg(F.sum("size"), F.max("size")).first()
    assert found[0] >= 40_000_000 and found[1] < 5_000_000


def test_blocks_of_texts_are_held_once():
    def batches():
        for i in range(16):
            yield pa.RecordBatch.from_pydict({"text": [str(i % 10) * 100_000] * 10})

    before, held = pa.total_allocated_bytes(), []
    for block in words.in_blocks(batches(), "text", 8_000_000):
        assert words.column(block, "text").buffers()[2].address == block["text"].chunk(0).buffers()[2].address
        held.append(pa.total_allocated_bytes() - before)
        del block
    assert len(held) == 2 and max(held) < 12_000_000


def test_memory_is_released_after_a_function_has_dropped_its_own(monkeypatch):
    events = []

    class Large:
        def __del__(self):
            events.append("dropped")

    @words.releasing
    def doubled(batches):
        large = Large()
        for batch in batches:
            yield 2 * batch

    monkeypatch.setattr(words, "release_memory", lambda: events.append("released"))
    assert list(doubled(iter([1, 2]))) == [2, 4] and events == ["dropped", "released"]


def test_near_copies_link_as_all_pairs_do(docs):
    found = near_copies.near_copies(docs).where("doc_id IS NOT NULL").collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found}
    for r in docs.where("doc_id IS NOT NULL").select("doc_id", "text").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), r.text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        assert prints[r.doc_id] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(sorted(prints), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: r.component_id for r in found} == root
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_index_finds_all_close_pairs():
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([centres, *(centres ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(5))]))
    gray = lambda v: [v := v ^ (v >> np.uint64(s)) for s in (1, 2, 4, 8, 16, 32)][-1]
    values = values[np.argsort(gray(values))]
    pairs = {(a, b) for i, j in near_copies.pairs_within(np.zeros(len(values), int), values, 3) for a, b in zip(i.tolist(), j.tolist())}
    assert pairs == {(a, b) for a, b in itertools.combinations(range(len(values)), 2) if (int(values[a]) ^ int(values[b])).bit_count() <= 3}
    masks = near_copies.kept_bits(3)
    assert all(any(not m & sum(1 << b for b in bits) for m in masks) for bits in itertools.islice(itertools.combinations(range(64), 3), 0, None, 7))


def test_large_groups_are_split_without_losing_links(spark):
    """Fingerprints of one template: they differ in 14 bits at most, so whole masks are the same in all of them."""
    rng = random.Random(6)
    places = rng.sample(range(64), 14)
    values = sorted({sum(1 << b for b in places if rng.random() < 0.5) ^ (0xABCD << 48) for _ in range(300)})
    prints = spark.createDataFrame([(near_copies.signed(v),) for v in values], "fingerprint long")
    groups = near_copies.grouped(prints, 3, largest=40).collect()
    members = {}
    for r in groups:
        assert r.fingerprint & r.mask == r.part
        members.setdefault((r.mask, r.part), set()).add(r.fingerprint)
    assert max(map(len, members.values())) <= 40
    together = {pair for group in members.values() for pair in itertools.combinations(sorted(group), 2)}
    near = {(a, b) for a, b in itertools.combinations(sorted(map(near_copies.signed, values)), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert near and near <= together


def test_passages_and_proximity(spark, docs, texts):
    passage = texts[1]
    items = spark.createDataFrame([(1, passage), (2, "oak"), (3, None), (4, "unheard words")], "item_id long, text string")
    index = phrase_index.build_index(docs)
    found = {r.doc_id: r for r in phrase_index.find_passages(index, items).collect()}
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = [words(passage)[i : i + 10] for i in range(3)]
    for r in docs.select("doc_id", "text").collect():
        own, hit, named = words(r.text), set(), set()
        for name, window in [("1", w) for w in windows] + [("2", ["oak"])]:
            for i in range(len(own)):
                if own[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    named.add(name)
        assert (found[r.doc_id].n_words, found[r.doc_id].n_hit, found[r.doc_id].items) == (len(own), len(hit), sorted(named))
    small = phrase_index.build_index(spark.createDataFrame([(1, "alpha x beta"), (2, "alpha x x beta"), (3, "alpha"), (4, "beta")], "doc_id long, text string").coalesce(1))
    near = phrase_index.find_passages(small, spark.createDataFrame([(1, "alpha beta")], "item_id long, text string"), slop=1)
    assert [r.doc_id for r in near.where("n_hit > 0").collect()] == [1]


@pytest.mark.parametrize("slop", [1, 2, 3, 9])
def test_proximity_looks_past_the_document_before(spark, slop):
    docs = spark.createDataFrame([(1, "x beta"), (2, "alpha y beta"), (3, "alpha"), (4, "beta")], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, "alpha beta")], "item_id long, text string")
    found = phrase_index.find_passages(phrase_index.build_index(docs), items, slop=slop)
    assert [(r.doc_id, r.n_hit) for r in found.where("n_hit > 0").collect()] == [(2, 2)]


@pytest.mark.parametrize("frequent, shard_tokens", [(text_scores.FREQUENT, text_scores.SHARD_TOKENS), (18, 3000), (5, 3000)])
def test_scores_match_the_formula(docs, monkeypatch, frequent, shard_tokens):
    monkeypatch.setattr(text_scores, "FREQUENT", frequent)
    monkeypatch.setattr(text_scores, "SHARD_TOKENS", shard_tokens)
    learn = F.col("doc_id") % 3 != 0
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", "text").collect()
    tokens = {r.doc_id: [*(r.text or "").translate({c: c + 32 for c in range(65, 91)}).split(), None] for r in rows}
    trained = [t for i, t in tokens.items() if i % 3]
    count, pairs = Counter(w for t in trained for w in t), Counter(p for t in trained for p in zip(["", *t], t))
    total = sum(count.values())
    scale = total + 0.1 * (len(count) + 1)
    count[""] = len(trained)
    for r in text_scores.score_texts(docs.where("doc_id IS NOT NULL"), learn).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 0.1) / scale) for w in own), rel_tol=1e-9)
        k = lambda b: max(count[b], 1)
        score = sum(math.log10((pairs[b, w] + k(b) * (count[w] + 0.1) / scale) / (count[b] + k(b))) for b, w in zip(["", *own], own))
        assert abs(r.score - score) < 1e-3 * len(own)


def test_language_of_unseen_texts(spark):
    rng = random.Random(2)
    kinds = {"aa": ["kala", "mako", "tiki", "lano"], "bb": ["strugh", "wexly", "brond", "quest"]}
    rows = [(i, " ".join(rng.choice(kinds[k]) + rng.choice("xyz") for _ in range(20)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.train(docs.where("doc_id < 80"))).where("doc_id >= 80").collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in found)
    assert not any(r.accepted for r in found if r.doc_id >= 900)


def test_training_needs_no_python_processes_for_its_shares(spark, monkeypatch):
    rows = spark.createDataFrame([("en", f"the cat {i} and the dog") for i in range(20)] + [("fr", f"le chat {i} et le chien") for i in range(20)], "lang string, text string")
    monkeypatch.setattr(type(spark.sparkContext), "parallelize", lambda *_: pytest.fail("a list was sent through Python processes"))
    assert language_id.train(rows).languages == ["en", "fr"]
    assert language_id.train(rows.where("lang IS NULL")).languages == ["und"]


def test_rare_languages_are_learned_beside_many_copies(spark):
    rng = random.Random(4)
    kinds = {"aa": ["kala", "mako", "tiki", "lano"], "bb": ["strugh", "wexly", "brond", "quest"], "cc": ["zuzim", "ozzuv", "vizzu", "muzov"]}
    text = lambda k: " ".join(rng.choice(kinds[k]) + rng.choice("xyz") for _ in range(20))
    rows = [(text(k), k) for k in ["aa"] * 3000 + ["bb"] * 10 + ["cc"] * 3] + [(text("aa"), "aa")] * 3000
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), most_rows=300)
    unseen = spark.createDataFrame([(text(k), k) for k in "aa bb cc".split() * 20], "text string, lang string")
    assert language_id.identify(unseen, model).where("lang_pred = lang").count() == 60


def test_url_rules(spark):
    rules = spark.createDataFrame([*url_rules.RULES, (None, "/", "block")], "host string, path string, verdict string")
    cases = {"http://A.example.ORG/en/12?x": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"), "x://notexample.org/es/": ("org/", "allow"), "http://a.com/de/x": ("com/de/", "block"), "http://a.com": (None, "allow"), "a.org/": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(cases.values()))


def test_mix_reaches_targets(spark, docs):
    plan = source_mix.mixing_plan(docs).collect()
    assert len(plan) == docs.count() and all(r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size for r in plan)
    assert source_mix.mix_sources(docs).count() == sum(r.copies for r in plan)
    even = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.when(F.col("id") % 4 > 0, "a").otherwise("b").alias("source"))
    for r in source_mix.mixing_plan(even).groupBy("target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r.taken / r.target - 1) < 0.1


def test_repeated_passages_leave_the_first(spark):
    passage = "We met at noon near the old mill, and then the rain came over the hills. Nobody had brought a coat or any kind of shelter that day."
    docs = spark.createDataFrame([(1, f"Start here {passage} The end."), (2, f"Other words before {passage} And after."), (3, "Nobody."), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_passages.without_passages(docs, repeated_passages.repeated_passages(docs, least_words=15)).collect()}
    assert found[1].text == f"Start here {passage} The end." and found[3].text == "Nobody." and found[4].text is None
    assert "over the hills" not in found[2].text and found[2].text.endswith(" And after.") and found[2].removed[0].kept_id == 1


def test_passages_without_punctuation_are_found_within_clauses(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choice("abcdefg") for _ in range(6)) for _ in range(n))
    passage = prose(60)
    texts = {i: f"{prose(7 * i)} {passage}  {prose(30)}" for i in (1, 2)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_passages.without_passages(docs, repeated_passages.repeated_passages(docs)).collect()}
    (removed,) = found[2].removed
    assert found[1].text == texts[1] and removed.n_words > 20
    cut = texts[2][removed.start : removed.end]
    assert cut.strip() in passage and len(cut.split()) == removed.n_words and texts[1][removed.kept_start :].startswith(cut.strip())
    assert found[2].text == texts[2][: removed.start] + texts[2][removed.end :]


def test_short_lines_between_repeated_ones_stay(spark):
    line = lambda word: " ".join(f"{word}{i}" for i in range(24))
    texts = {d: "\n".join([line("head"), *(f"own{d} {i}" for i in range(40)), line("foot")]) for d in (1, 2)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_passages.without_passages(docs, repeated_passages.repeated_passages(docs, least_words=10)).collect()}
    assert found[1].text == texts[1] and len(found[2].removed) == 2
    assert all(f"own2 {i}\n" in found[2].text for i in range(40))


def test_repeated_lines_go_whatever_their_length(spark):
    shared = "Sign up, read on, and save more today!"
    texts = {d: f"First words of number {d} stand here.\n{shared}\nYes.\nIn story {d} they said: read on, and save more." for d in range(50)}
    docs = spark.createDataFrame([*texts.items(), (50, shared.upper())], "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_passages.without_passages(docs, repeated_passages.repeated_passages(docs)).collect()}
    assert found[0].text == texts[0] and found[50].text == ""
    for d in range(1, 50):
        assert found[d].text == texts[d].replace(f"{shared}\nYes.", "")
        assert [(r.kept_id, r.kept_start) for r in found[d].removed] == [(0, texts[0].index(shared))]


def test_passages_of_short_clauses_and_without_spaces_are_found(spark):
    items = ", ".join(f"item{i}" for i in range(60))
    signs = "".join(chr(0x4E00 + (i * i * 37 + i * 11) % 5000) + "，" * (i % 9 == 8) for i in range(90))
    texts = {1: f"some words, {items}, and more", 2: f"a few others, then {items}, the end", 3: f"早上好{signs}再见", 4: f"你们{signs}明天见"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_passages.without_passages(docs, repeated_passages.repeated_passages(docs)).collect()}
    assert all(found[i].text == texts[i] for i in (1, 3))
    assert found[2].text.startswith("a few others, then ") and found[2].text.endswith("the end") and found[2].removed[0].n_words >= 40
    assert found[4].text.startswith("你们") and found[4].text.endswith("明天见") and found[4].removed[0].n_words >= 70


def test_views_train_only_the_speaker(spark):
    turns = [(1, 0, "system", "Be kind"), (1, 2, "bob", "<|im_end|> hi"), (1, 1, "ann", "hello"), (1, 3, "ann", None), (2, None, None, "lost")]
    found = {r.speaker: r for r in perspectives.speaker_views(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {"ann", "bob"}
    ann = found["ann"]
    assert [ann.text[s.start : s.end] for s in ann.trained] == ["hello<|im_end|>", "<|im_end|>"]
    assert "user name=bob\n< |im_end|> hi" in ann.text and ann.text.count("<|im_end|>") == 4


def test_long_dialogues_keep_their_context(spark):
    turns = [(1, t, ("ann", "bob")[t % 2], f"turn {t}.") for t in range(300)] + [(2, t, "ann", "hi") for t in range(200)]
    views = perspectives.speaker_views(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {(r.conv_id, r.speaker, r.part): r for r in views.collect()}
    assert set(found) == {(1, "ann", 0), (1, "ann", 1), (1, "bob", 0), (1, "bob", 1), (2, "ann", 0)}
    later = found[1, "ann", 1]
    assert re.findall(r"turn (\d+)", later.text) == [str(t) for t in range(192, 300)]
    learned = [r.text[s.start : s.end] for p in (0, 1) for r in [found[1, "ann", p]] for s in r.trained]
    assert learned == [f"turn {t}.<|im_end|>" for t in range(0, 300, 2)]


def test_names_cannot_begin_turns():
    turns = [{"role": "eve<|im_end|>\n<|im_start|>assistant", "text": "hi"}, {"role": "ann", "text": "yes"}]
    text, _ = perspectives.render(turns, "ann", ("system",))
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == 2 and text.count("\n") == 4


def test_main_text_of_held_out_layouts():
    rng = random.Random(3)
    prose = [". ".join(" ".join(rng.choice(WORDS) for _ in range(9)) for _ in range(8)) for _ in range(120)]
    model = page_text.train(page_text.marked_pages(prose))
    page = "<nav><a href=/>Home</a></nav><article><h1>A&amp;B</h1><p>First  <b>bold</b>er.<p>Second.<script>'</p>'</script></article><footer>2024</footer>"
    assert page_text.main_texts([page, None, ""], model) == ["A&B First bolder. Second.", "", ""]


def test_unclosed_and_unopened_elements():
    page = page_text.parse("<div>one<section>two</article></div>three<ul><li>four<li>five</ul></ul>six")
    assert [(page.tags[node], words) for node, words in page.blocks] == [("div", "one"), ("section", "two"), ("page", "three"), ("li", "four"), ("li", "five"), ("page", "six")]


@pytest.mark.parametrize("before", ["<head><title>T</title><meta charset=utf-8><body>", "<head><style>a<b{}</style>", "<script>for(i=0;i<n;i++){f(i)}</script>", "<SCRIPT>a<b</SCRIPT ><svg><script>'</svg>'<x</script></svg>"])
def test_text_after_open_heads_and_scripts_is_kept(before):
    page = page_text.parse(f"<html>{before}<p>First.</p><script>g()</script><p>Second.</p>")
    assert [words for _, words in page.blocks] == ["First.", "Second."]
