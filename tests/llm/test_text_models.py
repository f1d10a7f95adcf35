"""Tokenizing, similarity and learned text operators: against brute force, round trips and held-out texts."""

from __future__ import annotations

import base64
import itertools
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from seriesworks.llm import bpe, components, jaccard_join, language, quality_cnn, quality_rules, token_counts

DOCS = "doc_id long, text string, row string, size int"
ODD_TEXTS = [None, "", " ", "\n\n  x", "don't WE'LL 'tis", "naïve 日本語 한국어 😀👍🏽", "a" * 5000, " " * 3000 + "b", "-" * 700,
             "<|endoftext|>x<|endoftext|>", "  ​ 12345 ½", "the the the"]


def table(spark, texts, start=0):
    return spark.createDataFrame([(start + i, t, "mine", 1) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def tokens(spark):
    return bpe.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                             special_tokens={})


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, tokens, library):
    texts = [*ODD_TEXTS, "the the the"]
    rows = bpe.decode_ids(bpe.encode_texts(table(spark, texts), tokens), tokens).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert bpe.encode_texts(table(spark, []), tokens).count() == 0


def test_prefix_table_appends_and_edits_like_a_fresh_one(tokens):
    draw, vocabulary = random.Random(8), bpe.Vocabulary(tokens)
    for _ in range(60):
        data = b"".join(tokens[draw.randrange(3000)] for _ in range(30))
        held = bpe.PrefixTable(vocabulary, data[:20])
        held.append(data[20:])
        start = draw.randrange(len(data))
        end = min(len(data), start + draw.randrange(5))
        new = tokens[draw.randrange(3000)] * draw.randrange(3)
        held.replace(start, end, new)
        fresh = bpe.PrefixTable(vocabulary, data[:start] + new + data[end:])
        assert held.data == fresh.data and held.ids() == fresh.ids()
        assert all(held.last(i) == fresh.last(i) for i in range(1, len(fresh.data) + 1))
    long = bpe.PrefixTable(vocabulary, b"some words " * 500)
    assert long.replace(10, 11, b"X") < 1000


def test_token_counts_equal_the_library(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = [*ODD_TEXTS, *(f"rareword{i} and the rest {i}" for i in range(50)), "the the the"]
    spec = token_counts.read_tokenizer(spark, path)
    library = Tokenizer.from_file(path)
    for common in (5, 1000):
        rows = token_counts.count_tokens(table(spark, texts), spec, common_limit=common).collect()
        assert len(rows) == len(texts)
        for row in rows:
            text = texts[row.doc_id] or ""
            assert row.n_tokens == len(library.encode(text, add_special_tokens=False))
            assert row.n_bytes == len(text.encode())
    assert token_counts.count_tokens(table(spark, []), spec).count() == 0


def groups_by_hand(texts, width, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[i] & sets[j])
        if shared and 100 * shared >= percent * len(sets[i] | sets[j]):
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("most, most_shingles", [(4000, 8_000_000), (6, 8_000_000), (4000, 400), (4000, 50)])
def test_similar_groups_equal_all_pairs(spark, most, most_shingles):
    draw = random.Random(2)
    base = [[f"w{draw.randrange(400)}" for _ in range(60)] for _ in range(4)]
    texts = [None, "", "two words", "TWO words", "two", "x " * 3000]
    for words in base:
        for _ in range(25):
            copy = list(words)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(60)] = f"new{draw.randrange(9)}"
            texts.append("  ".join(copy).upper() if draw.random() < 0.3 else " ".join(copy))
    found = jaccard_join.similar_groups(table(spark, texts), percent=80, most=most,
                                        most_shingles=most_shingles, pivots=3).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == groups_by_hand(texts, 3, 80)


def test_documents_that_share_a_template_are_not_compared_in_parts(spark, monkeypatch):
    draw = random.Random(4)
    # Invented documents: any two are 40 % alike, as they share a template; every tenth has a near copy.
    template = [f"t{i}" for i in range(58)]
    texts = [" ".join(template + [f"w{draw.randrange(10**6)}" for _ in range(42)]) for _ in range(300)]
    texts += [f"{text} again" for text in texts[::10]]
    loads = []
    oversized = jaccard_join._oversized

    def watched(members, *limits):
        ready, big = oversized(members, *limits)
        loads.append((members.count(), big.count()))
        return ready, big

    monkeypatch.setattr(jaccard_join, "_oversized", watched)
    found = jaccard_join.similar_groups(table(spark, texts), percent=80, most=100).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == groups_by_hand(texts, 3, 80)
    # The template draws most of them into one region. Only those with a near copy stay there, and one task joins them.
    assert len(loads) == 2 and loads[0][1] > 200 and loads[1][0] <= 60 and loads[1][1] == 0


def test_texts_under_one_id_keep_their_own_links(spark):
    texts = {"a": "one two three four five six seven", "b": "red green blue white black grey pink"}
    rows = spark.createDataFrame([(5, texts["a"]), (5, texts["b"]), (3, texts["a"]), (9, texts["b"] + " "), (None, texts["a"])],
                                 "doc_id long, text string")
    found = jaccard_join.similar_groups(rows)
    assert sorted((r.doc_id, r.component_id) for r in found.collect() if r.doc_id) == [(3, 3), (5, 3), (5, 5), (9, 5)]
    kept = corpus_pipeline.one_of_each_group(spark, rows, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, texts["a"]), (3, texts["a"]), (5, texts["b"])]


def test_similar_groups_of_odd_tables(spark):
    assert jaccard_join.similar_groups(table(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (5, "a b c d"), (5, "a b c d")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in jaccard_join.similar_groups(rows).collect() if r.doc_id) == [
        (5, 5), (5, 5), (7, 5)]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300), (300, 301)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 300: 300, 301: 300}


# Invented sentences in two languages.
ENGLISH = "the cat and the dog went to the house with their friends because it was raining there".split()
GERMAN = "die katze und der hund gingen mit ihren freunden in das haus weil es dort geregnet hat".split()


def test_language_of_unseen_texts(spark):
    draw = random.Random(1)
    rows = [(lang, " ".join(draw.choices(words, k=k))) for k in (8, 60, 3000) for _ in range(12)
            for lang, words in (("en", ENGLISH), ("de", GERMAN))]
    known = spark.createDataFrame([*rows[:60], (None, "x y"), ("fr", None), ("fr", "12")], "lang string, text string")
    learned = language.train_dictionaries(known)
    assert set(learned) == {"en", "de"} and len({len(d) for d in learned.values()}) == 1
    fresh = [(lang, " ".join(draw.choices(words, k=9)), 2.5) for _ in range(20) for lang, words in (("en", ENGLISH), ("de", GERMAN))]
    judged = language.identify(spark.createDataFrame(fresh, "lang string, text string, score double"), learned).collect()
    assert all(r.lang_pred == r.lang and not r.rejected and 0 <= r.score <= 1 for r in judged)
    odd = language.identify(table(spark, [None, "", "12 + 3"]), learned).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in odd] == [("und", 0.0, True)] * 3
    assert language.identify(table(spark, ["word"]), {}).first().lang_pred == "und"


def test_a_language_with_one_short_text_spoils_no_other(spark):
    draw = random.Random(5)
    # Invented texts, and one row whose language is mistyped.
    rows = [(lang, " ".join(draw.choices(words, k=60))) for _ in range(40) for lang, words in (("en", ENGLISH), ("de", GERMAN))]
    known = spark.createDataFrame([*rows, ("ne", "the cat and the dog")], "lang string, text string")
    fresh = [(lang, " ".join(draw.choices(words, k=k))) for k in (9, 200) for _ in range(20)
             for lang, words in (("en", ENGLISH), ("de", GERMAN))]
    judged = language.identify(spark.createDataFrame(fresh, "lang string, text string"), language.train_dictionaries(known)).collect()
    assert all(r.lang_pred == r.lang and not r.rejected for r in judged)


def test_the_network_learns_and_covers_long_texts(spark):
    draw = random.Random(3)
    # Invented texts; the bad ones hold marks between their words.
    good = [" ".join(draw.choices(ENGLISH, k=80)) for _ in range(60)]
    bad = [" ### ".join(draw.choices(ENGLISH, k=50)) for _ in range(60)]
    labels = spark.createDataFrame([(i, int(i < 50)) for i in range(100)] + [(5, None), (None, 1)], "doc_id long, quality int")
    docs = table(spark, [*good[:50], *bad[:50]])
    network = quality_cnn.train(docs, labels)
    fresh = [*good[50:], *bad[50:], None, "", " ".join(bad) * 30]
    scores = {r.doc_id: r.score for r in quality_cnn.score_texts(table(spark, fresh), network).collect()}
    assert min(scores[i] for i in range(10)) > 0.7 > 0.3 > max(scores[i] for i in range(10, 20))
    assert all(0 <= s <= 1 for s in scores.values()) and scores[20] == scores[21] and scores[22] < 0.3
    chunks = quality_cnn.cut(bytes(range(256)) * 20)
    assert len(chunks) == 6 and (chunks[1][:64] == chunks[0][960:]).all() and (chunks != quality_cnn.PAD).sum() == 5120 + 5 * 64
    assert quality_cnn.fit([], []).score([b"x"]) == [0.5]


def test_measurements_of_odd_texts():
    names = quality_rules.MEASURES[:5]
    assert dict(zip(names, quality_rules.measure("a b c d e a b c d e f"))) == {
        "n_words": 11, "word_chars": 11, "n_symbols": 0, "n_dup_lines": 0, "n_repeat_words": 10}
    assert dict(zip(names, quality_rules.measure("é#\né#\n \n \n |"))) == {
        "n_words": 3, "word_chars": 6, "n_symbols": 3, "n_dup_lines": 1, "n_repeat_words": 0}
    assert quality_rules.measure("x " * 9)[4] == 9
    assert not any(quality_rules.measure(""))


def test_rules_outvote_each_other(spark):
    draw = random.Random(6)
    good = [" ".join(draw.sample(ENGLISH, 14)).capitalize() + "." for _ in range(80)]
    bad = [" | ".join(draw.sample(ENGLISH, 14)).upper() for _ in range(20)]
    rows = quality_rules.judge_quality(table(spark, [*good, *bad, None, "", "few words"])).collect()
    kept = {r.doc_id for r in rows if r.kept}
    assert len(rows) == 103 and kept == set(range(80))
    assert all(r.base_failed for r in rows if r.doc_id >= 100)
    assert quality_rules.judge_quality(table(spark, [])).count() == 0


def test_estimated_trust_follows_agreement():
    patterns = np.array([[1, 1, 1], [0, 0, 0], [0, 1, 1], [1, 0, 0]])
    good, bad, first_alone, first_against = quality_rules.estimate(patterns, np.array([800.0, 150, 40, 10]))
    assert good > first_alone > 0.5 > first_against > bad


def test_pipeline_keeps_one_clean_copy(spark, tmp_path):
    draw = random.Random(9)

    def text(words, k=40):
        return "\n".join(" ".join(draw.choices(words, k=10)) for _ in range(k // 10))

    # Invented documents: clean ones, an exact copy, a near copy, a leak, and rows without words.
    rows = [(i, text(w, 60), lang) for i, (lang, w) in enumerate([("en", ENGLISH), ("de", GERMAN)] * 6)]
    question = " ".join(draw.choices(ENGLISH, k=14))
    near = rows[0][1].replace("\n", " ")
    rows += [(20, rows[0][1], "en"), (21, near, "en"), (22, near + " indeed", "en"), (23, f"so {question} it is", "en"),
             (24, None, None), (25, "123", "en")]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == set(range(12))
    assert all(out[i].text == rows[i][1] and out[i].n_tokens == len(out[i].ids) for i in range(12))
    assert all((out[i].lang, out[i].source) == (rows[i][2], "s") for i in range(12))


def test_stages_take_rows_apart_and_keep_clashing_columns(spark, tmp_path):
    # Invented documents: a leak and a clean text under one id, and both again without an id.
    leak, clean = "so the cat and the dog went to the house with their friends", "it was raining there and nobody went out"
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, text, "en", f"{i}", 7) for i in (1, None) for text in (leak, clean)] + [(2, None, None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found string, score int")
    kept = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.filter("text IS NULL OR text LIKE 'it%'").collect()))
    assert sorted(map(str, corpus_pipeline.known_language(spark, docs, "").collect())) == sorted(
        map(str, docs.filter("text IS NOT NULL").collect()))
