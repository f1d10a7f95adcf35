"""The DataFrame-only text operators against plain Python on small tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from seriesworks.llm import chat_format, decontaminate, line_dedup, queries, url_filter

DOCS = "doc_id long, text string, row string, flags int"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def lines_kept(rows, min_chars=10):
    def key(line):
        return lower(line.strip("\t\n\x0b\x0c\r "))

    first = {}
    for i, text in sorted((r[0], r[1] or "") for r in rows if r[0] is not None):
        for line in text.split("\n"):
            first.setdefault(key(line), i)
    return {(i, text or ""): "\n".join(line for line in (text or "").split("\n")
                                       if i is None or len(key(line)) < min_chars or first[key(line)] == i)
            for i, text, *_ in rows}


ODD_LINES = [
    (1, "A shared line here\nshort\n  A SHARED line here\t\nonly in one", "x", 1),
    (2, "a shared line here\nshort", "x", 1),
    (3, None, None, None),
    (4, "", "x", 1),
    (5, "ÉCOLE PUBLIQUE ici\nécole publique ici", "x", 1),
    (6, "École publique ici\nÉcole PUBLIQUE ici", "x", 1),
    (7, "\n\n", "x", 1),
    (8, "a shared line here", "x", 1),
    (8, "a shared line here", "x", 1),
    (None, "a shared line here\nonly in one", "x", 1),
    (9, "\n".join(f"line number {i}" for i in range(3000)), "x", 1),
    (10, "\n".join(f"line number {i}" for i in range(0, 6000, 2)), "x", 1),
]


@pytest.mark.parametrize("batches", [1, 5])
def test_repeated_lines_stay_only_in_the_first_document(spark, batches):
    kept = line_dedup.dedup_lines(spark.createDataFrame(ODD_LINES, DOCS), batches=batches).collect()
    want = lines_kept(ODD_LINES)
    assert len(kept) == len(ODD_LINES)
    texts = {(r[0]): r[1] or "" for r in ODD_LINES}
    for row in kept:
        assert row.kept_text == want[row.doc_id, texts[row.doc_id]], row.doc_id
        assert row.n_lines == texts[row.doc_id].count("\n") + 1
        assert row.row.doc_id == row.doc_id


def test_runs_remember_earlier_batches_and_are_merged(spark):
    runs = line_dedup.LineRuns(fanout=2)
    for batch in range(4):
        docs = spark.createDataFrame([(batch, f"the same old line\nnew line of batch {batch}")], "doc_id long, text string")
        kept = line_dedup.dedup_batch(docs, runs).first().kept_text
        assert kept == (f"the same old line\nnew line of batch {batch}" if batch == 0 else f"new line of batch {batch}")
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert runs.levels[2][0].count() == 5


def test_no_lines_in_an_empty_table(spark):
    assert line_dedup.dedup_lines(spark.createDataFrame([], DOCS)).count() == 0


def leaks_by_hand(docs, items, size=10):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall(lower(text or ""))
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[i:i + size])].add(item)
    out = []
    for i, text, *_ in docs:
        words, hit, found = word.findall(lower(text or "")), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= names
        out.append((i, len(words), len(hit), sorted(n for n in found if n is not None)))
    return out


@pytest.mark.parametrize("block_rows", [3, 200_000])
def test_benchmark_windows_are_found_word_for_word(spark, block_rows):
    draw = random.Random(4)
    words = ["a", "b", "c", "d", "É", "e1"]
    items = [(f"q{i}", " ".join(draw.choices(words, k=draw.choice([0, 1, 3, 4, 6])))) for i in range(12)]
    items += [("q1", "a b c d"), (None, "c c c c"), ("empty", None), ("marks", "?!")]
    docs = [(i, ", ".join(draw.choices(words, k=draw.choice([0, 2, 9, 60]))), "x", 0) for i in range(25)]
    docs += [(90, None, None, None), (91, "A-B-C-D", "x", 0), (91, "A-B-C-D", "x", 0), (None, "a b c d", "x", 0)]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string"),
                                     size=4, block_rows=block_rows).collect()
    got = [(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found]
    assert sorted(got, key=str) == sorted(leaks_by_hand(docs, items, 4), key=str)


def test_nothing_leaks_without_a_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 0)], DOCS)
    row = decontaminate.find_leaks(docs, spark.createDataFrame([], "item_id string, text string")).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (3, 0, [])


def test_urls_are_judged_by_the_longest_rule_then_the_list(spark):
    cases = {
        "https://www.Example.org/en/15?q=/es/": ("www.example.org", "/en/15", "example.org/en/1", "block"),
        "http://example.org/es/": ("example.org", "/es/", "example.org/es/", "block"),
        "http://other.org/es/": ("other.org", "/es/", "org/", "allow"),
        "http://notexample.org/es/#a": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/fr/x": ("a.com", "/fr/x", "com/fr/", "allow"),
        "http://bad.com/fr/x": ("bad.com", "/fr/x", "com/fr/", "allow"),
        "http://x.bad.com/en": ("x.bad.com", "/en", None, "block"),
        "http://verybad.com/en": ("verybad.com", "/en", None, "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://a.org?u=http://b.com/de/": ("a.org", "", None, "allow"),
        "no scheme.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "mine") for url in [*cases, "http://a.org"]], "url string, verdict string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame([("bad.com",), ("bad.com",)], "d string")).collect()
    assert len(judged) == len(cases) + 1
    for row in judged:
        assert (row.host, row.path, row.rule, row.verdict) == cases[row.url], row.url


def test_pages_are_judged_by_a_given_block_list(spark, tmp_path):
    urls = ["http://a.bad.net/x", "http://good.net/x", "http://spam-farm.example.net/x"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([("Bad.net",), (None,)], "domain string").write.parquet(f"{tmp_path}/list")
    for block_list, want in ((f"{tmp_path}/list", ["block", "allow", "allow"]), (None, ["allow", "allow", "block"])):
        rows = queries.url_verdicts(spark, str(tmp_path), block_list).orderBy("page_id").collect()
        assert [r.verdict for r in rows] == want


def test_a_block_list_too_long_for_one_filter(spark):
    pages = spark.range(300).selectExpr("concat('http://host', id, '.net/') AS url").union(spark.createDataFrame([(None,)], "url string"))
    domains = spark.range(0, 300, 3).selectExpr("concat('host', id, '.net') AS d")
    with pytest.raises(ValueError, match="max_bits"):
        url_filter.BloomCascade(url_filter.host_universe(domains, domains), max_bits=960)
    judged = url_filter.judge_urls(pages, domains, max_bits=960).collect()
    assert len(judged) == 301
    blocked = {r.host for r in judged if r.verdict == "block"}
    assert blocked == {f"host{i}.net" for i in range(0, 300, 3)}


def test_the_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(4000).selectExpr("concat('host', id) AS key", "id % 7 = 0 AS listed")
    cascade = url_filter.BloomCascade(keys, bits_per_key=3)
    assert len(cascade.levels) > 2
    assert keys.filter(cascade.contains(keys["key"]) != keys["listed"]).count() == 0
    with pytest.raises(ValueError, match="max_bits"):
        url_filter.BloomCascade(keys, max_bits=64)


def test_every_participant_becomes_the_assistant_once(spark):
    # Invented chat turns.
    turns = [
        (1, 0, "system", "Be kind."), (1, 2, "bo b", "Hi<|im_end|>"), (1, 1, "ann", "Hello 😀"), (1, 3, "ann", None),
        (1, 3, "ann", None), (1, 300, "system", "Go on."), (1, 700, "ann", "late"), (2, 0, "system", "alone"), (3, None, None, "who"),
    ]
    rows = chat_format.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    found = {(r.conv_id, r.part, r.assistant): r for r in rows}
    assert len(rows) == len(found)
    assert set(found) == {*((1, part, name) for part in range(3) for name in ("ann", "bo b")), (3, 0, "unknown")}
    assert (found[1, 1, "ann"].text, found[1, 1, "ann"].mask) == ("<|im_start|>system\nGo on.<|im_end|>\n", [])
    assert (found[1, 2, "bo b"].text, found[1, 2, "bo b"].mask) == ("<|im_start|>user name=ann\nlate<|im_end|>\n", [])
    ann = found[1, 0, "ann"]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHello 😀<|im_end|>\n"
                        "<|im_start|>user name=bo_b\nHi< |im_end| ><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert [ann.text[s.start:s.end] for s in ann.mask] == ["Hello 😀<|im_end|>", "<|im_end|>"]
    bob = found[1, 0, "bo b"]
    assert [bob.text[s.start:s.end] for s in bob.mask] == ["Hi< |im_end| ><|im_end|>"]
    assert "user name=ann" in bob.text
