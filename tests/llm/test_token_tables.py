"""Token links, token files and spelling variants against plain Python on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seriesworks.llm import queries, segments, spelling, token_files, token_links

FOLDER = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, tokens string, row int, part string, n long, word string"
rng = random.Random(3)
ALPHABET = " " * 6 + "\n\t\r  ab1.,'s<|>é中½²"
# Invented texts with every kind of white space, special tokens written out and characters outside the vocabularies.
ODD = ["", None, " ", "  a  b\n\n c ", "a <|endoftext|> b", "a<|endoftext|>\n b", "<s> a </s> b", "a▁b", "▁", "ﬁ ½ \x00 \U0001f600",
       "the same words again and the same words", "the same words again and the same words", "x" * 3000, "word " * 3000,
       *["".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 40))) for _ in range(300)]]
ROWS = [(None if i == 7 else i - i % 2 if i < 12 else i, text, "x", 1, None, 1, "y") for i, text in enumerate(ODD)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(5)


@pytest.fixture(scope="module")
def spec():
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def model():
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        return file.read()


def test_segments_join_to_the_text(monkeypatch):
    monkeypatch.setattr(segments, "STRETCH", 7)
    for text in filter(None, ODD):
        assert "".join(s for cut in segments.segments(text) for s in cut) == text


def linked(text, first, second):
    """(ids, ids, groups, links) by the byte ranges of the tokens of a whole text."""
    none = [], [], "", []
    if not text:
        return none
    whole = " " + text
    a, b = first.encode(whole, add_special_tokens=False).ids, second.encode(text)
    pieces = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else
              second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(pieces) != whole.encode():
        return none
    ends_a = np.cumsum([len(first.id_to_token(i)) for i in a]).tolist()
    ends_b = np.cumsum([len(p) for p in pieces]).tolist()
    links = [(x, y) for x, start, end in zip(a, [0, *ends_a], ends_a) for y, s, e in zip(b, [0, *ends_b], ends_b)
             if start < e and s < end]
    groups, start = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        inside = [",".join(str(x) for x, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))]
        groups.append("|".join(inside))
        start = end
    return a, b, ";".join(groups), links


@pytest.mark.parametrize("held, fan_in, limit", [(3_000_000, 64, 64 << 20), (500, 2, 0)])
def test_token_links_equal_overlapping_byte_ranges(spark, docs, spec, model, monkeypatch, held, fan_in, limit):
    for name, value in (("HELD", held), ("FAN_IN", fan_in), ("BROADCAST_BYTES", limit)):
        monkeypatch.setattr(token_links, name, value)
    first, second = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    rows = [(i, t) for i, t, *_ in ROWS if t is None or len(t) < 3000]
    found = [(i, *linked(text, first, second)) for i, text in rows]
    counts = Counter(link for *_, links in found for link in links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = [(i, len(a), len(b), groups.count(";") + bool(groups), len(links), groups, sum(counts[p] for p in links),
             sum(counts[p] == highest[p[1]] for p in links)) for i, a, b, groups, links in found]
    short = docs.filter("text IS NULL OR length(text) < 3000")
    got = token_links.count_links(token_links.align_tokens(short, spec, model))
    got = got.select("doc_id", *token_links.COUNTED, "groups", "count_sum", "n_best").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_token_links_of_an_empty_table(docs, spec, model):
    assert token_links.count_links(token_links.align_tokens(docs.limit(0), spec, model)).count() == 0


@pytest.mark.parametrize("encoding, stored_as", [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")])
def test_token_files_hold_what_the_tokenizer_gives(spark, docs, spec, tmp_path, encoding, stored_as):
    folder = f"{tmp_path}/{encoding}"
    token_files.write_tokens(docs, spec, folder, end_id=2, encoding=encoding)
    tokenizer = Tokenizer.from_str(spec)
    got = token_files.read_tokens(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in ROWS), key=lambda i: -1 if i is None else i)
    want = sorted((str(i), tokenizer.encode(text or "", add_special_tokens=False).ids + [2]) for i, text, *_ in ROWS)
    assert sorted((str(r.doc_id), r.tokens) for r in got) == want
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    assert all(r.n_tokens == len(r.tokens) for r in got)
    sums = token_files.with_checksums(token_files.read_tokens(spark, folder)).collect()
    assert {r.start: r.ids_crc32 for r in sums} == {r.start: zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in got}
    file = max((f"{folder}/{f}" for f in os.listdir(folder) if f.endswith(".parquet")), key=os.path.getsize)
    group = pq.ParquetFile(file).metadata.row_group(0)
    tokens = group.column(group.num_columns - 1)
    assert stored_as in tokens.encodings or (encoding == "dictionary" and "PLAIN_DICTIONARY" in tokens.encodings)
    assert group.column(0).has_column_index and group.column(0).has_offset_index


def test_token_files_of_an_empty_table(spark, docs, spec, tmp_path):
    token_files.write_tokens(docs.limit(0), spec, f"{tmp_path}/none")
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_lengths_are_read_without_the_tokens(spark, docs, spec, tmp_path):
    token_files.write_tokens(docs, spec, f"{tmp_path}/t")
    plan = token_files.read_tokens(spark, f"{tmp_path}/t").filter("doc_id = 20").select("start", "n_tokens")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "tokens:array" not in text and "EqualTo(doc_id,20)" in text


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [1024, 4])
def test_variants_equal_all_pairs(spark, block, monkeypatch):
    letters = "abé"
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(5, 8))): rng.choice([3, 4, 6, 9, 20, 50]) for _ in range(500)}
    words |= {"aaaaaaa": 200, "z" * 300: 3, "z" * 301: 9, "lonely": 5}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    monkeypatch.setattr(spelling.near_words, "__defaults__", (block,))
    got = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(got) == len(words)
    for r in got:
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near) == (form[r.word], root, words[r.word], len(near[r.word])), r.word
        assert r.form_n == (words[r.form] if r.form else None)


def test_counted_words(spark):
    rows = [(i, "Étude étude ÉTUDE Straße letters LETTERS letters x" * (i % 3), "x", 1, None, 1, "y") for i in range(400)]
    rows += [(None, None, "x", 1, None, 1, "y"), (None, "letters", "x", 1, None, 1, "y")]
    want = Counter()
    for i, text, *_ in rows:
        word = ""
        for c in [*(text or ""), " "]:
            if "a" <= c.lower() <= "z" and c.isascii() or "À" <= c <= "ÿ":
                word += c.lower() if c.isascii() else c
            elif word:
                h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
                if h % 97 == 0:
                    word = word[:h % len(word)] + word[h % len(word) + 1:]
                want[word] += 1
                word = ""
    got = spelling.count_words(spark.createDataFrame(rows, DOCS), slip=97).collect()
    assert {r.word: r.n for r in got} == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}


def test_queries_return_digests(spark, docs, spec, tmp_path):
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    texts = defaultdict(set)
    for i, text, *_ in ROWS:
        texts[i].add(text or "")
    tokenizer = Tokenizer.from_str(spec)
    for r in queries.stored_tokens(spark, str(tmp_path)).collect():
        assert r.ids_crc32 in {zlib.crc32(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4").tobytes())
                               for t in texts[r.doc_id]}
    linked_rows = queries.linked_tokens(spark, str(tmp_path)).collect()
    assert len(linked_rows) == len(ROWS)
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        second = SentencePieceProcessor(model_proto=file.read())
    tokenizer.encode_special_tokens = True
    for r in linked_rows[:100]:
        digests = {(g := linked(t, tokenizer, second)[2]) and hashlib.sha256(g.encode()).hexdigest() for t in texts[r.doc_id]
                   if len(t) < 3000}
        assert r.groups_sha256 in digests or any(len(t) >= 3000 for t in texts[r.doc_id])
    assert {r.word for r in queries.spelling_variants(spark, str(tmp_path)).collect()} >= {"words"}
