"""Per-document operators against plain-Python restatements, on small rows made up for the tests."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from applause.llm import decontamination, licenses, packing, personal_data, quality_rules, token_counts
from applause.llm.fm_index import FMIndex
from applause.llm.subwords import default_vocabulary

LONG = "word " * 30_000
TEXTS = [
    None, "", " \n\t ", "one", "Émile's CAFÉ won't close at 10:45!", "日本語 text Σίσυφος ΟΔΟΣ İstanbul Kelvin é", "a b c a b c\nx\nx\n\nx ",
    "<|endoftext|> and <|startoftext|>x", "#$% | & tail", "Released under the MIT License.\nmit license", LONG, "z" * 50_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Every text twice, with columns whose names the operators use themselves."""
    rows = [(i, t, "en", None if i % 2 else "s", i) for i, t in enumerate(TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def longest_match(word, vocabulary):
    """Greedy pieces of a word, by trying every length from the longest."""
    symbols, n, at = [*word[:-1], word[-1] + "</w>"], 0, 0
    while at < len(symbols):
        at = max(end for end in range(at + 1, len(symbols) + 1) if "".join(symbols[at:end]) in vocabulary)
        n += 1
    return n


def test_token_counts(docs):
    path = default_vocabulary()
    tokenizer = Tokenizer.from_file(path)
    vocabulary = tokenizer.get_vocab()
    found = by_id(token_counts.with_token_counts(docs, path))
    for r in docs.where("length(text) < 1000 or text is null").collect():
        words = [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(r.text or ""))]
        assert (found[r.doc_id].n_words, found[r.doc_id].n_tokens) == (len(words), sum(longest_match(w, vocabulary) for w in words))
    assert found[TEXTS.index(LONG)].n_words == 30_000


def test_packing_keeps_every_token(spark, docs):
    path = default_vocabulary()
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(spark, packing.token_pieces(docs, path)).toPandas()
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = rows[rows.doc_id == r.doc_id].sort_values("piece")
        assert list(pieces.start) == list(range(0, len(ids), 4096))
        assert list(pieces.ids_crc32) == [zlib.crc32(ids[k : k + 4096].tobytes()) for k in range(0, len(ids), 4096)]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 4096
    assert rows.sequence_id.nunique() == -(-rows.length.sum() // 4096)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_place_never_overfills(lengths):
    lengths = np.sort(np.array(lengths, np.int64))[::-1]
    sequence, offset = packing.place(lengths, 20)
    for k in set(sequence.tolist()):
        own = sequence == k
        assert sorted(offset[own]) == sorted(np.cumsum([0, *lengths[own][:-1]])) and lengths[own].sum() <= 20


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60), st.lists(st.integers(1, 4), min_size=1, max_size=4))
def test_index_finds_every_place(text, pattern):
    index = FMIndex(np.array(text))
    low, high = index.search(np.array([pattern]), np.array([len(pattern)]))
    rows = np.arange(low[0], max(low[0], high[0]))
    want = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(rows).tolist()) == want


def test_benchmark_hits(spark, monkeypatch):
    phrase = " ".join(f"w{i}" for i in range(14))
    items = spark.createDataFrame([(1, phrase), (2, "short item"), (3, None), (4, "!!"), (5, phrase)], "item_id long, text string")
    texts = [f"Before W0, {phrase[3:]} after", phrase[:20], "a SHORT\nitem short item", None, "", f"é {phrase} {phrase}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [(1, 15, [1, 5]), (0, 0, []), (1, 5, [2]), None, None, (1, 29, [1, 5])]
    for block in (1 << 30, 20):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        found = by_id(decontamination.with_benchmark_hits(docs, items))
        for k, w in enumerate(want):
            hits = found[k].hits
            assert [(s.start, s.end) for s in hits.words] == ([(w[0], w[1])] if w and w[1] else [])
            assert hits["items"] == (w[2] if w else [])
        assert texts[0][found[0].hits.spans[0].start : found[0].hits.spans[0].end] == "W0, " + phrase[3:]


def test_license_statements(spark, docs):
    found = by_id(licenses.license_statements(spark, docs))
    mit = found[TEXTS.index("Released under the MIT License.\nmit license")]
    assert (mit.n_words, mit.n_base, mit.first_word, mit.last_word, mit.labels, mit.score) == (7, 2, 3, 5, "mit", 1.0)
    assert len(found) == 2 * len(TEXTS) and (found[0].n_words, found[0].labels, found[0].first_word) == (0, "", None)
    # Four of five words are enough; the closest notice gives the label.
    near = spark.createDataFrame([(1, "gnu affero general license"), (2, "licensed, under CC BY NC 4 0"), (3, "all rights")], "doc_id long, text string")
    assert {k: r.labels for k, r in by_id(licenses.license_statements(spark, near)).items()} == {1: "agpl", 2: "cc-by-nc", 3: ""}


def test_a_notice_needs_its_name(spark):
    wanted = {
        "free software under the GNU General Public License": "gpl",
        "Released under the Apache License.": "apache",
        "Our map was released under the new license by the city.": "",
        "licensed under CC 4.0": "",
        "released, under MIT": "",
        "released under the MIT terms": "mit",
    }
    rows = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    assert [r.labels for _, r in sorted(by_id(licenses.license_statements(spark, rows)).items())] == list(wanted.values())


def test_license_notices_across_and_within_lines(spark):
    wanted = {
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that": "bsd",
        "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy": "mpl",
        "All rights reserved. Licensed under CC BY 4.0": "all-rights-reserved,cc-by",
        "Licensed under CC BY-NC 4.0. Licensed under CC BY-SA 4.0": "cc-by-nc,cc-by-sa",
        "word " * 99 + "all rights reserved " + "word " * 99 + "GNU Lesser General Public " + "word " * 99 + "under CC BY 4.0 licensed": "all-rights-reserved,cc-by,lgpl",
        "all " + "word " * 9 + "rights " + "word " * 9 + "reserved": "",
    }
    rows = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    assert [r.labels for _, r in sorted(by_id(licenses.license_statements(spark, rows)).items())] == list(wanted.values())


def test_quality_measures(docs):
    space = re.compile(r"[^\x20\x09-\x0D]+")
    for r in quality_rules.with_measures(docs.select("doc_id", "text")).collect():
        text = TEXTS[r.doc_id % len(TEXTS)] or ""
        words = space.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if space.search(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines))
        )


def test_quality_limits_follow_the_group(spark):
    plain = " ".join(f"w{i}" for i in range(60))
    marked = " ".join(f"|w{i}" for i in range(60))
    rows = [(i, plain, "en", "prose") for i in range(250)] + [(1000 + i, marked, "en", "tables") for i in range(250)] + [(2000, marked, "en", "prose"), (2001, "few", None, None)]
    judged = by_id(quality_rules.judge(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert {k for k, r in judged.items() if not r.kept} == {2000, 2001}


def test_personal_data(spark):
    texts = [
        "mail a@b-c.org, 10.0.0.1 and 300.1.1.1", "card 4111 1111 1111 1111 not 4111 1111 1111 1112", "call +1 (555) 010-0000",
        "GB82 WEST 1234 5698 7654 32 but GB83 WEST 1234 5698 7654 32", "token = " + "ab12" * 8, "ab12" * 8, None, "", "é" * 9 + "a@b.co", "1" * 100_000, "a" * 100_000,
    ]
    found = by_id(personal_data.with_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    spans = [[(s.kind, texts[k][s.start : s.end]) for s in found[k].personal] for k in range(len(texts))]
    assert spans[:6] == [
        [("email", "a@b-c.org"), ("ip", "10.0.0.1")], [("card", "4111 1111 1111 1111")], [("phone", "+1 (555) 010-0000")],
        [("iban", "GB82 WEST 1234 5698 7654 32")], [("secret", "ab12" * 8)], [],
    ]
    assert spans[6:] == [[], [], [("email", "a@b.co")], [], []]
    clean = by_id(personal_data.redacted(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert clean[0].text == "mail [removed], [removed] and 300.1.1.1" and clean[6].text is None


def test_accounts_end_at_their_length(spark):
    # Published example numbers, in sentences made up for the test.
    spanish, belgian, german = "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "DE89 3704 0044 0532 0130 00"
    texts = {f"{spanish} BIC CAIXESBB": [spanish], f"paid to {belgian} 2024 EUR": [belgian], f"{spanish} {german} {belgian}": [spanish, german, belgian]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(personal_data.with_personal_data(docs))
    assert [[t[s.start : s.end] for s in found[k].personal if s.kind == "iban"] for k, t in enumerate(texts)] == list(texts.values())


def test_an_index_covers_little_text_at_once():
    texts = ["x" * 30_000] * 300 + [None, "y" * 3_000_000, "z"]
    shards = list(decontamination.shards_of(texts))
    assert [text for shard in shards for text in shard] == texts
    assert all(len(shard) == 1 or sum(len(text or "") for text in shard) <= 2_000_000 for shard in shards)
