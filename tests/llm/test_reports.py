"""Whole reports over stored tables against plain-Python restatements, on small rows made up for the tests."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from applause.llm import decontamination, language_model, licenses, personal_data

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text):
    return WORDS.findall((text or "").translate(UPPER))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_documents():
    """Few distinct words, so that windows, phrases and personal data meet in many ways. No value belongs to anyone."""
    pick = random.Random(11)
    parts = [
        "mit", "MIT", "License", "license", "apache", "general public", "é", "the", "a", "\n", ".", "a@b.example", "x.@-y.c.d", "1.2.3.4",
        "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+12", "+0 0 0 0 0 0 0 0 0",
    ]
    texts = [None, "", " ", "mit", "Mit License" * 3]
    texts += ["".join(pick.choice(parts) + pick.choice((" ", " ", " ", "", "-")) for _ in range(pick.randrange(1, 60))) for _ in range(300)]
    return [*enumerate(texts), (7, texts[7])]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    docs = made_up_documents()
    pick = random.Random(12)
    items = [(k, " ".join(words(text)[at : at + pick.choice((2, 9, 10, 25))])) for k, (_, text) in enumerate(docs[::9]) for at in [pick.randrange(5)]]
    items += [(900, None), (901, ""), (902, "..."), (903, "apache")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, items


def compare(found, docs, columns, expected):
    rows = sorted(map(tuple, found.select("doc_id", *columns).collect()), key=str)
    assert rows == sorted(((i, *expected(text)) for i, text in docs), key=str)


@pytest.mark.parametrize("shard_chars", [8_000_000, 500])
def test_benchmark_contamination(spark, tables, monkeypatch, shard_chars):
    monkeypatch.setattr(decontamination, "SHARD_CHARS", shard_chars)
    folder, docs, items = tables
    windows = [(k, w[at : at + 10]) for k, text in items if (w := words(text)) for at in range(max(1, len(w) - 9))]

    def expected(text):
        own, hit, owners = words(text), set(), set()
        for item, window in windows:
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    owners.add(str(item))
        return len(own), len(hit), len(owners), sha(",".join(sorted(owners))), bool(hit)

    found = decontamination.benchmark_contamination(spark, folder)
    compare(found, docs, ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"], expected)


def test_licensed_documents(spark, tables):
    folder, docs, _ = tables

    def expected(text):
        own = words(text)
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(own)) if own[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        return len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))

    found = licenses.licensed_documents(spark, folder)
    compare(found, docs, ["n_words", "n_base", "first_word", "last_word", "base_labels"], expected)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found.collect())


def passes_luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_report(spark, tables):
    folder, docs, _ = tables

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(int(part) <= 255 for part in match.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    def expected(text):
        spans = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PERSONAL.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
        counts = [sum(s[3] == kind for s in spans) for kind in PERSONAL]
        return *counts, sha(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)))

    found = personal_data.personal_data_report(spark, folder)
    compare(found, docs, ["n_email", "n_ip", "n_card", "n_phone", "base_sha256"], expected)


def test_held_out_documents_teach_nothing(spark, tables):
    folder, docs, _ = tables
    held_out = {i for i, _ in docs if zlib.crc32(str(i).encode()) % 7 == 2}
    learned = sum(len(language_model.tokens(text)) for i, text in docs if i not in held_out)
    rows = language_model.held_out_scores(spark, folder).collect()
    assert len(rows) == len(docs) and {r.train_tokens for r in rows} == {learned}
    assert {r.doc_id for r in rows if r.held_out} == held_out


def test_long_texts_are_read_in_walks(monkeypatch):
    """The automaton gives a word the same weight wherever a walk begins."""
    pick = np.random.default_rng(3)
    text = np.append(pick.integers(0, 9, 500), 0)
    counts = np.append(np.bincount(text, minlength=9)[:8], 0)  # the last word was never seen
    before, after = np.divmod(np.arange(81), 9)
    pairs = np.where((before < 8) & (after < 8), pick.integers(0, 3, 81), 0)
    automaton = language_model.Automaton(language_model.Backoff(int(counts.sum()), 8, 0.5), counts, before, after, pairs)
    state, weights = automaton.ROOT if counts[text[-1]] == 0 else text[-1], []
    for word in text:
        (state,), (weight,) = automaton.step(np.array([state]), np.array([word]))
        weights.append(weight)
    for length in (1, 7, 501, 1_024):
        monkeypatch.setattr(language_model, "WALK_WORDS", length)
        assert automaton.read(text) == pytest.approx(weights)
