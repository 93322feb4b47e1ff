"""Operators that learn from or compare the whole corpus, on small corpora made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from applause.llm import importance_resampling, language_model, simhash, toxicity
from applause.llm.graph import components
from applause.llm.ranking import largest_cut

DOCS = "doc_id long, text string"


def prose(seed, words=80):
    pick = random.Random(seed)
    return " ".join(pick.choice("the of and to in") if pick.random() < 0.4 else f"{pick.choice('bdfgklm')}{pick.choice('aeiou')}{pick.choice('nrst')}{pick.choice('aeiou')}" for _ in range(words))


def natural(seed, words=80):
    """Words whose frequency falls with their rank, without end, as in natural text."""
    pick = random.Random(seed)
    return " ".join(f"w{int(pick.paretovariate(0.6))}" for _ in range(words))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in (None, "", "One", "one TWO three four five one two three"):
        words = (text or "").lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == want


def test_anchors_connect_all_close_fingerprints(spark):
    """Chains, a dense group and far values, against a comparison of all pairs."""
    pick = random.Random(5)
    bits = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(12):
        value = pick.getrandbits(64)
        for _ in range(20):
            bits.add(value)
            value ^= sum(1 << b for b in pick.sample(range(64), pick.choice((1, 2, 3))))
    bits |= {1 << a | 1 << b for a in range(12) for b in range(12)}
    bits = np.array(sorted(bits), np.uint64)
    rows = [(int(b), i) for i, b in enumerate(bits.view(np.int64))]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "bits long, node long"))
    group = list(range(len(bits)))
    for i in range(len(bits)):
        for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 2):
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    got = {r.node: r.component for r in components(spark, links).collect()}
    assert [got.get(i, i) for i in range(len(bits))] == group


def test_near_duplicates_of_odd_rows(spark):
    base = prose(1, 400)
    rows = [(5, base), (3, base + " end"), (9, None), (8, ""), (7, prose(2)), (7000, base)]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark, spark.createDataFrame(rows, DOCS)).collect()}
    assert found[9] == found[8] == 8 and found[5] == found[7000] and found[7] == 7
    assert simhash.near_duplicates(spark, spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100), (201, 200), (201, 200)]
    got = {r.node: r.component for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {200: 200, 201: 200}


def test_language_model(spark):
    texts = [natural(i) for i in range(120)] + [None, "", "unseen words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in language_model.tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") % 3 != 0).collect()}
    for i, text in enumerate(texts):
        words = language_model.tokens(text)
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert (rows[i].n_tokens, rows[i].train_tokens) == (len(words), total) and rows[i].score <= 0
    held_out = [r for i, r in rows.items() if i % 3 == 0 and i < 120]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_documents(spark.createDataFrame([], DOCS), F.lit(True)).count() == 0


def test_backoff_probabilities_add_up_to_one():
    texts = [language_model.tokens(prose(i)) for i in range(60)]
    totals = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip([language_model.END, *t], t))
    seen = Counter(totals.values())
    model = language_model.Backoff(sum(totals.values()), len(totals), seen[1] / (seen[1] + 2 * seen[2]) if seen[1] and seen[2] else 0.5)
    counts = np.array([*totals.values(), 0])
    assert model.root(counts).sum() == pytest.approx(1)
    for before, n in totals.items():
        after = np.array([*(pairs[before, w] for w in totals), 0])
        assert model.following(after, np.full(len(counts), n), counts).sum() == pytest.approx(1)


@pytest.mark.parametrize("shard_chars", [12_000_000, 5_000])
def test_every_word_pair_counts(spark, monkeypatch, shard_chars):
    """Rare words and pairs as well, wherever their documents are, against counts made in one place."""
    monkeypatch.setattr(language_model, "SHARD_CHARS", shard_chars)
    texts = [natural(i) + " rare couple" * (i % 40 == 1) for i in range(200)] + [None, ""]
    found = [language_model.tokens(t) for t in texts]
    learned = [t for i, t in enumerate(found) if i % 3]
    words = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip([language_model.END, *t], t))
    seen = Counter(words.values())
    total, discount, weight = sum(words.values()), seen[1] / (seen[1] + 2 * seen[2]), language_model.ROOT_WEIGHT
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") % 3 != 0).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(found):
        want = 0.0
        for before, word in zip([language_model.END, *text], text):
            root = (words[word] - discount if words[word] else discount * len(words)) / total
            want += math.log10((pairs[before, word] + weight * root) / (words[before] + weight))
        assert rows[i].score == pytest.approx(want) and rows[i].n_known == sum(w in words for w in text)


def test_toxicity_on_held_out_texts(spark):
    # Invented insults stand in for real ones.
    rows = [(i, prose(i) + (" zorgface" + "xyz"[i % 3] + " you gribblet" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels, F.col("doc_id") < 300).collect()}
    assert all(got[i].predicted == (i % 4 == 0) for i in range(300, 400))
    assert got[900].predicted == got[901].predicted == 0 and 0 <= got[900].score <= 1


def test_largest_cut_is_exact(spark):
    values = [0.0, 1.5, 1.5, 1e-9, -3.0, 7e8, 7e8 + 1, 2.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in range(1, len(values)):
        assert largest_cut(df, "v", k) == sorted(values, reverse=True)[k - 1]


def test_resampling_keeps_good_text(spark):
    rows = [(i, prose(i) if i % 5 else " | ".join(prose(i).split())) for i in range(500)]
    docs = spark.createDataFrame([*rows, (900, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(250)], "doc_id long, quality int")
    kept = {r.doc_id for r in importance_resampling.resample(docs, labels).where("selected").collect()}
    assert {i for i in range(500) if i % 5} <= kept and len(kept) < 450
    assert importance_resampling.resample(docs, labels.limit(0)).where("selected").count() == 501


def test_pipeline_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    extra = ["component", "hits", "personal", "_row", "row", "others", "new", "words"]
    docs = docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(extra)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert [tuple(r) for r in kept.select(*extra).distinct().collect()] == [tuple(range(len(extra)))]
        assert stage(spark, docs.limit(0), folder).count() == 0
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_selection_and_deduplication_of_null_and_repeated_ids(spark, tmp_path):
    rows = [(None, prose(1, 300)), (None, prose(2, 300)), (5, prose(3, 300)), (5, prose(3, 300)), (5, prose(4, 300)), (None, prose(3, 300))]
    docs = spark.createDataFrame(rows, DOCS)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.select_quality(spark, docs, str(tmp_path)).count() == len(rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[2], rows[4]], key=str)
