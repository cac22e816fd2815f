"""Removal of passages seen before, against brute force on small texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm import joins, passages


def expected(rows, length):
    """Per (id, text) in order: the words left and how many there were."""
    seen, out = set(), []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - length + 1):
            window = tuple(words[at : at + length])
            if window in seen:
                gone.update(range(at, at + length))
            seen.add(window)
        out.append((doc_id, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    own = [[f"w{rng.randrange(400)}" for _ in range(rng.randrange(200))] for _ in range(40)]
    for _ in range(60):
        # Passages around the least length, copied to any place, also within their own text.
        a, b = rng.choice(own), rng.choice(own)
        at, n = rng.randrange(len(a) + 1), rng.randint(17, 40)
        b[(to := rng.randrange(len(b) + 1)) : to] = a[at : at + n]
    texts = [" ".join(words) for words in own]
    return [*texts, texts[3], texts[3], None, "", " \n\t", "one", "x " * 500, "é ü\n" * 30, "x " * 19, "x " * 20]


def found(docs, **options):
    return [(r.doc_id, r.kept, r.n_words, r.n_removed) for r in passages.drop_seen_passages(docs, **options).orderBy("doc_id").collect()]


@pytest.mark.parametrize("length", [13, 20, 31])
def test_matches_brute_force(spark, texts, length):
    rows = list(enumerate(texts, -5))
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(3)
    assert found(docs, length=length) == expected(rows, length)


def test_columns_with_clashing_names_stay(spark, texts):
    docs = spark.createDataFrame([(i, "p", t, 7, None) for i, t in enumerate(texts)], "doc_id long, place string, text string, starts int, anchors string")
    out = passages.drop_seen_passages(docs)
    assert out.columns == [*docs.columns, "kept", "n_words", "n_removed"]
    assert {(r.place, r.starts, r.anchors) for r in out.collect()} == {("p", 7, None)}
    assert {(r.doc_id, r.text) for r in out.collect()} == set(enumerate(texts))


def test_one_copy_stays_with_repeated_and_missing_ids(spark):
    long = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(None, long), (4, long), (4, long), (2, "a"), (None, "b " * 30)], "doc_id long, text string").repartition(4)
    rows = passages.drop_seen_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 29), (0, 50), (2, 0), (4, 0), (4, 50)]


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == []


def test_short_passages_are_refused(spark):
    with pytest.raises(ValueError):
        passages.seen_before(spark.createDataFrame([], "place long, text binary"), length=12)


def test_cover_has_every_difference():
    assert {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER} == set(range(passages.PERIOD))


@pytest.mark.parametrize("together", [4_000_000, 5])
def test_word_hashes_tell_words_apart(monkeypatch, together):
    monkeypatch.setattr(passages, "TOGETHER", together)
    rng, seen = random.Random(1), {}
    for _ in range(200):
        texts = [rng.choice([None, "", "ab", "a b", "é\x0bb ", "  a\nab"]) for _ in range(rng.randrange(6))]
        column = pa.array(["skipped", *texts]).slice(1)
        hashes, sizes = passages.word_hashes(column)
        words = [(t or "").encode().split() for t in texts]
        assert sizes.tolist() == [len(w) for w in words]
        for word, value in zip([w for of in words for w in of], hashes.tolist()):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen) == 4


def test_join_deals_out_frequent_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "FREQUENT", 10)
    keys = [0] * 500 + list(range(500))
    rows = spark.createDataFrame(list(enumerate(keys)), "i long, k long")
    counted = rows.where("k < 400").groupBy("k").count().selectExpr("k", "count as n", "k * 2 as v")
    out = joins.join_counted(rows, counted, ["k"], "n", 900)
    assert sorted((r.i, r.k, r.v) for r in out.collect()) == [(i, k, 2 * k) for i, k in enumerate(keys) if k < 400]
    assert np.array_equal(sorted(out.columns), ["i", "k", "v"])


def test_frequent_passages_keep_only_their_first_occurrence(spark):
    # Few anchors occur at all here, so that each of them counts as frequent.
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(i, f"a{i} b{i} {passage} c{i}") for i in range(-40, 60)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(5)
    assert found(docs) == expected(rows, 20)
