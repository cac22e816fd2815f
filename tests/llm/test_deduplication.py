"""Near duplicates and repeated passages against brute force on small texts."""

import random
from collections import Counter

import numpy as np
import pytest

from linkrank.llm import repeats, simhash
from linkrank.llm.components import connected_components

SCHEMA = "doc_id long, text string, key string, spans string, node long"


def documents(spark, texts):
    """Rows with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "k", None, 1) for i, t in enumerate(texts)], SCHEMA)


def random_words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    passage = random_words(rng, 60)
    own = [random_words(rng, 80) for _ in range(12)]
    shared = [f"{a} {passage} {b}" for a, b in zip(own[:6], own[6:])]
    return [*own, *shared, own[0], own[0], own[1] + " x", None, None, "", "a", "A", "é" * 150, "é" * 150, "ab" * 300]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)}


@pytest.mark.parametrize("max_bits", [0, 2, 5])
def test_groups_match_all_pairs(spark, texts, max_bits):
    rows = simhash.near_duplicates(documents(spark, texts), max_bits=max_bits).collect()
    prints = {r.doc_id: r.fingerprint % 2**64 for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            group[i] = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= max_bits)
    assert {r.doc_id: r.component_id for r in rows} == group
    assert prints[texts.index(None)] == prints[texts.index("")] == 0


def test_links_of_close_fingerprints_are_all_found(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 40)
    near = [int(c) ^ sum(1 << int(b) for b in rng.choice(63, k, replace=False)) for c in centres for k in range(4)]
    rows = spark.createDataFrame([(x,) for x in sorted(set(near))], "fingerprint long")
    dealt = rows.mapInArrow(simhash._cells(2), "cell long, near int, fingerprint long")
    linked = dealt.repartition("cell").sortWithinPartitions("cell", "near").mapInArrow(simhash._cell_links(2), "u long, v long")
    parent = {r.node: r.root for r in connected_components(linked).collect()}
    for a in near:
        for b in near:
            if (a ^ b).bit_count() <= 2:
                assert parent.get(a, a) == parent.get(b, b)


def test_one_document_of_each_group_stays(spark, texts):
    docs = documents(spark, texts)
    kept = simhash.first_of_groups(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 0 in ids and 18 not in ids and 19 not in ids


def test_one_copy_survives_repeated_and_missing_ids(spark):
    rng = random.Random(8)
    one, two, three = (random_words(rng, 80) for _ in range(3))
    rows = [(5, one), (5, one), (None, one), (None, two), (None, two), (7, three), (7, three), (3, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = simhash.first_of_groups(docs)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(5, one), (None, two), (3, three)} and kept.count() == 3
    assert sorted(r.text for r in repeats.strip_repeats(kept).collect()) == sorted([one, two, three])


def strings(text):
    raw = (text or "").encode()
    return [raw[i : i + 200] for i in range(len(raw) - 199)]


@pytest.mark.parametrize("together", [2000, 2])
def test_repeated_strings_go(spark, texts, together, monkeypatch):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    times = Counter(s for t in texts for s in strings(t))
    rows = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = {k for at, s in enumerate(strings(text)) if times[s] > 1 for k in range(at, at + 200)}
        assert rows[i].kept == bytes(b for k, b in enumerate(raw) if k not in gone)
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (len(raw), len(gone), sum(k - 1 not in gone for k in gone))


def test_stripping_keeps_rows_and_columns(spark, texts):
    docs = documents(spark, texts)
    out = repeats.strip_repeats(docs)
    rows = {r.doc_id: r for r in out.collect()}
    assert out.schema == docs.schema and len(rows) == len(texts)
    assert rows[texts.index("a")].text == "a" and rows[0].text == "" and rows[21].text is None and rows[5].key == "k"


def test_empty_tables(spark):
    none = documents(spark, [])
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0


def test_transform_matches_counting():
    rng = np.random.default_rng(2)
    for _ in range(30):
        base = bytes(rng.integers(97, 97 + rng.choice([1, 2, 20]), 600, dtype="u1"))
        snippets = [base[a : a + n] for a, n in zip(rng.integers(0, 300, 5), rng.integers(200, 300, 5))]
        times = Counter(s[i : i + 200] for s in snippets for i in range(len(s) - 199))
        for s, marked in zip(snippets, repeats.repeated_strings(snippets)):
            assert marked.tolist() == [times[s[i : i + 200]] > 1 for i in range(len(s) - 199)]
