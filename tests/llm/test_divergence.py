"""Source comparison against plain Python with exact whole numbers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from linkrank.llm import divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows, least, top):
    documents, counts = Counter(), defaultdict(Counter)
    for lang, source, text in rows:
        words = [w.translate(LOWER) for w in WORD.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        documents.update({(lang or "", w) for w in words})
    out = set()
    for lang in {g[0] for g in counts}:
        terms = [w for (of, w), n in documents.items() if of == lang and n >= least]
        sources = [s for of, s in counts if of == lang]

        def shares(found):
            total = sum(found[w] for w in terms)
            return [1 + 10**9 * (found[w] + 2) // (total + 2 * len(terms)) for w in terms]

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for source in sources:
            own, used = shares(counts[lang, source]), counts[lang, source]
            pairs = [(sum(map(apart, own, shares(counts[lang, s]))), s) for s in sources if s != source]
            above = [(apart(p, q), w) for p, q, w in zip(own, whole, terms) if used[w] and p > q]
            for part, items in (("pair", pairs), ("term", above)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, source, part, item, value, i) for i, (value, item) in enumerate(items, 1) if part == "pair" or i <= top}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["The", "the", "été", "ÉTÉ", "a1b", "o'x", "中文", "z_z", "Q", *(f"w{chr(97 + i)}" for i in range(20))]
    pick = lambda: " ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(30)))
    made = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", "", None]), pick()) for _ in range(200)]
    return [*made, ("en", "silent", None), ("en", "silent", "12 !"), ("xx", "a", "only once"), ("xx", "b", "")]


@pytest.mark.parametrize("held", [4_000_000, 40])
def test_matches_plain_python(spark, rows, held, monkeypatch):
    monkeypatch.setattr(divergence, "HELD", held)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, terms int").repartition(3)
    got = [tuple(r) for r in divergence.source_divergence(docs, 5, 4).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 5, 4)


def test_sorted_runs_merge_across_batches():
    block, other = divergence.Block(), divergence.Block()
    for text in (b"b a b", b"a c"):
        block.add("en", "x", text)
        other.add("en", "y", text)
    ordered = sorted((r for b in (block, other) for run in b.run() for r in run.to_pylist()), key=lambda r: r["term"])
    batches = [divergence.pa.RecordBatch.from_pylist([r]) for r in ordered]
    merged = [r for b in divergence._merged(2)(iter(batches)) for r in b.to_pylist()]
    assert [(r["term"], r["docs"], r["sources"], r["times"]) for r in merged] == [(b"a", 4, ["x", "y"], [2, 2]), (b"b", 2, ["x", "y"], [2, 2]), (b"c", 2, ["x", "y"], [1, 1])]


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
