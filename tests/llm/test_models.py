"""Models trained on small invented texts: held-out accuracy, exact counts and recall."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from linkrank.llm import byte_cnn, class_ngrams, neighbours, quality_rules, surrogates

WORDS = ["river", "stone", "light", "paper", "green", "under", "table", "house", "water", "small", "cloud", "night", "bread", "glass", "seven"]


def made_up_texts(n, seed):
    """Invented clean texts, and ones corrupted on purpose with symbols."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(rng.randint(60, 120))]
        good = i % 5 != 0
        out.append((i, " ".join(w if good else w + rng.choice(["$$$", "###"]) for w in words), int(good)))
    return out


def tables(spark, n=300, seed=1):
    rows = made_up_texts(n, seed)
    docs = spark.createDataFrame([(i, t, "c") for i, t, _ in rows], "doc_id long, text string, shares string")
    return docs, spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int"), rows


def test_rules_reject_unusual_documents(spark):
    docs, labels, rows = tables(spark)
    odd = spark.createDataFrame([(1000, None, ""), (1001, "", ""), (1002, "one two three " * 60, ""), (1003, "a\na\n \n \n" + " ".join(map(str, range(70))), "")], docs.schema)
    found = {r.doc_id: r for r in quality_rules.judge(docs.unionByName(odd), labels.where("doc_id < 200")).collect()}
    assert np.mean([found[i].kept == bool(q) for i, _, q in rows if i >= 200]) > 0.95
    assert found[1000].n_words == 0 and found[1000].base_failed and found[1001].base_failed
    assert found[1002].n_repeat_words == 180 and found[1002].base_failed
    assert found[1003].n_dup_lines == 1 and not found[1003].base_failed
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns and 230 <= kept.count() <= 240
    # Invented rows without an id: one good text and one that is too short.
    unnamed = spark.createDataFrame([(None, rows[1][1], ""), (None, "short", "")], docs.schema)
    assert [r.text for r in quality_rules.keep_good(docs.unionByName(unnamed), labels).where("doc_id is null").collect()] == [rows[1][1]]
    assert quality_rules.judge(docs, labels.limit(0)).where("kept").count() == 300
    assert quality_rules.judge(docs.limit(0), labels).count() == 0


def test_good_documents_are_found_without_a_copy_of_the_texts(spark, monkeypatch):
    stored, write = [], quality_rules.written_table
    monkeypatch.setattr(quality_rules, "written_table", lambda df, name: stored.extend(df.columns) or write(df, name))
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, "short"), (None, text), (2, None), (3, "short")], "doc_id long, text string")
    kept = quality_rules.keep_good(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.text for r in kept.collect()] == [text, text]
    assert stored and "text" not in stored


def test_rules_are_fitted_on_all_good_documents(spark):
    shares = [F.rand(i) / 9 for i in range(len(quality_rules.SHARES))]
    usual = spark.range(0, 30_000, 1, 5).select(F.array(*shares).alias("shares")).localCheckpoint()
    forest = quality_rules.fit_forest(usual)
    assert forest.usual == 30_000
    scores = np.sort(forest.score(np.stack(usual.toPandas()["shares"])))
    assert quality_rules.threshold(forest, usual, 30_000) == scores[-60]
    assert forest.score(np.array([[0.05] * 7, [0.9] * 7])).tolist() == sorted(forest.score(np.array([[0.05] * 7, [0.9] * 7])))


def test_network_tells_held_out_texts_apart(spark):
    docs, labels, rows = tables(spark, 400)
    network = byte_cnn.fit_classifier(docs, labels.where("doc_id < 300"))
    more = docs.unionByName(spark.createDataFrame([(1000, None, ""), (1001, "x" * 3_000_000, "")], docs.schema))
    scores = {r.doc_id: r.score for r in byte_cnn.score_documents(more, network).collect()}
    assert np.mean([(scores[i] > 0.5) == bool(q) for i, _, q in rows if i >= 300]) > 0.95
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())


def test_language_model_counts_and_learns_order(spark):
    rng = random.Random(2)
    # Invented sentences in which adjectives always precede nouns.
    line = lambda: " ".join(f"{rng.choice(WORDS[:7])}y {rng.choice(WORDS[7:])}s" for _ in range(40))
    rows = [(i, line()) for i in range(150)] + [(500, None), (501, "unseen Rivery"), (502, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in class_ngrams.score_texts(docs, docs.where("doc_id < 100")).collect()}
    tokens = {i: [*(t or "").lower().split(), ""] for i, t in rows}
    times = Counter(w for i in range(100) for w in tokens[i])
    total = sum(times.values())
    for i, own in tokens.items():
        assert found[i].n_tokens == len(own) and found[i].train_tokens == total and found[i].n_known == sum(w in times for w in own)
        assert math.isclose(found[i].base_score, sum(math.log10((times[w] + 1) / (total + len(times) + 1)) for w in own), rel_tol=1e-9)
    assert all(found[i].score > found[i].base_score + 15 for i in range(100, 150))
    assert class_ngrams.score_texts(docs, docs.limit(0)).where("n_known = 0").count() == len(rows)


def test_rare_words_of_one_ending_get_classes_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(class_ngrams, "SENT", 10)
    rng = random.Random(3)
    # Invented words that all end alike; those with an odd number always follow those with an even one.
    line = lambda: " ".join(f"w{2 * rng.randrange(40)}xx w{2 * rng.randrange(40) + 1}xx" for _ in range(40))
    docs = spark.createDataFrame([(i, line()) for i in range(150)], "doc_id long, text string")
    found = class_ngrams.score_texts(docs, docs.where("doc_id < 100")).where("doc_id >= 100").collect()
    assert len(found) == 50 and all(r.n_known == r.n_tokens == 81 and r.score > r.base_score + 15 for r in found)


def test_neighbours_reach_most_of_the_nearest(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 24))
    points[7] = points[14]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [1.0, None] * 12), (5004, [1.0])]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, neighbours.F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = []
    for i in range(0, 1500, 20):
        score = points @ points[i]
        score[i] = -np.inf
        own = found[found.query_id == i].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own.score, score[own.vec_id])
        hits.append(len(set(own.vec_id) & set(np.argsort(-score)[:10])) / 10)
    assert np.mean(hits) >= 0.9 and found.query_id.nunique() == 75
    few = neighbours.nearest(table.where("vec_id in (20, 21, 22)"), neighbours.F.col("vec_id") == 20)
    assert few.count() == 2 and neighbours.nearest(table.where("vec_id >= 5000 and vec_id < 5003"), neighbours.F.lit(True)).count() == 0


def test_surrogates_keep_kind_form_and_identity(spark):
    # All names, numbers and secrets are made up for this test.
    texts = [
        "Mr. John Smith, +1 (017) 555-7713, J.Smith@mail.example.com, card 4111 1111 1111 1111.",
        "Call +1 017 555 7713 or write to j.smith@mail.example.com; Mrs. Smith paid with 4111111111111111",
        'at 97.51.17.173 token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"; Госпожа Анна Петрова',
        "Nothing personal here: version 3.1, 2024-01-05, \u0001 and \u0001\u0003.", None, "",
    ]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, surrogates string")
    out = surrogates.replace_personal_data(docs, "key")
    new = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == docs.columns and [new[i] for i in (3, 4, 5)] == texts[3:]
    for secret in ("Smith", "John", "555", "4111 1111", "mail.example.com", "97.51", "04dbebab", "Петрова"):
        assert not any(secret in (t or "") for t in new.values())
    digits = lambda t: "".join(c for c in t if c.isdigit())
    assert digits(new[0].split("+")[1][:18])[:11] == digits(new[1].split("+")[1][:16])[:11]
    assert new[0].split("Mr. ")[1].split()[1].strip(",") == new[1].split("Mrs. ")[1].split()[0]
    assert digits(new[0].split("card ")[1]) == digits(new[1].split("with ")[1])


def test_people_are_found_by_many_forms_of_their_names(spark):
    # All people, addresses and sentences are made up for this test.
    texts = [
        "We met William Brown and Elizabeth Jones. Later Brown left; Jones's car stayed.",
        "John F. Kennedy, Mary Anne Smith and Ludwig van Beethoven spoke. Smith was late, said Dr. J. R. Miller.",
        "From fe80::1ff:fe23:4567:890a and 2001:0db8:0:0:0:0:0:99 at 12:30:45, std::vector and a :: b.",
        "The Brown bear met Jones.", "Again 2001:db8::99 called.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    for name in ("William", "Brown", "Elizabeth", "Jones", "John", "F.", "Kennedy", "Mary", "Anne", "Smith", "Ludwig", "Beethoven", "J. R.", "Miller", "fe80", "0:99"):
        assert not any(name in new[i] for i in range(3)), (name, new)
    first = new[0].replace(".", "").replace(";", "").replace("'s", "").split()
    assert first[3] == first[8] and first[6] == first[10]
    assert new[2].endswith(" at 12:30:45, std::vector and a :: b.") and new[3] == texts[3]
    assert new[2].split()[3] == new[4].split()[1] != "2001:db8::99"


def test_surrogates_of_many_names_stay_distinct(spark):
    rows = spark.range(5000).selectExpr("'family latin' AS kind", "concat('Name', id) AS value")
    found = surrogates.distinct_surrogates(rows, "key")
    assert found.count() == 5000 == found.select("surrogate").distinct().count()


def test_what_is_and_is_not_personal_data(spark):
    # All people, numbers and digests are made up for this test.
    ordinary = [
        "ISBN 978-3-16-148410-0 at 1700000000123", "commit 04dbebab91ab85687d33eeaaf9ac699e1188f962 fixed it", "A Grace Period in Virginia Beach",
        "order 4111 1111 1111 1112 and 4111111111111112", "The Kumar family", "in 2024-01-05 10 000 000",
    ]
    personal = {
        "Mr. 王 小明 called": ["王 小明", "小明"], "We met Rajesh Kumar there": ["Rajesh", "Kumar"], "ask Nguyen Van Minh first": ["Nguyen", "Minh"], "call 030 1234567 now": ["1234567"],
        "call 07700 900123 now": ["900123"], "Dr. Γιώργος Παπαδόπουλος spoke": ["Παπαδόπουλος"], "my name is Zorba Quillfeather": ["Zorba", "Quillfeather"],
        "Zorba Quillfeather <z.quillfeather@mail.example.com>": ["Quillfeather", "z.quill"], "paid by 4111 1111 1111 1111 12/27": ["4111 1111 1111"],
    }
    texts = [*ordinary, *personal]
    docs = spark.createDataFrame([(None if i % 2 else 7, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert len(found) == len(texts) and found.issuperset(ordinary), sorted(found)
    assert not [part for parts in personal.values() for part in parts if any(part in t for t in found - set(ordinary))], sorted(found)
    greek = next(t for t in found if t.startswith("Dr. ")).split()[1:3]
    assert all("Ͱ" <= c <= "Ͽ" or "ἀ" <= c <= "῿" for word in greek for c in word.replace("-", "")), greek
    assert any(t.startswith("Mr. ") and all("一" <= c <= "鿿" for c in "".join(t.split()[1:3])) for t in found)


def test_the_key_is_required_and_not_in_plans(spark):
    items = spark.createDataFrame([("phone", "+4912345678")], "kind string, value string")
    drawn = surrogates.drawn_surrogates(items, "made-up-secret", 0)
    drawn.collect()
    plans = drawn._jdf.queryExecution()
    assert "made-up-secret" not in plans.toString() + plans.executedPlan().treeString()
    with pytest.raises(ValueError):
        surrogates.replace_personal_data(items, "", "kind", "value")
