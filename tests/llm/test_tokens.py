"""Encoding, packing and sharding: exact agreement with the tokenizers and full, gapless sequences."""

import os
import random
import zlib

import numpy as np
import pytest

from linkrank.llm import chunks, packing, sharding, tokens

PARTS = ["word", "The", " word", " it,", " Word.", "é", "İ", "Σ", " ", "  ", "\n", ".\nThe", "\t", "'s", "12", "日本", "\x1c", "́", "🙂", "<|endoftext|>", " ", "!"]


def random_texts(n):
    rng = random.Random(8)
    return ["".join(rng.choice(PARTS) for _ in range(rng.choice([0, 1, 3, 30, 600]))) for _ in range(n)]


@pytest.mark.parametrize("name, encoder", [("byte_bpe_50k.json", chunks.ChunkEncoder), ("word_bpe_49k.json", tokens.WordEncoder)])
def test_ids_equal_the_tokenizers(name, encoder):
    path = tokens.tokenizer_path(name)
    whole, encode = tokens.load_tokenizer(path), encoder(path)
    for text in random_texts(1500):
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_round_trip_and_reuse(spark):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    texts = [*random_texts(50), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = chunks.decode_documents(chunks.encode_documents(docs, path), path).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    encode = chunks.ChunkEncoder(path)
    passage = " ".join(f"word{i} and more" for i in range(400))
    encode(passage)
    known = len(encode.chunks)
    encode("Another start. " + passage)
    assert len(encode.chunks) <= known + 3  # only what stands around the first cut is new


def test_pieces_fill_sequences_without_gaps(spark):
    texts = [*random_texts(60), None, "word " * 9000, "word " * 4095]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs).toPandas()
    whole = tokens.load_tokenizer(tokens.tokenizer_path("word_bpe_49k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and own.start.tolist() == list(range(0, len(ids), 4096))
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[k : k + 4096].tobytes()) for k in own.start]
        assert np.concatenate(own.ids.tolist()).tolist() == ids.tolist()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 4096
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_exchanges_empty_bins():
    rng = np.random.default_rng(3)
    sizes = rng.integers(300, 1500, 200)
    packed = packing.exchange([[i] for i in range(200)], sizes, 4096)
    assert sorted(i for b in packed for i in b) == list(range(200))
    assert max(sizes[b].sum() for b in packed) <= 4096
    assert len(packed) <= 1.05 * sizes.sum() / 4096 + 1


def test_shards_keep_their_limit(spark, out_dir):
    docs = spark.createDataFrame([(i, "x" * (i % 50), None) for i in range(2000)] + [(5000, "y" * 3000, 1), (5001, None, 1)], "doc_id long, text string, shard int")
    rows = sharding.write_shards(docs, os.path.join(out_dir, "shards"), 1000).toPandas()
    sizes = rows.groupby("shard").n_bytes.agg(["sum", "max"])
    assert len(rows) == 2002 and ((sizes["sum"] <= 1000) | (sizes["max"] == 3000)).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert spark.read.parquet(os.path.join(out_dir, "shards")).count() == 2002
    same = spark.range(3000).selectExpr("1L AS doc_id", "'twenty bytes of text' AS text")
    assert sharding.assign_shards(same, 5000).groupBy("shard").sum("n_bytes").toPandas().iloc[:, 1].max() <= 5000


def test_rows_with_null_and_repeated_ids_are_written_once(spark, out_dir):
    docs = spark.createDataFrame([(None, "a" * 40, i) for i in range(50)] + [(7, "b" * 40, i) for i in range(50)] + [(8, None, 0)], "doc_id long, text string, row int")
    path = os.path.join(out_dir, "shards")
    assert sharding.write_shards(docs, path, 500).count() == 101
    written = spark.read.parquet(path)
    assert written.select(docs.columns).exceptAll(docs).isEmpty() and written.count() == 101
    assert written.groupBy("shard").agg({"text": "count"}).toPandas().iloc[:, 1].max() <= 12
    assert sharding.write_shards(docs.limit(0), os.path.join(out_dir, "none"), 500).isEmpty()
