"""Token, mixing and vector operators against plain Python on small rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.llm.components import connected_components
from roadlens.llm.mixing import mix, take_mixture
from roadlens.llm.packing import pack
from roadlens.llm.scratch import Scratch
from roadlens.llm.token_store import PerfectHash, open_folder, read_store, write_store
from roadlens.llm.tokens import Encoder
from roadlens.llm.vector_duplicates import vector_duplicates
from roadlens.llm.vector_search import nearest
from roadlens.session import run_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["a  b", "  a", "a  ", "a \n b", "\n\n \n x", " ", "", None, "x \x1c y", "a   b\t \tc", "<|endoftext|> x", "don't  we'll\n'll", "é 中 文　x", "long words " * 900, "a"]


def plain_ids(text, special_tokens=False):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = not special_tokens
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer():
    for most in (3, 1000):
        encoder = Encoder(TOKENIZER, most_words=most)
        for _ in range(2):
            assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(pa.array(TEXTS))] == [plain_ids(t) for t in TEXTS]


def test_special_tokens_on_request():
    texts = [*TEXTS, "a<|endoftext|>b c", " <|endoftext|>  <|endoftext|> \n", "<|endoftext", "x <|endoftext|>"]
    encoder = Encoder(TOKENIZER, special_tokens=True)
    for _ in range(2):
        found = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(pa.array(texts))]
        assert found == [plain_ids(t, special_tokens=True) for t in texts]
    assert sum(50256 in ids for ids in found) == 4


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i * 3, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, length string")


def test_packing_round_trip(spark):
    rows = pack(documents(spark), TOKENIZER, capacity=64).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == 3 * i), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*plain_ids(text), 2]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.length == 64 for r in own[1:])
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert pack(documents(spark, []), TOKENIZER).collect() == []


def test_perfect_hash():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 5000)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(5000))
    assert PerfectHash.build(keys[:0]).slots(keys[:2]).tolist() == [-1, -1]


def test_packing_is_close_to_the_least_number_of_sequences(spark):
    rng = np.random.default_rng(6)
    texts = ["a " * int(n) for n in rng.integers(1, 60, 3000)]
    rows = pack(documents(spark, texts).coalesce(1), TOKENIZER, capacity=64).collect()
    least = -(-sum(r.length for r in rows) // 64)
    assert len({r.sequence_id for r in rows}) <= 1.02 * least


def test_store_folders():
    assert open_folder("s3a://bucket/a?region=eu-west-1")[1] == "bucket/a" and open_folder("file:///tmp/a")[1] == "/tmp/a"
    with pytest.raises(ValueError, match="dbfs:/a"):
        open_folder("dbfs:/a")


def test_token_store_round_trip(spark):
    docs = documents(spark)
    store = write_store(docs, run_dir(spark, "tests"), TOKENIZER)
    found = {r.doc_id: r for r in read_store(spark.range(-5, 60).withColumnRenamed("id", "doc_id"), store).collect()}
    assert sorted(found) == [3 * i for i in range(len(TEXTS))]
    start = 0
    for i, text in enumerate(TEXTS):
        row, ids = found[3 * i], [*plain_ids(text), 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert read_store(docs, write_store(documents(spark, []), run_dir(spark, "tests"), TOKENIZER)).collect() == []


def test_repeated_keys_give_all_their_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b c"), (2, "b c"), (None, "x"), (3, "d")], "doc_id long, text string")
    found = {r.doc_id: r for r in read_store(docs.dropDuplicates(), write_store(docs, run_dir(spark, "tests"), TOKENIZER)).collect()}
    assert sorted(found) == [1, 2, 3] and np.frombuffer(found[2].ids, "<u4").tolist() == 2 * [*plain_ids("b c"), 2]
    assert (found[2].start, found[3].start) == (2, 8)


def test_mixing(spark):
    rows = [(i, "w " * (i % 7), None if i % 10 == 0 else "hot" if i % 3 else f"s{i % 5}") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9000, None, "empty")], "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    found = mix(docs).collect()
    total = sum(r.size for r in found)
    assert len(found) == 3001 and {r.copies for r in found} <= {0, 1, 2}
    assert abs(sum({r.source: r.target for r in found}.values()) - 1.5 * total) < 1e-6
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert own[0].target <= 2 * own[0].source_size + 1e-9
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 6
    assert sorted(found) == sorted(mix(docs.repartition(5)).collect())
    taken = take_mixture(docs)
    assert taken.columns == docs.columns and taken.count() == sum(r.copies for r in found)
    assert mix(docs.limit(0)).collect() == []


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 200)] + [(7, 7), (300, 300), (500, 400)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark)).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 200)}, 400: 400, 500: 400}


def odd_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 8)]) for i in range(300)]
    rows += [(300 + i, [3.0, 1.0, 0.0, 2.0, 0.0, 0.0, 1.0, float(i % 2)]) for i in range(60)]
    odd = [(400, None), (401, []), (402, [0.0] * 8), (403, [1.0, None]), (404, [float("nan")] * 8), (405, [float("inf")] * 8), (406, [2.0, 1.0])]
    good = {i: np.array(v + [0.0] * (8 - len(v))) for i, v in [*rows, odd[2], odd[6]]}
    return spark.createDataFrame([*rows, *odd], "vec_id long, vector array<double>"), good


def test_nearest_vectors(spark):
    vectors, good = odd_vectors(spark)
    expected = {
        (q, rank, i, float(good[q] @ good[i]))
        for q in good
        if q % 10 == 0
        for rank, i in enumerate(sorted((i for i in good if i != q), key=lambda i: (-(good[q] @ good[i]), i))[:5], 1)
    }
    assert {tuple(r) for r in nearest(vectors, vectors.where("vec_id % 10 = 0")).collect()} == expected
    assert nearest(vectors.limit(0), vectors).collect() == []
    assert nearest(vectors.where("vec_id < 2"), vectors.where("vec_id = 0")).count() == 1


def test_vector_duplicates(spark):
    vectors, good = odd_vectors(spark)
    unit = {i: v / np.linalg.norm(v) for i, v in good.items() if v.any()}
    links = {i: [j for j in unit if j != i and i in unit and unit[i] @ unit[j] >= 0.9] for i in range(407)}
    found = {r.vec_id: r for r in vector_duplicates(vectors).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(links[i]) for i in found}
    for i, r in found.items():
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        assert r.component_id == min(seen) and r.kept == (i == min(seen))
    assert vector_duplicates(vectors.limit(0)).collect() == []
