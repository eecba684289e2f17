"""Wavelet matrices and token files against the plain rows of numbers they hold."""

import os
import uuid
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from qadump.llm import packing, token_store


@pytest.mark.parametrize("n,high", [(0, 5), (1, 1), (7, 3), (511, 2), (512, 9), (513, 70_000), (5000, 50_257)])
def test_wavelet_matrix_answers_like_the_array(n, high):
    values = np.random.default_rng(n).integers(0, high, n).astype(np.uint32)
    made = token_store.WaveletMatrix.of(values)
    matrix = token_store.WaveletMatrix.stored(n, len(made.planes), made.planes.tobytes(), made.ones.astype("<u4").tobytes())
    assert (matrix.values() == values).all()
    if n:
        places = np.arange(0, n, 3)
        assert (matrix.access(places) == values[places]).all()
    for value in {*values[:20].tolist(), 0, high, 10 * high}:
        assert matrix.count(value) == (values == value).sum()
        assert (matrix.places(value) == np.flatnonzero(values == value)).all()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_documents_come_back_from_token_files(spark, scratch, tokenizer):
    # Made-up texts, with odd rows among them.
    texts = {9: "One two, one two.", 2: None, 3: "", 4: "one <|endoftext|> two", 5: "a " * 3000, 7: " \n ", -1: "你好 one"}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(None, "no id", None), (3, "the same id", None)]
    folder = os.path.join(scratch, f"tokens-{uuid.uuid4().hex}")
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3)
    token_store.write_token_files(frame, folder, tokenizer)
    plain = Tokenizer.from_file(tokenizer)
    got = sorted(token_store.read_documents(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, -1, 2, 3, 3, 4, 5, 7, 9]
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    expected = {(i, tuple(plain.encode(t or "", add_special_tokens=False).ids + [2])) for i, t, _ in rows}
    assert {(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got} == expected

    one = plain.encode(" one", add_special_tokens=False).ids[0]
    places = sorted(((i is not None, i), p) for i, ids in expected for p, x in enumerate(ids) if x == one)
    found = token_store.find_token(spark, folder, one, around=1).collect()
    assert sorted(((r.doc_id is not None, r.doc_id), r.place) for r in found) == places and len(places) == 2
    by_id = {i: ids for i, ids in expected if i in (9, -1)}
    assert all(tuple(r.context) == by_id[r.doc_id][max(0, r.place - 1):r.place + 2] for r in found)
    assert sum(r.n for r in token_store.count_token(spark, folder, 2).collect()) == len(rows)


def test_no_documents(spark, scratch, tokenizer):
    folder = os.path.join(scratch, f"tokens-{uuid.uuid4().hex}")
    token_store.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer)
    assert token_store.read_documents(spark, folder).count() == 0


def test_stored_documents_of_a_folder(spark, data_dir, tokenizer):
    folder = os.path.join(data_dir, "sf0.001")
    plain, start, expected = Tokenizer.from_file(tokenizer), 0, []
    for r in sorted(spark.read.parquet(f"{folder}/documents.parquet").collect(), key=lambda r: r.doc_id):
        ids = np.array(plain.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.stored_documents(spark, folder).collect())) == expected


@pytest.mark.parametrize("space", [" ", "\n", "\t "])
def test_very_long_white_space_is_encoded(tokenizer, space):
    text = "a" + space * 1_000_000 + "b"
    expected = Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids
    assert packing.load_encoder(tokenizer)(text).tolist() == expected
