"""Encoding and token files against the tokenizers library, over whole texts and odd rows."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from saleskit.llm import bpe, token_files

TEXTS = {
    5: "Hello, WORLD! It's 3.14 o'clock.\n\tTwo  spaces",
    1: None,
    2: "",
    9: "Straße ÉCOLE é 日本語 Ω Σ 🙂​",
    3: "aaaa aaa aa a " * 2000 + "x" * 5000,
    7: "Hello, WORLD! It's 3.14 o'clock.\n\tTwo  spaces",
    4: "the end </s> <unk> [PAD] <|endoftext|> after",
}


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"own {i}") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)


def test_encoding_and_decoding_equal_the_library(docs, path, library):
    rows = bpe.encode(docs, path, decoded="decoded").collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_decoding_null_and_unknown_ids(spark, path):
    ids = np.array([4_000_000], "<u4").tobytes()
    rows = bpe.decode(spark.createDataFrame([(1, None), (2, ids)], "doc_id long, token_ids binary"), path).collect()
    assert {r.doc_id: r.decoded_text for r in rows} == {1: None, 2: ""}


def test_forgetting_words_changes_nothing(path, monkeypatch, library):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 4)
    encoder = bpe.WordBpe(path)
    for text in ["one two three four five six", "six five one seven", "two eight nine one"]:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 64 * 9 + 5)
    packed = token_files.pack(ids, bits)
    assert len(packed) == 10 * 8 * bits
    assert token_files.unpack(packed, bits)[: len(ids)].tolist() == ids.tolist()


def test_token_files_hold_all_documents_in_order(spark, docs, path, library, scratch):
    files = token_files.write_tokens(docs, path, scratch, end_id=1, files=3)
    rows = {r.doc_id: r for r in token_files.read_tokens(spark, files, stretch=50).collect()}
    assert len(rows) == len(TEXTS)
    start = 0
    for doc_id in sorted(TEXTS):
        ids = [*library.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids, 1]
        assert (rows[doc_id].start, rows[doc_id].n_tokens) == (start, len(ids))
        assert np.frombuffer(rows[doc_id].token_ids, "<u4").tolist() == ids
        start += len(ids)


def test_any_stretch_of_a_file_can_be_read(docs, path, scratch):
    [(uri, _, total)] = token_files.write_tokens(docs.coalesce(1), path, scratch, end_id=1, files=1)
    file = token_files.TokenFile(uri)
    whole = file.ids(0, total)
    for start, stop in [(0, 1), (8191, 8193), (total - 3, total), (5, 5)]:
        assert file.ids(start, stop).tolist() == whole[start:stop].tolist()


def test_empty_tables(spark, docs, path, scratch):
    none = docs.where("false")
    assert bpe.encode(none, path).isEmpty()
    assert token_files.read_tokens(spark, token_files.write_tokens(none, path, scratch, end_id=1)).isEmpty()
