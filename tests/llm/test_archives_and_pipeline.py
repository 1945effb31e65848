"""Round trip through web archives, and the whole corpus pipeline on small tables."""

import base64
import hashlib
import os
import random

import numpy as np

import corpus_pipeline
from saleskit.llm import warc


def test_pages_come_back_from_the_archives(spark, scratch):
    rng = random.Random(3)
    long = "".join(rng.choices("<p>é\r\n0123 ", k=60_000))
    pages = {4: "<html>a</html>", 2: None, 9: "<html>a</html>", 3: "<html>a</html>", 5: long, 6: long, 7: "", 8: "0\r\n\r\nWARC/1.1\r\n"}
    df = spark.createDataFrame([(i, f"http://example.org/{i}", h, "x") for i, h in pages.items()], "page_id long, url string, html string, payload string")
    found = {r.page_id: r for r in warc.read_archives(spark, warc.write_archives(df.repartition(3), scratch)).collect()}
    assert found.keys() == pages.keys()
    for page_id, html in pages.items():
        payload, row = (html or "").encode(), found[page_id]
        first = min(i for i, h in pages.items() if (h or "") == (html or ""))
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if first == page_id else ("revisit", first))
        if first == page_id:
            assert bytes(row.payload) == payload


def test_chunks_are_joined_and_broken_ones_refused():
    payload = os.urandom(10_000)
    assert warc.unchunked(warc.chunked(payload, 777)) == payload
    assert warc.unchunked(warc.chunked(b"")) == b""
    assert warc.unchunked(warc.chunked(payload)[:-100]) is None


def test_no_pages(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(spark, warc.write_archives(none, scratch)).isEmpty()


def test_pipeline_keeps_clean_documents(spark, scratch):
    rng = random.Random(11)
    text = lambda n: " ".join("".join(rng.choices("abdeiklmnorstu", k=rng.randint(3, 8))) for _ in range(n))
    item, passage, copied = text(60), text(60), text(80)
    texts = {i: text(100) for i in range(1, 30)}
    texts |= {40: copied, 41: copied, 42: f"{text(30)} {item}", 43: f"{text(80)} {passage}", 44: f"{text(80)} {passage}", 45: None, 46: "12 34"}
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert len({40, 41} & found.keys()) == 1
    assert found.keys() - {40, 41} == texts.keys() - {40, 41, 42, 45, 46}
    assert found[1].text == texts[1]
    assert passage in found[43].text and passage not in found[44].text
    assert all(len(np.frombuffer(r.token_ids, "<u4")) == r.n_tokens > 0 for r in found.values())


def test_documents_without_any_language_label_stay(spark):
    texts = {1: "some words", 2: "слова", 3: None, 4: "", 5: "12 34 !?"}
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()], "doc_id long, text string, lang string")
    assert {r.doc_id: r.text for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1: "some words", 2: "слова"}
