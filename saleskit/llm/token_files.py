"""Token-id files: ids packed in the fewest bits that hold the vocabulary.

A file holds the documents of one range of ids, in ascending order:

    blocks    ids packed in ``bits`` bits each, low bits first, padded to whole blocks
    documents int64 document id and int64 number of ids, one pair per document
    offsets   int64 byte offset of every block
    footer    8 x int64: magic, bits per id, ids per block, documents, ids, blocks,
              and the offsets of the document table and the block table

A reader finds any id's block by its offset and unpacks whole blocks with
numpy, so any stretch of ids can be read without the rest of the file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from saleskit.llm.bpe import WordEncoder
from saleskit.llm.common import open_store, small_batches, write_whole

MAGIC = 0x314E454B4F54  # "TOKEN1"
FOOTER = 8
#: Ids per block; a multiple of 64, so that a block is a whole number of 64-bit words at any width.
BLOCK = 8192


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids, padded with zeros to a multiple of 64, in ``bits`` bits each."""
    rows = np.zeros(-(-len(ids) // 64) * 64, np.uint64)
    rows[: len(ids)] = ids
    rows = rows.reshape(-1, 64)
    words = np.zeros((len(rows), bits), np.uint64)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        words[:, word] |= rows[:, i] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= rows[:, i] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Ids of whole groups of 64, as unsigned 32-bit integers."""
    words = np.frombuffer(packed, "<u8").reshape(-1, bits)
    ids, mask = np.empty((len(words), 64), np.uint32), np.uint64((1 << bits) - 1)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | words[:, word + 1] << np.uint64(64 - shift)
        ids[:, i] = value & mask
    return ids.reshape(-1)


def file_parts(documents: Iterator[tuple[int, np.ndarray]], bits: int, totals: list[int]) -> Iterator[bytes]:
    """Content of one file, block by block; ``totals`` gets the numbers of documents and ids.

    What is known only at the end stands in the footer; readers start there.
    """
    table: list[tuple[int, int]] = []
    waiting: list[np.ndarray] = []
    held = total = blocks = 0
    for doc_id, ids in documents:
        table.append((doc_id, len(ids)))
        waiting.append(ids)
        held += len(ids)
        total += len(ids)
        if held >= 64 * BLOCK:
            joined = np.concatenate(waiting)
            whole = held // BLOCK * BLOCK
            yield pack(joined[:whole], bits)
            blocks, waiting, held = blocks + whole // BLOCK, [joined[whole:]], held - whole
    if held:
        rest = np.concatenate(waiting)
        whole = -(-held // BLOCK)
        yield pack(np.pad(rest, (0, whole * BLOCK - held)), bits)
        blocks += whole
    size = BLOCK // 8 * bits
    yield np.array(table, "<i8").reshape(-1, 2).tobytes()
    yield (np.arange(blocks) * size).astype("<i8").tobytes()
    yield np.array([MAGIC, bits, BLOCK, len(table), total, blocks, blocks * size, blocks * size + 16 * len(table)], "<i8").tobytes()
    totals[:] = [len(table), total]


class TokenFile:
    """One token file, open for random access."""

    def __init__(self, uri: str):
        fs, path = open_store(uri)
        self.file = fs.open_input_file(path)
        self.file.seek(self.file.size() - 8 * FOOTER)
        magic, self.bits, self.block, docs, self.n_tokens, blocks, table, offsets = np.frombuffer(self.file.read(8 * FOOTER), "<i8").tolist()
        if magic != MAGIC:
            raise ValueError(f"{uri} is no token file")
        self.file.seek(table)
        self.documents = np.frombuffer(self.file.read(16 * docs), "<i8").reshape(-1, 2)
        self.file.seek(offsets)
        self.offsets = np.frombuffer(self.file.read(8 * blocks), "<i8")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to ``stop``, reading only the blocks that hold them."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // self.block, (stop - 1) // self.block
        self.file.seek(int(self.offsets[first]))
        packed = self.file.read((last - first + 1) * self.block // 8 * self.bits)
        return unpack(packed, self.bits)[start - first * self.block : stop - first * self.block]


class LibraryEncoder(WordEncoder):
    """Encodes with the tokenizers library, which sees every distinct word once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(self.tokenizer.to_str())
        super().__init__(spec)
        # words arrive in lower case and cut, so the library only has to merge their bytes
        self.tokenizer.normalizer = normalizers.Sequence([])
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.closes = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.closes[[i for token, i in vocab.items() if suffix and token.endswith(suffix)]] = True

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lines = [" ".join(words[i : i + 5000]) for i in range(0, len(words), 5000)]
        ids = np.concatenate([np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(words):
            raise ValueError("this tokenizer doesn't mark the ends of words; its texts can't be encoded word by word")
        return ids, ends


_LOADED: dict[str, LibraryEncoder] = {}


def _encoder(path: str) -> LibraryEncoder:
    if path not in _LOADED:
        _LOADED[path] = LibraryEncoder(path)
    return _LOADED[path]


def write_tokens(df: DataFrame, tokenizer_file: str, folder: str, end_id: int, files: int | None = None) -> list[tuple[str, int, int]]:
    """Encode whole texts and write token files to ``folder`` in ascending ``doc_id`` order.

    Every document ends with ``end_id``. Texts are encoded on the executors
    after one range shuffle by ``doc_id``; each task writes one file. NULL
    texts are empty documents, NULL ids come first and are stored as the
    smallest 64-bit integer, and rows that repeat an id all stay. Returns
    (file, documents, ids) for every file, in order.
    """
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab_size(with_added_tokens=True)
    bits = max(1, (max(vocabulary - 1, end_id)).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_file), np.array([end_id], "<u4")
        task = TaskContext.get()

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in small_batches(batches, "text", 8 << 20):
                ids = encoder.encode(batch.column("text").to_pylist())
                for doc_id, own in zip(batch.column("doc_id").to_pylist(), ids, strict=True):
                    yield doc_id, np.append(np.frombuffer(own, "<u4"), end)

        uri, totals = f"{folder}/part-{task.partitionId():06d}.tok", []
        write_whole(uri, file_parts(documents(), bits, totals), task.taskAttemptId())
        yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "file": uri, "documents": totals[0], "ids": totals[1]}])

    rows = df.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = (rows.repartitionByRange(files, "doc_id") if files else rows.repartitionByRange("doc_id")).sortWithinPartitions("doc_id", "text")
    written = ordered.mapInArrow(run, "part long, file string, documents long, ids long")
    return [(r.file, r.documents, r.ids) for r in sorted(written.collect(), key=lambda r: r.part)]


def read_tokens(spark: SparkSession, files: list[tuple[str, int, int]], stretch: int = 1 << 20) -> DataFrame:
    """One row per stored document: doc_id, start (ids before it in all files), n_tokens and its token_ids.

    ``token_ids`` are little-endian unsigned 32-bit integers. Files are read
    in stretches of about ``stretch`` ids by tasks that open them directly.
    """
    start, work = 0, []
    for uri, documents, ids in files:
        parts = min(documents, -(-ids // (16 * stretch))) or 1
        work += [(uri, start, documents * i // parts, documents * (i + 1) // parts) for i in range(parts)]
        start += ids
    schema = "doc_id long, start long, n_tokens long, token_ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            file = TokenFile(row["file"])
            ends = np.cumsum(file.documents[:, 1])
            i = row["first"]
            while i < row["last"]:
                begin = int(ends[i] - file.documents[i, 1])
                j = max(i + 1, min(row["last"], int(np.searchsorted(ends, begin + stretch, "right"))))
                ids = file.ids(begin, int(ends[j - 1])).astype("<u4")
                counts = file.documents[i:j, 1]
                starts = ends[i:j] - counts
                cuts = (starts - begin).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.documents[i:j, 0], mask=file.documents[i:j, 0] == -(2**63)),
                        pa.array(starts + row["start"]),
                        pa.array(counts),
                        pa.array([ids[a : a + n].tobytes() for a, n in zip(cuts, counts.tolist(), strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "token_ids"],
                )
                i = j

    if not work:
        return spark.createDataFrame([], schema)
    parts = spark.createDataFrame(work, "file string, start long, first long, last long").repartition(len(work))
    return parts.mapInArrow(run, schema)
