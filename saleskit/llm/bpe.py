"""Byte-pair encoding and decoding with a pair occurrence index.

Every distinct word of a partition is encoded once, all new words together: an
index maps each mergeable pair to all its positions in them, the lowest active
rank is applied at every position, and the lists of the neighbouring pairs are
updated. The results equal those of encoding every text on its own, because no
merge of such a vocabulary crosses the end of a word.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleskit.llm.common import small_batches

#: Distinct words that a worker remembers; past it the later half is forgotten, which costs time only.
REMEMBERED_WORDS = 500_000


def byte_letters() -> dict[int, str]:
    """Printable stand-in letter for every byte value, as byte-level vocabularies spell bytes."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def joined_ids(ids: np.ndarray, bounds: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of numbered strings in a row, and each string's end in them; ``bounds`` says where in ``ids`` each number's lie."""
    starts = bounds[numbers]
    sizes = bounds[numbers + 1] - starts
    ends = np.cumsum(sizes)
    return ids[np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)], ends


class WordEncoder(ABC):
    """Encodes whole texts through their distinct words, for a lower-casing vocabulary whose words end in a suffix."""

    def __init__(self, spec: dict):
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        #: Words as the vocabulary cuts them, and the line feed that keeps two pieces of text apart here.
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "|\n")
        self._remember(["\n"], np.empty(0, "<u4"), np.zeros(2, np.int64))

    @abstractmethod
    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and each word's end in them."""

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers; NULL and empty texts have none."""
        parts = [self.cut.split(t) if t and any(s in t for s in self.special) else [t or ""] for t in texts]
        found = iter(self._between_special([p for own in parts for p in own[::2]]))
        special = lambda token: self.special[token].to_bytes(4, "little")
        return [b"".join(special(p) if i % 2 else next(found) for i, p in enumerate(own)) for own in parts]

    def _between_special(self, texts: list[str]) -> list[bytes]:
        cut = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        pieces = cut.flatten().dictionary_encode()
        ids, ends = self._encode_pieces(pieces.dictionary.to_pylist())
        ids, ends = joined_ids(ids, np.append(0, ends), pieces.indices.to_numpy())
        packed, bounds = ids.tobytes(), (4 * np.append(0, ends)[cut.offsets.to_numpy()]).tolist()
        return [packed[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces without spaces in a row, and each piece's end in them."""
        joined = "\n".join([*pieces, ""])
        if not joined.isascii():
            joined = unicodedata.normalize("NFC", joined).replace("Σ", "σ")
        if len(self.number) > REMEMBERED_WORDS:  # frequent words came early
            kept = REMEMBERED_WORDS // 2
            self._remember(islice(self.number, kept), self.ids[: self.bounds[kept]], self.bounds[: kept + 1])
        known = len(self.number)
        numbers = np.fromiter(map(self.number.__getitem__, self.word.findall(joined.lower())), np.int64)
        if new := [*islice(reversed(self.number), len(self.number) - known)][::-1]:
            ids, ends = self.encode_words(new)
            self.ids, self.bounds = np.append(self.ids, ids.astype("<u4")), np.append(self.bounds, ends + len(self.ids))
        ids, ends = joined_ids(self.ids, self.bounds, numbers)
        return ids, ends[numbers == 0]

    def _remember(self, words: Iterable[str], ids: np.ndarray, bounds: np.ndarray) -> None:
        """Set the known words; new ones get the next numbers."""
        self.number: defaultdict[str, int] = defaultdict(None, {w: i for i, w in enumerate(words)})
        self.number.default_factory = self.number.__len__
        self.ids, self.bounds = ids, bounds


class WordBpe(WordEncoder):
    """Byte-pair encoding by a vocabulary read from a tokenizer JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        super().__init__(spec)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        letters, suffix = byte_letters(), model["end_of_word_suffix"] or ""
        self.first_ids = np.array([vocab[letters[b]] for b in range(256)])
        self.last_ids = np.array([vocab[letters[b] + suffix] for b in range(256)])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left, self.right, self.merged = (np.array(x) for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs), strict=True))
        made = np.full(max(vocab.values()) + 1, -1)
        made[self.merged] = np.arange(len(pairs))
        if len(np.unique(self.merged)) < len(pairs) or (np.maximum(made[self.left], made[self.right]) >= np.arange(len(pairs))).any():
            raise ValueError("every merge must make a token of its own, from tokens that earlier merges made")
        keys = self.left << 32 | self.right
        self.rank_of_key = np.argsort(keys)
        self.keys = keys[self.rank_of_key]
        self.strings = {i: s for s, i in vocab.items()} | {i: s for s, i in self.special.items()}

    def decode(self, ids: bytes) -> str:
        """Token texts joined by spaces, special tokens included; unknown ids have no text."""
        strings = self.strings
        found = np.frombuffer(ids, "<u4").tolist()
        try:
            return " ".join([strings[i] for i in found])
        except KeyError:
            return " ".join([strings[i] for i in found if i in strings])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1 where the vocabulary doesn't merge it."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.rank_of_key[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words at once through the pair occurrence index."""
        raw = np.frombuffer("\n".join([*words, ""]).encode(), np.uint8)
        ends = np.flatnonzero(raw == ord("\n"))  # each word is followed by a place that keeps it apart
        symbol = self.first_ids[raw]
        symbol[ends - 1] = self.last_ids[raw[ends - 1]]
        symbol[ends] = -1
        after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)
        index: dict[int, list[np.ndarray]] = {}  # rank -> positions of that pair's left symbols
        active: list[int] = []

        def add(positions: np.ndarray, ranks: np.ndarray) -> None:
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            found = ranks[order]
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
            for rank, own in zip(found[first].tolist(), np.split(positions[order], first[1:]), strict=False):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(own)

        add(np.arange(len(symbol) - 1), self._ranks(symbol[:-1], symbol[1:]))
        while active:
            rank = heapq.heappop(active)
            at = np.sort(np.concatenate(index.pop(rank)))
            at = at[np.append(True, at[1:] != at[:-1])]
            at = at[symbol[at] == self.left[rank]]
            at = at[symbol[after[at]] == self.right[rank]]
            if self.left[rank] == self.right[rank] and len(at):  # of overlapping pairs every other one merges
                run = np.flatnonzero(np.append(True, after[at[:-1]] != at[1:]))
                at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.merged[rank], -2
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at][before[at] >= 0]
            left = left[symbol[left] >= 0]
            both = np.concatenate([left, at])
            add(both, self._ranks(symbol[both], symbol[after[both]]))
        kept = symbol >= 0
        return symbol[kept], np.cumsum(kept)[ends]


_LOADED: dict[str, WordBpe] = {}


def vocabulary(path: str) -> WordBpe:
    """The vocabulary at ``path``, read once per Python worker."""
    if path not in _LOADED:
        _LOADED[path] = WordBpe(path)
    return _LOADED[path]


def _with_columns(df: DataFrame, source: str, added: dict[str, T.DataType], values: Callable[[list], list[pa.Array]]) -> DataFrame:
    """Add columns that come from ``source`` alone; columns already named so are replaced."""
    kept = [f.name for f in df.schema.fields if f.name not in added]
    schema = T.StructType([*[df.schema[c] for c in kept], *[T.StructField(c, kind) for c, kind in added.items()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, source):
            found = values(batch.column(source).to_pylist())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *found], names=schema.names)

    return df.mapInArrow(run, schema)


def encode(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of every whole text as a binary column of little-endian 32-bit integers.

    ``decoded`` names a column for the text that the ids stand for, made in
    the same pass. ``tokenizer_file`` must be readable at the same path on
    every executor. NULL and empty texts have no ids (empty binary). Other
    columns stay; columns that already have the new names are replaced. An
    empty table stays empty.
    """

    def values(texts: list[str | None]) -> list[pa.Array]:
        bpe = vocabulary(tokenizer_file)
        found = bpe.encode(texts)
        return [pa.array(found, pa.binary()), *([pa.array(map(bpe.decode, found), pa.string())] if decoded else [])]

    return _with_columns(df, text, {ids: T.BinaryType()} | ({decoded: T.StringType()} if decoded else {}), values)


def decode(df: DataFrame, tokenizer_file: str, ids: str = "token_ids", decoded: str = "decoded_text") -> DataFrame:
    """Add the text that a binary column of token ids stands for; NULL ids give NULL."""

    def values(found: list[bytes | None]) -> list[pa.Array]:
        return [pa.array([None if x is None else vocabulary(tokenizer_file).decode(x) for x in found], pa.string())]

    return _with_columns(df, ids, {decoded: T.StringType()}, values)


def token_digests(encoded: DataFrame, ids: str = "token_ids", decoded: str = "decoded_text") -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of its decoded text."""
    return encoded.select(
        "doc_id",
        (F.length(ids) / 4).cast("long").alias("n_tokens"),
        F.sha2(F.col(ids), 256).alias("ids_sha256"),
        F.sha2(F.col(decoded).cast("binary"), 256).alias("decoded_sha256"),
    )
