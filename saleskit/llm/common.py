"""Helpers that the corpus operators share: batches of texts, words, stored tables and files."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleskit.sources.sinks import work_folder


def ascii_lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with only A-Z put in lower case; NULL has none."""
    return text.encode().lower().split() if text else []


def small_batches(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one hold ``most_bytes`` or one row; no row is left out."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Later steps then read files instead of computing ``df`` again, also after
    an executor is lost.
    """
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def crc32_bucket(column: str | Column, buckets: int) -> Column:
    """Remainder of the CRC-32 of a value's text, to split rows the same way on every run."""
    return F.crc32(F.col(column).cast("string") if isinstance(column, str) else column.cast("string")) % buckets


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder or file named by a URI or an absolute path."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return pafs.LocalFileSystem(), unquote(parts.path) if parts.scheme else uri
    return pafs.FileSystem.from_uri(uri)


def write_whole(uri: str, chunks: Iterable[bytes], attempt: int) -> int:
    """Write one file so that it appears whole or not at all; return its size.

    A task that is run again writes the same content under the same final
    name, so a repeated or speculative attempt changes nothing.
    """
    fs, path = open_store(uri)
    fs.create_dir(os.path.dirname(path), recursive=True)
    part, size = f"{path}.attempt-{attempt}", 0
    with fs.open_output_stream(part) as out:
        for chunk in chunks:
            out.write(chunk)
            size += len(chunk)
    fs.move(part, path)
    return size
