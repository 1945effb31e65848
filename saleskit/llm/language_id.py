"""Language identification with bit-sliced Bloom filters over letter n-grams.

Each slot of the filter holds one bit per language, so one lookup returns all
languages that contain an n-gram. A text's hits are counted per language,
corrected for the filter's false positives, and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleskit.llm.common import small_batches

#: Result for texts that are NULL or hold no letter.
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
#: ASCII letters in lower case; other bytes of UTF-8 letters stay; all else is a space.
FOLDED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
SLOT_BITS = 20
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def four_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """4-byte n-grams of all texts as integers, and the number of them before and after each text.

    Every text is set between spaces, so beginnings and ends of words show.
    """
    folded = [b"  " + (t or "").encode().translate(FOLDED) + b"  " for t in texts]
    ends = np.cumsum([0, *map(len, folded)])
    raw = np.frombuffer(b"".join([*folded, b"   "]), np.uint8).astype(np.uint32)
    grams = raw[:-3] | raw[1:-2] << np.uint32(8) | raw[2:-1] << np.uint32(16) | raw[3:] << np.uint32(24)
    return grams, ends


def slots(grams: np.ndarray) -> list[np.ndarray]:
    """Places of each n-gram in the filter, one array per hash function."""
    return [(grams * np.uint32(m) ^ grams >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(32 - SLOT_BITS) for m in HASHES]


@dataclass
class LanguageFilters:
    """Languages in order, the sliced filter (slot x 8 languages a byte) and each language's false-positive rate."""

    languages: list[str]
    filters: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(grams)
        filters = np.zeros((-(-len(languages) // 8), 1 << SLOT_BITS), np.uint8)
        for i, language in enumerate(languages):
            for at in slots(grams[language].astype(np.uint32)):
                filters[i // 8, at] |= np.uint8(1 << i % 8)
        filled = [((filters[i // 8] >> np.uint8(i % 8)) & np.uint8(1)).mean() for i in range(len(languages))]
        return cls(languages, filters, np.array(filled) ** len(HASHES))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: the share of its n-grams that the language knows."""
        grams, ends = four_grams(texts)
        blank = grams == 0x20202020
        total = np.maximum(np.diff(ends) - np.add.reduceat(blank, ends[:-1], dtype=np.int64), 1)
        known = np.zeros((len(self.languages), len(texts)))
        places = slots(grams)
        for k, sliced in enumerate(self.filters):
            mask = sliced[places[0]] & sliced[places[1]] & sliced[places[2]]
            mask[blank] = 0
            for i in range(8 * k, min(8 * k + 8, len(self.languages))):
                hits = np.add.reduceat(mask >> np.uint8(i % 8) & np.uint8(1), ends[:-1], dtype=np.int64)
                known[i] = np.clip((hits / total - self.false_positives[i]) / (1 - self.false_positives[i]), 0, 1)
        found = np.array([bool(t and LETTER.search(t)) for t in texts])
        best = known.argmax(axis=0)
        return [self.languages[i] if f else UNDETERMINED for i, f in zip(best.tolist(), found, strict=True)], np.where(found, known.max(axis=0), 0.0)


def learn_languages(labelled: DataFrame, documents: int = 3000, grams: int = 3000) -> LanguageFilters | None:
    """Learn each language's most frequent n-grams from (doc_id, text, lang).

    At most about ``documents`` rows a language are read, chosen by a hash of
    their doc_id; the counting runs on the executors and the filters take
    ``grams`` n-grams a language, so the model's size is fixed. Rows without
    text or language teach nothing. Returns None if no row is left.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    counts = rows.groupBy("lang").count().withColumn("share", F.lit(float(documents)) / F.col("count"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.join(F.broadcast(counts), "lang").where(place < F.col("share")).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts, languages = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist())
            for language in set(languages.tolist()):
                found, n = np.unique(four_grams([texts[i] for i in np.flatnonzero(languages == language)])[0], return_counts=True)
                names = pa.array([language] * len(found), pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(found.astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    most = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    summed = sample.mapInArrow(run, "lang string, gram long, n long").where(F.col("gram") != 0x20202020).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = summed.withColumn("place", F.row_number().over(most)).where(F.col("place") <= grams).select("lang", "gram").toPandas()
    return LanguageFilters.of({lang: own.to_numpy() for lang, own in top.groupby("lang")["gram"]}) if len(top) else None


def identify_languages(df: DataFrame, model: LanguageFilters | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole text.

    Texts that are NULL or hold no letter get ``und`` and score 0, as does
    every text if there is no model. Columns that already have these names
    are replaced; all others stay.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)  # a few MB, whatever the tables' size
    kept = [f for f in df.schema.fields if f.name not in ("lang_pred", "score")]
    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = batch.column("text").to_pylist()
            languages, score = sent.value.predict(texts) if sent.value else ([UNDETERMINED] * len(texts), np.zeros(len(texts)))
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], pa.array(languages, pa.string()), pa.array(score)], names=schema.names)

    return df.mapInArrow(run, schema)


def with_letters(df: DataFrame) -> DataFrame:
    """Rows whose text holds a letter of any script."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield batch.filter(pa.array([bool(t and LETTER.search(t)) for t in batch.column("text").to_pylist()], pa.bool_()))

    return df.mapInArrow(run, df.schema)
