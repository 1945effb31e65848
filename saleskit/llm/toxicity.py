"""Toxicity scores from a learned, weighted lexicon matched by Aho-Corasick.

Texts are folded first, so that look-alike letters and digits written for
letters don't hide a term. Terms are words or beginnings of words that occur
in toxic texts in many contexts and hardly in others. Phrases in which a term
is harmless are exceptions that take its weight back.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleskit.llm.common import small_batches, stored

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = str.maketrans("авгԁеԛһіјкӏмпорѕтυνхуαειορτω", "abrdeqhijklmnopstuvxyaeioptw")
LOOK_ALIKE = regex.compile("[" + "".join(map(chr, LOOK_ALIKES)) + "]")
#: Digits and signs written for letters; all other ASCII that is no letter ends a word.
DIGITS = dict(zip(b"013457@$", b"oieastas", strict=True))
FOLDED = bytes(b if b >= 128 or chr(b).isalpha() else DIGITS.get(b, 32) for b in range(256))


def fold(text: str | None) -> str:
    """Lower-case words between single or more spaces, with look-alikes and digits put back to letters."""
    text = (text or "").lower()
    if not text.isascii() and LOOK_ALIKE.search(text):
        # a word wholly in another script is that script's word, not a disguise
        text = regex.sub(r"\w+", lambda m: m[0].translate(LOOK_ALIKES) if regex.search("[a-z0-9]", m[0]) else m[0], text)
    return f" {text.encode().translate(FOLDED).decode()} "


def patterns(word: str, shortest: int = 5, longest: int = 10) -> list[str]:
    """Candidate terms of a word: its beginnings, and the whole word between spaces."""
    return [f" {word} ", *(f" {word[:n]}" for n in range(shortest, min(len(word), longest) + 1))]


@dataclass
class Lexicon:
    """Weights by term, exception phrases by term, and the three coefficients of the score."""

    terms: dict[str, float]
    exceptions: dict[str, set[str]] = field(default_factory=dict)
    line: tuple[float, float, float] = (1.0, -0.5, 0.0)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    def hits(self, folded: str) -> list[tuple[str, str, str]]:
        """(term, word before with the term's word, the term's word with the word after) of every match."""
        if "automaton" not in self.__dict__:
            self.automaton = ahocorasick.Automaton()
            for term in self.terms:
                self.automaton.add_word(term, term)
            self.automaton.make_automaton()
        found = []
        for end, term in self.automaton.iter(folded) if self.terms else ():
            start = end - len(term) + 2
            stop = folded.index(" ", start)
            word, before, after = folded[start:stop], folded[max(0, start - 40) : start].split(), folded[stop : stop + 40].split()
            found.append((term, f"{before[-1] if before else ''} {word}", f"{word} {after[0] if after else ''}"))
        return found

    def weigh(self, text: str | None) -> tuple[float, int]:
        """Weight of all terms outside exception phrases, and the number of folded characters."""
        folded, none = fold(text), set()
        found = [t for t, a, b in self.hits(folded) if not {a, b} & self.exceptions.get(t, none)]
        return sum(map(self.terms.__getitem__, found)), len(folded)

    def score(self, weight: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Probability of toxicity: the weight, normalised by length, on a logistic curve."""
        return 1 / (1 + np.exp(-np.clip(measures(weight, length) @ np.array(self.line), -30, 30)))


def measures(weight: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether and how much weight there is, set against the length of the text, and a constant."""
    return np.stack([np.log1p(weight), np.log1p(weight / np.sqrt(length / 100 + 1)), np.ones(len(weight))], axis=1)


def learn_lexicon(labelled: DataFrame, documents: int = 20_000, contexts: int = 8, odds: float = 20.0, most_terms: int = 20_000) -> Lexicon:
    """Learn terms, exceptions and the score's coefficients from (doc_id, text, toxic).

    About ``documents`` rows at most are used, chosen by a hash of doc_id. A
    term must stand in ``contexts`` different pairs of neighbouring words in
    toxic texts, so that copies of one text don't make its words terms, and
    be ``odds`` times as frequent there as in the other texts. Counting runs
    on the executors; at most ``most_terms`` terms reach the driver. Without
    labelled rows the lexicon is empty.
    """
    rows = labelled.where("toxic IS NOT NULL").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    total = max(rows.count(), 1)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = stored(rows.where(place < documents / total).drop("doc_id"), "labelled-sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = set()
            for text in batch.column("text").to_pylist():
                words = ["", *fold(text).split(), ""]
                for before, word, after in zip(words, words[1:], words[2:], strict=False):
                    found.update((p, f"{before} {after}") for p in patterns(word))
            terms, around = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(around, pa.string())], names=["term", "context"])

    toxic = sample.where("toxic = 1").mapInArrow(candidates, "term string, context string")
    seen = toxic.select("term", F.xxhash64("context").alias("context")).distinct().groupBy("term").count().where(F.col("count") >= contexts)
    terms = {r.term: r["count"] for r in seen.orderBy(F.desc("count"), "term").limit(50 * most_terms).toLocalIterator()}
    draft = sample.sparkSession.sparkContext.broadcast(Lexicon(dict.fromkeys(terms, 1.0)))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            counts: Counter = Counter()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                counts.update({(t, label) for t, _, _ in draft.value.hits(fold(text))})
            keys = [(t, label, n) for (t, label), n in counts.items()]
            yield pa.RecordBatch.from_pylist([{"term": t, "toxic": x, "n": n} for t, x, n in keys], schema=pa.schema([("term", "string"), ("toxic", "int32"), ("n", "int64")]))

    counted = sample.mapInArrow(matched, "term string, toxic int, n long").groupBy("term").agg(
        F.coalesce(F.sum(F.when(F.col("toxic") == 1, F.col("n"))), F.lit(0)).alias("toxic"), F.coalesce(F.sum(F.when(F.col("toxic") != 1, F.col("n"))), F.lit(0)).alias("other")
    )
    bad, other = sizes.get(1, 0), sum(n for label, n in sizes.items() if label != 1)
    weights = {r.term: math.log((r.toxic + 0.5) / (bad + 1) * (other + 1) / (r.other + 0.5)) for r in counted.collect()}
    kept: dict[str, float] = {}
    for term in sorted((t for t, w in weights.items() if w >= math.log(odds)), key=len):
        if not any(term[:n] in kept for n in range(2, len(term))):  # the shorter beginning covers it
            kept[term] = weights[term]
    kept = dict(sorted(kept.items(), key=lambda x: (-x[1], x[0]))[:most_terms])
    return _with_line(_with_exceptions(Lexicon(kept), sample), sample)


def _with_exceptions(lexicon: Lexicon, sample: DataFrame, least: int = 3) -> Lexicon:
    """Add phrases of two words in which a term occurs in other texts, ``least`` times as often as in toxic ones."""
    sent = sample.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                rows += [(t, p, label) for t, a, b in sent.value.hits(fold(text)) for p in (a, b)]
            yield pa.RecordBatch.from_pylist([dict(zip(("term", "phrase", "toxic"), r, strict=True)) for r in rows], schema=pa.schema([("term", "string"), ("phrase", "string"), ("toxic", "int32")]))

    counts = sample.mapInArrow(run, "term string, phrase string, toxic int").groupBy("term", "phrase").agg(
        F.count_if(F.expr("toxic = 1")).alias("bad"), F.count_if(F.expr("toxic != 1")).alias("good")
    )
    for r in counts.where(F.col("good") >= least * (F.col("bad") + 1)).collect():
        lexicon.exceptions.setdefault(r.term, set()).add(r.phrase)
    return lexicon


def _with_line(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """Fit the score's coefficients by logistic regression over the sample's weights and lengths."""
    rows = weigh(sample.withColumn("doc_id", F.col("toxic").cast("long")), lexicon).toPandas()
    if len(rows) and rows["doc_id"].nunique() == 2:
        x, y, line = measures(rows["weight"].to_numpy(), rows["length"].to_numpy()), rows["doc_id"].to_numpy(), np.zeros(3)
        for _ in range(30):  # Newton's method with a small penalty
            p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
            line += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * line)
        lexicon.line = tuple(line.tolist())
    return lexicon


def weigh(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, weight, length, score) of every row over its whole text; NULL counts as empty."""
    sent = df.sparkSession.sparkContext.broadcast(lexicon)  # its size is bounded by most_terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            weight, length = np.array([sent.value.weigh(t) for t in batch.column("text").to_pylist()], float).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (weight, length, sent.value.score(weight, length)))], names=["doc_id", "weight", "length", "score"])

    return df.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, weight double, length double, score double"
    )
