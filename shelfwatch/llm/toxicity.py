"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits or signs that stand for letters become plain letters, and everything
else becomes a space. An Aho-Corasick automaton then finds all lexicon entries
in one pass. Entries are words and word stems; each matched word counts once,
with the largest weight that fits it, unless it lies inside an exception
phrase. The sum of weights is set against the text's length, and a logistic
curve turns that rate into a score.

Weights and curve are learned from labelled rows. No other column than the
text has any part in a score.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.corpus import TEXTS_PER_STEP, id_and_text, map_texts, read_corpus
from shelfwatch.sources.store import materialize

#: Labelled rows that a model is fitted on, at most; beyond that, an even sample by hash.
MAX_LABELLED = 20_000
#: Lengths of word stems that may become entries.
STEMS = range(4, 9)
#: A text is toxic from this score on.
THRESHOLD = 0.3
#: Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = (
    "trash can", "trash bag", "trash bin", "trash talk", "clown fish", "class clown", "rodeo clown", "pond scum",
    "soap scum", "sore loser", "pathetic fallacy", "stupid question", "idiot proof", "idiot light",
)

#: Cyrillic and Greek letters that look like Latin ones.
_LOOKALIKES = str.maketrans("аеорсухіјѕԁһкмтвнαοεικνρτυχ", "aeopcyxijsdhkmtbhaoeiknptux")
_STANDS_FOR = str.maketrans("013457@$!", "oieastasi")
_NOT_LETTERS = str.maketrans({chr(c): " " for c in range(128) if not chr(c).isalpha()})


def fold(text: str) -> str:
    """The text as the lexicon sees it, with a space at either end. A sign
    stands for a letter only inside a word: ``st!ng`` but not ``sting!``."""
    if not text.isascii():
        # Full-width, mathematical and decomposed letters become plain ones.
        text = unicodedata.normalize("NFKC", text).lower().translate(_LOOKALIKES)
    else:
        text = text.lower()
    words = text.split()
    for n, word in enumerate(words):
        if not word.isalpha():
            inner = word.strip(".,;:!?\"'()[]{}*_~-")
            if inner and not inner.isalpha() and any(c.isalpha() for c in inner):
                inner = inner.translate(_STANDS_FOR)
            words[n] = inner.translate(_NOT_LETTERS)
    return f" {' '.join(words)} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of entries: `` word `` is a whole word, `` stem`` begins one."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        if not len(found):
            found.add_word("\0", (1, 0.0))
        found.make_automaton()
        return found


def rate(text: str, automaton: ahocorasick.Automaton) -> float:
    """Weight of all matched words for each hundred words of the text."""
    folded = fold(text)
    words: dict[int, float] = {}
    harmless: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if weight:
            words[start] = max(weight, words.get(start, 0.0))
        else:
            harmless.append((start, end))
    total = sum(weight for start, weight in words.items() if not any(a <= start < b for a, b in harmless))
    return 100 * total / (folded.count(" ") + 20) if total else 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the curve from a text's rate to its score."""

    lexicon: Lexicon
    bias: float
    slope: float

    def score(self, rates: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + self.slope * scale(rates), -50, 50)))


def scale(rates: np.ndarray) -> np.ndarray:
    """Rates on a logarithmic scale from 0, on which one insult in a long text stands out too."""
    return np.log1p(np.asarray(rates) * 100)


def _entries(text: str) -> set[str]:
    words = set(fold(text).split())
    return {f" {word} " for word in words if len(word) > 2} | {f" {word[:n]}" for word in words for n in STEMS if len(word) > n}


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Entries that occur in clearly more toxic than clean texts, from a frame
    with id, text and toxic. The weight is the lower end of the log odds'
    confidence interval, so a few chance meetings make no entry; most texts
    with an entry must be toxic. Every entry that passes is kept; the bound on
    labelled rows is the only bound on their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic].update(_entries(text))
        for toxic, found in counts.items():
            names, numbers = list(found), list(found.values())
            for at in range(0, len(names), 50_000):
                part = slice(at, at + 50_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[part], pa.string()), pa.array([toxic] * len(names[part]), pa.int32()), pa.array(numbers[part], pa.int64())],
                    ["entry", "toxic", "n"])

    sizes = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Lexicon({})
    counts = labelled.select("text", "toxic").mapInArrow(run, "entry string, toxic int, n long")
    bad, good = (F.coalesce(F.sum(F.when(F.col("toxic") == label, F.col("n"))), F.lit(0)) + 0.5 for label in (1, 0))
    odds = F.log(F.col("bad") / (sizes[1] + 1)) - F.log(F.col("good") / (sizes[0] + 1))
    weight = odds - 2.5 * F.sqrt(1 / F.col("bad") + 1 / F.col("good"))
    found = (counts.groupBy("entry").agg(bad.alias("bad"), good.alias("good")).select("entry", "bad", "good", weight.alias("weight"))
             .where("weight > 0.7 and bad > 2 * good").orderBy(F.desc("weight"), "entry").collect())
    return Lexicon(most_specific({row["entry"]: (row["weight"], row["bad"]) for row in found}))


def most_specific(found: dict[str, tuple[float, float]]) -> dict[str, float]:
    """Weights of the entries to keep, from weights and toxic texts by entry.
    A stem goes if one longer entry has nearly all of its texts (so `` path``
    yields to `` pathetic ``); an entry goes if a stem of it that stays weighs
    as much."""
    stems = {entry: [entry[: n + 1] for n in STEMS if n + 1 < len(entry) and entry[: n + 1] in found] for entry in found}
    yields = {stem for entry, own in stems.items() for stem in own if found[entry][1] >= 0.9 * found[stem][1]}
    return {entry: weight for entry, (weight, _) in found.items() if entry not in yields
            and not any(stem not in yields and found[stem][0] >= weight for stem in stems[entry])}


def learn_curve(counts: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Logistic regression on (scaled rate, rows, toxic rows), with a weak pull
    towards zero; the slope is never negative."""
    x, n, toxic = (np.array(column, dtype=float) for column in zip(*counts))
    bias, slope = 0.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-(bias + slope * x)))
        gradient = np.array([np.sum(toxic - n * p), np.sum((toxic - n * p) * x)]) - 0.01 * np.array([bias, slope])
        w = n * p * (1 - p)
        hessian = np.array([[w.sum(), (w * x).sum()], [(w * x).sum(), (w * x * x).sum()]]) + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        bias, slope = bias + step[0], slope + step[1]
        if np.abs(step).max() < 1e-6:
            break
    return float(bias), max(0.0, float(slope))


def without_followers(labelled: DataFrame, lexicon: Lexicon) -> Lexicon:
    """The lexicon without entries that merely keep company with stronger ones,
    as every word does in copies of one toxic text: an entry stays if in some
    toxic text no match weighs much more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, leading = lexicon.automaton(), set()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                folded = fold(text)
                found = [(weight, folded[end - length + 1: end + 1]) for end, (length, weight) in automaton.iter(folded) if weight]
                leading.update(entry for weight, entry in found if weight >= 0.75 * max(found)[0])
        yield pa.RecordBatch.from_arrays([pa.array(sorted(leading), pa.string())], ["entry"])

    rows = labelled.where("toxic = 1").select("text").mapInArrow(run, "entry string").distinct().collect()
    return Lexicon({row["entry"]: lexicon.weights[row["entry"]] for row in rows}, lexicon.exceptions)


def rates(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, rate) of every row; the rate of a null or empty text is 0."""
    built: list[ahocorasick.Automaton] = []

    def step(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        if not built:
            built.append(lexicon.automaton())
        return pa.RecordBatch.from_arrays([ids, pa.array([rate(text, built[0]) for text in texts])], ["id", "rate"])

    return map_texts(id_and_text(docs, id_col, text_col), step, "id long, rate double")


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> ToxicityModel:
    """Learn a model from labels (id, 0 or 1) of some of the documents.

    Rows without a label or with another value have no part. More than
    ``MAX_LABELLED`` labelled rows are sampled evenly by a hash of their id.
    Without labels of both kinds every text scores the same low value."""
    known = labels.select(labels[id_col].cast("long").alias("id"), labels[label_col].cast("int").alias("toxic")).where("toxic in (0, 1)")
    total = known.count()
    if total > MAX_LABELLED:
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * MAX_LABELLED // total)
    labelled = materialize(id_and_text(docs, id_col, text_col).join(known, "id").repartition(
        max(1, -(-min(total, MAX_LABELLED) // (4 * TEXTS_PER_STEP)))))
    lexicon = without_followers(labelled, learn_lexicon(labelled))
    if not lexicon.weights:
        return ToxicityModel(lexicon, math.log(0.01), 0.0)
    scaled = F.round(F.log1p(F.col("rate") * 100), 2)
    counts = (rates(labelled, lexicon, "id").join(known, "id").groupBy(scaled.alias("x"))
              .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect())
    return ToxicityModel(lexicon, *learn_curve([(row["x"], row["n"], row["toxic"]) for row in counts]))


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row of ``docs``, by the text alone."""
    x = F.log1p(F.col("rate") * 100)
    score = 1 / (1 + F.exp(-(F.lit(model.bias) + F.lit(model.slope) * x)))
    return rates(docs, model.lexicon, id_col, text_col).select("id", score.alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and prediction, learned from the labels
    of the documents that are not held out."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels")
    model = fit(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = score_documents(docs, model)
    return scored.select(F.col("id").alias("doc_id"), is_held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
