"""Periodic runs of words: stretches that repeat the same words three times or more.

Generated or scraped text often loops: a sentence, a menu or a table row comes
again and again. ``find_runs`` finds every such stretch with its smallest
period, and the text without the repetitions.

Method: block convolution. At scale B (8, 16, 32, ...) the words are cut into
blocks of B. A run of three periods, with a period from B to 2B, always holds a
whole block together with its copy one period later. One number theoretic
transform of a block and of the window that follows it gives, for each distance,
the sum of the squared differences of their word numbers; where it is zero, the
block occurs again. These distances are extended word by word to whole runs. A
block with a word that doesn't recur within the window has no copy there and is
left out before the transform; in ordinary prose that leaves few blocks.

Sums are taken modulo a prime: a true copy always gives zero, and the extension,
which compares the words themselves, rejects anything else.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.corpus import id_and_text, map_texts

#: A run has at least so many words and so many periods.
MIN_WORDS, MIN_PERIODS = 24, 3

#: 15 * 2**27 + 1, a prime with roots of unity for transforms of up to 2**27 words, and a generator.
PRIME, GENERATOR = 2013265921, 31

#: Words of the smallest block; its window also covers all shorter periods.
FIRST_BLOCK = 8

#: Characters of text and elements of a transform that a task holds at once.
#: A longer text is taken alone, and whole.
STEP_CHARS, STEP_ELEMENTS = 4_000_000, 1 << 20

RUNS = "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


@cache
def _twiddles(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of the root of unity of order 2 * half."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    step = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.int64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * pow(step, len(powers), PRIME) % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """The number theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low - high + PRIME) * _twiddles(half, False) % PRIME], axis=2)
        half //= 2
    return rows.reshape(count, size)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows whose ``transform`` is given."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _twiddles(half, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low - high + PRIME) % PRIME], axis=2)
        half *= 2
    return rows.reshape(count, size) * pow(size, -1, PRIME) % PRIME


def _copies(words: np.ndarray, squares: np.ndarray, starts: np.ndarray, block: int, first: int, count: int) -> tuple:
    """(start, distance) of the blocks whose words come again ``first`` to ``first + count - 1`` words later."""
    size = 1 << (block + count - 2).bit_length()
    found = []
    for at in range(0, len(starts), max(1, STEP_ELEMENTS // size)):
        begin = starts[at: at + max(1, STEP_ELEMENTS // size), None]
        blocks, windows = np.zeros((2, len(begin), size), np.int64)
        # A block in reverse makes the product a sum over equal distances.
        blocks[:, -np.arange(block) % size] = words[begin + np.arange(block)]
        windows[:, : block + count - 1] = words[begin + first + np.arange(block + count - 1)]
        products = inverse_transform(transform(blocks) * transform(windows) % PRIME)[:, :count]
        later = begin + first + np.arange(count)
        differences = squares[begin + block] - squares[begin] + squares[later + block] - squares[later] - 2 * products
        row, distance = np.nonzero(differences % PRIME == 0)
        found.append((begin[row, 0], distance + first))
    return tuple(np.concatenate(part) for part in zip(*found))


def _extend(words: np.ndarray, start: int, distance: int) -> tuple[int, int]:
    """The longest stretch around ``start`` in which words ``distance`` apart are the same."""
    end, step = start, 64
    while True:
        later = words[end + distance: end + distance + step]
        differ = np.flatnonzero(words[end: end + len(later)] != later)
        if len(differ):
            end += int(differ[0])
            break
        end, step = end + step, step * 2
    step = 64
    while True:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + distance: start + distance])
        if len(differ):
            return low + int(differ[-1]) + 1, end + distance
        start, step = low, step * 2


def periodic_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in an array of word numbers.

    ``words`` may hold many texts. A number that occurs nowhere else stands
    before, between and after them; ``longest`` is the words of the longest.
    """
    if min_periods < 3 or min_words < 3 * FIRST_BLOCK - 2:
        raise ValueError("blocks find runs of at least 3 periods and 22 words")
    size = len(words)
    last = FIRST_BLOCK
    while last * 2 * min_periods <= longest:
        last *= 2
    words = np.concatenate([words, np.zeros(4 * last, np.int64)])
    squares = np.concatenate([[0], np.cumsum(words * words % PRIME)])
    order = np.argsort(words[:size], kind="stable")
    gaps = np.full(-(-size // last) * last, len(words), np.int64)
    same = words[order[1:]] == words[order[:-1]]
    gaps[order[:-1][same]] = (order[1:] - order[:-1])[same]

    runs: list[tuple[int, int, int]] = []
    spans: set[tuple[int, int]] = set()
    # How far the known runs reach that start at or before a word.
    reach = np.zeros(size, np.int64)
    block, gaps = FIRST_BLOCK, gaps.reshape(-1, FIRST_BLOCK).max(axis=1)
    while block <= last:
        starts = np.flatnonzero(gaps < 2 * block) * block
        if len(starts):
            first = 1 if block == FIRST_BLOCK else block
            begins, distances = _copies(words, squares, starts, block, first, 2 * block - first)
            # Inside a run of a shorter period, a copy belongs to that run.
            new = begins + block + distances > np.maximum.accumulate(reach)[begins]
            order = np.lexsort((begins[new], distances[new]))
            known, period, end = len(runs), 0, 0
            for begin, distance in zip(begins[new][order].tolist(), distances[new][order].tolist()):
                if distance == period and begin + block + distance <= end:
                    continue
                period = distance
                start, end = _extend(words, begin, period)
                # A stretch that also has a shorter period is that period's run, found before.
                if end - start >= max(min_words, min_periods * period) and (start, end) not in spans:
                    spans.add((start, end))
                    runs.append((start, end - start, period))
            for start, length, _ in runs[known:]:
                reach[start] = max(reach[start], start + length)
        if block < last:
            gaps = np.maximum(gaps[0::2], gaps[1::2])
        block *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _steps(texts: list[str]) -> list[list[str]]:
    """The texts in groups of at most ``STEP_CHARS`` characters, or of one text."""
    groups, held = [[]], 0
    for text in texts:
        if groups[-1] and held + len(text) > STEP_CHARS:
            groups.append([])
            held = 0
        groups[-1].append(text)
        held += len(text)
    return groups


def _text_runs(texts: list[str]) -> list[tuple[int, list[tuple[int, int, int]], bytes]]:
    """Each text's number of words, runs, and words without repetitions."""
    split = [text.encode().split() for text in texts]  # bytes split at ASCII white space only
    numbers: dict[bytes, int] = {}
    border = 1 + sum(map(len, split))  # above every word's number
    parts = [np.array([border])]
    for n, text in enumerate(split, border + 1):
        parts += [np.array([numbers.setdefault(word, len(numbers) + 1) for word in text], np.int64), np.array([n])]
    firsts = np.cumsum([1, *(len(text) + 1 for text in split)])
    found: list[list] = [[] for _ in texts]
    for start, length, period in periodic_runs(np.concatenate(parts), max(map(len, split), default=0)):
        text = int(np.searchsorted(firsts, start, side="right")) - 1
        found[text].append((start - int(firsts[text]), length, period))
    out = []
    for text, runs in zip(split, found):
        count = len(text)
        if runs:
            dropped = np.zeros(count, bool)
            for start, length, period in runs:
                dropped[start + period: start + length] = True
            text = [text[at] for at in np.flatnonzero(~dropped).tolist()]
        out.append((count, runs, b" ".join(text)))
    return out


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, runs, collapsed) for every row.

    Words are separated by ASCII white space and numbered from 0. ``runs`` holds
    (start, length, period) by start, then period. A run has the smallest period
    that fits it, at least 24 words and three periods, and no neighbouring word
    continues it. ``collapsed`` is the text's words, joined by one space, without
    those that any run contains after its first period.

    Null, empty and blank texts have no words and no runs. Every row gives one
    row, also where ids are null or repeated; other columns are not looked at.
    """

    def step(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        found = [row for group in _steps(texts) for row in _text_runs(group)]
        ends = np.cumsum([0, *(len(runs) for _, runs, _ in found)])
        flat = np.array([run for _, runs, _ in found for run in runs], np.int64).reshape(-1, 3)
        fields = pa.StructArray.from_arrays([pa.array(flat[:, n]) for n in range(3)], ["start", "length", "period"])
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([count for count, _, _ in found], pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields),
             pa.array([text for _, _, text in found], pa.binary()).cast(pa.string())],
            ["id", "n_words", "runs", "collapsed"])

    return map_texts(id_and_text(docs, id_col, text_col), step, RUNS)


def strongest_runs(found: DataFrame) -> DataFrame:
    """The rows of ``find_runs`` in narrow form, to compare texts or two states of a corpus.

    (id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256): how many runs a text has; the one with the most periods,
    of equals the first and then the shortest period, with a thousand times its
    length over its period, rounded down (all null without runs); and digests of
    the list of runs, one line ``start,length,period`` each, and of the collapsed text.
    """
    strongest = F.array_max(F.transform("runs", lambda run: F.struct(
        (run["length"] / run["period"]).alias("exponent"), (-run["start"]).alias("start"), (-run["period"]).alias("period"),
        run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat(
        run["start"].cast("string"), F.lit(","), run["length"].cast("string"), F.lit(","), run["period"].cast("string"), F.lit("\n")))
    narrow = found.select(
        "id", F.size("runs").cast("long").alias("n_runs"), strongest.alias("top"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return narrow.select(
        "id", "n_runs", (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
        F.expr("top.length * 1000 div -top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
