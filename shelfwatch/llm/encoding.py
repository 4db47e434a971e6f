"""Byte-pair encoding of whole texts with each distinct word encoded once.

The byte-level pattern never joins a character with a following space, so a
text may be cut before every space that does not itself follow white space,
and each cut piece encodes to the same ids alone as inside the text. Words
repeat, so a worker looks most of them up in a table instead of running the
tokenizer on them again. The result equals one ``encode`` call per text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import repeat

import numpy as np
from tokenizers import Tokenizer

#: White space before a space: here a text may not be cut at every space.
_SPACE_RUN = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")

#: The word table keeps the first so many words it meets, which are mostly the
#: frequent ones, if they have at most so many characters. Others are encoded
#: again in each step. This bounds a worker's memory, not the result.
MAX_WORDS, MAX_CHARS = 400_000, 60

# Spark already runs one worker per core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


class TextEncoder:
    """Encodes lists of texts to one flat array of ids."""

    def __init__(self, path: str, offsets: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        # The strings of special tokens in a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.offsets = offsets
        # Word -> its number. A word stands for itself with the space before
        # it; the first piece of a text, which has none, is a 1-tuple.
        self.words: dict[str | tuple[str], int] = {}
        self.ids, self.starts = array("I"), array("i")
        self.first, self.chars = array("q", [0]), array("i")

    def _pieces(self, text: str) -> list:
        if not text:
            return []
        if _SPACE_RUN.search(text) is None:
            pieces: list = text.split(" ")
            if pieces[0] == "":
                return pieces[1:]
        else:
            cut = _CUT.split(text)
            pieces = [cut[0], *[piece[1:] for piece in cut[1:]]]
        pieces[0] = (pieces[0],)
        return pieces

    def _add(self, words: list) -> None:
        """Encode words and put them at the end of the table."""
        texts = [word[0] if isinstance(word, tuple) else " " + word for word in words]
        run = self.tokenizer.encode_batch if self.offsets else self.tokenizer.encode_batch_fast
        for text, encoded in zip(texts, run(texts, add_special_tokens=False)):
            self.ids.extend(encoded.ids)
            if self.offsets:
                self.starts.extend([start for start, _ in encoded.offsets])
                self.chars.append(len(text))
            self.first.append(len(self.ids))

    def _look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words, and how many each text has. What was added
        beyond the words to keep goes at the next call."""
        kept = len(self.words)
        del self.ids[self.first[kept]:], self.starts[self.first[kept] if self.offsets else 0:]
        del self.first[kept + 1:], self.chars[kept:]
        pieces, counts = [], []
        for text in texts:
            found = self._pieces(text)
            pieces += found
            counts.append(len(found))
        codes = np.fromiter(map(self.words.get, pieces, repeat(-1)), dtype=np.int64, count=len(pieces))
        missing = np.flatnonzero(codes < 0)
        if len(missing):
            at = [pieces[i] for i in missing]
            new = sorted(dict.fromkeys(at), key=lambda word: len(word[0] if isinstance(word, tuple) else word) > MAX_CHARS)
            self._add(new)
            numbers = {word: kept + i for i, word in enumerate(new)}
            codes[missing] = [numbers[word] for word in at]
            for word in new[: MAX_WORDS - kept]:
                if len(word[0] if isinstance(word, tuple) else word) > MAX_CHARS:
                    break
                self.words[word] = numbers[word]
        return codes, np.array(counts, dtype=np.int64)

    def _gather(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each id of the pieces lies in the table, and each piece's number of ids."""
        first = np.frombuffer(self.first, dtype=np.int64)
        sizes = first[codes + 1] - first[codes]
        before = np.cumsum(sizes) - sizes
        at = np.repeat(first[codes] - before, sizes) + np.arange(sizes.sum())
        return at, sizes, before

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the bounds of each text's ids."""
        codes, counts = self._look_up(texts)
        if not len(codes):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        at, sizes, _ = self._gather(codes)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
        return np.frombuffer(self.ids, dtype=np.uint32)[at], bounds

    def token_starts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The position in its text of each token's first character, and the
        bounds of each text's tokens. Needs an encoder with ``offsets``."""
        codes, counts = self._look_up(texts)
        if not len(codes):
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        at, sizes, _ = self._gather(codes)
        chars = np.frombuffer(self.chars, dtype=np.int32)[codes].astype(np.int64)
        piece_starts = np.cumsum(chars) - chars
        text_of_piece = np.repeat(np.arange(len(texts)), counts)
        text_chars = np.array([len(text) for text in texts], dtype=np.int64)
        piece_starts -= (np.cumsum(text_chars) - text_chars)[text_of_piece]
        starts = np.repeat(piece_starts, sizes) + np.frombuffer(self.starts, dtype=np.int32)[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return starts, ends[np.concatenate([[0], np.cumsum(counts)])]


@lru_cache(maxsize=1)
def encoder(path: str, offsets: bool = False) -> TextEncoder:
    """The encoder of this worker process, kept from task to task."""
    return TextEncoder(path, offsets)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text's own, and their new bounds."""
    return np.insert(ids, bounds[1:], end_id).astype(np.uint32), bounds + np.arange(len(bounds))
