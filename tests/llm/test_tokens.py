"""Encoding, token files, packing and section counts against plain encoding."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwatch.llm import packing, token_counts, token_files
from shelfwatch.llm.corpus import tokenizer_file
from shelfwatch.llm.encoding import TextEncoder
from tests.llm.odd_rows import TEXTS, documents, no_documents


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


def test_word_by_word_encoding_equals_whole_texts(plain):
    pick = random.Random(5)
    parts = ["a", "the", " ", "  ", "\n", "\t", " \n", "\n ", "é", " ", "\x1c", "<|endoftext|>", "'s", "12", "!", "　", "漢", "🙂", "\r\n"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(25))) for _ in range(3000)]
    encoder = TextEncoder(tokenizer_file(), offsets=True)
    ids, bounds = encoder.encode(texts)
    starts, _ = encoder.token_starts(texts)
    for n, text in enumerate(texts):
        own, expected = slice(bounds[n], bounds[n + 1]), plain(text)
        assert ids[own].tolist() == expected.ids, repr(text)
        assert starts[own].tolist() == [start for start, _ in expected.offsets], repr(text)


def test_token_files_round_trip(spark, scratch, plain):
    index = token_files.write_token_files(documents(spark).repartition(3), scratch)
    found = sorted(token_files.read_token_files(index, scratch).collect())
    start = 0
    for n, row in enumerate(found):
        ids = [*plain(TEXTS[n]).ids, token_files.END_ID]
        assert (row.doc_id, row.start, row.n_tokens) == (n, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert len(found) == len(TEXTS)


def test_token_files_of_no_documents(spark, scratch):
    index = token_files.write_token_files(no_documents(spark), scratch)
    assert token_files.read_token_files(index, scratch).count() == 0


def test_differencing_levels_windows():
    pick = random.Random(1)
    sizes = [pick.randrange(1, 200) for _ in range(300)]
    windows = packing.fill_windows(sizes, 1024)
    assert sorted(item for items in windows for item in items) == list(range(300))
    sums = [sum(sizes[item] for item in items) for items in windows]
    assert max(sums) <= 1024 and max(sums) - min(sums) <= 3
    assert packing.fill_windows([], 10) == []
    assert len(packing.fill_windows([6, 6, 6], 10)) == 3  # two would hold the sum, but not the items


def test_packing_keeps_every_token_once(spark, plain):
    pieces = packing.pack_documents(documents(spark)).collect()
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece.doc_id].append((piece.start, np.frombuffer(piece.ids, "<u4").tolist()))
        by_window[piece.sequence_id].append((piece.offset, piece.length))
    for n, text in enumerate(TEXTS):
        assert [i for _, ids in sorted(by_doc[n]) for i in ids] == [*plain(text).ids, packing.END_ID]
    for parts in by_window.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= packing.WINDOW
    assert packing.pack_documents(no_documents(spark)).count() == 0


def test_section_counts_add_up_to_the_whole(spark, plain):
    found = defaultdict(dict)
    for row in token_counts.count_section_tokens(documents(spark)).collect():
        found[row.id][row.section] = row.n_tokens
    for n, text in enumerate(TEXTS):
        lines = Counter((text or "")[:start].count("\n") for start, _ in plain(text).offsets)
        assert {section: count for section, count in found[n].items() if count} == lines


def test_field_counts(spark):
    df = spark.createDataFrame([(1, "a title", None, "some body text")], "doc_id long, title string, note string, body string")
    joined = df.select("doc_id", token_counts.joined_fields(df.title, df.note, df.body).alias("text"))
    rows = sorted(token_counts.count_section_tokens(joined, starts=token_counts.field_starts).collect())
    assert [row.section for row in rows] == [0, 1, 2] and rows[0].n_tokens == 2
