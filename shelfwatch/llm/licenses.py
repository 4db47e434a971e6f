"""Licence recognition from known sentences and ordered rules.

A text is cut into sentences, which are normalised to lower-case words. Known
licence sentences have identifiers; a licence rule is a sequence of these. A
document's identifiers, in the order of its sentences, are matched against the
rules: a rule fits where its identifiers follow each other, with unknown
sentences allowed between them but no other known ones. Rules stand in order
of preference, and a sentence explained by an earlier rule is not reported
under a later one.

Everything is built from SQL functions. Only sentences that hold a key word of
some known sentence leave the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.corpus import read_corpus

#: What may stand before a licence's name, and after it. A sentence that says "not" before it names no licence.
_BY = (r"(?:(?:(?:(?!not |never |cannot |don )[^ ]+ ){1,8}(?:is|are) |it is |the asf |you (?:can|may) use (?:[^ ]+ ){1,3})?"
       r"(?:dual |also )?(?:licensed|licenses this file to you|released|distributed|made available|available|published|provided|subject)? ?)?"
       r"(?:under |to )?(?:the )?(?:terms of )?(?:the |an? )?(?:license )?")
_SEE = r"(?: (?:(?:please )?(?:see|refer to)|(?:(?:as|which can be|that can be|which is|a copy of which is) )?(?:found|available|included|described) (?:in|at)) .*)?"
_LATER = r"(?: only| or (?:any )?later(?: version)?)?(?: license)?"
_MIT, _APACHE = r"(?:mit|expat)(?: license)?", r"apache(?: license)?(?: version)? 2(?: 0)?(?: license)?"
_GPL = r"(?:gnu general public license|gnu gpl|gpl)"
#: The notice that the GNU licences ask for.
_GNU = r"(?:.* free software )?you can redistribute it and or modify it under the terms of the gnu "

#: Creative Commons licences by their short name, as sentences write them; each has an identifier for every version and one for none.
CREATIVE_COMMONS = {
    "BY-NC-SA": r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)",
    "BY-NC-ND": r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)",
    "BY-ND": r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)",
    "BY-NC": r"(?:cc by nc|creative commons attribution non ?commercial)",
    "BY-SA": r"(?:cc by sa|creative commons attribution share ?alike)",
    "BY": r"(?:cc by|creative commons attribution)",
}
_CC = [(f"CC-{kind}-{version}".rstrip("-"), chr(0x100 + n), names + (f" {version}".replace(".", " ") if version else "") +
        r"(?: international| unported| generic)?(?: (?:public )?license)?")
       for n, (kind, names, version) in enumerate((kind, names, version) for kind, names in CREATIVE_COMMONS.items()
                                                  for version in ("4.0", "3.0", "2.5", "2.0", "1.0", ""))]

#: Identifiers -> pattern of the whole normalised sentence (words in lower case, single spaces).
#: A sentence that names two licences has both identifiers.
SENTENCES = {name: _BY + pattern + _SEE for name, pattern in {
    "A": _APACHE + r"(?: the license)?",
    "M": _MIT,
    "MA": _MIT + r" (?:or|and) (?:the )?" + _APACHE,
    "AM": _APACHE + r" (?:or|and) (?:the )?" + _MIT,
    "G": _GPL + r"(?: version| ?v)? ?3(?: 0)?" + _LATER,
    "H": _GPL + r"(?: version| ?v)? ?2(?: 0)?" + _LATER,
    "K": _GPL,
    "L": r"(?:gnu (?:lesser|library) general public license|gnu lgpl|lgpl)(?:(?: version| ?v)? ?(?:2 1|2|3)(?: 0)?" + _LATER + ")?",
    "E": r"(?:gnu affero general public license|gnu agpl|agpl)(?:(?: version| ?v)? ?3(?: 0)?" + _LATER + ")?",
    "Z": r"(?:mozilla public license|mpl)(?: version| ?v)? ?2(?: 0)?",
    "P": r"eclipse public license(?: version| ?v)? ?2(?: 0)?",
    "O": r"boost software license(?: version)? 1(?: 0)?",
    "I": r"isc license",
    "B": r"(?:bsd license|(?:new |modified |simplified )?bsd [23] clause(?: license)?|[23] clause bsd license)",
    "0": r"(?:cc0|creative commons zero)(?: 1 0)?(?: universal)?(?: license)?",
}.items()} | {name: _BY + pattern + _SEE for _, name, pattern in _CC} | {
    "R": r"all rights reserved",
    "Y": r"(?:copyright|c|©)(?: c| ©)? .*[0-9]{4}.*",
    "a": r"you may not use this file except in compliance with the license",
    "p": r"permission is hereby granted free of charge to any person obtaining a copy of this software .*",
    "w": r"the software is provided as is without warranty of any kind .*",
    "r": r"redistribution and use in source and binary forms with or without modification are permitted .*",
    "b": r"use of this source code is governed by a bsd style license.*",
    "f": _GNU + r"general public license .*version 3.*",
    "g": _GNU + r"general public license .*version 2.*",
    "l": _GNU + r"(?:lesser|library) general public license .*",
    "e": _GNU + r"affero general public license .*",
    "i": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted .*",
    "u": r"this is free and unencumbered software released into the public domain",
    # The titles of licence texts: a name, then a version with its date.
    "t": r"apache license",
    "v": r"version 2 0 january 2004.*",
    "3": r"version 3 29 june 2007",
    "2": r"version 2 june 1991",
}
#: Licence, and the identifiers that name it, in order of preference.
RULES = [
    ("Apache-2.0", "tv"), ("GPL-3.0", "K3"), ("GPL-2.0", "K2"), ("LGPL", "L3"), ("Apache-2.0", "Aa"), ("MIT", "Mpw"), ("MIT", "pw"), ("GPL-3.0", "f"),
    ("GPL-2.0", "g"), ("LGPL", "l"), ("AGPL-3.0", "e"), ("BSD", "r"), ("BSD", "b"), ("ISC", "i"), ("Unlicense", "u"), ("Apache-2.0", "A"),
    ("MIT", "M"), ("GPL-3.0", "G"), ("GPL-2.0", "H"), ("GPL", "K"), ("LGPL", "L"), ("AGPL-3.0", "E"), ("MPL-2.0", "Z"), ("EPL-2.0", "P"),
    ("BSL-1.0", "O"), ("ISC", "I"), ("BSD", "B"), *[(name, sign) for name, sign, _ in _CC], ("CC0-1.0", "0"), ("MIT", "p"),
    ("all-rights-reserved", "YR"), ("all-rights-reserved", "R"),
]
_SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?\)*"
#: An SPDX line's expression: identifiers joined by operators.
SPDX = rf"(?i:SPDX-License-Identifier):[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"
#: Every known sentence holds one of these.
KEY_WORDS = (
    "license", "licence", "gpl", "cc0", "cc by", "cc-by", "creative commons", "rights reserved", "copyright", "©", "(c)",
    "january 2004", "june 2007", "june 1991", "redistribution", "hereby granted", "software is provided", "free software", "bsd", "public domain", "mpl",
)


def _has_key_word(text: Column) -> Column:
    return reduce(lambda x, y: x | y, [F.contains(text, F.lit(word)) for word in KEY_WORDS])


def sentence_id(sentence: Column) -> Column:
    """The identifier of a normalised sentence, null for an unknown one."""
    return F.coalesce(*[F.when(sentence.rlike(f"^(?:{pattern})$"), F.lit(name)) for name, pattern in SENTENCES.items()])


def sentences(text: Column) -> Column:
    """A text's sentences: they end at ``.``, ``!``, ``?`` or ``;`` before white space
    and at line ends, but not before a licence's version, nor where a line is merely
    wrapped before a small letter or inside a licence's name."""
    unwrapped = F.regexp_replace(
        text, r"(?:(?<![.!?:\n])\r?\n[ \t*#/]*(?=[a-z(])|(?<=GNU|General|Lesser|Affero|Public|Mozilla|Apache|Eclipse|Free|License,)\r?\n[ \t*#/]*(?=[A-Z]))", " ")
    return F.split(unwrapped, r"(?<=[.!?;])(?<!\bv\.)\s++(?!either version)|[\r\n]+")


def normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(sentence), "licence", "license"), r"[^\p{L}\p{N}©]+", " "))


def spdx_licenses(text: Column) -> Column:
    """The licences that a text's SPDX lines name, as the rules call them."""
    expressions = F.regexp_replace(F.array_join(F.regexp_extract_all(text, F.lit(SPDX), F.lit(1)), " AND "), r"\s+WITH\s+[^\s)]+", "")
    ids = F.filter(F.split(expressions, r"[\s()]+"), lambda i: ~i.isin("", "AND", "OR"))
    names = F.create_map(*[F.lit(x) for name in sorted({name for name, _ in RULES}) for x in (name.lower(), name)])

    def name(spdx: Column) -> Column:
        plain = F.regexp_replace(spdx, r"(?i)(?:-only|-or-later|\+)$", "")
        family = F.regexp_replace(F.lower(plain), r"^(?:(bsd)-[23]-clause|(lgpl)-[0-9.]+)$", "$1$2")
        return F.coalesce(F.try_element_at(names, family), plain)

    return F.transform(ids, name)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, license, rule, times) for every licence found in a row's text.

    A null or empty text has none. Rows with equal ids are scanned each for
    itself and reported each; an empty table gives an empty result."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    likely = docs.select(docs[id_col].cast("long").alias("id"), text.alias("text")).where(_has_key_word(F.lower("text")))
    known = F.transform(F.filter(sentences(F.col("text")), lambda s: _has_key_word(F.lower(s))), lambda s: F.coalesce(sentence_id(normalised(s)), F.lit("")))
    found = likely.select("id", F.array_join(known, "").alias("rest"), spdx_licenses(F.col("text")).alias("spdx")).where("rest != '' or size(spdx) > 0")
    # Each rule takes its sentences out of the sequence and leaves a mark that no other rule spans.
    for n, (_, sequence) in enumerate(RULES):
        found = found.select(
            "*", F.regexp_count("rest", F.lit(sequence)).alias(f"n{n}")).withColumn("rest", F.regexp_replace("rest", sequence, "-"))
    hits = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(sequence).alias("rule"), F.col(f"n{n}").alias("times"))
                     for n, (name, sequence) in enumerate(RULES)])
    named = F.transform(F.array_distinct("spdx"), lambda name: F.struct(
        name.alias("license"), F.lit("SPDX").alias("rule"), F.size(F.filter("spdx", lambda other: other == name)).alias("times")))
    return found.select("id", F.inline(F.concat(F.filter(hits, lambda hit: hit["times"] > 0), named)))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in the documents, with how often each occurs."""
    found = scan_licenses(read_corpus(spark, data_dir, "documents"))
    return found.groupBy(F.col("id").alias("doc_id"), "license").agg(F.sum("times").alias("times"))
