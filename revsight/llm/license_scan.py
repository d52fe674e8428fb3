"""Licence notices and licence identifiers in texts, and what they permit together.

An Aho-Corasick automaton finds notice phrases and identifier tags among the
words of a text in one pass. The expression after a tag, such as
``(MIT OR GPL-2.0-only) AND Apache-2.0``, is read by a shunting-yard parser that
evaluates it as it goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How freely a text may be used, from 0 (not at all) to 1.
PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED, RESERVED = 1.0, 0.7, 0.4, 0.1, 0.0

# Licence families and their permission. A label is a family, with its version where versions differ in their terms.
FAMILIES = {
    "mit": PERMISSIVE, "apache": PERMISSIVE, "bsd": PERMISSIVE, "isc": PERMISSIVE, "zlib": PERMISSIVE,
    "unlicense": PERMISSIVE, "cc0": PERMISSIVE, "cc-by": PERMISSIVE,
    "lgpl": WEAK_COPYLEFT, "mpl": WEAK_COPYLEFT, "epl": WEAK_COPYLEFT, "cc-by-sa": WEAK_COPYLEFT,
    "gpl": COPYLEFT, "agpl": COPYLEFT,
    "cc-by-nc": RESTRICTED, "cc-by-nd": RESTRICTED, "cc-by-nc-sa": RESTRICTED, "cc-by-nc-nd": RESTRICTED,
    "all-rights-reserved": RESERVED,
}

# Phrases of licence notices, as lower-case words, and the label each stands for.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "all rights reserved": "all-rights-reserved",
}
TAGS = ("spdx license identifier", "license expression")

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(rb"[ \t:=\"']*([()]|[a-z0-9][a-z0-9.+-]*)")
VERSION = re.compile(r"^(.*?)-(\d+)(?:\.\d+)*$")

# Bytes of a word keep their place, in lower case; every other ASCII character becomes a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
WORD = re.compile(rb"[^ ]+")

OUTPUT = ("doc_id long, n_words long, notices array<struct<phrase: string, label: string, word: long>>, "
          "labels array<string>, permission double")
NOTICE_TYPE = pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())])


class Terms(NamedTuple):
    labels: frozenset[str]
    permission: float


def family(label: str) -> str:
    versioned = VERSION.match(label)
    return versioned[1] if versioned else label


def licence(identifier: str) -> Terms:
    """Label and permission of a licence identifier; one whose terms are not known counts as restricted."""
    name = identifier.removesuffix("+").removesuffix("-only").removesuffix("-or-later")
    versioned = VERSION.match(name)
    if versioned:
        name = versioned[1] if versioned[1].startswith("cc") else f"{versioned[1]}-{versioned[2]}"
    elif name.startswith("bsd-"):
        name = "bsd"
    return Terms(frozenset([name]), FAMILIES.get(family(name), RESTRICTED))


def combine(operator: str, left: Terms, right: Terms) -> Terms:
    """``and`` binds to both licences, ``or`` leaves the choice, ``with`` adds an exception to the left one."""
    if operator == "with":
        return Terms(left.labels, max(left.permission, WEAK_COPYLEFT))
    stricter_or_freer = min if operator == "and" else max
    return Terms(left.labels | right.labels, stricter_or_freer(left.permission, right.permission))


def is_identifier(token: str) -> bool:
    return token in FAMILIES or "-" in token or any(c.isdigit() for c in token)


def evaluate(expression: bytes) -> Terms | None:
    """The terms of the licence expression at the start of a lower-case line; None if there is none.

    Reading stops at the first thing that cannot continue the expression. An
    operator without a right side is dropped, and open parentheses end with it.
    """
    operands: list[Terms] = []
    operators: list[str] = []

    def reduce_while(condition) -> None:
        while operators and operators[-1] != "(" and condition(operators[-1]):
            right = operands.pop()
            operands.append(combine(operators.pop(), operands.pop(), right))

    at, wants_operand = 0, True
    while found := TOKEN.match(expression, at):
        token = found[1].decode()
        if wants_operand and token == "(":
            operators.append(token)
        elif wants_operand and token not in PRECEDENCE and token != ")" and is_identifier(token):
            operands.append(licence(token))
            wants_operand = False
        elif not wants_operand and token in PRECEDENCE:
            reduce_while(lambda top: PRECEDENCE[top] >= PRECEDENCE[token])
            operators.append(token)
            wants_operand = True
        elif not wants_operand and token == ")" and "(" in operators:
            reduce_while(lambda top: True)
            operators.pop()
        else:
            break
        at = found.end()
    while wants_operand and operators:
        wants_operand = operators.pop() == "("
    while operators:
        reduce_while(lambda top: True)
        if operators:
            operators.pop()
    return operands[0] if operands else None


def build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*NOTICES, *TAGS):
        automaton.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
    automaton.make_automaton()
    return automaton


def scan_text(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[dict], list[Terms]]:
    """Number of words, notices with their first word, and the terms of each notice and expression."""
    spaced = text.translate(WORD_BYTES)
    words = spaced.split()
    line = f" {b' '.join(words).decode('latin-1')} "  # one character for each byte, as the phrases are ASCII
    notices, tags = [], []
    before, seen = 0, 0
    for end, (phrase, size) in automaton.iter(line):
        seen += line.count(" ", before, end)
        before = end
        if phrase in TAGS:
            tags.append(seen)
            continue
        if notices and notices[-1]["word"] == seen - size:
            notices.pop()  # the longer phrase from the same word on says more
        notices.append({"phrase": phrase, "label": NOTICES[phrase], "word": seen - size})
    terms = [Terms(frozenset([n["label"]]), FAMILIES[family(n["label"])]) for n in notices]
    if tags:
        ends = [word.end() for word in WORD.finditer(spaced)]
        lower = text.lower()  # on bytes: ASCII letters only
        for last in tags:
            stop = lower.find(b"\n", ends[last - 1])
            terms.append(evaluate(lower[ends[last - 1]:stop if stop >= 0 else None]))
    return len(words), notices, [t for t in terms if t]


def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = build_automaton()
    for batch in batches:
        counts, notices, labels, permissions = [], [], [], []
        for text in batch["text"]:
            n_words, found, terms = scan_text(text.as_py(), automaton)
            counts.append(n_words)
            notices.append(found)
            labels.append(sorted(set().union(*(t.labels for t in terms))))
            permissions.append(min((t.permission for t in terms), default=1.0))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(notices, pa.list_(NOTICE_TYPE)),
             pa.array(labels, pa.list_(pa.string())), pa.array(permissions, pa.float64())],
            names=["doc_id", "n_words", "notices", "labels", "permission"])


def scan_licences(documents: DataFrame) -> DataFrame:
    """Licence notices, licence labels and the permission they leave, for every text.

    Words are runs of ASCII letters and digits and of other characters beyond
    ASCII, with A to Z lower-cased; a phrase matches where its words follow each
    other, whatever stands between them. Returns doc_id, n_words, notices (phrase,
    label and number of its first word, from 0, in order of their ends), labels
    (sorted, of notices and of expressions after an identifier tag up to the end
    of its line) and permission: 1 for free use, also without any licence, down
    to 0 for none. Of several notices the strictest counts.

    One row comes back for each row of ``documents``: repeated rows stay
    repeated, null ids stay null, and a null or empty text has no words and no
    labels. Other columns are ignored. An empty table gives no rows. Texts never
    leave their task, so nothing is shuffled.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(scan_batches, OUTPUT)
