import random
import re

from revsight.llm.license_scan import NOTICES, Terms, combine, evaluate, licence, scan_licences

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def scan(make_documents, *texts):
    rows = scan_licences(make_documents([(i, text, "a") for i, text in enumerate(texts)])).collect()
    return [r.asDict(recursive=True) for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_phrases_equal_comparing_at_every_word(make_documents):
    rng = random.Random(2)
    vocabulary = sorted({word for phrase in NOTICES for word in phrase.split()})
    texts = []
    for _ in range(80):
        words = [w for _ in range(30) for w in rng.choice([rng.choice(list(NOTICES)), rng.choice(vocabulary), "é", "x"]).split()]
        texts.append("".join(rng.choice([w, w.upper()]) + rng.choice([" ", ", ", "\n", "-", "\x7f"]) for w in words))
    for text, row in zip(texts, scan(make_documents, *texts)):
        words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text))
        places = {}
        for phrase, label in NOTICES.items():
            size = phrase.count(" ") + 1
            for i in range(len(words)):
                if words[i:i + size] == phrase.split():
                    places[i] = max(places.get(i, (0, "")), (size, label))
        assert row["n_words"] == len(words)
        assert {n["word"]: n["label"] for n in row["notices"]} == {i: label for i, (_, label) in places.items()}


def random_expression(rng, depth):
    """An expression as text and its terms, with parentheses wherever the order of operators needs them."""
    if depth == 0 or rng.random() < 0.2:
        name = rng.choice(["mit", "gpl-2.0-only", "lgpl-3.0", "apache-2.0", "cc-by-nc-4.0", "some-licence"])
        return name, licence(name)
    operator = rng.choice(["and", "or"])
    (left, a), (right, b) = random_expression(rng, depth - 1), random_expression(rng, depth - 1)
    if operator == "and":
        left, right = (f"({side})" if " or " in side else side for side in (left, right))
    return f"{left} {operator} {right}", combine(operator, a, b)


def test_expressions_follow_their_operators():
    rng = random.Random(6)
    for _ in range(300):
        text, terms = random_expression(rng, 4)
        assert evaluate(f": {text} -->".encode()) == terms


def test_exceptions_and_broken_expressions():
    gpl = evaluate(b": gpl-2.0-only with classpath-exception-2.0")
    assert gpl.labels == {"gpl-2"} and gpl.permission > evaluate(b"gpl-2.0-only").permission
    assert evaluate(b"((mit and (") == evaluate(b" mit) or gpl-2.0") == evaluate(b"mit or and mit") == licence("mit")
    assert evaluate(b"") is evaluate(b": and mit") is evaluate(b"see the file") is None
    assert evaluate(b"(" * 5000 + b"mit") == Terms(frozenset(["mit"]), 1.0)


def test_tags_and_strictest_notice(make_documents):
    rows = scan(make_documents, "# SPDX-License-Identifier: (MIT OR GPL-3.0-only) \nApache-2.0",
                "Released under the MIT License.\nLicensed under CC BY-NC 4.0.", "nothing here", None, "", "é" * 9)
    assert [row["labels"] for row in rows] == [["gpl-3", "mit"], ["cc-by-nc", "mit"], [], [], [], []]
    assert [row["permission"] for row in rows] == [1.0, 0.1, 1.0, 1.0, 1.0, 1.0]
    assert [row["n_words"] for row in rows] == [12, 12, 2, 0, 0, 1]


def test_every_row_comes_back(odd_documents, odd_rows, make_documents):
    assert sorted(str(r["doc_id"]) for r in scan_licences(odd_documents).collect()) == sorted(str(r[0]) for r in odd_rows)
    assert scan_licences(make_documents([])).count() == 0
    assert scan_licences(make_documents([(None, "x", "a"), (None, "x", "a")])).count() == 2
