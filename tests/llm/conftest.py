"""Small document tables with odd rows, shared by the tests of the corpus operators."""

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "size string, row string, content string, key string, id string, part string, score string, position string, "
          "_id string, n_lines string, n_dropped string, all_lines string, dropped_lines string, document string")
WORDS = "the of and to in was with river stone light Über niño kept slow word".split()


def prose(seed, words):
    rng = random.Random(seed)
    lines = [" ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(12)) for _ in range(-(-words // 12))]
    return "\n".join(lines)


def odd_texts():
    """Texts with exact and near copies, shared lines and passages, and odd shapes."""
    shared = prose(99, 60)
    base = prose(1, 120)
    texts = [prose(i, 5 + 9 * i) for i in range(24)]
    texts += [base, base, base, base.replace("river", "lake", 1), base.upper(), shared, prose(50, 40) + "\n" + shared,
              shared + " " + prose(51, 40), None, None, "", "", " ", "\n\n", "\t \x0b\x0c\r\n", "one", "ONE", "two words",
              "a b   c", "  lead and trail  ", "same same " * 60, "x" * 5000, prose(77, 9000),
              "Line that repeats often\nother\n  LINE THAT REPEATS OFTEN\t\nshort", "line that repeats often",
              "line  that repeats often\n\n\nshort", "é" * 12, "É" * 12, "emoji \U0001f600 word " * 8]
    return texts


@pytest.fixture(scope="session")
def odd_rows():
    """(doc_id, text, source) in shuffled order; one row is repeated."""
    sources = ["b", "a", None, "a", "a", "é", "Z", "a"]
    rows = [(3 * i + 1, text, sources[i % len(sources)]) for i, text in enumerate(odd_texts())]
    rows.append(rows[30])
    random.Random(5).shuffle(rows)
    return rows


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents with columns whose names operators might use themselves."""
    def make(rows):
        full = [(doc_id, text, "en", source, None, *["clash"] * 14) for doc_id, text, source in rows]
        return spark.createDataFrame(full, SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_documents(make_documents, odd_rows):
    return make_documents(odd_rows).repartition(5).checkpoint()
