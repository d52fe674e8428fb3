import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from revsight.llm.order_minhash import fingerprint_with_edits, likeness, order_minhash, two_smallest


def test_edits_follow_the_next_document(make_documents, odd_rows):
    rows = [r for r in odd_rows if r != odd_rows[0]]  # each id once
    rows = list({r[0]: r for r in rows}.values())
    found = {r["doc_id"]: r for r in fingerprint_with_edits(make_documents(rows)).collect()}
    ordered = sorted((i, t or "") for i, t, _ in rows)
    assert len(found) == len(ordered)
    by_text = defaultdict(set)
    for at, (doc_id, text) in enumerate(ordered):
        following = ordered[(at + 1) % len(ordered)]
        half = len(text) // 2
        row = found[doc_id]
        edited = text[:len(text) - half] + following[1][:half]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        by_text[text].add(row["fingerprint"])
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        if text == following[1]:
            assert row["near_next"] == 1
    assert all(len(prints) == 1 for prints in by_text.values())


def test_likeness_falls_with_edits_and_moves(spark):
    words = [f"w{i}" for i in range(400)]
    moved = words[200:] + words[:200]
    texts = {"base": words, "one": [*words[:100], "new", *words[101:]], "moved": moved, "other": [f"v{i}" for i in range(400)],
             "twice": words + words}
    df = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "name string, text string")
    prints = {r["name"]: r["fingerprint"] for r in order_minhash(df, ["name"]).collect()}

    def alike(name):
        pairs = [(prints["base"][i:i + 4], prints[name][i:i + 4]) for i in range(0, len(prints["base"]), 4)]
        return sum(a == b for a, b in pairs) / len(pairs)

    assert alike("one") > 0.85
    assert alike("one") > alike("moved") > alike("other")
    assert alike("moved") < 0.75  # the same k-mers, half of the pairs in another order
    assert alike("twice") < 0.6   # repeats count
    assert alike("other") < 0.05


def test_empty_single_and_repeated_rows(make_documents):
    assert fingerprint_with_edits(make_documents([])).count() == 0
    single = fingerprint_with_edits(make_documents([(4, "abcd efgh", "a")])).first()
    assert single["edited_sha256"] == hashlib.sha256(b"abcd abcd").hexdigest() and single["near_next"] == 1
    repeated = fingerprint_with_edits(make_documents([(1, "a b c d", "a")] * 2 + [(1, "x y", "a"), (None, "z", "a")]))
    assert repeated.count() == 4
    assert repeated.where(F.col("n_chars") == 7).select("fingerprint").distinct().count() == 1


def test_moved_halves_count_in_short_texts(spark):
    texts = []
    for words in (30, 50, 100):
        for copy in range(20):
            text = [f"w{copy}x{i}" for i in range(words)]
            texts += [(words, copy, "base", " ".join(text)),
                      (words, copy, "moved", " ".join(text[words // 2:] + text[:words // 2]))]
    df = spark.createDataFrame(texts, "words int, copy int, name string, text string")
    prints = order_minhash(df, ["words", "copy", "name"]).groupBy("words", "copy").pivot("name", ["base", "moved"]).agg(
        F.first("fingerprint"))
    shares = prints.groupBy("words").agg(F.avg(likeness(F.col("base"), F.col("moved"))).alias("alike"))
    alike = {r["words"]: r["alike"] for r in shares.collect()}
    for words, share in alike.items():
        # The texts have as many k-mers between them as words. A slot agrees if its two
        # smallest are in one half; the two k-mers across each join are in one text only.
        half = words // 2 - 2
        expected = 2 * half * (half - 1) / (words * (words - 1))
        assert abs(share - expected) < 0.06, alike


def test_slots_hold_the_two_smallest_of_all_kmers(spark):
    values = [random.Random(7).getrandbits(63) for _ in range(2000)]
    df = spark.createDataFrame([(i % 50, v) for i, v in enumerate(values)] + [(50, 9)], "slot int, v long")
    kept, smallest, second = two_smallest(F.col("v"))
    for row in df.groupBy("slot").agg(*kept).select("slot", smallest.alias("a"), second.alias("b")).collect():
        expected = sorted(values[row["slot"]::50])[:2] if row["slot"] < 50 else [9, 9]
        assert [row["a"], row["b"]] == expected
