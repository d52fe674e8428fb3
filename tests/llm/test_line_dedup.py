from collections import defaultdict

import pytest

from revsight.llm.line_dedup import LineRuns, drop_repeated_lines

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c < "\x80" else c for c in line.strip(WHITE))


def brute_force(rows):
    first = {}
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                first[key(line)] = min(first.get(key(line), doc_id), doc_id)
    out = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if first.get(key(line), doc_id) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def result(df):
    return sorted((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in df.collect())


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_equals_first_owner_of_each_line(odd_documents, odd_rows, batches):
    kept = drop_repeated_lines(odd_documents, batches=batches)
    added = ["text", "n_lines", "n_dropped"]  # the last two replace columns of these names
    assert kept.columns == [*[c for c in odd_documents.columns if c not in added], *added]
    assert result(kept) == brute_force(odd_rows)


def test_batches_arrive_one_by_one(spark, make_documents, odd_rows):
    runs, rows, found = LineRuns(spark, buckets=4, merge_at=2), sorted(odd_rows), []
    for at in range(0, len(rows), 12):
        found += result(drop_repeated_lines(make_documents(rows[at:at + 12]), runs, batches=1))
    assert sorted(found) == brute_force(odd_rows)
    assert sum(map(len, runs.levels)) <= 3  # merged, not one run per batch
    stored = [row for table in runs.tables() for row in map(tuple, table.collect())]
    assert len(stored) == len(set(stored))


def test_ids_shared_or_missing_and_empty_table(make_documents):
    line = "a line of some length"
    rows = [(None, line, "a"), (5, line, "a"), (5, "other\n" + line, "a"), (6, line + "\n" + line, "a")]
    found = defaultdict(list)
    for r in drop_repeated_lines(make_documents(rows)).collect():
        found[r["doc_id"]].append(r["text"])
    assert found == {None: [line], 5: ["", "other"], 6: [""]} or found == {None: [line], 5: ["other", ""], 6: [""]}
    assert drop_repeated_lines(make_documents([])).count() == 0
