import zlib

from revsight.llm.sharding import balanced_shards, byte_sizes


def test_contiguous_and_balanced(odd_documents, odd_rows):
    rows = balanced_shards(byte_sizes(odd_documents), 4).collect()
    sizes = sorted((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in odd_rows)
    ordered = sorted(rows, key=lambda r: (r["shard"], r["slot"]))
    assert [(r["doc_id"], r["size"], r["text_crc32"]) for r in ordered] == sizes
    total, largest = sum(s for _, s, _ in sizes), max(s for _, s, _ in sizes)
    for shard in range(4):
        own = [r for r in ordered if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 4) <= largest


def test_many_small_rows(spark):
    rows = spark.range(20000).selectExpr("id as doc_id", "id % 97 + 1 as size", "id as text_crc32")
    found = balanced_shards(rows, 16).groupBy("shard").sum("size").collect()
    total = sum(r[1] for r in found)
    assert len(found) == 16 and all(abs(r[1] - total / 16) < 100 for r in found)


def test_null_ids_and_empty_table(make_documents):
    assert balanced_shards(byte_sizes(make_documents([])), 16).count() == 0
    assert balanced_shards(byte_sizes(make_documents([(None, None, "a"), (None, "x", "a")])), 2).count() == 2
