"""Contiguous, byte-balanced shards from global prefix sums.

Documents are laid out in id order over range partitions. Each partition's
total of bytes and rows gives the next ones their offsets, so a global running
sum needs no single sorted task. The byte line is then cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsight.llm.texts import full_text
from revsight.session import materialize


def byte_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, UTF-8 bytes plus one for the record's end, and CRC-32 of the text."""
    text = full_text(documents)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"))


def balanced_shards(sized: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and the gapless position ``slot`` in it.

    ``sized`` holds doc_id, size and text_crc32. Shards are contiguous in the
    order of (doc_id, size, text_crc32), rows without an id first. A row goes
    where the middle of its bytes falls, so a shard's bytes differ from an
    equal share by less than the sizes of the two rows at its cuts. Rows that
    are equal in all columns are dealt one by one. An empty table gives no rows.
    """
    order = ["doc_id", "size", "text_crc32"]
    # Written once: the partition numbers feed both the totals and the rows.
    dealt = materialize(sized.select(*order).repartitionByRange(*order)
                        .withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = (dealt.groupBy("part").agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows"))
               .select("part",
                       F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before"),
                       F.sum("part_size").over(Window.partitionBy()).alias("total")))
    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (dealt.join(F.broadcast(offsets), "part")
              .withColumn("end", F.col("bytes_before") + F.sum("size").over(so_far))
              .withColumn("position", F.col("rows_before") + F.count("*").over(so_far) - 1)
              .withColumn("shard", F.floor((F.col("end") - F.col("size") / 2) / F.col("total") * shards).cast("int")))
    # One row per shard.
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first_position"))
    return (placed.join(F.broadcast(firsts), "shard")
            .select(*order, "shard", (F.col("position") - F.col("first_position")).alias("slot")))
