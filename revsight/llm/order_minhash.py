"""Order MinHash fingerprints of texts, sensitive to edit distance.

A text is the series of its word k-mers, each numbered by how often it has
occurred before, so repeats count. Every signature slot hashes all numbered
k-mers of the text with a seed of its own, takes the two of smallest hash and
hashes them in the order in which they stand in the text. Two texts agree in a
slot when they share both k-mers in the same order, which gets rarer with every
edit, moves included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.llm.texts import GAP_PATTERN, full_text

KMER_WORDS = 3
SLOTS = 64
EMPTY_SLOT = "...."
SLOT_CHARS = len(EMPTY_SLOT)
# A candidate of a slot is one long: its hash, then its place in the text.
HASH_BITS, PLACE_BITS = 40, 23
# Hashes under a bound that about this many k-mers of a text stay under hold the two
# smallest; fewer than two do so in one of 2e12 slots.
CANDIDATES = 32
# Bits of a hash that tell a slot's smallest candidate from the second.
TAG_BITS = 16
# Several id ranges to a partition even out what hashing deals to each.
RANGES_PER_PARTITION = 4


def kmer_hashes(text: Column, words: int) -> Column:
    """Hashes of all runs of ``words`` words in text order; a shorter text is one run, an empty one has none."""
    hashed = F.transform(F.filter(F.split(text, GAP_PATTERN), lambda w: w != ""), lambda w: F.xxhash64(w))

    def runs(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(word_hashes) - words, F.lit(0)))
        return F.when(F.size(word_hashes) > 0, F.transform(
            starts, lambda i: F.xxhash64(*[F.get(word_hashes, i + step) for step in range(words)])))

    # One element carries the array, so it is worked out once and not for every run.
    return F.element_at(F.transform(F.array(hashed), runs), 1)


def two_smallest(candidate: Column) -> tuple[list[Column], Column, Column]:
    """Aggregates, and the smallest and second smallest ``candidate`` worked out from them.

    For each bit of the tag, the smallest candidates with and without it are kept.
    The larger of such a pair is never the smallest of all, and it is the second
    where the bit tells the two apart. Candidates of one tag, as rare as equal
    slots by chance, count as one. Unlike a sorted list, this needs only numbers.
    """
    bits = range(PLACE_BITS, PLACE_BITS + TAG_BITS)
    kept = [F.min(F.when(F.shiftright(candidate, bit).bitwiseAND(F.lit(1)) == side, candidate)).alias(f"least_{bit}_{side}")
            for bit in bits for side in (0, 1)]
    pairs = [(F.col(f"least_{bit}_0"), F.col(f"least_{bit}_1")) for bit in bits]
    # greatest() skips nulls, so a side without candidates has to void its pair.
    seconds = [F.when(without.isNotNull() & having.isNotNull(), F.greatest(without, having)) for without, having in pairs]
    smallest = F.least(*pairs[0])
    return kept, smallest, F.coalesce(F.least(*seconds), smallest)


def order_minhash(texts: DataFrame, keys: Sequence[str], kmer_words: int = KMER_WORDS, slots: int = SLOTS) -> DataFrame:
    """Fingerprint of each text: ``keys`` and ``fingerprint``, four characters per slot.

    ``texts`` has the columns ``keys``, which name a text, and ``text``. Only
    texts with words get a row; use :data:`EMPTY_SLOT` times ``slots`` for others.
    If ``texts`` is partitioned by some of ``keys``, k-mers stay where their text is.
    """
    keys = list(keys)
    kmers = (texts.select(*keys, kmer_hashes(F.col("text"), kmer_words).alias("kmers"))
             .select(*keys, F.size("kmers").cast("long").alias("count"), F.posexplode("kmers").alias("position", "kmer"))
             # Count and position share a long, which keeps the sorted rows small.
             .select(*keys, "kmer", (F.shiftleft("count", 32) + F.col("position")).alias("at")))
    earlier = Window.partitionBy(*keys, "kmer").orderBy("at")
    count, position = F.shiftright("at", 32), F.col("at").bitwiseAND(F.lit((1 << 32) - 1))
    numbered = kmers.select(*keys, F.xxhash64("kmer", F.row_number().over(earlier)).alias("numbered"),
                            F.floor(F.lit(float(CANDIDATES << HASH_BITS)) / count).alias("bound"),
                            F.floor(position * F.lit(float(1 << PLACE_BITS)) / count).alias("place"))
    every = F.sequence(F.lit(0), F.lit(slots - 1))
    hashed = (numbered.select("*", F.explode(every).alias("slot"))
              .withColumn("hash", F.shiftrightunsigned(F.xxhash64("numbered", "slot"), 64 - HASH_BITS))
              .where(F.col("hash") <= F.col("bound")))
    kept, smallest, second = two_smallest(F.shiftleft("hash", PLACE_BITS) + F.col("place"))
    chosen = hashed.groupBy(*keys, "slot").agg(*kept).select(*keys, "slot", smallest.alias("a"), second.alias("b"))
    place_a, place_b = (F.col(name).bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) for name in "ab")
    hash_a, hash_b = (F.shiftright(name, PLACE_BITS) for name in "ab")
    in_order = F.when(place_a <= place_b, F.xxhash64(hash_a, hash_b)).otherwise(F.xxhash64(hash_b, hash_a))
    value = F.lower(F.lpad(F.hex(in_order.bitwiseAND(F.lit(0xFFFF))), SLOT_CHARS, "0"))
    by_slot = F.map_from_entries(F.collect_list(F.struct("slot", value.alias("value"))))
    return (chosen.groupBy(*keys).agg(by_slot.alias("by_slot"))
            .select(*keys, F.array_join(F.transform(every, lambda s: F.coalesce(F.col("by_slot")[s], F.lit(EMPTY_SLOT))), "")
                    .alias("fingerprint")))


def likeness(left: Column, right: Column) -> Column:
    """Share of equal slots among those filled in either fingerprint; 1 if both are empty."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(SLOT_CHARS))
    pairs = F.transform(starts, lambda i: F.struct(F.substring(left, i, F.lit(SLOT_CHARS)).alias("l"),
                                                   F.substring(right, i, F.lit(SLOT_CHARS)).alias("r")))
    filled = F.filter(pairs, lambda p: (p["l"] != EMPTY_SLOT) | (p["r"] != EMPTY_SLOT))
    equal = F.filter(filled, lambda p: p["l"] == p["r"])
    return F.when(F.size(filled) == 0, 1.0).otherwise(F.size(equal) / F.size(filled))


def in_id_ranges(documents: DataFrame, ranges: int) -> DataFrame:
    """doc_id and text of all documents with their id range and their row in it, from 1.

    Ranges hold about equal numbers of documents and ascend with the id; null
    ids come first. Documents that share an id are ordered by a hash of the text.
    """
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(-float("inf")))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), full_text(documents).alias("text"),
                            place.alias("place"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = rows.agg(F.percentile_approx("place", shares, 100 * ranges).alias("cuts")).first()["cuts"]
    inner = sorted({cut for cut in cuts or [] if cut > -float("inf")}) or [0.0]
    placed = Bucketizer(splits=[-float("inf"), *inner, float("inf")], inputCol="place", outputCol="range").transform(rows)
    order = Window.partitionBy("range").orderBy("doc_id", F.xxhash64("text"))
    # K-mers take far more memory than their texts, so tasks are kept small: a given number of partitions is
    # not merged by size. A range that is never null spares joins a filter, and all of them read one shuffle.
    return (placed.select(F.coalesce(F.col("range").cast("int"), F.lit(0)).alias("range"), "doc_id", "text")
            .repartition(-(-ranges // RANGES_PER_PARTITION), "range")
            .withColumn("row", F.row_number().over(order)))


def with_next(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add the value of ``column`` in the next row; the last row of all gets the first's.

    Works range by range; only one value per range crosses over to another.
    """
    every = Window.orderBy("range")  # one row per range
    following = (rows.where(F.col("row") == 1).select("range", F.col(column).alias("over"))
                 .select(F.coalesce(F.lag("range").over(every), F.max("range").over(Window.partitionBy())).alias("range"),
                         "over"))
    return (rows.withColumn("within", F.lead(column).over(Window.partitionBy("range").orderBy("row")))
            .join(following, "range").withColumn(name, F.coalesce("within", "over")).drop("within", "over"))


def edited_by_next(rows: DataFrame) -> DataFrame:
    """Add ``edited``: the text with its second half overwritten by the start of the next text.

    The last floor(n / 2) of n code points are replaced by as many from the next
    text, or by all it has.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    return with_next(rows, "text", "next_text").withColumn("edited", edited).drop("next_text")


def fingerprint_with_edits(documents: DataFrame, kmer_words: int = KMER_WORDS, slots: int = SLOTS) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are.

    Returns doc_id, n_chars, edited_sha256 (of the edited text), fingerprint,
    edited_fingerprint, near_edited and near_next: the likeness to the edited
    text and to the next document by id. Null texts count as empty; texts without words have equal, empty
    fingerprints. Rows that share an id are documents of their own. An empty
    table gives no rows, and a single document is its own next.

    Texts are shuffled once, by id range; k-mers stay in the range of their text.
    """
    ranges = 4 * RANGES_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["range", "row"]
    rows = edited_by_next(in_id_ranges(documents, ranges))
    versions = rows.select(*key, F.posexplode(F.array("text", "edited")).alias("version", "text"))
    found = order_minhash(versions, [*key, "version"], kmer_words, slots)
    empty = F.lit(EMPTY_SLOT * slots)
    by_row = found.groupBy(*key).agg(*[F.max(F.when(F.col("version") == version, F.col("fingerprint"))).alias(name)
                                       for version, name in enumerate(["fingerprint", "edited_fingerprint"])])
    digests = rows.select(*key, "doc_id", F.length("text").cast("long").alias("n_chars"),
                          F.sha2("edited", 256).alias("edited_sha256"))
    full = (digests.join(by_row, key, "left")
            .withColumns({name: F.coalesce(name, empty) for name in ("fingerprint", "edited_fingerprint")}))
    return (with_next(full, "fingerprint", "next_fingerprint")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))
