"""Near-duplicate classes of documents by dart signatures over weighted word shingles.

A document is a set of shingles (runs of five words), weighted by how often each occurs.
Random darts, fixed by hashing, fall on the region that each shingle's weight spans; each dart
belongs to one coordinate of the signature, which keeps its earliest dart. Two documents agree
in a coordinate with the probability of their weighted Jaccard similarity. Only darts up to a
rank that fills all coordinates are thrown, so most shingles of a long text cost one number.

Documents that agree in a whole band of coordinates meet in a bucket. There each is held against
the most central one, which shares most buckets with others: the original of a group of edited
copies is closer to all of them than they are to each other. Texts that this leaves apart meet all
others of small buckets; those of large ones are searched exactly, as near copies share one of their
rarest shingles. Two bits of every coordinate tell most pairs that are no near copies, and the texts
of the others are compared exactly. Classes are the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packledger.llm.sharing import Shared
from packledger.llm.words import Windows, WordHashes, bounded_batches, free_name, mix, split_words
from packledger.session import shared_dir

SHINGLE = 5
SIMILARITY = 0.8
#: At similarity 0.8 two texts miss each other in all bands with a chance of 1 in 1,900.
BANDS, ROWS = 32, 7
#: Texts are compared if their signatures agree in this share of coordinates. At similarity 0.8 the
#: estimate from two bits a coordinate lies lower with a chance of 1 in 10,000.
LEAST_AGREEMENT = 0.68
#: In a bucket of so many texts all pairs may be compared.
SMALL_BUCKET = 8
#: Cells that count shingles to tell rare ones from frequent ones, 8 bytes each.
COUNTERS = 1 << 20
#: Distinct shingles that a task remembers while it compares texts, about 16 bytes each.
REMEMBERED_SHINGLES = 2_000_000

_CELL, _TURN = np.uint64(0xD1B54A32D192ED03), np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: WordHashes, windows: Windows) -> np.ndarray:
    """A hash for each run of five lower-case words; a shorter text is one run."""
    hashes = words.of(split_words(text.lower() if text else None))
    return windows.of(hashes, min(SHINGLE, len(hashes))) if len(hashes) else hashes


def _waits(values: np.ndarray) -> np.ndarray:
    """Exponential waiting times from 64-bit hashes."""
    return -np.log((values >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54)


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates for positive ``weights``.

    An element's weight is cut into cells of one; in each cell darts arrive in order of rank
    like calls at a constant rate. The last cell of a broken weight keeps only the darts that
    fall inside it.
    """
    cells = np.ceil(weights).astype(np.int64)
    first = np.cumsum(cells) - cells
    turn = np.arange(int(cells.sum())) - np.repeat(first, cells)
    cell = mix(np.repeat(elements, cells) + turn.astype(np.uint64) * _CELL)
    room = None if np.array_equal(weights, cells) else np.repeat(weights, cells) - turn
    limit = (size * log(size) + 2 * size) / float(weights.sum())
    while True:
        ranks, darts, alive, since, step = [], [], np.arange(len(cell)), np.zeros(len(cell)), 0
        width = 1
        while len(alive):
            turns = np.arange(step + 1, step + width + 1).astype(np.uint64) * _TURN
            dart = mix(cell[alive, None] + turns)
            rank = since[:, None] + np.cumsum(_waits(dart), axis=1)
            hit = rank <= limit
            inside = hit
            if room is not None:
                inside = hit & (room[alive, None] >= (mix(dart + _CELL) >> np.uint64(11)).astype(np.float64) * 2.0**-53)
            ranks.append(rank[inside])
            darts.append(dart[inside])
            on = hit[:, -1]
            alive, since, step = alive[on], rank[on, -1], step + width
            width = int(limit + 2 * limit**0.5) + 2
        ranks, darts = np.concatenate(ranks), np.concatenate(darts)
        late_first = np.argsort(-ranks, kind="stable")
        darts = darts[late_first]
        places = (mix(darts ^ _TURN) % np.uint64(size)).astype(np.intp)
        signature, full = np.zeros(size, np.uint64), np.zeros(size, bool)
        signature[places], full[places] = darts, True  # the earliest is written last
        if full.all():
            return signature
        limit *= 2


def signed(spark: SparkSession, text: Column) -> Column:
    """The text's signature: ``keys``, one for each band, and ``sketch``, two bits of each coordinate.

    A text without words has no keys. Each number of the sketch holds one coordinate of every band.
    """
    bounded_batches(spark)

    @F.arrow_udf("keys array<bigint>, sketch array<bigint>")
    def sign(batch: pa.Array) -> pa.Array:
        words, windows, rows, sketches = WordHashes(), Windows(0x2545F4914F6CDD1D), [], []
        places = np.arange(0, 2 * BANDS, 2).astype(np.uint64)[:, None]
        for one in batch:
            found, counts = np.unique(shingles(one.as_py(), words, windows), return_counts=True)
            if not len(found):
                rows.append(())
                sketches.append(())
                continue
            darts = dart_signature(found, counts.astype(np.float64), BANDS * ROWS).reshape(BANDS, ROWS)
            keys = np.arange(BANDS).astype(np.uint64)
            for column in darts.T:
                keys = mix(keys * _TURN + column)
            rows.append(keys.view(np.int64))
            sketches.append(np.bitwise_or.reduce((darts & np.uint64(3)) << places, axis=0).view(np.int64))
        lists = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(rows, lists), pa.array(sketches, lists)], ["keys", "sketch"])

    return sign(text)


def agreement(left: Column, right: Column) -> Column:
    """Share of coordinates in which two signatures agree, estimated from their sketches."""
    low_bits = F.lit(0x5555555555555555)
    apart = F.lit(0)
    for row in range(ROWS):
        change = left[row].bitwiseXOR(right[row])
        apart += F.bit_count(change.bitwiseOR(F.shiftrightunsigned(change, 1)).bitwiseAND(low_bits))
    return 1 - apart / (0.75 * BANDS * ROWS)


def similarity(left: Column, right: Column) -> Column:
    """Weighted Jaccard similarity of the shingles of two texts, exactly."""

    @F.arrow_udf("double")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        words, windows, known, held = WordHashes(), Windows(0x2545F4914F6CDD1D), {}, 0

        def counted(text: str) -> tuple[np.ndarray, np.ndarray]:
            nonlocal held
            if text not in known:
                if held > REMEMBERED_SHINGLES:
                    known.clear()
                    held = 0
                known[text] = np.unique(shingles(text, words, windows), return_counts=True)
                held += len(known[text][0])
            return known[text]

        for lefts, rights in batches:
            found = []
            for one, other in zip(lefts, rights):
                (a, times), (b, others) = counted(one.as_py()), counted(other.as_py())
                place = np.minimum(np.searchsorted(a, b), len(a) - 1)
                same = a[place] == b
                both = int(np.minimum(times[place[same]], others[same]).sum())
                found.append(both / int(times.sum() + others.sum() - both))
            yield pa.array(found, pa.float64())

    return compare(left, right)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for links ``a``, ``b``; both ends may be large hubs.

    Links are moved towards the smallest neighbour, first from the larger side and then from the
    smaller, until nothing moves; the number of steps grows with the logarithm of the size.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tops = edges.join(least, "a").select("a", F.col("least").alias("b"))
        moved = larger.unionByName(tops).where("a != b").distinct()
        down = moved.groupBy("a").agg(F.min("b").alias("least"))
        edges = (
            moved.join(down, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct().checkpoint()
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def _close_pairs(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the candidate pairs ``a``, ``b`` that are near copies.

    Sketches tell most of the others, so few texts are read. Only texts that occur in a pair are
    joined; where they are few, adaptive execution sends them to the pairs instead of moving both.
    """

    def side(table: DataFrame, of: DataFrame, name: str, value: str) -> DataFrame:
        wanted = of.select(F.col(name).alias("node")).distinct()
        return table.join(wanted, "node").select(F.col("node").alias(name), F.col(table.columns[1]).alias(value))

    alike = (
        pairs.join(side(sketches, pairs, "a", "sketch"), "a").join(side(sketches, pairs, "b", "outline"), "b")
        .where(agreement(F.col("sketch"), F.col("outline")) >= LEAST_AGREEMENT).select("a", "b").checkpoint()
    )
    return (
        alike.join(side(texts, alike, "a", "left"), "a").join(side(texts, alike, "b", "right"), "b")
        .where(similarity(F.col("left"), F.col("right")) >= SIMILARITY).select("a", "b")
    )


def _pairs(found: DataFrame) -> DataFrame:
    return found.select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).distinct().checkpoint()


def _central_pairs(members: DataFrame) -> DataFrame:
    """Every member of a bucket with the most central one."""
    heads = members.groupBy("bucket").agg(F.max(F.struct("centrality", "node"))["node"].alias("head"))
    return _pairs(members.join(heads, "bucket").where("node != head").select("node", "head"))


def _pairs_of_small_buckets(members: DataFrame) -> DataFrame:
    """All pairs of different components."""
    small = members.where(F.col("size") <= SMALL_BUCKET).select("bucket", "node", "component")
    return small.join(small.toDF("bucket", "head", "other"), "bucket").where("node < head AND component != other").select("node", "head")


def _occurrences(text: str | None, words: WordHashes, windows: Windows) -> np.ndarray:
    """A number for each shingle of the text; further occurrences of a shingle have their own numbers."""
    found, counts = np.unique(shingles(text, words, windows), return_counts=True)
    turn = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(found, counts) + turn.astype(np.uint64) * _CELL)


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all ``texts`` fall into each of ``COUNTERS`` cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, windows, sums = WordHashes(), Windows(0x2545F4914F6CDD1D), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for one in batch["text"]:
                np.add.at(sums, (_occurrences(one.as_py(), words, windows) % np.uint64(COUNTERS)).astype(np.intp), 1)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(sums[used])], ["cell", "n"])

    found = texts.select("text").mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()  # at most COUNTERS rows
    every = np.zeros(COUNTERS, np.int64)
    every[found["cell"].to_numpy()] = found["n"].to_numpy()
    return every


def _pairs_by_rare_shingles(apart: DataFrame, texts: DataFrame) -> DataFrame:
    """Candidate pairs of different components that hold all near copies among the texts ``apart``.

    Each text's shingles are ranked in one common order, about from the rarest on. Two sets with so many
    shingles in common that they are near copies have their first common one early in both, so later
    ones need not meet. That holds for any order; rare ones first make few other pairs meet.
    """
    wanted = texts.join(apart, "node")
    shared = Shared(texts.sparkSession, _shingle_counts(wanted))

    @F.arrow_udf("length bigint, early array<bigint>")
    def rarest(batch: pa.Array) -> pa.Array:
        words, windows, lengths, rows = WordHashes(), Windows(0x2545F4914F6CDD1D), [], []
        for one in batch:
            found = _occurrences(one.as_py(), words, windows)
            order = np.lexsort((found, shared.value[(found % np.uint64(COUNTERS)).astype(np.intp)]))
            lengths.append(len(found))
            rows.append(found[order[: int(len(found) * (1 - SIMILARITY) + 1 + 1e-6)]].view(np.int64))
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), pa.array(rows, pa.list_(pa.int64()))], ["length", "early"])

    early = wanted.select("node", "component", rarest("text").alias("found")).select(
        "node", "component", "found.length", F.posexplode("found.early").alias("rank", "shingle")
    ).checkpoint()
    others = early.toDF("other_node", "other_component", "other_length", "other_rank", "shingle")
    common = (F.col("length") + F.col("other_length")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6  # of near copies, at least
    met = early.join(others, "shingle").where(
        (F.col("node") < F.col("other_node")) & (F.col("component") != F.col("other_component"))
        & (F.col("rank") <= F.col("length") - common) & (F.col("other_rank") <= F.col("other_length") - common)
    )
    return met.select("node", F.col("other_node").alias("head"))


def _mark(text: str) -> Column:
    return F.unhex(F.md5(F.col(text)))


def _text_classes(spark: SparkSession, documents: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, ``node``, ``class_id`` and ``keeper`` of each different row with words.

    A node stands for all rows with one text and is its 128-bit hash, as rows may repeat an id with
    another text. Of each class, the row with the id ``class_id`` and the text ``keeper`` comes first.
    """
    shared_dir(spark)
    rows = documents.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("id"), _mark(text).alias("node"), signed(spark, F.col(text)).alias("signature"),
    ).select("id", "node", "signature.*").checkpoint().where(F.size("keys") > 0)
    firsts = rows.groupBy("node").agg(F.min("id").alias("first"))
    own = rows.join(firsts, "node").where("id = first").select("node", "first", "keys", "sketch")

    keyed = own.select("node", F.posexplode("keys").alias("band", "bucket")).distinct()
    shared = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = keyed.join(shared, "bucket").checkpoint()
    central = met.groupBy("node").agg(F.sum("size").alias("centrality"))
    members = met.join(central, "node").checkpoint()
    own = own.join(central, "node").dropDuplicates(["node"]).checkpoint()
    texts = documents.select(_mark(text).alias("node"), F.col(text).alias("text")).join(own.select("node"), "node").dropDuplicates(["node"]).checkpoint()

    sketches = own.select("node", "sketch")
    links = _close_pairs(_central_pairs(members), sketches, texts).checkpoint()
    components = connected_components(links)
    members = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    unsettled = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = members.join(unsettled.select("bucket"), "bucket").select("bucket", "size", "node", "component").checkpoint()
    apart = members.where(F.col("size") > SMALL_BUCKET).select("node", "component").distinct()
    further = _close_pairs(_pairs(_pairs_of_small_buckets(members).unionByName(_pairs_by_rare_shingles(apart, texts))), sketches, texts).checkpoint()
    if not further.isEmpty():
        components = connected_components(further.unionByName(components.toDF("a", "b")))
    alone = rows.select("id", "node").join(firsts, "node").distinct()
    named = components.select("node", "component").unionByName(components.select(F.col("component").alias("node"), "component")).distinct()
    tops = named.join(own.select("node", "first"), "node").groupBy("component").agg(F.min(F.struct("first", "node")).alias("top"))
    classes = named.join(tops, "component").select("node", "top")
    return alone.join(classes, "node", "left").select("id", "node", F.coalesce("top.first", "first").alias("class_id"), F.coalesce("top.node", "node").alias("keeper"))


def near_duplicate_classes(spark: SparkSession, documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key and ``class_id``, the smallest key among its copies and near copies.

    Near copies are texts linked by a chain of pairs with a similarity of 0.8 or more. Texts
    without words and rows with a null key stand alone. Rows that repeat a key with another text
    have the class of their own text.

    Texts meet in buckets, first with the most central one. Those that stay apart in large buckets are
    searched for near copies by their rarest shingles, so none is left out for the size of its bucket.
    """
    classes = _text_classes(spark, documents, key, text).select("id", "node", "class_id")
    return (
        documents.select(F.col(key).alias("id"), _mark(text).alias("node")).join(classes, ["id", "node"], "left")
        .select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"))
    )


def without_near_copies(spark: SparkSession, documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each class of near copies, that with the smallest key.

    Rows with a null key and texts without words stay; of rows that repeat a key and its text, one stays.
    """
    mark, apart = free_name(documents, "mark"), free_name(documents, "apart")
    copies = _text_classes(spark, documents, key, text).where("id != class_id OR node != keeper").select(F.col("id").alias(key), F.col("node").alias(mark))
    kept = documents.withColumn(mark, _mark(text)).join(copies, [key, mark], "left_anti")
    return kept.withColumn(apart, F.when(F.col(key).isNull(), F.monotonically_increasing_id())).dropDuplicates([key, mark, apart]).select(*documents.columns)
