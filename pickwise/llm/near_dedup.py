"""Near duplicates: texts whose sets of five-word shingles have a similarity of 0.75 or more.

One pass of one hash function over a text fills the bins of its signature; bins
that stay empty borrow from others by a fixed random walk (optimal
densification). Texts that agree in a band of bins share a bucket. Within a bucket
all texts are compared with one centre, so a bucket of ``n`` texts gives ``n - 1``
pairs. Where that leaves more than one component, links may still be missing. The
texts of such buckets meet again by their rarest shingles: two texts that are
similar enough share at least one of those, while a passage that many texts have
in common no longer brings them together. Every pair is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.components import connect
from pickwise.llm.pretokens import small_batches
from pickwise.llm.shingles import mix, shingle_sets
from pickwise.session import cut_lineage, load_table

BINS = 128
# A pair at the threshold misses every band with a chance of 5 in a million.
BAND_BINS = 4
SIMILARITY_PERCENT = 75
PAIRS_PER_GROUP = 256
# Shingles are counted in 2 ** 18 classes, whatever the size of the data.
CLASS_BITS = 18
# Texts of a rare shingle that all others are compared with, and its growth in every further round.
CENTRES = 32
SLICE_BYTES = 2 << 20


def _donors() -> np.ndarray:
    """For each bin the order in which it asks others for a value."""
    rng = np.random.default_rng(17)
    return np.stack([rng.permutation(BINS) for _ in range(BINS)])


DONORS = _donors()


def signatures(hashes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The least hash in each bin for every text; texts without shingles get zeros."""
    n = len(borders) - 1
    owner = np.repeat(np.arange(n), np.diff(borders))
    cell = owner * BINS + (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    values = np.zeros(n * BINS, np.uint64)
    filled = np.zeros(n * BINS, bool)
    values[cell[first]], filled[cell[first]] = hashes[first], True
    values, filled = values.reshape(n, BINS), filled.reshape(n, BINS)
    for row in np.flatnonzero(filled.any(1) & ~filled.all(1)):
        empty = np.flatnonzero(~filled[row])
        donor = DONORS[empty, filled[row][DONORS[empty]].argmax(1)]
        values[row, empty] = values[row, donor]
    return values


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, buckets``: size and 128-bit digest of each text's set, and its buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = np.arange(BINS // BAND_BINS, dtype=np.uint64)
        for batch in small_batches(batches, most=SLICE_BYTES):
            hashes, borders = shingle_sets(batch.column(1).to_pylist())
            rows = signatures(hashes, borders).reshape(len(borders) - 1, -1, BAND_BINS)
            bucket = np.broadcast_to(mix(bands + np.uint64(1)), rows.shape[:2]).copy()
            for k in range(BAND_BINS):
                bucket = mix(bucket ^ rows[:, :, k])
            data, ends = hashes.tobytes(), (borders * 8).tolist()
            digests = [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(ends, ends[1:])]
            offsets = np.arange(len(borders), dtype=np.int32) * rows.shape[1]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "n_shingles": np.diff(borders).astype(np.int64),
                    "digest": pa.array(digests, pa.binary()),
                    "buckets": pa.ListArray.from_arrays(offsets, bucket.reshape(-1).view(np.int64)),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose texts are similar enough.

    The texts that meet one centre ``a`` come in groups of about
    ``PAIRS_PER_GROUP``, each led by the centre's text, and stream through a task.
    """
    sizes = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / PAIRS_PER_GROUP).alias("parts"))
    members = pairs.join(sizes, "a").select(
        F.col("b").alias("doc_id"), "a", F.pmod(F.xxhash64("b"), "parts").alias("part"), F.lit(1).alias("member")
    )
    centres = members.select(F.col("a").alias("doc_id"), "a", "part", F.lit(0).alias("member")).distinct()
    rows = members.unionByName(centres).join(texts, "doc_id")
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(n, "a", "part").sortWithinPartitions("a", "part", "member")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, key = np.zeros(0, np.uint64), None
        for batch in small_batches(batches, 4, SLICE_BYTES):
            hashes, borders = shingle_sets(batch.column(4).to_pylist())
            found = []
            keys = zip(*(batch.column(i).to_pylist() for i in range(4)))
            for i, (doc_id, a, part, member) in enumerate(keys):
                own = hashes[borders[i] : borders[i + 1]]
                if not member:
                    centre, key = own, (a, part)
                elif key == (a, part):
                    at = np.searchsorted(centre, own)
                    shared = int((centre[np.minimum(at, len(centre) - 1)] == own).sum()) if len(centre) else 0
                    if 100 * shared >= SIMILARITY_PERCENT * (len(centre) + len(own) - shared):
                        found.append((a, doc_id))
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.select("doc_id", "a", "part", "member", "text").mapInArrow(run, "a long, b long")


def count_shingles(texts: DataFrame) -> np.ndarray:
    """Number of shingles of all texts in each class of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CLASS_BITS, np.int64)
        for batch in small_batches(batches, most=SLICE_BYTES):
            hashes, _ = shingle_sets(batch.column(1).to_pylist())
            counts += np.bincount((hashes >> np.uint64(64 - CLASS_BITS)).astype(np.int64), minlength=len(counts))
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"class": filled, "n": counts[filled]})

    sums = texts.select("doc_id", "text").mapInArrow(run, "class long, n long").groupBy("class").agg(F.sum("n").alias("n"))
    found = sums.toArrow()
    counts = np.zeros(1 << CLASS_BITS, np.int64)
    counts[found.column("class").to_numpy()] = found.column("n").to_numpy()
    return counts


def rare_shingles(texts: DataFrame) -> DataFrame:
    """``bucket, doc_id, size, rest``: the rarest shingles of each text, one more than a similar text can lack.

    Any order of shingles that is the same for all texts keeps this complete; the rarest
    first brings the fewest texts together. ``size`` counts the shingles of the text and
    ``rest`` those from this one on.
    """
    counts = texts.sparkSession.sparkContext.broadcast(count_shingles(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most=SLICE_BYTES):
            hashes, borders = shingle_sets(batch.column(1).to_pylist())
            sizes = np.diff(borders)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((hashes, counts.value[hashes >> np.uint64(64 - CLASS_BITS)], owner))
            needed = sizes - -(-SIMILARITY_PERCENT * sizes // 100) + 1
            place = np.arange(len(hashes)) - borders[owner]
            use = place < needed[owner]
            size, of = sizes[owner[use]], batch.column(0).to_numpy()[owner[use]]
            columns = {"bucket": hashes[order][use].view(np.int64), "doc_id": of, "size": size, "rest": size - place[use]}
            yield pa.RecordBatch.from_pydict(columns)

    return texts.select("doc_id", "text").mapInArrow(run, "bucket long, doc_id long, size long, rest long")


def open_buckets(entries: DataFrame) -> DataFrame:
    """``bucket`` and its number of texts ``n``, where a bucket holds several components."""
    sums = entries.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    return sums.where("low < high").drop("low", "high")


def join_components(labels: DataFrame, pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``labels`` (``doc_id, component``) after the links among ``pairs``."""
    pairs = cut_lineage(pairs, "pairs")
    if pairs.isEmpty():
        return labels
    links = cut_lineage(confirm(pairs, texts), "links")
    if links.isEmpty():
        return labels
    # Links between documents become links between the components so far.
    ends = labels.select(F.col("doc_id").alias("a"), F.col("component").alias("from"))
    others = labels.select(F.col("doc_id").alias("b"), F.col("component").alias("to"))
    merged = links.join(ends, "a").join(others, "b").select(F.col("from").alias("a"), F.col("to").alias("b"))
    moves = connect(merged.where("a != b").distinct()).select(F.col("node").alias("component"), F.col("component").alias("now"))
    moved = labels.join(moves, "component", "left")
    return cut_lineage(moved.select("doc_id", F.coalesce("now", "component").alias("component")), "labels")


def connect_rest(labels: DataFrame, texts: DataFrame) -> DataFrame:
    """``labels`` after all links between ``texts``, found by their rare shingles.

    A shingle of few texts compares them all. One of many texts compares them with some
    of them, then with ever more, as long as they are in several components.
    """
    entries, centres = cut_lineage(rare_shingles(texts), "rare-shingles"), CENTRES
    while True:
        current = entries.join(labels, "doc_id")
        groups = open_buckets(current).select("bucket", F.ceil(F.col("n") / centres).alias("share"))
        members = current.join(groups, "bucket")
        members = members.withColumn("leads", F.pmod(F.xxhash64("doc_id"), F.col("share")) == 0)
        members = cut_lineage(members, "members")
        leaders = members.where("leads").select("bucket", *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "component", "size", "rest")])
        apart = (F.col("component_a") != F.col("component")) & (~F.col("leads") | (F.col("doc_id_a") < F.col("doc_id")))
        # In the bucket of the first shingle that two texts share, they can share no more than what follows.
        most = F.least("rest", "rest_a")
        alike = 100 * most >= SIMILARITY_PERCENT * (F.col("size") + F.col("size_a") - most)
        pairs = leaders.join(members, "bucket").where(apart & alike)
        pairs = pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id").alias("b")).distinct()
        labels = join_components(labels, pairs, texts)
        entries = members.where("share > 1").select("bucket", "doc_id", "size", "rest")
        if entries.isEmpty():
            return labels
        centres *= CENTRES


def find_components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links,
    the document itself included, and only that document is ``kept``. Texts without
    words (or null) are linked with nothing, and so are rows without ``doc_id``,
    which have no component and stay. Rows that repeat a ``doc_id`` share its
    component. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    sketched = cut_lineage(sketch(docs), "sketches")
    # Equal sets are one class, however many documents have them; only its first document is compared.
    with_words = sketched.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = with_words.groupBy("digest").agg(F.min("doc_id").alias("first"))
    firsts = with_words.join(classes, "digest").where(F.col("doc_id") == F.col("first"))
    entries = firsts.select("doc_id", F.explode("buckets").alias("bucket")).distinct()
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    # Both sides are stored, so that Spark can split a large bucket when it joins them.
    entries = cut_lineage(entries.join(cut_lineage(shared, "buckets"), "bucket"), "entries")
    involved = entries.select("doc_id").distinct()
    texts = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").join(involved, "doc_id"), "texts")
    labels = involved.withColumn("component", F.col("doc_id"))
    # The same document tends to be the centre of all its buckets, which keeps the pairs few.
    centres = entries.groupBy("bucket").agg(F.min("doc_id").alias("a"))
    pairs = entries.join(centres, "bucket").where("a != doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    labels = join_components(labels, pairs, texts)
    current = entries.join(labels, "doc_id")
    rest = current.join(open_buckets(current), "bucket").select("doc_id").distinct()
    labels = connect_rest(labels, cut_lineage(texts.join(rest, "doc_id"), "rest"))
    found = classes.join(labels, F.col("first") == F.col("doc_id"), "left")
    found = found.select("digest", F.coalesce("component", "first").alias("component_id"))
    joined = sketched.join(found, "digest", "left")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def keep_firsts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the document with the smallest ``doc_id``."""
    dropped = find_components(docs).where("not kept").select("doc_id").distinct()
    return docs.join(cut_lineage(dropped, "dropped"), "doc_id", "left_anti").select(*docs.columns)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents (see :func:`find_components`)."""
    return find_components(load_table(spark, tables_dir, "documents"))
