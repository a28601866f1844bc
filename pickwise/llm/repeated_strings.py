"""Remove strings of 50 bytes or more that an earlier document holds already.

Every string of ``LENGTH`` bytes has an anchor: the piece of ``ANCHOR`` bytes with
the least hash. Starts that follow each other mostly share it, and the stretch of
text that they cover is compared with the others of that anchor, so equal strings
always meet. First only hashes of the bytes around each anchor are exchanged:
stretches whose surroundings occur in no other document never leave their task.
The remaining ones go to the task in charge of their anchor and form a text whose Burrows-Wheeler transform gives the common prefixes of
neighbouring suffixes by increasing length, up to ``LENGTH``: what is not told
apart by then is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.pretokens import small_batches
from pickwise.llm.shingles import mix
from pickwise.session import load_table

LENGTH = 50
ANCHOR = 12
TASK_BYTES = 16_000_000
SORTED_BYTES = 1_000_000
# Texts whose hashes are worked out together, so that they stay in the processor's cache.
HASHED_BYTES = 400_000
MESSAGE = "task long, n long, head binary, bytes binary"


def _eight(data: np.ndarray, at: np.ndarray | int, n: int | None = None) -> np.ndarray:
    """Eight bytes from each place as one number; ``data`` ends in eight spare bytes."""
    every = np.ndarray((len(data) - 8,), "<u8", data, strides=(1,))
    return every[at] if n is None else every[at : at + n]


def _anchor_hash(data: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from each place, or from everywhere."""
    if at is None:
        n = len(data) - 8 - ANCHOR
        first, last = _eight(data, 0, n), _eight(data, ANCHOR - 8, n)
    else:
        first, last = _eight(data, at), _eight(data, at + ANCHOR - 8)
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + (last ^ (last >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of ranges with the given starts and sizes, one range after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def stretches(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of texts that follow each other in ``data``: text, place in ``data``, length, place of the anchor, hash."""
    hashes = _anchor_hash(data)
    width = LENGTH - ANCHOR + 1
    # Upper half of the hash, then the place: of equal hashes the first one counts, however long the text is.
    bits = np.uint64(32)
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    counts = np.maximum(sizes - LENGTH + 1, 0)
    start = _ranges(np.cumsum(sizes) - sizes, counts)
    text = np.repeat(np.arange(len(sizes)), counts)
    anchor = (least[start] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    runs = np.diff(np.append(new, len(start)))
    return text[new], start[new], runs + LENGTH - 1, anchor[new] - start[new], hashes[anchor[new]]


def all_stretches(data: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """:func:`stretches` for many texts, a few at a time."""
    ends = np.cumsum(sizes)
    found, first = [], 0
    while first < len(sizes):
        done = int(ends[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + HASHED_BYTES)))
        text, place, size, anchor, key = stretches(data[done : int(ends[last - 1]) + 64], sizes[first:last])
        found.append((text + first, place + done, size, anchor, key))
        first = last
    return [np.concatenate(x) for x in zip(*found)]


def repeated_classes(data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the number of the class of equal ``LENGTH``-byte prefixes of each.

    ``left`` counts the bytes from each place to the end of its stretch; strings
    never go on beyond that. Only suffixes with ``LENGTH`` bytes left have a meaning.
    """
    n = len(data)
    symbols = np.where(left > 0, data.astype(np.uint64) + np.uint64(1), np.uint64(0))
    padded = np.append(symbols, np.zeros(8, np.uint64))
    key = np.zeros(n, np.uint64)
    for k in range(7):
        key = (key << np.uint64(9)) | padded[k : k + n]
    depth = 7
    while True:
        order = np.argsort(key)
        rank = np.empty(n, np.uint64)
        ordered = key[order]
        rank[order] = np.cumsum(np.diff(ordered, prepend=ordered[:1]) != 0).astype(np.uint64) + np.uint64(1)
        if depth >= LENGTH:
            break
        key = (rank << np.uint64(32)) | np.append(rank[depth:], np.zeros(min(depth, n), np.uint64))[:n]
        depth *= 2
    transform = symbols[order - 1]
    # Where the suffix without its first symbol stands, for every suffix in order.
    back = np.argsort(transform.astype(np.uint16), kind="stable")
    first = transform[back]
    border = np.append(True, first[1:] != first[:-1])
    open_ = np.flatnonzero(~border)
    for _ in range(LENGTH - 1):
        # Neighbours whose rests were told apart at the length before are told apart now.
        group = np.cumsum(border)
        apart = group[back[open_]] != group[back[open_ - 1]]
        border[open_[apart]] = True
        open_ = open_[~apart]
    return order, np.cumsum(border) - 1


def earliest_equals(data: np.ndarray, place: np.ndarray, size: np.ndarray, anchor: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each stretch, the stretch of the smallest document with the same bytes and anchor (itself, if there is none)."""
    steps = range(0, 2 * LENGTH - ANCHOR, 8)
    digest = mix(anchor.astype(np.uint64) * np.uint64(131) + size.astype(np.uint64))
    for k in steps:
        digest = mix(digest ^ _eight(data, place + np.minimum(k, size - 8)))
    order = np.lexsort((doc, digest))
    digest = digest[order]
    new = np.diff(digest, prepend=~digest[:1]) != 0
    first = np.empty(len(order), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    # Equal digests only suggest equal bytes.
    others = np.flatnonzero(first != np.arange(len(first)))
    like = first[others]
    same = (size[others] == size[like]) & (anchor[others] == anchor[like])
    for k in steps:
        inside = np.minimum(k, np.minimum(size[others], size[like]) - 8)
        same &= _eight(data, place[others] + inside) == _eight(data, place[like] + inside)
    first[others[~same]] = others[~same]
    return first


def surroundings(data: np.ndarray, place: np.ndarray, size: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the bytes before and behind each anchor, with the anchor: number of the stretch, hash.

    Equal strings have their anchor at the same place. So they also agree in half
    of the other bytes before it, or in half of them behind it.
    """
    side = (LENGTH - ANCHOR) // 2
    width = ANCHOR + side
    numbers, hashes = [], []
    for begin in (anchor - side, anchor):
        able = np.flatnonzero((begin >= 0) & (begin + width <= size))
        at = place[able] + begin[able]
        value = np.zeros(len(able), np.uint64)
        for k in (*range(0, width - 8, 8), width - 8):
            value = mix(value ^ _eight(data, at + k))
        numbers.append(able)
        hashes.append(value)
    return np.concatenate(numbers), np.concatenate(hashes)


def in_several(values: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether another document has the same value, and whether an entry is the first of its value."""
    several, first = np.zeros(len(values), bool), np.zeros(len(values), bool)
    if len(values):
        order = np.lexsort((doc, values))
        starts = np.flatnonzero(np.append(True, np.diff(values[order]) != 0))
        ends = np.append(starts[1:], len(values))
        first[order[starts]] = True
        several[order] = np.repeat(doc[order[starts]] != doc[order[ends - 1]], ends - starts)
    return several, first


def repeats(data: np.ndarray, size: np.ndarray, anchor: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Repeated parts of stretches: number of the stretch, first byte in it and length.

    ``doc`` is the document of each stretch; a part repeats if a smaller one has it.
    """
    place = np.cumsum(size) - size
    repeated = doc > doc[earliest_equals(data, place, size, anchor, doc)]
    whole = np.flatnonzero(repeated)
    found = [(whole, np.zeros(len(whole), np.int64), size[whole])]
    # The others may still share a part with a stretch of other bytes.
    kinds = np.flatnonzero(~repeated)
    number, around = surroundings(data, place[kinds], size[kinds], anchor[kinds])
    kinds = kinds[np.unique(number[in_several(around, doc[kinds][number])[0]])]
    anchors = _anchor_hash(data, place[kinds] + anchor[kinds])
    order = np.argsort(anchors, kind="stable")
    kinds, anchors = kinds[order], anchors[order]
    ends = np.cumsum(size[kinds])
    begin = 0
    while begin < len(kinds):
        done = ends[begin - 1] if begin else 0
        end = int(np.searchsorted(ends, done + SORTED_BYTES))
        end = int(np.searchsorted(anchors, anchors[min(end, len(kinds) - 1)], side="right"))
        part = kinds[begin:end]
        begin = end
        sizes = size[part]
        text = data[_ranges(place[part], sizes)]
        of = np.repeat(np.arange(len(part)), sizes)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
        # A closing symbol after each stretch keeps strings apart.
        gaps = np.arange(len(text)) + of
        spaced, spaced_left = np.zeros(len(text) + len(part), np.uint8), np.zeros(len(text) + len(part), np.int64)
        spaced[gaps], spaced_left[gaps] = text, left
        suffix, klass = repeated_classes(spaced, spaced_left)
        use = spaced_left[suffix] >= LENGTH
        suffix, klass = suffix[use], klass[use]
        owner = np.searchsorted(np.cumsum(sizes + 1), suffix, side="right")
        docs = doc[part][owner]
        starts = np.flatnonzero(np.diff(klass, prepend=-1))
        earliest = np.repeat(np.minimum.reduceat(docs, starts), np.diff(np.append(starts, len(docs)))) if len(docs) else docs
        hit = np.sort(suffix[docs > earliest])
        runs = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
        lengths = np.diff(np.append(runs, len(hit))) + LENGTH - 1
        owner = np.searchsorted(np.cumsum(sizes + 1), hit[runs], side="right")
        found.append((part[owner], hit[runs] - (np.cumsum(sizes + 1) - sizes - 1)[owner], lengths))
    return tuple(np.concatenate(x) for x in zip(*found))


def spans_by_text(ids: np.ndarray, keys: np.ndarray, begin: np.ndarray, length: np.ndarray) -> pa.RecordBatch:
    """Spans packed into one row per text: ``doc_id, text_key, spans``."""
    order = np.lexsort((keys, ids))
    ids, keys = ids[order], keys[order]
    spans = np.stack([begin[order], length[order]], 1).astype("<i8")
    new = np.flatnonzero((np.diff(ids, prepend=0) != 0) | (np.diff(keys, prepend=0) != 0) | (np.arange(len(ids)) == 0))
    pieces = [spans[a:b].tobytes() for a, b in zip(new, np.append(new[1:], len(ids)))]
    return pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array(keys[new]), pa.array(pieces, pa.binary())], ["doc_id", "text_key", "spans"])


def joined_texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a batch behind each other, with spare bytes at the end, and their sizes."""
    texts = [t.encode() for t in batch.column("text").to_pylist()]
    return np.frombuffer(b"".join(texts) + bytes(64), np.uint8), np.array([len(t) for t in texts], np.int64)


def find_candidates(docs: DataFrame, tasks: int) -> DataFrame:
    """``doc_id, marks``: first bytes (64 bits each) of the stretches that may share a string with another document.

    Only hashes move here, no text. Those that many documents share leave each batch once.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in small_batches(batches, 1, 4 << 20):
            data, sizes = joined_texts(batch)
            if sizes.max(initial=0) < LENGTH:
                continue
            text, place, size, anchor, _ = all_stretches(data, sizes)
            number, around = surroundings(data, place, size, anchor)
            order = np.argsort(number, kind="stable")
            number, around = number[order], around[order]
            ids = batch.column(0).to_numpy()[text[number]]
            begin = (place - (np.cumsum(sizes) - sizes)[text])[number]
            several, first = in_several(around, ids)
            task = ((around >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)

            def row(own: np.ndarray, hashes: bytes | None) -> tuple:
                # Differences, and bytes of one worth side by side, pack well.
                head = np.stack([np.diff(ids[own], prepend=0), begin[own]]).astype("<i8")
                return int(task[own[0]]), len(own), pack(head.view(np.uint8).reshape(-1, 8).T.tobytes()), hashes

            rows = [row(np.flatnonzero(several), None)] if several.any() else []
            order = np.flatnonzero(first | ~several)
            order = order[np.argsort(task[order], kind="stable")]
            borders = np.flatnonzero(np.diff(task[order], prepend=-1, append=-1))
            for a, b in zip(borders, borders[1:]):
                own = order[a:b]
                # The task tells the upper bits apart, so 32 more will do at any size; equal ones by chance only cost a look.
                rows.append(row(own, around[own].astype("<u4").tobytes()))
            yield messages(rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for known, parts in by_task(batches):
            heads, hashes = [], []
            for n, packed, low in parts:
                head = np.frombuffer(unpack(packed), np.uint8).reshape(8, 2 * n).T.copy().view("<i8").reshape(2, n)
                heads.append(np.stack([np.cumsum(head[0]), head[1]]))
                if not known:
                    hashes.append(np.frombuffer(low, "<u4"))
            ids, begin = np.concatenate(heads, 1)
            if known:
                # Entries of a batch are in the order of its texts.
                new = np.flatnonzero(np.append(True, np.diff(ids) != 0))
            else:
                # One row for each: how many there are does not depend on the number of tasks.
                several, _ = in_several(np.concatenate(hashes), ids)
                ids, begin = ids[several], begin[several]
                new = np.arange(len(ids))
            borders = np.append(new, len(ids)).astype("<i4") * 8
            marks = pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(borders), pa.py_buffer(begin.astype("<i8"))])
            yield pa.RecordBatch.from_arrays([pa.array(ids[new]), marks], ["doc_id", "marks"])

    sent = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(send, MESSAGE)
    return sent.repartition(tasks, "task").sortWithinPartitions("task").mapInArrow(compare, "doc_id long, marks binary")


def messages(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of the schema ``MESSAGE``."""
    columns = zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["task", "n", "head", "bytes"])


def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, list[tuple]]]:
    """Messages of one task together; those without bytes, whose answer is known, one by one (first item true)."""
    current, held = None, []
    for batch in batches:
        for task, n, head, data in zip(*(c.to_pylist() for c in batch.columns)):
            if data is None:
                yield True, [(n, head, None)]
                continue
            if task != current and held:
                # Rows are sorted by task: the one before is complete.
                yield False, held
                held = []
            current = task
            held.append((n, head, data))
    if held:
        yield False, held


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, spans`` for the rows of ``docs`` (the same without ``spans``, and ``text``) with repeated strings.

    ``spans`` holds pairs of first byte and length, 64 bits each. There may be several rows for a document.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Stretches overlap: together they are about four times as long as the texts.
    tasks = int(4 * total / TASK_BYTES) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in small_batches(batches, 2, 4 << 20):
            batch = batch.filter(batch.column("marks").is_valid())
            data, sizes = joined_texts(batch)
            if sizes.max(initial=0) < LENGTH:
                continue
            stretch = all_stretches(data, sizes)
            starts = np.cumsum(sizes) - sizes
            marked = np.zeros(len(data), bool)
            for start, size, marks in zip(starts, sizes, batch.column("marks").to_pylist()):
                places = np.frombuffer(b"".join(marks), "<i8")
                # Rows may repeat a number with a shorter text.
                marked[start + places[places < size]] = True
            text, place, size, anchor, key = (x[marked[stretch[1]]] for x in stretch)
            if not len(text):
                continue
            ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            head = np.stack([ids[text], keys[text], place - starts[text], size, anchor]).astype("<i8")
            # Only the lower half of the hash is spread evenly, as anchors have the least hash around.
            task = ((key & np.uint64(0xFFFFFFFF)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)
            # A passage that very many documents share leaves each batch once. Its other copies are known to be repeated.
            known = ids[text] > ids[text][earliest_equals(data, place, size, anchor, ids[text])]
            rows = []
            if known.any():
                rows.append((int(task[0]), int(known.sum()), pack(head[:, known].tobytes()), None))
            order = np.flatnonzero(~known)
            order = order[np.argsort(task[order], kind="stable")]
            borders = np.flatnonzero(np.diff(task[order], prepend=-1, append=-1))
            for a, b in zip(borders, borders[1:]):
                own = order[a:b]
                rows.append((int(task[own[0]]), b - a, pack(head[:, own].tobytes()), pack(data[_ranges(place[own], size[own])].tobytes())))
            yield messages(rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for known, parts in by_task(batches):
            ids, keys, place, size, anchor = np.concatenate([np.frombuffer(unpack(h), "<i8").reshape(5, n) for n, h, _ in parts], 1)
            if known:
                yield spans_by_text(ids, keys, place, size)
                continue
            data = np.frombuffer(b"".join(unpack(d) for _, _, d in parts) + bytes(64), np.uint8)
            which, begin, length = repeats(data, size, anchor, ids)
            yield spans_by_text(ids[which], keys[which], place[which] + begin, length)

    marks = find_candidates(docs, tasks).groupBy("doc_id").agg(F.collect_list("marks").alias("marks"))
    # An outer join, as in remove_repeats: so both read the same shuffled texts.
    sent = docs.join(marks, "doc_id", "left").select("doc_id", "text_key", "text", "marks").mapInArrow(send, MESSAGE)
    return sent.repartition(tasks, "task").sortWithinPartitions("task").mapInArrow(compare, "doc_id long, text_key long, spans binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text without the bytes of strings that a document with a smaller ``doc_id`` holds.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, ``kept`` as binary, as a
    cut may fall inside a character. A null text counts as empty. Rows without
    ``doc_id`` neither lose nor take away anything. Rows that repeat a ``doc_id``
    leave each other alone. Other columns are ignored. A text is treated whole,
    however long it is; a task needs memory for several times its longest text.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("text_key", F.xxhash64("text"))
    spans = find_repeats(keyed).groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "spans")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = np.frombuffer(text.encode(), np.uint8)
                found = np.frombuffer(b"".join(spans or ()), "<i8").reshape(-1, 2)
                change = np.bincount(found[:, 0], minlength=len(data) + 1) - np.bincount(found.sum(1), minlength=len(data) + 1)
                gone = np.cumsum(change)[: len(data)] > 0
                rows.append((len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), data[~gone].tobytes()))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (*[pa.int64()] * 3, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    own = F.transform(F.filter("found", lambda x: x["text_key"] == F.col("text_key")), lambda x: x["spans"])
    joined = keyed.join(spans, "doc_id", "left").select("doc_id", "text", own.alias("spans"))
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated strings of all documents: bytes and spans removed, and a digest of what is left."""
    left = remove_repeats(load_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
