"""Passages that documents repeat, from suffix arrays and their interval trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synscope.llm.frames import SMALLEST_ID, document_id, pack, stored, unpack

MIN_BYTES = 50
# An anchor is so many bytes of each string of MIN_BYTES: those with the lowest hash.
ANCHOR_BYTES = 8
# Text that one group of anchors is meant to cover.
GROUP_BYTES = 1_500_000
# Text in which the anchors that many fragments share are looked for.
SAMPLE_BYTES = 16_000_000
# Text that is cut at once, unless a single document is longer.
PORTION_BYTES = 8_000_000
# Fragments whose suffixes are sorted at once, more only where one anchor has more.
SORTED_FRAGMENTS = 4000
# Suffixes in maximal repeats that are looked at together, more only where one repeat has more.
REPEATED_SUFFIXES = 500_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.empty(0, np.uint64)


def rolling_hashes(text: bytes | pa.Buffer, size: int) -> np.ndarray:
    """A hash of each string of ``size`` bytes."""
    if size >= 8 and len(text) >= 8:  # eight bytes are one number
        hashes, done = np.ndarray(len(text) - 7, "<u8", text, strides=1).astype(np.uint64), 8
    else:
        hashes, done = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1
    while done < size:  # hashes of up to twice as many bytes each time
        step = min(done, size - done)
        hashes = (hashes[: len(hashes) - step] * _MIX) ^ (hashes[step:] + (hashes[step:] >> np.uint64(29)))
        done += step
    return (hashes ^ (hashes >> np.uint64(32))) * _MIX


def anchor_hashes(text: bytes, size: int = MIN_BYTES, anchor: int = ANCHOR_BYTES, crowded: np.ndarray = _NONE) -> np.ndarray:
    """For each string of ``size`` bytes, the lowest hash of the strings of ``anchor`` bytes in it.

    Where that is one of ``crowded`` (sorted), a longer anchor takes its place,
    and where that is crowded too, the whole string.
    """

    def lowest(anchor: int) -> np.ndarray:
        found, done, wide = rolling_hashes(text, anchor), 1, size - anchor + 1
        while done < wide:
            step = min(done, wide - done)
            found = np.minimum(found[: len(found) - step], found[step:])
            done += step
        return found

    found = lowest(anchor)
    for longer in ((anchor + size) // 2, size) if len(crowded) else ():
        heads = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        full = crowded[np.minimum(np.searchsorted(crowded, found[heads]), len(crowded) - 1)] == found[heads]
        if not full.any():
            break
        found = np.where(np.repeat(full, np.diff(np.append(heads, len(found)))), lowest(longer), found)
    return found


def anchored_fragments(text: bytes, size: int = MIN_BYTES, anchor: int = ANCHOR_BYTES, crowded: np.ndarray = _NONE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text into overlapping fragments that hold each string of ``size`` bytes once.

    Strings that follow each other and have the same anchor share a fragment.
    The anchor depends on the string alone, so equal strings of other texts are
    in fragments with an equal anchor. Returns the anchors' hashes and the
    fragments' starts and ends.
    """
    if len(text) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    lowest, wide = anchor_hashes(text, size, anchor, crowded), size - anchor + 1
    # In periodic text an anchor goes on and on; its fragments don't.
    starts = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    runs = np.diff(np.append(starts, len(lowest)))
    pieces = -(-runs // wide)
    starts = np.repeat(starts, pieces) + wide * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    ends = np.append(starts[1:], len(lowest)) + size - 1
    return lowest[starts], starts, ends


def on_end(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """The bytes of all binary ``texts`` in a row, and where each text starts and the last one ends."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1].astype(np.int64)
    return texts.buffers()[2][bounds[0] : bounds[-1]], bounds - bounds[0]


def fragment_anchors(fragments: pa.Array, size: int = MIN_BYTES, anchor: int = ANCHOR_BYTES, crowded: np.ndarray = _NONE) -> np.ndarray:
    """The anchors by which :func:`anchored_fragments` cut these fragments.

    All strings of ``size`` bytes in a fragment have the same anchor, so it is
    the lowest hash in the whole fragment.
    """
    found = [_NONE]
    for first in range(0, len(fragments), SORTED_FRAGMENTS):
        text, bounds = on_end(fragments.slice(first, SORTED_FRAGMENTS))

        def lowest(anchor: int) -> np.ndarray:
            # Strings that begin in one fragment and end in the next are in the parts between.
            parts = np.stack([bounds[:-1], bounds[1:] - anchor + 1], axis=1).ravel()[:-1]
            return np.minimum.reduceat(rolling_hashes(text, anchor), parts)[::2]

        anchors = lowest(anchor)
        for longer in ((anchor + size) // 2, size) if len(crowded) else ():
            full = np.isin(anchors, crowded)
            if not full.any():
                break
            anchors = np.where(full, lowest(longer), anchors)
        found.append(anchors)
    return np.concatenate(found)


def crowded_anchors(docs: DataFrame, size: int, min_bytes: int = MIN_BYTES) -> np.ndarray:
    """Anchors that over ``GROUP_BYTES`` of different fragments are likely to share, sorted.

    They are estimated from a sample of the texts, which have ``size`` bytes in
    all. What is repeated doesn't depend on them, only how evenly the search for
    it is spread.
    """
    share = min(1.0, SAMPLE_BYTES / max(size, 1))
    short = min(ANCHOR_BYTES, min_bytes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"]:
                raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
                for anchor in (short, (short + min_bytes) // 2):
                    anchors, starts, ends = anchored_fragments(raw, min_bytes, anchor)
                    fragments = pa.array([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), fragments], names=["anchor", "fragment"])

    sample = docs.select("text").sample(share, seed=1) if share < 1 else docs.select("text")
    found = sample.mapInArrow(cut, "anchor long, fragment binary")
    found = found.select("anchor", F.xxhash64("fragment").alias("kind"), F.octet_length("fragment").alias("n")).distinct()
    crowded = found.groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") > GROUP_BYTES * share)
    return np.sort(np.array([r["anchor"] for r in crowded.select("anchor").collect()], np.int64).view(np.uint64))


def suffix_array(texts: list[bytes] | pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted suffixes of all texts that share their first ``size`` bytes with others, with common prefixes.

    Suffixes whose first ``size`` bytes have a hash of their own can't share them.
    Returns for each suffix its text, its start, the byte before it (-1 at the
    start of a text) and the length of the prefix it shares with the next one.
    """
    joined, bounds = on_end(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.binary()))
    lengths = np.diff(bounds)
    per_text = lengths - size + 1
    owner = np.repeat(np.arange(len(texts)), per_text)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    widest = int(lengths.max())
    whole = np.frombuffer(joined.to_pybytes() + bytes(widest), np.uint8)
    at = bounds[owner] + start
    _, same, copies = np.unique(rolling_hashes(whole.tobytes(), size)[at], return_inverse=True, return_counts=True)
    often = copies[same] > 1
    owner, start, at = owner[often], start[often], at[often]
    rows = np.lib.stride_tricks.sliding_window_view(whole, widest)[at]
    left = lengths[owner] - start
    rows = np.where(np.arange(widest) < left[:, None], rows, 0)
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{widest}").ravel(), kind="stable")
    rows, left = rows[order], left[order]
    differ = np.hstack([rows[1:] != rows[:-1], np.ones((max(len(rows) - 1, 0), 1), bool)]).argmax(axis=1)
    shared = np.append(np.minimum(differ, np.minimum(left[1:], left[:-1])), 0)
    before = np.where(start > 0, whole[at - 1].astype(np.int64), -1)
    return owner[order], start[order], before[order], shared


def maximal_repeats(before: np.ndarray, shared: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """Scan the common prefixes with a stack and yield each maximal repeat: first suffix, last suffix, length.

    Every interval of suffixes that share more bytes with each other than with
    those around them is a node of the interval tree. It is a maximal repeat
    where the bytes before its suffixes differ, so that it can't be extended to
    the left either.
    """
    # Up to each suffix, how often the byte before it was not that of its neighbour.
    changes = np.cumsum(np.append(0, (before[1:] != before[:-1]) | (before[1:] < 0) | (before[:-1] < 0)))
    stack: list[tuple[int, int]] = []
    edges = np.flatnonzero(shared >= size)
    ends = np.flatnonzero(np.append(np.diff(edges) > 1, True)) if len(edges) else edges
    for begin, end in zip(np.append(0, ends[:-1] + 1), ends):
        for i in [*edges[begin : end + 1].tolist(), None]:
            length, first = (int(shared[i]), i) if i is not None else (0, 0)
            last = i if i is not None else int(edges[end]) + 1
            while stack and stack[-1][1] > length:
                first, known = stack.pop()
                if changes[last] > changes[first]:
                    yield first, last, known
            if length and (not stack or stack[-1][1] < length):
                stack.append((first, length))


def repeated_parts(ids: np.ndarray, fragments: pa.Array, min_bytes: int) -> np.ndarray:
    """Rows (fragment, start in it, length) for what a fragment repeats from smaller ids.

    Fragments are shorter than twice ``min_bytes``, so the repeats in one overlap
    and make up a single part.
    """
    coded = fragments.dictionary_encode()
    kind, kinds = coded.indices.to_numpy(), coded.dictionary
    first = np.full(len(kinds), np.iinfo(np.int64).max)
    np.minimum.at(first, kind, ids)
    # Equal fragments are one text of the suffix array, which stands for the smallest id.
    low, high = np.full(len(kinds), np.iinfo(np.int64).max), np.zeros(len(kinds), np.int64)
    owner, start, before, shared = suffix_array(kinds, min_bytes)
    repeats = np.array([*maximal_repeats(before, shared, min_bytes)], np.int64).reshape(-1, 3)
    portion = np.cumsum(repeats[:, 1] - repeats[:, 0] + 1) // REPEATED_SUFFIXES
    for part in np.split(repeats, np.flatnonzero(np.diff(portion)) + 1) if len(repeats) else []:
        begin, end, length = part.T
        sizes = end - begin + 1
        heads = np.cumsum(sizes) - sizes
        suffix = np.arange(sizes.sum()) + np.repeat(begin - heads, sizes)
        inside, at, length = owner[suffix], start[suffix], np.repeat(length, sizes)
        later = first[inside] > np.repeat(np.minimum.reduceat(first[inside], heads), sizes)
        np.minimum.at(low, inside[later], at[later])
        np.maximum.at(high, inside[later], (at + length)[later])
    # The other equal fragments are repeated as a whole.
    copy = ids != first[kind]
    low, high = np.where(copy, 0, low[kind]), np.where(copy, pc.binary_length(fragments).to_numpy(), high[kind])
    found = np.flatnonzero(high)
    return np.stack([found, low[found], high[found] - low[found]], axis=1)


def settle_copies(ids: np.ndarray, versions: np.ndarray, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort out equal fragments, so that one of them can stand for the others.

    Returns the rows to search on, the rows that repeat a smaller id as a whole,
    and pairs (row, row to search on) for what one text holds several times.
    """
    kind = fragments.dictionary_encode().indices.to_numpy()
    first = np.full(len(kind), np.iinfo(np.int64).max)
    np.minimum.at(first, kind, ids)
    copies, rest = np.flatnonzero(ids != first[kind]), np.flatnonzero(ids == first[kind])
    # The smallest id repeats nothing, so one text can stand for all that have it.
    text = np.where(ids[rest] == SMALLEST_ID, 0, versions[rest])
    order = np.lexsort((text, kind[rest]))
    rest, text = rest[order], text[order]
    head = np.append(True, (kind[rest][1:] != kind[rest][:-1]) | (text[1:] != text[:-1]))[: len(rest)]
    stands = rest[head][np.cumsum(head) - 1]
    return np.sort(rest[head]), copies, np.stack([rest[~head], stands[~head]])


def dealt_fragments(docs: DataFrame, min_bytes: int = MIN_BYTES) -> tuple[DataFrame, int, np.ndarray]:
    """Fragments of all texts, dealt to groups by their anchors, and what is known of copies.

    Returns a table of ``group`` and ``fragments``, an Arrow stream of the
    fragments of many documents, compressed; the number of groups; and the
    crowded anchors. Of equal fragments that are cut together only those of the
    smallest id go to the group of their anchor. Rows for the others are final
    and go to groups with higher numbers.
    """
    anchor_bytes = min(ANCHOR_BYTES, min_bytes)
    fields = pa.schema({"id": pa.int64(), "version": pa.int64(), "start": pa.int64(), "fragment": pa.binary()})
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_BYTES))
    crowded = crowded_anchors(docs, size, min_bytes) if groups > 1 else _NONE

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            portion = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // PORTION_BYTES
            heads = np.flatnonzero(np.append(True, np.diff(portion) != 0)) if len(portion) else []
            for first, last in zip(heads, [*heads[1:], len(portion)]):
                yield from parcel(batch.slice(first, last - first))

    def packed(group: int, table: pa.Table) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=1))) as out:
            out.write_table(table)
        return pa.RecordBatch.from_arrays([pa.array([group], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["group", "fragments"])

    def parcel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        group, row, start, fragments = [], [], [], []
        for i, text in enumerate(batch["text"]):
            raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
            anchors, starts, ends = anchored_fragments(raw, min_bytes, anchor_bytes, crowded)
            group.append((anchors % np.uint64(groups)).astype(np.int64))
            row.append(np.full(len(starts), i))
            start.append(starts)
            fragments += [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        if not fragments:
            return
        dealt, rows, starts = np.concatenate(group), np.concatenate(row), np.concatenate(start)
        fragments = pa.array(fragments, pa.binary())
        ids, versions = batch["id"].to_numpy()[rows], batch["version"].to_numpy()[rows]
        searched, copies, (again, stands) = settle_copies(ids, versions, fragments)
        if len(copies) + len(again):
            known = np.concatenate([copies, again])
            lengths = np.append(pc.binary_length(fragments).to_numpy()[copies], np.zeros(len(again), np.int64))
            settled = [ids[known], versions[known], starts[np.concatenate([copies, stands])], starts[known], lengths]
            yield packed(groups + int(versions[0]) % groups, pa.table(settled, names=["id", "version", "fragment", "start", "length"]))
        table = pa.table([ids, versions, starts, fragments], schema=fields)
        order = searched[np.argsort(dealt[searched], kind="stable")]
        heads = np.flatnonzero(np.append(True, np.diff(dealt[order]) != 0)).tolist()
        for a, b in zip(heads, [*heads[1:], len(order)]):
            yield packed(int(dealt[order[a]]), table.take(pa.array(order[a:b])))

    rows = docs.select(document_id().alias("id"), F.xxhash64("text").alias("version"), "text")
    return rows.mapInArrow(cut, "group long, fragments binary"), groups, crowded


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """What documents repeat, in at least ``min_bytes`` bytes on end, from documents with smaller ids.

    ``docs`` needs ``doc_id`` and ``text``; texts count as UTF-8 bytes. Returns
    ``id`` (``doc_id``; null as the smallest number), ``version`` (hash of the
    text), ``fragment`` (where the fragment starts), ``start`` and ``length``.
    The maximal repeats are those within the fragments that
    :func:`anchored_fragments` cuts; the rows of a longer passage overlap, so
    their union is the whole of it. A row of length 0 says that the text has an
    equal fragment at ``start``, which repeats the same: see :func:`all_spans`.
    """
    anchor_bytes = min(ANCHOR_BYTES, min_bytes)
    parcels, groups, crowded = dealt_fragments(docs, min_bytes)

    def search(key: tuple[pa.Scalar, ...], parcels: pa.Table) -> pa.Table:
        table = pa.concat_tables([pa.ipc.open_stream(x.as_buffer()).read_all() for x in parcels["fragments"]]).combine_chunks()
        if key[0].as_py() >= groups:
            return table
        fragments = table["fragment"].combine_chunks()
        anchors = fragment_anchors(fragments, min_bytes, anchor_bytes, crowded)
        ids = table["id"].to_numpy()
        order = np.lexsort((ids, anchors))
        heads = np.flatnonzero(np.append(True, np.diff(anchors[order]) != 0))
        sizes = np.diff(np.append(heads, len(order)))
        shared = ids[order[heads]] != ids[order[heads + sizes - 1]]
        order, sizes = order[np.repeat(shared, sizes)], sizes[shared]
        # Whole anchors, so many that they make up a portion.
        portion = np.cumsum(sizes) // SORTED_FRAGMENTS
        ends = np.cumsum(sizes)[np.append(np.diff(portion) != 0, True)] if len(sizes) else []
        found = [np.empty((0, 3), np.int64)]
        for a, b in zip([0, *ends[:-1]], ends):
            rows = order[a:b]
            part = repeated_parts(ids[rows], fragments.take(pa.array(rows)), min_bytes)
            part[:, 0] = rows[part[:, 0]]
            found.append(part)
        row, at, length = np.concatenate(found).T
        picked = table.select(["id", "version", "start"]).take(pa.array(row))
        return pa.table({"id": picked["id"], "version": picked["version"], "fragment": picked["start"], "start": picked["start"].to_numpy() + at, "length": length})

    return parcels.groupBy("group").applyInArrow(search, "id long, version long, fragment long, start long, length long")


def all_spans(found: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Starts and lengths of all that one text repeats, sorted, from its rows of :func:`repeated_passages`."""
    parts = {x["fragment"]: (x["start"] - x["fragment"], x["length"]) for x in found if x["length"]}
    spans = [(x["start"], x["length"]) for x in found if x["length"]]
    for x in found:
        if not x["length"] and x["fragment"] in parts:
            at, length = parts[x["fragment"]]
            spans.append((x["start"] + at, length))
    return sorted(spans)


def drop_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove what a document repeats from documents with a smaller ``doc_id``.

    Each byte goes that lies in a string of ``min_bytes`` bytes which also
    starts in such a document; all strings are judged on the texts as they come.
    Rows with equal ``doc_id`` are one document and don't count against each other.

    Returns the columns of ``docs``, and ``kept`` (the remaining bytes; cuts can
    fall inside a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed
    runs). Columns of these names are replaced. A null text is an empty one.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                raw = (text or "").encode("utf-8", "surrogatepass")
                pieces, end, removed, runs = [], 0, 0, 0
                for start, length in all_spans(spans or []):
                    runs += start > end or not runs
                    pieces.append(raw[end:start])
                    removed += max(0, start + length - max(end, start))
                    end = max(end, start + length)
                kept.append(b"".join([*pieces, raw[end:]]))
                counts.append((len(raw), removed, runs))
            n = np.array(counts, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(kept, pa.binary()), *map(pa.array, n)], names=["row", "kept", "n_bytes", "n_removed", "n_spans"])

    spans = stored(repeated_passages(docs, min_bytes), "repeated_spans")
    spans = spans.groupBy("id", "version").agg(F.collect_list(F.struct("fragment", "start", "length")).alias("spans"))
    rows = pack(docs, id=document_id(), version=F.xxhash64("text")).join(spans, ["id", "version"], "left").select("row", F.col("row.text").alias("text"), "spans")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long"
    done = rows.mapInArrow(remove, schema)
    return unpack(done, **{name: F.col(name) for name in ("kept", "n_bytes", "n_removed", "n_spans")})
