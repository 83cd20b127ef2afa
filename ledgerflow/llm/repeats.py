"""Removes passages that an earlier place of the corpus already holds.

A window is ``window`` consecutive words of one document. Consecutive windows
with the same minimiser (the smallest hash among their short word runs) travel
together as one packed string to the minimiser's bucket; equal windows have
equal minimisers, so they meet in one bucket, where sorting finds each window's
first place exactly. A task first drops windows that it has itself seen before,
so a passage that fills a third of the corpus reaches its bucket once per task.
A phrase shorter than a window may still bring very many different windows to
one bucket; such a bucket is split by the hash of the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import SPACED, Words, chunks, packed, run_hash, run_starts, split_words

WINDOW = 20
#: Words of the runs that minimisers are chosen from: long enough that no run is frequent by chance.
RUN = 4
#: Text that one bucket should receive.
BUCKET_BYTES = 2_000_000
TASK_BYTES = 6_000_000
#: Windows above which a bucket is split, and windows that each of its parts should receive.
CROWDED, PART_WINDOWS = 600_000, 50_000

_PARTS = "bucket long, docs binary, starts binary, text binary, seen binary"
_SPANS = "doc_id long, start int, words int"


def _later_windows(w: Words, at: np.ndarray, order: np.ndarray, window: int) -> np.ndarray:
    """Which windows beginning at words ``at`` equal an earlier one, by rank ``order``."""
    whole = run_hash(w.hash, window)[at] if len(at) else np.empty(0, np.uint64)
    by = np.lexsort((order, whole))
    same = np.zeros(len(at), bool)
    same[1:] = whole[by][1:] == whole[by][:-1]
    leader = by[np.maximum.accumulate(np.where(same, 0, np.arange(len(by))))] if len(by) else by
    later, lead = by[same], leader[same]
    for i in range(window):  # hashes of whole windows may collide; those of all their words don't
        equal = w.hash[at[later] + i] == w.hash[at[lead] + i]
        later, lead = later[equal], lead[equal]
    out = np.zeros(len(at), bool)
    out[later] = True
    return out


def _spans(doc: np.ndarray, start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins windows that begin at consecutive words: document, first word, number of words covered."""
    by = np.lexsort((start, doc))
    doc, start = doc[by], start[by]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    head = np.flatnonzero(new)
    n = np.diff(np.append(head, len(doc)))
    return doc[head], start[head], n + window - 1


def _minimisers(w: Words, window: int) -> np.ndarray:
    """The smallest hash among the short runs of the window beginning at each word."""
    low = run_hash(w.hash, RUN)
    span, reach = 1, window - RUN + 1
    while span < reach:  # smallest of the next `reach` runs, by doubling
        step = min(span, reach - span)
        low = np.minimum(low[: len(low) - step], low[step:])
        span += step
    return low


def _count(window: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in chunks(batches, "text", TASK_BYTES):
            w = split_words(part.column("text"), SPACED)
            at = run_starts(w.first, window)
            if len(at):
                whole = run_hash(w.hash, window)[at]
                some = np.flatnonzero(whole % np.uint64(8) == 0)  # an eighth of all different windows is enough to tell crowded buckets
                _, once = np.unique(whole[some], return_index=True)
                total += 8 * np.bincount((_minimisers(w, window)[at[some[once]]] % np.uint64(buckets)).astype(np.int64), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "windows"])

    return run


def _send(window: int, buckets: int, splits: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3)
        for part in chunks(batches, "text", TASK_BYTES):
            part = part.sort_by("doc_id")
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            w = split_words(part.column("text"), SPACED)
            at = run_starts(w.first, window)
            if not len(at):
                continue
            later = _later_windows(w, at, np.arange(len(at)), window)
            doc, start = ids[w.row[at]], at - w.first[w.row[at]]
            seen = np.stack(_spans(doc[later], start[later], window)).astype(np.int64)
            at, doc, start = at[~later], doc[~later], start[~later]
            low = _minimisers(w, window)[at]
            bucket = (low % np.uint64(buckets)).astype(np.int64)
            if (splits > 1).any():
                bucket += buckets * (run_hash(w.hash, window)[at] % splits[bucket].astype(np.uint64)).astype(np.int64)
            new = np.ones(len(at), bool)
            new[1:] = (low[1:] != low[:-1]) | (at[1:] != at[:-1] + 1) | (bucket[1:] != bucket[:-1])
            head = np.flatnonzero(new)
            last = at[np.append(head[1:], len(at)) - 1] + window - 1 if len(at) else at
            text, _ = packed(w)
            size = w.end - w.start + 1
            begin = np.cumsum(size) - size
            bucket = bucket[head]
            by = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[by], prepend=-1))
            rows = []
            for group in np.split(by, cuts[1:]) if len(by) else []:
                a, b = begin[at[head[group]]], (begin + size)[last[group]] - 1
                strings = b"\n".join([text[x:y] for x, y in zip(a.tolist(), b.tolist())])
                rows.append((int(bucket[group[0]]), doc[head[group]].tobytes(), start[head[group]].tobytes(), squeeze.compress(strings), b""))
            rows.append((int(ids[0]) % buckets, b"", b"", b"", seen.tobytes()))
            for i in range(0, len(rows), 64):
                columns = list(zip(*rows[i : i + 64]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                    ["bucket", "docs", "starts", "text", "seen"],
                )

    return run


def _meet(window: int):
    def run(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor()
        parts = table.to_pydict()
        strings = [s for t in parts["text"] if t for s in unpack.decompress(t).split(b"\n")]
        doc = np.frombuffer(b"".join(parts["docs"]), np.int64)
        start = np.frombuffer(b"".join(parts["starts"]), np.int64)
        w = split_words(pa.array(strings, pa.large_binary()), SPACED)
        at = run_starts(w.first, window)
        row = w.row[at]
        place = start[row] + at - w.first[row]
        order = np.empty(len(at), np.int64)
        order[np.lexsort((place, doc[row]))] = np.arange(len(at))
        later = _later_windows(w, at, order, window)
        found = np.stack(_spans(doc[row][later], place[later], window)).astype(np.int64)
        seen = [np.frombuffer(s, np.int64).reshape(3, -1) for s in parts["seen"] if s]
        d, s, n = np.concatenate([found, *seen], axis=1)
        return pa.table({"doc_id": d, "start": s.astype(np.int32), "words": n.astype(np.int32)})

    return run


def _dealt(documents: DataFrame, window: int, crowded: int = CROWDED, part_windows: int = PART_WINDOWS) -> DataFrame:
    """All windows, packed, with the bucket where each meets its equals; none receives many more than ``crowded`` different ones."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(16, size // BUCKET_BYTES)
    texts = documents.select("doc_id", "text")
    counts = texts.mapInArrow(_count(window, buckets), "bucket long, windows long").groupBy("bucket").agg(F.sum("windows").alias("windows"))
    splits = np.ones(buckets, np.int64)
    for bucket, windows in counts.where(F.col("windows") > crowded).collect():
        splits[bucket] = -(-windows // part_windows)
    return texts.mapInArrow(_send(window, buckets, splits), _PARTS)


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, start, words)``: runs of words covered by windows that also begin earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the
    same one. Spans of a document may overlap. Null and short texts have none.
    """
    return _dealt(documents, window).groupBy("bucket").applyInArrow(_meet(window), _SPANS)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text", TASK_BYTES):
        w = split_words(part.column("text"), SPACED)
        spans = part.column("spans")
        lists = spans.flatten()
        row = np.repeat(np.arange(part.num_rows), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        begin = w.first[row] + lists.field("start").to_numpy(zero_copy_only=False)
        depth = np.zeros(len(w.start) + 1, np.int64)
        np.add.at(depth, begin, 1)
        np.add.at(depth, begin + lists.field("words").to_numpy(zero_copy_only=False), -1)
        keep = np.cumsum(depth)[:-1] == 0
        text, cuts = packed(w, keep)
        kept = [text[a : max(a, b - 1)] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
        n = np.diff(w.first)
        left = np.diff(np.append(0, np.cumsum(keep))[w.first])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(n), pa.array(n - left), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: every document without words of repeated windows.

    ``doc_id`` must be unique and not null. Words are runs without ASCII white
    space; those kept are joined by one space. A null text has no words and
    gives an empty one. Other columns are ignored; an empty table gives none.
    """
    spans = repeated_spans(documents, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "words")).alias("spans"))
    joined = documents.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string")


def digest(kept: DataFrame) -> DataFrame:
    """Replaces the kept text by its SHA-256."""
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
