"""Finds stretches of words that repeat with a fixed period, and collapses them to their first period.

Every such run holds a Lyndon word as long as its period, under one order of the
words or its reverse. Baier's grouping, the first phase of a suffix sorter, gives
the longest Lyndon word at every place; longest common extensions to both sides
then tell how far each one's repetition reaches.

Only words that can belong to a run are grouped: a run of ``least`` words or more
repeats some ``least // 2`` words in a row, so all others are left out beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import SPACED, Words, chunks, mix, packed, run_hash, run_starts, split_words

#: Words that a run must have at least.
LEAST = 12

_RUNS = "array<struct<start: long, length: long, period: long>>"


def lyndon_lengths(letters: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at every place of several strings, written one after another.

    ``letters`` are numbers from 0 without gaps, ``heads`` the places where the strings begin.
    Groups of equal Lyndon words are taken from the largest on. Where copies
    of the group's word follow a smaller word, that one absorbs them and moves
    to a new group just above its old one: more copies, higher group.
    """
    n = len(letters)
    group = letters.tolist()
    size = int(letters.max(initial=-1)) + 1
    by = np.argsort(letters, kind="stable")
    members = [part.tolist() for part in np.split(by, np.cumsum(np.bincount(letters, minlength=size))[:-1])] if n else []
    below, above = list(range(-1, size - 1)), list(range(1, size + 1))
    links = np.arange(-1, n + 1)
    before, after = links[:n].copy(), links[2:].copy()
    before[heads] = -1
    after[heads[1:] - 1] = -1
    if n:
        after[-1] = -1
    before, after = before.tolist(), after.tolist()
    length = [1] * n
    top = size - 1
    while top >= 0:
        grown: dict[tuple[int, int], list[int]] = {}
        for i in members[top]:
            if group[i] != top:
                continue  # has moved to a higher group since
            smaller = before[i]
            if smaller >= 0 and group[smaller] == top:
                continue  # a further copy, counted with the first
            copies, end = 1, after[i]
            while end >= 0 and group[end] == top:
                copies += 1
                end = after[end]
            if end >= 0:
                before[end] = smaller
            if smaller >= 0:
                after[smaller] = end
                length[smaller] += copies * length[i]
                grown.setdefault((group[smaller], copies), []).append(smaller)
        for old, copies in sorted(grown, reverse=True) if len(grown) > 1 else grown:
            moved, new = grown[old, copies], len(members)
            members.append(moved)
            for i in moved:
                group[i] = new
            higher = above[old]
            below.append(old)
            above.append(higher)
            above[old] = new
            below[higher] = new
        members[top] = ()
        top = below[top]
    return np.array(length, np.int64)


def _repeating(w: Words, gram: int) -> np.ndarray:
    """Words inside any ``gram`` consecutive ones that the same row holds more than once."""
    covered = np.zeros(len(w.start) + 1, np.int64)
    at = run_starts(w.first, gram)
    if len(at):
        key = mix(run_hash(w.hash, gram)[at] + w.row[at].astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
        by = np.argsort(key)
        same = key[by][1:] == key[by][:-1]
        again = np.zeros(len(at), bool)
        again[by[1:][same]] = True
        again[by[:-1][same]] = True
        np.add.at(covered, at[again], 1)
        np.add.at(covered, at[again] + gram, -1)
    return np.flatnonzero(np.cumsum(covered)[:-1])


def _extensions(h: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many values from ``left`` and ``right`` on are equal, and how many just before them."""
    levels = [h]
    while len(levels[-1]) > (step := 1 << (len(levels) - 1)):
        levels.append(mix(levels[-1][:-step] * np.uint64(0xD6E8FEB86659FD93) + levels[-1][step:]))
    on, back = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        level, step = levels[k], 1 << k
        fits = np.flatnonzero(right + on < len(level))
        on[fits[level[left[fits] + on[fits]] == level[right[fits] + on[fits]]]] += step
        fits = np.flatnonzero(left - back - step >= 0)
        back[fits[level[left[fits] - back[fits] - step] == level[right[fits] - back[fits] - step]]] += step
    return on, back


def find_runs(w: Words, least: int = LEAST) -> np.ndarray:
    """``[run, (row, start, length, period)]`` for all rows, by row, start and period."""
    at = _repeating(w, max(1, least // 2))
    if not len(at):
        return np.empty((0, 4), np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (w.row[at[1:]] != w.row[at[:-1]])
    heads = np.flatnonzero(new)
    _, letters = np.unique(w.hash[at], return_inverse=True)
    # One value that occurs nowhere else ends every stretch, so that no extension leaves it.
    place = np.arange(len(at)) + np.cumsum(new)
    h = mix(np.arange(len(at) + len(heads) + 1, dtype=np.uint64))
    h[place] = w.hash[at]
    found = []
    for order in (letters, letters.max() - letters):
        period = lyndon_lengths(order, heads)
        inside = np.flatnonzero(place + period < len(h))
        left, period = place[inside], period[inside]
        on, back = _extensions(h, left, left + period)
        length = on + back + period
        good = length >= np.maximum(least, 2 * period)
        found.append(np.stack([left - back, length, period], 1)[good])
    runs = np.unique(np.concatenate(found), axis=0)
    word = np.zeros(len(h), np.int64)
    word[place] = at
    first = word[runs[:, 0]]
    row = w.row[first]
    out = np.column_stack([row, first - w.first[row], runs[:, 1], runs[:, 2]])
    return out[np.lexsort((out[:, 3], out[:, 1], out[:, 0]))]


def _collapse(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            w = split_words(part.column("text"), SPACED)
            runs = find_runs(w, least)
            begin = w.first[runs[:, 0]] + runs[:, 1]
            depth = np.zeros(len(w.start) + 1, np.int64)
            np.add.at(depth, begin + runs[:, 3], 1)
            np.add.at(depth, begin + runs[:, 2], -1)
            text, cuts = packed(w, np.cumsum(depth)[:-1] == 0)
            kept = [text[a : max(a, b - 1)] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
            fields = [pa.array(runs[:, k]) for k in (1, 2, 3)]
            bounds = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(w.first)), lists, pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "text"],
            )

    return run


def collapse_runs(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """``(doc_id, n_words, runs, text)``: the periodic runs of every document, and its text without their repetitions.

    A run is a stretch of at least ``least`` words and two periods that no
    neighbouring word prolongs; ``period`` is its smallest. Runs may overlap.
    Words of a run after its first period go, unless none covers them; the rest
    is joined by one space. Words are runs without ASCII white space. A null
    text has no words and gives an empty one. Rows are independent, so equal
    ids do no harm; other columns are ignored and an empty table gives none.
    """
    return documents.select("doc_id", "text").mapInArrow(_collapse(least), f"doc_id long, n_words long, runs {_RUNS}, text string")


def digest(collapsed: DataFrame) -> DataFrame:
    """The number of runs, the longest one (ties: first, then shortest period) and digests of all runs and of the kept text."""
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))

    def sha(text: Column) -> Column:
        return F.sha2(F.encode(text, "UTF-8"), 256)

    every = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapsed.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        (-F.col("best.less")).alias("length"),
        F.col("best.period").alias("period"),
        F.expr("-1000 * best.less div best.period").alias("exponent_milli"),
        sha(every).alias("runs_sha256"),
        sha(F.col("text")).alias("collapsed_sha256"),
    )
