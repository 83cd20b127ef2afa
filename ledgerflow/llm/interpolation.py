"""Scores texts with a language model of interpolated word n-grams.

A word's probability mixes three maximum-likelihood estimates: after the word
before it, by itself, and uniform over all known words and one unknown. How
much each counts depends on how often the word before it was seen: contexts
fall into buckets by frequency, and expectation-maximisation finds each
bucket's weights on documents whose counts were left out (deleted
interpolation).

Counts cover the whole corpus, so no task could hold them. Documents are packed
into blocks; a block asks for the counts of its own distinct words and word
pairs, each from the bucket of keys that adds them up, and gets them back in
the order in which it asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import SPACED, chunks, mix, split_words
from ledgerflow.session import shared_folder

BLOCK_BYTES = 8_000_000
#: Text whose keys one bucket adds up.
BUCKET_BYTES = 4_000_000
#: One in so many training documents gives the held-out counts that the weights are learned from.
DELETED = 10
#: Log-probabilities are rounded to this part of a doubling when held-out counts are summed up for learning.
STEP = 1 / 8
EM_ROUNDS = 60

#: Stands after a text's last word, and before its first.
_END = np.uint64(0x5BF03635AD1B2A77)
#: Left out of pairs' keys, which are most of what is sent: 56 bits tell them apart well enough.
_LOW = np.uint64(0xFF)


def _squeeze(values: np.ndarray) -> bytes:
    """Compresses integers with their bytes sorted by significance."""
    return zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes())


def _unsqueeze(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text", BLOCK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 7))) as out:
            out.write_batch(part)
        first = pc.min(part.column("doc_id")).as_py()
        yield pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "rows"])


class _Block:
    """A block's documents, with the keys of each token's word, context and pair."""

    def __init__(self, rows: bytes):
        self.rows = pa.ipc.open_stream(rows).read_all().combine_chunks().to_batches()[0]
        w = split_words(self.rows.column("text"), SPACED, lower=True)
        token, context = np.insert(w.hash, w.first[1:], _END), np.insert(w.hash, w.first[:-1], _END)
        self.row = np.repeat(np.arange(self.rows.num_rows), np.diff(w.first) + 1)
        one = np.uint64(1)
        self.word, self.context, self.pair = token | one, context | one, mix(context * np.uint64(0xD6E8FEB86659FD93) + token) & ~_LOW
        both = np.sort(np.concatenate([self.word, self.pair]))
        self.keys = both[np.append(True, both[1:] != both[:-1])]

    def flag(self, name: str) -> np.ndarray:
        return self.rows.column(name).to_numpy(zero_copy_only=False)[self.row]

    def at(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, keys)


def _ask(buckets: int):
    width = np.uint64(2**64 // buckets + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rows in zip(batch.column("block").to_pylist(), batch.column("rows")):
                b = _Block(rows.as_py())
                word, pair, n = b.at(b.word), b.at(b.pair), len(b.keys)
                train, deleted = b.flag("train"), b.flag("deleted")
                counts = [np.bincount(word[f], minlength=n) + np.bincount(pair[f], minlength=n) for f in (train, train & deleted)]
                cuts = np.searchsorted(b.keys, np.arange(buckets + 1, dtype=np.uint64) * width)  # the last bound wraps around
                cuts[-1] = n
                out = [
                    (k, number, _squeeze(np.diff(b.keys[x:y], prepend=np.uint64(0))), *(_squeeze(c[x:y].astype(np.int32)) for c in counts))
                    for k, (x, y) in enumerate(zip(cuts.tolist(), cuts[1:].tolist()))
                    if y > x
                ]
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns[:2]), *(pa.array(c, pa.binary()) for c in columns[2:])],
                    ["bucket", "block", "keys", "trained", "deleted"],
                )

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Totals of each key, as every block asked; and the number of known words and of their tokens."""
    asked = [np.cumsum(_unsqueeze(k, np.uint64), dtype=np.uint64) for k in table.column("keys").to_pylist()]
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    cuts = np.cumsum([len(k) for k in asked])[:-1]
    replies, totals = [], []
    for name in ("trained", "deleted"):
        own = np.concatenate([_unsqueeze(c, np.int32) for c in table.column(name).to_pylist()])
        total = np.bincount(place, own, len(keys)).astype(np.int64)
        replies.append([_squeeze(t) for t in np.split(total[place], cuts)])
        totals.append(total)
    word = keys % np.uint64(2) == 1
    known = [int((word & (totals[0] > 0)).sum()), int(totals[0][word].sum()), int(totals[1][word].sum())]
    sums = [[k] + [0] * (len(asked) - 1) for k in known]
    return pa.table([table.column("block"), table.column("bucket"), *replies, *sums], ["block", "bucket", "trained", "deleted", "types", "tokens", "deleted_tokens"])


def _estimates(b: _Block, counts: np.ndarray, tokens: int, types: int) -> tuple[np.ndarray, ...]:
    """Per token: the context's bucket, and the three estimates."""
    context = counts[b.at(b.context)]  # every context is also a token of its block
    bucket = np.where(context > 0, np.log2(np.maximum(context, 1)).astype(int) + 1, 0)
    after = counts[b.at(b.pair)] / np.maximum(context, 1)
    return bucket, after, counts[b.at(b.word)] / max(tokens, 1), np.full(len(context), 1 / (types + 1))


def learn_weights(cells: pd.DataFrame) -> np.ndarray:
    """Weights ``[bucket, estimate]`` from held-out counts ``n`` of ``(bucket, after, alone, even)`` probabilities."""
    weights = np.full((65, 3), 1 / 3)
    p, n, bucket = cells[["after", "alone", "even"]].to_numpy(), cells["n"].to_numpy(float), cells["bucket"].to_numpy()
    for _ in range(EM_ROUNDS):
        share = weights[bucket] * p
        share *= (n / share.sum(1))[:, None]
        # One imagined token per estimate keeps every weight above 0, also in buckets without held-out tokens.
        sums = 1 + np.stack([np.bincount(bucket, share[:, k], 65) for k in range(3)], 1)
        weights = sums / sums.sum(1, keepdims=True)
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]  # nothing is known after an unseen word
    return weights


def _counts_of(row: dict, *names: str) -> list[np.ndarray]:
    parts = sorted(row["replies"], key=lambda r: r["bucket"])
    return [np.concatenate([_unsqueeze(p[name], np.int64) for p in parts]) for name in names]


def _held_out_cells(tokens: int, types: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                b = _Block(row["rows"])
                trained, deleted = _counts_of(row, "trained", "deleted")
                bucket, *p = _estimates(b, trained - deleted, tokens, types)
                use = b.flag("train") & b.flag("deleted")
                level = [np.where(x > 0, np.round(np.log2(np.maximum(x, 1e-300)) / STEP), 1).astype(int)[use] for x in p[:2]]
                cells = pd.DataFrame({"bucket": bucket[use], "after": level[0], "alone": level[1]}).value_counts().rename("n").reset_index()
                yield pa.RecordBatch.from_pandas(cells, preserve_index=False)

    return run


def _score(weights: np.ndarray, tokens: int, types: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                b = _Block(row["rows"])
                (counts,) = _counts_of(row, "trained")
                bucket, *p = _estimates(b, counts, tokens, types)
                mixed = np.log10(sum(weights[bucket, k] * p[k] for k in range(3)))
                own, n = counts[b.at(b.word)], b.rows.num_rows
                base = np.log10((own + 0.5) / (tokens + 0.5 * (types + 1)))
                whole = lambda x=None: np.bincount(b.row, x, n)
                yield pa.RecordBatch.from_arrays(
                    [b.rows.column("doc_id"), pa.array(whole()), pa.array(whole(own > 0).astype(np.int64)), pa.array(np.full(n, tokens)), pa.array(whole(base)), pa.array(whole(mixed))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return run


def score_texts(documents: DataFrame, train: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)``: log10 probabilities of whole texts.

    The model learns from the documents where ``train`` holds. Tokens are
    lower-cased (A-Z) runs without ASCII white space and one end per text, so
    an empty or null text has one. ``n_known`` counts tokens seen in training.
    ``base_score`` is that of an add-a-half unigram model over the same counts.
    ``doc_id`` must be unique and not null.
    """
    shared_folder(documents.sparkSession)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chosen = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"), (F.pmod(F.xxhash64("doc_id"), F.lit(DELETED)) == 0).alias("deleted")
    )
    blocks = chosen.mapInArrow(_pack, "block long, rows binary").checkpoint()
    asked = blocks.mapInArrow(_ask(2 + size // BUCKET_BYTES), "bucket long, block long, keys binary, trained binary, deleted binary")
    replies = asked.groupBy("bucket").applyInArrow(
        _add_up, "block long, bucket long, trained binary, deleted binary, types long, tokens long, deleted_tokens long"
    )
    sums = ["types", "tokens", "deleted_tokens"]
    per_block = replies.groupBy("block").agg(F.collect_list(F.struct("bucket", "trained", "deleted")).alias("replies"), *[F.sum(x).alias(x) for x in sums])
    answered = blocks.join(per_block, "block").select("rows", "replies", *sums).checkpoint()
    types, tokens, deleted = (x or 0 for x in answered.agg(*[F.sum(x) for x in sums]).first())
    answered = answered.select("rows", "replies")
    cells = answered.mapInArrow(_held_out_cells(tokens - deleted, types), "bucket long, after long, alone long, n long")
    cells = cells.groupBy("bucket", "after", "alone").agg(F.sum("n").alias("n")).toPandas()  # as many as rounded probabilities
    for name in ("after", "alone"):
        cells[name] = np.where(cells[name] > 0, 0.0, 2.0 ** (cells[name].astype(float) * STEP))
    weights = learn_weights(cells.assign(even=1 / (types + 1)))
    return answered.mapInArrow(_score(weights, tokens, types), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
