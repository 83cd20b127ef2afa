"""Scores texts for toxicity with averaged subword embeddings and a linear softmax.

A text is the bag of character n-grams of its words. Their embeddings are
averaged and classified, and both layers are trained together, so a misspelt
word that training never saw still brings the vectors of the n-grams it shares.
The average is weighted: an n-gram counts by how much more common it is in toxic
texts than in others, so that one insult stands out in a long text, and n-grams
that are rare or tell nothing don't count at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import chunks, mix

#: Characters of an n-gram (a word's ends count as one each), and rows of the embedding table that they are hashed to.
GRAMS = range(3, 7)
ROWS, WIDTH = 1 << 20, 8
#: Labelled texts that the model is trained on, half of them toxic where there are enough.
EXAMPLES = 4000
EPOCHS, BATCH, RATE = 5, 32, 0.8
#: Training texts that an n-gram must occur in, average texts added to its counts, least log ratio of its shares in toxic and other texts, and weight that every bag has beside its n-grams.
LEAST_TEXTS, ADDED_TEXTS, LEAST_RATIO, OWN_WEIGHT = 5, 10, 1.0, 20.0

_PRIME = np.uint64(0x100000001B3)


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of n-gram: where it begins, as (row of ``texts``, row of the table).

    Letters are lower-cased; ASCII characters other than letters and digits part words.
    """
    spaced = [f" {t} " for t in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    code = np.frombuffer("".join(spaced).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    row = np.repeat(np.arange(len(spaced), dtype=np.int32), [len(t) for t in spaced])
    apart = (code < 48) | ((code > 57) & (code < 97)) | ((code > 122) & (code < 128)) | (code == 160)
    code = np.where(apart, np.uint64(32), code)
    inner = np.append(0, np.cumsum(apart, dtype=np.int32))
    gram = code
    for n in range(2, GRAMS.stop):
        gram = gram[:-1] * _PRIME + code[n - 1 :]
        if n in GRAMS and len(gram):
            whole = inner[n - 1 : n - 1 + len(gram)] == inner[1 : 1 + len(gram)]
            yield row[: len(gram)][whole], (mix(gram[whole]) % np.uint64(ROWS)).astype(np.int32)


def _bags(texts: pa.Array, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, as (row of ``texts``, row of the table) in order; with ``weight``, only those that have any."""
    found = [np.zeros(0, np.int64)]
    for row, gram in subwords(texts):
        used = slice(None) if weight is None else weight[gram] > 0
        found.append(row[used].astype(np.int64) * ROWS + gram[used])
    keys = np.unique(np.concatenate(found))
    return keys // ROWS, keys % ROWS


def _weights(bags: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """What each n-gram counts in a bag: the log ratio of its shares in toxic and other texts, or 0 if that is low or rests on few texts."""
    texts = np.bincount(labels, minlength=2)
    counts = [np.zeros(ROWS), np.zeros(ROWS)]
    for bag, label in zip(bags, labels):
        counts[label][bag] += 1
    if not texts.all():
        return np.zeros(ROWS, np.float32)
    other, toxic = ((n + ADDED_TEXTS * k / len(labels)) / k for n, k in zip(counts, texts))
    ratio = np.log(toxic / other)
    return np.where((sum(counts) >= LEAST_TEXTS) & (ratio >= LEAST_RATIO), ratio, 0).astype(np.float32)


def train(texts: pa.Array, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Trains both layers; returns the n-grams that count, their weights, what they add to the log-odds, and the log-odds of an empty text."""
    bags = []
    for i in range(0, len(texts), 100):
        row, gram = _bags(texts[i : i + 100])
        bags += np.split(gram, np.searchsorted(row, np.arange(1, len(texts[i : i + 100]))))
    counted = _weights(bags, labels)
    bags = [bag[counted[bag] > 0] for bag in bags]
    bags = [(bag, counted[bag] / (counted[bag].sum() + OWN_WEIGHT)) for bag in bags]
    rng = np.random.default_rng(0)
    table = rng.normal(0, 0.1, (ROWS, WIDTH)).astype(np.float32)
    out, bias = rng.normal(0, 0.5, (WIDTH, 2)).astype(np.float32), np.log(np.array([0.9, 0.1], np.float32))
    table_sum, out_sum, bias_sum = np.full(ROWS, 1e-8, np.float32), np.full_like(out, 1e-8), np.full_like(bias, 1e-8)
    for _ in range(EPOCHS if len(bags) else 0):
        order = rng.permutation(len(bags))
        for at in np.split(order, range(BATCH, len(order), BATCH)):
            gram, share = (np.concatenate(x) for x in zip(*(bags[i] for i in at)))
            size = [len(bags[i][0]) for i in at]
            text = np.repeat(np.arange(len(at)), size)
            vector = np.stack([np.bincount(text, share * table[gram, k], len(at)) for k in range(WIDTH)], 1)
            logit = vector @ out + bias
            p = np.exp(logit - logit.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(at)), labels[at]] -= 1
            p *= weights[at, None]
            back = p @ out.T
            used, place = np.unique(gram, return_inverse=True)
            step = np.stack([np.bincount(place, share * back[text, k], len(used)) for k in range(WIDTH)], 1)
            table_sum[used] += (step**2).mean(1)
            table[used] -= RATE * step / np.sqrt(table_sum[used])[:, None]
            for layer, total, slope in ((out, out_sum, vector.T @ p), (bias, bias_sum, p.sum(0))):
                total += slope**2
                layer -= RATE * slope / np.sqrt(total)
    grams = np.flatnonzero(counted)
    return grams, counted[grams], table[grams] @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0])


def predict(texts: pa.Array, weight: np.ndarray, odds: np.ndarray, start: float) -> np.ndarray:
    """The probability that each text is toxic, by the weight and log-odds of every table row."""
    row, gram = _bags(texts, weight)
    total, size = (np.bincount(row, x, len(texts)) for x in (weight[gram] * odds[gram], weight[gram]))
    return 1 / (1 + np.exp(-(total / (size + OWN_WEIGHT) + start)))


def examples(documents: DataFrame, labels: DataFrame, use: Column, most: int = EXAMPLES) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """At most ``most`` labelled texts, chosen by a hash of their id, with labels and weights.

    Half of the places go to each label; weights bring back how common it is.
    """
    rows = labels.where(use).select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)").distinct()
    count = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    half = min(most // 2, count.get(1, 0))
    taken = {1: half, 0: min(most - half, count.get(0, 0))}
    by = F.xxhash64("doc_id")
    chosen = [rows.where(F.col("toxic") == label).orderBy(by, "doc_id").limit(n) for label, n in taken.items()]
    ids = chosen[0].unionByName(chosen[1])
    found = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").orderBy(by, "toxic").select("text", "toxic").toArrow().combine_chunks()
    toxic = found.column("toxic").to_numpy().astype(int)
    weight = {label: count[label] / sum(count.values()) * sum(taken.values()) / n for label, n in taken.items() if n}
    text = found.column("text").combine_chunks()
    return text.chunk(0) if isinstance(text, pa.ChunkedArray) else text, toxic, np.array([weight[y] for y in toxic])


def toxicity(documents: DataFrame, labels: DataFrame, use: Column) -> DataFrame:
    """``(doc_id, score)``: how likely each whole text is toxic, from 0 to 1.

    Learns from ``labels`` (``doc_id``, ``toxic`` 0 or 1) where ``use`` holds,
    a condition on ``doc_id``; a null or other label is ignored. Only texts
    decide a score. Null and empty texts get the score of a text without
    words; without any labels every text gets 0.1.
    """
    grams, weights, adds, start = train(*examples(documents, labels, use))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, odds = np.zeros(ROWS, np.float32), np.zeros(ROWS, np.float32)
        weight[grams], odds[grams] = weights, adds
        for part in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(predict(part.column("text"), weight, odds, start))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
