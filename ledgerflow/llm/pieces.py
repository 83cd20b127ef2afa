"""Encodes texts to the pieces of a SentencePiece BPE model, and decodes them.

The new words of a batch are joined to one text whose suffixes are sorted.
Binary search finds for every piece of the vocabulary the range of suffixes
that begin with it: all places where it occurs. These edges, sorted by where
they end, are relaxed from left to right: a place is reached by the one piece
that byte-pair merging would leave there after the piece before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ledgerflow.llm.words import chunks

SPACE = "▁"
#: Words whose pieces a task remembers.
REMEMBERED = 500_000
#: Bytes of text whose new words are learnt at once. The arrays for it take about a hundred times as much memory.
LEARNT_BYTES = 1_000_000

_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_START, _UNREACHED = -2, -3


@dataclass
class Vocabulary:
    """A model's pieces as arrays; ``time`` is the order in which merging makes them, -1 for single characters.

    ``left`` and ``right`` are the parts that a piece is merged from. The piece
    after the last stands for a character that the model spells as bytes.
    """

    text: list[str]
    time: np.ndarray
    left: np.ndarray
    right: np.ndarray
    merges: np.ndarray
    merged: np.ndarray
    byte: list[int]
    usable: np.ndarray


def _merge(parts: list[str], order: dict[str, tuple[float, int]]) -> Iterator[list[str]]:
    """Merges the best neighbouring parts, the leftmost first, until none is a piece."""
    while True:
        found = [(order[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in order]
        if not found:
            return
        k = min(found)[1]
        yield parts[k : k + 2]
        parts[k : k + 2] = [parts[k] + parts[k + 1]]


def read_vocabulary(model_file: str) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.vocab_size()
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    text = [model.id_to_piece(i) for i in range(size)]
    ids = {text[i]: i for i in plain}
    order = {text[i]: -model.get_score(i) for i in plain}
    ranks = {s: k for k, s in enumerate(sorted(set(order.values())))}
    time, left, right = np.full(size + 1, -1), np.full(size + 1, -1), np.full(size + 1, -1)
    usable, pairs = np.zeros(size + 1, bool), []
    for piece, i in ids.items():
        if len(piece) > 1:
            parts, last = list(piece), None
            for last in _merge(parts, order):
                pass
            time[i] = ranks[order[piece]]
            if len(parts) == 1:
                left[i], right[i] = ids[last[0]], ids[last[1]]
            pairs += [(ids[piece[:k]] * size + ids[piece[k:]], i) for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids]
        usable[i] = len(piece) == 1 or left[i] >= 0
        usable[i] &= SPACE not in piece[1:]  # runs of spaces are merged last, by themselves
    merges = np.array(sorted(pairs) or [(-1, -1)])
    byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return Vocabulary(text, time, left, right, merges[:, 0], merges[:, 1], byte, usable)


def _suffix_order(keys: np.ndarray, length: int, wanted: int) -> np.ndarray:
    """Places sorted by their next ``wanted`` characters, where ``keys`` orders them by the next ``length``.

    The ranks of two neighbouring stretches order one of twice the length. The text ends with its smallest character.
    """
    while True:
        order = np.argsort(keys)
        if length >= wanted:
            return order
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
        keys = rank * len(keys) + np.append(rank[length:], np.zeros(min(length, len(rank)), np.int64))
        length *= 2


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.v = v = vocabulary
        self.size = len(v.text)
        self.known: dict[str, bytes] = {}
        self.spaces = lru_cache(1000)(self._spaces)
        self.ids = np.flatnonzero(v.usable[:-1])
        self.length = np.array([len(v.text[i]) for i in self.ids])
        flat = np.frombuffer("".join(v.text[i] for i in self.ids).encode("utf-32-le"), np.uint32)
        self.alphabet = np.unique(flat)
        self.letter = np.full(0x110000, len(self.alphabet) + 1, np.int32)  # number of every character, the same for all strange ones
        self.letter[self.alphabet] = np.arange(1, len(self.alphabet) + 1)
        self.letter[0] = 0
        self.bits = int(len(self.alphabet) + 2).bit_length()
        self.each = 63 // self.bits  # characters in one key
        self.keys = -(-int(self.length.max()) // self.each)
        grid = np.zeros((len(self.ids), self.keys * self.each), np.int64)
        inside = np.arange(grid.shape[1]) < self.length[:, None]
        grid[inside] = np.searchsorted(self.alphabet, flat) + 1
        self.low = self._packed(grid)
        self.high = self._packed(np.where(inside, grid, (1 << self.bits) - 1))
        self.spelt = [t.replace(SPACE, " ").encode() for t in v.text]
        for b, i in enumerate(v.byte):
            self.spelt[i] = bytes([b])

    def _packed(self, grid: np.ndarray) -> list[np.ndarray]:
        out = []
        for k in range(self.keys):
            key = np.zeros(len(grid), np.int64)
            for c in range(self.each):
                key = (key << self.bits) | grid[:, k * self.each + c]
            out.append(key)
        return out

    def _spaces(self, n: int) -> tuple[int, ...]:
        """A run of spaces is merged from the left, each time with the longest piece that there is."""
        order = {t: self.v.time[i] for i, t in enumerate(self.v.text) if t.strip(SPACE) == "" and t}
        longest = max(map(len, order))
        whole, rest = divmod(n, longest)
        parts = [SPACE] * rest
        for _ in _merge(parts, order):
            pass
        ids = {t: i for i, t in enumerate(self.v.text)}
        return (ids[SPACE * longest],) * whole + tuple(ids[p] for p in parts)

    def _occurrences(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (place, index of piece) at which a piece occurs in the text."""
        padded = np.append(self.letter[code].astype(np.int64), np.zeros(self.keys * self.each, np.int64))
        keys = []
        for k in range(self.keys):
            key = np.zeros(len(code), np.int64)
            for c in range(self.each):
                key = (key << self.bits) | padded[k * self.each + c :][: len(code)]
            keys.append(key)
        suffixes = _suffix_order(keys[0], self.each, self.keys * self.each)
        keys = [key[suffixes] for key in keys]

        def bound(piece: list[np.ndarray], after: bool) -> np.ndarray:
            a, b = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), len(code))
            for _ in range(int(len(code)).bit_length()):
                mid = np.minimum((a + b) // 2, len(code) - 1)
                before, same = np.zeros(len(a), bool), np.ones(len(a), bool)
                for text, own in zip(keys, piece):
                    before |= same & (text[mid] < own)
                    same &= text[mid] == own
                right = (before | same if after else before) & (a < b)
                a, b = np.where(right, mid + 1, a), np.where(right, b, np.where(a < b, mid, b))
            return a

        first = bound(self.low, False)
        n = bound(self.high, True) - first
        place = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
        return suffixes[place], np.repeat(np.arange(len(self.ids)), n)

    def follows(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces ``a`` and ``b`` side by side.

        Goes back in time: undoes the later merge of the two pieces' inner ends
        and looks whether these ends would have merged with each other first.
        """
        v, ok = self.v, np.ones(len(a), bool)
        live, x, y = np.arange(len(a)), a.copy(), b.copy()
        limit, wins_tie = np.full(len(a), np.iinfo(np.int64).max), np.zeros(len(a), bool)
        while len(live):
            pair = x * self.size + y
            at = np.minimum(np.searchsorted(v.merges, pair), len(v.merges) - 1)
            when = np.where((v.merges[at] == pair) & (x < self.size) & (y < self.size), v.time[v.merged[at]], np.iinfo(np.int64).max)
            clash = (when < limit) | ((when == limit) & wins_tie & (when < np.iinfo(np.int64).max))
            ok[live[clash]] = False
            tx, ty = v.time[x], v.time[y]
            go = ~clash & ((tx >= 0) | (ty >= 0))
            undo_x = tx > ty
            limit, wins_tie = np.where(undo_x, tx, ty)[go], ~undo_x[go]
            live, x, y = live[go], np.where(undo_x, v.right[x], x)[go], np.where(undo_x, y, v.left[y])[go]
        return ok

    def learn(self, words: list[str]) -> None:
        """Finds the pieces of words that begin with their only space."""
        code = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        size = np.array([len(w) for w in words])
        begin = np.cumsum(size + 1) - size - 1
        place, piece = self._occurrences(code)
        ids, length = self.ids[piece], self.length[piece]
        strange = np.flatnonzero(self.letter[code] > len(self.alphabet))
        place, ids, length = np.append(place, strange), np.append(ids, np.full(len(strange), self.size)), np.append(length, np.ones(len(strange), np.int64))
        end = place + length
        depth = end - np.repeat(begin, size + 1)[place]
        by = np.argsort(depth.astype(np.uint16) if size.max() < 2**16 else depth, kind="stable")  # small numbers sort faster
        place, ids, length, end = place[by], ids[by], length[by], end[by]
        last, back = np.full(len(code) + 1, _UNREACHED), np.zeros(len(code) + 1, np.int64)
        last[begin] = _START
        for a, b in zip(cuts := np.flatnonzero(np.diff(depth[by], prepend=-1)), np.append(cuts[1:], len(by))):
            before, own = last[place[a:b]], ids[a:b]
            good = before == _START
            ask = np.flatnonzero(before >= 0)
            pairs, at = np.unique(before[ask] * (self.size + 1) + own[ask], return_inverse=True)
            good[ask] = self.follows(pairs // (self.size + 1), pairs % (self.size + 1))[at]
            # A word's end is the next one's beginning less one, so marks of two words never meet.
            last[end[a:b][good]], back[end[a:b][good]] = own[good], length[a:b][good]
        at, word, found = begin + size, np.arange(len(words)), []
        while len(at):
            found.append((word, at, last[at]))
            at = at - back[at]
            on = at > begin[word]
            at, word = at[on], word[on]
        word, at, ids = (np.concatenate(x) for x in zip(*found))
        by = np.argsort(at, kind="stable")
        word, at, ids = word[by], at[by], ids[by]
        cuts = np.searchsorted(word, np.arange(len(words) + 1))
        odd = set(word[ids == self.size].tolist())
        ids32 = ids.astype(np.int32)
        for k, (w, a, b) in enumerate(zip(words, cuts.tolist(), cuts[1:].tolist())):
            own = ids32[a:b]
            if k in odd:
                own = np.array([i for p, t in zip(at[a:b].tolist(), own.tolist()) for i in ([t] if t < self.size else [self.v.byte[c] for c in chr(code[p - 1]).encode("utf-8", "replace")])], np.int32)
            self.known[w] = own.tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        missing = set().union(*split) - self.known.keys()
        new = {w if w.rfind(SPACE) == 0 else SPACE + w.lstrip(SPACE) for w in missing} - self.known.keys()
        if new:
            self.learn(list(new))
        for w in missing - new:  # several spaces before a word, or at the end
            if w not in self.known:
                core = np.frombuffer(self.known[SPACE + w.lstrip(SPACE)], np.int32)
                spaces = len(w) - len(w.lstrip(SPACE))
                alone = self.v.text[core[0]] == SPACE
                run = self.spaces(spaces if alone else spaces - 1)
                self.known[w] = np.append(np.array(run, np.int32), core[alone:]).astype(np.int32).tobytes()
        return [np.frombuffer(b"".join([self.known[w] for w in words]), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        spelt = self.spelt
        return b"".join([spelt[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, n_pieces, pieces, restored)``: piece ids of every whole text, and whether they decode to it.

    The ids are those of the model's own library. A null text has none and is
    restored as empty. ``restored`` is false for a text that holds the
    character U+2581, which the model uses for spaces.
    """
    vocabulary = read_vocabulary(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for part in chunks(batches, "text", LEARNT_BYTES):
            texts = part.column("text").to_pylist()
            ids = encoder.encode(texts)
            cuts = np.append(0, np.cumsum([len(i) for i in ids])).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(ids)))
            same = [encoder.decode(i) == (t or "") for i, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(cuts)), lists, pa.array(same)], ["doc_id", "n_pieces", "pieces", "restored"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_pieces int, pieces array<int>, restored boolean")


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, text)``: the texts that lists of piece ids stand for, given as ``(doc_id, pieces)``.

    Null and empty lists give an empty text. Other columns are ignored; equal ids do no harm.
    """
    vocabulary = read_vocabulary(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for part in batches:
            texts = [encoder.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in part.column("pieces")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, text string")
