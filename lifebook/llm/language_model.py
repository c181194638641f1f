"""Scoring texts with a language model of subwords and corpus-wide word counts.

The model reads the subwords before a place through causal self-attention and
weighs a few learned distributions over the next subword by what it finds.
Long texts are cut into overlapping windows: the first half of a window is
context, the second half is scored, so each subword is scored once.  A word's
chance is that of its subwords and of a new word beginning after them, given
that one begins here, so the chances of all words add up to 1 at most.  It is
mixed with the word's share in the whole corpus.  Texts are encoded once and kept
as subword ids, from which the model learns and scores.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from lifebook.llm.shared import output_batch, text_bytes, text_slices
from lifebook.llm.subwords import byte_letters
from lifebook.llm.words import joined_hashes, word_hashes, word_spans, word_sums
from lifebook.sources.storage import saved

HALF = 16                # subwords scored in a window, after as many of context
WIDTH, EXPERTS = 8, 8    # of the model
TRAINING_TEXTS = 400     # texts that the first weights are fitted on, at most about; all texts refine them
TRAINING_LETTERS = 2_000  # taken of each
STEPS, BATCH = 500, 64
REFINING_BATCH = 1024    # windows in a step over all texts
BLOCK = 32               # windows whose arrays are made at once, so that they stay in a processor's cache
FIRST_WEIGHT = 1_000     # subwords that an expert's distribution before counting stands for
PARTS = 64               # that the weights are cut into to be averaged
SLICE_IDS = 400_000      # subwords handled at once inside a task
COMMON_WORDS = 1 << 18   # most frequent words whose counts every task holds; the others are joined
COUNTED_BYTES = 4 << 20  # of text whose words are counted at once: the more, the fewer counts to add up
KNOWN_WORDS = 600_000    # words whose subwords a worker remembers, in about 25 MB
TOGETHER = 50            # words that the tokenizer gets as one text
WORD_SHARE = 0.2         # weight of the corpus counts in a word's chance

_SCALE = np.float32(WIDTH ** 0.5)
_SAFE = 60  # exponents up to this size neither overflow nor vanish in single precision
_OTHER_SPACE = re.compile(r"[^\S ]")

_PARTS_SCHEMA = pa.schema([("part", pa.int32()), ("n", pa.float64()), ("total", pa.list_(pa.float64()))])


@dataclass
class LanguageModel:
    """Tables by subword id, the bias of each distance, and the experts' distributions (ids x experts)."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    own: np.ndarray
    bias: np.ndarray
    gate: np.ndarray
    chances: np.ndarray
    begin: np.ndarray  # each expert's chance that a new word or the end comes next


def _softmax(x: np.ndarray, axis: int = -1) -> np.ndarray:
    x = np.exp(x if -_SAFE < x.min() and x.max() < _SAFE else x - x.max(axis=axis, keepdims=True))
    x /= x.sum(axis=axis, keepdims=True)
    return x


def _looks(score: np.ndarray) -> np.ndarray:
    """Exponentials of masked scores (windows x seen places x last places), in place.  The last places each see themselves, so that score is never masked."""
    own = score[:, score.shape[1] - score.shape[2]:].diagonal(axis1=1, axis2=2)
    if own.min() < -_SAFE or score.max() > _SAFE:
        score -= score.max(axis=1, keepdims=True)
    return np.exp(score, out=score)


def _masked(bias: np.ndarray, queries: int, keys: int) -> np.ndarray:
    """Bias by distance from each of ``keys`` places to the last ``queries`` of them; what comes later is out of sight."""
    apart = np.arange(keys - queries, keys) - np.arange(keys)[:, None]
    return np.where(apart >= 0, bias[np.maximum(apart, 0)], np.float32(-1e9)).astype(np.float32)


def fit_model(texts: list[np.ndarray], size: int, end: int, steps: int = STEPS) -> dict[str, np.ndarray]:
    """Fit first weights on encoded texts by gradient steps; ``size`` ids, ``end`` closes a text."""
    random = np.random.default_rng(3)
    span = 2 * HALF
    stream = np.concatenate([np.array([end]), *[np.append(t, end) for t in texts]]).astype(np.int64)
    if len(stream) <= span:
        stream = np.resize(stream, span + 1)
    share = np.log((np.bincount(stream, minlength=size) + 0.1) / (len(stream) + 0.1 * size))

    def normal(*shape: int, scale: float) -> np.ndarray:
        return random.normal(size=shape, scale=scale).astype(np.float32)

    w = {"embed": normal(size, WIDTH, scale=0.3), "q": normal(WIDTH, WIDTH, scale=0.25), "k": normal(WIDTH, WIDTH, scale=0.25),
         "v": normal(WIDTH, WIDTH, scale=0.25), "bias": np.zeros(span, np.float32), "gate": normal(WIDTH, EXPERTS, scale=0.5),
         "logits": (share + normal(EXPERTS, size, scale=0.5)).astype(np.float32)}
    moments = {k: (np.zeros_like(x), np.zeros_like(x)) for k, x in w.items()}
    for step in range(1, steps + 1):
        at, experts = random.integers(0, len(stream) - span, BATCH), _softmax(w["logits"])
        g, used, owed = _gradients(w, stream, at, experts.T, np.ones(EXPERTS))
        counts = np.zeros(experts.shape)
        counts[:, used] = owed.T
        g["logits"] = (owed.sum(axis=0)[:, None] * experts - counts) / (BATCH * span)
        _descend(w, moments, g, step, 0.03 * min(1.0, 2 * (1 - step / (steps + 1))))
    return w


def _gradients(w: dict, stream: np.ndarray, at: np.ndarray, counts: np.ndarray,
               totals: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Gradients of the weights on the windows of ``stream`` that begin at ``at``.

    An expert's distribution is its column of ``counts`` (ids x experts) over its
    total.  Returns also the subwords that occur there, ascending, and how often
    each expert accounts for each of them.
    """
    span, size = 2 * HALF, len(w["embed"])
    ids = stream[at[:, None] + np.arange(span + 1)]
    occurs = np.zeros(size, bool)
    occurs[ids] = True
    used, number = np.flatnonzero(occurs), np.cumsum(occurs) - 1
    ids = number[ids]
    seen, wanted = ids[:, :-1].ravel(), ids[:, 1:].ravel()
    embed, experts = w["embed"][used], (counts[used] / totals).astype(np.float32)
    n, mask = len(seen), _masked(w["bias"], span, span)
    # arrays have a line for each dimension or expert and a column for each place: long lines are quick to work on
    into = np.concatenate([w["q"] / _SCALE, w["k"], w["v"]], axis=1).T.copy()
    back = np.concatenate([w["q"], w["k"], w["v"]], axis=1)
    d_into, d_gates, by_place = np.zeros_like(into), np.zeros((EXPERTS, WIDTH), np.float32), np.zeros((span, span), np.float32)
    d_embed, owed = np.empty((WIDTH, n), np.float32), np.empty((EXPERTS, n), np.float32)
    for a in range(0, n, BLOCK * span):
        columns = slice(a, a + BLOCK * span)
        rows = embed.take(seen[columns], axis=0)
        x = np.ascontiguousarray(rows.T)
        made = np.ones((3 * WIDTH + 1, len(rows)), np.float32)  # queries, keys, values and a line of ones
        np.matmul(into, x, out=made[:-1])
        q, k, v = _by_window(made[:WIDTH], span), _by_window(made[WIDTH: 2 * WIDTH], span), _by_window(made[2 * WIDTH:], span)
        look = np.ascontiguousarray(k.transpose(0, 2, 1)) @ q
        look += mask
        _looks(look)
        # the looks of a place are left as they are; what is made of them is divided by their sum
        found = np.empty((WIDTH + 1, len(rows)), np.float32)
        np.matmul(v, look, out=_by_window(found, span))
        whole, found = found[-1], found[:-1]
        found /= whole
        h = x + found
        gates = _softmax(w["gate"].T @ h, axis=0)
        part = np.multiply(gates, experts.take(wanted[columns], axis=0).T, out=owed[:, columns])
        part /= np.maximum(part.sum(axis=0), 1e-30)  # each expert's part in the outcome
        gates -= part
        gates /= np.float32(n)
        d_gates += gates @ h.T
        d_h = w["gate"] @ gates
        # what a place adds up to over all it sees is its gradient times what it took from there
        d_found = np.empty((WIDTH + 1, len(rows)), np.float32)
        np.divide(d_h, whole, out=d_found[:-1])
        d_found[-1] = -(d_found[:-1] * found).sum(axis=0)
        d_windows = _by_window(d_found, span)
        d_score = np.ascontiguousarray(v.transpose(0, 2, 1)) @ d_windows
        d_score *= look
        by_place += d_score.sum(axis=0)
        d_made = np.empty((3 * WIDTH, len(rows)), np.float32)
        np.matmul(k, d_score, out=_by_window(d_made[:WIDTH], span))
        d_made[:WIDTH] /= _SCALE
        np.matmul(q, d_score.transpose(0, 2, 1), out=_by_window(d_made[WIDTH: 2 * WIDTH], span))
        np.matmul(d_windows[:, :-1], look.transpose(0, 2, 1), out=_by_window(d_made[2 * WIDTH:], span))
        d_into += d_made @ rows
        np.add(d_h, back @ d_made, out=d_embed[:, columns])
    g = dict(zip(("q", "k", "v"), np.split(d_into.T, 3, axis=1))) | {"gate": d_gates.T}
    distance = np.maximum(np.arange(span) - np.arange(span)[:, None], 0)
    g["bias"] = np.bincount(distance.ravel(), by_place.ravel(), span)
    g["embed"] = np.zeros((size, WIDTH), np.float32)
    g["embed"][used] = np.stack([np.bincount(seen, x, len(used)) for x in d_embed], axis=1)
    return g, used, np.stack([np.bincount(wanted, x, len(used)) for x in owed], axis=1)


def _by_window(lines: np.ndarray, span: int) -> np.ndarray:
    """A view of lines over all places as windows x lines x places."""
    return lines.reshape(len(lines), -1, span).transpose(1, 0, 2)


def _descend(w: dict, moments: dict, g: dict, step: int, rate: float) -> None:
    """One gradient step (Adam), some thousand weights at a time."""
    steepness, rate = np.float32((1 - 0.99 ** step) ** -0.5), np.float32(rate / (1 - 0.9 ** step))
    for name in g:
        weights, slopes = w[name].reshape(-1), g[name].astype(np.float32, copy=False).reshape(-1)
        firsts, seconds = (x.reshape(-1) for x in moments[name])
        for a in range(0, len(weights), 1 << 14):
            slope, first, second = (x[a: a + (1 << 14)] for x in (slopes, firsts, seconds))
            first *= np.float32(0.9)
            first += np.float32(0.1) * slope
            second *= np.float32(0.99)
            second += np.float32(0.01) * np.square(slope)
            if step % 128 == 0:  # numbers that fade away would become slow to calculate with
                first[np.abs(first) < 1e-30] = 0
                second[second < 1e-30] = 0
            change = np.sqrt(second)
            change *= steepness
            change += np.float32(1e-8)
            np.divide(first, change, out=change)
            change *= rate
            weights[a: a + (1 << 14)] -= change


def refined(learned: DataFrame, tokenizer: str, w: dict[str, np.ndarray]) -> LanguageModel:
    """Train on every window of the texts (``text``, or ``ids`` if already encoded) once: each task from the same weights, which are then averaged by subwords read.

    The experts' distributions are not averaged but counted: how often each one
    accounts for a subword, over all texts.
    """
    if "ids" not in learned.columns:
        learned = encoded(learned.select("text"), tokenizer)
    names, span = [k for k in w if k != "logits"], 2 * HALF
    start = _softmax(w["logits"])
    schema = "part int, n double, total array<double>"

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, random = _subwords(tokenizer), np.random.default_rng(3)
        own = {k: w[k].copy() for k in names}
        moments = {k: (np.zeros_like(x), np.zeros_like(x)) for k, x in own.items()}
        seen, step, stream = np.zeros(coder.size), 0, np.array([coder.end])
        counts = FIRST_WEIGHT * start.T.astype(np.float64)  # what is counted soon outweighs the first guess
        totals = counts.sum(axis=0)

        def learn(begins: np.ndarray, step: int) -> int:
            begins = random.permutation(begins)
            for a in range(0, len(begins), REFINING_BATCH):
                step += 1
                g, used, owed = _gradients(own, stream, begins[a: a + REFINING_BATCH], counts, totals)
                counts[used] += owed
                totals[:] += owed.sum(axis=0)
                _descend(own, moments, g, step, 0.01 / np.sqrt(step))
            return step

        for batch in text_slices(batches, "ids", SLICE_IDS * coder.kind.itemsize):
            ids, bounds = coder.stored(batch.column("ids"))
            closed = np.insert(ids, bounds[1:], coder.end)
            seen += np.bincount(closed, minlength=coder.size)
            stream = np.concatenate([stream, closed])
            whole = (len(stream) - 1) // span // REFINING_BATCH * REFINING_BATCH  # windows of full steps; the rest waits
            step = learn(span * np.arange(whole), step)
            stream = stream[span * whole:]
        if not seen.any():
            return
        if len(stream) > 1:
            if len(stream) <= span:
                stream = np.resize(stream, span + 1)
            learn(np.minimum(span * np.arange(-(-(len(stream) - 1) // span)), len(stream) - span - 1), step)
        n = seen.sum()
        counts -= FIRST_WEIGHT * start.T
        flat = np.concatenate([*[own[k].ravel() * n for k in names], counts.T.ravel(), seen])
        for part, values in enumerate(np.array_split(flat, PARTS)):
            yield pa.RecordBatch.from_pylist([{"part": part, "n": n, "total": values}], _PARTS_SCHEMA)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for k, part in enumerate(batch.column("part").to_pylist()):
                own = sums.setdefault(part, [0.0, 0.0])
                own[0] += batch.column("n")[k].as_py()
                own[1] = own[1] + batch.column("total")[k].values.to_numpy()
        for part, (n, total) in sums.items():
            yield pa.RecordBatch.from_pylist([{"part": part, "n": n, "total": total}], _PARTS_SCHEMA)

    parts = learned.select("ids").mapInArrow(train, schema).repartition("part").mapInArrow(add, schema).toArrow().sort_by("part")
    size = len(w["embed"])
    share, experts = np.full(size, 1 / size), start
    if parts.num_rows:
        flat = np.concatenate([x.values.to_numpy() for x in parts.column("total")]) / parts.column("n")[0].as_py()
        *means, counts, share = np.split(flat, np.cumsum([*[w[k].size for k in names], start.size]))
        counts = counts.reshape(start.shape) * parts.column("n")[0].as_py()
        experts = (counts + FIRST_WEIGHT * share) / (counts.sum(axis=1, keepdims=True) + FIRST_WEIGHT)
        w = {k: x.reshape(w[k].shape).astype(np.float32) for k, x in zip(names, means)}
    # a little of the overall share keeps every subword possible
    chances = 0.98 * experts + 0.02 * (0.9 * share + 0.1 / size)
    embed = w["embed"]
    chances = chances.astype(np.float32)
    return LanguageModel(embed @ w["q"] / _SCALE, embed @ w["k"], embed @ w["v"], embed, w["bias"], w["gate"],
                         np.ascontiguousarray(chances.T), chances[:, _subwords(tokenizer).begins_word].sum(axis=1))


def score_subwords(model: LanguageModel, ids: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Natural logarithms of each subword's chance and of the chance that a word begins at its place.

    Texts are end to end in ``ids``; a text is preceded by ``end``.
    """
    sizes = np.diff(offsets)
    windows = -(-sizes // HALF)
    first = np.cumsum(windows) - windows
    # each text is laid out in whole windows, so that what a window sees is a stretch of the places before it
    place = np.arange(len(ids)) + np.repeat(HALF * first - offsets[:-1], sizes)
    wanted = np.full(HALF * windows.sum(), end)
    wanted[place] = ids
    first = first[sizes > 0]
    seen = np.concatenate([np.full(HALF + 1, end), wanted[:-1]])
    seen[HALF * (first + 1)] = end
    opens = np.zeros(windows.sum(), bool)
    opens[first] = True
    mask = _masked(model.bias, HALF, 2 * HALF)
    chance, begins = np.zeros(len(wanted), np.float32), np.zeros(len(wanted), np.float32)
    for a in range(0, len(opens), 2 * BLOCK):
        first = opens[a: a + 2 * BLOCK]
        sees, columns = seen[HALF * a: HALF * (a + len(first) + 1)], slice(HALF * a, HALF * (a + len(first)))
        key = model.key.take(sees, axis=0).reshape(-1, HALF, WIDTH)
        query = np.ascontiguousarray(model.query.take(sees[HALF:], axis=0).reshape(-1, HALF, WIDTH).transpose(0, 2, 1))
        value = np.ones((WIDTH + 1, len(sees)), np.float32)  # the line of ones adds up the looks
        value[:-1] = model.value.take(sees, axis=0).T
        value = _by_window(value, HALF)
        score = np.concatenate([key[:-1], key[1:]], axis=1) @ query
        score += mask
        score[first, :HALF] = -1e9  # before the text begins
        _looks(score)
        found = np.empty((WIDTH + 1, HALF * len(first)), np.float32)
        np.matmul(np.concatenate([value[:-1], value[1:]], axis=2), score, out=_by_window(found, HALF))
        h = found[:-1] / found[-1]
        h += model.own.take(sees[HALF:], axis=0).T
        gates = _softmax(model.gate.T @ h, axis=0)
        begins[columns] = model.begin @ gates
        gates *= model.chances.take(wanted[columns], axis=0).T
        chance[columns] = gates.sum(axis=0)
    return np.log(chance[place]), np.log(begins[place])


class _Subwords:
    """Subword ids of words by hash, remembered from task to task."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.size = self.tokenizer.get_vocab_size()
        self.end = self.tokenizer.token_to_id("<|endoftext|>")
        # subwords that open a word (they carry the blank before it), and the end
        self.begins_word = np.zeros(self.size, bool)
        self.begins_word[[i for t, i in self.tokenizer.get_vocab().items() if t.startswith("Ġ")] + [self.end]] = True
        self.kind = np.dtype(np.uint16 if self.size <= 1 << 16 else np.uint32)  # of stored ids
        # length and hash sum of the bytes that each subword stands for
        byte = {letter: b for b, letter in byte_letters().items()}
        spelled = [b""] * self.size
        for token, i in self.tokenizer.get_vocab().items():
            spelled[i] = bytes(byte[c] for c in token if c in byte)
        lengths = np.fromiter(map(len, spelled), np.int64, self.size)
        ends = np.cumsum(lengths)
        # the blank before a word is no part of it
        self.lengths = lengths - self.begins_word
        self.sums = word_sums(np.frombuffer(b"".join(spelled), np.uint8), ends - self.lengths, ends)
        self.hashes, self.begins, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.again = np.zeros(0, bool)  # whether a word was met in a later slice too

    def _encoded(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, each after a blank, end to end, and how many each has.

        The tokenizer cuts at blanks, so many words go in as one text; only other
        white space in a word could reach over the cut, and such words go in alone.
        """
        texts = []
        for a in range(0, len(words), TOGETHER):
            group = words[a: a + TOGETHER]
            text = b" ".join([b"", *group]).decode("utf-8", "replace")
            texts += [" " + w.decode("utf-8", "replace") for w in group] if _OTHER_SPACE.search(text) else [text]
        ids = np.concatenate([np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        return ids, np.diff(np.flatnonzero(self.begins_word[ids]), append=len(ids))

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has.  A word is encoded after a blank, A-Z in lower case."""
        own, example, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        known = np.searchsorted(self.hashes, own)
        fresh = self.hashes[np.minimum(known, len(self.hashes) - 1)] != own if len(self.hashes) else np.ones(len(own), bool)
        if fresh.any():
            text = data.tobytes().lower()
            ids, sizes = self._encoded([text[a:b] for a, b in zip(starts[example[fresh]].tolist(), ends[example[fresh]].tolist())])
            at = known[fresh]
            self.hashes = np.insert(self.hashes, at, own[fresh])
            self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, at, sizes)
            self.again = np.insert(self.again, at, False)
            self.ids = np.concatenate([self.ids, ids])
            known += np.cumsum(fresh) - fresh  # each moved by the new words before it
        self.again[known[~fresh]] = True
        sizes = self.sizes[known[place]]
        return self.ids[_ranges(self.begins[known[place]], sizes)], sizes

    def stored(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Subword ids of texts, end to end, and where each text begins (with a closing total)."""
        data, offsets = text_bytes(column)
        return data.view(self.kind).astype(np.int64), offsets // self.kind.itemsize

    def words(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each word, A-Z in lower case, and where its subwords begin."""
        first = np.flatnonzero(self.begins_word[ids])
        return joined_hashes(self.sums[ids], self.lengths[ids], first), first

    def _forget(self) -> None:
        """Keep only words that were met again since the last time; none if they are too many."""
        keep = self.again if 2 * self.again.sum() < KNOWN_WORDS else np.zeros(len(self.again), bool)
        self.hashes, sizes = self.hashes[keep], self.sizes[keep]
        self.ids = self.ids[_ranges(self.begins[keep], sizes)]
        self.begins, self.sizes, self.again = np.cumsum(sizes) - sizes, sizes, np.zeros(len(sizes), bool)


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places from each begin on, end to end."""
    return np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)


@lru_cache(maxsize=1)
def _subwords(path: str) -> _Subwords:
    return _Subwords(path)


def encoded(texts: DataFrame, tokenizer: str) -> DataFrame:
    """``texts`` with ``ids`` in place of ``text``: the subword ids of its words, in as many bytes as an id needs."""
    others = [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _subwords(tokenizer)
        for batch in text_slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, rows = word_spans(data, offsets)
            ids, sizes = coder.encode(data, starts, ends, word_hashes(data, starts, ends))
            bounds = np.concatenate(([0], np.cumsum(sizes)))[rows] * coder.kind.itemsize
            buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids.astype(coder.kind))]
            yield output_batch({c: (batch.column(c), None) for c in others}
                               | {"ids": (pa.Array.from_buffers(pa.binary(), batch.num_rows, buffers), None)})

    return texts.mapInArrow(run, StructType([*texts.select(*others).schema, StructField("ids", BinaryType())]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", COUNTED_BYTES):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, _ = word_spans(data, offsets)
        words, counts = np.unique(word_hashes(data, starts, ends), return_counts=True)
        yield output_batch({"word": (words.view(np.int64), pa.int64()), "n": (counts, pa.int64())})


def _score(path: str, model: LanguageModel, words: np.ndarray, counts: np.ndarray, total: int, distinct: int, texts: int):
    """Per text: the sums over its end and its common words, and its other words with their subwords' chances."""
    floor = np.log10(total + 0.5 * (distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _subwords(path)
        for batch in text_slices(batches, "ids", SLICE_IDS * coder.kind.itemsize):
            ids, of_text = coder.stored(batch.column("ids"))
            hashes, first = coder.words(ids)
            sizes, rows = np.diff(first, append=len(ids)), np.searchsorted(first, of_text)
            # every text is closed by an end of its own
            n, row = len(rows) - 1, np.repeat(np.arange(len(rows) - 1), np.diff(rows))
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            at = np.arange(len(ids)) + np.repeat(row, sizes)
            closed = np.full(len(ids) + n, coder.end, np.int64)
            closed[at] = ids
            chance, begin = score_subwords(model, closed, bounds[rows] + np.arange(n + 1), coder.end)
            chance, begin = chance.astype(np.float64), begin.astype(np.float64)
            stops = np.delete(np.arange(len(closed)), at)
            by_word = np.zeros(0)
            if len(hashes):  # its subwords, then another word, given that one begins
                opens = at[bounds[:-1]]
                by_word = np.add.reduceat(chance[at], bounds[:-1]) - begin[opens] + begin[opens + sizes]
            chance -= begin
            signed = hashes.view(np.int64)
            place = np.minimum(np.searchsorted(words, signed), max(len(words) - 1, 0))
            common = words[place] == signed if len(words) else np.zeros(len(signed), bool)
            count = counts[place[common]] if len(words) else np.zeros(0)
            base = np.log10(texts + 0.5) - floor + np.bincount(row[common], np.log10(count + 0.5) - floor, n)
            score = (mixed(texts, total, chance[stops])
                     + np.bincount(row[common], mixed(count, total, by_word[common]), n))
            known = np.bincount(row[common], minlength=n) + (texts > 0)
            rare = np.searchsorted(row[~common], np.arange(n + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(rare), pa.array(x)) for x in (signed[~common], by_word[~common].astype(np.float32))]
            yield output_batch({
                "doc_id": (batch.column("doc_id"), None), "n_tokens": (np.diff(rows) + 1, pa.int64()), "known": (known, pa.int64()),
                "base": (base, pa.float64()), "score": (score, pa.float64()), "words": (lists[0], None), "chances": (lists[1], None)})
    return run


def mixed(count, total: int, chance):
    """Base-10 logarithm of a word's chance from its corpus count and its subwords' log chance."""
    share = WORD_SHARE if total else 0.0
    with np.errstate(divide="ignore"):  # a word that was never counted has no share: minus infinity
        counted = np.log(share * np.asarray(count) / max(total, 1))
    # the chance of a long word is too small for a float, its logarithm is not
    return np.logaddexp(counted, np.log(1 - share) + chance) / np.log(10)


def score_texts(docs: DataFrame, training: Column, tokenizer: str) -> DataFrame:
    """Score each text of ``docs`` (doc_id, text) by a model learned from the rows where ``training`` holds.

    Words are what stands between blanks, A-Z in lower case; each text has one
    more token, its end.  A null text counts as empty.  Returns doc_id,
    n_tokens, n_known (tokens that occur in training texts), train_tokens,
    base_score (log10, from smoothed word counts) and score (log10 of the text's
    chance under the model).  ``tokenizer`` is the file of a byte-level tokenizer.
    """
    docs = docs.select("doc_id", "text")
    learned = docs.filter(training)
    spelled = saved(encoded(docs.withColumn("learned", F.coalesce(training, F.lit(False))), tokenizer), "subwords")
    counts = saved(learned.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    texts = learned.count()
    kinds, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, kinds = total + texts, kinds + (texts > 0)
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    words, n = common.column("word").to_numpy(), common.column("n").to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]

    rate = min(1.0, TRAINING_TEXTS / max(texts, 1))
    chosen = learned.filter((F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * rate)) & F.col("text").isNotNull())
    chosen = chosen.select(F.substring("text", 1, TRAINING_LETTERS).alias("text")).orderBy(F.xxhash64("text")).limit(2 * TRAINING_TEXTS).toArrow()
    coder = _Subwords(tokenizer)
    data, offsets = text_bytes(pa.concat_arrays([pa.array([], pa.string()), *[x.cast(pa.string()) for x in chosen.column(0).chunks]]))
    starts, ends, rows = word_spans(data, offsets)
    ids, sizes = coder.encode(data, starts, ends, word_hashes(data, starts, ends))
    first = fit_model(np.split(ids, np.concatenate(([0], np.cumsum(sizes)))[rows[1:-1]]), coder.size, coder.end)
    model = refined(spelled.filter("learned"), tokenizer, first)

    first = saved(spelled.select("doc_id", "ids").mapInArrow(_score(tokenizer, model, words, n, total, int(kinds), texts),
                                  "doc_id long, n_tokens long, known long, base double, score double, words array<long>, chances array<float>")
                  .withColumn("row", F.monotonically_increasing_id()), "scores")  # fixed once written
    rest = first.select("row", F.explode(F.arrays_zip("words", "chances")).alias("w")).select("row", "w.words", "w.chances")
    rest = rest.join(counts, F.col("words") == F.col("word"), "left").withColumn("n", F.coalesce("n", F.lit(0)))
    share = WORD_SHARE if total else 0.0
    # mixed() as a column expression
    counted, spelled = F.log(share * F.col("n") / max(total, 1)), F.col("chances").cast("double") + float(np.log(1 - share))
    chance = F.when(F.col("n") > 0, F.greatest(counted, spelled) + F.log1p(F.exp(-F.abs(counted - spelled)))).otherwise(spelled)
    rest = rest.groupBy(F.col("row").alias("of")).agg(
        F.count_if(F.col("n") > 0).alias("more"), F.sum(F.log10(F.col("n") + 0.5) - float(np.log10(total + 0.5 * (kinds + 1)))).alias("more_base"),
        (F.sum(chance) / float(np.log(10))).alias("more_score"))

    def both(a: str, b: str) -> Column:
        return F.col(a) + F.coalesce(b, F.lit(0))

    return first.join(rest, F.col("row") == F.col("of"), "left").select(
        "doc_id", "n_tokens", both("known", "more").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        both("base", "more_base").alias("base_score"), both("score", "more_score").alias("score"))


def document_scores(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Score the stored documents; those whose CRC-32 of the id leaves remainder 1 by 5 are held out of training.

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scores = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out,
                         tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
