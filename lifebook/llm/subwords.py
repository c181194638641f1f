"""Encoding text to subword ids and back, for tokenizers with word ends.

Encoding guesses first and checks afterwards.  The guess cuts a word into the
longest known tokens from the left.  Two neighbouring tokens are compatible if
no merge across their border comes before the merges that built them; that
test runs on arrays of pairs.  A word whose pairs are all compatible is done,
since merging would give the same tokens.  Only the others are merged exactly.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.llm.shared import SLICE_BYTES, text_slices

KNOWN_WORDS = 150_000  # words that a worker remembers before it starts afresh
KNOWN_LETTERS = 4_000_000  # and their letters: a few very long words count like many
DECODED = 1 << 18      # ids that are decoded at once
SHORT = 64             # letters of a word up to which words are merged together
BEGINNING = 4          # letters that bound how long a token from there can be
_NEVER = np.int64(1) << 40

# white space as Unicode defines it
_SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"

_BLANKS = re.compile(f"[{_SPACE}]+")
_CONTROLS = re.compile("[\x1c-\x1f]")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary: itself, or the next free one from 256."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class WordTokenizer:
    """A byte-level BPE vocabulary whose words end in a suffix, read from a tokenizer's JSON."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        names = {**{i: t for t, i in self.vocab.items()}, **{i: t for t, i in self.special.items()}}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        split = next(x for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")["pattern"]["Regex"]
        self.pieces = regex.compile(split.replace(r"\s", _SPACE))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.letters = str.maketrans({chr(b): c for b, c in byte_letters().items()})
        # letters of the longest token that begins with given letters (shorter tokens are always tried)
        self.reach: dict[str, int] = {}
        for token in self.vocab:
            letters = token.removesuffix(self.end) or token
            begin = letters[:BEGINNING]
            self.reach[begin] = max(self.reach.get(begin, 0), len(letters))

        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        size = len(self.names)
        self.rank = np.full(size, -1, np.int64)  # of the merge that makes a token; -1 for single letters
        self.left, self.right = np.arange(size), np.arange(size)
        self.merge: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            pair, made = (self.vocab[a], self.vocab[b]), self.vocab[a + b]
            self.merge.setdefault(pair, (rank, made))
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, *pair
        pairs = np.array([a * size + b for a, b in self.merge], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = pairs[order], np.array([r for r, _ in self.merge.values()], np.int64)[order]
        self.pair_makes = np.array([made for _, made in self.merge.values()], np.int64)[order]
        # ids of single letters by code point, inside a word and at its end
        self.inside, self.last = (np.array([self.vocab.get(chr(c) + end, -1) for c in range(512)]) for end in ("", self.end))

    def split(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """The pieces of words without white space, end to end, and where each word's begin (with a closing total).

        A special token's string is a piece of its own.
        """
        odd = [k for k, w in enumerate(words) if "<|" in w and self.specials.search(w)]
        if odd:
            parts, sizes = [], []
            for k, (begin, end) in enumerate(zip([0, *(x + 1 for x in odd)], [*odd, len(words)])):
                pieces, bounds = self.split(words[begin:end])
                parts += pieces
                sizes += np.diff(bounds).tolist()
                if k < len(odd):
                    own = [[x] if n % 2 else self.split([x])[0] for n, x in enumerate(self.specials.split(words[end]))]
                    parts += chain.from_iterable(own)
                    sizes.append(sum(map(len, own)))
            return parts, np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
        text = "\n".join(words)
        text = text if text.isascii() else unicodedata.normalize("NFC", text)
        # a capital sigma becomes the ordinary small one wherever it stands
        text = text.replace("Σ", "σ").lower()
        pieces = self.pieces.findall(text)
        # pieces cover all but the separators, so lengths tell whose they are
        ends = np.cumsum(np.fromiter(map(len, text.split("\n")), np.int64))
        reached = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        return pieces, np.concatenate(([0], np.searchsorted(reached, ends, side="right")))[: len(words) + 1]

    def _guess(self, word: str) -> list[int] | None:
        """Longest tokens from the left, or None if some rest is not in the vocabulary."""
        vocab, known, ids, at, end = self.vocab, self.reach.get, [], 0, len(word)
        closed = word + self.end
        while at < end:
            reach = known(word[at: at + BEGINNING], BEGINNING - 1)
            if at + reach >= end and (token := vocab.get(closed[at:])) is not None:
                ids.append(token)
                return ids
            for to in range(min(end, at + reach), at, -1):
                if (token := vocab.get(word[at:to])) is not None:
                    ids.append(token)
                    at = to
                    break
            else:
                return None
        return None  # the last token found does not end a word

    def _merges(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the merge of each pair (_NEVER if there is none) and the token it makes."""
        pair = a * len(self.names) + b
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.pair_ranks[place], _NEVER), self.pair_makes[place]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves each token ``a`` followed by ``b`` as they are."""
        good = np.ones(len(a), bool)
        at = np.arange(len(a))
        until_a, until_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        a, b = a.copy(), b.copy()
        while len(at):
            rank, _ = self._merges(a, b)
            # both stand at the border until they are merged away themselves; of equal merges the left one is first
            clash = (rank < until_a) & (rank <= until_b) & (rank < _NEVER)
            good[at[clash]] = False
            more = ~clash & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            at, a, b, until_a, until_b = at[more], a[more], b[more], until_a[more], until_b[more]
            inner_a = self.rank[a] > self.rank[b]
            until_a = np.where(inner_a, self.rank[a], until_a)
            until_b = np.where(inner_a, until_b, self.rank[b])
            a, b = np.where(inner_a, self.right[a], a), np.where(inner_a, b, self.left[b])
        return good

    def merged_long(self, word: str) -> list[int]:
        """Exact merging of one long word: the best-ranked pair first, from left to right."""
        ids = [*self.inside[[ord(x) for x in word[:-1]]].tolist(), int(self.last[ord(word[-1])])]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(m[0], k, ids[k], ids[k + 1], m[1]) for k in range(len(ids) - 1)
                 if (m := self.merge.get((ids[k], ids[k + 1])))]
        heapq.heapify(queue)
        while queue:
            _, k, a, b, made = heapq.heappop(queue)
            n = after[k]
            if ids[k] != a or n >= len(ids) or ids[n] != b:
                continue
            ids[k], ids[n], after[k] = made, -1, after[n]
            if after[n] < len(ids):
                before[after[n]] = k
                if m := self.merge.get((made, ids[after[n]])):
                    heapq.heappush(queue, (m[0], k, made, ids[after[n]], m[1]))
            if before[k] >= 0 and (m := self.merge.get((ids[before[k]], made))):
                heapq.heappush(queue, (m[0], before[k], ids[before[k]], made, m[1]))
        return [i for i in ids if i >= 0]

    def merged(self, words: list[str]) -> list[list[int]]:
        """Exact merging of many short words at once: in each step, every word's best-ranked leftmost pair."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ids = self.inside[points]
        ends = np.cumsum(sizes) - 1
        ids[ends] = self.last[points[ends]]
        own = np.repeat(np.arange(len(words)), sizes)
        rank, makes = np.full(len(ids), _NEVER), np.zeros(len(ids), np.int64)  # of the pair that begins here

        def look(at: np.ndarray) -> None:
            at = at[(at >= 0) & (at < len(ids) - 1)]
            at, apart = at[own[at] == own[at + 1]], at[own[at] != own[at + 1]]
            rank[at], makes[at] = self._merges(ids[at], ids[at + 1])
            rank[apart] = _NEVER

        look(np.arange(len(ids)))
        done_own, done_ids = [], []
        while len(ids):
            begins = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            lengths = np.diff(np.append(begins, len(ids)))
            best = np.minimum.reduceat(rank, begins)
            over = np.repeat(best == _NEVER, lengths)
            if over.any():
                done_own.append(own[over])
                done_ids.append(ids[over])
                ids, own, rank, makes = ids[~over], own[~over], rank[~over], makes[~over]
                continue
            at = np.flatnonzero(rank == np.repeat(best, lengths))
            at = at[np.concatenate(([True], own[at[1:]] != own[at[:-1]]))]
            ids[at] = makes[at]
            rank[at + 1] = _NEVER
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            at = at - np.arange(len(at))  # one letter less before each next word
            ids, own, rank, makes = ids[stay], own[stay], rank[stay], makes[stay]
            rank[at[at == len(ids) - 1]] = _NEVER
            look(np.concatenate([at, at - 1]))
        done_own = np.concatenate(done_own)
        order = np.argsort(done_own, kind="stable")
        flat = np.concatenate(done_ids)[order].tolist()
        ends = np.cumsum(np.bincount(done_own, minlength=len(words))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word: guessed, checked pair by pair, and merged exactly where the check fails."""
        spelled = [w if w.isascii() and w.isprintable() else w.encode("utf-8").decode("latin-1").translate(self.letters) for w in words]
        out = [[self.special[w]] if w in self.special else self._guess(s) for w, s in zip(words, spelled)]
        sizes = np.fromiter((len(x) if x else 0 for x in out), np.int64, len(out))
        flat = np.fromiter(chain.from_iterable(filter(None, out)), np.int64, sizes.sum())
        word = np.repeat(np.arange(len(out)), sizes)
        border = np.flatnonzero(word[1:] == word[:-1])
        codes, place = np.unique(flat[border] * len(self.names) + flat[border + 1], return_inverse=True)
        good = self.compatible(codes // len(self.names), codes % len(self.names))[place]
        failed = np.union1d(word[border[~good]], np.flatnonzero(sizes == 0)).tolist()
        short = [k for k in failed if len(spelled[k]) <= SHORT]
        for k, ids in zip(short, self.merged([spelled[k] for k in short]) if short else ()):
            out[k] = ids
        for k in failed:
            if len(spelled[k]) > SHORT:
                out[k] = self.merged_long(spelled[k])
        return out


class _Memory:
    """Ids of the words that a worker has met, end to end, and where each word's begin."""

    def __init__(self, tokenizer: WordTokenizer):
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.letters = 0
        self.ids, self.begins = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _add(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.letters += sum(map(len, words))
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(sizes)])

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of known words end to end, and the number of ids before each word (with a closing total)."""
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        sizes = self.begins[at + 1] - self.begins[at]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return self.ids[np.arange(ends[-1]) + np.repeat(self.begins[at] - ends[:-1], sizes)], ends

    def _learn(self, words: list[str]) -> None:
        """Add words as they stand between blanks; their pieces are encoded once each."""
        pieces, begins = self.tokenizer.split(words)
        new = list(set(pieces).difference(self.index))
        ids = self.tokenizer.encode_words(new)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self._add(new, np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum()), sizes)
        left = [k for k, w in enumerate(words) if w not in self.index]
        flat, ends = self._look_up([x for k in left for x in pieces[begins[k]: begins[k + 1]]])
        bounds = ends[np.concatenate(([0], np.cumsum(np.diff(begins)[left]))).astype(np.int64)]
        self._add([words[k] for k in left], flat, np.diff(bounds))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's offset."""
        if len(self.index) > KNOWN_WORDS or self.letters > KNOWN_LETTERS:
            self.clear()
        words: list[str] = []
        rows = np.zeros(len(texts) + 1, np.int64)
        for k, text in enumerate(texts):
            if text:
                # str.split also cuts at four control characters that are not white space
                words += text.split() if not _CONTROLS.search(text) else _BLANKS.split(text)
            rows[k + 1] = len(words)
        new = list(set(words).difference(self.index))
        if new:
            self._learn(new)
        ids, ends = self._look_up(words)
        return ids, ends[rows]


@lru_cache(maxsize=1)
def _memory(path: str) -> _Memory:
    """The worker's tokenizer with its known words, kept from task to task."""
    return _Memory(WordTokenizer(path))


def _slices(column: pa.Array) -> Iterator[pa.Array]:
    for part in text_slices([pa.RecordBatch.from_arrays([column], ["text"])], "text", SLICE_BYTES):
        yield part.column(0)


def encoded(path: str, text: str = "text"):
    """Column expression: the ids of a text under the tokenizer file ``path``; a null text counts as empty."""
    @F.arrow_udf("array<int>")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = _memory(path)
        for column in columns:
            parts = [pa.array([], pa.list_(pa.int32()))]
            for part in _slices(column):
                ids, offsets = memory.encode(part.to_pylist())
                parts.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)))
            yield pa.concat_arrays(parts)
    return run(text)


def decoded(path: str, ids: str = "ids"):
    """Column expression: the text of an array of ids, its tokens joined by blanks; special tokens stay."""
    @F.arrow_udf("string")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = _memory(path).tokenizer.names
        for column in columns:
            sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
            begins = np.concatenate(([0], np.cumsum(sizes)))
            parts, at = [pa.array([], pa.string())], 0
            while at < len(sizes):
                to = max(at + 1, int(np.searchsorted(begins, begins[at] + DECODED, side="right")) - 1)
                tokens = names.take(column.slice(at, to - at).flatten())
                offsets = pa.array((begins[at: to + 1] - begins[at]).astype(np.int32))
                parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " "))
                at = to
            yield pa.concat_arrays(parts)
    return run(ids)


def document_subwords(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every stored document: doc_id, n_tokens and digests of the ids and of the decoded text.

    ``tokenizer`` is the tokenizer's JSON file; by default word_bpe_49k.json
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or default_tokenizer()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", encoded(path).alias("ids"))
    return docs.withColumn("decoded", decoded(path)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
