"""The chances that the language model gives to words."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest

from lifebook.llm import language_model as L
from lifebook.llm.shared import text_bytes
from lifebook.llm.words import word_hashes, word_spans


def test_chances_of_all_words_add_up_to_one():
    # six subwords: 0 ends a text, 1 and 2 open a word, 3 to 5 carry it on
    random, size, opens = np.random.default_rng(1), 6, [0, 1, 2]
    tables = [random.normal(size=(size, L.WIDTH)).astype(np.float32) for _ in range(4)]
    chances = L._softmax(random.normal(size=(L.EXPERTS, size)) * 2).astype(np.float32)
    model = L.LanguageModel(*tables, random.normal(size=2 * L.HALF).astype(np.float32),
                            random.normal(size=(L.WIDTH, L.EXPERTS)).astype(np.float32), chances.T.copy(), chances[:, opens].sum(axis=1))
    before = [1, 4, 2, 3, 3]
    total = unfinished = 0.0
    for length in range(1, 6):
        words = [(first, *rest) for first in opens for rest in itertools.product([3, 4, 5], repeat=length - 1)]
        ids = np.array([[*before, *w, 0] for w in words])
        chance, begin = (x.reshape(ids.shape)[:, len(before):].astype(float)
                         for x in L.score_subwords(model, ids.ravel(), np.arange(len(words) + 1) * ids.shape[1], 0))
        so_far = np.exp(chance[:, :-1].sum(axis=1) - begin[:, 0])
        total += (so_far * np.exp(begin[:, -1])).sum()
        unfinished = (so_far * (1 - np.exp(begin[:, -1]))).sum()
    assert total < 1 and total + unfinished == pytest.approx(1, abs=1e-4)


def test_words_encoded_together_are_as_encoded_alone(monkeypatch):
    monkeypatch.setattr(L, "KNOWN_WORDS", 4)
    coder = L._Subwords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # made up for the test: other white space inside words, a special token's text and marks
    for text in ("House it's x   y <|endoftext|>", "house a b", "house 12ab ÀÉ", "house --- 日本"):
        data, offsets = text_bytes(pa.array([text]))
        starts, ends, _ = word_spans(data, offsets)
        hashes = word_hashes(data, starts, ends)
        ids, sizes = coder.encode(data, starts, ends, hashes)
        alone = [coder.tokenizer.encode(" " + w.lower() if w.isascii() else " " + w, add_special_tokens=False).ids for w in text.split(" ")]
        assert ids.tolist() == [i for own in alone for i in own] and sizes.tolist() == [len(own) for own in alone]
        again, first = coder.words(ids.astype(np.int64))
        assert again.tolist() == hashes.tolist() and np.diff(first, append=len(ids)).tolist() == sizes.tolist()
    # a word met again outlasts those met once
    coder._forget()
    assert coder.hashes.tolist() == [hashes[0]]


def test_words_stay_known_among_many_others(monkeypatch):
    coder = L._Subwords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    data, offsets = text_bytes(pa.array([" ".join(map(str, range(200_000)))]))  # made up for the test
    starts, ends, _ = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    ids, sizes = coder.encode(data, starts, ends, hashes)
    monkeypatch.setattr(coder, "_encoded", None)  # nothing is left to encode
    again, sizes_again = coder.encode(data, starts, ends, hashes)
    assert np.array_equal(ids, again) and np.array_equal(sizes, sizes_again)


def test_gradients_are_the_slopes_of_the_loss():
    random, size, span = np.random.default_rng(5), 40, 2 * L.HALF
    shapes = {"embed": (size, L.WIDTH), "q": (L.WIDTH, L.WIDTH), "k": (L.WIDTH, L.WIDTH), "v": (L.WIDTH, L.WIDTH),
              "bias": (span,), "gate": (L.WIDTH, L.EXPERTS)}
    w = {name: random.normal(size=shape, scale=0.5).astype(np.float32) for name, shape in shapes.items()}
    counts = random.random((size, L.EXPERTS)) ** 4
    totals = counts.sum(axis=0)
    stream, at = random.integers(0, size, 3 * span * L.BLOCK), span * random.permutation(2 * L.BLOCK + 1)  # not in whole blocks

    def loss(w: dict) -> float:
        w = {name: x.astype(np.float64) for name, x in w.items()}
        places = at[:, None] + np.arange(span + 1)
        x, wanted = w["embed"][stream[places[:, :-1]]], stream[places[:, 1:]]
        apart = np.arange(span)[:, None] - np.arange(span)
        look = (x @ w["q"]) @ (x @ w["k"]).transpose(0, 2, 1) / L.WIDTH ** 0.5 + w["bias"][np.maximum(apart, 0)]
        look = np.where(apart >= 0, np.exp(look), 0)
        gates = np.exp((x + look / look.sum(axis=-1, keepdims=True) @ (x @ w["v"])) @ w["gate"])
        return -np.log((gates / gates.sum(axis=-1, keepdims=True) * (counts / totals)[wanted]).sum(axis=-1)).mean()

    g, used, owed = L._gradients(w, stream, at, counts, totals)
    assert owed.sum() == pytest.approx(len(at) * span, rel=1e-5) and set(used) <= set(range(size))
    for name in w:
        way = random.normal(size=w[name].shape)
        ahead, behind = ({**w, name: w[name] + step * way} for step in (1e-4, -1e-4))
        assert (g[name] * way).sum() == pytest.approx((loss(ahead) - loss(behind)) / 2e-4, rel=1e-3, abs=1e-5), name
