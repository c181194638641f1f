"""Language of a text by cross-parsing it against labelled text of each language.

A text is cut from left to right into the longest phrases that occur in a
language's labelled text.  The better the text fits the language, the longer
its phrases; the language that needs the fewest, weighed by what naming one
costs, wins.  A suffix automaton of the labelled text answers how far a phrase
reaches, one letter a step, for many pieces of text at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lifebook.llm.shared import text_bytes, text_slices

EXCERPTS = 32      # labelled texts that a language is learned from, at most
EXCERPT = 600      # letters taken of each
CUTS = 6              # that an excerpt of a longer text is put together from
PIECE = 512        # bytes that are parsed as one piece; each piece begins a phrase
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
_LETTER = (_LOWER >= 128) | ((_LOWER >= ord("a")) & (_LOWER <= ord("z")))


@dataclass
class LanguageModel:
    """Per language a table of steps: from state and letter to the next state, doubled, plus 1 if a phrase ended."""

    names: list[str]
    letters: np.ndarray       # number of each byte's letter; 0 for all that is no letter
    steps: list[np.ndarray]
    costs: np.ndarray         # bits that name one phrase


def automaton(text: list[int], letters: int) -> np.ndarray:
    """Steps of the suffix automaton of ``text``, whose values are below ``letters``.

    Where a phrase cannot go on, the step begins the next phrase with the
    letter at hand.  One more letter, the last, stands for no text and changes
    nothing.
    """
    link, length, follow = [-1], [0], [{}]
    last = 0
    for letter in text:
        new = len(link)
        link.append(0)
        length.append(length[last] + 1)
        follow.append({})
        at = last
        while at >= 0 and letter not in follow[at]:
            follow[at][letter] = new
            at = link[at]
        if at >= 0:
            to = follow[at][letter]
            if length[to] == length[at] + 1:
                link[new] = to
            else:  # the longer strings that end there get a state of their own
                copy = len(link)
                link.append(link[to])
                length.append(length[at] + 1)
                follow.append(dict(follow[to]))
                while at >= 0 and follow[at].get(letter) == to:
                    follow[at][letter] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    table = np.zeros((len(link), letters + 1), np.int32)
    for letter in range(letters):
        table[:, letter] = 2 * follow[0].get(letter, 0) + 1
    for state, ways in enumerate(follow):
        for letter, to in ways.items():
            table[state, letter] = 2 * to
    table[:, letters] = 2 * np.arange(len(link))
    return table


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from texts with a ``lang``: of each language up to EXCERPTS texts, an excerpt of each."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (labelled.filter("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang")
              .withColumn("n", rank).filter(F.col("n") <= EXCERPTS).select("doc_id", F.col("lang").alias("own")))
    # pieces from places all over a text, so that a shared opening is not all that is learned
    pieces = F.transform(F.sequence(F.lit(0), F.lit(CUTS - 1)), lambda k: F.substring(
        "text", (F.pmod(F.xxhash64("doc_id", k), F.greatest(F.length("text") - EXCERPT // CUTS, F.lit(0)) + 1) + 1).cast("int"), F.lit(EXCERPT // CUTS)))
    excerpt = F.when(F.length("text") <= EXCERPT, F.col("text")).otherwise(F.array_join(pieces, " "))
    texts = labelled.join(F.broadcast(chosen), "doc_id").filter("lang = own").select("lang", excerpt.alias("text")).distinct().orderBy("lang", "text").collect()
    by_name: dict[str, list[bytes]] = {}
    for row in texts:
        by_name.setdefault(row.lang, []).append(row.text.encode())
    data = {name: _LOWER[np.frombuffer(b" ".join(own), np.uint8)] for name, own in by_name.items()}
    seen = np.unique(np.concatenate([np.zeros(0, np.uint8), *data.values()]))
    seen = seen[_LETTER[seen]]
    letters = np.zeros(256, np.uint8)
    letters[seen] = np.arange(1, len(seen) + 1)
    letters = letters[_LOWER]
    names = sorted(data)
    steps = [automaton(letters[data[n]].tolist(), len(seen) + 1) for n in names]
    return LanguageModel(names, letters, steps, np.array([np.log2(len(data[n]) + 2) for n in names]))


def _costs(model: LanguageModel, text: pa.Array) -> np.ndarray:
    """Bits that each text takes in each language (texts x languages)."""
    data, offsets = text_bytes(text)
    pieces = -(-np.diff(offsets) // PIECE)
    row = np.repeat(np.arange(len(pieces)), pieces)
    begins = offsets[row] + PIECE * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    places = begins + np.arange(PIECE)[:, None]
    out = np.zeros((len(pieces), len(model.names)))
    if not len(row):
        return out
    nothing = model.steps[0].shape[1] - 1
    letters = np.where(places < offsets[row + 1], model.letters[data[np.minimum(places, len(data) - 1)]], nothing)
    for k, table in enumerate(model.steps):
        flat, width = table.ravel(), table.shape[1]
        state, phrases = np.zeros(len(row), np.int32), np.ones(len(row), np.int32)
        for step in letters:
            found = flat[state * width + step]
            phrases += found & 1
            state = found >> 1
        out[:, k] = np.bincount(row, phrases, len(pieces)) * model.costs[k]
    return out


def language(model: LanguageModel, text: str = "text"):
    """Column expression: struct of lang_pred and score (0 to 1: how much more the runner-up would cost).

    ``und`` with score 0 for a null text, a text without letters, or if no
    language was learned.  Of languages that cost the same the first by name wins.
    """
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def run(column: pa.Array) -> pa.Array:
        names, scores = [], [np.zeros(0)]
        for part in text_slices([pa.RecordBatch.from_arrays([column], ["text"])], "text", 1 << 20):
            if not model.names:
                names += [UNKNOWN] * part.num_rows
                scores.append(np.zeros(part.num_rows))
                continue
            costs = _costs(model, part.column(0))
            names += [model.names[k] for k in costs.argmin(axis=1)]
            ordered = np.sort(np.column_stack([costs, np.full(len(costs), np.inf)]), axis=1)
            scores.append(1 - ordered[:, 0] / np.maximum(ordered[:, 1], 1e-9))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])
    worded = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return F.when(worded, run(text)).otherwise(F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every stored document: doc_id, held_out, lang_pred and score.

    Learns from documents whose CRC-32 of the id leaves another remainder than
    2 by 4; the others are held out.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.select("doc_id", "text", "lang").filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language(model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")
