"""Grouping spelling variants: words of a corpus that differ by one letter from a much more frequent word.

Two words differ by a single edit exactly when their common beginning and
common end together reach the longer word's length less one.  Blocks of words
are compared as padded matrices of code points, all pairs of a block at once.

Only words that agree outside a narrow window can be one edit apart, so a word
joins one block per place of the window, under the letters around it.  How many
words can share a block is thus limited by the alphabet and not by the size of
the corpus; what is larger than a tile is compared tile by tile.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.llm.shared import output_batch
from lifebook.sources.storage import saved

WINDOW = 2           # letters of a window; more for long words, which have at most WINDOWS of them
WINDOWS = 8
TILE = 64            # words of a block that are compared with as many others at once
ROWS = 1 << 15       # rows gathered before their blocks are compared
CELLS = 1 << 21      # comparisons made at once

LINKS = "word string, n_near long, near_n long, near string"


# ---------------------------------------------------------------- words of the corpus

def corpus_words(docs: DataFrame, letters: int = 6, misspell: int | None = None) -> DataFrame:
    """Count the words of all texts: word, n.

    A word is a run of Latin letters (A-Z, a-z and U+00C0 to U+00FF) in which
    A-Z count as a-z.  With ``misspell`` = k, about one in k words of a
    document loses a letter first, chosen by a checksum of the document's id
    and the word, so that the corpus has errors whose origin is known.  Words
    of fewer than ``letters`` letters are left out; a null text has no words.
    """
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(f"[a-zÀ-ÿ]{{{letters},}}"), F.lit(0))).alias("word"))
    if misspell:
        key = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word")
        place = (F.col("sum") % F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), place), F.substring("word", place + 2, F.length("word")))
        runs = (runs.withColumn("sum", F.crc32(key.cast("binary")))
                .select(F.when(F.col("sum") % misspell == 0, shorter).otherwise(F.col("word")).alias("word"))
                .filter(F.length("word") >= letters))
    return runs.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- words one edit apart

def _blocks(words: DataFrame) -> DataFrame:
    """One row per word and block: block, longest, place, width, word, n.

    ``longest`` is the length of the longer word of the pairs sought.  The edit
    lies in the window of ``width`` letters that begins at ``place``.
    """
    size = F.length("word")
    lengths = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longest"))
    wide = lengths.withColumn("width", F.greatest(F.lit(WINDOW), F.ceil(F.col("longest") / WINDOWS)).cast("int"))
    placed = wide.withColumn("place", F.explode(F.sequence(F.lit(0), F.col("longest") - 1, F.col("width"))))
    end = F.greatest(F.col("longest") - F.col("place") - F.col("width"), F.lit(0))
    around: list[Column] = [F.substring("word", F.lit(1), F.col("place")), F.substring("word", F.length("word") - end + 1, end)]
    return placed.select(F.xxhash64("longest", "place", *around).alias("block"), "longest", "place", "width", "word", "n")


def _matrix(points: np.ndarray, begins: np.ndarray, sizes: np.ndarray, width: int, padding: int, back: bool) -> np.ndarray:
    """Code points of words as rows of equal width, read from the front or from the back."""
    at = np.arange(width)
    places = begins[..., None] + (sizes[..., None] - 1 - at if back else at)
    return np.where(at < sizes[..., None], points[np.clip(places, 0, len(points) - 1)], padding)


def _common(points, begins, sizes, a, b, back: bool) -> np.ndarray:
    """Length of the common beginning (or end) of every pair of words of the tiles ``a`` and ``b``."""
    width = int(min(sizes[a].max(), sizes[b].max()))
    left = _matrix(points, begins[a], sizes[a], width, 0, back)
    right = _matrix(points, begins[b], sizes[b], width, 1, back)
    alike = np.ones((*a.shape, b.shape[1]), bool)
    length = np.zeros(alike.shape, np.int32)
    for k in range(width):
        alike &= left[:, :, None, k] == right[:, None, :, k]
        if not alike.any():
            break
        length += alike
    return length


def _tiles(begins: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of tiles that cover all pairs of each block, as rows of places, -1 where a tile is not full."""
    for size in (2, 4, 8, 16, 32, TILE):
        fits = (sizes > size // 2) & (sizes <= size) & (sizes > 1)
        if fits.any():
            places = begins[fits, None] + np.arange(size)
            tiles = np.where(np.arange(size) < sizes[fits, None], places, -1)
            yield tiles, tiles
    for begin, size in zip(begins[sizes > TILE], sizes[sizes > TILE]):
        places = np.full(-(-size // TILE) * TILE, -1)
        places[:size] = np.arange(begin, begin + size)
        tiles = places.reshape(-1, TILE)
        for k in range(len(tiles)):
            yield np.repeat(tiles[k: k + 1], len(tiles) - k, axis=0), tiles[k:]


def single_edits(words: list[str], block: np.ndarray, longest: np.ndarray, place: np.ndarray,
                 width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows, equal in ``block``, whose words are one edit apart, each pair once.

    A pair that meets in several blocks counts in the one whose window has the
    end of its common beginning.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    begins = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
    found = []
    for left, right in _tiles(begins, np.diff(np.append(begins, len(words)))):
        order = np.argsort(longest[left[:, 0]], kind="stable")  # words of similar length side by side
        at = 0
        while at < len(order):
            cells = left.shape[1] * right.shape[1]
            to = at + max(1, CELLS // cells)
            a, b = left[order[at:to]], right[order[at:to]]
            at = to
            front = _common(points, starts, sizes, a, b, False)
            back = _common(points, starts, sizes, a, b, True)
            longer = np.maximum(sizes[a][:, :, None], sizes[b][:, None, :])
            edit = np.minimum(front, longer - 1)
            near = ((a[:, :, None] >= 0) & (b[:, None, :] > a[:, :, None]) & (front + back >= longer - 1)
                    & (longer == longest[a][:, :, None]) & (edit // width[a][:, :, None] * width[a][:, :, None] == place[a][:, :, None]))
            tile, i, j = np.nonzero(near)
            found.append((a[tile, i], b[tile, j]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def _links(rows: pa.Table) -> pa.RecordBatch:
    """Per word of some blocks: how many words are one edit apart, and the most frequent of them."""
    words = rows["word"].to_pylist()
    number = {w: k for k, w in enumerate(sorted(set(words)))}
    own = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    n = rows["n"].to_numpy()
    a, b = single_edits(words, *[rows[c].to_numpy() for c in ("block", "longest", "place", "width")])
    word, near = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((own[near], -n[near], own[word]))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.concatenate(([True], own[word[1:]] != own[word[:-1]]))) if len(word) else word
    return output_batch({"word": ([words[k] for k in word[first]], pa.string()),
                         "n_near": (np.diff(np.append(first, len(word))), pa.int64()), "near_n": (n[near[first]], pa.int64()),
                         "near": ([words[k] for k in near[first]], pa.string())})


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare rows sorted by block, some whole blocks at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < ROWS:
            continue
        rows = pa.Table.from_batches(held)
        block = rows["block"].to_numpy()
        whole = int(np.searchsorted(block, block[-1]))  # the last block may go on
        if whole:
            yield _links(rows.slice(0, whole).combine_chunks())
            held = rows.slice(whole).to_batches()
    if held:
        yield _links(pa.Table.from_batches(held).combine_chunks())


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n; each word once) with others one edit apart: word, n_near, near_n, near.

    ``near`` is the most frequent of them, of equally frequent ones the first in
    code-point order.
    """
    blocks = _blocks(words).repartition("block").sortWithinPartitions("block")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return (blocks.mapInArrow(_linked, LINKS).groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
            .select("word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near"))


# ---------------------------------------------------------------- variants and their roots

def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Group words under their usual spelling: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent word one edit away, if it is at least
    ``times`` as frequent; ``root`` is where following forms from the word ends.
    Frequencies grow along the way, so it always ends, and since each round
    doubles the steps taken, after a few rounds.
    """
    words = saved(words, "words")
    formed = F.col("near_n") >= times * F.col("n")
    linked = saved(words.join(near_words(words), "word", "left")
                   .select("word", F.when(formed, F.col("near")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("near_n")).alias("form_n")), "forms")
    roots = linked.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                           F.col("further").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (linked.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the stored documents' words of six letters or more that occur five times or more.

    One word in 199 loses a letter beforehand, so the result shows whether such errors are led back.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return spelling_variants(corpus_words(docs, 6, misspell=199).filter("n >= 5"))
