"""Find benchmark passages in documents, copied or paraphrased, by latent semantic retrieval.

Passages of all documents are TF-IDF vectors over hashed words. A distributed randomised
singular value decomposition (one pass with a sparse random test matrix, then the Nystrom
formula) gives their leading directions. Windows of every document and the benchmark items are
compared by cosine in that space. A passage with half of an item's words can be far from it
there, so places that hold enough of an item's rarer words are candidates too; these leave out
no passage that the check would accept. Candidates are checked word by word: by the longest
common subsequence, and for looser matches by the item's answer as well.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.text_kernels import join_texts, map_texts, span_hashes, text_chunks, words

VOCABULARY = 4096        # hashed word buckets
DIRECTIONS = 48
SPARE_DIRECTIONS = 8     # extra columns of the random test matrix
BLOCK, BLOCKS = 8, 4     # a window has so many words in so many blocks; windows start at each block
LEAST_COSINE = 0.65      # for items that fill a window; less for shorter ones
COPIED = 0.7             # share of an item's words that makes a copy on its own
PARAPHRASED = 0.5        # share that needs the answer besides
ANSWER_WORDS = 3         # items without an answer of their own: so many last words
KEY_SHARE = 0.3          # larger: more words are looked up, and fewer places are candidates
ITEMS_PER_PASS = 2000
TOGETHER = 64            # what so many tasks return is added at a time
CHUNK = 1 << 18

_PUNCTUATION, _MARK_LEADS = np.zeros(256, bool), np.zeros(256, bool)
_PUNCTUATION[list(string.punctuation.encode())] = True
_MARK_LEADS[[0xC2, 0xE2, 0xE3, 0xEF]] = True
_FULL_WIDTH = [chr(ord(char) + 0xFEE0).encode()[2] for char in string.punctuation if char < "`"]


def _marks(data: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to a punctuation mark, in ASCII or in UTF-8."""
    mark = _PUNCTUATION[data]
    lead = np.flatnonzero(data >= 0xC2)
    lead = lead[_MARK_LEADS[data[lead]]]
    second = data[lead + 1]
    latin = lead[(data[lead] == 0xC2) & ~np.isin(second, (0xAA, 0xB5, 0xBA))]  # not the letters among them
    general = lead[(data[lead] == 0xE2) & (second <= 0x81)]                    # dashes, quotes, dots
    wide = lead[(data[lead] == 0xE3) & (second == 0x80)]
    wide = wide[~np.isin(data[wide + 2], (0x85, 0x86, 0x87))]                  # not the letters among them
    full = lead[(data[lead] == 0xEF) & (second == 0xBC)]
    full = full[np.isin(data[full + 2], _FULL_WIDTH)]
    mark[latin] = mark[latin + 1] = True
    for found in (general, wide, full):
        mark[found] = mark[found + 1] = mark[found + 2] = True
    return mark


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where the words of each text begin (total appended).

    Punctuation at both ends of a word does not count; a word of nothing else is none.
    """
    data, starts, _ = join_texts(texts)
    word_starts, word_ends, first = words(data, starts)
    mark = _marks(data)
    edges = np.flatnonzero(mark[word_starts] | mark[word_ends - 1])
    if len(edges):
        inner = np.flatnonzero(~mark)  # ends with the line feed after the last text
        begin = inner[np.searchsorted(inner, word_starts[edges])]
        end = inner[np.searchsorted(inner, word_ends[edges]) - 1] + 1
        kept = np.ones(len(word_starts), bool)
        kept[edges] = begin < word_ends[edges]
        word_starts[edges], word_ends[edges] = begin, end
        first = np.append(0, np.cumsum(kept))[first]
        word_starts, word_ends = word_starts[kept], word_ends[kept]
    return span_hashes(data, word_starts, word_ends), first


def _blocks(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of all blocks, and the text of each block."""
    counts = -(-np.diff(first) // BLOCK)
    text = np.repeat(np.arange(len(counts)), counts)
    index = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[text] + index * BLOCK, text


def _window_sums(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of word rows over windows, each window's first word, and its text."""
    starts, text = _blocks(first)
    if not len(starts):
        return np.zeros((0, *values.shape[1:]), values.dtype), starts, text
    block = np.add.reduceat(values, starts, axis=0)
    total = block.copy()
    for k in range(1, min(BLOCKS, len(block))):
        same = text[k:] == text[:-k]
        total[:-k][same] += block[k:][same]
    return total, starts, text


def _add_up(parts: DataFrame, kind: np.dtype) -> np.ndarray:
    """Sum of arrays that tasks returned in slices (``slice``, ``total``).

    The slices are added on the executors, those of ``TOGETHER`` tasks at a time and then those
    sums again, so that none meets the slices of all tasks; the driver gets one array of fixed
    size.
    """
    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row, kind) for row in table["total"].to_pylist())
        return pa.table({"slice": table["slice"][:1], "branch": table["branch"][:1],
                         "total": pa.array([total.tobytes()], pa.binary())})

    schema = "slice int, branch int, total binary"
    sums = parts.withColumn("branch", F.spark_partition_id())
    for _ in range(2):
        sums = (sums.withColumn("branch", F.floor(F.col("branch") / TOGETHER).cast("int"))
                .groupBy("slice", "branch").applyInArrow(add, schema))
    rows = sums.groupBy("slice").applyInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(row.total, kind) for row in sorted(rows, key=lambda r: r.slice)]) \
        if rows else np.zeros(0, kind)


def _slices(total: np.ndarray, number: int) -> pa.RecordBatch:
    return pa.record_batch({"slice": pa.array(range(number), pa.int32()),
                            "total": pa.array([part.tobytes() for part in np.split(total, number)], pa.binary())})


@dataclass
class LatentSpace:
    """A row for each word bucket: its part in the vector of a passage that holds it."""

    rows: np.ndarray
    counts: np.ndarray  # how often the words of each bucket occur

    def windows(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit vectors of all windows, with each one's first word and text."""
        total, starts, text = _window_sums(self.rows[hashes % np.uint64(VOCABULARY)], first)
        total /= np.maximum(np.sqrt(np.einsum("ij,ij->i", total, total)), 1e-12)[:, None]
        return total, starts, text


def fit_latent_space(documents: DataFrame, seed: int = 3) -> LatentSpace:
    """Leading directions of the TF-IDF vectors of all passages of all documents."""
    width, length = DIRECTIONS + SPARE_DIRECTIONS, BLOCK * BLOCKS
    rng = np.random.default_rng(seed)
    column, sign = rng.integers(0, width, VOCABULARY), rng.choice((-1.0, 1.0), VOCABULARY)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum of c' (c test) over the word counts c of this task's passages, and of c."""
        total = np.zeros((VOCABULARY, width + 1))
        for batch in batches:
            for _, part in text_chunks(batch["text"], CHUNK):
                hashes, _ = _word_hashes(part)
                if not len(hashes):
                    continue
                bucket = (hashes % np.uint64(VOCABULARY)).astype(np.uint16)
                passage = np.arange(len(bucket)) // length
                image = np.bincount(passage * width + column[bucket], sign[bucket],
                                    (passage[-1] + 1) * width).reshape(-1, width).astype(np.float32)
                order = np.argsort(bucket, kind="stable")
                ordered = bucket[order]
                runs = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
                total[ordered[runs], :-1] += np.add.reduceat(image[passage[order]], runs, axis=0)
                total[:, -1] += np.bincount(bucket, minlength=VOCABULARY)
        yield _slices(total, 8)

    total = _add_up(map_texts(documents.select("text"), products, "slice int, total binary"), np.float64)
    # Without any task there is nothing to add.
    total = total.reshape(-1, width + 1) if len(total) else np.zeros((VOCABULARY, width + 1))
    counts = total[:, -1]
    if not counts.any():
        return LatentSpace(np.zeros((VOCABULARY, DIRECTIONS), np.float32), counts)
    # Weighting the words afterwards is the same as a test matrix with the inverse weights.
    weight = np.log1p(counts.sum() / length / (1 + counts))
    image = total[:, :-1] * weight[:, None]
    test = np.zeros((VOCABULARY, width))
    test[np.arange(VOCABULARY), column] = sign / weight
    inner = test.T @ image
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    good = values > values[-1] * 1e-9
    left, strength, _ = np.linalg.svd(image @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    left, strength = left[:, :DIRECTIONS], strength[:DIRECTIONS]
    return LatentSpace((weight[:, None] * left / np.maximum(strength, strength[0] * 1e-6)).astype(np.float32),
                       counts)


@dataclass
class KeyWords:
    """The rarer words of all items, by which places that may hold an item are found.

    A passage that is accepted has at least half of the item's words. Of any choice of words
    that is larger than the other half by k, it thus has at least k.
    """

    words: np.ndarray    # hashes in ascending order
    bounds: np.ndarray   # where the items of each word begin in ``holders``
    holders: np.ndarray  # items
    least: np.ndarray    # k of each item
    seen: np.ndarray     # whether a word begins with these 16 bits

    @classmethod
    def of(cls, items: list[np.ndarray], counts: np.ndarray) -> "KeyWords":
        pairs, least = [np.zeros((0, 2), np.uint64)], np.ones(len(items), np.int64)
        for number, item in enumerate(items):
            needed = math.ceil(PARAPHRASED * len(item))
            least[number] = max(1, math.ceil(needed * KEY_SHARE))
            rare = np.argsort(counts[item % np.uint64(VOCABULARY)], kind="stable")
            chosen = np.unique(item[rare[:len(item) - needed + least[number]]])
            pairs.append(np.stack((chosen, np.full(len(chosen), number, np.uint64)), axis=1))
        pairs = np.concatenate(pairs)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        words, bounds = np.unique(pairs[:, 0], return_index=True)
        seen = np.zeros(1 << 16, bool)
        seen[words >> np.uint64(48)] = True
        return cls(words, np.append(bounds, len(pairs)), pairs[:, 1].astype(np.int64), least, seen)

    def places(self, hashes: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words from which on enough key words of an item follow within its reach, and the item."""
        place = np.flatnonzero(self.seen[hashes >> np.uint64(48)])
        at = np.searchsorted(self.words, hashes[place])
        known = self.words[np.minimum(at, len(self.words) - 1)] == hashes[place]
        place, at = place[known], at[known]
        number = self.bounds[at + 1] - self.bounds[at]
        place = np.repeat(place, number)
        item = self.holders[np.arange(len(place)) + np.repeat(self.bounds[at] - np.cumsum(number) + number, number)]
        stride = len(hashes) + int(reach.max()) + 1
        line = np.sort(item * stride + place)
        item = line // stride
        last = np.arange(len(line)) + self.least[item] - 1
        enough = last < len(line)
        enough[enough] = line[last[enough]] - line[enough] <= reach[item[enough]]
        return line[enough] % stride, item[enough]


@dataclass
class Items:
    """Benchmark items, ready to be looked for."""

    ids: list
    words: np.ndarray          # word hashes of all items
    bounds: np.ndarray         # where those of each begin
    answers: list[np.ndarray]
    vectors: np.ndarray        # unit vectors of the items' windows
    item: np.ndarray           # item of each vector
    least: np.ndarray          # least cosine for each vector
    keys: KeyWords
    reach: np.ndarray          # words that an item may spread over

    @classmethod
    def of(cls, rows: list, space: LatentSpace) -> "Items":
        hashes, first = _word_hashes([(row.text or "").encode() for row in rows])
        found = [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
        answers, bounds = _word_hashes([(row.answer or "").encode() for row in rows])
        answers = [answers[a:b] if b > a else item[-ANSWER_WORDS:]
                   for a, b, item in zip(bounds[:-1], bounds[1:], found)]
        vectors, starts, item = space.windows(hashes, first)
        # Of a long item, windows that are cut off at its end say little.
        whole = (starts == first[item]) | (starts + BLOCK * BLOCKS <= first[item + 1])
        filled = np.minimum(np.diff(first), BLOCK * BLOCKS) / (BLOCK * BLOCKS)
        return cls([row.item_id for row in rows], hashes, first, answers, vectors[whole], item[whole],
                   (LEAST_COSINE * np.sqrt(filled[item[whole]])).astype(np.float32),
                   KeyWords.of(found, space.counts), np.maximum(2 * BLOCK, np.diff(first) * 5 // 4))


def common_subsequence(items: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of each pair of rows; 0 fills them up."""
    best = np.zeros((len(items), items.shape[1] + 1), np.int16)
    for k in range(regions.shape[1]):
        word = regions[:, k:k + 1]
        step = best[:, :-1] + ((items == word) & (word != 0))
        np.maximum(best[:, 1:], step, out=best[:, 1:])
        np.maximum.accumulate(best, axis=1, out=best)
    return best[:, -1]


def _rows(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``words[start:end]`` for each pair as rows, filled up with 0."""
    places = starts[:, None] + np.arange(max(ends - starts, default=0))
    return np.where(places < ends[:, None], words[np.minimum(places, len(words) - 1)], np.uint64(0))


def find_items(texts: list[bytes], space: LatentSpace, items: Items) -> list[list[dict]]:
    """The benchmark items that each text holds, with the share of their words."""
    hashes, first = _word_hashes(texts)
    vectors, starts, text = space.windows(hashes, first)
    if not len(vectors) or not len(items.vectors):
        return [[] for _ in texts]
    window, vector = np.nonzero(vectors @ items.vectors.T >= items.least)
    middle = np.minimum(starts[window] + BLOCK * BLOCKS // 2, first[text[window] + 1] - 1)
    place, item = items.keys.places(hashes, items.reach)
    place, item = np.append(place, middle), np.append(item, items.item[vector])
    # Places of one item that are close together are checked as one.
    length = 2 * BLOCK
    text = np.searchsorted(first, place, side="right") - 1
    _, one = np.unique((place // length * len(texts) + text) * len(items.ids) + item, return_index=True)
    text, item, begin = text[one], item[one], place[one] // length * length
    begin, end = (np.maximum(first[text], begin - items.reach[item]),
                  np.minimum(first[text + 1], begin + length + items.reach[item]))
    best: list[dict[int, dict]] = [{} for _ in texts]
    sizes = np.diff(items.bounds)
    order = np.argsort(sizes[item], kind="stable")
    for part in np.split(order, range(256, len(order), 256)):
        wanted = _rows(items.words, items.bounds[item[part]], items.bounds[item[part] + 1])
        regions = _rows(hashes, begin[part], end[part])
        # No common subsequence is longer than the number of the item's words that occur at all.
        # Parts of the hashes never show fewer of them, and are quicker to compare.
        short, near = wanted.astype(np.uint16), regions.astype(np.uint16)
        present = ((short[:, :, None] == near[:, None, :]).any(axis=2) & (wanted != 0)).sum(axis=1)
        likely = np.flatnonzero(present >= PARAPHRASED * sizes[item[part]])
        common = common_subsequence(wanted[likely], regions[likely])
        for k, found in zip(likely, common):
            number, old = item[part[k]], best[text[part[k]]]
            share = float(found) / int(sizes[number])
            if share < PARAPHRASED or number in old and share <= old[number]["share"]:
                continue
            answered = bool(np.isin(items.answers[number], regions[k]).all())
            if share >= COPIED or answered:
                old[number] = {"item_id": items.ids[number], "share": share, "answered": answered}
    return [list(found.values()) for found in best]


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with ``leaks``: the benchmark items in each, an array of (``item_id``,
    ``share`` of the item's words in order, ``answered``).

    ``benchmark`` has ``item_id``, ``text`` and, if known, ``answer``. It is taken as a set of
    queries: blocks of about ``ITEMS_PER_PASS`` items go over all documents in turn. Null,
    empty and blank texts hold nothing, on either side; repeated rows are judged alike; other
    columns are kept, but for one named ``leaks``, which is replaced.
    """
    spark = documents.sparkSession
    columns = [name for name in documents.columns if name != "leaks"]
    items = benchmark.select("item_id", "text", (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    ).alias("answer")).where(F.length(F.trim("text")) > 0)
    kind = f"array<struct<item_id:{items.schema['item_id'].dataType.simpleString()},share:double,answered:boolean>>"
    result = documents.select(*columns).withColumn("leaks", F.lit(None).cast(kind))
    number = items.count()
    if not number:
        return result.withColumn("leaks", F.array().cast(kind))
    space = fit_latent_space(documents)
    passes = math.ceil(number / ITEMS_PER_PASS)
    schema = result.schema
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        shared = spark.sparkContext.broadcast((space, Items.of(rows, space)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [row for _, part in text_chunks(batch["text"], CHUNK)
                         for row in find_items(part, *shared.value)]
                before = batch["leaks"].to_pylist()
                leaks = pa.array([(old or []) + new for old, new in zip(before, found)], batch["leaks"].type)
                yield pa.record_batch([*(batch[name] for name in columns), leaks], [*columns, "leaks"])

        result = map_texts(result, search, schema)
    return result
