"""Phrases whose words stand together more often than apart, by Toivonen's mining.

Counting every word sequence of a corpus would shuffle nearly as many rows as
it has words.  Instead a sample of the documents proposes phrases, with a
lowered limit.  One pass over all documents then counts these exactly, and
with them their negative border: every phrase whose first and last part were
proposed.  A border phrase that turns out frequent shows that the sample
missed something.  It joins the proposed ones, and another pass counts what
has become border through it, until no pass finds a new one.  The sample
therefore affects only the work, never the result.

While phrases are counted, each is only a 64-bit hash, which also tells its
length; the frequent ones get their words in a last pass.  Proposed phrases
go to all tasks as a bitmap of their hashes, whose size is fixed.  Where two
hashes share a bit, a few more phrases are counted.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.llm.tables import load, saved, written
from cellwise.llm.words import WordHasher, sequence_hashes

LONGEST = 4
LEAST_COUNT = 30
RESULTS = 2000
#: A phrase goes if one that contains it is at least this many percent as frequent.
COVERED_PERCENT = 80
SAMPLE = 0.2
NO_LANGUAGE = "und"
#: A bitmap has at most two to the power of this many bits, 16 MB; a larger one counts fewer rare phrases in huge corpora.
BITS = 27
_BITS_FOR_A_PHRASE = 32

_BREAKS, _SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
_BLOCK = 4 << 20
_ROWS_IN_A_TASK = 100_000
_NAMED = "hash long, lang string, size int, phrase string"
#: The low bits of a phrase's hash hold its number of words.
_SIZE_BITS = np.uint64(7)


class Bitmap:
    """A set of hashes that may hold more than was put in."""

    def __init__(self, slots: np.ndarray, bits: np.ndarray, size: int):
        self._shift = np.uint64(64 - size)
        words = np.zeros(1 << (size - 6), np.uint64)
        words[slots] = bits.astype(np.uint64)
        self._bytes = words.astype("<u8").view(np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> self._shift
        return (self._bytes[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def bitmap(phrases: DataFrame, most: int = BITS) -> Bitmap:
    """The hashes in column ``hash``, in at most 2 ** ``most`` bits; what reaches the driver is no more than the bitmap itself."""
    size = min(most, max(16, (_BITS_FOR_A_PHRASE * phrases.count()).bit_length()))
    at = F.shiftrightunsigned("hash", 64 - size)
    rows = (phrases.groupBy(F.shiftright(at, 6).alias("slot"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
            .toArrow())
    return Bitmap(rows["slot"].to_numpy(), rows["bits"].to_numpy().view(np.uint64), size)


class _Block:
    """Words of some texts of one language, with their pieces and a clean spelling."""

    _hasher = WordHasher(_BREAKS + _SPACES)

    def __init__(self, texts: list[bytes]):
        data = b"\n".join(texts).lower()
        self.hashes = self._hasher(data)
        data = np.frombuffer(data + b"\n", np.uint8)
        kinds = np.zeros(256, np.uint8)
        kinds[list(_SPACES)], kinds[list(_BREAKS)] = 1, 2
        kind = kinds[data]
        word = kind == 0
        after = np.concatenate([[False], word[:-1]])
        starts, ends = np.flatnonzero(word & ~after), np.flatnonzero(~word & after)
        self.pieces = np.cumsum(kind == 2, dtype=np.int32)[starts]
        # Each word is followed by exactly one space, so that a phrase is a slice.
        kept = word | after
        self._clean = np.where(word, data, np.uint8(0x20))[kept]
        self._starts = np.concatenate([[0], np.cumsum(ends - starts + 1)])

    def phrases(self, first: np.ndarray, size: int) -> pa.StringArray:
        """The phrases of ``size`` words that start at the words ``first``."""
        starts = self._starts[first]
        sizes = self._starts[first + size] - 1 - starts
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(self._clean[at])).cast(pa.string())

    def runs(self, lang: str, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words: the hashes of all word sequences, by their first word, and which of them lie in one piece."""
        seed = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "big"))
        yield 0, np.array([seed & ~_SIZE_BITS]), np.ones(1, bool)
        for size in range(1, min(longest, len(self.hashes)) + 1):
            hashes = (sequence_hashes(self.hashes, size) ^ seed) & ~_SIZE_BITS | np.uint64(size)
            yield size, hashes, self.pieces[:len(hashes)] == self.pieces[size - 1:]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Block]]:
    """The texts of a task, joined by language into blocks of bounded size."""
    waiting, held = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch[0].to_pylist(), batch[1]):
            text = (text.as_py() or "").encode()
            waiting[lang].append(text)
            held += len(text) + 1
            if held >= _BLOCK:
                yield from ((key, _Block(block)) for key, block in waiting.items())
                waiting, held = defaultdict(list), 0
    yield from ((key, _Block(block)) for key, block in waiting.items())


def count_phrases(texts: DataFrame, sizes: tuple[int, ...], proposed: Bitmap | None = None,
                  counted: Bitmap | None = None) -> DataFrame:
    """Exact counts of phrases in ``texts`` (lang, text): hash, count.

    Of the given ``sizes``, those of two words and more count only if both
    the phrase without its last word and without its first are in
    ``proposed``, and not both in ``counted``.  Size 0 stands for all words
    of a language together.
    """
    shared = texts.sparkSession.sparkContext.broadcast((proposed, counted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, done = shared.value
        for lang, block in _blocks(batches):
            shorter = None
            for size, hashes, right in block.runs(lang, max(sizes)):
                if size in sizes:
                    if size > 1:
                        parts = inside.holds(shorter)
                        right &= parts[:-1] & parts[1:]
                        if done is not None:
                            parts = done.holds(shorter)
                            right &= ~(parts[:-1] & parts[1:])
                    found, counts = np.unique(hashes[right], return_counts=True)
                    counts = counts if size else np.array([len(block.hashes)])
                    yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], ["hash", "count"])
                shorter = hashes

    return texts.mapInArrow(count, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))


def with_words(found: DataFrame, texts: DataFrame, longest: int, bits: int) -> DataFrame:
    """The phrases ``found`` (hash, count) as lang, size, phrase, count."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap(found, bits))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches):
            for size, hashes, right in block.runs(lang, longest):
                at = np.flatnonzero(right)
                at = at[shared.value.holds(hashes[at])]
                values, first = np.unique(hashes[at], return_index=True)
                phrases = block.phrases(at[first], size) if size else pa.array([""] * len(values), pa.string())
                yield pa.record_batch([pa.array(values.view(np.int64)), pa.repeat(lang, len(values)),
                                       pa.repeat(pa.scalar(size, pa.int32()), len(values)), phrases], ["hash", "lang", "size", "phrase"])

    return found.join(texts.mapInArrow(name, _NAMED).distinct(), "hash").select("lang", "size", "phrase", "count")


def _outside(found: DataFrame, known: Bitmap) -> DataFrame:
    """Rows of ``found`` whose hash isn't in the bitmap."""
    shared = found.sparkSession.sparkContext.broadcast(known)

    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~shared.value.holds(batch.column("hash").to_numpy().view(np.uint64))))

    return found.mapInArrow(missing, found.schema)


def frequent_phrases(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = LEAST_COUNT,
                     longest: int = LONGEST, sample: float = SAMPLE, bits: int = BITS, seed: int = 1) -> DataFrame:
    """Every phrase of up to ``longest`` (at most 7) words with at least ``least`` occurrences in its language, with its exact count.

    Columns: lang, size, phrase, count.  A row of size 0 gives the words of
    each language (also only from ``least`` on).
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    some = texts.sample(sample, seed)
    lowered = max(2, int(least * sample / 2))
    proposals, proposed = None, None
    for size in range(1, longest):
        found = written(count_phrases(some, (size,), proposed).where(F.col("count") >= lowered).select("hash"), "proposals")
        proposals = found if proposals is None else proposals.unionByName(found)
        proposed = bitmap(proposals, bits)
    out, counted, sizes = None, None, tuple(range(longest + 1))
    extendable = F.col("hash").bitwiseAND(int(_SIZE_BITS)).between(1, longest - 1)
    while True:
        found = written(count_phrases(texts, sizes, proposed, counted).where(F.col("count") >= least), "phrases")
        out = found if out is None else out.unionByName(found)
        missed = saved(_outside(found.where(extendable).select("hash"), proposed))
        if missed.isEmpty():
            return written(with_words(out, texts, longest, bits), "frequent")
        proposals = proposals.unionByName(missed)
        counted, proposed, sizes = proposed, bitmap(proposals, bits), tuple(range(2, longest + 1))


def _part(first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def _with_count(cuts: DataFrame, part: str, frequent: DataFrame, name: str) -> DataFrame:
    """``cuts`` with the count of the phrase in column ``part``; a part of very many phrases is split among tasks."""
    busy = (cuts.groupBy(F.col("lang").alias("of"), F.col(part).alias("busy")).count()
            .where(F.col("count") > _ROWS_IN_A_TASK)
            .select("of", "busy", F.ceil(F.col("count") / _ROWS_IN_A_TASK).cast("int").alias("copies")))
    busy = F.broadcast(saved(busy))  # at most one row for each _ROWS_IN_A_TASK cuts
    counts = (frequent.select(F.col("lang").alias("in"), F.col("phrase").alias("of_part"), F.col("count").alias(name))
              .join(busy, (F.col("in") == F.col("of")) & (F.col("of_part") == F.col("busy")), "left")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)) - 1))).drop("of", "busy", "copies"))
    spread = (cuts.join(busy, (F.col("lang") == F.col("of")) & (F.col(part) == F.col("busy")), "left")
              .withColumn("place", F.pmod(F.xxhash64("phrase"), F.coalesce("copies", F.lit(1)))).drop("of", "busy", "copies"))
    return (spread.join(counts, (F.col("lang") == F.col("in")) & (F.col(part) == F.col("of_part")) & (F.col("place") == F.col("copy")))
            .drop("in", "of_part", "copy", "place"))


def scored_phrases(frequent: DataFrame) -> DataFrame:
    """Phrases of two words and more that no longer one covers: lang, phrase, a, l, r, score.

    A phrase is cut after each word; ``l`` and ``r`` count both parts.  The
    cut with the lowest score 2,000,000 a / (l + r), rounded down, is kept,
    of several the first.
    """
    phrases = frequent.where(F.col("size") >= 2).select("lang", "size", "phrase", F.col("count").alias("a"))
    words = phrases.withColumn("words", F.split("phrase", " "))
    # A phrase inside one of two more words is also inside one of one more, which is as frequent at least.
    inner = F.explode(F.array(_part(1, F.col("size") - 1), _part(2, F.col("size") - 1)))
    around = (words.where(F.col("size") > 2).select(F.col("lang").alias("in"), inner.alias("inner"), F.col("a").alias("around"))
              .groupBy("in", "inner").agg(F.max("around").alias("around")))
    open_ones = (words.join(around, (F.col("lang") == F.col("in")) & (F.col("phrase") == F.col("inner")), "left")
                 .where(F.col("around").isNull() | (100 * F.col("around") < COVERED_PERCENT * F.col("a"))).drop("in", "inner", "around"))
    cuts = (open_ones.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest")))
    parts = frequent.where(F.col("size") > 0)
    cuts = _with_count(_with_count(written(cuts, "cuts"), "first", parts, "l"), "rest", parts, "r")
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div cast(l + r as decimal(20,0))")
    return (cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def top_phrases(frequent: DataFrame, results: int = RESULTS) -> DataFrame:
    """The ``results`` best phrases of each language: lang, rank, phrase, a, l, r, n, score; n is its number of words."""
    scored = saved(scored_phrases(frequent))
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    # The best of each share of a language come first, so that no task sorts a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(1 + scored.count() // _ROWS_IN_A_TASK))
    best = (scored.withColumn("share", share)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
            .where(F.col("rank") <= results)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= results))
    totals = frequent.where(F.col("size") == 0).select("lang", F.col("count").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language of ``documents``.

    Words are runs of characters other than spaces and tabs, with A-Z in
    lower case; a phrase never crosses punctuation or a line end.  Null
    texts have no words, and a null language counts as ``und``.
    """
    return top_phrases(frequent_phrases(load(spark, tables_dir, "documents")))
