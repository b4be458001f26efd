"""Phrases whose words belong together, by branch-and-bound growth from frequent prefixes.

A phrase is scored by its weakest cut: how often it occurs, against how often the two parts
occur. Counting every phrase of up to four words would be wasteful, as most can't reach the
best few thousand of their language. So phrases are grown word by word:

* **Bounds.** A longer phrase occurs no more often than its prefix, so a prefix and the
  parts of it bound the score of everything that begins with it.
* **Best first.** Only prefixes whose bound reaches a threshold are extended, the most
  promising first. If fewer phrases than wanted survive above the threshold, it is lowered
  for that language, until the last wanted score, ties included, is settled.
* **Filters.** Each wave tells its counting tasks by a bitmap of fixed size which phrases
  matter. Bits that several phrases share only let a few needless counts through.

Phrases that merely are part of a longer one are dropped. Every phrase inside a longer one
is also inside one that has a single word more and occurs at least as often, so it is
enough to count extensions by one word, to the left and to the right.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.session import materialize

MAX_WORDS = 4
#: Phrases that occur less often are no candidates.
MIN_COUNT = 30
#: Phrases wanted per language.
PHRASES = 2000
#: A phrase is dropped if a longer one around it occurs at least so often, in per cent.
ABSORBED = 80
#: Scores are this times the count, divided by the summed counts of the two parts.
SCALE = 2_000_000
#: The first threshold of a language is the score of this many times the wanted phrases.
FIRST_WAVE = 4
#: Language of documents that name none.
UNKNOWN_LANGUAGE = "und"
#: Words that a task counts at a time.
BLOCK_WORDS = 1_000_000
#: Bits of a filter, as a power of two, and of each of the bitmaps that it is made of.
FILTER_BITS, BITMAP_BITS = 26, 15
#: Punctuation and line breaks end a piece, and no phrase goes beyond one; A-Z become lower case.
PIECE_BYTES = bytes(
    0x0A if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)
)


@dataclass(frozen=True)
class Wanted:
    """Test of a phrase: have its ``words`` words from ``first`` on their bit set in ``bits``?"""

    first: int
    words: int
    bits: Broadcast


def rotated(code: np.ndarray, by: int) -> np.ndarray:
    return code << np.uint64(by) | code >> np.uint64(64 - by)


def phrase_code(lang: Column, words: Column, count: int) -> Column:
    """Filter place of a phrase: the hashes of its words, each turned by its position."""
    code = F.xxhash64(lang)
    for k in range(count):
        word = F.xxhash64(words[k])
        code = code.bitwiseXOR(F.shiftleft(word, k + 1).bitwiseOR(F.shiftrightunsigned(word, 63 - k)))
    return F.shiftrightunsigned(code, 64 - FILTER_BITS)


def filter_of(phrases: DataFrame, count: int) -> Broadcast:
    """Bitmap of ``phrases`` (lang, words) with ``count`` words; its size doesn't depend on theirs."""
    spark = phrases.sparkSession
    place = phrase_code(F.col("lang"), F.col("words"), count)
    maps = (
        phrases.select(F.shiftright(place, BITMAP_BITS).alias("part"), place.bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)).alias("bit"))
        .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    )
    bits = np.zeros((1 << (FILTER_BITS - BITMAP_BITS), 1 << (BITMAP_BITS - 3)), np.uint8)
    for row in maps:
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return spark.sparkContext.broadcast(bits.ravel())


def pieces_of(text: bytes | None) -> Iterator[list[bytes]]:
    """Lower-cased words of each piece of a UTF-8 text."""
    for piece in (text or b"").translate(PIECE_BYTES).split(b"\n"):
        if words := piece.split():  # of white space, only spaces and tabs are left
            yield words


def passes(test: Wanted, lang: str, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the phrases that begin at ``starts`` pass a test; ``hashes`` has one for each word."""
    code = np.full(len(starts), xxhash.xxh64_intdigest(lang.encode(), 42), np.uint64)
    for k in range(test.words):
        code ^= rotated(hashes[starts + test.first + k], k + 1)
    place = (code >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (test.bits.value[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def encoded(lang: str, pieces: list[list[bytes]]) -> pa.RecordBatch:
    """One row for some texts of a language: their distinct words, separated by spaces, every
    word's place among these, and the number of words in each piece."""
    words = pa.array([w for piece in pieces for w in piece], pa.binary()).dictionary_encode()
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
             for x in (words.indices, pa.array([len(p) for p in pieces], pa.int32()))]
    vocabulary = pa.array([b" ".join(words.dictionary.to_pylist())], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([lang]), vocabulary, *lists], ["lang", "vocabulary", "words", "pieces"])


def encode_texts(texts: DataFrame) -> DataFrame:
    """The words of ``texts`` (lang, text) in blocks, so that every wave finds them split already."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[list[bytes]]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                pieces = held.setdefault(lang, [])
                for words in pieces_of(text.as_py()):
                    pieces.append(words)
                    size += len(words)
                if size >= BLOCK_WORDS:
                    yield from (encoded(lang, pieces) for lang, pieces in held.items())
                    held, size = {}, 0
        yield from (encoded(lang, pieces) for lang, pieces in held.items())

    return materialize(texts.mapInArrow(encode, "lang string, vocabulary binary, words array<int>, pieces array<int>"))


def counted(
    lang: str, vocabulary: pa.Array, word: np.ndarray, pieces: np.ndarray, length: int, wanted: list[list[Wanted]]
) -> pa.RecordBatch:
    """(lang, phrase, n) for the wanted phrases of ``length`` words within a block's pieces.

    A phrase is wanted if it passes all tests of one of the lists. Single words are all
    counted, and an empty phrase tells how many there are.
    """
    piece = np.repeat(np.arange(len(pieces)), pieces)
    starts = np.arange(max(len(word) - length + 1, 0))
    starts = starts[piece[starts] == piece[starts + length - 1]]
    if wanted:
        hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in vocabulary.to_pylist()], np.uint64)[word]
        kept = np.zeros(len(starts), bool)
        for tests in wanted:
            kept |= np.logical_and.reduce([passes(test, lang, hashes, starts) for test in tests])
        starts = starts[kept]
    # Number the phrases of one word, two words and so on; each number is a prefix and a word.
    number = word[starts]
    for k in range(1, length):
        number = np.unique(number, return_inverse=True)[1] * len(vocabulary) + word[starts + k]
    _, first, times = np.unique(number, return_index=True, return_counts=True)
    words = [vocabulary.take(pa.array(word[starts[first] + k])).cast(pa.string()) for k in range(length)]
    phrase = pc.binary_join_element_wise(*words, " ")
    if length == 1:
        first, times, phrase = np.r_[first, 0], np.r_[times, len(word)], pa.concat_arrays([phrase, pa.array([""])])
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(first), pa.string()), phrase, pa.array(times)], ["lang", "phrase", "n"])


def count_phrases(blocks: DataFrame, length: int, min_count: int, *wanted: list[Wanted]) -> DataFrame:
    """(lang, phrase, words, n) of the wanted phrases that occur at least ``min_count`` times.

    Repeats are counted within each block first.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, vocabulary, words, pieces in zip(*batch.columns):
                known = pa.array(vocabulary.as_py().split(b" "), pa.binary())
                word = words.values.to_numpy().astype(np.int64)
                yield counted(lang.as_py(), known, word, pieces.values.to_numpy(), length, wanted)

    found = blocks.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return materialize(found.where(F.col("n") >= min_count).withColumn("words", F.split("phrase", " ")))


def part(first: int, count: int) -> Column:
    """Text of ``count`` words of a phrase, from word ``first`` (counted from 0) on."""
    return F.array_join(F.slice("words", first + 1, count), " ")


def scored(phrases: DataFrame, length: int, known: DataFrame) -> DataFrame:
    """Phrases of ``length`` words with their lowest-scoring cut (score, k, l, r) and ``bound``.

    ``known`` has the counts of parts. A part that it lacks counts as often as the phrase
    itself, the least it can, which gives the highest score the phrase can have. ``bound`` is
    the highest score of longer phrases that begin with this one.
    """
    cuts = F.array(*[
        F.struct(F.lit(k).alias("k"), part(0, k).alias("left"), part(k, length - k).alias("right")) for k in range(1, length)
    ])
    left, right = (known.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right"))
    rows = (
        phrases.select("lang", "phrase", "words", "n", F.inline(cuts))
        .join(left, ["lang", "left"], "left").join(right, ["lang", "right"], "left")
        .withColumns({"l": F.coalesce("l", "n"), "r": F.coalesce("r", "n")})
    )
    # Products may pass 64 bits.
    share = lambda parts: F.call_function("div", F.col("n").cast("decimal(20,0)") * F.lit(SCALE), parts.cast("decimal(20,0)"))
    return materialize(
        rows.groupBy("lang", "phrase").agg(
            F.first("words").alias("words"), F.first("n").alias("n"),
            F.min(F.struct(share(F.col("l") + F.col("r")).alias("score"), "k", "l", "r")).alias("cut"),
            F.min(share(F.col("l") + F.col("n"))).alias("bound"),
        ).select("lang", "phrase", "words", "n", "cut.*", "bound")
    )


def standing_alone(phrases: DataFrame, longer: DataFrame, length: int, absorbed: int) -> DataFrame:
    """``phrases`` of ``length`` words that no phrase in ``longer``, with a word more, absorbs."""
    around = longer.select("lang", F.explode(F.array(part(0, length), part(1, length))).alias("phrase"), F.col("n").alias("around"))
    most = around.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    rows = phrases.join(most, ["lang", "phrase"], "left")
    return rows.where(F.col("around").isNull() | (100 * F.col("around") < absorbed * F.col("n"))).drop("around")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
    phrases: int = PHRASES, min_count: int = MIN_COUNT, absorbed: int = ABSORBED, first_wave: int = FIRST_WAVE,
) -> DataFrame:
    """The best phrases of two to four words per language.

    Words are separated by spaces and tabs, A-Z are lower-cased, and phrases never cross
    punctuation or line breaks. With ``a`` occurrences of a phrase and ``l`` and ``r`` of the
    parts before and after a cut, the cut scores ``2000000 * a / (l + r)``, rounded down; the
    lowest cut counts. Phrases with fewer than ``min_count`` occurrences are left out, and so
    are those inside a longer such phrase with at least ``absorbed`` per cent as many.

    Returns (lang, rank, phrase, a, l, r, n, score) with the words of the language in ``n``,
    higher scores first, then more occurrences, then the smaller phrase in UTF-8. Null texts
    have no words, and documents without a language count as ``und``. Repeated rows count
    each time; other columns are not read.
    """
    texts = encode_texts(docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).cast("binary").alias("text")))
    counts = count_phrases(texts, 1, min_count)
    words, totals = counts.where("phrase != ''"), counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    frequent = filter_of(words, 1)
    pairs = scored(count_phrases(texts, 2, min_count, [Wanted(0, 1, frequent), Wanted(1, 1, frequent)]), 2, words)
    any_pair = filter_of(pairs, 2)
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"))

    settled, open_languages, wave = None, materialize(pairs.select("lang").distinct()), first_wave * phrases
    while not open_languages.isEmpty():
        # The wave's threshold in each language; without enough pairs, everything is grown.
        least = materialize(
            open_languages.join(pairs, "lang").select("lang", "score", F.row_number().over(by_score).alias("place"))
            .where(F.col("place") <= wave).groupBy("lang")
            .agg(F.when(F.count(F.lit(1)) == wave, F.min("score")).otherwise(F.lit(0)).alias("least"))
        )
        reaching = lambda rows, value: rows.join(least, "lang").where(F.col(value) >= F.col("least")).drop("least")
        grown, likely = filter_of(reaching(pairs, "bound"), 2), filter_of(reaching(pairs, "score"), 2)
        triples = scored(count_phrases(
            texts, 3, min_count, [Wanted(0, 2, grown), Wanted(1, 2, any_pair)], [Wanted(1, 2, likely), Wanted(0, 2, any_pair)]
        ), 3, words.unionByName(pairs.select(words.columns)))
        grown, likely = filter_of(reaching(triples, "bound"), 3), filter_of(reaching(triples, "score"), 3)
        fours = count_phrases(
            texts, 4, min_count, [Wanted(0, 3, grown), Wanted(2, 2, any_pair)], [Wanted(1, 3, likely), Wanted(0, 2, any_pair)])
        known = words.unionByName(pairs.select(words.columns)).unionByName(triples.select(words.columns))
        hopeful = reaching(scored(fours, 4, known), "score").select(fours.columns)
        # Parts of three words may not have been counted yet.
        parts = hopeful.select("lang", F.explode(F.array(part(0, 3), part(1, 3))).alias("phrase")).distinct()
        parts = parts.join(triples, ["lang", "phrase"], "left_anti").withColumn("words", F.split("phrase", " "))
        known = known.unionByName(count_phrases(texts, 3, min_count, [Wanted(0, 3, filter_of(parts, 3))])
                                  .join(triples, ["lang", "phrase"], "left_anti").select(words.columns))
        found = materialize(
            standing_alone(reaching(pairs, "score"), triples, 2, absorbed)
            .unionByName(standing_alone(reaching(triples, "score"), fours, 3, absorbed))
            .unionByName(reaching(scored(hopeful, 4, known), "score"))
        )
        enough = least.join(found.groupBy("lang").agg(F.count(F.lit(1)).alias("found")), "lang", "left").where(
            (F.col("least") == 0) | (F.col("found") >= phrases))
        complete = found.join(enough.select("lang"), "lang", "left_semi")
        settled = complete if settled is None else settled.unionByName(complete)
        open_languages = materialize(open_languages.join(enough, "lang", "left_anti"))
        wave *= 4
    if settled is None:
        settled = pairs
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    best = settled.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= phrases)
    return best.join(totals, "lang").select(
        "lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of every language in ``documents``."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
