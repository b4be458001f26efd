"""Subword tokens: SentencePiece vocabularies applied with the unigram model.

A text is cut into the pieces whose log scores add up to the most (Viterbi search). Pieces
starting at a place are looked up in a double-array trie, where following a letter is one
addition and one comparison; so all distinct words of a batch walk through it together as
arrays. Characters without a piece fall back to their UTF-8 bytes, and spaces are written
as the marker U+2581, so decoding gives back the exact text (a marker in the text itself
comes back as a space).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as formats

MARKER = "▁".encode()
#: How far a character without a piece lies below the least likely piece.
FALLBACK_PENALTY = 10.0
#: Bytes of text, pieces, and cells of the search table handled at a time.
BLOCK_BYTES, BLOCK_PIECES, BLOCK_CELLS = 2_000_000, 500_000, 300_000
#: No piece has a marker after another character or spans lines, so these parts are independent.
PART = re.compile(rb" *[^ \n]+| +|\n")


@dataclass
class Trie:
    """Double-array trie: the child of ``node`` over byte ``b`` is ``base[node] + b``, if ``check`` agrees."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # id of the piece that ends at the node, or -1


def build_trie(pieces: dict[bytes, int]) -> Trie:
    """Place the prefixes of all pieces, each node's children at the first free offsets."""
    keys = sorted(pieces)
    base, check, piece = [0], [0], [-1]
    first_free = 1
    todo = [(0, 0, len(keys), 0)]  # node, range of keys below it, depth
    while todo:
        node, low, high, depth = todo.pop()
        if len(keys[low]) == depth:
            piece[node] = pieces[keys[low]]
            low += 1
        children: list[tuple[int, int]] = []
        for k in range(low, high):
            if not children or keys[k][depth] != children[-1][0]:
                children.append((keys[k][depth], k))
        if not children:
            continue
        slot = max(first_free, children[0][0] + 1)
        while any(slot - children[0][0] + b < len(check) and check[slot - children[0][0] + b] >= 0 for b, _ in children):
            slot += 1
        base[node] = slot - children[0][0]
        grow = base[node] + 256 - len(check)
        if grow > 0:
            base += [0] * grow
            check += [-1] * grow
            piece += [-1] * grow
        for (b, start), end in zip(children, [k for _, k in children[1:]] + [high]):
            check[base[node] + b] = node
            todo.append((base[node] + b, start, end, depth + 1))
        first_free = max(first_free, slot - 32)  # gaps further back aren't worth the search
    return Trie(*(np.array(x, np.int32) for x in (base + [0] * 256, check + [-1] * 256, piece + [-1] * 256)))


class Vocabulary:
    """Pieces with log scores, read from a SentencePiece model file.

    Files of the BPE kind hold merge ranks instead of log scores; a piece then gets the
    score that Zipf's law gives its rank. The file must have all byte pieces and no text
    normalisation of its own.
    """

    def __init__(self, path: str):
        model = formats.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = formats.ModelProto.SentencePiece
        self.prefix = b" " if model.normalizer_spec.add_dummy_prefix else b""
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError(f"{path} normalises text, so it can't be decoded exactly")
        self.scores = np.array([p.score for p in model.pieces], np.float64)
        normal = [k for k, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        if model.trainer_spec.model_type == formats.TrainerSpec.BPE:
            rank = np.argsort(np.argsort(-self.scores[normal], kind="stable"))
            self.scores[normal] = -np.log(rank + 2.0) - np.log(np.log(len(normal) + 2.0))
        self.fallback = float(self.scores[normal].min()) - FALLBACK_PENALTY
        self.text = [b"" if p.type in (kinds.CONTROL, kinds.UNKNOWN) else p.piece.encode() for p in model.pieces]
        self.bytes = np.full(256, -1)
        for k, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = k
                self.text[k] = bytes([int(p.piece[1:-1], 16)])
        if (self.bytes < 0).any():
            raise ValueError(f"{path} has no piece for some bytes")
        if any(MARKER in t.lstrip(MARKER) or b"\n" in t and len(t) > 1 for t in (self.text[k] for k in normal)):
            raise ValueError(f"{path} has pieces that go on across words or lines")
        self.trie = build_trie({self.text[k]: k for k in normal})
        self.text = [t.replace(MARKER, b" ") for t in self.text]

    def best_pieces(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in a row, and how many each word has."""
        length = np.array([len(w) for w in words])
        order = np.argsort(length, kind="stable")
        parts, counts, start = [], np.zeros(len(words), np.int64), 0
        while start < len(order):
            # As many words, from short to long, as fit into the table.
            width = length[order[start:]]
            fits = np.flatnonzero((width + 1) * np.arange(1, len(width) + 1) <= BLOCK_CELLS)
            chosen = order[start : start + (int(fits[-1]) + 1 if len(fits) else 1)]
            ids, counts[chosen] = self._search([words[k] for k in chosen], length[chosen])
            parts.append(ids)
            start += len(chosen)
        if not parts:
            return np.zeros(0, np.int32), counts
        ends = np.cumsum(counts[order])
        places = ragged(ends - counts[order], counts[order], np.argsort(order, kind="stable"))
        return np.concatenate(parts)[places], counts

    def _search(self, words: list[bytes], length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi search over words sorted by length."""
        width = int(length[-1])
        letters = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        score = np.full((len(words), width + 1), -np.inf)
        score[:, 0] = 0
        piece = np.zeros((len(words), width + 1), np.int32)
        size = np.ones((len(words), width + 1), np.int32)
        base, check, ending = self.trie.base, self.trie.check, self.trie.piece
        for start in range(width):
            word = np.arange(np.searchsorted(length, start, side="right"), len(words))
            byte = letters[word, start]
            # A character's first byte carries the penalty; the others can only follow it.
            spelled = score[word, start] + np.where(byte & 0xC0 == 0x80, 0.0, self.fallback)
            better = spelled > score[word, start + 1]
            score[word[better], start + 1] = spelled[better]
            piece[word[better], start + 1] = self.bytes[byte[better]]
            size[word[better], start + 1] = 1
            node = np.zeros(len(word), np.int32)
            for end in range(start, width):
                below = base[node] + letters[word, end]
                on = (check[below] == node) & (length[word] > end)
                word, node = word[on], below[on]
                if not len(word):
                    break
                found = ending[node]
                total = score[word, start] + np.where(found >= 0, self.scores[found], -np.inf)
                better = total > score[word, end + 1]
                chosen = word[better]
                score[chosen, end + 1] = total[better]
                piece[chosen, end + 1] = found[better]
                size[chosen, end + 1] = end + 1 - start
        word, end, steps = np.arange(len(words)), length.copy(), []
        while len(word):
            steps.append((word, piece[word, end]))
            end = end - size[word, end]
            word, end = word[end > 0], end[end > 0]
        word, ids = (np.concatenate(x[::-1]) for x in zip(*steps))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Piece ids of each text."""
        parts = [PART.findall(self.prefix + t) if t else [] for t in texts]
        flat = pa.array([p for text in parts for p in text], pa.binary()).dictionary_encode()
        ids, counts = self.best_pieces([w.replace(b" ", MARKER) for w in flat.dictionary.to_pylist()])
        by_word = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(ids, pa.int32()))
        found = by_word.take(flat.indices)
        return pa.ListArray.from_arrays(
            found.offsets.take(pa.array(np.cumsum([0, *map(len, parts)]))), found.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of piece ids stand for; control pieces stand for nothing."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
        letters = pa.array(self.text, pa.binary()).take(ids.flatten())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, letters, mask=ids.is_null()), b"")
        texts = (None if t is None else t.removeprefix(self.prefix).decode("utf-8", "replace") for t in joined.to_pylist())
        return pa.array(texts, pa.string())


def ragged(starts: np.ndarray, counts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Places of all items of the chosen groups, one group after another."""
    size = counts[chosen]
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[chosen] - ends + size, size)


def in_blocks(column: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Slices of a column whose ``sizes`` add up to about ``limit`` each."""
    total = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(total // limit)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(column)]):
        yield column.slice(start, end - start)


def encode(text: str, vocabulary: Vocabulary) -> Column:
    """Piece ids of a text column as array<int>; empty for empty texts and null for null."""

    @F.arrow_udf("array<int>")
    def piece_ids(texts: pa.Array) -> pa.Array:
        blocks = in_blocks(texts, pc.binary_length(texts), BLOCK_BYTES)
        return pa.concat_arrays([vocabulary.encode([t or b"" for t in block.to_pylist()]) for block in blocks])

    return F.when(F.col(text).isNotNull(), piece_ids(F.col(text).cast("binary")))


def decode(ids: str, vocabulary: Vocabulary) -> Column:
    """Text of a column of piece ids; null for null."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        blocks = in_blocks(lists, pc.list_value_length(lists), BLOCK_PIECES)
        return pa.concat_arrays([vocabulary.decode(block) for block in blocks])

    return texts(F.col(ids))


def default_vocabulary() -> str:
    """The SentencePiece file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document as piece ids, and the text that decoding them gives back."""
    vocabulary = Vocabulary(vocabulary_path or default_vocabulary())
    return (
        spark.read.parquet(f"{tables_dir}/documents.parquet")
        .select("doc_id", encode("text", vocabulary).alias("piece_ids"))
        .select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", decode("piece_ids", vocabulary).alias("text"))
    )
