"""Count a unigram tokenizer's tokens without cutting every word.

The words of many texts are collected first, each distinct one once, behind the sign
that stands for a space. Together they form a trie: all words that begin alike share
a node. The best score to reach a node is computed once, from nodes above it, whatever
the number of words below. Where a word ends, its node holds its number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fitloom.llm.texts import Stretches, find_words, row_bytes, slices, spread

SPACE = "▁".encode()
SLICE = 1 << 22
LONG_WORD = 2_000
STRIDE = 1 << 18


@dataclass
class Pieces:
    """Tokens as bytes, with the logarithm of their probability."""

    scores: dict[bytes, float]

    def __post_init__(self):
        for byte in range(256):  # any byte can stand alone, at a price
            self.scores.setdefault(bytes([byte]), min(self.scores.values()) - 10)
        names = list(self.scores)
        data = np.frombuffer(b"".join(names), np.uint8)
        ends = np.cumsum([0, *map(len, names)])
        keys = Stretches(data)(ends[:-1], ends[1:])
        order = np.argsort(keys)
        self.keys, self.values = keys[order], np.array(list(self.scores.values()))[order]
        self.lengths = np.unique(np.diff(ends))[::-1]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.keys & np.uint64(0xFFFFF)] = True

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are pieces, and their scores."""
        found = np.flatnonzero(self.maybe[keys & np.uint64(0xFFFFF)])
        at = np.minimum(np.searchsorted(self.keys, keys[found]), len(self.keys) - 1)
        right = self.keys[at] == keys[found]
        return found[right], self.values[at[right]]


def read_pieces(model_file: str) -> Pieces:
    """Pieces of a sentencepiece model.

    A unigram model stores log probabilities. A model of merges stores ranks only;
    its piece of rank r gets the log probability -log(r + 2.7), after Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_file)
    kept = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in kept])
    if (scores == np.round(scores)).all():
        scores = -np.log(2.7 - scores)
    return Pieces({model.id_to_piece(i).encode(): float(s) for i, s in zip(kept, scores, strict=True)})


def count_in_long_word(stretch: Stretches, begin: int, end: int, pieces: Pieces) -> int:
    """Tokens of one word on its own: pieces are looked up at a stride of places at once, then followed byte by byte."""
    reach = int(pieces.lengths[0])
    score, tokens = [0.0], [0]  # of every beginning of the word, back to the longest piece
    for low in range(begin, end, STRIDE):
        high = min(low + STRIDE, end)
        ends = np.arange(low + 1, high + 1)
        found = []
        for length in pieces.lengths:
            whole = ends[ends - length >= begin]
            at, own = pieces.look_up(stretch(whole - length, whole))
            found.append((whole[at], np.full(len(at), length), own))
        at, length, own = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(at, kind="stable")  # of one end, the longest piece comes first
        before = len(score) - 1 - (low - begin)
        last = low
        for place, size, value in zip(at[order].tolist(), length[order].tolist(), own[order].tolist(), strict=True):
            start = place - size - begin + before
            total = score[start] + value
            if place != last:
                score.append(total)
                tokens.append(tokens[start] + 1)
                last = place
            elif total > score[-1]:
                score[-1], tokens[-1] = total, tokens[start] + 1
        score, tokens = score[-reach - 1:], tokens[-reach - 1:]
    return tokens[-1]


def count_tokens(data: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Tokens in the most probable cut of each word; of equal cuts, the one with the longest last pieces.

    Words go byte by byte together, and a beginning that several share is scored once. A very
    long word shares next to nothing and is counted on its own, with the same result.
    """
    lengths = np.diff(offsets)
    stretch = Stretches(data)
    long = np.flatnonzero(lengths > LONG_WORD)
    alone = [count_in_long_word(stretch, int(offsets[i]), int(offsets[i + 1]), pieces) for i in long]
    lengths = np.where(lengths > LONG_WORD, 0, lengths)
    words = np.argsort(-lengths, kind="stable")
    alive = np.searchsorted(-lengths[words], -np.arange(1, lengths.max(initial=0) + 1), "right")
    reach = int(pieces.lengths[0]) + 1
    score, tokens = np.full((reach, len(words)), -np.inf), np.zeros((reach, len(words)), np.int64)
    score[0] = 0.0
    result = np.zeros(len(words), np.int64)
    for depth, n in enumerate(alive, 1):
        begin = offsets[words[:n]]
        _, first, node = np.unique(stretch(begin, begin + depth), return_index=True, return_inverse=True)
        end = begin[first] + depth
        best, count = np.full(len(first), -np.inf), np.zeros(len(first), np.int64)
        for length in pieces.lengths[pieces.lengths <= depth]:
            at, own = pieces.look_up(stretch(end - length, end))
            total = score[(depth - length) % reach, first[at]] + own
            better = total > best[at]
            best[at[better]] = total[better]
            count[at[better]] = tokens[(depth - length) % reach, first[at[better]]] + 1
        score[depth % reach, :n], tokens[depth % reach, :n] = best[node], count[node]
        ended = alive[depth] if depth < len(alive) else 0
        result[words[ended:n]] = tokens[depth % reach, ended:n]
    result[long] = alone
    return result


def token_counts(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """Number of words and tokens of every text: ``doc_id``, ``n_words`` and ``n_tokens``.

    Words are cut at white space and begin with the sign for a space; white space itself makes
    no token. Bytes that no piece covers count one token each. Null and empty texts
    have none. Texts are counted where they are read, without a shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text", SLICE)):
            data, offsets = row_bytes(part.column("text"))
            words = find_words(data, offsets)
            _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
            begin, end = words.start[first], words.end[first]
            ends = np.concatenate([[0], np.cumsum(end - begin + len(SPACE))])
            marked = np.empty(ends[-1], np.uint8)
            for i, byte in enumerate(SPACE):
                marked[ends[:-1] + i] = byte
            marked[spread(ends[:-1] + len(SPACE), ends[1:])] = data[spread(begin, end)]
            total = np.concatenate([[0], np.cumsum(count_tokens(marked, ends, pieces)[word])])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(words.rows)), pa.array(np.diff(total[words.rows]))],
                ["doc_id", "n_words", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")
