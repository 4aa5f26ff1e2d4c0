"""Remove passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fitloom.llm.repeats import Unit, covered_ranges, cut_out, stretches_of
from fitloom.llm.texts import Stretches, find_words, row_bytes, spread


def _lowest_owner(width: int):
    """For each window of the packed runs, the smallest doc_id that has it, by sorting all windows."""

    def compare(table: pa.Table) -> tuple[np.ndarray, ...]:
        words = find_words(*row_bytes(table.column("packed").combine_chunks()))
        windows, lowest, copies = (table.column(c).to_numpy() for c in ("windows", "lowest", "copies"))
        start = spread(words.rows[:-1], words.rows[:-1] + windows)
        owner = np.repeat(lowest, windows)
        digest = Stretches(words.hashes)(start, start + width)
        order = np.lexsort((owner, digest))
        at = start[order]
        same = np.zeros(len(at), dtype=bool)
        same[1:] = digest[order][1:] == digest[order][:-1]
        candidates = np.flatnonzero(same)
        for i in range(width):  # the words themselves decide
            same[candidates] &= words.hashes[at[candidates] + i] == words.hashes[at[candidates - 1] + i]
        first = np.flatnonzero(~same)
        least = np.empty(len(at), np.int64)
        least[order] = np.repeat(owner[order][first], np.diff(np.append(first, len(at))))
        rows = np.concatenate([[0], np.cumsum(windows)])
        wanted = (least < owner) | (np.repeat(copies, windows) > 1)
        row, begin, end = stretches_of(wanted, rows, least)
        return row, begin - rows[row], end - rows[row], least[begin]

    return compare


def remove_repeated_passages(documents: DataFrame, width: int = 50, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every word covered by ``width`` words in a row that a document with a smaller doc_id has too.

    Windows are judged on the given texts, not on what is left of them. Words are
    kept unchanged. Returns ``doc_id``, ``n_words``, ``n_removed``, ``n_spans`` and
    ``kept``, the words that are left, joined by one space. The columns named in
    ``carry`` come along unchanged in the struct ``carried``, so that any name will do.

    A null or empty text has no words. Texts shorter than ``width`` words are kept
    whole. Documents need distinct ids; rows without an id are left out.
    """
    unit = Unit(words=True, width=width, gram=max(1, width // 6))
    rest = [c for c in carry if c not in ("doc_id", "text")]
    given = documents.where("doc_id is not null").select("doc_id", "text", F.struct("doc_id", *rest).alias("carried"))
    ranges = covered_ranges(given.select("doc_id", "text"), unit, _lowest_owner(width), lower_only=True)
    found = cut_out(given, ranges, unit, ["carried", *["text"] * ("text" in carry)])  # the text travels once
    carried = [F.struct(*[(F.col("text") if c == "text" else F.col("carried")[c]).alias(c) for c in carry]).alias("carried")] if carry else []
    return found.select("doc_id", *carried, F.col("n_symbols").alias("n_words"), "n_removed", "n_spans", F.col("kept").cast("string").alias("kept"))
