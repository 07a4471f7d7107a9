"""Count the tokens of texts under a unigram vocabulary without producing the tokens.

The best segmentation has the highest sum of piece scores. An Aho-Corasick automaton lists every piece that ends
at each character, and one pass keeps the best score and its number of pieces for each end. Of equal sums the
one whose last piece is longest wins, as in the tokenizer libraries.
"""

from __future__ import annotations

import os
import re
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 1_500_000


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece model and their scores, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ordinary = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in ordinary]


class TokenCounter:
    """Counts the pieces of whole texts; a character without a piece counts as its UTF-8 bytes."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        # If white space only begins pieces, no piece runs from one word into the next.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in vocabulary)
        self.units = re.compile(" *[^ ]+| +" if apart else "(?s).+").findall
        self.known: dict[str, int] = {}

    def best_count(self, text: str) -> int:
        """The number of pieces of the best segmentation of a text whose spaces are already marked."""
        n = len(text)
        scores, counts = [0.0] * (n + 1), [0] * (n + 1)
        done = 0
        matches = self.automaton.iter(text)
        upcoming = next(matches, None)
        while done < n:
            best, count, single = None, 0, False
            # Longest first, so an equal sum never replaces a longer last piece.
            while upcoming is not None and upcoming[0] == done:
                size, score = upcoming[1]
                start = done + 1 - size
                total = scores[start] + score
                if best is None or total > best:
                    best, count = total, counts[start] + 1
                single = single or size == 1
                upcoming = next(matches, None)
            if not single and (best is None or scores[done] + self.unknown > best):
                best, count = scores[done] + self.unknown, counts[done] + len(text[done].encode())
            done += 1
            scores[done], counts[done] = best, count
        return counts[n]

    def __call__(self, text: str) -> int:
        """Spaces are marked and one is put before the text, as the vocabulary's tokenizer does."""
        if not text:
            return 0
        units = self.units(" " + text)
        found = list(map(self.known.get, units, repeat(-1)))
        total = sum(found)
        if -1 not in found:
            return total
        for unit, count in zip(units, found, strict=True):
            if count < 0:
                count = self.known.get(unit)
                if count is None:
                    count = self.best_count(unit.replace(" ", SPACE))
                    if len(unit) <= 64:
                        if len(self.known) >= REMEMBERED_WORDS:
                            self.known = {}
                        self.known[unit] = count
                total += count + 1
        return total


def token_count(text: Column, vocabulary: list[tuple[str, float]]) -> Column:
    """The number of tokens of every whole text; 0 for null and empty texts."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(TokenCounter(vocabulary))
        return pa.array([made[0](t.as_py() or "") for t in texts], pa.int64())

    made: list[TokenCounter] = []
    return count(text)


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens`` for every row of ``docs``, repeated rows included; other columns are ignored.

    The pieces and scores of ``model_file`` are read as a unigram vocabulary.
    """
    if not os.path.exists(model_file):
        raise FileNotFoundError(model_file)
    return docs.select(id_col, token_count(F.col(text_col), read_vocabulary(model_file)).alias("n_tokens"))
