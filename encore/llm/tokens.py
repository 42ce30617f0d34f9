"""Counting the tokens of texts by byte-pair merging.

A count needs no token ids: every word starts as a list of symbols, and each
merge joins two neighbours, so the count is the number of symbols minus the
number of merges.  Merges are found with a heap of adjacent pairs, lowest rank
first, over a doubly linked list of symbols.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words whose counts a worker remembers: the first ones it meets, so all frequent ones.
REMEMBERED_WORDS = 400_000


def merges_made(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges byte-pair encoding makes in one word.

    Pops the adjacent pair of lowest rank, leftmost first, until no pair of the
    word has a rank.  Pairs whose symbols changed since they were pushed are
    recognised by their text and skipped.
    """
    symbols = list(symbols)
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    heap = [
        (rank, i, left, right)
        for i, (left, right) in enumerate(zip(symbols, symbols[1:], strict=False))
        if (rank := ranks.get((left, right))) is not None
    ]
    heapq.heapify(heap)
    merged = 0
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
            continue
        symbols[i], symbols[j] = left + right, ""
        merged += 1
        after[i] = k = after[j]
        if k < len(symbols):
            before[k] = i
            if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (rank, i, symbols[i], symbols[k]))
        h = before[i]
        if h >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (rank, h, symbols[h], symbols[i]))
    return merged


class TokenCounter:
    """Token counts of texts for a byte-level BPE vocabulary that drops white space.

    Reads the merges, the word-end suffix and the special tokens from a
    ``tokenizers`` JSON file; that library also cuts texts into words.  A special
    token inside a text counts as one token, as the library has it by default.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        with open(vocabulary, encoding="utf-8") as file:
            settings = json.load(file)
        split = settings["pre_tokenizer"]["pretokenizers"][0]
        if (split["type"], split["behavior"], split["invert"]) != ("Split", "Removed", True):
            raise ValueError(f"{vocabulary} keeps white space; counting by words needs one that drops it")
        model = settings["model"]
        library = Tokenizer.from_file(vocabulary)
        self._normalise = library.normalizer.normalize_str
        self._cut = library.pre_tokenizer.pre_tokenize_str
        self._plain = regex.compile(split["pattern"]["Regex"]).findall
        self._suffix = model["end_of_word_suffix"] or ""
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        special = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._words: dict[str, int] = {}
        self._pieces: dict[str, int] = {}

    def _count_piece(self, piece: str) -> int:
        symbols = list(piece)  # one printable character per byte
        symbols[-1] += self._suffix
        return len(symbols) - merges_made(symbols, self._ranks)

    def _cut_pieces(self, word: str) -> list[str]:
        if word.isascii() and word.isprintable():  # characters that stand for themselves
            return self._plain(word.lower())
        return [piece for piece, _ in self._cut(self._normalise(word))]

    def _count_word(self, word: str) -> int:
        found, pieces = len(self._special.findall(word)), self._pieces
        total = found
        for part in self._special.split(word) if found else [word]:
            for piece in self._cut_pieces(part):
                n = pieces.get(piece)
                if n is None:
                    n = self._count_piece(piece)
                    if len(pieces) < REMEMBERED_WORDS:
                        pieces[piece] = n
                total += n
        return total

    def count(self, text: str) -> int:
        """Tokens of a whole text; tokens never span a space, so words are counted apart."""
        words, total = self._words, 0
        for word in text.replace("\n", " ").split(" "):
            n = words.get(word)
            if n is None:
                n = self._count_word(word)
                if len(words) < REMEMBERED_WORDS:
                    words[word] = n
            total += n
        return total


_counters: dict[str, TokenCounter] = {}


def token_counts(text: Column, vocabulary: str) -> Column:
    """Number of tokens of each text, as a long; a null or empty text has none.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file that every executor can read.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counters.get(vocabulary) or _counters.setdefault(vocabulary, TokenCounter(vocabulary))
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return counted(text)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Size of every document: ``doc_id, n_bytes, n_tokens, over_limit``.

    One row per row of ``docs``, repeated rows included, in one pass without a
    shuffle.  A null text counts as empty; an empty table gives an empty one;
    other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts(text, vocabulary).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
