"""Packing documents into training sequences without crossing documents.

A document of n tokens is cut into full-length sequences, and its rest into
pieces whose lengths are the powers of two in the rest's binary form.  Every
piece is a sequence of its own, so attention never sees two documents and no
token is padding.  Sequences of one length form a bucket, from which a trainer
draws batches of equal shape.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose ids a worker remembers: the first ones it meets, so all frequent ones.
REMEMBERED_WORDS = 400_000
#: Tokens that a task gathers before it hands over a batch.
BATCH_TOKENS = 2_000_000

PIECES = pa.schema(
    [
        pa.field("doc_id", pa.int64()),
        pa.field("start", pa.int64()),
        pa.field("length", pa.int64()),
        pa.field("doc_tokens", pa.int64()),
        pa.field("ids", pa.binary()),
    ]
)


#: How byte-level vocabularies cut texts into words, which take the space before them along.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, those from U+0100 on for the other bytes.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {chr(b if b in printable else next(others)): b for b in range(256)}


class ByteLevelEncoder:
    """Token ids of texts as little-endian 32-bit integers, remembered by word.

    Takes a ``tokenizers`` JSON file with the byte-level word pattern, whose ids
    follow the order of its merges.  A text may be cut before any space that has
    no other white space beside it; a text with white space beside a space is
    encoded whole.  Special tokens inside texts get their own ids, as that
    library has it by default.
    """

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            settings = json.load(file)
        cut = settings["pre_tokenizer"]
        if settings["normalizer"] or (cut["type"], cut["use_regex"], cut["add_prefix_space"]) != ("ByteLevel", True, False):
            raise ValueError(f"{vocabulary} doesn't cut texts by the byte-level word pattern")
        special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        alphabet, ids = byte_alphabet(), settings["model"]["vocab"]
        merged = [ids["".join(pair)] for pair in settings["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"the ids of {vocabulary} don't follow the order of its merges")
        ranks = {bytes(map(alphabet.get, token)): i for token, i in ids.items() if token not in special}
        self._library = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._vocabulary = vocabulary
        #: Whether an id begins with a space, and so a word of a text.
        self._begins = np.zeros(self._library.n_vocab, dtype=bool)
        self._begins[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self._words: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        try:
            ids = self._library.encode(text, allowed_special="all")
        except ValueError:  # the word pattern gives up on very long runs of white space
            ids = Tokenizer.from_file(self._vocabulary).encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4")

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words that each follow a space, encoded as one text."""
        ids = self._encode(" " + " ".join(words))
        starts = 4 * np.flatnonzero(self._begins[ids])
        data = ids.tobytes()
        ends = [*starts[1:].tolist(), len(data)]
        return {word: data[a:b] for word, a, b in zip(words, starts.tolist(), ends, strict=True)}

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        first, *words = text.split(" ")
        known = self._words
        missing = list({word for word in words if word not in known})
        if first[-1:].isspace() or any(not w or w[0].isspace() or w[-1].isspace() for w in missing):
            return self._encode(text).tobytes()
        if missing:
            new = self._encode_words(missing)
            if len(known) < REMEMBERED_WORDS:
                known.update(new)
            return b"".join([self._encode(first).tobytes(), *[new.get(word) or known[word] for word in words]])
        return b"".join([self._encode(first).tobytes(), *[known[word] for word in words]])


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Full-length pieces, then the powers of two that make up the rest, largest first."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


_encoders: dict[str, ByteLevelEncoder] = {}


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, longest: int = 2048) -> DataFrame:
    """Training sequences of all documents, each from one document and without padding.

    A document is the ids of its whole text followed by ``end_id``; a null or
    empty text is ``end_id`` alone.  Returns a row per piece: ``doc_id``,
    ``start`` (ids of the document before it), ``length``, ``doc_tokens``,
    ``ids`` (little-endian 32-bit integers), ``bucket`` (the logarithm of the
    length: sequences to batch together), ``sequence_id`` (unique) and ``offset``
    in the sequence, always 0.  Repeated rows are packed once each.  Other
    columns are not read, and an empty table gives an empty one.

    ``longest`` must be a power of two.  Texts are encoded where they are read;
    nothing is shuffled, and a task holds one batch of texts.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(vocabulary) or _encoders.setdefault(vocabulary, ByteLevelEncoder(vocabulary))
        end = np.array([end_id], dtype="<u4").tobytes()
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = (encoder.encode(text.as_py()) if text.is_valid else b"") + end
                start, tokens, doc_id = 0, len(ids) // 4, doc_id.as_py()
                for length in piece_lengths(tokens, longest):
                    rows.append((doc_id, start, length, tokens, ids[4 * start : 4 * (start + length)]))
                    start += length
                held += tokens
                if held >= BATCH_TOKENS:
                    yield pa.record_batch(list(zip(*rows, strict=True)), schema=PIECES)
                    rows, held = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=PIECES)

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )
    return pieces.select(
        "*",
        F.log2(F.col("length").cast("double")).cast("int").alias("bucket"),
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
