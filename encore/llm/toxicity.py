"""Toxicity scores from a convolutional text classifier, trained on all labelled texts.

Words are hashed to embeddings; filters over one, two and three words slide over
the whole text, and the strongest response of each filter decides.  A word's
embedding is put together from those of its beginnings of several lengths, so
inflected forms of an insult are recognised with it, of the whole word, and of
the strongest pieces anywhere in it, which also reads compounds and text written
without spaces.

The probability at which a text counts as toxic is calibrated by language, which
is read off the text's function words.  Scores are shifted so that this point is
0.5 in every language.

Labelled texts are dealt to shares.  Tasks count words and train on their shares with
numpy; Spark adds up the counts and the changes of the model.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import keep_table

#: Lengths of the beginnings and of the pieces that are hashed.
STEMS, PIECES = (3, 4, 5, 6, 7), (2, 3, 4, 5)
#: Parts of an embedding (each beginning, the whole word, its strongest pieces), their buckets and numbers.
PARTS, BUCKETS, PART = len(STEMS) + 2, 1 << 17, 4
WIDTHS, FILTERS = (1, 2, 3), 8
#: For each place in the windows of all widths, the width it belongs to and its distance from the start.
WIDTH_OF_PLACE = np.repeat(np.arange(len(WIDTHS)), WIDTHS)
PLACE_IN_WINDOW = np.concatenate([np.arange(width) for width in WIDTHS])[:, None]
REMEMBERED_WORDS = 300_000
#: Words of a text whose windows are compared together in training.
WORDS_AT_ONCE = 1 << 15
#: Bytes of texts that are scored together, distinct words looked up and windows compared at a time.
BYTES_AT_ONCE, NEW_WORDS_AT_ONCE, WINDOWS_AT_ONCE = 1 << 23, 1 << 14, 1 << 12

#: What training changes.
PARAMETERS = ("tables", "filters", "bias", "output", "offset")
ROUNDS, TEXTS_A_STEP, RATE = 1, 32, 0.02
#: Labelled texts are dealt to one share for every so many of the square root of their number.
SHARE_ROOT = 16
#: Changes of the model are summed in units of one part in so many.
SCALE = 1 << 30
ROWS_A_BATCH = 100_000

#: Letters and digits with the marks that belong to them, as vowels do in Thai or Hindi.
MARKS = "".join(c for c in map(chr, range(0x300, 0x20000)) if unicodedata.category(c)[0] == "M")
WORD = re.compile(rf"\w+(?:[{MARKS}]+\w*)*")
#: For each byte of UTF-8 whether it can belong to a word.
IN_WORDS = np.array([byte >= 128 or chr(byte).isalnum() or chr(byte) == "_" for byte in range(256)])

#: Frequent function words by which languages are told apart.
FUNCTION_WORDS = {
    "de": "der die das und nicht ein eine ist zu den dem mit von für auf als",
    "en": "the and of to is that it for with was are this by on or at",
    "es": "el los las y del una por con para su al lo como más pero sus",
    "fr": "le les et des du est une pour dans que qui au par sur pas ce",
}
LANGUAGES = [*FUNCTION_WORDS, "other"]
_LANGUAGE_OF = {word: i for i, words in enumerate(FUNCTION_WORDS.values()) for word in words.split()}


def language_of(words: list[str]) -> int:
    """The language that most function words belong to."""
    known = filter(_LANGUAGE_OF.__contains__, words)
    seen = np.bincount(list(map(_LANGUAGE_OF.__getitem__, known)), minlength=4)
    return int(seen.argmax()) if seen.any() else 4


class WordHasher(dict):
    """Splits texts into words and gives the buckets of words; remembers the words between two spaces."""

    def __missing__(self, run: str) -> list[str]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[run] = words = WORD.findall(run)
        return words

    def split(self, text: str | None) -> list[str]:
        return list(chain.from_iterable(map(self.__getitem__, (text or "").lower().split()))) or [""]

    def encode(self, text: str | None) -> tuple[str, int]:
        """All words, each on a line, and their language."""
        words = self.split(text)
        return "\n".join(words), language_of(words)

    def buckets(self, lines: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets by word of its beginnings and the whole, by letter of the pieces that start there, and each word's first letter.

        What would reach over the end of its word is shortened to it.
        """
        letters = np.frombuffer(f"{lines}\n".encode("utf-32-le", "replace"), dtype=np.uint32)
        ends = np.flatnonzero(letters == ord("\n"))
        starts = np.concatenate([[0], ends[:-1] + 1])
        places = np.arange(len(letters))
        left = np.repeat(ends, ends - starts + 1) - places
        seen, by_length = letters * np.uint32(0x9E3779B1), {}
        for n in range(2, max(*STEMS, *PIECES) + 1):
            longer = (seen[: 1 - n] ^ (seen[: 1 - n] >> np.uint32(15))) * np.uint32(0x85EBCA77) + letters[n - 1 :]
            seen = seen.copy()
            seen[: 1 - n] = np.where(left[: 1 - n] >= n - 1, longer, seen[: 1 - n])
            by_length[n] = self._bucket(seen)
        powers = np.power(np.uint32(0xC2B2AE3D), (places - np.repeat(starts, ends - starts + 1)).astype(np.uint32))
        whole = self._bucket(np.add.reduceat(letters * powers, starts, dtype=np.uint32))
        pieces = np.stack([by_length[n] for n in PIECES], axis=1)
        pieces[ends] = pieces[ends - 1]  # no piece starts at the end of a word
        return np.stack([*(by_length[n][starts] for n in STEMS), whole], axis=1), pieces, starts

    @staticmethod
    def _bucket(hashes: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (hashes >> np.uint32(16))) * np.uint32(0x27D4EB2F)
        return ((mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS)).astype(np.int32)


class ToxicityModel:
    """Embeddings, filters and the output layer, with a threshold for each language."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: draw.normal(0, scale, shape).astype(np.float32)
        self.hasher = WordHasher()
        self.tables = normal(PARTS, BUCKETS, PART, scale=0.02)
        #: For each width and place in the window: numbers of the embedding by filters.
        self.filters = normal(sum(WIDTHS), PARTS * PART, FILTERS, scale=0.2)
        self.bias = np.zeros((len(WIDTHS), FILTERS), dtype=np.float32)
        self.output = normal(len(WIDTHS), FILTERS, scale=0.2)
        self.offset = np.zeros(1, dtype=np.float32)
        self.thresholds = np.full(len(LANGUAGES), 0.5)

    def flat(self) -> np.ndarray:
        """All that training changes, in one row."""
        return np.concatenate([getattr(self, name).ravel() for name in PARAMETERS])

    def set_flat(self, numbers: np.ndarray) -> None:
        start = 0
        for name in PARAMETERS:
            own = getattr(self, name)
            own[...] = numbers[start : start + own.size].reshape(own.shape)
            start += own.size

    def vectors(self, words: np.ndarray, pieces: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Embedding of each word; of its pieces the largest value of each number counts."""
        strongest = np.maximum.reduceat(reduce(np.maximum, (self.tables[-1][own] for own in pieces.T)), starts)
        return np.concatenate([*(table[words[:, i]] for i, table in enumerate(self.tables[:-1])), strongest], axis=1)

    def word_responses(self, lines: str) -> np.ndarray:
        """Response to each word at every place of the windows, by filter."""
        return self.filtered(self.vectors(*self.hasher.buckets(lines)))

    def filtered(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ np.concatenate(self.filters, axis=1)).reshape(len(vectors), sum(WIDTHS), FILTERS)

    @staticmethod
    def responses(each: np.ndarray) -> Iterator[np.ndarray]:
        """Response of the filters of each width at every word; windows may reach over the end."""
        first = 0
        for width in WIDTHS:
            response = each[:, first].copy()
            for i in range(1, width):
                response[:-i] += each[i:, first + i]
            yield response
            first += width

    def probability(self, each: np.ndarray) -> float:
        best = np.stack([response.max(axis=0) for response in self.responses(each)])
        return self.output_of(best)

    def output_of(self, best: np.ndarray) -> float:
        level = float((np.maximum(best + self.bias, 0) * self.output).sum() + self.offset[0])
        return 1 / (1 + math.exp(-min(max(level, -30), 30)))

    def score(self, lines: str, language: int) -> float:
        """Probability, moved so that the language's threshold lies at 0.5."""
        return self.moved(self.probability(self.word_responses(lines)), language)

    def moved(self, probability: float, language: int) -> float:
        odds = [p / (1 - p) for p in np.clip([probability, self.thresholds[language]], 1e-9, 1 - 1e-9)]
        return float(odds[0] / (odds[0] + odds[1]))


@dataclass
class Strongest:
    """Where in a text each filter responds most, by width and filter, and how strongly."""

    places: np.ndarray
    values: np.ndarray


def strongest_windows(each: np.ndarray, words: np.ndarray) -> Strongest:
    """The strongest window of every filter in a text, given the responses to each word and the text's words by number."""
    overlap, found = max(WIDTHS) - 1, None
    for start in range(0, len(words), WORDS_AT_ONCE):
        part = each[words[start : start + WORDS_AT_ONCE + overlap]]
        responses = np.concatenate(list(ToxicityModel.responses(part)), axis=1)[:WORDS_AT_ONCE]
        places = responses.argmax(axis=0)
        values = responses[places, np.arange(responses.shape[1])]
        if found is None:
            found = Strongest(places, values)
        else:
            better = values > found.values
            found.places[better], found.values[better] = places[better] + start, values[better]
    return Strongest(found.places.reshape(len(WIDTHS), FILTERS), found.values.reshape(len(WIDTHS), FILTERS))


class TextScorer:
    """Scores many texts together: each distinct word of theirs is looked up once."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def responses_to(self, words: list[str]) -> np.ndarray:
        """The model's responses to words, and last a gap between texts, where no window starts."""
        kept = np.zeros((len(words) + 1, sum(WIDTHS), FILTERS), dtype=np.float32)
        for start in range(0, len(words), NEW_WORDS_AT_ONCE):
            part = words[start : start + NEW_WORDS_AT_ONCE]
            kept[start : start + len(part)] = self.model.word_responses("\n".join(part))
        kept[-1, np.cumsum([0, *WIDTHS[:-1]])] = -np.inf
        return kept

    def strongest(self, kept: np.ndarray, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The strongest response of every filter in each text, by text, width and filter.

        ``numbers`` are the words of all texts with gaps between them; ``starts`` is where each text begins.
        """
        best = np.full((len(starts), len(WIDTHS), FILTERS), -np.inf, dtype=np.float32)
        for start in range(0, len(numbers), WINDOWS_AT_ONCE):
            each = kept[numbers[start : start + WINDOWS_AT_ONCE + max(WIDTHS) - 1]]
            first = np.searchsorted(starts, start, side="right") - 1
            last = np.searchsorted(starts, min(start + WINDOWS_AT_ONCE, len(numbers)))
            cuts = np.maximum(starts[first:last] - start, 0)
            for width, response in enumerate(self.model.responses(each)):
                found = np.maximum.reduceat(response[:WINDOWS_AT_ONCE], cuts, axis=0)
                best[first:last, width] = np.maximum(best[first:last, width], found)
        return best

    def outcomes(self, texts: list[str | None]) -> Iterator[tuple[float, int]]:
        """Probability that each text is toxic, and its language."""
        part, size = [], 0
        for text in texts:
            part.append((text or "").lower().encode("utf-8", "replace"))
            size += len(part[-1])
            if size >= BYTES_AT_ONCE:
                yield from self._outcomes(part)
                part, size = [], 0
        if part:
            yield from self._outcomes(part)

    def _outcomes(self, texts: list[bytes]) -> Iterator[tuple[float, int]]:
        words, numbers, owners = numbered_words(texts)
        languages = np.fromiter(map(_LANGUAGE_OF.get, words, repeat(len(FUNCTION_WORDS))), dtype=np.int64, count=len(words))
        seen = np.bincount(owners * len(LANGUAGES) + languages[numbers], minlength=len(texts) * len(LANGUAGES))
        seen = seen.reshape(len(texts), len(LANGUAGES))[:, :-1]
        language = np.where(seen.any(axis=1), seen.argmax(axis=1), len(FUNCTION_WORDS))
        gap = max(WIDTHS) - 1
        spaced = np.full(len(numbers) + gap * len(texts), len(words))
        spaced[np.arange(len(numbers)) + gap * owners] = numbers
        starts = np.searchsorted(owners, np.arange(len(texts))) + gap * np.arange(len(texts))
        best = self.strongest(self.responses_to(words), spaced, starts)
        yield from zip(map(self.model.output_of, best), language.tolist(), strict=True)

    def scores(self, texts: Iterable[str | None]) -> list[float]:
        return [self.model.moved(*outcome) for outcome in self.outcomes(list(texts))]


def numbered_words(texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words of some lower-case texts, the number of each word in the texts, and the text that it stands in.

    A text without words has one empty word.
    """
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), dtype=np.uint8)
    inside = IN_WORDS[data]
    borders = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, stops = borders[::2], borders[1::2]
    ends = np.cumsum([len(text) + 1 for text in texts])
    owners = np.searchsorted(ends, starts)
    offsets = np.concatenate([[0], np.cumsum(stops - starts)])
    runs = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
    words, at = runs.dictionary.to_numpy(zero_copy_only=False).tolist(), runs.indices.to_numpy()
    first, sizes = np.arange(len(words)), np.ones(len(words), dtype=np.int64)
    # Signs outside ASCII are told from letters only here, once for each distinct run.
    for i, run in enumerate(words[:]):
        if not run.isascii() and (found := WORD.findall(run)) != [run]:
            first[i], sizes[i] = len(words), len(found)
            words += found
    each = sizes[at]
    before = np.cumsum(each) - each
    numbers, owners = np.repeat(first[at] - before, each) + np.arange(each.sum()), np.repeat(owners, each)
    empty = np.flatnonzero(np.bincount(owners, minlength=len(texts)) == 0)
    places = np.searchsorted(owners, empty)
    return [*words, ""], np.insert(numbers, places, len(words)), np.insert(owners, places, empty)


def count_buckets(hasher: WordHasher, texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """In how many clean and toxic texts each bucket of each part occurs."""
    counts, last = np.zeros((2, PARTS * BUCKETS), dtype=np.int64), np.zeros(PARTS * BUCKETS, dtype=np.int64)
    for start in range(0, len(texts), TEXTS_A_STEP):
        distinct = [set(lines.split("\n")) for lines in texts[start : start + TEXTS_A_STEP]]
        words, pieces, starts = hasher.buckets("\n".join(chain.from_iterable(distinct)))
        words, pieces = words + np.arange(PARTS - 1) * BUCKETS, pieces + (PARTS - 1) * BUCKETS
        ends = np.cumsum([len(own) for own in distinct])
        letters = np.append(starts, len(pieces))[[0, *ends]]
        for own, (first, end), label in zip(pairwise([0, *ends]), pairwise(letters), toxic[start:], strict=False):
            met = np.concatenate([words[slice(*own)].ravel(), pieces[first:end].ravel()])
            places = np.arange(len(met))
            last[met] = places
            counts[int(label), met[last[met] == places]] += 1  # each bucket once
    return counts.reshape(2, PARTS, BUCKETS)


def start_from_counts(model: ToxicityModel, counts: np.ndarray, size: np.ndarray) -> None:
    """A useful start: each bucket's log odds of standing in toxic texts, and filters that read them.

    ``size`` is the number of clean and of toxic texts.
    """
    for i, (clean, bad) in enumerate(zip(*counts, strict=True)):
        odds = np.log((bad + 0.5) / (size[1] + 1)) - np.log((clean + 0.5) / (size[0] + 1))
        model.tables[i, :, 0] = odds * (clean + bad) / (clean + bad + 3)
        model.filters[0, :, i] = 0
        model.filters[0, i * PART, i] = 1
        model.bias[0, i], model.output[0, i] = -1.5, 0.5
    model.filters[0, :, PARTS] = 0
    model.filters[0, ::PART, PARTS] = 1 / PARTS
    model.bias[0, PARTS], model.output[0, PARTS] = -1, 1


class Trainer:
    """Fits a model by Adagrad on a few texts at a time; only the windows with the strongest responses have a gradient."""

    def __init__(self, model: ToxicityModel, weights: np.ndarray, rate: float = RATE):
        #: ``weights`` are those of a clean and of a toxic text.
        self.model, self.weights, self.rate = model, weights, rate
        self.past = {name: np.full_like(getattr(model, name), 0.01) for name in PARAMETERS}
        self.slope = np.zeros(model.tables.size, dtype=np.float32)

    def fit(self, texts: list[str], toxic: np.ndarray) -> None:
        for start in range(0, len(texts), TEXTS_A_STEP):
            self.step([lines.split("\n") for lines in texts[start : start + TEXTS_A_STEP]], toxic[start : start + TEXTS_A_STEP])

    def step(self, texts: list[list[str]], toxic: np.ndarray) -> None:
        model = self.model
        numbers = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(texts)))}
        words, pieces, starts = model.hasher.buckets("\n".join(numbers))
        vectors = model.vectors(words, pieces, starts)
        each = model.filtered(vectors)
        slopes = {name: np.zeros_like(getattr(model, name)) for name in ("bias", "output", "offset")}
        #: Words of the strongest windows, their places there with the filter, and how the error changes with their response.
        met, slots, pulls = [], [], []
        for text, label in zip(texts, toxic, strict=True):
            text = np.fromiter(map(numbers.__getitem__, text), dtype=np.int64, count=len(text))
            best = strongest_windows(each, text)
            error = np.float32((model.output_of(best.values) - label) * self.weights[int(label)])
            if abs(error) < 0.01:
                continue
            hidden = np.maximum(best.values + model.bias, 0)
            back = error * model.output * (hidden > 0)
            slopes["output"] += error * hidden
            slopes["offset"] += error
            slopes["bias"] += back
            at = best.places[WIDTH_OF_PLACE] + PLACE_IN_WINDOW
            place, kernel = np.nonzero((back[WIDTH_OF_PLACE] != 0) & (at < len(text)))
            met.append(text[at[place, kernel]])
            slots.append(place * FILTERS + kernel)
            pulls.append(back[WIDTH_OF_PLACE[place], kernel])
        if not sum(map(len, met)):
            return
        moved, row = np.unique(np.concatenate(met), return_inverse=True)
        pull = np.zeros((len(moved), sum(WIDTHS) * FILTERS), dtype=np.float32)
        np.add.at(pull, (row, np.concatenate(slots)), np.concatenate(pulls))
        by_word = pull @ np.concatenate(model.filters, axis=1).T
        slopes["filters"] = (vectors[moved].T @ pull).reshape(-1, sum(WIDTHS), FILTERS).swapaxes(0, 1)
        self._step_tables(by_word, words[moved], strongest_pieces(model.tables[-1], pieces, starts, moved))
        for name, slope in slopes.items():
            self.past[name] += slope**2
            getattr(model, name)[...] -= self.rate * slope / np.sqrt(self.past[name])

    def _step_tables(self, by_word: np.ndarray, words: np.ndarray, strongest: np.ndarray) -> None:
        part = np.arange(PART)
        own = (np.arange(PARTS - 1) * BUCKETS + words)[:, :, None] * PART + part
        at = np.concatenate([own.reshape(len(words), -1), ((PARTS - 1) * BUCKETS + strongest) * PART + part], axis=1).ravel()
        np.add.at(self.slope, at, by_word.ravel())
        slope, past, tables = self.slope[at], self.past["tables"].reshape(-1), self.model.tables.reshape(-1)
        # A number that several words share is set several times, to the same value.
        past[at] = past[at] + slope**2
        tables[at] = tables[at] - self.rate * slope / np.sqrt(past[at])
        self.slope[at] = 0


def strongest_pieces(table: np.ndarray, pieces: np.ndarray, starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For some words, the bucket of the piece that gives each number of the embedding."""
    ends = np.append(starts[1:], len(pieces))
    sizes = (ends - starts)[words]
    first = np.cumsum(sizes) - sizes
    own = pieces[np.repeat(starts[words] - first, sizes) + np.arange(sizes.sum())]
    values = table[own]
    most = np.repeat(np.maximum.reduceat(reduce(np.maximum, values.swapaxes(0, 1)), first), sizes, axis=0)
    word, found = np.repeat(np.arange(len(words)), sizes), np.zeros((len(words), PART), dtype=np.int64)
    for i in range(PART):
        letter, piece = np.nonzero(values[:, :, i] == most[:, i, None])
        found[word[letter], i] = own[letter, piece]
    return found


def class_weights(size: np.ndarray) -> np.ndarray:
    """Weights by which clean and toxic texts count the same in total."""
    return 0.5 * size.sum() / size


def train(texts: list[str], toxic: np.ndarray, rounds: int = ROUNDS, seed: int = 0) -> ToxicityModel:
    """Fit a model on texts at hand, each given as its words on lines."""
    model, size = ToxicityModel(seed), np.bincount(toxic.astype(int), minlength=2)
    start_from_counts(model, count_buckets(model.hasher, texts, toxic), size)
    for _ in range(rounds):
        Trainer(model, class_weights(size)).fit(texts, toxic)
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled text: ``share, lines, toxic``, with its words on lines.

    Texts are dealt to shares by their ids, more and larger ones the more labels
    there are.  Each text moves once: the join keeps the shares.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    shares = 1 + math.isqrt(usable.count()) // SHARE_ROOT

    @F.pandas_udf("string")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = WordHasher()
        for texts in batches:
            yield pd.Series(["\n".join(hasher.split(text)) for text in texts], dtype=object)

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text").repartition(shares, "doc_id")
    return (
        texts.join(usable.repartition(shares, "doc_id").hint("shuffle_hash"), "doc_id")
        .sortWithinPartitions(F.xxhash64("doc_id"), "text", "toxic")
        .select(F.spark_partition_id().alias("share"), encoded("text").alias("lines"), "toxic")
    )


def by_share(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[list[str], np.ndarray]]]]:
    """The shares of a task, each with its texts and labels, some at a time."""

    def parts() -> Iterator[tuple[int, list[str], np.ndarray]]:
        for batch in batches:
            shares, toxic = batch["share"].to_numpy(), batch["toxic"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shares)) + 1), len(shares)]
            for start, end in pairwise(cuts):
                if end > start:
                    yield shares[start], batch["lines"][start:end].to_pylist(), toxic[start:end]

    for share, group in groupby(parts(), key=lambda part: part[0]):
        yield share, ((texts, toxic) for _, texts, toxic in group)


def _sums(rows: DataFrame) -> tuple[np.ndarray, ...]:
    """Sums of ``amount`` and numbers of rows by ``at``: no more of them than the model has numbers."""
    found = rows.groupBy("at").agg(F.sum("amount").alias("total"), F.count("*").alias("n")).toArrow()
    return tuple(found[name].to_numpy() for name in ("at", "total", "n"))


def _pairs(at: np.ndarray, amount: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(at), ROWS_A_BATCH):
        part = slice(start, start + ROWS_A_BATCH)
        yield pa.record_batch([pa.array(at[part], pa.int64()), pa.array(amount[part], pa.int64())], names=["at", "amount"])


def count_all(texts: DataFrame) -> np.ndarray:
    """``count_buckets`` over a table of texts; each task sends the counts that are not zero."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(), np.zeros(2 * PARTS * BUCKETS, dtype=np.int64)
        for batch in batches:
            counts += count_buckets(hasher, batch["lines"].to_pylist(), batch["toxic"].to_numpy()).ravel()
        yield from _pairs(at := np.flatnonzero(counts), counts[at])

    at, total, _ = _sums(texts.select("lines", "toxic").mapInArrow(counted, "at long, amount long"))
    counts = np.zeros((2, PARTS, BUCKETS), dtype=np.int64)
    counts.reshape(-1)[at] = total
    return counts


def train_round(model: ToxicityModel, texts: DataFrame, weights: np.ndarray) -> None:
    """Every share of the texts goes on from the same model; each number moves by the mean of the shares that changed it.

    Changes are summed as whole numbers, so their order doesn't matter.
    """

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = model.flat()
        for _, parts in by_share(batches):
            own = ToxicityModel()
            own.set_flat(before)
            trainer = Trainer(own, weights)
            for lines, toxic in parts:
                trainer.fit(lines, toxic)
            change = np.rint((own.flat() - before).astype(np.float64) * SCALE).astype(np.int64)
            yield from _pairs(at := np.flatnonzero(change), change[at])

    at, total, n = _sums(texts.select("share", "lines", "toxic").mapInArrow(trained, "at long, amount long"))
    after = model.flat()
    after[at] += (total / n / SCALE).astype(np.float32)
    model.set_flat(after)


def calibrate(model: ToxicityModel, texts: DataFrame, least: int = 200) -> None:
    """Sets for each language the threshold that separates its texts best (F1).

    Of thresholds that do equally well it takes the middle.  A language with fewer
    than ``least`` toxic or clean texts takes the threshold of all languages together.
    Texts are counted by their log odds, to a hundredth.
    """

    @F.pandas_udf("language int, odds int")
    def outcome(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = TextScorer(model)
        for lines in batches:
            found = pd.DataFrame(scorer.outcomes(list(lines)), columns=["p", "language"])
            odds = np.rint(100 * np.log(found["p"] / (1 - found["p"]))).astype(np.int32)
            yield pd.DataFrame({"language": found["language"], "odds": odds})

    found = (
        texts.select(outcome("lines").alias("found"), "toxic")
        .groupBy("found.language", "found.odds")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .toPandas()
    )

    def best(rows: pd.DataFrame) -> float:
        rows = rows.groupby("odds")[["toxic", "clean"]].sum().sort_index(ascending=False)
        right, called = rows["toxic"].cumsum(), (rows["toxic"] + rows["clean"]).cumsum()
        f1 = (2 * right / (called + right.iloc[-1])).to_numpy()
        cuts = (rows.index.to_numpy() + np.append(rows.index[1:], -3000)) / 200
        return float(1 / (1 + np.exp(-np.median(cuts[f1 >= f1.max() - 1e-12]))))

    model.thresholds[:] = best(found)
    for language, rows in found.groupby("language"):
        if min(rows["toxic"].sum(), rows["clean"].sum()) >= least:
            model.thresholds[language] = best(rows)


def learn_toxicity(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> ToxicityModel | None:
    """Train on all ``labels`` (``doc_id, toxic``) and their whole texts in ``docs``.

    Every labelled text counts for the start, the training and the thresholds.  Tasks
    read the texts; the driver holds only the model and sums of its size.  Returns
    None if a class has no text.
    """
    texts = keep_table(labelled_texts(docs, labels), "toxicity")
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    size, model = np.array([sizes[0], sizes[1]]), ToxicityModel()
    start_from_counts(model, count_all(texts), size)
    for _ in range(rounds):
        train_round(model, texts, class_weights(size))
    calibrate(model, texts)
    return model


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Score of each whole text, 0 to 1; a null text is an empty one.  Without a model all are 0."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = TextScorer(model)
        for texts in batches:
            yield pd.Series(scorer.scores(texts), dtype="float64")

    return scored(text)
