"""Language identification with string kernels.

Two texts are alike by the character n-grams they share: the blended-spectrum
presence kernel counts the n-grams of one to three characters that occur in
both, over the root of the product of their numbers.  One ridge regression per
language is fitted in the space that a few landmark texts span (Nyström).

The kernel is an inner product of presence vectors.  A text's kernel values with
all landmarks times the regression weights is therefore its presence vector
times one matrix, made once; batches of texts are scored by one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slots that n-grams are hashed to, and the multipliers of their characters.
SLOTS = 1 << 15
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
#: Texts scored by one matrix product.
BATCH = 64
#: Groups of tasks that choose sample texts apart.
TASK_GROUPS = 16
UNKNOWN = "und"


def present_ngrams(text: str, out: np.ndarray) -> None:
    """Marks the slots of the character n-grams of ``text``, ignoring case, in a row of zeros."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32) + np.uint32(1)
    seen = np.zeros(len(chars), dtype=np.uint32)
    for n, factor in enumerate(FACTORS):
        if len(chars) <= n:
            break
        seen = (seen[: len(chars) - n] ^ (seen[: len(chars) - n] >> np.uint32(15))) + chars[n:] * factor
        mixed = seen * np.uint32(0x27D4EB2F)
        out[mixed >> np.uint32(17)] = 1


def presence_matrix(texts: list[str]) -> np.ndarray:
    """Presence vectors of length one, so that products of rows are kernel values."""
    rows = np.zeros((len(texts), SLOTS), dtype=np.float32)
    for text, row in zip(texts, rows, strict=True):
        present_ngrams(text, row)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the matrix that turns presence vectors into one output per language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; ``und`` and 0 for a text without a letter."""
        languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, text in enumerate(texts) if self.languages and text and any(map(str.isalpha, text))]
        for start in range(0, len(known), BATCH):
            part = known[start : start + BATCH]
            outputs = presence_matrix([texts[i] for i in part]) @ self.weights
            for i, best, output in zip(part, outputs.argmax(axis=1), outputs.max(axis=1), strict=True):
                languages[i], scores[i] = self.languages[best], float(np.clip(output, 0, 1))
        return languages, scores


def fit_language_model(texts: list[str], labels: list[str], landmarks: int = 50, ridge: float = 1e-4) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on the first ``landmarks`` texts of each language."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), dtype=np.float32))
    places = [i for name in languages for i in [i for i, label in enumerate(labels) if label == name][:landmarks]]
    marks = presence_matrix([texts[i] for i in places])
    kernel = np.vstack([presence_matrix(texts[i : i + BATCH]) @ marks.T for i in range(0, len(texts), BATCH)])
    targets = np.array([[label == name for name in languages] for label in labels], dtype=np.float64)
    # Languages count alike, however many texts each has.
    share = (1 / (targets.sum(axis=0) * len(languages)))[targets.argmax(axis=1), None]
    kernel = kernel.astype(np.float64)
    inner = (marks @ marks.T).astype(np.float64)
    system = kernel.T @ (kernel * share) + ridge * inner + 1e-9 * np.eye(len(places))
    solved = np.linalg.solve(system, kernel.T @ (targets * share))
    return LanguageModel(languages, (marks.T @ solved).astype(np.float32))


def sample_labelled(docs: DataFrame, per_language: int, longest: int) -> pd.DataFrame:
    """Up to ``per_language`` texts of every language: ``text, lang``.

    Texts above ``longest`` characters are divided into passages of that length, each a text of its own.
    Those with the smallest hashes, so the sample doesn't depend on the partitions.
    Groups of tasks choose among their texts first, so none meets those of all tasks.
    """
    passages = F.when(F.length("text") <= longest, F.array("text")).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{longest}}}"), F.lit(0))
    )
    rows = (
        docs.where("lang IS NOT NULL AND text <> ''")
        .select(F.explode(passages).alias("text"), "lang")
        .select("text", "lang", F.xxhash64("text").alias("place"), (F.spark_partition_id() % TASK_GROUPS).alias("tasks"))
    )
    for group in (["lang", "tasks"], ["lang"]):
        order = Window.partitionBy(*group).orderBy("place", "text")
        rows = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return rows.orderBy("lang", "rank").select("text", "lang").toPandas()


def learn_languages(docs: DataFrame, per_language: int = 300, longest: int = 20_000) -> LanguageModel:
    """Fit a model on a bounded sample of the labelled rows of ``docs`` (``text, lang``).

    The driver holds ``per_language`` texts or passages of each language at most,
    none above ``longest`` characters.  Without labelled rows every text will be ``und``.
    """
    sample = sample_labelled(docs, per_language, longest)
    return fit_language_model(list(sample["text"]), list(sample["lang"]))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang_pred, score>`` of each whole text; ``und`` and 0 if it is null or has no letter."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            languages, scores = model.predict(list(texts))
            yield pd.DataFrame({"lang_pred": languages, "score": scores})

    return predicted(text)


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is in some language, with all their columns.

    If the model knows no language, any text with a letter counts.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(predicted_language(F.col("text"), model)["lang_pred"] != UNKNOWN)
