"""Language identification with a string kernel.

Two texts are as similar as the share of byte n-grams of length 1 to 4 that they
have in common. Landmark texts span the feature space (Nyström), and one ridge
regression per language separates it from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: N-grams are hashed to so many slots.
SLOTS = 1 << 16
LONGEST = 4
#: Labelled texts that the model is fitted on, about; and how many of them are landmarks.
TRAINING_TEXTS, LANDMARKS = 1500, 300
RIDGE = 1e-3
#: Texts scored in one matrix product.
BATCH = 64
UNKNOWN = "und"
#: White space for all ASCII bytes but lower-case letters.
LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def mark_ngrams(text: str, present: np.ndarray) -> None:
    """Set the slot of every n-gram of ``text`` in the boolean row ``present``."""
    data = np.frombuffer(text.lower().encode(errors="replace").translate(LETTERS), np.uint8).astype(np.uint32)
    grams = data
    for n in range(1, LONGEST + 1):
        if n > 1:
            grams = grams[:-1] | (data[n - 1 :] << np.uint32(8 * (n - 1)))
        if not len(grams):
            return
        present[(grams * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(16)] = True


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` maps n-gram presence (one row per slot) to a score per language."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Scores per text and language for a matrix of n-gram presence."""
        sizes = np.sqrt(np.maximum(present.sum(axis=1, dtype=np.float32), 1))
        return present.astype(np.float32) @ self.weights / sizes[:, None]


def fit_kernel(present: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on Nyström features.

    The kernel is the number of shared n-grams over the root of both sizes, so the
    landmarks, their whitening and the regression fold into one weight per n-gram
    and language.
    """
    languages = sorted(set(labels))

    def unit(rows: np.ndarray) -> np.ndarray:
        return rows.astype(np.float32) / np.sqrt(np.maximum(rows.sum(axis=1, dtype=np.float32), 1))[:, None]

    chosen = unit(present[:landmarks])
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    blocks = [unit(present[at : at + BATCH]) @ chosen.T for at in range(0, len(present), BATCH)]
    features = np.concatenate(blocks) @ whiten
    goal = np.array([[label == language for language in languages] for label in labels], np.float64)
    gram = features.T @ features + ridge * len(labels) * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ goal)
    return LanguageModel(languages, chosen.T @ (whiten @ solved).astype(np.float32))


def fit_language_model(
    docs: DataFrame, key: Column, text_col: str = "text", lang_col: str = "lang", texts: int = TRAINING_TEXTS
) -> LanguageModel | None:
    """Fit on about ``texts`` of the labelled rows of ``docs``, drawn by the hash of ``key``.

    Each text comes to the driver as a bit per n-gram slot, 8 KB whatever its
    length. Without labelled texts there is no model.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                present = np.zeros(SLOTS, bool)
                mark_ngrams(text.as_py(), present)
                rows.append(np.packbits(present).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(rows, pa.binary())], ["part", "lang", "present"])

    part = F.pmod(F.xxhash64(key), F.lit(1 << 30)).alias("part")
    labelled = docs.select(part, F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    total = labelled.count()
    drawn = labelled.where(F.col("part") < int((1 << 30) * min(1.0, texts / max(1, total))))
    rows = sorted(drawn.mapInArrow(features, "part long, lang string, present binary").collect())
    if not rows:
        return None
    present = np.unpackbits(np.frombuffer(b"".join(r["present"] for r in rows), np.uint8)).reshape(len(rows), SLOTS)
    return fit_kernel(present, [r["lang"] for r in rows])


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    A NULL text, one without a letter, and any text where there is no model is
    ``und`` with score 0. Columns of these names are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.zeros((BATCH, SLOTS), bool)
        for batch in batches:
            # One text at a time becomes a Python string, as a whole batch of them would take much memory.
            texts = batch.column(names.index(text_col))
            found, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
            readable = [i for i, text in enumerate(texts) if model and has_letter(text.as_py())]
            for at in range(0, len(readable), BATCH):
                own = readable[at : at + BATCH]
                present[:] = False
                for row, i in enumerate(own):
                    mark_ngrams(texts[i].as_py(), present[row])
                scores = model.scores(present[: len(own)])
                for i, best, score in zip(own, scores.argmax(axis=1), scores.max(axis=1)):
                    found[i], sure[i] = model.languages[best], min(1.0, max(0.0, float(score)))
            columns = [batch.column(names.index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.string()), pa.array(sure)], [*kept, "lang_pred", "score"])

    names = docs.columns
    kept = [c for c in names if c not in ("lang_pred", "score")]
    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema.add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(run, schema)
