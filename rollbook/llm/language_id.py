"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram's vector is the
element-wise product of its letters' vectors, each rotated by its place, so
letter order matters. A text's vector is the sum over its n-grams; a language's
prototype is the sum of its documents' vectors at unit length. A text gets the
language whose prototype has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.common import free_name

DIMENSIONS = 512
SLOTS = 4096            # letter vectors; slot 0 is a word boundary
BLOCK = 1 << 20         # characters handled at once
SCALE = 1 << 24         # prototypes are summed as integers, in any order alike
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, list[np.ndarray]]:
    """Slot of every code point, and the slot vectors rotated by 2, 1 and 0.

    The first letters in code point order (Latin, Greek, Cyrillic and more) have
    slots of their own; the large scripts after them share slots.
    """
    points = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool)
    slots = np.zeros(0x110000, dtype=np.int64)
    slots[points] = 1 + np.arange(points.sum()) % (SLOTS - 1)
    signs = np.random.default_rng(20240501).integers(0, 2, (SLOTS, DIMENSIONS), dtype=np.int8)
    vectors = 2 * signs - 1
    return slots, [np.roll(vectors, turn, axis=1) for turn in (2, 1, 0)]


def text_vector(text: str | None) -> np.ndarray | None:
    """The sum of a text's letter trigrams, or None for a text without letters."""
    slots, turned = _letters()
    total, before = np.zeros(DIMENSIONS), np.zeros(1, dtype=np.int64)
    text = text or ""
    for at in range(0, len(text), BLOCK):
        part = text[at:at + BLOCK].lower().encode("utf-32-le", "replace")
        seen = np.concatenate([before, slots[np.frombuffer(part, dtype="<u4")]])
        if at + BLOCK >= len(text):
            seen = np.append(seen, 0)
        seen = seen[np.append(True, (seen[1:] > 0) | (seen[:-1] > 0))]
        before = seen[-2:]
        if len(seen) < 3:
            continue
        grams, counts = np.unique(seen[:-2] * SLOTS**2 + seen[1:-1] * SLOTS + seen[2:],
                                  return_counts=True)
        for k in range(0, len(grams), SLOTS):
            g = grams[k:k + SLOTS]
            bound = (turned[0][g // SLOTS**2] * turned[1][g // SLOTS % SLOTS]
                     * turned[2][g % SLOTS])
            total += counts[k:k + SLOTS].astype(np.float32) @ bound.astype(np.float32)
    return total if total.any() else None


def fit_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Language prototypes from all rows with a language and a letter.

    Each task sums its own documents; the sums are then added per language and
    dimension, so the driver gets one vector per language.
    """
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for code, body in zip(batch["lang"], batch["text"]):
                vector = text_vector(body)
                if vector is not None:
                    unit = np.rint(vector / np.linalg.norm(vector) * SCALE).astype(np.int64)
                    found[code] = found.get(code, 0) + unit
        for code, vector in found.items():
            yield pd.DataFrame({"lang": pd.Series([code] * DIMENSIONS, dtype=object), "place": np.arange(DIMENSIONS), "value": vector})

    known = docs.where(F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = (known.mapInPandas(sums, "lang string, place int, value long")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).collect())
    profiles = {code: np.zeros(DIMENSIONS) for code in sorted({r["lang"] for r in rows})}
    for r in rows:
        profiles[r["lang"]][r["place"]] = r["value"]
    return {code: v / np.linalg.norm(v) for code, v in profiles.items() if v.any()}


def nearest_language(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """A struct (lang_pred, score) of a text: its language and the cosine, from 0 to 1.

    A null text, a text without letters, and every text while no profile is
    known get ``und`` and score 0. Equal cosines take the first language by name.
    """
    codes = sorted(profiles)
    matrix = np.array([profiles[c] for c in codes]).reshape(len(codes), DIMENSIONS)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found = []
        for body in texts:
            vector = text_vector(body) if codes else None
            if vector is None:
                found.append((UNKNOWN, 0.0))
                continue
            cosines = matrix @ vector / np.linalg.norm(vector)
            best = int(cosines.argmax())
            found.append((codes[best], float(np.clip(cosines[best], 0.0, 1.0))))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return nearest(text)


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray],
                     text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (see ``nearest_language``) to every row. If the
    table has columns of these names, it keeps them and the new ones get an underscore."""
    found = F.col("__nearest")
    return docs.withColumn("__nearest", nearest_language(F.col(text), profiles)).select(
        *docs.columns, *[found[c].alias(free_name(docs, c)) for c in ("lang_pred", "score")])
