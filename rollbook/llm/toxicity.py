"""Toxicity scores of texts whose words may be disguised.

Disguised spellings (``1d10t``, ``i d i o t``, ``idiooot``) are read as the
output of a noisy channel. Each suspicious stretch becomes a lattice of the
characters that may have been meant; the Viterbi path through it under a
character trigram model, learned from the corpus, is the restored spelling. All
other words have a single path and stay as they are. The restored text is scored
by telling words: words and word beginnings that labelled toxic documents use and
clean ones do not.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.common import free_name

# What a character may stand for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
JOIN_COST = 1.0         # log-probability paid for each separator read as noise
SINGLE_COST = 3.0       # the same for a doubled substitute read as one letter
PLAIN = "!|+"           # substitutes that are plain punctuation at a word's end
LABELLED = 20_000       # labelled documents the telling words are learned from
BOUND = 0.5             # least proven share of toxic documents among a word's documents
CONFIDENCE = 3.0        # standard deviations of that proof

MARKS = re.escape("".join(DISGUISES))
# All three read a text once: runs are matched whole, and only from where they start.
SPACED = re.compile(rf"(?<!\S)(?:[^\W\d_]|[{MARKS}])(?![^\W_])"
                    rf"(?:[ ._*-](?:[^\W\d_]|[{MARKS}])(?![^\W_])){{2,}}+")
MIXED = re.compile(rf"(?<![\w{MARKS}])(?=[{MARKS}]*[^\W\d_])[^\W_{MARKS}]*+[{MARKS}]++"
                   rf"(?:[^\W\d_]++[{MARKS}]*+)*+(?!\w)")
ENDED = re.compile(rf"([^\W\d_]+)[{MARKS}]+")
STRETCHED = re.compile(r"(?<![^\W\d_])(?=[^\W\d_]*?([^\W\d_])\1\1)[^\W\d_]++")
# What a text must hold for the slower patterns to match at all.
DISGUISED = [(SPACED, SPACED), (re.compile(rf"[{MARKS}][^\W\d_]|[^\W\d_][{MARKS}]"), MIXED),
             (re.compile(r"([^\W\d_])\1\1"), STRETCHED)]
LETTERS = re.compile(r"[^\W\d_]+")

# Character classes of the model: word boundary, a-z, Latin-1 letters, any other letter.
SYMBOLS = " " + "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xDF, 0x100)))
OTHER = len(SYMBOLS)
SIZE = OTHER + 1


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    found = np.fromiter((OTHER * chr(i).isalpha() for i in range(0x110000)), dtype=np.int64)
    for k, c in enumerate(SYMBOLS):
        found[ord(c)] = k
    return found


def fit_characters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probabilities of a character after two others, from all rows' texts.

    Each task counts its own texts; the driver gets the summed counts, at most
    one per trigram of the model's alphabet.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SIZE**3, dtype=np.int64)
        for batch in batches:
            for body in batch["text"]:
                points = np.frombuffer(f"  {(body or '').lower()}  ".encode("utf-32-le", "replace"), "<u4")
                seen = _classes()[points]
                seen = seen[np.append(True, (seen[1:] > 0) | (seen[:-1] > 0))]
                codes = (seen[:-2] * SIZE + seen[1:-1]) * SIZE + seen[2:]
                np.add.at(total, codes, 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"gram": used, "n": total[used]})

    rows = (docs.select(F.col(text).alias("text")).mapInPandas(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(SIZE**3)
    for r in rows:
        counts[r["gram"]] = r["n"]
    counts = counts.reshape(SIZE, SIZE, SIZE) + 0.01
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def lattice(stretch: str) -> list[list[tuple[str, float]]]:
    """Per run of equal characters, what may have been meant and its cost."""
    steps, end = [], len(stretch.rstrip(PLAIN))
    for run in re.finditer(r"(.)\1*", stretch, re.S):
        char, length = run[1], len(run[0])
        if char in " ._*-":
            steps.append([(" ", 0.0), ("", JOIN_COST)])
            continue
        meant = DISGUISES.get(char, char)
        kept = {length} if length < 3 and char not in DISGUISES else {1, 2}
        single = SINGLE_COST if length == 2 and char in DISGUISES else 0.0
        steps.append([(c * k, single * (k == 1)) for c in meant for k in sorted(kept) if k <= length])
        if run.start() >= end:
            steps[-1].append(("", 0.0))
    return steps


def restore(stretch: str, model: np.ndarray) -> str:
    """The most probable spelling of a disguised stretch."""
    classes = _classes()
    # A path is its score and a chain of what was chosen, the last choice first.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for options in [*lattice(stretch), [(" ", 0.0)]]:
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, chosen) in paths.items():
            for meant, cost in options:
                x, y, s = a, b, score - cost
                for c in meant:
                    k = int(classes[ord(c)])
                    s += float(model[x, y, k])
                    x, y = y, k
                if (x, y) not in after or s > after[x, y][0]:
                    after[x, y] = (s, (meant, chosen))
        paths = after
    spelled, chosen = [], max(paths.values(), key=lambda path: path[0])[1]
    while chosen:
        meant, chosen = chosen
        spelled.append(meant)
    return "".join(reversed(spelled)).strip()


class Restorer:
    """Restores whole texts; stretches seen before are remembered."""

    def __init__(self, model: np.ndarray):
        def spelled(stretch: str) -> str:
            if not LETTERS.search(stretch):
                return stretch
            # Of a word with digits or signs after it (idiot1) the word itself counts too.
            plain = ENDED.fullmatch(stretch)
            return restore(stretch, model) + (f" {plain[1]}" if plain else "")

        self._restored = lru_cache(maxsize=100_000)(spelled)

    def words(self, text: str | None) -> set[str]:
        """The distinct lower-case words of the restored text."""
        text = (text or "").lower()
        for hint, disguise in DISGUISED:
            if hint.search(text):
                text = disguise.sub(lambda found: self._restored(found[0]), text)
        return set(LETTERS.findall(text))


def signs(word: str) -> list[str]:
    """What may tell about a word: the word itself and its beginnings."""
    return [word + "$", *[word[:k] for k in range(4, min(len(word), 8))]]


def proven_share(hits: int, of: int) -> float:
    """Lower end of the Wilson interval of a share."""
    z2, p = CONFIDENCE**2, hits / of
    spread = CONFIDENCE * math.sqrt(p * (1 - p) / of + z2 / (4 * of * of))
    return (p + z2 / (2 * of) - spread) / (1 + z2 / of)


def fit_signs(labelled: DataFrame, model: np.ndarray, limit: int = LABELLED) -> dict[str, float]:
    """Telling signs and their proven toxic share, from rows (doc_id, text, toxic).

    Learned from ``limit`` labelled documents at most, chosen by a hash of the id.
    A beginning is dropped when a longer sign explains it. The key ``""`` holds
    the share of toxic documents, the score of a text without any sign.
    """
    known = labelled.where(F.col("toxic").isNotNull())
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer, seen, toxic = Restorer(model), Counter(), Counter()
        for batch in batches:
            for body, label in zip(batch["text"], batch["toxic"]):
                found = {s for w in restorer.words(body) for s in signs(w)} | {""}
                seen.update(found)
                if label:
                    toxic.update(found)
        yield pd.DataFrame({"sign": pd.Series(list(seen), dtype=object), "n": list(seen.values()),
                            "toxic": [toxic[s] for s in seen]})

    rows = known.join(chosen, "doc_id", "left_semi").select("text", "toxic")
    total = rows.mapInPandas(count, "sign string, n long, toxic long").groupBy("sign").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    counts = {r["sign"]: (r["toxic"], r["n"]) for r in total.where(
        (F.col("sign") == "") | (F.col("toxic") >= BOUND * F.col("n")) & (F.col("toxic") > 2)).collect()}
    prior = counts.pop("", (0, 1))
    proven = {s: p for s, (t, n) in counts.items() if (p := proven_share(t, n)) >= BOUND}
    for short in list(proven):
        t, n = counts[short]
        for k in [s for s in proven if s != short and s.startswith(short)]:
            more_t, more_n = t - counts[k][0], n - counts[k][1]
            if more_n > 0 and 2 * more_t < more_n:
                proven.pop(short, None)
                break
    return proven | {"": min(prior[0] / max(prior[1], 1), 0.49)}


def score_toxicity(docs: DataFrame, model: np.ndarray, telling: dict[str, float],
                   text: str = "text") -> DataFrame:
    """Add ``score``: the chance that at least one telling word is meant as such.

    Null, empty and unsuspicious texts get the share of toxic documents seen in
    training, below 0.5. Whole texts are read; repeated rows are scored one by one. A
    table with a column ``score`` keeps it, and the new one gets an underscore.
    """
    def toxic_share(word: str) -> float:
        return max(telling.get(s, 0.0) for s in signs(word))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        restorer, prior, found = Restorer(model), telling[""], []
        share = lru_cache(maxsize=200_000)(toxic_share)
        for body in texts:
            clean = 1.0
            for word in restorer.words(body):
                clean *= 1 - share(word)
            found.append(max(prior, 1 - clean))
        return pd.Series(found, dtype="float64")

    return docs.withColumn(free_name(docs, "score"), score(F.col(text)))
