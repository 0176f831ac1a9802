"""Secret scans with a random forest against false positives.

Candidates are long tokens that hold a digit, addresses with a password, and
whatever is assigned to a secret's name. What they look like and where they stand (length, character transitions, share covered by dictionary
words, path characters, neighbouring words) goes to a random forest trained from
labelled findings, which keeps the secrets and drops identifiers, addresses and
numbers that only look like them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.common import stored, words

TOKEN = re.compile(r"(?<![\w+/.:@=-])(?:[\w.-]++=)?(?P<value>(?=[\w+/.:@-]*\d)[\w+/.:@-]{12,})")
LOGIN = re.compile(r"(?<![\w+.-])(?P<value>[\w+.-]++://[^\s/:@\"']*+:[^\s/\"']+@[^\s\"']+)")
ASSIGNED = re.compile(r"[=:]+>?")
VALUE = re.compile(r"""[^\S\n]*+(?:(?:Bearer|Basic)[^\S\n]++)?
    (?:"(?P<double>(?:[^"\\\n]|\\.)++)" | '(?P<single>(?:[^'\\\n]|\\.)++)' | ["']?(?P<bare>[^\s"']\S*))""", re.X | re.I)
SECRET_NAME = re.compile(r"passw|passphrase|pwd|secret|token|credential|authorization|(?:api|access|private)key"
                         r"|(?<![^\W_])(?:pass|auth|key)s?(?![^\W_])", re.I)
NEIGHBOURS = re.compile(r"pass|secret|token|key|pwd|credential|auth", re.I)
FEATURES = ["length", "transitions", "digits", "upper", "covered", "path", "named", "quoted"]
FINDING = "doc_id long, start long, finding string, before string, " + ", ".join(
    f"{f} double" for f in FEATURES)
DICTIONARY = 2000       # most frequent short words taken as the dictionary
LABELLED = 20_000       # labelled findings the forest is trained on
CONTEXT = 3             # words before a finding that are searched for its name


def dictionary(docs: DataFrame, text: str = "text", size: int = DICTIONARY) -> list[str]:
    """The most frequent words of 3 to 6 lower-case letters over all texts."""
    word = F.explode(words(F.col(text))).alias("word")
    counts = (docs.select(word).where((F.length("word") <= 6) & F.col("word").rlike(r"^\p{Ll}{3,}$"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(size).collect()]


def describe(value: str, before: str, known: re.Pattern) -> tuple[float, ...]:
    """The features of one finding, in the order of ``FEATURES``. An address with a
    password is judged by the password, which its place names and sets apart."""
    login = LOGIN.match(value)
    if login:
        value = value.partition("://")[2].rpartition("@")[0].partition(":")[2] or value
    kinds = [0 if c.isdigit() else 1 if c.isupper() else 2 if c.isalpha() else 3 for c in value]
    n = len(value)
    covered = sum(len(m) for m in known.findall(value.lower())) if known.pattern else 0
    return (float(n), sum(a != b for a, b in zip(kinds, kinds[1:])) / n, kinds.count(0) / n,
            kinds.count(1) / n, covered / n, float(sum(value.count(c) for c in "/.:@")),
            float(bool(login or NEIGHBOURS.search(before))), float(bool(login) or before[-1:] in {'"', "'", "="}))


def assigned_values(text: str) -> Iterator[tuple[int, int]]:
    """Where the values assigned to a secret's name start and end, whatever their
    length and characters. A quoted value ends at its closing quote, any other at
    white space."""
    last = 0
    for m in ASSIGNED.finditer(text):
        name = text[last:m.start()].rstrip().rstrip("\"'").rsplit(None, 1)[-1:]
        last = m.end()
        if name and SECRET_NAME.search(name[0]) and (value := VALUE.match(text, last)):
            start, end = value.span(value.lastgroup)
            if value.lastgroup == "bare":
                found = value["bare"]
                if "?" in name[0] or "&" in name[0]:    # one parameter of an address
                    found = found.partition("&")[0]
                end = start + len(found.rstrip(",;\"'"))
            if end > start:
                yield start, end


def words_before(text: str, since: int, at: int) -> str:
    """The last ``CONTEXT`` words before a finding, whole and with their spaces, but not
    those before ``since``, where the finding before it ends."""
    between = text[since:at]
    rest = between.rstrip().rsplit(None, CONTEXT)
    return between[len(rest[0]) if len(rest) > CONTEXT else 0:].lstrip()


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in order; of overlapping ones the first,
    and of those with one start the longest."""
    spans = [m.span("value") for m in TOKEN.finditer(text)]
    if "://" in text:
        spans += [m.span("value") for m in LOGIN.finditer(text)]
    spans += assigned_values(text)
    kept, free = [], 0
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start >= free:
            kept.append((start, end))
            free = end
    return kept


def find_candidates(docs: DataFrame, known_words: list[str], id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per candidate: doc_id, start, finding, the text before it, features.
    Whole texts are searched; null texts have none."""
    known = re.compile("|".join(map(re.escape, sorted(known_words, key=len, reverse=True))))
    columns = [c.split()[0] for c in FINDING.split(", ")]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, body in zip(batch["id"], batch["text"]):
                last = 0
                for at, end in candidates(body or ""):
                    value, before, last = body[at:end], words_before(body, last, at), end
                    rows.append((doc_id, at, value, before, *describe(value, before, known)))
            yield pd.DataFrame(rows, columns=columns)

    return docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInPandas(search, FINDING)


def label_by_format() -> Column:
    """Labels for findings whose format leaves no doubt, else null.

    1: cloud access keys, signed web tokens, addresses with a password, and values
    assigned to a secret's name, but for placeholders, calls and prose after a colon.
    0: what is as a whole an e-mail address, a plain web address or a number (IP
    addresses, dates and phone numbers among them). Web addresses with a long part
    may hold a key there and have no label.
    """
    value, before = F.col("finding"), F.col("before")
    name = r"(?i)(password|passwd|passphrase|pwd|secret|token|(api|access|private|secret)[_-]?key)[\"']?\s*"
    assigned = before.rlike(name + r"(=>?\s*[\"']?|:\s*[\"'])$") | (
        before.rlike(name + r":\s*$") & value.rlike(r"[^\p{L}\p{M}'’.,:;!?()-]"))
    placeholder = value.rlike(r"(?i)^(none|null|nil|true|false|undefined|[*x.]+|\$\{.*|<.*>|\{\{.*|[\w.]+\(.*)$")
    secret = (value.rlike(r"^AKIA[0-9A-Z]{16}$|^eyJ[\w-]+\.eyJ[\w-]+\.[\w-]*$|^[\w+.-]+://[^\s/:@]*:[^\s/]+@")
              | assigned & ~placeholder)
    public = value.rlike(r"^[\d.:+/-]+$|^[\w.+-]+@[\w-]+(\.[\w-]+)+[.:]?$"
                         r"|^https?://[\w.-]+(:\d+)?(/[\w.:+-]{0,19})*$")
    return F.when(secret, 1).when(public, 0).cast("int")


def score_findings(findings: DataFrame, labelled: DataFrame, limit: int = LABELLED) -> DataFrame:
    """Add ``score``, the forest's share of votes for a secret, to every finding.

    ``labelled`` has the features and ``label`` (1 secret, 0 not, null unknown);
    at most ``limit`` of its rows, chosen by a hash, train the forest. Without
    both classes there is nothing to learn and every finding scores 1.
    """
    known = stored(labelled.where(F.col("label").isNotNull())
                   .orderBy(F.xxhash64("finding", "doc_id", "start")).limit(limit)
                   .select(*FEATURES, "label"), "secret-labels")
    if known.select("label").distinct().count() < 2:
        return findings.withColumn("score", F.lit(1.0))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=20, maxDepth=6, seed=11)
    scored = forest.fit(vectors.transform(known)).transform(vectors.transform(findings))
    return scored.select(*findings.columns, vector_to_array("probability")[1].alias("score"))
