"""Token ids in ORC files, in document order.

Documents are range-partitioned by id and encoded in place, so each file holds
one range of ids, sorted. ORC stores the ids as run-length encoded integers in
stripes that tasks read in parallel; row indexes and a Bloom filter on the
document id let a lookup skip stripes and row groups by metadata alone.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CACHED = 1_000_000      # encoded words kept per task process
ROWS = 1000             # documents encoded at once
PARTS = re.compile(r" ?(?:[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u017F]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)|\n(?!\s)")
LAYOUT = {"compression": "zstd", "orc.stripe.size": str(32 << 20), "orc.row.index.stride": "1000",
          "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}


def _visible_bytes() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + k) for k, b in enumerate(hidden)}


class Words(dict):
    """Ids of words that follow a single space, found when a word is first looked up.
    White space at an end of a word means that the text may not be cut there."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise KeyError(word)
        ids = self[word] = self.encode(" " + word)
        return ids


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    A single space between two visible characters always starts a new piece of
    the byte-level pattern, so a text may be cut there and the ids joined. Texts
    that name an added token are encoded whole. A word of Latin letters, digits
    and ASCII marks (no apostrophes) is cut further by ``PARTS``, just as the
    pattern cuts it, and its parts go straight to the tokenizer's BPE model.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.visible = _visible_bytes()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = Words(self._encode_piece)
        self.part = lru_cache(maxsize=CACHED // 10)(self._encode_part)

    def _encode_part(self, part: str) -> bytes:
        spelled = part.encode().decode("latin-1").translate(self.visible)
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()

    def _encode_whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        parts = PARTS.findall(piece)
        if len("".join(parts)) == len(piece):
            return b"".join(map(self.part, parts))
        return self._encode_whole(piece)

    def _encode_text(self, text: str) -> bytes:
        if any(t in text for t in self.added):
            return self._encode_whole(text)
        first, *words = text.split(" ")
        if first and not (first[0].isspace() or first[-1].isspace()):
            try:
                return self._encode_piece(first) + b"".join(map(self.known.__getitem__, words))
            except KeyError:
                pass
        first, *words = re.split(r"(?<=\S) (?=\S)", text)
        last = [self._encode_piece(" " + words.pop())] if words else []
        return b"".join([self._encode_piece(first), *map(self.known.__getitem__, words), *last])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED:
            self.known.clear()
        return [self._encode_text(t) for t in texts]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _id_lists(buffers: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *[len(b) // 4 for b in buffers]])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.frombuffer(b"".join(buffers), dtype="<i4")))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                 id_column: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write (doc_id, n_tokens, ids) in id order.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, present on
    every machine. ``end_id`` closes each document; null and empty texts are
    that id alone. Rows repeated under one id follow each other, by text.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                found = [b + end for b in encoder.encode([t or "" for t in part[1].to_pylist()])]
                counts = pa.array([len(b) // 4 for b in found], pa.int64())
                yield pa.record_batch([part[0].cast(pa.int64()), counts, _id_lists(found)],
                                      names=["doc_id", "n_tokens", "ids"])

    ordered = (docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT).orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids) of all documents, or of the given ones only, for
    which ORC skips the stripes and row groups that cannot hold them."""
    rows = spark.read.schema("doc_id long, n_tokens long, ids array<int>").orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, read from the files. Files hold disjoint ranges of ids, so their
    totals, one row each, give where every file starts."""
    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            flat = np.ascontiguousarray(lists.flatten().to_numpy(zero_copy_only=False), dtype="<i4")
            ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
            sums = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            yield pa.record_batch([batch.column("file"), batch.column("doc_id"),
                                   batch.column("n_tokens"), pa.array(sums, pa.int64())],
                                  names=["file", "doc_id", "n_tokens", "ids_crc32"])

    rows = read_tokens(spark, path).withColumn("file", F.col("_metadata.file_name"))
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    within = (Window.partitionBy("file").orderBy("doc_id", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = rows.select("file", "doc_id", "n_tokens", "ids").mapInArrow(
        checksums, "file string, doc_id long, n_tokens long, ids_crc32 long")
    return (summed.withColumn("before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(starts, "file")
            .select("doc_id", (F.col("file_start") + F.col("before")).alias("start"),
                    "n_tokens", "ids_crc32"))
