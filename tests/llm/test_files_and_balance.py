"""Archives, token files, mixing and shards: round trips and laws."""

import base64
import hashlib
import os
import random
import tempfile
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from rollbook.llm import mixing, sharding, token_files, warc

PAGES = "page_id long, url string, html string"


def test_archives_round_trip(spark):
    # Payloads with blank lines and line ends where record ends are recognised.
    bodies = [None, "", "a", "a\r\n", "\r\n\r\n", "a\r\n\r\nb", "a\r\n\r\n\r\nb\r\n\r\n", "\n", "ü ß €",
              "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc", "a", "a", "", "\r"]
    pages = [(i, None if i == 3 else f"http://x.example/{i} ?\r\nq", b) for i, b in enumerate(bodies)]
    path = tempfile.mkdtemp() + "/w"
    df = spark.createDataFrame(pages, PAGES).repartition(2)
    warc.write_archives(warc.resolve_revisits(df), path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    last = {b or "": i for i, _, b in pages}
    assert len(got) == len(pages)
    for i, _, body in pages:
        payload, first = (body or "").encode(), last[body or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i].digest == digest
        if i == first:
            assert (got[i].record_type, bytes(got[i].payload), got[i].refers_to) == ("response", payload, None)
        else:
            assert (got[i].record_type, got[i].payload, got[i].refers_to) == ("revisit", None, first)
    small = warc.resolve_revisits(df, min_bytes=2).where("refers_to is not null")
    assert small.count() == 0


def test_archives_of_repeated_rows_and_none(spark):
    rows = [(1, "u", "same", "x"), (1, "u", "same", "x"), (2, "v", "same", "y"), (2, "v", "other", "y")]
    df = spark.createDataFrame(rows, PAGES + ", original string")
    path = tempfile.mkdtemp()
    warc.write_archives(warc.resolve_revisits(df), path + "/some")
    got = sorted((r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, path + "/some").collect())
    assert got == [(1, "revisit", 2), (1, "revisit", 2), (2, "response", None), (2, "response", None)]
    warc.write_archives(warc.resolve_revisits(df.limit(0)), path + "/none")
    assert warc.read_archives(spark, path + "/none").count() == 0


def test_token_files_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "a b", " lead", "trail ", "two  spaces", "tab\t x", "line\n\n next\n", "it's o'clock 12 34",
             "<|endoftext|> named", "x <|endoftext|>", "ünï cödé 　wide", "a \n b", "déjà-vu, 3rd!\nnext (x)...", "word " * 3000]
    rows = [(1000 - 3 * i, t) for i, t in enumerate(texts)]
    path = tempfile.mkdtemp() + "/ids"
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), path, tokenizer)
    plain, start = Tokenizer.from_file(tokenizer), 0
    ids = {r.doc_id: list(r.ids) for r in token_files.read_tokens(spark, path).collect()}
    index = {r.doc_id: r for r in token_files.token_index(spark, path).collect()}
    for doc_id, text in sorted(rows):
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert ids[doc_id] == want
        r = index[doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(want), zlib.crc32(np.array(want, "<u4").tobytes()))
        start += len(want)
    one = token_files.read_tokens(spark, path, [1000])
    assert [r.doc_id for r in one.collect()] == [1000]
    assert "PushedFilters: [In(doc_id" in one._jdf.queryExecution().toString() or \
        "doc_id" in one._jdf.queryExecution().toString().split("PushedFilters")[1][:60]


def test_known_words_are_only_looked_up():
    from tokenizers import Tokenizer

    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, chance = token_files.WordEncoder(tokenizer), random.Random(5)
    # Made-up texts of random pieces, with white space of every kind between words.
    pieces = ["a", "the", " ", " ", "  ", "\n", "\t", "\u3000", "don't", "\u00c9", "12", "%%%", ".", "<|endoftext|>"]
    texts = ["".join(chance.choices(pieces, k=12)) for _ in range(2000)]
    whole = Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == [w.ids for w in whole]

    # Known words go straight into the result: no list or set of all words is made.
    texts = [" ".join(chance.choices(["one", "two", "three"], k=500)) for _ in range(200)]
    size = sum(map(len, encoder.encode(texts)))
    tracemalloc.start()
    encoder.encode(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2 * size


def brute_targets(sizes, weights, share, most):
    """Share by weight again and again until no source is above its limit."""
    targets, left, free = {}, share * sum(sizes.values()), set(sizes)
    while free:
        total = sum(weights[s] for s in free)
        over = {s for s in free if left * weights[s] / total >= most * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / total for s in free}
        targets |= {s: most * sizes[s] for s in over}
        left -= sum(targets[s] for s in over)
        free -= over
    return targets


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "b", "B", "ä", None]), rng.randrange(1, 90)) for i in range(3000)]
    rows += [(9000, "none", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("source_rank") % 3 + 1).cast("int"))
    plan = mixing.mixing_plan(df, weights, share=1.5, max_repeats=2.0)
    sizes = Counter()
    for _, s, n in rows:
        sizes[s] += n
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = brute_targets(sizes, {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}, 1.5, 2.0)
    got = {r.source: r for r in plan.collect()}
    assert {s: round(r.target, 6) for s, r in got.items()} == {s: round(t, 6) for s, t in want.items()}
    docs = df.withColumn("rate", F.lit("kept")).withColumn("seed", F.lit(1))
    mixed = mixing.mix(docs, plan)
    taken, times = Counter(), Counter()
    for r in mixed.collect():
        assert r.rate == "kept"
        taken[r.source] += r.size
        times[r.doc_id] += 1
    assert max(times.values()) <= 2
    assert all(abs(taken[s] - t) <= 0.02 * t + 90 for s, t in want.items())
    assert mixed.exceptAll(mixing.mix(docs, plan)).count() == 0
    nothing = mixing.mixing_plan(df.limit(0), weights)
    assert nothing.count() == 0 and mixing.mix(docs.limit(0), nothing).count() == 0


def test_shards_are_balanced(spark):
    rng = random.Random(2)
    rows = [(i, "hot copy " * 20 if i % 3 == 0 else None if i % 50 == 1 else "w " * rng.randrange(1, 300), i)
            for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, unit long")
    got = sharding.with_slots(sharding.with_shards(docs, 8)).collect()
    assert sorted(r.doc_id for r in got) == [r[0] for r in rows]
    size, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    assert sorted((r.doc_id, r.unit) for r in got) == sorted((r[0], r[2]) for r in rows)
    for r in got:
        size[r.shard] += len(r.text or "") + 16
        slots[r.shard].append(r.slot)
        groups[r.text].add(r.shard)
    assert set(size) == set(range(8)) and max(size.values()) <= 1.03 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Only the group that outweighs a shard is split.
    assert all(len(s) == 1 for t, s in groups.items() if t != "hot copy " * 20)
    assert sharding.with_shards(docs.limit(0), 8).count() == 0


def test_groups_lighter_than_a_shard_stay_whole(spark):
    # Made-up groups of equal texts that weigh a fifth to nine tenths of a shard.
    rng = random.Random(5)
    rows = [(i, "w " * rng.randrange(1, 300)) for i in range(4000)]
    rows += [(5000 + 1000 * n + i, f"group {n} " * 30) for n in range(4) for i in range(120 + 120 * n)]
    size, groups = Counter(), defaultdict(set)
    for r in sharding.with_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect():
        size[r.shard] += len(r.text) + 16
        groups[r.text].add(r.shard)
    assert all(len(s) == 1 for s in groups.values())
    assert max(size.values()) <= 1.06 * min(size.values())
