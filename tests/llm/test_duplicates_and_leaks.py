"""Near duplicates and benchmark leaks against brute-force versions."""

import itertools
import random

import xxhash

from rollbook.llm import decontamination, simhash

SCHEMA = "doc_id long, text string, fp string"


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def brute_components(prints, radius):
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            near = ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= radius
            low = min(label[a], label[b])
            if near and (label[a], label[b]) != (low, low):
                label[a] = label[b] = low
                changed = True
    return label


def texts():
    # Made-up texts: three originals, near copies of them, and odd rows.
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [None, "", " \t\n", "One", "one", "one two", "Ünï cödé Text mit ß"]
    for _ in range(3):
        base = rng.choices(words, k=300)
        for _ in range(12):
            copy = list(base)
            copy[rng.randrange(300)] = rng.choice(words)
            rows.append(" ".join(copy))
    return [(100 - i, t, "x") for i, t in enumerate(rows)]


def test_groups_match_brute_force(spark):
    rows = texts()
    prints = {i: brute_fingerprint(t) for i, t, _ in rows}
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.fp for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == brute_components(prints, 2)


def test_every_pair_of_bits_is_free_in_some_table():
    for level in range(simhash.LEVELS):
        masks = simhash.covering_masks(2, level)
        for a, b in itertools.combinations(range(64), 2):
            assert any(not m >> a & 1 and not m >> b & 1 for m in masks)


def test_crowded_buckets_lose_no_pair(spark):
    rng = random.Random(5)
    center = rng.getrandbits(63)
    found = {center} | {center ^ (1 << rng.randrange(30)) ^ (1 << rng.randrange(30))
                        ^ (1 << rng.randrange(30)) for _ in range(250)}
    df = spark.createDataFrame([(f,) for f in found], "fp long")
    got = [(r.a, r.b) for r in simhash.near_pairs(df).collect()]
    want = {(a, b) for a, b in itertools.combinations(sorted(found), 2) if (a ^ b).bit_count() <= 2}
    assert len(got) == len(set(got)) and set(got) == want


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d", "p"), (1, "A b c d", "q"), (2, "other words here now", None)],
                                 SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2] and set(kept.columns) == set(docs.columns)
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def brute_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_short_items_are_found_inside_longer_texts(spark):
    docs = [(1, "so the Blue whale sings at night", ""), (2, "a whale is blue and large", ""), (3, "blue whale", "")]
    got = decontamination.find_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(
        [(7, "blue whale"), (8, "night")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 7), (3, 7), (1, 8)}


def test_leaks_match_brute_force(spark):
    rng = random.Random(8)
    words = [f"v{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=k))) for i, k in enumerate([3, 6, 12, 30, 60, 400])]
    docs = [(0, None, ""), (1, "", ""), (2, "nothing of note", "")]
    for i, text in items:
        filler = rng.choices(words, k=5000)
        part = text.split()[: max(1, int(rng.choice([0.5, 0.85, 0.95]) * len(text.split())))]
        docs.append((10 + i, " ".join([*filler, text.upper(), *filler]), "whole"))
        docs.append((20 + i, " ".join([*filler, *part]), "part"))
    docs.append((3, items[0][1], "short"))
    items += [(90, None), (91, " ")]
    got = decontamination.find_leaks(spark.createDataFrame(docs, SCHEMA),
                                     spark.createDataFrame(items, "item_id long, text string"))
    want = {}
    for (d, body, _), (i, text) in itertools.product(docs, items):
        wanted = brute_shingles(text)
        have, k = brute_shingles(body), len((text or "").split())
        if k < 5:
            w = (body or "").lower().split()
            have |= {tuple(w[i:i + k]) for i in range(len(w) - k + 1)}
        if wanted and (share := len(wanted & have) / len(wanted)) >= 0.8:
            want[d, i] = round(share, 9)
    assert {(r.doc_id, r.item_id): round(r.containment, 9) for r in got.collect()} == want
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_leaking(spark.createDataFrame(docs, SCHEMA), empty).count() == len(docs)


def test_ordinary_phrases_drop_no_documents(spark):
    # A made-up benchmark with one real question and two phrases.
    question = "which of the two trains arrives first if both leave at noon"
    items = spark.createDataFrame([(1, "the"), (2, "of the two"), (3, question)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "the cat", "a"), (2, f"so: {question} ?", "b"), (3, "one of the two", "c")], SCHEMA)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {
        (1, 1), (2, 1), (2, 2), (2, 3), (3, 1), (3, 2)}
    assert sorted(r.doc_id for r in decontamination.drop_leaking(docs, items).collect()) == [1, 3]
    assert decontamination.drop_leaking(docs, items, least_words=1).count() == 0
