"""Linking teachers across schools. All people, schools and names are made up for the test."""

import random
from collections import Counter
from itertools import combinations

from rollbook.operators.linkage import learn_weights
from rollbook.plans.identity import link_teacher_records, teacher_records

SCHEMA = ("school_number int, teacher_id string, key string, title string, since int, until int, "
          "subjects array<string>, id struct<school_number: int, teacher_id: string, key: string>")


def people(seed=5, n=3000, schools=60):
    """Records of ``n`` teachers; every tenth moves to or also works at a second school."""
    rng = random.Random(seed)
    given, family = range(60), range(150)      # popular names come first
    rows, person, used = [], {}, 0
    for who in range(n):
        name = " ".join(f"n{rng.choices(pool, [1 / (i + 5) for i in pool])[0]}" for pool in (given, family))
        title, subjects = rng.choice(["Mr", "Ms", "Mx", "Dr"]), rng.sample([f"S{i}" for i in range(25)], 3)
        start = rng.randrange(4038, 4046)
        places = rng.sample(range(schools), 2 if who % 10 == 0 else 1)
        for place in places:
            used += 1
            until = start + rng.randrange(2, 5)
            taught = subjects if rng.random() < 0.7 else [*subjects[:2], "S30"]
            key = (place, f"T{used}", name)
            rows.append((*key, title if rng.random() < 0.95 else None, start, until, taught, key))
            person[key[:2]] = who
            start = until + 1
    return rows, person


def test_planted_teachers_are_linked_and_namesakes_are_not(spark):
    rows, person = people()
    found = link_teacher_records(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.person_id, []).append((r.school_number, r.teacher_id))
    linked = {frozenset(p) for g in groups.values() for p in combinations(g, 2)}
    records = {}
    for record, who in person.items():
        records.setdefault(who, []).append(record)
    true = {frozenset(r) for r in records.values() if len(r) == 2}
    right = len(linked & true)
    held = Counter(r[2] for r in rows)
    assert sum(n for n in held.values() if n > 2) > len(rows) / 3     # namesakes are common
    assert right / len(linked) >= 0.9
    assert right / len(true) >= 0.8
    assert len(found) == len({(r.school_number, r.teacher_id) for r in found})


def test_tables_without_links_give_no_rows(spark):
    one = (1, "T1", "ann lee", "Ms", 4040, 4041, ["MAT"], (1, "T1", "ann lee"))
    nameless = (2, "T2", None, None, 4040, 4041, None, (2, "T2", None))
    for rows in ([], [one], [nameless, one]):
        assert link_teacher_records(spark.createDataFrame(rows, SCHEMA)).isEmpty()


def test_common_names_need_more_evidence():
    pairs = [(2, ("same",), 90), (2, ("other",), 110)]
    weights = learn_weights(pairs, [(("same",), 100), (("other",), 900)], ["subject"])
    assert weights.factors["subject"]["same"] > 1 > weights.factors["subject"]["other"]
    assert 2 < weights.largest_group(0.5) < 20
    assert learn_weights([], [], ["subject"]).largest_group(0.5) == 1


def test_records_of_a_two_semester_school(spark, golden_docs):
    found = {r.teacher_id: r for r in teacher_records(golden_docs).collect()}
    assert {i: (r.key, r.title, r.until - r.since) for i, r in found.items()} == {
        "T1": ("joe blogs", "Mx", 1), "T2": ("jonathan foobar", "Dr", 1),
        "T3": ("ann lee", "Mx", 0), "T4": ("jonathan fox", "Mx", 0)}
    assert found["T3"].subjects == ["ART"] and found["T4"].subjects is None
    assert {"ENG", "MAT"} <= set(found["T1"].subjects)
