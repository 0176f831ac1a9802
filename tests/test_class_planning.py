"""Timetable lines, successors, bundles and similar schools against plain Python."""

import itertools
import math
import random
from collections import defaultdict

import pytest

from rollbook.operators import colouring
from rollbook.plans import analytics as AN
from rollbook.plans import class_lines as CL
from rollbook.plans import subjects as SB

ROWS = "school_number int, year int, semester int, student_code string, class_code string, stage int, sace_code string"


def made_up_enrolments(seed, schools=4):
    """Made-up enrolment rows, with repeats and missing codes and stages."""
    dice = random.Random(seed)
    rows = []
    for school, semester in itertools.product(range(1, schools + 1), (1, 2)):
        for student in range(dice.randrange(20, 60)):
            for n in dice.sample(range(14), dice.randrange(1, 7)):
                rows.append((school, 2024 + school % 2, semester, f"S{student}", f"C{n}", 1 + n % 2, f"Sub{n // 3}"))
    rows += rows[:30] + [(1, 2025, 1, None, "C1", 1, "Sub0"), (1, 2025, 1, None, "Only", 1, "Sub0"),
                         (2, 2024, 1, "S1", "C2", None, "Sub0"), (9, 2025, 2, "S1", "Alone", 1, "Sub1")]
    return rows


def clash_bits(n, pairs):
    found = [0] * n
    for a, b in pairs:
        found[a] |= 1 << b
        found[b] |= 1 << a
    return found


@pytest.mark.parametrize("n, pairs, groups", [
    (0, [], 0), (3, [], 1), (2, [(0, 1)], 2),
    (5, [(i, (i + 1) % 5) for i in range(5)], 3),                                      # an odd ring
    (6, [(i, (i + 1) % 6) for i in range(6)], 2),                                      # an even ring
    (4, list(itertools.combinations(range(4), 2)), 4),                                 # all clash
    (8, [(i, j + 4) for i in range(4) for j in range(4) if i != j], 2),                # two sides, no partner
    (11, [(0, 1), (1, 2), (2, 3), (3, 4), (4, 0)] + [(i + 5, (i + 1) % 5) for i in range(5)]
     + [(i + 5, (i + 4) % 5) for i in range(5)] + [(10, i + 5) for i in range(5)], 4),  # no triangle, yet four
])
def test_known_graphs_get_their_least_colours(n, pairs, groups):
    clashes = clash_bits(n, pairs)
    found = colouring.colour(clashes)
    assert all(found[a] != found[b] for a, b in pairs)
    assert set(found) == set(range(groups))


def test_better_than_the_first_order():
    # Interleaved, the two-sided graph takes the first order to four groups.
    pairs = [(2 * i, 2 * j + 1) for i in range(4) for j in range(4) if i != j]
    clashes = clash_bits(8, pairs)
    assert len(colouring.first_fit(list(range(8)), clashes)) == 4
    assert len(set(colouring.colour(clashes))) == 2


def test_lines_keep_their_laws(spark):
    rows = made_up_enrolments(1)
    got = CL.class_lines(spark.createDataFrame(rows, ROWS)).collect()
    students, lines = defaultdict(set), defaultdict(dict)
    for school, year, semester, student, code, *_ in rows:
        if student:
            students[school, year, semester, code].add(student)
    assert {tuple(r)[:4] for r in got} == set(students) and len(got) == len(students)
    for r in got:
        mine = [k for k in students if k[:3] == tuple(r)[:3] and k[3] != r.school_class_code]
        clashes = [k[3] for k in mine if students[k] & students[tuple(r)[:4]]]
        assert (r.n_students, r.n_clashes) == (len(students[tuple(r)[:4]]), len(clashes))
        lines[tuple(r)[:3]][r.school_class_code] = (r.line, -r.n_clashes, clashes)
    for classes in lines.values():
        assert all(classes[a][0] != classes[b][0] for a in classes for b in classes[a][2])
        plain = {}
        for code in sorted(classes, key=lambda c: (classes[c][1], c)):
            used = {plain[o] for o in classes[code][2] if o in plain}
            plain[code] = min(set(range(1, len(classes) + 1)) - used)
        assert {line for line, *_ in classes.values()} == set(range(1, max(c[0] for c in classes.values()) + 1))
        assert max(c[0] for c in classes.values()) <= max(plain.values())
    again = CL.class_lines(spark.createDataFrame(rows[::-1], ROWS).repartition(7)).collect()
    assert sorted(again) == sorted(got)


def test_successors_match_a_greedy_loop(spark):
    rows = made_up_enrolments(2)
    students = defaultdict(set)
    for school, year, semester, student, code, stage, subject in rows:
        if student and stage:
            students[(school, year, stage, subject), semester, code].add(student)
    pairs = sorted((-len(a & b), s1[2], s2[2], s1[0]) for s1, a in students.items() for s2, b in students.items()
                   if s1[0] == s2[0] and s1[1] == 1 and s2[1] == 2 and a & b)
    used, want = set(), []
    for less, one, two, subject in pairs:
        if not {(subject, 1, one), (subject, 2, two)} & used:
            used |= {(subject, 1, one), (subject, 2, two)}
            want.append((*subject, one, two, -less))
    got = AN.class_successors(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted(map(tuple, got)) == sorted(want) and want


@pytest.mark.parametrize("percent", [2, 15])
def test_bundles_match_all_subsets(spark, percent):
    rows = made_up_enrolments(3)
    taken, want = defaultdict(set), {}
    for school, year, _, student, _, stage, subject in rows:
        if student and stage in (1, 2):
            taken[(year, stage), school, student].add(subject)
    for group in {k[0] for k in taken}:
        baskets = [s for k, s in taken.items() if k[0] == group]
        for size in range(1, 6):
            for some in itertools.combinations(sorted(set().union(*baskets)), size):
                n = sum(set(some) <= b for b in baskets)
                if n and 100 * n >= percent * len(baskets):
                    want[*group, some] = n / len(baskets), n
    got = {(r.year, r.stage, tuple(r.subjects.split("+"))): r
           for r in SB.subject_bundles(spark.createDataFrame(rows, ROWS), percent).collect()}
    assert set(got) == {k for k in want if len(k[2]) > 1}
    for (year, stage, some), r in got.items():
        share, n = want[year, stage, some]
        single = math.prod(want[year, stage, (s,)][0] for s in some)
        assert (r.n_subjects, r.n_students) == (len(some), n)
        assert math.isclose(r.share, share) and math.isclose(r.lift, share / single)


@pytest.mark.parametrize("block", [2000, 3])
def test_similar_schools_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(SB, "BLOCK", block)
    rows = [(school, 2025, *rest) for school, _, *rest in made_up_enrolments(4, schools=8)] + [
        (99, 2024, 1, "S1", "C1", 1, "Sub1")]
    mixes = defaultdict(lambda: defaultdict(set))
    for school, year, _, student, _, stage, subject in rows:
        if year == 2025 and student and stage:
            mixes[school][stage, subject].add(student)

    def cosine(a, b):
        size = {s: {k: len(v) for k, v in mixes[s].items()} for s in (a, b)}
        dot = sum(n * size[b].get(k, 0) for k, n in size[a].items())
        return dot / math.prod(math.sqrt(sum(n * n for n in s.values())) for s in size.values()) if a != b else \
            dot / sum(n * n for n in size[a].values())

    got = SB.similar_schools(spark.createDataFrame(rows, ROWS)).collect()
    for school in mixes:
        want = sorted((-round(cosine(school, o), 9), o) for o in mixes if o != school)[:5]
        mine = sorted((r for r in got if r.school_number == school), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert [(-round(r.similarity, 9), r.similar_school) for r in mine] == want
    assert {r.school_number for r in got} == set(mixes)
