"""Upload history on a made-up archive of one school semester."""

import copy

from rollbook.plans import revisions as RV
from rollbook.sources import archive as A
from tests import golden

S1 = golden.SEMESTER_1
S1_REORDERED = copy.deepcopy(S1)
S1_REORDERED["Students"] = [S1["Students"][1], S1["Students"][0], *S1["Students"][2:]]
S1_DROPPED = copy.deepcopy(S1)
S1_DROPPED["Students"] = S1["Students"][1:]


def uploads(spark):
    # Made-up upload history: a copy, a revision, a re-upload of the first
    # content, a file name the export ignores, and a late correction.
    return golden.archive(spark, [
        (10, "school_number=245/TTD_2025_S1.tfx", "2025-02-01T00:00:00Z", S1),
        (11, "school_number=245/TTD_2025_S1.tfx", "2025-02-02T00:00:00Z", S1),
        (12, "school_number=245/TTD_2025_S1.tfx", "2025-03-01T00:00:00Z", S1_REORDERED),
        (13, "school_number=245/TTD_2025_S1 - Copy.tfx", "2025-03-02T00:00:00Z", S1_DROPPED),
        (14, "school_number=245/TTD_2025_S1.tfx", "2025-07-03T12:00:00Z", S1_DROPPED),
        (15, "school_number=245/TTD_2025_S1.tfx", "2025-07-02T00:00:00Z", S1),
    ])


def test_current_document(spark):
    cur = A.current_documents(uploads(spark)).collect()
    assert [(r.doc_id, r.n_uploads) for r in cur] == [(14, 5)]


def test_duplicate_uploads(spark):
    got = {(r.doc_id, r.first_doc_id) for r in RV.duplicate_uploads(uploads(spark)).collect()}
    assert got == {(11, 10), (15, 10)}


def test_revision_changes(spark):
    got = {r.doc_id: (r.previous_doc_id, r.added, r.removed, r.identical)
           for r in RV.revision_changes(uploads(spark)).collect()}
    # P1 takes 11ENGB and 12MATA; P2 takes 11ENGA and 12MATB (mainstream).
    assert got == {11: (10, 0, 0, True), 12: (11, 0, 0, False), 15: (12, 0, 0, False),
                   14: (15, 0, 2, False)}


def test_late_corrections(spark):
    got = {r.doc_id: (r.days_late, r.current) for r in RV.late_corrections(uploads(spark)).collect()}
    assert got == {14: (2, True), 15: (1, False)}


def test_class_numbers_change_with_student_order(spark):
    got = {(r.doc_id, r.school_class_code, r.previous_number, r.new_number)
           for r in RV.class_number_changes_after_revision(uploads(spark)).collect()}
    assert got == {(12, "11ENGA", 2, 1), (12, "11ENGB", 1, 2), (12, "12MATA", 1, 2),
                   (12, "12MATB", 2, 1), (15, "11ENGA", 1, 2), (15, "11ENGB", 2, 1),
                   (15, "12MATA", 2, 1), (15, "12MATB", 1, 2),
                   (14, "11ENGA", 2, 1), (14, "12MATB", 2, 1)}
