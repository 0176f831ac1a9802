"""Reading document files from a folder of schools."""

import json
import os
import tempfile

import pytest

from rollbook.plans import enrolments as E
from rollbook.sources import tfx_files
from tests import golden


def school_folder(files):
    root = tempfile.mkdtemp(prefix="tfx-")
    for school, name, text in files:
        folder = os.path.join(root, f"school_number={school}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(text)
    return root


def test_files_give_the_golden_enrolments(spark):
    root = school_folder([
        (245, "TTD_2025_S1.tfx", "\ufeff" + json.dumps(golden.SEMESTER_1, indent=2)),
        (245, "TTD_2025_S2.tfx", json.dumps(golden.SEMESTER_2)),
        # Names the export does not pick; the copy is not even valid JSON.
        (245, "TTD_2025_S1 - Copy.tfx", "{not json"),
        (245, "TTD_2025_S3.tfx", json.dumps(golden.SEMESTER_2)),
    ])
    docs = tfx_files.read_timetable_files(spark, root)
    keys = sorted((r.school_number, r.year, r.semester, r.doc_id) for r in docs.collect())
    assert keys == [(245, 2025, 1, 24520251), (245, 2025, 2, 24520252)]
    rows = sorted([["" if v is None else str(v) for v in r]
                   for r in E.enrolment_export(docs).collect()])
    assert rows == sorted(golden.csv_rows(golden.ENROLMENTS))


def test_truncated_file_fails_the_read(spark):
    root = school_folder([(245, "TTD_2025_S1.tfx", json.dumps(golden.SEMESTER_1)[:100])])
    with pytest.raises(Exception):
        tfx_files.read_timetable_files(spark, root).collect()
