"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a self-contained query over the parquet tables registered as
views under their own names (``timetable_docs`` ...). They restate the rules
independently of the Spark code, joining two tables at a time with a distinct
between steps, and the tests compare each job with its statement.
"""

from __future__ import annotations

# Shared definitions: eligible uploads, current documents and the flattened
# arrays of the current documents, with 0-based array positions.
_DOCS = r"""
WITH tagged AS (
  SELECT doc_id, uploaded_at,
         TRY_CAST(NULLIF(regexp_extract(source_path, 'school_number=([0-9]+)', 1), '') AS INTEGER)
           AS school_number,
         regexp_extract(source_path, '[^/]*$') AS file_name
  FROM timetable_docs
), eligible AS (
  SELECT doc_id, uploaded_at, school_number,
         CAST(substr(file_name, 5, 4) AS INTEGER) AS year,
         CAST(substr(file_name, 11, 1) AS INTEGER) AS semester
  FROM tagged
  WHERE regexp_full_match(file_name, 'TTD_[0-9]{4}_S[12]\.tfx')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY school_number, year, semester
                               ORDER BY uploaded_at DESC, doc_id DESC) AS rn,
            count(*) OVER (PARTITION BY school_number, year, semester) AS n_uploads
  FROM eligible
), cur AS (
  SELECT school_number, year, semester, doc_id, uploaded_at, n_uploads FROM ranked WHERE rn = 1
), docs AS (
  SELECT c.school_number, c.year, c.semester, c.doc_id,
         t.Teachers, t.ClassNames, t.Timetable, t.Students
  FROM cur c JOIN timetable_docs t ON t.doc_id = c.doc_id
), teachers AS (
  SELECT d.school_number, d.year, d.semester, d.doc_id, i - 1 AS pos,
         d.Teachers[i].TeacherID AS teacher_id, d.Teachers[i].Code AS code,
         d.Teachers[i].FirstName AS first_name, d.Teachers[i].LastName AS last_name,
         d.Teachers[i].Salutation AS salutation
  FROM docs d, range(1, coalesce(len(d.Teachers), 0) + 1) r(i)
), classes AS (
  SELECT d.school_number, d.year, d.semester, d.doc_id, i - 1 AS pos,
         d.ClassNames[i].ClassNameID AS class_name_id, d.ClassNames[i].Code AS class_code,
         d.ClassNames[i].SubjectCode AS subject_code,
         d.ClassNames[i].BOSClassCode1 AS bos_class_code
  FROM docs d, range(1, coalesce(len(d.ClassNames), 0) + 1) r(i)
), timetable AS (
  SELECT d.school_number, d.year, d.semester, d.doc_id, i - 1 AS pos,
         d.Timetable[i].ClassNameID AS class_name_id, d.Timetable[i].TeacherID AS teacher_id
  FROM docs d, range(1, coalesce(len(d.Timetable), 0) + 1) r(i)
), students AS (
  SELECT d.school_number, d.year, d.semester, d.doc_id, i - 1 AS pos,
         d.Students[i].Code AS student_code, d.Students[i].BOSCode AS bos_code,
         d.Students[i].StudentLessons AS lessons
  FROM docs d, range(1, coalesce(len(d.Students), 0) + 1) r(i)
), lessons AS (
  SELECT s.school_number, s.year, s.semester, s.doc_id, s.pos AS student_pos,
         s.student_code, s.bos_code, j - 1 AS lesson_pos, s.lessons[j].ClassCode AS class_code
  FROM students s, range(1, coalesce(len(s.lessons), 0) + 1) r(j)
)
"""

# Mainstream enrolment rows with their class numbers.
_ENROLMENTS = _DOCS + r"""
, ms_classes AS (
  SELECT doc_id, pos AS class_pos, class_name_id, class_code, bos_class_code FROM classes
  WHERE bos_class_code IS NOT NULL AND NOT contains(bos_class_code, 'SWD')
    AND class_code IS NOT NULL
), tt AS (
  SELECT DISTINCT doc_id, class_name_id, teacher_id FROM timetable
), tch AS (
  SELECT DISTINCT doc_id, teacher_id, code FROM teachers
), class_tt AS (
  SELECT DISTINCT c.*, tt.teacher_id FROM ms_classes c
  JOIN tt ON tt.doc_id = c.doc_id AND tt.class_name_id = c.class_name_id
), class_teacher AS (
  SELECT DISTINCT c.*, tch.code AS teacher_code FROM class_tt c
  JOIN tch ON tch.doc_id = c.doc_id AND tch.teacher_id = c.teacher_id
), joined AS (
  SELECT l.school_number, l.year, l.semester, l.doc_id, l.student_code, l.bos_code,
         l.student_pos, l.lesson_pos, c.class_pos, c.class_code, c.class_name_id,
         c.bos_class_code, c.teacher_id, c.teacher_code
  FROM lessons l JOIN class_teacher c ON c.doc_id = l.doc_id AND c.class_code = l.class_code
), erows AS (
  SELECT school_number, year, semester, doc_id, student_code, bos_code, class_code,
         class_name_id, bos_class_code,
         min([student_pos, lesson_pos, class_pos]) AS ord,
         CASE WHEN regexp_full_match(substr(bos_class_code, 1, 1), '[0-9]')
              THEN CAST(substr(bos_class_code, 1, 1) AS INTEGER) END AS stage,
         substr(bos_class_code, 2, 3) AS sace_code,
         substr(bos_class_code, 5, 2) AS credits
  FROM joined
  GROUP BY school_number, year, semester, doc_id, student_code, bos_code, class_code,
           class_name_id, bos_class_code, teacher_id, teacher_code
), codes AS (
  SELECT doc_id, stage, sace_code, credits, class_code, min(ord) AS first_ord
  FROM erows GROUP BY doc_id, stage, sace_code, credits, class_code
), numbered AS (
  SELECT *, CASE WHEN stage IS NULL THEN 0 ELSE
           dense_rank() OVER (PARTITION BY doc_id, stage, sace_code, credits
                              ORDER BY first_ord) END AS class_number
  FROM codes
), enrolments AS (
  SELECT e.*, n.class_number FROM erows e JOIN numbered n
    ON n.doc_id = e.doc_id AND n.class_code = e.class_code AND n.sace_code = e.sace_code
   AND n.credits = e.credits AND n.stage IS NOT DISTINCT FROM e.stage
)
"""

CURRENT_DOCUMENTS_SQL = _DOCS + """
SELECT school_number, year, semester, doc_id, uploaded_at, n_uploads FROM cur
"""

FLATTEN_TEACHERS_SQL = _DOCS + """
SELECT school_number, year, semester, pos, teacher_id, code, first_name, last_name, salutation
FROM teachers
"""

FLATTEN_CLASS_NAMES_SQL = _DOCS + """
SELECT school_number, year, semester, pos, class_name_id, class_code, subject_code,
       bos_class_code
FROM classes
"""

FLATTEN_TIMETABLE_SQL = _DOCS + """
SELECT school_number, year, semester, pos, class_name_id, teacher_id FROM timetable
"""

FLATTEN_STUDENTS_SQL = _DOCS + """
SELECT school_number, year, semester, pos, student_code, bos_code,
       CAST(coalesce(len(lessons), 0) AS INTEGER) AS n_lessons
FROM students
"""

EXPLODE_STUDENT_LESSONS_SQL = _DOCS + """
SELECT s.school_number, s.year, s.semester, s.pos AS student_pos, s.student_code, s.bos_code,
       l.lesson_pos, l.class_code
FROM students s
LEFT JOIN lessons l ON l.doc_id = s.doc_id AND l.student_pos = s.pos
"""

UNRESOLVED_LESSON_CODES_SQL = _DOCS + """
SELECT l.school_number, l.year, l.semester, l.class_code, count(*) AS n_lessons,
       count(DISTINCT l.student_pos) AS n_students
FROM lessons l
WHERE l.class_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM classes c WHERE c.doc_id = l.doc_id
                  AND c.class_code = l.class_code)
GROUP BY l.school_number, l.year, l.semester, l.class_code
"""

ENROLMENT_EXPORT_SQL = _ENROLMENTS + """
SELECT school_number, coalesce(bos_code, '') AS registration_number, student_code, year,
       semester, stage, sace_code, credits, '' AS enrolment_number,
       CASE WHEN contains(class_code, 'SWD') THEN 'D' WHEN semester = 1 THEN 'J'
            WHEN semester = 2 THEN 'D' ELSE 'CHECK!' END AS results_due,
       '' AS program_variant, school_number AS teaching_school_number,
       school_number AS assessment_school_number, CAST(class_number AS INTEGER) AS class_number,
       'E' AS enrolment_status, 'N' AS repeat_indicator, class_code AS school_class_code,
       '' AS stage1_grade, '' AS partial_credits, student_code AS ed_id
FROM enrolments
"""

CLASS_EXPORT_SQL = _ENROLMENTS + r"""
, roster AS (
  SELECT school_number, year, teacher_id, code, first_name, last_name, salutation,
         min([semester, pos]) AS first_seen
  FROM teachers
  GROUP BY school_number, year, teacher_id, code, first_name, last_name, salutation
), roster_tt AS (
  SELECT r.*, t.semester, t.pos AS timetable_pos, t.class_name_id
  FROM roster r JOIN timetable t
    ON t.school_number = r.school_number AND t.year = r.year AND t.teacher_id = r.teacher_id
), roster_class AS (
  SELECT r.*, c.pos AS class_pos, c.class_code, c.bos_class_code, c.subject_code
  FROM roster_tt r JOIN classes c
    ON c.school_number = r.school_number AND c.year = r.year AND c.semester = r.semester
   AND c.class_name_id = r.class_name_id
), first_pair AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY school_number, year, semester, teacher_id, class_name_id
      ORDER BY first_seen, timetable_pos, class_pos) AS rn
    FROM roster_class) WHERE rn = 1
), sem_rows AS (
  SELECT school_number, year, semester, first_seen, timetable_pos, class_pos,
         substr(bos_class_code, 1, 1) AS stage, substr(bos_class_code, 2, 3) AS sace_code,
         substr(bos_class_code, 5, 2) AS credits,
         CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL AND length(last_name) > 0
              THEN substr(first_name, 1, 7) || substr(last_name, 1, 1) END AS teacher_code,
         class_code AS school_class_code
  FROM first_pair
  WHERE bos_class_code IS NOT NULL AND subject_code IS NOT NULL
    AND NOT contains(bos_class_code, 'SWD')
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY school_number, year, teacher_code, school_class_code
      ORDER BY semester, first_seen, timetable_pos, class_pos) AS rn
    FROM sem_rows) WHERE rn = 1
), pairs AS (
  SELECT DISTINCT school_number, year, class_code AS school_class_code, class_number
  FROM enrolments
)
SELECT k.school_number, k.year, k.stage, k.sace_code, k.credits,
       CAST(p.class_number AS INTEGER) AS class_number, '' AS program_variant, k.semester,
       k.teacher_code, k.school_class_code,
       CASE WHEN k.semester = 1 AND k.credits <> '20'
                 AND (k.stage = '1' OR k.sace_code IN ('RPA', 'RPM', 'AIF', 'AIM'))
            THEN 'J' ELSE 'D' END AS results_due
FROM kept k LEFT JOIN pairs p
  ON p.school_number = k.school_number AND p.year = k.year
 AND p.school_class_code = k.school_class_code
"""

TEACHER_EXPORT_SQL = CLASS_EXPORT_SQL.replace(
    "\nSELECT k.school_number, k.year, k.stage", "\n, class_rows AS (\nSELECT k.school_number, k.year, k.stage", 1) + r"""
), roster_codes AS (
  SELECT *, CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL AND length(last_name) > 0
                 THEN substr(first_name, 1, 7) || substr(last_name, 1, 1) END AS teacher_code
  FROM roster
)
SELECT DISTINCT r.school_number, r.year, r.teacher_code, r.last_name AS family_name,
       substr(r.first_name, 1, 1) AS initials, r.salutation AS title, 'T' AS type,
       '' AS teachers_registration_number, '' AS email_address, r.first_name AS given_names,
       '' AS date_of_birth, '' AS gender
FROM roster_codes r
WHERE EXISTS (SELECT 1 FROM class_rows c WHERE c.school_number = r.school_number
              AND c.year = r.year AND c.teacher_code = r.teacher_code)
"""


TAG_SEMESTER_FILES_SQL = r"""
WITH t AS (
  SELECT doc_id,
         TRY_CAST(NULLIF(regexp_extract(source_path, 'school_number=([0-9]+)', 1), '') AS INTEGER)
           AS school_number,
         regexp_extract(source_path, '[^/]*$') AS file_name
  FROM timetable_docs
)
SELECT doc_id, school_number, file_name,
       CASE WHEN m THEN CAST(substr(file_name, 5, 4) AS INTEGER) END AS year,
       CASE WHEN m THEN CAST(substr(file_name, 11, 1) AS INTEGER) END AS semester,
       m AS matched
FROM (SELECT *, regexp_full_match(file_name, 'TTD_[0-9]{4}_S[12]\.tfx') AS m FROM t)
"""

_ROSTER = r"""
, roster AS (
  SELECT school_number, year, teacher_id, code, first_name, last_name, salutation,
         min([semester, pos]) AS first_seen
  FROM teachers
  GROUP BY school_number, year, teacher_id, code, first_name, last_name, salutation
)
"""

TEACHER_ROSTER_SQL = _DOCS + _ROSTER + """
SELECT school_number, year, first_seen[1] AS roster_semester, first_seen[2] AS roster_pos,
       teacher_id, code, first_name, last_name, salutation
FROM roster
"""

DERIVE_TEACHER_CODE_SQL = _DOCS + _ROSTER + """
SELECT school_number, year, first_seen[1] AS roster_semester, first_seen[2] AS roster_pos,
       teacher_id,
       CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL AND length(last_name) > 0
            THEN substr(first_name, 1, 7) || substr(last_name, 1, 1) END AS teacher_code,
       substr(first_name, 1, 1) AS initials
FROM roster
"""

_LEFT_PAIRS = _ROSTER + r"""
, sems AS (SELECT DISTINCT school_number, year, semester FROM docs)
, left_pairs AS (
  SELECT r.school_number, r.year, s.semester, r.first_seen[1] AS roster_semester,
         r.first_seen[2] AS roster_pos, r.teacher_id, t.pos AS timetable_pos, t.class_name_id
  FROM roster r JOIN sems s ON s.school_number = r.school_number AND s.year = r.year
  LEFT JOIN timetable t ON t.school_number = r.school_number AND t.year = r.year
   AND t.semester = s.semester AND t.teacher_id = r.teacher_id
)
"""

LEFT_JOIN_TEACHERS_TIMETABLE_SQL = _DOCS + _LEFT_PAIRS + """
SELECT * FROM left_pairs
"""

FIRST_PER_TEACHER_CLASS_SQL = _DOCS + _LEFT_PAIRS + """
, with_class AS (
  SELECT p.*, c.pos AS class_pos, c.class_code, c.bos_class_code, c.subject_code
  FROM left_pairs p LEFT JOIN classes c ON c.school_number = p.school_number
   AND c.year = p.year AND c.semester = p.semester AND c.class_name_id = p.class_name_id
)
SELECT school_number, year, semester, teacher_id, class_name_id, roster_semester, roster_pos,
       class_code, bos_class_code, subject_code
FROM (SELECT *, row_number() OVER (
        PARTITION BY school_number, year, semester, teacher_id, class_name_id
        ORDER BY roster_semester, roster_pos, timetable_pos NULLS FIRST, class_pos NULLS FIRST) AS rn
      FROM with_class)
WHERE rn = 1
"""

UNSCHEDULED_CLASSES_SQL = _DOCS + """
SELECT c.school_number, c.year, c.semester, c.pos, c.class_code, c.bos_class_code,
       (SELECT count(*) FROM lessons l WHERE l.doc_id = c.doc_id AND l.class_code = c.class_code)
         AS n_lessons
FROM classes c
WHERE c.bos_class_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM timetable t WHERE t.doc_id = c.doc_id
                  AND t.class_name_id = c.class_name_id)
"""

UNKNOWN_TIMETABLE_TEACHERS_SQL = _DOCS + """
SELECT t.school_number, t.year, t.semester, t.teacher_id, count(*) AS n_entries,
       count(DISTINCT t.class_name_id) AS n_classes
FROM timetable t
WHERE t.teacher_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM teachers s WHERE s.doc_id = t.doc_id AND s.teacher_id = t.teacher_id)
GROUP BY t.school_number, t.year, t.semester, t.teacher_id
"""

COERCE_STAGE_SQL = _DOCS + """
SELECT school_number, year, semester, bos_class_code, count(*) AS n_classes
FROM classes
WHERE bos_class_code IS NOT NULL AND NOT regexp_matches(bos_class_code, '^[0-9]')
GROUP BY school_number, year, semester, bos_class_code
"""

_MS_NUMBERS = _ENROLMENTS + """
SELECT DISTINCT school_number, year, semester, 'ms' AS cohort, stage, sace_code, credits,
       class_code AS school_class_code, CAST(class_number AS INTEGER) AS class_number
FROM enrolments
"""

_SWD_NUMBERS = _MS_NUMBERS.replace("NOT contains(bos_class_code, 'SWD')", "contains(bos_class_code, 'SWD')") \
    .replace("'ms' AS cohort", "'swd' AS cohort")

NUMBER_CLASSES_SQL = f"SELECT * FROM ({_MS_NUMBERS}) UNION ALL SELECT * FROM ({_SWD_NUMBERS})"

FLAG_SHARED_CLASS_CODES_SQL = CLASS_EXPORT_SQL.replace(
    "\nSELECT k.school_number, k.year, k.stage", "\n, class_rows AS (\nSELECT k.school_number, k.year, k.stage", 1) + r"""
)
SELECT school_number, year, stage, sace_code, credits, class_number, semester, teacher_code,
       school_class_code, results_due, n_rows
FROM (SELECT *, count(*) OVER (PARTITION BY school_number, year, school_class_code) AS n_rows
      FROM class_rows)
WHERE n_rows > 1
"""

CLASS_SIZES_SQL = ENROLMENT_EXPORT_SQL.replace(
    "\nSELECT school_number, coalesce(bos_code", "\n, export AS (\nSELECT school_number, coalesce(bos_code", 1) + r"""
)
SELECT school_number, year, semester, school_class_code,
       arg_min_null(stage, sace_code || chr(1) || coalesce(CAST(stage AS VARCHAR), '') || chr(1)
              || credits) AS stage,
       min(sace_code) AS sace_code,
       arg_min_null(credits, sace_code || chr(1) || coalesce(CAST(stage AS VARCHAR), '') || chr(1)
              || credits) AS credits,
       count(DISTINCT student_code) AS n_students, count(*) AS n_rows
FROM export
GROUP BY school_number, year, semester, school_class_code
"""

DOCUMENT_QUALITY_SUMMARY_SQL = _DOCS + r"""
SELECT d.school_number, d.year, d.semester,
       CAST(len(d.Teachers) AS INTEGER) AS n_teachers, CAST(len(d.ClassNames) AS INTEGER) AS n_classes,
       CAST(len(d.Timetable) AS INTEGER) AS n_timetable, CAST(len(d.Students) AS INTEGER) AS n_students,
       CAST((d.Teachers IS NULL)::INT + (d.ClassNames IS NULL)::INT + (d.Timetable IS NULL)::INT
            + (d.Students IS NULL)::INT AS INTEGER) AS missing_arrays,
       (SELECT count(*) FROM teachers t WHERE t.doc_id = d.doc_id AND (t.first_name IS NULL
          OR t.last_name IS NULL OR t.last_name = '')) AS null_names,
       (SELECT count(*) FROM students s WHERE s.doc_id = d.doc_id AND s.bos_code IS NULL)
         AS students_no_bos,
       (SELECT count(*) FROM lessons l WHERE l.doc_id = d.doc_id AND l.class_code IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM classes c WHERE c.doc_id = l.doc_id
                          AND c.class_code = l.class_code)) AS unresolved_lessons,
       (SELECT count(*) FROM timetable t WHERE t.doc_id = d.doc_id AND NOT EXISTS (
          SELECT 1 FROM teachers s WHERE s.doc_id = t.doc_id AND s.teacher_id = t.teacher_id))
         AS orphan_entries,
       (SELECT count(*) FROM classes c WHERE c.doc_id = d.doc_id AND length(c.class_code) > 10)
         AS overlong_codes
FROM docs d
"""


RUN_SETTINGS_CURRENT_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY school_number, year
    ORDER BY updated_at DESC, timetable_folder DESC NULLS LAST, semester1_file DESC NULLS LAST,
             semester2_file DESC NULLS LAST, cohort DESC NULLS LAST, encoding DESC NULLS LAST) AS rn
  FROM school_runs
), picked AS (
  SELECT school_number, year, coalesce(lower(trim(cohort)), 'ms') AS cohort,
         semester1_file, semester2_file
  FROM ranked WHERE rn = 1
)
SELECT school_number, year, cohort, semester1_file, semester2_file,
       coalesce(cohort IN ('ms', 'swd', 'both')
                AND semester1_file = 'TTD_' || CAST(year AS VARCHAR) || '_S1.tfx'
                AND (semester2_file IS NULL
                     OR semester2_file = 'TTD_' || CAST(year AS VARCHAR) || '_S2.tfx'), false)
         AS valid
FROM picked
"""

LATE_CORRECTIONS_SQL = _DOCS + r"""
, ends AS (
  SELECT e.*, CASE WHEN semester = 1 THEN make_timestamptz(year, 7, 1, 0, 0, 0, 'UTC')
                   ELSE make_timestamptz(year + 1, 1, 1, 0, 0, 0, 'UTC') END AS semester_end
  FROM eligible e
)
SELECT e.doc_id, e.school_number, e.year, e.semester, e.uploaded_at,
       CAST(floor((epoch(e.uploaded_at) - epoch(e.semester_end)) / 86400) AS INTEGER) AS days_late,
       c.doc_id IS NOT NULL AS current
FROM ends e LEFT JOIN cur c ON c.doc_id = e.doc_id
WHERE e.uploaded_at >= e.semester_end
"""

OPTIONAL_REGISTRATION_NUMBER_SQL = _DOCS + """
SELECT school_number, year, semester, CAST(len(Students) AS BIGINT) AS n_students
FROM docs
WHERE len(Students) > 0
  AND len(list_filter(Students, lambda s: s.BOSCode IS NOT NULL)) = 0
"""

SHARED_REGISTRATION_NUMBERS_SQL = _DOCS + r"""
, regs AS (
  SELECT DISTINCT year, school_number, student_code,
         regexp_replace(bos_code, '^\s+|\s+$', '', 'g') AS registration_number
  FROM students WHERE student_code IS NOT NULL
)
SELECT year, registration_number, count(*) AS n_students,
       count(DISTINCT school_number) AS n_schools
FROM regs
WHERE registration_number <> ''
GROUP BY year, registration_number
HAVING count(*) >= 2
"""

TEACHER_CODE_COLLISIONS_SQL = _DOCS + _ROSTER + """
, coded AS (
  SELECT school_number, year, teacher_id,
         CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL AND length(last_name) > 0
              THEN substr(first_name, 1, 7) || substr(last_name, 1, 1) END AS teacher_code
  FROM roster
)
SELECT school_number, year, teacher_code, count(DISTINCT teacher_id) AS n_ids,
       list_sort(list_distinct(list(teacher_id))) AS ids
FROM coded
WHERE teacher_code IS NOT NULL AND teacher_id IS NOT NULL
GROUP BY school_number, year, teacher_code
HAVING count(DISTINCT teacher_id) >= 2
"""

SUBJECT_ENROLMENT_TREND_SQL = _ENROLMENTS + """
, counts AS (
  SELECT year, stage, sace_code, count(DISTINCT (school_number, student_code)) AS n_students,
         count(DISTINCT school_number) AS n_schools
  FROM enrolments WHERE stage IS NOT NULL
  GROUP BY year, stage, sace_code
)
SELECT c.year, c.stage, c.sace_code, c.n_students, c.n_schools,
       c.n_students - p.n_students AS change
FROM counts c LEFT JOIN counts p
  ON p.year = c.year - 1 AND p.stage = c.stage AND p.sace_code = c.sace_code
"""


JOIN_LESSONS_CLASSES_SQL = _DOCS + """
SELECT l.school_number, l.year, l.semester, l.student_pos, l.lesson_pos, l.student_code,
       c.pos AS class_pos, c.class_name_id, c.class_code, c.bos_class_code
FROM lessons l JOIN classes c ON c.doc_id = l.doc_id AND c.class_code = l.class_code
"""

JOIN_LESSONS_TIMETABLE_SQL = _DOCS + """
, lc AS (
  SELECT l.doc_id, l.school_number, l.year, l.semester, l.student_pos, l.lesson_pos,
         c.pos AS class_pos, c.class_name_id
  FROM lessons l JOIN classes c ON c.doc_id = l.doc_id AND c.class_code = l.class_code
)
SELECT lc.school_number, lc.year, lc.semester, lc.student_pos, lc.lesson_pos, lc.class_pos,
       t.pos AS timetable_pos, lc.class_name_id, t.teacher_id
FROM lc JOIN timetable t ON t.doc_id = lc.doc_id AND t.class_name_id = lc.class_name_id
"""

JOIN_LESSONS_TEACHERS_SQL = _DOCS + """
, lc AS (
  SELECT l.doc_id, l.school_number, l.year, l.semester, l.student_pos, l.lesson_pos,
         c.pos AS class_pos, c.class_name_id
  FROM lessons l JOIN classes c ON c.doc_id = l.doc_id AND c.class_code = l.class_code
), lt AS (
  SELECT lc.*, t.pos AS timetable_pos, t.teacher_id
  FROM lc JOIN timetable t ON t.doc_id = lc.doc_id AND t.class_name_id = lc.class_name_id
)
SELECT lt.school_number, lt.year, lt.semester, lt.student_pos, lt.lesson_pos, lt.class_pos,
       lt.timetable_pos, s.pos AS teacher_pos, lt.teacher_id, s.code AS teacher_code
FROM lt JOIN teachers s ON s.doc_id = lt.doc_id AND s.teacher_id = lt.teacher_id
"""

_CLASS_ROWS = CLASS_EXPORT_SQL.replace(
    "\nSELECT k.school_number, k.year, k.stage", "\n, class_rows AS (\nSELECT k.school_number, k.year, k.stage", 1) + "\n)\n"

UNROUTED_ENROLMENTS_SQL = ENROLMENT_EXPORT_SQL.replace(
    "\nSELECT school_number, coalesce(bos_code", "\n, export AS (\nSELECT school_number, coalesce(bos_code", 1) + """
)
SELECT school_number, year, semester, stage, count(*) AS rows
FROM export
WHERE NOT coalesce(stage = 1 OR (stage = 2 AND semester = 1), false)
GROUP BY school_number, year, semester, stage
"""

MISSING_REGISTRATION_NUMBERS_SQL = ENROLMENT_EXPORT_SQL.replace(
    "\nSELECT school_number, coalesce(bos_code", "\n, export AS (\nSELECT school_number, coalesce(bos_code", 1) + """
)
SELECT school_number, year, semester, student_code, count(*) AS n_enrolments,
       list_sort(list_distinct(list(stage) FILTER (WHERE stage IS NOT NULL))) AS stages
FROM export
WHERE registration_number = ''
GROUP BY school_number, year, semester, student_code
"""

CLASS_NUMBER_FANOUT_SQL = ENROLMENT_EXPORT_SQL.replace(
    "\nSELECT school_number, coalesce(bos_code", "\n, export AS (\nSELECT school_number, coalesce(bos_code", 1) + """
)
SELECT school_number, year, school_class_code, count(DISTINCT class_number) AS n_numbers,
       list_sort(list_distinct(list(class_number))) AS numbers
FROM export
WHERE class_number IS NOT NULL
GROUP BY school_number, year, school_class_code
HAVING count(DISTINCT class_number) >= 2
"""

TEACHER_LOAD_SQL = _CLASS_ROWS + """
, taught AS (
  SELECT DISTINCT school_number, year, semester, teacher_code, school_class_code
  FROM class_rows WHERE teacher_code IS NOT NULL
), studs AS (
  SELECT DISTINCT school_number, year, semester, class_code, student_code FROM enrolments
)
SELECT t.school_number, t.year, t.semester, t.teacher_code,
       count(DISTINCT t.school_class_code) AS n_classes,
       count(DISTINCT s.student_code) AS n_students
FROM taught t LEFT JOIN studs s ON s.school_number = t.school_number AND s.year = t.year
  AND s.semester = t.semester AND s.class_code = t.school_class_code
GROUP BY t.school_number, t.year, t.semester, t.teacher_code
"""


# The same for every eligible upload, not the current documents alone.
_UPLOAD_ENROLMENTS = _ENROLMENTS.replace("FROM cur c JOIN timetable_docs", "FROM eligible c JOIN timetable_docs")

SETTINGS_AT_UPLOAD_SQL = _DOCS + r"""
, entries AS (
  SELECT school_number, year, updated_at, coalesce(lower(trim(cohort)), 'ms') AS cohort, encoding FROM school_runs
), in_force AS (
  SELECT u.doc_id, e.*, row_number() OVER (PARTITION BY u.doc_id
           ORDER BY e.updated_at DESC, e.cohort, e.encoding NULLS LAST) AS rn
  FROM eligible u JOIN entries e ON e.school_number = u.school_number AND e.year = u.year
   AND e.updated_at <= u.uploaded_at
)
SELECT u.doc_id, u.school_number, u.year, u.semester, u.uploaded_at, f.updated_at AS settings_since,
       f.cohort, f.encoding,
       EXISTS (SELECT 1 FROM entries e WHERE e.school_number = u.school_number AND e.year = u.year
               AND e.updated_at > u.uploaded_at) AS changed_later
FROM eligible u LEFT JOIN in_force f ON f.doc_id = u.doc_id AND f.rn = 1
"""

PEAK_CLASS_SIZES_SQL = _UPLOAD_ENROLMENTS + r"""
, sizes AS (
  SELECT doc_id, class_code, count(*) AS n
  FROM (SELECT DISTINCT doc_id, class_code, student_code FROM enrolments) GROUP BY doc_id, class_code
), by_upload AS (
  SELECT r.school_number, r.year, r.semester, s.class_code, s.n, r.uploaded_at, r.rn,
         row_number() OVER (PARTITION BY r.school_number, r.year, r.semester, s.class_code
                            ORDER BY s.n DESC, r.uploaded_at, r.doc_id) AS place
  FROM sizes s JOIN ranked r ON r.doc_id = s.doc_id
)
SELECT school_number, year, semester, class_code AS school_class_code, max(n) AS peak_students,
       max(CASE WHEN place = 1 THEN uploaded_at END) AS peak_at,
       max(CASE WHEN rn = 1 THEN n ELSE 0 END) AS last_students
FROM by_upload GROUP BY school_number, year, semester, class_code
"""

REPEAT_ENROLMENTS_SQL = _ENROLMENTS + r"""
, taken AS (
  SELECT DISTINCT trim(bos_code, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS registration_number,
         school_number, year, stage, sace_code
  FROM enrolments WHERE stage IN (1, 2)
)
SELECT t.registration_number, t.school_number, t.year, t.stage, t.sace_code, max(e.year) AS last_year,
       count(DISTINCT e.year) AS n_earlier_years, bool_or(e.school_number = t.school_number) AS same_school
FROM taken t JOIN taken e ON e.registration_number = t.registration_number AND e.stage = t.stage
 AND e.sace_code = t.sace_code AND e.year < t.year
WHERE t.registration_number != ''
GROUP BY t.registration_number, t.school_number, t.year, t.stage, t.sace_code
"""


def reference_queries() -> dict[str, str]:
    """Job name -> reference SQL for the jobs that have one."""
    return {
        "current_documents": CURRENT_DOCUMENTS_SQL,
        "flatten_teachers": FLATTEN_TEACHERS_SQL,
        "flatten_class_names": FLATTEN_CLASS_NAMES_SQL,
        "flatten_timetable": FLATTEN_TIMETABLE_SQL,
        "flatten_students": FLATTEN_STUDENTS_SQL,
        "explode_student_lessons": EXPLODE_STUDENT_LESSONS_SQL,
        "unresolved_lesson_codes": UNRESOLVED_LESSON_CODES_SQL,
        "enrolment_export": ENROLMENT_EXPORT_SQL,
        "class_export": CLASS_EXPORT_SQL,
        "teacher_export": TEACHER_EXPORT_SQL,
        "tag_semester_files": TAG_SEMESTER_FILES_SQL,
        "teacher_roster": TEACHER_ROSTER_SQL,
        "derive_teacher_code": DERIVE_TEACHER_CODE_SQL,
        "left_join_teachers_timetable": LEFT_JOIN_TEACHERS_TIMETABLE_SQL,
        "first_per_teacher_class": FIRST_PER_TEACHER_CLASS_SQL,
        "unscheduled_classes": UNSCHEDULED_CLASSES_SQL,
        "unknown_timetable_teachers": UNKNOWN_TIMETABLE_TEACHERS_SQL,
        "coerce_stage": COERCE_STAGE_SQL,
        "number_classes": NUMBER_CLASSES_SQL,
        "flag_shared_class_codes": FLAG_SHARED_CLASS_CODES_SQL,
        "class_sizes": CLASS_SIZES_SQL,
        "document_quality_summary": DOCUMENT_QUALITY_SUMMARY_SQL,
        "run_settings_current": RUN_SETTINGS_CURRENT_SQL,
        "late_corrections": LATE_CORRECTIONS_SQL,
        "optional_registration_number": OPTIONAL_REGISTRATION_NUMBER_SQL,
        "shared_registration_numbers": SHARED_REGISTRATION_NUMBERS_SQL,
        "teacher_code_collisions": TEACHER_CODE_COLLISIONS_SQL,
        "subject_enrolment_trend": SUBJECT_ENROLMENT_TREND_SQL,
        "join_lessons_classes": JOIN_LESSONS_CLASSES_SQL,
        "join_lessons_timetable": JOIN_LESSONS_TIMETABLE_SQL,
        "join_lessons_teachers": JOIN_LESSONS_TEACHERS_SQL,
        "unrouted_enrolments": UNROUTED_ENROLMENTS_SQL,
        "missing_registration_numbers": MISSING_REGISTRATION_NUMBERS_SQL,
        "class_number_fanout": CLASS_NUMBER_FANOUT_SQL,
        "teacher_load": TEACHER_LOAD_SQL,
        "settings_at_upload": SETTINGS_AT_UPLOAD_SQL,
        "peak_class_sizes": PEAK_CLASS_SIZES_SQL,
        "repeat_enrolments": REPEAT_ENROLMENTS_SQL,
    }
