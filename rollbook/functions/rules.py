"""Column expressions for the export's rules.

Each function returns a ``Column`` built from Spark's own functions, so every
rule runs inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File names the export picks for a school year: TTD_<year>_S1.tfx and
# TTD_<year>_S2.tfx, exact case, nothing else in the name.
SEMESTER_FILE_PATTERN = r"^TTD_([0-9]{4})_S([12])\.tfx\z"

# Subjects reported in June when taught in semester 1, whatever their stage.
JUNE_SUBJECTS = ["RPA", "RPM", "AIF", "AIM"]

# Longest class code the import accepts.
MAX_CLASS_CODE_LENGTH = 10

# Marker of disability-unit (SWD) classes in the packed certificate code.
SWD_MARK = "SWD"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: str | Column) -> Column:
    """Text after the last '/' of a path."""
    return F.element_at(F.split(_col(path), "/"), -1)


def school_number_from_path(path: str | Column) -> Column:
    """The integer after 'school_number=' in a path, null if there is none."""
    digits = F.regexp_extract(_col(path), r"school_number=([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def semester_file_matched(name: str | Column) -> Column:
    return _col(name).rlike(SEMESTER_FILE_PATTERN)


def semester_file_year(name: str | Column) -> Column:
    return F.when(semester_file_matched(name),
                  F.regexp_extract(_col(name), SEMESTER_FILE_PATTERN, 1).cast("int"))


def semester_file_semester(name: str | Column) -> Column:
    return F.when(semester_file_matched(name),
                  F.regexp_extract(_col(name), SEMESTER_FILE_PATTERN, 2).cast("int"))


def teacher_code(first_name: str | Column, last_name: str | Column) -> Column:
    """Export teacher code: first 7 characters of the given name and the first
    of the family name, no trimming or case change. Null if the given name is
    null or the family name is null or empty."""
    first, last = _col(first_name), _col(last_name)
    return F.when(first.isNotNull() & last.isNotNull() & (F.length(last) > 0),
                  F.concat(F.substring(first, 1, 7), F.substring(last, 1, 1)))


def initials(first_name: str | Column) -> Column:
    """First character of the given name; '' if empty, null if null."""
    return F.substring(_col(first_name), 1, 1)


def stage_text(bos_class_code: str | Column) -> Column:
    """Character 1 of the packed certificate code."""
    return F.substring(_col(bos_class_code), 1, 1)


def sace_code(bos_class_code: str | Column) -> Column:
    """Characters 2 to 4 of the packed certificate code (shorter if short)."""
    return F.substring(_col(bos_class_code), 2, 3)


def credits(bos_class_code: str | Column) -> Column:
    """Characters 5 and 6 of the packed certificate code (shorter if short)."""
    return F.substring(_col(bos_class_code), 5, 2)


def stage_number(bos_class_code: str | Column) -> Column:
    """The stage as an integer when the first character is a digit 0-9."""
    first = stage_text(bos_class_code)
    return F.when(first.rlike("^[0-9]$"), first.cast("int"))


def is_swd(bos_class_code: str | Column) -> Column:
    """True for disability-unit classes: 'SWD' anywhere, case-sensitive."""
    return _col(bos_class_code).contains(SWD_MARK)


def cohort(bos_class_code: str | Column) -> Column:
    return F.when(is_swd(bos_class_code), F.lit("swd")).otherwise(F.lit("ms"))


def in_cohort(bos_class_code: str | Column, which: str) -> Column:
    """Row filter for a cohort: 'ms' (mainstream), 'swd' or 'both'."""
    if which == "both":
        return F.lit(True)
    if which == "swd":
        return is_swd(bos_class_code)
    if which == "ms":
        return ~is_swd(bos_class_code)
    raise ValueError(f"unknown cohort {which!r}")


def enrolment_results_due(class_code: str | Column, semester: str | Column) -> Column:
    """Results cycle of an enrolment: 'D' if the class code contains 'SWD',
    else 'J' in semester 1, 'D' in semester 2, 'CHECK!' otherwise."""
    sem = _col(semester)
    return (F.when(_col(class_code).contains(SWD_MARK), F.lit("D"))
            .when(sem == 1, F.lit("J"))
            .when(sem == 2, F.lit("D"))
            .otherwise(F.lit("CHECK!")))


def class_results_due(cohort_name: str | Column, semester: str | Column,
                      stage: str | Column, subject: str | Column,
                      credit: str | Column) -> Column:
    """Results cycle of a class row: 'J' for a mainstream semester 1 class that
    is not 20 credits and is Stage 1 or one of the June subjects; else 'D'."""
    june = ((_col(cohort_name) == "ms") & (_col(semester) == 1)
            & ~F.coalesce(_col(credit) == "20", F.lit(False))
            & ((_col(stage) == "1") | _col(subject).isin(JUNE_SUBJECTS)))
    return F.when(F.coalesce(june, F.lit(False)), F.lit("J")).otherwise(F.lit("D"))


def class_file(stage: str | Column, semester: str | Column, swd: bool = False) -> Column:
    """Import file of a class row; null when no file takes it."""
    st, sem = _col(stage), _col(semester)
    name = (F.when((st == "1") & (sem == 1), F.lit("Stage1_S1_CLASSIMP"))
            .when((st == "1") & (sem == 2), F.lit("Stage1_S2_CLASSIMP"))
            .when(st == "2", F.lit("Stage2_CLASSIMP")))
    return F.concat(F.lit("SWD_"), name) if swd else name


def enrolment_file(stage: str | Column, semester: str | Column, swd: bool = False) -> Column:
    """Import file of an enrolment row; null when no file takes it."""
    st, sem = _col(stage), _col(semester)
    name = (F.when((st == 1) & (sem == 1), F.lit("Stage1_S1_ENRLIMP"))
            .when((st == 1) & (sem == 2), F.lit("Stage1_S2_ENRLIMP"))
            .when((st == 2) & (sem == 1), F.lit("Stage2_S1_ENRLIMP")))
    return F.concat(F.lit("SWD_"), name) if swd else name
