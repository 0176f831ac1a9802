"""The timetable document schema and the names used across the jobs.

A document is one JSON object per school semester with four record arrays.
Only the fields the export reads are declared; other fields (``FileVersion``,
``Days``, ``Rooms``) are ignored by the reader. Every field is nullable and ids
are text: a JSON number read against a string field keeps its decimal text.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEACHER = T.StructType([
    T.StructField("TeacherID", T.StringType()),
    T.StructField("Code", T.StringType()),
    T.StructField("FirstName", T.StringType()),
    T.StructField("LastName", T.StringType()),
    T.StructField("Salutation", T.StringType()),
])

CLASS_NAME = T.StructType([
    T.StructField("ClassNameID", T.StringType()),
    T.StructField("Code", T.StringType()),
    T.StructField("SubjectCode", T.StringType()),
    T.StructField("BOSClassCode1", T.StringType()),
])

TIMETABLE_ENTRY = T.StructType([
    T.StructField("ClassNameID", T.StringType()),
    T.StructField("TeacherID", T.StringType()),
])

STUDENT = T.StructType([
    T.StructField("Code", T.StringType()),
    T.StructField("BOSCode", T.StringType()),
    T.StructField("StudentLessons", T.ArrayType(
        T.StructType([T.StructField("ClassCode", T.StringType())]))),
])

#: The four record arrays of a document, in the order the product writes them.
ARRAYS = ("Teachers", "ClassNames", "Timetable", "Students")

DOCUMENT = T.StructType([
    T.StructField("Teachers", T.ArrayType(TEACHER)),
    T.StructField("ClassNames", T.ArrayType(CLASS_NAME)),
    T.StructField("Timetable", T.ArrayType(TIMETABLE_ENTRY)),
    T.StructField("Students", T.ArrayType(STUDENT)),
])

#: One school semester document: its identity inside every job. ``doc_id`` keeps
#: two uploads of the same school semester apart (revision history); the other
#: three are the school semester itself.
DOC = ["school_number", "year", "semester", "doc_id"]

#: One school year: the scope of rosters, class numbers and the import files.
SY = ["school_number", "year"]
