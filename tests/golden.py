"""A two-semester school with hand-derived export results.

All rows are made up for the tests; the two teacher names are the worked
examples of the teacher-code rule.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rollbook.schemas import DOCUMENT

SEMESTER_1 = {
    "Teachers": [
        {"TeacherID": "T1", "Code": "BLO", "FirstName": "Joe", "LastName": "Blogs", "Salutation": "Mx"},
        {"TeacherID": "T2", "Code": "FOO", "FirstName": "Jonathan", "LastName": "Foobar", "Salutation": "Dr"},
        {"TeacherID": "T3", "Code": "LEE", "FirstName": "Ann", "LastName": "Lee", "Salutation": "Mx"},
        {"TeacherID": "T4", "Code": "FOX", "FirstName": "Jonathan", "LastName": "Fox", "Salutation": "Mx"},
    ],
    "ClassNames": [
        {"ClassNameID": "K1", "Code": "11ENGA", "SubjectCode": "ENG", "BOSClassCode1": "1ENG10"},
        {"ClassNameID": "K2", "Code": "11ENGB", "SubjectCode": "ENG", "BOSClassCode1": "1ENG10"},
        {"ClassNameID": "K3", "Code": "12MATA", "SubjectCode": "MAT", "BOSClassCode1": "2MAT20"},
        {"ClassNameID": "K4", "Code": "12MATB", "SubjectCode": "MAT", "BOSClassCode1": "2MAT20"},
        {"ClassNameID": "K5", "Code": "08ART", "SubjectCode": "ART"},
        {"ClassNameID": "K6", "Code": "11ENGSWD", "SubjectCode": "ENG", "BOSClassCode1": "1ENM10SWD"},
        {"ClassNameID": "K7", "Code": "11BIOLOGY01", "SubjectCode": "BIO", "BOSClassCode1": "1BIO10"},
    ],
    "Timetable": [
        {"ClassNameID": "K1", "TeacherID": "T1"}, {"ClassNameID": "K1", "TeacherID": "T1"},
        {"ClassNameID": "K2", "TeacherID": "T1"}, {"ClassNameID": "K2", "TeacherID": "T2"},
        {"ClassNameID": "K3", "TeacherID": "T2"}, {"ClassNameID": "K4", "TeacherID": "T1"},
        {"ClassNameID": "K5", "TeacherID": "T3"}, {"ClassNameID": "K6", "TeacherID": "T1"},
        {"ClassNameID": "K7", "TeacherID": "T2"},
    ],
    "Students": [
        {"Code": "P1", "BOSCode": "R1", "StudentLessons": [{"ClassCode": "11ENGB"}, {"ClassCode": "12MATA"}]},
        {"Code": "P2", "BOSCode": "R2", "StudentLessons": [{"ClassCode": "11ENGA"}, {"ClassCode": "12MATB"}, {"ClassCode": "08ART"}]},
        {"Code": "P3", "StudentLessons": [{"ClassCode": "11ENGSWD"}]},
        {"Code": "P4", "BOSCode": "R4", "StudentLessons": []},
    ],
}

SEMESTER_2 = {
    "Teachers": [
        {"TeacherID": "T1", "Code": "BLO", "FirstName": "Joe", "LastName": "Blogs", "Salutation": "Mx"},
        {"TeacherID": "T2", "Code": "FOO", "FirstName": "Jonathan", "LastName": "Foobar", "Salutation": "Dr"},
    ],
    "ClassNames": [
        {"ClassNameID": "K1", "Code": "11ENGA", "SubjectCode": "ENG", "BOSClassCode1": "1ENG10"},
        {"ClassNameID": "K3", "Code": "12MATA", "SubjectCode": "MAT", "BOSClassCode1": "2MAT20"},
        {"ClassNameID": "K4", "Code": "12MATB", "SubjectCode": "MAT", "BOSClassCode1": "2MAT20"},
        {"ClassNameID": "K8", "Code": "12RPA", "SubjectCode": "RP", "BOSClassCode1": "2RPA10"},
        {"ClassNameID": "K9", "Code": "11CHEA", "SubjectCode": "CHE", "BOSClassCode1": "1CHE10"},
    ],
    "Timetable": [
        {"ClassNameID": "K1", "TeacherID": "T1"}, {"ClassNameID": "K3", "TeacherID": "T2"},
        {"ClassNameID": "K4", "TeacherID": "T1"}, {"ClassNameID": "K8", "TeacherID": "T2"},
        {"ClassNameID": "K9", "TeacherID": "T1"},
    ],
    "Students": [
        {"Code": "P2", "BOSCode": "R2", "StudentLessons": [{"ClassCode": "12MATB"}, {"ClassCode": "11ENGA"}]},
        {"Code": "P1", "BOSCode": "R1", "StudentLessons": [{"ClassCode": "12MATA"}, {"ClassCode": "12RPA"}, {"ClassCode": "11CHEA"}]},
    ],
}

ENROLMENTS = """\
245,R1,P1,2025,1,1,ENG,10,,J,,245,245,1,E,N,11ENGB,,,P1
245,R1,P1,2025,1,1,ENG,10,,J,,245,245,1,E,N,11ENGB,,,P1
245,R1,P1,2025,1,2,MAT,20,,J,,245,245,1,E,N,12MATA,,,P1
245,R2,P2,2025,1,1,ENG,10,,J,,245,245,2,E,N,11ENGA,,,P2
245,R2,P2,2025,1,2,MAT,20,,J,,245,245,2,E,N,12MATB,,,P2
245,R2,P2,2025,2,2,MAT,20,,D,,245,245,1,E,N,12MATB,,,P2
245,R2,P2,2025,2,1,ENG,10,,D,,245,245,1,E,N,11ENGA,,,P2
245,R1,P1,2025,2,2,MAT,20,,D,,245,245,2,E,N,12MATA,,,P1
245,R1,P1,2025,2,2,RPA,10,,D,,245,245,1,E,N,12RPA,,,P1
245,R1,P1,2025,2,1,CHE,10,,D,,245,245,1,E,N,11CHEA,,,P1
"""

CLASSES = """\
245,2025,1,ENG,10,2,,1,JoeB,11ENGA,J
245,2025,1,ENG,10,1,,1,JoeB,11ENGA,J
245,2025,1,ENG,10,1,,1,JoeB,11ENGB,J
245,2025,2,MAT,20,2,,1,JoeB,12MATB,D
245,2025,2,MAT,20,1,,1,JoeB,12MATB,D
245,2025,1,ENG,10,1,,1,JonathaF,11ENGB,J
245,2025,2,MAT,20,1,,1,JonathaF,12MATA,D
245,2025,2,MAT,20,2,,1,JonathaF,12MATA,D
245,2025,1,BIO,10,,,1,JonathaF,11BIOLOGY01,J
245,2025,1,CHE,10,1,,2,JoeB,11CHEA,D
245,2025,2,RPA,10,1,,2,JonathaF,12RPA,D
"""

TEACHERS = """\
245,JoeB,Blogs,J,Mx,T,,,Joe,,
245,JonathaF,Foobar,J,Dr,T,,,Jonathan,,
245,JonathaF,Fox,J,Mx,T,,,Jonathan,,
"""


def documents(spark: SparkSession, docs: list[tuple[int, int, int, int, dict]]) -> DataFrame:
    """A documents table (DOC columns plus the four arrays) from dicts.

    Each entry is (school_number, year, semester, doc_id, document). The
    documents go through Spark's JSON reader with the document schema, so they
    are typed exactly as parsed files are.
    """
    keys = T.StructType([
        T.StructField("school_number", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("semester", T.IntegerType()),
        T.StructField("doc_id", T.LongType()),
    ])
    schema = T.StructType(keys.fields + DOCUMENT.fields)
    rows = [json.dumps({"school_number": s, "year": y, "semester": m, "doc_id": i, **d})
            for s, y, m, i, d in docs]
    return spark.read.schema(schema).json(spark.sparkContext.parallelize(rows, 2))


def golden_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, [(245, 2025, 1, 1, SEMESTER_1), (245, 2025, 2, 2, SEMESTER_2)])


def csv_rows(text: str) -> list[list[str]]:
    return [line.split(",") for line in text.strip().splitlines()]


def archive(spark: SparkSession, uploads: list[tuple[int, str, str, dict]]) -> DataFrame:
    """An upload archive table from (doc_id, source_path, uploaded_at, document)."""
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ] + DOCUMENT.fields)
    rows = [json.dumps({"doc_id": i, "source_path": p, "uploaded_at": t, **d})
            for i, p, t, d in uploads]
    return spark.read.schema(schema).json(spark.sparkContext.parallelize(rows, 2))
