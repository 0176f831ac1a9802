"""Identity linking: students by registration number, teachers across years and schools.

All are connected-component problems over a membership table (record ->
linking key), solved by ``operators.components``. Within a school an equal id or name
links teachers. Across schools ids mean nothing and names repeat, so records of one
name are linked only where their titles, subjects and years make it likely.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.components import connected_components
from rollbook.operators.linkage import linked_pairs
from rollbook.plans import classes as C
from rollbook.session import stored
from rollbook.sources import archive


def _trimmed(c: str) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _folded(c: str) -> F.Column:
    """Trimmed text without case; by way of upper case, so that ß equals SS."""
    return F.lower(F.upper(_trimmed(c)))


def _letters(c: str) -> F.Column:
    """The letters of a name, without case and without the accents of Latin letters."""
    accented = [chr(i) for i in range(0xC0, 0x250) if len(unicodedata.normalize("NFD", chr(i))) > 1]
    plain = "".join(unicodedata.normalize("NFD", a)[0] for a in accented)
    letters = F.lower(F.upper(F.regexp_replace(c, r"[^\p{L}]", "")))
    return F.translate(letters, "".join(accented) + "łøđ", plain + "lod")


def registration_clusters(docs: DataFrame) -> DataFrame:
    """Student records (school, code) linked through shared registration
    numbers, directly or in chains; components of two or more records."""
    students = (archive.flatten_students(docs)
                .where(F.col("student_code").isNotNull())
                .select(F.struct("school_number", "student_code").alias("node"),
                        _trimmed("bos_code").alias("key"))
                .where(F.col("key") != ""))
    comp = connected_components(students, "node", "key")
    sized = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sized, "component").where(F.col("cluster_size") >= 2)
            .select(F.col("node.school_number").alias("school_number"),
                    F.col("node.student_code").alias("student_code"),
                    F.concat_ws("/", F.col("component.school_number").cast("string"),
                                F.col("component.student_code")).alias("cluster_id"),
                    "cluster_size"))


def teacher_identity_links(docs: DataFrame) -> DataFrame:
    """Roster rows of a school linked into persons across years through equal
    teacher ids or equal full names (trimmed, case-folded)."""
    roster = C.teacher_roster(docs)
    node = F.struct("school_number", "year", "roster_semester", "roster_pos")
    first, last = _folded("first_name"), _folded("last_name")
    by_id = F.when(F.col("teacher_id").isNotNull(), F.to_json(
        F.struct("school_number", F.lit("id").alias("kind"), "teacher_id")))
    by_name = F.when((first != "") & (last != ""), F.to_json(
        F.struct("school_number", F.lit("name").alias("kind"), first.alias("f"),
                 last.alias("l"))))
    own = F.to_json(F.struct(F.lit("self").alias("kind"), node.alias("n")))
    members = (roster.select(node.alias("node"),
                             F.array(own, by_id, by_name).alias("keys"))
               .select("node", F.explode("keys").alias("key"))
               .where(F.col("key").isNotNull()))
    comp = connected_components(members, "node", "key")
    c = F.col("component")
    return comp.select(
        F.col("node.school_number").alias("school_number"),
        F.col("node.year").alias("year"),
        F.col("node.roster_semester").alias("roster_semester"),
        F.col("node.roster_pos").alias("roster_pos"),
        F.concat_ws("/", *[c[f].cast("string") for f in
                           ["school_number", "year", "roster_semester", "roster_pos"]])
        .alias("person_id"))


def teacher_records(docs: DataFrame) -> DataFrame:
    """One row per school, teacher id and name: the latest title, the subjects taught and
    the first and last semester (counted as twice the year plus the semester).

    ``key`` is the full name without case, accents, spaces and punctuation; null if a part
    is missing. Entries without a teacher id are left out."""
    doc = ["school_number", "year", "semester"]
    at = F.col("year") * 2 + F.col("semester")

    first, last = _letters("first_name"), _letters("last_name")
    staff = (archive.flatten_teachers(docs).where(F.col("teacher_id").isNotNull())
             .withColumn("key", F.when((first != "") & (last != ""), F.concat_ws(" ", first, last)))
             .groupBy("school_number", "teacher_id", "key")
             .agg(F.max_by("salutation", F.when(F.col("salutation").isNotNull(), F.struct(at, -F.col("pos"))))
                  .alias("title"), F.min(at).alias("since"), F.max(at).alias("until")))
    taught = (archive.flatten_timetable(docs).join(archive.flatten_class_names(docs), [*doc, "class_name_id"])
              .groupBy("school_number", "teacher_id").agg(F.collect_set("subject_code").alias("subjects")))
    return (staff.join(taught, ["school_number", "teacher_id"], "left")
            .withColumn("id", F.struct("school_number", "teacher_id", "key")))


def link_teacher_records(records: DataFrame, least: float = 0.5) -> DataFrame:
    """Teachers with records at several schools: one row per record, with the person it
    belongs to and the probability of the record's best link."""
    records = stored(records, "teacher-records")
    shared = F.size(F.array_intersect("a.subjects", "b.subjects"))
    either = F.size(F.array_union("a.subjects", "b.subjects"))
    gap = F.greatest("a.since", "b.since") - F.least("a.until", "b.until")
    levels = {
        "title": F.when(F.col("a.title").isNull() | F.col("b.title").isNull(), "unknown")
        .when(F.col("a.title") == F.col("b.title"), "same").otherwise("other"),
        "subjects": F.when((F.coalesce(F.size("a.subjects"), F.lit(0)) < 1)
                           | (F.coalesce(F.size("b.subjects"), F.lit(0)) < 1), "unknown")
        .when(2 * shared >= either, "same").when(shared > 0, "some").otherwise("other"),
        "years": F.when(gap <= 0, "together").when(gap <= 2, "next").otherwise("apart"),
    }
    links = stored(linked_pairs(records, "school_number", levels, least), "teacher-links")
    ends = links.select(F.explode(F.array("a", "b")).alias("id"), F.struct("a", "b").alias("link"), "probability")
    persons = connected_components(ends, "id", "link")
    best = ends.groupBy("id").agg(F.max("probability").alias("probability"))
    c = F.col("component")
    return (persons.join(best, "id").join(records, "id")
            .select(F.concat_ws("/", c["school_number"].cast("string"), c["teacher_id"], c["key"])
                    .alias("person_id"), "school_number", "teacher_id", F.col("key").alias("name"), "title",
                    F.floor((F.col("since") - 1) / 2).cast("int").alias("first_year"),
                    F.floor((F.col("until") - 1) / 2).cast("int").alias("last_year"), "probability"))


def teachers_across_schools(docs: DataFrame) -> DataFrame:
    """Teachers who work at several schools, or moved between them, under different ids."""
    return link_teacher_records(teacher_records(docs))
