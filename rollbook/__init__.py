"""rollbook: school timetable documents to certificate import files, on Spark.

A school's timetabling product exports one JSON document per semester with four
record arrays (Teachers, ClassNames, Timetable, Students). The certification
authority imports three CSV layouts built from them: teachers, classes and
enrolments. This package builds those tables for every school and year at once,
as Spark DataFrame jobs, plus the data-quality reports, revision history,
streaming ingest and analytics that a team running the export needs.

Layout:

- ``sources``: read the upload archive, delivered files and export settings.
- ``functions``: Column expressions for the export's rules (codes, stages, cycles).
- ``operators``: generic DataFrame operators (keep-first, first-seen numbering,
  connected components, deletion-neighbourhood matching).
- ``plans``: the jobs, each a function from DataFrames to a DataFrame.
- ``sinks``: CSV import files and the run manifest.
- ``streaming``: Structured Streaming jobs over the landing folder.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
