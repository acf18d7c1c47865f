"""seatwise: student-registration data jobs on Apache Spark.

The package loads a course catalog, ordered add/drop requests and grade
lines from raw CSV feeds, enforces the registrar's rules (keys,
prerequisites, seat limits, grade ranges) as table-wide checks that record
why each refused line was refused, and produces enrollment summaries, class
lists and transcripts for every offering or student at once.

Every public function takes and returns DataFrames; nothing is collected to
the driver except tiny control values (such as the list of terms a feed
touches).
"""

__version__ = "0.1.0"
