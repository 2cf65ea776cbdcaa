"""Learning analytics for online courses, built on Spark DataFrames.

From an online school's tables (students, tasks, attempts, enrolments, weekly
progress and mentor meetings, requests to curators and entry tests) the
library finds students who are stuck or disengaged, scores and ranks task
difficulty per course, tracks progress week by week, checks data quality and
produces the datasets behind a curator's dashboard.

Layout:

* ``sources``   - declared table schemas, Parquet/CSV loading, versioned tables
* ``functions`` - reusable column expressions (status, names, weeks, ...)
* ``operators`` - DataFrame -> DataFrame analyses
* ``plans``     - jobs over a folder of tables: reports, ingest, exports
* ``streaming`` - Structured Streaming jobs over the submission feed
"""

__version__ = "0.1.0"
