"""Declared schemas of the school's tables.

Every table is read with its declared schema, so columns are matched by name
and types never depend on inference.
"""

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
TS = T.TimestampType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


STUDENTS = _schema(
    ("user_id", S), ("first_name", S), ("last_name", S), ("user_email", S), ("cohort", S)
)
TASKS = _schema(
    ("task_id", S), ("task_name", S), ("module_name", S), ("course_name", S),
    ("student_feedback", D),
)
ATTEMPTS = _schema(
    ("submission_id", L), ("user_id", S), ("task_id", S), ("attempt_number", L),
    ("attempt_status", S), ("submitted_at", TS), ("received_at", TS),
)
COURSES = _schema(
    ("user_id", S), ("module_name", S), ("course_name", S), ("progress", D),
    ("involvement", D), ("feedback", D),
)
PROGRESS_DELTAS = _schema(
    ("user_id", S), ("module_name", S), ("course_name", S), ("timestamp", S),
    ("progress_delta", D),
)
MENTOR_CONTACTS = _schema(
    ("user_id", S), ("module_name", S), ("course_name", S), ("timestamp", S),
    ("communication_freq", L),
)
COMMUNICATION_LOG = _schema(
    ("user_id", S), ("module_name", S), ("course_name", S), ("message", S), ("sent_at", TS)
)
TEST_RESULTS = _schema(
    ("user_id", S), ("track", S), ("test_name", S), ("passed", T.BooleanType()),
    ("taken_at", TS),
)
TRACK_RATES = _schema(("segment", S), ("track", S), ("prior", D), ("likelihood", D))
TASK_VERSIONS = _schema(("task_id", S), ("released_at", TS), ("change", S))
STAFF = _schema(("staff_id", L), ("first_name", S), ("last_name", S), ("email", S))
COURSE_STAFF = _schema(("staff_id", L), ("module_name", S), ("course_name", S), ("role", S))
STAFF_CONTACTS = _schema(
    ("contact_id", L), ("staff_id", L), ("user_id", S), ("module_name", S), ("course_name", S),
    ("role", S), ("held_at", TS), ("work_rating", D),
)

SCHEMAS = {
    "students": STUDENTS,
    "tasks": TASKS,
    "attempts": ATTEMPTS,
    "courses": COURSES,
    "progress_deltas": PROGRESS_DELTAS,
    "mentor_contacts": MENTOR_CONTACTS,
    "communication_log": COMMUNICATION_LOG,
    "test_results": TEST_RESULTS,
    "track_rates": TRACK_RATES,
    "task_versions": TASK_VERSIONS,
    "staff": STAFF,
    "course_staff": COURSE_STAFF,
    "staff_contacts": STAFF_CONTACTS,
}
