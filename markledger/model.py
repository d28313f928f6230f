"""Table schemas for the assessment database and its source feeds.

Arrows show foreign keys, from child table to parent table::

    learners <- assessment_results -> assessments -> learning_modules
"""

from pyspark.sql.types import BooleanType, DateType, DecimalType, LongType, StringType

from markledger.spec import FeedSpec, Field, TableSpec

POINTS_TYPE = DecimalType(5, 2)
CODE_LENGTH = 20
NAME_LENGTH = 100

MODULE_CODE = Field("module_code", StringType(), CODE_LENGTH)
MODULE_NAME = Field("module_name", StringType(), NAME_LENGTH)
TOPIC_AREA = Field("topic_area", StringType(), NAME_LENGTH)
LEARNER_CODE = Field("learner_code", StringType(), CODE_LENGTH)
LEARNER_NAME = Field("learner_name", StringType(), NAME_LENGTH)
ASSESSMENT_NAME = Field("assessment_name", StringType(), NAME_LENGTH)
ASSESSMENT_DATE = Field("assessment_date", DateType())
MAX_SCORE = Field("max_score", POINTS_TYPE)
PASS_SCORE = Field("pass_score", POINTS_TYPE)
SCORE = Field("score", POINTS_TYPE)
PASSED = Field("passed", BooleanType())

MODULES = TableSpec(
    name="learning_modules",
    id_column="module_id",
    fields=(MODULE_CODE, MODULE_NAME, TOPIC_AREA),
    load_key=("module_code",),
)
LEARNERS = TableSpec(
    name="learners",
    id_column="learner_id",
    fields=(LEARNER_CODE, LEARNER_NAME),
    load_key=("learner_code",),
)
ASSESSMENTS = TableSpec(
    name="assessments",
    id_column="assessment_id",
    fields=(
        Field("module_id", LongType()),
        ASSESSMENT_NAME,
        ASSESSMENT_DATE,
        MAX_SCORE,
        PASS_SCORE,
    ),
    load_key=("assessment_name",),
    key_is_unique=False,
    parents=(MODULES,),
)
RESULTS = TableSpec(
    name="assessment_results",
    id_column="result_id",
    fields=(
        Field("assessment_id", LongType()),
        Field("learner_id", LongType()),
        SCORE,
        PASSED,
    ),
    load_key=("assessment_id", "learner_id"),
    parents=(ASSESSMENTS, LEARNERS),
)

# Dependency order for creating and loading tables: parents before children.
TABLES = (MODULES, LEARNERS, ASSESSMENTS, RESULTS)

STAGED_MODULES = FeedSpec("staged_modules", (MODULE_CODE, MODULE_NAME, TOPIC_AREA))
STAGED_LEARNERS = FeedSpec("staged_learners", (LEARNER_CODE, LEARNER_NAME))
STAGED_ASSESSMENTS = FeedSpec(
    "staged_assessments",
    (MODULE_CODE, ASSESSMENT_NAME, ASSESSMENT_DATE, MAX_SCORE, PASS_SCORE),
)
STAGED_RESULTS = FeedSpec("staged_results", (ASSESSMENT_NAME, LEARNER_CODE, SCORE))

# One feed per table, in the same order as TABLES.
FEEDS = (STAGED_MODULES, STAGED_LEARNERS, STAGED_ASSESSMENTS, STAGED_RESULTS)
