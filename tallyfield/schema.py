"""The data model: the respondent key, the five entities and the schema of every input table."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Interview numbers restart in every state, so respondents need a composite key. seqno comes first because Spark
# sorts by a prefix of the first column, and the low-cardinality state code would cause prefix ties in every join.
KEY = ("seqno", "_state")

# Default states and years to model; jobs can override them.
MODELLED_STATES = (48, 25)
MODELLED_YEARS = (2011, 2012, 2013)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


@dataclass(frozen=True)
class Entity:
    """One section of the questionnaire, stored as a table of integer codes."""

    name: str
    answers: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The key and answer columns, in table order."""
        return ("seqno", "_state", *self.answers)

    @property
    def schema(self) -> StructType:
        """The declared schema: every column is a BIGINT."""
        return StructType(_fields(LongType(), *self.columns))

    @property
    def cleansed_name(self) -> str:
        """The name of the table that the cleansing job writes and reports read."""
        return f"{self.name}_cleansed"


MEMBER = Entity("survey_member", ())
DEMOGRAPHIC = Entity(
    "demographic",
    ("sex", "marital", "educa", "employ", "children", "income2", "weight2", "height3"),
)
HEALTH = Entity("health_status", ("genhlth", "physhlth", "menthlth"))
HEALTH_CARE = Entity("health_care", ("hlthpln1", "persdoc2", "medcost", "checkup1"))
TOBACCO = Entity("tobacco_use", ("smoke100", "smokday2", "lastsmk2", "usenow3"))

ANSWER_ENTITIES = (DEMOGRAPHIC, HEALTH, HEALTH_CARE, TOBACCO)
ENTITIES = (MEMBER, *ANSWER_ENTITIES)
REPORTED_ENTITIES = (DEMOGRAPHIC, HEALTH, TOBACCO)
ENTITY_ANSWERS = tuple(
    answer for entity in ANSWER_ENTITIES for answer in entity.answers
)


@dataclass(frozen=True)
class Rename:
    """A rename of a question's source column, effective from a given year."""

    question: str
    new_name: str
    first_year: int


COLUMN_RENAMES = (Rename("employ", "employ1", 2013),)

STAGED_ANSWERS = tuple("""
    fmonth imonth nattmpts age sex marital educa employ employ1 children income2 weight2 height3
    genhlth physhlth menthlth poorhlth hlthpln1 persdoc2 medcost checkup1
    smoke100 smokday2 lastsmk2 usenow3 hivtst6 flushot6 seatbelt asthnow pregnant
    """.split())

# The questionnaire limits all answers except weight and height to two digits.
TWO_DIGIT_ANSWERS = tuple(
    answer for answer in STAGED_ANSWERS if answer not in ("weight2", "height3")
)

INTERVIEWS_SCHEMA = StructType(
    _fields(DoubleType(), "seqno", "_state")
    + _fields(LongType(), "survey_year")
    + _fields(DoubleType(), "_psu", *STAGED_ANSWERS)
    + _fields(StringType(), "remark")
)

FEED_SCHEMA = StructType(
    _fields(LongType(), "message_id")
    + _fields(TimestampType(), "recorded_at", "received_at")
    + _fields(DoubleType(), "seqno", "_state")
    + _fields(LongType(), "survey_year")
    + _fields(DoubleType(), *ENTITY_ANSWERS)
)

CSV_LINES_SCHEMA = StructType(
    _fields(StringType(), "file_name")
    + _fields(LongType(), "survey_year", "line_no")
    + _fields(StringType(), "line_text")
)

CODEBOOK_SCHEMA = StructType(
    _fields(LongType(), "entry_id")
    + _fields(StringType(), "question")
    + _fields(LongType(), "code_low", "code_high")
    + _fields(StringType(), "code_kind", "meaning")
)

TABLE_SCHEMAS = {
    "interviews": INTERVIEWS_SCHEMA,
    "interview_feed": FEED_SCHEMA,
    "survey_csv_lines": CSV_LINES_SCHEMA,
    "wide_csv_lines": CSV_LINES_SCHEMA,
    "codebook": CODEBOOK_SCHEMA,
    **{entity.name: entity.schema for entity in ENTITIES},
}
