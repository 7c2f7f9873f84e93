"""Names and declared schemas of the raw tables. Timestamps are UTC, stored without a time zone."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

QUESTIONS = "cms_question"
STATUSES = "cms_question_status"
STAFF = "cms_user"
ASSESSMENTS = "cms_question_assessor_status"
VOTES = "cms_job_duplicate"
FEEDBACK = "cms_feedback"
FILLED_SHEETS = "filled_sheet"
PAY_RATES = "pay_rate"

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The six core service tables.
SCHEMAS = {
    QUESTIONS: _schema(
        uuid=_TEXT,
        attempt_uuid=_TEXT,
        created_at=_TIME,
        popularity=_INT,
        correctness_score=_INT,
        design_score=_INT,
        messages=_TEXT,
        user_id_external=_TEXT,
        user_type_external=_TEXT,
        assignee=_TEXT,
        status=_TEXT,
        body_searchable=_TEXT,
        assessor_status=_TEXT,
        answer_id=_LONG,
        import_type=_TEXT,
    ),
    STATUSES: _schema(
        question_uuid=_TEXT,
        assignee=_TEXT,
        assignee_role=_TEXT,
        status=_TEXT,
        status_reason=_TEXT,
        created_at=_TIME,
    ),
    STAFF: _schema(
        uuid=_TEXT, name=_TEXT, role=_TEXT, created_at=_TIME, deleted_at=_TIME
    ),
    ASSESSMENTS: _schema(question_uuid=_TEXT, assessor_status=_TEXT, author_uuid=_TEXT),
    VOTES: _schema(
        query_question_uuid=_TEXT,
        document_question_uuid=_TEXT,
        relevance=_INT,
        vote_order=_INT,
    ),
    FEEDBACK: _schema(
        cms_question_uuid=_TEXT,
        attempt_uuid=_TEXT,
        created_at=_TIME,
        score=_INT,
        comment_group=_TEXT,
        user_input=_TEXT,
        score_description=_TEXT,
    ),
}

# The core tables, plus two that are used only for payroll.
DECLARED_SCHEMAS = {
    **SCHEMAS,
    FILLED_SHEETS: _schema(
        sheet_id=_LONG, created_at=_TIME, link=_TEXT, count=_TEXT, how_solved=_TEXT
    ),
    PAY_RATES: _schema(assignee=_TEXT, valid_from=_TIME, cents_per_task=_INT),
}

# The only columns that jobs assume to be non-null and unique.
PRIMARY_KEYS = {QUESTIONS: "uuid", STAFF: "uuid"}


class InvalidTableError(ValueError):
    """Raised when a raw table violates its declared schema or primary key."""


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise if a declared column is missing from ``actual_schema`` or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise InvalidTableError(f"{table}: {'; '.join(errors)}")
