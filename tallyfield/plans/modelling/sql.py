"""DuckDB reference SQL for the modelling queries."""

from tallyfield.plans.sql import format_each, integers
from tallyfield.schema import (
    ANSWER_ENTITIES,
    DEMOGRAPHIC,
    ENTITIES,
    ENTITY_ANSWERS,
    HEALTH,
)


def union_years_sql(source: str) -> str:
    return f"""
        SELECT {integers(["seqno", "_state"])}, survey_year, {integers(ENTITY_ANSWERS)}
        FROM (SELECT * REPLACE (CASE WHEN survey_year >= 2013 THEN employ1 ELSE employ END AS employ) FROM {source})
    """


UNIONED_YEARS = union_years_sql("interviews")

MODELLED_ENTITIES = f"""
    WITH modelled AS (FROM ({UNIONED_YEARS}) WHERE _state IN (48, 25) AND survey_year BETWEEN 2011 AND 2013)
""" + " UNION ALL BY NAME ".join(
    f"SELECT DISTINCT '{entity.name}' AS entity, {', '.join(entity.columns)} FROM modelled"
    for entity in ENTITIES
)

KEYS_AFTER_REBUILD = format_each(
    """SELECT '{0.name}' AS entity, _state, count(*) AS rows_before, count(DISTINCT t) AS rows_after,
              count(DISTINCT seqno) AS key_count, rows_after = key_count AS is_unique
       FROM {0.name} t GROUP BY _state""",
    ENTITIES,
    " UNION ALL ",
)

_HEALTH_ROW = (
    f"{integers(['seqno', '_state'])}, survey_year, {integers(HEALTH.answers)}"
)

HEALTH_AFTER_MERGE = f"""
    WITH target AS (SELECT DISTINCT {_HEALTH_ROW} FROM interviews),
    newest AS (
        SELECT {_HEALTH_ROW}, message_id FROM interview_feed
        QUALIFY row_number() OVER (
            PARTITION BY _state, seqno ORDER BY recorded_at DESC NULLS LAST, message_id DESC) = 1)
    SELECT *, NULL::BIGINT AS message_id, 'kept' AS origin FROM target ANTI JOIN newest USING (_state, seqno)
    UNION ALL SELECT *, 'updated' FROM newest SEMI JOIN target USING (_state, seqno)
    UNION ALL SELECT *, 'inserted' FROM newest ANTI JOIN target USING (_state, seqno)
"""

MOST_COMPLETE_RECORDS = f"""
    SELECT *, count(*) OVER (PARTITION BY _state, seqno) AS copies FROM demographic
    QUALIFY row_number() OVER (
        PARTITION BY _state, seqno
        ORDER BY {format_each("({0} IS NULL)::INT", DEMOGRAPHIC.answers, " + ")},
                 {format_each("{0} NULLS FIRST", DEMOGRAPHIC.answers)}
    ) = 1
"""

KEY_REPAIR_AUDIT = format_each(
    """SELECT '{0.name}' AS entity, t._state, count(*) AS rows_before,
              count(*) - count(DISTINCT t.seqno) AS surplus_copies,
              count(DISTINCT t.seqno) - count(DISTINCT p.seqno) AS orphans, count(DISTINCT p.seqno) AS rows_after
       FROM {0.name} t
       LEFT JOIN (SELECT DISTINCT _state, seqno FROM demographic) p ON p._state = t._state AND p.seqno = t.seqno
       GROUP BY t._state""",
    ANSWER_ENTITIES,
    " UNION ALL ",
)

WIDE_RESPONDENTS = f"""
    SELECT seqno, _state, {format_each("CASE WHEN count(DISTINCT t.{0}) = 1 THEN max(t.{0}) END AS {0}", ENTITY_ANSWERS)},
           count(DISTINCT entity) AS entity_count,
           {format_each("(count(DISTINCT t.{0}) > 1)::BIGINT", ENTITY_ANSWERS, " + ")} AS disputed_answers
    FROM ({format_each("SELECT '{0.name}' AS entity, * FROM {0.name}", ANSWER_ENTITIES, " UNION ALL BY NAME ")}) t
    GROUP BY seqno, _state
"""

_CHANGED_COLUMNS = format_each(
    "CASE WHEN {0} IS DISTINCT FROM lag({0}) OVER w THEN '{0}' END",
    sorted(ENTITY_ANSWERS),
)
_MESSAGE_ORDER_WINDOW = "WINDOW w AS (PARTITION BY _state, seqno ORDER BY recorded_at NULLS FIRST, message_id)"

ANSWER_VERSIONS = f"""
    WITH messages AS (
        SELECT DISTINCT message_id, recorded_at, {integers(["_state", "seqno", *ENTITY_ANSWERS])} FROM interview_feed),
    starts AS (
        SELECT *, CASE WHEN row_number() OVER w > 1 THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_questions
        FROM messages {_MESSAGE_ORDER_WINDOW} QUALIFY changed_questions IS DISTINCT FROM '')
    SELECT _state, seqno, row_number() OVER w AS version_no, message_id, recorded_at AS valid_from,
           lead(recorded_at) OVER w AS valid_to, lead(message_id) OVER w IS NULL AS is_current, changed_questions,
           {", ".join(ENTITY_ANSWERS)}
    FROM starts {_MESSAGE_ORDER_WINDOW}
"""
