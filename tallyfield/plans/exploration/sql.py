"""DuckDB reference SQL for the exploratory queries. The many-to-many joins are only suitable for small tables."""

from tallyfield.plans.sql import format_each
from tallyfield.schema import DEMOGRAPHIC, INTERVIEWS_SCHEMA


def _first_twenty_sql(condition: str, month_column: str, columns: str = "*") -> str:
    order_by = format_each(
        "{0} NULLS FIRST", [month_column, "_state", *INTERVIEWS_SCHEMA.names]
    )
    return f"SELECT {columns} FROM interviews WHERE {condition} ORDER BY {order_by} LIMIT 20"


EARLIEST_OF_STATE = _first_twenty_sql("survey_year = 2011 AND _state = 48", "imonth")
EARLIEST_WITH_MANY_ATTEMPTS = _first_twenty_sql(
    "survey_year = 2012 AND nattmpts >= 5", "imonth"
)
EARLIEST_WITH_FLU_SHOT = _first_twenty_sql(
    "survey_year = 2014 AND flushot6 = 1", "fmonth", "seqno, flushot6"
)
EARLIEST_WITH_SEAT_BELT = _first_twenty_sql(
    "survey_year = 2015 AND seatbelt = 1", "fmonth"
)

HIV_TESTED = "SELECT _state, seqno, hivtst6 FROM interviews WHERE survey_year = 2013 AND _state = 1 AND hivtst6 = 1"

FIRST_PAIRS_BY_HEALTH = """
    SELECT _state::BIGINT AS _state, a.seqno::BIGINT AS seqno_2011, b.seqno::BIGINT AS seqno_2012
    FROM interviews a JOIN interviews b USING (_state, genhlth)
    WHERE a.survey_year = 2011 AND b.survey_year = 2012
    QUALIFY row_number() OVER (PARTITION BY _state ORDER BY a.seqno, b.seqno) <= 12
"""

FIRST_PAIRS_BY_STATE = """
    SELECT t._state, d.seqno AS demographic_seqno, t.seqno AS tobacco_seqno
    FROM demographic d RIGHT JOIN tobacco_use t ON d._state = t._state
    QUALIFY row_number() OVER (PARTITION BY t._state ORDER BY d.seqno, t.seqno) <= 12
"""

CARE_WITH_HEALTH = """
    SELECT c.*, genhlth, physhlth, menthlth, h.seqno IS NOT NULL AS has_health
    FROM health_care c LEFT JOIN health_status h ON c._state = h._state AND c.seqno = h.seqno WHERE c._state = 48
"""

PAIRS_PER_TOBACCO_RESPONDENT = """
    SELECT t.seqno, count(*) AS pair_count
    FROM tobacco_use t JOIN health_status USING (_state) WHERE _state = 48 GROUP BY ALL
"""

PAIRS_PER_EARLIER_RESPONDENT = """
    SELECT a.seqno::BIGINT AS seqno, count(*) AS pair_count
    FROM interviews a JOIN interviews b USING (_state, genhlth)
    WHERE _state = 48 AND a.survey_year = 2011 AND b.survey_year = 2012 GROUP BY ALL
"""

PAIRS_PER_EMPLOYMENT = f"""
    WITH people AS (SELECT DISTINCT survey_year, {", ".join(DEMOGRAPHIC.columns)} FROM interviews WHERE _state = 48)
    SELECT b.employ::BIGINT AS employ, count(*) AS pair_count
    FROM people a JOIN people b USING (children) WHERE a.survey_year = 2011 AND b.survey_year = 2012 GROUP BY ALL
"""
