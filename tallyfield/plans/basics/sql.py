"""DuckDB reference SQL defining the expected results of the basic queries."""

from tallyfield.plans.cleansing.sql import trial
from tallyfield.plans.sql import WEIGHT_IN_POUNDS, cleansed, format_each, integers
from tallyfield.schema import (
    HEALTH_CARE,
    DEMOGRAPHIC,
    ENTITIES,
    HEALTH,
    STAGED_ANSWERS,
    TOBACCO,
)

_HARMONISED_INTERVIEWS = "(SELECT * REPLACE (if(survey_year >= 2013, employ1, employ) AS employ) FROM interviews)"


def _recode_sql(column: str, expr: str) -> str:
    return f"SELECT seqno, _state, {column}, coalesce({expr}, 0) AS recoded FROM demographic"


HEALTH_ROWS = "SELECT * FROM health_status"
DEMOGRAPHIC_ROWS = "SELECT * FROM demographic"
BODY_MEASURES = "SELECT seqno, _state, weight2, height3 FROM demographic"
ROWS_PER_LAYER = """
    SELECT 'staging' AS layer, count(*) AS row_count FROM interviews GROUP BY layer
    UNION ALL SELECT 'modelled' AS layer, count(DISTINCT (_state, seqno)) FROM interviews GROUP BY layer
    UNION ALL SELECT 'reporting' AS layer, count(DISTINCT _state) FROM interviews GROUP BY layer
"""
INTERVIEW_KEYS = "SELECT seqno, _state, survey_year FROM interviews"
DISTINCT_TOBACCO_ROWS = "SELECT DISTINCT * FROM tobacco_use"
DISTINCT_CARE_ROWS = "SELECT DISTINCT * FROM health_care"
DISTINCT_DEMOGRAPHIC_ROWS = "SELECT DISTINCT * FROM demographic"
MEMBERS_PER_STATE = """
    SELECT _state, count(*) AS row_count, count(DISTINCT seqno) AS key_count FROM survey_member GROUP BY _state
"""
STAGED_HEALTH_AS_INTEGERS = f"SELECT {integers(HEALTH.columns)} FROM interviews"

RENAMED_HEALTH_SECTION = """
    SELECT seqno, _state AS state, genhlth AS general_health, physhlth AS physical_days, menthlth AS mental_days
    FROM interviews
"""
INTERVIEWS_OF_STATE = "SELECT * FROM interviews WHERE _state = 25"
HARD_TO_REACH_SMOKERS = "SELECT seqno, _state, nattmpts, smoke100 FROM interviews WHERE nattmpts >= 5 AND smoke100 = 1"
HEALTH_WITHOUT_SPECIAL_CODES = """
    SELECT * FROM health_status
    WHERE genhlth NOT IN (7, 9) AND physhlth NOT IN (77, 88, 99) AND menthlth NOT IN (77, 88, 99)
"""
BLANK_GENERAL_HEALTH = (
    "SELECT seqno, _state, survey_year FROM interviews WHERE genhlth IS NULL"
)
ENTITY_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{entity.name}' AS entity, {', '.join(entity.columns)} FROM {_HARMONISED_INTERVIEWS}"
    for entity in ENTITIES
)
EMPLOYMENT_OF_ALL_YEARS = (
    f"SELECT seqno, _state, survey_year, employ FROM {_HARMONISED_INTERVIEWS}"
)
FIRST_TOBACCO_ROWS = f"FROM tobacco_use ORDER BY _state, seqno, {format_each('{0} NULLS FIRST', TOBACCO.answers)} LIMIT 12"
LIGHTEST_ROWS = f"""
    FROM demographic WHERE weight2 BETWEEN 1 AND 9998 AND weight2 NOT IN (7777, 9000)
    ORDER BY {WEIGHT_IN_POUNDS}, _state, seqno, {format_each("{0} NULLS FIRST", DEMOGRAPHIC.answers)} LIMIT 20
"""
HEALTH_WITH_TOBACCO = f"""
    SELECT _state, seqno, {", ".join(HEALTH.answers + TOBACCO.answers)}
    FROM (SELECT DISTINCT * FROM health_status) JOIN ({DISTINCT_TOBACCO_ROWS}) USING (_state, seqno)
"""
TOBACCO_OF_MARRIED = "FROM tobacco_use SEMI JOIN (FROM demographic WHERE marital = 1) USING (_state, seqno)"

INTERVIEWS_AS_INTEGERS = f"SELECT * REPLACE ({integers(['seqno', '_state', '_psu', *STAGED_ANSWERS])}) FROM interviews"
FILLED_DEMOGRAPHIC = f"SELECT seqno, _state, {format_each('coalesce({0}, 0) AS {0}', DEMOGRAPHIC.answers)} FROM demographic"
RESET_CHILDREN = _recode_sql(
    "children", "if(children > 20 AND children NOT IN (88, 99), 0, children)"
)
ZEROED_WEIGHTS = _recode_sql("weight2", "if(weight2 IN (7777, 9000, 9999), 0, weight2)")
CONVERTED_WEIGHTS = (
    f"SELECT seqno, _state, weight2, {WEIGHT_IN_POUNDS} AS recoded FROM demographic"
)
CONVERTED_HEIGHTS = _recode_sql(
    "height3",
    "if(height3 BETWEEN 200 AND 711, height3 // 100 * 12 + height3 % 100, height3)",
)
HEALTH_WITH_CUSTOM_RULES = f"""
    SELECT seqno, _state, genhlth,
           {format_each("CASE WHEN {0} = 88 THEN 0 WHEN {0} NOT IN (77, 99) THEN {0} END AS {0}", ["physhlth", "menthlth"])}
    FROM health_status
"""
CLEANSED_STAGED_TOBACCO = (
    f"FROM {cleansed(TOBACCO, f'(SELECT {integers(TOBACCO.columns)} FROM interviews)')}"
)
CARE_TRIAL = trial(HEALTH_CARE)

TOBACCO_NON_NULL_COUNTS = (
    f"SELECT {format_each('count({0}) AS {0}', TOBACCO.answers)} FROM tobacco_use"
)
DISTINCT_IDENTIFIER_COUNTS = """
    SELECT count(DISTINCT seqno) AS interview_numbers, count(DISTINCT _psu) AS sample_units FROM interviews
"""
NATIONWIDE_MEANS = "SELECT avg(educa) AS education, avg(income2) AS income, avg(employ) AS employment FROM demographic"
INCOME_BY_EDUCATION = (
    "SELECT educa, avg(income2) AS average_income2 FROM demographic GROUP BY educa"
)
INCOME_STDDEV_BY_EDUCATION = "SELECT educa, stddev_samp(income2) AS income2_spread FROM demographic GROUP BY educa"
INCOME_BY_VALID_EDUCATION = f"{INCOME_BY_EDUCATION} HAVING educa <> 9"
HEALTH_MEANS_BY_STATE = format_each(
    f"SELECT avg(_state) AS state, {format_each('avg({0}) AS {0}', HEALTH.answers)} FROM health_status WHERE _state = {{0}}",
    (48, 25),
    " UNION ALL ",
)
