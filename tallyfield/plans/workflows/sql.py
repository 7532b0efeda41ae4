"""DuckDB SQL for the expected results of the end-to-end workflows."""

from tallyfield.plans.ingest.sql import (
    NUMERIC_FIELD_TEMPLATE,
    INFERRED_NUMERIC_CTE,
    VALID_LINES_CTE,
)
from tallyfield.plans.modelling.sql import union_years_sql
from tallyfield.plans.sql import cleansed, format_each
from tallyfield.schema import (
    ANSWER_ENTITIES,
    DEMOGRAPHIC,
    ENTITY_ANSWERS,
    HEALTH,
    KEY,
    REPORTED_ENTITIES,
    TOBACCO,
)


def _modelled_cte(states: str) -> str:
    return f"""
        WITH {VALID_LINES_CTE},
        modelled AS (FROM ({union_years_sql("good")}) WHERE _state IN ({states}) AND survey_year BETWEEN 2011 AND 2013)
    """


def _cleansed_entity_sql(entity) -> str:
    return cleansed(
        entity, f"(SELECT DISTINCT {', '.join(entity.columns)} FROM modelled)"
    )


def _refreshed_entities_sql(state: int, entities) -> str:
    queries = (
        f"SELECT '{entity.name}' AS entity, * FROM {_cleansed_entity_sql(entity)}"
        for entity in entities
    )
    return _modelled_cte(str(state)) + " UNION ALL BY NAME ".join(queries)


REFRESHED_REPORTED_ENTITIES = _refreshed_entities_sql(25, REPORTED_ENTITIES)
REFRESHED_ANSWER_ENTITIES = _refreshed_entities_sql(48, ANSWER_ENTITIES)

_IS_UNIQUE_EXPR = "count(*) = count(DISTINCT seqno) AS is_unique"

STATE_OVERVIEW = f"""
    {_modelled_cte("48, 25")}
    SELECT _state, respondents, d.is_unique AND h.is_unique AND t.is_unique AS keys_unique,
           education, income, employment, {", ".join(HEALTH.answers + TOBACCO.answers)}
    FROM (SELECT _state, {_IS_UNIQUE_EXPR}, count(DISTINCT seqno) AS respondents, avg(educa) AS education,
                 avg(income2) AS income, avg(employ) AS employment FROM {_cleansed_entity_sql(DEMOGRAPHIC)} GROUP BY ALL) d
    JOIN (SELECT _state, {_IS_UNIQUE_EXPR}, {format_each("avg({0}) AS {0}", HEALTH.answers)}
          FROM {_cleansed_entity_sql(HEALTH)} GROUP BY ALL) h USING (_state)
    JOIN (SELECT _state, {_IS_UNIQUE_EXPR}, {format_each("avg({0}) AS {0}", TOBACCO.answers)}
          FROM {_cleansed_entity_sql(TOBACCO)} GROUP BY ALL) t USING (_state)
"""


def _smoking_report_sql(report: str, entity, question: str, excluded_codes: str) -> str:
    return f"""
        SELECT '{report}' AS report, _state, {question} AS code, count(*) AS pair_count,
               avg(smokday2) AS average_smokday2
        FROM {_cleansed_entity_sql(entity)} JOIN {_cleansed_entity_sql(TOBACCO)} USING (_state, seqno)
        WHERE {question} NOT IN ({excluded_codes}) GROUP BY ALL
    """


SMOKING_IN_DETECTED_EXPORTS = f"""
    WITH {INFERRED_NUMERIC_CTE},
    loaded AS (
        SELECT survey_year, {format_each(NUMERIC_FIELD_TEMPLATE, [*KEY, "employ1", *ENTITY_ANSWERS])} FROM numbers
        WHERE survey_year BETWEEN 2011 AND 2013 GROUP BY survey_year, file_name, line_no),
    modelled AS ({union_years_sql("loaded")})
    {_smoking_report_sql("general_health", HEALTH, "genhlth", "7, 9")}
    UNION ALL {_smoking_report_sql("employment", DEMOGRAPHIC, "employ", "9")}
"""


def _state_means_after_run_sql(
    run_no: int, states: str, row_filter: str, loaded_files_filter: str
) -> str:
    return f"""(
        WITH modelled AS (FROM ({union_years_sql(f"(FROM landed WHERE {row_filter})")}) WHERE _state IN ({states}))
        SELECT {run_no}::BIGINT AS run_no, _state,
               (SELECT count(DISTINCT survey_year) FROM files WHERE {loaded_files_filter}) AS years_loaded, educa, genhlth, smokday2
        FROM (SELECT _state, avg(educa) AS educa FROM {_cleansed_entity_sql(DEMOGRAPHIC)} GROUP BY ALL)
        JOIN (SELECT _state, avg(genhlth) AS genhlth FROM {_cleansed_entity_sql(HEALTH)} GROUP BY ALL) USING (_state)
        JOIN (SELECT _state, avg(smokday2) AS smokday2 FROM {_cleansed_entity_sql(TOBACCO)} GROUP BY ALL) USING (_state))"""


STATE_MEANS_AFTER_EACH_RUN = f"""
    WITH {VALID_LINES_CTE},
    files AS (
        SELECT survey_year, file_name,
               survey_year = 2013 AND file_name = max(file_name) OVER (PARTITION BY survey_year) AS late
        FROM headers WHERE survey_year BETWEEN 2011 AND 2013),
    landed AS (FROM good JOIN files USING (survey_year, file_name))
    {_state_means_after_run_sql(1, "25", "NOT late", "NOT late")}
    UNION ALL {_state_means_after_run_sql(2, "25", "NOT late", "late")} UNION ALL {_state_means_after_run_sql(2, "48", "true", "late")}
    UNION ALL {_state_means_after_run_sql(3, "25, 48", "true", "false")}
"""
