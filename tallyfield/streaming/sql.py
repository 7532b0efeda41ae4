"""DuckDB reference queries for the expected output of the streaming jobs after all input is processed."""

from tallyfield.plans.quality.sql import answers_with_codebook_sql
from tallyfield.plans.reports.sql import pairs
from tallyfield.plans.sql import IS_SMOKER, cleansed_answers_sql, format_each, integers
from tallyfield.schema import ENTITY_ANSWERS, HEALTH, TOBACCO

_DISTINCT_MESSAGES = f"""(
    SELECT DISTINCT {integers(["seqno", "_state"])}, message_id, recorded_at, survey_year, {integers(ENTITY_ANSWERS)}
    FROM interview_feed)"""

CLEANSED_MESSAGES = f"SELECT message_id, seqno, _state, {cleansed_answers_sql(ENTITY_ANSWERS)} FROM {_DISTINCT_MESSAGES}"

LATEST_INTERVIEWS = f"""
    SELECT * FROM {_DISTINCT_MESSAGES}
    QUALIFY row_number() OVER (PARTITION BY _state, seqno ORDER BY recorded_at DESC NULLS LAST, message_id DESC) = 1
"""

CODEBOOK_ALERTS = f"""
    SELECT DISTINCT message_id, question, {integers(["_state", "seqno"])}, code
    FROM {answers_with_codebook_sql("interview_feed", "message_id, _state, seqno", ENTITY_ANSWERS)}
    WHERE code IS NOT NULL AND entry_id IS NULL
"""

CURRENT_HEALTH_AVERAGES = f"""
    SELECT _state, count(*) AS respondents, {format_each("avg(coalesce({0}, 0)) AS {0}", HEALTH.answers)}
    FROM ({LATEST_INTERVIEWS}) GROUP BY _state
"""

ROLLING_SMOKING_RATES = f"""
    SELECT _state, monday - days_before AS period_start, count(*) AS message_count, count(smoker) AS known_rows,
           avg(smoker::INT) AS smoking_rate
    FROM (SELECT _state, {IS_SMOKER} AS smoker, unnest([0, 7, 14, 21]) AS days_before,
                 date_trunc('week', make_timestamp(epoch_us(recorded_at)))::DATE AS monday
          FROM {_DISTINCT_MESSAGES} WHERE recorded_at IS NOT NULL)
    GROUP BY ALL
"""

CURRENT_SMOKING_BY_GENERAL_HEALTH = f"""
    SELECT _state, genhlth, count(*) AS pair_count, avg(smokday2) AS average_smokday2
    FROM {pairs(HEALTH, TOBACCO)} WHERE genhlth NOT IN (7, 9) GROUP BY ALL
"""
