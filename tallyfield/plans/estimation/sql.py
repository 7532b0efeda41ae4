"""DuckDB reference SQL for the results that the estimation queries return or approximate."""

from tallyfield.plans.sql import (
    DISTINCT_INTERVIEWS,
    IS_SMOKER,
    WEIGHT_IN_POUNDS,
    format_each,
)

EXACT_KEY_COUNTS = """
    SELECT survey_year, _state::BIGINT AS _state, count(*) AS row_count, count(DISTINCT seqno) AS interview_numbers,
           count(DISTINCT _psu) AS sample_units, count(DISTINCT (_state, seqno)) AS respondents
    FROM interviews GROUP BY CUBE (survey_year, interviews._state)
"""

BODY_PERCENTILES = f"""
    WITH measures AS (
        SELECT _state, 'pounds' AS measure, {WEIGHT_IN_POUNDS} AS v FROM demographic
        WHERE weight2 BETWEEN 1 AND 9998 AND weight2 NOT IN (7777, 9000)
        UNION ALL
        SELECT _state, 'inches', height3 // 100 * 12 + height3 % 100 FROM demographic WHERE height3 BETWEEN 200 AND 711)
    SELECT _state, measure, pct::BIGINT AS pct, len(sorted) AS row_count,
           sorted[(len(sorted) * pct + 99) // 100] AS estimate
    FROM (SELECT _state, measure, list(v ORDER BY v) AS sorted, unnest([1, 5, 25, 50, 75, 95, 99]) AS pct
          FROM measures GROUP BY _state, measure)
"""

FREQUENT_PROFILES = f"""
    SELECT {format_each("coalesce({0}, 0) AS {0}", ["sex", "marital", "educa", "employ", "income2"])},
           count(*) AS estimated_rows
    FROM demographic GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 0.005 * (SELECT count(*) FROM demographic)
"""

LINKED_CASES = """
    WITH RECURSIVE people AS (SELECT DISTINCT _state, seqno FROM interviews),
    links AS (SELECT _state, seqno AS a, _psu AS b FROM interviews UNION SELECT _state, _psu, seqno FROM interviews),
    reach AS (
        SELECT _state, seqno, seqno AS node FROM people
        UNION SELECT r._state, seqno, b FROM reach r JOIN links l ON l._state = r._state AND a = node)
    SELECT r._state::BIGINT AS _state, r.seqno::BIGINT AS seqno, min(node)::BIGINT AS case_id, count(*) AS case_size
    FROM reach r JOIN people p ON p._state = r._state AND p.seqno = node GROUP BY 1, 2
"""

AGE_ADJUSTED_SMOKING = f"""
    WITH people AS (
        SELECT survey_year, _state::BIGINT AS _state, least((age::INT - 15) // 10, 7) AS band, ({IS_SMOKER})::INT AS y
        FROM {DISTINCT_INTERVIEWS} WHERE age BETWEEN 18 AND 99 AND y IS NOT NULL),
    weighted AS (
        SELECT *, count(*) OVER (PARTITION BY band) / count(*) OVER cell AS w, avg(y) OVER cell AS rate
        FROM people WINDOW cell AS (PARTITION BY survey_year, _state, band))
    SELECT survey_year, _state, count(*) AS known_rows, avg(y) AS crude_rate, sum(w * y) / sum(w) AS adjusted_rate,
           sqrt(sum((w * (y - rate)) ** 2)) / sum(w) AS standard_error
    FROM weighted GROUP BY ALL
"""
