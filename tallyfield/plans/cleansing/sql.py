"""DuckDB reference SQL for the cleansing queries."""

from tallyfield.plans.cleansing.recoding import RECODED_QUESTIONS
from tallyfield.plans.sql import WEIGHT_IN_POUNDS, cleansed, format_each
from tallyfield.schema import HEALTH_CARE, DEMOGRAPHIC, HEALTH, TOBACCO

CLEANSED_DEMOGRAPHIC = f"FROM {cleansed(DEMOGRAPHIC, 'demographic')}"
CLEANSED_HEALTH = f"FROM {cleansed(HEALTH, 'health_status')}"
CLEANSED_CARE = f"FROM {cleansed(HEALTH_CARE, 'health_care')}"
CLEANSED_TOBACCO = f"FROM {cleansed(TOBACCO, 'tobacco_use')}"


def trial(entity) -> str:
    sample = f"(FROM {entity.name} ORDER BY _state, seqno, {format_each('{0} NULLS FIRST', entity.answers)} LIMIT 50)"
    return f"FROM {cleansed(entity, sample)}"


DEMOGRAPHIC_TRIAL = trial(DEMOGRAPHIC)

_ANSWER = "SELECT _state, '{0}' AS question, {0} AS v FROM demographic"

CHANGES_PER_RULE = f"""
    WITH answers AS ({format_each(_ANSWER, DEMOGRAPHIC.answers, " UNION ALL ")}),
    judged AS (
        SELECT _state, question, count(*) OVER (PARTITION BY _state, question) AS state_rows,
               CASE WHEN v IS NULL THEN 'null_filled'
                    WHEN question = 'children' AND v > 20 AND v NOT IN (88, 99) THEN 'outlier_reset'
                    WHEN question = 'weight2' AND v IN (7777, 9000, 9999) THEN 'sentinel_zeroed'
                    WHEN question = 'weight2' AND v BETWEEN 9001 AND 9998 THEN 'kilograms_converted'
                    WHEN question = 'height3' AND v BETWEEN 200 AND 711 THEN 'feet_converted' END AS rule_name
        FROM answers)
    SELECT _state, question, rule_name, count(*) AS changed_rows, count(*) / max(state_rows) AS changed_share
    FROM judged WHERE rule_name IS NOT NULL GROUP BY ALL
"""

_INCHES = """CASE WHEN height3 BETWEEN 200 AND 711 THEN height3 // 100 * 12 + height3 % 100
                  WHEN height3 BETWEEN 9001 AND 9998 THEN (height3 - 9000) * 100 // 254 ELSE height3 END"""

HEIGHTS_IN_INCHES = f"""
    SELECT seqno, _state, height3, coalesce({_INCHES}, 0) AS height_inches,
           CASE WHEN height3 IS NULL THEN 'blank' WHEN height3 BETWEEN 200 AND 711 THEN 'imperial'
                WHEN height3 BETWEEN 9001 AND 9998 THEN 'metric' ELSE 'other' END AS given_as
    FROM demographic
"""

IMPUTED_MEASURES = f"""
    WITH measured AS (
        SELECT seqno, _state, sex, CASE WHEN weight2 NOT IN (7777, 9000, 9999) THEN {WEIGHT_IN_POUNDS} END AS p,
               CASE WHEN height3 NOT IN (7777, 9000, 9999) THEN {_INCHES} END AS i
        FROM demographic),
    sorted AS (
        SELECT _state, sex, list(p ORDER BY p) FILTER (p BETWEEN 50 AND 700) AS ps,
               list(i ORDER BY i) FILTER (i BETWEEN 36 AND 95) AS hs
        FROM measured GROUP BY ALL),
    medians AS (SELECT _state, sex, ps[(len(ps) + 1) // 2] AS p, hs[(len(hs) + 1) // 2] AS i FROM sorted)
    SELECT seqno, m._state, m.sex,
           CASE WHEN m.p NOT BETWEEN 50 AND 700 THEN g.p ELSE m.p END AS pounds,
           CASE WHEN m.i NOT BETWEEN 36 AND 95 THEN g.i ELSE m.i END AS inches,
           coalesce(m.p NOT BETWEEN 50 AND 700, false) AS pounds_repaired,
           coalesce(m.i NOT BETWEEN 36 AND 95, false) AS inches_repaired
    FROM measured m JOIN medians g ON m._state = g._state AND m.sex IS NOT DISTINCT FROM g.sex
"""

_RECODED = """
    CASE (SELECT arg_min(code_kind, entry_id) FROM codebook
          WHERE question = '{0}' AND i.{0} BETWEEN code_low AND code_high)
         WHEN 'answer' THEN i.{0}::BIGINT WHEN 'none' THEN 0 END AS {0}"""

RECODED_INTERVIEWS = f"""
    SELECT seqno::BIGINT AS seqno, _state::BIGINT AS _state, survey_year, {format_each(_RECODED, RECODED_QUESTIONS)}
    FROM interviews i
"""
