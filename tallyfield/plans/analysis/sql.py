"""DuckDB reference SQL defining the expected results of the descriptive statistics queries."""

from itertools import combinations

from tallyfield.plans.ingest.sql import NUMERIC_FIELD_TEMPLATE, INFERRED_NUMERIC_CTE
from tallyfield.plans.sql import (
    DISTINCT_INTERVIEWS,
    IS_SMOKER,
    WEIGHT_IN_POUNDS,
    counted,
    format_each,
    share,
    null_outside_range_sql,
)

_DEDUPED_INTERVIEWS_CTE = (
    f"once AS (SELECT * REPLACE (_state::BIGINT AS _state) FROM {DISTINCT_INTERVIEWS})"
)
_POOR_HEALTH_SHARE = share("genhlth IN (4, 5)", "genhlth BETWEEN 1 AND 5")
_INCHES = """CASE WHEN height3 BETWEEN 200 AND 711 THEN height3::BIGINT // 100 * 12 + height3 % 100
                  WHEN height3 BETWEEN 9001 AND 9998 THEN (height3::BIGINT - 9000) * 100 // 254 END"""

_ORDINAL_ANSWER_EXPRS = {
    "age": null_outside_range_sql("age", 18, 99),
    "children": counted("children", 20),
    "educa": null_outside_range_sql("educa", 1, 6),
    "genhlth": null_outside_range_sql("genhlth", 1, 5),
    "income2": null_outside_range_sql("income2", 1, 8),
    "menthlth": counted("menthlth"),
    "physhlth": counted("physhlth"),
    "poorhlth": counted("poorhlth"),
}


def _join_on_key_sql(*tables: str) -> str:
    first, *others = (f"(SELECT DISTINCT * FROM {table})" for table in tables)
    return first + format_each(" JOIN {0} USING (_state, seqno)", others, "")


HEALTH_TREND = f"""
    WITH {_DEDUPED_INTERVIEWS_CTE},
    years AS (
        SELECT _state, survey_year, count(*) AS row_count, avg({_ORDINAL_ANSWER_EXPRS["genhlth"]}) AS mean_genhlth,
               avg({_ORDINAL_ANSWER_EXPRS["physhlth"]}) AS mean_physical_days, avg({_ORDINAL_ANSWER_EXPRS["menthlth"]}) AS mean_mental_days
        FROM once GROUP BY ALL)
    SELECT y.*, p.mean_genhlth AS previous_mean_genhlth
    FROM years y LEFT JOIN years p ON p._state = y._state AND p.survey_year = y.survey_year - 1
"""

SMOKING_PREVALENCE = f"""
    WITH {_DEDUPED_INTERVIEWS_CTE}
    SELECT survey_year, _state, count(*) AS known_rows, count(*) FILTER ({IS_SMOKER}) AS smokers,
           smokers / known_rows AS prevalence, sqrt(prevalence * (1 - prevalence) / known_rows) AS standard_error,
           rank() OVER (PARTITION BY survey_year ORDER BY prevalence DESC) AS state_rank
    FROM once WHERE {IS_SMOKER} IS NOT NULL GROUP BY survey_year, _state
"""

_MOMENTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS measure, _state, count(v) AS n, avg(v) AS mean, var_samp(v) AS variance
        FROM (SELECT _state, {_ORDINAL_ANSWER_EXPRS[name]} AS v FROM once) GROUP BY _state HAVING n >= 2"""
    for name in ("genhlth", "educa", "income2", "physhlth", "menthlth")
)

STATE_DIFFERENCES = f"""
    WITH {_DEDUPED_INTERVIEWS_CTE}, moments AS ({_MOMENTS})
    SELECT measure, a._state AS state_a, b._state AS state_b, a.n AS rows_a, b.n AS rows_b, a.mean AS mean_a,
           b.mean AS mean_b, sqrt(a.variance / a.n + b.variance / b.n) AS standard_error,
           abs(a.mean - b.mean) > 1.96 * nullif(standard_error, 0) AS differs
    FROM moments a JOIN moments b USING (measure) WHERE a._state < b._state
"""

_PREVENTION = format_each(
    "SELECT '{0[0]}' AS question, survey_year, _state, {0[0]} = 1 AS yes FROM once WHERE {0[0]} BETWEEN 1 AND {0[1]}",
    [("hivtst6", 2), ("flushot6", 2), ("seatbelt", 5)],
    " UNION ALL ",
)

STATE_VERSUS_REST = f"""
    WITH {_DEDUPED_INTERVIEWS_CTE},
    states AS (
        SELECT question, survey_year, _state, count(*) AS n, count(*) FILTER (yes) AS y
        FROM ({_PREVENTION}) GROUP BY ALL)
    SELECT s.question, s.survey_year, s._state, s.n AS answered, s.y / s.n AS state_share,
           coalesce(sum(r.n), 0)::BIGINT AS rest_answered, sum(r.y) / sum(r.n) AS rest_share
    FROM states s
    LEFT JOIN states r ON r.question = s.question AND r.survey_year = s.survey_year AND r._state <> s._state
    GROUP BY ALL
"""

COMPARISON_BY_ATTEMPTS = f"""
    WITH {_DEDUPED_INTERVIEWS_CTE}
    SELECT survey_year, _state, nattmpts >= 5 AS many_attempts, count(*) AS row_count,
           avg({_ORDINAL_ANSWER_EXPRS["age"]}) AS mean_age, {_POOR_HEALTH_SHARE} AS poor_health_share,
           {share("smoke100 = 1", "smoke100 = 2")} AS ever_smoked_share
    FROM once WHERE nattmpts IS NOT NULL GROUP BY ALL
"""

HEALTH_CUBE = f"""
    WITH {_DEDUPED_INTERVIEWS_CTE}
    SELECT _state, survey_year, sex, educa, count(*) AS row_count, count(DISTINCT (_state, seqno)) AS respondents,
           {_POOR_HEALTH_SHARE} AS poor_health_share, {share("hlthpln1 = 2", "hlthpln1 = 1")} AS uninsured_share
    FROM (SELECT * REPLACE (coalesce(sex, 0)::BIGINT AS sex, coalesce(educa, 0)::BIGINT AS educa) FROM once)
    GROUP BY CUBE (_state, survey_year, sex, educa) HAVING row_count > 0
"""

_FACTOR_MAX_CODES = {
    "smoke100": 2,
    "smokday2": 3,
    "usenow3": 3,
    "seatbelt": 5,
    "hlthpln1": 2,
    "educa": 6,
    "income2": 8,
}
_OUTCOME_THRESHOLDS = {"genhlth": 4, "physhlth": 14, "menthlth": 14}

FACTOR_ASSOCIATIONS = f"""
    WITH {_DEDUPED_INTERVIEWS_CTE},
    factors AS (
        SELECT *, unnest([{format_each("'{0}'", _FACTOR_MAX_CODES)}]) AS factor,
               unnest([{", ".join(null_outside_range_sql(name, 1, max_code) for name, max_code in _FACTOR_MAX_CODES.items())}]) AS code FROM once),
    outcomes AS (
        SELECT factor, code, unnest([{format_each("'{0}'", _OUTCOME_THRESHOLDS)}]) AS outcome,
               unnest([{", ".join(f"{_ORDINAL_ANSWER_EXPRS[name]} >= {threshold}" for name, threshold in _OUTCOME_THRESHOLDS.items())}]) AS bad
        FROM factors),
    cells AS (SELECT *, count(*) AS n FROM outcomes WHERE code IS NOT NULL AND bad IS NOT NULL GROUP BY ALL),
    expected AS (
        SELECT factor, outcome, code, bad, total, by_code * by_class / total AS e
        FROM (SELECT factor, outcome, code, sum(n) AS by_code FROM cells GROUP BY ALL)
        JOIN (SELECT factor, outcome, bad, sum(n) AS by_class FROM cells GROUP BY ALL) USING (factor, outcome)
        JOIN (SELECT factor, outcome, sum(n) AS total FROM cells GROUP BY ALL) USING (factor, outcome)),
    tests AS (
        SELECT factor, outcome, total, sum((coalesce(n, 0) - e) ** 2 / e) AS statistic,
               nullif((count(DISTINCT code) - 1) * (count(DISTINCT bad) - 1), 0) AS freedom
        FROM expected LEFT JOIN cells USING (factor, outcome, code, bad) GROUP BY ALL)
    SELECT factor, outcome, coalesce(total, 0)::BIGINT AS row_count, if(freedom > 0, statistic, NULL) AS chi_square,
           freedom AS degrees_of_freedom, sqrt(chi_square / total) AS cramers_v
    FROM (SELECT factor, unnest([{format_each("'{0}'", _OUTCOME_THRESHOLDS)}]) AS outcome
          FROM unnest([{format_each("'{0}'", _FACTOR_MAX_CODES)}]) AS u(factor))
    LEFT JOIN tests USING (factor, outcome)
"""

ANSWER_CORRELATIONS = f"""
    WITH {_DEDUPED_INTERVIEWS_CTE}, answers AS (SELECT survey_year, {format_each("{0[1]} AS {0[0]}", _ORDINAL_ANSWER_EXPRS.items())} FROM once)
""" + format_each(
    """SELECT survey_year, '{0[0]}' AS question_a, '{0[1]}' AS question_b, count({0[0]} + {0[1]}) AS row_count,
              nullif(corr({0[0]}, {0[1]}), 'NaN'::DOUBLE) AS correlation FROM answers GROUP BY survey_year""",
    combinations(_ORDINAL_ANSWER_EXPRS, 2),
    " UNION ALL ",
)

LIFESTYLE_RISKS = f"""
    WITH {_DEDUPED_INTERVIEWS_CTE},
    measured AS (
        SELECT *, {_INCHES} AS inches,
               CASE WHEN weight2 BETWEEN 9001 AND 9998 THEN floor((weight2 - 9000) * 2.2) ELSE weight2 END AS pounds
        FROM once),
    habits AS (
        SELECT *, unnest(['smoking', 'smokeless_tobacco', 'not_always_belted', 'obesity']) AS habit,
               unnest([{IS_SMOKER}, {null_outside_range_sql("usenow3", 1, 3)} < 3, {null_outside_range_sql("seatbelt", 1, 5)} <> 1,
                       703 * {null_outside_range_sql("pounds", 50, 700)} >= 30 * {null_outside_range_sql("inches", 36, 95)} ** 2]) AS exposed
        FROM measured),
    cases AS (
        SELECT survey_year, habit, exposed, unnest(['genhlth', 'physhlth', 'menthlth']) AS outcome,
               unnest([{_ORDINAL_ANSWER_EXPRS["genhlth"]} > 3, {counted("physhlth")} > 13, {counted("menthlth")} > 13]) AS bad
        FROM habits),
    counts AS (
        SELECT survey_year, habit, outcome, count(*) FILTER (exposed) AS n1, count(*) FILTER (NOT exposed) AS n0,
               count(*) FILTER (exposed AND bad) AS a, count(*) FILTER (NOT exposed AND bad) AS c,
               CASE WHEN a > 0 AND c > 0 THEN sqrt((1 / a - 1 / n1) + (1 / c - 1 / n0)) END AS log_error
        FROM cases WHERE exposed IS NOT NULL AND bad IS NOT NULL GROUP BY survey_year, habit, outcome)
    SELECT survey_year, habit, outcome, n1 AS exposed_rows, n0 AS other_rows, a / nullif(n1, 0) AS exposed_risk,
           c / nullif(n0, 0) AS other_risk, exposed_risk / nullif(other_risk, 0) AS risk_ratio,
           risk_ratio * exp(-1.96 * log_error) AS ci_low, risk_ratio * exp(1.96 * log_error) AS ci_high
    FROM counts
"""

CARE_ACCESS = f"""
    SELECT _state, genhlth, count(*) AS pair_count, {share("hlthpln1 = 2", "hlthpln1 = 1")} AS uninsured_share,
           {share("persdoc2 = 3", "persdoc2 IN (1, 2)")} AS no_doctor_share,
           {share("medcost = 1", "medcost = 2")} AS cost_barrier_share,
           {share("checkup1 = 1", "checkup1 IN (2, 3, 4, 8)")} AS recent_checkup_share
    FROM {_join_on_key_sql("health_care", "health_status")} WHERE genhlth BETWEEN 1 AND 5 GROUP BY ALL
"""

BODY_MASS = f"""
    SELECT _state, smoking, count(*) AS pair_count, avg(703 * pounds / (inches * inches)) AS mean_index,
           {share("703 * pounds >= 30 * inches * inches", "true")} AS obese_share
    FROM (SELECT _state, {WEIGHT_IN_POUNDS} AS pounds, {_INCHES} AS inches,
                 CASE WHEN smoke100 = 2 THEN 'never' WHEN {IS_SMOKER} THEN 'current'
                      WHEN NOT {IS_SMOKER} THEN 'former' END AS smoking
          FROM {_join_on_key_sql("demographic", "tobacco_use")})
    WHERE smoking IS NOT NULL AND pounds BETWEEN 50 AND 700 AND inches BETWEEN 36 AND 95 GROUP BY ALL
"""

SMOKING_ODDS_RATIOS = f"""
    WITH records AS (
        SELECT _state, sex, educa, genhlth >= 4 AS poor, {IS_SMOKER} AS smoker
        FROM {_join_on_key_sql("demographic", "health_status", "tobacco_use")}
        WHERE sex IN (1, 2) AND educa BETWEEN 1 AND 6 AND genhlth BETWEEN 1 AND 5 AND smoker IS NOT NULL),
    strata AS (
        SELECT _state, count(*) AS n, count(*) FILTER (poor AND smoker) AS a,
               count(*) FILTER (NOT poor AND smoker) AS b,
               count(*) FILTER (poor AND NOT smoker) AS c, n - a - b - c AS d
        FROM records GROUP BY _state, sex, educa)
    SELECT _state, sum(n)::BIGINT AS record_count, sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
           sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
    FROM strata GROUP BY _state
"""

PREVALENCE_BY_ANSWER = f"""
    WITH {INFERRED_NUMERIC_CTE},
    people AS (SELECT survey_year, file_name, line_no, {format_each(NUMERIC_FIELD_TEMPLATE, ["seqno", "_state"])} FROM numbers GROUP BY ALL),
    records AS (
        SELECT DISTINCT survey_year, c.name AS health_condition, question AS factor, entry_id, _state, seqno,
               c.field::DOUBLE = 1 AS yes
        FROM people JOIN numbers c USING (survey_year, file_name, line_no)
        JOIN numbers f USING (survey_year, file_name, line_no)
        JOIN codebook ON question = f.name AND f.field::DOUBLE BETWEEN code_low AND code_high
        WHERE c.name IN ('cancer', 'diabetes', 'highchol') AND c.field::DOUBLE IN (1, 2)
          AND code_kind IN ('answer', 'none')),
    counts AS (
        SELECT survey_year, health_condition, factor, entry_id, count(*) AS record_count, count(*) FILTER (yes) AS yes
        FROM records GROUP BY ALL)
    SELECT * EXCLUDE (yes), yes / record_count AS prevalence,
           prevalence * (sum(record_count) OVER w - record_count) / nullif(sum(yes) OVER w - yes, 0) AS prevalence_ratio
    FROM counts WINDOW w AS (PARTITION BY survey_year, health_condition, factor)
"""
