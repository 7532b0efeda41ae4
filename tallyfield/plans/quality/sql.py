"""DuckDB reference queries defining the expected results of the data quality checks."""

from tallyfield.plans.modelling.sql import UNIONED_YEARS
from tallyfield.plans.sql import DISTINCT_INTERVIEWS, format_each
from tallyfield.schema import (
    ANSWER_ENTITIES,
    HEALTH_CARE,
    ENTITIES,
    HEALTH,
    STAGED_ANSWERS,
    TOBACCO,
)

PRIMARY_KEYS = format_each(
    """SELECT '{0.name}' AS entity, _state, sum(n)::BIGINT AS row_count, count(*) AS key_count,
              count(*) FILTER (n > 1) AS repeated_keys, row_count = key_count AS is_unique
       FROM (SELECT _state, seqno, count(*) AS n FROM {0.name} GROUP BY ALL) GROUP BY _state""",
    ENTITIES,
    " UNION ALL ",
)

FOREIGN_KEYS = format_each(
    """SELECT '{0.name}' AS child, coalesce(p._state, c._state) AS _state,
              count(*) FILTER (p.seqno = c.seqno) AS matched_pairs, count(*) FILTER (p.seqno IS NULL) AS orphan_rows,
              count(*) FILTER (c.seqno IS NULL) AS childless_rows, orphan_rows = 0 AS passed
       FROM demographic p FULL JOIN {0.name} c ON p._state = c._state AND p.seqno = c.seqno GROUP BY 2""",
    (HEALTH, HEALTH_CARE, TOBACCO),
    " UNION ALL ",
)

KEY_COVERAGE = f"""
    WITH keys AS ({format_each("SELECT '{0.name}' AS source, _state, seqno FROM {0.name}", ENTITIES, " UNION ALL ")})
    SELECT entity, _state, count(DISTINCT seqno) FILTER (source = entity) AS key_count,
           count(DISTINCT seqno) - key_count AS missing_keys,
           key_count < max(key_count) OVER (PARTITION BY _state) AS is_short
    FROM (SELECT *, unnest([{format_each("'{0.name}'", ENTITIES)}]) AS entity FROM keys) GROUP BY entity, _state
"""

CANDIDATE_KEYS = format_each(
    """SELECT survey_year, '{0[0]}' AS candidate, count({0[1]}) AS filled_rows, count(*) - filled_rows AS null_rows,
              count(DISTINCT {0[1]}) AS distinct_values, null_rows = 0 AND distinct_values = filled_rows AS is_key
       FROM interviews GROUP BY survey_year""",
    [("seqno", "seqno"), ("_psu", "_psu"), ("_state+seqno", "(_state, seqno)")],
    " UNION ALL ",
)

JOIN_KEY_PROBES = format_each(
    """SELECT '{0[0]}' AS question, {0[1]}::BIGINT AS left_year, {0[2]}::BIGINT AS right_year,
              count(*) FILTER ({0[0]} IS NULL) AS null_rows, count({0[0]}) AS unmatched_rows
       FROM interviews l WHERE survey_year = {0[1]}
       AND NOT EXISTS (FROM interviews r WHERE r.survey_year = {0[2]} AND r.{0[0]} = l.{0[0]})""",
    [("asthnow", 2011, 2015), ("pregnant", 2012, 2013), ("lastsmk2", 2011, 2014)],
    " UNION ALL ",
)

_CONFLICTING_COLUMN_TEMPLATE = "CASE WHEN count(DISTINCT [{0}]) > 1 THEN '{0}' END"

CONFLICTING_DUPLICATES = " UNION ALL ".join(
    f"""SELECT '{entity.name}' AS entity, _state, seqno, count(*) AS copies, count(DISTINCT t) AS versions,
               concat_ws(',', {format_each(_CONFLICTING_COLUMN_TEMPLATE, sorted(entity.answers))}) AS differing_questions
        FROM {entity.name} t GROUP BY _state, seqno HAVING versions > 1"""
    for entity in ANSWER_ENTITIES
)

TOBACCO_SKIPS = format_each(
    """SELECT _state, '{0[0]}' AS question,
              count({0[0]}) FILTER (applies) AS applies_answered,
              count(*) FILTER (applies) - applies_answered AS applies_blank,
              count({0[0]}) FILTER (NOT applies) AS skipped_answered,
              count(*) FILTER (NOT applies) - skipped_answered AS skipped_blank
       FROM (SELECT *, coalesce({0[1]}, false) AS applies FROM tobacco_use) GROUP BY _state""",
    [("smokday2", "smoke100 = 1"), ("lastsmk2", "smokday2 = 3")],
    " UNION ALL ",
)


def answers_with_codebook_sql(source: str, id_columns: str, questions) -> str:
    """Build a subquery that unpivots the codebook questions in ``source`` and left-joins their codebook entries."""
    columns = ["seqno", "_state", *questions]
    return f"""(
        SELECT a.*, entry_id, code_kind, meaning
        FROM (SELECT row_id, {id_columns}, unnest([{format_each("'{0}'", columns)}]) AS question,
                     unnest([{", ".join(columns)}]) AS code
              FROM (SELECT row_number() OVER () AS row_id, * FROM {source})) a
        LEFT JOIN codebook c ON a.question = c.question AND code BETWEEN code_low AND code_high
        WHERE a.question IN (SELECT question FROM codebook))"""


_ANSWERS = answers_with_codebook_sql(
    "interviews", "seqno, _state, survey_year", ["_psu", *STAGED_ANSWERS]
)

UNLISTED_CODES = f"""
    SELECT question, survey_year, code, count(*) AS row_count, count(DISTINCT _state) AS state_count
    FROM {_ANSWERS} WHERE code IS NOT NULL AND entry_id IS NULL GROUP BY ALL
"""

QUARANTINED_INTERVIEWS = f"""
    SELECT seqno::BIGINT AS seqno, _state::BIGINT AS _state, survey_year, count(*) AS bad_count,
           string_agg(question, ',' ORDER BY question) AS bad_questions
    FROM {_ANSWERS} WHERE code IS NOT NULL AND entry_id IS NULL GROUP BY row_id, 1, 2, 3
"""

ANSWER_FREQUENCIES = f"""
    SELECT survey_year, question, entry_id,
           CASE WHEN code IS NULL THEN 'blank' WHEN entry_id IS NULL THEN 'unlisted' ELSE meaning END AS meaning,
           count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY survey_year, question) AS row_share
    FROM {answers_with_codebook_sql(DISTINCT_INTERVIEWS, "survey_year", ["_psu", *STAGED_ANSWERS])} GROUP BY 1, 2, 3, 4
"""

NONRESPONSE_RATES = f"""
    SELECT _state::BIGINT AS _state, survey_year, question,
           count(*) FILTER (code_kind IN ('answer', 'none')) AS answered,
           count(*) FILTER (code_kind = 'unknown') AS unknown_rows,
           count(*) FILTER (code_kind = 'refused') AS refused_rows,
           count(*) FILTER (code IS NULL) AS blank_rows, count(code) FILTER (entry_id IS NULL) AS unlisted_rows,
           (unknown_rows + refused_rows) / nullif(answered + unknown_rows + refused_rows, 0) AS nonresponse_rate
    FROM {_ANSWERS} GROUP BY 1, 2, 3
"""

_BLANK_SECTION_NAMES = ", ".join(
    f"CASE WHEN {format_each('{0} IS NULL', entity.answers, ' AND ')} THEN '{entity.name}' END"
    for entity in ANSWER_ENTITIES
)

BLANK_SECTIONS = f"""
    SELECT survey_year, _state, concat_ws(',', {_BLANK_SECTION_NAMES}) AS blank_sections, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY survey_year, _state) AS row_share
    FROM ({UNIONED_YEARS}) GROUP BY 1, 2, 3
"""

ANSWER_DRIFT = f"""
    WITH shares AS (
        SELECT survey_year, question, code, count(*) / sum(count(*)) OVER (PARTITION BY survey_year, question) AS part
        FROM {answers_with_codebook_sql(DISTINCT_INTERVIEWS, "survey_year", ["_psu", *STAGED_ANSWERS])} GROUP BY 1, 2, 3),
    changes AS (
        SELECT survey_year, question, code, sum(part) AS change
        FROM (FROM shares UNION ALL SELECT survey_year + 1, question, code, -part FROM shares) GROUP BY ALL)
    SELECT survey_year, question, sum(abs(change)) OVER w / 2 AS drift, code AS most_changed, change AS its_change
    FROM changes
    WHERE survey_year IN (SELECT survey_year FROM shares INTERSECT SELECT survey_year + 1 FROM shares)
    WINDOW w AS (PARTITION BY survey_year, question)
    QUALIFY row_number() OVER (w ORDER BY round(abs(change), 12) DESC, code DESC NULLS LAST) = 1
"""

_COLUMNS = [
    (entity.name, column)
    for entity in ENTITIES
    for column in ("seqno", *entity.answers)
]
_VALUE_ROWS = """SELECT '{0[0]}.{0[1]}' AS name, _state, {0[1]} AS value, count(*) AS n
                 FROM (SELECT DISTINCT * FROM {0[0]}) WHERE {0[1]} IS NOT NULL GROUP BY ALL"""

COLUMN_RELATIONSHIPS = f"""
    WITH names(owner, name) AS (VALUES {format_each("('{0[0]}', '{0[0]}.{0[1]}')", _COLUMNS)}),
    counted AS ({format_each(_VALUE_ROWS, _COLUMNS, " UNION ALL ")}),
    sizes AS (SELECT owner, name, count(n) AS n FROM names LEFT JOIN counted USING (name) GROUP BY ALL),
    shared AS (
        SELECT a.name AS name_a, b.name AS name_b, count(*) AS n, sum(a.n * b.n)::BIGINT AS join_rows,
               if(max(a.n) > 1, 'many', 'one') || '_to_' || if(max(b.n) > 1, 'many', 'one') AS relationship
        FROM counted a JOIN counted b USING (_state, value) GROUP BY 1, 2)
    SELECT a.name AS column_a, b.name AS column_b, a.n AS values_a, b.n AS values_b, coalesce(s.n, 0) AS shared_values,
           coalesce(join_rows, 0) AS join_rows, coalesce(relationship, 'none') AS relationship
    FROM sizes a JOIN sizes b ON a.name < b.name AND a.owner <> b.owner
    LEFT JOIN shared s ON name_a = a.name AND name_b = b.name
"""

SKIP_RULES = f"""
    WITH answers AS MATERIALIZED (
        FROM {answers_with_codebook_sql(DISTINCT_INTERVIEWS, "survey_year", ["_psu", *STAGED_ANSWERS])}),
    inside AS (
        SELECT g.survey_year, g.question AS gate, g.entry_id, o.question AS skipped_question, count(*) AS inside_rows,
               count(*) - count(o.code) AS inside_blank
        FROM answers g JOIN answers o USING (row_id) WHERE g.entry_id IS NOT NULL AND g.question <> o.question
        GROUP BY ALL)
    SELECT *, (sum(inside_rows) OVER w - inside_rows)::BIGINT AS outside_rows,
           (sum(inside_blank) OVER w - inside_blank)::BIGINT AS outside_blank
    FROM inside WINDOW w AS (PARTITION BY survey_year, gate, skipped_question)
    QUALIFY least(inside_rows, outside_rows) >= 30 AND inside_blank >= 0.98 * inside_rows
        AND outside_blank <= 0.8 * outside_rows
"""
