"""DuckDB reference SQL for the ingest queries."""

from tallyfield.plans.sql import format_each
from tallyfield.schema import STAGED_ANSWERS

_NUMBER_PATTERN = "'-?[0-9]{1,15}([.][0-9]+)?'"
_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

_DATA_LINES_CTE = f"""
    split AS (
        SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),)+') THEN
            [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
             FOR f IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)] END AS fields
        FROM survey_csv_lines),
    headers AS (
        SELECT survey_year, file_name, line_no AS header_no, line_text AS header, [lower(f) FOR f IN fields] AS names
        FROM split QUALIFY line_no = min(line_no) OVER (PARTITION BY survey_year, file_name)),
    later AS (SELECT * FROM split JOIN headers USING (survey_year, file_name) WHERE line_no > header_no),
    cells AS (
        SELECT survey_year, file_name, line_no, unnest(names) AS name, unnest(fields) AS field
        FROM later WHERE len(fields) = len(names) AND line_text <> header)
"""

NUMERIC_FIELD_TEMPLATE = "try_cast(max(field) FILTER (name = '{0}') AS DOUBLE) AS {0}"

VALID_LINES_CTE = f"""{_DATA_LINES_CTE},
    good AS (
        SELECT file_name, {format_each(NUMERIC_FIELD_TEMPLATE, ["seqno", "_state"])}, survey_year, {format_each(NUMERIC_FIELD_TEMPLATE, ["_psu", *STAGED_ANSWERS])},
               nullif(max(field) FILTER (name = 'remark'), '') AS remark
        FROM cells GROUP BY survey_year, file_name, line_no
        HAVING bool_and(name = 'remark' OR field = '' OR regexp_full_match(field, {_NUMBER_PATTERN}))
           AND count(*) FILTER (name IN ('seqno', '_state') AND field <> '') = 2)
"""

# Numeric fields from the full-export lines that pass validation against the inferred schema.
INFERRED_NUMERIC_CTE = f"""{_DATA_LINES_CTE.replace("survey_csv_lines", "wide_csv_lines")},
    kinds AS (SELECT *, regexp_full_match(field, {_NUMBER_PATTERN}) AS is_number, field <> '' AND NOT is_number AS is_text
              FROM cells),
    typed AS (SELECT *, sum(is_number::INT - is_text::INT) OVER (PARTITION BY survey_year, name) > 0 AS is_numeric
              FROM kinds),
    numbers AS (
        SELECT survey_year, file_name, line_no, name, if(is_number, field, NULL) AS field FROM typed
        QUALIFY bool_and(if(name IN ('seqno', '_state'), is_number, NOT (is_text AND is_numeric)))
                OVER (PARTITION BY survey_year, file_name, line_no))
"""

STAGED_INTERVIEWS = f"WITH {VALID_LINES_CTE} SELECT * EXCLUDE (file_name) FROM good"

LOAD_AUDIT = f"""
    WITH {VALID_LINES_CTE},
    loaded AS (SELECT survey_year, file_name, count(*) AS n FROM good GROUP BY ALL),
    lines AS (
        SELECT survey_year, file_name, count(*) - 1 AS total, count(*) FILTER (line_text = '') AS empty
        FROM survey_csv_lines GROUP BY ALL)
    SELECT survey_year, file_name, coalesce(n, 0) AS loaded_rows, total - empty - coalesce(n, 0) AS rejected_lines,
           empty AS empty_lines
    FROM lines LEFT JOIN loaded USING (survey_year, file_name)
"""

REJECTS_BY_REASON = f"""
    WITH {_DATA_LINES_CTE},
    verdicts AS (
        SELECT survey_year, file_name, line_no,
               CASE WHEN NOT bool_and(name = 'remark' OR field = '' OR regexp_full_match(field, {_NUMBER_PATTERN}))
                    THEN 'not_a_number'
                    WHEN bool_or(name IN ('seqno', '_state') AND field = '') THEN 'missing_key' END AS verdict
        FROM cells GROUP BY ALL)
    SELECT survey_year, file_name,
           CASE WHEN line_text = header THEN 'header' WHEN fields IS NULL THEN 'broken_quotes'
                WHEN len(fields) <> len(names) THEN 'field_count' ELSE verdict END AS reason, count(*) AS line_count
    FROM later LEFT JOIN verdicts USING (survey_year, file_name, line_no)
    WHERE line_text <> '' AND reason IS NOT NULL GROUP BY ALL
"""

STAGING_TOTALS_AFTER_REPLACEMENT = f"""
    WITH {VALID_LINES_CTE}
    SELECT survey_year, round(_state)::BIGINT AS _state, count(*) AS row_count, count(DISTINCT seqno) AS key_count,
           coalesce(sum(genhlth), 0) AS genhlth_sum
    FROM (SELECT survey_year, _state, seqno, genhlth FROM interviews WHERE survey_year <> 2013
          UNION ALL SELECT survey_year, _state, seqno, genhlth FROM good WHERE survey_year = 2013)
    GROUP BY 1, 2
"""

COLUMN_PROFILE = f"""
    WITH {_DATA_LINES_CTE},
    files AS (SELECT survey_year, name, count(*) AS n FROM headers, unnest(names) AS u(name) GROUP BY ALL),
    kinds AS (
        SELECT survey_year, name, count(*) AS total, count(*) FILTER (field = '') AS empty,
               count(*) FILTER (regexp_full_match(field, {_NUMBER_PATTERN})) AS numbers
        FROM cells GROUP BY ALL),
    first_years AS (SELECT name, min(survey_year) AS first_year FROM files GROUP BY ALL)
    SELECT survey_year, name AS column_name, coalesce(n, 0) AS file_count, coalesce(empty, 0) AS empty_fields,
           coalesce(numbers, 0) AS number_fields, coalesce(total - empty - numbers, 0) AS text_fields,
           CASE WHEN file_count = 0 THEN 'absent' WHEN number_fields + text_fields = 0 THEN 'blank'
                WHEN number_fields > text_fields THEN 'double' ELSE 'string' END AS detected_type,
           survey_year = first_year AND survey_year > (SELECT min(survey_year) FROM headers) AS is_new
    FROM (SELECT *, unnest((SELECT list(DISTINCT survey_year) FROM headers)) AS survey_year FROM first_years)
    LEFT JOIN files USING (survey_year, name) LEFT JOIN kinds USING (survey_year, name)
"""
