"""What the reports return, in DuckDB SQL. These form every pair, which the reports themselves never do."""

from tallyfield.plans.sql import cleansed, format_each
from tallyfield.schema import DEMOGRAPHIC, HEALTH, TOBACCO


def pairs(left, right) -> str:
    return f"{cleansed(left)} JOIN {cleansed(right)} USING (_state, seqno)"


def _smoking_by_answer_sql(entity, question: str, left_out: str) -> str:
    return f"""
        SELECT _state, {question}, avg(smokday2) AS average_smokday2
        FROM {pairs(entity, TOBACCO)} WHERE {question} NOT IN ({left_out}) GROUP BY _state, {question}
    """


def _cohort_predicate(condition: str) -> str:
    return f"(_state, seqno) IN (SELECT (_state, seqno) FROM demographic WHERE {condition})"


def _smoking_by_cohort_sql(*cohorts: tuple[str, int]) -> str:
    means = ", ".join(
        f"avg(smokday2) FILTER ({name}) AS average_smokday2_{name}"
        for name, _ in cohorts
    )
    flags = ", ".join(
        f"{_cohort_predicate(f'sex = {sex}')} AS {name}" for name, sex in cohorts
    )
    return f"SELECT _state, {means} FROM (SELECT *, {flags} FROM {cleansed(TOBACCO)}) GROUP BY _state"


def _compare_states_sql(source: str, by: str, answers, prefix: str = "") -> str:
    means = [
        f"avg({answer}) FILTER (_state = {state}) AS {prefix}{answer}_{state}"
        for state in (48, 25)
        for answer in answers
    ]
    return f"""
        SELECT {by}, {", ".join(means)} FROM {source} WHERE _state IN (48, 25)
        GROUP BY {by} HAVING count(DISTINCT _state) = 2
    """


_QUALIFY_LOWEST_TWELVE = (
    "QUALIFY row_number() OVER (PARTITION BY _state ORDER BY {0}) <= 12"
)

SMOKING_BY_GENERAL_HEALTH = _smoking_by_answer_sql(HEALTH, "genhlth", "7, 9")
SMOKING_BY_EDUCATION = _smoking_by_answer_sql(DEMOGRAPHIC, "educa", "9")
SMOKING_BY_CHILDREN = _smoking_by_answer_sql(DEMOGRAPHIC, "children", "88, 99")
SMOKING_BY_PHYSICAL_DAYS = _smoking_by_answer_sql(HEALTH, "physhlth", "77, 88, 99")
SMOKING_BY_MENTAL_DAYS = _smoking_by_answer_sql(HEALTH, "menthlth", "77, 88, 99")
SMOKING_BY_FEWEST_PHYSICAL_DAYS = (
    SMOKING_BY_PHYSICAL_DAYS + _QUALIFY_LOWEST_TWELVE.format("physhlth")
)
SMOKING_BY_FEWEST_MENTAL_DAYS = SMOKING_BY_MENTAL_DAYS + _QUALIFY_LOWEST_TWELVE.format(
    "menthlth"
)

SMOKING_STDDEV_BY_EDUCATION = f"""
    SELECT _state, educa, stddev_samp(smokday2) AS standard_deviation_smokday2
    FROM {pairs(DEMOGRAPHIC, TOBACCO)} WHERE educa NOT IN (0, 9) GROUP BY ALL
"""

SMOKING_IN_MEN = _smoking_by_cohort_sql(("men", 1))
SMOKING_IN_WOMEN = _smoking_by_cohort_sql(("women", 2))
SMOKING_BY_SEX = _smoking_by_cohort_sql(("men", 1), ("women", 2))

SMOKING_OVERVIEW = f"""
    SELECT 'general_health' AS report, _state, genhlth AS code, average_smokday2 FROM ({SMOKING_BY_GENERAL_HEALTH})
    UNION ALL SELECT 'physical_health', * FROM ({SMOKING_BY_PHYSICAL_DAYS})
    UNION ALL SELECT 'mental_health', * FROM ({SMOKING_BY_MENTAL_DAYS})
    UNION ALL SELECT 'education', * FROM ({SMOKING_BY_EDUCATION})
    UNION ALL SELECT 'men', _state, 1, avg(smokday2) FROM {cleansed(TOBACCO)} WHERE {_cohort_predicate("sex = 1")} GROUP BY 2
    UNION ALL SELECT 'women', _state, 2, avg(smokday2) FROM {cleansed(TOBACCO)} WHERE {_cohort_predicate("sex = 2")} GROUP BY 2
"""

INCOME_AND_HEALTH_OF_MARRIED = f"""
    SELECT _state, income2, genhlth FROM {pairs(DEMOGRAPHIC, HEALTH)}
    WHERE {_cohort_predicate("marital = 1")} AND income2 NOT IN (77, 99) AND genhlth NOT IN (7, 9)
"""

INCOME_AND_MENTAL_DAYS_OF_DIVORCED = f"""
    SELECT _state, income2, menthlth FROM {pairs(DEMOGRAPHIC, HEALTH)}
    WHERE {_cohort_predicate("marital = 2")} AND income2 NOT IN (77, 99) AND menthlth NOT IN (77, 88, 99)
"""

DEMOGRAPHIC_MEANS = f"""
    SELECT _state::DOUBLE AS state, avg(educa) AS education, avg(income2) AS income, avg(employ) AS employment
    FROM {cleansed(DEMOGRAPHIC)} GROUP BY ALL
"""
HEALTH_MEANS = f"""
    SELECT _state::DOUBLE AS state, {format_each("avg({0}) AS {0}", HEALTH.answers)} FROM {cleansed(HEALTH)} GROUP BY ALL
"""
TOBACCO_MEANS = f"""
    SELECT _state::DOUBLE AS state, {format_each("avg({0}) AS {0}", TOBACCO.answers)} FROM {cleansed(TOBACCO)} GROUP BY ALL
"""

INCOME_BY_EDUCATION_STATE_COMPARISON = _compare_states_sql(
    cleansed(DEMOGRAPHIC), "educa", ["income2"], "average_"
)
HEALTH_BY_SEX_STATE_COMPARISON = _compare_states_sql(
    pairs(DEMOGRAPHIC, HEALTH), "sex", HEALTH.answers
)
SMOKING_BY_INCOME_STATE_COMPARISON = _compare_states_sql(
    pairs(DEMOGRAPHIC, TOBACCO), "income2", ["smoke100"], "average_"
)
