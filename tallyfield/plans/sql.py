"""DuckDB SQL fragments shared by the ``sql`` modules of the plan packages."""

DISTINCT_INTERVIEWS = "(SELECT DISTINCT * FROM interviews)"

IS_SMOKER = """CASE WHEN smoke100 = 1 AND smokday2 IN (1, 2) THEN true
                    WHEN smoke100 = 2 OR (smoke100 = 1 AND smokday2 = 3) THEN false END"""

_CLEANSING_EXPRESSIONS = {
    "children": "CASE WHEN children > 20 AND children NOT IN (88, 99) THEN 0 ELSE children END",
    "weight2": """CASE WHEN weight2 IN (7777, 9000, 9999) THEN 0
                       WHEN weight2 BETWEEN 9001 AND 9998 THEN (weight2 - 9000) * 22 // 10 ELSE weight2 END""",
    "height3": "CASE WHEN height3 BETWEEN 200 AND 711 THEN height3 // 100 * 12 + height3 % 100 ELSE height3 END",
}

WEIGHT_IN_POUNDS = "CASE WHEN weight2 BETWEEN 9001 AND 9998 THEN (weight2 - 9000) * 22 // 10 ELSE weight2 END"


def format_each(template: str, items, separator: str = ", ") -> str:
    """Format ``template`` with each item as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(item) for item in items)


def integers(columns) -> str:
    """Build a select list that rounds each column and casts it to BIGINT."""
    return format_each("round({0})::BIGINT AS {0}", columns)


def cleansed_answers_sql(answers) -> str:
    """Build a select list that applies the cleansing rules to the answer columns and fills nulls with 0."""
    return ", ".join(
        f"coalesce({_CLEANSING_EXPRESSIONS.get(answer, answer)}, 0) AS {answer}"
        for answer in answers
    )


def cleansed(entity, source: str | None = None) -> str:
    """Build a subquery that cleanses an entity's rows. ``source`` defaults to the distinct rows of its table."""
    source = source or f"(SELECT DISTINCT * FROM {entity.name})"
    return (
        f"(SELECT seqno, _state, {cleansed_answers_sql(entity.answers)} FROM {source})"
    )


def null_outside_range_sql(question: str, low: int, high: int) -> str:
    """Build an expression that returns the answer if it is within the inclusive range, and null otherwise."""
    return f"CASE WHEN {question} BETWEEN {low} AND {high} THEN {question} END"


def counted(question: str, max_count: int = 30) -> str:
    """Build an expression that decodes a count, mapping 88 ("none") to 0 and other out-of-range codes to null."""
    return f"CASE WHEN {question} BETWEEN 1 AND {max_count} THEN {question} WHEN {question} = 88 THEN 0 END"


def share(positive_condition: str, eligible_condition: str) -> str:
    """Build an aggregate for the fraction of rows matching ``positive_condition`` among those matching either."""
    return f"avg(CASE WHEN {positive_condition} THEN 1.0::DOUBLE WHEN {eligible_condition} THEN 0 END)"
