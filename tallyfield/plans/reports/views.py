"""The eight report views over the cleansed entities.

Persistent views require SQL text, so each report is defined in SQL. The same query also runs directly on DataFrames.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyfield.functions.moments import sample_stddev
from tallyfield.operators.pairs import (
    paired_totals,
    paired_totals_sql,
    explode_counts_sql,
)
from tallyfield.operators.shaping import union_with_label, without_codes
from tallyfield.schema import DEMOGRAPHIC, HEALTH, TOBACCO, Entity
from tallyfield.sources.catalog import Layer

# Codes for "unknown", "none" and "refused" that reports exclude. The 0 used to fill nulls is not excluded.
EXCLUDED_CODES = {
    "genhlth": (7, 9),
    "physhlth": (77, 88, 99),
    "menthlth": (77, 88, 99),
    "educa": (9,),
    "employ": (9,),
    "children": (88, 99),
    "income2": (77, 99),
}

TableNames = Mapping[Entity, str]


def _valid_answer_predicate(question: str) -> str:
    return f"{question} NOT IN ({', '.join(map(str, EXCLUDED_CODES[question]))})"


@dataclass(frozen=True)
class SmokingByAnswerReport:
    """Mean smoking-frequency code by state and answer to a question. Set ``counted`` to include ``pair_count``."""

    entity: Entity
    question: str
    counted: bool = False

    @property
    def reads(self) -> tuple[Entity, ...]:
        """The report's input entities."""
        return self.entity, TOBACCO

    def sql(self, tables: TableNames) -> str:
        """Build the view's query, weighting by per-respondent row counts to avoid join fan-out."""
        answers_sql = f"(SELECT * FROM {tables[self.entity]} WHERE {_valid_answer_predicate(self.question)})"
        return f"""
            SELECT _state, {self.question}, {"pair_count," * self.counted} smokday2 / pair_count AS average_smokday2
            FROM ({paired_totals_sql(answers_sql, tables[TOBACCO], [self.question], ["smokday2"])})
        """

    def by_code(self, report_df: DataFrame) -> DataFrame:
        """Rename the answer column to ``code`` for ``build_smoking_overview``."""
        return report_df.toDF("_state", "code", "average_smokday2")


@dataclass(frozen=True)
class SmokingBySexReport:
    """Mean smoking-frequency code for one sex in each state with tobacco rows; null where the cohort is empty."""

    cohort: str
    sex: int
    reads = (DEMOGRAPHIC, TOBACCO)

    def sql(self, tables: TableNames) -> str:
        """Build the view's query. Each tobacco row counts once, even if it matches multiple demographic rows."""
        return f"""
            SELECT _state, sum(total) FILTER (WHERE belongs) / sum(answers) FILTER (WHERE belongs)
                           AS average_smokday2_{self.cohort}
            FROM (SELECT seqno, _state, sum(double(smokday2)) AS total, count(*) AS answers
                  FROM {tables[TOBACCO]} GROUP BY ALL)
            LEFT JOIN (SELECT seqno, _state, true AS belongs FROM {tables[DEMOGRAPHIC]}
                       WHERE sex = {self.sex} GROUP BY seqno, _state) USING (seqno, _state)
            GROUP BY _state
        """

    def by_code(self, report_df: DataFrame) -> DataFrame:
        """Drop states with a null mean and add the sex as ``code`` for ``build_smoking_overview``."""
        means_df = report_df.toDF("_state", "average_smokday2").dropna()
        return means_df.select(
            "_state", lit(self.sex).cast("long").alias("code"), "average_smokday2"
        )


@dataclass(frozen=True)
class IncomeHealthReport:
    """Row-level income bracket and health answer for respondents with a given marital status, for plotting."""

    question: str
    marital: int
    order: tuple[str, ...]
    reads = (DEMOGRAPHIC, HEALTH)

    def sql(self, tables: TableNames) -> str:
        """Build the view's query. Identical pairs are counted and sorted before being exploded back into rows."""
        health_columns = ", ".join(
            answer
            for answer in HEALTH.answers
            if answer in (self.question, *self.order)
        )
        pair_counts_sql = f"""(
            SELECT _state, income2, {health_columns}, sum(incomes * answers) AS pair_count
            FROM (SELECT seqno, _state, income2, count(*) AS incomes,
                         bool_or(bool_or(marital = {self.marital})) OVER (PARTITION BY seqno, _state) AS belongs
                  FROM {tables[DEMOGRAPHIC]} GROUP BY seqno, _state, income2)
            JOIN (SELECT seqno, _state, {health_columns}, count(*) AS answers
                  FROM {tables[HEALTH]} WHERE {_valid_answer_predicate(self.question)} GROUP BY ALL) USING (seqno, _state)
            WHERE belongs AND {_valid_answer_predicate("income2")}
            GROUP BY ALL)"""
        return explode_counts_sql(
            pair_counts_sql,
            ["_state", "income2", self.question],
            ["_state", *self.order],
        )


Report = SmokingByAnswerReport | SmokingBySexReport | IncomeHealthReport

VIEWS: dict[str, Report] = {
    "smoking_by_general_health": SmokingByAnswerReport(HEALTH, "genhlth"),
    "smoking_by_physical_health": SmokingByAnswerReport(HEALTH, "physhlth"),
    "smoking_by_mental_health": SmokingByAnswerReport(HEALTH, "menthlth"),
    "smoking_by_education": SmokingByAnswerReport(DEMOGRAPHIC, "educa"),
    "smoking_in_men": SmokingBySexReport("men", sex=1),
    "smoking_in_women": SmokingBySexReport("women", sex=2),
    "income_health_married": IncomeHealthReport(
        "genhlth", marital=1, order=("income2", "genhlth")
    ),
    "income_mental_divorced": IncomeHealthReport(
        "menthlth", marital=2, order=("genhlth", "income2", "menthlth")
    ),
}


def run_report(report: Report, cleansed_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Run a report on cleansed entity DataFrames without publishing a view."""
    input_dfs = {entity.name: cleansed_dfs[entity] for entity in report.reads}
    spark = cleansed_dfs[report.reads[0]].sparkSession
    return spark.sql(
        report.sql({entity: f"{{{entity.name}}}" for entity in report.reads}),
        **input_dfs,
    )


def publish_view(
    source: Layer, reporting: Layer, name: str, report: Report
) -> DataFrame:
    """Create or replace a view over the cleansed tables in ``source``. The view reflects later table overwrites."""
    tables = {entity: source.qualified(entity.cleansed_name) for entity in report.reads}
    return reporting.publish(name, report.sql(tables))


def publish_views(
    source: Layer, reporting: Layer, names: Iterable[str] = VIEWS
) -> dict[str, DataFrame]:
    """Publish the named views from ``VIEWS``, or all of them by default."""
    return {name: publish_view(source, reporting, name, VIEWS[name]) for name in names}


def build_smoking_overview(views: Mapping[str, DataFrame]) -> DataFrame:
    """Union the smoking views into one DataFrame with ``report``, ``_state``, ``code`` and ``average_smokday2``."""
    smoking_views = {
        name: df
        for name, df in views.items()
        if not isinstance(VIEWS[name], IncomeHealthReport)
    }
    return union_with_label(
        {
            name.split("_", 2)[2]: VIEWS[name].by_code(df)
            for name, df in smoking_views.items()
        },
        "report",
    )


def compute_smoking_stddev(
    answers_df: DataFrame, tobacco_df: DataFrame, question: str
) -> DataFrame:
    """Return the sample standard deviation of ``smokday2`` by state and valid answer, ascending within each state."""
    code = col("smokday2").cast("double")
    valid_answers_df = without_codes(
        answers_df, {question: (0, *EXCLUDED_CODES[question])}
    )
    totals_df = paired_totals(
        valid_answers_df,
        tobacco_df,
        [question],
        {"total": code, "squares": code * code},
    )
    stddev = sample_stddev(col("pair_count"), col("total"), col("squares"))
    stddev_df = totals_df.select(
        "_state", question, stddev.alias("standard_deviation_smokday2")
    )
    return stddev_df.orderBy("_state", "standard_deviation_smokday2", question)
