"""Discover the built-in queries and index them by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyfield.sources.tables import Inputs

Query = Callable[[SparkSession, Inputs], DataFrame]

TOPICS = (
    *("ingest", "modelling", "cleansing", "quality", "reports", "workflows"),
    *("exploration", "analysis", "estimation", "learning"),
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the public DataFrame-returning functions of a topic's ``queries`` module, in definition order."""
    module = importlib.import_module(f"tallyfield.plans.{topic}.queries")
    local_members = {
        name: member
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module
    }
    return {
        name: function
        for name, function in local_members.items()
        if not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
