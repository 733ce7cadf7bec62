"""Filter write requests by action and validate the required arguments of registry requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.text import is_filled
from modelyard.sources.folders import route_by_condition, output_folder
from modelyard.sources.tables import read_table

PROJECT_FIELDS = (
    "name",
    "description",
    "catalog",
    "schema",
    "git_url",
    "training_notebook",
)

_is_provided = F.isnotnull

# Required arguments per registry action, in validation order, each mapped to the predicate it must satisfy.
REQUIRED_ARGUMENTS = {
    "create_project": dict.fromkeys(PROJECT_FIELDS, _is_provided),
    "update_project": dict.fromkeys(("project_id", *PROJECT_FIELDS), _is_provided),
    "delete_project": {"project_id": _is_provided},
    "save_eol": {
        "project_id": _is_provided,
        "name": is_filled,
        "sql_definition": is_filled,
    },
    "delete_eol": {"project_id": _is_provided, "name": is_filled},
    "create_lookup": {"project_id": _is_provided},
    "update_lookup": {
        "lookup_id": _is_provided,
        "name": is_filled,
        "eol_id_text": _is_provided,
    },
    "delete_lookup": {"lookup_id": _is_provided},
    "add_table": {
        "lookup_id": _is_provided,
        "catalog": is_filled,
        "schema": is_filled,
        "table_name": is_filled,
    },
    "remove_table": {"lookup_id": _is_provided, "list_index": _is_provided},
}


def is_action(*actions: str) -> Column:
    """Return a condition that is true when a request's action exactly matches one of ``actions``."""
    return F.col("action").isin(*actions)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``, since a request may be delivered more than once."""
    return requests.dropDuplicates(["request_id"])


def _first_missing_argument(*actions: str) -> Column:
    def find_first_missing(action: str) -> Column:
        return F.coalesce(
            *(
                F.when(~check(F.col(name)), name)
                for name, check in REQUIRED_ARGUMENTS[action].items()
            )
        )

    return F.coalesce(
        *(F.when(is_action(action), find_first_missing(action)) for action in actions)
    )


def accepted(requests: DataFrame, *actions: str) -> DataFrame:
    """Return the requests for the given registry actions that have all required arguments."""
    return requests.filter(
        is_action(*actions) & _first_missing_argument(*actions).isNull()
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return distinct registry requests, with ``lacking`` set to the first missing argument, or null if valid."""
    registry_requests = requests.filter(is_action(*REQUIRED_ARGUMENTS)).distinct()
    return registry_requests.withColumn(
        "lacking", _first_missing_argument(*REQUIRED_ARGUMENTS)
    )


def count_requests_by_value(
    requests: DataFrame, argument: str, output_col: str
) -> DataFrame:
    """Count distinct ``requests`` for each non-null value of ``argument``, returning the value as ``output_col``."""
    non_null = requests.filter(F.isnotnull(argument))
    return non_null.groupBy(F.col(argument).alias(output_col)).agg(
        F.count_distinct("request_id").alias("requests")
    )


@entry_point
def registry_request_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Route registry write requests to the accepted or quarantine table, and return each validation result."""
    validated = validate_requests(read_table(spark, data_dir, "write_requests"))
    folder = output_folder(spark, output_dir, "checked_requests").commit(
        route_by_condition(
            validated,
            F.isnull("lacking"),
            matching="accepted",
            others="quarantine",
            keep_existing=False,
        )
    )
    results = folder.read("accepted").unionByName(folder.read("quarantine"))
    return results.select(
        "request_id", "action", F.isnull("lacking").alias("accepted"), "lacking"
    )
