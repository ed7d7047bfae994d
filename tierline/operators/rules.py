"""Data quality rules stored in a table, so they can change without a release."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, when

from tierline.operators.quality import (
    AllowedValues,
    Check,
    NotNull,
    Unique,
    build_check_report,
)


def check_from_rule(rule: Row, column_types: dict[str, str]) -> Check | None:
    """Build a check from a rule, or return None if the rule is invalid for the given schema."""
    columns = tuple(rule.column_names or ())
    if any(name not in column_types for name in columns):
        return None
    if rule.kind == "not_null":
        return NotNull(rule.check_name, columns)
    if rule.kind == "unique" and columns:
        return Unique(rule.check_name, columns)
    if rule.kind == "allowed_values" and [column_types[name] for name in columns] == [
        "string"
    ]:
        return AllowedValues(rule.check_name, columns[0], tuple(rule.allowed or ()))
    return None


def apply_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Evaluate all rules in a single scan and return `status` and `failed_rows` for each.

    `rules_df` has `check_name`, `kind` (not_null, unique or allowed_values), `column_names` and
    `allowed`. It is configuration, collected to the driver so each rule becomes an expression in
    the query plan. A rule that can't be applied is reported as invalid and doesn't block the others.
    """
    column_types = dict(df.dtypes)
    checks = [check_from_rule(rule, column_types) for rule in rules_df.collect()]
    results_df = build_check_report(df, [check for check in checks if check])
    status = (
        when(col("passed"), "passed")
        .when(~col("passed"), "failed")
        .otherwise("invalid")
    )
    return (
        rules_df.select("check_name")
        .join(results_df, "check_name", "left")
        .select("check_name", status.alias("status"), "failed_rows")
    )
