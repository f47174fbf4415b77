"""Data quality checks. Parquet enforces no constraints, so jobs validate before they write."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, isnull, length, lit

from termlens.errors import BadDataError
from termlens.functions.numbers import sum_or_zero
from termlens.operators.rows import all_not_null, filter_not_null
from termlens.schema import MAX_TEXT_LENGTH


def count_violations(
    df: DataFrame, rules: Mapping[str, Column], key: Sequence[str]
) -> DataFrame:
    """Return ``(rule, violations)`` for each rule, given as a condition matching invalid rows.

    Two primary key checks are added: ``null_key`` counts rows with a null key column, and
    ``repeated_key`` counts duplicates beyond the first row of each non-null key.
    """
    rules = {"null_key": ~all_not_null(*key), **rules}
    counts = df.agg(
        *(count_if(is_violation).alias(rule) for rule, is_violation in rules.items())
    )
    duplicate_counts = (
        filter_not_null(df, *key)
        .groupBy(*key)
        .agg((count("*") - 1).alias("extra"))
        .agg(
            lit("repeated_key").alias("rule"), sum_or_zero("extra").alias("violations")
        )
    )
    return counts.unpivot([], list(rules), "rule", "violations").unionByName(
        duplicate_counts
    )


def constraint_violations(
    df: DataFrame,
    key: Sequence[str],
    not_null: Sequence[str] = (),
    max_length: int = MAX_TEXT_LENGTH,
) -> DataFrame:
    """Count violations of primary key, not-null and string length constraints."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    rules = {f"{name}_null": isnull(name) for name in not_null}
    rules |= {f"{name}_too_long": length(name) > max_length for name in string_cols}
    return count_violations(df, rules, key)


def raise_on_violations(invalid_rows: DataFrame, message: str) -> None:
    """Raise ``BadDataError`` with a few sample rows if ``invalid_rows`` is not empty."""
    if examples := invalid_rows.take(3):
        raise BadDataError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
