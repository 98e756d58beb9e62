"""Helpers for validating, combining and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from criticlens.errors import MissingInputError
from criticlens.sources.tables import create_local_dataframe


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `MissingInputError` listing any required columns that are missing from `df`."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingInputError(f"The input lacks the columns {', '.join(missing)}.")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to (`feature`, `value`) rows, dropping nulls, so one scan covers all features."""
    numeric = df.select(*id_cols, *(col(name).cast("double") for name in features))
    unpivoted = numeric.unpivot(list(id_cols), list(features), "feature", "value")
    return unpivoted.where(col("value").isNotNull())


def fill_missing_groups(
    report: DataFrame, key: str, groups: Iterable[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return a row for each of `groups`. Missing groups get 0 in `count_cols` and null elsewhere."""
    expected = create_local_dataframe(
        report.sparkSession, [(name,) for name in groups], f"{key} string"
    )
    return expected.join(report, key, "left").fillna(0, list(count_cols))
