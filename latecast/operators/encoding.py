"""Encode categorical columns and impute missing values. Fitted encoders can be saved and applied to new data.

Ordinal and target encodings store their levels in tables, so they scale to any cardinality. One-hot encoding creates
a feature per level, so its levels are collected to the driver, subject to a cardinality limit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.functions.literals import literal_array, sql_double, sql_text
from latecast.operators.running import with_running_totals
from latecast.operators.selection import exact_quantiles
from latecast.sources.folders import read_json, write_json
from latecast.sources.scratch import materialize, write_scratch_table
from latecast.sources.tables import read_table, write_table

UNSEEN_CODE = -1
MAX_INDICATORS_SETTING = "spark.latecast.maxIndicators"
_DEFAULT_MAX_INDICATORS = 100_000


def _unpivot_levels(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    stack_args = ", ".join(f"{sql_text(name)}, {name}" for name in columns)
    return df.selectExpr(
        *keep, f"stack({len(columns)}, {stack_args}) AS (column_name, level)"
    )


def _get_column_mapping(
    mapping_df: DataFrame, column: str, *extra_exprs: str
) -> DataFrame:
    """Filter a fitted mapping table to one column and rename ``level`` to that column's name."""
    return mapping_df.filter(f"column_name = {sql_text(column)}").selectExpr(
        f"level AS {column}", *extra_exprs
    )


@dataclass(frozen=True)
class OrdinalEncoding:
    """Zero-based codes in sort order, persisted as a table of ``column_name``, ``level`` and ``code``."""

    codes: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], path: str) -> OrdinalEncoding:
        """Index the levels of all columns in one pass and overwrite the table at ``path``."""
        levels_df = materialize(
            _unpivot_levels(df, columns).filter("level IS NOT NULL").distinct()
        )
        ranked_df = with_running_totals(
            levels_df.selectExpr("*", "1 AS n"), ["column_name"], ["level"], ["n"]
        )
        return cls(
            write_table(
                ranked_df.selectExpr("column_name", "level", "int(n_before) AS code"),
                path,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OrdinalEncoding:
        return cls(read_table(spark, path))

    def apply(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_code``. Nulls stay null, and unseen levels are encoded as -1."""
        encoded_df = df
        for name in columns:
            encoded_df = encoded_df.join(
                _get_column_mapping(self.codes, name, f"code AS {name}_code"),
                name,
                "left",
            )
        code_exprs = (
            f"IF({name} IS NULL, NULL, coalesce({name}_code, {UNSEEN_CODE})) AS {name}_code"
            for name in columns
        )
        return encoded_df.selectExpr(*df.columns, *code_exprs)


@dataclass(frozen=True)
class OneHotEncoding:
    """One binary feature per level of each column. Levels are sorted by code point, with None last if included."""

    levels: Mapping[str, Sequence[str | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        null_is_level: bool,
        limit: int | None = None,
    ) -> OneHotEncoding:
        """Collect the levels of all columns in one pass. Raise if they exceed ``limit`` (default: the session config)."""
        limit = limit or int(
            df.sparkSession.conf.get(
                MAX_INDICATORS_SETTING, str(_DEFAULT_MAX_INDICATORS)
            )
        )
        levels_df = _unpivot_levels(df, columns).distinct()
        if not null_is_level:
            levels_df = levels_df.filter("level IS NOT NULL")
        level_rows = (
            levels_df.orderBy(F.asc_nulls_last("level")).limit(limit + 1).collect()
        )
        if len(level_rows) > limit:
            hint = (
                f"use an ordinal or target encoding, or raise {MAX_INDICATORS_SETTING}"
            )
            raise ValueError(f"{list(columns)} have over {limit} levels; {hint}")
        return cls(
            {
                name: [row.level for row in level_rows if row.column_name == name]
                for name in columns
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, {"levels": self.levels, "names": self.names})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OneHotEncoding:
        return cls(read_json(spark, path)["levels"])

    @property
    def names(self) -> list[str]:
        """Indicator names in the form ``<column>_<level>``, with ``nan`` for the null level."""
        return [
            f"{column}_{'nan' if level is None else level}"
            for column, levels in self.levels.items()
            for level in levels
        ]

    def position(self, column: str) -> Column:
        """Return the zero-based index of a row's value in the levels of ``column``, or null if it is unseen."""
        levels = self.levels[column]
        one_based_position = F.array_position(
            literal_array(levels, "string"), F.col(column)
        ).cast("int")
        null_position = levels.index(None) if None in levels else None
        return F.when(F.isnull(column), null_position).otherwise(
            F.nullifzero(one_based_position) - 1
        )

    def positions(self, first: int = 0) -> list[Column]:
        """For each column, return the index of the row's active indicator among all indicators, offset by ``first``."""
        positions = []
        for column, levels in self.levels.items():
            positions.append(self.position(column) + first)
            first += len(levels)
        return positions

    def dense(self, column: str) -> Column:
        """Return the one-hot encoding of a column as a dense array of 0s and 1s."""
        levels = literal_array(self.levels[column], "string")
        return F.transform(
            levels, lambda level: level.eqNullSafe(F.col(column)).cast("int")
        )

    def with_hot_features(self, df: DataFrame, first: int = 0) -> DataFrame:
        """Add the sparse representation: ``hot_positions`` and ``hot_names`` of the active indicators."""
        names = literal_array(self.names, "string")
        # Unlike array_compact, array_remove supports codegen, so the position lookups stay in generated code.
        hot_positions = F.array_remove(
            F.array(*(F.coalesce(pos, F.lit(-1)) for pos in self.positions(first))), -1
        )
        hot_names = F.transform("hot_positions", lambda pos: F.get(names, pos - first))
        return df.withColumn("hot_positions", hot_positions).withColumn(
            "hot_names", hot_names
        )


def with_out_of_fold_target_encoding(
    df: DataFrame, columns: Sequence[str], fold_col: str
) -> DataFrame:
    """Add ``<column>_te``: the mean label of the rows with the same level in the other folds.

    Excluding a row's own fold avoids target leakage. Nulls and levels absent from the other folds get the global mean.
    A single aggregation covers all columns and folds. ``df`` is scanned twice.
    """

    def sum_out_of_fold(count_col: str) -> str:
        return f"sum({count_col}) OVER (PARTITION BY column_name, level) - {count_col}"

    rates_df = write_scratch_table(
        _unpivot_levels(df, columns, keep=[fold_col, "is_late"])
        .groupBy("column_name", "level", fold_col)
        .agg(F.expr("count(*) AS items"), F.expr("sum(is_late) AS late"))
        .selectExpr(
            "*",
            f"try_divide({sum_out_of_fold('late')}, {sum_out_of_fold('items')}) AS rate",
        ),
        "rates",
    )
    global_mean = sql_double(rates_df.selectExpr("sum(late) / sum(items)").first()[0])
    encoded_df = df
    for name in columns:
        encoded_df = encoded_df.join(
            _get_column_mapping(rates_df, name, fold_col, f"rate AS {name}_te"),
            [name, fold_col],
            "left",
        )
    return encoded_df.selectExpr(
        *df.columns,
        *(f"coalesce({name}_te, {global_mean}) AS {name}_te" for name in columns),
    )


@dataclass(frozen=True)
class NullImputer:
    """Imputes nulls with a fill value per numeric column. A fill value of None leaves nulls unchanged."""

    values: Mapping[str, float | None]

    @classmethod
    def medians(cls, train_df: DataFrame, columns: Sequence[str]) -> NullImputer:
        """Fit on the exact medians of a materialized table, averaging the two middle values for even counts."""
        return cls(exact_quantiles(train_df, dict.fromkeys(columns, 0.5)))

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, dict(self.values))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NullImputer:
        return cls(read_json(spark, path))

    def filled(self, column: str) -> str:
        """Return a SQL expression that casts the column to double and imputes its nulls."""
        return f"coalesce(double({column}), {sql_double(self.values.get(column))})"

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their imputed values and add ``missing_count``, the row's original null count."""
        missing_count = F.expr(
            " + ".join(f"int({name} IS NULL)" for name in self.values)
        )
        return df.withColumns(
            {
                "missing_count": missing_count,
                **{name: F.expr(self.filled(name)) for name in self.values},
            }
        )
