"""Parse the CSV files that shops export to their dashboards, each stored as a single string value.

These files pass through spreadsheets and scripts, so column order and data quality vary. They use
the dashboards' simple dialect: every comma is a delimiter and quoting is not supported. Spark's
CSV source binds columns by position, so this module resolves them by header name instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from cartlens.functions.dates import parse_iso_date, parse_iso_month
from cartlens.functions.rows import union_all
from cartlens.sources.schemas import DATE, INTEGER, MARTS, REAL, TEXT, MartSchema

EXPORTED_MARTS = ("daily_kpi", "monthly_kpi", "daily_segment")

_ASCII_SPACE = " \t\n\v\f\r"
_COUNT_PATTERN = r"\A *[0-9]{1,18} *\z"
_DECIMAL_PATTERN = r"\A *-?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][-+]?[0-9]++)? *\z"


def _parse_csv_columns(
    files_df: DataFrame, csv_column: str, column_names: list[str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per data line, with a string column for each name. Missing fields are null."""
    lines = F.split(
        F.replace(F.btrim(csv_column, F.lit(_ASCII_SPACE)), F.lit("\r\n"), F.lit("\n")),
        "\n",
    )

    def find_header_index(name: Column) -> Column:
        position_from_end = F.array_position(F.reverse("header"), name)
        return F.when(position_from_end > 0, F.size("header") - position_from_end).cast(
            "int"
        )

    fields_sql = ", ".join(
        f"get(cells, get(places, {index})) AS {name}"
        for index, name in enumerate(column_names)
    )
    return (
        files_df.select(*keep, lines.alias("lines"))
        .withColumn("header", F.split(F.get("lines", 0), ","))
        .withColumn("places", F.transform(F.lit(column_names), find_header_index))
        .select(*keep, "places", F.posexplode_outer("lines").alias("line_no", "line"))
        .filter(F.col("line_no") > 0)
        .withColumn("cells", F.split("line", ","))
        # The generator blocks predicate pushdown. Filters pushed below a plain projection would split each line again.
        .selectExpr(*keep, "line_no", f"inline_outer(array(struct({fields_sql})))")
    )


def _cast_field(field: StructField) -> Column:
    """Cast a field's string column to its declared type. Empty or invalid values become null."""
    name = field.name
    if field.dataType == DATE:
        return (
            parse_iso_date(F.col(name))
            if name == "date"
            else parse_iso_month(F.col(name))
        )
    if field.dataType == TEXT:
        return F.expr(f"nullif({name}, '')")
    pattern = _COUNT_PATTERN if field.dataType == INTEGER else _DECIMAL_PATTERN
    return F.expr(
        f"try_cast(IF({name} RLIKE r'{pattern}', {name}, NULL) AS {field.dataType.simpleString()})"
    )


def parse_mart_csv(
    files_df: DataFrame, csv_column: str, mart: MartSchema, keep: Sequence[str]
) -> DataFrame:
    """Parse the CSV file contents in ``csv_column`` into typed mart rows.

    Returns the ``keep`` columns, ``line_no`` (1 for the line after the header) and the mart's
    columns. Lines without a valid period are dropped; any other invalid value becomes null.
    If a header name is duplicated, the last occurrence is used.
    """
    double_columns = [field.name for field in mart.schema if field.dataType == REAL]
    return (
        _parse_csv_columns(files_df, csv_column, mart.columns, keep)
        .withColumns({field.name: _cast_field(field) for field in mart.schema})
        .withColumns(
            {
                name: F.expr(f"IF(abs({name}) < double('inf'), {name}, NULL)")
                for name in double_columns
            }
        )
        .filter(F.isnotnull(mart.period))
    )


def read_mart_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read dashboard CSV files into typed rows of mart ``name``, including ``file`` and ``line_no``."""
    files_df = spark.read.text(path, wholetext=True).withColumn(
        "file", F.col("_metadata.file_path")
    )
    return parse_mart_csv(files_df, "value", MARTS[name], keep=["file"])


def parse_shop_mart(exports: DataFrame, name: str) -> DataFrame:
    """Parse one of :data:`EXPORTED_MARTS` for every shop, keyed by ``shop_id`` and ``line_no``."""
    return parse_mart_csv(
        exports, f"{name}_csv", MARTS[f"{name}_mart"], keep=["shop_id"]
    )


def parse_all_shop_marts(exports: DataFrame) -> DataFrame:
    """Parse and union all three exports, with the mart name in ``mart`` and the date or month in ``period``."""
    mart_dfs = [
        parse_shop_mart(exports, name)
        .withColumnRenamed(MARTS[f"{name}_mart"].period, "period")
        .withColumn("mart", F.lit(name))
        for name in EXPORTED_MARTS
    ]
    _, *columns = MARTS["daily_segment_mart"].columns
    return union_all(mart_dfs).select("shop_id", "mart", "line_no", "period", *columns)
