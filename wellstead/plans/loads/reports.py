"""Run a Spark SQL script against a warehouse and publish each query result as a report.

Statements are separated by semicolons. A ``-- report: NAME`` comment line in a statement names its
report; the default name is ``query_N``, where N is the statement's position in the script.
"""

import re
from collections.abc import Mapping
from functools import partial, reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, create_map, explode, lit
from pyspark.sql.types import NumericType

from wellstead.plans.loads.setup import register_views
from wellstead.runtime import run_concurrently
from wellstead.sources.exports import export_parquet
from wellstead.sources.files import HadoopFileSystem
from wellstead.sources.warehouse import Warehouse

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT_RE = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)
_REPORT_NAME_RE = re.compile(r"^\s*--\s*report:\s*(\w+)\s*$", re.MULTILINE)


def read_sql_script(spark: SparkSession, path: str | None = None) -> dict[str, str]:
    """Return a script's statements keyed by report name. Defaults to the four standard queries."""
    if path is None:
        script = (
            files(__package__)
            .joinpath("standard_reports.sql")
            .read_text(encoding="utf-8")
        )
    elif (fs := HadoopFileSystem(spark, path)).is_file(path):
        script = fs.read_text(path)
    else:
        raise LookupError(f"There is no script file {path}.")
    statements = {}
    for statement in _STATEMENT_RE.findall(script):
        if re.sub(_COMMENT_PATTERN, "", statement, flags=re.DOTALL).strip():
            name_match = _REPORT_NAME_RE.search(statement)
            name = name_match[1] if name_match else f"query_{len(statements) + 1}"
            if name in statements:
                raise ValueError(f"{path} has two reports named {name}.")
            statements[name] = statement
    return statements


def publish_reports(
    warehouse: Warehouse, statements: Mapping[str, str], out_dir: str
) -> dict[str, DataFrame]:
    """Write each result to ``<out_dir>/reports/<name>.parquet`` and return the reports as read back.

    All queries read the same commit, and each overwrites any existing report of the same name.
    Statements with no result set, such as a view definition for later queries, produce no report.
    """
    register_views(warehouse)
    results = {
        name: warehouse.spark.sql(statement) for name, statement in statements.items()
    }
    writes = {
        name: partial(export_parquet, df, f"{out_dir}/reports/{name}.parquet")
        for name, df in results.items()
        if df.columns
    }
    if not writes:
        raise ValueError("The script holds no query.")
    return dict(zip(writes, run_concurrently(warehouse.spark, *writes.values())))


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all reports into one table with a row per input row and metric, including nulls.

    Every numeric column except ``year`` is a metric. The remaining columns, apart from
    ``state_code``, are concatenated into the ``item`` label.
    """
    return reduce(
        DataFrame.union, (_unpivot_report(name, df) for name, df in reports.items())
    )


def _unpivot_report(report_name: str, df: DataFrame) -> DataFrame:
    state_code = lit(None)
    labels = []
    metric_entries = []
    for field in df.schema:
        column = col(f"`{field.name.replace('`', '``')}`")
        if field.name == "state_code":
            state_code = column
        elif isinstance(field.dataType, NumericType) and field.name != "year":
            metric_entries += [lit(field.name), column.cast("double")]
        else:
            labels.append(column.cast("string"))
    metric_map = create_map(*metric_entries).cast("map<string, double>")
    return df.select(
        lit(report_name).alias("report"),
        state_code.cast("string").alias("state_code"),
        concat_ws(" ", *labels).alias("item"),
        explode(metric_map).alias("figure_name", "figure_value"),
    )
