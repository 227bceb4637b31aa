"""Helpers for building small DataFrames, and pure-Python reference implementations."""

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = (row if isinstance(row, tuple) else (row,) for row in rows)
    row_dicts = [
        dict(zip(arrow_schema.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema))


def evaluate_expression(
    spark: SparkSession, expression: str, schema: str, rows
) -> list:
    """Evaluate a SQL expression on each row and return the results in input order."""
    return (
        create_df(spark, schema, rows)
        .selectExpr(f"{expression} AS value")
        .toArrow()[0]
        .to_pylist()
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def sum_plan_metric(executed_df: DataFrame, node_name: str, metric_name: str) -> int:
    """Sum a metric over the matching physical plan nodes of an already collected DataFrame."""

    def sum_subtree(node) -> int:
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if class_name.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        children = (node.children().apply(i) for i in range(node.children().size()))
        node_value = (
            node.metrics().apply(metric_name).value()
            if node.nodeName().startswith(node_name)
            else 0
        )
        return node_value + sum(map(sum_subtree, children))

    return sum_subtree(executed_df._jdf.queryExecution().executedPlan())


def reference_tokenize(text: str) -> list[str]:
    return regex.findall(r"[\pL\pM\pN_]+(?:[.'’][\pL\pM\pN_]+)*", text.lower())


def osa_distance(a: str, b: str) -> int:
    """Compute the optimal string alignment distance using dynamic programming."""
    cost = {}
    for i in range(len(a) + 1):
        for j in range(len(b) + 1):
            candidates = [i + j]
            if i and j:
                substitution_cost = cost[i - 1, j - 1] + (a[i - 1] != b[j - 1])
                candidates += [
                    cost[i - 1, j] + 1,
                    cost[i, j - 1] + 1,
                    substitution_cost,
                ]
            if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
                candidates.append(cost[i - 2, j - 2] + 1)
            cost[i, j] = min(candidates)
    return cost[len(a), len(b)]
