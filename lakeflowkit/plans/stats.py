"""Order statistics and classification jobs over the ``employee`` and ``triangles`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflowkit.functions.numeric import ceil_value, floor_value, triangle_type
from lakeflowkit.operators import order_stats
from lakeflowkit.sources.tables import read_table


def _employee(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "employee", list(cols))


def age_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of ages; a per-value counter buffer suits a column of ~100 values."""
    return order_stats.exact_median(_employee(spark, tables_dir, "age"), "age")


def sorted_row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_stats.row_index(_employee(spark, tables_dir, "age"), "age")


def median_middle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_stats.middle_rows(_employee(spark, tables_dir, "age"), "age")


def exact_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of salaries by rank, for a column whose distinct values grow with n."""
    return order_stats.exact_median_ranked(_employee(spark, tables_dir, "salary"), "salary")


def salary_row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_stats.row_index(_employee(spark, tables_dir, "salary"), "salary")


def approx_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_stats.approx_median(_employee(spark, tables_dir, "salary"), "salary")


def median_by_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median age per department as typed; null departments form one group."""
    return order_stats.exact_median(_employee(spark, tables_dir, "dept", "age"), "age",
                                    by=["dept"], count_col="n_ages")


def floor_ceil(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _employee(spark, tables_dir, "emp_id", "pay_adjustment")
    return df.select("emp_id", "pay_adjustment",
                     floor_value("pay_adjustment").alias("floor_value"),
                     ceil_value("pay_adjustment").alias("ceil_value"))


def floor_ceil_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _employee(spark, tables_dir, "pay_adjustment")
    return df.agg(F.sum(floor_value("pay_adjustment")).cast("bigint").alias("sum_floor"),
                  F.sum(ceil_value("pay_adjustment")).cast("bigint").alias("sum_ceil"),
                  F.count("pay_adjustment").alias("n"))


def triangle_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_table(spark, tables_dir, "triangles", ["tri_id", "a", "b", "c"])
    return t.select("tri_id", triangle_type("a", "b", "c").alias("type"))


def triangle_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (triangle_type_job(spark, tables_dir).groupBy("type")
            .agg(F.count(F.lit(1)).alias("n")))


# Reference SQL (DuckDB) stating what each query returns, for the test suite.
AGE_MEDIAN_SQL = "SELECT CAST(median(age) AS DOUBLE) AS median FROM employee"
AGE_ROW_INDEX_SQL = """
SELECT CAST(row_number() OVER (ORDER BY age) - 1 AS BIGINT) AS row_index, age
FROM employee WHERE age IS NOT NULL
"""
AGE_MIDDLE_ROWS_SQL = """
WITH i AS (SELECT CAST(row_number() OVER (ORDER BY age) - 1 AS BIGINT) AS row_index, age
           FROM employee WHERE age IS NOT NULL),
     n AS (SELECT count(*) AS n FROM i)
SELECT row_index, age FROM i, n
WHERE row_index IN (CAST(floor((n - 1) / 2) AS BIGINT), CAST(ceil((n - 1) / 2) AS BIGINT))
"""
SALARY_MEDIAN_SQL = """
WITH i AS (SELECT row_number() OVER (ORDER BY salary) - 1 AS row_index, salary
           FROM employee WHERE salary IS NOT NULL),
     n AS (SELECT count(*) AS n FROM i)
SELECT CAST(avg(salary) AS DOUBLE) AS median FROM i, n
WHERE row_index IN (CAST(floor((n - 1) / 2) AS BIGINT), CAST(ceil((n - 1) / 2) AS BIGINT))
"""
SALARY_ROW_INDEX_SQL = """
SELECT CAST(row_number() OVER (ORDER BY salary) - 1 AS BIGINT) AS row_index, salary
FROM employee WHERE salary IS NOT NULL
"""
MEDIAN_BY_DEPT_SQL = """
SELECT dept, CAST(count(age) AS BIGINT) AS n_ages, CAST(median(age) AS DOUBLE) AS median
FROM employee GROUP BY dept
"""
FLOOR_CEIL_SQL = """
SELECT emp_id, pay_adjustment, CAST(floor(pay_adjustment) AS BIGINT) AS floor_value,
       CAST(ceil(pay_adjustment) AS BIGINT) AS ceil_value
FROM employee
"""
FLOOR_CEIL_TOTALS_SQL = """
SELECT CAST(sum(CAST(floor(pay_adjustment) AS BIGINT)) AS BIGINT) AS sum_floor,
       CAST(sum(CAST(ceil(pay_adjustment) AS BIGINT)) AS BIGINT) AS sum_ceil,
       CAST(count(pay_adjustment) AS BIGINT) AS n
FROM employee
"""
TRIANGLE_TYPE_SQL = """
SELECT tri_id,
  CASE WHEN CAST(a AS BIGINT) + b <= c OR CAST(a AS BIGINT) + c <= b
            OR CAST(b AS BIGINT) + c <= a THEN 'Not A Triangle'
       WHEN a = b AND b = c THEN 'Equilateral'
       WHEN a = b OR b = c OR a = c THEN 'Isosceles'
       WHEN a <> b AND b <> c AND a <> c THEN 'Scalene'
  END AS type
FROM triangles
"""
TRIANGLE_COUNTS_SQL = f"""
SELECT type, CAST(count(*) AS BIGINT) AS n FROM ({TRIANGLE_TYPE_SQL}) GROUP BY type
"""
