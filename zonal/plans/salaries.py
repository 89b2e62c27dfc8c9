"""Salary statistics: population standard deviation, moments and per-department
summaries of the employee table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.operators.stats import moments, population_stddev
from zonal.sources.tables import read_table


def scan_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel range queries on ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def salaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the columns the statistics use, so the scan reads two columns."""
    return read_table(spark, base_dir, "employees").select("workdept", "salary")


def salary_population_stddev(spark: SparkSession, base_dir: str) -> DataFrame:
    return population_stddev(salaries(spark, base_dir), "salary")


def salary_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    return moments(salaries(spark, base_dir), "salary")


def salary_stddev_by_dept(spark: SparkSession, base_dir: str) -> DataFrame:
    s = salaries(spark, base_dir)
    return s.groupBy("workdept").agg(
        F.count("salary").alias("n"),
        F.avg("salary").alias("mean_salary"),
        F.stddev_pop("salary").alias("std"),
    )


def approx_salary_quantiles_by_dept(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per department (rank error at most 1/accuracy)."""
    s = salaries(spark, base_dir).filter(F.col("salary").isNotNull())
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy)
    return s.groupBy("workdept").agg(q.alias("q")).select(
        "workdept", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


SALARY_POPULATION_STDDEV_SQL = "SELECT stddev_pop(salary) AS std FROM employees"
SALARY_MOMENTS_SQL = """SELECT count(salary) AS n, CAST(sum(salary) AS DOUBLE) AS total,
       CAST(sum(salary * salary) AS DOUBLE) AS sum_squares, var_pop(salary) AS var_pop FROM employees"""
SALARY_STDDEV_BY_DEPT_SQL = """SELECT workdept, count(salary) AS n, avg(salary) AS mean_salary,
       stddev_pop(salary) AS std FROM employees GROUP BY workdept"""
