"""Epidemic report jobs: strict validation of daily case reports, totals per
location, date-range totals, rates per million, smoothed daily series, weekly
continent totals and peak days.

Resent reports (same report_id, identical content) count once; rows whose date is
not a real ``yyyy-MM-dd`` date are rejected to a quarantine with the reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.functions.columns import strict_date
from zonal.operators.keys import asc_key, desc_key, one_row_per_key
from zonal.operators.timeseries import centred_mean
from zonal.sources.sinks import announce, new_result, publish, write_key_value, write_tuples
from zonal.sources.tables import read_table

REPORT_COLUMNS = ["report_id", "date", "location", "district", "new_cases", "new_deaths", "reported_at"]


def checked_reports(raw: DataFrame) -> DataFrame:
    """Raw reports with the parsed ``date`` and a ``reject_reason`` (NULL if valid)."""
    parsed = strict_date("date", "yyyy-MM-dd")
    reason = (
        F.when(F.col("date").isNull() | (F.col("date") == ""), F.lit("missing date"))
        .when(parsed.isNull(), F.lit("invalid date"))
    )
    return raw.select(*[c for c in raw.columns], parsed.alias("_date"), reason.alias("reject_reason"))


def valid_reports(raw: DataFrame) -> DataFrame:
    """One typed row per report_id among rows with a valid date.

    Copies of a report are identical rows, so collapsing whole identical rows keeps
    one per report_id.  That is a hash aggregate keyed by the row with partial
    aggregation before the shuffle, so a location resending many reports costs no
    more than one row per report per task."""
    c = checked_reports(raw).filter(F.col("reject_reason").isNull())
    return (
        c.select("report_id", F.col("_date").alias("date"), "location", "district",
                 "new_cases", "new_deaths", "reported_at")
        .distinct()
    )


def load_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_reports(read_table(spark, base_dir, "case_reports"))


def case_reports_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated reports: strict dates, invalid rows rejected, resent reports once.  The
    reports, the rejected rows and the counts of both are stored."""
    target = new_result(spark, "case_reports_load", base_dir)
    counts = write_case_reports(spark, read_table(spark, base_dir, "case_reports"), target)
    counts.write.mode("overwrite").parquet(f"{target}/counts")
    announce(spark, target)
    return spark.read.parquet(f"{target}/reports")


def write_case_reports(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Write valid reports to ``target/reports``, rejected rows with their reason to
    ``target/quarantine`` and return the counts (read, rejected, collapsed)."""
    checked = checked_reports(raw)
    valid = valid_reports(raw)
    valid.write.mode("overwrite").parquet(f"{target}/reports")
    checked.filter(F.col("reject_reason").isNotNull()).drop("_date") \
        .write.mode("overwrite").parquet(f"{target}/quarantine")
    counts = checked.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rows_rejected"),
    ).first()
    kept = spark.read.parquet(f"{target}/reports").count()
    read, rejected = counts["rows_read"], counts["rows_rejected"]
    return spark.createDataFrame([(read, rejected, read - rejected - kept, kept)],
                                 "rows_read bigint, rows_rejected bigint, rows_collapsed bigint, rows_kept bigint")


def totals_by_location(reports: DataFrame, value: str, include_world: bool = True) -> DataFrame:
    """Sum of ``value`` per location; ``World`` is an input row, optionally left out."""
    if not include_world:
        reports = reports.filter(F.col("location") != "World")
    return reports.groupBy("location").agg(F.sum(value).cast("bigint").alias("total"))


def case_totals_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    totals = totals_by_location(load_reports(spark, base_dir), "new_cases", include_world=True)
    return publish(totals, "case_totals_by_location", base_dir, lambda df, path: write_key_value(df, "location", "total", path))


def case_totals_excluding_world(spark: SparkSession, base_dir: str) -> DataFrame:
    totals = totals_by_location(load_reports(spark, base_dir), "new_cases", include_world=False)
    return publish(totals, "case_totals_excluding_world", base_dir, lambda df, path: write_key_value(df, "location", "total", path))


def parse_bound(text: str) -> dt.date:
    """A date bound given as ``yyyy-MM-dd``; anything else is an error."""
    try:
        if len(text) != 10:
            raise ValueError
        return dt.date.fromisoformat(text)
    except ValueError:
        raise ValueError(f"not a valid yyyy-MM-dd date: {text!r}") from None


def totals_in_date_range(reports: DataFrame, value: str, start: str, end: str) -> DataFrame:
    """Sum of ``value`` per location over reports dated ``start`` to ``end``
    inclusive, sorted by location; reversed bounds give no rows."""
    lo, hi = parse_bound(start), parse_bound(end)
    inside = reports.filter(F.col("date").between(F.lit(lo), F.lit(hi)))
    return inside.groupBy("location").agg(F.sum(value).cast("bigint").alias("total")).orderBy("location")


def death_totals_in_date_range(spark: SparkSession, base_dir: str, start: str = "2019-12-31",
                               end: str = "2020-04-25") -> DataFrame:
    totals = totals_in_date_range(load_reports(spark, base_dir), "new_deaths", start, end)
    return publish(totals, f"death_totals_in_date_range/{start}_{end}", base_dir,
                   lambda df, path: write_tuples(df, "location", "total", path)).orderBy("location")


def location_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """One usable population per location: the largest non-null value; locations whose
    value is NULL or 0 are left out.  It has one row per location of the world, so
    Spark's size check plans the joins with it as broadcast joins."""
    pop = read_table(spark, base_dir, "location_population")
    return (
        pop.groupBy("location").agg(F.max("pop_data_2019").alias("population"))
        .filter(F.col("population").isNotNull() & (F.col("population") != 0))
    )


def cases_per_million(spark: SparkSession, base_dir: str) -> DataFrame:
    """(total / population) * 1e6 per location; no row without a usable population."""
    totals = totals_by_location(load_reports(spark, base_dir), "new_cases")
    j = totals.join(location_population(spark, base_dir), "location")
    rates = j.filter(F.col("total").isNotNull()).select(
        "location", ((F.col("total").cast("double") / F.col("population")) * F.lit(1000000.0)).alias("rate")
    )
    return publish(rates, "cases_per_million", base_dir, lambda df, path: write_key_value(df, "location", "rate", path))


def cases_per_million_filled(spark: SparkSession, base_dir: str, default: float = -1.0) -> DataFrame:
    """1e6 * total / population for every location, ``default`` where the population
    is missing; sorted by location."""
    totals = totals_by_location(load_reports(spark, base_dir), "new_cases")
    j = totals.join(location_population(spark, base_dir), "location", "left")
    rate = F.when(F.col("population").isNull(), F.lit(default)).otherwise(
        (F.lit(1000000.0) * F.col("total").cast("double")) / F.col("population")
    )
    return publish(j.select("location", rate.alias("rate")), f"cases_per_million_filled/{default}", base_dir,
                   lambda df, path: write_tuples(df, "location", "rate", path)).orderBy("location")


def daily_cases(reports: DataFrame) -> DataFrame:
    return reports.groupBy("location", "date").agg(F.sum("new_cases").cast("bigint").alias("cases"))


def daily_cases_smoothed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily cases per location with the centred three-reporting-day mean."""
    d = daily_cases(load_reports(spark, base_dir))
    return centred_mean(d, order=F.col("date").asc(), value="cases", by=["location"], out="smooth") \
        .select("location", "date", "cases", "smooth")


def location_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location's continent, from its row with the largest population (NULL
    lowest, ties to the smallest continent text)."""
    pop = read_table(spark, base_dir, "location_population").select("location", "continent_exp", "pop_data_2019")
    one = one_row_per_key(pop, ["location"], [desc_key("pop_data_2019"), asc_key("continent_exp")])
    return one.select("location", F.col("continent_exp").alias("continent"))


def weekly_cases_by_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """New cases per continent and Monday-starting week."""
    r = load_reports(spark, base_dir)
    j = r.join(location_continent(spark, base_dir), "location")
    return (
        j.groupBy("continent", F.date_trunc("week", "date").cast("date").alias("week_start"))
        .agg(F.sum("new_cases").cast("bigint").alias("cases"))
    )


def peak_day_per_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location, the date with the most daily cases (ties to the earliest)."""
    d = daily_cases(load_reports(spark, base_dir)).filter(F.col("cases").isNotNull())
    one = one_row_per_key(d, ["location"], [desc_key("cases"), asc_key("date")])
    return one.select("location", F.col("date").alias("peak_date"), "cases")


VALID_REPORTS_DUCKDB = """valid AS (
  SELECT DISTINCT report_id, CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS date, location, district,
         new_cases, new_deaths, reported_at
  FROM case_reports
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(date, '%Y-%m-%d') IS NOT NULL)"""

LOCATION_POPULATION_DUCKDB = """lp AS (
  SELECT location, max(pop_data_2019) AS population FROM location_population GROUP BY location
  HAVING max(pop_data_2019) IS NOT NULL AND max(pop_data_2019) <> 0)"""

CASE_REPORTS_LOAD_SQL = f"WITH {VALID_REPORTS_DUCKDB} SELECT * FROM valid"

CASE_TOTALS_BY_LOCATION_SQL = f"""WITH {VALID_REPORTS_DUCKDB}
SELECT location, CAST(sum(new_cases) AS BIGINT) AS total FROM valid GROUP BY location"""

CASE_TOTALS_EXCLUDING_WORLD_SQL = f"""WITH {VALID_REPORTS_DUCKDB}
SELECT location, CAST(sum(new_cases) AS BIGINT) AS total FROM valid WHERE location <> 'World' GROUP BY location"""

DEATH_TOTALS_IN_DATE_RANGE_SQL = f"""WITH {VALID_REPORTS_DUCKDB}
SELECT location, CAST(sum(new_deaths) AS BIGINT) AS total FROM valid
WHERE date BETWEEN DATE '2019-12-31' AND DATE '2020-04-25' GROUP BY location ORDER BY location"""

CASES_PER_MILLION_SQL = f"""WITH {VALID_REPORTS_DUCKDB}, {LOCATION_POPULATION_DUCKDB},
t AS (SELECT location, CAST(sum(new_cases) AS BIGINT) AS total FROM valid GROUP BY location)
SELECT t.location, (CAST(t.total AS DOUBLE) / lp.population) * 1000000.0 AS rate
FROM t JOIN lp ON t.location = lp.location WHERE t.total IS NOT NULL"""

CASES_PER_MILLION_FILLED_SQL = f"""WITH {VALID_REPORTS_DUCKDB}, {LOCATION_POPULATION_DUCKDB},
t AS (SELECT location, CAST(sum(new_cases) AS BIGINT) AS total FROM valid GROUP BY location)
SELECT t.location, CASE WHEN lp.population IS NULL THEN -1.0
                        ELSE (1000000.0 * CAST(t.total AS DOUBLE)) / lp.population END AS rate
FROM t LEFT JOIN lp ON t.location = lp.location ORDER BY t.location"""

DAILY_CASES_SMOOTHED_SQL = f"""WITH {VALID_REPORTS_DUCKDB},
d AS (SELECT location, date, CAST(sum(new_cases) AS BIGINT) AS cases FROM valid GROUP BY location, date)
SELECT location, date, cases,
       avg(cases) OVER (PARTITION BY location ORDER BY date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smooth
FROM d"""

WEEKLY_CASES_BY_CONTINENT_SQL = f"""WITH {VALID_REPORTS_DUCKDB},
c AS (SELECT location, continent_exp AS continent FROM (
        SELECT *, row_number() OVER (PARTITION BY location
                 ORDER BY pop_data_2019 DESC NULLS LAST, continent_exp ASC NULLS LAST) AS rn
        FROM location_population) WHERE rn = 1)
SELECT c.continent, CAST(date_trunc('week', v.date) AS DATE) AS week_start, CAST(sum(v.new_cases) AS BIGINT) AS cases
FROM valid v JOIN c ON v.location = c.location GROUP BY 1, 2"""

PEAK_DAY_PER_LOCATION_SQL = f"""WITH {VALID_REPORTS_DUCKDB},
d AS (SELECT location, date, CAST(sum(new_cases) AS BIGINT) AS cases FROM valid GROUP BY location, date),
r AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY cases DESC, date) AS rn FROM d WHERE cases IS NOT NULL)
SELECT location, date AS peak_date, cases FROM r WHERE rn = 1"""


def case_fatality_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location over valid reports: total cases, total deaths and the case
    fatality ratio deaths / cases (NULL when cases are NULL or not positive)."""
    r = load_reports(spark, base_dir)
    g = r.groupBy("location").agg(F.sum("new_cases").cast("bigint").alias("cases"),
                                  F.sum("new_deaths").cast("bigint").alias("deaths"))
    ratio = F.when(F.col("cases") > 0, F.col("deaths").cast("double") / F.col("cases").cast("double"))
    return g.select("location", "cases", "deaths", ratio.alias("fatality"))


CASE_FATALITY_BY_LOCATION_SQL = f"""WITH {VALID_REPORTS_DUCKDB},
g AS (SELECT location, CAST(sum(new_cases) AS BIGINT) AS cases, CAST(sum(new_deaths) AS BIGINT) AS deaths
      FROM valid GROUP BY location)
SELECT location, cases, deaths,
       CASE WHEN cases > 0 THEN CAST(deaths AS DOUBLE) / CAST(cases AS DOUBLE) END AS fatality FROM g"""


def deaths_per_million(spark: SparkSession, base_dir: str) -> DataFrame:
    """(total deaths / population) * 1e6 per location, under the same population
    rules as :func:`cases_per_million`; no row without a usable population or total."""
    totals = totals_by_location(load_reports(spark, base_dir), "new_deaths")
    j = totals.join(location_population(spark, base_dir), "location")
    return j.filter(F.col("total").isNotNull()).select(
        "location", ((F.col("total").cast("double") / F.col("population")) * F.lit(1000000.0)).alias("rate"))


DEATHS_PER_MILLION_SQL = f"""WITH {VALID_REPORTS_DUCKDB}, {LOCATION_POPULATION_DUCKDB},
t AS (SELECT location, CAST(sum(new_deaths) AS BIGINT) AS total FROM valid GROUP BY location)
SELECT t.location, (CAST(t.total AS DOUBLE) / lp.population) * 1000000.0 AS rate
FROM t JOIN lp ON t.location = lp.location WHERE t.total IS NOT NULL"""


def reporting_delay_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days late each location's cases become known.  ``known_share`` is the share of its cases
    that were reported with this or a shorter delay: it tells how far recent totals will still rise."""
    delay = F.datediff(F.to_date("reported_at"), F.col("date"))
    per = load_reports(spark, base_dir).groupBy("location", delay.alias("delay_days")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum("new_cases").cast("bigint").alias("cases"))
    by_location = Window.partitionBy("location")
    so_far = by_location.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.coalesce("cases", F.lit(0))
    total = F.sum(known).over(by_location)
    return per.select("location", "delay_days", "reports", "cases",
                      F.when(total != 0, F.sum(known).over(so_far).cast("double") / total).alias("known_share"))


REPORTING_DELAY_BY_LOCATION_SQL = f"""WITH {VALID_REPORTS_DUCKDB},
d AS (SELECT location, CAST(date_diff('day', date, CAST(reported_at AS DATE)) AS INTEGER) AS delay_days,
             count(*) AS reports, CAST(sum(new_cases) AS BIGINT) AS cases FROM valid GROUP BY 1, 2)
SELECT location, delay_days, reports, cases,
       CAST(sum(coalesce(cases, 0)) OVER (PARTITION BY location ORDER BY delay_days) AS DOUBLE)
       / nullif(sum(coalesce(cases, 0)) OVER (PARTITION BY location), 0) AS known_share FROM d"""
