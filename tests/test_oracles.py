"""Every job that a SQL statement can describe is compared with that statement run
by DuckDB over the same tables."""

import pytest

from compare import duck, norm, rows_of
from zonal.plans import epidemic, facilities, population, salaries, shipments

CASES = [
    (shipments, ["total_dosage_units", "monthly_dosage_smoothed", "monthly_dosage_smoothed_by_drug",
                 "top_zip_mme_per_capita", "zip_mme_per_capita_ranked", "top_buyers_by_mme_per_year",
                 "reporter_family_share_per_year"]),
    (epidemic, ["case_reports_load", "case_totals_by_location", "case_totals_excluding_world",
                "death_totals_in_date_range", "cases_per_million", "cases_per_million_filled",
                "daily_cases_smoothed", "weekly_cases_by_continent", "peak_day_per_location",
                "case_fatality_by_location", "deaths_per_million", "reporting_delay_by_location"]),
    (salaries, ["salary_population_stddev", "salary_moments", "salary_stddev_by_dept"]),
    (population, ["zip_population_one_per_zip", "zip_population_profile"]),
    (facilities, ["facilities_current", "facilities_load_audit", "facility_zip5", "certifications_orphans",
                  "facility_service_summary", "facilities_per_zip", "er_facilities_within_radius",
                  "nearest_er_facility", "nearest_er_per_call", "facilities_history",
                  "calls_per_zip_per_capita", "zips_surely_without_er"]),
]
PAIRS = [(m, n) for m, names in CASES for n in names]


@pytest.mark.parametrize("module,name", PAIRS, ids=[n for _, n in PAIRS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, module, name, which, request):
    base = request.getfixturevalue(which)
    got = rows_of(getattr(module, name)(spark, base))
    sql = getattr(module, name.upper() + "_SQL")
    expected = sorted((tuple(norm(x) for x in r) for r in duck(base).execute(sql).fetchall()), key=repr)
    assert got == expected


def test_sorted_outputs_are_sorted(spark, sf001):
    rows = epidemic.death_totals_in_date_range(spark, sf001).collect()
    assert [r.location for r in rows] == sorted(r.location for r in rows)
    rows = epidemic.cases_per_million_filled(spark, sf001).collect()
    assert [r.location for r in rows] == sorted(r.location for r in rows)
