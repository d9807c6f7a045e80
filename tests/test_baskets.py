import pytest

from cairn.plans import baskets as b
from tests.oracle import check_against_sql

CASES = [
    (b.trip_features, b.TRIP_FEATURES_SQL, ["visit_number"]),
    (b.department_lines, b.DEPARTMENT_LINES_SQL, ["visit_number", "department_description"]),
    (b.trip_mode_department, b.TRIP_MODE_DEPARTMENT_SQL, ["visit_number"]),
    (b.trip_top_departments, b.TRIP_TOP_DEPARTMENTS_SQL, ["visit_number", "rank"]),
    (b.upc_company, b.UPC_COMPANY_SQL, ["upc"]),
    (b.weekday_trip_crosstab, b.WEEKDAY_TRIP_CROSSTAB_SQL, ["weekday", "trip_type"]),
    (b.trip_type_shares, b.TRIP_TYPE_SHARES_SQL, ["trip_type"]),
    (b.top_trip_types, b.TOP_TRIP_TYPES_SQL, ["visit_number"]),
    (b.prior_log_loss, b.PRIOR_LOG_LOSS_SQL, None),
    (b.fill_constant, b.FILL_CONSTANT_SQL, None),
    (b.department_groups, b.DEPARTMENT_GROUPS_SQL, ["department_description"]),
    (b.weekday_report, b.WEEKDAY_REPORT_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_basket_queries_match_sql(spark, request, job, sql, key, which):
    root = request.getfixturevalue(which)
    check_against_sql(job(spark, root), root, sql, key)


def test_trip_features_has_one_row_per_trip(spark, small):
    out = b.trip_features(spark, small)
    assert out.count() == out.select("visit_number").distinct().count()
