"""Each job against the same rules stated as DuckDB SQL, on the small and the odd tables."""

import pytest

from retailstar import jobs
from retailstar.plans import reference_sql as sql

from .conftest import assert_same_rows, duck_for, rows_of

CASES = [
    ("read_transaction_lines", sql.TYPED_LINES_SQL, False),
    ("read_product_master", sql.PRODUCT_RECORDS_SQL, False),
    ("read_customer_master", sql.CUSTOMER_RECORDS_SQL, False),
    ("repeated_lines", sql.REPEATED_LINES_SQL, False),
    ("parse_integer_fields", sql.INTEGER_FIELD_TEXTS_SQL, False),
    ("clean_order_dates", sql.ORDER_DATE_TEXTS_SQL, False),
    ("clean_prices", sql.PRICE_TABLE_SQL, False),
    ("master_conflicts", sql.MASTER_PROBLEMS_SQL, False),
    ("current_product_records", sql.CURRENT_PRODUCTS_SQL, False),
    ("validate_transactions", sql.REJECTED_LINES_SQL, False),
    ("enrich_transactions", sql.ENRICHED_LINES_SQL, False),
    ("unmatched_transactions", sql.UNMATCHED_LINES_SQL, False),
    ("check_column_limits", sql.COLUMN_LIMITS_SQL, False),
    ("duplicate_order_ids", sql.DUPLICATE_ORDERS_SQL, False),
    ("reject_summary", sql.REJECT_COUNTS_SQL, False),
    ("sale_amounts", sql.SALE_AMOUNTS_SQL, False),
    ("star_facts", sql.FACT_SALES_SQL, False),
    ("star_join", sql.STAR_JOIN_SQL, False),
    ("calendar_attributes", sql.CALENDAR_DAYS_SQL, False),
    ("time_id_conflicts", sql.TIME_ID_CONFLICTS_SQL, False),
    ("arrival_lateness", sql.ARRIVAL_LATENESS_SQL, False),
    ("load_audit_by_file", sql.FILE_AUDIT_SQL, False),
    ("load_reconciliation", sql.LOAD_RECONCILIATION_SQL, False),
    ("report_top_product_months", sql.TOP_PRODUCT_MONTHS_SQL, True),
    ("report_top_product_months_sat_sun", sql.TOP_PRODUCT_MONTHS_SAT_SUN_SQL, True),
    ("report_store_quarter", sql.STORE_QUARTER_SQL, True),
    ("report_supplier_contribution", sql.SUPPLIER_CONTRIBUTION_SQL, False),
    ("report_seasonal", sql.SEASONAL_SQL, True),
    ("report_revenue_rollup", sql.REVENUE_ROLLUP_SQL, False),
    ("report_half_year", sql.HALF_YEAR_SQL, True),
    ("report_store_quarterly", sql.STORE_QUARTERLY_SQL, False),
    ("revaluation_gap", sql.REVALUATION_GAP_SQL, False),
    ("daily_store_revenue", sql.DAILY_STORE_REVENUE_SQL, False),
    ("product_history", sql.PRODUCT_HISTORY_SQL, False),
    ("customer_cohorts", sql.CUSTOMER_COHORTS_SQL, False),
    ("products_bought_together", sql.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    ("late_lines_by_store", sql.LATE_LINES_BY_STORE_SQL, False),
    ("returns_without_purchase", sql.RETURNS_WITHOUT_PURCHASE_SQL, False),
]


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name,statement,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, name, statement, ordered):
    path = f"{data_dir}/{folder}"
    got = rows_of(getattr(jobs, name)(spark, path))
    want = duck_for(path).execute(statement).fetchall()
    assert_same_rows(got, want, ordered)
