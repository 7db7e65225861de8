"""Every job that has a DuckDB statement of its result must match it at sf0.01."""

import pytest

from ledgerframe.plans import cafes, cars, delivery, order_report, payroll, reference_sql
from ledgerframe.streaming import jobs as streams
from tests.oracle import assert_same

JOBS = {
    "above_average_dishes": delivery.above_average_dishes_job,
    "car_sales_staging": cars.car_sales_staging_job,
    "car_sales_quarantine": cars.car_sales_quarantine_job,
    "car_clients": cars.car_clients_job,
    "car_countries": cars.car_countries_job,
    "car_brands": cars.car_brands_job,
    "car_colors": cars.car_colors_job,
    "car_models": cars.car_models_job,
    "car_shop_build": cars.car_shop_build_job,
    "car_constraint_check": cars.car_constraint_check_job,
    "null_consumption_count": cars.null_consumption_count_job,
    "brand_year_prices": cars.brand_year_prices_job,
    "monthly_prices": cars.monthly_prices_job,
    "client_cars": cars.client_cars_job,
    "country_price_range": cars.country_price_range_job,
    "usa_client_count": cars.usa_client_count_job,
    "cafe_report_quarantine": cafes.cafe_report_quarantine_job,
    "cafe_managers": cafes.cafe_managers_job,
    "routine_call_validation": payroll.routine_call_validation_job,
    "work_log_intake": payroll.work_log_intake_job,
    "project_closing": payroll.project_closing_job,
    "payroll_rejections": payroll.payroll_rejections_job,
    "best_project_workers": payroll.best_project_workers_job,
    "month_salary": payroll.month_salary_job,
    "rate_indexing": payroll.rate_indexing_job,
    "rate_history_seed": payroll.rate_history_seed_job,
    "rate_history_from_changes": payroll.rate_history_from_changes_job,
    "rate_changes_apply": payroll.rate_changes_apply_job,
    "users_retype": delivery.users_retype_job,
    "birthday_users": delivery.birthday_users_job,
    "age_bands": delivery.age_bands_job,
    "past_order_items": delivery.past_order_items_job,
    "preference_report": delivery.preference_report_job,
    "unpaid_orders": delivery.unpaid_orders_job,
    "logs_between": delivery.logs_between_job,
    "visitor_timeline": delivery.visitor_timeline_job,
    "latest_order_status": delivery.latest_order_status_job,
    "slowest_routines": delivery.slowest_routines_job,
    "logs_rebucket": delivery.logs_rebucket_job,
    "delivery_constraint_check": delivery.delivery_constraint_check_job,
    "paid_status_append": delivery.paid_status_append_job,
    "payment_recording": delivery.payment_recording_job,
    "unpaid_after_payments": delivery.unpaid_after_payments_job,
    "stock_allocation": cars.stock_allocation_job,
    "order_report_refresh": order_report.order_report_refresh_job,
    "orders_stream": streams.orders_stream_job,
    "project_overruns": payroll.project_overruns_job,
    "order_cohorts": delivery.order_cohorts_job,
    "order_lead_up": delivery.order_lead_up_job,
    "orders_append": delivery.orders_append_job,
    "project_labour_cost": payroll.project_labour_cost_job,
    "payment_reconciliation": delivery.payment_reconciliation_job,
    "order_stage_times": delivery.order_stage_times_job,
    "dish_pairs": delivery.dish_pairs_job,
    "visitor_sessions": delivery.visitor_sessions_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder):
    from tests.conftest import data_dir
    path = data_dir(folder)
    assert_same(JOBS[name](spark, path), path, reference_sql(name))
