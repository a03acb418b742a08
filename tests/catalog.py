"""The library's queries with reference SQL, by name, for the comparison tests."""

from starloom.plans import audits, customer_versions, customers, erasure, fact_merge, fulfilment, known_sales, orders, people, reports, snapshot_changes, warehouse

WITH_SQL = {
    "customers_dim": warehouse.customers_dim_table,
    "parts_dim": warehouse.parts_dim_table,
    "date_dim": warehouse.date_dim_table,
    "month_dim": warehouse.month_dim_table,
    "sales_facts": warehouse.sales_facts_table,
    "daily_sales_snapshot": warehouse.daily_sales_snapshot_table,
    "monthly_sales_snapshot": warehouse.monthly_sales_snapshot_table,
    "net_sales_by_region_year": reports.net_sales_by_region_year,
    "top_customers_by_region": reports.top_customers_by_region,
    "top_parts_by_month": reports.top_parts_by_month,
    "customer_running_spend": reports.customer_running_spend,
    "region_month_over_month": reports.region_month_over_month,
    "region_moving_average_7d": reports.region_moving_average_7d,
    "year_to_date_sales_by_region": reports.year_to_date_sales_by_region,
    "customer_cohort_retention": reports.customer_cohort_retention,
    "part_pareto_share": reports.part_pareto_share,
    "sales_rollup_region_nation": reports.sales_rollup_region_nation,
    "sales_cube_region_brand_year": reports.sales_cube_region_brand_year,
    "basket_size_by_month": reports.basket_size_by_month,
    "return_rate_by_part_type": reports.return_rate_by_part_type,
    "fulfilment_rate_by_ship_month": reports.fulfilment_rate_by_ship_month,
    "weekend_sales_share": reports.weekend_sales_share,
    "sales_by_date_role": reports.sales_by_date_role,
    "late_receipt_rate_by_month": reports.late_receipt_rate_by_month,
    "delivery_days_by_year": reports.delivery_days_by_year,
    "sales_by_discount_rate": reports.sales_by_discount_rate,
    "sales_by_brand_quarter": reports.sales_by_brand_quarter,
    "sales_by_nation_receipt_month": reports.sales_by_nation_receipt_month,
    "unknown_member_share": reports.unknown_member_share,
    "daily_sales_snapshot_by_ship_date": reports.daily_sales_snapshot_by_ship_date,
    "quarterly_sales_snapshot": reports.quarterly_sales_snapshot,
    "empty_receipt_days": reports.empty_receipt_days,
    "out_of_calendar_receipts": reports.out_of_calendar_receipts,
    "snapshot_reconciliation": reports.snapshot_reconciliation,
    "customers_without_sales": reports.customers_without_sales,
    "parts_never_sold": reports.parts_never_sold,
    "sales_by_market_segment": reports.sales_by_market_segment,
    "audit_fact_line_keys": audits.audit_fact_line_keys,
    "audit_primary_keys": audits.audit_primary_keys,
    "audit_foreign_keys": audits.audit_foreign_keys,
    "audit_foreign_key_rows": audits.audit_foreign_key_rows,
    "audit_not_null": audits.audit_not_null,
    "source_orphans": audits.source_orphans,
    "orders_without_lines": audits.orders_without_lines,
    "date_sequence_anomalies": audits.date_sequence_anomalies,
    "duplicate_line_versions": audits.duplicate_line_versions,
    "customer_dimension_drops": audits.customer_dimension_drops,
    "load_typed_sources": audits.load_typed_sources,
    "customer_change_quarantine": customers.customer_change_quarantine,
    "latest_customer_changes": customers.latest_customer_changes,
    "customers_dim_upsert": customers.customers_dim_upsert,
    "customers_history_scd2": customers.customers_history_scd2,
    "customers_dim_current": customers.customers_dim_current,
    "sales_by_customer_nation_as_of": customers.sales_by_customer_nation_as_of,
    "customers_dim_versions": customer_versions.customers_dim_versions,
    "sales_facts_with_customer_version": customer_versions.sales_facts_with_customer_version,
    "customer_balance_snapshot": customer_versions.customer_balance_snapshot,
    "late_arriving_customers": customer_versions.late_arriving_customers,
    "sales_restatement_by_arrival": reports.sales_restatement_by_arrival,
    "customer_duplicate_clusters": customers.customer_duplicate_clusters,
    "merge_duplicate_customers": people.merge_duplicate_customers,
    "erase_closed_accounts": erasure.erase_closed_accounts,
    "sales_facts_upsert": fact_merge.sales_facts_upsert,
    "order_fulfilment_snapshot": fulfilment.order_fulfilment_snapshot,
    "parts_bought_together": orders.parts_bought_together,
    "customer_rfm_scores": orders.customer_rfm_scores,
    "open_orders_by_day": orders.open_orders_by_day,
    "customer_buying_sessions": orders.customer_buying_sessions,
    "allocate_order_totals": orders.allocate_order_totals,
    "snapshot_change_feed": snapshot_changes.snapshot_change_feed,
    "sales_as_known_at": known_sales.sales_as_known_at,
}
