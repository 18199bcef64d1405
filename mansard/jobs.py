"""Job registry, keyed by name.

A job takes a session and the input table directory, and returns a DataFrame. Jobs that write files
or tables also take ``out_dir``; without it, their output lasts only until the application exits.
"""

from mansard.plans.bronze import file_reports, ingest, raw_tables, scans
from mansard.plans.changes import incremental, programmes, publishing, revisions
from mansard.plans.market import communes, districts, estimates, resales, social_housing
from mansard.plans.models import forecast, regressions, rooms, segments, valuation
from mansard.plans.parcels import links
from mansard.plans.quality import (
    audit,
    codes,
    file_audit,
    near_duplicates,
    outliers,
    profile,
    quarantine,
    repair,
    suspicion,
)
from mansard.plans.silver import (
    census,
    deeds,
    departments,
    housing,
    run,
    steps,
    transactions,
)
from mansard.plans.spatial import addresses, buildings, grid, price_effect, proximity
from mansard.streaming import housing_totals, register, revision_state, source_health

_ALL_JOBS = (
    ingest.bronze_ingest,
    ingest.bronze_refresh,
    ingest.bronze_land,
    ingest.bronze_status,
    file_reports.bronze_load_report,
    file_reports.scan_transaction_files,
    file_reports.housing_file_schemas,
    file_reports.bronze_header_drift,
    scans.scan_csv_gzip,
    scans.scan_csv_inferred,
    scans.scan_pinned_types,
    scans.scan_or_empty,
    scans.scan_columns,
    raw_tables.bronze_to_tables,
    run.clean_transactions,
    run.clean_social_housing,
    run.run_silver,
    run.sources_to_silver,
    transactions.clean_transactions_detail,
    departments.clean_all_departments,
    housing.housing_csv_export,
    census.census_unpack,
    deeds.deed_totals,
    deeds.home_sales,
    steps.written_sales,
    steps.published_columns,
    steps.renamed_housing,
    steps.derived_rows,
    steps.single_lot_paris_rows,
    steps.measured_rows,
    steps.valid_district_rows,
    steps.distinct_rows,
    steps.expected_readiness,
    steps.date_readings,
    steps.year_readings,
    steps.price_readings,
    steps.commune_suffixes,
    steps.kept_districts,
    steps.unit_prices,
    audit.duplicate_count,
    audit.stage_counts,
    audit.silver_stage_counts,
    file_audit.silver_run_audit,
    audit.transaction_duplicate_groups,
    audit.delivery_drop_reasons,
    profile.transactions_column_profile,
    codes.district_code_check,
    codes.commune_reference_check,
    codes.housing_district_repair,
    quarantine.transactions_quarantine,
    quarantine.housing_quarantine,
    repair.transactions_repair,
    near_duplicates.housing_near_duplicates,
    outliers.price_outliers,
    outliers.clipped_commune_prices,
    suspicion.suspicious_sales,
    incremental.silver_incremental_load,
    revisions.transactions_revision_merge,
    revisions.silver_revision_changes,
    revisions.district_prices_refresh,
    publishing.silver_publish,
    programmes.housing_latest_merge,
    programmes.housing_history,
    register.stream_clean_transactions,
    register.stream_district_month_prices,
    register.stream_late_rows,
    housing_totals.stream_housing_totals,
    revision_state.stream_revision_state,
    source_health.stream_source_health,
    districts.district_year_prices,
    districts.district_price_growth,
    districts.district_room_mix,
    districts.district_price_histogram,
    districts.price_cube,
    social_housing.district_social_housing,
    social_housing.social_housing_by_year,
    social_housing.district_top_landlords,
    social_housing.district_overview,
    social_housing.price_social_correlation,
    communes.commune_market_census,
    communes.market_volume_rollup,
    communes.commune_rolling_price,
    communes.sale_price_percentile,
    communes.top_streets,
    resales.repeat_sales,
    estimates.approx_price_quantiles,
    estimates.approx_distinct_parcels,
    estimates.approx_duplicate_count,
    estimates.stratified_sales_sample,
    grid.price_grid,
    grid.price_grid_fill,
    proximity.nearest_social_housing,
    proximity.comparable_sales,
    addresses.housing_prior_sale,
    buildings.address_resolution,
    price_effect.social_housing_price_effect,
    links.parcel_lineage,
    links.parcel_groups,
    regressions.repeat_sales_index,
    regressions.hedonic_price_model,
    valuation.price_estimate_model,
    rooms.room_count_model,
    segments.commune_segments,
    forecast.district_price_forecast,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
