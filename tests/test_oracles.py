"""Each job with reference SQL returns the same rows as the SQL, on the regular and the odd tables."""

import pytest

from hourweave.oracle import compare, run_sql
from hourweave.plans import bikes, calendar, cities, daily, exports, ingest, parking, quality, subway, unusual

JOBS = [
    (bikes.dock_hourly_flows, bikes.DOCK_HOURLY_FLOWS_SQL),
    (bikes.dock_name_variants, bikes.DOCK_NAME_VARIANTS_SQL),
    (bikes.dock_pair_topk, bikes.DOCK_PAIR_TOPK_SQL),
    (bikes.dock_daily_balance, bikes.DOCK_DAILY_BALANCE_SQL),
    (bikes.bike_rental_profile, bikes.BIKE_RENTAL_PROFILE_SQL),
    (ingest.bike_trips_conform, bikes.BIKE_TRIPS_CONFORM_SQL),
    (subway.station_name_variants, subway.STATION_NAME_VARIANTS_SQL),
    (subway.station_extract, subway.STATION_EXTRACT_SQL),
    (subway.station_peak_topk, subway.STATION_PEAK_TOPK_SQL),
    (subway.station_profiles, subway.STATION_PROFILES_SQL),
    (subway.peak_direction_profile, subway.PEAK_DIRECTION_PROFILE_SQL),
    (ingest.parking_hourly_ingest, ingest.PARKING_HOURLY_INGEST_SQL),
    (ingest.parking_daily_ingest, ingest.PARKING_DAILY_INGEST_SQL),
    (ingest.traffic_flows_ingest, ingest.TRAFFIC_FLOWS_INGEST_SQL),
    (ingest.bus_flows_ingest, ingest.BUS_FLOWS_INGEST_SQL),
    (parking.stay_profile, parking.STAY_PROFILE_SQL),
    (parking.free_spaces_cumulative, parking.FREE_SPACES_CUMULATIVE_SQL),
    (parking.parking_daily_by_year, parking.PARKING_DAILY_BY_YEAR_SQL),
    (calendar.festival_dates, calendar.FESTIVAL_DATES_SQL),
    (calendar.district_calendar, calendar.DISTRICT_CALENDAR_SQL),
    (parking.free_share_bounded, parking.FREE_SHARE_BOUNDED_SQL),
    (quality.flow_domain_report, quality.FLOW_DOMAIN_REPORT_SQL),
    (parking.date_coverage_by_day_type, parking.DATE_COVERAGE_BY_DAY_TYPE_SQL),
    (daily.missing_flow_dates, daily.MISSING_FLOW_DATES_SQL),
    (daily.traffic_vs_parking_by_weekday, daily.TRAFFIC_VS_PARKING_BY_WEEKDAY_SQL),
    (daily.subway_vs_parking_by_weekday, daily.SUBWAY_VS_PARKING_BY_WEEKDAY_SQL),
    (daily.weekday_correlation, daily.WEEKDAY_CORRELATION_SQL),
    (daily.site_monthly_extract, daily.SITE_MONTHLY_EXTRACT_SQL),
    (daily.bus_stop_profiles, daily.BUS_STOP_PROFILES_SQL),
    (cities.city_hourly_flows, cities.CITY_HOURLY_FLOWS_SQL),
    (parking.full_car_park_periods, parking.FULL_CAR_PARK_PERIODS_SQL),
    (parking.district_daily_usage, parking.DISTRICT_DAILY_USAGE_SQL),
    (daily.district_daily_mobility, daily.DISTRICT_DAILY_MOBILITY_SQL),
    (unusual.festival_impact, unusual.FESTIVAL_IMPACT_SQL),
    (unusual.unusual_days, unusual.UNUSUAL_DAYS_SQL),
    (exports.workbook_month_audit, exports.WORKBOOK_MONTH_AUDIT_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda value: getattr(value, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert compare(job(spark, data_dir), run_sql(sql, data_dir)) == []
