"""DataFrame operators of the bid pipeline; each takes and returns a DataFrame."""

from bidlab.operators.audit import (
    clearing_conflicts,
    duplicate_deliveries,
    fuel_label_variants,
    late_bids,
    plant_activity,
)
from bidlab.operators.bids import (
    category_codes,
    dedupe_deliveries,
    drop_zero_bids,
    filter_fuels,
    fuel_flags,
    hourly_means,
    month_day_bounds,
    nan_to_null_measures,
    offered_plant_bids,
    plant_roster,
    select_fuel,
    with_market_date,
)
from bidlab.operators.calendars import (
    calendar_indicators,
    day_types,
    exclude_holidays,
    mark_holidays,
    rebuild_date,
    season_labels,
    with_calendar,
)
from bidlab.operators.clearing import attach_clearing, daily_clearing_stats, distinct_clearing
from bidlab.operators.market_hours import competitive_benchmark, pivotal_companies, price_setting_plants
from bidlab.operators.profiles import (
    daily_marginal_cost,
    daily_profiles,
    day_index,
    densify_days,
    fuel_calendar,
    fuel_month_ranges,
    lag_profiles,
    plant_partitioned,
    trim_warmup,
)
from bidlab.operators.quality import (
    company_missing_rate,
    complete_day_split,
    completeness_counts,
    impute_row_mean,
    labelled_plant_days,
    overall_missing_rate,
    row_price_mean,
    unlabelled_plant_days,
)
from bidlab.operators.spellings import unified_bids

__all__ = [
    "attach_clearing",
    "calendar_indicators",
    "category_codes",
    "clearing_conflicts",
    "company_missing_rate",
    "complete_day_split",
    "completeness_counts",
    "competitive_benchmark",
    "daily_clearing_stats",
    "daily_marginal_cost",
    "daily_profiles",
    "day_index",
    "day_types",
    "dedupe_deliveries",
    "densify_days",
    "distinct_clearing",
    "drop_zero_bids",
    "duplicate_deliveries",
    "exclude_holidays",
    "filter_fuels",
    "fuel_calendar",
    "fuel_month_ranges",
    "fuel_flags",
    "fuel_label_variants",
    "hourly_means",
    "impute_row_mean",
    "labelled_plant_days",
    "lag_profiles",
    "late_bids",
    "mark_holidays",
    "month_day_bounds",
    "nan_to_null_measures",
    "offered_plant_bids",
    "overall_missing_rate",
    "pivotal_companies",
    "plant_activity",
    "plant_partitioned",
    "plant_roster",
    "price_setting_plants",
    "rebuild_date",
    "row_price_mean",
    "season_labels",
    "select_fuel",
    "trim_warmup",
    "unified_bids",
    "unlabelled_plant_days",
    "with_calendar",
    "with_market_date",
]
