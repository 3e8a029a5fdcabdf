"""Schemas and column groups shared between jobs."""

from collections.abc import Mapping


def parse_schema(ddl: str) -> dict[str, str]:
    """Parse a DDL string such as ``id bigint, date string`` into a mapping of column names to data types."""
    return dict(column.split() for column in ddl.split(","))


def names(text: str) -> tuple[str, ...]:
    """Split a whitespace-separated string into column names."""
    return tuple(text.split())


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


# Every monthly table has one row per listing and month.
KEYS = ("id", "year_month")

# Required columns in a calendar file.
RAW_CALENDAR_SCHEMA = parse_schema(
    "listing_id bigint, date string, available string, price string, adjusted_price string"
)

# Required columns in a listings file; any others are dropped.
RAW_LISTING_SCHEMA = parse_schema("""
    id bigint, last_scraped string, property_type string, room_type string, accommodates bigint,
    bathrooms double, bedrooms double, beds double, bed_type string, amenities string, square_feet double,
    instant_bookable string, is_business_travel_ready string, cancellation_policy string,
    require_guest_profile_picture string, require_guest_phone_verification string, guests_included bigint,
    minimum_nights bigint, maximum_nights bigint, minimum_minimum_nights bigint, maximum_minimum_nights bigint,
    minimum_maximum_nights bigint, maximum_maximum_nights bigint, minimum_nights_avg_ntm double,
    maximum_nights_avg_ntm double, calendar_updated string, has_availability string, availability_30 bigint,
    availability_60 bigint, availability_90 bigint, availability_365 bigint, calendar_last_scraped string,
    number_of_reviews bigint, number_of_reviews_ltm bigint, first_review string, last_review string,
    review_scores_rating double, review_scores_accuracy double, review_scores_cleanliness double,
    review_scores_checkin double, review_scores_communication double, review_scores_location double,
    review_scores_value double, reviews_per_month double,
    price string, weekly_price string, monthly_price string, security_deposit string, cleaning_fee string,
    extra_people string,
    street string, neighbourhood_cleansed string, city string, state string, zipcode string, market string,
    smart_location string, country string, latitude double, longitude double, is_location_exact string,
    host_id bigint, host_since string, host_neighbourhood string, host_response_time string,
    host_response_rate string, host_acceptance_rate string, host_is_superhost string,
    calculated_host_listings_count bigint, calculated_host_listings_count_entire_homes bigint,
    calculated_host_listings_count_private_rooms bigint, calculated_host_listings_count_shared_rooms bigint,
    host_verifications string, host_has_profile_pic string, host_identity_verified string
""")

# A forecast request for one listing and month.
FORECAST_REQUEST_SCHEMA = parse_schema("""
    id bigint, year_month string, property_type string, room_type string, accommodates bigint,
    bathrooms double, bedrooms double, beds double, bed_type string, square_feet double, instant_bookable int,
    guests_included bigint, cancellation_policy string, require_guest_profile_picture int,
    require_guest_phone_verification int, avg_minimum_nights double, avg_maximum_nights double,
    host_response_rate double, host_since date, host_acceptance_rate double, host_is_superhost int,
    host_listings_count bigint, host_has_profile_pic int, host_identity_verified int,
    number_of_reviews bigint, first_review date, last_review date, review_scores_rating double,
    review_scores_accuracy double, review_scores_cleanliness double, review_scores_checkin double,
    review_scores_communication double, review_scores_location double, review_scores_value double,
    reviews_per_month double, neighbourhood_cleansed string, is_location_exact int,
    security_deposit double, cleaning_fee double, extra_people double, txn_price double
""")

# A price request replaces ``txn_price`` with ``base_price``, the starting point of the price search.
PRICE_REQUEST_SCHEMA = {
    "base_price" if name == "txn_price" else name: data_type
    for name, data_type in FORECAST_REQUEST_SCHEMA.items()
}

# A historical listing-month: the forecast request columns plus the observed label.
HISTORY_SCHEMA = {**FORECAST_REQUEST_SCHEMA, "booked": "bigint"}

CANDIDATE_SCORE_SCHEMA = parse_schema(
    "id bigint, year_month string, price_rate double, price double, pred double"
)

PREDICTION_SCHEMA = parse_schema(
    "id bigint, year_month string, actual double, pred double"
)

LEDGER_SCHEMA = parse_schema(
    "experiment_id bigint, submission_id bigint, datetime string, comment string, metric string, value double"
)

REVIEW_SCORES = names("""
    review_scores_rating review_scores_accuracy review_scores_cleanliness review_scores_checkin
    review_scores_communication review_scores_location review_scores_value
""")
REVIEW_FEATURES = (
    *names("number_of_reviews month_since_first_review month_since_last_review"),
    *REVIEW_SCORES,
    "reviews_per_month",
)
FEES = names("security_deposit cleaning_fee extra_people")
PRICE_TRENDS = names("""
    price_lag_1 price_lag_2 price_lag_3 price_minus_lag_1 price_minus_lag_2 price_minus_lag_3
    price_ma_3 price_minus_ma_3
""")
PRICE_FEATURES = ("txn_price", "price_per_guest", *FEES, *PRICE_TRENDS)
BOOKED_TRENDS = names(
    "booked_lag_1 booked_lag_3 booked_lag1_minus_lag3 booked_lag1_ma3 booked_lag1_minus_lag1ma3"
)
TIME_FEATURES = names("month quarter year year_start year_end")

# Feature store tables and their non-key columns.
FEATURE_TABLES = {
    "fs_list_monthly": names("""
        property_type room_type accommodates bathrooms bedrooms beds bed_type amenities square_feet
        instant_bookable is_business_travel_ready guests_included cancellation_policy
        require_guest_profile_picture require_guest_phone_verification luxury_flag
    """),
    "fs_price_monthly": PRICE_FEATURES,
    "fs_cal_monthly": names("""
        max_minimum_nights min_minimum_nights min_maximum_nights max_maximum_nights avg_minimum_nights
        avg_maximum_nights calendar_updated availability_60 availability_90 availability_365
    """),
    "fs_booked_monthly": ("booked", *BOOKED_TRENDS),
    "fs_review_monthly": REVIEW_FEATURES,
    "fs_location_monthly": names(
        "street neighbourhood city state zipcode smart_location country latitude longitude is_location_exact"
    ),
    "fs_host_monthly": names("""
        host_months host_neighbourhood host_response_time host_response_rate host_acceptance_rate
        host_is_superhost host_listings_count host_entire_homes host_private_rooms host_shared_rooms
        host_verifications host_has_profile_pic host_identity_verified
    """),
    "fs_time_monthly": TIME_FEATURES,
}

LABEL = "booked"

# Columns of the training data. Availability counts are excluded to prevent label leakage.
MODEL_COLUMNS = (
    *KEYS,
    *names("""
        property_type room_type accommodates bathrooms bedrooms beds bed_type square_feet instant_bookable
        guests_included cancellation_policy require_guest_profile_picture require_guest_phone_verification
        luxury_flag avg_minimum_nights avg_maximum_nights host_months host_response_rate host_acceptance_rate
        host_is_superhost host_listings_count host_has_profile_pic host_identity_verified
    """),
    *REVIEW_FEATURES,
    LABEL,
    *BOOKED_TRENDS,
    "neighbourhood",
    "is_location_exact",
    *TIME_FEATURES,
    *PRICE_FEATURES,
)
CATEGORICAL_FEATURES = names(
    "property_type room_type bed_type cancellation_policy neighbourhood"
)
NUMERIC_FEATURES = tuple(
    name for name in MODEL_COLUMNS if name not in (*KEYS, LABEL, *CATEGORICAL_FEATURES)
)
