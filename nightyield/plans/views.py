"""Columns that the predefined queries select from the wide tables. Downstream jobs receive all columns."""

from nightyield.schemas import (
    BOOKED_TRENDS,
    FEES,
    FORECAST_REQUEST_SCHEMA,
    KEYS,
    MODEL_COLUMNS,
    PRICE_TRENDS,
    REVIEW_SCORES,
    TIME_FEATURES,
    names,
)

SCANNED_LISTING_COLUMNS = names("""
    source_file id last_scraped property_type room_type accommodates bathrooms bedrooms beds bed_type amenities
    square_feet instant_bookable cancellation_policy guests_included minimum_nights maximum_nights
    minimum_nights_avg_ntm maximum_nights_avg_ntm calendar_updated availability_365 number_of_reviews first_review
    last_review review_scores_rating reviews_per_month price security_deposit cleaning_fee extra_people street
    neighbourhood_cleansed city zipcode latitude longitude host_id host_since host_response_rate host_is_superhost
    calculated_host_listings_count host_verifications host_identity_verified scraped_date
""")

_PROPERTY_COLUMNS = names("""
    scraped_date property_type room_type accommodates bathrooms bed_type amenities instant_bookable
    is_business_travel_ready cancellation_policy require_guest_profile_picture require_guest_phone_verification
    guests_included min_minimum_nights max_minimum_nights min_maximum_nights max_maximum_nights avg_minimum_nights
    avg_maximum_nights
""")
_LOCATION_AND_HOST_COLUMNS = names("""
    neighbourhood_cleansed latitude longitude is_location_exact host_id host_since host_response_rate
    host_acceptance_rate host_is_superhost host_listings_count host_entire_homes host_private_rooms
    host_shared_rooms host_has_profile_pic host_identity_verified
""")

CLEANSED_LISTING_COLUMNS = (
    "id",
    *_PROPERTY_COLUMNS,
    *names("calendar_last_scraped first_review last_review price"),
    *FEES,
    *_LOCATION_AND_HOST_COLUMNS,
    "year_month",
    "source_file",
)

PANEL_COLUMNS = (
    *KEYS,
    "base_price",
    "txn_price",
    "booked",
    *_PROPERTY_COLUMNS,
    "first_review",
    "last_review",
    *FEES,
    *_LOCATION_AND_HOST_COLUMNS,
)

CURRENT_LISTING_COLUMNS = (
    *names("id first_seen last_seen source_file host_id"),
    *(name for name in FORECAST_REQUEST_SCHEMA if name not in (*KEYS, "txn_price")),
)

# A subset of columns from each of the eight feature tables.
FEATURE_STORE_COLUMNS = (
    *KEYS,
    *names(
        "property_type room_type accommodates amenities instant_bookable guests_included cancellation_policy"
    ),
    *names("luxury_flag txn_price price_per_guest cleaning_fee"),
    *PRICE_TRENDS,
    *names(
        "min_minimum_nights avg_minimum_nights calendar_updated availability_365 booked"
    ),
    *BOOKED_TRENDS,
    *names(
        "month_since_first_review month_since_last_review review_scores_rating neighbourhood zipcode"
    ),
    *names("host_months host_response_rate host_listings_count"),
    *TIME_FEATURES,
)

_MODEL_DETAIL_COLUMNS = (
    *names(
        "accommodates bathrooms bedrooms beds reviews_per_month host_response_rate host_acceptance_rate"
    ),
    *names(
        "host_is_superhost host_listings_count host_has_profile_pic host_identity_verified"
    ),
    *REVIEW_SCORES,
)
MODEL_VIEW_COLUMNS = tuple(
    name for name in MODEL_COLUMNS if name not in _MODEL_DETAIL_COLUMNS
)

CANDIDATE_COLUMNS = (
    *KEYS,
    "grid_pos",
    "price_rate",
    "txn_price",
    "price_per_guest",
    *PRICE_TRENDS,
    *BOOKED_TRENDS,
)

LAG_FEATURE_COLUMNS = (*KEYS, "txn_price", *PRICE_TRENDS, "booked", *BOOKED_TRENDS)
