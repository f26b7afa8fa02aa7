"""Explicit schemas for the input tables. Schema inference is never used."""

# Fields of a purchase line, in feed order.
LINE_FIELDS = ("product_name", "price", "purchase_dt", "category", "ip_address")
PURCHASE_COLUMNS = (*LINE_FIELDS, "dt")

# Fields of the locations file, in order.
LOCATION_COLUMNS = (
    "country_id",
    "locale_code",
    "continent_code",
    "continent_name",
    "country_code",
    "country_name",
    "in_bloc",
)

PURCHASES = "product_name STRING, price FLOAT, purchase_dt STRING, category STRING, ip_address STRING, dt STRING"
PURCHASE_LINES = "line_id BIGINT, run_id BIGINT, received_at TIMESTAMP, line STRING"
FEED_RUNS = "run_id BIGINT, sender STRING, started_at TIMESTAMP, expected_lines INT"
PRODUCT_CATALOG = (
    "product_code STRING, product_name STRING, category STRING, price FLOAT"
)
IP_BLOCKS = "network STRING, alt_country_id BIGINT, country_id BIGINT"
GEO_LOCATIONS = (
    "country_id BIGINT, locale_code STRING, continent_code STRING, continent_name STRING, "
    "country_code STRING, country_name STRING, in_bloc INT"
)
NUMBERED_LINES = "line_no BIGINT, line STRING"
