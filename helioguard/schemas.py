"""Input schemas and the fixed lookup data of the domain."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw UV readings: every column is text, as delivered.
UV_READING_COLUMNS = ("ts", "lat", "lon", "uv_index")
UV_READING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in UV_READING_COLUMNS]
)

# Raw cancer statistics: every column is text, as delivered.
CANCER_COLUMNS = (
    "data_type",
    "cancer_group",
    "year",
    "sex",
    "territory",
    "case_count",
    "age_standardised_rate",
    "icd10_codes",
)
CANCER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in CANCER_COLUMNS]
)

# Records of the live UV topic, as a Kafka source (or a replay of one) yields them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("msg_value", T.StringType(), True),
        T.StructField("arrival_ts", T.TimestampType(), True),
    ]
)

# Stored responses of the UV provider, one row per poll.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("polled_at", T.TimestampType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lng", T.DoubleType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Raw lines of delivered CSV files.
FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Station directory: (latitude, longitude, territory) of the seven monitoring
# stations with a known territory. Coordinates match by exact numeric equality.
STATION_DIRECTORY = (
    (-34.04, 151.1, "New South Wales"),
    (-34.92, 138.62, "South Australia"),
    (-37.73, 145.1, "Victoria"),
    (-27.45, 153.03, "Queensland"),
    (-31.92, 115.96, "Western Australia"),
    (-42.99, 147.29, "Tasmania"),
    (-35.31, 149.2, "Australian Capital Territory"),
)
# Every other station, including unknown or missing coordinates.
DEFAULT_TERRITORY = "Northern Territory"

# All territory labels a reading can get; the lookup never yields anything else.
TERRITORIES = tuple(t for _, _, t in STATION_DIRECTORY) + (DEFAULT_TERRITORY,)

# Sun-protection advice for a mean UV index m. The zero level is an exact
# match; each band is an open interval (low < m < high). Everything else,
# the band edges 2, 4 and 6 included, is UNKNOWN_ADVICE. These texts are the
# service's published wording, kept verbatim; they are not health guidance.
SAFE_LEVEL_ADVICE = "Safe"
ADVICE_BANDS = (
    (0.0, 2.0, "Wear sunglasses"),
    (2.0, 4.0, "Wear sunglasses, cover head and body and use low SPF sunscreen"),
    (4.0, 6.0, "Cover head and body, use high SPF sunscreen, limit sun from 11am-5am"),
    (6.0, 8.0, "Cover head and body, use high SPF sunscreen, avoid sun from 11am-5am"),
)
UNKNOWN_ADVICE = "Unknown"

# The melanoma cohort of the health reports.
COHORT_GROUP = "Melanoma of the skin"
COHORT_SEX = "Persons"
COHORT_YEARS = (2014, 2015)

# Live topic and the city name the poller stamps on its messages.
UV_TOPIC = "uv_index"
# Topic name of the records that keep a quiet live stream going.
HEARTBEAT_TOPIC = "_heartbeat"
POLLED_CITY = "NoviSad"

# Live batches are 21 seconds long.
ADVICE_INTERVAL = "21 seconds"
