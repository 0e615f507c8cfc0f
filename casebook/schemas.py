"""Table schemas, required columns, length limits and status codes."""

from pyspark.sql import types as T

ONGS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("whatsapp", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("uf", T.StringType()),
    ]
)

INCIDENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("value", T.DecimalType(8, 2)),
        T.StructField("ong_id", T.StringType()),
    ]
)

ONG_SIGNUPS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

CASE_POSTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("caller_id", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

CASE_DELETES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("incident_id", T.StringType()),
        T.StructField("caller_id", T.StringType()),
    ]
)

LOGONS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

FEED_READS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("page", T.StringType()),
    ]
)

PROFILE_READS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("caller_id", T.StringType()),
    ]
)

ISSUED_IDS = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("id", T.LongType())])

TABLES = {
    "ongs": ONGS,
    "incidents": INCIDENTS,
    "case_post_receipts": ISSUED_IDS,
    "ong_signups": ONG_SIGNUPS,
    "case_posts": CASE_POSTS,
    "case_deletes": CASE_DELETES,
    "logons": LOGONS,
    "feed_reads": FEED_READS,
    "profile_reads": PROFILE_READS,
}

# Form fields each kind of request body carries.
ONG_FIELDS = ["name", "email", "whatsapp", "city", "uf"]
CASE_FIELDS = ["title", "description", "value"]
LOGIN_FIELDS = ["login"]

# Declared column limits, in Unicode code points: uf is varchar(2), every
# other text column is a varchar(255).
ONG_LIMITS = {"name": 255, "email": 255, "whatsapp": 255, "city": 255, "uf": 2}
CASE_LIMITS = {"title": 255, "description": 255}

# Amounts are stored as DECIMAL(8,2); anything whose rounded magnitude
# reaches this bound does not fit.
AMOUNT_LIMIT = 1000000

# Feed page size used by the public case feed.
PAGE_SIZE = 5

# Receipt status codes.
ACCEPTED = "accepted"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_AMOUNT = "bad_amount"
TOO_LONG = "too_long"
BAD_EMAIL = "bad_email"
UNKNOWN_OWNER = "unknown_owner"
OWNER_REJECTED = "owner_rejected"
DELETED = "deleted"
FORBIDDEN = "forbidden"
NOT_FOUND = "not_found"
OK = "ok"

RECEIPT_ONG = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("whatsapp", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("uf", T.StringType()),
    ]
)
