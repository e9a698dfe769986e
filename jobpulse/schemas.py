"""Column lists of the posting at each stage of the pipeline."""

from __future__ import annotations

# The nine fields the stream parses from a raw message, with their types.
PARSED_FIELDS = (
    ("ad_id", "string"),
    ("list_id", "string"),
    ("subject", "string"),
    ("company_name", "string"),
    ("region", "string"),
    ("category", "string"),
    ("min_salary", "float"),
    ("max_salary", "float"),
    ("timestamp_iso", "bigint"),
)

# A cleansed posting: the parsed fields plus the derived metric, tier and flags.
CLEANSED_COLUMNS = tuple(name for name, _ in PARSED_FIELDS) + (
    "average_salary",
    "salary_tier",
    "success",
    "failure",
)

# The serving table's fields as decoded from a cleansed message.
SERVING_FIELDS = (
    ("ad_id", "string"),
    ("list_id", "string"),
    ("subject", "string"),
    ("company_name", "string"),
    ("region", "string"),
    ("category", "string"),
    ("salary_tier", "string"),
    ("min_salary", "float"),
    ("max_salary", "float"),
    ("average_salary", "double"),
    ("timestamp_iso", "bigint"),
)
SERVING_COLUMNS = tuple(name for name, _ in SERVING_FIELDS)
SERVING_DDL = ", ".join(f"{name} {dtype}" for name, dtype in SERVING_FIELDS)

# Fields an ad carries in a listing page, with the types the collector reads.
AD_FIELDS = (
    ("ad_id", "string"),
    ("list_id", "string"),
    ("subject", "string"),
    ("company_name", "string"),
    ("region", "string"),
    ("category", "string"),
    ("min_salary", "double"),
    ("max_salary", "double"),
    ("list_time", "bigint"),
)

# Text columns a chunk file row is read into (CSV and JSON copies alike).
FILE_ROW_COLUMNS = (
    "ad_id",
    "list_id",
    "list_time",
    "subject",
    "company_name",
    "region",
    "category",
    "min_salary",
    "max_salary",
    "timestamp_iso",
)

# A message on a topic: the log position, publish time, key and value bytes.
MESSAGE_DDL = (
    "topic_partition int, msg_offset bigint, msg_timestamp timestamp, msg_key binary, msg_value binary"
)
