"""Schemas, column names and labels shared by every stage of the feed.

A post travels through four shapes:

* the nested *status* the source delivers (``raw_statuses``),
* the flat ten-field *record* the ingest job builds from it,
* the camelCase JSON *wire* record carried in a topic message's value,
* the *stored* columns of the keyed post table and the dimension tables.

All timestamps are UTC instants (Spark ``TIMESTAMP``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Source side
# ---------------------------------------------------------------------------

STATUS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("screen_name", T.StringType()),
                ]
            ),
        ),
        T.StructField("is_retweet", T.BooleanType()),
        T.StructField("in_reply_to_user_id", T.LongType()),
        T.StructField("quoted_status_id", T.LongType()),
        T.StructField(
            "place",
            T.StructType(
                [
                    T.StructField("country_code", T.StringType()),
                    T.StructField("full_name", T.StringType()),
                ]
            ),
        ),
        T.StructField("source", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TRACKED_TERMS = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

# The flat record built from a status, in publishing order.
RECORD_COLUMNS = [
    "tweet_id",
    "user",
    "is_retweet",
    "reply_user_id",
    "quoted_status_id",
    "country_code",
    "source",
    "text",
    "language",
    "created",
]

# ---------------------------------------------------------------------------
# Topic side
# ---------------------------------------------------------------------------

MESSAGE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

# The JSON record in a message value. Field names are matched exactly.
WIRE = T.StructType(
    [
        T.StructField("tweetId", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("isRetweet", T.BooleanType()),
        T.StructField("replyUserId", T.LongType()),
        T.StructField("quotedStatusId", T.LongType()),
        T.StructField("countryCode", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("created", T.TimestampType()),
    ]
)

# Wire field -> flat record column (ingest side).
WIRE_TO_RECORD = dict(zip([f.name for f in WIRE.fields], RECORD_COLUMNS))

# Stored names of the post table, positionally matching the wire fields.
# Not plain snake-casing: isRetweet becomes is_retweeted and text tweet_text.
STORED_COLUMNS = [
    "tweet_id",
    "user",
    "is_retweeted",
    "reply_user_id",
    "quoted_status_id",
    "country_code",
    "source",
    "tweet_text",
    "language",
    "created",
]
WIRE_TO_STORED = dict(zip([f.name for f in WIRE.fields], STORED_COLUMNS))

# ---------------------------------------------------------------------------
# Store side
# ---------------------------------------------------------------------------

POST = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("is_retweeted", T.BooleanType()),
        T.StructField("reply_user_id", T.LongType()),
        T.StructField("quoted_status_id", T.LongType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("tweet_text", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("created", T.TimestampType()),
    ]
)

# Rows as the post store receives them: one per write, tagged with the
# micro-batch and the source position that decide which write is last.
POST_WRITE = T.StructType(
    POST.fields
    + [T.StructField("batch_id", T.LongType()), T.StructField("seq", T.LongType())]
)


def mark_schema(dimension: str) -> T.StructType:
    """Rows of a dimension table as written per micro-batch."""
    return T.StructType(
        [
            T.StructField("created", T.TimestampType()),
            T.StructField(dimension, T.StringType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )


def stored_dimension_schema(table: str) -> T.StructType:
    """Rows of a resolved dimension table: the value and its millisecond."""
    return T.StructType(
        [
            T.StructField(DIMENSIONS[table], T.StringType()),
            T.StructField("created", T.TimestampType()),
        ]
    )


# Dimension tables: table name -> dimension column.
DIMENSIONS = {
    "tweet_types": "type",
    "platform_types": "platform",
    "languages": "language",
}

# The given per-batch files of each dimension table.
MARK_TABLES = {
    "tweet_types": "type_marks",
    "platform_types": "platform_marks",
    "languages": "language_marks",
}

POSTS_TABLE = "posts"
STORE_TABLES = [POSTS_TABLE, "tweet_types", "platform_types", "languages"]

REJECT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# Post type labels, in the order the dashboard stacks them.
REGULAR = "Regular tweet"
RETWEET = "Retweet"
REPLY = "Reply"
QUOTE = "Quote"
TYPE_LABELS = [REGULAR, RETWEET, REPLY, QUOTE]

# Sentinel the source uses for "not a reply" and "not a quote".
NO_ID = -1
# Country code of a status without a place (or with a place lacking a code).
NO_COUNTRY = "none"

SCHEMAS = {
    "raw_statuses": STATUS,
    "tracked_terms": TRACKED_TERMS,
    "feed_messages": MESSAGE,
    "post_writes": POST_WRITE,
    "type_marks": mark_schema("type"),
    "platform_marks": mark_schema("platform"),
    "language_marks": mark_schema("language"),
    # The fan-out store's dimension tables share the write-file layout.
    "tweet_types": mark_schema("type"),
    "platform_types": mark_schema("platform"),
    "languages": mark_schema("language"),
}
