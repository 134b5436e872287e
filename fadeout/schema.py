"""Wire and storage schemas for activity events, and page name constants."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The JSON keys that the service sends, with their types. Timestamps are epoch milliseconds.
WIRE_TYPES = {
    "ts": LongType(),
    "userId": StringType(),
    "sessionId": LongType(),
    "page": StringType(),
    "itemInSession": IntegerType(),
    "auth": StringType(),
    "method": StringType(),
    "status": StringType(),
    "level": StringType(),
    "location": StringType(),
    "userAgent": StringType(),
    "lastName": StringType(),
    "firstName": StringType(),
    "registration": LongType(),
    "gender": StringType(),
    "artist": StringType(),
    "song": StringType(),
    "length": DoubleType(),
}

WIRE_SCHEMA = StructType([StructField(key, dtype) for key, dtype in WIRE_TYPES.items()])
EVENT_SCHEMA = StructType(
    [StructField(key.lower(), dtype) for key, dtype in WIRE_TYPES.items()]
)
STORED_SCHEMA = StructType([*EVENT_SCHEMA, StructField("part_date", StringType())])

EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
STORED_COLUMNS = tuple(STORED_SCHEMA.names)
MEASURE_COLUMNS = ("ts", "iteminsession", "registration", "length")
CATEGORY_COLUMNS = tuple(
    field.name
    for field in EVENT_SCHEMA
    if field.dataType == StringType() and field.name != "userid"
)

# Regular activity pages, used as churn features unless the caller overrides them.
DEFAULT_FEATURE_PAGES = (
    "About",
    "Add Friend",
    "Add to Playlist",
    "Downgrade",
    "Error",
    "Help",
    "Home",
    "Logout",
    "NextSong",
    "Roll Advert",
    "Save Settings",
    "Settings",
    "Thumbs Down",
    "Thumbs Up",
    "Upgrade",
)
SONG_PAGE = "NextSong"
ADVERT_PAGE = "Roll Advert"

# The two account cancellation steps. They are excluded from features to prevent label leakage.
CANCEL_PAGE = "Cancel"
CHURN_PAGE = "Cancellation Confirmation"
OUTCOME_PAGES = (CANCEL_PAGE, CHURN_PAGE)
