"""Domain constants the jobs share; each one is also a keyword argument where it is used."""

# Local time zone of the app's users and of every "local day" (UTC+7, no daylight saving).
LOCAL_TZ = "Asia/Jakarta"

# Columns whose change marks a row as part of a day's extract.
CHANGE_COLUMNS = ("created_at", "updated_at")

# Date-time columns that landing floors to whole seconds, wherever a table has them.
DATETIME_COLUMNS = ("date_start", "date_end", "date_upload", "created_at", "updated_at", "deleted_at")

# Markers that enclose the structured part of an application log line.
LOG_START_MARKER = "[LOG_DE_START]"
LOG_END_MARKER = "[LOG_DE_END]"

# Log entries are taken only from this resource type (the app's service revisions).
LOG_RESOURCE_TYPE = "cloud_run_revision"

# Log action -> (event table, name of the argument column in that table).
ACTION_EVENT_TABLES = {
    "OPEN-CATEGORY": ("transformed_open_category", "category"),
    "OPEN-PRODUCT": ("transformed_open_product", "product_id"),
    "SEARCH-PRODUCT": ("transformed_search_product", "keyword"),
}

# Search keywords that mean "no keyword", and the shortest keyword kept.
KEYWORD_PLACEHOLDERS = ("0", "")
KEYWORD_MIN_LENGTH = 3

# Operational tables whose stored name differs from the app's table name.
APP_TABLE_NAMES = {"shop_transactions": "transactions"}

# Participation statuses of the challenge fact (Indonesian, as the app shows them).
STATUS_REJECTED = "Ditolak"
STATUS_ACCEPTED = "Diterima"
STATUS_NOT_TAKEN = "Challenge Tidak Diambil"
STATUS_NOT_DONE_YET = "Challenge Belum Dilakukan"


def app_table_name(stored_name: str) -> str:
    """The app's name for an operational table (``shop_transactions`` is ``transactions``)."""
    return APP_TABLE_NAMES.get(stored_name, stored_name)
