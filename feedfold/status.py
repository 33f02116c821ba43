"""Merge status values and the field names of the merge statistics record."""

SUCCESS = "Success"
ERROR = "Error"
KEY_ERROR = "Key error"
FILE_NOT_FOUND = "User file not found"
OUTSIDE_LANDING = "User object error"
SKIPPED = "Skipped"
INVALID_MESSAGE = "Invalid message"

# Statistics fields, in log order. The stg_ prefix refers to the upload, mstr_prev_ to the master
# before the merge and mstr_new_ to the master after it.
STATISTIC_NAMES = ("stg_file_name", "mstr_file_name")
STATISTIC_COUNTS = (
    "stg_row_count",
    "stg_column_count",
    "stg_file_size",
    "stg_duplicates",
    "stg_distinct_row_count",
    "mstr_prev_row_count",
    "mstr_prev_column_count",
    "mstr_prev_file_size",
    "mstr_new_row_count",
    "mstr_new_column_count",
    "mstr_new_file_size",
    "update_count",
    "new_record_count",
)
STATISTICS = STATISTIC_NAMES + STATISTIC_COUNTS
