"""Sources and sinks with declared schemas."""

from encore.sources.sinks import (
    append_once,
    read_csv,
    read_partitioned,
    write_csv,
    write_parquet,
    write_partitioned,
)
from encore.sources.tables import (
    LISTENS,
    PLAY_COUNTS,
    TRACK_DICTIONARY,
    TRACK_FACTORS,
    TRIALS,
    USER_FACTORS,
    Tables,
    check_schema,
    read_declared,
    read_listens,
    read_track_dictionary,
    read_track_factors,
    read_trials,
    read_user_factors,
)

__all__ = [
    "LISTENS",
    "PLAY_COUNTS",
    "TRACK_DICTIONARY",
    "TRACK_FACTORS",
    "TRIALS",
    "USER_FACTORS",
    "Tables",
    "append_once",
    "check_schema",
    "read_csv",
    "read_declared",
    "read_listens",
    "read_partitioned",
    "read_track_dictionary",
    "read_track_factors",
    "read_trials",
    "read_user_factors",
    "write_csv",
    "write_parquet",
    "write_partitioned",
]
