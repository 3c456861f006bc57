"""encore: implicit-feedback recommendation on Spark DataFrames.

Raw listening logs become play-count matrices, reproducible train / validation /
test splits and dense track ids; tracks are ranked by damped popularity, implicit
ALS, WARP factorization, exact vector scoring or approximate angular search; and
the lists are scored with MAP@k and precision.

Layout:

- ``encore.sources``: readers with declared schemas, sinks, the trial log.
- ``encore.functions``: column expressions (hashing, ratios, vector maths, AP).
- ``encore.operators``: DataFrame-to-DataFrame building blocks.
- ``encore.plans``: whole jobs, each a function of ``(spark, tables_dir)``.
- ``encore.streaming``: the same counts kept current as listens arrive.
"""

USER = "user_id"
TRACK = "recording_msid"
TIME = "timestamp"
TRACK_ID = "track_id"

__all__ = ["USER", "TRACK", "TIME", "TRACK_ID"]
