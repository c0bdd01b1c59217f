"""Column expressions used inside the jobs (all JVM-side built-ins)."""

from marketlake.functions.timecols import (
    GRAIN_SECONDS, floor_time, poll_bucket, grain_step, epoch_ms_to_ts,
)
