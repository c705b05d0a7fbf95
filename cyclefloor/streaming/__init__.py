"""Streaming jobs that update stored tables as new files arrive.

Each job reads a folder of Parquet files, stores its checkpoint and tables under ``out_dir``, and
resumes from the checkpoint when restarted with the same folders. Statistics can be revised years
later, so the jobs use no watermarks and never drop late data.
"""

from cyclefloor.streaming.activity import stream_release_activity
from cyclefloor.streaming.chronology import stream_turning_points
from cyclefloor.streaming.gaps import stream_gap_refresh
from cyclefloor.streaming.rates import stream_quarterly_panel, stream_rise_alerts
from cyclefloor.streaming.runner import Pace

__all__ = [
    "Pace",
    "stream_gap_refresh",
    "stream_quarterly_panel",
    "stream_release_activity",
    "stream_rise_alerts",
    "stream_turning_points",
]
