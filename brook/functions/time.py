"""Time conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(wall_clock: Column) -> Column:
    """A TIMESTAMP_NTZ read as UTC wall-clock time, as a TIMESTAMP (an instant).

    Exact whatever the session time zone, including across daylight-saving changes.
    """
    return F.make_timestamp(
        F.year(wall_clock),
        F.month(wall_clock),
        F.dayofmonth(wall_clock),
        F.hour(wall_clock),
        F.minute(wall_clock),
        F.date_part(F.lit("SECOND"), wall_clock),
        F.lit("UTC"),
    )
