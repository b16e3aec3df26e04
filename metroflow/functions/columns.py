"""Native column expressions: parsing feed text, calendar flags, time bands, node ids and transfer costs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text marking "terminus: no previous station" in the feed's train-location field.
TERMINUS = "종점"
# Previous-station values that mean "unknown" in the feed.
INVALID_PREV_STATIONS = (" ", TERMINUS)
# Service hours kept by the daily aggregate.
FIRST_SERVICE_HOUR, LAST_SERVICE_HOUR = 5, 23
SERVICE_HOURS = list(range(FIRST_SERVICE_HOUR, LAST_SERVICE_HOUR + 1))
# Suffix of line names and node ids, "N호선" ("line N").
LINE_SUFFIX = "호선"

_WALL_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def digits_or(col: Column, default) -> Column:
    """The integer value of a text that is only digits, else `default` (a JSON 12.7 or 'n/a' fails)."""
    parsed = F.when(col.rlike(r"^[0-9]+$"), col.try_cast("int"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default))


def parse_wall_time(col: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' into a zone-free timestamp; null when it does not parse."""
    parts = [F.regexp_extract(col, _WALL_TIME, i) for i in range(1, 7)]
    ok = col.rlike(_WALL_TIME)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"),
            parts[3].cast("int"), parts[4].cast("int"), parts[5].cast("int"),
        ),
    )


def hour_after_first_space(col: Column) -> Column:
    """The integer between the first space and the next colon ('2024-03-04 05:35:15' gives 5)."""
    return F.regexp_extract(col, r"^[^ ]* ([^:]*):", 1).try_cast("int")


def folder_date(object_key: Column) -> Column:
    """The landing date in a `.../year=YYYY/month=MM/day=DD/...` object key."""
    pattern = r"year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})"
    return F.try_make_timestamp_ntz(
        F.regexp_extract(object_key, pattern, 1).try_cast("int"),
        F.regexp_extract(object_key, pattern, 2).try_cast("int"),
        F.regexp_extract(object_key, pattern, 3).try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    ).cast("date")


def run_time_seconds(col: Column) -> Column:
    """Seconds of an 'M:SS' run time after trimming white space; anything else gives 0."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    mins = F.regexp_extract(trimmed, r"^([0-9]+):([0-9]+)$", 1).try_cast("int")
    secs = F.regexp_extract(trimmed, r"^([0-9]+):([0-9]+)$", 2).try_cast("int")
    return F.coalesce(
        F.when(trimmed.rlike(r"^[0-9]+:[0-9]+$"), mins * 60 + secs), F.lit(0)
    ).cast("int")


def weekday_monday0(date_col: Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(date_col)


def is_morning_rush(hour: Column) -> Column:
    return hour.between(7, 9)


def is_evening_rush(hour: Column) -> Column:
    return hour.between(18, 20)


def is_late_night(hour: Column) -> Column:
    """Late-night flag of the feature table: hours 22 and 23."""
    return hour.between(22, 23)


def routing_band(hour: Column, is_weekend: Column) -> Column:
    """Time category used by routing: weekend, rush_hour (7, 8, 18, 19), late_night (>= 22 or < 5), normal."""
    return (
        F.when(is_weekend, F.lit("weekend"))
        .when(hour.isin(7, 8, 18, 19), F.lit("rush_hour"))
        .when((hour >= 22) | (hour < 5), F.lit("late_night"))
        .otherwise(F.lit("normal"))
    )


def headway_period(hour: Column) -> Column:
    """Timetable headway period: morning_rush 7-9, evening_rush 18-20, late_night >= 21 or <= 5, daytime."""
    return (
        F.when(hour.between(7, 9), F.lit("morning_rush"))
        .when(hour.between(18, 20), F.lit("evening_rush"))
        .when((hour >= 21) | (hour <= 5), F.lit("late_night"))
        .otherwise(F.lit("daytime"))
    )


def node_id(station: Column, line: Column) -> Column:
    """Node id of a station on a line: '<station>_<line>호선'."""
    return F.concat(station, F.lit("_"), line.cast("string"), F.lit(LINE_SUFFIX))


def node_station(node: Column) -> Column:
    """Station part of a node id (text before the last underscore)."""
    return F.regexp_extract(node, r"(?s)^(.*)_[^_]*$", 1)


def node_line(node: Column) -> Column:
    """Line number of a node id (digits before '호선' after the last underscore)."""
    return F.regexp_extract(node, r"_([0-9]+)" + LINE_SUFFIX + r"$", 1).try_cast("int")


def miss_probability(carried: Column, headway: Column, margin: int = 60) -> Column:
    """Chance of missing a connection: 0 up to the margin, then min(1, (carried - margin) / headway)."""
    return F.when(carried <= margin, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), (carried - F.lit(margin)).cast("double") / headway.cast("double"))
    )


def miss_wait(probability: Column, headway: Column) -> Column:
    """Expected extra wait, floor(probability * headway), computed from the double probability."""
    return F.floor(probability * headway.cast("double")).cast("int")


def rush_intensity(hour: Column) -> Column:
    """Rush weights of the historical-means features: 0.7, 1.0, 0.8 at 7-9 and 0.8, 1.0, 0.7 at 18-20."""
    weights = {7: 0.7, 8: 1.0, 9: 0.8, 18: 0.8, 19: 1.0, 20: 0.7}
    expr = F.lit(0.0)
    for h, w in sorted(weights.items(), reverse=True):
        expr = F.when(hour == h, F.lit(w)).otherwise(expr)
    return expr


def rush_score(hour: Column) -> Column:
    """Rush weights of the tuned model: 0.8, 1.0, 0.9 at 7-9 and 0.9, 1.0, 0.8 at 18-20."""
    weights = {7: 0.8, 8: 1.0, 9: 0.9, 18: 0.9, 19: 1.0, 20: 0.8}
    expr = F.lit(0.0)
    for h, w in sorted(weights.items(), reverse=True):
        expr = F.when(hour == h, F.lit(w)).otherwise(expr)
    return expr
