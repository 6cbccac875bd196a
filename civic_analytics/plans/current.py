"""Current-state tables and the analyses that read them.

Snapshots accumulate: a request or parcel reappears in every daily fetch
until it leaves the feed. A *version* is one silver row with a non-NULL id,
tied to its page's ``fetched_at``, ``page_id`` and ``position``; that
triple orders versions, so a late backfill page wins only when it was
fetched later.

The latest version per key is a ``max`` over a struct that leads with the
order triple: an associative aggregate, so Spark combines map-side and a
key holding a third of all rows never lands whole in one task, and merging
batches in any order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civic_analytics.functions.text import is_blank, matches_category, non_blank, normalize_key, trim_spaces
from civic_analytics.functions.values import elapsed_seconds, epoch_micros
from civic_analytics.operators.sequence import sequence_segments
from civic_analytics.plans.marts import city_operations_summary
from civic_analytics.plans.silver import HOUSING_COLUMNS, REQUEST_COLUMNS

ORDER = ["fetched_at", "page_id", "position"]


def _state(versions: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """Per-key merge state: latest version, first and last seen, version count."""
    latest = F.max(F.struct(*[F.col(c) for c in ORDER], *[F.col(c) for c in payload if c != key]))
    return versions.groupBy(key).agg(
        latest.alias("latest"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("versions"),
    )


def merge_states(states: DataFrame, key: str) -> DataFrame:
    """One merge state per key from those of several batches; the order of batches is free."""
    return states.groupBy(key).agg(
        F.max("latest").alias("latest"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("versions").cast("long").alias("versions"),
    )


def request_versions(silver_with_versions: DataFrame) -> DataFrame:
    """Silver request rows that are versions: those with a request id."""
    return silver_with_versions.where(F.col("request_id").isNotNull())


def request_state(silver_with_versions: DataFrame) -> DataFrame:
    """Per-request merge state of a set of versions."""
    return _state(request_versions(silver_with_versions), "request_id", REQUEST_COLUMNS)


def current_requests_from_state(state: DataFrame) -> DataFrame:
    """The current-requests table from a merge state."""
    cols = [c for c in REQUEST_COLUMNS if c != "request_id"]
    return state.select(
        "request_id", *[F.col(f"latest.{c}").alias(c) for c in cols],
        "first_seen_at", "last_seen_at", F.col("versions").cast("long"),
    )


def current_requests(silver_with_versions: DataFrame) -> DataFrame:
    """One row per request id: its latest version, first/last seen and version count."""
    return current_requests_from_state(request_state(silver_with_versions))


def parcel_state(silver_with_versions: DataFrame) -> DataFrame:
    """Per-parcel merge state of the silver parcel rows with an id."""
    versions = silver_with_versions.where(F.col("parcel_id").isNotNull())
    return _state(versions, "parcel_id", HOUSING_COLUMNS)


def current_parcels_from_state(state: DataFrame) -> DataFrame:
    """The current-parcels table from a merge state."""
    cols = [c for c in HOUSING_COLUMNS if c != "parcel_id"]
    return state.select("parcel_id", *[F.col(f"latest.{c}").alias(c) for c in cols], "last_seen_at")


def current_parcels(silver_with_versions: DataFrame) -> DataFrame:
    """One row per parcel id with its latest version and ``last_seen_at``."""
    return current_parcels_from_state(parcel_state(silver_with_versions))


def request_status_history(silver_with_versions: DataFrame) -> DataFrame:
    """The first version of each request and every version whose status changed.

    Status compares exactly, NULL equal to NULL. ``step`` numbers the emitted
    rows 1, 2, ... within a request. One ``sequence_segments`` pass finds the
    changes and numbers them, so a request with a huge number of versions is
    split across tasks.
    """
    versions = request_versions(silver_with_versions).select("request_id", "status", *ORDER)
    segments = sequence_segments(versions, ["request_id"], ORDER, "status")
    return segments.where(F.col("is_boundary")).select(
        "request_id", F.col("segment").cast("int").alias("step"), "status",
        F.col("fetched_at").alias("seen_at"),
    )


def daily_request_changes(silver_with_versions: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Per fetch date: requests first seen, status changes and requests last seen."""
    state = request_state(silver_with_versions)
    if history is None:
        history = request_status_history(silver_with_versions)
    new = state.groupBy(F.to_date("first_seen_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("new_requests"))
    last = state.groupBy(F.to_date("last_seen_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("last_seen"))
    changes = history.where(F.col("step") > 1).groupBy(F.to_date("seen_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("status_changes"))
    days = request_versions(silver_with_versions).select(F.to_date("fetched_at").alias("fetch_date")).distinct()
    out = days.join(new, "fetch_date", "left").join(changes, "fetch_date", "left").join(last, "fetch_date", "left")
    return out.select(
        "fetch_date",
        F.coalesce("new_requests", F.lit(0)).cast("long").alias("new_requests"),
        F.coalesce("status_changes", F.lit(0)).cast("long").alias("status_changes"),
        F.coalesce("last_seen", F.lit(0)).cast("long").alias("last_seen"),
    )


def distinct_request_records(silver: DataFrame) -> DataFrame:
    """Exact repeats collapsed: one row per distinct record with its ``copies``.

    Grouping compares NULL equal to NULL; partial aggregation folds the
    repeats of each snapshot before the shuffle.
    """
    return silver.groupBy(*REQUEST_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def city_operations_summary_current(requests_now: DataFrame, parcels_now: DataFrame) -> DataFrame:
    """The operations summary counted once per request and parcel."""
    return city_operations_summary(requests_now, parcels_now)


def is_open(status: str = "status") -> Column:
    """Whether a request is open: its status is not 'CLOSED' after trim and upper, or missing."""
    return F.coalesce(F.upper(trim_spaces(status)) != F.lit("CLOSED"), F.lit(True))


def open_backlog_by_city(requests_now: DataFrame) -> DataFrame:
    """Open requests per city and the oldest opening."""
    open_rows = requests_now.where(non_blank("city") & is_open())
    return open_rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("open_requests"), F.min("date_time_opened").alias("oldest_opened")
    )


# Age buckets of open requests, in whole days since opening: label, lowest day, highest day.
AGE_BUCKETS = [("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("over 90", 91, None)]


def request_backlog_aging(requests_now: DataFrame) -> DataFrame:
    """Open requests per city and age bucket, aged to the newest fetch in the data.

    Age is measured from ``date_time_opened`` to the latest ``last_seen_at``
    over all requests (one value, fetched with a single aggregate), so reruns
    over the same data agree. Open and city rules are those of the backlog;
    rows without an opening time go to 'unknown'.
    Returns ``city, age_bucket, open_requests``.
    """
    as_of = requests_now.agg(F.max("last_seen_at")).first()[0]
    open_rows = requests_now.where(non_blank("city") & is_open())
    # passed as text: a datetime literal would be read in the session zone
    as_of_col = F.lit(None if as_of is None else as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    days = F.floor(elapsed_seconds(F.col("date_time_opened"), as_of_col) / F.lit(86400.0))
    bucket = F.lit("unknown")
    for label, low, high in reversed(AGE_BUCKETS):
        cond = days >= F.lit(low) if high is None else days.between(low, high)
        bucket = F.when(cond, F.lit(label)).otherwise(bucket)
    bucket = F.when(days < 0, F.lit("opened after last fetch")).otherwise(bucket)
    return open_rows.groupBy("city", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("open_requests"))


def backlog_trend_by_city(requests_now: DataFrame) -> DataFrame:
    """Requests opened and closed per city and day, and how many were then open.

    Requests without an opening time are left out, and closed ones without a closing time or with one before the
    opening. Both events are counted per city and day first, so the running balance walks
    over at most one row per day of a city.
    """
    closed_at = F.when(~is_open(), F.col("date_time_closed"))
    rows = requests_now.where(non_blank("city") & F.col("date_time_opened").isNotNull()).where(
        is_open() | F.coalesce(F.col("date_time_closed") >= F.col("date_time_opened"), F.lit(False)))
    events = rows.select("city", F.inline(F.array(
        F.struct(F.to_date("date_time_opened").alias("trend_date"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.to_date(closed_at).alias("trend_date"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    ))).where(F.col("trend_date").isNotNull())
    days = events.groupBy("city", "trend_date").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    until = Window.partitionBy("city").orderBy("trend_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("open_requests", F.sum(F.col("opened") - F.col("closed")).over(until))


def closure_curve_by_type(requests_now: DataFrame) -> DataFrame:
    """Per request type and day: the share of requests still open after so many days.

    A product-limit estimate: requests that are still open count as at risk until they were last seen. Closed
    requests without a closing time or with one before the opening are left out. Ages are counted per type and day
    first, so the walk over a type has at most one row per day.
    """
    end = F.when(is_open(), F.col("last_seen_at")).otherwise(F.col("date_time_closed"))
    rows = requests_now.where(non_blank("request_type") & F.col("date_time_opened").isNotNull()).select(
        "request_type", is_open().alias("open"), elapsed_seconds(F.col("date_time_opened"), end).alias("seconds"))
    ages = rows.where(F.col("seconds").isNotNull() & (F.col("open") | (F.col("seconds") >= 0))).groupBy(
        "request_type", F.floor(F.col("seconds") / 86400.0).cast("int").alias("day")
    ).agg(F.count(F.lit(1)).alias("ended"), F.count_if(~F.col("open")).alias("closed"))
    by_day = Window.partitionBy("request_type").orderBy("day")
    at_risk = ages.withColumn("at_risk", F.sum("ended").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    kept = at_risk.where(F.col("closed") > 0).withColumn("kept", 1 - F.col("closed") / F.col("at_risk"))
    # a product of factors as a fold over the days so far: sums of logarithms would fail at 0
    factors = F.collect_list("kept").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return kept.select("request_type", "day", "closed", "at_risk",
                       F.aggregate(factors, F.lit(1.0), lambda so_far, factor: so_far * factor).alias("share_open"))


def requests_opened_daily(requests_now: DataFrame) -> DataFrame:
    """Requests and violations opened per day, per city ('UNKNOWN' when blank) and 'ALL'."""
    rows = requests_now.where(F.col("date_time_opened").isNotNull()).select(
        F.to_date("date_time_opened").alias("opened_date"),
        F.when(is_blank("city"), F.lit("UNKNOWN")).otherwise(F.col("city")).alias("city"),
        matches_category("request_type").alias("_violation"),
    )
    measures = [
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("_violation")).alias("violations"),
    ]
    by_city = rows.groupBy("opened_date", "city").agg(*measures)
    overall = by_city.groupBy("opened_date").agg(
        F.sum("requests").alias("requests"), F.sum("violations").alias("violations")
    ).select("opened_date", F.lit("ALL").alias("city"), "requests", "violations")
    return by_city.unionByName(overall).select(
        "opened_date", "city", F.col("requests").cast("long"), F.col("violations").cast("long")
    )


def resolution_time_by_type(requests_now: DataFrame) -> DataFrame:
    """Hours from opening to closing per request type; closings before openings counted apart."""
    rows = requests_now.where(non_blank("request_type")).where(
        F.col("date_time_opened").isNotNull() & F.col("date_time_closed").isNotNull()
    )
    hours = elapsed_seconds("date_time_opened", "date_time_closed") / F.lit(3600.0)
    good = F.col("date_time_closed") >= F.col("date_time_opened")
    return rows.groupBy("request_type").agg(
        F.count_if(good).alias("closed_requests"),
        F.avg(F.when(good, hours)).alias("average_hours"),
        F.max(F.when(good, hours)).alias("max_hours"),
        F.count_if(~good).alias("bad_intervals"),
    )


def owner_portfolios(parcels_now: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` owners with most parcels, ties by total value desc then owner asc."""
    owners = parcels_now.where(non_blank("owner_name")).groupBy(
        normalize_key("owner_name").alias("owner")
    ).agg(
        F.count(F.lit(1)).alias("parcels"),
        F.coalesce(F.sum("total_appraised_value"), F.lit(0.0)).alias("total_value"),
    )
    order = [F.col("parcels").desc(), F.col("total_value").desc(), F.col("owner").asc()]
    return owners.orderBy(*order).limit(k)


def parcel_value_changes(housing_with_versions: DataFrame) -> DataFrame:
    """Parcels whose total appraisal changed, with first/last values and when it first changed.

    First and last values are ``min``/``max`` over order-led structs (map-side
    combined). The first differing version is found by joining versions to
    their parcel's first value; AQE splits a skewed parcel in that join.
    """
    versions = housing_with_versions.where(
        F.col("parcel_id").isNotNull() & F.col("total_appraised_value").isNotNull()
    ).select("parcel_id", "total_appraised_value", *ORDER)
    ordered = F.struct(*[F.col(c) for c in ORDER], F.col("total_appraised_value"))
    ends = versions.groupBy("parcel_id").agg(
        F.min(ordered).alias("first"), F.max(ordered).alias("last")
    ).select(
        "parcel_id",
        F.col("first.total_appraised_value").alias("first_value"),
        F.col("last.total_appraised_value").alias("last_value"),
    ).where(F.col("first_value") != F.col("last_value"))
    changed = versions.join(ends.select("parcel_id", "first_value"), "parcel_id").where(
        F.col("total_appraised_value") != F.col("first_value")
    ).groupBy("parcel_id").agg(F.min(F.struct(*[F.col(c) for c in ORDER])).alias("c"))
    return ends.join(changed, "parcel_id").select(
        "parcel_id", "first_value", "last_value",
        (F.col("last_value") - F.col("first_value")).alias("change"),
        F.col("c.fetched_at").alias("changed_at"),
    )


def near_duplicate_requests(requests_now: DataFrame, window_hours: int = 24) -> DataFrame:
    """Chain reports of one problem: same address and type, opened within ``window_hours``.

    Links join requests with equal normalised address and type whose opening
    times are at most ``window_hours`` apart; groups are the connected
    components. On a line that is a gap rule: walking openings in time order,
    a new group starts where the gap to the previous opening exceeds the
    window. One ``sequence_segments`` pass numbers the groups, so a hot
    address is split across tasks; no pairs are ever emitted.
    """
    rows = requests_now.where(
        non_blank("address", "request_type") & F.col("date_time_opened").isNotNull()
    ).select(
        "request_id",
        normalize_key("address").alias("_addr"),
        normalize_key("request_type").alias("_type"),
        epoch_micros("date_time_opened").alias("_opened"),
    )
    keys, order = ["_addr", "_type"], ["_opened", "request_id"]
    segments = sequence_segments(rows, keys, order, "_opened", gap_seconds=window_hours * 3600.0)
    members = segments.select("request_id", *keys, F.col("segment").alias("_group"))
    groups = members.groupBy(*keys, "_group").agg(
        F.min("request_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") >= 2)
    return members.join(groups, [*keys, "_group"]).select("request_id", "group_id", "group_size")


def requests_without_city(silver: DataFrame) -> DataFrame:
    """Requests with a type but a blank city: the gap between type and city totals."""
    rows = silver.where(non_blank("request_type") & is_blank("city"))
    return rows.groupBy("request_type").agg(F.count(F.lit(1)).alias("total_requests"))


def requests_by_council_district(silver: DataFrame) -> DataFrame:
    """Requests and violations per council district (spaces trimmed)."""
    rows = silver.where(non_blank("council_district"))
    return rows.groupBy(trim_spaces("council_district").alias("council_district")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(matches_category("request_type")).alias("violations"),
    )
