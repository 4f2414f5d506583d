"""Data model of the order layers: schemas, the status domain and the run context.

Three stored layers make up one environment: bronze ``orders_raw`` (orders as
loaded), silver ``orders_curated`` (cleaned and enriched) and gold
``orders_agg`` (monthly sales per status).  Every layer has one explicit
schema; nothing is inferred.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

# The four order statuses the order system defines, in its own order.
ALLOWED_STATUSES = ("pending", "completed", "cancelled", "processing")

# Thresholds of the silver flags: an order is recent when it is at most this
# many days old, and high value when its amount is strictly above this value.
RECENT_DAYS = 30
HIGH_VALUE_THRESHOLD = 500

BRONZE = "orders_raw"
SILVER = "orders_curated"
GOLD = "orders_agg"
LAYERS = (BRONZE, SILVER, GOLD)

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("amount", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("load_id", T.LongType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields
    + [
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_month", T.IntegerType()),
        T.StructField("order_quarter", T.IntegerType()),
        T.StructField("days_since_order", T.IntegerType()),
        T.StructField("is_recent_order", T.BooleanType()),
        T.StructField("is_high_value", T.BooleanType()),
        T.StructField("processing_timestamp", T.TimestampType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_month", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("total_amount", MONEY_SUM),
        T.StructField("avg_amount", T.DoubleType()),
        T.StructField("report_timestamp", T.TimestampType()),
    ]
)

LAYER_SCHEMAS = {BRONZE: BRONZE_SCHEMA, SILVER: SILVER_SCHEMA, GOLD: GOLD_SCHEMA}

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

LANDING_FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("source", T.StringType())])

ENVIRONMENTS_SCHEMA = T.StructType(
    [
        T.StructField("environment", T.StringType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("layer_tag", T.StringType()),
        T.StructField("is_default", T.BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "orders_raw": BRONZE_SCHEMA,
    "order_updates": UPDATES_SCHEMA,
    "order_landing": LANDING_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
    "environments": ENVIRONMENTS_SCHEMA,
}


def _parse_instant(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        stamp = value
    else:
        stamp = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=dt.timezone.utc)
    return stamp.astimezone(dt.timezone.utc)


@dataclass(frozen=True)
class RunContext:
    """One run's clock: a single instant for every stamp, and the reporting day.

    ``run_ts`` is a UTC instant; ``as_of`` defaults to its UTC date.  Every
    layer of a run carries the same instant, so the layers of one run agree.
    """

    run_ts: dt.datetime
    as_of: dt.date | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "run_ts", _parse_instant(self.run_ts))
        if self.as_of is None:
            object.__setattr__(self, "as_of", self.run_ts.date())
        elif isinstance(self.as_of, str):
            object.__setattr__(self, "as_of", dt.date.fromisoformat(self.as_of))

    @classmethod
    def at(cls, run_ts: str | dt.datetime, as_of: str | dt.date | None = None) -> "RunContext":
        return cls(run_ts=run_ts, as_of=as_of)

    @classmethod
    def now(cls) -> "RunContext":
        return cls(run_ts=dt.datetime.now(dt.timezone.utc).replace(microsecond=0))

    @property
    def run_ts_text(self) -> str:
        """The instant as ISO text with an explicit UTC offset."""
        return self.run_ts.strftime("%Y-%m-%d %H:%M:%S") + "+00:00"

    @property
    def as_of_text(self) -> str:
        return self.as_of.isoformat()


# The nightly run the packaged jobs replay when no clock is given: 02:00 UTC on
# the morning after the last load of the sample data.  A scheduler passes its
# own RunContext instead.
NIGHTLY_RUN = RunContext.at("2027-02-01 02:00:00")
