"""Order versions and the change feed: current state, history and feed audits.

Bronze may hold several versions of one order (re-sent with a later status,
or re-delivered unchanged) and the change feed adds updates and deletes.
Everything here is keyed by ``order_id``, which is spread evenly, and is
expressed as aggregates over that key: "the latest value" is the maximum of a
struct whose leading fields are the ordering, so no per-order Python runs and
the plans keep partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import fold_status, utc_date
from orderlake.model import BRONZE_SCHEMA

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "amount", "status", "created_at", "updated_at"]
# Tie-break order of bronze versions: latest update, then load time and batch,
# then status and amount, then the remaining columns in table order.
VERSION_ORDER = [
    "updated_at",
    "ingested_at",
    "load_id",
    "status",
    "amount",
    "order_id",
    "customer_id",
    "order_date",
    "created_at",
]


def change_kind(c: str | Column = "change_type") -> Column:
    """'update' or 'delete' after ASCII trim and lower case; null for anything else."""
    kind = fold_status(c)
    return F.when(kind.isin("update", "delete"), kind)


def dedupe_exact_rows(bronze: DataFrame) -> DataFrame:
    """One copy of every distinct full row; rows differing in any column all stay."""
    return bronze.dropDuplicates()


def latest_order_version(bronze: DataFrame) -> DataFrame:
    """Per order id, the most recent version and the number of distinct versions.

    Nulls order lowest in struct comparison, so ``max(struct(...))`` picks the
    version with the latest ``updated_at`` and breaks ties as
    :data:`VERSION_ORDER` lists.  One hash partitioning by order id serves
    both the exact-copy collapse and the per-order pick.
    """
    cols = BRONZE_SCHEMA.fieldNames()
    versions = (
        bronze.where(F.col("order_id").isNotNull())
        .repartition("order_id")
        .groupBy(*cols)
        .agg(F.lit(1).alias("_one"))
    )
    picked = versions.groupBy("order_id").agg(
        F.max(F.struct(*[F.col(c) for c in VERSION_ORDER])).alias("_v"), F.count(F.lit(1)).alias("versions")
    )
    # The grouping key itself (not its copy inside the struct) keeps the output
    # known to be partitioned by order id, so joins on it need no new shuffle.
    return picked.select(*[F.col(c) if c == "order_id" else F.col(f"_v.{c}").alias(c) for c in cols], "versions")


def distinct_changes(updates: DataFrame) -> DataFrame:
    """One row per change id; rows sharing a change id are identical re-deliveries."""
    return updates.dropDuplicates(["change_id"])


def _applicable_changes(updates: DataFrame) -> DataFrame:
    """Feed rows that can apply: an order id and an update or delete (re-deliveries are left in)."""
    return updates.where(F.col("order_id").isNotNull()).withColumn("kind", change_kind()).where(F.col("kind").isNotNull())


def merge_order_updates(bronze: DataFrame, updates: DataFrame) -> DataFrame:
    """Current orders: latest bronze versions with the change feed applied once, in changed_at order.

    A change older than the order's starting ``updated_at`` is stale.  Every
    change applied after the start is newer than the previous one, so the
    sequential fold reduces to aggregates over the accepted changes: deleted
    if any accepted delete; status and amount from the last update carrying
    them (by changed_at, then change_id); updated_at from the last update.
    Maxima absorb repeats, so a re-delivered change counts once without a
    separate de-duplication, and replaying the feed gives the same result.

    The start is joined once with the feed and aggregated on the join's own
    order_id partitioning: two shuffles in all (bronze and feed by order id).
    """
    start = latest_order_version(bronze).select(*ORDER_COLUMNS)
    changes = _applicable_changes(updates).select(
        "order_id",
        "kind",
        "changed_at",
        "change_id",
        F.col("status").alias("_new_status"),
        F.col("amount").alias("_new_amount"),
    )
    joined = start.join(changes, "order_id", "left")
    accepted = F.col("changed_at").isNotNull() & (
        F.col("updated_at").isNull() | (F.col("changed_at") >= F.col("updated_at"))
    )
    is_update = accepted & (F.col("kind") == "update")

    def last(value: str) -> Column:
        stamp = F.struct(F.col("changed_at"), F.col("change_id"), F.col(value).alias("v"))
        return F.max(F.when(is_update & F.col(value).isNotNull(), stamp)).getField("v")

    per_order = joined.groupBy("order_id").agg(
        *[F.first(c).alias(c) for c in ORDER_COLUMNS if c != "order_id"],
        F.max(accepted & (F.col("kind") == "delete")).alias("_deleted"),
        last("_new_status").alias("_status"),
        last("_new_amount").alias("_amount"),
        F.max(F.when(is_update, F.col("changed_at"))).alias("_updated_at"),
    )
    return per_order.where(~F.coalesce(F.col("_deleted"), F.lit(False))).select(
        "order_id",
        "customer_id",
        "order_date",
        F.coalesce("_amount", "amount").alias("amount"),
        F.coalesce("_status", "status").alias("status"),
        "created_at",
        F.coalesce("_updated_at", "updated_at").alias("updated_at"),
    )


def order_changes_between(bronze: DataFrame, updates: DataFrame, from_ts: dt.datetime, to_ts: dt.datetime) -> DataFrame:
    """What turns the current orders as known at one instant into those known at a later one.

    An order's state depends on its own rows alone, so only orders with a row
    that arrived in between are merged, once for each instant.  An order back
    in its earlier state has no row; a deleted one has its id and nulls.
    """
    arrived = (F.col("ingested_at") > F.lit(from_ts)) & (F.col("ingested_at") <= F.lit(to_ts))
    touched = bronze.where(arrived).select("order_id").union(updates.where(arrived).select("order_id")).distinct()

    def state(at: dt.datetime) -> DataFrame:
        known = [df.where(F.col("ingested_at") <= F.lit(at)).join(touched, "order_id", "left_semi") for df in (bronze, updates)]
        return merge_order_updates(*known)

    values = [c for c in ORDER_COLUMNS if c != "order_id"]
    earlier = state(from_ts).select("order_id", F.struct(*values).alias("earlier"))
    later = state(to_ts).select("order_id", F.struct(*values).alias("later"))
    change = (
        F.when(F.col("earlier").isNull(), "insert").when(F.col("later").isNull(), "delete").otherwise("update").alias("change")
    )
    return (
        earlier.join(later, "order_id", "full")
        .where(~F.col("earlier").eqNullSafe(F.col("later")))
        .select(change, "order_id", *[F.col(f"later.{c}").alias(c) for c in values])
    )


def rejected_order_changes(bronze: DataFrame, updates: DataFrame) -> DataFrame:
    """Changes the merge sets aside, with why: an unknown change type, or an order bronze does not hold.

    Kept so they can be corrected at the source or replayed once the order arrives.
    """
    changes = distinct_changes(updates).where(F.col("order_id").isNotNull())
    known = bronze.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    unknown_type = changes.where(change_kind().isNull()).withColumn("reason", F.lit("unknown_change_type"))
    orphan = changes.where(change_kind().isNotNull()).join(known, "order_id", "left_anti").withColumn(
        "reason", F.lit("unknown_order")
    )
    return unknown_type.unionByName(orphan)


def status_events(bronze: DataFrame, updates: DataFrame) -> DataFrame:
    """(order_id, at, status): bronze versions and feed updates, one status per instant (the greatest)."""
    from_bronze = (
        bronze.where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull() & F.col("status").isNotNull())
        .select("order_id", F.col("updated_at").alias("at"), "status")
    )
    # A re-delivered change repeats an event at the same instant; the per-instant
    # maximum absorbs it, so the feed needs no de-duplication shuffle.
    from_feed = (
        updates.where(F.col("order_id").isNotNull() & F.col("status").isNotNull() & (change_kind() == "update"))
        .select("order_id", F.col("changed_at").alias("at"), "status")
    )
    events = from_bronze.unionByName(from_feed).repartition("order_id")
    return events.groupBy("order_id", "at").agg(F.max("status").alias("status"))


def order_status_history(bronze: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per status period of each order, with its start, end and whether it is current."""
    by_order = Window.partitionBy("order_id").orderBy("at")
    events = status_events(bronze, updates)
    starts = events.withColumn("_prev", F.lag("status").over(by_order)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("status"))
    )
    periods = starts.withColumn("valid_to", F.lead("at").over(by_order))
    return periods.select(
        "order_id",
        "status",
        F.col("at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def order_backlog_by_day(bronze: DataFrame, updates: DataFrame) -> DataFrame:
    """Orders still pending or processing at the end of each UTC day, and how long they had been so on average.

    A period of waiting adds one order to its status on its first day and takes
    it away on the day it ends, so the backlog is a running sum over a small
    table of daily changes, however long orders wait.  A deleted order stops
    waiting; days without changes repeat the orders of the day before.
    """
    known = bronze.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.max("updated_at").alias("_updated"))
    deletes = updates.where(change_kind() == "delete").select("order_id", "changed_at")
    valid_delete = F.when(F.col("_updated").isNull() | (F.col("changed_at") >= F.col("_updated")), F.col("changed_at"))
    removed = known.join(deletes, "order_id", "left").groupBy("order_id").agg(F.min(valid_delete).alias("_removed"))
    periods = order_status_history(bronze, updates).join(removed, "order_id").select(
        fold_status().alias("status"),
        F.col("valid_from"),
        utc_date("valid_from").alias("_first"),
        utc_date(F.least("valid_to", "_removed")).alias("_end"),
    )
    waits = F.col("status").isin("pending", "processing") & (F.col("_end").isNull() | (F.col("_end") > F.col("_first")))
    since = F.unix_micros("valid_from").cast("decimal(20,0)")
    changes = F.array(
        F.struct(F.col("_first").alias("day"), F.when(waits, 1).otherwise(0).alias("n"), F.col("_first").alias("seen")),
        F.struct(F.col("_end").alias("day"), F.when(waits, -1).otherwise(0).alias("n"), F.col("_first").alias("seen")),
    )
    daily = (
        periods.select("status", since.alias("since"), F.explode(changes).alias("c"))
        .where("c.day is not null")
        .groupBy("status", "c.day")
        .agg(F.sum("c.n").alias("n"), F.sum(F.col("since") * F.col("c.n")).alias("since"), F.max("c.seen").alias("seen"))
    )
    # From here on there is one row per status and day at most.
    so_far = Window.partitionBy("status").orderBy("day")
    last_day = F.max("seen").over(Window.partitionBy())
    next_change = F.date_sub(F.lead("day").over(so_far), 1)
    spans = daily.select(
        "status", "day", F.sum("n").over(so_far).alias("orders"), F.sum("since").over(so_far).alias("since"), next_change.alias("until"), last_day.alias("last")
    ).where("orders > 0 and day <= last")
    days = spans.withColumn("day", F.explode(F.sequence("day", F.least("until", "last"))))
    midnight = (F.unix_date("day") + 1).cast("decimal(10,0)") * F.lit(86_400_000_000).cast("decimal(11,0)")
    waited = F.col("orders").cast("decimal(12,0)") * midnight - F.col("since")
    return days.select("day", "status", "orders", (waited.cast("double") / F.col("orders") / 86_400_000_000).alias("avg_wait_days"))


def order_status_transitions(bronze: DataFrame, updates: DataFrame) -> DataFrame:
    """Counts of each from-to status change between consecutive periods of an order."""
    periods = order_status_history(bronze, updates)
    by_order = Window.partitionBy("order_id").orderBy("valid_from")
    pairs = periods.select(
        "order_id", F.lag("status").over(by_order).alias("from_status"), F.col("status").alias("to_status")
    ).where(F.col("from_status").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


def fulfillment_funnel_by_month(bronze: DataFrame, updates: DataFrame) -> DataFrame:
    """Per order month, orders that ever reached processing, completed and cancelled.

    Bronze rows and feed updates are tagged and aggregated per order in one
    pass; feed rows of orders bronze does not hold drop out because they lack
    the bronze tag.
    """
    b = bronze.where(F.col("order_id").isNotNull()).select(
        "order_id", "order_date", fold_status().alias("s"), F.lit(True).alias("in_bronze")
    )
    u = updates.where(F.col("order_id").isNotNull() & (change_kind() == "update")).select(
        "order_id", F.lit(None).cast("date").alias("order_date"), fold_status().alias("s"), F.lit(False).alias("in_bronze")
    )
    def reached(status: str) -> Column:
        return F.max(F.coalesce(F.col("s") == status, F.lit(False)))

    per_order = (
        b.unionByName(u)
        .groupBy("order_id")
        .agg(
            F.max("in_bronze").alias("in_bronze"),
            F.min("order_date").alias("first_date"),
            reached("processing").alias("p"),
            reached("completed").alias("c"),
            reached("cancelled").alias("x"),
        )
        .where(F.col("in_bronze") & F.col("first_date").isNotNull())
    )
    def flag(c: str) -> Column:
        return F.count(F.when(F.col(c), F.lit(1)))

    return (
        per_order.groupBy(F.year("first_date").alias("order_year"), F.month("first_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            flag("p").alias("reached_processing"),
            flag("c").alias("reached_completed"),
            flag("x").alias("reached_cancelled"),
        )
        .withColumn("completed_rate", F.col("reached_completed").cast("double") / F.col("orders"))
    )


def orphan_updates(bronze: DataFrame, updates: DataFrame) -> DataFrame:
    """Changes whose order id bronze has never seen, one row per change id."""
    known = bronze.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return distinct_changes(updates).where(F.col("order_id").isNotNull()).join(known, "order_id", "left_anti").select(
        *updates.columns
    )


def order_amount_revisions(bronze: DataFrame, updates: DataFrame) -> DataFrame:
    """Orders whose amount changed over their history: first and last amount and number of changes.

    Events are ordered by instant (a missing bronze update time first), bronze
    before feed at the same instant, bronze by load time then amount, feed by
    change id.
    """
    # Repeated events (copies of a bronze version, re-delivered changes) share
    # their whole sort key and amount, so they sit next to each other and never
    # count as a revision; they are left in rather than removed by a shuffle.
    b = (
        bronze.where(F.col("order_id").isNotNull() & F.col("amount").isNotNull())
        .select(
            "order_id",
            "amount",
            F.struct(
                F.col("updated_at").alias("at"),
                F.lit(0).alias("src"),
                F.col("ingested_at").alias("k1"),
                F.col("amount").alias("k2"),
                F.lit(None).cast("long").alias("k3"),
            ).alias("_ord"),
        )
    )
    u = (
        updates.where(F.col("order_id").isNotNull() & F.col("amount").isNotNull() & (change_kind() == "update"))
        .select(
            "order_id",
            "amount",
            F.struct(
                F.col("changed_at").alias("at"),
                F.lit(1).alias("src"),
                F.lit(None).cast("timestamp").alias("k1"),
                F.lit(None).cast("decimal(10,2)").alias("k2"),
                F.col("change_id").alias("k3"),
            ).alias("_ord"),
        )
    )
    events = b.unionByName(u)
    by_order = Window.partitionBy("order_id").orderBy("_ord")
    steps = events.withColumn("_changed", F.coalesce(F.lag("amount").over(by_order) != F.col("amount"), F.lit(False)))
    per_order = steps.groupBy("order_id").agg(
        F.min_by("amount", "_ord").alias("first_amount"),
        F.max_by("amount", "_ord").alias("last_amount"),
        F.count(F.when(F.col("_changed"), F.lit(1))).alias("revisions"),
        F.count_distinct("amount").alias("_amounts"),
    )
    return per_order.where(F.col("_amounts") >= 2).drop("_amounts")


def update_feed_quality(updates: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per ingestion day of the feed: rows, distinct changes, redeliveries, bad types, orphans, early changes."""
    first_created = (
        bronze.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("created_at").alias("_created"), F.lit(True).alias("_known"))
    )
    feed = updates.join(first_created, "order_id", "left")
    return (
        feed.groupBy(utc_date("ingested_at").alias("ingest_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("change_id").alias("distinct_changes"),
            F.count(F.when(change_kind().isNull(), F.lit(1))).alias("bad_type"),
            F.count(F.when(F.col("order_id").isNotNull() & F.col("_known").isNull(), F.lit(1))).alias("orphans"),
            F.count(F.when(F.col("changed_at") < F.col("_created"), F.lit(1))).alias("before_order"),
        )
        .select(
            "ingest_date",
            "rows",
            "distinct_changes",
            (F.col("rows") - F.col("distinct_changes")).alias("redelivered"),
            "bad_type",
            "orphans",
            "before_order",
        )
    )


def current_monthly_sales(current: DataFrame) -> DataFrame:
    """Gold-style monthly sales over current orders (each order once, with its latest values)."""
    valid = current.where((F.col("amount") > 0) & F.col("status").isNotNull())
    return valid.groupBy(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"), "status"
    ).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").alias("total_amount"),
        (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("avg_amount"),
    )


def current_customer_metrics(current: DataFrame) -> DataFrame:
    """Customer lifetime metrics over current orders, so re-sent versions count once."""
    valid = current.where((F.col("amount") > 0) & F.col("status").isNotNull())
    return (
        valid.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("amount").alias("lifetime_value"),
            (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("avg_order_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn("customer_tenure_days", F.datediff("last_order_date", "first_order_date"))
    )


# Expected-result SQL (DuckDB dialect) over orders_raw and order_updates, written
# independently of the Spark plans above: versions by row_number, the merge as
# a window fold with "last non-null value".
_FOLD = "lower(regexp_replace({c}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'))"
_KIND = _FOLD.format(c="change_type")

DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM orders_raw"

_LATEST = """
latest AS (
  SELECT order_id, customer_id, order_date, amount, status, created_at, updated_at, ingested_at, load_id, versions
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST,
                     load_id DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST, customer_id DESC NULLS LAST,
                     order_date DESC NULLS LAST, created_at DESC NULLS LAST) AS rn,
               count(*) OVER (PARTITION BY order_id) AS versions
        FROM (SELECT DISTINCT * FROM orders_raw WHERE order_id IS NOT NULL))
  WHERE rn = 1)
"""

LATEST_ORDER_VERSION_SQL = "WITH " + _LATEST + "SELECT * FROM latest"

_MERGED = "WITH " + _LATEST + f"""
, ch AS (SELECT DISTINCT ON (change_id) *, {_KIND} AS kind FROM order_updates WHERE order_id IS NOT NULL)
, acc AS (SELECT c.* FROM ch c JOIN latest s ON c.order_id = s.order_id
          WHERE c.kind IN ('update', 'delete') AND (s.updated_at IS NULL OR c.changed_at >= s.updated_at))
, folded AS (
  SELECT DISTINCT order_id,
    bool_or(kind = 'delete') OVER w AS deleted,
    last_value(CASE WHEN kind = 'update' THEN status END IGNORE NULLS) OVER w AS new_status,
    last_value(CASE WHEN kind = 'update' THEN amount END IGNORE NULLS) OVER w AS new_amount,
    last_value(CASE WHEN kind = 'update' THEN changed_at END IGNORE NULLS) OVER w AS new_updated_at
  FROM acc WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
, merged AS (
  SELECT s.order_id, s.customer_id, s.order_date, coalesce(f.new_amount, s.amount) AS amount,
         coalesce(f.new_status, s.status) AS status, s.created_at, coalesce(f.new_updated_at, s.updated_at) AS updated_at
  FROM latest s LEFT JOIN folded f ON s.order_id = f.order_id WHERE NOT coalesce(f.deleted, false))
"""

MERGE_ORDER_UPDATES_SQL = _MERGED + "SELECT * FROM merged"

CURRENT_MONTHLY_SALES_SQL = _MERGED + """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month, status,
       count(*) AS order_count, sum(amount) AS total_amount, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
FROM merged WHERE amount > 0 AND status IS NOT NULL GROUP BY ALL
"""

CURRENT_CUSTOMER_METRICS_SQL = _MERGED + """
SELECT customer_id, count(*) AS total_orders, sum(amount) AS lifetime_value,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_order_value, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       CAST(date_diff('day', min(order_date), max(order_date)) AS INTEGER) AS customer_tenure_days
FROM merged WHERE amount > 0 AND status IS NOT NULL GROUP BY customer_id
"""

_HISTORY = f"""
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM order_updates)
, ev AS (SELECT order_id, updated_at AS ts, status FROM orders_raw
         WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND status IS NOT NULL
         UNION ALL
         SELECT order_id, changed_at, status FROM ch
         WHERE order_id IS NOT NULL AND status IS NOT NULL AND {_KIND} = 'update')
, e AS (SELECT order_id, ts, max(status) AS status FROM ev GROUP BY order_id, ts)
, s AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY ts) AS prev FROM e)
, p AS (SELECT order_id, status, ts AS valid_from FROM s WHERE prev IS NULL OR prev <> status)
, h AS (SELECT order_id, status, valid_from,
               lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to FROM p)
"""

ORDER_STATUS_HISTORY_SQL = _HISTORY + "SELECT order_id, status, valid_from, valid_to, valid_to IS NULL AS is_current FROM h"

ORDER_BACKLOG_BY_DAY_SQL = _HISTORY + f"""
, o AS (SELECT order_id, max(updated_at) AS upd FROM orders_raw WHERE order_id IS NOT NULL GROUP BY order_id)
, d AS (SELECT o.order_id, min(u.changed_at) AS gone FROM o JOIN order_updates u ON u.order_id = o.order_id
        WHERE {_KIND} = 'delete' AND (o.upd IS NULL OR u.changed_at >= o.upd) GROUP BY o.order_id)
, k AS (SELECT h.*, d.gone FROM h JOIN o ON h.order_id = o.order_id LEFT JOIN d ON h.order_id = d.order_id)
, days AS (SELECT CAST(unnest(generate_series(min(CAST(valid_from AT TIME ZONE 'UTC' AS DATE)), max(CAST(valid_from AT TIME ZONE 'UTC' AS DATE)),
                                              INTERVAL 1 DAY)) AS DATE) AS day FROM k)
, ends AS (SELECT day, CAST(day + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS midnight FROM days)
SELECT day, {_FOLD.format(c="status")} AS status, count(*) AS orders, avg(epoch(midnight) - epoch(valid_from)) / 86400 AS avg_wait_days
FROM ends JOIN k ON valid_from < midnight AND (valid_to IS NULL OR valid_to >= midnight) AND (gone IS NULL OR gone >= midnight)
WHERE {_FOLD.format(c="status")} IN ('pending', 'processing') GROUP BY ALL
"""

ORDER_STATUS_TRANSITIONS_SQL = _HISTORY + """
, t AS (SELECT order_id, lag(status) OVER (PARTITION BY order_id ORDER BY valid_from) AS from_status, status AS to_status FROM h)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM t WHERE from_status IS NOT NULL GROUP BY ALL
"""

FULFILLMENT_FUNNEL_BY_MONTH_SQL = f"""
WITH b AS (SELECT order_id, min(order_date) AS d FROM orders_raw WHERE order_id IS NOT NULL
           GROUP BY order_id HAVING min(order_date) IS NOT NULL)
, st AS (SELECT order_id, {_FOLD.format(c="status")} AS s FROM orders_raw WHERE order_id IS NOT NULL AND status IS NOT NULL
         UNION ALL
         SELECT order_id, {_FOLD.format(c="status")} FROM order_updates
         WHERE order_id IS NOT NULL AND status IS NOT NULL AND {_KIND} = 'update')
, f AS (SELECT b.order_id, b.d, bool_or(st.s = 'processing') AS p, bool_or(st.s = 'completed') AS c,
               bool_or(st.s = 'cancelled') AS x
        FROM b LEFT JOIN st ON b.order_id = st.order_id GROUP BY b.order_id, b.d)
SELECT CAST(year(d) AS INTEGER) AS order_year, CAST(month(d) AS INTEGER) AS order_month, count(*) AS orders,
       count(*) FILTER (WHERE p) AS reached_processing, count(*) FILTER (WHERE c) AS reached_completed,
       count(*) FILTER (WHERE x) AS reached_cancelled, CAST(count(*) FILTER (WHERE c) AS DOUBLE) / count(*) AS completed_rate
FROM f GROUP BY ALL
"""

ORPHAN_UPDATES_SQL = """
SELECT DISTINCT ON (change_id) * FROM order_updates u
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_raw o WHERE o.order_id = u.order_id)
"""

ORDER_AMOUNT_REVISIONS_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, updated_at, ingested_at, amount FROM orders_raw
           WHERE order_id IS NOT NULL AND amount IS NOT NULL)
, ch AS (SELECT DISTINCT ON (change_id) * FROM order_updates)
, ev AS (SELECT order_id, amount, updated_at AS ts, 0 AS src, ingested_at AS k1, amount AS k2, CAST(NULL AS BIGINT) AS k3 FROM b
         UNION ALL
         SELECT order_id, amount, changed_at, 1, NULL, NULL, change_id FROM ch
         WHERE order_id IS NOT NULL AND amount IS NOT NULL AND {_KIND} = 'update')
, o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts NULLS FIRST, src, k1, k2, k3) AS rn FROM ev)
, l AS (SELECT *, lag(amount) OVER (PARTITION BY order_id ORDER BY rn) AS prev FROM o)
SELECT order_id, arg_min(amount, rn) AS first_amount, arg_max(amount, rn) AS last_amount,
       count(*) FILTER (WHERE prev <> amount) AS revisions
FROM l GROUP BY order_id HAVING count(DISTINCT amount) >= 2
"""

UPDATE_FEED_QUALITY_SQL = f"""
WITH f AS (SELECT order_id, min(created_at) AS c FROM orders_raw WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT CAST(u.ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date, count(*) AS rows,
       count(DISTINCT u.change_id) AS distinct_changes, count(*) - count(DISTINCT u.change_id) AS redelivered,
       count(*) FILTER (WHERE coalesce({_KIND} NOT IN ('update', 'delete'), true)) AS bad_type,
       count(*) FILTER (WHERE u.order_id IS NOT NULL AND f.order_id IS NULL) AS orphans,
       count(*) FILTER (WHERE u.changed_at < f.c) AS before_order
FROM order_updates u LEFT JOIN f ON u.order_id = f.order_id GROUP BY ALL
"""

REJECTED_ORDER_CHANGES_SQL = f"""
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM order_updates WHERE order_id IS NOT NULL)
SELECT *, 'unknown_change_type' AS reason FROM ch
WHERE coalesce({_KIND} NOT IN ('update', 'delete'), true)
UNION ALL
SELECT *, 'unknown_order' FROM ch
WHERE {_KIND} IN ('update', 'delete') AND NOT EXISTS (SELECT 1 FROM orders_raw o WHERE o.order_id = ch.order_id)
"""
