"""Purchase analytics over the purchase topic.

Valid purchases are those the purchase decoder accepts; repeated deliveries
count each time.  Per user, purchases are ordered by broker time, partition
and offset, which is total and comparable across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import java_trim
from eventide.functions.unicode import nfc
from eventide.operators import records
from eventide.operators.keyed import (
    count_below, count_windows, key_totals, latest_by, milestones, running_totals,
    window_aggregates)
from eventide.operators.scan import CHUNK_ROWS
from eventide.operators.windows import sessions, split_late, tumbling_counts
from eventide.plans.messages import purchases
from eventide.plans.sqlparts import (
    DECODED_PURCHASES_SQL, VALID_PURCHASES_SQL, trim_sql, window_start_sql, with_ctes)
from eventide.session import checkpoint_root, ship_package
from eventide.sources import read_topic_table

ARRIVAL = ["timestamp", "partition", "offset"]


# The scans below read the decoded purchases in three branches (chunk
# bounds, in-chunk values, chunk totals); ``materialize=True`` decodes the raw
# messages once into the checkpoint folder instead of once per branch.


def purchase_running_spend(spark: SparkSession, data_dir: str,
                           chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per purchase with the user's purchase count and spend so far."""
    p = purchases(spark, data_dir).select("uid", "amount", *ARRIVAL)
    out = running_totals(p, ["uid"], ARRIVAL, value="amount",
                         chunk_rows=chunk_rows, materialize=True)
    return out.select("partition", "offset", "uid", "running_count", "running_total")


def purchase_spend_milestones(spark: SparkSession, data_dir: str, every: int = 5,
                              chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """On every fifth purchase of a user, its cumulative spend, never reset."""
    p = purchases(spark, data_dir).select("uid", "amount", *ARRIVAL)
    out = milestones(p, ["uid"], ARRIVAL, "amount", every=every,
                     chunk_rows=chunk_rows, materialize=True)
    return out.select("uid", "n", "total")


def product_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and spend per product, the product text exactly as decoded."""
    p = purchases(spark, data_dir).select("product", "amount")
    return key_totals(p, ["product"], "amount", count_name="purchases")


def daily_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and spend per user per UTC day of the purchase time."""
    p = purchases(spark, data_dir).select("uid", F.to_date("ts").alias("day"), "amount")
    return key_totals(p, ["uid", "day"], "amount", count_name="purchases")


def purchase_count_window_averages(spark: SparkSession, data_dir: str, size: int = 10,
                                   chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Average price of every complete run of ``size`` consecutive purchases per user."""
    p = purchases(spark, data_dir).select("uid", "amount", *ARRIVAL)
    wins = count_windows(p, ["uid"], ARRIVAL, "amount", size=size,
                         chunk_rows=chunk_rows, materialize=True)
    return wins.select("uid", "window_no", "average")


def latest_user_average(spark: SparkSession, data_dir: str, size: int = 10,
                        chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each user's average over its latest complete window: the averages table.

    Not a lifetime mean: only the highest-numbered complete window counts.
    """
    wins = purchase_count_window_averages(spark, data_dir, size, chunk_rows)
    latest = latest_by(wins, ["uid"], "window_no", ["average"])
    return latest.select(F.col("uid").cast("bigint").alias("uid"), "average")


def purchase_time_window_average(spark: SparkSession, data_dir: str,
                                 length: str = "1 hour") -> DataFrame:
    """Purchases, spend and mean price per user per tumbling window of purchase time."""
    p = purchases(spark, data_dir).select("uid", "ts", "amount")
    out = tumbling_counts(p, ["uid"], "ts", length, value="amount")
    return out.select("uid", "window_start", "window_end",
                      F.col("count").alias("purchases"), "total",
                      (F.col("total") / F.col("count")).alias("average"))


def product_window_counts(spark: SparkSession, data_dir: str,
                          length: str = "20 seconds") -> DataFrame:
    """Purchases per product per 20-second tumbling window of purchase time."""
    p = purchases(spark, data_dir).select("product", "ts")
    return tumbling_counts(p, ["product"], "ts", length)


def _late_split(spark: SparkSession, data_dir: str, length: str,
                chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    p = purchases(spark, data_dir).select("uid", "product", "ts", *ARRIVAL)
    return split_late(p, "ts", ARRIVAL, length, chunk_rows=chunk_rows)


def purchase_window_passthrough(spark: SparkSession, data_dir: str,
                                length: str = "2 seconds",
                                chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Purchases held in per-user event-time windows and passed on unchanged.

    The watermark before a purchase is the highest purchase time of all
    earlier purchases, with zero lag; a purchase whose window had closed by
    then is late and dropped.  All windows close at the end of input.
    """
    return _late_split(spark, data_dir, length, chunk_rows).where(~F.col("late")).select(
        "partition", "offset", "uid", "product", "ts", "window_start", "window_end")


def late_purchase_rows(spark: SparkSession, data_dir: str,
                       length: str = "2 seconds", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The purchases dropped as late, with the watermark that closed their window."""
    return _late_split(spark, data_dir, length, chunk_rows).where(F.col("late")).select(
        "partition", "offset", "uid", "ts", "window_end", "watermark")


def window_profile() -> list[Column]:
    """What is told of each run of purchases.

    Few dear products in little time may be a burst with a stolen card.
    """
    return [F.min("amount").alias("lowest"), F.median("amount").alias("median"),
            F.max("amount").alias("highest"),
            F.size(F.collect_set("product")).cast("bigint").alias("products"),
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]


def purchase_window_profiles(spark: SparkSession, data_dir: str, size: int = 10,
                             aggs: list[Column] | None = None,
                             chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Profile every complete run of ``size`` consecutive purchases per user.

    ``aggs`` are any aggregates over the decoded purchase columns; the
    default is :func:`window_profile`.
    """
    p = purchases(spark, data_dir).drop("topic")
    return window_aggregates(p, ["uid"], ARRIVAL, window_profile() if aggs is None else aggs,
                             size, chunk_rows, materialize=True)


def user_purchase_sessions(spark: SparkSession, data_dir: str, pause: str = "30 minutes",
                           chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each user's shopping sessions: purchases no further apart than ``pause``.

    Sessions follow the purchase time, so late messages join the session they
    belong to.
    """
    p = purchases(spark, data_dir).select("uid", "ts", "amount", *ARRIVAL)
    return sessions(p, "uid", "ts", ARRIVAL, pause, [
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total")], chunk_rows)


# Reference SQL (DuckDB) over the purchase topic, one statement per job above.

_PURCHASES = with_ctes(DECODED_PURCHASES_SQL, VALID_PURCHASES_SQL)
_RUNNING = _PURCHASES.rstrip("\n") + """,
running AS (
  SELECT *, count(*) OVER w AS running_count, sum(amount) OVER w AS running_total
  FROM purchases
  WINDOW w AS (PARTITION BY uid ORDER BY "timestamp", "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

PURCHASE_RUNNING_SPEND_SQL = _RUNNING + """
SELECT "partition", "offset", uid, running_count, running_total FROM running"""

PURCHASE_SPEND_MILESTONES_SQL = _RUNNING + """
SELECT uid, running_count AS n, running_total AS total FROM running WHERE running_count % 5 = 0"""

PRODUCT_PURCHASE_COUNTS_SQL = _PURCHASES + """
SELECT product, count(*) AS purchases, sum(amount) AS total FROM purchases GROUP BY product"""

DAILY_USER_SPEND_SQL = _PURCHASES + """
SELECT uid, CAST(ts AS DATE) AS day, count(*) AS purchases, sum(amount) AS total
FROM purchases GROUP BY uid, CAST(ts AS DATE)"""

_WINDOWS = _RUNNING.rstrip("\n") + """,
windows AS (
  SELECT uid, (running_count - 1) // 10 AS window_no, sum(amount) / 10.0 AS average
  FROM running GROUP BY uid, (running_count - 1) // 10 HAVING count(*) = 10)
"""

PURCHASE_COUNT_WINDOW_AVERAGES_SQL = _WINDOWS + """
SELECT uid, window_no, average FROM windows"""

PURCHASE_WINDOW_PROFILES_SQL = _RUNNING + """
SELECT uid, (running_count - 1) // 10 AS window_no, min(amount) AS lowest,
  median(amount) AS median, max(amount) AS highest, count(DISTINCT product) AS products,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM running GROUP BY uid, (running_count - 1) // 10 HAVING count(*) = 10"""

USER_PURCHASE_SESSIONS_SQL = _PURCHASES.rstrip("\n") + """,
starts AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM purchases WINDOW w AS (PARTITION BY uid ORDER BY ts, "timestamp", "partition", "offset")),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY uid ORDER BY ts, "timestamp", "partition", "offset"
                              ROWS UNBOUNDED PRECEDING) AS session
  FROM starts)
SELECT uid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS purchases,
  sum(amount) AS total
FROM numbered GROUP BY uid, session"""

LATEST_USER_AVERAGE_SQL = _WINDOWS + """
SELECT CAST(uid AS BIGINT) AS uid, arg_max(average, window_no) AS average
FROM windows GROUP BY uid"""

PURCHASE_TIME_WINDOW_AVERAGE_SQL = _PURCHASES + f"""
SELECT uid, {window_start_sql('ts', 3600)} AS window_start,
  {window_start_sql('ts', 3600)} + INTERVAL 1 HOUR AS window_end,
  count(*) AS purchases, sum(amount) AS total, sum(amount) / count(*) AS average
FROM purchases GROUP BY uid, {window_start_sql('ts', 3600)}"""

PRODUCT_WINDOW_COUNTS_SQL = _PURCHASES + f"""
SELECT product, {window_start_sql('ts', 20)} AS window_start,
  {window_start_sql('ts', 20)} + INTERVAL 20 SECOND AS window_end, count(*) AS count
FROM purchases GROUP BY product, {window_start_sql('ts', 20)}"""

_LATENESS = _PURCHASES.rstrip("\n") + f""",
tagged AS (
  SELECT *, {window_start_sql('ts', 2)} AS window_start,
    {window_start_sql('ts', 2)} + INTERVAL 2 SECOND AS window_end,
    max(ts) OVER (ORDER BY "timestamp", "partition", "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM purchases)
"""

PURCHASE_WINDOW_PASSTHROUGH_SQL = _LATENESS + """
SELECT "partition", "offset", uid, product, ts, window_start, window_end FROM tagged
WHERE watermark IS NULL OR watermark < window_end"""

LATE_PURCHASE_ROWS_SQL = _LATENESS + """
SELECT "partition", "offset", uid, ts, window_end, watermark FROM tagged
WHERE watermark >= window_end"""

# The averages table after the upsert: untouched rows, then each user's latest.
PURCHASE_AVERAGES_UPSERT_SQL = f"""
WITH latest AS ({LATEST_USER_AVERAGE_SQL})
SELECT uid, average FROM averages WHERE uid NOT IN (SELECT uid FROM latest)
UNION ALL SELECT uid, average FROM latest"""


# Delivery quality ------------------------------------------------------------

# Bands of the delay between a purchase and its arrival at the broker.
LAG_BANDS = [(1, "under_1s"), (60, "under_1m"), (3600, "under_1h")]
LAG_OVER = "1h_or_more"
LAG_NEGATIVE = "negative"


def _lag_band(seconds):
    band = F.when(seconds < 0, F.lit(LAG_NEGATIVE))
    for limit, name in LAG_BANDS:
        band = band.when(seconds < limit, F.lit(name))
    return band.otherwise(F.lit(LAG_OVER))


def purchase_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late purchases reach the broker, per UTC day of purchase and lag band.

    The lag is broker time minus purchase time.  Event-time windows drop rows
    that arrive after the watermark passes them, so this distribution is what
    a watermark delay should be chosen from.
    """
    p = purchases(spark, data_dir).select(
        F.to_date("ts").alias("day"),
        ((F.unix_micros("timestamp") - F.unix_micros("ts")) / 1e6).alias("lag"))
    return (p.groupBy("day", _lag_band(F.col("lag")).alias("lag_band"))
            .agg(F.count(F.lit(1)).alias("purchases"), F.max("lag").alias("max_lag_seconds")))


def deduplicated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct purchase message: its first delivery and copy count.

    Delivery is at least once, so the same message can arrive again at a
    later offset.  The first delivery is the earliest by broker time,
    partition and offset; a partial ``min_by`` keeps repeats from gathering.
    """
    p = (records.parse_purchase_messages(read_topic_table(spark, data_dir, "purchase_topic"))
         .where(F.col("reason").isNull()).withColumn("_arrival", F.struct(*ARRIVAL)))
    first = F.min_by(F.struct("partition", "offset", "uid", "product", "ts", "amount"),
                     F.col("_arrival")).alias("_first")
    return (p.groupBy("text").agg(first, F.count(F.lit(1)).alias("deliveries"))
            .select("_first.*", "deliveries"))


def customer_scores(spark: SparkSession, data_dir: str, grades: int = 5,
                    chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Score each customer by how recently, how often and for how much they bought.

    The best fifth in a respect scores 5, and equal values score equally.
    Repeated deliveries count once.
    """
    scored = deduplicated_purchases(spark, data_dir).groupBy("uid").agg(
        F.max("ts").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"),
        F.round(F.sum("amount"), 2).alias("spend"))
    checkpoint_root(spark)
    scored = scored.checkpoint()
    customers = scored.count()
    for value, score in (("last_purchase", "recency"), ("purchases", "frequency"),
                         ("spend", "monetary")):
        scored = count_below(scored, value, "_lower", chunk_rows).withColumn(
            score, (1 + F.floor(F.col("_lower") * grades / customers)).cast("int")).drop("_lower")
    return scored.select("uid", "last_purchase", "purchases", "spend", "recency", "frequency",
                         "monetary")


CUSTOMER_SCORES_SQL = _PURCHASES.rstrip("\n") + """,
customers AS (
  SELECT uid, max(ts) AS last_purchase, count(*) AS purchases, round(sum(amount), 2) AS spend
  FROM (SELECT DISTINCT text, uid, ts, amount FROM purchases) GROUP BY uid)
SELECT *,
  1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS recency,
  1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS frequency,
  1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS monetary
FROM customers"""

PURCHASE_ARRIVAL_LAG_SQL = _PURCHASES + """
SELECT CAST(ts AS DATE) AS day,
  CASE WHEN lag < 0 THEN 'negative' WHEN lag < 1 THEN 'under_1s' WHEN lag < 60 THEN 'under_1m'
       WHEN lag < 3600 THEN 'under_1h' ELSE '1h_or_more' END AS lag_band,
  count(*) AS purchases, max(lag) AS max_lag_seconds
FROM (SELECT ts, (epoch_us("timestamp") - epoch_us(ts)) / 1e6 AS lag FROM purchases)
GROUP BY 1, 2"""

DEDUPLICATED_PURCHASES_SQL = _PURCHASES + """
SELECT "partition", "offset", uid, product, ts, amount, deliveries
FROM (SELECT *, row_number() OVER (PARTITION BY text
                                   ORDER BY "timestamp", "partition", "offset") AS rn,
             count(*) OVER (PARTITION BY text) AS deliveries
      FROM purchases)
WHERE rn = 1"""


def normalised_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per product with case, outer spaces and accent forms merged.

    The key is the product text trimmed of characters up to U+0020, lower
    cased and put in Unicode NFC form, so ``Oak lamp``, ``OAK LAMP `` and a
    decomposed accent count as one product.  ``variants`` is how many
    distinct raw texts were merged.  Normalisation runs once per distinct raw
    text, after a partial aggregation, not once per purchase.
    """
    ship_package(spark)
    by_text = key_totals(purchases(spark, data_dir).select("product", "amount"),
                         ["product"], "amount", count_name="purchases")
    keyed = by_text.withColumn("product_key", nfc(F.lower(java_trim(F.col("product")))))
    return keyed.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("purchases").alias("purchases"),
        F.sum("total").alias("total"))


NORMALISED_PRODUCT_COUNTS_SQL = _PURCHASES + f"""
SELECT nfc_normalize(lower({trim_sql('product')})) AS product_key,
  count(DISTINCT product) AS variants, count(*) AS purchases, sum(amount) AS total
FROM purchases GROUP BY 1"""
