"""Credit each conversion to the ad contact that led to it.

A conversion's contacts are the clicks and exposures of the same visitor and ad in the days before
it. They are found without pairing conversions with contacts: both are put in one order by
visitor, ad and time, in which each conversion has a mark at the start of its time window and one
at its end. What runs through that order gives, at the end mark, the latest contact so far, and
between both marks the number of contacts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.strings import is_blank, literal_split, part, strip_control
from tidewater.functions.times import epoch_millis
from tidewater.operators import ads
from tidewater.operators.relational import running_agg, running_sums

CONTACT_FEEDS = ("click", "expose")
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def conversions(changes: DataFrame, within_ms: int = ads.CONVERSION_WINDOW_MS) -> DataFrame:
    """One row per distinct (order token, user) of decoded conversion lines, from its earliest
    line, then the smallest text: ``order_token, user_uid, ms, cookie, adid, amount``."""
    token = literal_split(F.col("order"), ads.LIST_SEP)
    first = strip_control(part(token, 0))
    clicked = F.coalesce(F.when(first.rlike("^[0-9]+$"), first.try_cast("long")), F.lit(0))
    ms = epoch_millis(F.col("logtime"))
    amount = strip_control("amount")
    kept = changes.where(~is_blank(F.col("order")) & (ms - within_ms <= clicked))
    chosen = F.min(F.struct(ms.alias("ms"), "line", "cookie", part(token, 7).alias("adid"),
                            F.when(amount.rlike(_DECIMAL), amount.cast("double")).alias("amount")))
    return (kept.groupBy(F.col("order").alias("order_token"), "user_uid").agg(chosen.alias("c"))
            .select("order_token", "user_uid", "c.ms", "c.cookie", "c.adid", "c.amount"))


def contacts(valid: DataFrame, layout: ads.FeedLayout) -> DataFrame:
    """Contacts by visitor, ad and millisecond: how many distinct lines of each feed, and the
    placement of the smallest one. Lines with a blank cookie are left out."""
    feeds = [ads.decode_feed(valid, layout, feed).select(
        F.lit(feed).alias("feed"), "cookie", "adid", epoch_millis(F.col("logtime")).alias("ms"),
        "line", "playlocation") for feed in CONTACT_FEEDS]
    lines = feeds[0].union(feeds[1]).where(~is_blank(F.col("cookie")) & F.col("adid").isNotNull())
    of = {feed: F.col("feed") == feed for feed in CONTACT_FEEDS}
    return lines.distinct().groupBy("cookie", "adid", "ms").agg(
        *[F.count(F.when(of[f], 1)).alias(f"{f}s") for f in CONTACT_FEEDS],
        *[F.min(F.when(of[f], F.struct("line", "playlocation")))["playlocation"].alias(f"{f}_at")
          for f in CONTACT_FEEDS])


def attribute(converted: DataFrame, touched: DataFrame,
              within_ms: int = ads.CONVERSION_WINDOW_MS) -> DataFrame:
    """Every conversion with the credited contact of the ``within_ms`` up to it, both ends
    included: the latest click, else the latest exposure, else none.

    A visitor's rows are spread over tasks by time, so one very busy visitor is no hot spot.
    """
    none = [F.lit(0).cast("long").alias(f"{f}s") for f in CONTACT_FEEDS] + [
        F.lit(None).cast("string").alias(f"{f}_at") for f in CONTACT_FEEDS]
    key = ["order_token", "user_uid"]
    known = converted.where(~is_blank(F.col("cookie")))
    # At equal times a window starts before the contacts (mark 0) and ends after them (mark 2).
    marks = [known.select("cookie", "adid", (F.col("ms") - back).alias("ms"),
                          F.lit(mark).alias("mark"), *key, *none)
             for mark, back in ((0, within_ms), (2, 0))]
    no_key = [F.lit(None).cast("string").alias(k) for k in key]
    rows = touched.select("cookie", "adid", "ms", F.lit(1).alias("mark"), *no_key,
                          *[c for f in ("s", "_at") for c in [f"{x}{f}" for x in CONTACT_FEEDS]])
    rows = rows.unionByName(marks[0]).unionByName(marks[1])
    for f in CONTACT_FEEDS:
        rows = rows.withColumn(f"{f}_last", F.when(F.col(f"{f}s") > 0, F.struct(
            "cookie", "adid", "ms", F.col(f"{f}_at").alias("placement"))))
    order = [F.col(c) for c in ("cookie", "adid", "ms", "mark", *key)]
    summed = running_sums(rows, order, [f"{f}s" for f in CONTACT_FEEDS])
    latest = running_agg(summed, order, [f"{f}_last" for f in CONTACT_FEEDS], "max", "cum_")

    sign = F.when(F.col("mark") == 2, 1).otherwise(-1)
    found = latest.where(F.col("mark") != 1).groupBy(*key).agg(
        *[F.sum(F.col(f"cum_{f}s") * sign).alias(f"{f}s") for f in CONTACT_FEEDS],
        *[F.max(F.when(F.col("mark") == 2, F.col(f"cum_{f}_last"))).alias(f"{f}_last")
          for f in CONTACT_FEEDS])
    joined = converted.join(found.withColumnsRenamed({k: f"_{k}" for k in key}),
                            F.col("order_token").eqNullSafe(F.col("_order_token"))
                            & F.col("user_uid").eqNullSafe(F.col("_user_uid")), "left")
    credit, at = F.lit("none"), F.lit(None)
    for f in reversed(CONTACT_FEEDS):
        credit = F.when(F.col(f"{f}s") > 0, F.lit(f)).otherwise(credit)
        at = F.when(F.col(f"{f}s") > 0, F.col(f"{f}_last")).otherwise(at)
    return (joined.withColumn("credit", credit).withColumn("at", at)
            .select(*key, F.timestamp_millis("ms").alias("converted_ts"), "amount", "credit",
                    F.timestamp_millis("at.ms").alias("contact_ts"), "at.placement",
                    F.coalesce("exposes", F.lit(0)).cast("long").alias("exposures"),
                    F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks")))
