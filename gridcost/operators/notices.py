"""Grid-operator switchover notices: lineage, customer matching, newest notice per meter.

Skew: one meter may carry a large share of the notices. The customer match is therefore an
inner join (AQE can split a hot key on either side) plus an anti join against the *distinct*
noticed meters, rather than a left outer join whose right side AQE cannot split. The newest
notice per meter is a ``max`` over an ordering struct - a partial aggregate - not a window
that would put a hot meter's notices in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcost.functions.ids import (
    NO_STAMP,
    file_stamp,
    is_notice_file,
    is_well_formed_meter_id,
    normalize_meter_id,
    notice_feed,
    strict_date,
)
from gridcost.functions.timecols import year_month

NOTICE_COLS = (
    "feed",
    "source_file",
    "source_stamp",
    "row_no",
    "meter_id",
    "switch_date",
    "segment",
    "supplier_code",
    "old_tariff",
    "new_tariff",
    "new_power_kva",
    "reason",
    "comment",
)
CUSTOMER_COLS = ("meter_id", "account_id", "holder_name", "address", "city", "postcode", "segment", "added_on")
PAYLOAD_COLS = ("supplier_code", "old_tariff", "new_tariff", "new_power_kva", "reason", "comment")
MATCH_COLS = (
    *CUSTOMER_COLS,
    "source_file",
    "source_stamp",
    "row_no",
    "switch_date",
    "notice_segment",
    *PAYLOAD_COLS,
)


def notice_files(notices: DataFrame) -> DataFrame:
    """Rows of notice files (``ENEDIS_*.csv`` naming M-2 or M-6) with feed, file stamp, parsed
    switchover date and normalised meter id; rows of other files are left out."""
    rows = notices.where(is_notice_file("source_file"))
    return rows.select(
        notice_feed("source_file").alias("feed"),
        "source_file",
        file_stamp("source_file").alias("source_stamp"),
        "row_no",
        normalize_meter_id("prm").alias("meter_id"),
        strict_date("date_bascule").alias("switch_date"),
        "segment",
        "supplier_code",
        "old_tariff",
        "new_tariff",
        "new_power_kva",
        "reason",
        "comment",
    )


def skipped_notice_files(notices: DataFrame) -> DataFrame:
    """Files whose name is not a notice file name, with their row counts (the skip report)."""
    return (
        notices.where(~is_notice_file("source_file"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("reason", F.lit("not a notice file name"))
    )


def feed(files: DataFrame, name: str) -> DataFrame:
    return files.where(F.col("feed") == name)


def customer_base_load(customers: DataFrame) -> DataFrame:
    """Customer rows keyed by the normalised meter id; repeated rows kept."""
    return customers.select(
        normalize_meter_id("prm").alias("meter_id"),
        "account_id",
        "holder_name",
        "address",
        "city",
        "postcode",
        "segment",
        "added_on",
    )


def customer_notice_match(customers: DataFrame, feed_notices: DataFrame) -> DataFrame:
    """Customers left-joined to a feed's notices: fan-out per matching notice, a single row
    with null notice columns for customers without one; notices of non-customers drop out."""
    n = feed_notices.select(
        "meter_id",
        "source_file",
        "source_stamp",
        "row_no",
        "switch_date",
        F.col("segment").alias("notice_segment"),
        *PAYLOAD_COLS,
    )
    matched = customers.join(n, "meter_id", "inner")
    noticed = n.select("meter_id").distinct()
    alone = customers.join(noticed, "meter_id", "left_anti")
    for c, t in zip(n.columns[1:], n.dtypes[1:]):
        alone = alone.withColumn(c, F.lit(None).cast(t[1]))
    return matched.select(*MATCH_COLS).unionByName(alone.select(*MATCH_COLS))


def notices_with_month(matched: DataFrame) -> DataFrame:
    return matched.where(F.col("switch_date").isNotNull()).withColumn("month", year_month("switch_date"))


def monthly_notice_counts(with_month: DataFrame) -> DataFrame:
    return with_month.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))


LATEST_COLS = (*CUSTOMER_COLS, "switch_date", "notice_segment", *PAYLOAD_COLS)


def latest_notice(matched: DataFrame) -> DataFrame:
    """One row per meter: the notice of the newest file stamp (customers without one last);
    ties by file name, switchover date (nulls last) and row number, all descending. The
    lineage columns are dropped."""
    order = F.struct(
        F.col("source_file").isNotNull().alias("has_notice"),
        "source_stamp",
        "source_file",
        "switch_date",
        "row_no",
        *[c for c in LATEST_COLS if c not in ("meter_id", "switch_date")],
    )
    best = matched.groupBy("meter_id").agg(F.max(order).alias("b"))
    return best.select("meter_id", *[F.col(f"b.{c}").alias(c) for c in LATEST_COLS if c != "meter_id"])


def notice_rejects(notices: DataFrame) -> DataFrame:
    """Notice rows whose meter id or switchover date cannot be used, with sorted reasons."""
    rows = notices.where(is_notice_file("source_file"))
    feed_col = notice_feed("source_file")
    d = F.col("date_bascule")
    blank = d.isNull() | (F.trim(d) == "")
    reasons = F.array(
        F.when(~is_well_formed_meter_id(normalize_meter_id("prm")), F.lit("bad_meter_id")),
        F.when(blank, F.lit("null_date")),
        F.when(~blank & strict_date(d).isNull(), F.lit("bad_date")),
        F.when((feed_col == "M-6") & (file_stamp("source_file") == NO_STAMP), F.lit("no_stamp")),
    )
    out = rows.select(
        feed_col.alias("feed"),
        "source_file",
        "row_no",
        "prm",
        "date_bascule",
        F.array_sort(F.array_compact(reasons)).alias("reasons"),
    )
    return out.where(F.size("reasons") > 0)


def notice_audit(files: DataFrame, customers: DataFrame, feeds=("M-2", "M-6")) -> DataFrame:
    """Per feed: files, notice rows and meters, customer rows and meters, joined and matched
    rows, rows kept (newest per meter for M-6, dated rows for M-2) and rows removed.

    All counts come from one aggregate over a tagged union of the four row sets, so the audit
    is a single grouped pass with no joins between count rows.
    """
    parts = []
    feed_array = F.array(*[F.lit(f) for f in feeds])
    parts.append(
        customers.select(F.explode(feed_array).alias("feed"), F.lit("c").alias("kind"), "meter_id",
                         F.lit(None).cast("string").alias("source_file"))
    )
    for name in feeds:
        fn = feed(files, name)
        matched = customer_notice_match(customers, fn)
        if name == "M-6":
            kept = latest_notice(matched).select("meter_id", F.lit(None).cast("string").alias("source_file"))
        else:
            kept = matched.where(F.col("switch_date").isNotNull()).select("meter_id", "source_file")
        for kind, df in (("n", fn), ("j", matched), ("k", kept)):
            parts.append(df.select(F.lit(name).alias("feed"), F.lit(kind).alias("kind"), "meter_id", "source_file"))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    k = F.col("kind")
    agg = u.groupBy("feed").agg(
        F.count_distinct(F.when(k == "n", F.col("source_file"))).alias("files"),
        F.count_if(k == "n").alias("notice_rows"),
        F.count_distinct(F.when(k == "n", F.col("meter_id"))).alias("notice_meters"),
        F.count_if(k == "c").alias("customer_rows"),
        F.count_distinct(F.when(k == "c", F.col("meter_id"))).alias("customer_meters"),
        F.count_if(k == "j").alias("joined_rows"),
        F.count_if((k == "j") & F.col("source_file").isNotNull()).alias("matched_rows"),
        F.count_if(k == "k").alias("kept_rows"),
    )
    removed = F.col("joined_rows") - F.col("kept_rows")
    return agg.select(
        "feed",
        *[F.col(c).cast("long").alias(c) for c in (
            "files", "notice_rows", "notice_meters", "customer_rows", "customer_meters",
            "joined_rows", "matched_rows", "kept_rows")],
        removed.cast("long").alias("removed"),
        F.when(F.col("joined_rows") > 0, removed / F.col("joined_rows") * 100).alias("removed_pct"),
    )


def notices_of_lines(lines: DataFrame) -> DataFrame:
    """Notice rows from decoded CSV lines (``PRM``, ``DATE_BASCULE``, ... as in ``FIELDS``)."""
    return lines.where("line_no > 0").select(
        "origin",
        "source_file",
        "line_no",
        notice_feed("source_file").alias("feed"),
        normalize_meter_id("prm").alias("meter_id"),
        strict_date("date_bascule").alias("switch_date"),
        F.col("segment").alias("notice_segment"),
        "new_tariff",
    )


def folder_report(lines: DataFrame) -> DataFrame:
    """What became of each file of a folder: ``source_file, feed, reason, notice_rows, dated_rows``."""
    files = lines.groupBy("origin", "source_file").agg(
        F.max("reason").alias("reason"),
        F.count_if(F.col("line_no") > 0).alias("notice_rows"),
        F.count_if(strict_date("date_bascule").isNotNull()).alias("dated_rows"),
    )
    named = is_notice_file("source_file")
    count = lambda c: F.when(named, F.col(c)).otherwise(F.lit(0)).cast("long").alias(c)
    return files.select(
        "source_file",
        F.when(named, notice_feed("source_file")).alias("feed"),
        F.when(named, F.col("reason")).otherwise(F.lit("bad_name")).alias("reason"),
        count("notice_rows"),
        count("dated_rows"),
    )


def newest_by_meter(rows: DataFrame) -> DataFrame:
    """One row per meter, that of the newest file stamp; ties by file name, switchover date and line."""
    first = ["source_stamp", "source_file", "switch_date", "line_no"]
    rows = rows.withColumn("source_stamp", file_stamp("source_file"))
    rest = [c for c in rows.columns if c not in ("meter_id", *first)]
    best = rows.groupBy("meter_id").agg(F.max(F.struct(*first, *rest)).alias("b"))
    return best.select("meter_id", "b.*").drop("source_stamp")


def switchover_follow_up(customers: DataFrame, files: DataFrame) -> DataFrame:
    """Was the switchover announced to each customer's meter six months ahead confirmed two months ahead?

    ``announced_date`` comes from the newest dated M-6 notice, ``confirmed_dates`` from all M-2 notices.
    ``shift_days`` tells how far a moved date lies from the announced one; of two equally near dates the later
    counts. One partial aggregate by meter serves both feeds: repeated rows change neither a maximum nor a set.
    """
    dated = files.where(F.col("switch_date").isNotNull()).join(customers.select("meter_id").distinct(), "meter_id", "left_semi")
    newest = F.struct("source_stamp", "source_file", "switch_date", "row_no")
    agg = dated.groupBy("meter_id").agg(
        F.max(F.when(F.col("feed") == "M-6", newest))["switch_date"].alias("announced_date"),
        F.sort_array(F.collect_set(F.when(F.col("feed") == "M-2", F.col("switch_date")))).alias("confirmed_dates"),
    )
    shifts = F.transform("confirmed_dates", lambda d: F.date_diff(d, "announced_date"))
    nearest = F.array_min(F.transform(shifts, lambda s: F.struct(F.abs(s).alias("far"), (-s).alias("back"))))
    status = (
        F.when(F.col("announced_date").isNull(), "unannounced")
        .when(F.size("confirmed_dates") == 0, "unconfirmed")
        .when(F.array_contains("confirmed_dates", F.col("announced_date")), "confirmed")
        .otherwise("moved")
    )
    return agg.withColumn("status", status).select(
        "meter_id",
        "announced_date",
        "confirmed_dates",
        "status",
        F.when(F.col("status") == "moved", -nearest["back"]).cast("int").alias("shift_days"),
    )
