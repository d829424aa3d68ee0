"""Reports on archive requests: rejection reasons, waived checks and point-in-time file state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from seqlake import codes
from seqlake.functions import dates
from seqlake.operators import archive_plan, feed, read_sets, validation
from seqlake.operators.skew import skew_safe_lookup, with_preceding_aggregates
from seqlake.workspace import materialize


def rejection_summary(verdicts: DataFrame, listing: DataFrame) -> DataFrame:
    """Count requests by destination, month and outcome (an error code, ARCHIVE_EXISTS or READY)."""
    admission_cols = ("request_id", "error_code", "archive_dir")
    detail_cols = ("dest_dir", "submitted_at", "allow_check_failures", "warnings")
    verdicts = materialize(verdicts.select(*admission_cols, *detail_cols))
    admitted = archive_plan.filter_admitted_requests(
        verdicts.select(*admission_cols), listing
    )
    outcomes = verdicts.join(
        admitted.select("request_id", lit("READY").alias("ready")), "request_id", "left"
    )
    counts = outcomes.groupBy(
        "dest_dir",
        dates.utc_month(col("submitted_at")).alias("submit_month"),
        coalesce("error_code", "ready", lit(codes.ARCHIVE_EXISTS)).alias("outcome"),
    ).agg(
        count("*").alias("n_requests"),
        count_if("allow_check_failures").alias("n_lenient"),
        count_if(col("warnings") != "").alias("n_warned"),
    )
    # Each window partition has one row per outcome, regardless of a destination's request volume.
    month_total = F.sum("n_requests").over(
        Window.partitionBy("dest_dir", "submit_month")
    )
    return counts.withColumn("request_share", col("n_requests") / month_total)


def audit_waived_checks(verdicts: DataFrame) -> DataFrame:
    """Return ready requests that follow a rejection for the same file, flagging relaxed options."""
    order_cols = ("submitted_at", "request_id")
    request_cols = (*order_cols, "error_code", *read_sets.OPTIONS)
    is_rejected = col("error_code").isNotNull()
    history = with_preceding_aggregates(
        verdicts.select("forward_reads", *request_cols),
        "forward_reads",
        order_cols,
        n_rejected=(F.sum, is_rejected.cast("int")),
        rejection=(F.max, when(is_rejected, struct(*request_cols))),
    )
    previous = col("rejection")
    return (
        validation.ready(history)
        .filter(previous.isNotNull())
        .select(
            "request_id",
            previous.request_id.alias("rejected_id"),
            previous.error_code.alias("rejected_code"),
            "n_rejected",
            (col("allow_check_failures") & ~previous.allow_check_failures).alias(
                "became_lenient"
            ),
            (col("min_file_size") < previous.min_file_size).alias("lowered_size"),
            (~col("has_index") & previous.has_index).alias("dropped_index"),
        )
    )


def request_file_state(
    requests: DataFrame, listing: DataFrame, events: DataFrame
) -> DataFrame:
    """Report whether each request's R1 file existed and was large enough at submission time.

    This is an as-of join implemented as a union, which avoids pairing every request with every
    event. The listing entry, events and requests for a path form one timeline, and each request
    gets the latest preceding state.
    """
    requested_files = read_sets.with_defaults(requests).select(
        col("forward_reads").alias("file_path"),
        col("submitted_at").alias("event_time"),
        "request_id",
        "min_file_size",
    )
    is_written = col("event_kind") == feed.WRITTEN
    changes = feed.changes(events).select(
        "file_path",
        *feed.EVENT_ORDER,
        is_written.alias("present"),
        when(is_written, col("size_bytes")).alias("size_bytes"),
    )
    # Ordering relies on nulls first: listing entries have no event_time and events no request_id.
    snapshot = listing.filter("is_file").selectExpr(
        "file_path", "true AS present", "size_bytes"
    )
    states = skew_safe_lookup(
        changes.unionByName(snapshot, allowMissingColumns=True),
        requested_files.select("file_path").distinct(),
        ["file_path"],
        "semi",
    )
    is_request = col("request_id").isNotNull()
    timeline = with_preceding_aggregates(
        states.unionByName(requested_files, allowMissingColumns=True),
        "file_path",
        ("event_time", "request_id"),
        state=(
            F.max,
            when(~is_request, struct(*feed.EVENT_ORDER, "present", "size_bytes")),
        ),
    )
    return timeline.filter(is_request).select(
        "request_id",
        "state.event_id",
        coalesce("state.present", lit(False)).alias("present"),
        "state.size_bytes",
        (col("state.size_bytes") > col("min_file_size")).alias("size_ok"),
    )
