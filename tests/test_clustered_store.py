"""Lookups in a store that is clustered by folder."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string

from seqlake.plans import requests, sql
from seqlake.plans.site import Site
from seqlake.sources.clustered import CLUSTERED_STORE, ClusteredStore
from seqlake.sources.tables import table_path
from tests import compare
from tests.samples import make_df


def test_a_few_requests_open_only_their_own_buckets(spark, given_tables, tmp_path):
    for name in ("store_files", "fastq_heads", "machine_type_files"):
        pq.write_table(
            compare.query(given_tables, f"FROM {name}"), table_path(str(tmp_path), name)
        )
    conflicts = sql.render_sql("find_archive_conflicts")
    chosen = f"SELECT min(request_id) FROM ({conflicts}) GROUP BY conflict_kind"
    asked = compare.query(
        given_tables, f"FROM archive_requests WHERE request_id IN ({chosen})"
    )
    pq.write_table(asked, table_path(str(tmp_path), "archive_requests"))
    jobs = (
        requests.plan_archive,
        requests.find_archive_conflicts,
        requests.preview_archive_requests,
    )
    expected = [compare.query(tmp_path, sql.render_sql(job.__name__)) for job in jobs]

    site = Site(spark, str(tmp_path))
    folder = tmp_path / CLUSTERED_STORE
    assert ClusteredStore.open(spark, str(folder)) is None
    store = ClusteredStore.write(site.listing, site.heads, str(folder), bucket_rows=200)
    named = (
        expected[0]["source_path"].to_pylist() + expected[0]["archive_dir"].to_pylist()
    )
    needed = store.buckets_of(make_df(spark, zip(named), "file_path string")).collect()
    assert len(needed) <= store.n_buckets / 5
    # Opening any other bucket, or the plain tables, would now fail a job.
    for file in [*folder.glob("rows/*/*.parquet"), *tmp_path.glob("[sf]*.parquet")]:
        if file.parent.name not in {f"bucket={row.bucket}" for row in needed}:
            file.write_bytes(b"made-up damage")

    for job, rows in zip(jobs, expected):
        compare.assert_tables_equal(job(spark, str(tmp_path)), rows)


def test_neither_a_huge_folder_nor_a_destination_goes_to_one_task(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    number = col("id")
    is_file = col("id") % 2 == 0
    in_folder = format_string("/flat/%d", number)
    archive = format_string("/v/%d_L001", number)
    path = F.when(is_file, in_folder).otherwise(archive).alias("file_path")
    listing = spark.range(8000).select(path, is_file.alias("is_file"))
    store = ClusteredStore.write(
        listing, make_df(spark, [], "fastq_heads"), str(tmp_path)
    )
    sizes = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("rows/*/*.parquet")
    ]
    assert max(sizes) < 2000 and sum(sizes) == store.around(listing).count() == 8000
    assert (
        store.rows.filter("not is_file").select("bucket").distinct().count()
        == store.n_buckets
    )


def test_lookups_follow_late_and_repeated_events_and_still_open_few_buckets(
    spark, tmp_path
):
    listed = [
        (f"/seq/{name}", True, 5) for name in ("a/kept", "a/grown", "a/gone", "b/other")
    ]
    listed.append(("/v/old_L001", False, 0))
    listing = make_df(
        spark, listed, "file_path string, is_file boolean, size_bytes bigint"
    )
    heads = make_df(
        spark, [(path, "@listed", None) for path, *_ in listed], "fastq_heads"
    )
    store = ClusteredStore.write(listing, heads, str(tmp_path))

    def record(batch: int, *events: tuple) -> None:
        schema = (
            "event_id bigint, event_time timestamp, file_path string, event_kind string, "
            "size_bytes bigint, first_line string"
        )
        timed = [
            (n, datetime(2025, 7, day, tzinfo=UTC), *rest) for n, day, *rest in events
        ]
        store.record(make_df(spark, timed, schema), batch)

    grown = (1, 9, "/seq/a/grown", "written", 90, "@new")
    record(0, grown, (2, 9, "/seq/a/gone", "deleted", None, None))
    record(0, (3, 9, "/seq/a/kept", "deleted", None, None))
    record(
        1,
        grown,
        (4, 2, "/seq/a/grown", "written", 20, "@late"),
        (5, 2, "/seq/a/gone", "written", 20, "@late"),
        (6, 9, "/seq/a/kept", "touched", None, None),
        (7, 9, "/v/new_L001/copy", "written", None, None),
        (8, 9, "/v/old_L001/copy", "written", 7, "@copy"),
    )
    expected = {
        "/seq/a/grown": (True, 90, "@new"),
        "/seq/a/kept": (True, 5, "@listed"),
        "/v/new_L001": (False, 0, None),
        "/v/new_L001/copy": (True, 0, None),
        "/v/old_L001": (False, 0, "@listed"),
        "/v/old_L001/copy": (True, 7, "@copy"),
    }
    wanted = make_df(spark, zip(expected), "file_path string")
    needed = {f"bucket={row.bucket}" for row in store.buckets_of(wanted).collect()}
    others = [
        file
        for file in tmp_path.glob("rows/*/*.parquet")
        if file.parent.name not in needed
    ]
    assert others
    for file in others:
        file.write_bytes(b"made-up damage")

    found = ClusteredStore.open(spark, str(tmp_path)).around(wanted)
    rows = compare.to_sorted_rows(
        found.select("file_path", "is_file", "size_bytes", "first_line")
    )
    assert rows == [(path, *facts) for path, facts in expected.items()]


def test_a_lookup_opens_only_its_own_buckets_of_a_long_log(spark, tmp_path):
    nothing = (make_df(spark, [], name) for name in ("store_files", "fastq_heads"))
    store = ClusteredStore.write(*nothing, str(tmp_path))
    for batch, day in enumerate([3, 1, 4, 20, 5, 9, 2, 6, 7]):
        when, names = datetime(2025, 7, day, tzinfo=UTC), ("same", f"new{batch}")
        paths = [f"/seq/{folder}/{name}" for folder in range(30) for name in names]
        events = [(batch, when, when, path, "written", day) for path in paths]
        store.record(make_df(spark, events, "file_events"), batch)

    wanted = make_df(spark, [("/seq/7/same",)], "file_path string")
    needed = f"bucket={store.buckets_of(wanted).first().bucket}"
    merged = list(tmp_path.glob("changes/*/bucket=*/*.parquet"))
    assert len(merged) > 10
    for file in merged:
        if file.parent.name != needed:
            file.write_bytes(b"made-up damage")
    sizes = dict(
        compare.to_sorted_rows(store.around(wanted).select("file_path", "size_bytes"))
    )
    assert [sizes[f"/seq/7/{name}"] for name in ("same", "new0", "new8")] == [20, 3, 7]
