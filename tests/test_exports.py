"""Tests for loading, reporting on and merging CSV exports. The malformed files are synthetic."""

import csv
import io
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cellarbook.definitions import load_sql
from cellarbook.jobs import JOBS
from cellarbook.plans.dashboard.charts import dashboard_selection
from cellarbook.plans.exports.dashboard import build_panels, export_dashboard
from cellarbook.plans.exports.history import export_history_merge
from cellarbook.plans.exports.loading import LoadReport, append_exports, export_load
from cellarbook.plans.exports.report import export_report
from cellarbook.plans.purchases.cleaning import purchase_clean_table
from cellarbook.sources import filesystem
from cellarbook.sources import store as stores
from cellarbook.sources.exports import read_exports
from cellarbook.sources.scratch import checkpoint_dir
from cellarbook.sources.store import Store
from cellarbook.sources.tables import EXPORT_FIELDS
from tests.support.compare import assert_rows_equal, assert_table_equal, rows
from tests.support.plans import find_plan_nodes, get_query_plan
from tests.support.tables import (
    make_export_file,
    build_export_csv,
    make_purchase,
    read_rows,
    run_sql,
)


def write_landing_file(landing_dir: Path, name: str, content: str) -> str:
    (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
    (landing_dir / name).write_bytes(content.encode())
    return str(landing_dir)


def test_csv_writer_output_round_trips(spark, data):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('ab ,"\r\n#é\\', k=rng.randint(1, 6))) for _ in range(5)]
        for _ in range(500)
    ]
    records.append(['long "name", ' * 50_000, "b", "c", "d", "e"])
    body = io.StringIO()
    csv.writer(body).writerows(records)
    loaded = export_load(
        spark,
        data.add(
            export_files=[make_export_file(1, build_export_csv() + body.getvalue())]
        ),
    )
    assert_rows_equal(loaded.select(*EXPORT_FIELDS), map(tuple, records))


def test_malformed_input_is_quarantined_with_reason(spark, data, output):
    records = ["#1 Red,AA1,N/A", "", "a,b,c,d,e,f", '"cut off,AA2']
    data.add(
        export_files=[
            make_export_file(1, build_export_csv(*records)),
            make_export_file(2, ""),
            make_export_file(3, "<html>\n"),
        ]
    )
    store = Store(spark, output)
    report = append_exports(read_exports(spark, data.path), store)
    assert report == LoadReport(
        rows=1, quarantined=4, columns=["export_id", "member_id", *EXPORT_FIELDS]
    )
    assert_rows_equal(
        store.read("files").select("export_id", "status"),
        [(1, "ok"), (2, "empty"), (3, "bad_header")],
    )
    assert_rows_equal(
        store.read("purchases"), [(1, 1, "#1 Red", "AA1", None, None, None)]
    )
    expected_quarantine = [
        (1, "too_many_fields", "a,b,c,d,e,f"),
        (1, "unclosed_quote", '"cut off,AA2\n'),
        (2, "empty", None),
        (3, "bad_header", None),
    ]
    assert_rows_equal(
        store.read("quarantine").select("export_id", "reason", "text"),
        expected_quarantine,
    )


def test_directory_load_matches_table_load(spark, awkward_dir, tmp_path):
    for file in read_rows(awkward_dir, "export_files"):
        write_landing_file(
            tmp_path,
            f"member_id={file['member_id']}/export_id={file['export_id']}/my wines.csv",
            file["content"],
        )
    write_landing_file(tmp_path, "readme.txt", build_export_csv("not,an,export"))
    assert_table_equal(
        export_load(spark, str(tmp_path)), run_sql(awkward_dir, load_sql("export_load"))
    )


@pytest.mark.parametrize("job", ["export_load", "stream_export_ingest"])
def test_files_without_content_or_member_id_are_quarantined(
    spark, tmp_path, output, job
):
    write_landing_file(tmp_path / "my exports", "whose.csv", build_export_csv("Alder"))
    landing_dir = write_landing_file(
        tmp_path / "my exports", "member_id=3/nothing.csv", ""
    )
    assert JOBS[job](spark, landing_dir, output=output).isEmpty()
    quarantined = Store(spark, output).read("quarantine").select("member_id", "reason")
    assert_rows_equal(quarantined, [(None, "no_member"), (3, "empty")])


def test_dashboard_reports_rejected_files_and_persists_table_for_filtering(
    spark, data, output
):
    files = [
        make_export_file(1, build_export_csv("Birch 2020,BB1,1/2/2021,30")),
        make_export_file(2, "oops", member=2),
    ]
    data.add(purchases=[make_purchase(), make_purchase(member=2)], export_files=files)
    for _ in range(2):
        total_spent = export_dashboard(spark, data.path, output=output).filter(
            "item = 'total_spent'"
        )
        assert_rows_equal(
            total_spent.drop("panel", "item"), [(1, 1, 30.0), (2, None, 9.95)]
        )
    assert_rows_equal(
        Store(spark, output).read("rejected_files").select("export_id", "reason"),
        [(2, "bad_header")],
    )
    assert_rows_equal(
        dashboard_selection(spark, output, year_from=2020).filter("chart = 'types'"),
        [("types", "BB", 1.0)],
    )


def test_member_panels_prune_columns_and_do_not_materialize_totals(spark, awkward_dir):
    cleaned = purchase_clean_table(spark, awkward_dir)
    checkpoints_before = filesystem.list_names(spark, checkpoint_dir(spark))
    plan = get_query_plan(build_panels(cleaned))
    assert filesystem.list_names(spark, checkpoint_dir(spark)) == checkpoints_before
    assert "spark_grouping_id" not in plan and find_plan_nodes(
        plan, "Scan"
    ) == find_plan_nodes(plan, "Scan parquet")
    assert (
        max(
            scan.partition("ReadSchema: ")[2].count(":")
            for scan in find_plan_nodes(plan, "Scan")
        )
        <= 4
    )


def test_rerun_loads_only_new_files(spark, tmp_path, output, stopping):
    landing_dir = write_landing_file(
        tmp_path / "exports", "first.csv", build_export_csv("Alder")
    )
    export_load(spark, landing_dir, member_id=1, output=output)
    write_landing_file(
        tmp_path / "exports", "same content.csv", build_export_csv("Alder")
    )
    with stopping():
        export_load(spark, landing_dir, member_id=1, output=output)
    for _ in range(2):
        loaded = export_load(spark, landing_dir, member_id=1, output=output)
        assert_rows_equal(
            loaded.select("member_id", "product_name"), [(1, "Alder"), (1, "Alder")]
        )


def test_audit_compaction_preserves_all_file_records(spark, data, output, monkeypatch):
    monkeypatch.setattr(stores, "COMPACT_AFTER", 0)
    for export_id in range(3):
        data.add(export_files=[make_export_file(export_id, build_export_csv("Alder"))])
        loaded = export_load(spark, data.path, output=output)
    assert_rows_equal(loaded.select("export_id"), [(0,), (1,), (2,)])
    assert len(Store(spark, output).parts("files")) == 1


def test_purchase_jobs_use_latest_export_when_purchases_table_is_missing(
    spark, tmp_path
):
    with pytest.raises(
        FileNotFoundError, match="neither a purchases table nor a CSV export"
    ):
        purchase_clean_table(spark, str(tmp_path))
    write_landing_file(
        tmp_path,
        "new.csv",
        build_export_csv(
            "Alder,RH1", "Birch,OC5", "Cedar,QQ3", downloaded="02/01/2026"
        ),
    )
    assert purchase_clean_table(spark, str(tmp_path)).count() == 3
    write_landing_file(
        tmp_path, "old.csv", build_export_csv("Alder,RH1", downloaded="01/01/2026")
    )
    with pytest.raises(ValueError, match="several exports without an owner"):
        purchase_clean_table(spark, str(tmp_path))
    cleaned = purchase_clean_table(spark, str(tmp_path), member_id=1).select(
        "product_name", "product_type"
    )
    assert_rows_equal(
        cleaned, [("Alder", "Rhône"), ("Birch", "Mixed Cases"), ("Cedar", "QQ")]
    )


def test_report_writes_text_cleaned_rows_and_quarantine(spark, data, output):
    content = build_export_csv(
        "Alder 2016,AA1,3/7/2019,1200.50,",
        "Birch,BB1,1/2/2020,9.50,",
        ",AA1,1/2/2020,5,",
    )
    export_report(
        spark,
        data.add(
            export_files=[make_export_file(7, content), make_export_file(8, "oops")]
        ),
        output=output,
    )
    store = Store(spark, output)
    assert [line.value for line in store.read("text").collect()] == [
        "Export 7",
        "Summary",
        "  Purchases: 2",
        "  Spent: £1,210.00",
        "  Mean price: £605.00",
        "  Prices: £9.50 to £1,200.50",
        "  Dates: 2019-03-07 to 2020-01-02",
        "  Vintages: 2016 to 2016",
        *["Product types", "  AA: 1", "  BB: 1"],
        *[
            "Price bands",
            "  Over £100: 1",
            "  Under £10: 1",
            "  £10-20: 0",
            "  £20-50: 0",
            "  £50-100: 0",
        ],
        *["Top regions", "  AA: 1", "  BB: 1", ""],
    ]
    assert_rows_equal(
        store.read("purchases").select("export_id", "vintage"), [(7, 2016), (7, None)]
    )
    assert_rows_equal(
        store.read("quarantine").select("export_id", "reason"), [(8, "bad_header")]
    )


def test_merging_out_of_order_batches_matches_full_recompute(
    spark, awkward_dir, data, output, monkeypatch
):
    monkeypatch.setattr(stores, "COMPACT_AFTER", 1)
    data.add(purchases=read_rows(awkward_dir, "purchases"))
    files = read_rows(awkward_dir, "export_files")
    random.Random(0).shuffle(files)
    for batch in (files[:2], files[2:6], files[6:20], files[20:]):
        history = export_history_merge(
            spark, data.add(export_files=batch), output=output
        )
        assert_table_equal(
            history, run_sql(data.path, load_sql("export_history_merge"))
        )


def test_merge_is_atomic_and_idempotent(spark, data, output, stopping):
    initial_rows = rows(
        export_history_merge(
            spark,
            data.add(purchases=[make_purchase(), make_purchase(member=2)]),
            output=output,
        )
    )
    data.add(export_files=[make_export_file(1, build_export_csv())])
    with stopping():
        export_history_merge(spark, data.path, output=output)
    assert_rows_equal(Store(spark, output).read("rows"), initial_rows)
    for _ in range(2):
        assert_rows_equal(
            export_history_merge(spark, data.path, output=output), initial_rows[1:]
        )
    assert Store(spark, output).next_number() == 2
