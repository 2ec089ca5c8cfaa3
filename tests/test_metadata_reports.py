"""Reports computed from schemas: layout drift and the silver columns."""

import os

from meterline.functions.trips import SILVER_FIELDS
from meterline.plans import reports


def test_schema_drift_flags_case_and_extra_columns(spark, data_dir):
    rows = {(r.layout, r.column_name): r for r in
            reports.landing_schema_drift(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert rows[("legacy", "Airport_fee")].status == "case_differs"
    assert rows[("legacy", "Airport_fee")].silver_column == "airport_fee"
    assert rows[("current", "cbd_congestion_fee")].status == "extra"
    assert rows[("current", "cbd_congestion_fee")].silver_column is None
    assert rows[("legacy", "passenger_count")].raw_type == "bigint"
    assert rows[("current", "passenger_count")].raw_type == "double"
    assert sum(1 for k in rows if k[0] == "current") == 20
    assert sum(1 for k in rows if k[0] == "legacy") == 19
    assert all(r.status != "missing_required" for r in rows.values())


def test_silver_columns_fixed_for_both_layouts(spark, data_dir):
    out = reports.select_contract_report(spark, os.path.join(data_dir, "sf0.001")).collect()
    for layout in ("current", "legacy"):
        got = [(r.column_name, r.data_type) for r in sorted(out, key=lambda r: r.position) if r.layout == layout]
        assert got == list(SILVER_FIELDS)


def test_quality_gate_passes_silver_and_blocks_landing(spark, data_dir, tmp_path):
    out = {r.case_name: r for r in
           reports.quality_gate(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path)).collect()}
    assert (out["silver"].overall_status, out["silver"].gold_allowed, out["silver"].failed_periods) == ("PASS", True, 0)
    assert out["landing"].overall_status == "FAIL" and out["landing"].gold_allowed is False
    assert out["landing"].failed_periods > 0
    saved = spark.read.json(f"{tmp_path}/*/*")
    assert saved.count() == 2
