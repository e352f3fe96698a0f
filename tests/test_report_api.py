"""Reports run on any frame of sale records; a de-duplicated frame can skip the shuffle."""

import pytest

from cubewright.plans import sales_reports as reports
from cubewright.sources import tables
from frames import compare, spark_records

REPORTS = ["cube_lattice", "iceberg_cells", "cell_measures", "cell_median_price", "monthly_cuboid",
           "late_rows_restatement", "top_cities_by_value"]


@pytest.mark.parametrize("name", REPORTS)
def test_deduplicated_frame_gives_same_report(spark, odd, name):
    deduped = reports.dedupe_home_sales(spark, odd)
    fast = getattr(reports, f"{name}_of")(deduped, deduplicated=True)
    usual = getattr(reports, name)(spark, odd)
    assert "Exchange hashpartitioning(sale_id" not in fast._jdf.queryExecution().executedPlan().toString()
    assert compare(spark_records(fast), spark_records(usual), usual.columns) is None


def test_report_on_raw_frame_equals_table_report(spark, odd):
    raw = tables.home_sales(spark, odd)
    assert compare(spark_records(reports.cube_lattice_of(raw)), spark_records(reports.cube_lattice(spark, odd)),
                   ["gid", "state", "type", "beds", "fact_value", "sales"]) is None
