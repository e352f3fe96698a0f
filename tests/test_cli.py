"""The command line lists the jobs and runs one by name."""

import os

from cubewright.__main__ import available_jobs, main


def test_jobs_are_discovered():
    jobs = available_jobs()
    assert {"run_cube_spec", "cube_lattice", "staged_total", "merge_cells_into_store"} <= set(jobs)
    assert "refresh_cuboid" not in jobs and "distinct_sales" not in jobs


def test_job_writes_parquet(spark, data_dir, scratch):
    out = os.path.join(scratch, "lattice")
    assert main(["job", "cube_lattice", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
