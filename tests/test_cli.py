from casebook.__main__ import JOBS, main


def test_cli_runs_a_job_and_saves_its_result(spark, sf0001, scratch):
    out = f"{scratch}/page2"
    main(["incident_feed_page", sf0001, "--page", "2", "--save", out])
    rows = spark.read.parquet(out).orderBy("id").collect()
    assert len(rows) == 5 and rows[0].total_count > 0


def test_cli_passes_output_folders(spark, sf0001, scratch):
    main(["delete_cases", sf0001, "--out", f"{scratch}/run", "--save", f"{scratch}/receipts"])
    assert spark.read.parquet(f"{scratch}/receipts").count() == spark.read.parquet(f"{scratch}/run/case_delete_receipts.parquet").count()
    assert spark.read.parquet(f"{scratch}/run/incidents.parquet").count() > 0
    assert "answer_feed_reads" in JOBS and "stream_delete_cases" in JOBS
