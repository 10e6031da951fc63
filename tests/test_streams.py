"""Streaming jobs end in the same state as their batch counterparts."""

from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from vigil.plans import profiling, reporting, streams, validation
from vigil.streaming.log_alerts import alert_windows


def test_stream_validation_equals_batch(spark, sf):
    fixed = ["table_name", "column_name", "rule_code", "record_id", "is_valid", "error_message"]
    got = streams.stream_validate_customers_job(spark, sf)
    sql = "SELECT " + ", ".join(fixed) + " FROM (" + validation.VALIDATE_TABLE_RUN_SQL + ")"
    assert_same(got.select(*fixed), duck(sf), sql)
    assert all(r[0].startswith("DQ_") and r[0][3:].isdigit() for r in got.select("validation_id").distinct().collect())


def test_stream_summary_equals_batch(spark, sf):
    sql = "SELECT validation_id, " + reporting._SUMMARY_COLUMNS + " FROM validation_results GROUP BY ALL"
    assert_same(streams.stream_validation_summary_job(spark, sf), duck(sf), sql)


ALERTS_SQL = """
SELECT date_trunc('hour', log_timestamp) AS window_start, procedure_name,
       count(*) FILTER (WHERE log_level = 'WARNING') AS n_warnings, count(*) FILTER (WHERE log_level = 'ERROR') AS n_errors,
       count(DISTINCT session_id) AS n_sessions
FROM debug_log WHERE log_level IN ('WARNING', 'ERROR') GROUP BY ALL"""


def test_stream_alerts_equal_batch(spark, sf):
    assert_same(streams.stream_log_alerts_job(spark, sf), duck(sf), ALERTS_SQL)


def test_stream_patches_equal_batch_merge(spark, sf):
    assert_same(streams.stream_apply_patches_job(spark, sf), duck(sf), profiling.APPLY_CUSTOMER_PATCHES_SQL)


def test_stream_reads_folder_and_resumes(spark, sf, tmp_path):
    """A table kept as a folder of part files is read whole; a second start adds only new files."""
    for name in ("check_rules", "lov_rules", "column_tags"):
        spark.read.parquet(f"{sf}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    customers = spark.read.parquet(f"{sf}/crm_customer.parquet").limit(90)
    customers.repartition(3).write.parquet(f"{tmp_path}/crm_customer.parquet")
    state = f"{tmp_path}/state"
    first = streams.stream_validate_customers_job(spark, str(tmp_path), state)
    checks = first.select("column_name", "rule_code").distinct().count()
    assert checks and first.count() == 90 * checks
    customers.limit(7).write.mode("append").parquet(f"{tmp_path}/crm_customer.parquet")
    assert streams.stream_validate_customers_job(spark, str(tmp_path), state).count() == 97 * checks


def test_second_start_gives_the_batch_result(spark, sf, tmp_path):
    """With nothing new, with new rows, and with changed customers but no new patches."""
    for name in ("debug_log", "customer_patches", "crm_customer"):
        spark.read.parquet(f"{sf}/{name}.parquet").coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    alerts = lambda: sorted(map(tuple, streams.stream_log_alerts_job(spark, folder, f"{tmp_path}/alerts").collect()))
    batch = lambda: sorted(map(tuple, alert_windows(spark.read.parquet(f"{tmp_path}/debug_log.parquet")).collect()))
    assert alerts() == batch() and alerts() == batch()
    late = spark.read.parquet(f"{sf}/debug_log.parquet").where("log_level = 'ERROR'").orderBy(F.desc("log_timestamp")).limit(1)
    late.withColumn("log_timestamp", F.col("log_timestamp") + F.expr("INTERVAL 9 DAYS")).write.mode("append").parquet(f"{tmp_path}/debug_log.parquet")
    assert alerts() == batch() and alerts() == batch()

    merged = lambda: streams.stream_apply_patches_job(spark, folder, f"{tmp_path}/patches")
    first = merged().count()
    new = spark.read.parquet(f"{sf}/crm_customer.parquet").limit(1).withColumn("c_customer_sk", F.lit(-5).cast("bigint"))
    new.write.mode("append").parquet(f"{tmp_path}/crm_customer.parquet")
    again = merged()
    assert again.count() == first + 1
    assert again.exceptAll(profiling.apply_customer_patches_job(spark, folder)).count() == 0
