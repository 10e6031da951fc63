"""Jobs follow tables that change while the session lives."""

from pyspark.sql import functions as F

from vigil.operators.prepare import content_row_id
from vigil.plans import logs, validation


def test_changed_rules_count_at_once(spark, sf, tmp_path):
    for name in ("check_rules", "lov_rules", "column_tags"):
        spark.read.parquet(f"{sf}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    rules = spark.createDataFrame(spark.read.parquet(f"{sf}/check_rules.parquet").collect(), spark.read.parquet(f"{sf}/check_rules.parquet").schema)

    def active():
        return validation.resolve_checks_job(spark, str(tmp_path)).where("rule_code LIKE 'R%' AND status = 'OK'").count()

    before = active()
    rules.withColumn("active", F.lit(False)).write.mode("overwrite").parquet(f"{tmp_path}/check_rules.parquet")
    assert active() < before


def test_changed_log_counts_at_once(spark, sf, tmp_path):
    log = spark.read.parquet(f"{sf}/process_logging.parquet")
    log.limit(200).write.parquet(f"{tmp_path}/process_logging.parquet")

    def entries():
        return logs.cleaning_step_durations_job(spark, str(tmp_path)).agg(F.sum("n_entries")).first()[0]

    assert entries() == 200
    log.limit(10).write.mode("overwrite").parquet(f"{tmp_path}/process_logging.parquet")
    assert entries() == 10


def test_row_ids_tell_microseconds(spark):
    rows = spark.sql("SELECT TIMESTAMP_NTZ '2025-01-01 00:00:00.000001' AS t UNION ALL SELECT TIMESTAMP_NTZ '2025-01-01 00:00:00.000999'")
    assert rows.select(content_row_id(rows)).distinct().count() == 2
