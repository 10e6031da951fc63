"""Standard entity-resolution and imputation jobs on customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import entity as en
from vigil.operators import impute as im
from vigil.operators.pipeline import dedup_by_key
from vigil.plans import common as cm
from vigil.plans.cleaning import _single_check
from vigil.session import stored
from vigil.sources.store import SnapshotTable
from vigil.sources.tables import TableFolder

BIRTH_BLOCK = ["c_birth_year", "c_birth_month", "c_birth_day", "c_birth_country"]


def duplicate_contact_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers sharing an e-mail address or phone number, transitively."""
    df = TableFolder(spark, folder)("crm_customer")
    return en.contact_clusters(df, "c_customer_sk", "c_email_address", "phone")


def fuzzy_duplicate_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Different keys with the same birth date and country and near-identical names."""
    newest = cm.newest_versions(TableFolder(spark, folder)("crm_customer"))
    return en.fuzzy_duplicates(newest, "c_customer_sk", BIRTH_BLOCK, "c_first_name", "c_last_name", 90)


def merge_duplicates(
    spark: SparkSession, folder: str, table: str, key: str, version: str, block: list[str], first: str, last: str
) -> tuple[DataFrame, DataFrame]:
    """Merge people registered several times; the merged rows and the key map, both as written."""
    newest = stored(dedup_by_key(TableFolder(spark, folder)(table), [key], version))
    merged, keys = en.merge_groups(newest, en.duplicate_groups(newest, key, block, first, last), key, version)
    base, written = cm.run_folder(spark, "merge_duplicates"), []
    for name, rows in (("merged", merged), ("key_map", keys)):
        target = SnapshotTable(spark, f"{base}/{name}")
        target.write(rows)
        written.append(target.read(rows.schema))
    return written[0], written[1]


MERGED_COLUMNS = [
    "n_members", "c_salutation", "c_first_name", "c_last_name", "cust_c_gender", "c_email_address", "phone", "status",
    "registration_date", "c_current_addr_sk",
]


def merge_duplicate_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """One surviving record for every customer, however often registered."""
    merged, _ = merge_duplicates(spark, folder, cm.CUSTOMER, "c_customer_sk", "updated_at", BIRTH_BLOCK, "c_first_name", "c_last_name")
    return merged.select(F.col("surviving_key").alias("surviving_sk"), *MERGED_COLUMNS, F.col("last_version").alias("last_updated_at"))


GENDER_FEATURES = ["first_name_key", "c_salutation"]


def gender_training_rows(customers: DataFrame) -> DataFrame:
    """Newest customer versions with the model's features: the lower-cased,
    trimmed first name and the salutation as stored."""
    return cm.newest_versions(customers).withColumn("first_name_key", F.lower(F.trim("c_first_name")))


def impute_gender_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict gender from first name and salutation where it is missing or invalid.

    The model learns from newest customer versions whose gender is in the
    gender rule's allowed list, and predicts for those whose gender is NULL
    or outside it.  Returns the key, the inputs, the stored gender, the
    predicted gender and its posterior probability.
    """
    tables = TableFolder(spark, folder)
    labels = list(_single_check(tables, cm.CUSTOMER, "CUST_C_GENDER").allowed_values or ())
    rows = gender_training_rows(tables("crm_customer"))
    model = im.train(rows, "cust_c_gender", GENDER_FEATURES, labels)
    targets = rows.where(F.col("cust_c_gender").isNull() | ~F.col("cust_c_gender").isin(labels))
    pred = im.predict(model, targets, "c_customer_sk")
    return targets.select("c_customer_sk", "c_first_name", "c_salutation", "cust_c_gender").join(pred, "c_customer_sk")
