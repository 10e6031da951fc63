"""Gender imputation: held-out accuracy on rows whose gender is known."""

from pyspark.sql import functions as F

from vigil.operators import impute as im
from vigil.plans import matching
from vigil.sources.tables import TableFolder


def test_held_out_accuracy(spark, sf):
    rows = matching.gender_training_rows(TableFolder(spark, sf)("crm_customer"))
    labels = ["F", "M", "X"]
    known = rows.where(F.col("cust_c_gender").isin(labels))
    fold = F.abs(F.hash("c_customer_sk")) % 5
    train, test = known.where(fold != 0), known.where(fold == 0)
    model = im.train(train, "cust_c_gender", matching.GENDER_FEATURES, labels)
    pred = im.predict(model, test, "c_customer_sk").join(test.select("c_customer_sk", "cust_c_gender"), "c_customer_sk")
    n = pred.count()
    right = pred.where(F.col("predicted") == F.col("cust_c_gender")).count()
    assert n > 100 and right / n > 0.85
    probs = [r["probability"] for r in pred.select("probability").collect()]
    assert all(0.0 < p <= 1.0 for p in probs)


def test_job_predicts_only_missing_or_invalid(spark, sf):
    out = matching.impute_gender_job(spark, sf)
    assert out.where(F.col("cust_c_gender").isin("F", "M", "X")).count() == 0
    assert out.where(~F.col("predicted").isin("F", "M", "X")).count() == 0
