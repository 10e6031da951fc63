"""The previous row's value in a total order over a whole table.

``lag`` over a window without a partition key moves every row into one
task.  Here the rows are range-partitioned on the order instead: each
partition is sorted, the previous value is a shift within the partition,
and the first row of each partition takes the last value of the nearest
non-empty partition before it.  Those boundary values (one row per
partition) are the only data that reach the driver.

Rows equal in every order column (a hot timestamp, or many copies of one
row) would all fall into one range partition, so a row id is the last sort
key: a large group of ties is split over several partitions like any other
run of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.session import stored


def with_previous(
    df: DataFrame, order: list[str], value: str, out: str = "previous", num_partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the ``value`` of the previous row when all rows are sorted by ``order``.

    Rows equal in every order column may come in either order among
    themselves.  The first row overall gets NULL.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [*[F.col(c).asc_nulls_first() for c in order], F.col("__tie").asc()]
    ranged = stored(
        df.withColumn("__tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("__pid", F.spark_partition_id())
    )
    lasts = {
        r["__pid"]: r["last"]
        for r in ranged.groupBy("__pid").agg(F.max_by(F.col(value), F.struct(*order, "__tie")).alias("last")).collect()
    }
    carry_in: dict[int, object] = {}
    previous = None
    for pid in sorted(lasts):
        carry_in[pid] = previous
        previous = lasts[pid]
    value_type = df.schema[value].dataType
    schema = T.StructType(ranged.schema.fields + [T.StructField(out, value_type, True)])

    def shift(batches):
        carry = None
        started = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            if not started:
                carry = carry_in.get(int(pdf["__pid"].iloc[0]))
                started = True
            prev = pdf[value].shift(1).astype(object)
            prev.iloc[0] = carry
            carry = pdf[value].iloc[-1]
            yield pdf.assign(**{out: prev})

    return ranged.mapInPandas(shift, schema).drop("__pid", "__tie")


def millis_between(later: str, earlier: str):
    """Milliseconds (with microsecond fraction) between two timestamp columns."""
    return (F.unix_micros(F.col(later).cast("timestamp")) - F.unix_micros(F.col(earlier).cast("timestamp"))) / F.lit(1000.0)
