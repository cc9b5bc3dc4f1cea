"""How far the values of each column of a delivery differ from those of the delivery before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanwise.operators.comparing import row_hash

DELIVERY_COLUMNS = ("id", "batch_id", "extract_ts")
#: Numbers are added up in ranges of about a thousandth of their size, and the ranges then one after another.
RANGES = 1000
_LAST = 1_000_000


def _value(name: str, text: bool) -> Column:
    """A value as it is counted: texts by 128 bits, so that long ones aren't shuffled; numbers as doubles."""
    hashed = row_hash([name]) if text else F.lit(None).cast("struct<a: bigint, b: bigint>")
    number = F.lit(None).cast("double") if text else F.col(name).cast("double")
    return F.struct(
        F.lit(name).alias("column_name"), F.col(name).isNull().alias("missing"),
        F.when(F.col(name).isNotNull(), hashed).alias("text"), number.alias("number"),
    )


def _range(number: Column) -> Column:
    """A whole number that never falls as ``number`` rises; NaN is the greatest."""
    size = F.least(F.floor(F.log1p(F.least(F.abs(number), F.lit(1e300))) * RANGES), F.lit(_LAST - 1))
    return F.when(F.isnan(number), _LAST).otherwise(F.signum(number).cast("int") * size).cast("int")


def batch_drift(extract: DataFrame) -> DataFrame:
    """Per ``batch_id`` and column the share of NULLs and the distance from the batch before.

    Rows equal in ``id`` and ``batch_id`` count once; batches follow in text order. The distance of texts is half
    the sum of all differences between the shares of a value; that of numbers is the largest difference
    between the shares of values up to some number. It is NULL for the first batch, and where either batch
    has only NULLs. All columns are counted in one pass.
    """
    kinds = {f.name: isinstance(f.dataType, StringType) for f in extract.schema if f.name not in DELIVERY_COLUMNS}
    values = F.array(*[_value(name, text) for name, text in kinds.items()])
    rows = extract.select("batch_id", "id", values.alias("values")).dropDuplicates(["batch_id", "id"])
    counts = rows.select("batch_id", F.inline("values")).groupBy("batch_id", "column_name", "missing", "text", "number").agg(
        F.count("*").alias("n")
    )

    batches = Window.partitionBy("column_name").orderBy("batch_id")
    filled = F.sum(F.when(~F.col("missing"), F.col("n")))
    totals = counts.groupBy("batch_id", "column_name").agg(F.sum("n").alias("all"), filled.alias("filled"))
    totals = totals.withColumns({"next": F.lead("batch_id").over(batches), "before": F.lag("filled").over(batches)})

    # Each share counts for its own batch, and against the next one. NULLs have no share; they stay, as a
    # filter would make Spark count all values a second time.
    share = F.when(~F.col("missing"), F.col("n") / F.col("filled"))
    shares = counts.join(F.broadcast(totals), ["batch_id", "column_name"], "left").select(
        "column_name", "text", "number",
        F.inline(F.array(F.struct(F.col("batch_id"), share.alias("share")), F.struct(F.col("next").alias("batch_id"), (-share).alias("share")))),
    )
    gaps = shares.where("batch_id is not null").groupBy("batch_id", "column_name", "text", "number").agg(F.sum("share").alias("gap"))

    # Texts are added up in parts too, by their hash.
    part = F.when(F.col("text").isNotNull(), F.pmod("text.a", F.lit(RANGES)).cast("int")).otherwise(_range(F.col("number")))
    upto = Window.partitionBy("batch_id", "column_name", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    running = gaps.withColumn("range", part).withColumn("upto", F.sum("gap").over(upto))
    ranges = running.groupBy("batch_id", "column_name", "range").agg(
        F.sum("gap").alias("sum"), F.min("upto").alias("least"), F.max("upto").alias("most"),
        F.sum(F.when(F.col("text").isNotNull(), F.abs("gap"))).alias("of_texts"),
    )
    earlier = Window.partitionBy("batch_id", "column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("sum").over(earlier), F.lit(0.0))
    # Within a range the distance is largest at its least or greatest running sum.
    largest = F.greatest(F.abs(start + F.col("least")), F.abs(start + F.col("most")))
    drifts = ranges.withColumn("of_numbers", largest).groupBy("batch_id", "column_name").agg(
        F.coalesce(F.sum("of_texts") / 2, F.max("of_numbers")).alias("drift")
    )

    drift = F.when((F.col("filled") > 0) & (F.col("before") > 0), F.least("drift", F.lit(1.0)))
    null_share = (F.col("all") - F.coalesce("filled", F.lit(0))) / F.col("all")
    return totals.join(drifts, ["batch_id", "column_name"], "left").select(
        "batch_id", "column_name", null_share.alias("null_share"), drift.alias("drift")
    )
