"""Table profiling: shape, schema, type counts, distinct values, missing cells, ranges, duplicates.

Every profile is computed by Spark over the whole table.  Distinct values are worked out column by
column from scans of that column alone, with map-side partial aggregation, so no column's value set
is ever held by one task; ranges and missing counts are one aggregate.  Missing means null, or NaN
in a floating column, and counts as one distinct value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradewise.functions.columns import is_missing

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
TEXT_TYPES = ("string",)


def column_types(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def profile_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (every row) and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def profile_schema(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type)`` per column, 1-based in table order."""
    rows = [(i + 1, name, t) for i, (name, t) in enumerate(column_types(df.schema))]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def profile_type_counts(df: DataFrame) -> DataFrame:
    """``(data_type, n_columns)`` for each type present."""
    return (profile_schema(df).groupBy("data_type")
            .agg(F.count(F.lit(1)).cast("int").alias("n_columns")))


def _distinct_values(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """The column's distinct values as ``value``, with one null for all missing cells."""
    value = _c(name).cast("string") if "map<" in data_type else _c(name)  # maps cannot be grouped
    return df.select(F.when(~is_missing(_c(name), data_type), value).alias("value")).distinct()


def profile_distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct values per column, all missing values counted as one value."""
    counts = [_distinct_values(df, n, t).agg(F.lit(n).alias("column_name"), F.count("*").alias("n_distinct"))
              for n, t in column_types(df.schema)]
    return reduce(DataFrame.union, counts)


def profile_string_values(df: DataFrame) -> DataFrame:
    """Every distinct ``(column_name, value)`` of the text columns, null included as a value."""
    values = [_distinct_values(df, n, t).select(F.lit(n).alias("column_name"), "value")
              for n, t in column_types(df.schema) if t in TEXT_TYPES]
    if not values:
        return df.sparkSession.createDataFrame([], "column_name string, value string")
    return reduce(DataFrame.union, values)


def _ranges_and_missing(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, data_type, n_missing, min_value, max_value``."""
    columns = column_types(df.schema)
    aggs = []
    for i, (n, t) in enumerate(columns):
        aggs.append(F.count_if(is_missing(_c(n), t)).alias(f"__m{i}"))
        if t in NUMERIC_TYPES:
            v = F.when(~is_missing(_c(n), t), _c(n).cast("double"))
            aggs += [F.min(v).alias(f"__lo{i}"), F.max(v).alias(f"__hi{i}")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(n).alias("column_name"), F.lit(t).alias("data_type"),
                        F.col(f"__m{i}").cast("long").alias("n_missing"),
                        (F.col(f"__lo{i}") if t in NUMERIC_TYPES else F.lit(None).cast("double")).alias("min_value"),
                        (F.col(f"__hi{i}") if t in NUMERIC_TYPES else F.lit(None).cast("double")).alias("max_value"))
               for i, (n, t) in enumerate(columns)]
    return row.select(F.inline(F.array(*structs)))


def profile_ranges(df: DataFrame) -> DataFrame:
    """Smallest and largest non-missing value of each numeric column, as double."""
    numeric = {n for n, t in column_types(df.schema) if t in NUMERIC_TYPES}
    res = _ranges_and_missing(df.select(*[_c(n) for n in df.columns if n in numeric]))
    return res.select("column_name", "min_value", "max_value")


def profile_null_count(df: DataFrame) -> DataFrame:
    """One row: total null (or NaN) cells over all columns."""
    total = sum((F.count_if(is_missing(_c(n), t)).cast("long") for n, t in column_types(df.schema)), F.lit(0).cast("long"))
    return df.agg(total.alias("n_missing_cells"))


def profile_duplicates(df: DataFrame) -> DataFrame:
    """Surplus copies of whole rows: a row seen ``n`` times is returned ``n - 1`` times.

    Only row hashes are shuffled to find the rows that may repeat; those alone are then compared in
    full.  Copies are counted per (row, input partition), so a row repeated across the whole table
    is re-emitted by the tasks that held its copies rather than by one task; the one kept
    copy is taken from the row's lowest input partition (a window over at most one entry
    per partition).  Nulls compare equal, as in grouping.
    """
    cols = [_c(n) for n in df.columns]
    row_hash = F.xxhash64(*cols).alias("__hash")
    repeated = df.select(row_hash).groupBy("__hash").agg(F.count("*").alias("__n")).where("__n > 1").select("__hash")
    counted = (df.select("*", row_hash, F.spark_partition_id().alias("__pid")).join(repeated, "__hash", "left_semi")
               .groupBy(*cols, "__pid").agg(F.count("*").alias("__n")))
    first = F.min("__pid").over(Window.partitionBy(*cols))
    surplus = F.col("__n") - F.when(F.col("__pid") == F.col("__first"), 1).otherwise(0)
    counted = counted.withColumn("__first", first).withColumn("__surplus", surplus).where(F.col("__surplus") > 0)
    return (counted.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__surplus").cast("int"))))
            .select(*cols))


def profile_report(df: DataFrame) -> DataFrame:
    """One row per column: type, distinct values (missing as one), missing cells, numeric range."""
    ranges = _ranges_and_missing(df)
    distinct = profile_distinct_counts(df).withColumnRenamed("column_name", "__n")
    return (ranges.join(distinct, ranges["column_name"] == distinct["__n"], "left")
            .select("column_name", "data_type", "n_distinct", "n_missing", "min_value", "max_value"))


def profile_companions(df: DataFrame) -> dict[str, DataFrame]:
    """The tables delivered with ``profile_report``."""
    return {
        "shape": profile_shape(df),
        "type_counts": profile_type_counts(df),
        "string_values": profile_string_values(df),
        "duplicates": profile_duplicates(df),
    }
