"""Submitted threshold specs: parsing a table of specs and counting the rows each request selects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.functions.thresholds import Threshold, parse_spec_column, thresholds_predicate


def parse_specs(specs: DataFrame, table: DataFrame, spec_col: str = "Spec") -> DataFrame:
    """Each spec with ``valid, error, column_name, bound, is_maximum`` against ``table``'s columns."""
    return parse_spec_column(specs, spec_col, table.schema)


def request_counts(parsed: DataFrame, table: DataFrame, request_col: str = "RequestName") -> DataFrame:
    """Per request: number of specs, whether all are valid, and rows of ``table`` passing all bounds.

    The parsed bounds are query parameters: they are read once on the driver and turned into
    one ``count_if`` per valid request, so the table is scanned once for all requests.
    """
    summary = parsed.groupBy(request_col).agg(F.count(F.lit(1)).cast("int").alias("n_specs"),
                                              F.bool_and("valid").alias("valid"))
    bounds: dict[str, list[Threshold]] = {}
    valid_requests = {r[0] for r in summary.where("valid").select(request_col).collect()}
    for r in parsed.where(F.col(request_col).isin(*valid_requests) if valid_requests else F.lit(False)) \
            .select(request_col, "column_name", "bound", "is_maximum").collect():
        bounds.setdefault(r[0], []).append(Threshold(r[1], r[2], r[3]))
    if not bounds:
        return summary.withColumn("n_rows", F.lit(None).cast("long"))
    names = sorted(bounds)
    counts = table.agg(*[F.count_if(thresholds_predicate(bounds[n])).alias(f"__r{i}") for i, n in enumerate(names)])
    long = counts.select(F.inline(F.array(*[F.struct(F.lit(n).alias("__req"), F.col(f"__r{i}").alias("n_rows"))
                                            for i, n in enumerate(names)])))
    return (summary.join(F.broadcast(long), summary[request_col] == long["__req"], "left")
            .select(request_col, "n_specs", "valid", F.when(F.col("valid"), F.col("n_rows")).cast("long").alias("n_rows")))
