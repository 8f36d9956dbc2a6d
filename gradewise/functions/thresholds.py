"""Threshold bounds ``column,value,is_maximum``: parsing, validation and predicates.

A bound keeps ``column <= value`` when ``is_maximum`` is true and ``column >= value``
otherwise; bounds are ANDed.  Specs are validated in a fixed order and the first failure
names the error:

* ``null_spec``       the spec is missing
* ``field_count``     not exactly three comma-separated fields (fields are trimmed of spaces)
* ``bad_flag``        the flag is not ``true`` or ``false`` in any case
* ``bad_number``      the value is not a finite decimal or exponent number (any Unicode
                      decimal digits count as digits)
* ``unknown_column``  no column of that name, compared case-insensitively
* ``not_numeric``     the column is not int, bigint or double

The same rules run in Python for job arguments (``parse_threshold``) and as Spark
expressions for tables of submitted specs (``parse_spec_column``).
"""

from __future__ import annotations

import functools
import math
import re
import sys
import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NUMERIC_TYPES = ("int", "bigint", "double")
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NUMBER_RE = re.compile(NUMBER_PATTERN)


@dataclass(frozen=True)
class Threshold:
    column_name: str
    bound: float
    is_maximum: bool

    def predicate(self) -> Column:
        c = F.col(f"`{self.column_name}`")
        return c <= F.lit(self.bound) if self.is_maximum else c >= F.lit(self.bound)


class ThresholdError(ValueError):
    def __init__(self, spec: str | None, error: str):
        super().__init__(f"invalid threshold {spec!r}: {error}")
        self.spec = spec
        self.error = error


@functools.cache
def unicode_digits() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII digit, for ``translate``."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if ch.isdecimal() and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def _ascii_digits(text: str) -> str:
    src, dst = unicode_digits()
    return text.translate(str.maketrans(src, dst))


def parse_threshold(spec: str | None, schema: StructType | None = None) -> Threshold:
    """Parse one ``column,value,is_maximum`` spec; raise ThresholdError on the first failure."""
    if spec is None:
        raise ThresholdError(spec, "null_spec")
    fields = [f.strip(" ") for f in spec.split(",")]
    if len(fields) != 3:
        raise ThresholdError(spec, "field_count")
    name, value, flag = fields
    if flag.lower() not in ("true", "false"):
        raise ThresholdError(spec, "bad_flag")
    digits = _ascii_digits(value)
    if not _NUMBER_RE.match(digits) or not math.isfinite(float(digits)):
        raise ThresholdError(spec, "bad_number")
    if schema is not None:
        by_lower = {f.name.lower(): f for f in schema.fields}
        field = by_lower.get(name.lower())
        if field is None:
            raise ThresholdError(spec, "unknown_column")
        if field.dataType.simpleString() not in NUMERIC_TYPES:
            raise ThresholdError(spec, "not_numeric")
        name = field.name
    return Threshold(name, float(digits), flag.lower() == "true")


def parse_thresholds(specs: Iterable[str | Threshold], schema: StructType | None = None) -> list[Threshold]:
    return [s if isinstance(s, Threshold) else parse_threshold(s, schema) for s in specs]


def thresholds_predicate(thresholds: Sequence[Threshold]) -> Column:
    """AND of all bounds; true when there are none."""
    cond = F.lit(True)
    for t in thresholds:
        cond = cond & t.predicate()
    return cond


def parse_spec_column(specs: DataFrame, spec_col: str, schema: StructType) -> DataFrame:
    """Add ``valid, error, column_name, bound, is_maximum`` parsed from a column of spec text.

    ``schema`` is the schema of the table the bounds apply to; its column names and types
    become a small map literal, so the whole parse is one projection.
    """
    src, dst = unicode_digits()
    raw = F.col(spec_col)
    fields = F.transform(F.split(raw, ",", -1), lambda f: F.trim(f))
    name = F.get(fields, 0)
    value = F.translate(F.get(fields, 1), src, dst)
    flag = F.lower(F.get(fields, 2))
    number = value.try_cast("double")
    lookup = F.create_map(*[x for f in schema.fields
                            for x in (F.lit(f.name.lower()),
                                      F.struct(F.lit(f.name).alias("name"),
                                               F.lit(f.dataType.simpleString()).alias("type")))])
    found = F.try_element_at(lookup, F.lower(name))
    error = (F.when(raw.isNull(), F.lit("null_spec"))
             .when(F.size(fields) != 3, F.lit("field_count"))
             .when(~flag.isin("true", "false"), F.lit("bad_flag"))
             .when(~value.rlike(NUMBER_PATTERN) | number.isNull() | F.isnan(number)
                   | (F.abs(number) == F.lit(float("inf"))), F.lit("bad_number"))
             .when(found.isNull(), F.lit("unknown_column"))
             .when(~found["type"].isin(*NUMERIC_TYPES), F.lit("not_numeric")))
    valid = error.isNull()
    return (specs
            .withColumn("error", error)
            .withColumn("valid", valid)
            .withColumn("column_name", F.when(valid, found["name"]))
            .withColumn("bound", F.when(valid, number))
            .withColumn("is_maximum", F.when(valid, flag == "true")))
