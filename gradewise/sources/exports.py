"""Exported CSV files stored as raw lines: cleaning, splitting, schema validation and inference.

Input is a table of physical lines ``(LineID, FileName, LineNo, Line)``.  Each line is
judged on its own with Spark expressions, so files of any size spread over all tasks:

* cleaning drops one leading byte-order mark from line 1 and one trailing carriage return;
* empty lines and lines equal to the header are skipped;
* other lines are data: split on commas outside double quotes, enclosing quotes removed,
  spaces trimmed; ``''``, ``NA``, ``n/a`` and ``null`` in any case mean null;
* a data line is valid when it has exactly the header's nine fields and every field fits
  its declared type; otherwise it is quarantined with reason ``field_count`` or
  ``bad_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The declared header of exported student files and each column's type.
EXPORT_COLUMNS = [
    ("StudentID", "bigint"), ("SchoolID", "int"), ("Age", "int"), ("Race", "string"), ("Romantic", "int"),
    ("GoOut", "int"), ("AttendanceRate", "double"), ("GPA", "double"), ("RecordedAt", "timestamp"),
]
HEADER = ",".join(name for name, _ in EXPORT_COLUMNS)
REQUIRED = ("StudentID", "SchoolID")
# Tokens (compared lower-cased) that stand for a missing value.
NULL_TOKENS = ("", "na", "n/a", "null")
# Marks the commas that separate fields; U+FFFF is no character and occurs in no text.
SEPARATOR = "\uffff"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
BOOLEAN_PATTERN = r"^(?i)(true|false)$"


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one leading U+FEFF from line 1 and one trailing carriage return from any line."""
    no_bom = F.when((line_no == 1) & line.startswith("\ufeff"), line.substr(F.lit(2), F.length(line))).otherwise(line)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def _field_value(f: Column) -> Column:
    """Trim, strip enclosing double quotes, trim again; null tokens become null."""
    t = F.trim(f)
    unquoted = F.when(t.rlike('^".*"$') & (F.length(t) >= 2), t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)
    v = F.trim(unquoted)
    return F.when(~F.lower(v).isin(*NULL_TOKENS), v)


def split_fields(text: Column) -> Column:
    """Array of field values (null for null tokens) from a data line.

    Quotes are read from left to right: every second part between them lies outside.  After an
    unpaired quote the rest of the line is one field.
    """
    marked = F.transform(F.split(text, '"', -1), lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", SEPARATOR)).otherwise(part))
    parts = F.when(text.contains('"'), F.split(F.array_join(marked, '"'), SEPARATOR, -1)).otherwise(F.split(text, ",", -1))
    return F.transform(parts, _field_value)


def utc_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD hh:mm:ss`` as UTC whatever the session time zone; null if invalid."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def typed_value(text: Column, data_type: str) -> Column:
    """The field converted to its declared type, or null when it does not fit."""
    if data_type in ("int", "bigint"):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if data_type == "double":
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    if data_type == "timestamp":
        return F.when(text.rlike(TIMESTAMP_PATTERN), utc_timestamp(text))
    return text


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``kind`` (skipped, valid, rejected), ``reason`` and typed field columns."""
    cleaned = clean_line(F.col("Line"), F.col("LineNo"))
    df = lines.withColumn("__clean", cleaned)
    skipped = (F.col("__clean") == "") | (F.col("__clean") == HEADER)
    # The split runs inside a generator: filters on the classification then stay above it
    # instead of being rewritten into one copy of the whole parse per field reference.
    parsed = F.struct(skipped.alias("__skip"), F.when(~skipped, split_fields(F.col("__clean"))).alias("__f"))
    df = df.select("*", F.inline(F.array(parsed)))
    n_fields = F.size("__f")
    fits = F.lit(True)
    typed = []
    for i, (name, t) in enumerate(EXPORT_COLUMNS):
        raw = F.get(F.col("__f"), i)
        value = typed_value(raw, t)
        typed.append(value.alias(name))
        ok = value.isNotNull() if name in REQUIRED else (raw.isNull() | value.isNotNull())
        fits = fits & ok
    reason = (F.when(F.col("__skip"), F.lit(None))
              .when(n_fields != len(EXPORT_COLUMNS), F.lit("field_count"))
              .when(~fits, F.lit("bad_value")))
    kind = F.when(F.col("__skip"), "skipped").when(reason.isNull(), "valid").otherwise("rejected")
    return df.select("LineID", "FileName", "LineNo", "Line", "__clean", kind.alias("kind"),
                     reason.alias("reason"), *typed)


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the valid data lines, keyed by FileName and LineNo."""
    return (classify_lines(lines).where(F.col("kind") == "valid")
            .select("FileName", "LineNo", *[name for name, _ in EXPORT_COLUMNS]))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Rejected data lines with the original text and the reason."""
    return (classify_lines(lines).where(F.col("kind") == "rejected")
            .select("LineID", "FileName", "LineNo", "Line", "reason"))


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines, skipped, valid and rejected lines, and whether line 1 is the header."""
    c = classify_lines(lines)
    return c.groupBy("FileName").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == "skipped").alias("n_skipped"),
        F.count_if(F.col("kind") == "valid").alias("n_valid"),
        F.count_if(F.col("kind") == "rejected").alias("n_rejected"),
        F.coalesce(F.max(F.when(F.col("LineNo") == 1, F.col("__clean") == HEADER)), F.lit(False)).alias("has_header"))


def data_fields(lines: DataFrame) -> DataFrame:
    """``(position, value)`` for every field of every data line (skipped lines excluded)."""
    cleaned = clean_line(F.col("Line"), F.col("LineNo"))
    data = lines.select(cleaned.alias("__clean")).where((F.col("__clean") != "") & (F.col("__clean") != HEADER))
    return data.select(F.posexplode(split_fields(F.col("__clean"))).alias("position", "value"))


# Candidate types from narrowest to widest, as CSV type inference tries them.
INFERENCE_ORDER = ("int", "bigint", "double", "boolean", "timestamp", "string")


def infer_types(lines: DataFrame) -> DataFrame:
    """Narrowest type per column position that every non-null field of the data lines fits.

    One partial aggregate over ``(position, value)``: for each candidate type, whether all
    values fit it.  Names come from the declared header; extra positions get ``_c<n>``.
    """
    v = F.col("value")
    fits = {
        "int": typed_value(v, "int").isNotNull(),
        "bigint": typed_value(v, "bigint").isNotNull(),
        "double": typed_value(v, "double").isNotNull(),
        "boolean": v.rlike(BOOLEAN_PATTERN),
        "timestamp": typed_value(v, "timestamp").isNotNull(),
    }
    fields = data_fields(lines)
    agg = fields.groupBy("position").agg(
        F.count("value").alias("n_values"), F.count_if(v.isNull()).alias("n_nulls"),
        *[F.bool_and(F.when(v.isNotNull(), ok)).alias(f"__{t}") for t, ok in fits.items()])
    chosen = F.lit("string")
    for t in reversed(INFERENCE_ORDER[:-1]):
        chosen = F.when(F.coalesce(F.col(f"__{t}"), F.lit(False)), F.lit(t)).otherwise(chosen)
    chosen = F.when(F.col("n_values") == 0, F.lit("string")).otherwise(chosen)
    names = F.create_map(*[x for i, (n, _) in enumerate(EXPORT_COLUMNS) for x in (F.lit(i), F.lit(n))])
    name = F.coalesce(F.try_element_at(names, F.col("position")), F.concat(F.lit("_c"), F.col("position").cast("string")))
    return agg.select((F.col("position") + 1).cast("int").alias("position"), name.alias("column_name"),
                      chosen.alias("data_type"), "n_values", "n_nulls")


def parse_with_types(lines: DataFrame, types: dict[str, str]) -> DataFrame:
    """All data lines with header columns converted to the given types (unfit values null)."""
    cleaned = clean_line(F.col("Line"), F.col("LineNo"))
    data = lines.select(cleaned.alias("__clean")).where((F.col("__clean") != "") & (F.col("__clean") != HEADER))
    f = split_fields(F.col("__clean"))
    cols = []
    for i, (name, _) in enumerate(EXPORT_COLUMNS):
        t = types.get(name, "string")
        raw = F.get(f, i)
        value = F.when(raw.rlike(BOOLEAN_PATTERN), F.lower(raw) == "true") if t == "boolean" else typed_value(raw, t)
        cols.append(value.alias(name))
    return data.select(*cols)
