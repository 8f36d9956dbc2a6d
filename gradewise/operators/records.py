"""Record cleaning: domain-rule validation, deduplication, correction merges, incremental loads.

All steps are joins and aggregates keyed by RecordID (or SchoolID for the directory check):

* dedup keeps one copy per RecordID with a partial ``first`` aggregate, so a RecordID
  delivered many times is collapsed map-side before the shuffle;
* corrections are summarised per RecordID with ``max`` over ``(ChangedAt, UpdateID)``
  ordered structs.  ``max`` is idempotent and order-free, so redelivered or late updates
  never change the result and the summary of two batches is the max of their summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewise.operators.timelines import known_around

# Domain rules in the order they are checked; the first failing rule names a bad row.
RULES = ("gpa_range", "attendance_range", "goout_range", "age_range", "flag_value", "unknown_school")
UPDATABLE = ("GPA", "AttendanceRate", "GoOut")
# Smallest and largest value of each column with a domain.
DOMAINS = {"GPA": (0, 4), "AttendanceRate": (0, 1), "GoOut": (1, 5), "Age": (10, 25), "Romantic": (0, 1), "Extracurricular": (0, 1)}


def _outside(c: Column, lo: float, hi: float) -> Column:
    return c.isNotNull() & ((c < lo) | (c > hi) | F.isnan(c.cast("double")))


def failed_rule(known_school: Column) -> Column:
    """Name of the first domain rule a record breaks, or null for a valid record."""
    def broken(c: str) -> Column:
        return _outside(F.col(c), *DOMAINS[c])

    return (F.when(broken("GPA"), F.lit("gpa_range"))
            .when(broken("AttendanceRate"), F.lit("attendance_range"))
            .when(broken("GoOut"), F.lit("goout_range"))
            .when(broken("Age"), F.lit("age_range"))
            .when(broken("Romantic") | broken("Extracurricular"), F.lit("flag_value"))
            .when(F.col("SchoolID").isNotNull() & ~known_school, F.lit("unknown_school")))


def known_measure(name: str) -> Column:
    """The column as a double, null where it is missing, NaN or outside its domain."""
    c = F.col(name)
    bad = _outside(c, *DOMAINS[name]) if name in DOMAINS else F.isnan(c.cast("double"))
    return F.when(~bad, c.cast("double"))


def tag_failed_rule(records: DataFrame, schools: DataFrame) -> DataFrame:
    """Records with a ``failed_rule`` column (null when every rule holds)."""
    ids = schools.select(F.col("SchoolID").alias("__sid")).distinct()
    joined = records.join(ids, records["SchoolID"] == ids["__sid"], "left")
    return joined.withColumn("failed_rule", failed_rule(F.col("__sid").isNotNull())).drop("__sid")


def split_valid(records: DataFrame, schools: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with all columns unchanged, quarantine rows ``RecordID, failed_rule``)."""
    tagged = tag_failed_rule(records, schools)
    valid = tagged.where(F.col("failed_rule").isNull()).select(*records.columns)
    bad = tagged.where(F.col("failed_rule").isNotNull()).select("RecordID", "failed_rule")
    return valid, bad


def dedup_records(records: DataFrame, *keys: str) -> DataFrame:
    """One row per key, by default per RecordID; rows sharing a key are copies, so any one is kept."""
    return records.dropDuplicates(list(keys or ("RecordID",)))


def summarize_updates(updates: DataFrame, fields: Sequence[str] = UPDATABLE) -> DataFrame:
    """Per RecordID: the last operation, the last DELETE and each field's last non-null UPDATE.

    Order is ``(ChangedAt, UpdateID)``; the result is the same for any arrival order and for
    any number of copies of an update.
    """
    pos = F.struct("ChangedAt", "UpdateID")
    is_update = F.col("Op") == "UPDATE"
    aggs = [F.max(F.struct("ChangedAt", "UpdateID", "Op")).alias("__last"),
            F.max(F.when(F.col("Op") == "DELETE", pos)).alias("__last_delete")]
    aggs += [F.max(F.when(is_update & F.col(f).isNotNull(), F.struct("ChangedAt", "UpdateID", F.col(f).alias("v"))))
             .alias(f"__set_{f}") for f in fields]
    return updates.groupBy("RecordID").agg(*aggs)


def merged_summary(parts: DataFrame, keys: Sequence[str] = ("RecordID",)) -> DataFrame:
    """One summary from the rows of several; equal to summarising all their updates together."""
    cols = [c for c in parts.columns if c not in keys]
    return parts.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def merge_summaries(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two update summaries; equal to summarising both update sets together."""
    return merged_summary(a.unionByName(b))


def apply_summary(base: DataFrame, summary: DataFrame, fields: Sequence[str] = UPDATABLE, deleted: str | None = None,
                  keys: Sequence[str] = ("RecordID",)) -> DataFrame:
    """Current records: deleted ones dropped, each field from its last UPDATE after the last DELETE.

    With ``deleted``, deleted records stay and that column marks them.  Both sides may be partitioned by one of several ``keys``.
    """
    s = summary.withColumnsRenamed({k: f"__key_{k}" for k in keys})
    joined = base.join(s, [base[k] == s[f"__key_{k}"] for k in keys], "left")
    alive = F.col("__last").isNull() | (F.col("__last.Op") != "DELETE")
    out = joined.withColumn(deleted, ~alive) if deleted else joined.where(alive)
    for f in fields:
        setter = F.col(f"__set_{f}")
        after_delete = F.col("__last_delete").isNull() | (
            F.struct(setter["ChangedAt"], setter["UpdateID"]) > F.col("__last_delete"))
        out = out.withColumn(f, F.when(setter.isNotNull() & after_delete, setter["v"]).otherwise(F.col(f)))
    return out.select(*base.columns, *([deleted] if deleted else []))


def unknown_update_count(records: DataFrame, updates: DataFrame) -> DataFrame:
    """One row: distinct UpdateIDs naming no record of ``records`` (only the id column is shuffled)."""
    ids = records.select(F.col("RecordID").alias("__rid"))
    missing = updates.select("UpdateID", "RecordID").join(ids, F.col("RecordID") == F.col("__rid"), "left_anti")
    return missing.agg(F.count_distinct("UpdateID").alias("n_ignored_updates"))


def apply_updates(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Deduplicate the records and merge the corrections feed into them."""
    return apply_summary(dedup_records(records), summarize_updates(updates))


def rows_loaded_after(records: DataFrame, cutoff) -> DataFrame:
    """One row per RecordID first loaded after ``cutoff`` (copies are identical, LoadedAt too)."""
    return dedup_records(records.where(F.col("LoadedAt") > F.lit(cutoff)))


def correction_versions(updates: DataFrame, fields: Sequence[str] = UPDATABLE) -> DataFrame:
    """The corrections of each record in order, each with the values in force after it.

    Columns: RecordID, ``version`` (1, 2, ...), ``valid_from`` (ChangedAt), ``valid_to`` (the next version's), ``deleted``, and per
    field a struct ``set_<field>``: its last value since the last DELETE.  The struct is null if no correction has set the
    field, and holds null if a DELETE came after the last one that did.
    """
    deleted = F.col("Op") == "DELETE"
    # A DELETE takes back what was set before: it counts as a known value, which is null.
    marks = [F.when(deleted | ((F.col("Op") == "UPDATE") & F.col(f).isNotNull()), F.struct(F.when(~deleted, F.col(f)).alias("v"))).alias(f"set_{f}") for f in fields]
    changes = updates.dropDuplicates(["UpdateID"]).select("RecordID", "ChangedAt", "UpdateID", deleted.alias("deleted"), *marks)
    seen = known_around(changes, "RecordID", ["ChangedAt", "UpdateID"], before=[f"set_{f}" for f in fields], after=["ChangedAt"], place="version")
    return seen.select("RecordID", "version", F.col("ChangedAt").alias("valid_from"), F.col("ChangedAt_after").alias("valid_to"), "deleted",
                       *(F.coalesce(f"set_{f}", f"set_{f}_before").alias(f"set_{f}") for f in fields))


def record_history(records: DataFrame, updates: DataFrame, fields: Sequence[str] = UPDATABLE) -> DataFrame:
    """Every version of every record: 0 as delivered, k after its first k corrections.

    A version is valid from ``valid_from`` (null for version 0) until before ``valid_to`` (null for the last).  ``deleted`` versions have no
    values.  Corrections of unknown records are left out; repeated rows and the order of arrival change nothing.
    """
    base = dedup_records(records.select("RecordID", *fields))
    changes = correction_versions(updates, fields).withColumnRenamed("RecordID", "__rid")
    joined = base.join(changes, base["RecordID"] == changes["__rid"], "left")
    start = F.lit(None).cast("timestamp")
    delivered = F.struct(F.lit(0).alias("version"), start.alias("valid_from"), F.col("valid_from").alias("valid_to"), F.lit(False).alias("deleted"),
                         *(F.col(f).alias(f) for f in fields))
    values = [F.when(~F.col("deleted"), F.coalesce(f"set_{f}.v", f)).alias(f) for f in fields]
    changed = F.struct("version", "valid_from", "valid_to", "deleted", *values)
    # The row of a record's first correction also brings the version before it.
    versions = (F.when(F.col("version").isNull(), F.array(delivered)).when(F.col("version") == 1, F.array(delivered, changed)).otherwise(F.array(changed)))
    return joined.select("RecordID", F.inline(versions))


def records_at(history: DataFrame, moment) -> DataFrame:
    """The versions in force at a moment; deleted records are absent."""
    at = F.lit(moment)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at)) & ~F.col("deleted"))


def fill_from_neighbours(records: DataFrame, columns: Sequence[str], unknown: str = "Unknown") -> DataFrame:
    """One row per RecordID whose missing ``columns`` take the student's nearest known value.

    The nearest earlier record with a value comes first, then the nearest later one, then the text ``unknown``.  Each column is filled on its
    own, from stored values only; ``n_filled`` counts the columns that were missing.
    """
    once = dedup_records(records.select("RecordID", "StudentID", "RecordedAt", *columns))
    around = known_around(once, "StudentID", ["RecordedAt", "RecordID"], before=columns, after=columns)
    missing = [F.col(c).isNull().cast("int") for c in columns]
    return around.select("RecordID", "StudentID", *(F.coalesce(c, f"{c}_before", f"{c}_after", F.lit(unknown)).alias(c) for c in columns),
                         sum(missing[1:], missing[0]).alias("n_filled"))


def reconcile(exported: DataFrame, recorded: DataFrame, member: str = "StudentID", group: str = "SchoolID") -> DataFrame:
    """Per group: distinct members on the exported and the recorded side, and how the sides agree.

    The exported members split into those also recorded in the group (``n_matched``), those recorded elsewhere only
    (``n_elsewhere``, a null group included) and those not recorded at all (``n_unknown``); ``n_not_exported`` are recorded in the group
    without being exported for it.  Each (member, group) pair is reduced to one row first, so repeated rows cost no more than their scan.
    """
    sides = (exported.select(member, group, F.lit(True).alias("__e"), F.lit(False).alias("__r"))
             .unionByName(recorded.select(member, group, F.lit(False).alias("__e"), F.lit(True).alias("__r"))))
    pairs = sides.groupBy(member, group).agg(F.bool_or("__e").alias("__e"), F.bool_or("__r").alias("__r"))
    # A member has at most one row per group here.
    pairs = pairs.withColumn("__known", F.max("__r").over(Window.partitionBy(member))).where(F.col(group).isNotNull())
    e, r, known, named = F.col("__e"), F.col("__r"), F.col("__known"), F.col(member).isNotNull()
    return pairs.groupBy(group).agg(
        F.count_if(named & e).alias("n_exported"), F.count_if(named & e & r).alias("n_matched"), F.count_if(named & e & ~r & known).alias("n_elsewhere"),
        F.count_if(named & e & ~known).alias("n_unknown"), F.count_if(named & r & ~e).alias("n_not_exported"))


def grade_change_audit(records: DataFrame, history: DataFrame) -> DataFrame:
    """Per school: its records, and how corrections changed GPAs already recorded, above all to a perfect 4.0.

    A change is a version of ``history`` whose GPA differs from the version just before it, both within 0 to 4.  Versions meet by their
    numbers, and changes are summed per record before they meet the schools.
    """
    versions = history.select("RecordID", "version", known_measure("GPA").alias("after"))
    earlier = versions.select("RecordID", (F.col("version") + 1).alias("version"), F.col("after").alias("before"))
    before, after = F.col("before"), F.col("after")
    changes = (versions.join(earlier, ["RecordID", "version"]).where(before != after).groupBy(F.col("RecordID").alias("__rid"))
               .agg(F.count_if(after > before).alias("raised"), F.count_if(after < before).alias("lowered"), F.count_if(after == 4).alias("perfect"),
                    F.sum(before).alias("before"), F.sum(after).alias("after")))
    base = dedup_records(records.select("RecordID", "SchoolID"))
    count = lambda c: F.coalesce(F.sum(c), F.lit(0))
    total = count("raised") + count("lowered")
    return base.join(changes, base["RecordID"] == changes["__rid"], "left").groupBy("SchoolID").agg(
        F.count("*").alias("n_records"), count("raised").alias("n_raised"), count("lowered").alias("n_lowered"), count("perfect").alias("n_to_perfect"),
        F.try_divide(F.sum("before"), total).alias("avg_GPA_before"), F.try_divide(F.sum("after"), total).alias("avg_GPA_after"))


def student_flow(records: DataFrame) -> DataFrame:
    """Per school and term: its students, and how many are new, stayed, came from another school, go to another one, or are seen last.

    A student's place in a term is the school of the last record in it.  A null school is a school of its own; terms without a record are
    passed over.
    """
    at = F.struct("RecordedAt", "RecordID")
    places = records.groupBy("StudentID", "Term").agg(F.max_by("SchoolID", at).alias("SchoolID"), F.max(at).alias("at"))
    # A student has one row per term here, so no window grows with the records.
    order = Window.partitionBy("StudentID").orderBy("at")
    school = F.struct("SchoolID")
    places = places.withColumns({"came": F.lag(school).over(order), "goes": F.lead(school).over(order)})
    here = lambda side: F.col(f"{side}.SchoolID").eqNullSafe(F.col("SchoolID"))
    return places.groupBy("SchoolID", "Term").agg(
        F.count("*").alias("n_students"), F.count_if(F.col("came").isNull()).alias("n_new"), F.count_if(F.col("came").isNotNull() & here("came")).alias("n_stayed"),
        F.count_if(F.col("came").isNotNull() & ~here("came")).alias("n_transferred_in"), F.count_if(F.col("goes").isNotNull() & ~here("goes")).alias("n_transferred_out"),
        F.count_if(F.col("goes").isNull()).alias("n_last"))
