"""Finding credentials in texts: known forms by pattern, unknown ones by tests of randomness.

Known forms are assignments such as ``password = ...``, access-key ids and long hexadecimal runs.
Beyond them, every long token of letters, digits and signs is tested against the alphabet of
its inferred encoding (hexadecimal, letters of one case, base 32, alphanumeric or base 64):

* chi-squared: are the alphabet's characters used evenly?  Words of a language are far from even,
  the further the longer the token, so the same evenness says more about a long token;
* for hexadecimal, where words are as even as keys: how likely do so many letters all lie in A-F?
* breaks between letters and digits and before capitals: words and numbers go on for some
  characters, random ones change all the time;
* runs above and below the middle of the alphabet, and serial correlation of neighbours: random
  characters show neither too few nor too many runs, and no correlation.

A token's p-value is the chance that ordinary writing of its length looks as random, by Fisher's
method from evenness (or letters) and breaks.  Over all
tokens of the corpus the Benjamini-Hochberg rule picks those to report, so that about
``false_share`` of them at most are ordinary writing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradewise.llm.expressions import bind, normal_cdf
from gradewise.llm.storage import stored

#: Kind, pattern, and the least length of the whole match or, for assignments, of the value.
ASSIGN = "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")
_TOKEN = "(?<![A-Za-z0-9+/_=-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}"
_ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/-_="
#: Chance that two letters of ordinary writing are equal.
_REPEAT = 0.065
#: Share of the letters A-F in ordinary writing, and of neighbours in ordinary names and numbers with a break between them.
_HEX_LETTERS = 0.32
_BREAKS = 1 / 7
_SPANS = "array<struct<start:int,kind:int,end:int,text:string>>"
_PARTS = "array<struct<gap:int,found:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches in order, each with the number of characters between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.filter(F.zip_with(gaps, found, lambda g, m: F.struct(g.alias("gap"), m.alias("found"))), lambda x: x["found"].isNotNull())
    return F.when(text.rlike(pattern), pairs).otherwise(F.array().cast(_PARTS))


def spans(scanned: DataFrame) -> DataFrame:
    """row, start, kind, end and text of every match, from the ``row`` and the arrays ``matches`` (by kind) of each document.

    Matches become rows of their own, whose places are running sums, so a text with very many of them takes no longer per match.
    """
    pairs = scanned.select("row", F.posexplode("matches").alias("kind", "m")).select("row", "kind", F.posexplode("m").alias("place", "m")).select("row", "kind", "place", "m.*")
    end = F.sum(F.col("gap") + F.length("found")).over(Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    placed = pairs.withColumn("end", end).select("row", (F.col("end") - F.length("found")).alias("start"), "kind", "end", F.col("found").alias("text"))
    long = (F.when(F.col("kind") == 0, F.length(F.regexp_extract("text", ASSIGN, 2)) >= 12).when(F.col("kind") == 1, F.length("text") >= 18).otherwise(True))
    return placed.where(long)


def apart_from_known(found: DataFrame) -> DataFrame:
    """The spans without those tokens that overlap a known form: one look back and one ahead in the order of their starts."""
    known = F.col("kind") < 3
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    reach, coming = F.max(F.when(known, F.col("end"))).over(before), F.min(F.when(known, F.col("start"))).over(after)
    looked = found.withColumns({"reach": reach, "coming": coming})
    overlaps = F.coalesce(F.col("reach") > F.col("start"), F.lit(False)) | F.coalesce(F.col("coming") < F.col("end"), F.lit(False))
    return looked.where(known | ~overlaps).drop("reach", "coming")


def ordinary_p(token: Column) -> Column:
    """The chance that ordinary writing looks as random as this token; 1 if a test finds structure."""
    size = F.length(token)
    letters = (F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(token.rlike("^([a-z]+|[A-Z]+)$"), 26).when(token.rlike("^[A-Z2-7]+=*$"), 32)
               .when(token.rlike("^[A-Za-z0-9]+$"), 62).otherwise(64))
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(_ALPHABET), c))
    # Every break is marked by a character of its own, so the marks are counted by length.
    marked = F.regexp_replace(token, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])", " ")
    breaks = (F.length(marked) - size) / (size - 1)
    parts = F.struct(codes.alias("x"), breaks.alias("breaks"), F.length(F.regexp_replace(token, "[^A-Za-z]", "")).alias("letters"), size.cast("double").alias("n"), letters.cast("double").alias("a"))

    def battery(s: Column) -> Column:
        n, a = s["n"], s["a"]
        total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda t, x: t + x)
        counts = F.transform(F.array_distinct(s["x"]), lambda c: F.pow(F.size(F.filter(s["x"], lambda x: x == c)), F.lit(2.0)))
        chi = a / n * total(counts) - n
        writing = (a - 1) + (n - 1) * (a * _REPEAT - 1)
        even = (chi - writing) / F.sqrt(2 * (a - 1) + 4 * (n - 1) * F.greatest(a * _REPEAT - 1, F.lit(0.0)))
        # The arcsine makes the spread of a share the same for all shares.
        mixed = normal_cdf(2 * F.sqrt(n - 1) * (F.asin(F.lit(_BREAKS ** 0.5)) - F.asin(F.sqrt(s["breaks"]))))
        alike = F.when(a == 16, F.pow(F.lit(_HEX_LETTERS), s["letters"])).otherwise(normal_cdf(even))
        both = F.greatest(alike * mixed, F.lit(1e-30))
        repeats = (a == 16) & (chi > (a - 1) + 4 * F.sqrt(2 * (a - 1)))
        mean = total(s["x"]) / n
        moved = F.transform(s["x"], lambda x: x - mean)
        spread = total(F.transform(moved, lambda x: x * x))
        turns = bind(moved, lambda m: F.zip_with(F.slice(m, 1, F.size(m) - 1), F.slice(m, 2, F.size(m) - 1),
                                                 lambda x, y: F.struct((x * y).alias("product"), ((x > 0) != (y > 0)).cast("double").alias("turn"))))
        serial = total(F.transform(turns, lambda t: t["product"])) / F.greatest(spread, F.lit(1e-9)) * F.sqrt(n)
        high = F.size(F.filter(moved, lambda x: x > 0)).cast("double")
        expected = 2 * high * (n - high) / n
        runs = (total(F.transform(turns, lambda t: t["turn"])) - expected) / F.sqrt(F.greatest(expected * (expected - 1) / n, F.lit(1e-9)))
        return F.when((F.abs(serial) < 3.3) & (F.abs(runs) < 3.3) & ~repeats, both * (1 - F.log(both))).otherwise(1.0)

    return bind(parts, battery)


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.01) -> DataFrame:
    """The id and the ``secrets`` (start, kind, end, text) of every row, by start and kind.

    Places count code points, the end exclusive; kinds index ``KINDS``.  Matches of one kind do not
    overlap, and random tokens do not overlap known forms.  Null and empty texts hold no secrets.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    patterns = (ASSIGN, ACCESS, HEX, _TOKEN)
    scanned = stored(docs.select(F.col(id_col), F.monotonically_increasing_id().alias("row"), F.array(*(matches(text, p) for p in patterns)).alias("matches")), "secret-matches")
    found = apart_from_known(spans(scanned))
    rated = stored(found.withColumn("p", F.when(F.col("kind") == 3, ordinary_p(F.col("text")))), "secret-candidates")
    # Benjamini-Hochberg over p-values counted in 2,000 logarithmic steps, so the ranking stays one small table.
    steps = rated.where("p IS NOT NULL").groupBy(F.ceil(F.log10(F.greatest("p", F.lit(1e-10))) * 200).alias("step")).count()
    ranked = steps.withColumn("rank", F.sum("count").over(Window.orderBy("step"))).withColumn("all", F.sum("count").over(Window.partitionBy()))
    last = ranked.where(F.pow(F.lit(10.0), F.col("step") / 200) * F.col("all") <= false_share * F.col("rank")).agg(F.max("step")).first()[0]
    limit = 10 ** (last / 200) if last is not None else -1.0
    secrets = (rated.where(F.col("p").isNull() | (F.col("p") <= limit)).groupBy("row")
               .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "text"))).alias("secrets")))
    return scanned.select(id_col, "row").join(secrets, "row", "left").select(id_col, F.coalesce("secrets", F.array().cast(_SPANS)).alias("secrets"))
