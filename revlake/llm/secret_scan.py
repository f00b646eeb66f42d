"""Secrets in texts, found by patterns and by a battery of randomness tests.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal
strings.  Other long strings are tested for randomness in the encoding that they seem to
have: a chi-squared test of even use of the alphabet, a runs test and a test of serial
correlation.  Strings that fail them as ordinary text does are dropped, with the false
discovery rate of those decisions controlled within each band of lengths.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlake import storage

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
#: Runs of the digits 0-9 and a-f; of those only 32 or more characters count.
HEXADECIMAL = r"[0-9a-f]{32,}"
#: Long strings that the randomness tests look at; hardly any random one lacks a digit.
CANDIDATE = r"[A-Za-z0-9+/_-]{24,}"
SHORTEST = {"assign": 8, "access": 16, "hex": 32}
#: Alphabets of the usual encodings, the smallest first; a string is tested with the first that holds it.
ALPHABETS = (
    "0123456789abcdef",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "abcdefghijklmnopqrstuvwxyz234567",
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "0123456789abcdefghijklmnopqrstuv",
    "0123456789ABCDEFGHJKMNPQRSTVWXYZ",
    "0123456789abcdefghjkmnpqrstvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
)
#: Share of true random strings among those dropped as ordinary text.
FALSE_DISCOVERIES = 0.05
#: Strings less likely than this to be random are dropped in any case.
LEAST_CHANCE = 0.01
PLACEHOLDER = "[secret]"


def located(text: Column, pattern: str, kind: str, group: int = 0) -> Column:
    """Spans (start, order, kind, end, value) of all matches whose ``group`` is long enough, in code points.

    The text is split at the matches, so that the lengths of the pieces give the places.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("found"), values.alias("value"))
    none = F.expr("CAST(array() AS array<struct<start:int,order:int,kind:string,end:int,value:string>>)")

    def add(state: Column, part: Column) -> Column:
        start = state["upto"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("order"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        enough = F.regexp_like(part["value"], F.lit("[0-9]")) if kind == "random" else F.char_length(part["value"]) >= SHORTEST[kind]
        return F.struct(end.alias("upto"), F.when(enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("upto"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def _two_sided(z: Column) -> Column:
    """Chance that a standard normal value is farther from 0 than ``z`` (to about three digits)."""
    size = F.least(F.abs(z), F.lit(12.0))
    return 2 / (1 + F.exp(1.5976 * size + 0.070566 * size * size * size))


def chance_of_random(value: Column) -> Column:
    """The least of three randomness tests' chances, times three: small for ordinary text."""
    # Hexadecimal digits may be of either case, or of both; the case tells nothing.
    plain = F.when(F.regexp_like(value, F.lit("^[0-9a-fA-F]+$")), F.lower(value)).otherwise(F.translate(value, "-_", "+/"))
    alphabet = F.lit(ALPHABETS[-1])
    for letters in reversed(ALPHABETS[:-1]):
        alphabet = F.when(F.regexp_like(plain, F.lit(f"^[{letters}]+$")), F.lit(letters)).otherwise(alphabet)
    alphabet = F.when(F.regexp_like(value, F.lit("^[0-9]+$")), F.lit("")).otherwise(alphabet)  # digits alone are no secret
    split = F.struct(alphabet.alias("alphabet"), F.filter(F.split(plain, ""), lambda letter: letter != "").alias("letters"))

    def coded(x: Column) -> Column:
        return F.struct(x["alphabet"].alias("alphabet"), F.transform(x["letters"], lambda letter: F.instr(x["alphabet"], letter).cast("double")).alias("codes"))

    def tests(x: Column) -> Column:
        codes, size = x["codes"], F.char_length(x["alphabet"]).cast("double")
        n = F.size(codes).cast("double")
        total = lambda items: F.aggregate(items, F.lit(0.0), lambda a, b: a + b)
        counts = F.transform(F.array_distinct(codes), lambda code: F.size(F.filter(codes, lambda other: other == code)).cast("double"))
        freedom = size - 1
        chi = size / n * total(F.transform(counts, lambda count: count * count)) - n
        even = (F.pow(chi / freedom, F.lit(1 / 3)) - (1 - 2 / (9 * freedom))) / F.sqrt(2 / (9 * freedom))
        middle = (size + 1) / 2
        pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        high = total(F.transform(codes, lambda code: (code > middle).cast("double")))
        runs = 1 + total(F.transform(pairs, lambda pair: ((pair["a"] > middle) != (pair["b"] > middle)).cast("double")))
        both = 2 * high * (n - high)
        spread = F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))
        serial = total(F.transform(pairs, lambda pair: (pair["a"] - middle) * (pair["b"] - middle))) / ((size * size - 1) / 12) / F.sqrt(n)
        # Too even a use of the alphabet is no sign of ordinary text, so the first test looks at one side only.
        least = F.least(_two_sided(F.greatest(even, F.lit(0.0))), _two_sided((runs - 1 - both / n) / spread), _two_sided(serial))
        return F.when(size > 0, F.least(3 * least, F.lit(1.0))).otherwise(0.0)

    return F.element_at(F.transform(F.transform(F.array(split), coded), tests), 1)


def band(value: Column) -> Column:
    """Length band of a string: strings in one band are about equally easy to tell from random ones."""
    return F.floor(4 * F.log2(F.char_length(value).cast("double"))).cast("int")


def with_spans(documents: DataFrame, text: str) -> DataFrame:
    """The rows with ``_base``, the spans that the patterns find, and ``_tested``, other long strings with their chance."""
    whole = F.coalesce(F.col(text), F.lit(""))
    patterns = (("assign", ASSIGNED, 2), ("access", ACCESS_KEY, 0), ("hex", HEXADECIMAL, 0))
    found = documents.withColumns({f"_{kind}": located(whole, pattern, kind, group) for kind, pattern, group in patterns} | {"_long": located(whole, CANDIDATE, "random")})
    found = found.withColumn("_base", F.array_sort(F.concat("_assign", "_access", "_hex")))
    apart = F.filter("_long", lambda x: ~F.exists("_base", lambda base: (base["start"] < x["end"]) & (x["start"] < base["end"])))
    tested = F.transform(apart, lambda x: F.struct(x.alias("span"), band(x["value"]).alias("band"), chance_of_random(x["value"]).alias("chance")))
    return found.withColumn("_tested", tested).drop("_assign", "_access", "_hex", "_long")


def cutoffs(tested: DataFrame) -> dict[int, float]:
    """For each length band, the chance at or below which a string counts as ordinary text.

    The step-up rule of false-discovery control over all strings of a band, from counts in
    steps of a tenth of a decimal place; their number is bounded, whatever the input.
    """
    steps = tested.select(F.explode("_tested").alias("x")).select("x.band", F.floor(-10 * F.log10(F.greatest("x.chance", F.lit(1e-30)))).alias("step"))
    counts = steps.groupBy("band", "step").count()
    upto = Window.partitionBy("band").orderBy(F.desc("step"))
    ranked = counts.select("band", "step", F.sum("count").over(upto).alias("rank"), F.sum("count").over(Window.partitionBy("band")).alias("all"))
    kept = ranked.where(F.pow(F.lit(10.0), -F.col("step") / 10) <= FALSE_DISCOVERIES * F.col("rank") / F.col("all"))
    return {row.band: max(LEAST_CHANCE, 10 ** (-row.step / 10)) for row in kept.groupBy("band").agg(F.min("step").alias("step")).collect()}


def all_spans(cuts: dict[int, float]) -> Column:
    """Base spans and the strings that pass as random, by start and kind."""
    limits = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair]) if cuts else F.expr("CAST(map() AS map<int,double>)")
    passed = F.filter("_tested", lambda x: x["chance"] > F.coalesce(F.element_at(limits, x["band"]), F.lit(LEAST_CHANCE)))
    return F.array_sort(F.concat("_base", F.transform(passed, lambda x: x["span"])))


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, ``base`` and ``spans``: arrays of (start, order, kind, end, value), ends exclusive.

    NULL and empty texts have none, repeated rows are searched each, and other columns are left out.
    """
    path = storage.fresh_dir(documents.sparkSession, "secret-spans")
    with_spans(documents.select(documents[key].alias("key"), documents[text].alias("text")), "text").drop("text").write.parquet(path)
    found = documents.sparkSession.read.parquet(path)
    return found.select(F.col("key").alias(key), F.col("_base").alias("base"), all_spans(cutoffs(found)).alias("spans"))


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """The rows, all columns kept, with :data:`PLACEHOLDER` in place of every secret in ``text``. NULL stays NULL."""
    columns = documents.columns
    path = storage.fresh_dir(documents.sparkSession, "secret-tests")
    with_spans(documents.select(documents[text].alias("text")), "text").select("_tested").write.parquet(path)
    cuts = cutoffs(documents.sparkSession.read.parquet(path))
    found = with_spans(documents, text).withColumn("_spans", all_spans(cuts))

    def replace(state: Column, span: Column) -> Column:
        gap = F.substr(F.col(text), state["upto"] + 1, F.greatest(span["start"] - state["upto"], F.lit(0)))
        new = F.when(span["start"] >= state["upto"], F.concat(state["text"], gap, F.lit(PLACEHOLDER))).otherwise(state["text"])
        return F.struct(F.greatest(state["upto"], span["end"]).alias("upto"), new.alias("text"))

    rest = lambda state: F.concat(state["text"], F.substr(F.col(text), state["upto"] + 1))
    clean = F.aggregate("_spans", F.struct(F.lit(0).alias("upto"), F.lit("").alias("text")), replace, rest)
    return found.withColumn(text, F.when(F.size("_spans") > 0, clean).otherwise(F.col(text))).select(*columns)
