"""Credentials left in texts, by their form and by how random they look.

Three forms are found by pattern: values assigned to names such as ``token``,
cloud access keys and long hexadecimal strings.  Any other long string is
tested for randomness, as a secret without a telling name is still unlike
words and numbers:

* chi-squared: are the characters of its encoding used as evenly as a random
  string uses them, or as unevenly as written language does?
* runs: do characters above and below the mean alternate as by chance?
* serial correlation: does a character tell anything about the next one?

A string counts as random if it passes all three and if language would
hardly ever use its characters as evenly.  How hardly is a p-value that
depends on the length of the string, as short words may look random by
accident.  Among all strings of similar length in the corpus,
the false discovery rate is held at ``FALSE_DISCOVERIES``.

Everything is built from column expressions.  The position of a match is the
sum of the lengths before it: what ``split`` leaves, and the matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.session import checkpoint_dir
from kibble.sources.tables import read_table

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Least length of an assigned value.
ASSIGNED_LENGTH = 12
#: The same matches as without the least length, as a shorter run has no longer one inside.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
KINDS = ["assign", "access", "hex", "random"]

#: Strings that are tested for randomness, and the padding that some encodings add.
TESTED = r"[A-Za-z0-9+/_-]{20,}={0,2}"
#: Share of the strings reported as random that may be ordinary text.
FALSE_DISCOVERIES = 0.01
#: Standard deviations beyond which a test tells a string from a random one (about one random string in 1,000).
TELLING = 3.29

#: Encodings by the characters a string has: pattern, size of the alphabet, and the chances that two and three
#: letters of written language are equal, among the letters that the encoding has.
ENCODINGS = [
    (r"^([0-9a-f]+|[0-9A-F]+)$", 16, 0.26, 0.085),
    (r"^([a-z2-7]+|[A-Z2-7]+)$", 32, 0.066, 0.0053),
    (r"^([0-9a-z]+|[0-9A-Z]+)$", 36, 0.066, 0.0053),
    (r"", 64, 0.066, 0.0053),
]
CHARACTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-"

#: P-values are told apart in quarters of a power of ten, down to 10^-15.
LEVELS = 60
LENGTH_CLASSES = 32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _total(values: Column, of: Callable[[Column], Column] = lambda x: x) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda sum_, x: sum_ + of(x))


def _sums_before(sizes: Column) -> Column:
    """For each element the sum of those before it.

    Elements are taken in blocks as long as there are blocks, so that a text
    with many matches takes far less than quadratic time.
    """

    def before(values: Column, i: Column) -> Column:
        return F.aggregate(F.slice(values, 1, i), F.lit(0).cast("long"), lambda sum_, x: sum_ + x)

    def in_blocks(blocks: Column) -> Column:
        return _let(F.transform(blocks, lambda b: before(b, F.size(b))), lambda sums: F.flatten(F.transform(
            blocks, lambda b, i: _let(before(sums, i), lambda start: F.transform(b, lambda _, j: start + before(b, j))))))

    width = F.greatest(F.ceil(F.sqrt(F.size(sizes))).cast("int"), F.lit(1))
    return _let(width, lambda w: in_blocks(F.transform(F.sequence(F.lit(0), w - 1), lambda b: F.slice(sizes, b * w + 1, w))))


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` from left to right: ``start``, ``end`` (exclusive, in code points) and ``value``."""

    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap).cast("long"))
        steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        return _let(steps, lambda s: F.zip_with(
            s, _sums_before(F.transform(s, lambda x: x["gap"] + F.length(x["value"]))),
            lambda x, before: F.struct(
                (before + x["gap"]).alias("start"), (before + x["gap"] + F.length(x["value"])).alias("end"), x["value"].alias("value")),
        ))

    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return F.when(text.rlike(pattern), _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(none)


def _beyond(z: Column) -> Column:
    """Chance of a normal value above ``z``, within half a percent of itself."""
    x = F.abs(z)
    tail = F.exp(-x * x / 2) / (1.64 * x + F.sqrt(0.76 * x * x + 4))
    return F.when(z < 0, 1 - tail).otherwise(tail)


def _equal_pairs(value: Column) -> Column:
    """How many pairs of equal characters a string has."""
    counts = F.transform(
        F.array(*[F.lit(c) for c in CHARACTERS]), lambda c: (F.length(value) - F.length(F.replace(value, c, F.lit("")))).cast("double"))
    return _total(counts, lambda n: n * (n - 1) / 2)


def _is_scattered(codes: Column, n: Column) -> Column:
    """Whether runs and serial correlation are as in a random string."""

    def tested(mean: Column) -> Column:
        pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: F.struct(
            ((a - mean) * (b - mean)).alias("product"), ((a > mean) != (b > mean)).cast("double").alias("turn")))
        above = _total(codes, lambda c: (c > mean).cast("double"))
        spread = _total(codes, lambda c: (c - mean) * (c - mean))

        def told(s: Column) -> Column:
            runs = 2 * s["above"] * (n - s["above"]) / n
            deviation = F.sqrt(F.greatest(runs * (runs - 1) / (n - 1), F.lit(1e-9)))
            correlation = (s["product"] / s["spread"] + 1 / n) * F.sqrt(n)
            return (s["spread"] > 0) & (F.abs(s["turns"] - runs) < TELLING * deviation) & (F.abs(correlation) < TELLING)

        return _let(pairs, lambda p: _let(F.struct(
            _total(p, lambda x: x["product"]).alias("product"), _total(p, lambda x: x["turn"]).alias("turns"),
            above.alias("above"), F.nullif(spread, F.lit(0.0)).alias("spread")), told))

    return F.coalesce(_let(_total(codes) / n, tested), F.lit(False))


def randomness(value: Column) -> Column:
    """How unlikely written language is to look as random as a string.

    Quarters of a power of ten of the p-value, from 0 to ``LEVELS``; -1 for a
    string that a test tells from a random one, and for plain numbers.
    """

    def judged(s: Column) -> Column:
        _, most, two, three = ENCODINGS[-1]
        size, twice, thrice = F.lit(float(most)), F.lit(two), F.lit(three)
        for pattern, letters, two, three in reversed(ENCODINGS[:-1]):
            fits = s["value"].rlike(pattern)
            size = F.when(fits, F.lit(float(letters))).otherwise(size)
            twice, thrice = F.when(fits, F.lit(two)).otherwise(twice), F.when(fits, F.lit(three)).otherwise(thrice)
        return _let(F.struct(size.alias("size"), twice.alias("two"), thrice.alias("three")), lambda e: compared(s, e))

    def compared(s: Column, e: Column) -> Column:
        n = s["n"]
        pairs = n * (n - 1) / 2
        # Equal pairs are the chi-squared statistic of even use, but for a factor and a constant.
        by_chance = pairs / e["size"]
        uneven = (s["equal"] - by_chance) / F.sqrt(by_chance * (1 - 1 / e["size"]))
        spread = F.sqrt(pairs * e["two"] * (1 - e["two"]) + n * (n - 1) * (n - 2) * (e["three"] - e["two"] * e["two"]))
        language = _beyond((pairs * e["two"] - s["equal"]) / spread)
        level = F.least(F.floor(-4 * F.log10(F.greatest(language, F.lit(1e-300)))), F.lit(LEVELS)).cast("int")
        return F.when(s["scattered"] & (F.abs(uneven) < TELLING), level).otherwise(F.lit(-1))

    def measured(body: Column) -> Column:
        length = F.length(body).cast("double")
        codes = F.transform(F.split(body, ""), lambda c: F.ascii(c).cast("double"))
        return _let(F.struct(
            body.alias("value"), length.alias("n"), _equal_pairs(body).alias("equal"),
            _let(codes, lambda c: _is_scattered(c, length)).alias("scattered")), judged)

    return F.when(value.rlike("^[0-9]+$"), F.lit(-1)).otherwise(_let(F.rtrim(value, F.lit("=")), measured))


def _length_class(length: Column) -> Column:
    return F.least(F.floor(F.log2(length)), F.lit(LENGTH_CLASSES - 1)).cast("int")


def _least_levels(tested: DataFrame) -> list[int]:
    """For each class of lengths the level from which strings are reported.

    Benjamini and Hochberg's rule: the lowest level at which language alone would give at most
    ``FALSE_DISCOVERIES`` of the strings that reach it.
    """
    counts = tested.groupBy("length_class", "level").count().collect()  # one row per class and level at most
    levels = []
    for length_class in range(LENGTH_CLASSES):
        found = {r["level"]: r["count"] for r in counts if r["length_class"] == length_class}
        total, reached, least = sum(found.values()), 0, LEVELS + 1
        for level in range(LEVELS, -1, -1):
            reached += found.get(level, 0)
            if total * 10 ** (-level / 4) <= FALSE_DISCOVERIES * reached:
                least = level
        levels.append(least)
    return levels


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of secrets in ``text``, by start, then kind, for every row.

    A span has ``start``, ``kind`` (its place in ``KINDS``) and ``end``.  One
    string can be found as several kinds.  A NULL or empty text has no spans.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))

    def spans(found: Column, kind: int) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    assigned = F.filter(matches(text, ASSIGNED), lambda m: F.length(F.regexp_extract(m["value"], ASSIGNED, 2)) >= ASSIGNED_LENGTH)
    tested = F.transform(matches(text, TESTED), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"),
        _length_class(F.length(m["value"])).alias("length_class"), randomness(m["value"]).alias("level")))
    found = docs.select(
        "doc_id", F.concat(spans(assigned, 0), spans(matches(text, ACCESS_KEY), 1), spans(matches(text, HEXADECIMAL), 2)).alias("spans"),
        tested.alias("tested"),
    ).checkpoint()
    least = F.array(*[F.lit(n) for n in _least_levels(found.select(F.inline("tested")))])
    random = F.filter("tested", lambda t: t["level"] >= F.get(least, t["length_class"]))
    return found.select("doc_id", F.array_sort(F.concat("spans", spans(random, 3))).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all ``documents``: counts by form, a digest of what the forms found, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])

    def how_many(kind: int) -> Column:
        return F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    formed = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", how_many(0), how_many(1), how_many(2), F.sha2(written(formed).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )
