"""Finding secrets in texts: strings of known forms, and long strings that look random.

Keys and passwords made by machines are drawn evenly from the alphabet of their encoding, while words,
names, paths and padding repeat some characters and keep to runs of letters or digits. Three tests
measure that for every long string, each against the alphabet its characters point to:

- chi-squared: how evenly the characters of the alphabet occur;
- runs: how often the string changes between the two halves of the alphabet;
- serial correlation: how much a character tells about the next one.

Each test asks whether an ordinary string would look as random as this one, and the least convincing
answer counts. Short strings can't convince, as chance makes ordinary ones look random too. Since a
corpus holds very many strings, the level a string must reach follows from all of them: for strings
of similar length, the share of false finds is held down by the Benjamini-Hochberg rule.

Everything runs in Spark's own functions. Only counts by length and level reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.sources.store import checkpoint

#: Known forms: name, pattern, the group whose length counts, and its least length.
FORMS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Encodings from the smallest alphabet to the largest; a string has the first that holds all its characters.
ALPHABETS = [digits + "abcdef", digits + "ABCDEF", ascii_lowercase, ascii_uppercase, ascii_uppercase + "234567",
             digits + ascii_lowercase, digits + ascii_uppercase, digits + ascii_lowercase + ascii_uppercase]
BASE64 = ALPHABETS[-1] + "+/"
#: In ordinary text, two characters drawn from a string are equal at least this often.
REPEATS = 0.06
#: Levels are tenths of a standard deviation, lengths are told apart by powers of two.
LEVELS, LENGTHS = 400, 32


def spans_of(text: Column, pattern: str, found: Column, sized: Column, least: int) -> Column:
    """Where a pattern matches from left to right: an array of (start, end, found), in code points.

    ``found`` has the matches and ``sized`` their parts that must have ``least`` characters.
    """
    # The text between the matches tells where they are.
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    parts = F.arrays_zip(between.alias("before"), found.alias("found"), sized.alias("sized"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        first = state["at"] + F.length(part["before"])
        last = first + F.length(part["found"])
        span = F.struct(first.alias("start"), last.alias("end"), part["found"].alias("found"))
        return F.struct(last.alias("at"), F.when(F.length(part["sized"]) >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(parts, start, add, lambda s: s["spans"])).otherwise(start["spans"])


def ordinary_level(found: Column, piece: int = 4096) -> Column:
    """How far a string is from ordinary ones, in standard deviations; negative when it looks like them.

    Numbers are ordinary, however random. Neighbouring characters are read in pieces, so that a very
    long string needs no long array.
    """
    text = F.translate(found, "-_", "+/")
    alphabet = F.lit(BASE64)
    for known in reversed(ALPHABETS):
        alphabet = F.when(F.translate(text, known, "") == "", F.lit(known)).otherwise(alphabet)

    def level(s: Column) -> Column:
        text, letters = s["text"], s["alphabet"]
        n, k = F.length(text).cast("double"), F.length(letters).cast("double")
        count = lambda c: n - F.length(F.replace(text, c, F.lit("")))
        even = F.aggregate(F.split(letters, ""), F.lit(0.0), lambda total, c: total + F.pow(count(c), F.lit(2))) * k / n - n
        # An ordinary string's statistic has this much more than the k - 1 of a random one.
        more = n * (F.greatest(F.lit(REPEATS) * k, F.lit(1.7)) - 1)
        chi_squared = (k - 1 + more - even) / F.sqrt(2 * (k - 1 + 2 * more))

        def neighbours(state: Column, at: Column) -> Column:
            codes = F.transform(F.split(F.substring(text, at, F.lit(piece + 1)), ""), lambda c: F.instr(letters, c))
            middle = (k + 1) / 2
            pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes)),
                               lambda a, b: F.struct(((a - middle) * (b - middle)).alias("product"),
                                                     ((a > middle) != (b > middle)).cast("double").alias("changes")))
            return F.aggregate(pairs, state, lambda t, p: F.struct((t["product"] + p["product"]).alias("product"),
                                                                   (t["changes"] + p["changes"]).alias("changes")))

        zero = F.struct(F.lit(0.0).alias("product"), F.lit(0.0).alias("changes"))
        sums = F.aggregate(F.sequence(F.lit(1), F.length(text) - 1, F.lit(piece)), zero, neighbours)
        # Half of a random string's neighbours change sides, and they are uncorrelated. Ordinary ones are off by half of that.
        runs = lambda t: (0.25 - F.abs(t["changes"] / (n - 1) - 0.5)) * 2 * F.sqrt(n - 1)
        serial = lambda t: (0.5 - F.abs(t["product"] / ((n - 1) * (k * k - 1) / 12))) * F.sqrt(n - 1)
        return F.transform(F.array(sums), lambda t: F.least(chi_squared, runs(t), serial(t)))[0]

    one = F.array(F.struct(text.alias("text"), alphabet.alias("alphabet")))
    return F.when(F.translate(text, digits, "") == "", F.lit(-1.0)).otherwise(F.transform(one, level)[0])


def least_levels(counts: dict[int, dict[int, int]], false_share: float) -> list[int]:
    """The level from which strings count as random, for each length class.

    ``counts`` has the number of strings by class and level. Of the strings at the level returned or
    above it, at most ``false_share`` are expected to be ordinary (Benjamini and Hochberg's rule).
    """
    least = [LEVELS + 1] * LENGTHS
    for length, by_level in counts.items():
        tests, reached = sum(by_level.values()), 0
        for level in range(LEVELS, 0, -1):
            reached += by_level.get(level, 0)
            chance = math.erfc(level / 10 / math.sqrt(2)) / 2
            if reached and tests * chance <= false_share * reached:
                least[length] = level
    return least


def find_secrets(docs: DataFrame, false_share: float = 0.05, shortest: int = 20) -> DataFrame:
    """Find the secrets in every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The result has one row for each
    row of ``docs``, with ``doc_id`` and ``secrets``: an array of (start, order, kind, end), sorted. Positions
    count code points from 0, ends are exclusive. Kinds are ``assign`` (a value given to a name such as
    password), ``access`` (access key ids), ``hex`` (long hexadecimal strings) and ``random``: strings of
    ``shortest`` characters or more that look random. A string may be found as more than one kind.

    A null or empty text has no secrets. Rows that repeat are searched one by one and all count for the
    level that random strings must reach. An empty table gives an empty one.
    """
    searched = [*FORMS, ("random", rf"[A-Za-z0-9+/_-]{{{shortest},}}", 0, shortest)]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Matches are columns of their own, so that each text is searched once for each pattern.
    matched = texts.select("*", *[F.regexp_extract_all("text", F.lit(f"({pattern})"), F.lit(n + 1)).alias(f"{kind}_{n}")
                                  for kind, pattern, group, _ in searched for n in {0, group}])
    spans = [spans_of(F.col("text"), pattern, F.col(f"{kind}_0"), F.col(f"{kind}_{group}"), least) for kind, pattern, group, least in searched]
    span = lambda order, kind: lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"),
                                                  F.lit(kind).alias("kind"), s["end"].alias("end"))
    known = [F.transform(found, span(order, form[0])) for order, (found, form) in enumerate(zip(spans, FORMS))]
    long = F.transform(spans[-1], lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.floor(F.log2((s["end"] - s["start"]).cast("double"))).cast("int").alias("length"),
        F.floor(F.least(10 * ordinary_level(s["found"]), F.lit(float(LEVELS)))).cast("int").alias("level")))
    scanned = checkpoint(matched.select("doc_id", F.concat(*known).alias("known"), long.alias("long")))

    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for row in scanned.select(F.explode("long").alias("s")).groupBy("s.length", F.greatest("s.level", F.lit(0)).alias("level")).count().collect():
        counts[row["length"]][row["level"]] = row["count"]
    least = F.array(*[F.lit(n) for n in least_levels(counts, false_share)])
    random = F.filter("long", lambda s: s["level"] >= F.get(least, s["length"]))
    return scanned.select("doc_id", F.array_sort(F.concat("known", F.transform(random, span(len(FORMS), "random")))).alias("secrets"))


def as_text(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
