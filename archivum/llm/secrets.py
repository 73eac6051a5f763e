"""Find credentials in texts by known shapes and by tests for randomness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from archivum.llm.frames import pack, row_number, text_of
from archivum.session import materialize

# Known shapes: kind, pattern, the group whose length counts, and its least length.
SHAPES = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 3, 8),
    ("access", r"AKIA[A-Z0-9]+", 2, 16),
    ("hex", r"[0-9a-f]{32,}", 2, 32),
]
# Runs of these characters are tested for randomness if no known shape covers them.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Encodings in the order in which they are tried: pattern and alphabet.
ENCODINGS = [
    (r"^(?=.*[0-9])[0-9a-f]+$", DIGITS + "abcdef"),
    (r"^(?=.*[2-7])[A-Z2-7]+=*$", UPPER + "234567"),
    (r"^(?=.*[0-9])[0-9a-z]+$", LOWER + DIGITS),
    (r"", UPPER + LOWER + DIGITS + "+/"),
]
BINS = 6


def _spans(text: Column, kind: str, pattern: str, counted: int, least: int) -> Column:
    """Leftmost matches that don't overlap, as (``start``, ``rank``, ``end``, ``kind``, ``found``) in code points.

    Each match is taken with the gap before it, so positions follow from lengths.
    """
    rank = [*(k for k, *_ in SHAPES), "random"].index(kind)
    whole = F.lit(rf"\G([\s\S]*?)({pattern})")
    parts = F.arrays_zip(F.regexp_extract_all(text, whole, F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, whole, F.lit(2)).alias("found"),
                         F.regexp_extract_all(text, whole, F.lit(counted)).alias("counted"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,found:string,counted:int>>")

    def add(seen: Column, part: Column) -> Column:
        start = seen["end"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        part["found"].alias("found"), F.length(part["counted"]).alias("counted"))
        return F.struct(end.alias("end"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("end"), none.alias("spans")), add, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["counted"] >= least)).otherwise(none)


def _tail(z: Column) -> Column:
    """The two-sided tail probability of a standard normal value, to about three digits."""
    z = F.least(F.abs(z), F.lit(12.0))
    return F.lit(2.0) / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def randomness(tokens: DataFrame) -> DataFrame:
    """Add ``p``: how likely a random key in the encoding of ``found`` looks as uneven as it does.

    Three tests see the places of its characters in the alphabet: chi-squared over six equal parts of the
    alphabet, runs above and below its middle, and correlation of neighbours. The smallest of the three
    probabilities counts, times three.
    """
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(F.col("found").rlike(pattern), F.lit(letters)).otherwise(alphabet)
    plain = F.translate(F.rtrim(F.col("found"), F.lit("=")), "-_=", "+/+")
    values = (tokens.withColumn("alphabet", alphabet).withColumn("size", F.length("alphabet"))
              .withColumn("x", F.transform(F.split(plain, ""), lambda c: F.when(c != "", (F.position(c, F.col("alphabet")) - 0.5) / F.col("size"))))
              .withColumn("x", F.filter("x", lambda x: x > 0)).withColumn("n", F.size("x").cast("double")))

    def in_part(b: int) -> Column:
        return F.size(F.filter("x", lambda x: F.floor(x * BINS) == b))

    counts = [in_part(b) for b in range(BINS)]
    # Alphabets don't divide evenly into six, so each part has its own expected count.
    expected = [F.col("n") * (F.ceil(F.col("size") * (b + 1) / BINS - 0.5) - F.ceil(F.col("size") * b / BINS - 0.5)) / F.col("size")
                for b in range(BINS)]
    chi = sum((c - e) * (c - e) / e for c, e in zip(counts, expected, strict=True))
    following = F.slice("x", 2, F.size("x"))
    runs = F.zip_with(F.slice("x", 1, F.size("x") - 1), following, lambda a, b: ((a < 0.5) != (b < 0.5)).cast("double"))
    products = F.zip_with(F.slice("x", 1, F.size("x") - 1), following, lambda a, b: (a - 0.5) * (b - 0.5))
    sums = values.where("n >= 2").select(
        *tokens.columns, "n", chi.alias("chi"), F.aggregate(runs, F.lit(0.0), lambda s, x: s + x).alias("changes"),
        F.aggregate(products, F.lit(0.0), lambda s, x: s + x).alias("product"))
    free = BINS - 1
    uneven = _tail(F.greatest(F.lit(0.0), (F.pow(F.col("chi") / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5))
    pairs = F.col("n") - 1
    runs_p = _tail((F.col("changes") - pairs / 2) / F.sqrt(pairs / 4))
    serial_p = _tail(F.col("product") * 12 / F.sqrt(pairs))
    return sums.select(*tokens.columns, F.least(F.lit(1.0), 3 * F.least(uneven, runs_p, serial_p)).alias("p"))


def dismissal_levels(tested: DataFrame, rate: float) -> dict[int, int]:
    """For each length class: the ``level`` from which tokens are dismissed as ordinary text.

    Among the dismissed, at most ``rate`` are expected to be random keys (Benjamini-Hochberg over all tokens
    of about the same length). Probabilities are counted in steps, so the table stays small at any input size.
    """
    steps = tested.groupBy("size_class", "level").agg(F.count(F.lit(1)).alias("n"))
    of_class = Window.partitionBy("size_class")
    ranked = (steps.withColumn("rank", F.sum("n").over(of_class.orderBy(F.desc("level"))))
              .withColumn("all", F.sum("n").over(of_class)))
    passed = ranked.where(F.pow(F.lit(10.0), -F.col("level") / 4) <= rate * F.col("rank") / F.col("all"))
    return {r["size_class"]: r["level"] for r in passed.groupBy("size_class").agg(F.min("level").alias("level")).collect()}


def find_secrets(docs: DataFrame, *, rate: float = 0.05) -> DataFrame:
    """One row per document: ``row_id``, ``doc_id`` and ``secrets``, sorted (``start``, ``rank``, ``end``, ``kind``).

    Kinds are ``assign`` (a named credential and its value), ``access`` (cloud access keys), ``hex`` (long hex
    strings) and ``random``: other runs of 20 or more key characters that three tests can't tell from a random
    key in their encoding. Lengths are tested apart, as short runs give weaker evidence. Offsets count code
    points, and the end is exclusive.

    Null and empty texts have no secrets. Equal rows are reported each.
    """
    text = text_of()
    known = F.concat(*[_spans(text, *shape) for shape in SHAPES])
    scanned = materialize(pack(docs).select(
        row_number().alias("row_id"), F.col("row.doc_id").alias("doc_id"), known.alias("known"),
        _spans(text, "random", CANDIDATE, 2, 20).alias("runs")))
    runs = scanned.where(F.size("runs") > 0).select("row_id", F.explode(F.filter("runs", lambda r: ~F.exists(
        "known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))).alias("span")).select("row_id", "span", "span.found")
    tested = materialize(randomness(runs).select(
        "row_id", "span", F.least(F.lit(5), F.floor(F.log2(F.length("found") / 10.0))).cast("int").alias("size_class"),
        F.floor(-4 * F.log10(F.greatest("p", F.lit(1e-30)))).cast("int").alias("level")))
    levels = dismissal_levels(tested, rate)
    limit = F.lit(1000)
    for size_class, level in levels.items():
        limit = F.when(F.col("size_class") == size_class, F.lit(level)).otherwise(limit)
    random = materialize(tested.where(F.col("level") < limit).groupBy("row_id").agg(F.collect_list("span").alias("random")))
    spans = F.array_sort(F.concat("known", F.coalesce("random", F.array().cast(scanned.schema["runs"].dataType))))
    return scanned.join(random, "row_id", "left").select("row_id", "doc_id", F.transform(
        spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])).alias("secrets"))
