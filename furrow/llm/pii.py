"""Personal data: fixed patterns, and identifiers found by bootstrapped context.

Emails, addresses, card and phone numbers are found by regular expressions
with checks.  They and known secret shapes seed a graph of left contexts
("lexical patterns") and the identifiers seen after them.  Scores spread
through the graph for a few rounds: a pattern is as good as its identifiers,
an identifier as good as its best pattern.  Patterns that end up with a high
score mark identifiers that no fixed pattern knows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.common import bound, positions
from furrow.session import saved

# Each pattern starts where no earlier start could match, and repeats without going back, so long texts take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+"
SECRET = r"^(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{32,}$"
KINDS = ("email", "ip", "card", "phone")
FOUND = "identifier"

ROUNDS = 4
MIN_SCORE = 0.6
MIN_INSTANCES = 5
SMOOTHING = 2.0
_BLOCK = 512


def _luhn(digits: Column) -> Column:
    values = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, 2 * d.cast("int") - 9).otherwise(2 * d.cast("int"))))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


VALID: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (EMAIL, lambda m: F.lit(True)),
    "ip": (IP, lambda m: F.forall(F.split(m, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) &
           F.forall(F.split(m, r"\."), lambda p: F.substring(F.concat(F.lit("000"), p), -3, 3).cast("int") <= 255)),
    "card": (CARD, lambda m: _luhn(_digits(m))),
    "phone": (PHONE, lambda m: F.length(_digits(m)).between(9, 15)),
}


def _folded_before(values: Column, fold: Callable[[Column], Column], both: Callable[[Column, Column], Column]) -> Column:
    """For every element those before it folded into one, by blocks so that long arrays stay cheap.

    ``fold`` does it for an array, ``both`` for two results.
    """
    def blocks(n: Column) -> Column:
        parts = F.transform(positions(F.ceil(F.size(n) / _BLOCK)), lambda b: fold(F.slice(n, b * _BLOCK + 1, _BLOCK)))
        heads = bound(parts, lambda s: F.transform(s, lambda x, b: fold(F.slice(s, 1, b))))
        return bound(heads, lambda h: F.transform(n, lambda x, i: both(
            F.get(h, F.floor(i / _BLOCK).cast("int")), fold(F.slice(n, i - i % _BLOCK + 1, i % _BLOCK)))))

    return bound(values, blocks)


def _sums_before(lengths: Column) -> Column:
    return _folded_before(lengths, lambda a: F.aggregate(a, F.lit(0), lambda x, y: x + y), lambda a, b: a + b)


def _highest_before(ends: Column) -> Column:
    return _folded_before(ends, lambda a: F.coalesce(F.array_max(a), F.lit(0)), F.greatest)


def _spans(text: Column, regex: str, kind: str) -> Column:
    """All matches as structs ``kind, start, end, match, before`` (the text between the previous match and this one)."""
    def place(pair: Column) -> Column:
        matches, between = pair["m"], pair["b"]
        lengths = F.transform(matches, lambda m, i: F.length(m) + F.length(F.get(between, i)))
        return bound(_sums_before(lengths), lambda sums: F.transform(matches, lambda m, i: F.struct(
            F.lit(kind).alias("kind"), (F.get(sums, i) + F.length(F.get(between, i))).alias("start"),
            (F.get(sums, i) + F.length(F.get(between, i)) + F.length(m)).alias("end"), m.alias("match"),
            F.substring(F.get(between, i), -48, 48).alias("before"))))

    found = F.struct(F.regexp_extract_all(text, F.lit(regex), F.lit(0)).alias("m"), F.split(text, regex, -1).alias("b"))
    return bound(found, place)


def _valid_spans(text: Column, kind: str) -> Column:
    regex, passes = VALID[kind]
    return F.filter(_spans(text, regex, kind), lambda s: passes(s["match"]))


def fixed_spans(text: Column) -> Column:
    """Spans of the fixed kinds in one text, by kind as in ``KINDS``, then start; offsets in code points, end exclusive.

    Matches that fail their check are dropped.  Null and empty texts have none.
    """
    parts = [_valid_spans(text, kind) for kind in KINDS]
    none = F.filter(_spans(F.lit(""), EMAIL, ""), lambda s: F.lit(False))
    return F.when(text.rlike(r"[0-9]|@"), F.concat(*parts)).otherwise(none)


def _context(before: Column) -> Column:
    """The pattern to the left of an identifier: up to two words or marks of its line, lower-cased, digits as 0."""
    line = F.regexp_extract(before, r"((?:[^\s]+[ \t]+)?[^\s]*[ \t]*)$", 1)
    return F.regexp_replace(F.lower(line), "[0-9]", "0")


def candidates(text: Column, fixed: Column) -> Column:
    """Identifier-like tokens of a text as structs ``start, end, match, context, seed``.

    A token counts as a seed if it lies in a fixed span or has the shape of a hexadecimal secret.
    """
    def judged(spans: Column) -> Column:
        return F.transform(spans, lambda c: F.struct(
            c["start"].alias("start"), c["end"].alias("end"), c["match"].alias("match"), _context(c["before"]).alias("context"),
            F.exists(fixed, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])).alias("fixed"),
            c["match"].rlike(SECRET).alias("secret")))

    none = F.filter(judged(_spans(F.lit(""), EMAIL, "")), lambda c: F.lit(False))
    return F.when(text.rlike("[0-9]"), judged(_spans(text, IDENTIFIER, FOUND))).otherwise(none)


def detect(docs: DataFrame, text_col: str = "text", keep: list[str | Column] | None = None) -> DataFrame:
    """The columns ``keep`` of every row with ``_fixed`` spans and ``_candidates`` for :func:`learn_patterns`."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(*(keep or []), text.alias("_t"), fixed_spans(text).alias("_fixed"))
    return rows.select("*", candidates(F.col("_t"), F.col("_fixed")).alias("_candidates")).drop("_t")


def learn_patterns(found: DataFrame, rounds: int = ROUNDS, min_score: float = MIN_SCORE) -> DataFrame:
    """A table of all left contexts (``pattern``) that reliably precede identifiers.

    ``found`` holds ``_candidates``.  A pattern needs ``MIN_INSTANCES``
    different identifiers.  Scores are computed ``rounds`` times, at least once.
    """
    seen = found.select(F.explode("_candidates").alias("c")).where(F.length(F.trim("c.context")) > 0)
    edges = seen.groupBy(F.col("c.context").alias("pattern"), F.xxhash64("c.match").alias("instance")) \
        .agg(F.max((F.col("c.secret") | F.col("c.fixed")).cast("double")).alias("seed"))
    enough = edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_INSTANCES)
    graph = saved(edges.join(enough, "pattern"), "context-graph")
    trusted = lambda scores: scores.groupBy("pattern").agg((F.sum("score") / (F.count("*") + SMOOTHING)).alias("trust"))
    patterns = trusted(graph.withColumn("score", F.col("seed")))
    for _ in range(rounds - 1):
        reached = graph.join(patterns, "pattern").groupBy("instance").agg(F.max("trust").alias("best"))
        scored = saved(graph.join(reached, "instance").withColumn("score", F.greatest("seed", "best")), "context-scores")
        patterns = trusted(scored)
    return saved(patterns.where(F.col("trust") >= min_score).select("pattern"), "patterns")


def discovered(found: DataFrame, patterns: DataFrame, key: list[str]) -> DataFrame:
    """``_new``, the spans of the identifiers that ``patterns`` mark, for each ``key`` of ``found`` that has any.

    Rows of ``found`` with the same key must have the same ``_candidates``.
    """
    tokens = found.select(*key, F.explode("_candidates").alias("c")).where(~F.col("c.fixed")) \
        .select(*key, F.struct("c.start", "c.end").alias("span"), F.col("c.context").alias("pattern"))
    return tokens.join(patterns, "pattern", "left_semi").groupBy(*key).agg(F.array_sort(F.collect_set("span")).alias("_new"))


def all_spans() -> Column:
    """The spans in ``_fixed`` and after them those in ``_new``, which may be null."""
    fixed = F.transform("_fixed", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    new = F.transform("_new", lambda s: F.struct(F.lit(FOUND).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return F.when(F.col("_new").isNull(), fixed).otherwise(F.concat(fixed, new))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first one counts whole."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def rebuild(s: Column) -> Column:
        ends = F.transform(s, lambda x: x["end"])

        def piece(x: Column, reach: Column) -> Column:
            return F.when(x["start"] >= reach, F.concat(F.substring(text, reach + 1, x["start"] - reach), F.lit("["), x["kind"], F.lit("]"))) \
                .otherwise(F.lit(""))

        pieces = bound(_highest_before(ends), lambda reach: F.transform(s, lambda x, i: piece(x, F.get(reach, i))))
        return F.concat(F.array_join(pieces, ""), F.substring(text, F.array_max(ends) + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(bound(ordered, rebuild))


def mask_personal_data(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """``docs`` with personal data in ``text_col`` masked and ``length_col``, if present, set to the new length.

    Null texts stay null.  The patterns are learned from the documents themselves.
    """
    # Equal texts have equal spans, so 128 hash bits of the text lead from the spans back to the rows.
    def key(text: str) -> list[Column]:
        value = F.coalesce(F.col(text), F.lit(""))
        return [F.xxhash64(value).alias("_hash"), F.xxhash64(F.lit(1), value).alias("_hash_2")]

    seen = saved(detect(docs, text_col, key(text_col)).drop("_fixed"), "candidates")
    new = saved(discovered(seen, learn_patterns(seen), ["_hash", "_hash_2"]), "identifiers")
    names = {c: f"_doc_{i}" for i, c in enumerate(docs.columns)}
    held = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()])
    text = names[text_col]
    found = held.select("*", *key(text)).join(new, ["_hash", "_hash_2"], "left") \
        .withColumn("_fixed", fixed_spans(F.coalesce(F.col(text), F.lit("")))).withColumn("_spans", all_spans()) \
        .withColumn("_masked", F.when(F.size("_spans") > 0, masked(F.col(text), F.col("_spans"))).otherwise(F.col(text)))
    value = {text_col: F.col("_masked")}
    if length_col in names:
        value[length_col] = F.when(F.size("_spans") > 0, F.length("_masked")).otherwise(F.col(names[length_col])) \
            .cast(docs.schema[length_col].dataType)
    return found.select(*[value.get(c, F.col(n)).alias(c) for c, n in names.items()])
