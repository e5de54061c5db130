"""Secrets in texts, found through a trigram index.

Each rule is a regular expression.  From it follows which trigrams every match
must hold, as alternatives of sets.  An inverted index keeps, for the trigrams
that rules need, the documents that have them.  Intersecting its lists leaves
a rule's candidates, and only those are searched with the expression.  Rules
without such trigrams, like long runs of hexadecimal digits, search every text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from re import _constants as node_types
from re import _parser as expressions

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A run of digits is matched whole or not at all, so its least length can stand in the pattern.
    Rule("hex", r"[0-9a-f]{24,}"),
]
MORE_RULES = [
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]
RULES = BASE_RULES + MORE_RULES
MASK = "[secret]"
# Elements that running() folds at a time.
BLOCK = 256


def required_trigrams(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams; every match holds all trigrams of one of them.

    An empty list means that a match need not hold any trigram.
    """
    def trigrams(text: str) -> frozenset[str]:
        return frozenset(text[i:i + 3] for i in range(len(text) - 2))

    def cut(states: set) -> set:
        return {(grams | trigrams(tail), "") for grams, tail in states}

    def follow(parts, states: set) -> set:
        for kind, value in parts:
            if kind is node_types.LITERAL:
                states = {(grams, tail + chr(value).lower()) for grams, tail in states}
            elif kind is node_types.SUBPATTERN:
                states = follow(value[-1], states)
            elif kind is node_types.BRANCH:
                states = set().union(*(follow(branch, states) for branch in value[1]))
            elif kind is node_types.MAX_REPEAT and value[:2] == (0, 1):
                states = states | follow(value[2], states)
            elif kind is node_types.MAX_REPEAT and value[0] > 0:
                states = cut(follow(value[2], states))
            else:
                states = cut(states)
        return states

    clauses = {grams for grams, _ in cut(follow(expressions.parse(pattern), {(frozenset(), "")}))}
    return [] if frozenset() in clauses else sorted((c for c in clauses if not any(d < c for d in clauses)), key=sorted)


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index (trigram, doc_id) of the given lower-case trigrams."""
    lower = documents.select("doc_id", F.lower("text").alias("text"))
    held = F.array(*[F.when(F.contains("text", F.lit(g)), F.lit(g)) for g in trigrams])
    return (lower.select("doc_id", F.explode(F.array_compact(held)).alias("trigram")))


def candidates(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigrams a document has, by intersecting posting lists."""
    clauses = [(rule.kind, clause) for rule in rules for clause in required_trigrams(rule.pattern)]
    if not clauses:
        return documents.select("doc_id", F.array().cast("array<string>").alias("kinds")).limit(0)
    postings = trigram_postings(documents, sorted(set().union(*(c for _, c in clauses))))
    of_trigram = {}
    for number, (_, clause) in enumerate(clauses):
        for trigram in clause:
            of_trigram.setdefault(trigram, []).append(number)
    numbers = reduce(lambda rest, item: F.when(F.col("trigram") == item[0], F.array(*map(F.lit, item[1]))).otherwise(rest),
                     sorted(of_trigram.items()), F.array().cast("array<int>"))
    met = (postings.distinct().select("doc_id", F.explode(numbers).alias("clause"))
           .groupBy("doc_id").agg(*[F.count_if(F.col("clause") == n).alias(f"_{n}") for n in range(len(clauses))]))
    kinds = F.array_distinct(F.array_compact(F.array(*[
        F.when(F.col(f"_{n}") == len(clause), F.lit(kind)) for n, (kind, clause) in enumerate(clauses)])))
    return met.select("doc_id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, even where functions over arrays mention it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """An array of the running results of ``combine``, from 0, over an array of int.

    A fold copies what it has gathered at every element.  Folding blocks, and
    then the last results of the blocks, keeps the time near the array's length.
    """
    def last(done: Column) -> Column:
        return F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))

    def fold(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<int>"), lambda done, value: F.array_append(done, combine(last(done), value)))

    def join(blocks: Column) -> Column:
        return once(fold(F.transform(blocks, last)), lambda totals: F.flatten(F.transform(blocks, lambda block, at: once(
            F.coalesce(F.get(totals, at - 1), F.lit(0)), lambda before: F.transform(block, lambda value: combine(before, value))))))

    return once(values, lambda v: once(F.transform(
        F.sequence(F.lit(0), F.floor(F.size(v) / BLOCK).cast("int")), lambda at: fold(F.slice(v, at * BLOCK + 1, BLOCK))), join))


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of structs (start, order, kind, end) of a rule's matches; places count characters.

    The parts between matches and the matches themselves, laid end to end,
    give the places.
    """
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    parts = F.arrays_zip(F.split(text, rule.pattern).alias("between"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("found"))
    sizes = F.transform(parts, lambda part: F.struct(
        F.char_length(part["between"]).alias("between"), F.coalesce(F.char_length(part["found"]), F.lit(0)).alias("found"),
        F.coalesce(F.char_length(F.regexp_extract(part["found"], rule.pattern, rule.group)) >= rule.least, F.lit(False)).alias("kept")))

    def spans(size: Column) -> Column:
        ends = running(F.transform(size, lambda part: part["between"] + part["found"]), lambda total, value: total + value)
        placed = F.zip_with(size, ends, lambda part, end: F.when(part["kept"], F.struct(
            (end - part["found"]).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))))
        return F.array_compact(placed)

    return F.when(F.regexp_like(text, F.lit(rule.pattern)), once(sizes, spans)).otherwise(none)


def with_secret_spans(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Every row of ``documents`` as the struct ``row``, and ``spans``, its secrets by start and then rule.

    A null text has no secrets.  Null and repeated ids are allowed: a document
    is searched for what any row with its id might hold.
    """
    likely = candidates(documents, rules).withColumnRenamed("doc_id", "candidate")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    joined = rows.join(likely.hint("shuffle_hash"), F.col("row.doc_id").eqNullSafe(F.col("candidate")), "left")
    text = F.col("row.text")
    spans = []
    for order, rule in enumerate(rules):
        found = rule_spans(text, rule, order)
        if required_trigrams(rule.pattern):
            found = F.when(F.array_contains("kinds", rule.kind), found)
        spans.append(F.coalesce(found, F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")))
    return joined.select("row", F.array_sort(F.concat(*spans)).alias("spans"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with its secrets.

    ``n_assign``, ``n_access`` and ``n_hex`` count the base kinds,
    ``base_sha256`` is a digest of their spans and ``spans`` lists all spans
    as kind:start:end, comma-joined.
    """
    found = with_secret_spans(documents.select("doc_id", "text"))
    base = [rule.kind for rule in BASE_RULES]
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in base]
    counts = [(F.size("spans") - other).cast("long").alias(f"n_{kind}") for kind, other in zip(base, counts)]
    return found.select("row.doc_id", *counts,
                        F.sha2(_written(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))


def mask_secrets(documents: DataFrame, text_length: str | None = None) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by a mask; all rows and columns stay.

    A column named by ``text_length`` is set to the new number of characters
    where a text changed.
    """
    text = F.col("row.text")

    # With four bytes to every character, a piece is cut out without reading what stands before it.
    def piece(wide: Column, begin: Column, end: Column) -> Column:
        return F.decode(F.substring(wide, begin * 4 + 1, (end - begin) * 4), "UTF-32")

    def without_spans(wide: Column) -> Column:
        covered = running(F.transform("spans", lambda span: span["end"]), lambda most, end: F.greatest(most, end))
        return once(covered, lambda ends: F.concat(
            F.array_join(F.transform("spans", lambda span, at: once(F.coalesce(F.get(ends, at - 1), F.lit(0)), lambda done: F.when(
                span["start"] >= done, F.concat(piece(wide, done, span["start"]), F.lit(MASK))).otherwise(""))), ""),
            piece(wide, F.get(ends, F.size(ends) - 1), F.char_length(text))))

    masked = once(F.encode(text, "UTF-32"), without_spans)
    found = with_secret_spans(documents)
    changed = F.size("spans") > 0
    found = found.withColumn("masked", F.when(changed, masked).otherwise(text))
    columns = {c: F.col(f"row.`{c}`") for c in documents.columns} | {"text": F.col("masked")}
    if text_length:
        old = columns[text_length]
        columns[text_length] = F.when(changed, F.char_length("masked")).otherwise(old).cast(documents.schema[text_length].dataType)
    return found.select(*[column.alias(name) for name, column in columns.items()])
