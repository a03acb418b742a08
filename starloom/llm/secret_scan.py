"""Finding secrets in texts, with DataFrame functions only.

Each rule is a regular expression.  From its parse follow the trigrams that every match must
have, as alternatives of trigram sets.  An inverted index lists, in shards of bounded size, the
documents that have each of those trigrams; intersecting its postings leaves the candidates that
are verified with the expression.  A rule without such trigrams is run over every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser  # the standard library's own parse of an expression

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Documents in a shard of the index.
SHARD_ROWS = 20_000
#: Most alternatives followed while the trigrams of an expression are worked out.
ALTERNATIVES = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    # Runs this long are the same as all runs with the shorter ones dropped.
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
#: Tokens and keys with a fixed form of their own.
FORM_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def required_trigrams(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams: every match has all of at least one; [] if there are none."""

    def cut(state: tuple[frozenset[str], str]) -> tuple[frozenset[str], str]:
        return state[0], ""

    def literal(state: tuple[frozenset[str], str], letter: str) -> tuple[frozenset[str], str]:
        run = (state[1] + letter)[-3:]
        return (state[0] | {run} if len(run) == 3 else state[0]), run

    def follow(states: set, parsed) -> set:
        for kind, value in parsed:
            if kind is op.LITERAL:
                states = {literal(s, chr(value).lower()) for s in states}
            elif kind is op.SUBPATTERN:
                states = follow(states, value[3])
            elif kind is op.BRANCH:
                states = set().union(*[follow(states, branch) for branch in value[1]])
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
                least, most, part = value
                if most == 1:
                    states = (states if not least else set()) | follow(states, part)
                else:
                    states = {cut(s) for s in (follow(states, part) if least else states)}
            elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
                states = {literal(s, chr(v).lower()) for s in states for _, v in value}
            elif kind is not op.AT:
                states = {cut(s) for s in states}
            if len(states) > ALTERNATIVES:
                states = {(frozenset.intersection(*[s[0] for s in states]), "")}
        return states

    found = {grams for grams, _ in follow({(frozenset(), "")}, _parser.parse(pattern))}
    # An alternative that asks for more than another one is covered by it.
    least = [g for g in found if not any(other < g for other in found)]
    return [] if frozenset() in least else sorted(least, key=sorted)


def candidates(texts: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``row_key`` and ``kinds``: which rules each text may match, by the trigram index."""
    grams = sorted(set().union(*[g for alternatives in queries.values() for g in alternatives]))
    # The outer call holds the lower-case text, so that it is made once and not for each trigram.
    present = F.flatten(F.transform(F.array(F.lower("text")), lambda low: F.filter(
        F.array(*[F.lit(g) for g in grams]), lambda gram: F.contains(low, gram))))
    shards = max(1, texts.count() // SHARD_ROWS)
    postings = texts.select("row_key", F.explode(present).alias("gram")).groupBy(
        F.pmod("row_key", F.lit(shards)).alias("shard"), "gram").agg(F.collect_set("row_key").alias("rows"))
    index = postings.groupBy("shard").agg(F.map_from_entries(F.collect_list(F.struct("gram", "rows"))).alias("index"))

    def rows(gram: str) -> Column:
        return F.coalesce(F.try_element_at("index", F.lit(gram)), F.array().cast("array<bigint>"))

    def matched(kind: str, alternatives: list[frozenset[str]]) -> Column:
        every = [reduce(F.array_intersect, [rows(g) for g in sorted(grams)]) for grams in alternatives]
        return F.transform(F.array_distinct(F.flatten(F.array(*every))), lambda row: F.struct(row.alias("row_key"), F.lit(kind).alias("kind")))

    found = [matched(kind, alternatives) for kind, alternatives in queries.items()]
    listed = index.select(F.explode(F.flatten(F.array(*found))).alias("found")).select("found.*")
    return listed.groupBy("row_key").agg(F.collect_set("kind").alias("kinds"))


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of the rule's matches, leftmost and not overlapping, in characters with the end excluded.

    What lies between the matches and the matches themselves add up to the positions.
    """
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("between"), matches.alias("match"), values.alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["between"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        # The text after the last match has none of its own.
        kept = F.when(F.length(part["value"]) >= rule.least, F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["found"], kept).alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.aggregate(parts, start, add, lambda state: state["found"])).otherwise(none)


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id", rules: tuple[Rule, ...] = BASE_RULES + FORM_RULES) -> DataFrame:
    """``key`` and ``secrets`` for every row of ``docs``.

    ``secrets`` lists the spans (start, rank, kind, end) of all rules by start, then by the order of
    the rules.  Spans of different rules may overlap.  A null or empty text has none, and repeated
    rows have the same ones.
    """
    source = docs.select(docs[f"`{key}`"].alias("key"), F.coalesce(docs[f"`{text}`"], F.lit("")).alias("text"))
    texts = source.withColumn("row_key", F.xxhash64("key", "text"))
    queries = {rule.kind: required_trigrams(rule.pattern) for rule in rules}
    indexed = {kind: alternatives for kind, alternatives in queries.items() if alternatives}
    judged = texts.join(candidates(texts, indexed), "row_key", "left") if indexed else texts.withColumn("kinds", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    found = [spans(F.col("text"), rule, rank) if not queries[rule.kind] else
             F.when(F.array_contains("kinds", rule.kind), spans(F.col("text"), rule, rank)).otherwise(none) for rank, rule in enumerate(rules)]
    return judged.select(F.col("key").alias(key), F.array_sort(F.concat(*found)).alias("secrets"))


def documents_with_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many secrets of the basic kinds it has, a digest of them, and all spans."""
    base = [rule.kind for rule in BASE_RULES]

    def joined(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    basic = F.filter("secrets", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *[count(kind) for kind in base], F.sha2(joined(basic).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
