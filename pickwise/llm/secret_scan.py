"""Find secrets with an inverted index of trigrams.

Every rule is a regular expression. From it follow strings that any match must
contain, and from these a Boolean query over trigrams. An inverted index lists
the documents of each trigram that some rule asks for. Intersecting those lists
gives the few documents worth a closer look; the expression itself then decides.
Rules without mandatory trigrams look at every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.texts import ascii_lower
from pickwise.session import cut_lineage, load_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has ``min_length`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    # A shorter run can hold no longer match, so the lengths can stand in the expression.
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("git_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

MAX_STRINGS = 64
# About 50 bytes each.
BROADCAST_CANDIDATES = 500_000


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of strings, in lower case: every match contains one string of each set."""
    found: list[set[str]] = []

    def close(strings: set[str]) -> set[str]:
        if all(len(s) >= 3 for s in strings):
            found.append(strings)
        return {""}

    def exact(items) -> set[str] | None:
        """All strings that ``items`` can match, or None if they are many."""
        strings = {""}
        for op, arg in items:
            name = str(op)
            if name == "LITERAL":
                options = {chr(arg).lower()}
            elif name == "SUBPATTERN":
                options = exact(arg[3])
            elif name == "BRANCH":
                parts = [exact(x) for x in arg[1]]
                options = None if None in parts else set().union(*parts)
            elif name == "MAX_REPEAT" and arg[1] == 1:
                options = exact(arg[2])
                options = options and options | {""}
            else:
                options = None
            if options is None or len(strings) * len(options) > MAX_STRINGS:
                return None
            strings = {a + b for a in strings for b in options}
        return strings

    strings = {""}
    for item in re._parser.parse(pattern):
        options = exact([item])
        if options is None or len(strings) * len(options) > MAX_STRINGS:
            strings = close(strings)
        else:
            strings = {a + b for a in strings for b in options}
    close(strings)
    return found


def trigrams(string: str) -> list[str]:
    return [string[i : i + 3] for i in range(len(string) - 2)]


def trigram_query(pattern: str, listed: Column) -> Column | None:
    """Boolean query over ``listed``, the trigrams of a document; None if the pattern has no mandatory trigram."""
    clauses = [
        reduce(or_, [reduce(and_, [F.array_contains(listed, t) for t in trigrams(s)]) for s in sorted(strings)])
        for strings in mandatory_strings(pattern)
    ]
    return reduce(and_, clauses) if clauses else None


def build_index(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Postings ``trigram, row_key`` for the trigrams that the rules' queries name, case folded."""
    wanted = sorted({t for r in rules for strings in mandatory_strings(r.pattern) for s in strings for t in trigrams(s)})
    folded = docs.select("row_key", ascii_lower(F.col("text")).alias("folded"))
    present = F.filter(F.array(*map(F.lit, wanted)), lambda t: F.contains(F.col("folded"), t))
    return folded.select("row_key", F.explode(present).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``row_key, kinds``: the documents in which the index leaves matches possible, and of which rules.

    A document is in as many postings as there are trigrams in the rules at most.
    """
    listed = index.groupBy("row_key").agg(F.collect_set("trigram").alias("trigrams"))
    kinds = F.array_compact(
        F.array(*[F.when(trigram_query(r.pattern, F.col("trigrams")), F.lit(r.kind)) for r in rules])
    )
    return listed.select("row_key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Leftmost matches that do not overlap, as ``start, rank, kind, end`` in code points, end exclusive.

    The pieces between the matches and the matches themselves add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    pairs = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("width"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("measured"),
    )
    pairs = F.filter(pairs, lambda p: p["width"].isNotNull())
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def step(state: Column, p: Column) -> Column:
        start = state["at"] + p["gap"]
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), (start + p["width"]).alias("end")
        )
        spans = F.when(p["measured"] >= rule.min_length, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((start + p["width"]).alias("at"), spans.alias("spans"))

    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    spans = F.aggregate(pairs, first, step, lambda s: s["spans"])
    return F.when(F.regexp(text, pattern), spans).otherwise(none)


def scan(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """All spans of all rules: ``doc_id`` and ``spans``, an array sorted by start and then by the rules' order.

    One row per row of ``docs``. A null text counts as empty and has no spans; a
    null ``doc_id`` is kept; rows that repeat one document get the same spans.
    Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Equal keys of different rows only cost a needless look, as each row is matched by itself.
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
    indexed = tuple(r for r in rules if mandatory_strings(r.pattern))
    found = cut_lineage(candidates(build_index(texts, indexed), indexed), "secret-candidates")
    # Few documents are candidates. Their keys go to the texts; only a long list makes the texts move.
    few = found.count() <= BROADCAST_CANDIDATES
    checked = texts.join(F.broadcast(found) if few else found, "row_key", "left")
    spans = []
    for rank, rule in enumerate(rules):
        matches = find_spans(F.col("text"), rule, rank)
        if rule in indexed:
            nothing = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
            matches = F.when(F.array_contains("kinds", rule.kind), matches).otherwise(nothing)
        spans.append(matches)
    return checked.select("doc_id", F.sort_array(F.concat(*spans)).alias("spans"))


def listing(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest for the base kinds, and all spans."""
    found = scan(load_table(spark, tables_dir, "documents"))
    kinds = [r.kind for r in BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    found_kinds = F.transform("spans", lambda s: s["kind"])
    others = [F.size(F.array_remove(found_kinds, k)) for k in kinds]
    counts = [(F.size("spans") - left).cast("long").alias(f"n_{k}") for k, left in zip(kinds, others)]
    return found.select(
        "doc_id", *counts, F.sha2(listing(base), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans")
    )
