"""Find personal data by strict rules, and then more of it by bootstrapping (Brin, 1998; Agichtein and Gravano, 2000).

What the rules find are the seeds. The words around an identifier, and the alphabet of an opaque one, are its
patterns. A pattern is as trustworthy as the distinct identifiers that it surrounds, and an identifier as its best
pattern. Scoring that graph back and forth finds what no rule describes: the local phone numbers that follow "call
me on" like the international ones, and then the other phrases that these follow. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    forall,
    format_string,
    inline,
    lead,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from sightmill.llm.joins import (
    annotate_documents,
    join_lookup,
    salted_join,
    text_digest,
)
from sightmill.llm.workspace import Store, checkpoint_and_free_shuffles, workspace

MIN_CONFIDENCE = 0.7
MAX_ITERATIONS = 5

# An identifier of another kind counts fully against a pattern, and one of no known kind only by this much. The doubt
# counts against every pattern, so that a few identifiers that share a word by chance cannot make it trustworthy.
UNLABELLED_WEIGHT = 0.2
CONFIDENCE_SMOOTHING = 3.0

_CONTEXT_CHARS = 48
_SPANS_SCHEMA = "array<struct<start bigint, end bigint, kind string, confidence double, by_rule boolean, pattern string>>"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    return length(_extract_digits(value)).between(13, 19) & (
        aggregate(terms, lit(0), lambda a, b: a + b) % 10 == 0
    )


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.cast("double") <= 255)


class RegexRule(NamedTuple):
    """The leftmost matches of a regular expression that pass a check.

    Every match holds one of the ``signs`` or, if there are none, a digit. Other texts are not searched.
    """

    expression: str
    check: Callable[[Column], Column] = lambda value: lit(True)
    signs: tuple[str, ...] = ()


# The value of a setting that is named like a password, and the published form of an AWS access key id.
_ASSIGNED_SECRET = r"(?<==)(?i:(?<=password=|passwd=|pwd=|secret=))[A-Za-z0-9_]{6,}+"
_ACCESS_KEY = r"A(?<![A-Za-z0-9]A)[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])"

# Possessive loops, and starts only where a run starts, keep each search linear and off the stack in any text.
RULES = {
    "email": RegexRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        signs=("@",),
    ),
    "ip": RegexRule(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    "card": RegexRule(r"[0-9](?:[ -]?+[0-9])++", _is_card_number),
    "phone": RegexRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        ("+",),
    ),
    "credential": RegexRule(
        f"{_ASSIGNED_SECRET}|{_ACCESS_KEY}", signs=("=", "AKIA", "ASIA")
    ),
}

# What could be an identifier: groups of hexadecimal digits, groups of digits, or a word with a digit or an at sign.
_CANDIDATE = (
    r"(?<![\w.@+-])(?:"
    r"\p{XDigit}{1,4}+(?::{1,2}+\p{XDigit}{1,4}+){3,7}+"
    r"|\(?[0-9]++(?:[ ().-]{1,2}+[0-9]++(?![A-Za-z@]))++"
    r"|(?=[A-Za-z_.+-]*+[0-9@])\w++(?:[.@+-]\w++)*+)"
)
_MIN_CANDIDATE_CHARS = 6


def _find_matches(kind: str | None, expression: str, is_possible: Column) -> Column:
    """Each match, and a last row without one, with the length and the two ends of the gap before it."""

    def describe(gap: Column, value: Column) -> Column:
        ends = F.left(gap, lit(_CONTEXT_CHARS)).alias("head"), F.right(
            gap, lit(_CONTEXT_CHARS)
        ).alias("before")
        return struct(length(gap).alias("gap"), *ends, value.alias("value"))

    found = zip_with(
        split("text", expression),
        regexp_extract_all("text", lit(expression), 0),
        describe,
    )
    return struct(
        lit(kind).cast("string").alias("kind"),
        when(is_possible, found).alias("matches"),
    )


def _context_patterns(value: Column, before: Column, after: Column) -> Column:
    """Up to two words of the line on either side, with their punctuation, and the alphabet of an opaque value."""
    before, after = (
        regexp_replace(lower(side), "[0-9]+", "0") for side in (before, after)
    )
    left, far_left = (
        regexp_substr(before, lit(rf"(?:\p{{L}}++[^\p{{L}}\n]*+){{{words}}}\z"))
        for words in (1, 2)
    )
    right, far_right = (
        regexp_substr(after, lit(rf"\A(?:[^\p{{L}}\n]*+\p{{L}}++){{{words}}}"))
        for words in (1, 2)
    )
    is_opaque = value.rlike(
        r"\A(?=[0-9]*+[A-Za-z])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{16,}+\z"
    )
    alphabet = (
        when(~value.rlike("[^0-9a-f]"), "hexadecimal")
        .when(value == upper(value), "upper case")
        .when(value == lower(value), "lower case")
        .otherwise("mixed case")
    )
    slot = lit("<>")
    return array_compact(
        array(
            concat(left, slot),
            concat(far_left, slot),
            concat(left, slot, right),
            concat(slot, far_right),
            when(is_opaque, format_string("<%s>", alphabet)),
        )
    )


def _extract_mentions(docs: DataFrame, rules: Mapping[str, RegexRule]) -> DataFrame:
    """Per distinct text, the rules' finds with their ``kind``, and the candidates clear of those with a null one."""
    text = col("text")
    has_digit = col("has_digit")
    searches = [_find_matches(None, _CANDIDATE, has_digit | text.contains("@"))]
    passes = when(col("kind").isNull(), length("value") >= _MIN_CANDIDATE_CHARS)
    for kind, rule in rules.items():
        is_possible = (
            reduce(or_, map(text.contains, rule.signs)) if rule.signs else has_digit
        )
        searches.append(_find_matches(kind, rule.expression, is_possible))
        passes = passes.when(col("kind") == kind, rule.check(col("value")))

    # Copies are dropped before the shuffle, so a window never holds more than the matches of one text.
    in_text = Window.partitionBy("key")
    in_search = Window.partitionBy("key", "kind").orderBy("place")
    by_rule = col("kind").isNotNull()
    previous_end = F.max(when(by_rule, col("end"))).over(in_text.orderBy("start"))
    next_start = F.min(when(by_rule, col("start"))).over(in_text.orderBy(desc("start")))
    return (
        docs.select(
            text_digest().alias("key"), text, text.rlike("[0-9]").alias("has_digit")
        )
        .select(
            "key",
            inline(
                F.filter(
                    array(*searches), lambda search: array_size(search["matches"]) > 1
                )
            ),
        )
        .select("key", "kind", posexplode("matches").alias("place", "match"))
        .select("key", "kind", "place", "match.*")
        .distinct()
        .repartition("key")
        .withColumn("end", F.sum(col("gap") + length("value")).over(in_search))
        .withColumns(
            {
                "start": col("end") - length("value"),
                "after": lead("head").over(in_search),
            }
        )
        .where(col("value").isNotNull() & passes)
        .withColumn(
            "overlaps", (previous_end > col("start")) | (next_start < col("end"))
        )
        .where(by_rule | ~col("overlaps").eqNullSafe(True))
        .withColumn(
            "patterns", _context_patterns(col("value"), col("before"), col("after"))
        )
        .select("key", "kind", "start", "end", "value", "patterns")
    )


def _bootstrap_labels(
    mentions: DataFrame,
    seeds: DataFrame,
    min_confidence: float,
    iterations: int,
    store: Store,
) -> DataFrame:
    """Each seed or discovered ``value`` with its best ``label``: a confidence, a kind and the pattern behind them."""

    def best_labels(labelled: DataFrame) -> DataFrame:
        return store(
            labelled.groupBy("value").agg(
                F.max(struct("confidence", "kind", "pattern")).alias("label")
            )
        )

    edges = store(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    # A pattern with fewer identifiers could not overcome the doubt even if all were seeds.
    degrees = store(
        edges.groupBy("pattern")
        .agg(count("*").alias("degree"))
        .where(col("degree") / (col("degree") + CONFIDENCE_SMOOTHING) >= min_confidence)
    )
    edges = store(salted_join(edges, degrees, "pattern", degrees, "value"))
    seeds = seeds.select(
        "value",
        "kind",
        lit(1.0).alias("confidence"),
        lit(None).cast("string").alias("pattern"),
    )

    trusted = best_labels(seeds)
    known = trusted.count()
    for _ in range(iterations):
        against = (
            col("labelled")
            + UNLABELLED_WEIGHT * (col("degree") - col("labelled"))
            + CONFIDENCE_SMOOTHING
        )
        patterns = store(
            join_lookup(edges, trusted, "value", "pattern")
            .groupBy("pattern", "degree", "label.kind")
            .agg(
                F.sum("label.confidence").alias("support"), count("*").alias("labelled")
            )
            .groupBy("pattern", "degree")
            .agg(
                F.max(struct("support", "kind")).alias("best"),
                F.sum("labelled").alias("labelled"),
            )
            .select(
                "pattern",
                "best.kind",
                F.round(col("best.support") / against, 6).alias("confidence"),
            )
            .where(col("confidence") >= min_confidence)
        )
        trusted = best_labels(
            seeds.unionByName(
                join_lookup(edges.drop("degree"), patterns, "pattern", "value")
            )
        )
        before, known = known, trusted.count()
        if known == before:
            break
    return trusted


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    rules: Mapping[str, RegexRule] = RULES,
    min_confidence: float = MIN_CONFIDENCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Every row with the spans of ``personal_data`` in its whole text, by start.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` and a ``confidence``. It is either
    ``by_rule``, or names the ``pattern`` that discovered its value, or is another mention of a seed. The spans of
    different rules may overlap; no other span overlaps them. ``seeds`` adds known identifiers of any kind, as rows of
    ``kind`` and ``value``. The search ends when it finds nothing new, or ``max_iterations`` patterns away from the
    seeds, which limits drift.

    Patterns count distinct identifiers, so copies and repeated rows get equal spans and add no evidence. Of equally
    good kinds the last by name wins. A null or empty text has no spans, ids may be null, and no rows give no rows.
    """
    with workspace(docs.sparkSession) as store:
        mentions = store(_extract_mentions(docs, rules))
        certain = mentions.where(col("kind").isNotNull())
        known = certain.select("kind", "value")
        known = (
            known
            if seeds is None
            else known.union(seeds.select("kind", "value").dropna())
        )
        trusted = _bootstrap_labels(
            mentions, known, min_confidence, max_iterations, store
        )

        candidates = mentions.where(col("kind").isNull()).select(
            "key", "start", "end", "value"
        )
        spans = certain.select(
            "key", "start", "end", "kind", lit(1.0), lit(True), lit(None)
        ).union(
            join_lookup(candidates, trusted, "value", "key").select(
                "key",
                "start",
                "end",
                "label.kind",
                "label.confidence",
                lit(False),
                "label.pattern",
            )
        )
        fields = "start", "end", "kind", "confidence", "by_rule", "pattern"
        in_order = sort_array(collect_list(struct(*fields)))
        findings = checkpoint_and_free_shuffles(
            spans.toDF("key", *fields).groupBy("key").agg(in_order.alias("spans"))
        )
    none = array().cast(_SPANS_SCHEMA)
    return annotate_documents(
        docs,
        text_digest(),
        findings,
        lambda found: {"personal_data": coalesce(found["spans"], none)},
    )
