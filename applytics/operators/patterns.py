"""Find the first matching rule for each text in an arbitrarily large set of regular expressions.

Rules are kept in a DataFrame. Most patterns contain literal letters that every match must include, so texts are
joined to rules on letter n-grams, and a pattern is only evaluated on texts that contain its n-gram. Patterns without
such literals are evaluated on all texts in chunks, using one alternation to test whether any pattern in a chunk matches.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    forall,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
)

from applytics.functions.text import char_ngrams
from applytics.operators import running
from applytics.operators.joins import lookup
from applytics.operators.rows import with_pushdown_barrier, first_per_key
from applytics.session import INLINE_RULES_CONF, get_size_limit, task_count
from applytics.sources.scratch import materialize

MAX_KEY_LENGTH = 8
PATTERNS_PER_CHUNK = 50

# Matches patterns made only of letters, spaces, escaped dots, letter classes, groups, alternations and optional
# parts. A match of such a pattern is never longer than the pattern itself.
_SIMPLE_PATTERN_REGEX = r"\A(?:[A-Za-z |)?]|\((?:\?:|(?!\?))|\\\.|\[[A-Za-z-]++\])*+\z"
# Non-ASCII characters that match an ASCII letter case-insensitively, and the letters they map to.
_CASE_FOLD_TRANSLATION = "İıſ\N{KELVIN SIGN}", "iisk"


class PatternRules:
    """Regex rules (``rule_id``, ``pattern``, ``replacement``) matched case-insensitively against the full text."""

    def __init__(self, rules: DataFrame):
        anchored = concat(lit(r"(?iu)\A(?:"), "pattern", lit(r")\z")).alias("whole")
        self._rules = rules.select("rule_id", "replacement", anchored, "pattern")

    def with_first_match(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``rule``: the ``rule_id`` and ``replacement`` of the matching rule with the lowest id, or null.

        Rule sets no larger than ``spark.applytics.inlineRules`` are inlined into the query plan instead of joined.
        """
        keyed = with_pushdown_barrier(df, _text=text)
        if (inline_rules := self._few) is not None:
            null_rule = lit(None).cast("struct<rule_id long, replacement string>")
            branches = (
                when(col("_text").rlike(row.whole), _rule_as_struct(row))
                for row in inline_rules
            )
            return with_pushdown_barrier(
                keyed, rule=coalesce(*branches, null_rule)
            ).drop("_text")
        keyed = materialize(keyed.withColumn("_row", monotonically_increasing_id()))
        matches = self.candidates(keyed.select("_text").dropna().distinct()).filter(
            _matches_pattern("whole")
        )
        first_matches = matches.groupBy("_text").agg(
            F.min(struct("rule_id", "replacement")).alias("rule")
        )
        return lookup(
            keyed, materialize(first_matches), ["_text"], spread_by="_row"
        ).select(*df.columns, "rule")

    def candidates(self, texts: DataFrame) -> DataFrame:
        """Pair each of the distinct texts in the ``_text`` column with the candidate rules to evaluate on it."""
        texts, index = materialize(texts), self._index
        key_lengths, max_length = index.agg(
            collect_set(F.length("_key")), F.max(F.length("pattern"))
        ).first()
        letters = regexp_replace(
            lower(translate("_text", *_CASE_FOLD_TRANSLATION)), "[^a-z]+", ""
        )
        normalized = with_pushdown_barrier(
            texts.filter(F.length("_text") <= (max_length or 0)), _letters=letters
        )
        keys = explode(
            concat(*(char_ngrams("_letters", length) for length in key_lengths or [1]))
        ).alias("_key")
        pairs = lookup(
            normalized.select("_text", keys),
            index,
            ["_key"],
            spread_by="_text",
            how="inner",
        )
        pairs = pairs.select("_text", *self._rules.columns)
        if not (n_chunks := self._chunks.count()):
            return pairs

        # A sort-merge join orders each task's rows by chunk, so the task compiles each alternation only once.
        n_shards = task_count(texts.sparkSession)
        shard = pmod(F.hash("_text"), n_shards)
        chunk_id = explode(sequence(lit(0), lit(n_chunks - 1)))
        chunks = self._chunks.withColumn(
            "_shard", explode(sequence(lit(0), lit(n_shards - 1)))
        )
        probes = texts.select("_text", shard.alias("_shard"), chunk_id.alias("_chunk"))
        chunk_matches = probes.join(chunks.hint("merge"), ["_chunk", "_shard"]).filter(
            _matches_pattern("any_of")
        )
        return pairs.union(chunk_matches.select("_text", inline("rules")))

    @cached_property
    def _few(self) -> list[Row] | None:
        limit = get_size_limit(self._rules.sparkSession, INLINE_RULES_CONF)
        rule_rows = self._rules.orderBy("rule_id").take(limit + 1)
        return rule_rows if len(rule_rows) <= limit else None

    @cached_property
    def _analysed(self) -> DataFrame:
        """Rules with their signatures in ``outlines``, which is null if any alternative has no indexable letters."""
        signatures = when(
            col("pattern").rlike(_SIMPLE_PATTERN_REGEX),
            _pattern_signatures(col("pattern")),
        )
        has_letters = forall("outlines", lambda signature: signature.rlike("[a-z]"))
        with_signatures = with_pushdown_barrier(self._rules, outlines=signatures)
        return materialize(
            with_signatures.withColumn("outlines", when(has_letters, col("outlines")))
        )

    @cached_property
    def _index(self) -> DataFrame:
        """Inverted index with one ``_key`` per rule alternative: the rarest of its longest letter n-grams."""
        key_length = least(
            array_max(transform(split("outline", "#"), F.length)), lit(MAX_KEY_LENGTH)
        )
        ngrams = regexp_extract_all(
            "outline", concat(lit("(?=([a-z]{"), key_length, lit("}))")), 1
        )
        alternatives = self._analysed.select(
            *self._rules.columns, explode("outlines").alias("outline")
        )
        candidate_keys = materialize(
            alternatives.withColumn("_key", explode(array_distinct(ngrams)))
        )
        key_counts = materialize(candidate_keys.groupBy("_key").count())
        with_counts = lookup(
            candidate_keys,
            key_counts,
            ["_key"],
            spread_by="rule_id",
            counted_in="count",
        )
        rarest_keys = first_per_key(
            with_counts, ["rule_id", "outline"], ["count", "_key"]
        )
        return materialize(rarest_keys.select("_key", *self._rules.columns).distinct())

    @cached_property
    def _chunks(self) -> DataFrame:
        unindexed = self._analysed.filter("outlines IS NULL").drop("outlines")
        numbered = running.with_running_aggregates(
            unindexed, [], ["rule_id"], place=running.total(lit(1))
        )
        return materialize(
            numbered.groupBy(
                expr(f"int(place div {PATTERNS_PER_CHUNK})").alias("_chunk")
            )
            .agg(collect_list(struct(*unindexed.columns)).alias("rules"))
            .withColumn(
                "any_of",
                concat(lit(r"\A(?:"), array_join("rules.whole", "|"), lit(")")),
            )
        )


def _pattern_signatures(pattern: Column) -> Column:
    """Return a signature per alternative of a simple pattern: its letters lowercased, with ``#`` for variable parts.

    Dots and spaces are stripped, as they are from the texts, so ``u\\.?o\\.?k`` yields the single literal ``uok``.
    """

    def collapse_inner_groups(signature: Column, _: Column) -> Column:
        unwrapped = regexp_replace(
            signature, r"\(([^()|]*+)\)(?!\?)|\A\(([^()]*+)\)\z", "$1$2"
        )
        return regexp_replace(unwrapped, r"\([^()]*+\)", "#")

    stripped = regexp_replace(lower(pattern), r"(?<=\()\?:|(?:\\\.| )\?*+", "")
    iterations = sequence(lit(0), regexp_count(pattern, lit(r"\(")))
    flattened = aggregate(
        iterations, regexp_replace(stripped, r"\[[^\]]*+\]", "#"), collapse_inner_groups
    )
    return array_distinct(split(regexp_replace(flattened, r".\?++", "#"), r"\|"))


def _matches_pattern(pattern_column: str) -> Column:
    """Test ``_text`` against a pattern column. Unlike ``rlike``, this reuses the compiled regex until it changes."""
    return regexp_instr("_text", pattern_column) > 0


def _rule_as_struct(rule: Row) -> Column:
    return struct(
        lit(rule.rule_id).cast("long").alias("rule_id"),
        lit(rule.replacement).alias("replacement"),
    )
