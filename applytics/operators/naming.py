"""Standardize program and university names using manual rules, title casing and the canonical name lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    min_by,
    split,
    substring_index,
    transform,
    when,
)

from applytics.functions.text import lower_of, squeeze, title_unicode, trim
from applytics.operators.fuzzy import match_best_name
from applytics.operators.joins import lookup
from applytics.operators.patterns import PatternRules
from applytics.operators.rows import with_pushdown_barrier
from applytics.schemas import NAME_KINDS, STANDARD_COLUMNS, UNKNOWN_UNIVERSITY
from applytics.sources.scratch import is_broadcastable, materialize
from applytics.sources.tables import read_table

# Minimum similarity for a spelling to match a canonical name.
CUTOFFS = {"program": 0.84, "university": 0.86}
COMMON_SPELLINGS = 50_000


def parse_canonical_names(lines: DataFrame) -> DataFrame:
    """Return the distinct ``kind`` and ``name`` pairs in the lists with their ``n_lines``, skipping blank lines."""
    names = lines.filter(col("kind").isin(*NAME_KINDS)).select(
        "kind", trim("line").alias("name")
    )
    return (
        names.filter(col("name") != "")
        .groupBy("kind", "name")
        .agg(count("*").alias("n_lines"))
    )


def read_canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``kind`` and ``name`` of every canonical name."""
    return parse_canonical_names(read_table(spark, data_dir, "canon_lines")).drop(
        "n_lines"
    )


def count_spellings(posts: DataFrame, kinds: Sequence[str] = NAME_KINDS) -> DataFrame:
    """Count posts (``n_posts``) per ``kind`` and trimmed ``spelling``. Nulls are treated as empty strings."""
    unpivoted = posts.unpivot([], list(kinds), "kind", "typed")
    return unpivoted.groupBy("kind", _spelling("typed").alias("spelling")).agg(
        count("*").alias("n_posts")
    )


class NameRules:
    """Manually maintained name rules. If several rules match, the lowest ``rule_id`` takes precedence.

    Scales to any number of rules: literal fixes are applied with an equi-join, and patterns with ``PatternRules``.
    """

    def __init__(self, rules: DataFrame):
        self._rules = rules
        self.abbreviations = PatternRules(rules.filter("kind = 'abbreviation'"))
        self.expansions = PatternRules(rules.filter("kind = 'expansion'"))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> NameRules:
        return cls(read_table(spark, data_dir, "name_rules"))

    def fixes(self) -> DataFrame:
        """Return the ``fix`` and its ``fix_id`` for each name ``kind`` and literal ``pattern``."""
        fix_rules = self._rules.filter(
            col("kind").isin(*(f"{kind}_fix" for kind in NAME_KINDS))
        )
        return fix_rules.groupBy(
            substring_index("kind", "_", 1).alias("kind"), "pattern"
        ).agg(
            min_by("replacement", "rule_id").alias("fix"),
            F.min("rule_id").alias("fix_id"),
        )

    def corrected(
        self, rows: DataFrame, kinds: Sequence[str] = NAME_KINDS
    ) -> DataFrame:
        """Add the ``corrected`` text for each ``kind`` and ``spelling``: expand abbreviations, then apply fixes.

        ``abbreviation_id`` and ``fix_id`` identify the applied rules. ``kinds`` lists the kinds ``rows`` may contain.
        """
        expanded = rows.withColumns(
            {"abbreviation_id": lit(None).cast("long"), "pattern": col("spelling")}
        )
        if "university" in kinds:
            matched = self.abbreviations.with_first_match(
                rows, expr("if(kind = 'university', spelling, NULL)")
            )
            expanded_text = coalesce("rule.replacement", "spelling")
            expanded = matched.withColumns(
                {"abbreviation_id": col("rule.rule_id"), "pattern": expanded_text}
            )
        fixed = expanded.join(self.fixes(), ["kind", "pattern"], "left")
        return fixed.select(
            *rows.columns,
            coalesce("fix", "pattern").alias("corrected"),
            "abbreviation_id",
            "fix_id",
        )

    def with_split(
        self, rows: DataFrame, program_text: Column | str = "program_text"
    ) -> DataFrame:
        """Add ``program`` and ``university`` columns parsed from text such as ``"physics, uok"``."""
        parts = split(btrim(squeeze(program_text), lit(",")), ",| at | @ ")
        with_parts = with_pushdown_barrier(
            rows, _pieces=array_remove(transform(parts, trim), "")
        )
        program, university = (coalesce(get("_pieces", i), lit("")) for i in range(2))
        title_cased = with_pushdown_barrier(
            self.expansions.with_first_match(with_parts, university),
            _program=title_unicode(program),
            _university=lower_of(
                title_unicode(coalesce("rule.replacement", university))
            ),
        )
        university_name = when(col("_university") == "", UNKNOWN_UNIVERSITY).otherwise(
            col("_university")
        )
        return title_cased.select(
            *rows.columns,
            col("_program").alias("program"),
            university_name.alias("university"),
        )


class Standardizer:
    """Map spellings to standard names, resolving each distinct spelling once.

    Title casing corrupts some canonical names, such as all-caps ones. With ``trust_canonical``,
    a spelling that exactly matches a canonical name bypasses the rules.
    """

    def __init__(
        self,
        names: DataFrame,
        rules: NameRules,
        cutoffs: Mapping[str, float] = CUTOFFS,
        trust_canonical: bool = False,
    ):
        self.names = names.select("kind", "name")
        self.rules = rules
        self.cutoffs = cutoffs
        self.trust_canonical = trust_canonical

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, **options) -> Standardizer:
        return cls(
            read_canonical_names(spark, data_dir),
            NameRules.read(spark, data_dir),
            **options,
        )

    def resolve(
        self, distinct_spellings: DataFrame, kinds: Sequence[str] = NAME_KINDS
    ) -> DataFrame:
        """Add the ``standard`` name and match ``method`` for each ``kind`` and trimmed ``spelling``.

        ``method`` is ``exact``, ``fuzzy`` or ``none``. ``tidy`` is the spelling normalized by the rules and
        title casing, and ``similarity`` is the score of a fuzzy match.
        """
        normalized = materialize(
            self._flag_canonical(
                self._tidied(distinct_spellings, kinds), "tidy", "is_exact"
            )
        )
        unmatched = normalized.filter(~col("is_exact")).withColumn("text", col("tidy"))
        matches = match_best_name(
            unmatched, self.names, {kind: self.cutoffs[kind] for kind in kinds}
        )
        matches = matches.unionByName(
            normalized.filter("is_exact"), allowMissingColumns=True
        )
        is_empty_university = (col("kind") == "university") & (col("tidy") == "")
        method = (
            when(col("is_exact"), "exact")
            .when(col("name").isNotNull(), "fuzzy")
            .otherwise("none")
        )
        return matches.select(
            *distinct_spellings.columns,
            when(is_empty_university, UNKNOWN_UNIVERSITY)
            .otherwise(coalesce("name", "tidy"))
            .alias("standard"),
            method.alias("method"),
            "tidy",
            "similarity",
        )

    def standardize(
        self, rows: DataFrame, spread_by: str, kinds: Sequence[str] = NAME_KINDS
    ) -> DataFrame:
        """Add ``std_<kind>`` and ``<kind>_method`` for the ``program`` and ``university`` columns.

        ``spread_by`` is a high-cardinality column used to salt the join for very common spellings.
        """
        resolved = materialize(
            self.resolve(count_spellings(rows, kinds), kinds).drop("tidy", "similarity")
        )
        return join_spelling_lookup(
            rows,
            resolved,
            {"standard": "std_{}", "method": "{}_method"},
            spread_by,
            kinds,
        )

    def with_generated_names(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Set the two ``llm_generated`` columns to the standardized ``program`` and ``university``."""
        result = self.standardize(rows, spread_by)
        result = result.withColumns(
            {column: col(f"std_{kind}") for kind, column in STANDARD_COLUMNS.items()}
        )
        return result.drop(
            *(
                column
                for kind in NAME_KINDS
                for column in (f"std_{kind}", f"{kind}_method")
            )
        )

    def _tidied(self, rows: DataFrame, kinds: Sequence[str]) -> DataFrame:
        normalized = (
            self.rules.corrected(rows, kinds)
            .withColumn("tidy", title_unicode("corrected"))
            .withColumn(
                "tidy",
                when(col("kind") == "university", lower_of("tidy")).otherwise(
                    col("tidy")
                ),
            )
        )
        if self.trust_canonical:
            normalized = self._flag_canonical(normalized, "spelling", "is_listed")
            normalized = normalized.withColumn(
                "tidy", expr("if(is_listed, spelling, tidy)")
            )
        return normalized.select(*rows.columns, "tidy")

    def _flag_canonical(
        self, rows: DataFrame, column: str, flag_column: str
    ) -> DataFrame:
        canonical = self.names.selectExpr(
            "kind", f"name AS {column}", f"true AS {flag_column}"
        )
        return rows.join(canonical, ["kind", column], "left").fillna(
            False, [flag_column]
        )


def join_spelling_lookup(
    rows: DataFrame,
    table: DataFrame,
    columns: Mapping[str, str],
    spread_by: str,
    kinds: Sequence[str] = NAME_KINDS,
) -> DataFrame:
    """Enrich ``rows`` with columns from a spelling lookup table, once per name kind.

    ``table`` must be materialized and cover every spelling in ``rows`` (see :func:`count_spellings`).
    ``columns`` maps non-null columns of ``table`` to output names, with ``{}`` as a placeholder for the kind.
    """

    def enrich(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        for kind in kinds:
            keyed = df.withColumns({"_kind": lit(kind), "_spelling": _spelling(kind)})
            joined = lookup(
                keyed,
                lookup_df,
                ["_kind", "_spelling"],
                spread_by=spread_by,
                counted_in="_n_posts",
            )
            new_columns = (
                col(f"_{column}").alias(template.format(kind))
                for column, template in columns.items()
            )
            df = joined.select(*df.columns, *new_columns)
        return df

    table = table.selectExpr(
        *(
            f"{column} AS _{column}"
            for column in ("kind", "spelling", "n_posts", *columns)
        )
    )
    most_frequent = table.orderBy(desc("_n_posts")).limit(COMMON_SPELLINGS)
    if is_broadcastable(table) or not is_broadcastable(
        common_spellings := materialize(most_frequent)
    ):
        return enrich(rows, table)
    # Most rows use common spellings, which are small enough to broadcast. Only the remaining rows are shuffled.
    first_pass = enrich(rows, common_spellings)
    is_rare = expr(
        " OR ".join(
            f"{column} IS NULL" for column in first_pass.columns[len(rows.columns) :]
        )
    )
    return first_pass.filter(~is_rare).unionByName(
        enrich(first_pass.filter(is_rare).select(*rows.columns), table)
    )


def _spelling(column: str) -> Column:
    return trim(coalesce(column, lit("")))
