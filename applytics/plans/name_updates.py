"""Extend the canonical lists and fix rules using manual labels and model output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from applytics.functions.measures import is_valid_name
from applytics.functions.text import trim
from applytics.operators.naming import (
    NameRules,
    Standardizer,
    join_spelling_lookup,
    count_spellings,
)
from applytics.plans.name_audits import fixes_to_rules, mine_fixes
from applytics.schemas import NAME_KINDS, STANDARD_COLUMNS
from applytics.sources.scratch import materialize
from applytics.sources.store import Replace, Store
from applytics.sources.tables import read_table


def get_labelled_names(labels: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``name`` of every manual label that is a valid name and is not held out."""
    training_labels = labels.filter(~col("held_out")).select(
        *(trim(f"true_{kind}").alias(kind) for kind in NAME_KINDS)
    )
    return training_labels.unpivot([], list(NAME_KINDS), "kind", "name").filter(
        is_valid_name("name")
    )


def compare_standardizers(
    posts: DataFrame, old: Standardizer, new: Standardizer
) -> DataFrame:
    """Return a struct of ``old_name``, ``old_method``, ``new_name`` and ``new_method`` per ``p_id`` and name kind.

    Each standardizer resolves each distinct spelling once, and the results are joined back to the posts once.
    """

    def with_resolved_names(
        spellings: DataFrame, standardizer: Standardizer, prefix: str
    ) -> DataFrame:
        resolved = standardizer.resolve(spellings)
        return resolved.selectExpr(
            *spellings.columns,
            f"standard AS {prefix}_name",
            f"method AS {prefix}_method",
        )

    spelling_lookup = with_resolved_names(
        with_resolved_names(count_spellings(posts), old, "old"), new, "new"
    )
    spelling_lookup = spelling_lookup.select(
        "kind",
        "spelling",
        "n_posts",
        struct(*spelling_lookup.columns[3:]).alias("names"),
    )
    comparison = join_spelling_lookup(
        posts.select("p_id", *NAME_KINDS),
        materialize(spelling_lookup),
        {"names": "{}_names"},
        "p_id",
    )
    return comparison.selectExpr(
        "p_id", *(f"{kind}_names AS {kind}" for kind in NAME_KINDS)
    )


def roll_out_name_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add manual labels to the lists and mined fixes to the rules, and return every standardized name that changes.

    The existing lists and rules are not modified. The new ones are written as ``program_list`` and ``university_list``
    (text) and ``extended_name_rules``, together with every post's ``updated_names``.
    """
    posts = read_table(spark, data_dir, "applicants")
    rules = read_table(spark, data_dir, "name_rules")
    old_standardizer = Standardizer.read(spark, data_dir)
    extended_names = materialize(
        old_standardizer.names.union(
            get_labelled_names(read_table(spark, data_dir, "name_labels"))
        ).distinct()
    )
    extended_rules = materialize(
        rules.union(
            fixes_to_rules(
                mine_fixes(posts, old_standardizer.names, rules), after=rules
            )
        )
    )
    comparison = compare_standardizers(
        posts, old_standardizer, Standardizer(extended_names, NameRules(extended_rules))
    )

    new_name_columns = (
        col(kind).new_name.alias(column) for kind, column in STANDARD_COLUMNS.items()
    )
    Store(spark, out_dir).commit(
        *(
            Replace(
                f"{kind}_list",
                extended_names.filter(col("kind") == kind).select("name"),
                "text",
            )
            for kind in NAME_KINDS
        ),
        Replace("extended_name_rules", extended_rules),
        Replace("updated_names", comparison.select("p_id", *new_name_columns)),
    )
    unpivoted = comparison.unpivot("p_id", list(NAME_KINDS), "kind", "names").select(
        "p_id", "kind", "names.*"
    )
    return unpivoted.filter("old_name != new_name")
