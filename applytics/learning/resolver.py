"""Entity resolution for program and university names, trained on hand-labelled examples without a language model.

The trained resolver is a table of *aliases*: normalized variants of each name, taken from the
labelled texts and from the name's common short forms. A new text is split into every plausible
(program, university) parse, and the parse whose parts best match the aliases is selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    inline,
    least,
    levenshtein,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    zeroifnull,
)

from applytics.operators.fuzzy import match_best_names_with_ties
from applytics.operators.joins import lookup
from applytics.operators.naming import NameRules, read_canonical_names
from applytics.operators.rows import with_pushdown_barrier, first_per_key, last_per_key
from applytics.schemas import NAME_KINDS, UNKNOWN_UNIVERSITY
from applytics.sources.scratch import materialize
from applytics.sources.store import Replace, Store
from applytics.sources.tables import read_table

ALIAS_SIMILARITY_THRESHOLD = 0.78
DEFAULT_NAMES = {"program": "", "university": UNKNOWN_UNIVERSITY}

# Stop words omitted from acronyms, and generic institution words that do not identify a specific school.
_STOP_WORDS = "of|and|for|de"
_SCHOOL_WORDS = "university|université|universität|college|state|institute|technology|polytechnic|school"

# Vote weight of each derived alias type, where one labelled text counts as one vote.
_FULL_VOTES = 5.0
_FIX_VOTES = 3.0
_CORE_VOTES = 1.25
_INITIALS_VOTES = 0.5


def learn_aliases(
    labels_df: DataFrame, names_df: DataFrame, rules: NameRules
) -> DataFrame:
    """Map each ``kind`` and ``alias`` to the ``standard`` name with the most ``votes``, breaking ties by frequency."""
    aligned_df = _align_with_labels(
        labels_df.groupBy("program_text", "true_program", "true_university").count()
    )
    stack_args = ", ".join(f"'{kind}', {kind}, true_{kind}" for kind in NAME_KINDS)
    observed_df = aligned_df.selectExpr(
        f"stack(2, {stack_args}) AS (kind, alias, standard)", "double(count) AS votes"
    )
    observed_df = materialize(observed_df.filter(col("standard").isNotNull()))

    canonical_df = names_df.selectExpr("kind", "name AS standard", "0D AS votes")
    mentions_df = observed_df.drop("alias").union(canonical_df)
    label_counts_df = materialize(
        mentions_df.groupBy("kind", "standard").agg(F.sum("votes").alias("n_labels"))
    )
    fixes_df = rules.fixes().select(
        "kind", _normalize_text(col("pattern")), "fix", lit(_FIX_VOTES)
    )
    votes_df = (
        observed_df.union(fixes_df)
        .unionByName(_derive_aliases(label_counts_df))
        .filter("alias != ''")
    )
    vote_totals_df = votes_df.groupBy("kind", "alias", "standard").agg(
        F.sum("votes").alias("votes")
    )
    candidates_df = lookup(
        vote_totals_df,
        label_counts_df,
        ["kind", "standard"],
        spread_by="alias",
        how="inner",
    )
    return last_per_key(
        candidates_df, ["kind", "alias"], ["votes", "n_labels", "standard"]
    ).drop("n_labels")


def resolve_texts(
    texts_df: DataFrame, aliases_df: DataFrame, rules: NameRules
) -> DataFrame:
    """Resolve each distinct ``program_text`` to a ``program`` and a ``university``."""
    parses_df = _explode_candidate_parses(texts_df.select("program_text").distinct())
    with_rule_df = rules.abbreviations.with_first_match(parses_df, col("university"))
    expanded_university = _normalize_text(coalesce("rule.replacement", "university"))
    parses_df = materialize(
        with_rule_df.withColumn("university", expanded_university).drop("rule")
    )
    parts_df = (
        parses_df.unpivot([], list(NAME_KINDS), "kind", "text")
        .filter("text != ''")
        .distinct()
    )
    matches_df = materialize(_match_aliases(parts_df, aliases_df))
    for kind in NAME_KINDS:
        kind_matches_df = matches_df.filter(col("kind") == kind)
        kind_matches_df = kind_matches_df.selectExpr(
            f"text AS {kind}", f"standard AS {kind}_name", f"fit AS {kind}_fit"
        )
        parses_df = lookup(parses_df, kind_matches_df, [kind], spread_by="program_text")
    match_score = sum(zeroifnull(f"{kind}_fit") for kind in NAME_KINDS)
    # Repartition first: the materialized parses compress so well that one scan task would have too many rows to sort.
    best_df = first_per_key(
        parses_df.repartition("program_text"),
        ["program_text"],
        [-match_score, "reading_no"],
    )
    return best_df.selectExpr(
        "program_text", *(f"{kind}_name AS {kind}" for kind in NAME_KINDS)
    ).fillna(DEFAULT_NAMES)


def learned_name_resolver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the resolver on the labelled texts, save it as ``name_aliases``, and resolve the held-out texts."""
    labels_df = read_table(spark, data_dir, "name_labels")
    store = Store(spark, out_dir)
    names_df = read_canonical_names(spark, data_dir)
    rules = NameRules.read(spark, data_dir)
    store.commit(
        Replace(
            "name_aliases",
            learn_aliases(labels_df.filter("NOT held_out"), names_df, rules),
        )
    )
    held_out_df = labels_df.filter("held_out").select("label_id", "program_text")
    predictions_df = materialize(
        resolve_texts(held_out_df, store.read("name_aliases"), rules)
    )
    return lookup(
        held_out_df, predictions_df, ["program_text"], spread_by="label_id"
    ).drop("program_text")


def _match_aliases(parts_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Return the ``standard`` name and ``fit`` score for each ``text`` with an exact or fuzzy alias match."""
    joined_df = materialize(
        parts_df.join(
            aliases_df.withColumnRenamed("alias", "text"), ["kind", "text"], "left"
        )
    )
    alias_names_df = aliases_df.withColumnRenamed("alias", "name")
    unmatched_df = joined_df.filter("standard IS NULL").select("kind", "text")
    fuzzy_df = match_best_names_with_ties(
        unmatched_df,
        alias_names_df,
        dict.fromkeys(NAME_KINDS, ALIAS_SIMILARITY_THRESHOLD),
    ).dropna(subset="name")
    candidates_df = lookup(
        fuzzy_df, alias_names_df, ["kind", "name"], spread_by="text", how="inner"
    )
    best_fuzzy_df = last_per_key(
        candidates_df, ["kind", "text"], ["similarity", "votes", "standard"]
    )
    exact_df = joined_df.filter("standard IS NOT NULL").selectExpr(
        "kind", "text", "standard", "1D AS fit"
    )
    return exact_df.union(
        best_fuzzy_df.select("kind", "text", "standard", "similarity")
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase the text, strip parentheticals, punctuation, separators and articles, and expand ``univ``."""
    stripped = regexp_replace(lower(text), r"\([^()]*\)|[.'\x{2019}]", "")
    words = trim(regexp_replace(stripped, r"(?:[^\p{L}\p{N}]|\b(?:at|the)\b)++", " "))
    return regexp_replace(words, r"\buniv\b", "university")


def _align_with_labels(examples_df: DataFrame) -> DataFrame:
    """Add ``program`` and ``university`` from the first parse with the smallest edit distance to the labels."""

    def score_parse(parse: Column, index: Column) -> Column:
        edit_distance = sum(
            coalesce(levenshtein(parse[kind], f"simple_{kind}"), lit(0))
            for kind in NAME_KINDS
        )
        return struct(
            edit_distance.alias("misfit"),
            index.alias("reading_no"),
            parse.alias("parts"),
        )

    normalized_labels = {
        f"simple_{kind}": _normalize_text(col(f"true_{kind}")) for kind in NAME_KINDS
    }
    parsed_df = _with_candidate_parses(
        with_pushdown_barrier(examples_df, **normalized_labels)
    )
    best_df = with_pushdown_barrier(
        parsed_df, best=array_min(transform("readings", score_parse))
    )
    return best_df.select(*examples_df.columns, "best.parts.*")


def _explode_candidate_parses(texts_df: DataFrame) -> DataFrame:
    """Return one row per (``program``, ``university``) parse of ``program_text``; the default has ``reading_no`` 0."""
    exploded_df = _with_candidate_parses(texts_df).select(
        *texts_df.columns, posexplode_outer("readings").alias("reading_no", "parts")
    )
    return exploded_df.select(*texts_df.columns, "reading_no", "parts.*")


def _with_candidate_parses(texts_df: DataFrame) -> DataFrame:
    segments = array_remove(
        transform(split("program_text", r"(?i)[,@]|\s(?:at|-)\s"), _normalize_text), ""
    )
    n_segments = size("pieces")

    def join_segments(start: Column | int, length: Column) -> Column:
        return array_join(F.slice("pieces", lit(start), length), " ")

    def parse_program_first(n_program: Column) -> Column:
        return struct(
            join_segments(1, n_program).alias("program"),
            join_segments(n_program + 1, n_segments).alias("university"),
        )

    def parse_program_last(n_program: Column) -> Column:
        n_university = n_segments - n_program
        return struct(
            join_segments(n_university + 1, n_program).alias("program"),
            join_segments(1, n_university).alias("university"),
        )

    parses = concat(
        transform(sequence(least(n_segments, lit(1)), n_segments), parse_program_first),
        transform(sequence(lit(0), n_segments), parse_program_last),
    )
    segmented_df = with_pushdown_barrier(
        texts_df.filter("program_text IS NOT NULL"), pieces=segments
    )
    return segmented_df.select(
        *texts_df.columns, array_distinct(parses).alias("readings")
    )


def _derive_aliases(known: DataFrame) -> DataFrame:
    def remove_words(words_pattern: str) -> Column:
        return trim(regexp_replace("full", rf"(?:^| )(?:{words_pattern})(?= |$)", ""))

    def build_variant(alias: Column, votes: float) -> Column:
        return struct(alias.alias("alias"), lit(votes).alias("votes"))

    variants = array(
        build_variant(col("full"), _FULL_VOTES),
        build_variant(remove_words(f"{_STOP_WORDS}|{_SCHOOL_WORDS}"), _CORE_VOTES),
        build_variant(
            regexp_replace(remove_words(_STOP_WORDS), "([^ ])[^ ]* ?", "$1"),
            _INITIALS_VOTES,
        ),
    )
    return known.withColumn("full", _normalize_text(col("standard"))).select(
        "kind", "standard", inline(variants)
    )
