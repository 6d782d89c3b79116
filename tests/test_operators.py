"""Tests for the distributed operators with skewed keys, long chains and many partitions."""

import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, zeroifnull

from applytics import session
from applytics.functions import name_index
from applytics.operators import batches, chains, clusters, fuzzy, joins, running
from applytics.operators.joins import lookup
from applytics.operators.naming import NameRules
from applytics.operators.patterns import PatternRules
from applytics.sources.scratch import materialize
from tests import awkward
from tests.brute import basics, names
from tests.support import assert_same_rows, make_df, record, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 400 END AS key"
    return spark.range(6000).selectExpr(
        "id", key_expr, "nullif(pmod(hash(id), 50), 7) AS value"
    )


def df_from_dicts(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_table = materialize(
        spark.range(500).selectExpr("id % 300 AS key", "id AS label")
    )
    assert collect_sorted_tuples(
        lookup(skewed, lookup_table, ["key"], spread_by="id", how=how)
    ) == collect_sorted_tuples(skewed.join(lookup_table, "key", how))


def test_salted_lookup_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    joined_df = lookup(
        skewed,
        materialize(spark.range(400).selectExpr("id AS key", "1 AS label")),
        ["key"],
        spread_by="id",
    )
    partition_counts = Counter(
        partition_id
        for key, partition_id in collect_sorted_tuples(
            joined_df, "key", spark_partition_id()
        )
        if key == 0
    )
    assert max(partition_counts.values()) < 0.6 * partition_counts.total()


def test_lookup_above_broadcast_threshold_evaluates_input_once(
    spark, skewed, as_if_large
):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for batch in record_batches:
            n_computed.add(len(batch))
            yield batch

    lookup_table = materialize(spark.range(400).toDF("key"))
    assert (
        len(
            lookup(
                skewed.mapInArrow(count_rows, skewed.schema),
                lookup_table,
                ["key"],
                spread_by="id",
            ).collect()
        )
        == 6000
    )
    assert n_computed.value == 6000


@pytest.mark.parametrize(
    "n_tasks, is_hot", [(100, False), (2000, True), (70_000, True)]
)
def test_hot_key_detection_depends_on_task_count(spark, monkeypatch, n_tasks, is_hot):
    monkeypatch.setattr(joins, "task_count", lambda _: n_tasks)
    df = spark.range(150_000).selectExpr("greatest(id, 59) AS key")
    predicate = joins.hot_key_predicate(df, ["key"])
    assert (0 if predicate is None else df.filter(predicate).count()) == 60 * is_hot


def test_first_match_wins_among_thousands_of_pattern_rules(spark):
    def encode_as_letters(number):
        return "".join("abcdefghij"[int(digit)] for digit in str(number))

    rules = [
        dict(
            rule_id=n,
            kind="abbreviation",
            pattern=rf"{encode_as_letters(n)}\.?|{encode_as_letters(n + 1)}",
            replacement=f"School {n}",
        )
        for n in reversed(range(2500))
    ]
    spellings_df = df_from_dicts(
        spark,
        [
            dict(kind="university", spelling=text)
            for text in ("A.", "baaa", "baaa.", "CFAA", "z")
        ],
    )
    corrected_df = NameRules(make_df(spark, "name_rules", rules)).corrected(
        spellings_df
    )
    assert collect_sorted_tuples(corrected_df, "abbreviation_id") == [
        (None,),
        (0,),
        (999,),
        (1000,),
        (2499,),
    ]


def test_pattern_join_finds_same_first_rule_as_brute_force(spark):
    rng = random.Random(8)

    def generate_pattern(depth=0):
        def generate_term():
            is_group = rng.random() < 0.2 - depth / 10
            atom = (
                f"({generate_pattern(depth + 1)})"
                if is_group
                else rng.choice([*"aabkKs ", r"\.", "[a-k]"])
            )
            return atom + rng.choice(["", "", "?"])

        return "|".join(
            "".join(generate_term() for _ in range(rng.randint(3 - depth, 7)))
            for _ in range(rng.randint(1, 2))
        )

    patterns = [*(generate_pattern() for _ in range(150)), r"\d+"]
    texts = {
        "".join(rng.choices("abkABs. \N{KELVIN SIGN}ſ", k=rng.randrange(7)))
        for _ in range(900)
    } | {"7" * 900}
    rules_df = df_from_dicts(
        spark,
        [
            dict(rule_id=n, pattern=text, replacement="")
            for n, text in enumerate(patterns)
        ],
    )
    texts_df = df_from_dicts(spark, [dict(text=text) for text in texts])
    matched_df = PatternRules(rules_df).with_first_match(texts_df, col("text"))
    expected = {
        text: next(
            (n for n, p in enumerate(patterns) if re.fullmatch(p, text, re.I)), None
        )
        for text in texts
    }
    assert (
        dict(collect_sorted_tuples(matched_df, "text", "rule.rule_id")) == expected
        and len(set(expected.values())) > 30
    )


def test_similar_rules_yield_few_candidates_and_are_not_inlined_in_query_plan(
    spark, capsys
):
    words = ["".join(letters) for letters in product("bdfgklmp", repeat=4)]
    rules = [
        dict(rule_id=n, pattern=rf"(the )?university of {w}\.?", replacement=w)
        for n, w in enumerate(words)
    ]
    pattern_rules = PatternRules(df_from_dicts(spark, rules))
    texts_df = df_from_dicts(
        spark,
        [dict(_text=f"The University of {word.title()}") for word in words[::100]],
    )
    assert pattern_rules.candidates(texts_df).count() == texts_df.count()
    pattern_rules.with_first_match(texts_df.toDF("text"), col("text")).explain()
    assert "university of" not in capsys.readouterr().out


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_aggregates_match_window_functions(
    skewed, as_if_large, configure, group
):
    configure({"spark.sql.shuffle.partitions": "13"})
    window = Window.partitionBy(*group).orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected_columns = (
        zeroifnull(F.sum("value").over(preceding_window)),
        F.max("value").over(preceding_window),
        F.sum("value").over(full_window),
    )
    aggregates = dict(
        sum=running.total("value"),
        top=running.preceding_max("value"),
        all=running.group_total("value"),
    )
    actual_df = running.with_running_aggregates(skewed, group, ["id"], **aggregates)
    assert collect_sorted_tuples(actual_df, "id", *aggregates) == collect_sorted_tuples(
        skewed, "id", *expected_columns
    )
    partition_counts = Counter(
        partition_id
        for key, partition_id, _ in collect_sorted_tuples(
            actual_df, "key", spark_partition_id(), "sum"
        )
        if key == 0
    )
    assert max(partition_counts.values()) < 0.6 * partition_counts.total()


def test_connected_components_of_sorted_chain_and_large_star(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain_edges_df = spark.range(1, 300).selectExpr("id AS node", "id - 1 AS other")
    star_edges_df = spark.range(1000, 1500).selectExpr("id AS node", "1500L AS other")
    components_df = clusters.with_connected_component(
        spark.range(1501).toDF("node"), chain_edges_df.union(star_edges_df)
    )
    component_stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert collect_sorted_tuples(component_stats_df) == [
        (0, 299, 300),
        *((node, node, 1) for node in range(300, 1000)),
        (1000, 1500, 501),
    ]


def test_resolves_chains_and_cycles_of_any_length(spark):
    rng = random.Random(3)
    nodes = [f"n{number:03}" for number in rng.sample(range(300), 300)]
    aliases = dict(zip(nodes[:100], nodes[1:]))
    aliases |= dict(zip(nodes[101:170], [*nodes[102:170], nodes[133]]))
    aliases |= {node: rng.choice(nodes) for node in nodes[170:]} | {
        "x": "y",
        "y": "x",
        "z": "z",
    }
    aliases_df = df_from_dicts(
        spark, [dict(name=name, target=target) for name, target in aliases.items()]
    )
    assert_same_rows(
        chains.resolve_chains(aliases_df), names.resolve_alias_chains(aliases)
    )


@pytest.mark.parametrize("n_batches, local_claims", [(7, 0), (400, 301)])
def test_alternate_batches_commit_when_consecutive_batches_overlap(
    spark, configure, n_batches, local_claims
):
    configure({session.LOCAL_CLAIMS_CONF: str(local_claims)})
    raw_records = [
        record(6 * batch + row, 3 * batch + row, batch)
        for batch in range(n_batches)
        for row in range(6)
    ]
    expected = list(
        basics.strict_batch_load({"applicants": [], "raw_records": raw_records})
    )
    assert [row["outcome"] for row in expected[:3]] == [
        "committed",
        "stored_id",
        "committed",
    ]
    assert_same_rows(
        batches.compute_batch_outcomes(
            make_df(spark, "raw_records", raw_records), make_df(spark, "applicants", [])
        ),
        expected,
    )


@pytest.fixture(scope="module")
def look_alikes():
    """Return canonical names and typo variants, using a small alphabet so many pairs score near any cutoff."""
    rng = random.Random(5)
    canonical_names = {
        "".join(rng.choices("abé 雾", k=rng.randint(1, 24))) for _ in range(120)
    }
    canonical_names |= {"aaaaaaaaaaaa", "ab" * 32, "abé" * 30}
    texts = {
        awkward.add_typos(rng, name, n_typos)
        for name in sorted(canonical_names)
        for n_typos in range(6)
    }
    return sorted(canonical_names), sorted(texts)


def make_fuzzy_match_dfs(spark, look_alikes):
    canonical_names, texts = look_alikes
    return (
        df_from_dicts(
            spark, [dict(kind="program", text=text) for text in [*texts, None]]
        ),
        df_from_dicts(
            spark,
            [dict(kind="program", name=name) for name in canonical_names]
            + [dict(kind="university", name=texts[5])],
        ),
    )


@pytest.mark.parametrize("cutoff", [0.7, 0.86])
@pytest.mark.parametrize("broadcast_names", [0, 1000])
def test_similarity_join_finds_all_matching_pairs(
    spark, look_alikes, configure, monkeypatch, broadcast_names, cutoff
):
    monkeypatch.setattr(fuzzy, "BLOCK_CHARACTERS", 600)
    configure({session.BROADCAST_NAMES_CONF: str(broadcast_names)})
    canonical_names, texts = look_alikes
    expected = [
        dict(kind="program", text=text, name=name, similarity=score)
        for text in [*texts, None]
        for score, name in names.find_similar_names(text or "", canonical_names, cutoff)
        or [(None, None)]
    ]
    assert_same_rows(
        fuzzy.match_similar_names(
            *make_fuzzy_match_dfs(spark, look_alikes), {"program": cutoff}
        ),
        expected,
    )


@pytest.mark.parametrize("broadcast_names", [0, 1000])
def test_best_match_returns_only_names_tied_for_top_score(
    spark, configure, monkeypatch, broadcast_names
):
    monkeypatch.setattr(fuzzy, "BLOCK_CHARACTERS", 20)
    configure({session.BROADCAST_NAMES_CONF: str(broadcast_names)})
    canonical_names = ["geographx", "geographz", "geogrephi", "geographical", "law"]
    names_df = spark.createDataFrame(
        [("program", name) for name in canonical_names], ["kind", "name"]
    )
    texts_df = spark.createDataFrame(
        [("program", text) for text in ("geography", "music", None)], ["kind", "text"]
    )
    matches_df = fuzzy.match_best_names_with_ties(texts_df, names_df, {"program": 0.7})
    expected = [
        (None, None),
        ("geography", "geographx"),
        ("geography", "geographz"),
        ("music", None),
    ]
    assert collect_sorted_tuples(matches_df, "text", "name") == expected


def test_name_index_yields_few_false_positives_for_names_with_common_prefix():
    rng = random.Random(2)
    canonical_names = sorted(
        {
            f"University of {''.join(rng.choices('aeioubdgklmnprstv', k=8)).title()}"
            for _ in range(2000)
        }
    )
    texts = [awkward.add_typos(rng, name, 2) for name in canonical_names[::40]]
    candidate_pairs = [
        (name, texts[text_index])
        for _, text_index, name in name_index.candidates(texts, canonical_names, 0.86)
    ]
    assert len(candidate_pairs) < 10 * len(texts) and sum(
        names.similarity(*pair) >= 0.86 for pair in candidate_pairs
    ) > 0.8 * len(candidate_pairs)


def test_edit_distance_and_trigram_joins_find_all_pairs_within_thresholds(
    spark, look_alikes
):
    canonical_names, texts = look_alikes
    pairs = [
        (text, name)
        for text in texts
        for name in canonical_names
        if abs(len(text) - len(name)) <= 4
    ]
    distances = {pair: names.edit_distance(*pair) for pair in pairs}
    expected_edit_matches = sorted(
        (*pair, edits)
        for pair, edits in distances.items()
        if 100 * edits <= 14 * max(map(len, pair))
    )
    assert (
        collect_sorted_tuples(
            fuzzy.match_within_edit_distance(
                *make_fuzzy_match_dfs(spark, look_alikes), 14
            ),
            "text",
            "name",
            "distance",
        )
        == expected_edit_matches
    )

    required_trigram_matches = {
        pair
        for pair, edits in distances.items()
        if edits <= 2 and names.similarity(*pair[::-1]) >= 0.86
    }
    assert required_trigram_matches <= set(
        collect_sorted_tuples(
            fuzzy.match_by_rare_trigrams(
                *make_fuzzy_match_dfs(spark, look_alikes), 0.86, 2
            ),
            "text",
            "name",
        )
    )
