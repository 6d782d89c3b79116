"""Tests for Merkle manifests, checked against full trees built in memory."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, isnull

from applytics.llm.manifest import (
    ManifestLayout,
    Manifest,
    verify_corpus,
    find_corrupt_nodes,
    compute_root_from_proof,
    build_inclusion_proofs,
    write_manifest,
)
from tests.llm import brute
from tests.llm.corpora import documents, sort_tuples, make_edge_case_rows, generate_text
from tests.support import collect_sorted_tuples

# One large group, small groups sized near powers of the fanout, and names that sort differently in UTF-16 and UTF-8.
GROUP_SIZES = {"en": 150, None: 3, "": 1, "de": 16, "fr": 17, "～": 2, "\U0001f600": 9}
DOCS = [
    (i * 7919 % 1009, "web", lang, i, generate_text(3, i))
    for i, lang in enumerate(
        lang for lang, size in GROUP_SIZES.items() for _ in range(size)
    )
]


@pytest.mark.parametrize("fanout, stride", [(2, 2), (3, 3)])
def test_proofs_match_full_tree_when_only_some_levels_are_stored(
    spark, tmp_path, as_if_large, fanout, stride
):
    write_manifest(
        documents(spark, DOCS),
        str(tmp_path),
        ManifestLayout(fanout=fanout, stride=stride),
    )
    proofs_df = build_inclusion_proofs(Manifest.read(spark, str(tmp_path))).withColumn(
        "folded", compute_root_from_proof(col("leaf"), col("proof"))
    )
    assert collect_sorted_tuples(proofs_df) == sort_tuples(
        (*row, row[3]) for row in brute.build_merkle_proofs(DOCS, fanout)
    )
    assert all(
        int(level_dir.name.removeprefix("level-")) % stride == 0
        for level_dir in Path(tmp_path, "rows").iterdir()
    )


def test_builds_proofs_for_requested_ids(spark, tmp_path):
    manifest = write_manifest(
        documents(spark, DOCS), str(tmp_path), ManifestLayout(stride=3)
    )
    requested_ids = [DOCS[70][0], DOCS[70][0], DOCS[153][0], 5000, None]
    proofs_df = build_inclusion_proofs(
        manifest,
        spark.createDataFrame([(doc_id,) for doc_id in requested_ids], "doc_id long"),
    )
    assert collect_sorted_tuples(proofs_df) == sort_tuples(
        row for row in brute.build_merkle_proofs(DOCS) if row[0] in requested_ids
    )


def test_verification_detects_modified_deleted_and_inserted_rows(spark, tmp_path):
    docs = [
        (1, "web", "en", 1, "a"),
        (2, "web", "en", 1, "b"),
        (3, "web", "de", 1, None),
        (None, "web", "de", 1, "d"),
    ]
    # Simulate modified, deleted and inserted rows.
    modified_docs = [
        docs[0],
        docs[0],
        (3, "web", "de", 1, ""),
        (None, "web", "de", 2, "d"),
    ]
    modified_docs += [(doc_id, "web", "en", 3, "new") for doc_id in (1, 9)]
    proofs = {doc_id: proof for doc_id, *_, proof in brute.build_merkle_proofs(docs)}
    verification_df = verify_corpus(
        write_manifest(documents(spark, docs), str(tmp_path)),
        documents(spark, modified_docs),
    )
    assert collect_sorted_tuples(
        verification_df, "doc_id", "folded_root", "verified"
    ) == sort_tuples(
        [
            (row[0], brute.folded(brute.leaf(*row), proofs[row[0]]), row in docs)
            for row in modified_docs[1:4]
        ]
        + [(doc_id, None, False) for doc_id in (1, 2, 9)]
    )


def test_localizes_manifest_corruption_to_subtree(spark, tmp_path):
    manifest = write_manifest(
        documents(spark, DOCS), str(tmp_path), ManifestLayout(stride=4)
    )
    assert collect_sorted_tuples(find_corrupt_nodes(manifest)) == []
    # Simulate corruption: alter one leaf, drop a small group's leaves, and overwrite the root.
    leaves_df, *upper_levels = manifest.row_levels
    altered_df = leaves_df.withColumn(
        "node", expr("if(tree.name = 'en' AND position = 70, sha2(node, 256), node)")
    )
    corrupt_manifest = replace(
        manifest,
        row_levels=[altered_df.filter("tree.name IS NOT NULL"), *upper_levels],
        root="0" * 64,
    )
    actual = collect_sorted_tuples(
        find_corrupt_nodes(corrupt_manifest),
        "part",
        "group",
        "level",
        "position",
        isnull("regenerated"),
    )
    assert actual == [
        ("root", None, 0, 0, False),
        ("rows", None, 4, 0, True),
        ("rows", "en", 4, 70 // 16, False),
    ]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows("text", 400_000) + [(None, None)] * 70, [(None, None)], []],
)
def test_handles_edge_case_rows_single_leaf_and_empty_table(spark, tmp_path, rows):
    docs = [
        (doc_id, None, text and "en", text and len(text) or None, text)
        for doc_id, text in rows
    ]
    manifest = write_manifest(documents(spark, docs), str(tmp_path))
    expected = sort_tuples(
        (*row, manifest.root, True) for row in brute.build_merkle_proofs(docs)
    )
    assert (
        collect_sorted_tuples(verify_corpus(manifest, documents(spark, docs)))
        == expected
    )
    assert (manifest.root is None) == (not rows) and collect_sorted_tuples(
        find_corrupt_nodes(manifest)
    ) == []
