import random
from collections import Counter
from dataclasses import replace

import pytest

from effectframe.llm import jobs
from effectframe.llm.manifest import (
    Manifest,
    build_manifest,
    compare_manifests,
    compute_root_from_proof,
    build_proofs,
    verify_rows,
)
from effectframe.storage.scratch import create_local_df
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    assert_native_plan,
    with_colliding_columns,
    write_table,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def make_corpus(sizes):
    """Generate the given number of rows per source, with unsorted IDs interleaved across sources."""
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = random.Random(1).sample(range(-500, 10_000), len(sources))
    texts = [*EDGE_CASE_TEXTS, *(f"Text {doc_id}" for doc_id in ids)]
    return [
        (doc_id, source, ("en", None, "-")[doc_id % 3], len(text or "") or None, text)
        for doc_id, source, text in zip(ids, sources, texts, strict=False)
    ]


def altered(row):
    """Simulate tampering by modifying the text if the row's ID is divisible by three."""
    return (*row[:-1], f"{row[-1]}!") if row[0] % 3 == 0 else row


def test_proofs_match_in_memory_merkle_tree(spark, tmp_path, either_join):
    # The last two names sort differently by UTF-8 bytes than by UTF-16 code units.
    sizes = {
        None: 3,
        "": 1,
        "a": 16,
        "B": 17,
        "big": 257,
        "full": 256,
        "～": 2,
        "🎬": 1,
    }
    rows = make_corpus({**sizes, **{f"source {i}": 1 + i % 2 for i in range(9)}})
    write_table(
        tmp_path,
        "documents",
        with_colliding_columns(create_local_df(spark, rows, SCHEMA)).repartition(5),
    )
    write_table(tmp_path, "mirror", create_local_df(spark, map(altered, rows), SCHEMA))
    assert_rows_equal(
        jobs.audit_mirror(spark, str(tmp_path)), plain.compute_audit(rows, altered)
    )


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, {"a": 2}, {"a": 1, "b": 1}],
    ids=["one row", "one source", "lone leaves"],
)
def test_single_node_is_not_rehashed(spark, sizes):
    rows = make_corpus(sizes)
    docs = create_local_df(spark, rows, SCHEMA)
    assert_rows_equal(
        jobs.audit_copy(docs, docs), plain.compute_audit(rows, lambda row: row)
    )


def test_duplicate_rows_share_nodes_and_distinct_rows_with_same_id_verify_separately(
    spark, either_join
):
    rows = [
        (None, "a", "x"),
        *[(5, "a", "same")] * 63,
        (7, "a", "one"),
        (7, "a", "other"),
    ]
    schema = "doc_id long, source string, text string"
    manifest = build_manifest(create_local_df(spark, rows[::-1], schema))
    assert (
        manifest.root
        == plain.build_merkle_tree(
            [*map(plain.leaf, rows[:-2]), *sorted(map(plain.leaf, rows[-2:]))]
        )[0]
    )
    assert [records.frame.count() for records in manifest.nodes] == [1, 3]

    result_df = verify_rows(
        manifest,
        create_local_df(spark, [*rows, (7, "a", "third"), (8, "a", "one")], schema),
    )
    expected = [
        *((row[0], True, True) for row in rows),
        (7, True, False),
        (8, False, False),
    ]
    assert_rows_equal(
        result_df.selectExpr("doc_id", "proof IS NOT NULL", "verified"), expected
    )
    assert_native_plan(get_physical_plan(result_df))


def test_saved_manifest_builds_proofs_by_route_without_documents(spark, tmp_path):
    rows = make_corpus({"a": 40, "b": 2})
    build_manifest(create_local_df(spark, rows, SCHEMA)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    requests_df = with_colliding_columns(
        create_local_df(
            spark, zip(["021", "021", "028", "2", "", None]), "route string"
        )
    )
    proofs_df = build_proofs(manifest, requests_df).withColumn(
        "folded", compute_root_from_proof("leaf", "proof")
    )
    found = ("021", plain.leaf(sorted(rows[:40])[0x21]), manifest.root)
    missing = [(route, None, None) for route in ("028", "2", "", None)]
    assert_rows_equal(
        proofs_df.select("route", "leaf", "folded"), [found, found, *missing]
    )
    assert_colliding_columns_preserved(proofs_df.collect())


def test_empty_table_has_null_root_and_verifies_no_rows(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    unmatched_df = create_local_df(spark, make_corpus({"a": 1}), SCHEMA)
    assert jobs.audit_copy(empty_df, empty_df).isEmpty()
    assert_rows_equal(
        jobs.audit_copy(empty_df, unmatched_df).select("root", "leaf", "verified"),
        [(None, None, False)],
    )


def reference_changes(before, after):
    before, after = Counter(before), Counter(after)
    removed, added = (
        Counter(row[0] for row in diff.elements())
        for diff in (before - after, after - before)
    )
    change_types = {
        (True, False): "removed",
        (False, True): "added",
        (True, True): "altered",
    }
    return [
        (key, removed[key], added[key], change_types[key in removed, key in added])
        for key in removed | added
    ]


def test_manifest_diff_matches_table_diff(spark, tmp_path):
    sizes = {
        "same": 20,
        "edited": 40,
        "gone": 2,
        None: 1,
        **{f"same {i}": 1 for i in range(12)},
    }
    before = [*make_corpus(sizes), *[(None, "edited", "en", 1, "x")] * 3]
    unedited, edited = (
        [row for row in before[:-2] if (row[1] == "edited") == is_edited]
        for is_edited in (False, True)
    )
    # Simulate corruption. The two new sources bring the total to 17, which also lengthens unchanged sources' routes.
    new_rows = [(20_000, "a", "en", 1, "x"), (edited[0][0], "moved", *edited[0][2:])]
    after = [
        *(row for row in unedited if row[1] != "gone"),
        *map(altered, edited[2:-1]),
        edited[5],
        edited[-1],
        *new_rows,
    ]
    for name, rows in (("documents", before), ("mirror", after)):
        write_table(
            tmp_path, name, with_colliding_columns(create_local_df(spark, rows, SCHEMA))
        )
    expected = reference_changes(before, after)
    assert {row[-1] for row in expected} == {"removed", "added", "altered"} and (
        None,
        2,
        0,
        "removed",
    ) in expected
    assert_rows_equal(jobs.report_mirror_changes(spark, str(tmp_path)), expected)


def test_single_source_diff_against_identical_empty_and_incompatible_manifests(
    spark, no_broadcast
):
    rows = make_corpus({"a": 2})
    manifest, empty_manifest = (
        build_manifest(create_local_df(spark, data, SCHEMA)) for data in (rows, [])
    )
    assert compare_manifests(manifest, manifest).isEmpty()
    assert_rows_equal(
        compare_manifests(manifest, empty_manifest), reference_changes(rows, [])
    )
    with pytest.raises(ValueError, match="same columns"):
        compare_manifests(manifest, replace(manifest, columns=("doc_id",)))
