from hashlib import sha256
from random import Random

import pytest

from quillwort.llm import jobs
from quillwort.llm import merkle_manifest as module
from quillwort.llm.merkle_manifest import (
    TreeShape,
    audit_copy,
    folded_root,
    leaf_digest,
    build_merkle_manifest,
    verify_copy,
)
from quillwort.plans.sizing import create_df_from_rows
from tests.llm.support import make_random_text, add_conflicting_columns
from tests.support import assert_same_rows, get_data_dir, tuples

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def build_merkle_tree(nodes, fan_out):
    """Return the root hash and each node's proof: its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)]
    root, parent_proofs = build_merkle_tree(
        [digest(group) for group in groups], fan_out
    )
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *proof]
        for group, proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]


def brute_force_manifest(rows, fan_out=16):
    """Yield each row with its manifest entry and Merkle proof."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0], compute_leaf_hash(row))
    )
    rows_by_source = [
        [row for row in sorted_rows if row[1] == source] for source in sources
    ]
    trees = [
        build_merkle_tree([compute_leaf_hash(row) for row in group], fan_out)
        for group in rows_by_source
    ]
    root, outer_proofs = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    for group, (subroot, inner_proofs), outer in zip(
        rows_by_source, trees, outer_proofs
    ):
        for row, inner in zip(group, inner_proofs):
            proof_hash = digest(map("".join, inner + outer))
            yield row, (
                row[0],
                compute_leaf_hash(row),
                subroot,
                root,
                proof_hash,
            ), inner + outer


def brute_force_audit(rows, get_copied_row, fan_out=16):
    for row, entry, proof in brute_force_manifest(rows, fan_out):
        node = get_copied_row(row) and compute_leaf_hash(get_copied_row(row))
        for left, right in proof:
            node = node and digest([left, node, right])
        yield *entry, node, node == entry[3]


def corpus(sizes):
    random = Random(3)
    sources = [source for source, n in sizes.items() for _ in range(n)]
    random.shuffle(sources)
    rows = [
        (7 * n - 50, source, "en", n, make_random_text(random, 3))
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (None,) * 5,
        (None, "odd", "", 0, ""),
        (None, "odd", None, None, "梦 é"),
    ]
    edge_cases += [
        (2**62 + 1, "odd", "-", -1, "long " * 200_000),
        (1, "odd", "en", 1, "a"),
    ]
    return [*rows, *edge_cases, edge_cases[-1], (1, "odd", "en", 1, "b")]


@pytest.mark.parametrize(
    ("shape", "sizes"),
    [
        (TreeShape(), {"hot": 4097, "": 256, "\uffff": 17, "😀": 16, "Z": 1}),
        (TreeShape(2, 2), {f"s{n}": n for n in (*range(1, 19), 65)}),
    ],
)
def test_audit_matches_brute_force(spark, shape, sizes, as_if_large):
    def get_copied_row(row):
        if row[3] is None or row[3] % 9 > 1 or row[1] == "odd":
            return row
        return (*row[:4], row[4].upper()) if row[3] % 9 else None

    rows = corpus(sizes)
    docs = add_conflicting_columns(create_df_from_rows(spark, DOCUMENTS_SCHEMA, rows))
    copy_df = create_df_from_rows(
        spark, DOCUMENTS_SCHEMA, list(filter(None, map(get_copied_row, rows)))
    )
    expected = brute_force_audit(rows, get_copied_row, shape.fan_out)
    assert_same_rows(audit_copy(docs, copy_df, shape), expected)


def test_proofs_match_brute_force_and_groups_stay_under_two_blocks(spark, monkeypatch):
    def blocks_with_size_check(nodes, shape):
        if len(nodes) >= 2 * shape.block_nodes:
            raise MemoryError(f"{len(nodes)} nodes in one group")
        return original_blocks(nodes, shape)

    original_blocks = module._blocks
    rows = corpus({"hot": 100, **{f"s{n}": 1 for n in range(30)}})
    monkeypatch.setattr(module, "_blocks", blocks_with_size_check)
    manifest = build_merkle_manifest(
        create_df_from_rows(spark, DOCUMENTS_SCHEMA, rows), TreeShape(3, 2)
    ).collect()
    actual = [(row[:5], [tuple(level) for level in row.proof]) for row in manifest]
    assert sorted(actual, key=str) == sorted(
        (e[1:] for e in brute_force_manifest(rows, 3)), key=str
    )


def test_each_row_is_verifiable_from_its_proof_and_root(spark):
    data_dir = get_data_dir("sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    joined_df = jobs.document_manifest(spark, data_dir).join(docs, "doc_id")
    for df, expected_valid in [
        (joined_df, True),
        (joined_df.withColumn("lang", joined_df.source), False),
    ]:
        is_valid = folded_root(leaf_digest(), df.proof) == df.root
        assert tuples(df.groupBy(is_valid).count()) == [(expected_valid, docs.count())]
    assert (
        jobs.document_copy_audit(spark, data_dir, copy_dir=data_dir)
        .filter("NOT verified")
        .isEmpty()
    )


def test_verification_against_stored_manifest_reports_row_status(spark, tmp_path):
    def make_docs(pairs):
        rows = [(doc_id, None, "en", 0, text) for doc_id, text in pairs]
        return add_conflicting_columns(
            create_df_from_rows(spark, DOCUMENTS_SCHEMA, rows)
        )

    unchanged = [
        (None, None),
        (1, ""),
        (2, "long " * 200_000),
        (3, "twice"),
        (3, "twice"),
    ]
    docs = make_docs(
        [*unchanged, (4, "said"), (5, "lost"), (6, "again"), (6, "again"), (7, "once")]
    )
    # Synthetic test data: a corrupted copy, plus a forged manifest entry for an injected row.
    forged = [(9, "forged")]
    copy_df = make_docs(
        [*unchanged, (4, "Said"), (6, "again"), *[(7, "once")] * 2, (8, "new"), *forged]
    )
    copy_df.write.parquet(str(tmp_path / "documents.parquet"))
    manifest = build_merkle_manifest(docs)
    path = str(tmp_path / "manifest")
    manifest.union(build_merkle_manifest(make_docs(forged))).write.parquet(path)
    root = manifest.first().root
    expected = [
        *((doc_id, 1, 0, 0, 0, "intact") for doc_id in (None, 1, 2)),
        (3, 2, 0, 0, 0, "intact"),
        (4, 0, 1, 1, 0, "altered"),
        (5, 0, 1, 0, 0, "missing"),
        (6, 1, 1, 0, 0, "missing"),
        (7, 1, 0, 1, 0, "added"),
        (8, 0, 0, 1, 0, "added"),
        (9, 0, 0, 1, 1, "unproven"),
    ]
    result_df = jobs.document_verification(
        spark, str(tmp_path), manifest=path, root=root
    )
    assert_same_rows(result_df, expected)
    assert {
        row.status for row in verify_copy(manifest, make_docs([]), root).collect()
    } == {"missing"}
    assert verify_copy(manifest.limit(0), make_docs([]), root).isEmpty()


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    row = (5, None, None, None, None)
    single_row_df, empty_df = (
        create_df_from_rows(spark, DOCUMENTS_SCHEMA, rows) for rows in ([row], [])
    )
    assert tuples(build_merkle_manifest(single_row_df)) == [
        (5, *[compute_leaf_hash(row)] * 3, digest([]), [])
    ]
    assert audit_copy(empty_df, single_row_df).isEmpty()
