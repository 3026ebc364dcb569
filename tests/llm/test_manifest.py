"""Test the manifest against a reference Merkle tree built and verified one level at a time."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carrel.llm import midstates
from carrel.llm.manifest import FIELDS, Manifest
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import written_plans

CONFLICTING_COLUMNS = (
    "group digest tree position height count given leaf root entries above tile".split()
)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(record: dict) -> str:
    values = [record.get(name) for name in FIELDS]
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_reference_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each node's proof: its slot and siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        chunks = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, position in zip(proofs, positions):
            chunk, slot = chunks[position // fan_out], position % fan_out
            proof.append((slot, chunk[:slot] + chunk[slot + 1 :]))
        nodes, positions = [digest(*chunk) for chunk in chunks], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def compute_reference_checks(
    records: list[dict], records_to_verify: list[dict], fan_out: int
) -> dict:
    leaves_to_verify = {record["doc_id"]: leaf(record) for record in records_to_verify}
    langs = sorted(
        {r["lang"] for r in records}, key=lambda x: (x is not None, (x or "").encode())
    )
    records = sorted(records, key=lambda record: record["doc_id"])
    groups = [
        [record for record in records if record["lang"] == lang] for lang in langs
    ]
    trees = [build_reference_tree(list(map(leaf, group)), fan_out) for group in groups]
    root, upper_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    checks = {}
    for group, (subroot, proofs), upper_proof in zip(groups, trees, upper_proofs):
        for record, proof in zip(group, proofs):
            computed_hash = leaves_to_verify[record["doc_id"]]
            for slot, siblings in proof + upper_proof:
                computed_hash = digest(
                    *siblings[:slot], computed_hash, *siblings[slot:]
                )
            slots = [slot for slot, _ in proof + upper_proof]
            sibling_hashes = ["".join(siblings) for _, siblings in proof + upper_proof]
            manifest_entry = (leaf(record), subroot, root, slots, sibling_hashes)
            checks[record["doc_id"]] = (
                *manifest_entry,
                computed_hash,
                computed_hash == root,
            )
    return checks


def assert_matches_reference_tree(spark, sizes: dict, fan_out: int) -> None:
    rng = random.Random(15)
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 50_000,
        *(generate_text(rng, 3) for _ in langs),
    ]
    ids = rng.sample(range(-(2**40), 2**40), len(langs))
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": rng.choice([None, "", "-", "é"]),
        }
        | {"n_chars": rng.choice([None, -1, 7])}
        for doc_id, text, lang in zip(ids, texts, langs)
    ]
    # Tamper with every third record: replace null text with "", otherwise append a character.
    tampered = list(records)
    tampered[::3] = [
        r | {"text": "" if r["text"] is None else r["text"] + "!"} for r in records[::3]
    ]
    docs, tampered_docs = (
        spark.createDataFrame(pa.Table.from_pylist(data, DOCUMENT_SCHEMA))
        for data in (records, tampered)
    )
    manifest = Manifest.build(docs, fan_out=fan_out)
    verification_df = manifest.verify(tampered_docs)
    actual = collect_by_id(verification_df, *verification_df.columns[1:])
    assert actual == compute_reference_checks(records, tampered, fan_out)
    assert [actual[doc_id][-1] for doc_id in ids] == [
        n % 3 != 0 for n in range(len(ids))
    ]
    assert {row[2] for row in actual.values()} == {manifest.root}


@pytest.mark.parametrize(
    "sizes",
    [
        {"en": 1},
        {None: 9},
        # "￮" sorts before "𝔸" in UTF-8 but not in UTF-16. Sizes are at and just past tile boundaries.
        {
            None: 1,
            "": 8,
            "En": 9,
            "de": 64,
            "en": 513,
            "es": 512,
            "fr": 65,
            "￮": 2,
            "𝔸": 1025,
        },
    ],
)
def test_proofs_and_recomputed_roots_match_reference_tree(spark, sizes):
    assert_matches_reference_tree(spark, sizes, fan_out=8)


@pytest.mark.usefixtures("thin_slices")
def test_builds_multi_tier_tree_for_skewed_languages(spark):
    with written_plans() as plans:
        sizes = {"en": 200} | {f"l{n}": 1 + n % 3 for n in range(70)}
        assert_matches_reference_tree(spark, sizes, fan_out=2)
    assert all("_slice" in plan for plan in plans if "Window" in plan)


def test_handles_missing_unknown_and_duplicate_documents(spark):
    docs = documents(spark, ["kept", "lost", "forged", "copied"])
    null_id_docs = docs.withColumn("doc_id", F.lit(None).cast("bigint"))
    extra_columns = {name: F.lit("own") for name in CONFLICTING_COLUMNS}
    manifest = Manifest.build(
        docs.union(docs).union(null_id_docs).withColumns(extra_columns)
    )
    assert manifest.root == Manifest.build(docs).root

    extra_docs = documents(spark, {2: "forgery", 3: "copied", 9: "new"})
    input_docs = (
        docs.filter("doc_id <> 1")
        .union(extra_docs)
        .union(null_id_docs)
        .withColumns(extra_columns)
    )
    actual = collect_by_id(
        manifest.verify(input_docs), "verified", "leaf", "folded_root"
    )
    verified = {doc_id: row[0] for doc_id, row in actual.items()}
    assert verified == {0: True, 1: False, 2: False, 3: True, 9: False}
    assert actual[1][1] and actual[1][2] is None and actual[9][1:] == (None, None)


def test_empty_corpus_has_no_root_and_no_rows(spark):
    empty_docs = documents(spark, [])
    manifest = Manifest.build(empty_docs)
    verification_df = manifest.verify(empty_docs)
    assert (
        manifest.root is None
        and verification_df.isEmpty()
        and verification_df.columns[-1] == "verified"
    )


def test_fold_does_not_read_left_siblings():
    children = [digest(str(n)) for n in range(8)]
    parent = midstates.ParentNode("".join(children).encode())
    parent.children = b"?" * 5 * 64 + parent.children[5 * 64 :]
    for child in (digest("new"), children[5]):
        assert parent.fold(5, child.encode()).decode() == digest(
            *children[:5], child, *children[6:]
        )
