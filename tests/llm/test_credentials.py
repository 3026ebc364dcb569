"""Tests for strong secret detection against reference regexes, and for linking weak matches."""

import random
import re
from hashlib import sha256

from carrel.llm import queries
from carrel.llm.credentials import ROLES, find_credentials
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_table,
    documents,
    write_tables,
)

SECRET_NAME_PATTERN = "(?ai:(password|passwd|secret|token|api_?key))"
DEFINITIONS = {
    "assign": (
        SECRET_NAME_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}

# All credentials in this file are fake.
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET = "MadeUp0Secret1For2Tests3"
FRAGMENTS = [
    *(
        "PassWord",
        "token=",
        "api_key: '",
        "apikey",
        "secret",
        "toKen=",
        "AKIA",
        "EXAMPLE0",
    ),
    *("0123456789abcdef", "0123456789abcdef", "short"),
    *"=:\"' 😀\n",
]


def test_strong_secrets_match_reference_regexes(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=60)) for _ in range(200)),
    ]
    corpus_dir = write_tables(tmp_path, documents=make_document_table(texts))
    result = queries.credential_spans(spark, corpus_dir)
    actual = collect_by_id(result, *result.columns[1:])
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                DEFINITIONS.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        labels = [label for _, _, label in spans]
        counts = [
            sum(rank == target_rank for _, rank, _ in spans) for target_rank in range(3)
        ]
        assert actual[doc_id][:4] == (
            *counts,
            sha256(",".join(labels).encode()).hexdigest(),
        )
        assert set(labels) <= set(actual[doc_id][4].split(","))
    assert all(any(row[kind] for row in actual.values()) for kind in range(3))


def test_weak_matches_require_a_complementary_match(spark):
    cases = {
        "user=ann host=db.example.test": [],
        f"pwd=tiny {FAKE_SECRET}": [],
        "user=ann\npwd=tiny": ["user", "passphrase"],
        "user=ann\n \npwd=tiny": [],
        "Use a compass: north is up. See https://maps.example.test": [],
        "The bypass: closed. Our account: overdrawn.": [],
        "the ghost: casper pwd=tiny": [],
        "DB_USER=ann dbPass=tiny": ["user", "passphrase"],
        f"{ACCESS_KEY} and {FAKE_SECRET}": ["access", "opaque"],
        f"{ACCESS_KEY} and {FAKE_SECRET.lower()}": ["access"],
        "user=ann" + " " * 256 + "pwd=tiny": ["user", "passphrase"],
        "user=ann" + " " * 257 + "pwd=tiny": ["user", "passphrase"],
        "see https://db.example.test/a password=madeup123": ["url", "assign"],
        "postgres://ann:tiny@db.example.test/a": ["url_user", "url_password"],
    }
    actual = collect_by_id(find_credentials(documents(spark, list(cases))), "spans")
    assert {
        text: [span.kind for span in actual[n]] for n, text in enumerate(cases)
    } == cases


def test_matches_are_linked_to_nearest_partners_and_masked(spark):
    texts = [
        "user=ann pwd=tiny user=bob host=db.example.test",
        "user=ann pwd=tiny " * 3_000,
    ]
    actual = collect_by_id(find_credentials(documents(spark, texts)), "spans", "text")
    secret = actual[0][0][1]
    assert [tuple(partner) for partner in secret.partners] == [
        (0, 8, "user"),
        (27, 47, "host"),
    ]
    assert actual[0][1] == "[identifier] [secret] [identifier] host=db.example.test"
    assert actual[1][1] == "[identifier] [secret] " * 3_000


def brute_force_links(matches: list[tuple]) -> list[tuple]:
    """Return a paragraph's expected spans and their partners by comparing every pair of matches.

    Each match is a (start, end, kind, role, is_weak) tuple.
    """
    reported = []
    for start, end, kind, role, is_weak in matches:
        candidates_by_role = {
            partner_role: []
            for partner_role in ROLES
            if (partner_role == "secret") != (role == "secret")
        }
        overlaps_strong_match = False
        for *other, other_role, other_is_weak in matches:
            gap = max(other[0] - end, start - other[1])
            overlaps_strong_match |= (
                gap < 0 and other_role == role and not other_is_weak
            )
            if gap >= 0 and other_role in candidates_by_role:
                candidates_by_role[other_role].append(
                    (gap, other_is_weak, tuple(other))
                )
        partners = [
            min(candidates)[-1]
            for candidates in candidates_by_role.values()
            if candidates
        ]
        if not is_weak or partners and not overlaps_strong_match:
            reported.append((start, end, kind, role, partners))
    return sorted(reported)


def test_links_match_brute_force_reference(spark):
    # Expected matches per snippet. Distance ties and overlapping strong/weak matches are common.
    matches_by_snippet = {
        "user=ann": [("user", "identifier", True)],
        ACCESS_KEY: [("access", "identifier", False)],
        "pwd=tiny": [("passphrase", "secret", True)],
        "token=madeup123": [
            ("assign", "secret", False),
            ("passphrase", "secret", True),
        ],
        "0123456789abcdef" * 2: [("hex", "secret", False)],
        FAKE_SECRET: [("opaque", "secret", True)],
        "host=db.example.test": [("host", "endpoint", True)],
        "😀 plain": [],
    }
    rng, texts, expected = random.Random(22), [], []
    for _ in range(150):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            matches = []
            for snippet in rng.choices(list(matches_by_snippet), k=rng.randint(1, 7)):
                matches += [
                    (len(text), len(text + snippet), *match)
                    for match in matches_by_snippet[snippet]
                ]
                text += snippet + rng.choice([" ", " ", "\n", " , "])
            text, spans = text + "\n\n", spans + brute_force_links(matches)
        texts.append(text)
        expected.append(spans)
    assert collect_by_id(find_credentials(documents(spark, texts)), "spans") == dict(
        enumerate(expected)
    )


def test_prefers_strong_partner_over_weak_at_equal_distance(spark):
    actual = collect_by_id(
        find_credentials(documents(spark, [f"user=ann pwd=tiny {ACCESS_KEY}"])), "spans"
    )
    assert [partner.kind for partner in actual[0][1].partners] == ["access"]


def test_matches_are_linked_regardless_of_paragraph_length(spark):
    # A fake profile in which a long session token separates the access key id from its secret.
    profile = f"id {ACCESS_KEY}\nsession_token = {'x' * 900}\nsecret_access_key = {FAKE_SECRET}"
    texts = [profile, profile.replace("\nsecret", "\n\nsecret")]
    actual = collect_by_id(find_credentials(documents(spark, texts)), "spans", "text")
    assert (
        actual[0][1]
        == "id [identifier]\nsession_[secret]\nsecret_access_key = [secret]"
    )
    assert [tuple(partner) for partner in actual[0][0][-1].partners] == [
        (3, 23, "access")
    ]
    assert actual[1][1].endswith(FAKE_SECRET)
