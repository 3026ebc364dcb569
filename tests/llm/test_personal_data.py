"""Test PII detection against reference regexes, and disclosure risk against hand-computed counts."""

import random
import re
from collections import Counter
from hashlib import sha256
from math import log2

import pytest
from pyspark.sql import functions as F

from carrel.llm import personal_data, queries
from carrel.llm.personal_data import sanitise
from carrel.operators.core import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_table,
    documents,
    write_tables,
)
from tests.support import configured


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


DEFINITIONS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

# Synthetic PII values, plus fragments that extend or invalidate a match.
FRAGMENTS = [
    *("ann@example.test", "a@b.c_d@e.f", "192.0.2.1", "0000255.1.2.3", "1.2.3.256"),
    *(
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (202) 555-0100",
        "+4111111111111111",
    ),
    *"@.-+_ 07 😀é\n",
]


def test_entities_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(150)),
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        spans = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in DEFINITIONS.items()
        ]
        joined_spans = ",".join(sum(spans, []))
        expected[doc_id] = (
            *map(len, spans),
            sha256(joined_spans.encode()).hexdigest(),
            joined_spans,
        )

    folder = write_tables(tmp_path, documents=make_document_table(texts))
    report = queries.personal_data_spans(spark, folder)
    report = report.withColumn("spans", F.regexp_replace("spans", ",term:.*", ""))
    assert collect_by_id(report, *report.columns[1:]) == expected
    assert all(
        any(row[kind] for row in expected.values()) for kind in range(len(DEFINITIONS))
    )


def test_handles_long_runs_and_thousands_of_mentions(spark):
    texts = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 50_000,
        "by 192.0.2.1, " * 5_000,
    ]
    actual = collect_by_id(sanitise(documents(spark, texts)), "text")
    # "by" occurs only with the IP address, so every occurrence is generalised.
    assert actual == {0: texts[0], 1: texts[1], 2: "[email]", 3: "* [ip], " * 5_000}


def test_disclosing_terms_are_generalised_or_removed(spark):
    # The synthetic email is in 4 of 64 documents: 4 bits of information, so the threshold is 3.2.
    # "Quillon" and "Zyx" occur only with it, giving a pointwise mutual information (PMI) of 4 bits;
    # "harbour" is in 8 documents (3 bits). "qu*" is in every document, but "zy*" still fully
    # discloses the email. So does "harbour0", but not "ha*" (3 bits).
    pii_texts = [f"Quillon Zyx of harbour{n} harbour: Q@example.test" for n in range(3)]
    pii_texts.append("Quillon Zyx harbour q@example.test" + " of" * 20 + " QUILLON")
    clean_texts = ["quiet harbour of"] * 4 + ["quiet of"] * 56
    docs = documents(spark, pii_texts + clean_texts)

    actual = collect_by_id(sanitise(docs), "text", "spans")
    assert actual[0][0] == "qu*  of ha* harbour: [email]"
    spans = [span[:3] for span in actual[0][1]]
    assert spans == [
        (0, 7, "term"),
        (8, 11, "term"),
        (15, 23, "term"),
        (33, 47, "email"),
    ]
    assert actual[3][0] == "qu*  harbour [email]" + " of" * 20 + " qu*"
    assert [actual[4 + n] for n in range(60)] == [(text, []) for text in clean_texts]
    assert (
        collect_by_id(sanitise(docs, strictness=2), "text")[0] == "qu*  of  : [email]"
    )


@pytest.mark.parametrize("gaps", [(9, 9, 50, 2_000), (0, 0, 9, 300)])
def test_name_discloses_email_at_any_distance(spark, gaps):
    # The synthetic name and email occur in the same 4 of 64 documents: PMI 4 bits, threshold 3.2.
    pii_texts = ["Quillon" + " of" * gap + " q@example.test" for gap in gaps]
    actual = collect_by_id(
        sanitise(documents(spark, pii_texts + ["quiet of"] * 60)), "text"
    )
    assert [actual[n] for n in range(4)] == [
        "qu*" + " of" * gap + " [email]" for gap in gaps
    ]


def test_name_inside_email_counts_as_cooccurrence(spark):
    # The synthetic name is in the same 4 documents as the email, in two only as part of the email.
    pii_texts = ["Quillon of quillon@example.test"] * 2 + [
        "of quillon@example.test"
    ] * 2
    actual = collect_by_id(
        sanitise(documents(spark, pii_texts + ["quiet of"] * 60)), "text"
    )
    assert [actual[n] for n in range(4)] == ["qu* of [email]"] * 2 + ["of [email]"] * 2


def test_detects_disclosure_of_email_in_single_document(spark):
    # The synthetic email has 6 bits of information, so the threshold is 4.8. PMI is 6 for
    # "Quillon", 5 for "harbour" (two documents) and 4.4 for "hall" (three documents).
    texts = ["Quillon of harbour hall q@example.test", "harbour hall", "hall"] + [
        "quiet of"
    ] * 61
    actual = collect_by_id(sanitise(documents(spark, texts)), "text")
    assert actual == dict(enumerate(["qu* of ha* hall [email]", *texts[1:]]))


def test_detects_every_name_in_large_contact_list(spark):
    # A naive cross join of these synthetic terms and emails would produce 400 million pairs.
    contact_list = "".join(f"Quillon{n} q{n}@example.test\n" for n in range(14_200))
    actual = collect_by_id(
        sanitise(documents(spark, [contact_list] + ["quiet of"] * 63)), "text"
    )
    assert actual[0].splitlines() == ["qu* [email]"] * 14_200


def test_contact_list_with_recurring_emails_scales_linearly(spark, monkeypatch):
    # Each synthetic contact also has its own document. Surnames are too common for a single
    # co-occurrence to reach the threshold, so their co-occurrences must be counted. The contact
    # list, which appears twice, must not be expanded into pairs.
    contacts = [f"Quillon{n} Family{n // 6} q{n}@example.test" for n in range(14_202)]
    row_counts = []
    original_materialize = personal_data.materialize

    def materialize_and_count(df):
        row_counts.append((materialized_df := original_materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(personal_data, "materialize", materialize_and_count)
    actual = collect_by_id(
        sanitise(documents(spark, ["\n".join(contacts)] * 2 + contacts)), "text"
    )
    assert actual[0].splitlines() == [actual[n + 2] for n in range(14_202)]
    assert actual[0] == actual[1] and set(actual[0].splitlines()) == {"qu* fa* [email]"}
    assert max(row_counts) < 10 * len(contacts)


def brute_force_terms(
    texts: list[str], strictness: float, everywhere: bool
) -> list[list[tuple]]:
    """Compute term spans by counting every entity-term pair. Assumes all entities are emails."""

    def generalise(term: str) -> str:
        return term[:2] * (len(term) > 2) + "*"

    mentions = [
        list(re.finditer(DEFINITIONS["email"][0], text.lower())) for text in texts
    ]
    terms = [list(re.finditer("[a-z0-9]+", text.lower())) for text in texts]
    entities = [{match[0] for match in matches} for matches in mentions]
    forms = [
        {form for match in matches for form in (match[0], generalise(match[0]))}
        for matches in terms
    ]
    doc_freqs = Counter(value for values in entities + forms for value in values)
    pair_counts = Counter(
        (e, f)
        for emails, doc_forms in zip(entities, forms)
        for e in emails
        for f in doc_forms
    )

    def discloses(entity: str, form: str) -> bool:
        information = log2(len(texts) / doc_freqs[entity])
        pmi = information + log2(pair_counts[entity, form] / doc_freqs[form])
        return pmi > 0 and pmi >= information / strictness

    spans = []
    corpus_disclosing = {
        form for entity, form in pair_counts if discloses(entity, form)
    }
    for doc_id, emails in enumerate(entities):
        doc_disclosing = {
            form for form in forms[doc_id] if any(discloses(e, form) for e in emails)
        }
        disclosing = corpus_disclosing if everywhere else doc_disclosing
        masked = {
            offset for match in mentions[doc_id] for offset in range(*match.span())
        }
        flagged = [
            m for m in terms[doc_id] if m[0] in disclosing and m.start() not in masked
        ]
        spans.append(
            [
                (*m.span(), generalise(m[0]) * (generalise(m[0]) not in disclosing))
                for m in flagged
            ]
        )
    return spans


@pytest.mark.parametrize(
    "strictness, everywhere", [(1, False), (1.25, False), (1.7, False), (1.25, True)]
)
def test_term_spans_match_brute_force(spark, monkeypatch, strictness, everywhere):
    monkeypatch.setattr(personal_data, "LANE_ENTITIES", 2)
    rng, texts = random.Random(20), []
    for _ in range(250):
        # Synthetic groups of people, each with words that usually co-occur with its emails.
        groups = [
            int(rng.paretovariate(0.6)) % 60 for _ in range(rng.choice([1, 1, 2, 9]))
        ]
        words = [
            f"{group}w{rng.randrange(4)}" for group in groups + [rng.randrange(60)]
        ]
        emails = [
            f"p{group}@h{rng.randrange(2)}.test"
            for group in groups
            if rng.random() < 0.8
        ]
        texts += [" ".join(words + emails)] * rng.choice([1, 1, 1, 1, 2, 5])
    docs = documents(spark, texts)
    actual = collect_by_id(
        sanitise(docs, strictness=strictness, everywhere=everywhere), "spans"
    )
    terms = [
        [
            (span.start, span.end, span.replacement)
            for span in actual[n]
            if span.kind == "term"
        ]
        for n in range(len(texts))
    ]
    assert terms == brute_force_terms(texts, strictness, everywhere)
    assert any(terms) and not all(terms)


def test_everywhere_replaces_disclosing_terms_in_documents_without_entity(spark):
    # The synthetic email has 6 bits of information (threshold 4.8); the name, in two documents, has PMI 5.
    texts = ["Quillon of q@example.test", "of Quillon", None, ""] + ["quiet of"] * 60
    actual = collect_by_id(sanitise(documents(spark, texts), everywhere=True), "text")
    assert actual == dict(enumerate(["qu* of [email]", "of qu*", "", "", *texts[4:]]))


def test_report_includes_disclosing_terms_in_documents_without_entity(spark, tmp_path):
    # The synthetic email has 6 bits of information (threshold 4.8); the name, in two documents, has PMI 5.
    texts = ["Quillon of q@example.test", "of Quillon"] + ["quiet of"] * 62
    folder = write_tables(tmp_path, documents=make_document_table(texts))
    actual = collect_by_id(queries.personal_data_spans(spark, folder), "spans")
    assert actual == dict(enumerate(["email:11:25,term:0:7", "term:3:10"] + [""] * 62))


@pytest.fixture
def no_small_sides(spark, monkeypatch):
    """Disable broadcast joins, even for small tables."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_report_joins_terms_without_shuffling_text(
    spark, tmp_path, capsys, no_small_sides
):
    # The synthetic email has 6 bits of information (threshold 4.8); the name, in two documents, has PMI 5.
    texts = ["Quillon of q@example.test", "of Quillon, QUILLON"] + ["quiet of"] * 62
    folder = write_tables(tmp_path, documents=make_document_table(texts))
    report = queries.personal_data_spans(spark, folder)
    expected = ["email:11:25,term:0:7", "term:3:10,term:12:19"] + [""] * 62
    assert collect_by_id(report, "spans") == dict(enumerate(expected))

    report.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_replaces_terms_in_all_documents_without_broadcast(spark, no_small_sides):
    # Synthetic names: "qu*" is safe, "zy*" still discloses the email, "Wren" has no generalisation,
    # and "İlk" gets longer when lowercased. The name inside the email is masked with the email.
    def generalise(term):
        return F.when(term != "wren", personal_data.by_initials(term))

    texts = [
        "Quillon Zyx Wren İlk quillon@example.test",
        "😀 İlk,Wren;Zyx:Quillon of",
        None,
        "",
    ]
    docs = documents(spark, texts + ["quiet of"] * 60)
    actual = collect_by_id(
        sanitise(docs, generalise=generalise, everywhere=True), "text"
    )
    assert actual == dict(
        enumerate(["qu*    [email]", "😀 ,;:qu* of", "", ""] + ["quiet of"] * 60)
    )


def test_disclosure_threshold_is_inclusive(spark):
    # The synthetic email has 2 bits of information, so the threshold is 1.
    # PMI is exactly 1 for "edge" and 0.4 for "under".
    texts = ["edge under q@example.test", "edge under", "under", "other"]
    actual = collect_by_id(sanitise(documents(spark, texts), strictness=2), "text")
    assert actual[0] == " under [email]"


def test_overlapping_spans_are_merged_when_masked(spark):
    actual = collect_by_id(
        sanitise(documents(spark, ["😀 192.0.2.1@example.test!"])), "text", "spans"
    )
    assert actual[0][0] == "😀 [email]!"
    assert [span[:3] for span in actual[0][1]] == [(2, 11, "ip"), (2, 24, "email")]
