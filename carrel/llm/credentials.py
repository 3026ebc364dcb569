"""Detect and mask credentials, whose parts are often recognisable only in combination.

A credential has up to three parts: an identifier, a secret and the endpoint they give access to.
Strong matches are sufficient on their own. Weak matches, such as a username, a short password or
a URL, are reported only if a complementary part occurs in the same paragraph.
"""

import operator

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from carrel.llm.corpus import texts
from carrel.llm.spans import Detector, detect_spans, let, replace_spans, prefix_scan
from carrel.operators.core.joins import with_join_hint
from carrel.sources.scratch import materialize

IDENTIFIER, SECRET, ENDPOINT = ROLES = ("identifier", "secret", "endpoint")


def _build_assignment_detector(
    kind: str, key_pattern: str, value_chars: str, min_length: int
) -> Detector:
    """Build a detector for key-value assignments with at least `min_length` value characters."""
    prefix = rf"""(?i:{key_pattern})["']? *+[:=] *+["']?{value_chars}"""
    return Detector(
        kind,
        f"{prefix}+",
        [":", "="],
        lambda match: match.rlike(f"^{prefix}{{{min_length}}}"),
    )


def _build_weak_assignment_detector(
    kind: str, key_pattern: str, value_chars: str, min_length: int
) -> Detector:
    """Build an assignment detector whose key must start a word: db_pass or dbPass, not compass."""
    word_start = r"(?-i:(?<!\p{L})|(?<=\p{Ll})(?=\p{Lu}))"
    return _build_assignment_detector(
        kind, f"(?={key_pattern}){word_start}(?:{key_pattern})", value_chars, min_length
    )


def _looks_random(value: Column) -> Column:
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")


# (role, detector) pairs. Strong matches are reported regardless of context.
STRONG_DETECTORS = (
    (
        SECRET,
        _build_assignment_detector(
            "assign", "password|passwd|secret|token|api_?key", r"[\w+/.=-]", 8
        ),
    ),
    (IDENTIFIER, Detector("access", "AKIA[A-Z0-9]{12,}", marks=["AKIA"])),
    (SECRET, Detector("hex", "[0-9a-f]{32,}")),
)
WEAK_DETECTORS = (
    (
        IDENTIFIER,
        _build_weak_assignment_detector(
            "user", "user(?:name)?|login|account|client_?id", r"[\w@.-]", 2
        ),
    ),
    (
        IDENTIFIER,
        Detector("url_user", r"(?<=://)[^\s:/@]++(?=:[^\s:/@]++@)", marks=["://"]),
    ),
    (
        SECRET,
        _build_weak_assignment_detector(
            "passphrase", "pass(?:word|wd)?|pwd|secret|token", r"[^\s\"']", 4
        ),
    ),
    (
        SECRET,
        Detector(
            "url_password", r"(?<=\w:)(?<!mailto:)[^\s:/@]++(?=@\w)", marks=["://"]
        ),
    ),
    (
        SECRET,
        Detector("opaque", r"(?<![\w+/-])[\w+/-]{20,}+={0,2}", accepts=_looks_random),
    ),
    (
        ENDPOINT,
        Detector("url", r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", marks=["://"]),
    ),
    (
        ENDPOINT,
        _build_weak_assignment_detector(
            "host", "host(?:name)?|server|endpoint", r"[\w.:/-]", 3
        ),
    ),
)

PARAGRAPH_BREAK_DETECTOR = Detector("break", r"\n[ \t\r]*+\n")


def find_credentials(docs_df: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `spans`, and `text` with identifiers and secrets masked.

    A span is (start, end, kind, role, partners). Two parts are complementary if exactly one is a
    secret, they do not overlap, and no blank line separates them, regardless of distance.
    `partners` holds the nearest complementary part of each role as (start, end, kind); ties prefer
    strong parts, then earlier ones. A weak part is reported if it has a partner and does not
    overlap a strong part with the same role.

    Spans are sorted by start, end and kind; null and empty texts have none. See `carrel.llm.corpus`
    for the handling of null or duplicate ids, long texts, extra columns and empty input.
    """
    corpus_df = texts(docs_df)
    parts_df = materialize(_find_candidate_parts(corpus_df))
    confirmed_df = _link_parts(parts_df).filter(
        "strong OR (size(partners) > 0 AND NOT overshadowed)"
    )
    span = F.struct("start", "end", "kind", "role", "partners")
    spans_df = confirmed_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )

    joined_df = corpus_df.join(with_join_hint(materialize(spans_df)), "doc_id", "left")
    spans_to_mask = F.filter("spans", lambda part: part.role != ENDPOINT)
    masked_text = replace_spans(
        F.col("text"), spans_to_mask, lambda part: F.format_string("[%s]", part.role)
    )
    return joined_df.select(
        "doc_id", F.nvl("spans", F.array()).alias("spans"), masked_text.alias("text")
    )


def _find_candidate_parts(corpus_df: DataFrame) -> DataFrame:
    """Return one row per candidate part, with its paragraph index as `scope`."""
    text = F.col("text")

    def add_paragraph_index(spans: Column) -> Column:
        break_flags = F.transform(
            spans, lambda span: (span.kind == PARAGRAPH_BREAK_DETECTOR.kind).cast("int")
        )
        scopes = prefix_scan(break_flags, operator.add)
        return F.zip_with(
            spans, scopes, lambda span, scope: span.withField("scope", scope)
        )

    def assign_scopes(parts: Column) -> Column:
        spans = F.sort_array(F.concat(parts, PARAGRAPH_BREAK_DETECTOR.spans(text)))
        return F.when(F.size(parts) > 0, let(spans, add_paragraph_index))

    roles, detectors = zip(*STRONG_DETECTORS, *WEAK_DETECTORS)
    role_by_kind = F.map_from_arrays(
        F.lit([detector.kind for detector in detectors]), F.lit(list(roles))
    )
    kind = F.col("kind")
    return (
        corpus_df.select(
            "doc_id", F.inline(let(detect_spans(text, detectors), assign_scopes))
        )
        .filter(kind != PARAGRAPH_BREAK_DETECTOR.kind)
        .withColumn("role", role_by_kind[kind])
        .withColumn(
            "strong", kind.isin([detector.kind for _, detector in STRONG_DETECTORS])
        )
        .drop("value")
    )


def _link_parts(parts_df: DataFrame) -> DataFrame:
    """Add `partners`, and flag parts that overlap a strong part of their role as `overshadowed`.

    Runs a sweep line over each paragraph's span boundaries, once in each direction. For each role,
    a part looks up the nearest preceding part at its start and the nearest following part at its
    end, which avoids a pairwise self-join.
    """
    start, end, role, is_strong, is_start = map(
        F.col, ("start", "end", "role", "strong", "opens")
    )
    boundaries_df = parts_df.withColumn("opens", F.explode(F.lit([True, False])))
    boundaries_df = boundaries_df.withColumn(
        "at", F.when(is_start, start).otherwise(end)
    )

    # Ends sort before starts at the same offset, because adjacent parts do not overlap.
    running_window = Window.partitionBy("doc_id", "scope").rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward_window = running_window.orderBy("at", "opens")
    backward_window = running_window.orderBy(F.desc("at"), F.desc("opens"))

    def find_nearest_partner(target_role: str) -> Column:
        def find_nearest(
            window: WindowSpec, is_near_edge: Column, position: Column
        ) -> Column:
            part = F.struct("start", "end", "kind").alias("part")
            candidate = F.struct(
                position.alias("gap"), (~is_strong).alias("weak"), part
            )
            nearest = F.min(
                F.when(is_near_edge & (role == target_role), candidate)
            ).over(window)
            return nearest.withField("gap", nearest.gap - position)

        preceding = find_nearest(forward_window, ~is_start, -F.col("at"))
        following = find_nearest(backward_window, is_start, F.col("at"))
        is_complementary = (role == SECRET) != F.lit(target_role == SECRET)
        return F.when(
            is_complementary, F.when(is_start, preceding).otherwise(following)
        )

    def get_max_strong_end(target_role: str) -> Column:
        strong_end = F.when(is_start & is_strong & (role == target_role), end)
        return F.when(role == target_role, F.max(strong_end).over(forward_window))

    annotated_df = boundaries_df.select(
        "*",
        *[
            find_nearest_partner(target_role).alias(target_role)
            for target_role in ROLES
        ],
        F.coalesce(*map(get_max_strong_end, ROLES), F.lit(0)).alias("covered_to"),
    )
    return annotated_df.groupBy(
        "doc_id", "scope", "start", "end", "kind", "role", "strong"
    ).agg(
        F.array_compact(
            F.array(*[F.min(target_role).part for target_role in ROLES])
        ).alias("partners"),
        F.bool_or(F.col("covered_to") > start).alias("overshadowed"),
    )
