"""Redact personal data (PII) and the terms from which it could be inferred.

Regular expressions detect the protected entities: emails, IP addresses, card and phone numbers.
Masking them is not enough if, for example, a surname co-occurs with the same number throughout the
corpus. A term t is considered to disclose an entity c when their pointwise mutual information (PMI)
covers nearly all of the entity's information content,

    PMI(c; t) = log(p(c, t) / (p(c) p(t)))  >=  -log p(c) / strictness,

with all probabilities estimated from document frequencies (Sánchez and Batet, "C-sanitized: a
privacy model for document redaction and sanitization", 2016). A disclosing term is replaced by its
generalisation, or removed if the generalisation also discloses the entity.

Every term-entity pair is covered, but few are generated. A term that co-occurs with an entity in
only one text discloses it only if it would also disclose that text's rarest entity, which can be
tested without generating pairs. A term that co-occurs in several texts must do so in at least one
besides the entity's longest. A long text such as an address directory is therefore checked only for
candidate pairs found in other texts, and its duplicates are processed as a single text.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.corpus import texts
from carrel.llm.spans import Detector, detect_spans, let, replace_spans, prefix_scan
from carrel.operators.core.joins import (
    lookup_join,
    get_shuffle_partitions,
    with_join_hint,
)
from carrel.operators.core.sieve import Sieve
from carrel.sources.scratch import materialize, release, short_lived_shuffles


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), compute_luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return (F.length(_extract_digits(value)) <= 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Lookbehinds anchor matches to the start of a run, and possessive quantifiers prevent backtracking.
# Neither changes the results, but they avoid quadratic time and stack overflows on long runs.
ENTITY_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marks=["@"],
    ),
    Detector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", accepts=_is_ip_address
    ),
    Detector("card", r"[0-9](?:[ -]?[0-9]){12,}+", accepts=_is_card),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", marks=["+"], accepts=_is_phone),
)

TERM_DETECTOR = Detector("term", r"[\p{L}\p{M}\p{N}]+")

# Approximate number of entities per salt bucket (lane) when generating a text's term-entity pairs.
LANE_ENTITIES = 64


def by_initials(term: Column) -> Column:
    """Generalise a term to its first two characters plus `*`, or just `*` if it has at most two."""
    return F.concat(
        F.when(F.length(term) > 2, F.substring(term, 1, 2)).otherwise(""), F.lit("*")
    )


def sanitise(
    docs: DataFrame,
    *,
    strictness: float = 1.25,
    generalise: Callable[[Column], Column] = by_initials,
    entities: Sequence[Detector] = ENTITY_DETECTORS,
    everywhere: bool = False,
) -> DataFrame:
    """Return each document's `doc_id`, `spans` (start, end, kind, replacement) and redacted `text`.

    A term and an entity co-occur in any document that contains both, regardless of distance. Every
    pair is considered, so a term unique to one document discloses that document's entities.
    A `strictness` of 1 flags only terms that fully imply the entity; higher values flag more.
    In a document that mentions an entity, every occurrence of its disclosing terms outside the
    mentions becomes a span of kind `term`. `generalise` maps a lowercase term to a broader one, or
    to null if there is none.

    With `everywhere`, a term that discloses any entity is also redacted in documents that do not
    mention the entity, since the term could otherwise link them to it. In this mode, spans are
    computed without shuffling any text. Also selecting the redacted `text` shuffles the texts once
    if the spans are too large to broadcast.

    Documents with nothing to redact, including null and empty texts, get no spans and keep their
    text. Spans of different kinds may overlap; they are sorted by start, end and kind. The
    disclosure threshold is inclusive. See `carrel.llm.corpus` for the handling of null or duplicate
    ids, long texts, extra columns and empty tables.
    """
    corpus = texts(docs)
    annotated = corpus.withColumn("mentions", detect_spans(F.col("text"), entities))
    pii_docs = annotated.filter(F.size("mentions") > 0).withColumn(
        "digest", F.sha2("text", 256)
    )
    pii_docs = materialize(pii_docs)

    with short_lived_shuffles(docs.sparkSession):
        disclosing_forms = _find_disclosing_forms(
            corpus, pii_docs, generalise, strictness
        )

    masks = F.transform(
        "mentions",
        lambda span: span.withField(
            "replacement", F.format_string("[%s]", span.kind)
        ).dropFields("value"),
    )
    redacted_text = replace_spans(
        F.col("text"), F.col("spans"), lambda span: span.replacement
    )

    def redact(df: DataFrame, has_terms: Column, term_spans: Column) -> DataFrame:
        unmasked_terms = F.when(
            has_terms, _filter_unmasked_terms(masks, term_spans)
        ).otherwise(F.array())
        spans = F.sort_array(F.concat(masks, unmasked_terms)).alias("spans")
        return df.select("doc_id", spans, "text").withColumn("text", redacted_text)

    if everywhere:
        spans_by_doc = _locate_disclosing_terms(corpus, disclosing_forms, generalise)
        joined = annotated.join(with_join_hint(spans_by_doc), "doc_id", "left")
        return redact(joined, F.col("terms").isNotNull(), F.col("terms"))
    joined = pii_docs.join(with_join_hint(disclosing_forms), "digest", "left")
    clean_docs = annotated.filter(F.size("mentions") == 0).select(
        "doc_id", F.array().alias("spans"), "text"
    )
    return redact(
        joined, F.col("forms").isNotNull(), _build_term_spans(generalise)
    ).unionByName(clean_docs)


def _normalise_entity(mention: Column) -> Column:
    """Hash a mention's kind and normalised value so formatting variants share one entity key."""
    digits = F.when(mention.kind.isin("card", "phone"), _extract_digits(mention.value))
    return F.xxhash64(mention.kind, digits.otherwise(F.lower(mention.value)))


def _find_entity_mentions(unique_docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id` and `entity`, with the number of `copies` of the text.

    `with_entity` is the entity's document frequency, and `longest` is the id of its longest text.
    Entities that occur in exactly the same texts are disclosed by the same terms, so they are
    merged into one, keyed by a hash of those texts' ids.
    """
    entity_key = F.explode(
        F.array_distinct(F.transform("mentions", _normalise_entity))
    ).alias("entity")
    mentions = unique_docs.select("doc_id", "copies", "length", entity_key)
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.max_by("doc_id", F.struct("length", "doc_id")).alias("longest"),
        F.bit_xor(F.xxhash64("doc_id")).alias("texts"),
    )
    enriched = lookup_join(mentions, entity_stats, ["entity"]).withColumn(
        "entity", F.col("texts")
    )
    return enriched.select(
        "doc_id", "copies", "entity", "with_entity", "longest"
    ).distinct()


def _extract_term_forms(
    docs: DataFrame, generalise: Callable[[Column], Column]
) -> DataFrame:
    """Return a (`doc_id`, `form`) row per distinct lowercase term or generalisation in each text."""
    terms = F.transform(
        F.array_distinct(F.regexp_extract_all("text", F.lit(TERM_DETECTOR.pattern), 0)),
        lambda term: F.lower(term),
    )
    forms = let(
        terms,
        lambda doc_terms: F.array_union(
            doc_terms, F.transform(doc_terms, lambda t: generalise(t))
        ),
    )
    return docs.select("doc_id", F.explode(forms).alias("form")).dropna(subset="form")


def _find_disclosing_forms(
    corpus: DataFrame,
    pii_docs: DataFrame,
    generalise: Callable[[Column], Column],
    strictness: float,
) -> DataFrame:
    """Return the sorted disclosing `forms` for each text `digest`, omitting texts with none."""
    information_content = F.log2(F.lit(corpus.count()) / F.col("with_entity"))

    def is_disclosing(cooccurrence_count: Column) -> Column:
        pmi = information_content + F.log2(cooccurrence_count / F.col("with_form"))
        return (pmi > 0) & (pmi >= information_content / strictness)

    digest_stats = materialize(
        pii_docs.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.max(F.octet_length("text")).alias("length"),
        )
    )
    unique_docs = pii_docs.join(with_join_hint(digest_stats.drop("digest")), "doc_id")
    mentions = materialize(_find_entity_mentions(unique_docs))

    # Co-occurrences cannot exceed the entity's count, so terms above this frequency cannot disclose.
    max_doc_freq = F.ceil(
        F.col("with_entity") * F.pow(2, information_content * (1 - 1 / strictness))
    )
    doc_stats = mentions.groupBy("doc_id", "copies").agg(
        F.min("with_entity").alias("with_entity"),
        F.max(max_doc_freq).alias("reach"),
        F.ceil(F.count_if(F.col("doc_id") != F.col("longest")) / LANE_ENTITIES).alias(
            "lanes"
        ),
    )
    form_doc_freqs = (
        _extract_term_forms(corpus, generalise)
        .groupBy("form")
        .agg(F.count("*").alias("with_form"))
    )
    terms = materialize(
        lookup_join(
            _extract_term_forms(unique_docs, generalise), form_doc_freqs, ["form"]
        )
        .join(doc_stats, "doc_id")
        .filter(F.col("with_form") <= F.col("reach"))
        .withColumn("is_sure", is_disclosing(F.col("copies")))
        .drop("with_entity", "reach")
    )

    pairs = _find_cooccurring_pairs(
        terms, mentions, is_disclosing(F.least("with_entity", "with_form"))
    )
    disclosing_pairs = (
        pairs.groupBy("entity", "form", "with_entity", "with_form")
        .agg(F.sum("copies").alias("with_both"))
        .filter(is_disclosing(F.col("with_both")))
        .select("entity", "form")
    )
    matched_forms = lookup_join(pairs, disclosing_pairs, ["entity", "form"]).select(
        "doc_id", "form"
    )
    forms_by_doc = matched_forms.union(
        terms.filter("is_sure").select(matched_forms.columns)
    ).groupBy("doc_id")
    disclosing_forms = forms_by_doc.agg(
        F.sort_array(F.collect_set("form")).alias("forms")
    )
    disclosing_forms = materialize(
        disclosing_forms.join(digest_stats, "doc_id").select("digest", "forms")
    )
    release(digest_stats, mentions, terms)
    return disclosing_forms


def _choose_replacements(
    disclosing_forms: DataFrame, generalise: Callable[[Column], Column]
) -> DataFrame:
    """Return a `replacement` for each `form` that discloses an entity in any text.

    The replacement is the form's generalisation, or an empty string if that is null or disclosing.
    """
    distinct_forms = disclosing_forms.select(
        F.explode("forms").alias("form")
    ).distinct()
    unsafe_forms = distinct_forms.select(
        F.col("form").alias("broader"), F.lit(True).alias("discloses")
    )
    generalised = distinct_forms.withColumn("broader", generalise(F.col("form")))
    replacement = F.coalesce(
        F.when(F.col("discloses").isNull(), F.col("broader")), F.lit("")
    )
    flagged = lookup_join(generalised, unsafe_forms, ["broader"], "left")
    return flagged.select("form", replacement.alias("replacement"))


def _locate_disclosing_terms(
    corpus: DataFrame,
    disclosing_forms: DataFrame,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Find disclosing terms across the corpus and return their spans as `terms` per `doc_id`.

    Documents with no matches are omitted. Spans are extracted during the scan to avoid shuffling
    the text.
    """
    tokens = corpus.select("doc_id", F.inline(TERM_DETECTOR.spans(F.col("text"))))
    tokens = tokens.select("doc_id", "start", "end", F.lower("value").alias("form"))
    span = F.struct(
        "start", "end", F.lit(TERM_DETECTOR.kind).alias("kind"), "replacement"
    )
    with short_lived_shuffles(corpus.sparkSession):
        replacements = materialize(_choose_replacements(disclosing_forms, generalise))
        prefilter = Sieve.of(replacements.select("form"))
        matched_tokens = lookup_join(prefilter.matches(tokens), replacements, ["form"])
        spans_by_doc = materialize(
            matched_tokens.groupBy("doc_id").agg(F.collect_list(span).alias("terms"))
        )
    release(replacements, prefilter.words)
    return spans_by_doc


def _find_cooccurring_pairs(
    terms: DataFrame, mentions: DataFrame, can_disclose: Column
) -> DataFrame:
    """Return candidate (entity, form) pairs, with one row per text in which they co-occur.

    Covers at least the pairs that satisfy `can_disclose`, co-occur in several texts, and have a
    form that is still undecided (not `is_sure`) in some text.
    """
    undecided_forms = (
        terms.filter("NOT is_sure AND with_form > copies").select("form").distinct()
    )
    salt_counts = terms.filter(F.col("lanes") > 0).select("doc_id", "lanes").distinct()
    replicated_forms = lookup_join(
        terms.filter(F.col("lanes") > 0), undecided_forms, ["form"], "left_semi"
    ).withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
    salted_entities = (
        mentions.filter(F.col("doc_id") != F.col("longest"))
        .join(salt_counts, "doc_id")
        .selectExpr(
            "doc_id", "pmod(entity, lanes) AS lane", "entity", "with_entity", "longest"
        )
    )
    # Salt buckets are small but expensive to join, so set the partition count explicitly.
    join_keys = ["doc_id", "lane"]
    n_partitions = get_shuffle_partitions(terms)
    pairs = replicated_forms.repartition(n_partitions, *join_keys).join(
        salted_entities.repartition(n_partitions, *join_keys), join_keys
    )
    pair_columns = ["doc_id", "copies", "entity", "form", "with_entity", "with_form"]
    pairs = materialize(pairs.filter(can_disclose).select(*pair_columns, "longest"))
    longest_doc_candidates = pairs.selectExpr(
        "longest AS doc_id", "entity", "form", "with_entity"
    ).distinct()
    return pairs.select(pair_columns).union(
        longest_doc_candidates.join(terms, ["doc_id", "form"]).select(pair_columns)
    )


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Check by binary search whether a sorted, non-empty array contains `value` (null if null)."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + F.call_function("shiftleft", F.lit(1), exponent)
            return F.when(
                F.get(sorted_array, next_index) <= target, next_index
            ).otherwise(index)

        exponents = F.sequence(F.log2(F.size(sorted_array)).cast("int"), F.lit(0))
        return F.get(sorted_array, F.aggregate(exponents, F.lit(0), advance)) == target

    return let(value, binary_search)


def _filter_unmasked_terms(masks: Column, term_spans: Column) -> Column:
    """Return the term spans that do not start inside any of the document's entity `masks`."""

    def is_term(span: Column) -> Column:
        return span.kind == TERM_DETECTOR.kind

    def filter_unmasked(spans: Column) -> Column:
        mask_ends = F.transform(
            spans, lambda span: F.when(is_term(span), 0).otherwise(span.end)
        )
        return let(
            prefix_scan(mask_ends, F.greatest),
            lambda max_mask_ends: F.filter(
                spans,
                lambda span, i: is_term(span) & (span.start >= F.get(max_mask_ends, i)),
            ),
        )

    keyed_spans = F.transform(
        F.concat(masks, term_spans),
        lambda span: F.struct(span.start, is_term(span), span.alias("item")),
    )
    return let(F.sort_array(keyed_spans).item, filter_unmasked)


def _build_term_spans(generalise: Callable[[Column], Column]) -> Column:
    """Build a replacement span for each occurrence of a document's disclosing `forms`."""
    forms = F.col("forms")

    def add_replacement(span: Column) -> Column:
        generalised = generalise(F.lower(span.value))
        replacement = F.when(
            ~_sorted_array_contains(generalised, forms), generalised
        ).otherwise("")
        return span.withField("replacement", replacement).dropFields("value")

    matched_spans = F.filter(
        TERM_DETECTOR.spans(F.col("text")),
        lambda span: _sorted_array_contains(F.lower(span.value), forms),
    )
    return F.transform(matched_spans, add_replacement)
