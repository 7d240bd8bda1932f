"""Redact personal data and the terms that could be used to infer it.

Direct identifiers, and any names the caller lists, are protected entities. An entity c has
information content IC(c) = -log p(c), of which a term t discloses PMI(c; t) = log p(c|t) / p(c). A
term that discloses nearly all of an entity's information is a proxy for that entity, so every
occurrence is generalised or removed (Sánchez and Batet, "C-sanitized: a privacy model for document
redaction and sanitization", 2016). Probabilities are estimated from the full corpus.

A term is a lowercased word with leading and trailing punctuation stripped.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs
from tarebook.llm.batches import (
    apply_kernel,
    flat_map_kernel,
    temp_column_name,
    clean_text_column,
)
from tarebook.llm.identifiers import (
    EMBEDDED_NUMBER_FINDERS,
    IDENTIFIER_FINDERS,
    extract_digits,
)
from tarebook.llm.spans import Finder, Span, coverage_mask, find_spans
from tarebook.llm.words import (
    WHITESPACE,
    Words,
    lengths_to_offsets,
    to_list_array,
    factorize,
    shingle_hashes,
)
from tarebook.operators.components import connected_components
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.sizing import Measured, checkpoint, measure
from tarebook.session import broadcast_bytes

REMOVED = "[REMOVED]"

_SHINGLE_WORDS = 5
_SKETCH_HASHES = 64
_SKETCH_KEYS = 4
_EDGE_PUNCTUATION = string.punctuation + "¡«»¿‘’“”„…"
_WORD = re.compile(f"[^{WHITESPACE}]+")
_DISCLOSURE_SCHEMA = "term STRING, entity STRING, sightings LONG, disclosure DOUBLE"
_MENTION_SCHEMA = (
    "family LONG, sketch ARRAY<LONG>, entities ARRAY<STRING>, terms STRING"
)
_TERM_FAMILIES_SCHEMA = "term STRING, families ARRAY<LONG>"
_RESULT_SCHEMA = (
    "spans ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG>>, rewritten STRING"
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """Protected entities and disclosure thresholds for sanitisation.

    Attributes:
        protected: Case-insensitive words and phrases to protect in addition to direct identifiers.
        broader: A taxonomy mapping lowercase terms to more general ones. A risky term is replaced
            with its nearest non-risky ancestor, or `REMOVED` if it has none.
        max_disclosure: A term is risky if it discloses at least this fraction of an entity's
            information content.
        min_sightings: Minimum independent co-occurrences needed to associate a term with an entity.
            Without it, any rare word seen once with an identifier would appear to disclose it.
    """

    protected: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    max_disclosure: float = 0.9
    min_sightings: float = 3.0


def find_disclosing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the `(term, entity, sightings, disclosure)` rows that meet the policy's thresholds.

    A sighting is a co-occurrence of a term and an entity in the same document, at any distance.

    Duplicates are not independent evidence, so documents are grouped into families by their minimum
    shingle hash. Each family counts once towards `sightings`, term and entity frequencies, and the
    corpus size. An edit can change that hash, so the families of near-duplicates that contain a
    frequent entity are merged.
    """
    texts = docs.select(clean_text_column().alias("text"))
    mention_docs = checkpoint(
        flat_map_kernel(
            texts, partial(_extract_mention_features, policy), _MENTION_SCHEMA
        )
        .distinct()
        .withColumn("doc", F.monotonically_increasing_id())
    )
    doc_entities = _filter_frequent_entities(mention_docs, policy)
    if doc_entities.count:
        merges = _cluster_near_duplicates(
            skew_aware_join(mention_docs, doc_entities.select("doc"), ["doc"], "semi")
        )
        mention_docs = _merge_families(mention_docs, merges)
        doc_entities = _filter_frequent_entities(mention_docs, policy)
    if not doc_entities.count:
        return docs.sparkSession.createDataFrame([], _DISCLOSURE_SCHEMA)
    doc_terms = _uses(
        skew_aware_join(mention_docs, doc_entities.select("doc"), ["doc"], "semi")
    )
    candidate_terms = measure(
        _find_frequent_keys(doc_terms, ["term"], "families", policy).select("term")
    )

    # A term in t of n families can disclose a fraction d of an entity in e families only if
    # t <= e^d * n^(1 - d). The document count is an upper bound on n.
    threshold = min(max(policy.max_disclosure, 0), 1)
    max_families = math.ceil(
        doc_entities.facts["most"] ** threshold * docs.count() ** (1 - threshold)
    )
    background_terms = flat_map_kernel(
        texts,
        partial(_collect_term_families, policy, max_families),
        _TERM_FAMILIES_SCHEMA,
    )
    term_families = background_terms.union(
        _uses(mention_docs).selectExpr("term", "array(family)")
    )
    term_counts = measure(
        skew_aware_join(term_families, candidate_terms, ["term"], "semi")
        .selectExpr("term", "explode_outer(families) AS family")
        .transform(_merge_families, merges)
        .distinct()
        .groupBy("term")
        .agg(
            *exprs(
                "count(family) AS term_families", "any(family IS NULL) AS too_common"
            )
        ),
        corpus=F.max("term_families"),
    )
    rare_terms = term_counts.where(
        f"term <> '' AND NOT too_common AND term_families <= {max_families}"
    )
    information = F.log(F.lit(term_counts.facts["corpus"]) / F.col("entity_families"))

    def disclosure_ratio(sightings_expr: str) -> Column:
        return F.try_divide(
            F.expr(f"ln({sightings_expr} / term_families)") + information, information
        )

    pairs = skew_aware_join(
        skew_aware_join(doc_terms, rare_terms, ["term"]),
        doc_entities,
        ["doc"],
        fans_out=True,
    ).where(
        disclosure_ratio("least(term_families, entity_families)")
        >= policy.max_disclosure
    )
    keys = ["term", "entity", "term_families", "entity_families"]
    return (
        _find_frequent_keys(pairs, keys, "sightings", policy)
        .select(
            "term",
            "entity",
            "sightings",
            disclosure_ratio("sightings").alias("disclosure"),
        )
        .where(F.col("disclosure") >= policy.max_disclosure)
    )


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    risky: DataFrame | None = None,
) -> DataFrame:
    """Add or replace the `spans` and `sanitised` columns, derived from `text`.

    Spans are `(kind, start, end)` with code point offsets, sorted by kind and then start. The kinds
    are `email`, `ip`, `card` and `phone`, which may overlap each other; `number`, a card or phone
    number embedded in other digits; `entity`, a name in the policy; and `term`. The first five are
    replaced with a placeholder for their kind, such as `[EMAIL]`. The `term` column of `risky`
    lists the terms to redact, and defaults to the result of `find_disclosing_terms` on `docs`.

    Texts with nothing to redact, including null or empty ones, have no spans and are unchanged.
    No rows are dropped, long texts are scanned in full, and identical texts give identical output.
    """
    result_col = temp_column_name()
    result = F.col(result_col)
    outputs = {
        "spans": result["spans"],
        "sanitised": F.coalesce(result["rewritten"], "text"),
    }
    return (
        _with_sanitised_result(docs, result_col, policy, risky)
        .withColumns(outputs)
        .drop(result_col)
    )


def replace_with_sanitised_text(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Replace `text` with its sanitised version, preserving all rows and other columns."""
    result_col = temp_column_name()
    sanitised_text = F.coalesce(F.col(result_col)["rewritten"], "text")
    return (
        _with_sanitised_result(docs, result_col, policy, None)
        .withColumn("text", sanitised_text)
        .drop(result_col)
    )


def _find_frequent_keys(
    rows: DataFrame, keys: list[str], count_col: str, policy: SanitisationPolicy
) -> DataFrame:
    """Return the keys found in at least `min_sightings` families, with the count in `count_col`."""
    family_counts = rows.groupBy(*keys).agg(F.count_distinct("family").alias(count_col))
    return family_counts.where(F.col(count_col) >= policy.min_sightings)


def _filter_frequent_entities(
    mention_docs: DataFrame, policy: SanitisationPolicy
) -> Measured:
    """Return document-entity pairs for the entities found in at least `min_sightings` families."""
    doc_entities = mention_docs.selectExpr(
        "doc", "family", "explode(entities) AS entity"
    )
    frequent_entities = _find_frequent_keys(
        doc_entities, ["entity"], "entity_families", policy
    )
    frequent_mentions = skew_aware_join(
        doc_entities.drop("family"), frequent_entities, ["entity"]
    )
    return measure(frequent_mentions, most=F.max("entity_families"))


def _cluster_near_duplicates(mention_docs: DataFrame) -> Measured:
    """Assign a connected `component` to families whose sketches share over half their hashes.

    Sketches are bucketed by each of their first hashes and compared only with the bucket's minimum
    sketch, which avoids an all-pairs comparison.
    """
    bucket_key_expr = f"explode(slice(sketch, 1, {_SKETCH_KEYS})) AS shingle"
    keyed_sketches = checkpoint(mention_docs.select("sketch").distinct()).selectExpr(
        "sketch", bucket_key_expr
    )
    buckets = keyed_sketches.groupBy("shingle").agg(
        *exprs("min(sketch) AS leader", "count(*) AS members")
    )
    edges = (
        skew_aware_join(keyed_sketches, buckets.where("members > 1"), ["shingle"])
        .where(
            "2 * size(array_intersect(sketch, leader)) > greatest(size(sketch), size(leader))"
        )
        .selectExpr("sketch[0] AS a", "leader[0] AS b")
    )
    return measure(connected_components(edges).withColumnRenamed("node", "family"))


def _merge_families(rows: DataFrame, merges: Measured) -> DataFrame:
    joined = skew_aware_join(rows, merges, ["family"], "left")
    return joined.withColumn("family", F.coalesce("component", "family")).drop(
        "component"
    )


def _uses(mention_docs: DataFrame) -> DataFrame:
    return mention_docs.selectExpr(
        "doc", "family", "explode(split(terms, ' ')) AS term"
    )


def _with_sanitised_result(
    docs: DataFrame,
    result_col: str,
    policy: SanitisationPolicy,
    risky: DataFrame | None,
) -> DataFrame:
    """Add the result struct, broadcasting the risky terms if they fit and joining them otherwise."""
    spark = docs.sparkSession
    risky = find_disclosing_terms(docs, policy) if risky is None else risky
    terms = measure(risky.select("term").where("term <> ''").distinct())
    if terms.bytes <= broadcast_bytes(spark):
        global_terms = terms.rows.toArrow()["term"].to_pylist()
        rows = docs.withColumn(result_col, F.lit(None).cast("array<string>"))
    else:
        global_terms = []
        rows = _join_document_terms(docs, result_col, terms)
    broadcast_terms = spark.sparkContext.broadcast(pa.array(global_terms, pa.string()))
    safe_ancestors = _find_safe_ancestors(policy, terms.rows)

    def kernel(texts: pa.Array, doc_terms: pa.Array) -> tuple[list, list]:
        risky_terms = pa.concat_arrays(
            [broadcast_terms.value, doc_terms.flatten().cast(pa.string())]
        )
        return _sanitise_batch(texts, risky_terms, policy, safe_ancestors)

    return rows.withColumn(
        result_col,
        apply_kernel(
            spark, kernel, _RESULT_SCHEMA, clean_text_column(), F.col(result_col)
        ),
    )


def _join_document_terms(docs: DataFrame, terms_col: str, terms: Measured) -> DataFrame:
    # Hash collisions are harmless: they only add extra risky terms to a text's lookup list.
    join_key = F.xxhash64(clean_text_column()).alias("key")
    extracted_terms = apply_kernel(
        docs.sparkSession, _list_terms, "terms ARRAY<STRING>", clean_text_column()
    )
    doc_terms = docs.select(join_key, extracted_terms.alias("own")).selectExpr(
        "key", "explode(own.terms) AS term"
    )
    risky_doc_terms = skew_aware_join(doc_terms, terms, ["term"], "semi")
    terms_by_key = risky_doc_terms.groupBy("key").agg(
        F.collect_set("term").alias(terms_col)
    )
    keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
    return skew_aware_join(keyed_docs, terms_by_key, ["key"], "left").select(
        "row.*", terms_col
    )


def _normalise_terms(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, _EDGE_PUNCTUATION))


def _distinct_terms(texts: pa.Array) -> Words:
    """Return the distinct terms of each text."""
    words = Words.of(texts)
    terms = words.respelled(_normalise_terms(words.distinct))
    packed_pairs = np.sort(terms.owners << 32 | terms.ids)
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    offsets = np.searchsorted(packed_pairs, np.arange(len(texts) + 1) << 32)
    return Words(terms.distinct, packed_pairs.astype(np.int32), offsets)


def _compute_family_hashes(texts: pa.Array) -> np.ndarray:
    """Return the minimum shingle hash of each text."""
    hashes, row_indices = shingle_hashes(texts, _SHINGLE_WORDS)
    families = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(families, row_indices, hashes.view(np.int64))
    return families


def _collect_term_families(
    policy: SanitisationPolicy, most: int, texts: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """Build an inverted index from terms to families, over the texts that contain no entities.

    The empty term maps to every family. Any other term found in more than `most` families in this
    batch alone maps to an empty list.
    """
    texts = texts.filter(
        ~np.isin(np.arange(len(texts)), list(_find_mentions(texts, policy)))
    )
    families, family_indices = factorize(_compute_family_hashes(texts))
    terms = _distinct_terms(texts)
    packed_pairs = np.sort(
        terms.ids.astype(np.int64) << 32 | family_indices[terms.owners]
    )
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    counts = np.bincount(packed_pairs >> 32, minlength=len(terms.distinct))
    packed_pairs = packed_pairs[counts[packed_pairs >> 32] <= most]
    counts = np.where(counts <= most, counts, 0)
    postings = np.append(families[packed_pairs.astype(np.int32)], families)
    return (
        pa.concat_arrays([terms.distinct, pa.array([""])]),
        to_list_array(postings, lengths_to_offsets(np.append(counts, len(families)))),
    )


def _list_terms(texts: pa.Array) -> list[pa.Array]:
    terms = _distinct_terms(texts)
    return [to_list_array(terms.distinct.take(terms.ids), terms.bounds)]


def _find_mentions(
    texts: pa.Array, policy: SanitisationPolicy
) -> dict[int, list[Span]]:
    """Return the spans of protected entities by row index, omitting texts that have none."""
    finders = [*IDENTIFIER_FINDERS, *EMBEDDED_NUMBER_FINDERS]
    if names := sorted(filter(None, policy.protected), key=len, reverse=True):
        alternation = "|".join(map(re.escape, names))
        pattern = re.compile(rf"(?<!\w)(?:{alternation})(?!\w)", re.IGNORECASE)
        finders.append(Finder("entity", pattern, f"(?i){alternation}"))
    kind_order = [finder.kind for finder in finders]
    spans_by_row = find_spans(texts, finders)
    for row, spans in spans_by_row.items():
        is_covered = coverage_mask(
            [s for s in spans if s.kind != "number"], max(s.end for s in spans)
        )
        filtered_spans = (
            s
            for s in spans
            if s.kind != "number" or not is_covered[s.start : s.end].all()
        )
        spans_by_row[row] = sorted(
            filtered_spans, key=lambda span: (kind_order.index(span.kind), span.start)
        )
    return spans_by_row


def _find_terms_outside_mentions(
    text: str, mentions: list[Span]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the terms that do not overlap any mention, with their start and end offsets."""
    starts = np.array([match.start() for match in _WORD.finditer(text)], np.int64)
    words = pa.array(_WORD.findall(text), pa.string())
    ends = starts + pc.utf8_length(pc.utf8_rtrim(words, _EDGE_PUNCTUATION)).to_numpy()
    starts = ends - pc.utf8_length(pc.utf8_trim(words, _EDGE_PUNCTUATION)).to_numpy()
    coverage_cumsum = np.append(0, coverage_mask(mentions, len(text)).cumsum())
    is_outside = (starts < ends) & (coverage_cumsum[starts] == coverage_cumsum[ends])
    return (
        _normalise_terms(words.filter(is_outside)),
        starts[is_outside],
        ends[is_outside],
    )


def _extract_mention_features(
    policy: SanitisationPolicy, texts: pa.Array
) -> tuple[list, list, list, list]:
    """Return the family, sketch, entities and terms of each text that contains an entity.

    A sketch holds the bottom-k shingle hashes in ascending order. Terms are space-separated and
    start with the empty term, a sentinel used to compute the corpus size.
    """
    mentions = _find_mentions(texts, policy)
    mention_texts = texts.take(pa.array(list(mentions), pa.int64()))
    entities, terms = [], []
    for text, spans in zip(mention_texts.to_pylist(), mentions.values()):
        entities.append(sorted({_normalise_entity(text, span) for span in spans}))
        terms.append(
            " ".join(
                ["", *_find_terms_outside_mentions(text, spans)[0].unique().to_pylist()]
            )
        )
    hashes, row_indices = shingle_hashes(mention_texts, _SHINGLE_WORDS)
    hashes = hashes.view(np.int64)[np.argsort(row_indices, kind="stable")]
    row_ranges = pairwise(lengths_to_offsets(np.bincount(row_indices)))
    sketches = [
        np.unique(hashes[start:stop])[:_SKETCH_HASHES] for start, stop in row_ranges
    ]
    return [sketch[0] for sketch in sketches], sketches, entities, terms


def _normalise_entity(text: str, span: Span) -> str:
    span_text = text[span.start : span.end]
    return (
        extract_digits(span_text)
        if span.kind in ("card", "phone", "number")
        else span_text.lower()
    )


def _sanitise_batch(
    texts: pa.Array,
    risky: pa.Array,
    policy: SanitisationPolicy,
    safe_ancestors: Mapping[str, str],
) -> tuple[list, list]:
    spans_by_row = _find_mentions(texts, policy)
    if len(risky):
        words = Words.of(texts)
        batch_terms = _normalise_terms(words.distinct)
        is_risky = pc.is_in(batch_terms, risky).to_numpy(zero_copy_only=False)
        risky_batch_terms = batch_terms.filter(is_risky)
        for row in np.flatnonzero(words.total(is_risky)).tolist():
            terms, starts, ends = _find_terms_outside_mentions(
                texts[row].as_py(), spans_by_row.setdefault(row, [])
            )
            match_indices = np.flatnonzero(pc.is_in(terms, risky_batch_terms))
            spans_by_row[row] += [
                Span("term", int(starts[i]), int(ends[i])) for i in match_indices
            ]

    redacted = {
        row: _redact_spans(texts[row].as_py(), spans, safe_ancestors)
        for row, spans in spans_by_row.items()
    }
    rows = range(len(texts))
    return [spans_by_row.get(row, []) for row in rows], [
        redacted.get(row) for row in rows
    ]


def _find_safe_ancestors(
    policy: SanitisationPolicy, risky: DataFrame
) -> dict[str, str]:
    """Map each taxonomy term to its nearest ancestor that is neither risky nor protected."""
    if not policy.broader:
        return {}
    ancestors = pa.table({"term": pa.array(list(policy.broader.values()), pa.string())})
    ancestors_df = F.broadcast(risky.sparkSession.createDataFrame(ancestors))
    unsafe_terms = set(
        risky.join(ancestors_df, "term", "semi").toArrow()["term"].to_pylist()
    )
    unsafe_terms.update(name.lower() for name in policy.protected)
    safe_ancestors = {}
    for term, ancestor in policy.broader.items():
        visited = {term}
        while ancestor in unsafe_terms and ancestor not in visited:
            visited.add(ancestor)
            ancestor = policy.broader.get(ancestor)
        if ancestor is not None and ancestor not in visited:
            safe_ancestors[term] = ancestor
    return safe_ancestors


def _redact_spans(
    text: str, spans: list[Span], safe_ancestors: Mapping[str, str]
) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if end > cursor:
            parts.append(text[cursor:start])
            if kind in ("entity", "term"):
                parts.append(safe_ancestors.get(text[start:end].lower(), REMOVED))
            else:
                parts.append(f"[{kind.upper()}]")
            cursor = end
    return "".join([*parts, text[cursor:]])
