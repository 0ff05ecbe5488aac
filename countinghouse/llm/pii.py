"""Detect and redact personal data (PII) using weak supervision.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each one.
Expectation-maximisation estimates each labeler's reliability from their agreement across the
corpus. The resulting soft labels train a span classifier that also uses the span's kind and shape
features. It can therefore detect spans with no positive votes, provided nearly all similar spans
are PII. Texts and candidates are processed using only column expressions.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from countinghouse.functions.expressions import nested_literal, bind_once
from countinghouse.llm import weak_supervision
from countinghouse.llm.documents import select_document_texts, deduplicate_by_doc_id
from countinghouse.llm.pii_kinds import (
    IMPERSONAL_CUES,
    IMPERSONAL_WORDS,
    PII_KINDS,
    PiiKind,
    build_alternation,
    build_prefilters,
)
from countinghouse.sources.scratch import materialize

LABELERS = (
    "form",
    "placeholder",
    "gazetteer",
    "cue",
    "impersonal_cue",
    "edges",
    "no_evidence",
)
SHAPE_FEATURES = ("has_digit", "has_upper", "has_lower", "is_long")
CONTEXT_CHARS = 40
# Relative sample weight of a training example whose votes are masked.
MASKED_VOTES_WEIGHT = 0.1

_CHUNK_CHARS = 1024


class SpanModel(NamedTuple):
    """Labeler reliabilities and per-kind classifier weights for votes, shape features and bias."""

    reliabilities: dict[str, float]
    weights: list[list[float]]


def find_personal_data(documents: DataFrame, threshold: float = 0.55) -> DataFrame:
    """Return each document's `doc_id` and PII `spans`, sorted by start, then `PII_KINDS` order.

    A span has a `kind`, a `start` and an exclusive `end` in code points, `is_base`, and the
    classifier's `probability`. Well-formed e-mail and IP addresses, card numbers and international
    phone numbers are base spans, which are always included and may overlap. Any other span is
    included if its probability is at least `threshold` and it overlaps no base or earlier span.

    Null or empty text has no spans. Rows with a null id are dropped, and the rest are deduplicated
    by id.
    """
    texts = select_document_texts(documents)
    candidates = materialize(label_candidates(texts), "pii-candidates")
    scored = candidates.withColumn(
        "probability", _span_probability(fit_span_model(candidates))
    )
    is_predicted = ~_select_by_kind(lambda kind: F.lit(kind.is_base)) & (
        F.col("probability") >= threshold
    )
    spans = _resolve_overlaps(scored.filter(F.col("is_base") | is_predicted))
    empty_spans = F.array().cast(spans.schema["spans"].dataType)
    doc_spans = texts.select("doc_id").join(spans, "doc_id", "left")
    return doc_spans.withColumn("spans", F.coalesce("spans", empty_spans))


def redact_personal_data(documents: DataFrame, threshold: float = 0.55) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder for its kind, e.g. [EMAIL].

    Overlapping spans are merged into one placeholder. Texts with no spans (including nulls) and all
    other columns are unchanged.
    """
    documents = deduplicate_by_doc_id(documents)
    spans = find_personal_data(documents, threshold).filter(F.size("spans") > 0)
    text = F.col("row.text")
    redacted = F.when(F.col("spans").isNull(), text).otherwise(
        _redact(text, F.col("spans"))
    )
    return (
        documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
        .join(spans, "doc_id", "left")
        .select(F.col("row").withField("text", redacted).alias("row"))
        .select("row.*")
    )


def label_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per candidate span with its `votes`, `shapes` and a `digest` of its text."""
    text = F.col("text")
    prefilters = {
        f"has_{name}": condition for name, condition in build_prefilters(text).items()
    }
    matches = [
        F.when(
            F.col(f"has_{kind.needs}"), _extract_matches(text, kind_id, kind.pattern)
        )
        for kind_id, kind in enumerate(PII_KINDS)
    ]
    exploded = F.posexplode(F.flatten(F.array_compact(F.array(matches)))).alias(
        "number", "match"
    )
    value, length = F.col("value"), F.col("length")
    shapes = [
        value.rlike("[0-9]"),
        value.rlike(r"\p{Lu}"),
        value.rlike(r"\p{Ll}"),
        length >= 16,
    ]
    running_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    end = F.sum(F.col("skipped") + length).over(running_window)
    is_base = _select_by_kind(lambda kind: F.lit(kind.is_base)) & F.col("well_formed")
    return (
        texts.withColumns(prefilters)
        .select("doc_id", exploded)
        .select("doc_id", "number", "match.*", F.length("match.value").alias("length"))
        .withColumn(
            "well_formed", _select_by_kind(lambda kind: kind.well_formed(value))
        )
        .withColumns(
            {"votes": _labeler_votes(), "shapes": F.array(shapes).cast("array<int>")}
        )
        .withColumns({"is_base": is_base, "end": end, "digest": F.xxhash64(value)})
        .select(
            "doc_id", "kind", "is_base", "votes", "shapes", "digest", "end", "length"
        )
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit the model on all candidates, collecting one row per distinct (kind, votes, shapes).

    Candidates with the same text and votes count once, so duplicated boilerplate adds no weight.
    """
    example_count = F.count_distinct("digest").alias("count")
    rows = sorted(
        candidates.groupBy("kind", "votes", "shapes").agg(example_count).collect()
    )
    votes = np.array([row.votes for row in rows]).reshape(-1, len(LABELERS))
    counts = np.array([row["count"] for row in rows])
    reliabilities = weak_supervision.estimate_reliabilities(votes, counts)
    weights = [
        _fit_kind([row for row in rows if row.kind == kind_id], reliabilities)
        for kind_id in range(len(PII_KINDS))
    ]
    return SpanModel(dict(zip(LABELERS, reliabilities.tolist(), strict=True)), weights)


def _fit_kind(examples: list[Row], reliabilities: np.ndarray) -> list[float]:
    """Fit the classifier weights for one PII kind.

    Soft labels are determined by the votes, which would leave nothing to learn. Each example is
    therefore repeated with its votes masked, forcing the classifier to use its shape features.
    """
    votes = np.array([row.votes for row in examples]).reshape(-1, len(LABELERS))
    shapes = np.array([[*row.shapes, 1] for row in examples]).reshape(
        -1, len(SHAPE_FEATURES) + 1
    )
    counts = np.array([row["count"] for row in examples])
    masked_votes = np.zeros_like(votes)
    masked_votes[:, LABELERS.index("no_evidence")] = -1
    return weak_supervision.fit_classifier(
        features=np.block([[votes, shapes], [masked_votes, shapes]]),
        labels=np.tile(weak_supervision.compute_soft_labels(votes, reliabilities), 2),
        counts=np.append(counts, MASKED_VOTES_WEIGHT * counts),
        prior_weights=np.pad(
            weak_supervision.log_odds(reliabilities), (0, len(SHAPE_FEATURES) + 1)
        ),
    ).tolist()


def _extract_matches(text: Column, kind_id: int, pattern: str) -> Column:
    """Extract each regex match with its context and the count of characters `skipped` before it."""

    def build_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.struct(
                F.lit(kind_id).alias("kind"),
                value.alias("value"),
                F.length(gaps[i]).alias("skipped"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(1)).alias("after"),
            ),
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            bind_once(F.split(text, pattern), lambda gaps: build_structs(values, gaps)),
        ),
    )


def _select_by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
    """Build a CASE WHEN that selects the expression for each row's `kind`."""
    case_expr = F
    for kind_id, kind in enumerate(PII_KINDS):
        case_expr = case_expr.when(F.col("kind") == kind_id, build_expr(kind))
    return case_expr


def _labeler_votes() -> Column:
    """Return the votes in `LABELERS` order. The last is negative if no other vote is positive."""
    value, before = F.col("value"), F.col("before")

    def follows_cue(cues: str, max_words_between: int) -> Column:
        gap_pattern = rf"(?:\W++\w++){{0,{max_words_between}}}"
        return before.rlike(
            rf"(?iU)(?<!\p{{L}}){build_alternation(cues)}{gap_pattern}\W*+\z"
        )

    def in_gazetteer(kind: PiiKind) -> Column:
        is_known = (
            F.when(value.rlike(kind.gazetteer), True) if kind.gazetteer else F.lit(None)
        )
        if kind.name != "name":
            return is_known
        return F.when(
            value.rlike(rf"\b{build_alternation(IMPERSONAL_WORDS)}\b"), False
        ).otherwise(is_known)

    is_placeholder = value.rlike(r"(?i)^\W*+(\w)(?:\W*+\1)++$|x{4}|dummy|sample|your_")
    has_adjacent_alnum = F.concat(F.right(before, F.lit(1)), "after").rlike(
        r"[\p{L}\p{N}]"
    )
    raw_votes = F.array(
        "well_formed",
        F.when(is_placeholder, False),
        _select_by_kind(in_gazetteer),
        F.when(_select_by_kind(lambda kind: follows_cue(kind.cues, 2)), True),
        F.when(follows_cue(IMPERSONAL_CUES, 1), False),
        F.when(has_adjacent_alnum, False),
    )
    return bind_once(
        F.transform(raw_votes, lambda vote: F.zeroifnull(2 * vote.cast("int") - 1)),
        lambda votes: F.array_append(votes, F.array_contains(votes, 1).cast("int") - 1),
    )


def _span_probability(model: SpanModel) -> Column:
    weights = nested_literal(model.weights, "array<array<double>>")[F.col("kind")]
    terms = F.transform(
        F.concat("votes", "shapes"), lambda feature, i: feature * weights[i]
    )
    bias = weights[len(LABELERS) + len(SHAPE_FEATURES)]
    return 1 / (1 + F.exp(-F.aggregate(terms, bias, lambda acc, term: acc + term)))


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Group spans by document, dropping non-base spans that overlap a base or earlier span."""
    start = F.col("start")
    end = F.col("end")
    is_base = F.col("is_base")
    doc_window = Window.partitionBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    preceding = doc_window.orderBy("start", "kind")
    following = doc_window.orderBy(F.desc("start"), F.desc("kind"))
    next_base_start = F.min(F.when(is_base, start)).over(following)
    overlaps = (F.max(end).over(preceding) > start) | (next_base_start < end)
    names = nested_literal([kind.name for kind in PII_KINDS], "array<string>")
    ordered = F.sort_array(
        F.collect_list(F.struct(start, "kind", end, is_base, "probability"))
    )
    named_spans = F.transform(
        ordered, lambda span: span.withField("kind", names[span["kind"]])
    )
    return (
        spans.withColumn("start", end - F.col("length"))
        .withColumn("overlaps", overlaps.eqNullSafe(True))
        .filter(is_base | ~F.col("overlaps"))
        .groupBy("doc_id")
        .agg(named_spans.alias("spans"))
    )


def _redact(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Text is chunked because `substr` scans from the start."""

    def replace_spans(chunks: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                F.floor(pos / _CHUNK_CHARS).cast("int") for pos in (start, end)
            )
            chunk_text = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return F.substr(chunk_text, start % _CHUNK_CHARS + 1, end - start)

        # With starts and ends sorted separately, unredacted text runs from an end to the next start.
        def render_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(ends, i - 1))
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            prefix = slice_text(prev_end, span["start"])
            return F.when(span["start"] >= prev_end, F.concat(prefix, placeholder))

        suffix = slice_text(F.element_at(ends, -1), F.size(chunks) * _CHUNK_CHARS)
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    parts = F.struct(chunks.alias("chunks"), F.sort_array(spans["end"]).alias("ends"))
    return bind_once(parts, lambda parts: replace_spans(parts["chunks"], parts["ends"]))
