"""Scan documents for licence notices using a positional inverted index of rare words.

Each template word is weighted by its inverse document frequency (IDF) in the corpus. The index
stores the positions of each template's rarest words. Document words are looked up in the index, and
a template is verified wherever two hits imply the same start position. Matching uses only column
expressions, and only the document frequencies of the template words are shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.expressions import nested_literal, bind_once
from countinghouse.llm.license_templates import BASE_PHRASES, NOTICES, Template

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Index the rarest third of each template's words, but no fewer than this many.
INDEXED_WORDS = 4
# Maximum distance of a word from its template position, to tolerate edited notices.
MAX_WORD_DRIFT = 2

_TEMPLATES_TYPE = (
    "array<struct<label:string, is_base:boolean, drift:int, "
    "words:array<struct<offset:int, text:string, share:double>>, "
    "phrases:array<array<struct<offset:int, text:string>>>>>"
)


def scan_licenses(
    documents: DataFrame,
    base_phrases: Sequence[Template] = BASE_PHRASES,
    notices: Sequence[Template] = NOTICES,
    min_score: float = 0.6,
) -> DataFrame:
    """Detect the licences mentioned in each row's `text`.

    Words are lowercased runs of letters, digits and non-ASCII characters. A base phrase must match
    exactly. A notice matches if all its key phrases are present and the matched words account for
    at least `min_score` of its weight. Returns `doc_id`, `n_words` and:

    - `n_base`: the number of base phrase occurrences.
    - `first_word` and `last_word`: the 0-based start of the first and last occurrence, or null.
    - `base_labels` and `labels`: the sorted, distinct labels of base matches and of all matches.
    - `score`: the best match score, from 0 to 1, or 0 if nothing matches.
    - `matches`: the `label`, `is_base`, `start` and `score` of each match.

    Null or empty text has no words and no matches. Null ids and duplicate rows pass through, and
    other columns are ignored.
    """
    docs = documents.select("doc_id", _words(F.col("text")).alias("words"))
    templates = [*base_phrases, *notices]
    weights = _compute_idf(
        docs, {word for t in templates for word in _split_words(t.text)}
    )
    compiled = [
        _compile_template(t, weights, is_base=t in base_phrases) for t in templates
    ]
    words = F.col("words")
    n_templates = len(templates)

    def verify(template_array: Column, candidate: Column) -> Column:
        template = template_array[F.pmod(candidate, F.lit(n_templates)).cast("int")]
        return _match_template(
            words, template, F.floor(candidate / n_templates).cast("int")
        )

    candidates = _find_candidates(words, templates, weights)
    matches = bind_once(
        nested_literal(compiled, _TEMPLATES_TYPE),
        lambda template_array: F.transform(
            candidates, lambda c: verify(template_array, c)
        ),
    )
    matches = F.filter(matches, lambda match: match["score"] >= min_score)
    return (
        docs.withColumns({"n_words": F.size(words).cast("long"), "matches": matches})
        .withColumn("base", F.filter("matches", lambda match: match["is_base"]))
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").cast("long").alias("first_word"),
            F.array_max("base.start").cast("long").alias("last_word"),
            F.sort_array(F.array_distinct("base.label")).alias("base_labels"),
            F.sort_array(F.array_distinct("matches.label")).alias("labels"),
            F.zeroifnull(F.array_max("matches.score")).alias("score"),
            "matches",
        )
    )


def _words(text: Column) -> Column:
    # The Kelvin sign is the only character outside A-Z that lowercases to an ASCII letter.
    text = F.coalesce(text.cast("string"), F.lit(""))
    text = F.replace(
        text, F.lit("\N{KELVIN SIGN}"), F.lit("\N{LATIN SMALL LETTER KRA}")
    )
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def _compute_idf(docs: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute each word's smoothed IDF, using an empty-string sentinel to count documents."""
    terms = F.array_distinct(
        F.filter("words", lambda word: word.isin(sorted(vocabulary)))
    )
    doc_terms = docs.select(F.explode(F.array_append(terms, "")).alias("word"))
    doc_freq = defaultdict(int, doc_terms.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freq[""]) / (1 + doc_freq[word]))
        for word in vocabulary
    }


def _compile_template(
    template: Template, weights: Mapping[str, float], is_base: bool
) -> dict:
    words = _split_words(template.text)
    total_weight = sum(weights[word] for word in words)
    tokens = [
        {"offset": offset, "text": word, "share": weights[word] / total_weight}
        for offset, word in enumerate(words)
    ]
    phrases = [
        tokens[len(_split_words(template.text[: phrase.start()])) :][
            : len(_split_words(phrase[0]))
        ]
        for phrase in re.finditer(r"\[.*?\]", template.text)
    ]
    return {
        "label": template.label,
        "is_base": is_base,
        "drift": 0 if is_base else MAX_WORD_DRIFT,
        "words": tokens,
        "phrases": phrases,
    }


def _build_inverted_index(
    templates: Sequence[Template], weights: Mapping[str, float]
) -> dict[str, list[int]]:
    """Map each indexed word to the candidates it implies when found at document position 0.

    A candidate is encoded as one integer: `start_position * len(templates) + template_id`.
    Longer words are preferred for indexing when weights are tied.
    """
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        tokens = enumerate(_split_words(template.text))
        rarest = sorted(tokens, key=lambda token: (-weights[token[1]], -len(token[1])))
        indexed = rarest[: max(INDEXED_WORDS, len(rarest) // 3)]
        # A candidate needs two votes, so index a single-word template twice.
        for offset, word in indexed if len(indexed) > 1 else indexed * 2:
            postings[word].append(template_id - offset * len(templates))
    return postings


def _find_candidates(
    words: Column, templates: Sequence[Template], weights: Mapping[str, float]
) -> Column:
    """Return candidates with at least two votes, encoded as in `_build_inverted_index`."""
    postings = _build_inverted_index(templates, weights)
    # Map literal lookups are linear scans, so put the most frequent words first.
    index = {word: postings[word] for word in sorted(postings, key=weights.get)}

    def look_up(index: Column, pos: Column) -> Column:
        return F.transform(
            index[words[pos]], lambda hit: pos.cast("long") * len(templates) + hit
        )

    def find_duplicates(votes: Column) -> Column:
        return F.array_distinct(
            F.filter(votes, lambda vote, i: vote == F.get(votes, i + 1))
        )

    positions = F.transform(
        words, lambda word, pos: F.when(word.isin(list(postings)), pos)
    )
    votes = bind_once(
        nested_literal(index, "map<string, array<bigint>>"),
        lambda index: F.transform(
            F.array_compact(positions), lambda pos: look_up(index, pos)
        ),
    )
    return bind_once(F.sort_array(F.flatten(votes)), find_duplicates)


def _match_template(words: Column, template: Column, start: Column) -> Column:
    """Match the template at `start`. The score is 0 if any key phrase is missing."""
    shifts = F.sequence(-template["drift"], template["drift"])

    def has_word(word: Column, shift: Column) -> Column:
        return F.get(words, start + word["offset"] + shift).eqNullSafe(word["text"])

    def has_phrase(phrase: Column) -> Column:
        return F.exists(
            shifts, lambda shift: F.forall(phrase, lambda word: has_word(word, shift))
        )

    def add_weight(acc: Column, word: Column) -> Column:
        is_present = F.exists(shifts, lambda shift: has_word(word, shift))
        return acc + F.when(is_present, word["share"]).otherwise(0.0)

    score = F.round(F.aggregate(template["words"], F.lit(0.0), add_weight), 6)
    return F.struct(
        template["label"].alias("label"),
        template["is_base"].alias("is_base"),
        F.greatest(start, F.lit(0)).alias("start"),
        F.when(F.forall(template["phrases"], has_phrase), score)
        .otherwise(0.0)
        .alias("score"),
    )
