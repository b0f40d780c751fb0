"""Detect licence declarations using a positional index of the templates' rarest words.

Only words with a high inverse document frequency (IDF) across the templates are looked up. Each
posting stores its word's offset in a template, so every hit implies a start position for that
template in the text. Hits that agree on the start form a candidate match, which must include all
of the template's key phrases. Texts are read once and never shuffled.
"""

import json
import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.license_templates import TEMPLATES, Template

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSTINGS_SCHEMA = (
    "array<struct<word string, template int, label string, offset int, weight bigint, "
    "full_weight bigint, phrases int, phrase array<string>, words_before int, phrase_number int>>"
)
_MAX_INDEXED_WORDS = 16
# Shorter words are common in ordinary text, even if few templates contain them.
_MIN_KEYWORD_LENGTH = 5
# Weights are scaled to integers so that their sum does not depend on the order of the hits.
_WEIGHT_SCALE = 1000


class Posting(NamedTuple):
    """A word's position in a template. The last three fields are set for key phrase anchors."""

    word: str
    template: int
    label: str
    offset: int
    weight: int
    full_weight: int
    phrases: int
    phrase: Sequence[str] = ()
    words_before: int | None = None
    phrase_number: int | None = None


def split_words(text: Column) -> Column:
    """Tokenize text into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.array_remove(F.split(lowercased, _SEPARATORS), "")


def _tokenize_template(text: str) -> list[str]:
    return [
        word for word in re.split(_SEPARATORS, text.encode().lower().decode()) if word
    ]


def _find_phrase_offset(phrase: list[str], words: list[str]) -> int:
    for start in range(len(words)):
        if phrase and words[start : start + len(phrase)] == phrase:
            return start
    raise ValueError(f"the key phrase {' '.join(phrase)!r} is not part of its template")


def _build_postings(
    template_id: int, template: Template, idf: Mapping[str, int]
) -> Iterator[Posting]:
    """Index the rarer half of a template's words, and the rarest word of each key phrase."""
    words = _tokenize_template(template.wording)
    phrases = [_tokenize_template(phrase) for phrase in template.key_phrases] or [words]

    def rarity_key(offset: int) -> tuple[int, int]:
        return idf[words[offset]], len(words[offset])

    entries = []
    for phrase_number, phrase in enumerate(phrases):
        start = _find_phrase_offset(phrase, words)
        anchor = max(range(start, start + len(phrase)), key=rarity_key)
        entries.append((anchor, phrase, anchor - start, phrase_number))
    keyword_offsets = (
        offset for offset, word in enumerate(words) if len(word) >= _MIN_KEYWORD_LENGTH
    )
    ranked_offsets = sorted(keyword_offsets, key=rarity_key, reverse=True)
    anchors = {entry[0] for entry in entries}
    indexed_offsets = anchors.union(
        ranked_offsets[: min(len(words) // 2, _MAX_INDEXED_WORDS)]
    )
    entries += [(offset,) for offset in sorted(indexed_offsets - anchors)]

    full_weight = sum(idf[words[offset]] for offset in indexed_offsets)
    for offset, *anchor_fields in entries:
        base_fields = words[offset], template_id, template.label, offset
        yield Posting(
            *base_fields, idf[words[offset]], full_weight, len(phrases), *anchor_fields
        )


def build_index(templates: Sequence[Template]) -> list[Posting]:
    """Build the positional index: up to 16 postings per template, plus one per key phrase."""
    doc_freq = Counter(
        word for t in templates for word in set(_tokenize_template(t.wording))
    )
    idf = {
        w: round(_WEIGHT_SCALE * math.log1p(len(templates) / n))
        for w, n in doc_freq.items()
    }
    return [
        posting
        for i, t in enumerate(templates)
        for posting in _build_postings(i, t, idf)
    ]


def _find_indexed_words(
    tokenized: DataFrame, vocabulary: Sequence[str], radius: int
) -> DataFrame:
    """Return a row per hit, with ``radius`` words of context on each side, or one row if no hits."""
    words = F.col("words")
    positions = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(vocabulary), pos))
    )

    def build_hit(pos: Column) -> Column:
        context = F.slice(words, F.greatest(pos - radius, F.lit(0)) + 1, 2 * radius + 1)
        return F.struct(
            words[pos].alias("word"), pos.alias("position"), context.alias("context")
        )

    with_hits = tokenized.withColumns(
        {"n_words": F.size(words), "hits": F.transform(positions, build_hit)}
    )
    return with_hits.select("file", "n_words", F.inline_outer("hits"))


def _match_key_phrase(radius: int) -> Column:
    """Return the index of the key phrase a hit anchors, or null if its context does not match."""
    start = F.least("position", F.lit(radius)) - F.col("words_before")
    candidate = F.when(start >= 0, F.slice("context", start + 1, F.size("phrase")))
    return F.when(candidate == F.col("phrase"), F.col("phrase_number"))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    key: str = "doc_id",
    text: str = "text",
    slack: int = 8,
    min_score: float = 0.6,
) -> DataFrame:
    """Match licence templates and return one ``(key, n_words, matches)`` row per document.

    A match is ``(start, template, label, score)``. ``start`` is the zero-based word position of
    the template's first key phrase, ``template`` is its index in ``templates``, and ``score`` is
    the IDF-weighted fraction of its indexed words found within ``slack`` words of their expected
    positions. Matches are sorted, may overlap, and score at least ``min_score``.

    Null and empty texts have no words and no matches. Texts are never truncated. Rows with the same
    key and text are deduplicated; null is treated as a regular key. Other columns are ignored, and
    an empty input returns no rows.
    """
    index = build_index(templates)
    radius = max((len(posting.phrase) for posting in index), default=1) - 1
    index_json = F.lit(json.dumps([posting._asdict() for posting in index]))
    postings = docs.sparkSession.range(1).select(
        F.inline(F.from_json(index_json, _POSTINGS_SCHEMA))
    )
    file_key = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("content"))
    tokenized = docs.select(
        file_key.alias("file"), split_words(F.col(text)).alias("words")
    )

    hits = (
        _find_indexed_words(
            tokenized, sorted({posting.word for posting in index}), radius
        )
        .join(F.broadcast(postings), "word", "left")
        .withColumn("phrase_number", _match_key_phrase(radius))
        .drop("word", "context", "phrase")
        .repartition("file")
    )
    alignment_window = (
        Window.partitionBy("file", "template")
        .orderBy(F.col("position") - F.col("offset"))
        .rangeBetween(-slack, slack)
    )
    aligned_hits = hits.withColumns(
        {
            "support": F.collect_set(F.struct("offset", "weight")).over(
                alignment_window
            ),
            "verified": F.size(F.collect_set("phrase_number").over(alignment_window)),
        }
    )
    weight = F.aggregate(
        "support", F.lit(0).cast("bigint"), lambda total, hit: total + hit.weight
    )
    score = weight / F.col("full_weight")
    start = (F.col("position") - F.col("words_before")).cast("bigint")
    match = F.struct(start.alias("start"), "template", "label", score.alias("score"))
    is_complete = (F.col("phrase_number") == 0) & (
        F.col("verified") == F.col("phrases")
    )
    matches = F.sort_array(
        F.collect_set(F.when(is_complete & (score >= min_score), match))
    )
    return (
        aligned_hits.groupBy("file", "n_words")
        .agg(matches.alias("matches"))
        .select(
            F.col("file.key").alias(key), F.col("n_words").cast("bigint"), "matches"
        )
    )
