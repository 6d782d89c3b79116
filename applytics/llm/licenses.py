"""License notice detection using an exact set-similarity join of text blocks with templates, in native Spark.

Tokens are word bigrams, so matching is sensitive to word order. A block matches a template if it contains at least
a threshold fraction of the template's distinct tokens. Both are represented as token lists sorted by ascending
corpus frequency. Three filters prune most candidate pairs before verification, without introducing false
negatives:

- length: a block must have at least as many template tokens as the template's required overlap;
- prefix: lists with the required overlap must share a token in their prefixes, so only the prefixes are joined;
- position: both lists must have enough tokens remaining after the shared one.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from applytics.llm.corpus import row_key, stored, texts
from applytics.llm.license_texts import LICENSE_PHRASES, TEMPLATES
from applytics.operators.rows import with_pushdown_barrier

WORD_PATTERN = "[a-z0-9\u0080-\U0010ffff]+"

_PHRASE_MATCHES_SCHEMA = "array<struct<start long, label string>>"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.8,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
) -> DataFrame:
    """Scan for license notices, returning ``doc_id``, ``n_words``, ``places`` and ``matches`` for each input row.

    ``places`` lists the ``start`` word offset and ``label`` of every occurrence of one of the ``phrases``.
    ``matches`` lists, for each template that :func:`match_templates` finds, its ``label``, its maximum
    ``containment`` and the ``start`` of the first block with that containment. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A to Z lowercased.

    Null and empty texts produce zero words and empty lists, and texts are never truncated. Null ids and
    duplicate rows are preserved. Empty input returns no rows. Other columns are ignored.
    """
    template_join = _TemplateJoin(templates, threshold)
    tokenized = template_join.digest(docs, phrases)
    best_matches = (
        template_join.matches(tokenized)
        .groupBy("row_key", "template", "label")
        .agg(
            F.max(struct("containment", (-col("start")).alias("earliness"))).alias(
                "best"
            )
        )
        .withColumn(
            "match",
            struct(
                (-col("best.earliness")).alias("start"), "label", "best.containment"
            ),
        )
        .groupBy("row_key")
        .agg(sort_array(collect_list("match")).alias("matches"))
    )
    scanned = tokenized.join(best_matches, "row_key", "left")
    return scanned.select(
        "row_key.doc_id",
        "n_words",
        "places",
        coalesce("matches", array()).alias("matches"),
    )


def match_templates(
    docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Return every (block, template) pair whose containment is greater than or equal to ``threshold``.

    A template's *stride* is its length in tokens, rounded up to a power of two. Its blocks are sliding windows, one
    stride apart and two strides long, so a notice always fits in some block and templates are matched independently.
    The columns are ``row_key``, the block's ``start`` word offset, the ``template`` index, its ``label`` and the
    ``containment``. Duplicate rows count once.
    """
    template_join = _TemplateJoin(templates, threshold)
    return template_join.matches(template_join.digest(docs, phrases={}))


@dataclass(frozen=True)
class _Template:
    label: str
    tokens: frozenset[str]
    required: int
    stride: int

    @classmethod
    def of(cls, text: str, label: str, threshold: float) -> _Template:
        if not (bigrams := list(map(" ".join, pairwise(_split_words(text))))):
            raise ValueError(f"a template needs two words or more, unlike {text!r}")
        min_overlap = max(1, math.ceil(threshold * len(set(bigrams)) - 1e-9))
        return cls(
            label,
            frozenset(bigrams),
            min_overlap,
            stride=1 << (len(bigrams) - 1).bit_length(),
        )


class _TemplateJoin:
    """Set-similarity join against fixed templates. Only their tokens can match, which bounds the broadcast size."""

    def __init__(self, templates: Mapping[str, str], threshold: float):
        if not 0 < threshold <= 1 or not templates:
            raise ValueError(
                "threshold must be above 0 and at most 1, and there must be templates"
            )
        self._templates = [
            _Template.of(text, label, threshold) for text, label in templates.items()
        ]
        self._vocabulary = frozenset().union(
            *(template.tokens for template in self._templates)
        )

    def digest(self, docs: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
        """Tokenize the texts in a single pass and materialize ``row_key``, ``n_words``, ``places`` and token ``hits``."""
        lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
        with_words = with_pushdown_barrier(
            texts(docs),
            row_key=row_key(),
            words=regexp_extract_all(lowercased, lit(WORD_PATTERN), 0),
        )
        first_words = {token.split(" ")[0] for token in self._vocabulary}
        bigram_sql = "concat(word, ' ', get(words, at + 1))"
        # Spark optimizes a long IN list into a hash set lookup.
        hits_sql = f"""array_compact(transform(words, (word, at) -> if(
            word IN {_to_sql_list(first_words)} AND {bigram_sql} IN {_to_sql_list(self._vocabulary)},
            named_struct('at', at, 'token', {bigram_sql}), NULL)))"""
        phrase_matches = concat(
            array().cast(_PHRASE_MATCHES_SCHEMA),
            *(_places(phrase, label) for phrase, label in phrases.items()),
        )
        tokenized = with_words.select(
            "row_key",
            size("words").cast("long"),
            sort_array(phrase_matches),
            expr(hits_sql),
        )
        return stored(tokenized.toDF("row_key", "n_words", "places", "hits"))

    def matches(self, tokenized: DataFrame) -> DataFrame:
        spark = tokenized.sparkSession
        ranks = self._ranks(tokenized)
        templates = _table(
            spark,
            "template int, label string, stride int, required int, template_tokens array<int>",
            [
                (
                    template_id,
                    template.label,
                    template.stride,
                    template.required,
                    sorted(map(ranks.get, template.tokens)),
                )
                for template_id, template in enumerate(self._templates)
            ],
        )
        template_prefix = F.slice(
            "template_tokens", 1, size("template_tokens") - col("required") + 1
        )
        prefix_index = templates.select(
            "*", posexplode(template_prefix).alias("template_place", "rank")
        ).selectExpr(
            "stride",
            "rank",
            "template",
            "required",
            "size(template_tokens) - template_place AS template_tokens_left",
        )
        blocks = (
            self._blocks(tokenized)
            .withColumn("token", explode("tokens"))
            .join(
                broadcast(_table(spark, "token string, rank int", ranks.items())),
                "token",
            )
            .groupBy("row_key", "stride", "start", "fewest")
            .agg(sort_array(collect_set("rank")).alias("tokens"))
        )
        n_tokens = size("tokens")
        common_tokens = array_intersect("tokens", "template_tokens")
        block_prefix = F.slice("tokens", 1, n_tokens - col("fewest") + 1)
        return (
            blocks.select("*", posexplode(block_prefix).alias("place", "rank"))
            .join(broadcast(prefix_index), ["stride", "rank"])
            .filter(n_tokens >= col("required"))
            .filter(
                least(n_tokens - col("place"), "template_tokens_left")
                >= col("required")
            )
            .join(broadcast(templates.drop("stride", "required")), "template")
            # A pair can join on several tokens. Deduplicate by keeping only the row for the rarest one.
            .filter(
                (size(common_tokens) >= col("required"))
                & (array_min(common_tokens) == col("rank"))
            )
            .withColumn("containment", size(common_tokens) / size("template_tokens"))
            .select(
                "row_key", col("start").cast("long"), "template", "label", "containment"
            )
        )

    def _blocks(self, tokenized: DataFrame) -> DataFrame:
        """Return the blocks per ``stride`` with at least ``fewest`` ``tokens``, its templates' minimum required overlap."""

        def hits_for_stride(stride: int) -> Column:
            templates = [
                template for template in self._templates if template.stride == stride
            ]
            tokens = frozenset().union(*(t.tokens for t in templates))
            min_overlap = min(t.required for t in templates)
            hits_sql = f"filter(hits, hit -> hit.token IN {_to_sql_list(tokens)})"
            return expr(
                f"struct({stride} AS stride, {min_overlap} AS fewest, {hits_sql} AS hits)"
            )

        def blocks_for_hit(hit: Column, hit_index: Column) -> Column:
            """Return the blocks in which ``hit`` is the first hit."""

            def build_block(start: Column) -> Column:
                block_hits = F.filter(
                    F.slice("hits", hit_index + 1, 2 * stride),
                    lambda other: other.at < start + 2 * stride,
                )
                return struct(
                    start.alias("start"),
                    array_distinct(block_hits["token"]).alias("tokens"),
                )

            aligned_start = hit.at - hit.at % stride
            prev_offset = coalesce(get("hits", hit_index - 1).at, lit(-1))
            # A block starting at or after this offset would be fully contained in the previous block.
            start_limit = greatest(col("n_words") - 1 - stride, lit(1))
            starts = F.filter(
                array(aligned_start - stride, aligned_start),
                lambda start: (start > prev_offset) & (start < start_limit),
            )
            return transform(starts, build_block)

        stride = col("stride")
        strides = sorted({template.stride for template in self._templates})
        return (
            tokenized.filter(size("hits") > 0)
            .select("row_key", "n_words", inline(array(*map(hits_for_stride, strides))))
            .filter(size("hits") >= col("fewest"))
            .select(
                "row_key",
                "stride",
                "fewest",
                inline(flatten(transform("hits", blocks_for_hit))),
            )
            .filter(size("tokens") >= col("fewest"))
        )

    def _ranks(self, tokenized: DataFrame) -> dict[str, int]:
        """Return each token's global rank by ascending corpus frequency."""
        counts = dict(
            tokenized.select(explode("hits.token").alias("token"))
            .groupBy("token")
            .count()
            .collect()
        )
        sorted_tokens = sorted(
            self._vocabulary, key=lambda token: (counts.get(token, 0), token)
        )
        return {token: rank for rank, token in enumerate(sorted_tokens)}


def _to_sql_list(tokens: Collection[str]) -> str:
    """Format words or tokens as a SQL IN list. They contain no quotes or backslashes, so no escaping is needed."""
    return "({})".format(", ".join(f"'{token}'" for token in sorted(tokens)))


def _table(spark: SparkSession, schema: str, rows: Collection[tuple]) -> DataFrame:
    """Create a DataFrame from a single JSON literal, so that reading it needs no Python worker."""
    names = [column.split()[0] for column in schema.split(",")]
    rows_json = lit(json.dumps([dict(zip(names, row)) for row in rows]))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(rows_json, f"array<struct<{schema}>>"))
    )


def _split_words(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def _places(phrase: str, label: str) -> Column:
    phrase_words = _split_words(phrase)

    def matches_at(start: Column) -> Column:
        return (get("words", start) == phrase_words[0]) & (
            F.slice("words", start + 1, len(phrase_words)) == lit(phrase_words)
        )

    starts = F.filter(sequence(lit(0), size("words") - 1), matches_at)
    matches = transform(starts, lambda start: struct(start, lit(label))).cast(
        _PHRASE_MATCHES_SCHEMA
    )
    return when(array_contains("words", phrase_words[-1]), matches).otherwise(array())
