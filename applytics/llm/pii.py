"""Disclosure-based PII redaction using native Spark expressions.

Regular expressions detect the protected entities: email addresses, IP addresses, card numbers and phone numbers.
Masking them is not enough, because a name or street that often co-occurs with one can re-identify it. Over N documents,

    information content of entity c:    IC(c)     = log(N / n(c))
    mutual information with term t:     PMI(c; t) = log(N * n(c, t) / (n(c) * n(t)))
    disclosure:                         PMI(c; t) / IC(c), which is 1 if t never occurs without c

where n counts the documents that contain c, t, or both, at any position. A term that discloses too much about an
entity is redacted in the documents that contain the entity, and corpus-wide if it occurs near the entity in enough
distinct contexts. It is replaced by its nearest hypernym that is not blocked there, or else by a placeholder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    create_map,
    decode,
    encode,
    exists,
    explode,
    first,
    flatten,
    forall,
    get,
    greatest,
    inline,
    lit,
    log,
    log2,
    lower,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from applytics.llm.corpus import (
    with_join_hint,
    row_key,
    split_by_bloom_filter,
    stored,
    texts,
)
from applytics.operators.joins import lookup
from applytics.operators.rows import with_pushdown_barrier
from applytics.sources.scratch import scratch_scope

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REMOVED, ANY_NUMBER = "[REMOVED]", "[NUMBER]"

_SPANS_SCHEMA = "array<struct<kind string, start int, end int, value string>>"


@dataclass(frozen=True)
class EntityType:
    """A PII entity type, detected as the leftmost, non-overlapping matches of ``pattern`` that pass ``is_valid``.

    Texts that do not contain the ``marker`` substring are skipped.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: lit(True)
    marker: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _has_card_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(16, 19)


def _is_valid_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(
        split(reverse(_extract_digits(value)), ""), apply_luhn_weight
    )
    passes_luhn = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0
    return _has_card_length(value) & passes_luhn


def _is_valid_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_valid_ip_address,
        marker=".",
    ),
    EntityType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card),
    EntityType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_valid_phone, marker="+"),
)
# A mistyped card number fails the Luhn check but still leaks most of a real number.
HIGH_RECALL_ENTITY_TYPES = tuple(
    replace(kind, is_valid=_has_card_length) if kind.name == "card" else kind
    for kind in ENTITY_TYPES
)


@dataclass(frozen=True)
class RedactionPolicy:
    """The entity types to protect and the thresholds for redacting related terms.

    A term is revealing if its disclosure is at least ``max_disclosure``, regardless of its distance from the entity.
    It is then redacted in every document that contains the entity. The exception is a pair that co-occurs only in
    one text and its duplicates: counts cannot distinguish a name from any other rare word there, so the term must
    also be within ``context_terms`` terms of the entity. A term is also redacted in documents without the entity if
    it occurs within that window in at least ``min_contexts`` distinct contexts. An entity that occurs in every
    document has zero information content: it is masked, but no term is considered revealing for it.

    ``broader`` maps each lowercase term to its direct hypernym, such as a town to its region.
    An occurrence of a term also counts as an occurrence of all its hypernyms.
    """

    max_disclosure: float = 0.95
    min_contexts: int = 3
    context_terms: int = 10
    broader: Mapping[str, str] = field(default_factory=dict)
    kinds: tuple[EntityType, ...] = ENTITY_TYPES

    def above(self, term: Column) -> Column:
        """Return the hypernyms of a term, nearest first."""
        map_args = []
        for child in self.broader:
            chain = [child]
            while (parent := self.broader.get(chain[-1])) and parent not in chain:
                chain.append(parent)
            map_args += [lit(child), lit(chain[1:]).cast("array<string>")]
        taxonomy = create_map(*map_args).cast("map<string, array<string>>")
        return coalesce(try_element_at(taxonomy, term), F.array())

    def with_broader(self, terms: Column) -> Column:
        """Deduplicate an array of terms and add all their hypernyms."""
        terms = array_distinct(terms)
        return (
            array_union(terms, flatten(transform(terms, self.above)))
            if self.broader
            else terms
        )


def sanitize(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return the ``doc_id``, sanitized ``text`` and redacted ``spans`` for each input row.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` as code point offsets into the original text, and a
    ``replacement``. Spans are ordered by kind, with ``term`` last, and then by start. Spans of different kinds
    may overlap; their whole range then gets the replacement of the earliest span, with ties going to the longest.

    Null and empty texts are returned unchanged with no spans, and long texts are never truncated.
    Null ids are passed through. Duplicate rows are preserved and count as documents, but not as additional contexts.
    Empty input produces no rows. Other columns are ignored.
    """
    sanitized = _sanitize_rows(docs.select(col("doc_id").cast("long"), "text"), policy)
    return sanitized.select("row.doc_id", "text", "spans")


def redact(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    *,
    length_column: str | None = None,
) -> DataFrame:
    """Apply :func:`sanitize` to ``text``, keeping all rows and columns and updating ``length_column`` if redacted."""
    row = col("row").withField("text", col("text"))
    if length_column:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        row = row.withField(
            length_column,
            when(size("spans") > 0, length).otherwise(col("row")[length_column]),
        )
    return _sanitize_rows(docs, policy).select(row.alias("row")).select("row.*")


def find_revealing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each ``term`` that is blocked corpus-wide, with its maximum ``disclosure`` and its ``replacement``.

    Additional terms may be redacted in documents that contain an entity; :func:`sanitize` reports them all as spans.
    """
    entity_texts = _find_texts_with_entities(docs, policy)
    pairs = _find_revealing_pairs(
        docs, entity_texts, _explode_mentions(entity_texts), policy
    )
    global_terms = stored(
        pairs.filter("everywhere")
        .groupBy("term")
        .agg(F.max("disclosure").alias("disclosure"))
    )
    placeholder = _placeholder_for(col("term"))
    if not policy.broader:
        return global_terms.withColumn("replacement", placeholder)
    replacements = (
        global_terms.select(
            "term", posexplode(policy.above(col("term"))).alias("height", "wider")
        )
        .join(global_terms.select(col("term").alias("wider")), "wider", "left_anti")
        .groupBy("term")
        .agg(min_by("wider", "height").alias("replacement"))
    )
    return stored(
        global_terms.join(replacements, "term", "left").withColumn(
            "replacement", coalesce("replacement", placeholder)
        )
    )


def _find_texts_with_entities(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return ``text_hash``, ``n_rows``, ``terms`` and ``mentions`` for each distinct text that contains an entity.

    A mention is an ``entity`` and the sorted terms of its ``context`` window, which stops at adjacent entities.
    """
    matched = with_pushdown_barrier(
        texts(docs), spans=_find_entity_spans(policy)
    ).filter(size("spans") > 0)
    matched = with_pushdown_barrier(
        matched, cuts=_merge_overlapping_spans(col("spans"))
    )
    matched = with_pushdown_barrier(
        matched, gaps=transform(_split_around_spans(col("text"), col("cuts")), _terms)
    )
    window_size = policy.context_terms

    def build_mention(span: Column, index: Column) -> Column:
        before = get("gaps", index)
        after = get("gaps", index + 1)
        context = concat(
            F.slice(reverse(before), 1, window_size), F.slice(after, 1, window_size)
        )
        return struct(
            concat_ws(":", span.kind, lower(span.value)).alias("entity"),
            context.alias("context"),
        )

    matched = with_pushdown_barrier(
        matched, mentions=sort_array(transform("cuts", build_mention))
    ).select("text", "mentions")
    entity_ids = col("mentions.entity")
    run_starts = _let(
        entity_ids,
        lambda ids: F.filter(
            _places(ids), lambda i: ~get(ids, i - 1).eqNullSafe(ids[i])
        ),
    )

    def merge_mentions(start: Column, run_index: Column) -> Column:
        end = coalesce(get("firsts", run_index + 1), size("mentions"))
        context = sort_array(
            policy.with_broader(
                flatten(F.slice("mentions", start + 1, end - start)["context"])
            )
        )
        return struct(
            get("mentions", start)["entity"].alias("entity"), context.alias("context")
        )

    findings = struct(
        _extract_terms_with_hypernyms(policy).alias("terms"),
        transform("firsts", merge_mentions).alias("mentions"),
    )
    rows = with_pushdown_barrier(
        with_pushdown_barrier(matched, firsts=run_starts),
        text_hash=xxhash64("text"),
        findings=findings,
    )
    deduplicated = rows.groupBy("text_hash").agg(
        count("*").alias("n_rows"), first("findings").alias("findings")
    )
    return stored(deduplicated.select("text_hash", "n_rows", "findings.*"))


def _explode_mentions(entity_texts: DataFrame) -> DataFrame:
    """Return one row per ``text_hash`` and ``entity``, with the entity's ``context`` and group key (``circle``).

    Entities that occur in exactly the same texts have the same co-occurrence counts, so they share a group key:
    a hash of those texts, their total row count (``n_entity``), and the ``longest`` of them.
    """
    text_size = struct(size("terms").alias("n_terms"), "text_hash", "n_rows").alias(
        "size"
    )
    mentions = entity_texts.select("text_hash", text_size, inline("mentions"))
    group_key = struct(
        bit_xor("text_hash").alias("hash"),
        F.sum("size.n_rows").alias("n_entity"),
        F.max("size").alias("longest"),
    )
    entities = stored(
        mentions.groupBy("entity").agg(
            group_key.alias("circle"), count("*").alias("n_texts")
        )
    )
    return stored(
        lookup(
            mentions, entities, ["entity"], spread_by="text_hash", counted_in="n_texts"
        ).drop("size")
    )


def _find_revealing_pairs(
    docs: DataFrame,
    entity_texts: DataFrame,
    mentions: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return the (``circle``, ``term``) pairs whose ``disclosure`` reaches the threshold.

    ``everywhere`` flags terms that are blocked corpus-wide. A term that co-occurs with an entity in several texts
    must occur in one that is not the longest, so only the shorter texts are paired with all their terms and the
    longest is checked by a join. This avoids a quadratic blowup on entity-dense texts such as contact directories.
    """
    shorter_texts = (
        mentions.filter("text_hash != circle.longest.text_hash")
        .select("text_hash", "circle")
        .distinct()
    )
    shorter_with_terms = lookup(
        shorter_texts, entity_texts.drop("mentions"), ["text_hash"], spread_by="circle"
    )
    context_counts = (
        mentions.select(
            "circle",
            "entity",
            xxhash64("context").alias("wording"),
            explode("context").alias("term"),
        )
        .groupBy("circle", "entity", "term")
        .agg(count_distinct("wording").alias("n_contexts"))
    )
    cooccurrences = stored(
        shorter_with_terms.select("circle", explode("terms").alias("term"), "n_rows")
        .unionByName(context_counts.drop("entity"), allowMissingColumns=True)
        .groupBy("circle", "term")
        .agg(
            count("n_rows").alias("n_texts"),
            zeroifnull(F.sum("n_rows")).alias("n_shorter"),
            zeroifnull(F.max("n_contexts")).alias("n_contexts"),
        )
    )
    candidate_terms = stored(
        cooccurrences.groupBy("term").agg(count("*").alias("n_circles"))
    )
    doc_terms = texts(docs).select(
        explode(_extract_terms_with_hypernyms(policy)).alias("term")
    )
    # An inner join is not pushed below the aggregation, so frequent terms are pre-aggregated before any shuffle.
    term_counts = stored(
        doc_terms.groupBy("term")
        .agg(count("*").alias("n_term"))
        .join(with_join_hint(candidate_terms), "term")
    )
    information_content = log(docs.count() / col("circle.n_entity"))

    def compute_disclosure(n_longest: Column) -> Column:
        return try_divide(
            information_content + log((col("n_shorter") + n_longest) / col("n_term")),
            information_content,
        )

    pair_counts = lookup(
        cooccurrences,
        term_counts,
        ["term"],
        spread_by="circle",
        how="inner",
        counted_in="n_circles",
    )
    candidate_pairs = pair_counts.filter(
        compute_disclosure(col("circle.longest.n_rows")) >= policy.max_disclosure
    )
    text_terms = entity_texts.select(
        "text_hash", explode("terms").alias("term"), "n_rows"
    ).hint("merge")
    verified_pairs = candidate_pairs.select("*", "circle.longest.text_hash").join(
        text_terms, ["text_hash", "term"], "left"
    )
    verified_pairs = verified_pairs.filter(
        "n_contexts > 0 OR n_texts + int(n_rows IS NOT NULL) > 1"
    )
    is_global = (col("n_contexts") >= policy.min_contexts).alias("everywhere")
    scored_pairs = verified_pairs.select(
        "circle",
        "term",
        compute_disclosure(zeroifnull("n_rows")).alias("disclosure"),
        is_global,
    )
    return stored(scored_pairs.filter(col("disclosure") >= policy.max_disclosure))


def _find_affected_texts(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each ``text_hash`` that needs redaction, with its blocked ``terms`` sorted and newline-delimited."""
    entity_texts = _find_texts_with_entities(docs, policy)
    mentions = _explode_mentions(entity_texts)
    pairs = _find_revealing_pairs(docs, entity_texts, mentions, policy)
    # Use the term as the join key: a revealing term rarely occurs without its entity, so the fan-out is small.
    # Joining on the entity would give each text of a common entity the terms of all its other texts.
    text_terms = entity_texts.select("text_hash", explode("terms").alias("term"))
    local_matches = lookup(
        text_terms,
        pairs.select("term", "circle.hash"),
        ["term"],
        spread_by="text_hash",
        how="inner",
    )
    blocked_terms = local_matches.join(
        with_join_hint(mentions.select("text_hash", "circle.hash")),
        ["text_hash", "hash"],
        "left_semi",
    )
    if not (
        global_terms := stored(pairs.filter("everywhere").select("term").distinct())
    ).isEmpty():
        text_terms = with_pushdown_barrier(texts(docs), text_hash=xxhash64("text"))
        text_terms = text_terms.select(
            "text_hash",
            "doc_id",
            explode(_extract_terms_with_hypernyms(policy)).alias("term"),
        )
        global_matches = lookup(
            text_terms, global_terms, ["term"], spread_by="doc_id", how="inner"
        )
        blocked_terms = blocked_terms.unionByName(
            global_matches, allowMissingColumns=True
        )
    delimited_terms = nullif(concat_ws("\n", sort_array(collect_set("term"))), lit(""))
    affected = blocked_terms.unionByName(
        entity_texts.select("text_hash"), allowMissingColumns=True
    )
    return stored(affected.groupBy("text_hash").agg(delimited_terms.alias("terms")))


def _sanitize_rows(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each input ``row`` with its ``spans`` and sanitized ``text``. Clean rows skip the search and shuffle."""
    with scratch_scope() as keep:
        affected = keep(_find_affected_texts(docs, policy))
    keyed = docs.select(
        struct("*").alias("row"), row_key().text_hash.alias("text_hash")
    )
    candidates, clean_rows = split_by_bloom_filter(keyed, col("text_hash"), affected)
    original_text = col("row.text").cast("string")
    candidates = candidates.withColumn("lot", monotonically_increasing_id())
    rows = lookup(candidates, affected, ["text_hash"], spread_by="lot").withColumn(
        "text", original_text
    )
    rows = with_pushdown_barrier(rows, entities=_find_entity_spans(policy))
    rows = with_pushdown_barrier(rows, ruled_out=split("terms", "\n"))

    def is_blocked(term: Column) -> Column:
        return _sorted_array_contains(term, col("ruled_out"))

    def generalize(term: Column) -> Column:
        allowed_hypernyms = F.filter(
            policy.above(term), lambda hypernym: ~is_blocked(hypernym)
        )
        return coalesce(get(allowed_hypernyms, 0), _placeholder_for(term))

    def with_replacement(span: Column) -> Column:
        placeholder = concat(lit("["), upper(span.kind), lit("]"))
        return span.withField(
            "value",
            when(span.kind == "term", generalize(lower(span.value))).otherwise(
                placeholder
            ),
        )

    term_type = EntityType(
        "term", TERM_PATTERN, lambda value: _let(lower(value), is_blocked)
    )
    term_spans = when(
        col("terms").isNotNull(),
        _drop_covered_spans(_find_spans_of_type(term_type), col("entities")),
    )
    spans = transform(
        concat("entities", coalesce(term_spans, F.array().cast(_SPANS_SCHEMA))),
        with_replacement,
    )
    rows = with_pushdown_barrier(rows, spans=spans)

    def apply_replacements(merged_spans: Column) -> Column:
        parts = zip_with(
            _split_around_spans(col("text"), merged_spans),
            merged_spans,
            lambda gap, span: concat_ws("", gap, span.value),
        )
        return array_join(parts, "")

    text = when(
        size("spans") > 0,
        _let(_merge_overlapping_spans(col("spans")), apply_replacements),
    ).otherwise(col("text"))
    spans = col("spans").cast(
        "array<struct<kind string, start int, end int, replacement string>>"
    )
    return rows.select("row", spans.alias("spans"), text.alias("text")).union(
        clean_rows.select("row", F.array(), original_text)
    )


def _terms(text: Column) -> Column:
    return transform(regexp_extract_all(text, lit(TERM_PATTERN), 0), lower)


def _extract_terms_with_hypernyms(policy: RedactionPolicy) -> Column:
    return policy.with_broader(_terms(col("text")))


def _placeholder_for(term: Column) -> Column:
    return when(term.rlike(r"^\p{N}+$"), ANY_NUMBER).otherwise(REMOVED)


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Check membership by binary search, since nearly every word of a contact directory can be a revealing term."""

    def advance(index: Column, level: Column) -> Column:
        probe = index + F.pow(lit(2), level).cast("int")
        return when(get(sorted_array, probe) <= value, probe).otherwise(index)

    levels = sequence(log2(size(sorted_array)).cast("int"), lit(0))
    return get(sorted_array, aggregate(levels, lit(0), advance)) == value


def _find_entity_spans(policy: RedactionPolicy) -> Column:
    return concat(
        F.array().cast(_SPANS_SCHEMA), *map(_find_spans_of_type, policy.kinds)
    )


def _find_spans_of_type(kind: EntityType) -> Column:
    """Return the spans of valid matches in ``text``, with offsets from a prefix sum of match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        lengths = zip_with(
            split("text", kind.pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )

        def build_span(match: Column, end: Column) -> Column:
            fields = (
                lit(kind.name).alias("kind"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
            )
            return when(
                match.isNotNull() & kind.is_valid(match),
                struct(*fields, match.alias("value")),
            )

        ends = _prefix_scan(lengths, lambda acc, x: acc + x)
        return when(
            exists(matches, kind.is_valid),
            array_compact(zip_with(matches, ends, build_span)),
        )

    spans = _let(regexp_extract_all("text", lit(kind.pattern), 0), locate_matches)
    return coalesce(when(col("text").contains(kind.marker), spans), F.array()).cast(
        _SPANS_SCHEMA
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Sort spans by start and merge overlaps, keeping the kind and value of the earliest (then longest) span."""

    def with_sort_key(span: Column) -> Column:
        return struct(
            span.start.alias("start"),
            (-span.end).alias("shortness"),
            span.alias("span"),
        )

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        def extend_span(group_start: Column, next_group_start: Column) -> Column:
            return sorted_spans[group_start].withField(
                "end", max_ends[coalesce(next_group_start, size(sorted_spans)) - 1]
            )

        group_starts = F.filter(
            _places(sorted_spans),
            lambda i: sorted_spans[i].start >= zeroifnull(get(max_ends, i - 1)),
        )
        return _let(
            group_starts,
            lambda indices: zip_with(
                indices, F.slice(indices, 2, size(indices)), extend_span
            ),
        )

    return _let(
        sort_array(transform(spans, with_sort_key))["span"],
        lambda sorted_spans: _let(
            _prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge_sorted(sorted_spans, max_ends),
        ),
    )


def _drop_covered_spans(spans: Column, covering_spans: Column) -> Column:
    """Drop spans that are fully contained in one of ``covering_spans``, using a single sweep-line pass."""

    def to_events(source_spans: Column, is_span: bool) -> Column:
        flag = lit(is_span).alias("is_span")
        return transform(
            source_spans,
            lambda span: struct(span.start.alias("start"), flag, span.alias("span")),
        )

    def keep_uncovered(sorted_events: Column) -> Column:
        ends = transform(
            sorted_events,
            lambda event: when(event.is_span, 0).otherwise(event.span.end),
        )
        max_ends = _prefix_scan(ends, greatest)
        return zip_with(
            sorted_events,
            max_ends,
            lambda event, end: when(event.is_span & (event.span.end > end), event.span),
        )

    return array_compact(
        _let(
            sort_array(
                concat(to_events(covering_spans, False), to_events(spans, True))
            ),
            keep_uncovered,
        )
    )


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after one or more sorted spans.

    Slicing uses UTF-32, where positions map directly to byte offsets. In UTF-8, every slice would scan from the start.
    """

    def split_encoded(encoded: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            # Prepend a space so that a leading U+FEFF is not decoded as a byte order mark.
            padded = concat(
                encode(lit(" "), "UTF-32"),
                substring(encoded, 4 * start + 1, 4 * (end - start)),
            )
            return substr(decode(padded, "UTF-32"), lit(2))

        length = (F.length(encoded) / 4).cast("int")
        return zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], length),
            extract_gap,
        )

    return _let(encode(make_valid_utf8(text), "UTF-32"), split_encoded)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling; appending one element at a time would be quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    def scan_levels(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return _let(
        values.cast("array<int>"),
        lambda array: aggregate(scan_levels(array), array, scan_step),
    )


def _places(array: Column) -> Column:
    return transform(array, lambda _, index: index)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even with repeated or nested references to it."""
    return transform(F.array(value), lambda x: body(x))[0]
