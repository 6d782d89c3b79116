"""Brute-force reference implementations of the corpus operators, over lists of (doc_id, text)."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import batched, combinations, pairwise

import numpy as np

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_nearest_neighbors(vectors, query_ids, k):
    """Map each query ID to the (vec_id, cosine) of its k nearest neighbors in the ``vectors`` dict."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids], np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbors = {}
    for query_id in query_ids:
        cosines = (matrix * matrix[ids == query_id]).sum(axis=1)
        order = [
            idx
            for idx in np.argsort(-cosines, kind="stable")[: k + 1]
            if ids[idx] != query_id
        ]
        neighbors[query_id] = [
            (int(ids[idx]), float(cosines[idx])) for idx in order[:k]
        ]
    return neighbors


def tokenize_license_text(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def find_license_phrases(text, phrases):
    words = tokenize_license_text(text)
    return sorted(
        (start, label)
        for phrase, label in phrases.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    )


def find_contained_templates(text, templates, threshold):
    """Return (start, template, containment) for every block-template pair that meets the threshold."""
    bigrams = list(pairwise(tokenize_license_text(text)))
    return sorted(
        (start, template_idx, float(containment))
        for template_idx, template_bigrams in enumerate(
            list(pairwise(tokenize_license_text(template))) for template in templates
        )
        for stride, bigram_set in [
            (2 ** math.ceil(math.log2(len(template_bigrams))), set(template_bigrams))
        ]
        for start in range(0, max(1, len(bigrams) - stride), stride)
        if (
            n_matched := len(
                bigram_set.intersection(bigrams[start : start + 2 * stride])
            )
        )
        and (containment := Fraction(n_matched, len(bigram_set)))
        >= Fraction(str(threshold))
    )


def compute_jaccard_components(docs, shingle_size, threshold):
    """Return (doc_id, n_shingles, component_id, n_links) for each row."""
    shingle_sets = []
    for _, text in docs:
        words = split_on_whitespace((text or "").translate(_ASCII_LOWERCASE_MAP))
        shingle_sets.append(
            {
                " ".join(words[i : i + shingle_size])
                for i in range(max(bool(words), len(words) - shingle_size + 1))
            }
        )
    neighbors = defaultdict(set)
    min_similarity = Fraction(str(threshold))
    for left, right in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if (
            overlap
            and Fraction(
                overlap, len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
            )
            >= min_similarity
        ):
            neighbors[left].add(right)
            neighbors[right].add(left)

    def find_component_id(row):
        visited = frontier = {row}
        while (
            frontier := set().union(*(neighbors[member] for member in frontier))
            - visited
        ):
            visited = visited | frontier
        return min(
            (docs[member][0] for member in visited if docs[member][0] is not None),
            default=None,
        )

    return [
        (doc_id, len(shingle_sets[row]), find_component_id(row), len(neighbors[row]))
        for row, (doc_id, _) in enumerate(docs)
    ]


def _passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def find_pii(text):
    """Return (kind, start, end) for every valid PII match, grouped by kind and ordered by start."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: all(
                float(octet) <= 255 for octet in value.split(".")
            ),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and _passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def find_disclosure_spans(texts, min_contexts):
    """Return each text's spans of terms with disclosure >= 0.95, using a context window of ten terms per side."""
    term_pattern = re.compile(r"[^\W_]+")

    def extract_contexts(text):
        entities, gaps, covered_end = [], [], 0
        for kind, start, end in sorted(
            find_pii(text), key=lambda span: (span[1], -span[2], span[0])
        ):
            if start >= covered_end:
                entities.append((kind, text[start:end].lower()))
                gaps.append(text[covered_end:start])
            covered_end = max(covered_end, end)
        gaps, contexts = [
            term_pattern.findall(gap.lower()) for gap in [*gaps, text[covered_end:]]
        ], {}
        for entity, before, after in zip(entities, gaps, gaps[1:]):
            contexts[entity] = frozenset(
                [*contexts.get(entity, ()), *before[-10:], *after[:10]]
            )
        return contexts

    doc_contexts = list(map(extract_contexts, texts))
    entity_blocklists = {}
    global_blocklist = set()
    vocabularies = [set(term_pattern.findall(text.lower())) for text in texts]
    for entity in set().union(*doc_contexts):
        entity_rows = [
            row for row, contexts in enumerate(doc_contexts) if entity in contexts
        ]
        self_information = np.log(len(texts) / len(entity_rows))
        for word in set().union(*(vocabularies[row] for row in entity_rows)):
            cooccurrences = [
                texts[row] for row in entity_rows if word in vocabularies[row]
            ]
            distinct_contexts = {
                doc_contexts[row][entity]
                for row in entity_rows
                if word in doc_contexts[row][entity]
            }
            lift = (
                len(texts)
                * len(cooccurrences)
                / (
                    len(entity_rows)
                    * sum(word in vocabulary for vocabulary in vocabularies)
                )
            )
            if (distinct_contexts or len(set(cooccurrences)) > 1) and np.log(
                lift
            ) >= 0.95 * self_information > 0:
                (
                    global_blocklist
                    if len(distinct_contexts) >= min_contexts
                    else entity_blocklists.setdefault(entity, set())
                ).add(word)
    return [
        [
            ("term", *match.span())
            for match in term_pattern.finditer(text)
            if match[0].lower() in blocklist
            and not any(
                start <= match.start() and match.end() <= end
                for _, start, end in pii_spans
            )
        ]
        for text, contexts in zip(texts, doc_contexts)
        for blocklist, pii_spans in [
            (
                global_blocklist.union(
                    *(entity_blocklists.get(entity, ()) for entity in contexts)
                ),
                find_pii(text),
            )
        ]
    ]


def find_closest_substring(passage, text):
    """Return the minimum edit distance from the passage to any substring of the text, and its earliest end offset."""
    code_points = np.array([ord(character) for character in text])
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for character in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(
            next_costs[1:], costs[:-1] + (code_points != ord(character))
        )
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return int(costs.min()), int(costs.argmin())


def remove_repeated_substrings(docs, window_size):
    """Return (doc_id, deduplicated text, n_words, n_removed) for each row."""

    def get_windows(doc_id, words):
        return (
            []
            if doc_id is None
            else [
                tuple(words[i : i + window_size])
                for i in range(len(words) - window_size + 1)
            ]
        )

    tokenized_docs = [(doc_id, split_on_whitespace(text)) for doc_id, text in docs]
    min_doc_ids = {}
    for doc_id, words in tokenized_docs:
        for window in get_windows(doc_id, words):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    rows = []
    for doc_id, words in tokenized_docs:
        starts = [
            i
            for i, window in enumerate(get_windows(doc_id, words))
            if min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            position
            for start in starts
            for position in range(start, start + window_size)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        rows.append((doc_id, deduplicated_text, len(words), len(removed_positions)))
    return rows


def rank_documents_bm25(docs, items, k, k1_tenths=8, b_pct=75):
    """Return (item_id, rank, doc_id, score) for the top k documents of each distinct item."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_MAP),
        )

    term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n_docs = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    impacts = defaultdict(dict)
    for row, (_, counts) in enumerate(term_counts):
        length_norm = 100 - b_pct + b_pct * counts.total() * n_docs // n_terms
        for term, tf in counts.items():
            impacts[term][row] = 10**9 * tf // (1000 * tf + k1_tenths * length_norm)
    rows = []
    for item_id, text in set(items):
        scores = Counter()
        for term in tokenize(text):
            idf = math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * len(impacts[term]) + 1))
            )
            scores.update({row: idf * impact for row, impact in impacts[term].items()})
        ranked = sorted(
            (-score, term_counts[row][0] is None, term_counts[row][0])
            for row, score in scores.items()
            if score
        )
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked[:k], start=1)
        ]
    return rows


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes, fanout):
    """Return the Merkle root of the digests, and each digest's proof as (left, right) siblings per level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            first_sibling = position - position % fanout
            proof.append(
                (
                    "".join(nodes[first_sibling:position]),
                    "".join(nodes[position + 1 : first_sibling + fanout]),
                )
            )
        nodes, positions = [sha256(*children) for children in batched(nodes, fanout)], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def build_merkle_proofs(docs, fanout=2):
    """Return (doc_id, leaf, subroot, root, proof) for each (doc_id, source, lang, n_chars, text) row."""
    groups = defaultdict(list)
    for doc in docs:
        doc_id, lang = doc[0], doc[2]
        groups[lang is not None, (lang or "").encode()].append(
            (doc_id is not None, doc_id or 0, leaf(*doc), doc_id)
        )
    sorted_groups = [
        sorted(groups[group_key], key=lambda member: member[:3])
        for group_key in sorted(groups)
    ]
    trees = [
        build_merkle_tree([member[2] for member in group], fanout)
        for group in sorted_groups
    ]
    root, subroot_proofs = (
        build_merkle_tree([subroot for subroot, _ in trees], fanout)
        if docs
        else (None, [])
    )
    return [
        (doc_id, digest, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            sorted_groups, trees, subroot_proofs
        )
        for (_, _, digest, doc_id), proof in zip(group, proofs)
    ]


def folded(digest, proof):
    for left, right in proof:
        digest = sha256(left, digest, right)
    return digest


def tokenize_lowercase(text):
    return split_on_whitespace((text or "").translate(_ASCII_LOWERCASE_MAP))


def compute_unigram_scores(training_texts, docs):
    """Return (doc_id, n_tokens, n_known, base_score) for each row. None is the end-of-text token."""
    counts = Counter(
        token for text in training_texts for token in [*tokenize_lowercase(text), None]
    )
    total = counts.total() + len(counts) + 1
    return [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            math.fsum(math.log10((count + 1) / total) for count in token_counts),
        )
        for doc_id, text in docs
        for token_counts in [
            [counts.get(token, 0) for token in [*tokenize_lowercase(text), None]]
        ]
    ]


def forward_backward(transitions, emissions, symbols):
    """Return the log10 likelihood and expected transition and emission counts of one text, starting from state 0."""
    alphas, scales = [np.eye(len(transitions))[0]], []
    for symbol in symbols:
        alpha = alphas[-1] @ transitions * emissions[symbol]
        scales.append(alpha.sum())
        alphas.append(alpha / scales[-1])
    transition_counts = np.zeros_like(transitions)
    emission_counts = np.zeros_like(emissions)
    beta = np.ones(len(transitions))
    for step, symbol in reversed(list(enumerate(symbols))):
        emission_counts[symbol] += alphas[step + 1] * beta
        weighted_beta = emissions[symbol] * beta / scales[step]
        transition_counts += np.outer(alphas[step], weighted_beta) * transitions
        beta = transitions @ weighted_beta
    return np.log10(scales).sum(), transition_counts, emission_counts
