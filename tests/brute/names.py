"""Brute-force name standardization that compares every spelling with every canonical name."""

import re
from collections import Counter, defaultdict
from difflib import SequenceMatcher
from functools import cache
from itertools import combinations
from os.path import commonprefix
from statistics import fmean

from applytics.plans.name_audits_sql import MINE_FIX_RULES
from tests.brute.basics import get_first_valid_posts, group_rows, sort_rows, percent
from tests.brute.pages import full_scrape_to_json

CUTOFFS = {"program": 0.84, "university": 0.86}
RULE_KINDS = {
    "program": ["program_fix"],
    "university": ["abbreviation", "university_fix"],
}
PLACEHOLDERS = (None, "", "None", "Unknown")


def similarity(name, text):
    return SequenceMatcher(None, name, text, autojunk=False).ratio()


def find_similar_names(text, names, cutoff):
    """Return the (similarity, name) pairs at or above the cutoff, most similar first."""
    matcher = SequenceMatcher(None, "", text, autojunk=False)
    matches = []
    for name in names:
        matcher.set_seq1(name)
        if (
            matcher.real_quick_ratio() >= cutoff
            and matcher.quick_ratio() >= cutoff
            and matcher.ratio() >= cutoff
        ):
            matches.append((matcher.ratio(), name))
    return sorted(matches, reverse=True)


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


@cache
def canonical(tables, kind):
    return {
        line["line"].strip() for line in tables["canon_lines"] if line["kind"] == kind
    } - {""}


@cache
def candidates(tables, kind, text):
    return find_similar_names(text, canonical(tables, kind), min(CUTOFFS.values()))


def find_first_matching_rule(tables, rule_kind, text):
    for rule in sort_rows(tables["name_rules"], "rule_id"):
        if rule["kind"] == rule_kind:
            if (
                rule["pattern"] == text
                if rule_kind.endswith("fix")
                else re.fullmatch(rule["pattern"], text, re.I)
            ):
                return rule
    return dict(rule_id=None, replacement=text)


def to_title_case(kind, text):
    words = re.split(r"(\W)", text.title())
    return "".join(
        "of" if word == "Of" and kind == "university" else word for word in words
    )


@cache
def split(tables, text):
    delimited = re.sub(" at | @ ", ",", " ".join(text.split()).strip(","))
    program, university, *_ = [
        *filter(None, map(str.strip, delimited.split(","))),
        "",
        "",
    ]
    university = to_title_case(
        "university",
        find_first_matching_rule(tables, "expansion", university)["replacement"],
    )
    return {
        "program": to_title_case("program", program),
        "university": university or "Unknown",
    }


@cache
def standard(tables, kind, typed, cutoff=None):
    """Return the standardized name and its match method (exact, fuzzy or none)."""
    text = (typed or "").strip()
    for rule_kind in RULE_KINDS[kind]:
        text = find_first_matching_rule(tables, rule_kind, text)["replacement"]
    text = to_title_case(kind, text)
    if text in canonical(tables, kind):
        return text, "exact"
    for score, name in candidates(tables, kind, text):
        if score >= (cutoff or CUTOFFS[kind]):
            return name, "fuzzy"
    return text or {"program": "", "university": "Unknown"}[kind], "none"


def generate_standard_names(tables, named):
    return {
        f"llm_generated_{kind}": standard(tables, kind, named[kind])[0]
        for kind in CUTOFFS
    }


def count_spellings(tables, kind, normalize=str.strip):
    counts = Counter(normalize(post[kind] or "") for post in tables["applicants"])
    counts.pop("", None)
    return counts


def most_frequent(counts):
    return min(counts, key=lambda name: (-counts[name], name), default=None)


def _standardize_names(tables, kind):
    for post in tables["applicants"]:
        yield dict(
            zip(
                ("p_id", f"std_{kind}", "method"),
                (post["p_id"], *standard(tables, kind, post[kind])),
            )
        )


def standardize_programs(tables):
    return _standardize_names(tables, "program")


def standardize_universities(tables):
    return _standardize_names(tables, "university")


def fuzzy_name_candidates(tables):
    for kind, cutoff in CUTOFFS.items():
        for spelling, n_posts in count_spellings(tables, kind).items():
            matches = (
                []
                if spelling in canonical(tables, kind)
                else candidates(tables, kind, spelling)
            )
            for rank, (score, name) in enumerate(matches, start=1):
                if score >= cutoff:
                    match = dict(candidate=name, candidate_no=rank, similarity=score)
                    yield dict(kind=kind, spelling=spelling, **match, n_posts=n_posts)


def edit_distance_match(tables):
    names = [
        (name, name.lower(), set(name.lower()))
        for name in canonical(tables, "university")
    ]
    for spelling, n_posts in count_spellings(
        tables, "university", lambda text: text.strip().lower()
    ).items():
        matches, chars = [], set(spelling)
        for name, name_lower, name_chars in names:
            max_edits = 14 * max(len(spelling), len(name_lower)) // 100
            if (
                abs(len(spelling) - len(name_lower)) <= max_edits
                and len(chars ^ name_chars) <= 2 * max_edits
            ):
                prefix_len = len(commonprefix([spelling, name_lower]))
                if (
                    distance := edit_distance(
                        spelling[prefix_len:], name_lower[prefix_len:]
                    )
                ) <= max_edits:
                    matches.append((-distance, name, distance))
        _, best_name, distance = max(matches, default=(None, None, None))
        yield dict(
            spelling=spelling, n_posts=n_posts, best_name=best_name, distance=distance
        )


def backfill_standard_names(tables):
    for post in tables["applicants"]:
        names, flags = {}, {}
        for kind in CUTOFFS:
            column = f"llm_generated_{kind}"
            raw_name = (post[kind] or "").strip()
            flags[f"{kind}_filled"], names[column] = (
                post[column] in PLACEHOLDERS,
                post[column],
            )
            if post[column] in PLACEHOLDERS:
                names[column] = (
                    raw_name
                    if raw_name in canonical(tables, kind)
                    else standard(tables, kind, raw_name)[0]
                )
        if any(flags.values()):
            yield {"p_id": post["p_id"], **names, **flags}


def canon_round_trip_audit(tables):
    for kind in CUTOFFS:
        counts = count_spellings(tables, kind)
        names = canonical(tables, kind)
        for name in names:
            if (result := standard(tables, kind, name)[0]) != name:
                yield dict(
                    kind=kind,
                    name=name,
                    result=result,
                    is_other_canonical=result in names,
                    n_posts=counts[name],
                )


def model_name_audit(tables):
    spellings_by_name = defaultdict(Counter)
    for post in tables["applicants"]:
        spelling, name = (post["university"] or "").strip(), (
            post["llm_generated_university"] or ""
        ).strip()
        if spelling not in PLACEHOLDERS and name not in PLACEHOLDERS:
            spellings_by_name[name][spelling] += 1
    for name, counts in spellings_by_name.items():
        n_same = sum(
            count
            for spelling, count in counts.items()
            if spelling.lower() == name.lower()
        )
        dissimilar = Counter(
            {
                spelling: count
                for spelling, count in counts.items()
                if similarity(name.lower(), spelling.lower()) < 0.86
            }
        )
        stats = dict(
            n_same=n_same,
            n_close=counts.total() - n_same - dissimilar.total(),
            n_far=dissimilar.total(),
        )
        yield dict(
            model_name=name,
            n_posts=counts.total(),
            **stats,
            top_far_university=most_frequent(dissimilar),
        )


def school_program_acceptance(tables):
    standardized = [
        {**post, **generate_standard_names(tables, post)}
        for post in tables["applicants"]
    ]
    for key, posts in group_rows(
        standardized, "llm_generated_university", "llm_generated_program", "degree"
    ).items():
        accepted_gpas = [
            post["gpa"] or 0 for post in posts if post["status"] == "Accepted"
        ]
        valid_gpas = [gpa for gpa in accepted_gpas if gpa > 0]
        yield dict(
            zip(("std_university", "std_program", "degree"), key),
            n_entries=len(posts),
            n_accepted=len(accepted_gpas),
            pct_accepted=percent(len(accepted_gpas), len(posts)),
            avg_gpa_accepted=fmean(valid_gpas) if valid_gpas else None,
        )


def archive_to_scorecard(tables):
    posts = [post for _, post in get_first_valid_posts(full_scrape_to_json(tables))]
    return tables.scorecard_of(
        [{**post, **generate_standard_names(tables, post)} for post in posts]
    )


def fuzzy_cutoff_calibration(tables):
    for kind in CUTOFFS:
        labels = [
            (row["program_text"], row[f"true_{kind}"]) for row in tables["name_labels"]
        ]
        for pct in range(84, 99, 2):
            outcomes = Counter()
            for text, label in labels:
                if label is not None:
                    name, method = standard(
                        tables, kind, split(tables, text)[kind], pct / 100
                    )
                    outcomes[method == "fuzzy", name == label] += 1
            yield dict(
                kind=kind,
                cutoff_pct=pct,
                n_labels=outcomes.total(),
                n_fuzzy=outcomes[True, True] + outcomes[True, False],
                n_fuzzy_right=outcomes[True, True],
                n_right=outcomes[True, True] + outcomes[False, True],
            )


def name_rule_usage(tables):
    usage = defaultdict(list)
    for kind, rule_kinds in RULE_KINDS.items():
        for text, n_posts in count_spellings(tables, kind).items():
            for rule_kind in rule_kinds:
                rule = find_first_matching_rule(tables, rule_kind, text)
                usage[rule["rule_id"]].append(n_posts)
                text = rule["replacement"]
        for rule in tables["name_rules"]:
            if rule["kind"] in rule_kinds:
                yield dict(
                    rule,
                    n_spellings=len(usage[rule["rule_id"]]),
                    n_posts=sum(usage[rule["rule_id"]]),
                )


def unmatched_name_backlog(tables):
    for kind in CUTOFFS:
        unmatched = defaultdict(list)
        for spelling, n_posts in count_spellings(tables, kind).items():
            name, method = standard(tables, kind, spelling)
            if method == "none" and name not in PLACEHOLDERS:
                unmatched[name].append(n_posts)
        for name, counts in unmatched.items():
            score, near_miss = max(
                find_similar_names(name, canonical(tables, kind), 0.8),
                default=(None, None),
            )
            totals = dict(n_spellings=len(counts), n_posts=sum(counts))
            yield dict(
                kind=kind, name=name, **totals, near_miss=near_miss, similarity=score
            )


def university_spelling_clusters(tables):
    counts = count_spellings(
        tables, "university", lambda text: " ".join(text.split()).lower()
    )
    cluster_by_spelling = {spelling: {spelling} for spelling in counts}
    for short, long in combinations(
        sorted((spelling for spelling in counts if len(spelling) >= 8), key=len), 2
    ):
        if len(long) - len(short) <= 1 and (
            short[:4] == long[:4] or short[-4:] == long[-4:]
        ):
            prefix_len = len(commonprefix([short, long]))
            if (
                short[prefix_len + (len(short) == len(long)) :]
                == long[prefix_len + 1 :]
            ):
                merged = cluster_by_spelling[short] | cluster_by_spelling[long]
                cluster_by_spelling.update(dict.fromkeys(merged, merged))
    for spelling, cluster in cluster_by_spelling.items():
        members = Counter({member: counts[member] for member in cluster})
        summary = dict(
            cluster_name=most_frequent(members),
            cluster_spellings=len(members),
            cluster_posts=members.total(),
        )
        yield dict(spelling=spelling, n_posts=counts[spelling], **summary)


def resolve_alias_chains(aliases):
    for name in aliases:
        path = [name]
        while (next_name := aliases.get(path[-1], path[-1])) not in path:
            path.append(next_name)
        cycle = path[path.index(next_name) :]
        yield dict(
            name=name,
            final_name=min(cycle),
            hops=path.index(min(cycle)),
            in_cycle=len(cycle) > 1,
        )


def alias_chain_resolution(tables):
    alias_counts = defaultdict(Counter)
    for post in tables["applicants"]:
        if (
            post["university"] not in PLACEHOLDERS
            and post["llm_generated_university"] not in PLACEHOLDERS
        ):
            alias_counts[post["university"]][post["llm_generated_university"]] += 1
    return resolve_alias_chains(
        {name: most_frequent(targets) for name, targets in alias_counts.items()}
    )


class _ExtendedTables:
    """Copies of the specified tables with extra rows appended."""

    def __init__(self, tables, **extra_rows):
        self._rows = {name: [*tables[name], *rows] for name, rows in extra_rows.items()}

    def __getitem__(self, name):
        return self._rows[name]


def roll_out_name_updates(tables):
    training_rows = [row for row in tables["name_labels"] if not row["held_out"]]
    labels = (
        (kind, row[f"true_{kind}"] or "") for row in training_rows for kind in CUTOFFS
    )
    extended = _ExtendedTables(
        tables,
        canon_lines=[
            dict(kind=kind, line=label)
            for kind, label in labels
            if label.strip() not in PLACEHOLDERS
        ],
        name_rules=[dict(fix, rule_id=2**62) for fix in tables.sql(MINE_FIX_RULES)],
    )
    for post in tables["applicants"]:
        for kind in CUTOFFS:
            old = standard(tables, kind, post[kind])
            new = standard(extended, kind, post[kind])
            if old[0] != new[0]:
                names = zip(
                    ("old_name", "old_method", "new_name", "new_method"), (*old, *new)
                )
                yield dict(p_id=post["p_id"], kind=kind, **dict(names))
