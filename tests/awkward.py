"""Small test tables that cover many edge cases.

All data is synthetic, including the deliberately corrupted pages, files and model replies.
"""

import datetime
import json
import random

from tests.brute.basics import POST_COLUMNS
from tests.support import record

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
EMOJI = "\N{GRADUATION CAP}"

CANONICAL_NAMES = {
    "university": [
        "Thornmere Vale University",
        "Gallowfen University",
        "Xandrel Institute of Technology",
        "McTavrin University",
        "University of Zarvane",
        "University of Zarvone",
        "University of Zarvine",
        "University of Kelb, Duskurne",
        "École Supérieure de Fyr",
        "St. Orvin's College",
        "RXIT University",
        "Rxet University",
        "XBVW",
        f"雾岭大学 {EMOJI} Campus",
    ],
    "program": [
        "Computer Science",
        "Tidal Mechanics",
        "Law and Policy",
        "Études Insulaires",
        "TESOL",
        "Arid Optics",
    ],
}
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    NBSP,
    "None",
    "Unknown",
    " Unknown",
    "uofz",
    "X.I.T.",
    "XIT",
    "mct.",
    "CS",
    "cs",
    "Tidal Mechanic",
]
EDGE_CASE_NAMES += [
    "ΟΔΟΣ of ßtraße",
    "İSTANBUL_Of Of2 Of",
    "o'neill's school",
    "100% (a_b)",
    "Gallowfen University / " * 12,
]

RULES = [
    (9, "abbreviation", "uof[kz]", "University of Zarvone"),
    (2, "abbreviation", "uofz", "University of Zarvane"),
    (3, "abbreviation", r"x\.?i\.?t\.?", "Xandrel Tech"),
    (1, "expansion", r"mct(avrin)?(\.)?|uok", "McTavrin University"),
    (4, "university_fix", "Xandrel Tech", "Xandrel Institute of Technology"),
    (8, "program_fix", "CS", "Arid Optics"),
    (5, "program_fix", "CS", "Computer Science"),
    (6, "program_fix", "Tidal Mechanic", "CS"),
    (7, "retired", "(", "Nothing"),
]
FRAGMENTS = {
    "all": [""],
    "tech": ["XIT", "Xandrel", "XIT", "Institute of"],
    "odd": ["%", "_", "(a", "."],
    "no": ["qq"],
}

STATUS_VALUES = (
    ["Accepted"] * 5 + ["Rejected"] * 3 + ["Wait listed", "accepted", "", None]
)
TERMS = ["Fall 2026"] * 4 + [
    "Fall 2025",
    "Fall 2023",
    "Spring 2026",
    "Fall 2026\n",
    "F26",
    "None",
    None,
]
ORIGINS = ["American", "American", "International", "International", "Other", "", None]
VALID_DATES = [
    "Jun 03, 2026",
    "jan 2, 2026",
    "FEB 29, 2024",
    "Mar 1, 2025",
    "Oct 10, 1582",
    "Jan 1, 0001",
]
INVALID_DATES = [
    "Feb 30, 2026",
    "Feb 29, 1500",
    "Jun 3, 0000",
    "June 3, 2026",
    "Jun 3, 2026\n",
    "Jux 3, 2026",
    "Jun 0, 2026",
    "",
]
VALID_SCORES = ["None"] * 6 + [
    "3.50",
    "4.",
    ".5",
    "+3.7",
    "-2",
    "-0",
    "0",
    f"{NBSP}3.25\t",
    "6",
    "6.5",
    "340",
    "341",
]
INVALID_SCORES = [
    "3,80",
    "nan",
    "3.5f",
    "1e3",
    "1_000",
    "３.５",
    ".",
    "none",
    " None",
    "",
]
AD_ROW_HTML = '<tr class=""><td><div class="promo"><svg><path d="M1"></path></svg></div></td></tr>'


def entry(
    post_id,
    university="Gallowfen University",
    date="Mar 1, 2026",
    boxes=(),
    comment=None,
    **parts,
):
    """Build the HTML table rows for one post. ``parts`` can override its ``spans``, ``status`` or ``link``."""
    spans = parts.get(
        "spans", '<span>computer science</span><svg></svg><span class="dim">PhD</span>'
    )
    link = parts.get(
        "link",
        f'<abbr>i</abbr><a data-href="#" href="/result/{post_id}"></a><a href="/result/1"></a>',
    )
    cells = "".join(
        f"<td>{cell}</td>"
        for cell in (
            university,
            spans,
            date,
            parts.get("status", "Accepted on Feb 9"),
            link,
        )
    )
    tags = "".join(
        f'<div class="tag">{tag}</div>'
        for tag in ("state", "Fall 2026", "International", *boxes)
    )
    comment_row = (
        ""
        if comment is None
        else f'<tr><td><p class="remark">{comment}</p><p>second</p></td></tr>'
    )
    return f'<tr>{cells}</tr>\n<tr class="more"><td colspan="5"><div>{tags}</div></td></tr>{comment_row}'


def body(*rows):
    return f'<tbody class="results">{"".join(rows)}</tbody>'


def build_tables(seed=7):
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    program_texts = [_generate_program_text(rng) for _ in range(40)] + [
        "",
        " , ",
        "a at b @ c",
        "x, at y",
        " at uok",
        "cs at at uok",
    ]
    lines = [
        (kind, template.format(name))
        for kind, names in CANONICAL_NAMES.items()
        for name in names
        for template in ("{}", f"\t{{}}{NBSP}")
    ]
    lines += [("program", ""), ("university", WIDE_SPACE), ("degree", "PhD")]
    fragments = [
        (name, fragment)
        for name, list_fragments in FRAGMENTS.items()
        for fragment in list_fragments
    ]
    return dict(
        applicants=_generate_applicants(rng),
        raw_records=_generate_raw_records(rng),
        page_archive=[
            dict(page=3 * i, html=page) for i, page in enumerate(_generate_archive(rng))
        ],
        pull_pages=list(_generate_fetches(rng)),
        record_files=[
            dict(
                file_id=7 * i,
                received_at=datetime.datetime(2026, 3, 1),
                payload=payload,
            )
            for i, payload in enumerate(_generate_payloads(rng, program_texts))
        ],
        model_replies=[
            dict(
                reply_id=i,
                program_text=rng.choice(program_texts[::3]),
                reply=_generate_reply(rng),
            )
            for i in range(150)
        ],
        name_labels=[
            dict(
                label_id=i, program_text=rng.choice(program_texts), held_out=i % 4 == 0
            )
            | {
                f"true_{kind}": rng.choice([None, *names[:3]])
                for kind, names in CANONICAL_NAMES.items()
            }
            for i in range(90)
        ],
        canon_lines=[
            dict(line_id=i, kind=kind, line=line)
            for i, (kind, line) in enumerate(lines)
        ],
        name_rules=[
            dict(zip(("rule_id", "kind", "pattern", "replacement"), rule))
            for rule in RULES
        ],
        watch_lists=[
            dict(watch_id=i, list_name=name, fragment=text)
            for i, (name, text) in enumerate(fragments)
        ],
    )


def build_sparse_tables(seed=11):
    """Like :func:`build_tables`, but with different rows, few posts, no rules, and about half the nullable values null."""
    rng = random.Random(seed)
    tables = build_tables(seed)
    tables.update(applicants=tables["applicants"][::9], name_rules=[])
    nullable_columns = {
        *POST_COLUMNS[1:],
        "html",
        "payload",
        "reply",
        "true_program",
        "true_university",
    }
    for name, rows in tables.items():
        if name != "raw_records":
            for row in rows:
                row.update(
                    {
                        column: None
                        for column in row
                        if column in nullable_columns and rng.random() < 0.5
                    }
                )
    return tables


def add_typos(rng, name, n_typos):
    for _ in range(n_typos):
        position = rng.randrange(len(name) + 1)
        name = (
            name[:position]
            + rng.choice(["", "a", "o", "é", " "])
            + name[position + rng.randrange(2) :]
        )
    return name


def _name(rng, kind):
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_NAMES)
    name = add_typos(
        rng,
        rng.choice(CANONICAL_NAMES[kind][:2] * 4 + CANONICAL_NAMES[kind]),
        rng.choice([0, 0, 0, 0, 1, 1, 2, 4]),
    )
    return rng.choice(
        [name] * 6 + [name.lower(), name.upper(), f"{WIDE_SPACE}{name}\n"]
    )


def _generate_program_text(rng):
    template = rng.choice(
        [
            "{}, {}",
            "{} at {}",
            "{} @ {}  ",
            ", {},, {},",
            "{}",
            f"{{}}{NBSP}at\t{{}}",
            "{} AT {}",
        ]
    )
    return template.format(_name(rng, "program"), _name(rng, "university"))


def _generate_applicants(rng):
    days = [
        None,
        (2025, 9, 30),
        (2025, 12, 31),
        (2026, 1, 1),
        (2026, 1, 4),
        (2026, 1, 5),
        (2026, 12, 31),
        (2027, 1, 1),
    ]
    posts = [
        dict(
            program=_name(rng, "program"),
            university=_name(rng, "university"),
            comments=rng.choice([None, "", "None", " ", 'two\nlines, "quoted"']),
            date_added=(day := rng.choice(days)) and datetime.date(*day),
            status=rng.choice(STATUS_VALUES),
            term=rng.choice(TERMS),
            us_or_international=rng.choice(ORIGINS),
            gpa=rng.choice(
                [
                    None,
                    -1.0,
                    -1.0,
                    0.0,
                    -2.5,
                    2.99,
                    3.0,
                    3.25,
                    3.5,
                    3.75,
                    4.0,
                    4.01,
                    95.0,
                ]
            ),
            gre=rng.choice(
                [None, -1.0, -1.0, 0.0, 129.0, 130.0, 170.0, 260.0, 340.0, 340.5]
            ),
            gre_v=rng.choice([None, -1.0, -1.0, 150.0, 171.0]),
            gre_aw=rng.choice([None, -1.0, 0.0, 4.5, 6.0, 6.5]),
            degree=rng.choice(["PhD", "PhD", "PhD", "Masters", "phd", None]),
            llm_generated_program=_name(rng, "program"),
            llm_generated_university=_name(rng, "university"),
        )
        for _ in range(300)
    ]
    posts += [
        dict(post, gre_aw=-0.0 if post["gre_aw"] == 0 else post["gre_aw"])
        for post in rng.choices(posts[:30], k=60)
    ]
    name_mappings = [
        *zip("abcdefg", "bcdefgd"),
        *zip("pqr", "qrs"),
        *[("Gallofen", "Gallowfen University")] * 4,
    ]
    name_mappings += [("Gallofen", "XBVW"), *[("Xandrel Tech", "XBVW")] * 3]
    posts += [
        dict(posts[0], university=raw_name, llm_generated_university=standard_name)
        for raw_name, standard_name in name_mappings
    ]
    return [
        dict(post, p_id=2 * i, url=f"https://results.example/result/{2 * i}")
        for i, post in enumerate(posts)
    ]


def _generate_raw_records(rng):
    records = []
    for batch_id in range(-3, 160, 2):
        is_dirty = rng.random() < 0.3
        ids = rng.choice([range(740, 790), range(2**33, 2**33 + 60)])
        for _ in range(rng.choice([1, 2, 3, 12 if is_dirty else 2])):
            scores = VALID_SCORES * 4 + [*INVALID_SCORES, None] * is_dirty
            fields = dict(
                program=_name(rng, "program"),
                university=_name(rng, "university"),
                comments=rng.choice(
                    [None, "", f'"a"\r\n\\b {EMOJI}\N{LINE SEPARATOR}']
                ),
                date_added=rng.choice(
                    VALID_DATES * 4 + [*INVALID_DATES, None] * is_dirty
                ),
                status=rng.choice(STATUS_VALUES),
                status_date=rng.choice(
                    [
                        "Feb 29",
                        "dec 31",
                        "Jan 02",
                        "Jun 3",
                        "Feb 30",
                        "3 Jun",
                        "Jun 3 ",
                        "None",
                        None,
                    ]
                ),
                accepted=rng.choice(["None", "Jun 3", None]),
                term=rng.choice(TERMS),
                us_international=rng.choice(ORIGINS),
                **{
                    column: rng.choice(scores)
                    for column in ("gpa", "gre", "grev", "greaw")
                },
            )
            post_id = (
                rng.choice([None, 4, 4, 4, *ids[:4]]) if is_dirty else rng.choice(ids)
            )
            hour = 6 * batch_id - rng.choice([0, 0, 12, 36, 37, 300])
            records.append(record(10 * len(records), post_id, batch_id, hour, **fields))
    records += rng.choices(records, k=25)
    return rng.sample(records, len(records))


def _generate_entry(rng, post_id, fault_rate):
    boxes = [
        "GPA <!-- -->3.90",
        "GRE 320",
        f"GRE{NBSP}V&nbsp;160",
        "X AW 4.5",
        "GPA 3.1",
        "gpa 3",
        "GRE Q 1",
        "",
        "GRE V",
    ]
    boxes += [
        "<div>GRE</div> <div><b>300</b></div>",
        "<div>GPA 2.5</div>",
        "GPA 3,8",
        '<div/>GRE <div id="x"/>310',
    ]
    comments = [
        None,
        None,
        "",
        " a &amp;lt; b<br/> &am<b></b>p; R & D ",
        f"&#x27;&#39;&#X1F393;&#150;&#0;&#xD800;&#{'9' * 20};",
    ]
    spans = [
        "<span> o'neill's éCOLE-lab </span><span>Masters</span>",
        "<span>a <span>PhD</span> b</span><span>c</span>",
    ]
    parts = rng.choice(
        [
            {},
            {},
            {"spans": rng.choice(spans)},
            {"status": f"<b>Rejected</b>{NBSP} on Jan 2 on Monday"},
        ]
    )
    if rng.random() < fault_rate:
        invalid_links = [
            "",
            "<a>x</a>",
            '<a href="/result/7?x"></a>',
            f'<a href="/result/{"1" * 19}"></a>',
        ]
        faults = [
            {"spans": "<span>x</span>"},
            {"status": "Accepted On May 1"},
            {"date": rng.choice(INVALID_DATES)},
        ]
        parts = rng.choice([*faults, {"link": rng.choice(invalid_links)}])
    university = (_name(rng, "university") or "").replace("'", "&#x27;")
    markup = entry(
        post_id,
        university,
        boxes=rng.choices(boxes, k=rng.randrange(4)),
        comment=rng.choice(comments),
        **parts,
    )
    if rng.random() < fault_rate:
        primary_row, _, detail_rows = markup.partition("</tr>\n")
        mutations = [
            f"{primary_row}</tr>",
            markup.replace("<td>Mar 1, 2026</td>", ""),
            f"{primary_row}</tr>{AD_ROW_HTML}<tr><td><div></div><div></div><div></div><div><p>early</p></div></td></tr>{detail_rows}{detail_rows}",
            f"<!-- {markup.replace('<!-- -->', '')}</tbody> -->",
            markup.replace("</td>", "</td >")
            .replace("</div>", "</div\n>")
            .replace("<tr>", "<tr\n>"),
        ]
        markup = rng.choice(mutations)
    return markup


def _generate_page(rng, ids, fault_rate=0.2):
    ads = {10: AD_ROW_HTML * 2, 20: AD_ROW_HTML}
    return body(
        *(
            _generate_entry(rng, post_id, fault_rate) + ads.get(position, "")
            for position, post_id in enumerate(ids, start=1)
        )
    )


def _generate_archive(rng):
    pages = [
        _generate_page(rng, range(max_id, max_id - size, -1))
        for max_id, size in ((800, 20), (781, 21), (790, 11), (60, 10), (52, 20))
    ]
    pages += [
        None,
        "",
        body(),
        pages[0][:-4],
        f"{pages[1][:-8]}<!-- </tbody>",
        _generate_page(rng, range(70, 50, -1), 0),
    ]
    return [
        *pages,
        body(
            AD_ROW_HTML,
            "<tr></tr>",
            entry(800),
            entry(800),
            entry(999_999_999_999_999_999),
            entry("007"),
        ),
    ]


def _generate_fetches(rng):
    fetch_id, latest_id = 0, 760
    for pull_id in range(1, 30, 2):
        latest_id += rng.choice([0, 7, 20, 45])
        for page in (1, 2, 4)[: rng.randint(1, 3)]:
            max_id = latest_id - 20 * min(page - 1, 2)
            for _ in range(rng.choice([1, 1, 1, 2])):
                listing = _generate_page(
                    rng,
                    range(max_id, max_id - rng.choice([20] * 6 + [19, 0]), -1),
                    0.03,
                )
                html = f"<!-- <tbody></tbody> --><table>{listing}</table><table>{body(entry(9999))}</table>"
                status, html = rng.choice(
                    [(200, html)] * 20
                    + [(500, html), (None, None), (200, None), (200, html[:60])]
                )
                fetch_id += 3
                fetched_at = datetime.datetime(2026, 3, 8) + datetime.timedelta(
                    minutes=7 * fetch_id - rng.choice([0, 600])
                )
                yield dict(
                    fetch_id=fetch_id,
                    pull_id=pull_id,
                    page=page,
                    fetched_at=fetched_at,
                    http_status=status,
                    html=html,
                )


def _generate_payloads(rng, program_texts):
    def generate_row():
        dates = ["Added on March 9, 2022", "Added on May 01, 2020"] * 4 + [
            "Added on February 30, 2022",
            "Added on Mar 9, 2022",
        ]
        members = {
            "program": rng.choice(
                [*program_texts, None, 7, ["x"], {"program": "inner"}]
            ),
            "university": rng.choice([_name(rng, "university"), 1.5, True]),
            "url": rng.choice(
                [f"https://results.example/result/{rng.randrange(40)}"] * 8
                + ["/result/3\n", "/result/", 3]
            ),
            "date_added": rng.choice([*dates, "Added on march 9, 2022", None]),
            "status": rng.choice(
                [f"{NBSP}Accepted on 4 Mar on x", "Interview", " on ", 0]
            ),
            "term": rng.choice(TERMS),
            "GPA": rng.choice(
                [f"GPA {rng.choice(VALID_SCORES + INVALID_SCORES)}", 3.5, "GPA3.5"]
            ),
            "GRE": rng.choice(["GRE 320", "GRE V 160"]),
            "GRE V": "GRE V  160 ",
            "llm-generated-program": "stale",
            "a.b é": {"deep": [1, None]},
        }
        return dict(
            rng.sample(sorted(members.items()), len(members) - rng.randrange(3))
        )

    def generate_rows():
        return [
            rng.choice(
                [generate_row()] * 12
                + [{}, None, 3, '{"program": "x"}', [generate_row()]]
            )
            for _ in range(rng.randint(1, 25))
        ]

    json_arrays = [
        json.dumps(
            generate_rows(),
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        for _ in range(8)
    ]
    malformed = [
        None,
        "",
        " ",
        json_arrays[0][:-1],
        "[{}] x",
        "[{}][{}]",
        "[{}],[]",
        "[{}]]",
        "[NaN]",
        "[{'a': 1}]",
        "[{},]",
        '["\t"]',
    ]
    wrong_shapes = [
        "null",
        "3",
        '"[{}]"',
        "{}",
        '{"Rows": [{}]}',
        '{"rows": {}}',
        '{"rows": "[{}]"}',
        '{"rows": [{}], "rows": 1}',
    ]
    duplicate_keys = (
        '\n {"rows": 1, "rows": [{"program": 1, "progr\\u0061m": "cs, uok"}]}\r\n'
    )
    return [
        *json_arrays,
        *malformed,
        *wrong_shapes,
        "[]",
        duplicate_keys,
        json.dumps({"note": [], "rows": generate_rows()}),
    ]


def _generate_reply(rng):
    names = {
        f"standardized_{kind}": rng.choice([*names[:2], _name(rng, kind)])
        for kind, names in CANONICAL_NAMES.items()
    }
    valid_reply = json.dumps(names, indent=rng.choice([None, 2]))
    edge_cases = [
        None,
        "",
        "no idea",
        "{}",
        valid_reply[:-1],
        valid_reply.replace('"', "'"),
        f'{{"a": {valid_reply}}}',
        f"{{oops}} {valid_reply}",
        f"}} {valid_reply}",
    ]
    edge_cases += [
        '{"standardized_program": 5}',
        '{"standardized_program": [], "standardized_program": " a\\n"}',
        '{"a": "}"}',
    ]
    return rng.choice(
        [
            valid_reply,
            valid_reply,
            f"Sure! ```json\n{valid_reply}\n``` {{}}",
            rng.choice(edge_cases),
        ]
    )
