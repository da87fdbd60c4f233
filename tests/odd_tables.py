"""Small input tables covering edge cases. All pages, runs and malformed lines are synthetic test data."""

import random
from datetime import datetime, timedelta, timezone

MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)
HUB = "<http://hub.example/Start>"
INDEX_PAGE = "<http://hub.example/All_pages>"

EDGE_CASE_NAMES = [
    "",
    "_:b0",
    "<urn:example:1>",
    "<http://a.example/comma,in,name>",
    '<http://a.example/it\'s_"quoted">',
    "<http://a.example/back\\slash>",
    "<http://A.example/p1>",
    "http://a.example/p1",
    "<http://a.example>",
    "<file:///no/host>",
    "<http://b.example/caf\xe9>",
    "<http://b.example/cafe\N{COMBINING ACUTE ACCENT}>",
    "<http://b.example/\U0001f332>",
    "<http://b.example/\uff5e>",
    "<http://b.example/zero\u200bwidth>",
    "<http://b.example/?to=ftp://c.example/>",
    "<http://c.example/" + "long" * 600 + ">",
]

PAGES = [
    f"<http://{site}.example/p{number}>" for site in "abc" for number in range(8)
] + EDGE_CASE_NAMES


def timestamp_at(**offset) -> datetime:
    return MONDAY + timedelta(**offset)


def make_chain(prefix: str, length: int) -> list[tuple[str, str]]:
    return [(f"{prefix}{i}", f"{prefix}{i + 1}") for i in range(length)]


def make_ring(prefix: str, length: int) -> list[tuple[str, str]]:
    return [(f"{prefix}{i}", f"{prefix}{(i + 1) % length}") for i in range(length)]


def make_web_graph(seed: int) -> list[tuple[str, str]]:
    """Generate a random graph with a hub, an index page, a link farm, a long chain, cycles, self-loops and duplicates."""
    rng = random.Random(seed)
    links = [(rng.choice(PAGES), rng.choice(PAGES)) for _ in range(70)]
    links += [(page, HUB) for page in PAGES[::2] + PAGES[1::4]] + [
        (INDEX_PAGE, page) for page in PAGES[3:]
    ]
    links += [
        (f"farm{i}", f"prize{target}") for i in range(4) for target in range(5 + i // 2)
    ]
    links += (
        make_chain("tail", 12)
        + [("tail12", HUB), (HUB, INDEX_PAGE), (HUB, "trap0")]
        + make_ring("trap", 3)
        + make_ring("isle", 4)
    )
    return links + [("alone", "alone"), (HUB, HUB)] + links[:9] + [links[0]] * 12


def make_site_graph(
    n_sites: int = 100, n_pages: int = 30, n_links: int = 8
) -> list[tuple[str, str]]:
    """Generate a synthetic web graph in which about 90% of links stay within the same site."""
    rng = random.Random(0)
    format_url = "<http://site{}.example/{}>".format
    return [
        (
            format_url(site, page),
            format_url(
                site if rng.random() < 0.9 else rng.randrange(n_sites),
                rng.randrange(n_pages),
            ),
        )
        for site in range(n_sites)
        for page in range(n_pages)
        for _ in range(n_links)
    ]


def _make_link_edges() -> list[tuple]:
    rng = random.Random(1)
    weights = [
        1.0,
        1.0,
        0.25,
        3.5,
        2.0,
        0.1,
        40.0,
        None,
        0.0,
        -1.0,
        float("nan"),
        float("inf"),
    ]
    rows = [(src, dst, rng.choice(weights)) for src, dst in make_web_graph(1)]
    return rows + [
        (None, HUB, 1.0),
        (HUB, None, 1.0),
        (None, None, None),
        (None, "ghost", 1.0),
        (HUB, "blank ", 1.0),
    ]


def _make_link_lines() -> list[tuple]:
    rng = random.Random(2)
    separators = [" ", " ", " ", "\t", "  ", " ", "\u3000", "\x1f", "\x0b", " \x85"]
    lines = [
        rng.choice(separators).join([src or "x", rng.choice("ppq"), dst or "x", "."])
        for src, dst in make_web_graph(2)
    ]
    malformed = [
        "",
        "   ",
        "one",
        "two tokens",
        " two",
        "two tokens ",
        "  lead p x .",
        "# a comment",
        "x p y z z z .",
    ]
    return [(f"links/{rng.choice('ab')}.nt", line) for line in lines] + [
        ("links/bad.nt", line) for line in malformed * 2
    ]


def _make_link_changes() -> list[tuple]:
    rng = random.Random(3)
    pairs = (
        make_web_graph(1)[:12]
        + [(rng.choice(PAGES), rng.choice(PAGES)) for _ in range(12)]
        + [(PAGES[0], HUB)] * 12
    )
    event_times = (
        timestamp_at(days=rng.choice([0, 6, 21]), minutes=rng.randrange(9) * 30)
        for _ in range(90)
    )
    events = [
        (*rng.choice(pairs), rng.choice(["add", "remove"]), next(event_times))
        for _ in range(90)
    ]
    events += [
        (page, "burst", "add", timestamp_at(days=2, minutes=3 * i))
        for i, page in enumerate(PAGES[:14] * 2)
    ]
    events += [
        ("edge", HUB, "add", timestamp_at(days=7)),
        (HUB, "edge", "add", timestamp_at(days=7, microseconds=-1)),
    ]
    events += [
        (None, HUB, "add", timestamp_at()),
        (HUB, None, "add", timestamp_at()),
        (HUB, INDEX_PAGE, None, timestamp_at()),
    ]
    events += [
        (HUB, INDEX_PAGE, op, timestamp_at()) for op in ("REMOVE", "remove ", "touch")
    ]
    delays = [timedelta(seconds=5)] * 6 + [
        timedelta(hours=hours) for hours in (-1, 23, 24, 24.001, 100)
    ]
    ids = rng.sample(range(-50, 1000), len(events))
    rows = [
        (change_id, *event, event[3] + rng.choice(delays))
        for change_id, event in zip(ids, events)
    ]
    return rows + rows[::9] + [(1000, HUB, INDEX_PAGE, "remove", None, timestamp_at())]


def _make_page_redirects() -> list[tuple]:
    rows = (
        make_chain("hop", 11)
        + [("hop11", HUB), (PAGES[1], "hop0")]
        + [(page, HUB) for page in PAGES[10:18]]
    )
    rows += (
        make_ring("loop", 3)
        + make_chain("into", 5)
        + [("into5", "loop0"), (PAGES[2], "into0"), (PAGES[3], PAGES[3])]
    )
    return (
        rows
        + [
            (PAGES[4], "\U0001f332"),
            (PAGES[4], "\uff5e"),
            (None, HUB),
            (PAGES[5], None),
            ("", "x"),
        ]
        + rows[:3]
    )


def _make_run_files() -> list[tuple]:
    rng = random.Random(4)
    invalid_timings = [
        None,
        "",
        "n/a\n",
        "2.5d\n",
        "1_0",
        "1e999",
        "NaN",
        "1.5\n2.5\n",
        "1,5",
    ]
    valid_timings = ["0", "-3.5", " \t+.5e1\r\n", " 7.\n", "9000"]
    files = {}
    for job in ("rank_multi", "rank_distinct", "rank_multi2"):
        for execution in [
            f"execution-{suffix}" for suffix in (1, 2, 3, 4, 10, "2-retry")
        ] + ["trial-1"]:
            for partitioning in (
                "url-partionner",
                "no-url-partionner",
                "URL-partionner",
            ):
                for workers in rng.sample([1, 1, 2, 2, 4, 4, 8, "02"], 4):
                    run_dir = f"{job}/{execution}/{partitioning}"
                    timer_dir = f"{run_dir}/timer/timer-{workers}workers"
                    text = rng.choice(
                        invalid_timings
                        + valid_timings
                        + [f"{rng.uniform(20, 90)}\n"] * 50
                    )
                    for path, content, probability in (
                        (f"{timer_dir}/part-00000", "", 0.8),
                        (f"{timer_dir}/part-00001", text, 0.9),
                        (f"{timer_dir}/_SUCCESS", "", 0.9),
                        (f"{timer_dir}/.part-00001.crc", "crc", 0.1),
                        (f"{timer_dir}/_temporary/0/part-00009", "55.5", 0.1),
                        (f"{timer_dir}/", "", 0.1),
                        (f"{run_dir}/output-{workers}workers/_SUCCESS", "", 0.9),
                        (
                            f"{run_dir}/output-{workers}workers/_temporary/_SUCCESS",
                            "",
                            0.2,
                        ),
                    ):
                        if rng.random() < probability:
                            files[path] = content
    files["rank_multi/archive/execution-9/notes.txt"] = "kept"
    files["rank_multi/archive/url-partionner/timer/timer-3workers/part-00000"] = "12.5"
    files["rank_distinct/execution-77/url-partionner/timer/timer-1workers/_SUCCESS"] = (
        ""
    )
    files["rank_distinct/execution-78"] = ""
    files["logs/execution-1.txt"] = "started"
    return [
        (path, text, timestamp_at(minutes=rng.randrange(5000)))
        for path, text in files.items()
    ]


def _make_saved_rank_lines() -> list[tuple]:
    csv_names = [
        "a",
        '"b,c"',
        '"q\\"uote"',
        "back\\slash",
        '""',
        "'single'",
        '"',
        " padded ",
        "x,y",
    ]
    tuple_names = [
        "'a'",
        "'b,c'",
        '"it\'s"',
        "'both\\'\"'",
        "'back\\\\slash'",
        "''",
        "bare",
        "'",
    ]
    rows = []
    for execution, rank in (
        ("execution-1", 1.0),
        ("execution-2", 2.0),
        ("execution-10", 1.01),
        ("execution-x", 9.0),
    ):
        for run_dir, error in (
            ("url-partionner/output-2workers", 0.0),
            ("no-url-partionner/output-04workers", 1e-12),
        ):
            csv_path, text_path = (
                f"rank_multi/{execution}/{run_dir}/part-0.csv",
                f"rank_distinct/{execution}/{run_dir}/part-0",
            )
            rows += [(csv_path, f"{name},{rank * (1 + error)}") for name in csv_names]
            rows += [(text_path, f"({name}, {1 / rank:e})") for name in tuple_names]
    rows += [
        (csv_path, line)
        for line in (
            "",
            "src,rank",
            "cut",
            "a,1e999",
            "a, 1.0",
            "a,7.5",
            "only,-1",
            ",.5",
        )
    ]
    rows += [
        (text_path, line)
        for line in ("", "('cut", "('a', 1.0", "('a', nan)", "('a', 0)", "a,1.0")
    ]
    return rows + [
        ("stray/part-0.csv", "a,1.0"),
        ("j/e/p/output-12345workers/part-0.csv", "a,1.0"),
    ]


EDGE_CASE_TABLES = {
    "link_edges": _make_link_edges(),
    "link_lines": _make_link_lines(),
    "link_changes": _make_link_changes(),
    "page_redirects": _make_page_redirects(),
    "page_labels": [
        (page, [True, False, False, None][number % 4], timestamp_at(days=number - 25))
        for number, page in enumerate([*PAGES, "unknown"])
    ],
    "topic_pages": [
        ("hubs", HUB),
        ("hubs", HUB),
        ("tails", "tail0"),
        ("Tails", "tail3"),
        (None, "isle2"),
    ]
    + [("void", "unknown"), ("hubs", None)]
    + [("wide", page) for page in PAGES[:7]],
    "run_files": _make_run_files(),
    "saved_rank_lines": _make_saved_rank_lines(),
    "orders": [(1, 7), (2, 7), (3, -8), (4, None), (5, 9)],
    "lineitem": [(1, supplier) for supplier in range(10)]
    + [(1, 1), (2, 1), (3, 2), (3, None), (4, 3), (6, 4)],
}
