"""Small edge-case input tables with nulls, ties, duplicates, hot keys and malformed lines.

All data, including the names, the prescriptions and the corrupted text, is synthetic.
"""

import math
from datetime import date
from itertools import pairwise
from random import Random

from tests.support import add_row_ids


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    random = Random(seed)
    return {
        **club(random),
        "dump_lines": add_row_ids(make_graph_dump_rows(random) + notes(random)),
        "prescription_lines": add_row_ids(prescriptions(random)),
        "sequence_lines": add_row_ids(sequences(random)),
        "corpus_lines": add_row_ids(make_corpus_rows(random)),
        "journal_lines": add_row_ids(make_journal_rows(random)),
        "topic_counts": topic_counts(random),
        "points": add_row_ids((vector,) for vector in points(random)),
        "coin_trials": add_row_ids(coin_trials(random)),
        "embeddings": add_row_ids(embeddings(random)),
    }


def club(random: Random) -> dict[str, list[tuple]]:
    flowers = [
        ("Ashen bellwisp", 1, "Campa", "grisea"),
        ("Grey bellwisp", 2, "Campa", "grisea"),
        ("Veiled duskplume", None, None, "velata"),
        ("Moon fern", 4, None, "lunaris"),
        ("Gold orvanth", 5, "Orvanthea", None),
        ("\U0001f33c" * 30, 6, "Campa", None),
        ("Long-named daisy", 7, "G" * 31, "longa"),
    ]
    place_names = [
        "Ombrel Flat",
        "Tessvin Mill",
        "Yarlith Spring",
        "Drevmoor Knob",
        "Ulmeth Dome",
    ]
    summits = ["Iskarn Crown", "North Peak", "South Peak"]
    features = [
        (name, 0, "Summit", 40, 1, "Quarnet Ridge", 8251) for name in summits
    ] + [
        (
            name,
            random.choice([number, None]),
            random.choice(["Summit", "Tower", "Mine", "Lake", "Lake", "summit", None]),
            random.choice([*range(45), None]),
            None,
            random.choice(["East", "West", "North", f"Sheet {number}", None]),
            random.choice([4999, 5000, 8250, 9000, None]),
        )
        for number, name in enumerate(place_names + [f"Site {n}" for n in range(60)])
    ]
    features += [(f"Crowd {n}", n, "Cave", 50, 0, None, 1) for n in range(21)]
    members = [
        "Ilvane Torreth",
        "Brenko Ulmavy",
        "Twin",
        "Twin",
        "Zo\u00eb",
        "",
        None,
        "Idle",
    ]
    observers = members[:-1] + [
        "Zoe\u0308",
        "twin",
        "Twin ",
        "\uff5e",
        "\U00010400",
        "N" * 31,
    ]
    flower_names = [row[0] for row in flowers]
    common_flowers = (
        flower_names[:2] + flower_names[5:] + ["Moon fern", "ashen bellwisp", None]
    )
    places = place_names * 4 + [row[0] for row in features[:40]] + ["Nowhere", None]
    days = [date(year, month, 1) for year in (2022, 2023, 2024) for month in (1, 8)]
    days += [date(2023, 12, 31), date(2024, 12, 31), date(2025, 1, 1), None]
    sightings = [
        tuple(
            map(
                random.choice,
                ([n, n, 7, None], common_flowers, observers, places, days),
            )
        )
        for n in range(150)
    ]
    for name in flower_names:
        sightings.append((500, name, "Twin", "Tessvin Mill", random.choice(days[:-1])))
    sightings += [(501, None, "Twin", summit, None) for summit in summits[1:]]
    sightings += [
        (502, "Veiled duskplume", None, site, None) for site in ("Site 1", "Nowhere")
    ]
    hot_key = ("Ashen bellwisp", "Ilvane Torreth", "Ombrel Flat", date(2023, 8, 1))
    sightings += [(random.choice([None, 600, 601 + n]), *hot_key) for n in range(80)]
    people = list(enumerate(members + ["N" * 31]))
    return {
        "sightings": sightings,
        "flowers": flowers,
        "features": features,
        "people": people,
    }


def make_graph_dump_rows(random: Random) -> list[tuple]:
    ids = random.sample(range(10**17, 10**18), 10) + random.sample(range(1000), 110)
    symbols = [
        "NULL",
        "'NULL'",
        "''",
        "''''",
        "'O''K'",
        "'a,b);'",
        "'\u2028'",
        "'Z'",
        "'\u00e9'",
    ]
    nodes = [f"({node},{random.choice(symbols)});" for node in ids + ids[::7]]
    nodes += [
        "(5000,'un'quoted');",
        "(5001,'cut",
        f"({10**18},'BIG');",
        "(0005002,'PAD');  ",
    ]
    nodes += ["(5003,'A');\t", "(-1,'A');", "(5004,'" + "x''" * 5000 + "');"]
    chain_bounds, links = [0, 4, 9, 17, 26, 70], []
    for start, end in pairwise(chain_bounds):
        links += [
            random.choice([pair, pair[::-1]]) for pair in pairwise(ids[start:end])
        ]
    hub, neighbours = ids[70], ids[71:110]
    links += [(hub, node) for node in neighbours] + [
        (node, hub) for node in neighbours[:20]
    ]
    links += [(hub, neighbours[0])] * 30 + [(ids[110], ids[110]), (ids[111], "NULL")]
    links += [(ids[0], 7777), (7777, ids[5]), (ids[112], 7777)]
    edges = [f"({src},{dst});" for src, dst in links] + [
        "(1,2)",
        "(NULL,2);",
        "(1, 2);",
    ]
    return [
        *(
            ("genes-0", "nodes.sql", f"INSERT INTO nodes(id, symbol) VALUES {row}")
            for row in nodes
        ),
        *(
            ("genes-1", "edges.sql", f"INSERT INTO edges(id, refId) VALUES {row}")
            for row in edges
        ),
        (
            "genes-0",
            "edges.sql",
            "INSERT INTO nodes(id, symbol) VALUES (6000,'ASTRAY');",
        ),
        (
            "genes-0",
            "nodes.sql",
            "-- INSERT INTO nodes(id, symbol) VALUES (6001,'OFF');",
        ),
        ("genes-0", "nodes.sql", ""),
    ]


def notes(random: Random) -> list[tuple]:
    cipher = [
        "a|1",
        "a|1",
        "b|01",
        " |2",
        "||3",
        '"|4',
        "\U0001f511|5",
        "\u2028|6",
        "\uff5e|5",
    ]
    cipher += ["ab|7", "|7", "c| 7", "d|-7", "e|1234567890", ""]
    message = [f"{random.randrange(25)}|{random.randrange(9)}" for _ in range(40)]
    message += ["100|1", "100|1", "x|1", "1|", "1|1|1", "2|2 "]
    return [
        *(
            (folder, "cipher.txt", line)
            for folder in ("note-0", "note-1")
            for line in cipher
        ),
        *(
            (folder, "message.txt", line)
            for folder in ("note-0", "note-2")
            for line in message
        ),
        ("note-1", "message.txt", "1|99"),
    ]


def prescriptions(random: Random) -> list[tuple]:
    header = "SHA,PCT,PRACTICE,BNF CODE,BNF NAME,ITEMS,NIC,ACT COST,QUANTITY,PERIOD"
    counts = ["1", "0000007", " -3 ", "999999999"] * 4 + [
        "",
        "1.0",
        "+1",
        "1234567890",
        "\t1",
    ]
    costs = ["2.5", "00000005.61", "-1.25", " 7 ", "1\u00a30"] * 4 + [
        "nan",
        "1.234",
        ".5",
        "1e3",
    ]
    field_choices = (
        ["Z1", "\ufeffZ1", ""],
        ["X1"],
        ["P1", "p1", "P1 ", "P2", "P3", "P\u00e94", ""],
        ["01"],
        ['"Tab', "Cap  ", "Gel"] * 3 + ['"Tab, 5mg"'],
        counts,
        costs,
        costs,
        counts,
        ["202301", "202302", "202301 ", "202212", "", "202301\u2028"],
    )
    lines = [",".join(map(random.choice, field_choices)) for _ in range(200)]
    lines += [header, header, "", "Z1,X1,P1"] + [
        "Z,X,HOT,1,Gel,1,999999999999.99,0,1,202302"
    ] * 60
    return [(random.choice(["a.csv", "b.csv"]), line) for line in lines] + [
        ("c.csv", header)
    ]


def sequences(random: Random) -> list[tuple]:
    def draw_bases(length: int) -> str:
        return "".join(random.choices("ACGT", k=length))

    def mutate(sequence: str, n: int) -> str:
        positions = random.sample(range(len(sequence)), min(n, len(sequence)))
        return "".join(
            draw_bases(1) if i in positions else base for i, base in enumerate(sequence)
        )

    ancestors = [draw_bases(length) for length in (5, 40, 64, 65, 100, 100, 100, 130)]
    shared = [
        ancestors[4],
        ancestors[5][:70] + "N" + ancestors[5][71:],
        "acgt",
        "NACGT",
    ]
    files = {
        name: shared
        + [mutate(random.choice(ancestors), random.randrange(3)) for _ in range(n)]
        for name, n in (("bacteria.fa", 40), ("clean.fa", 30))
    }
    files["samples.fa"] = [
        mutate(
            random.choice(ancestors)[: random.choice([3, 12, 64, 200])],
            random.randrange(16),
        )
        for _ in range(70)
    ]
    files["samples.fa"] += [
        draw_bases(100),
        draw_bases(200),
        "ACGN",
        "acgt",
        "\u00c5",
    ] + [ancestors[4]] * 30
    records = [
        (name, f">lab|{random.choice(['', 's', f's{n}'])} pond {n}<{sequence}")
        for name, rows in files.items()
        for n, sequence in enumerate(rows)
    ]
    malformed = ["", ">lab|cut", ">|x<ACGT", ">lab|a|b<ACGT", ">lab|x<"]
    return (
        records
        + [("samples.fa", line) for line in malformed]
        + [("other.fa", ">lab|o<ACGT")]
    )


def make_corpus_rows(random: Random) -> list[tuple]:
    vocabulary = [
        a + b for a in "bcdfghjklm" for b in ("a", "e", "io", "ust", "ar", "on")
    ]

    def make_text(topic: int) -> str:
        tokens = random.choices(vocabulary, k=random.randrange(1, 14)) + ["and"]
        tokens += random.choices(
            vocabulary[3 * topic : 3 * topic + 3], k=random.randrange(9)
        )
        separators = [
            " ",
            " ",
            "  ",
            "\t",
            "-",
            "7",
            "\u00e9",
            "\u212a",
            "\u0130",
            "\u2028",
        ]
        return "".join(
            random.choice([t, t.upper()]) + random.choice(separators) for t in tokens
        )

    def make_study(number: int, body: str | None = None) -> str:
        label = int(random.random() < 0.3)
        body = (
            make_text(label if random.random() < 0.8 else 1 - label)
            if body is None
            else body
        )
        return (
            f'<doc id="{label}S{number % 40}">\tBr\U0001f4c4ef:{body}</doc> tail</doc>'
        )

    topics = [random.randrange(12) for _ in range(90)]
    abstracts = [
        f"<doc id=Cat{t % 4}/{random.randrange(60)}> {make_text(t)}" for t in topics
    ]
    abstracts += [
        f"<doc id=Cat{n % 3}/copy{n % 25}> ba ba ce and</doc>" for n in range(40)
    ]
    abstracts += [
        "<doc id=Bare> ",
        "<doc id=/1> 123",
        "<doc id=> x",
        "<doc id=Cut",
        "<doc id=A>x",
    ]
    news = [
        f'<doc id="n{n}" url="u" title="a>b">{make_text(n % 5)}</doc>'
        for n in range(20)
    ]
    long_text = "ce\U0001f4ce " * 30_000 + "last"
    corpora = {
        "abstracts": abstracts,
        "queries": [make_text(n % 14) for n in range(30)]
        + ["", "42", "zzz", "BA ba ce and doc"],
        "train": [make_study(n) for n in range(60)]
        + [make_study(1, "and"), '<doc id="1X">\tshort</doc>'],
        "test": [make_study(n) for n in range(30)]
        + [make_study(2, ""), make_study(3, "zzz"), '<doc id="1Y">\t'],
        "news": news + news[:3] + ["", " cut  off ", '<doc id="e" url=">'],
        "other": abstracts[:2],
    }
    corpora["abstracts"].append(f"<doc id=Cat0/long> {long_text}")
    corpora["test"].append(make_study(4, long_text))
    return [(corpus, line) for corpus, lines in corpora.items() for line in lines]


def make_journal_rows(random: Random) -> list[tuple]:
    lines = ["", " \t", "\u00a0\u0085\u3000", "\u001c", "\u200b"]
    lines += ["\u4e2d\u6587", " x\u00ff\u0100y "]
    lines += ["\U0001f4d6a\u0000", "the longest line of them all"]
    lines += [
        "".join(random.choices("abc XYZ.", k=random.randrange(1, 20))) for _ in range(8)
    ]
    files = [f"journal_{n}.txt" for n in (0, 1, 2, 4, 5)] + ["Journal_0.txt"]
    return [
        (folder, f, line)
        for folder in ("train", "test", "x")
        for f in files
        for line in lines
    ]


def topic_counts(random: Random) -> list[tuple]:
    topics = [-2, 0, 15, 17, 23, 45, 46, 98, 99, 100]
    words = [-(2**31), -5, *range(25), 2**31 - 1]
    key_choices = ([18, 18, 18, *range(12)], topics, words)
    counts = {
        tuple(map(random.choice, key_choices)): random.randrange(-1, 4)
        for _ in range(300)
    }
    return [(*key, n) for key, n in counts.items()] + [
        (50, 15, 77, 2),
        (50, 17, 78, -2),
    ]


def points(random: Random) -> list[list | None]:
    def draw_point(centre: float, stddev: float) -> list[float]:
        return [
            centre + random.gauss(0, stddev if dim < 3 else stddev / 50)
            for dim in range(100)
        ]

    vectors = [draw_point(centre, 1) for centre in (0, 3, 1e5) for _ in range(40)]
    vectors += [draw_point(10 * size, 1) for size in range(1, 5) for _ in range(size)]
    vectors += [vectors[0]] * 60 + [vectors[50]] * 4 + [draw_point(-500, 1)] * 3
    invalid = [[1.0] * 99 + [value] for value in (None, math.nan, math.inf, -math.inf)]
    return vectors + invalid + [None, [], [1.0] * 101]


def coin_trials(random: Random) -> list[tuple]:
    def draw_trial(bag: str, flips: int) -> tuple:
        heads_probability = random.choice([0.2, 0.6])
        return (
            bag,
            flips,
            sum(random.random() < heads_probability for _ in range(flips)),
        )

    trials = [draw_trial(bag, 10) for bag in ("ten", "Ten", "") for _ in range(40)]
    trials += [
        draw_trial("mixed", random.choice([1, 19, 20, 21, 22, 300, 5000]))
        for _ in range(60)
    ]
    invalid = [(0, 0), (5, -1), (5, 6), (None, 1), (1, None)]
    return (
        trials
        + [(None, 5, 2)]
        + [(bag, *row) for bag in ("ten", "void") for row in invalid]
    )


def embeddings(random: Random) -> list[tuple]:
    rows = [
        ([random.gauss(0, 1) for _ in range(64)], random.randrange(-3, 4))
        for _ in range(150)
    ]
    invalid = [[0.0] * 63 + [value] for value in (None, math.nan, math.inf)] + [
        None,
        [0.0] * 63,
    ]
    return rows + rows[:10] + [(rows[0][0], None)] + [(vector, 1) for vector in invalid]
