"""Small synthetic test dataset in which nearly every value is an edge case."""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starsift import schemas
from starsift.sources.tables import table_path

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}

APPS = [
    ("app.a", "Alpha Bank", 30),
    ("app.a2", "Alpha Bank", 5),
    ("app.b", 'Crédit "Beta", Ltd', 7),
    ("app.g", "Gamma\u00a0Bank ", 9),
    ("app.idle", "Idle Bank", 1),
]
BANKS = [
    (4, "Alpha Bank", "app.old"),
    (5, "Alpha Bank ", None),
    (9, 'Crédit "Beta", Ltd', None),
    (11, "Empty Bank", "😀" * 255),
    (12, "L" * 256, "app.long"),
    (2**40, "Far Bank", "x" * 256),
]
THEMES = [
    (2, "Getting In", "pin"),
    (2, "Getting In", "pin"),
    (2, "Getting In", "log in"),
    (2, "Getting In", "2fa"),
    (2, "Fees", "fee"),
    (9, "Fees", "c++"),
    (9, "Fees", "a a"),
    (7, "Speed", "slow"),
    (1, "Speed", "crash"),
    (7, "Speed", "fee"),
    (7, "Speed", "doesn't"),
    (8, "Über", "très"),
    (8, "Über", ":)"),
    (8, "Never", "Upper"),
]
LEXICON = {
    "good": 1.9,
    "bad": -2.5,
    "love": 3.2,
    "slow": -1.1,
    "kind": 2.4,
    "no": -1.2,
    "meh": 0.0,
    "waste": -1.8,
    "gold": 0.7,
    "super": 2.9,
    "tiny": 0.1,
    "très": 0.5,
    ":)": 2.0,
    ":(": -1.9,
    "<3": 1.9,
}
MODIFIERS = [
    *((phrase, "booster", 0.293) for phrase in ("very", "so", "super")),
    *((phrase, "booster", -0.293) for phrase in ("barely", "kind of", "sort of")),
    *(
        (phrase, "negator", -0.74)
        for phrase in ("not", "never", "barely", "no", "cannot", "not at all")
    ),
    ("love it", "idiom", 1.8),
    ("waste of time", "idiom", -2.1),
    ("pure gold", "idiom", 2.8),
    ("yeah sure", "idiom", -2.0),
    ("this is so", "idiom", 0.4),
    ("wow", "idiom", 3.0),
]
STOPWORDS = [
    *(
        ("cleaning", word)
        for word in ("the", "the", "not", "can", "this", "but", "does")
    ),
    *(
        ("keywords", word)
        for word in ("the", "of", "of", "it", "is", "at", "very", "never")
    ),
]
NOUNS = [
    ("crash", None),
    ("fee", []),
    ("knife", ["knives"]),
    ("leaf", None),
    ("leave", None),
    ("base", ["bases"]),
    ("basis", ["bases"]),
    ("datum", ["data"]),
    ("data", None),
    ("ax", None),
    ("axis", ["axes", None]),
    ("woman", None),
    ("policy", None),
    ("doe", None),
    ("glass", None),
    ("glasses", None),
    ("a", ["aas"]),
]

_PHRASES = (
    *LEXICON,
    *LEXICON,
    *(phrase for phrase, _, _ in MODIFIERS),
    *(keyword for _, _, keyword in THEMES),
    "but",
    "but",
    "least",
    "at least",
    "never so",
    "never this",
    "this",
    "isn't",
    "the",
    "app",
    "transfer",
    "login",
    "support",
    "please add",
    "crashes",
    "fees",
    "knives",
    "leaves",
    "bases",
    "data",
    "axes",
    "women",
    "policies",
    "does",
    "glasses",
    "aas",
    "gonna",
    "wanna",
    "shopping",
    "button",
    "ba a a",
    "x",
    "2024",
    "a_b",
    "ጥሩ",
    "cafe\u0301",
    "😀",
    "😀😀",
    "𐐨but",
    "𐐨pin",
    "𐐀𐐀",
    "good.bad",
    'say "hi"',
    "back\\",
    "a,b",
)
_PUNCTUATION = (
    "!",
    "!!",
    "!!!!",
    "?",
    "??",
    "?!",
    "?!?",
    ".",
    "...",
    ",",
    ";",
    "-",
    "'",
    '"',
    ")",
)
_SPACES = (" ",) * 12 + (
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\r",
    "\u00a0",
    "\u2003",
    "\x0b",
    "\x85",
)
_SPECIAL_TEXTS = (
    None,
    None,
    "",
    " ",
    "\u00a0",
    "N/A",
    "None",
    "none",
    "nan",
    "good",
    "good",
    "good",
    "Good",
    "#1",
)
_BANK_NAMES = (
    *(bank for _, bank, _ in APPS[:4]),
    "Alpha Bank",
    "Alpha Bank ",
    "alpha bank",
    " ",
    "NA",
    None,
)
_RATINGS = (1, 1, 2, 3, 4, 5, 5, 5, 0, -1, 6, None)
_DATES = (
    "2025-01-31",
    "2025-2-1",
    "2025-02-28",
    "2024-12-09",
    "2025-04-01",
    "2025-07-01",
    "2025-8-15",
    "2024-02-29",
    "2025-02-29",
    "0000-01-01",
    "2025-13-01",
    "2025-003-01",
    "2025-01-01\n",
    "17/03/2025",
    "",
    None,
)
_LABELS = (
    "positive",
    "positive",
    "negative",
    "negative",
    "neutral",
    "Positive",
    "p" * 51,
    "😀" * 50,
    None,
)
_THEME_NAMES = (
    "General",
    "General",
    "UI and Design",
    "Customer Support",
    "Feature Requests",
    "t" * 101,
    None,
)
_SOURCES = ("Google Play",) * 8 + ("s" * 100, "s" * 101, "", None)
_SCORES = (0.05, -0.05, 0.0499, 0.07, -0.29, 0.0, -0.0, 1.0, -1.0, math.nan, None)
_MALFORMED_PAYLOADS = (
    "",
    " ",
    "null",
    "5",
    '"text"',
    "{",
    "{}",
    "[]",
    '[{"record_id": "r"}]',
    "not json",
    "{'record_id': 'r'}",
    '{"record_id": "r"} x',
    '{"record_id": "r"}{"record_id": "s"}',
    '{"record_id": "r"}, {"record_id": "s"}',
    '{"record_id": "r"}]',
    '{"record_id": null}',
    '{"RECORD_ID": "r"}',
    '{"error": "cut',
    '{"error": null}',
    '{"reply": {"error": "nested"}, "record_id": "r"}',
    ' {"record_id": 7, "content": 8} ',
)


class _RowGenerator(random.Random):
    """Random row generator. Low-cardinality keys and timestamps make duplicates and ties common."""

    def text(self) -> str | None:
        if self.random() < 0.25:
            return self.choice(_SPECIAL_TEXTS)
        count = 700 if self.random() < 0.01 else self.randint(1, 12)
        return "".join(self._piece() + self.choice(_SPACES) for _ in range(count))[
            : self.choice((-1, None))
        ]

    def _piece(self) -> str:
        phrase = self.choice((str, str, str, str, str.upper, str.capitalize))(
            self.choice(_PHRASES)
        )
        prefix, suffix = (
            self.choice(_PUNCTUATION) if self.random() < prob else ""
            for prob in (0.05, 0.2)
        )
        return prefix + phrase + suffix

    def ids(self, count: int) -> list[int]:
        """Return unique ids in random order, with extreme outliers that skew the id range."""
        return self.sample([*range(-5, count - 8), 2**40, 2**62, -(2**62)], count)

    def analysis(self) -> tuple:
        score = (
            self.choice(_SCORES)
            if self.random() < 0.4
            else round(self.uniform(-1, 1), 4)
        )
        return self.choice(_LABELS), score, self.choice(_THEME_NAMES)

    def request(self) -> tuple:
        app_id = self.choice(
            ("app.a", "app.a", "app.a2", "app.b", "app.g", "app.unknown")
        )
        return (
            app_id,
            self.choice(("en", "en", "en", "EN", "am")),
            self.choice(("et", "et", "us", "ET")),
        )

    def fetch(self, ingest_seq: int) -> tuple:
        posted_at = datetime(2025, 6, 10) + timedelta(
            days=self.choice((0, 1, 2, 28, 29, 30, 31))
        )
        posted_at += timedelta(
            minutes=30 * self.randrange(48), microseconds=self.choice((0, 0, 1))
        )
        fetched_at = self.choice(
            (
                posted_at + timedelta(hours=168),
                datetime(2025, 6, 20),
                datetime(2025, 7, 9),
            )
        )
        return (
            ingest_seq,
            "hot" if self.random() < 0.2 else f"r{self.randrange(500)}",
            *self.request(),
            self.text(),
            self.choice(_RATINGS),
            self.choice((*[posted_at] * 12, None, datetime(1970, 1, 1))),
            fetched_at,
            self.choice((None, self.randrange(40), self.randrange(40))),
            self.choice(
                (
                    "3.9.0",
                    "3.10.0",
                    "03.9.0",
                    "10.0.1",
                    "3.9",
                    "3.9.0\n",
                    "v1.0.0",
                    None,
                )
            ),
        )

    def labelled(self, review_id: int) -> tuple:
        metadata = (
            self.choice(values) for values in (_RATINGS, _DATES, _BANK_NAMES, _SOURCES)
        )
        return review_id, self.text(), *metadata, *self.analysis()

    def stored(self, text: str | None) -> tuple:
        return (
            self.randrange(2000),
            self.choice((4, 4, 4, 5, 9, 12, 77, None)),
            text and text[:2000],
            self.choice(_RATINGS),
            self.choice((date(2025, 1, 31), date(2025, 2, 1), date(1970, 1, 1), None)),
            *self.analysis(),
            self.choice(_SOURCES),
        )

    def payload(self) -> str:
        if self.random() < 0.3:
            return self.choice(_MALFORMED_PAYLOADS)
        timestamps = (
            "2025-02-30 10:00:00",
            "2025-1-1 10:00:00",
            "2025-01-01T10:00:00",
            "2025-01-01 24:00:00",
            "",
            5,
        )
        fields = {
            "record_id": self.choice(("r1", " r2 ", "")),
            "content": self.text(),
            "score": self.choice(
                (*_RATINGS, *_RATINGS, 2**31 - 1, 2**31, 4.5, 5.0, "5", True, [5], {})
            ),
            "at": self.choice((*["2025-03-30 02:30:00"] * 12, None, *timestamps)),
            "reply": {"content": "thanks", "score": "high"},
        }
        selected_keys = [
            name
            for name in self.sample(list(fields), len(fields))
            if self.random() < 0.9
        ]
        return json.dumps(
            {name: fields[name] for name in selected_keys},
            ensure_ascii=self.random() < 0.5,
        )

    def record(self) -> str:
        header = ",".join(schemas.CLEAN_COLUMNS)
        if self.random() < 0.06:
            return self.choice(
                (header, "\ufeff" + header, header.upper(), "", ",,,,", ",,,,,", "a,b")
            )
        ratings = (
            *_RATINGS,
            "4.0",
            "4.9",
            "-0.5",
            "5.",
            "+5",
            " 5",
            "1e1",
            "five",
            "1234567890",
            "NaN",
        )
        fields = [
            self.text(),
            *(
                self.choice(values)
                for values in (ratings, _DATES, _BANK_NAMES, _SOURCES)
            ),
            "",
        ]
        buffer = io.StringIO()
        quoting = self.choice((csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        csv.writer(buffer, quoting=quoting).writerow(
            fields[: self.choice((*[5] * 20, 3, 6))]
        )
        return buffer.getvalue().removesuffix("\r\n")


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    gen = _RowGenerator(seed)
    labelled_rows = [gen.labelled(review_id) for review_id in gen.ids(900)]
    stored_rows = [gen.stored(gen.choice(labelled_rows)[1]) for _ in range(500)]
    dump_lines = [
        (line_id, f"dump{line_id % 20}", *gen.request(), gen.payload())
        for line_id in gen.ids(600)
    ]
    errors = (
        '{"error": "timeout"}',
        '{"error": {"code": 5}, "record_id": "r"}',
        '{"error": false, "score": "x"}',
    )
    dump_lines += [
        (1000 + n, f"dump{n}", *gen.request(), error) for n, error in enumerate(errors)
    ]
    return {
        "landed_reviews": [gen.fetch(ingest_seq) for ingest_seq in gen.ids(1500)],
        "dump_lines": dump_lines,
        "csv_records": [
            (record_seq, f"{record_seq % 40}.csv", gen.record())
            for record_seq in gen.ids(700)
        ],
        "labelled_reviews": labelled_rows,
        "stored_reviews": stored_rows + stored_rows[:40],
        "apps": APPS,
        "banks": BANKS,
        "themes": THEMES,
        "lexicon": list(LEXICON.items()),
        "modifiers": MODIFIERS,
        "stopwords": STOPWORDS,
        "nouns": NOUNS,
    }


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    columns = dict(column.split() for column in schemas.TABLES[table].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items())
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema), path
    )


def write_data_folder(
    data_dir: Path, tables: dict[str, list[tuple]], files: int = 3
) -> str:
    """Write each declared table as ``files`` Parquet part files. Tables missing from ``tables`` are written empty."""
    for name in schemas.TABLES:
        for part in range(files):
            rows = tables.get(name, [])[part::files]
            write_rows(
                Path(table_path(str(data_dir), name)) / f"part-{part}.parquet",
                name,
                rows,
            )
    return str(data_dir)
