"""Generators for small input tables of edge-case rows. All content is synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hustings.sources.tables import SCHEMAS

WORDS = (
    "Orvel Gask|Orvel Gask|Orvel Gask's|GASK (orvel)|gask|gasket|"
    "J.R. Osztévane|JxRx Osztévane|Cher|"
    "good|GOOD|great|bad|awful|not|never|isn't|DON'T|don’t|it's's|hardly|the|The|being|Being|plan|"
    "Plan|winning|linux|Linux|well-known|u.s.a.|and/or|x_y|3.14|1,000|café|投票|🙂|\uffee|.|!|?!|,|"
    '"|\'|\\|\\"|:|#Vote|#vote|#vote,|#|#a\tb|#a\nb|x#y|@desk|a@b|http://t.example/ab|&gt;|null'
).split("|")
SEPARATORS = (" ",) * 14 + (
    "",
    "  ",
    ". ",
    ". ",
    "\t",
    "\n",
    "\r\n",
    "\r",
    "\n \n",
    "\u00a0",
    "\x0b",
)
COMMUNITIES = ("politics",) * 8 + (
    "Politics",
    "politics ",
    "ukpolitics",
    "GasketRepair",
    "",
    None,
)
AUTHORS = ("ann", "Ann", "bo", "cy", "", "[deleted]", None)
TIMES = (
    *"1325376000 1325375999 1325376001 1356998400 1333238400 1336000000 1167609600 0".split(),
    *"1191196800 1300000000 1400000000 1441065599 1441065600 1451606400 9999999999".split(),
    *("0000000012", "-1", "", "soon", " 1336000000", "1336000000\n", "1336000000.0"),
    *("1336000000000", "١٢٣", None),
)
LOOKUPS = {
    "candidates": [
        ("Orvel Gask",),
        ("J.R. Osztévane",),
        ("Cher",),
        ("Gask",),
        ("Never Named",),
    ],
    "stopwords": [("the",), ("being",), ("it",), ("not",), ("like",)],
    "stopword_lines": [
        (1, "RT  The\tit"),
        (3, ""),
        (4, " don't "),
        (9, "the"),
        (10, "#vote"),
    ],
    "sentiment_lexicon": [
        *[(word, 0, True) for word in ("not", "n't", "never")],
        *[
            ("good", 2, False),
            ("great", 3, False),
            ("bad", -2, False),
            ("awful", -3, False),
        ],
        *[
            ("hardly", -1, True),
            ("café", 1, False),
            ("🙂", 1, False),
            ("well-known", 1, False),
        ],
    ],
    "tag_lexicon": [
        *[("plan", "NN"), ("café", "NN"), ("being", "VBG"), ("winning", "VBG")],
        *[("good", "JJ"), ("bad", "JJ"), ("the", "DT"), ("n't", "RB"), (".", ".")],
    ],
}
TAGGED_SENTENCES = (
    None,
    [],
    [("The", "DT"), ("plan", "NN"), ("is", None), ("winning", "VBG"), (".", ".")],
    [("GASK", "NNP"), None, (None, "NN"), ("", "SYM"), ("a b", "NN"), ("plan", "VB")]
    * 500,
)


def generate_edge_case_text(rng: Random, max_words: int = 14) -> str:
    """Generate random text from edge-case words and separators."""
    words = rng.choices(WORDS, k=rng.randint(0, max_words))
    return "".join(rng.choice(SEPARATORS) + word for word in words)[rng.randint(0, 1) :]


def _generate_nullable_text(rng: Random) -> str | None:
    return None if rng.random() < 0.04 else generate_edge_case_text(rng)


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _generate_comment(rng: Random) -> tuple:
    return (
        rng.randint(1, 300),
        rng.choice([None, rng.randint(1, 320), rng.randint(1, 320)]),
        rng.choice(AUTHORS),
        rng.choice((*COMMUNITIES, "datascience", "datascience")),
        rng.choice(TIMES),
        rng.choice([None, 1, 2]),
        _generate_nullable_text(rng),
    )


def _generate_archive_line(rng: Random) -> str:
    column_names = StructType.fromDDL(SCHEMAS["forum_comments"]).names
    record = dict(zip(column_names, _generate_comment(rng), strict=True))
    record |= rng.choice(
        [
            {"edited": False, "extra": {"body": "nested", "created_utc": 1.5}},
            {"created_utc": rng.choice([1336000000, 1336000000.0, 1325376000, -1])},
            {"id": rng.choice(["7", 7.0, 2**63, None, [7]]), "retrieved_on": "3"},
            {"retrieved_on": rng.choice([2.5, "9", 3])},
        ]
    )
    fields = rng.sample(sorted(record), len(record) - rng.randint(0, 1))
    line = json.dumps(
        {name: record[name] for name in fields}, ensure_ascii=rng.random() < 0.5
    )
    malformed_lines = [
        "",
        " \t",
        "null",
        "7",
        "{}",
        f"[{line}]",
        line[:-9],
        line + line,
        f"{line} x",
    ]
    return rng.choice([*malformed_lines, f" {line}\r"]) if rng.random() < 0.25 else line


def _generate_tweet(rng: Random) -> tuple:
    posted_at = datetime(2016, 4, 15, tzinfo=UTC) + timedelta(
        hours=rng.choice([11, 12, 13, 23, 24, 50]),
        microseconds=rng.choice([0, -1, 10**9]),
    )
    delay = timedelta(seconds=rng.choice([0, 0, 0, -2, 600, 600.000001, 40 * 3600]))
    retweet_prefix = rng.choice(
        ["", "", "RT @Ann: ", "RT @bo: ", "RT @di: ", "RT @cy "]
    )
    text = _generate_nullable_text(rng)
    place = rng.choice(
        [(None, None), ("Bay, DR", "XA"), ("Bay, DR", None), ("Bay\tDR", "")]
    )
    author = rng.choice(AUTHORS)
    return (
        rng.randint(1, 99),
        posted_at,
        posted_at + delay,
        author,
        text and retweet_prefix + text,
        *place,
    )


def _generate_snapshot_path(rng: Random) -> str:
    kind = rng.choice(["keywords", "keywords", "hashtags", "tweets", "tweets"])
    timestamp_ms = 1459983600000 + rng.choice(
        [0, 1, 3599999, 3600000, 4 * 3600000, 9 * 3600000]
    )
    filename = rng.choice(
        ["part-00000"] * 4 + ["part-7", "part-00000._COPYING_", "preview-0"]
    )
    return f"{rng.choice(['a/', 'a/', 'b/', ''])}{kind}/{kind[0]}-{timestamp_ms}/{filename}"


def _generate_snapshot_line(rng: Random) -> str:
    counts = ["1", "2", "2 ", "0", "007", "999999999", "1000000000", "-1", ""]
    suffixes = [*[f"\t{count}" for count in counts], ""]
    return (
        generate_edge_case_text(rng, 3) + rng.choice([*suffixes, "\t3\r", "\t 3"])
    ).replace("\n", "")


def _generate_log_line(rng: Random) -> str:
    time_of_day = rng.choice(
        ["17:59:59", "18:00:00", "19:30:00", "22:00:00", "24:00:00", "09:61:00"]
    )
    day = rng.choice(
        ["Wed Apr 06", "Wed Apr 06", "Mon Apr 07", "Thu Apr 31", "Wed Apr 6"]
    )
    timestamp = f"{day} {time_of_day} {rng.choice(['CDT'] * 5 + ['EST'])} 2016"
    score = rng.choice(["0.5", "-0.25", "0.0", "1", ".5", "0.125e3", "0.75\t4\t-1.0"])
    entry = f"{generate_edge_case_text(rng, 2)}\t{rng.choice([0, 1, 7, 12345678901])}\t{score}"
    lines = [
        timestamp,
        f" {timestamp} ",
        timestamp[:-3],
        "",
        "tweets\t3",
        *[entry.replace("\n", "")] * 5,
    ]
    return rng.choice(lines)


def _add_line_numbers(rng: Random, lines: list[tuple[str, str]]) -> list[tuple]:
    """Assign ascending line numbers with random gaps of varying size."""
    line_numbers = sorted(rng.sample(range(3_000_000), len(lines)))
    return [
        (path, line_no, line)
        for line_no, (path, line) in zip(line_numbers, lines, strict=True)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name. Row order is arbitrary."""
    rng = Random(seed)
    archive_paths = [
        "2011/RC_2011-12.json",
        "2012/RC_2012-01.json",
        "2012/RC_2012-05.json",
        "notes.txt",
    ]
    archive_lines = [
        (rng.choice(archive_paths), _generate_archive_line(rng)) for _ in range(400)
    ]
    snapshot_lines = [
        (_generate_snapshot_path(rng), _generate_snapshot_line(rng)) for _ in range(900)
    ]
    log_lines = [
        (rng.choice(["a.log", "b.log"]), _generate_log_line(rng)) for _ in range(500)
    ]
    classes = ["pos", "pos", "pos", "neg", "neg", "POS", None]
    labels = [
        1.0,
        1.0,
        0.0,
        0.0,
        -0.0,
        2.0,
        float("nan"),
        float("inf"),
        float("-inf"),
        None,
    ]
    codes = [0, 2, 4, 0, 2, 4, 1, -4, None]
    tables = {
        "forum_comments": _add_duplicates(
            rng, [_generate_comment(rng) for _ in range(600)]
        ),
        "tweets": _add_duplicates(rng, [_generate_tweet(rng) for _ in range(300)]),
        "archive_lines": _add_line_numbers(rng, _add_duplicates(rng, archive_lines)),
        "snapshot_lines": _add_line_numbers(rng, _add_duplicates(rng, snapshot_lines)),
        "log_lines": _add_line_numbers(rng, log_lines),
        "corpus_files": [
            (
                f"{rng.choice('abcÉ')}/{file_id}.txt",
                generate_edge_case_text(rng, 25),
                rng.choice(classes),
            )
            for file_id in range(70)
        ],
        "labeled_texts": [
            (
                text_id,
                rng.choice(labels),
                rng.choice(codes),
                _generate_nullable_text(rng),
            )
            for text_id in range(150)
        ],
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    return LOOKUPS | shuffled | {"tagged_sentences": list(enumerate(TAGGED_SENTENCES))}


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table as two Parquet files under `folder`. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in (0, 1):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], schema),
                table_dir / f"{part}.parquet",
            )
    return str(folder)
