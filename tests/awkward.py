"""A small edge-case snapshot with nulls, ties, duplicates, malformed values and skew (a third of rows in one channel).

All data, including the deliberately corrupted text, is synthetic.
"""

from __future__ import annotations

import unicodedata
from datetime import datetime, timedelta
from random import Random

from tests.rows import NOW, make_airing_row, at, make_feed_row

EDGE_CASE_TEXTS = [
    "",
    " \t\r\n",
    "  Evening  News ",
    "Evening News",
    "evening newz",
    "Evening Nws  ",
    "Đời sống Việt",
    unicodedata.normalize("NFD", "ĐỜI SỐNG VIỆT"),
    "Mañana mañana",
    'Tom, "Jerry" & <Co> ]]> \\ \\N',
    "two\nlines\r\nand\rmore\N{LINE SEPARATOR}",
    "\x0b\x1a",
    "nul\x00 bell \x07 \U0001f3ac\U0001f3ac " + chr(0xFFFF),
    "null",
    "${env:HOME} 100% 'quoted'",
]
_CHANNEL_NAMES = [
    "VTV1",
    "vtv9 ",
    "VTV10",
    "Phim Việt",
    "PHIM VIET  ",
    "Suspense",
    "Kids",
    ' a<"&>\n\x1a',
    "Arena",
    "",
    None,
]
_MISSPELT_CHANNEL_NAMES = ["Phin Viet", "Kid", "Arenas 2", "VTV", " ", "Somewhere Else"]
_GENRES = ["0x0_0x0_0", "0x1_0x0_0", "0x2_0x0_0", "0x3_0x0_0"]
_PROGRAM_CODES = [
    "P1",
    "p1 ",
    "P2",
    "Phở",
    "PHO",
    "NEW",
    "new",
    "",
    "0",
    "Evening News_0x1_0x0_0",
]
_IMAGES = [
    None,
    "",
    "/",
    "//a/b.jpg",
    "a.jpg",
    "HTTP://x/y",
    "https://x/y",
    " https://x",
    "\n",
    "ftp://x",
]
_PEOPLE = [None, "", " , ", "Lê  Văn, le van ,Ann", "ANN", "Bob,\tCat\n"]
_BAD_DATES = [
    "",
    "31/02/2024",
    "2024-01-29",
    "28/01/24",
    " 28/1/2024",
    "28/1/2024\n",
    "00/00/0000",
    "２/2/2024",
]
_BAD_TIMES = [
    "",
    "24:00:00",
    "10:60:00",
    "10:00:60",
    "10:00",
    "7h30",
    "1:2:3 ",
    "1:00:00Z",
]
_FLAGS = ["Y", "Y", "Y", "Y", "Y", "N", "", None]


class _RandomDataGenerator(Random):
    def pick(self, *choices):
        return self.choice(choices)

    def mostly(self, default, *rare_values, odds: float = 0.08):
        return self.choice(rare_values) if self.random() < odds else default

    def instant(self, days_back: int) -> datetime:
        """Return a timestamp on a coarse grid, so ties and boundary values are common, with occasional jitter."""
        half_hours = self.pick(
            self.randrange(-2, 12), self.randrange(days_back * 2) * 24
        )
        return NOW - timedelta(
            minutes=30 * half_hours,
            microseconds=self.mostly(0, 1, -1, 500_000, odds=0.2),
        )

    def channel(self) -> int | None:
        return self.mostly(
            self.pick(1, self.randint(2, 12), self.randint(2, 6)),
            None,
            0,
            99,
            odds=0.12,
        )

    def slot(self) -> tuple[datetime, int | None]:
        day_offset = self.pick(
            -31, -30, -4, -3, -2, -1, -1, 0, 0, 0, 0, 1, 1, 6, 7, 8, 9, 10, 11
        )
        start = at(
            self.pick("00:00", "10:00", "10:30", "11:30", "12:00", "12:00:45", "23:30"),
            day_offset,
        )
        daylight_saving_gap = datetime(2024, 3, 10, 2, 30)
        duration_seconds = self.pick(
            None, -60, 0, 60, 61, 179, 180, 1800, 1800, 1800, 3600, 5400, 200_000
        )
        return self.mostly(start, daylight_saving_gap, odds=0.02), duration_seconds

    def content(self) -> dict:
        optional = ("subtitle", "short_summary", "summary")
        texts = {
            f"{field}_{lang}": self.pick(None, *EDGE_CASE_TEXTS)
            for field in optional
            for lang in ("en", "vi")
        }
        return texts | {
            "title_en": self.choice(EDGE_CASE_TEXTS),
            "title_vi": self.mostly(self.choice(EDGE_CASE_TEXTS[2:]), "", " "),
            "director": self.choice(_PEOPLE),
            "cast_list": self.choice(_PEOPLE),
            "genre_id": self.pick(*_GENRES, "0x9_0x9_9"),
            "ott_enabled": self.choice(_FLAGS),
            "is_rebroadcast": self.pick("Y", "N", None),
            "parental_rating": self.pick("P", "T13", None),
            "image_url": self.choice(_IMAGES),
            "from_source": self.pick("HDVN", "3RD", "hdvn"),
            "user_created": self.pick("HDVN", "AGENCY"),
            "change_type": self.mostly("C", "D", None, "X", odds=0.25),
            "date_created": self.mostly(self.instant(20), None),
            "date_updated": self.pick(None, self.instant(5)),
        }

    def misprinted(self, row: dict) -> dict:
        for column in (
            "broadcast_date",
            "start_date",
            "end_date",
            "start_time",
            "end_time",
        ):
            unpadded = row[column] and row[column].replace("/0", "/").replace(
                ":00", ":0"
            )
            invalid_values = _BAD_DATES if column.endswith("date") else _BAD_TIMES
            row[column] = self.mostly(
                self.mostly(row[column], unpadded), *invalid_values, odds=0.02
            )
        return row


def _generate_feed_rows(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for i in range(250):
        for file_id in rng.sample(
            ["f1", "f2", "F3", "", "é", None], rng.pick(1, 1, 1, 2, 3, 6)
        ):
            row = rng.misprinted(
                make_feed_row(f"B{i}", *rng.slot(), **rng.content(), file_id=file_id)
            )
            row["channel_id"] = rng.pick(None, 0, rng.channel(), rng.channel())
            row["channel_name"] = rng.choice(_CHANNEL_NAMES + _MISSPELT_CHANNEL_NAMES)
            row["program_id"] = rng.pick(None, *_PROGRAM_CODES)
            row["status"] = rng.mostly("0", "1", "1", None, odds=0.25)
            corrupt_col = rng.pick(
                "title_en",
                "summary_vi",
                "genre_id",
                "from_source",
                "start_time",
                "change_type",
            )
            row[corrupt_col] = rng.mostly(
                row[corrupt_col], None, "ệ" * 124, "ệ" * 125, "x " * 6000
            )
            rows += [row] * rng.mostly(1, 2, 9)
    rng.shuffle(rows)
    return rows


def _generate_airing_rows(rng: _RandomDataGenerator) -> tuple[list[dict], list[dict]]:
    def make_stored_row(index: int) -> dict:
        row = rng.misprinted(
            make_airing_row(
                f"B{index}", *rng.slot(), **rng.content(), channel_id=rng.channel()
            )
        )
        return row | {
            "program_id": rng.mostly(
                rng.pick(1, rng.randint(2, 12), rng.randint(2, 60)), None, 0, 777
            ),
            "change_type_ex": rng.mostly("C", "D", "D", None, "X", odds=0.2),
            "unix_start_time": rng.mostly(row["unix_start_time"], None, odds=0.03),
            "date_inserted": rng.instant(4),
        }

    export = [make_stored_row(i) for i in range(150, 600)]
    simulcast = [row for row in export if row["channel_id"] == 1]
    for channel_id in (13, 14, 15):
        for row in rng.sample(simulcast, len(simulcast) * 3 // 4):
            export.append(
                row
                | {
                    "broadcast_id": f"{row['broadcast_id']}\x1a{channel_id}",
                    "channel_id": channel_id,
                }
            )
    broadcasts = [
        rng.mostly(row, make_stored_row(150 + i)) for i, row in enumerate(export[:400])
    ]
    return broadcasts + [make_stored_row(i) for i in range(100, 130)], export


def _generate_lineup_rows(rng: _RandomDataGenerator) -> tuple[list[dict], list[dict]]:
    def make_nullable_list(factory, max_size: int) -> list | None:
        return rng.mostly(
            [rng.mostly(factory(), None) for _ in range(rng.randint(0, max_size))], None
        )

    def make_text() -> dict:
        return {
            "lang": rng.pick("vi", "en", None),
            "title": rng.pick(None, *EDGE_CASE_TEXTS[:5]),
        }

    def make_zap() -> dict:
        return {
            "stb_type": rng.pick("SD", "HD", "hd", None),
            "zap_number": rng.mostly(rng.randint(1, 9), None),
        }

    channels = [
        {
            "channel_id": channel_id,
            "home_made": "Y" if channel_id in (1, 3) else rng.pick("Y", "N", "N", None),
            "texts": make_nullable_list(make_text, 4),
            "ott_denied_genres": make_nullable_list(lambda: rng.choice(_GENRES), 4),
        }
        for channel_id in (*range(1, 12), 17)
    ]
    services = [
        {
            "service_id": 100 - i,
            "channel_id": i % 16 + 1,
            "service_name": rng.choice(_CHANNEL_NAMES),
            "service_type": rng.mostly(rng.pick("SD", "SD", "HD"), None),
            "feed_source": rng.mostly("3RD", None),
            "ott_group": rng.mostly(rng.pick("G1", "G1", ""), None),
            "zaps": make_nullable_list(make_zap, 4),
            **{
                flag_col: rng.choice(_FLAGS)
                for flag_col in ("ott_enabled", "sat_enabled", "web_enabled")
            },
        }
        for i in range(50)
    ]
    return channels, services


def _generate_trace_rows(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "trace_id": trace_id,
            "channel_name": rng.pick(
                "Phim Việt", "phim viet", "VTV1", "kids ", "Arena", "Gone"
            ),
            "partner": rng.pick("partner_a", "partner_a", "partner_b", "Partner_A"),
            "from_date": rng.pick(
                "27/01/2024", "24/1/2024", "28/01/2024", "soon", None
            ),
            "day_count": rng.pick(0, 1, 7, 7, -1, 2**31 - 1, None),
            "event_count": rng.pick(0, 50, 300, None),
            "created": rng.instant(10),
            "ack": rng.pick("P", "P", "P", "I", "I", "F", None),
            "ack_time": rng.mostly(rng.instant(3), None),
        }
        for trace_id in range(1, 200)
    ]


def _generate_log_rows(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "log_id": log_id,
            "run_id": rng.mostly(rng.randint(1, 25), None),
            "job": rng.pick("import_inhouse", "retention", "publish_web"),
            "kind": rng.pick(
                "start", "start", "finish", "error", "skipped", "note", None
            ),
            "row_count": rng.pick(-1, 0, 5, 200, None),
            "log_code": rng.pick("22001", "HY000", None),
            "message": rng.pick(
                "merge: key: twice", ": odd", "lost", "a:b", "fill holes: \n", None
            ),
            "created": rng.mostly(rng.instant(33), None, at("00:00", -30)),
        }
        for log_id in range(200)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every base table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    broadcasts, export = _generate_airing_rows(rng)
    channels, services = _generate_lineup_rows(rng)
    page_codes = ["W1", "w1", "W2", "W3", "", None]
    tables = {
        "epg_record": _generate_feed_rows(rng),
        "broadcasts": broadcasts,
        "epg_export": export,
        "programs": [
            {
                "program_id": i,
                "program_code": rng.mostly(f"C{i}", *_PROGRAM_CODES[:5], "", odds=0.3),
            }
            | rng.content()
            | {"duration": rng.slot()[1]}
            for i in range(1, 55)
        ],
        "channels": channels,
        "channel_service": services,
        "genres": [
            {
                "genre_id": genre,
                "label_en": rng.pick(None, "Film"),
                "label_vi": rng.choice(EDGE_CASE_TEXTS),
            }
            for genre in _GENRES
        ],
        "web_channel_mapping": [
            {
                "site_id": rng.pick(1, 1, 2, 3, None),
                "channel_id": rng.channel(),
                "channel_code": rng.choice(page_codes),
                "service_type": rng.pick("SD", "HD", "", None),
                "web_enabled": rng.pick("Y", "N", None),
            }
            for _ in range(60)
        ],
        "web_document": [
            {
                "page_id": page_id,
                "site_id": rng.pick(1, 2, 3, None),
                "epg_id": rng.choice(page_codes),
            }
            for page_id in range(25)
        ],
        "ott_trace": _generate_trace_rows(rng),
        "job_log": _generate_log_rows(rng),
        "channel_requests": [
            {
                "request_id": 40 - i,
                "channel_name": rng.choice(_CHANNEL_NAMES + EDGE_CASE_TEXTS),
                "short_summary_en": rng.pick(None, "All day"),
                "short_summary_vi": rng.pick(None, "Cả ngày"),
                "service_type": rng.pick("SD", None),
                "ott_enabled": rng.choice(_FLAGS),
                "web_enabled": rng.choice(_FLAGS),
            }
            for i in range(40)
        ],
    }
    return tables | _generate_delivery_tables(rng, tables["ott_trace"], export)


def _generate_delivery_tables(
    rng: _RandomDataGenerator, traces: list[dict], export: list[dict]
) -> dict[str, list[dict]]:
    """Generate the traced files' sent events (mostly past, some since modified) and the partner acknowledgments."""
    trace_ids = [trace["trace_id"] for trace in traces] + [-1]
    overrides = [
        {},
        {},
        {"broadcast_id": None},
        {"unix_end_time": None},
        {"title_en": " x "},
        {"change_type_ex": "D"},
    ]
    events = [
        rng.choice(export)
        | rng.choice(overrides)
        | {"detail_id": i, "trace_id": rng.choice(trace_ids)}
        for i in range(1500)
    ]
    past_date = {"broadcast_date": "26/1/2024"}
    acks = [
        {
            "trace_id": rng.choice(trace_ids),
            "ack": rng.pick("P", "P", "F", "I", "p", "", None),
            "ack_time": rng.pick(
                None,
                at("10:00", -40),
                at("10:00", -1),
                rng.choice(traces).get("ack_time"),
            ),
        }
        for _ in range(400)
    ]
    return {
        "ott_sent_events": [
            event | (past_date if event["trace_id"] % 5 else {}) for event in events
        ],
        "partner_answers": acks + acks[:40],
    }
