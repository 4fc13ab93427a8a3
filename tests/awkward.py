"""Generate a small edge-case dataset. All of it, including the malformed records, is synthetic.

Keys are skewed: a third of the rows share one source, one URL or one headline. Timestamps fall on
a coarse grid, so that ties and exact boundary values are common.
"""

import json
import math
import random
from datetime import datetime, timedelta

from newslens.schemas import FEED_ITEM_KEYS
from tests.support import at

LEXICON = [
    ("good", "valence", 2.0),
    ("great", "valence", 3.0),
    ("success", "valence", 2.5),
    ("bad", "valence", -2.5),
    ("terrible", "valence", -3.0),
    ("threat", "valence", -2.0),
    ("mixed", "valence", 0.0),
    ("very", "booster", 0.293),
    ("slightly", "booster", -0.293),
    ("not", "negator", -0.74),
    ("isn't", "negator", -0.74),
]
WATCH_TERMS = [
    ("power", "wind"),
    ("power", "Solar Farm"),
    ("power", "solar-farm"),
    ("power", "renewable energy"),
    ("policy", "renewable energy"),
    ("policy", " carbon tax "),
    ("policy", "CO2"),
    ("Policy", "carbon"),
    ("nothing", "--"),
    ("nothing", ""),
]
_PHRASES = [token for token, _, _ in LEXICON] + [
    *"wind|solar farm|carbon tax|Carbon-Emissions|carbon emission|renewable  energy".split(
        "|"
    ),
    *"sustainability|unsustainability|co2|but|BUT|GOOD|Bad!|!!!!!|isn’t|42|٤٢".split(
        "|"
    ),
    *'Énergie|ветер|風力|𠀀𠀁|ｆｕｌｌ|🙂|a"b|back\\slash|line\nbreak|the|in|city|plan'.split(
        "|"
    ),
]
_EDGE_CASE_TEXTS = [None, "", " ", "Untitled", "2026 / 42"]
_SOURCES = [
    None,
    "",
    " ",
    "unknown",
    "Wire",
    "wire ",
    "Ünï",
    "𠀀",
    "ｗ",
    *"abcdefghijklmnopqrst",
]
_COUNTRIES = [None, "", "unknown", "FR", "fr", "DE", "US", "JP"]
_SCORES = [
    None,
    math.nan,
    1.5,
    -1.0,
    1.0,
    0.05,
    -0.05,
    0.0499,
    0.0,
    0.25,
    -0.5,
    0.7,
    -0.8,
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "ping",
    "17",
    "null",
    "[]",
    '[{"title":"a"}]',
    '{"title":"a"} x',
    '{"url":"cut',
]


class _TestDataGenerator(random.Random):
    def time(self, days: int) -> datetime:
        jitter_us = self.choice([0, 0, 0, 0, 1, 250_000])
        day = self.choice([day for day in range(days) if day != 3])
        return at(days=day, minutes=15 * self.randrange(96), microseconds=jitter_us)

    def mostly(self, default: object, *alternatives: object) -> object:
        return default if self.random() < 0.8 else self.choice(alternatives)

    def hot(self, hot_value: object, other_value: object) -> object:
        return hot_value if self.random() < 1 / 3 else other_value

    def text(self) -> str | None:
        length = self.choice([1, 3, 4, 5, 6, 9, 14]) if self.random() < 0.99 else 600
        return self.mostly(
            " ".join(self.choices(_PHRASES, k=length)), *_EDGE_CASE_TEXTS
        )

    def url(self) -> str | None:
        valid_url = self.hot(
            "https://live.example", f"https://news.example/{self.randrange(90)}"
        )
        return self.mostly(
            valid_url, None, "", " ", "HTTPS://news.example/1", valid_url
        )

    def date(self, timestamp: datetime) -> str | None:
        seen_at = timestamp - timedelta(minutes=self.choice([-30, 0, 5, 90, 24 * 60]))
        date_strings = [
            f"{seen_at:%Y%m%dT%H%M%S}Z",
            f"{seen_at:%Y-%m-%dT%H:%M:%S}Z",
            f"{seen_at:%Y-%m-%dT%H:%M:%S.%f}+02:00",
        ]
        return self.mostly(
            self.choice(date_strings), None, "", "yesterday", "20260230T250000Z"
        )

    def item(self, timestamp: datetime) -> dict:
        return {
            "url": self.url(),
            "title": self.text(),
            "description": self.text(),
            "source_common_name": self.choice(_SOURCES),
            "domain": self.hot(
                "wire.example", self.choice([None, "", " ", "a.example"])
            ),
            "source_country": self.choice(_COUNTRIES),
            "seendate": self.date(timestamp),
        }

    def articles(self) -> list[dict]:
        titles = [self.text() for _ in range(250)]
        titles += [f"{title} {self.choice(_PHRASES)}" for title in titles if title]
        records = [
            {
                "title": self.hot("Wind plan is very good", self.choice(titles)),
                "source": self.hot("wire", self.choice(_SOURCES)),
                "source_country": self.choice(_COUNTRIES),
                "detected_lang": self.mostly("en", "EN", "fr", "unknown", ""),
                "sentiment": self.mostly(
                    self.choice(["positive", "negative"]), "neutral", "Negative"
                ),
                "sentiment_score": self.choice(_SCORES),
                "event_time": self.time(days=10),
            }
            for _ in range(1_500)
        ]
        inactive_source_records = [
            {**row, "source": "gone", "event_time": at(minutes=n)}
            for n, row in enumerate(records[:25])
        ]
        return records + records[:40] + records[:1] * 30 + inactive_source_records

    def body(self, timestamp: datetime) -> str | None:
        def generate_element() -> object:
            item = {
                FEED_ITEM_KEYS[key]: value
                for key, value in self.item(timestamp).items()
            }
            off_schema_item = {
                **item,
                "title": 12,
                "sourcecountry": "XX",
                "image": {"sizes": [1]},
            }
            return self.mostly(
                item, None, 7, "text", [item], {}, off_schema_item, json.dumps(item)
            )

        items = [
            generate_element()
            for _ in range(self.choice([0, 1, 5, 5, 12, 12, 12, 260]))
        ]
        body = json.dumps({"articles": items}, ensure_ascii=self.random() < 0.5)
        variants = [
            {},
            {"articles": None},
            {"articles": json.dumps(items)},
            {"Articles": items},
        ]
        return self.mostly(
            body, body[:-2], *map(json.dumps, variants), *_MALFORMED_PAYLOADS
        )

    def responses(self) -> list[tuple]:
        timestamps = [self.time(days=1) for _ in range(80)]
        return [
            (
                3 * i - 20,
                timestamp,
                self.mostly(200, None, 203, 503),
                self.body(timestamp),
            )
            for i, timestamp in enumerate(timestamps)
        ]

    def entries(self) -> list[dict]:
        timestamps = [self.time(days=7) for _ in range(600)]
        return [
            {"entry_id": 7 * i - 50, "fetched_at": timestamp, **self.item(timestamp)}
            for i, timestamp in enumerate(timestamps)
        ]

    def payload(self, timestamp: datetime) -> bytes | None:
        url = self.url()
        fields = {
            "article_id": self.mostly(url, None, ""),
            "url": url,
            "tweet_id": self.choice([None, "", 99]),
            "title": self.mostly(
                f"{self.text()} day{timestamp.day}", *_EDGE_CASE_TEXTS, 12
            ),
            "text": self.choice([None, self.text()]),
            "theme": self.choice([None, "", "energy"]),
            "keyword": self.choice([None, "wind"]),
            "source": self.hot("wire", self.choice(_SOURCES)),
            "source_country": self.choice(_COUNTRIES),
            "published_at": self.date(timestamp),
            "created_at": self.date(timestamp),
            "lang": self.choice([None, "", "und", "und"]),
            "Title": "another case",
            "version": self.choice([2, "2", 2.5, True, None, [1], {"nested": 1}]),
        }
        sampled_fields = {
            key: value for key, value in fields.items() if self.random() < 0.9
        }
        encoded = json.dumps(sampled_fields, ensure_ascii=False).encode()
        malformed = [
            None if value is None else value.encode() for value in _MALFORMED_PAYLOADS
        ]
        return self.mostly(
            encoded, *[encoded.replace(b"day", b"d\xff\xe2\x82y")] * 3, *malformed
        )

    def messages(self) -> list[tuple]:
        timestamps = [self.time(days=7) for _ in range(900)]
        return [
            (5 * i, self.payload(timestamp), timestamp)
            for i, timestamp in enumerate(timestamps)
        ]

    def samples(self) -> list[tuple]:
        def random_text(alphabet: str) -> str:
            return " ".join("".join(self.choices(alphabet, k=5)) for _ in range(10))

        def generate_sample() -> tuple:
            labeled_sample = self.choice(
                [
                    ("en", self.text()),
                    ("ru", random_text("ветрсолц")),
                    ("de", random_text("zkßü")),
                ]
            )
            return self.mostly(
                labeled_sample,
                (None, "no label"),
                ("de", None),
                ("de", "12 !"),
                ("EN", "Ab!"),
            )

        return [(i - 10, *generate_sample()) for i in range(200)]


def generate_tables(seed: int = 0) -> dict[str, list]:
    """Generate the rows of every table, keyed by table name."""
    generator = _TestDataGenerator(seed)
    return {
        "articles_enriched": generator.articles(),
        "feed_responses": generator.responses(),
        "feed_entries": generator.entries(),
        "topic_messages": generator.messages(),
        "seen_urls": [
            (f"https://news.example/{i % 25}", at(hours=-i)) for i in range(60)
        ],
        "language_samples": generator.samples(),
        "sentiment_lexicon": LEXICON,
        "watch_terms": WATCH_TERMS * 2,
    }
