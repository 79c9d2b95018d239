"""Test dataset generators. All rows, texts and malformed messages are synthetic."""

import json
import random
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from recfunnel.schemas import TABLE_SCHEMAS

MODEL_TABLES = ("tower_weights", "ranker_trees")
NAN, INFINITY = float("nan"), float("inf")
ONE_MICROSECOND = timedelta(microseconds=1)

SAMPLE_EVENT_TYPES = ["view"] * 6 + [
    "like",
    "like",
    "purchase",
    "scroll",
    "search",
    "VIEW",
    "like ",
    "",
    None,
]
SAMPLE_TEXTS = [
    None,
    "",
    "  ",
    "!!!",
    "Red shoe, RED lace",
    "red_shoe",
    "<b>Größe 42</b>",
    "赤い靴 ½ 🙂",
    "cafe\u0301\tcafé\n",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "{}",
    "[]",
    "7",
    "null",
    "not json",
    '{"user_id": 1, "item',
    '{"user_id": 1} x',
]


class EdgeCaseDataGenerator:
    """Generate random rows with a hot key (a third of rows) and timestamps at or near day and window boundaries."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.tastes = [[self.random.gauss(0, 1) for _ in range(128)] for _ in range(5)]

    def key(self, upper_bound: int, nullable: bool = True) -> int | None:
        if self.random.random() < 1 / 3:
            return 7
        return (
            None
            if nullable and self.random.random() < 0.05
            else self.random.randrange(-2, upper_bound)
        )

    def time(self, days=(1, 2, 7, 8, 11, 12, 13, 14, 15)) -> datetime:
        base = datetime(2025, 6, self.pick(days), self.pick([0, 0, 20]), tzinfo=UTC)
        return (
            base
            + timedelta(minutes=self.pick([-20, -5, 0, 0, 2, 5, 10, 15, 17]))
            + self.pick([-1, 0, 0, 1]) * ONE_MICROSECOND
        )

    def vector(self, dim: int) -> list | None:
        centroid = self.pick(self.tastes)[:dim]
        draw = self.random.random()
        if draw < 0.1:
            invalid_vectors = [
                [invalid_value, *centroid[1:]]
                for invalid_value in (None, NAN, INFINITY, -INFINITY)
            ]
            return self.pick(
                [
                    None,
                    [],
                    centroid[1:],
                    [*centroid, 1.0],
                    [0.0] * dim,
                    *invalid_vectors,
                ]
            )
        if draw < 0.5:
            return self.tastes[0][:dim]
        scale = self.pick([1.0, 1.0, 1e-20, 1e20]) if dim == 128 else 1.0
        return [scale * (value + self.random.gauss(0, 0.5)) for value in centroid]

    def event(self, days) -> dict:
        received_at = self.time(days)
        delay = self.pick(
            [
                timedelta(minutes=minutes)
                for minutes in (0, 0, 0, 0, -3, 10, 15, 20, 24 * 60)
            ]
        )
        return {
            "event_id": self.pick([None, "", "evt_1", 'evt "2"\n\N{LINE SEPARATOR}é']),
            "user_id": self.key(30),
            "item_id": self.key(400),
            "event_type": self.pick(SAMPLE_EVENT_TYPES),
            "event_time": self.pick(
                [received_at - delay] * 18 + [None, datetime(2001, 1, 1, tzinfo=UTC)]
            ),
            "session_id": self.pick([None, "sess_1"]),
            "device_type": self.pick([None, "mobile", "Mobile", ""]),
            "received_at": received_at,
        }

    def user_events(self) -> list[dict]:
        events = [self.event((1, 2, 8, 11, 12, 13, 14)) for _ in range(1500)]
        return events + events[:100] + [events[0]] * 50

    def event_topic(self) -> list[dict]:
        messages = []
        for i in range(500):
            event = self.event((15, 16))
            received_at = event.pop("received_at")
            event_time = event.pop("event_time")
            event["timestamp"] = event_time and self.pick(
                [event_time.isoformat()] * 8 + [int(event_time.timestamp()), "never"]
            )
            event["user_id"] = self.pick([event["user_id"]] * 12 + ["7", 7.5, 2**31])
            payload = (
                self.pick(MALFORMED_PAYLOADS)
                if i % 12 == 0
                else json.dumps(event, indent=self.pick([None, 1]))
            )
            position = {"topic_partition": i % 3, "topic_offset": i // 3 * 2}
            messages.append(
                {**position, "received_at": received_at, "payload": payload}
            )
        return messages

    def windows(self, key_col: str, num_ids: int, prefix: str) -> list[dict]:
        count_cols = [
            f"{prefix}total_{name}_5m"
            for name in ("events", "views", "purchases", "likes")
        ]
        rows = [
            {key_col: self.key(num_ids), "event_timestamp": self.time()}
            | {name: self.pick([-1, 0, 1, 2]) for name in count_cols}
            for _ in range(600)
        ]
        return rows + rows[:50]

    def user_features(self) -> list[dict]:
        return self.windows("user_id", 30, "")

    def item_features(self) -> list[dict]:
        return self.windows("item_id", 400, "item_")

    def recommend_requests(self) -> list[dict]:
        return [
            {
                "request_id": i * 10**10,
                "requested_at": self.time(),
                "user_id": self.key(35),
                "top_k": self.pick([None, None, 1, 5, 50, 100, 0, 101, -(2**31)]),
                "candidates_to_fetch": self.pick(
                    [None, None, 10, 25, 1000, 9, 1001, 2**31 - 1]
                ),
            }
            for i in range(150)
        ]

    def arrivals(self, sequence_col: str, nullable: bool) -> list[dict]:
        """Generate rows whose sequence number, batch ID and arrival time are uncorrelated."""
        return [
            {
                sequence_col: 3 * i - 9,
                "batch_id": self.key(12, False),
                "received_at": self.time(),
                "item_id": self.key(400, nullable),
            }
            for i in range(1200)
        ]

    def catalog_updates(self) -> list[dict]:
        texts = [*SAMPLE_TEXTS, " ".join(f"word{i % 997}" for i in range(5000))]
        return [
            row | {"text_content": self.pick(texts)}
            for row in self.arrivals("update_seq", True)
        ]

    def item_vectors(self) -> list[dict]:
        return [
            row | {"embedding": self.vector(128)}
            for row in self.arrivals("vector_seq", False)
        ]

    def user_vectors(self) -> list[dict]:
        return [
            {"user_id": user, "embedding": self.vector(128)}
            for user in [*range(-1, 25), 2**40]
        ]

    def user_profiles(self) -> list[dict]:
        ages = [None, -1, 0, 1, 40, 120, 121]
        regions = [None, "", "  ", "north", " North ", "SÜD", "\tnorth"]
        return [
            {
                "user_id": user,
                "age": self.pick(ages),
                "geo": self.pick(regions),
                "features": self.vector(20),
            }
            for user in [*range(-2, 20), *range(23, 28), 2**40]
        ]

    def ranking_examples(self) -> list[dict]:
        def sample_feature_value() -> float | None:
            return self.pick(
                [self.random.random()] * 20 + [None, NAN, INFINITY, -INFINITY, 0.5]
            )

        feature_rows = [
            {
                name: sample_feature_value()
                for name in ("user_ctr", "item_ctr", "similarity", "time_decay")
            }
            for _ in range(400)
        ]
        return [
            {
                "example_id": -i,
                "query_id": self.key(150, False),
                "user_id": self.key(30, False),
                "item_id": self.key(400, False),
                "shown_at": self.time((11, 12, 13, 14, 14)),
                "retrieval_rank": self.random.randrange(5),
                **self.pick(feature_rows),
                "relevance": self.pick([0, 0, 0, 0, 1, 1, 2, 3, None, -1, 4]),
            }
            for i in range(900)
        ]


def write_edge_case_dataset(folder: Path, sample_folder: str, seed: int = 1) -> str:
    """Write ``EdgeCaseDataGenerator`` tables, reusing the sample dataset's schemas and saved models."""
    generator = EdgeCaseDataGenerator(seed)
    return _write_dataset(
        folder,
        sample_folder,
        {
            name: getattr(generator, name)()
            for name in TABLE_SCHEMAS
            if name not in MODEL_TABLES
        },
    )


def write_empty_dataset(folder: Path, sample_folder: str) -> str:
    """Write empty tables, reusing the sample dataset's schemas and saved models."""
    return _write_dataset(
        folder,
        sample_folder,
        {name: [] for name in TABLE_SCHEMAS if name not in MODEL_TABLES},
    )


def _write_dataset(
    folder: Path, sample_folder: str, tables: dict[str, list[dict]]
) -> str:
    for name in MODEL_TABLES:
        shutil.copyfile(f"{sample_folder}/{name}.parquet", folder / f"{name}.parquet")
    for name, rows in tables.items():
        schema = pq.read_schema(f"{sample_folder}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
