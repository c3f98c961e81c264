"""Small input tables with a high rate of every edge case the jobs must handle.

All names, IDs and corrupted payloads are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tests.rows import UNIT_INTERVAL_FEATURES, make_page, raw_features, raw_play

_ABSENT = object()

# The last two names sort in opposite order by code point and by UTF-16 code unit.
_NAMES = ["Ash", "ash", " Ash", "Béa", "Béa", 'a, "b" \\', "", "～", "\U0001f3b5"]
_TRACKS = [f"t{i}" for i in range(24)] + ["T1", "t1 ", ""]
_ARTISTS = [f"a{i}" for i in range(26)] + ["A1", ""]
_NON_OBJECT_PAYLOADS = [
    "",
    "null",
    "7",
    '["played_at"]',
    "no json",
    '{"track_id": "t1", "pl',
]
_UNREADABLE_BODIES = [
    None,
    "",
    '{"items": [{"tra',
    '{"error": {"status": 429}}',
    '{"items": 3}',
    "[]",
]
_GAP_SECONDS = [
    0,
    0,
    1,
    59,
    120,
    200,
    899,
    901,
    1799,
    1800,
    1801,
    1859,
    1860,
    3601,
    7200,
]
_START_TIMES = [
    "1969-12-31T23:20:30",
    "2024-01-07T23:31:00",
    "2024-01-31T23:00:00",
    "2024-02-01T00:00:00",
    "2024-02-29T22:45:59",
    "2024-03-01T00:00:00",
    "2024-03-10T04:30:00",
    "2024-03-29T00:00:00",
    "2024-04-01T00:00:00",
    "2024-04-09T10:00:59",
    "2024-04-16T12:00:00",
    "2024-04-28T00:00:00",
]


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate rows for all seven input tables, keyed by table name."""
    rng = Random(seed)
    raw_plays = _generate_raw_plays(rng)
    tables = {
        "raw_plays": raw_plays,
        "raw_features": _generate_raw_features(rng),
        **_generate_api_pulls(rng, raw_plays),
        **_generate_playlist_tables(rng),
        "artist_genres": _generate_artist_genres(rng),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    return tables


def _value_or_edge_case(rng: Random, value, *edge_cases):
    return value if rng.random() < 0.8 else rng.choice([None, _ABSENT, *edge_cases])


def _make_json_object(**fields) -> dict:
    return {key: value for key, value in fields.items() if value is not _ABSENT}


def _format_timestamp_randomly(rng: Random, timestamp: datetime) -> str:
    return rng.choice(
        [
            *[f"{timestamp.isoformat(timespec='milliseconds')}Z"] * 4,
            f"{timestamp.isoformat(timespec='microseconds')}Z",
            f"{(timestamp - timedelta(hours=2)).isoformat()}-02:00",
            f"{(timestamp + timedelta(minutes=330)).isoformat()}+05:30",
            timestamp.isoformat(),
        ]
    )


def _play_payload(rng: Random, played_at, track) -> dict:
    artist = rng.choice(_ARTISTS[:3] * 6 + _ARTISTS)
    featured_artists = rng.choices(
        [None, artist, *_ARTISTS[14:]], k=rng.choice([0] * 30 + [1, 3])
    )
    return _make_json_object(
        played_at=played_at,
        track_id=track,
        track_name=_value_or_edge_case(rng, "Song", *_NAMES),
        duration_ms=_value_or_edge_case(
            rng, rng.choice([60_000, 150_000]), "90000", "n/a", 0
        ),
        explicit=_value_or_edge_case(rng, False, True, "unrated"),
        popularity=_value_or_edge_case(rng, rng.randrange(100), "high"),
        album_id=_value_or_edge_case(rng, "al1", "al2"),
        album_name=_value_or_edge_case(rng, "Album"),
        artist_id=_value_or_edge_case(rng, artist),
        artist_name=_value_or_edge_case(
            rng, _NAMES[_ARTISTS.index(artist) % len(_NAMES)], *_NAMES
        ),
        artist_ids=_value_or_edge_case(
            rng, [artist, *featured_artists], [], [None, artist], artist, {"id": artist}
        ),
    )


def _generate_raw_plays(rng: Random) -> list[dict]:
    rows = [
        raw_play(text, listener) for text in _NON_OBJECT_PAYLOADS for listener in (1, 9)
    ]
    for listener in (1, 1, 1, 2, 3, -4):
        for start in rng.sample(_START_TIMES, 8):
            event_time = datetime.fromisoformat(start)
            for _ in range(rng.choice([1, 2, 9, 20])):
                track = _value_or_edge_case(rng, rng.choice(_TRACKS[:2] * 9 + _TRACKS))
                played_at = _value_or_edge_case(
                    rng,
                    _format_timestamp_randomly(rng, event_time),
                    "",
                    "today",
                    "2024-02-30T10:00:00Z",
                )
                for _ in range(rng.choice([1, 1, 2, 4])):
                    load_time = max(event_time, datetime(2024, 1, 1)) + timedelta(
                        rng.choice([0, 1, 1, 25])
                    )
                    load_date = min(load_time.date().isoformat(), "2024-04-28")
                    payload = _play_payload(rng, played_at, track)
                    rows.append(
                        raw_play(
                            payload, listener, load_date, load_date + rng.choice("AB")
                        )
                    )
                event_time += timedelta(
                    seconds=rng.choice(_GAP_SECONDS) + rng.choice([0, 0, 0.25])
                )
    return rows


def _generate_audio_features(rng: Random, *edge_cases) -> dict:
    def sample_unit_interval():
        return rng.choice([0, 0.4, 0.6, 1, 1e-05, *(round(rng.random(), 3),) * 8])

    fields = {name: sample_unit_interval() for name in UNIT_INTERVAL_FEATURES}
    fields |= {
        "tempo": rng.choice([0, 90.5, 128, 250]),
        "key": 3,
        "mode": 1,
        "loudness": -7.5,
    }
    corrupted_field = rng.choice(
        [*fields, "energy", "valence", *["time_signature"] * 12]
    )
    return _make_json_object(
        **{
            **fields,
            corrupted_field: rng.choice([None, _ABSENT, -1, 2, "1", *edge_cases]),
        }
    )


def _generate_raw_features(rng: Random) -> list[dict]:
    load_dates = [
        "2024-01-01",
        "2024-01-01",
        "2024-02-01",
        "2024-03-05",
        "2024-04-10",
        "2024-04-20",
    ]
    rows = [raw_features(text) for text in _NON_OBJECT_PAYLOADS]
    for track in rng.choices([None, "unplayed", *_TRACKS[:20], *_TRACKS[24:]], k=70):
        payload = {
            "track_id": track,
            **_generate_audio_features(rng, "NaN", "Infinity", "loud"),
        }
        load_date = rng.choice(load_dates)
        rows.append(raw_features(payload, load_date, load_date + rng.choice("AB")))
    return rows


def _generate_track(rng: Random, track_id) -> dict:
    artists = [
        _make_json_object(
            id=_value_or_edge_case(rng, artist),
            name=_value_or_edge_case(rng, rng.choice(_NAMES)),
        )
        for artist in rng.sample(_ARTISTS, rng.choice([0, 1, 1, 3]))
    ]
    return _make_json_object(
        id=track_id,
        name=_value_or_edge_case(rng, rng.choice(_NAMES)),
        duration_ms=_value_or_edge_case(rng, 200_000, "n/a"),
        explicit=_value_or_edge_case(rng, True, "unrated"),
        popularity=_value_or_edge_case(rng, 40, "41", "high"),
        album=_value_or_edge_case(
            rng, {"id": "al1", "name": "Album", "release_date": "1999"}, "Album"
        ),
        artists=_value_or_edge_case(rng, artists, "Ash"),
    )


def _generate_pages(
    rng: Random, bodies: list[dict], step: int, **metadata
) -> list[dict]:
    """Generate the pages of one paginated API pull, with some missing or unreadable."""
    return [
        make_page(
            body if rng.random() < 0.9 else rng.choice(_UNREADABLE_BODIES),
            step * n,
            **metadata,
        )
        for n, body in enumerate(bodies)
        if rng.random() < 0.95
    ]


def _generate_api_pulls(rng: Random, raw_plays: list[dict]) -> dict[str, list[dict]]:
    payloads = [
        json.loads(row["raw_data"])
        for row in raw_plays[2 * len(_NON_OBJECT_PAYLOADS) :]
    ]
    existing_plays = sorted(
        {(p["played_at"], p["track_id"]) for p in payloads if _has_play_key(p)}
    )
    play_pages, feature_pages = [], []
    for i in range(14):
        extracted_at = datetime(2024, 4, 29, 7, i)
        listener, suffix = [(1, "a"), (1, "b"), (2, "a"), (7, "a")][i % 4]
        metadata = {"pull": f"p{i // 4}{suffix}", "listener": listener}
        new_plays = [
            (f"{(extracted_at - timedelta(minutes=m)).isoformat()}Z", "t3")
            for m in range(300)
        ]
        plays = rng.sample(existing_plays, rng.choice([0, 4])) + new_plays
        page_size = rng.choice([3, 3, 70])
        bodies = [
            _make_json_object(
                items=[
                    {"played_at": played_at, "track": _generate_track(rng, track)}
                    for played_at, track in plays[start : start + page_size]
                ],
                cursors=_value_or_edge_case(
                    rng, {"before": "170"}, {"before": ""}, {"before": None}
                ),
            )
            for start in range(0, 4 * page_size, page_size)
        ]
        bodies[0]["items"].append(
            rng.choice([None, {"track": None}, {"played_at": "today"}])
        )
        play_pages += _generate_pages(
            rng, bodies, 1, extracted=extracted_at.isoformat(), **metadata
        )
        features = [
            {"id": track, **_generate_audio_features(rng, "loud")}
            for track in [None, *_TRACKS]
        ] + [None]
        rng.shuffle(features)
        bodies = [{"audio_features": features[:20]}, {"audio_features": features[20:]}]
        feature_pages += _generate_pages(
            rng, bodies, 1, extracted=extracted_at.isoformat(), **metadata
        )
    return {"play_pages": play_pages, "feature_pages": feature_pages}


def _has_play_key(payload: dict) -> bool:
    return None not in (payload.get("played_at"), payload.get("track_id"))


def _generate_playlist(rng: Random, playlist: str) -> dict:
    return _make_json_object(
        id=_value_or_edge_case(rng, playlist, "l0"),
        name=_value_or_edge_case(rng, rng.choice(_NAMES)),
        description=_value_or_edge_case(rng, "Words"),
        owner=_value_or_edge_case(
            rng,
            _make_json_object(id="user", display_name=_value_or_edge_case(rng, "User")),
        ),
        public=_value_or_edge_case(rng, True),
        collaborative=_value_or_edge_case(rng, True),
        tracks=_value_or_edge_case(rng, {"total": 5}, {}),
        snapshot_id=_value_or_edge_case(rng, "s"),
    )


def _generate_playlist_item(rng: Random, track: str) -> dict:
    added_timestamps = [
        "2024-03-01T00:00:00Z",
        "1970-01-01T00:00:00Z",
        "2024-04-01T02:00:00",
    ]
    return _make_json_object(
        added_at=_value_or_edge_case(rng, rng.choice(added_timestamps), "never"),
        added_by=_value_or_edge_case(rng, {"id": "user"}),
        track=_generate_track(rng, track),
    )


def _generate_playlist_tables(rng: Random) -> dict[str, list[dict]]:
    playlist_pages, item_pages = [], []
    for listener in (1, 2, 3, 8):
        for pull in "abc":
            extracted_at = rng.choice(["2024-03-15", "2024-04-29"])
            metadata = {"pull": pull, "listener": listener, "extracted": extracted_at}
            playlists = ["l0", *(f"l{listener}{i}" for i in range(4))]
            bodies = [
                _make_json_object(
                    items=[_generate_playlist(rng, p) for p in page_items],
                    total=_value_or_edge_case(rng, 60, 50),
                )
                for page_items in (playlists[:3], playlists[2:], playlists)
            ]
            playlist_pages += _generate_pages(rng, bodies, 50, **metadata)
            for i, playlist in enumerate(playlists):
                tracks = _TRACKS[: 1 + 2 * i] + rng.choices(
                    [None, "", *_TRACKS[:9]], k=1
                )
                entries = [_generate_playlist_item(rng, track) for track in tracks] + [
                    None,
                    {"track": None},
                ]
                rng.shuffle(entries)
                bodies = [
                    _make_json_object(
                        items=page_items,
                        total=_value_or_edge_case(rng, 101, 100, "101"),
                    )
                    for page_items in (entries[:8], entries[8:])
                ]
                item_pages += _generate_pages(
                    rng, bodies, 100, playlist=playlist, **metadata
                )
    return {"playlist_pages": playlist_pages, "playlist_item_pages": item_pages}


def _generate_artist_genres(rng: Random) -> list[dict]:
    genres = ["folk", "Folk", "pop", "rock", "", None]
    return [
        {
            "artist_id": artist,
            "genres": rng.choices(genres, k=size) if size < 4 else None,
        }
        for artist, size in zip(
            rng.choices(_ARTISTS, k=45), rng.choices(range(5), k=45)
        )
    ]
