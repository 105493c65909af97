"""Edge-case rows for every table. All names, texts and malformed payloads are synthetic test data."""

import json
from datetime import date, datetime
from math import inf, nan

# Falls in the daylight saving gap, so this local time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 5, 999_999)


def make_tweet(
    tweet_id: int,
    text: str | None,
    author: str = "ann",
    profile: str = "ann",
    **overrides: object,
) -> dict:
    row = {
        "id": tweet_id,
        "full_text": text,
        "sent_by": author,
        "friend_of": profile,
        "created_at": DST_GAP_TIMESTAMP,
    }
    return row | overrides


def make_message(message_id: int, payload: str | None) -> dict:
    return {
        "message_id": message_id,
        "received_at": DST_GAP_TIMESTAMP,
        "payload": payload,
    }


def word(word_id: int, token: str, **overrides: object) -> dict:
    return {
        "word": token,
        "idx": word_id,
        "vector": [0.25] * 50,
        "is_stop": False,
    } | overrides


def make_price_response(payload_id: int, ticker: object, *entries: object) -> dict:
    return {
        "payload_id": payload_id,
        "body": json.dumps({"dataset": {"dataset_code": ticker, "data": entries}}),
    }


def _assign_ids(id_column: str, rows: list[dict], **defaults: object) -> list[dict]:
    return [
        {id_column: 9_000_000 + index, **defaults, **row}
        for index, row in enumerate(rows)
    ]


_TWEET_PAYLOAD = {
    "id": 1,
    "sent_by": "ann",
    "friend_of": "ann",
    "date": "2024-03-10 02:30:00",
    "full_text": "zzglad",
}

EDGE_CASE_ROWS = {
    "tweets": [
        make_tweet(-1, None),
        make_tweet(-2, "", "bob"),
        make_tweet(-3, None, "cy"),
        *[make_tweet(-4, "ZZGLAD zzglad, zzhalf!", "bob")] * 2,
        make_tweet(-4, "zzgrim", "Ann", favorite_count=2**31 - 1),
        make_tweet(-5, "zzhalf", created_at=datetime(2024, 3, 11)),
        make_tweet(
            -6,
            "HTTPS://gone zzglad\rstill gone\nzz4glad http://stays zzran zzthe zznan",
            "bob",
        ),
        make_tweet(
            -7,
            'Écoute "это" \\ 😀 x²_y',
            "a/b=c",
            "a/b=c",
            entities={"hashtags": [{"text": "a"}, None, {}]},
        ),
        make_tweet(-8, "zzthe " * 3000 + "zzgrim", "bob", entities={"hashtags": None}),
    ],
    "tweet_messages": [
        make_message(-index, payload)
        for index, payload in enumerate(
            [
                None,
                "",
                "[1]",
                '{"id": 1, "full_text": "cut',
                '{"id": "2"}',
                '{"id": 9223372036854775808}',
                json.dumps(
                    _TWEET_PAYLOAD
                    | {"likes": "7", "retweet": 2**31, "len": 1.5, "extra": [1]}
                ),
                json.dumps(
                    _TWEET_PAYLOAD
                    | {"sent_by": "bob", "full_text": None, "in_reply_to_status_id": 12}
                ),
                json.dumps(
                    _TWEET_PAYLOAD | {"sent_by": "cy", "date": "2024-02-30 10:00:00"}
                ),
                json.dumps(_TWEET_PAYLOAD | {"sent_by": None}),
            ],
            1,
        )
    ],
    "lexicon": [
        word(900_001, "zzglad", polarity=0.9),
        word(900_002, "zzgrim", polarity=-0.9),
        word(900_003, "zzhalf", polarity=0.5, vector=[1.0] * 49),
        word(900_004, "zznan", polarity=nan, vector=[nan] * 50),
        word(900_005, "zzthe", is_stop=True, lemma="zzglad"),
        word(900_006, "zzran", lemma="zzthe"),
    ],
    "census_records": _assign_ids(
        "record_id",
        [
            {},
            {"income": " 50000+.", "instanceweight": nan},
            {
                "age": 40,
                "income": "50000+.",
                "instanceweight": -5.0,
                "sex": "",
                "race": " ?",
            },
            {
                "age": 40,
                "income": " 50000+.",
                "capttaingain": 2**31 - 1,
                "stockdivdend": 9,
                "capitalloss": 0,
            },
            {
                "src_file": "test",
                "age": 200,
                "instanceweight": inf,
                "sex": " male",
                "race": "White  ",
            },
            {"src_file": "", "age": 1, "education": "Children", "industrycode": -1},
        ],
        src_file="train",
    ),
    "app_users": _assign_ids(
        "object_id",
        [
            {},
            {"invited_by_user_id": -1, "creation_source": "signup"},
            {"invited_by_user_id": 9_000_002},
        ],
        creation_time=DST_GAP_TIMESTAMP,
    ),
    "user_logins": [
        {"user_id": -3},
        *(
            {"user_id": -1, "time_stamp": datetime(2023, 1, day, 23, 59, 59)}
            for day in (7, 4, 1, 1)
        ),
        *({"user_id": -2, "time_stamp": datetime(2023, 1, day)} for day in (1, 4, 8)),
        {"user_id": 9_000_000, "time_stamp": DST_GAP_TIMESTAMP},
        {"user_id": 9_000_000, "time_stamp": datetime(2022, 12, 31)},
    ],
    "riders": _assign_ids(
        "rider_id",
        [
            {},
            {
                "avg_dist": nan,
                "avg_rating_of_driver": nan,
                "surge_pct": inf,
                "black_car_user": True,
                "city": "",
            },
            {
                "avg_dist": -inf,
                "avg_rating_by_driver": inf,
                "phone": "iphone",
                "black_car_user": False,
            },
            {
                "avg_dist": 0.0,
                "city": "a.b `c`",
                "trips_in_first_30_days": -1,
                "last_trip_date": date(2023, 6, 1),
            },
        ],
        signup_date=date(2023, 1, 1),
    ),
    "housing_tracts": _assign_ids(
        "tract_id",
        [
            {},
            {"price": nan, "crim": 0.0},
            {"price": 20.0, "crim": -0.0, "rm": inf},
            {"price": 9.0, "crim": -1.0},
        ],
    ),
    "movie_reviews": _assign_ids(
        "review_id",
        [
            {},
            {"quote": "", "fresh": "fresh"},
            {"quote": "? a !", "fresh": "Fresh", "critic": "busy critic "},
            {"quote": "ÉCLAT éclat eclat x_1 42", "fresh": "none"},
            {"quote": "zzalone"},
            {"quote": "not witty " * 2000 + "gossip", "fresh": "rotten"},
        ],
        rtid=1,
    ),
    "offer_responses": [
        {},
        {"customer_name": "No offer"},
        {"offer_id": 77},
        *[{"customer_name": "", "offer_id": -5}] * 2,
        *(
            {"customer_name": "Collector", "offer_id": offer_id, "varietal": "Ü"}
            for offer_id in range(1, 15)
        ),
    ],
    "aid_projects": _assign_ids(
        "doc_no",
        [
            {},
            {"mjtheme_namecode": [], "majorsector_percent": [], "countryshortname": ""},
            {
                "mjtheme_namecode": [
                    None,
                    {"name": "No code"},
                    {"code": "x", "name": ""},
                ],
                "majorsector_percent": [None],
            },
            {
                "mjtheme_namecode": [
                    {"code": "1", "name": "Old"},
                    {"code": "1", "name": " "},
                    {"code": "1"},
                ]
            },
        ],
    ),
    "price_payloads": [
        {"payload_id": -1},
        {
            "payload_id": -2,
            "body": '{"dataset": {"dataset_code": "CUT", "data": [["2017-01-02", 1]',
        },
        make_price_response(-3, 7, ["2017-01-02", 1]),
        make_price_response(
            -4,
            "odd",
            ["2017-01-02", 9, 9, 9, 9, 0, 9],
            ["2017-01-02", 1, "2", None, 4.5],
            [],
            None,
        ),
        make_price_response(
            -5,
            "odd",
            ["2017-01-02", 8],
            ["2017-02-30", 1],
            ["2017-1-3", 1],
            ["2017-01-05", True, 3, 1, 2],
        ),
    ],
    "events": [
        {"event_id": -1},
        *(
            {
                "event_id": -2,
                "ts": DST_GAP_TIMESTAMP,
                "event_type": "odd",
                "value": value,
            }
            for value in (2.0, 1.0, nan)
        ),
    ],
}

# Column overrides applied to every third row of a table to simulate data skew.
HOT_KEYS = {
    "tweets": {"friend_of": "ann"},
    "user_logins": {"user_id": 1},
    "movie_reviews": {
        "critic": "busy critic",
        "quote": "The same witty movie, reprinted.",
    },
    "riders": {"trips_in_first_30_days": 1},
    "housing_tracts": {"tax": 300.0},
}
