"""Small tables of edge-case rows. All data, including the corrupted payloads, is synthetic."""

import json
import random
from datetime import timedelta

from tests.support import at

INT_MAX = 2**31 - 1
SEND_TIME = at("2024-02-01T09:00:00")
MIDNIGHT = at("2024-02-02T00:00:00")

TAGS = ["hot"] * 10 + [
    *(
        "a",
        "b",
        "c",
        "d",
        "A",
        " a",
        "#a",
        "a ",
        "#",
        "",
        None,
        "null",
        "it's",
        "back\\slash",
    ),
    *(
        "café",
        "cafe\u0301",
        "ＣＡＦÉ",
        "İ",
        "ΟΔΟΣ",
        "\uffee",
        "😀",
        "x" * 500,
        "two\nlines",
    ),
]
USERS = ["busy"] * 4 + ["ann", "Ann", "bob", "", None, "😀", "\uffee", "zed"]
COUNTS = [0, 1, 7, 50, 100, 101, 500, 501, -1, -INT_MAX - 1, INT_MAX, None]
TEXTS = [
    "plain words #a",
    "#b\t#c\r\n#hot #",
    "no#tag ##a #a, #😀\u00a0#b",
    'quotes " and \\ and ],[ and },{',
    "",
    None,
    "word " * 3000 + "#d",
]
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "soon",
        "2024-02-30T00:00:00",
        "2024-01-05 10:00:00",
        "2024-01-05T24:00:00",
    ),
    *(
        "2024-01-05T10:00:60",
        "2024-01-05T10:00:00Z",
        "2024-01-05T10:00:00\n",
        "2024-1-5T1:0:0",
    ),
    *("2024-01-05T10:00:00.1234567", "2024-01-05T10:00:00.", "0000-01-01T00:00:00"),
]
EDGE_CASE_TIMESTAMPS = [
    "1970-01-01T00:00:00",
    "1969-12-31T23:59:58.5",
    "2024-02-29T23:59:59.999999",
]
BAD_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"words",
        b"null",
        b"7",
        b'"text"',
        b'[{"hashtags":["a"]}]',
        b"\xff\xfe{}",
    ),
    *(
        b'{"hashtags":["a"],"likes":',
        b'{"hashtags":["a"]} more',
        b'{"hashtags":["a"]}{}',
    ),
    *(b"{'hashtags':['a']}", b'{"hashtags":["a\xff"]}', b'{"hashtags":["a"]},null'),
]
MISTYPED_RECORDS = [
    {},
    {"hashtags": "a", "likes": "many"},
    {"hashtags": [7, True, None, "a"], "id": 12},
    {"hashtags": {"hashtags": ["a"]}},
    {"hashtags": ["b"], "likes": 1.0, "retweets": 2**31},
    {"hashtags": ["b"], "total_retweets": [1], "viral_score": "NaN"},
    {"viral_score": True},
    {"viral_score": 3, "quoted": {"hashtags": ["c"]}, "Hashtags": ["d"]},
]
BAD_FILES = [
    "",
    " \n",
    "null",
    '{"id": "1"}',
    '{"id": "1"}\n{"id": "2"}',
    '[{"id": "1"}, {"id',
]
BAD_FILES += [
    '[{"id": "1"}, 2]',
    '[{"id": "1"}, null]',
    "[[]]",
    '[{"id": "1"}] []',
    "[{}],[{}]",
]


def _generate_posts(rng):
    def generate_created_at():
        if rng.random() < 0.1:
            return rng.choice(INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS)
        offset = timedelta(days=rng.randrange(14), minutes=15 * rng.randrange(12))
        timestamp = (
            at("2024-01-14T22:30:00")
            + offset
            + timedelta(microseconds=rng.choice([0, 0, 1]))
        )
        return timestamp.replace(tzinfo=None).isoformat()

    tag_chain = ["d", *(f"link{n * 7 % 23}" for n in range(23))]
    tag_lists = [rng.choices(TAGS, k=rng.randrange(6)) for _ in range(2300)] + [
        None
    ] * 20
    tag_lists += 2 * [list(pair) for pair in zip(tag_chain, tag_chain[1:])] + 2 * [
        ["isle", "islet"]
    ]
    tag_lists += 3 * [[f"many{n}" for n in range(9)]] + [
        [f"rare{n}"] for n in range(40)
    ]
    rng.shuffle(tag_lists)
    timestamped_tags = [(tags, generate_created_at()) for tags in tag_lists] + 3 * [
        (["surge"], "2024-01-26T01:00:00")
    ]
    return [
        {
            "seq": -50 + 3 * n + (2**60 if n > 1500 else 0),
            "id": rng.choice([f"{n:06}", f"{n:06}", str(n), f"{n:06}\n", f"{n:07}"]),
            "text": rng.choices(TEXTS, [20] * 6 + [1])[0],
            "username": rng.choice(USERS),
            "created_at": created_at,
            "hashtags": tags,
            "likes": rng.choice(COUNTS),
            "retweets": rng.choice(COUNTS),
        }
        for n, (tags, created_at) in enumerate(timestamped_tags)
    ]


def _get_payload_fields(post):
    return {name: value for name, value in post.items() if name != "seq"}


def _generate_attempts(rng):
    def generate_attempt(n):
        started_at = SEND_TIME + timedelta(seconds=2.5 * rng.randrange(80))
        timestamp = SEND_TIME if n % 3 == 0 else started_at
        return {
            "attempt_id": n,
            "run_id": n % 4 if n else 9,
            "run_total": rng.choice([100, 900]),
            "batch_no": n // 4,
            "batch_size": rng.choice([0, 1, 5, 400]),
            "streaming_timestamp": (
                timestamp.replace(tzinfo=None).isoformat() if n < 55 else "lost"
            ),
            "started_at": started_at,
            "finished_at": rng.choice([None, started_at + timedelta(seconds=n)]),
            "acked": n % 5 > 0,
        }

    return [generate_attempt(n) for n in range(60)]


def _generate_received_records(rng, posts, attempts):
    def try_add(count, increment):
        return (
            None if count is None or count + increment > INT_MAX else count + increment
        )

    records = []
    for n in range(1200):
        post = posts[0] if n % 3 == 0 else rng.choice(posts)
        attempt = rng.choice(attempts[:55])
        pos = rng.randrange(250)
        likes = try_add(post["likes"], pos % 100)
        retweets = try_add(post["retweets"], pos % 50)
        delay = rng.choice(
            [0, 0.25, 5, 60, 60.000001, -60, -60.000001, 400 * rng.random()]
        )
        record = _get_payload_fields(post) | {
            "arrival_no": n**5 - 10,
            "received_at": attempt["started_at"] + timedelta(seconds=delay),
            "total_likes": likes,
            "total_retweets": retweets,
            "viral_score": (
                None if None in (likes, retweets) else (likes + retweets) / 1000
            ),
            "streaming_timestamp": attempt["streaming_timestamp"],
            "batch_id": f"1706778000.0-{pos}",
        }
        faults = {
            "id": [None, "stranger", ""],
            "hashtags": [None, [], [None], ["hot"] * 120, rng.choices(TAGS, k=3)],
            "text": [None, "edited"],
            "total_likes": [None, 3],
            "total_retweets": [None, 3],
            "viral_score": [None, float("nan"), float("inf"), -0.0, 0.5],
            "streaming_timestamp": [
                *INVALID_TIMESTAMPS,
                *EDGE_CASE_TIMESTAMPS,
                "2024-02-01T09:00:00.0",
            ],
            "batch_id": [None, "1-2", "1.0-1234567890", "1.0-5\n", "1.0-٣"],
        }
        if rng.random() < 0.4:
            field = rng.choice(list(faults))
            record[field] = rng.choice(faults[field])
        records += [record] * rng.choice([1, 1, 1, 1, 2, 3])
    return [
        {"arrival_no": -99, "received_at": SEND_TIME - timedelta(hours=1)},
        *records,
    ]


def _generate_files(rng, posts):
    def generate_record():
        post = _get_payload_fields(rng.choice(posts[:300]))
        return post | rng.choice(
            [{}, {}, {"likes": 3}, {"id": None}, {"id": "new"}, *MISTYPED_RECORDS]
        )

    contents = [*BAD_FILES, "[]", " [\n]\n", "[{}]"]
    for size in (1500, 1, 700, 30):
        records = [generate_record() for _ in range(size)]
        contents.append(
            json.dumps(records, indent=size % 3 or None, ensure_ascii=size % 2)
        )
    contents.append(contents[-1])
    rng.shuffle(contents)
    names = ["same.json", "_hidden", "../up: a+b %41.json.gz", "", "é" * 300]
    return [
        {
            "file_id": (n - 3) ** 9,
            "file_name": names[n % len(names)],
            "content": content,
        }
        for n, content in enumerate(contents)
    ]


def _generate_messages_and_commits(rng, posts):
    def generate_payload():
        if rng.random() < 0.15:
            return rng.choice(BAD_PAYLOADS)
        fields = (
            _get_payload_fields(rng.choice(posts))
            if rng.random() < 0.8
            else rng.choice(MISTYPED_RECORDS)
        )
        return json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()

    messages, commits = [], []
    partitions = [(0, 2**32 - 90, -120), (1, 0, -60), (7, 65_500, 200), (9, 5, -999)]
    for partition, offset, start in partitions:
        for n in range(150):
            offset += rng.choice([1] * 12 + [2, 5, 200_000])
            timestamp = MIDNIGHT + timedelta(
                seconds=start + n + rng.choice([0, 0, 0, -30, 30])
            )
            messages.append((offset, partition, timestamp, generate_payload()))
            groups = ["cluster_counter", "audit_reader"] + ["single_counter"] * (
                partition != 1
            )
            if n < 100 and rng.random() < 0.3:
                group = rng.choice(groups)
                for _ in range(2):
                    commits.append(
                        (
                            group,
                            partition,
                            offset + rng.choice([1, 1, -9, 4]),
                            timestamp,
                        )
                    )
    return messages, commits


def build_tables():
    """Generate the rows of every table in shuffled order, keyed by table name."""
    rng = random.Random(7)
    posts = _generate_posts(rng)
    attempts = _generate_attempts(rng)
    messages, commits = _generate_messages_and_commits(rng, posts)
    tables = {
        "posts": posts,
        "send_batches": attempts,
        "received_posts": _generate_received_records(rng, posts, attempts),
        "post_files": _generate_files(rng, posts),
        "topic_messages": messages,
        "offset_commits": commits,
        "tag_pool": [
            *(
                ("a", "news"),
                ("b", "news"),
                ("c", "art"),
                ("d", ""),
                ("hot", None),
                ("", "art"),
            ),
            *(
                ("it's", "odd"),
                ("back\\slash", "odd"),
                ("😀", "😀"),
                ("unused", "void"),
            ),
        ],
    }
    for table in tables.values():
        rng.shuffle(table)
    return tables
