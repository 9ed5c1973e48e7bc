"""Rows at the edges of what the tables allow. All of them, the damaged ones too, are made up for the tests."""

import math
import re
from datetime import date, datetime

from tests.avro_records import encode_account, encode_long, encode_name

EDGE_CASE_BASE_ID = 9_000_000_000_000
NOON = datetime(2024, 3, 4, 12)


def make_counter_file(
    blocks: str,
    element: str = "Node=a,",
    sender: str | None = None,
    begin: str = "2024-03-04T01:00:00+01:00",
) -> str:
    return (
        f'<?xml version="1.0"?><measCollecFile xmlns="urn:test"><fileHeader>'
        f'<fileSender localDn="{element if sender is None else sender}" elementType="A&amp;B"/>'
        f'<measCollec beginTime="{begin}"/></fileHeader>'
        f'<measData><managedElement localDn="{element}" swVersion=" 1 "/>{blocks}</measData></measCollecFile>'
    )


def make_usage_block(
    results: str, name: str = "FileSystem=/var", end: str = "t1"
) -> str:
    return (
        f'<measInfo><granPeriod endTime="{end}"/><measType p="2">VS.fileSysUsage</measType>'
        f'<measType p="1">VS..a_b"é</measType><measType p="2">shadowed</measType>'
        f'<measValue measObjLdn="{name}">{results}</measValue></measInfo>'
    )


_USAGE = make_usage_block('<r p="1">1</r><r p="2">37.5</r>')
_PREFIXED = re.sub(
    r"<(/?)(?=\w)", r"<\1m:", make_counter_file(_USAGE, "Node=e,")
).replace("xmlns=", "xmlns:m=")
_COUNTER_FILES = [
    make_counter_file(_USAGE),
    make_counter_file(
        make_usage_block('<r p="2">NIL</r><r p="2">5</r>')
        + make_usage_block('<r p="2">6</r><r p="1">-0.5</r>')
    ),
    make_counter_file(
        make_usage_block('<r p="1">1</r>')
        + make_usage_block('<r p="2">8</r>', end="t0"),
        begin="2024-03-04T00:00:00Z",
    ),
    make_counter_file(
        make_usage_block(
            '<r/><r> 5 </r><r>1e3</r><r>4</r><r p="9">9</r>', name=" FileSystem=/é "
        )
    ),
    make_counter_file(
        make_usage_block('<r p="9">9</r>') + make_usage_block("") + "<measInfo/>"
    ),
    make_counter_file(
        '<measInfo><measValue measObjLdn="FileSystem=x"><r>1</r></measValue></measInfo>'
        + _USAGE,
        "Node=b,",
    ),
    make_counter_file(_USAGE, element="Node=c"),
    make_counter_file(_USAGE, sender="Node=A,"),
    make_counter_file(_USAGE, element=""),
    make_counter_file(_USAGE, begin="2024-02-30T00:00:00Z"),
    make_counter_file(_USAGE, begin="2024-03-04T00:00:00"),
    make_counter_file(_USAGE, element="Node=d,") + "\n<!-- end -->\n",
    make_counter_file(_USAGE) + "junk",
    make_counter_file(_USAGE) * 2,
    make_counter_file(_USAGE)[:-1],
    make_counter_file(_USAGE + "<other><open></other>"),
    make_counter_file(""),
    _PREFIXED,
    _PREFIXED + "<cut",
    _PREFIXED + _PREFIXED.partition("?>")[2],
    make_counter_file(
        _USAGE
        + "<!-- </measCollecFile> --><note><![CDATA[</measCollecFile><!--]]></note>",
        "Node=f,",
    ),
    make_counter_file(
        make_usage_block(
            '<r p="2">3<!--c-->7</r><r p="1">1<?note a?>2<![CDATA[.5]]></r>'
        ),
        "Node=g,",
    ),
    make_counter_file(
        _USAGE + "<measCollecFile><measCollecFile/></measCollecFile>", "Node=h,"
    )
    + "<?end?> ",
    make_counter_file(make_usage_block('<r <!--c--> p="2">1</r>')),
    make_counter_file(make_usage_block('<r p="2">1<!-- a -- b --></r>')),
    make_counter_file(_USAGE) + "<![CDATA[]]>",
    "<!-- too early -->" + make_counter_file(_USAGE),
    "<measCollecFile/>",
    "<measCollecFile/>junk",
    "<measCollecFile/>junk<measCollecFile/>",
    '<other a=">"/>\n',
    " ",
    None,
]

_PAYLOADS = [
    ("names", encode_name(" Zoë ", "", -(2**31))),
    ("names", encode_name("A", "B", 2**31)),
    ("names", encode_name(b"\xed\xa0\x80", "B", 1)),
    ("names", encode_name("A", "B", 1) + b"\0"),
    ("names", encode_long(-1) + encode_name("A", "B", 1)),
    ("names", b"\xff" * 12),
    ("names", b""),
    ("accounts", encode_account()),
    (
        "accounts",
        encode_account(
            "",
            2,
            ["b", "", "b"],
            [("z", 1.0), ("é", math.inf), ("z", 3.0)],
            per_block=2,
            sized=True,
        ),
    ),
    ("accounts", encode_account(tier=3)),
    ("accounts", encode_account(tags=[b"\xc0\x80"])),
    *[
        ("lines", text.encode())
        for text in (
            "",
            "   ",
            " a  hello ",
            "\t",
            "x\x0by\u00a0z",
            "The THE the",
            "Ünï 🙂",
        )
    ],
    ("lines", b"007 -0 - 999999999999999999 1000000000000000000 +1 2.5"),
    ("lines", b"\xff the"),
    ("other", None),
]

_REQUEST = (
    '10.0.0.1 - {} [01/Jul/2024:00:00:00 +0000] "GET /a"b.html" 200 {} "r" "a" extra'
)
_LOG_LINES = [
    *[
        ("tsv", line)
        for line in ("", "no tab", "\tempty host", "host\tbytes", "Host \tx")
    ],
    *[
        ("combined", _REQUEST.format(*user_and_size))
        for user_and_size in (
            ("-", "-"),
            ('"-"', 5),
            ('"Al"', 2**40),
            ('"Al"', 10**19),
            ("-", "1-2"),
        )
    ],
    ("combined", " " + _REQUEST.format("-", 1)),
    ("combined", _REQUEST.format("-", 3) + "\nsecond line"),
]

_AIRPORT = '1,{},"City",{},"A","B",{},1,2,3,"E","Zone"'
_AIRPORT_LINES = [
    _AIRPORT.format('"Say ""hi"", all"', "United States", "40.0000001"),
    _AIRPORT.format('""', '"Große"', "40"),
    _AIRPORT.format('""""', "", "1e2"),
    _AIRPORT.format('"' + 'long ""' * 20_000 + '"', '" United States"', "NaN"),
    _AIRPORT.format('bare"quote', '"United States"', 50),
    _AIRPORT.format('"closed" early', '"United States"', 50),
    _AIRPORT.format("x", '"United States"', 50) + ",",
    _AIRPORT.format("x", '"United States"', 50)[:-1],
    "," * 11,
]

_RESPONSE = "1,a,{},b,c,d,{},e,f,{},g,h,i,j,{},k"
_ANSWERS = [
    *[
        ("developers", _RESPONSE.format('"Canada"', 19.5, "é 🙂", salary))
        for salary in (-10000, -30000, 30000, '""', " 5", "1e9")
    ],
    ("developers", _RESPONSE.format("Afghanistan", "", "", -1)),
    ("developers", _RESPONSE.format('"country"', 1, "x", 1)),
    ("developers", "a,b,country"),
    *[
        ("makerspaces", f"t,a,b,c,{postcode},d,e,f")
        for postcode in ("", " ZZ1 2", "ZZ1 2 3", "ZZ1", "Z\tZ12 9", "ZZ12 ", "zz1 2")
    ],
]

_PROFILES = [
    '{"v": 1.0, "address": {"city": "A\\u00e9", "k": "deep"}}',
    ' {\n"k" : "" , "v": -3, "address": "none"} ',
    '{"k": "a"} trailing',
    '{"k": "a"}}',
    '{"k": "a"}, "more": {}',
    "{'k': 'a'}",
    '[{"k": "a"}]',
    '{"k": "1.0E5", "V": 1, "Address": {"city": "x"}}',
    "",
]

_FEATURES = [0.5, -0.5, 0.25, -90.0, 20.0, -10.0, 15.0, 30.0, 0.0, 40.0, 1.0, -0.0]
_VECTORS = [
    _FEATURES,
    _FEATURES,
    _FEATURES,
    [0.0] * 12,
    [],
    _FEATURES + [1.0],
    [math.inf] + _FEATURES[1:],
    [None] * 12,
]
_SPARSE_LINES = [
    "1",
    " 2  3:1.5 300:2 ",
    "0 2:1 2:1",
    "1 2147483648:1",
    "-1.5 1:0 400:-2",
    "0 1:1e3",
    "# 1:1",
    "1\t1:1",
]


def _assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [
        {id_column: EDGE_CASE_BASE_ID + offset, **row}
        for offset, row in enumerate(rows)
    ]


EDGE_CASE_ROWS = {
    "pm_files": _assign_ids(
        "file_id",
        [
            {"file_name": "odd", "received_at": NOON, "content": text}
            for text in _COUNTER_FILES
        ],
    ),
    "topic_messages": [
        {
            "message_id": EDGE_CASE_BASE_ID + n,
            "topic": topic,
            "partition_no": -1,
            "message_offset": n,
            "sent_at": NOON,
            "payload": payload,
        }
        for n, (topic, payload) in enumerate(_PAYLOADS)
    ],
    "web_log_lines": _assign_ids(
        "line_id",
        [
            {
                "log_format": log_format,
                "log_day": date(2024, month, 1),
                "file_name": "odd",
                "line": line,
            }
            for log_format, line in _LOG_LINES
            for month in (7, 8, 9)
        ],
    ),
    "page_views": _assign_ids(
        "view_id",
        [
            {
                "viewed_at": datetime(2024, 3, 4, 11, 59, 44, 999_999),
                "url": "",
                "status": 0,
                "user_id": EDGE_CASE_BASE_ID,
            },
            {
                "viewed_at": datetime(2024, 3, 4, 11),
                "treated": True,
                "dwell_seconds": 1.0,
            },
            {"viewed_at": NOON, "treated": False, "dwell_seconds": math.nan},
        ],
    ),
    "airport_lines": _assign_ids(
        "line_id", [{"line": line} for line in _AIRPORT_LINES]
    ),
    "survey_lines": _assign_ids(
        "line_id", [{"survey": survey, "line": line} for survey, line in _ANSWERS]
    ),
    "postcode_districts": [
        {"postcode": "ZZ1", "region": "Short"},
        {"postcode": "ZZ12", "region": None},
        {"postcode": "ZZ1 2", "region": "Spaced"},
        {"postcode": "", "region": "Empty"},
    ],
    "house_listings": _assign_ids(
        "mls",
        [
            {
                "town": "Only NaN",
                "price": math.nan,
                "price_sq_ft": math.nan,
                "size_sq_ft": 1,
                "listed": "2023-01-01",
            },
            {
                "town": "",
                "price": -math.inf,
                "listed": "2024-02-29 junk",
                "status": "",
                "bedrooms": -1,
                "sold": True,
            },
            *[
                {"listed": listed_date}
                for listed_date in (
                    "2023-02-29",
                    "2024-1-1",
                    " 2024-01-01",
                    "2024-01-01T00:00:00",
                )
            ],
        ],
    ),
    "people": _assign_ids(
        "person_id", [{"age": 13, "profile": profile} for profile in _PROFILES]
    ),
    "followers": [
        *[
            {
                "follower_id": EDGE_CASE_BASE_ID + n,
                "followed_id": EDGE_CASE_BASE_ID + n + 1,
                "weight": 0.0,
            }
            for n in range(12)
        ],
        {"follower_id": 42, "followed_id": EDGE_CASE_BASE_ID, "weight": 1.0},
        *[
            {"follower_id": 42, "followed_id": -n, "weight": weight}
            for n, weight in enumerate((-1.0, math.nan, math.inf, None), 1)
        ],
        {"follower_id": -9, "followed_id": -9, "weight": 2.0},
    ],
    "movie_ratings": [
        {"user_id": EDGE_CASE_BASE_ID, "movie_id": EDGE_CASE_BASE_ID, "rating": 4.0},
        {
            "user_id": EDGE_CASE_BASE_ID,
            "movie_id": EDGE_CASE_BASE_ID,
            "rating": 5.0,
            "rated_at": NOON,
        },
        {"user_id": EDGE_CASE_BASE_ID, "movie_id": -EDGE_CASE_BASE_ID, "rating": 1.0},
        {"user_id": -1, "movie_id": 1, "rating": math.nan},
    ],
    "labeled_points": _assign_ids(
        "point_id",
        [
            *[
                {
                    "features": features,
                    "label": 1,
                    "category": 1,
                    "target": 0.5,
                    "sparse_line": sparse_line,
                }
                for features, sparse_line in zip(_VECTORS, _SPARSE_LINES)
            ],
            {"features": _FEATURES, "label": 2, "category": -1, "target": math.nan},
        ],
    ),
    "ring_points": _assign_ids(
        "point_id",
        [
            {"x": x, "y": y}
            for x, y in [
                (None, 0.0),
                (math.nan, 0.0),
                (0.0, math.inf),
                (9e5, 0.0),
                *[(-9e5, -0.0)] * 3,
            ]
        ],
    ),
    "documents": _assign_ids(
        "doc_id",
        [
            {"text": text}
            for text in (None, "", " \n", "a\r\n\rb \n", "Same two", "two SAME two")
        ],
    ),
    "labels": _assign_ids(
        "doc_id", [{"quality": quality} for quality in (1, 0, None, 7)]
    ),
    "lineitem": [
        {"l_orderkey": EDGE_CASE_BASE_ID + offset, "l_quantity": quantity}
        for offset, quantities in enumerate(
            [(None, math.nan), (-2.0, 3.0, math.inf), (0.0, -1.0)]
        )
        for quantity in quantities
    ],
}
