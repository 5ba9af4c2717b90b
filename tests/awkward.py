"""A small edge-case test dataset. All names, codes and corrupt files are synthetic."""

from datetime import datetime

from tests.support import make_zip

AIRPORTS = [
    ("VQX", "Hub", "Vel", "North", "Velmora"),
    ("VQY", "Second", "Vel", "North", "Velmora"),
    ("TWN", "Twin One", "Springfield", "East", "Velmora"),
    ("TWN", "Twin Two", "Springfield", "West", "Borduria"),
    ("CPY", "Copy", "Copyton", None, "Borduria"),
    ("CPY", "Copy", "Copyton", None, "Borduria"),
    ("cpy ", "Padded", "Copyton", None, "VELMORA"),
    (None, "Nameless", None, None, "Syldavia"),
    (None, None, "Nowhere", None, None),
    ("unknown", "Literal", "Nowhere", None, "unknown"),
    ("", "Blank", "", "", ""),
    ("éZE", "Accent", "Èze", "Sud", "Ｚland"),
    ("ÉZE", "Capital accent", "Èze", "Sud", "😀land"),
    ("007", "Bond", "Agent", None, "Syldavia"),
    ("IDL", "Idle", "Idle", None, "Idleland"),
]

_SPRING_TS = datetime(2022, 3, 1, 12)
FLIGHTS = [
    *[("Alpha", "VQX", "007", 0, 100, _SPRING_TS)] * 4,
    ("Beta", "VQX", "007", 1, 100, datetime(2023, 3, 31, 23, 59)),
    ("Beta", "VQX", "007", 1, 1001, datetime(2022, 12, 31, 23, 59)),
    ("alpha", "VQX", "007", 2, 1000, datetime(2023, 1, 1)),
    ("Alpha", "VQX", "007", None, 0, datetime(2018, 11, 4, 0, 30)),
    ("Alpha ", "VQX", "VQY", 0, -5, None),
    ("Gamma", "VQX", "VQY", 0, 5, _SPRING_TS),
    ("Gamma", "VQX", "VQY", 1, 70, _SPRING_TS),
    ("Gamma", "VQY", "VQY", 0, 10, datetime(2024, 2, 29)),
    (None, "VQX", "TWN", 0, 40, _SPRING_TS),
    ("unknown", "TWN", "TWN", 0, None, datetime(2024, 1, 1)),
    ("Ｚ", "TWN", "CPY", 1, 30, datetime(2021, 6, 1)),
    ("😀", "TWN", "CPY", 1, 30, datetime(2023, 6, 1)),
    ("Free", "CPY", "éZE", 0, None, _SPRING_TS),
    ("Beta", "CPY", "ÉZE", 3, 25, datetime(2024, 7, 1)),
    ("Beta", "007", "ÉZE", 0, 25, _SPRING_TS),
    ("Beta", "007", "VQX", 0, 90, datetime(2025, 1, 1)),
    ("Beta", None, "VQX", 0, 60, _SPRING_TS),
    ("Beta", "VQX", None, 0, 1, _SPRING_TS),
    (None, None, None, None, None, None),
    ("", "", "unknown", 0, 7, _SPRING_TS),
    ("Alpha", " vqx", "VQX", 0, 11, _SPRING_TS),
    ("Alpha", "VQX", "Cpy", 0, 12, _SPRING_TS),
    ("Alpha", "  ", "éze", 0, -13, _SPRING_TS),
    ("Alpha", "NEW", "VQX", 0, 14, datetime(2022, 1, 1)),
    ("Alpha", "NEW", "VQX", 0, 15, datetime(2021, 12, 31)),
    ("Line\nbreak", "ZZZ", "YYY", 0, None, _SPRING_TS),
]

_BATCH_TS = datetime(2025, 1, 2, 12)
_BATCH_ROWS = [
    (1, 1, _BATCH_TS, "Alpha", "VQX", "007", 0, 100, datetime(2025, 1, 1, 12)),
    (1, 2, _BATCH_TS, "Alpha", "VQX", "007", 0, 110, datetime(2025, 1, 1, 11, 59)),
    (2, 1, _BATCH_TS, "Alpha", "VQX", "007", 0, 120, datetime(2025, 1, 1, 23, 59)),
    (2, 2, _BATCH_TS, None, None, "TWN", None, 0, None),
    (3, 1, datetime(2025, 1, 1), "Alpha", "VQX", "007", 0, 130, datetime(2025, 1, 5)),
    (3, 2, datetime(2025, 1, 1), "Beta", "ZZZ", "VQX", 1, -1, datetime(2024, 11, 20)),
    (4, 1, datetime(2025, 3, 1), "Alpha", "VQX", "007", 0, None, datetime(2025, 1, 1)),
    (5, 1, datetime(2025, 2, 1), "Gamma", "CPY", None, 2, 55, datetime(2025, 2, 1)),
    (5, 2, datetime(2025, 2, 1), "Gamma", "CPY", None, 2, 55, datetime(2025, 2, 1)),
]
FLIGHT_BATCHES = [
    *_BATCH_ROWS,
    _BATCH_ROWS[0],
    _BATCH_ROWS[0],
    _BATCH_ROWS[3],
    _BATCH_ROWS[7],
]

AIRPORT_CHANGES = [
    (1, datetime(2023, 1, 1), False, "007", "Bond II", "Agent", "M", "Syldavia"),
    (2, datetime(2022, 1, 1), False, "NEW", "Newcomer", None, None, "Borduria"),
    (3, datetime(2022, 1, 1), True, "TWN", None, None, None, None),
    (
        4,
        datetime(2024, 1, 1),
        False,
        "TWN",
        "Twin Reborn",
        "Springfield",
        None,
        "Velmora",
    ),
    (5, datetime(2024, 6, 1), True, "CPY", None, None, None, None),
    (6, datetime(2022, 1, 1), False, None, "No code", None, None, None),
    (7, datetime(2023, 1, 1), False, "007", "Bond III", "Agent", None, "Syldavia"),
    (8, datetime(2021, 1, 1), False, "CPY", "Stale", "Copyton", None, "Borduria"),
    (9, datetime(2022, 1, 1), True, "GON", None, None, None, None),
    (10, datetime(2022, 6, 1), False, "unknown", "Renamed", None, None, None),
]

DASHBOARD_FILTERS = [
    (1, None),
    (2, []),
    (3, [None]),
    (4, ["Velmora", None, "Velmora", "Borduria"]),
    (5, ["unknown"]),
    (6, ["velmora", "Idleland"]),
]

_HEADER = "Flight,Orgin,Dept,Stops,Price"
_CSV_LINES_BY_FILE = {
    "Flights(2).csv": [
        _HEADER,
        "Alpha,VQX,007,0,+420",
        "",
        '"Be,ta","NA",NAN,"1",0450',
        "Short,VQX",
        "Gamma,VQX,007,one,99.90",
        'Gamma,VQX,007,1,"1,250"',
        "Gamma,VQX,007, 1,9223372036854775808",
    ],
    "long.csv": ["\ufeff" + _HEADER, "A,B,C,0,1", "A,B,C,0,1,", "A,B,C,x,1,2"],
    "types [v1].2024.csv": [
        "int,gap,num,huge,bool,maybe,none,word,time,newline",
        '007,1,.15,9223372036854775807,true,TRUE,,y,10:30,"1\n"',
        "-9223372036854775808,NA,1E-1,9223372036854775808,FALSE,,n/a,06D,2024-01-01,2",
        '+9223372036854775807,3,5.,1,"True",fAlse,"",unknown,none,3',
    ],
    "_names.csv": [
        'a,a,,"b, ""c""",A,a,`x`',
        '1,"say ""hi""","a\r\nb",#\\,5" disk,NA ,"x"y',
    ],
    "2025.csv": ["only", " ", '""', "x"],
    "no rows.csv": ["a,b"],
    "a_b.csv": ["x", "1"],
    "A B.csv": [None],
    "(ø).csv": ["x", "1"],
    ".csv": ["x", "1"],
    "upper.CSV": [_HEADER, "A,B,C,0,1"],
    "sub/inner.csv": ["x", "1"],
}
CSV_FILES = [
    (file_id, name, lines[0])
    for file_id, (name, lines) in enumerate(_CSV_LINES_BY_FILE.items(), 1)
]
_RECORDS = [
    (file_id, record)
    for file_id, lines in enumerate(_CSV_LINES_BY_FILE.values(), 1)
    for record in lines[1:]
]
CSV_RECORDS = [
    (record_id, *record)
    for record_id, record in enumerate([*_RECORDS, (99, "of,no,file")])
]

_FIRST_ARCHIVE = make_zip(
    {
        "Flights(2).csv": (
            f'\ufeff{_HEADER}\r\nAlpha,007,1E5,0,10\r\n\r\n"Two\r\nlines",007,NA,1\r\n'
        ),
        "old/": "",
        "old/Flights(2).csv": f"{_HEADER}\nOld,007,007,0,1\n",
        "../stray.csv": "x\n1\n",
        "/rooted.csv": "x\n1\n",
        "notes.txt": "",
        "Charters.CSV": "x\n1\n",
    }
)
DATASET_ARCHIVES = [
    (1, "a.zip", None),
    (2, "b.zip", _FIRST_ARCHIVE),
    (3, "b.zip", _FIRST_ARCHIVE),
    (4, "c.zip", _FIRST_ARCHIVE[:-30]),
    (5, "d.zip", b"<html>made-up error page</html>"),
    (
        6,
        "e.zip",
        make_zip(
            {
                "AirPorts.csv": "iata,airport,City,Country\n007,Bond,A,NA\n1E5,B,B,B\n,C,C,C"
            }
        ),
    ),
    (
        7,
        "f.zip",
        make_zip(
            {"Flights(2).csv": "Price,Dept,Orgin,Flight,Stops\nfree,007,1E5,,2.5"}
        ),
    ),
    (
        8,
        "g.zip",
        make_zip({"Flights(2).csv": f"{_HEADER},Cabin\nBeta,007,007,1,20,Y\n"}),
    ),
    (
        9,
        "h.zip",
        make_zip(
            {
                "Flights(2).csv": '"Flight",Orgin,Dept\nGamma,1E5,ZZZ\n',
                "Rules.v2.csv": "a",
            }
        ),
    ),
    (10, "i.zip", make_zip({"Flights(2).csv": "", "Rules.v2.csv": "b\n1\n"})),
    (11, "j.zip", make_zip({"Flights(2).csv": '"Flight",Orgin,Dept,Stops,Price\n'})),
    (12, "k.zip", make_zip({})),
]

TABLES = {
    "flights": FLIGHTS,
    "airports": AIRPORTS,
    "flight_batches": FLIGHT_BATCHES,
    "airport_changes": AIRPORT_CHANGES,
    "dashboard_filters": DASHBOARD_FILTERS,
    "csv_files": CSV_FILES,
    "csv_records": CSV_RECORDS,
    "dataset_archives": DATASET_ARCHIVES,
}
