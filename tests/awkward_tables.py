"""Small edge-case tables. All data, including the corrupt parts, is synthetic."""

import io
import json
from datetime import datetime, timedelta
from itertools import cycle, product

import numpy as np

from scorelake.plans.common_sql import (
    FEATURES,
    MEASUREMENT_COLUMNS,
    MONTHLY_RAIN_COLUMNS,
    SOIL_COLUMNS,
)
from tests.support import write_table

NAN = float("nan")
# This local time does not exist in America/New_York, the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 15, 123456)
RISK = "HIGH_RISK"
PREMIUM = "PREMIUM_ELIGIBLE"
STANDARD = "STANDARD_ELIGIBLE"


def npy(array):
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def weather(series):
    return json.dumps(
        {"properties": {"parameter": {"GWETROOT": {"d": 1}, "PRECTOTCORR": series}}}
    )


IMAGE_ARRAY = np.arange(24).reshape(2, 3, 4)
SOIL_HEADER = ",".join(name.replace("5_15", "5-15") for name in SOIL_COLUMNS[:3])

LANDING_FILES = {
    "d1/Train.csv": (
        '﻿Field_ID,Harvest_Year,Quality,Yield\r\nA,2023,1,2.5\r\n\r\nB,2023/24,2,"3,2"\r\n'
        ",2022,1,1\r\nNA,+2021,NaN,.5e1\r\nA,2024\r\nC,2024,3,4,surplus\r\n007,99999999999,1, 4\r\n"
    ).encode(),
    "d2/Train.csv": b'\nYIELD,field_id,extra\n7.5,"B",x\n7.5,"B",x\n \n1d,C,"line\nbreak"',
    "d3/Train.csv": b"field_id,yield\n",
    "d4/Train.csv": b"",
    "d1/fields_w_additional_info.csv": (
        f"Field_ID,{SOIL_HEADER},climate_2023_1_pr\nA,60,40,200,80\nB,NA,50,x,\nNA,55,,210,90\n"
    ).encode(),
    "d2/fields_w_additional_info.csv": (
        f"CLIMATE_2024_2_PR,{SOIL_COLUMNS[0]},FIELD_ID\n70,65,C\n75,66,007\n75,66,7\n60,,A\n"
    ).encode(),
    "d1/visits.csv": (
        'n,Remark,N,big,_source_file,\n1,"said ""sèche""",9,9223372036854775808,,\n-2,5" pipe,9,1\n'
    ).encode(),
    "d1/...csv": b"a.b,c d\n1,2\n",
    "d1/_hidden [1].csv": b"a\n1\n",
    "d1/notes.txt": b"\xff\x00 not UTF-8\r\n",
    "d1/_empty.txt": b"",
    "d1/Train_old.CSV": b"a\n1\n",
    "d1/backup/Train.csv": b"field_id,yield\nA,1\n",
    "stray.csv": b"a\n1\n",
    "d1/image_arrays_train/A.npy": npy(IMAGE_ARRAY.astype(">i2")),
    "d2/image_arrays_train/A.v2.npy": npy(np.asfortranarray(IMAGE_ARRAY.astype("<f4"))),
    "d1/image_arrays_train/B.npy": npy(np.array([[[1.5, NAN]]])),
    "d1/image_arrays_train/C.npy": npy(IMAGE_ARRAY.astype("f2")),
    "d1/image_arrays_train/NA.npy": npy(np.zeros((2, 0, 3), "u1")),
    "d1/image_arrays_train/007.npy": npy(IMAGE_ARRAY.astype("u8")),
    "d1/image_arrays_train/cut.npy": npy(IMAGE_ARRAY)[:-1],
    "d1/image_arrays_train/empty.npy": b"",
    "d1/image_arrays_train/flat.npy": npy(IMAGE_ARRAY[0]),
    "d1/image_arrays_train/flags.npy": npy(IMAGE_ARRAY > 3),
    "d1/image_arrays_train/objects.npy": npy(IMAGE_ARRAY.astype(object)),
    "d1/image_arrays_train/huge.npy": npy(IMAGE_ARRAY).replace(
        b"(2, 3, 4), }" + b" " * 12, b"(99999, 99999, 99999), }"
    ),
    "d1/image_arrays_train/garbled.npy": npy(IMAGE_ARRAY).replace(
        b"(2, 3, 4)", b"(2, 3, 4'"
    ),
    "d1/image_arrays_train/A.npy.tmp": npy(IMAGE_ARRAY),
    "d1/image_arrays_train/old/A.npy": npy(IMAGE_ARRAY),
    "d1/image_arrays_test/A.npy": npy(IMAGE_ARRAY),
}

IMAGES = [
    ("A", 1, [[[1.0, 2.0]], [[3.0, 6.0]]]),
    ("A", 1, [[[1.0, 2.0]], [[3.0, 6.0]]]),
    ("B", 1, None),
    ("C", 2, []),
    ("C", 2, [[[]]]),
    ("D", 2, [[[1.0, None], [2.0, 3.0]], [[NAN, 1.0], [4.0, 5.0]]]),
    ("E", 3, [[[NAN]]]),
    ("unknown", 4, None),
]

HARVESTS = [
    ("A", 2023, 1, 4.0, DST_GAP_TIMESTAMP),
    ("A", 2024, None, 8.0, None),
    ("a", 2024, 1, 99.0, None),
    (" B", 2024, 1, 99.0, None),
    ("B", None, 2, NAN, None),
    ("C", 2022, 3, 0.0, None),
    ("D", 2022, 3, 5.0, None),
    ("E", 2022, 3, 6.0, None),
    (None, 2022, 3, 1.0, None),
]

FIELDS = [
    {"field_id": "A", "site_id": 1, **dict.fromkeys(MEASUREMENT_COLUMNS[:-1], 60.0)},
    {"field_id": "A", "site_id": 1, **dict.fromkeys(MEASUREMENT_COLUMNS[:-1], 60.0)},
    {
        "field_id": "B",
        "site_id": 2,
        **dict.fromkeys(SOIL_COLUMNS, 45.0),
        MONTHLY_RAIN_COLUMNS[3]: 10.0,
    },
    {"field_id": "C", "site_id": None, **dict.fromkeys(MEASUREMENT_COLUMNS, NAN)},
    {
        "field_id": "D",
        "site_id": 3,
        **dict.fromkeys(MONTHLY_RAIN_COLUMNS, 90.0),
        MONTHLY_RAIN_COLUMNS[0]: NAN,
    },
    {
        "field_id": "E",
        "site_id": 9,
        SOIL_COLUMNS[0]: 70.0,
        MONTHLY_RAIN_COLUMNS[1]: -0.0,
        "recorded_at": DST_GAP_TIMESTAMP,
    },
    {"field_id": None, "site_id": 1, SOIL_COLUMNS[1]: 1e6},
]

WEATHER = [
    (1, weather({"1": 2, "2": 4.5, "3": -999})),
    (1, weather({"1": -999.0})),
    (1, weather({"1": 1, "2": None})),
    (2, weather({"1": "2.5"})),
    (2, weather({"1": True})),
    (2, weather({"1": [1]})),
    (2, weather({})),
    (2, weather([1, 2])),
    (2, weather('{"1": 2}')),
    (2, weather({"1": 2})[:-1]),
    (2, weather({"1": 2}) + "}"),
    (2, weather({"1": 2}).replace('"', "'")),
    (2, weather({"1": 2}).lower()),
    (2, None),
    (2, ""),
    (3, "\n " + weather({"1": 1e2, "2": 0}).replace(":", " :\t") + " "),
]

SAMPLES = [
    (80.0, 5.0, 40.0, 20.0, 4.0, STANDARD),
    (80.0, 5.0, 40.0, 20.0, 4.0, STANDARD),
    (80.0, 5.0, 40.0, 20.0, 4.0, STANDARD),
    (80.0, 5.0, 40.0, 20.0, 4.0, RISK),
    (100.0, 14.0, 55.0, 20.0, 8.0, PREMIUM),
    (-1.0, 6.0, 10.0, 20.0, 1.0, RISK),
    (None, 7.0, 30.0, 20.0, 2.0, RISK),
    (NAN, 8.0, 35.0, 20.0, 3.0, STANDARD),
    (60.0, 0.0, 45.0, 20.0, None, STANDARD),
    (61.0, -0.0, 45.0, 20.0, 2.5, STANDARD),
    (70.0, 14.1, NAN, 20.0, 3.5, STANDARD),
    (75.0, None, 41.0, None, NAN, "high_risk "),
    (90.0, 6.5, 42.0, 20.0, 6.0, "à vérifier"),
    (95.0, 6.5, 43.0, 20.0, 7.0, None),
    (99.0, 13.0, 44.0, 20.0, 7.9, STANDARD),
]

PROBABILITIES = [
    (0.5, 0.0, 0.5),
    (0.15, 0.425, 0.425),
    (0.35, 0.05, 0.6),
    (1.0, 0.0, 0.0),
    (0.0, 0.0, 1.0),
    (NAN, 0.5, 0.5),
    (0.7, None, 0.3),
]

BODIES = [
    json.dumps({"features": dict(zip(FEATURES, (750, 5.8, 30, 20)))}),
    '{"note": "\\"quoted\\" {brace", "features": {"ph_level": "5.7", "nitrogen_content": -1.5E1}}',
    '{"features": {"ph_level": 9, "ph_level": 4, "PH_LEVEL": 1, "final_precipitation": "+.5"}}',
    '{"feat\\u0075res": {"organic_matter": "\\u0031"}}',
    ' {"features": {}}\n',
    '{"features": {"other": "words"}}',
    '{"features": {"ph_level": " 5"}}',
    '{"features": {"ph_level": "NaN"}}',
    '{"features": {"ph_level": ""}}',
    '{"features": {"ph_level": null}}',
    '{"features": {"ph_level": true}}',
    '{"features": {"ph_level": [5]}}',
    '{"features": {"ph_level": {"value": 5}}}',
    '{"features": "{\\"ph_level\\": 5}"}',
    '{"features": [5]}',
    '{"features": null}',
    '{"Features": {"ph_level": 5}}',
    "{}",
    '[{"features": {}}]',
    '{"features": {}} trailing',
    '{"features": {}}]',
    '{"features": {}},{"features": {}}',
    '{"features": {"ph_level": 05}}',
    "{'features': {}}",
    '{"features": {"ph',
    '"text"',
    "null",
    "",
    None,
]

VERDICTS = [
    RISK,
    " high risk\t",
    "2025-01-07 rejected",
    "APPROVED",
    "à vérifier",
    'a, "b"\r\nc\\',
    " ",
    "",
    None,
]
CONFIDENCES = [
    "0.6",
    "0.75",
    " 0.8 ",
    "59.9%",
    "85 %",
    "5%%",
    "0,87",
    "1e-2",
    "NaN",
    "",
    None,
]
INPUTS = [
    (749.9, 5.7, 29.0, 1.0),
    (750.0, 5.8, 30.0, 2.0),
    (NAN, None, 1.0, NAN),
    (1.0, NAN, None, 3.0),
]

HISTORY_FILES = {
    "headed": [
        None,
        " \t",
        "time,verdict,confidence",
        "10:15:00, high_risk ,85.5%",
        "10:16:00,APPROVED,9.5,surplus",
        "9:15,Standard,5",
        "2.0.7,ELIGIBLE,100",
        "note: RISK 7%",
        "10:17:00,unknown,50%",
        "ELIGIBLE,n/a%",
        "10:18:00,approved,0.87",
    ],
    "narrow": ["REJECTED", "10:00:00,APPROVED,90%"],
    "refused": [",,", "rejected, 93.0 ,+80", "10:00:00,Risk,% 88 "],
    "boundary": ["APPROVED,75%", "APPROVED,75.", "APPROVED,8.0"],
    "long": [f"STANDARD_ELIGIBLE,{50 + i}%" for i in range(28)]
    + ["APPROVED,?%", "APPROVED,6.0"],
    "silent": ["nothing,here"],
}


def write_edge_case_tables(output_dir, like):
    timestamps = (DST_GAP_TIMESTAMP + timedelta(hours=7 * i) for i in range(10_000))
    sample_ids = [2**62 + 7 * i for i in range(len(SAMPLES))]
    field_ids = cycle(["A", 'with, "quotes"\nand a break', None, "A", ""])
    requests = [(i, "A", next(timestamps), body) for i, body in enumerate(BODIES)]
    log_times = cycle([DST_GAP_TIMESTAMP, None, next(timestamps)])
    log_entries = zip(product(VERDICTS, CONFIDENCES), cycle(INPUTS), log_times)
    scores = zip(
        product([*sample_ids, 1], ["forest", "boosted", "Forest"]), cycle(PROBABILITIES)
    )
    audit_lines = [
        (name, text) for name, texts in HISTORY_FILES.items() for text in texts
    ]
    tables = {
        "landing_files": [
            (path, next(timestamps), content) for path, content in LANDING_FILES.items()
        ],
        "field_images": IMAGES,
        "field_yields": HARVESTS,
        "field_info": FIELDS,
        "climate_responses": [
            (i, site_id, next(timestamps), body)
            for i, (site_id, body) in enumerate(WEATHER)
        ],
        "labelled_fields": [
            (sample_id, next(field_ids), *rest)
            for sample_id, rest in zip(sample_ids, SAMPLES)
        ],
        "holdout_scores": [(*key, *probabilities) for key, probabilities in scores],
        "scoring_requests": requests + requests[:8],
        "prediction_log": [
            (3 * i, next(field_ids), *inputs, *outputs, logged_at)
            for i, (outputs, inputs, logged_at) in enumerate(log_entries)
        ],
        "audit_lines": [(i, *line) for i, line in enumerate(audit_lines)],
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows[::-1], like)
