"""Generate a small synthetic test dataset with boundary values, hot keys and corrupt files."""

import csv
import io
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq

from tests.support.brute_force import NULL_MARKERS, REQUIRED_COLUMNS
from tests.support.builders import make_arrow_table, make_netcdf_file, make_png_file

PANEL_SCHEMA = "row_no bigint, sample_id string, " + ", ".join(
    f"asv{i:03} string" for i in range(1, 21)
)

# The last two IDs sort differently by code point than by UTF-16 code unit.
SAMPLE_IDS = [f"TQ2{i % 5}-{i:03}" for i in range(260)] + [
    " TQ23-003",
    "tq23-003",
    "a\tb",
    "\uff5e",
    "\U0001f41f",
]
FEATURES = [f"F{i:02}" for i in range(36)] + ["f00", "F\t1", "", "\uff5e", "\U0001f41f"]
SPECIES = (
    ["Velquora brimata"] * 9
    + ["Quelmodon tarvus"] * 5
    + ["Zanthurix ollensis"] * 3
    + ["Loopus ëx", "Oldus name"]
)
EDGE_CASE_SPECIES = [
    "VELQUORA BRIMATA\u3000",
    "Velquora  brimata",
    "Velqoura brimata",
    "LOOPUS ËX",
    "\u00a0",
    "Xy",
    "Quel",
]
TAXA = ["Alpha", "alpha", "Be\nta", "unassigned", None]
DELIVERED_TAXA = ["Alpha", "alpha", " Beta", "", "-3", "1e2", "1e999"]
PHOTO_NAMES = [
    "no_photo.png",
    "a b.png",
    "côté.png",
    "big.png",
    "dark.png",
    "cut.png",
    "flipped.png",
    "empty.png",
    "x.txt",
]
EDGE_CASE_NUMBERS = [
    "90",
    "-90",
    "90.0001",
    "180",
    "-180",
    "-0.0",
    "-999.0",
    " -999",
    ".5",
    "5.",
    "+1E1",
    "1e999",
    "5f",
    "1,5",
    "0x1p3",
    "Infinity",
    "\u00a07\u2003",
    "7\n",
    "٣",
    ".",
    "300",
    "1e-320",
]
EDGE_CASE_DATES = [
    "2023-02-30",
    "2024-02-29",
    "2023-09-03 00:30:00",
    "2023-10-01T00:00:00Z",
    "2024-05-31 00:00:01",
    "2023",
    "2024-05-31",
    "2023/12/31T23:59:59-11:00",
    "1677-12-31",
    "1678-01-01",
    "2261-12-31 23:59:59",
    "2262-01-01",
    "2023-01-01 24:00:00",
    "2023-01/01",
    "2023-1-1",
    "2023-01-01Z",
    "2023-01-01 10:00",
    "\u2003 2022-03-01\t",
]
EDGE_CASE_NOTES = [
    '"',
    'a "b", c',
    "C:\\deck\\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo\r",
    " padded\t",
    "#1",
    "水温 🐟",
    "x" * 40_000,
]
EDGE_CASE_COUNTS = [
    None,
    "",
    "3.9",
    "-3.9",
    "-999",
    "1e2",
    "7f",
    " 17",
    ".5",
    "1e30",
    "99999999999999999999",
    "NA",
]


def write_tables(output_dir: Path, empty: bool = False) -> None:
    rng = Random(7)
    tables = {
        "samples_raw": _generate_register_rows(rng),
        "sample_files": _generate_sample_files(rng),
        "asv_matrix": _generate_panel_rows(rng),
        "asv_counts": _generate_count_rows(rng),
        "matrix_files": _generate_matrix_files(rng),
        "asv_taxonomy": [(name, rng.choice(TAXA)) for name in FEATURES[3:]],
        "name_backbone": _generate_checklist_rows(),
        "image_files": _generate_photo_files(rng),
        "env_grid": _generate_grid_rows(rng),
        "env_files": _generate_grid_files(),
    }
    for name, rows in tables.items():
        table = make_arrow_table(
            [] if empty else rows, PANEL_SCHEMA if name == "asv_matrix" else name
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def _maybe_edge_case(
    rng: Random, probability: float, edge_cases: list, default: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_timestamp(rng: Random) -> datetime:
    days = rng.randrange(0, 300, 3)
    microseconds = rng.choice([0, 1, 999_999])
    return datetime(2023, 8, 1) + timedelta(days=days, microseconds=microseconds)


def _generate_sample_cells(rng: Random) -> list[str | None]:
    cells = [
        _maybe_edge_case(
            rng, 0.3, ["HOT"] * 9 + ["\t", "\u00a0"], rng.choice(SAMPLE_IDS)
        ),
        _maybe_edge_case(
            rng, 0.2, EDGE_CASE_DATES, _random_timestamp(rng).date().isoformat()
        ),
        _maybe_edge_case(
            rng, 0.1, EDGE_CASE_NUMBERS, f"{rng.uniform(-0.45, 0.45):.3f}"
        ),
        _maybe_edge_case(
            rng, 0.1, EDGE_CASE_NUMBERS, f"{rng.uniform(-0.45, 0.45):.3f}"
        ),
        _maybe_edge_case(rng, 0.15, EDGE_CASE_NUMBERS, str(rng.randrange(0, 260, 10))),
        _maybe_edge_case(rng, 0.15, EDGE_CASE_SPECIES, rng.choice(SPECIES)),
        rng.choice(["", "images/", "/a/b/", "D:\\"])
        + rng.choice(PHOTO_NAMES[:1] * 5 + PHOTO_NAMES + ["", "lost.png"]),
        f"run_{rng.randrange(3)}.tsv",
        rng.choice(EDGE_CASE_NOTES[:-1] * 9 + EDGE_CASE_NOTES[-1:]),
    ]
    return [_maybe_edge_case(rng, 0.04, [None, *NULL_MARKERS], cell) for cell in cells]


def _generate_register_rows(rng: Random) -> list[tuple]:
    rows = [(*_generate_sample_cells(rng), _random_timestamp(rng)) for _ in range(700)]
    rows += rows[:20]
    return [
        (row_no, *row)
        for row_no, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
    ]


def _generate_count_cells(
    rng: Random, n_columns: int, edge_case_probability: float = 0.05
) -> list[str | None]:
    valid_cells = (str(rng.choice([0, rng.randrange(99)])) for _ in range(n_columns))
    return [
        _maybe_edge_case(rng, edge_case_probability, EDGE_CASE_COUNTS, cell)
        for cell in valid_cells
    ]


def _generate_panel_rows(rng: Random) -> list[tuple]:
    sample_ids = [*rng.choices(SAMPLE_IDS, k=300), None, None, "HOT", "HOT", "unknown"]
    rows = [
        (row_no, sample_id, *_generate_count_cells(rng, 18), "0", "4")
        for row_no, sample_id in enumerate(sample_ids, 10)
    ]
    return [
        *rows,
        (9, SAMPLE_IDS[0], *["0"] * 20),
        (8, SAMPLE_IDS[1], *["Alpha", None, "", "12"] * 5),
    ]


def _generate_count_rows(rng: Random) -> list[tuple]:
    rows = []
    for index, sample_id in enumerate(
        [*SAMPLE_IDS[40:], "unknown", None, "", *["HOT"] * 100]
    ):
        run = rng.choice(["run_0.tsv"] * 4 + ["run_1.tsv", "run 2/é", "", None])
        shared_features = FEATURES[index % 3 * 12 :][: rng.choice([10, 11, 12, 12])]
        features = (
            shared_features
            if index % 4
            else rng.sample([*FEATURES, None], rng.choice([1, 2, 8, 20]))
        )
        read_counts = [
            _maybe_edge_case(rng, 0.05, [None, 0, -3, 1000], rng.randrange(1, 220))
            for _ in features
        ]
        rows += [
            (sample_id, feature, count, run, _random_timestamp(rng))
            for feature, count in zip(features, read_counts)
        ]
    return rows + rows[::50]


def _generate_sample_files(rng: Random) -> list[tuple]:
    texts = [
        "",
        "\ufeff\r\n\n",
        '"',
        ",".join(REQUIRED_COLUMNS),
        ",".join(REQUIRED_COLUMNS) + '\n""\n \n,,\na"b,"c"d',
    ]
    for _ in range(40):
        columns = rng.sample(
            list(
                enumerate(
                    [*REQUIRED_COLUMNS, rng.choice(["notes", "SPECIES", "species"])]
                )
            ),
            9,
        )
        columns = columns[: _maybe_edge_case(rng, 0.15, [7, 8], 9)]
        header = [
            rng.choice([name, name, name.upper(), f"\u00a0{name} "])
            for _, name in columns
        ]
        records = [
            [cells[index] for index, _ in columns]
            for cells in (_generate_sample_cells(rng) for _ in range(6))
        ]
        records = [
            _maybe_edge_case(rng, 0.1, [record[:5], [], [], record + [""]], record)
            for record in records
        ]
        buffer = io.StringIO(newline="")
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerows([header, *records])
        texts.append(
            rng.choice(["", "\ufeff"])
            + buffer.getvalue()
            + _maybe_edge_case(rng, 0.1, ['x,"cut ""off\n'], "")
        )
    return [
        (f"sheet_{index}.csv" if index != 9 else "NA", _random_timestamp(rng), text)
        for index, text in enumerate(texts)
    ]


def _generate_matrix_files(rng: Random) -> list[tuple]:
    texts = [
        "",
        "\r\n",
        "sample_id",
        "sample_id\nA\nB",
        "Sample_id\tF01\nA\t1",
        "sample_id\tF01\nA\t1\t",
    ]
    for _ in range(30):
        header = rng.choices(FEATURES[:12] + [""], k=rng.choice([1, 6, 15]))
        lines = [["sample_id", *header]]
        if rng.random() < 0.7:
            lines.append(["phylum", *rng.choices(DELIVERED_TAXA, k=len(header))])
        for _ in range(5):
            cells = _generate_count_cells(
                rng, _maybe_edge_case(rng, 0.1, [0, 1], len(header))
            )
            lines += [
                [
                    rng.choice([*SAMPLE_IDS[38:44], "HOT", ""]),
                    *[cell or "" for cell in cells],
                ],
                [],
            ]
        texts.append(rng.choice(["\n", "\r\n"]).join("\t".join(line) for line in lines))
    return [
        (f"matrix_{index}.tsv", _random_timestamp(rng), text)
        for index, text in enumerate(texts)
    ]


def _generate_checklist_rows() -> list[tuple]:
    deep_lineage = [
        (key, f"Clade{key}", f"Clade{key}", "clade", key + 1) for key in range(100, 120)
    ]
    return deep_lineage + [
        (7, "Velquora brimata", "Velquora brimata", "species", 20),
        (5, " velquora BRIMATA ", None, "species", 100),
        (8, "Quelmodon tarvus", "Quelmodon tarvus", "species", 110),
        (9, "Oldus name", "Quelmodon tarvus", "species", 8),
        (10, "Loopus ëx", "Loopus ëx", "species", 11),
        (11, "Loopus", "Loopus", "genus", 12),
        (12, "Loopidae", "Loopidae", "family", 13),
        (13, "Loopales", "Loopales", "order", 11),
        (14, "Zanthurix ollensis", "Zanthurix ollensis", "species", 14),
        (20, "A", "A", "kingdom", None),
    ]


def _generate_photo_files(rng: Random) -> list[tuple]:
    random_pixels = np.random.default_rng(7).integers
    valid_files = [
        make_png_file(np.full((1, 1), 200)),
        make_png_file(random_pixels(256, size=(9, 14, 3)), range(5)),
        make_png_file(random_pixels(256, size=(12, 5, 4)), (4, 3)),
        make_png_file(random_pixels(256, size=(33, 601)), (2, 1)),
        make_png_file(random_pixels(128, size=(6, 6))),
    ]
    corrupt_files = [
        valid_files[1][:-5],
        valid_files[2][:70] + bytes([valid_files[2][70] ^ 1]) + valid_files[2][71:],
        b"",
        b"upload failed",
    ]
    return [
        (name, _random_timestamp(rng), data)
        for name, data in zip(
            [*PHOTO_NAMES, "unused.png"], [*valid_files, *corrupt_files, valid_files[0]]
        )
    ]


def _generate_grid_rows(rng: Random) -> list[tuple]:
    points = [
        ((y + 0.5) / 8, (x + 0.5) / 8) for y in range(-3, 3) for x in range(-9, 3)
    ]
    points += [(0.01, 0.02), (0.0, -0.125)]
    time_steps = [
        datetime(2022, 9, 1),
        datetime(2023, 9, 1),
        datetime(2023, 9, 3, 0, 30),
        datetime(2023, 12, 1),
        None,
    ]
    rows = [
        ("unmeasured", time_steps[0], 0.0, 0.0, None),
        ("bottom_depth", time_steps[1], 0.0625, 0.0625, 1.0),
    ]
    for index, (lat, lon) in enumerate(points):
        rows.append(
            ("bottom_depth", None, lat, lon, None if index % 17 == 0 else 100.0 + index)
        )
        rows.append(("flat", time_steps[3], lat, lon, 0.1))
        for time_step in time_steps:
            is_masked = index % 17 == 0 or time_step == time_steps[0] and lon < 0
            value = _maybe_edge_case(
                rng, 0.3, [None, math.nan, math.inf, -math.inf], rng.gauss(25, 3)
            )
            rows.append(
                ("temperature", time_step, lat, lon, None if is_masked else value)
            )
    return rng.sample(rows, len(rows))


def _generate_grid_files() -> list[tuple]:
    axes = {
        "lat": (("lat",), np.array([1.0, 0.5]), {}),
        "lon": (("lon",), np.array([70.0]), {}),
    }
    valid_file = make_netcdf_file(
        {**axes, "slope": (("lon", "lat"), np.array([[1, np.nan]], "f4"), {})}
    )
    return [
        ("sound.nc", valid_file),
        ("cut.nc", valid_file[:-1]),
        ("bare.nc", make_netcdf_file(axes)),
        ("empty.nc", b""),
    ]
