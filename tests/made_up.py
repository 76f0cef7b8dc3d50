"""A small synthetic data release covering the edge cases that the table contracts allow.

The data is skewed, with a third of the rows in one era. It includes keys with quotes and line
breaks, every kind of missing value, duplicate rows, and many deliberately malformed requests,
replies and CSV lines.
"""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from erapanel.plans.sql_parts import FEATURES, SMALL_FEATURE_SET

START = datetime(2025, 3, 1, tzinfo=UTC)
EDGE_CASE_IDS = [
    "",
    " ",
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\r",
    "#x",
    "back\\",
    "null",
    "ü😀",
    " pad ",
]
LEVELS = [0.0, 0.25, 0.5, 0.75, 1.0]

_NODE_TYPE = pa.struct(
    [("feature_pos", pa.int32()), ("threshold", pa.float64())]
    + [(branch, pa.int32()) for branch in ("if_less", "if_not_less", "if_missing")]
    + [("leaf_value", pa.float64())]
)
_COLUMN_TYPES = {
    **dict.fromkeys(FEATURES, pa.int8()),
    "round_no": pa.int32(),
    "trees": pa.list_(pa.list_(_NODE_TYPE)),
}


def _table(rows: list[dict]) -> pa.Table:
    return pa.table(
        {n: pa.array([row[n] for row in rows], _COLUMN_TYPES.get(n)) for n in rows[0]}
    )


def _inject_missing(rng: np.random.Generator, value: float) -> float | None:
    return [None, math.nan, value][np.digitize(rng.random(), [0.03, 0.06])]


def _make_features(rng: np.random.Generator) -> dict:
    bins = rng.choice(
        range(-1, 6), size=len(FEATURES), p=[0.01, 0.2, 0.2, 0.18, 0.2, 0.2, 0.01]
    )
    row = {
        name: None if rng.random() < 0.01 else int(b) for name, b in zip(FEATURES, bins)
    }
    inverted = None if row["feature_03"] is None else 4 - row["feature_03"]
    correlated_features = {"feature_04": inverted, "feature_19": row["feature_07"]}
    return {**row, **correlated_features, "feature_05": None, "feature_06": 2}


def _make_panel(
    rng: np.random.Generator, id_prefix: str, era_sizes: dict[int, int], data_type: str
) -> list[dict]:
    rows = []
    for era, size in era_sizes.items():
        for _ in range(size):
            features = _make_features(rng)
            signal = (features["feature_41"] or 0) / 2 + (
                features["feature_07"] or 0
            ) / 2
            level = LEVELS[int(np.clip(round(signal + rng.normal()), 0, 4))]
            target = {7: None, 8: 0.5}.get(era % 10, _inject_missing(rng, level))
            key = {
                "id": f"{id_prefix}{rng.integers(10**9)}",
                "era": f"{era:04d}",
                "data_type": data_type,
            }
            rows.append({**key, **features, "target": target})
    for row, edge_case_id in zip(rows, EDGE_CASE_IDS):
        row["id"] = edge_case_id
    rng.shuffle(rows)
    return rows


def _make_experiments(rng: np.random.Generator, validation: list[dict]) -> list[dict]:
    transforms = {
        "fine": lambda x: 1e6 + x / 8,
        "coarse": lambda x: LEVELS[int(np.clip(round(4 * x), 0, 4))],
        "Signed": lambda x: round(x - 0.5, 0),
    }
    live_rows = [{"id": f"live{i}", "era": "X", "target": None} for i in range(6)]
    rows = []
    for name, transform in transforms.items():
        for row in validation + live_rows:
            if rng.random() < 0.1:
                continue
            score = transform(
                float(np.nan_to_num(row["target"] or 0.0)) + rng.normal(0, 0.4)
            )
            prediction = {"0030": 0.5, "0031": None}.get(
                row["era"], _inject_missing(rng, score)
            )
            key = {"id": row["id"], "experiment": name, "era": row["era"]}
            rows.append({**key, "prediction": prediction, "target": row["target"]})
    return rows + rows[::20] + [rows[0]] * (len(rows) // 2)


def _tree(rng: np.random.Generator, n_features: int) -> list[dict]:
    nodes = [{"leaf_value": 0.0}]
    for _ in range(rng.integers(0, 9)):
        leaves = [i for i, node in enumerate(nodes) if "leaf_value" in node]
        left_child, right_child, missing_child = range(len(nodes), len(nodes) + 3)
        nodes[rng.choice(leaves)] = {
            "feature_pos": rng.integers(n_features),
            "threshold": rng.integers(1, 8) / 2,
            "if_less": left_child,
            "if_not_less": right_child,
            "if_missing": rng.choice([left_child, right_child, missing_child]),
        }
        nodes += [{"leaf_value": rng.integers(-64, 64) / 1024} for _ in range(3)]
    return nodes


def _make_models(rng: np.random.Generator) -> list[dict]:
    deployment_days = {"old": 2, "twin-a": 4, "twin-b": 4, "unused": None}
    features_by_model = {"old": SMALL_FEATURE_SET[::-1], "unused": FEATURES}
    return [
        {
            "model_name": name,
            "trained_at": START,
            "deployed_at": None if day is None else START + timedelta(days=day),
            "feature_names": (
                feature_names := features_by_model.get(
                    name, ["feature_41", "feature_07"]
                )
            ),
            "base_score": 0.5,
            "trees": [_tree(rng, len(feature_names)) for _ in range(6)],
        }
        for name, day in deployment_days.items()
    ]


def _make_downloads(rng: np.random.Generator) -> list[dict]:
    fetches = [(98, 1), (99, 2), (99, 9), (100, 3), (100, 4)]
    rows = [
        {
            "id": row_id,
            "round_no": round_no,
            "fetched_at": START + timedelta(days=day),
            "era": "X",
            "data_type": "live",
            **_make_features(rng),
        }
        for round_no, day in fetches
        for row_id in [*EDGE_CASE_IDS, *(f"n{day + i}" for i in range(5))]
    ]
    return rows + rows[::7]


JSON_BODIES = [
    *(
        "[[1,2]]",
        " [ [ 1 , 2.5e0 ] ,\n[null,NaN] ]\n",
        "[[-0,1E+2]]",
        json.dumps([[3, 1]] * 3000),
    ),
    *(
        None,
        "",
        "[]",
        "[[]]",
        "[1,2]",
        "[[1]]",
        "[[1,2,3]]",
        "[[1,2],[1]]",
        "[[1,2],null]",
    ),
    *(
        '[["1",2]]',
        '[["NaN",2]]',
        "[[1,2]] x",
        "[[1,2],]",
        "[[01,2]]",
        "[[+1,2]]",
        "[[1.,2]]",
    ),
    *(
        "[[true,2]]",
        "[[Infinity,2]]",
        "[[nan,2]]",
        "[[[1],2]]",
        "[[1,2]",
        '{"rows":[[1,2]]}',
    ),
]
CSV_BODIES = [
    *(
        "1,2",
        "1,2\r\n\r\n3,\n",
        "\nfeature_41,feature_07\r\n.5,+2.\n",
        ",",
        "1e1,-3E-1\n",
    ),
    *(
        None,
        "",
        "\n",
        "feature_41,feature_07",
        "feature_07,feature_41\n1,2",
        "1",
        "1,2,",
        "1, 2",
    ),
    *(
        "1,2\r",
        "1d,2",
        "NaN,2",
        "inf,2",
        '"1",2',
        "３,2",
        "1,2\nfeature_41,feature_07",
        ".,2",
    ),
]


def _make_requests() -> list[dict]:
    requests = [
        *(("twin-a", "application/json", body) for body in JSON_BODIES),
        *(("twin-b", "text/csv", body) for body in CSV_BODIES),
        *(
            (name, "application/json", "[[1,2]]")
            for name in (None, "TWIN-A", "old", "twin-b")
        ),
        *((name, "text/csv", "1,2") for name in (None, "gone")),
        *(
            ("gone", content_type, "[[1,2]]")
            for content_type in (None, "Application/JSON", "application/json ")
        ),
    ]
    rows = [
        {
            "request_id": request_id,
            "received_at": START + timedelta(minutes=20 * request_id),
            **dict(zip(("model_name", "content_type", "body"), request)),
        }
        for request_id, request in enumerate(requests)
    ]
    return rows + rows[:5]


def _make_replies(validation: list[dict]) -> list[dict]:
    ids = [validation[0]["id"], "unknown", validation[0]["id"], None]
    replies = [
        "[1,2,3,4]",
        "[0.5]",
        "[1,null,3,4,5]",
        "[]",
        None,
        "",
        "[1,2",
        '[1,"2"]',
        "[1,NaN]",
    ]
    rows = [
        {"batch_id": n, "row_ids": ids, "reply": reply}
        for n, reply in enumerate(replies)
    ]
    return [*rows, rows[0], {"batch_id": 99, "row_ids": [], "reply": "[1]"}]


def _make_csv_lines(train: list[dict]) -> list[dict]:
    def to_csv_line(row: dict) -> str:
        return ",".join(
            "" if row[c] is None else str(row[c])
            for c in ["target", *SMALL_FEATURE_SET]
        )

    header = ",".join(["target", *SMALL_FEATURE_SET])
    edge_case_fields = "0.5, 2 ,\t1,2.,.5,+4,30E-1,-Infinity,INF,NaN,1d,0x3,３\r"
    edge_case_lines = [
        edge_case_fields,
        header,
        None,
        "",
        " \t\r",
        "1,2",
        "inf" + "," * 12,
    ]
    lines = [header, *map(to_csv_line, train), *edge_case_lines]
    files = ["train/a.csv", "train/more/b.csv", "train/c.csv.tmp", "train2/d.csv"]
    return [
        {"file_path": f"data/v5.0/{name}", "line_no": line_no, "line_text": line}
        for name in files
        for line_no, line in enumerate(lines, start=1)
    ]


def build_input_tables() -> dict[str, pa.Table]:
    """Build all input tables."""
    rng = np.random.default_rng(7)
    era_sizes = {1: 200, 2: 1, **dict.fromkeys([*range(4, 12), *range(14, 21)], 26)}
    train = _make_panel(rng, "t", era_sizes, "train")
    era_sizes = {
        20: 12,
        21: 1,
        22: 2,
        24: 3,
        25: 150,
        **dict.fromkeys(range(26, 64), 8),
    }
    validation = _make_panel(rng, "v", era_sizes, "validation")
    for row in validation:
        if row["era"] == "0022" or rng.random() < 0.03:
            row.update(data_type="test", target=None)
    meta_predictions = [
        {"id": row["id"], "meta_model": _inject_missing(rng, round(rng.random(), 1))}
        for row in [*validation, {"id": "nowhere", "era": ""}]
        if row["era"] != "0029" and rng.random() < 0.9
    ]
    v5_feature_sets = {
        "small": SMALL_FEATURE_SET,
        "medium": FEATURES[:9:-2],
        "all": FEATURES,
    }
    manifests = {"v5.0": v5_feature_sets, "v9.9": {"small": ["feature_99"]}}
    tables = {
        "train_panel": train,
        "validation_panel": validation,
        "meta_predictions": meta_predictions,
        "experiment_predictions": _make_experiments(rng, validation),
        "live_downloads": _make_downloads(rng),
        "training_csv_lines": _make_csv_lines(train),
        "score_requests": _make_requests(),
        "batch_replies": _make_replies(validation),
        "stored_models": _make_models(rng),
        "feature_manifests": [
            {
                "data_version": version,
                "manifest_json": json.dumps({"feature_sets": feature_sets}, indent=1),
            }
            for version, feature_sets in manifests.items()
        ],
    }
    return {name: _table(rows) for name, rows in tables.items()}


def write(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to a Parquet file in `data_dir` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
