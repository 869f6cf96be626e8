"""Single-node reference implementations of steps SQL can't express: archive extraction and model fitting."""

import csv
import io
import re
import zipfile
import zlib
from collections.abc import Callable, Sequence
from datetime import datetime

import numpy as np

from bathecast.catalog import CATEGORY_MEASURES, DOMAIN_FEATURES, MEASURES

_TIME_HEADERS = [
    "mess_datum",
    "mess_datum_beginn",
    "mess_datum_beg",
    "mess_datum_anfang",
]


def parse_archive_lines(archive: dict) -> list[dict]:
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"] or b""))
        product_files = sorted(
            name
            for name in zip_file.namelist()
            if re.search(r"(^|/)produkt[^/]*\.txt$", name, re.I)
        )
        text = zip_file.read(product_files[0]).decode("latin-1")
    except (zipfile.BadZipFile, zlib.error, IndexError):
        return []
    rows = [
        next(csv.reader([line], delimiter=";"))
        for line in re.split(r"\r?\n", text)
        if line.strip(" \t\r")
    ]
    header = [name.strip().lower() for name in rows[0]] if rows else []
    source_columns = {
        "stations_id": "stations_id",
        "mess_datum": next((name for name in _TIME_HEADERS if name in header), None),
        "qn": next((name for name in header if name.startswith("qn_")), None),
        **{name: name for name in (*MEASURES, "mess_datum_woz")},
    }
    records = []
    for line_no, row in enumerate(rows[1:], start=1):
        raw_values = dict(reversed(list(zip(header, row))))
        fields = {
            field: raw_values.get(source, "").strip(" \t\r\n") or None
            for field, source in source_columns.items()
        }
        records.append(
            {
                "archive_id": archive["archive_id"],
                "line_no": line_no,
                "category": archive["category"],
                **fields,
            }
        )
    return records


def extract_station_id(archive: dict) -> str | None:
    match = re.search(r"_([0-9]{5})_", archive["file_name"])
    return match and str(int(match[1]))


def parse_hour(timestamp: str | None) -> datetime | None:
    try:
        return datetime(
            *map(int, re.match(r"(\d{4})(\d\d)(\d\d)(\d\d)", timestamp).groups())
        )
    except (AttributeError, TypeError, ValueError):
        return None


def deduplicate_lines(archives: Sequence[dict]) -> dict[tuple, dict]:
    """Return one record per station, category and hour, preferring historical archives, then the latest record."""
    records_by_key = {}
    for archive in sorted(
        archives,
        key=lambda archive: (archive["folder"] == "historical", archive["archive_id"]),
    ):
        origin = "historical" if archive["folder"] == "historical" else "recent"
        for record in parse_archive_lines(archive):
            hour = parse_hour(record["mess_datum"])
            if (
                extract_station_id(archive)
                and hour
                and (origin == "recent" or hour.year >= 2023)
            ):
                records_by_key[
                    extract_station_id(archive), archive["category"], hour
                ] = {**record, "origin": origin}
    return records_by_key


def _parse_reading(
    name: str, text: str | None, for_negative: float | None
) -> float | None:
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", (text or "").strip()):
        return None
    if not -999 < float(text) < np.inf:
        return None
    return (
        float(text)
        if float(text) >= 0 or name.startswith(("tt_", "td_", "tf_", "v_te"))
        else for_negative
    )


def get_clipped_values(record: dict) -> dict:
    return {
        name: _parse_reading(name, record[name], for_negative=0.0)
        for name in ("qn", *MEASURES)
    }


def get_valid_values(record: dict) -> dict:
    """Return the non-null values that a record contributes to the cleaned weather data."""
    values = {
        name: _parse_reading(name, record[name], None)
        for name in CATEGORY_MEASURES.get(record["category"], [])
    }
    values["mess_datum_woz"] = (
        record["mess_datum_woz"] if record["category"] == "solar" else None
    )
    return {name: value for name, value in values.items() if value is not None}


def to_matrix(rows: Sequence[dict], columns: Sequence[str]) -> np.ndarray:
    return np.array(
        [[row[name] for name in columns] for row in rows], dtype=float
    ).reshape(len(rows), len(columns))


def fit_ridge(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, alpha: float
) -> np.ndarray:
    """Return the intercept and coefficients, fitted by weighted least squares with the L2 penalty as extra rows."""
    sqrt_weights = np.sqrt(weights)
    design_matrix = np.vstack(
        [
            np.c_[np.ones(len(x)), x] * sqrt_weights[:, None],
            np.sqrt(alpha) * np.eye(x.shape[1] + 1)[1:],
        ]
    )
    return np.linalg.lstsq(
        design_matrix, np.r_[y * sqrt_weights, np.zeros(x.shape[1])], rcond=None
    )[0]


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the intercept and coefficients, fitted by damped iteratively reweighted least squares (IRLS)."""
    beta = np.zeros(x.shape[1] + 1)
    for _ in range(70):
        margin = beta[0] + x @ beta[1:]
        p = np.clip(sigmoid(margin), 1e-12, 1 - 1e-12)
        beta = (
            beta
            + fit_ridge(x, margin + (y - p) / (p * (1 - p)), weights * p * (1 - p), 1.0)
        ) / 2
    return beta


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def warning_model(
    training_rows: Sequence[dict],
) -> tuple[list[dict], Callable[[Sequence[dict]], list[float]]] | None:
    """Fit the warning model and return its terms and probability function, or None if either class is missing."""
    labels = np.array([row["ecoli"] > 500 for row in training_rows], dtype=float)
    if len(set(labels)) < 2:
        return None
    weights = np.array(
        [0.5 if row["date"].year == 2024 else 1.0 for row in training_rows]
    )
    feature_names = [
        name
        for name in DOMAIN_FEATURES
        if any(row[name] is not None for row in training_rows)
    ]
    medians = np.array(
        [np.nanmedian(values) for values in to_matrix(training_rows, feature_names).T]
    )

    def impute_missing(rows: Sequence[dict]) -> np.ndarray:
        return np.where(
            np.isnan(to_matrix(rows, feature_names)),
            medians,
            to_matrix(rows, feature_names),
        )

    x = impute_missing(training_rows)
    means = x.mean(axis=0)
    stds = np.where(np.ptp(x, axis=0) > 1e-12, x.std(axis=0), 1.0)
    beta = fit_logistic((x - means) / stds, labels, weights)
    prior_shift = np.log(0.2 / 0.8) - np.log(
        weights @ labels / (weights @ (1 - labels))
    )
    keys = ("feature", "median", "mean", "std", "coef")
    terms = [
        dict(zip(keys, term))
        for term in zip(feature_names, medians, means, stds, beta[1:])
    ]
    return (
        terms,
        lambda rows: sigmoid(
            beta[0] + prior_shift + (impute_missing(rows) - means) / stds @ beta[1:]
        ).tolist(),
    )


def auc(labels: Sequence[bool], scores: Sequence[float]) -> float | None:
    labels = np.array(labels, dtype=bool)
    scores = np.array(scores)
    pairwise_signs = np.sign(scores[labels][:, None] - scores[~labels])
    return float((pairwise_signs.mean() + 1) / 2) if pairwise_signs.size else None


def compute_classification_metrics(
    labels: Sequence[bool], predicted: Sequence[bool]
) -> dict[str, float]:
    labels, predicted = np.array(labels), np.array(predicted)
    is_correct = labels == predicted
    f1_by_class = {
        label: 2
        * is_correct[labels == label].sum()
        / (np.r_[labels, predicted] == label).sum()
        for label in {*labels, *predicted}
    }
    return {
        "accuracy": is_correct.mean(),
        "f1": f1_by_class.get(True, 0.0),
        "macro_f1": np.mean(list(f1_by_class.values())),
        "balanced_accuracy": np.mean(
            [is_correct[labels == label].mean() for label in set(labels)]
        ),
    }
