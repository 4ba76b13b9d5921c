"""Small synthetic tables for edge-case tests.

The tables include nulls and NaNs, rows with only a key, all-null and constant columns, extreme
keys and values, duplicate rows, and skew (one point, parcel or answer fills a third of its table).
"""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tabsift.sources import tables

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}


def write_edge_case_tables(output_dir: str) -> None:
    rng = np.random.default_rng(12)
    rows_by_table = {
        tables.PARCELS: _generate_parcels(rng),
        tables.SALES: _generate_sales(rng),
        tables.CUSTOMERS: _generate_customers(rng),
        tables.SURVEY: _generate_survey_answers(rng),
        tables.FLOWERS: _generate_flowers(rng),
    }
    for name, description_col in tables.CODE_TABLES.items():
        codes = {1: None, 2: 'Quoted, "é"', 261: "Single Family Residential"}
        rows_by_table[name] = [
            {f"{name}id": code, description_col: text} for code, text in codes.items()
        ]
    for name, rows in rows_by_table.items():
        fields = [field.split() for field in tables.SCHEMAS[name].split(",")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        pq.write_table(
            pa.Table.from_pylist(rows, schema), tables.get_table_path(output_dir, name)
        )


def _with_gaps(row: dict, rng: np.random.Generator, missing_rate: float = 0.03) -> dict:
    """Randomly null out fields after the first (the key), in place. Floats may become NaN."""
    for column in list(row)[1:]:
        if rng.uniform() < missing_rate:
            row[column] = (
                np.nan
                if isinstance(row[column], float) and rng.uniform() < 0.5
                else None
            )
    return row


def _generate_parcels(rng: np.random.Generator) -> list[dict]:
    rows = [{"parcelid": 2**63 - 1, "id": -1}]
    for i in range(400):
        area, land_value = np.round(rng.lognormal([7.4, 12], [0.4, 0.9]))
        structure_value = round(area * rng.uniform(60, 140), 0)
        lat_offset, lon_offset = (
            (0.0, 0.0) if i % 3 == 0 else np.round(rng.normal(size=2) * 3e5)
        )
        parcel = {
            "parcelid": i - 5,
            "propertylandusetypeid": 261 if i % 10 else 999,
            "fips": rng.choice([6037.0, 6059.0, 6111.0, 6999.0]),
            "latitude": 34e6 + lat_offset,
            "longitude": -118e6 + lon_offset,
            "bathroomcnt": round(area / 400 + rng.normal()) / 2,
            "bedroomcnt": round(area / 600 + rng.uniform(), 0),
            "calculatedfinishedsquarefeet": 20.0 if i == 7 else area,
            "lotsizesquarefeet": 9e6 if i == 11 else round(area * rng.uniform(2, 6), 0),
            "propertycountylandusecode": rng.choice(["0100", "122", "?", ""]),
            "rawcensustractandblock": 6.037e7 + rng.uniform(0, 9e3),
            "landtaxvaluedollarcnt": land_value,
            "structuretaxvaluedollarcnt": structure_value,
            "taxvaluedollarcnt": land_value + structure_value,
            "taxamount": (land_value + structure_value) * rng.uniform(0.01, 0.014),
            "yearbuilt": round(rng.uniform(1900, 2016), 0),
            "assessmentyear": 2016.0,
            "roomcnt": rng.choice([0.0, -0.0]),
        }
        rows.append(_with_gaps(parcel, rng) | {"id": i})
    return rows


def _generate_sales(rng: np.random.Generator) -> list[dict]:
    dates = [f"2017-{month:02}-15" for month in range(1, 13)]
    dates += ["2017/12/31", "2018-01-01", "2017-02-30", "?"]
    rows = [
        {
            "parcelid": parcel_id,
            "logerror": rng.standard_t(2) / 20,
            "transactiondate": rng.choice(dates),
        }
        for parcel_id in [*range(-5, 410), *[1] * 220]
    ]
    return [_with_gaps(row, rng) for row in rows] + rows[:25]


def _generate_customers(rng: np.random.Generator) -> list[dict]:
    rows = [{"customer_id": -(2**63)}]
    segments = [
        (25, 20, 80, "bus"),
        (55, 25, 20, "foot"),
        (33, 100, 85, "valet"),
        (45, 105, 15, "car"),
    ]
    for i in range(600):
        *centroid, transportation = segments[i % 4]
        age, income, score = np.round(centroid + rng.normal(size=3) * 7).astype(int)
        use_defaults = i % 3 == 0
        customer = {
            "customer_id": 2**62 + i,
            "gender": rng.choice(["Male", "Female", "male", "?"]),
            "age": age,
            "annual_income": 50 if use_defaults else 260 if i == 2 else income,
            "spending_score": 50 if use_defaults else score,
            "transportation": "tram's `end`" if use_defaults else transportation,
            "accompanying_individuals": rng.integers(4),
            "wedding_band": bool(age > 40),
        }
        rows.append(_with_gaps(customer, rng))
    return rows


def _generate_survey_answers(rng: np.random.Generator) -> list[dict]:
    rows = [{"respondent": 0}]
    free_text_years = [
        "Less than 1 year",
        "More than 50 years",
        "07",
        "999999999",
        "about 10",
        " 7",
        "",
    ]
    for i in range(1, 300):
        start_age, years = rng.integers([8, 1], [25, 30])
        answer = {
            "respondent": i // 2,
            "age": (
                np.nan if i % 5 == 0 else 333.0 if i == 3 else float(start_age + years)
            ),
            "age1stcode": "Younger than 5 years" if i % 40 == 0 else str(start_age),
            "yearscode": str(years),
            "yearscodepro": (
                rng.choice(free_text_years) if i % 7 == 0 else str(years // 2)
            ),
            "gender": rng.choice(["Man", "Woman", "?"]),
            "employment": "Full time",
            "devtype": "Testing;Web pages",
        }
        rows.append(answer if i == 1 else _with_gaps(answer, rng))
    return rows + [rows[1]] * 150


def _generate_flowers(rng: np.random.Generator) -> list[dict]:
    rows = [{"specimen_id": 0}]
    columns = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
    for i in range(1, 200):
        measurements = np.round(
            np.array([5, 3, 1.5, 0.3]) + i % 3 * 1.6 + rng.normal(size=4) * 0.3, 1
        )
        measurements[2] *= 10 if i == 9 else 1
        species = "Minor" if i % 50 == 0 else ["minor", "media", "major"][i % 3]
        flower = {
            "specimen_id": i,
            **dict(zip(columns, measurements)),
            "species": species,
        }
        rows.append(_with_gaps(flower, rng))
    return rows
