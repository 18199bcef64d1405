"""Edge-case input tables. All data, including the corrupt files, is synthetic test data."""

import gzip
import random

from mansard.schemas import HOUSING_COLUMNS, REGISTER_COLUMNS, SALE_COLUMNS
from tests.builders import (
    make_downloads,
    make_housing_file,
    parse_utc_timestamp,
    make_programme,
    make_register_file,
    make_response,
    make_sale,
    make_source,
    make_tombstone,
    make_zip_file,
)

MISSING_VALUES = [None, "", "NA", "#N/A N/A", "-nan"]
EDGE_CASE_NUMBERS = [
    *MISSING_VALUES,
    "0",
    "-5",
    "inf",
    "-Infinity",
    "1,5",
    "12f",
    "0x1p3",
    " 40 ",
    "4e1",
    "+.5",
]
EDGE_CASE_DATES = [
    *MISSING_VALUES,
    "2021-3-5",
    "2022-02-29",
    "15/03/2021",
    "2021-03",
    " 2021-03-05",
    "0000-1-1",
]
EDGE_CASE_TEXTS = [
    *MISSING_VALUES,
    " ",
    'dit "la Halle"; esc. B, 2',
    "sur\r\njardin\n",
    "a\\",
    "é🌱",
    "#1",
]
ARRIVAL_TIMES = [
    "2020-12-31T23:30",
    "2021-01-01T00:00",
    "2021-02-28T23:59",
    "2023-01-01T12:00",
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build the six input tables. Each column's first typical value fills about half the rows."""
    rng = random.Random(seed)

    def sample(
        typical: list, edge_cases: list = MISSING_VALUES, edge_case_rate: float = 0.08
    ):
        if rng.random() < edge_case_rate:
            return rng.choice(edge_cases)
        return str(typical[0] if rng.random() < 0.45 else rng.choice(typical))

    def sample_date() -> str:
        dates = [
            f"{year}-{month:02d}-05"
            for year in range(2021, 2025)
            for month in (3, 4, 12)
        ]
        return sample(dates, EDGE_CASE_DATES)

    def sample_coordinates() -> dict:
        near = [
            (2.35 + east / 900, 48.85 + north / 900)
            for east in range(7)
            for north in range(4)
        ]
        far = [
            (0, 0),
            (180, 10),
            (-179.9999, 10),
            (5, 90),
            (77, 89.9999),
            (48.85, 2.35),
            (2, 91),
        ]
        longitude, latitude = rng.choice(rng.choice([near[:1], near, near, near, far]))
        return {
            "longitude": sample([longitude], EDGE_CASE_NUMBERS, 0.03),
            "latitude": str(latitude),
        }

    def make_register_row(row_id: int) -> dict:
        department = sample(
            ["75", "75", "75", "01", "2A"],
            [*MISSING_VALUES, " 75 ", "075", "75.0", "a/b"],
        )
        communes = (
            ["75117", "75101", "75120"]
            if department == "75"
            else ["01053", "2A004", "1053"]
        )
        edge_case_communes = (
            ["75056", "751-4", "7517 "]
            if department == "75"
            else [*MISSING_VALUES, "751XX"]
        )
        parcels = [f"parcel {index}" for index in range(30)]
        streets = [
            "RUE DES ESSAIS",
            "Rue  des essais ",
            "ALLÉE DU TEST",
            "allée du test",
        ]
        return make_sale(
            sample(
                [f"deed {row_id}"],
                [*MISSING_VALUES, *["big deed"] * 9, f"deed {row_id - 1}"],
                0.2,
            ),
            sample(
                [400_000, *range(200_000, 900_000, 12_345)],
                [*EDGE_CASE_NUMBERS, "1", "9e9"],
            ),
            sample([40, "40.0", 25, 61, 88.5], EDGE_CASE_NUMBERS),
            date_mutation=sample_date(),
            nature_mutation=sample(
                ["Vente"], [*MISSING_VALUES, "vente", "Vente ", "Echange"]
            ),
            adresse_numero=sample([1, 5, 9]),
            adresse_nom_voie=sample(streets, EDGE_CASE_TEXTS),
            code_commune=sample(communes, edge_case_communes),
            code_departement=department,
            id_parcelle=sample(parcels),
            ancien_id_parcelle=rng.choice(parcels) if rng.random() < 0.06 else None,
            lot1_numero=sample([1, 2]),
            nombre_lots=sample([1, "1.0"], [*EDGE_CASE_NUMBERS, "2"]),
            type_local=sample(
                ["Appartement", "Maison"], [*MISSING_VALUES, "Dépendance", "maison"]
            ),
            nombre_pieces_principales=sample(
                [2, "2.0", 1, 3, 4, 7], [*EDGE_CASE_NUMBERS, "2.5", "1e15"]
            ),
            received_at=parse_utc_timestamp(rng.choice(ARRIVAL_TIMES)),
            **sample_coordinates(),
        )

    def make_revision_row(row_id: int) -> dict:
        deed_id = sample(
            ["big deed", *[f"deed {index}" for index in range(780, 830)]], ["", "NA"]
        )
        revision_id = rng.randrange(4)
        if deed_id != "big deed" and rng.random() < 0.2:
            return make_tombstone(revision_id, deed_id)
        overrides = {
            "id_mutation": deed_id,
            "revision_id": revision_id,
            "is_deleted": False,
        }
        return make_register_row(row_id) | overrides

    def make_housing_row() -> dict:
        addresses = [
            "1 rue des Essais",
            "1 Rue des essai",
            "5 rue  des Essais",
            "9 allee du tést",
        ]
        districts = [
            *EDGE_CASE_NUMBERS,
            "2.5",
            "21",
            "75011",
            "1er",
            " paris  16ème",
            "21e",
            "7E",
        ]
        return make_programme(
            sample([f"P{index}" for index in range(60)]),
            sample([17, "17.0", 1, 20], districts, 0.2),
            sample([10, "10.0", 4], [*EDGE_CASE_NUMBERS, "2.5"]),
            adresse=sample([*addresses, "9 allée du Test"], EDGE_CASE_TEXTS),
            code_postal=sample(
                [75017, 75001], [*MISSING_VALUES, " 75003 ", "75021", "Paris"]
            ),
            annee_financement=sample([2022, 2018, 2023], [*EDGE_CASE_NUMBERS, "22"]),
            bailleur=sample(
                ["Régie Fictive", " régie  fictive", "Logis A", "Logis B", "Logis C"]
            ),
            nb_plai=sample([4, "4.0", "4e0"]),
            nb_plus=sample([3, 0], EDGE_CASE_NUMBERS),
            nb_pls=sample([3, "03"]),
            commentaires=sample(["rien"], EDGE_CASE_TEXTS, 0.3),
            date_maj=sample_date(),
            **sample_coordinates(),
        )

    register = [make_register_row(row_id) for row_id in range(800)]
    revisions = [make_revision_row(row_id) for row_id in range(150)]
    housing = [make_housing_row() for _ in range(200)]
    census = [
        {
            "code_commune": code,
            "code_departement": sample([code[:2]], [*MISSING_VALUES, "99"], 0.4),
            "code_region": sample(["R1", "R2"], edge_case_rate=0.3),
            **{
                column: sample(
                    [1000, 120.5, 30], [*MISSING_VALUES, "0", "s", "inf"], 0.15
                )
                for column in (
                    "logements",
                    "residences_principales",
                    "residences_secondaires",
                    "logements_vacants",
                    "appartements",
                )
            },
        }
        for code in [
            "75117",
            "75101",
            "75102",
            "75120",
            "01053",
            "2A004",
            "99999",
            "NA",
            "",
        ]
    ]
    return {
        "register": register + register[:60] + register[:1] * 40,
        "revisions": revisions + revisions[:20],
        "housing": housing
        + [row | {"nb_plai": "4.00"} for row in housing[:40]]
        + [{}, {}],
        "census": census,
        **_make_edge_case_downloads(register, housing),
    }


def _make_edge_case_downloads(
    register: list[dict], housing: list[dict]
) -> dict[str, list[dict]]:
    byte_order_mark = "\ufeff".encode()
    valid_gzip = make_register_file(register[:80])
    valid_csv = gzip.decompress(valid_gzip)
    census_csv = (
        b"code_commune;logements;logements_vacants\n01053;10.5;s\nNA;1;1\n2A004;7\n"
    )
    files = {
        "valeurs_foncieres_usual.csv.gz": valid_gzip,
        "valeurs_foncieres_overlap.csv.gz": make_register_file(
            register[40:160], lineterminator="\r\n"
        ),
        "valeurs_foncieres_reordered.csv.gz": make_register_file(
            register[160:200], SALE_COLUMNS[::-1]
        ),
        "valeurs_foncieres_added: [a] 100%.gz": make_register_file(
            register[:9], ("x", *REGISTER_COLUMNS)
        ),
        "valeurs_foncieres_ragged": gzip.compress(
            byte_order_mark
            + valid_csv
            + b"\n\nshort,2021-01-01\r\n"
            + b"7," * 30
            + b"long"
        ),
        "valeurs_foncieres_two_members.csv.gz": valid_gzip
        + gzip.compress(b"late,2021-01-01\n"),
        "valeurs_foncieres_header.csv.gz": make_register_file([]),
        "valeurs_foncieres_lost.csv.gz": make_register_file(
            register[:9], SALE_COLUMNS[1:]
        ),
        "valeurs_foncieres_cut.csv.gz": valid_gzip[:-3],
        "valeurs_foncieres_latin.csv.gz": gzip.compress(valid_csv + b"d\xe9p\xf4t\n"),
        "valeurs_foncieres_latin_cut.csv.gz": gzip.compress(
            b"d\xe9p\xf4t\n" + valid_csv * 9
        )[:-20],
        "valeurs_foncieres_page.csv.gz": b"<html>Service unavailable</html>",
        "valeurs_foncieres_void.csv.gz": gzip.compress(b""),
        "valeurs_foncieres_null.csv.gz": None,
        "logements_sociaux_usual.csv": make_housing_file(housing[:80]),
        "logements_sociaux_overlap.csv": byte_order_mark
        + make_housing_file(housing[40:120], lineterminator="\r\n"),
        "logements_sociaux_reordered.csv": make_housing_file(
            housing[:50], HOUSING_COLUMNS[::-1]
        ),
        "logements_sociaux_lost.csv": make_housing_file(
            housing[:9], HOUSING_COLUMNS[6:]
        ),
        "logements_sociaux_labels.csv": (
            b"a.b;`c`;;ARRONDISSEMENT;Arrondissement;a.b\n1;2;3;4;5;6\n7"
        ),
        "logements_sociaux_header.csv": make_housing_file([]),
        "logements_sociaux_long.csv": make_housing_file(housing[:9]) + b";" * 16,
        "logements_sociaux_latin.csv": make_housing_file([]).decode().encode("latin-1"),
        "logements_sociaux_page.csv": b"<html>\n<p>Service unavailable</p>\n</html>",
        "logements_sociaux_blank.csv": b"\n\n",
        "logements_sociaux_empty.csv": b"",
        "recensement_logement_a.zip": make_zip_file(
            {"note.txt": b"\xe9", "a.csv": census_csv, "d/B.CSV": census_csv}
        ),
        "recensement_logement_b.zip": make_zip_file(
            {
                "a.csv": census_csv.replace(b"7", b"8"),
                "latin.csv": census_csv + b"\xe9",
                "none.csv": b"",
            }
        ),
        "recensement_logement_cut.zip": make_zip_file({"a.csv": census_csv})[:-9],
        "recensement_logement_flipped.zip": make_zip_file(
            {"a.csv": census_csv}
        ).replace(b"10.5", b"11.5"),
        "recensement_logement_empty.zip": b"",
        "_notes.txt": b"of no dataset",
        "../valeurs_foncieres_outside.csv.gz": valid_gzip,
        "..": b"a folder",
        "n" * 300: b"too long a name",
    }
    tables = make_downloads(files)
    tables["manifest"] += [
        make_source("first", "shared"),
        make_source("second", "shared"),
        make_source("third", "shared"),
        make_source("alias", "same url", "https://host.example/second"),
        make_source("stale", "stale"),
        make_source("silent", "never answered"),
    ]
    tables["responses"] += [
        make_response(101, "first", b"1"),
        make_response(103, "second", b"old", at="2025-12-01"),
        make_response(104, "second", None, status=None, at="2025-12-02"),
        make_response(102, "second", b"2"),
        make_response(105, "third", b"part", status=206),
        make_response(106, "stale", b"kept"),
        make_response(107, "stale", b"gone", status=404),
        make_response(108, "unlisted", b"?"),
    ]
    return tables
