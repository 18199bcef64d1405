"""Test address resolution on synthetic addresses with known ground-truth buildings."""

from mansard.plans.spatial.buildings import address_resolution, resolve_addresses
from mansard.sources import inputs
from tests.brute_force import run_specification
from tests.builders import make_dataframe, make_programme, make_sale


def sale_at_address(
    house_number: str | None, street: str, commune: str = "75111"
) -> dict:
    return make_sale(
        adresse_numero=house_number, adresse_nom_voie=street, code_commune=commune
    )


def test_matches_spelling_variants_without_merging_distinct_buildings(
    spark, either_route
):
    streets = [
        "AVENUE SAINT-ÉLOI DES CŒURS",
        "RUE DES MARES",
        "RUE DES GARES",
        "RUE DU 8 MAI",
    ]
    register = [
        sale_at_address(str(number), street)
        for street in streets
        for number in range(1, 6)
    ] + [
        sale_at_address("1", "AV ST ELOI DES COEURS"),
        sale_at_address("1", "Avenue  Saint-Éloi des Cœurs\nfond de cour"),
        sale_at_address("1", 'AVENUE SAINT-ÉLOI DES CŒURS, RÉSIDENCE "A"'),
        sale_at_address("1", "RUE DES MARES", "75112"),
        sale_at_address("1", "RUE DES MARES", "01053"),
        sale_at_address("1", "R DES MARES", "1053"),
        sale_at_address(None, "RUE DES MARES"),
    ]
    housing = [
        make_programme(adresse="1, av. Saint-Éloi des Cœur"),
        make_programme(
            adresse="01 bis avenue Saint-Éoli des Coeurs; esc. B", district="11e"
        ),
        make_programme(adresse="1 rue du 9 mai"),
        make_programme(adresse="1 rue des Gares", district=None, code_postal="75011"),
        make_programme(adresse="2 rue des Gares", district="hors ville"),
    ]
    resolved = resolve_addresses(
        make_dataframe(spark, inputs.register, register),
        make_dataframe(spark, inputs.housing, housing),
    ).toPandas()

    cluster_sizes = (
        resolved.groupby(["house_number", "street", "building_id"]).size().droplevel(2)
    )
    assert sorted(cluster_sizes["1"].items()) == [
        ("AVENUE SAINT ELOI DES COEURS", 6),
        ("RUE DES GARES", 2),
        ("RUE DES MARES", 1),
        ("RUE DES MARES", 1),
        ("RUE DES MARES", 2),
        ("RUE DU 8 MAI", 1),
        ("RUE DU 9 MAI", 1),
    ]
    assert resolved["typo_corrected"].sum() == 2
    unmatched = resolved[resolved["building_id"].isna()]
    assert sorted(unmatched["address"]) == ["2 rue des Gares", "RUE DES MARES"]


def test_uses_parcels_and_coordinates_to_confirm_reject_and_infer_matches(spark):
    def make_geocoded_sale(
        parcel: str, latitude: float, house_number: str | None, street: str
    ) -> dict:
        location = {
            "id_parcelle": parcel,
            "longitude": "2.35",
            "latitude": str(latitude),
        }
        return sale_at_address(house_number, street) | location

    register = [
        make_geocoded_sale("lille", 48.82, "1", "RUE DE LILLE"),
        make_geocoded_sale("ville", 48.875, "1", "RUE DE VILLE"),
        *[
            make_geocoded_sale(f"haute {n}", 48.85, str(n), "RUE HAUTE")
            for n in (10, 11, 12)
        ],
        make_geocoded_sale("nearby", 48.851, "12", "RUE HAUTEE"),
        *[
            make_geocoded_sale(f"pont {n}", 48.85, str(n), "RUE DU PONT")
            for n in range(1, 5)
        ],
        *[
            make_geocoded_sale(f"pont {n}", 48.85, str(n), "RUE DU PONS")
            for n in range(1, 4)
        ],
        make_geocoded_sale("haute 12", 48.85, None, "RUE HAUTE"),
        *[
            make_geocoded_sale(parcel, 48.85, None, "8 MAI 1945")
            for parcel in ("field", "meadow")
        ],
    ]
    housing = [
        make_programme(adresse="Bât. A, 12 rue Haute"),
        make_programme(adresse="8 mai 1945"),
    ]
    resolved = resolve_addresses(
        make_dataframe(spark, inputs.register, register),
        make_dataframe(spark, inputs.housing, housing),
    ).collect()
    building_ids = {row.address: row.building_id for row in resolved}

    assert building_ids["1 RUE DE LILLE"] != building_ids["1 RUE DE VILLE"]
    assert building_ids["1 RUE DU PONS"] == building_ids["1 RUE DU PONT"]
    for variant in ("12 RUE HAUTEE", "Bât. A, 12 rue Haute", "RUE HAUTE"):
        assert building_ids[variant] == building_ids["12 RUE HAUTE"] is not None
    date_street_rows = [row for row in resolved if row.street == "8 MAI 1945"]
    assert [row.house_number for row in date_street_rows] == [None] * 3
    assert len({row.building_id for row in date_street_rows} - {None}) == 2


def test_row_counts_reconcile_with_non_null_source_addresses(spark, awkward_dir):
    resolved = address_resolution(spark, awkward_dir).toPandas()
    assert not resolved.duplicated(
        ["source", "code_commune", "address", "id_parcelle"]
    ).any()
    counts_by_source = resolved.groupby("source")["n_rows"].sum().to_dict()
    assert counts_by_source == {
        "register": run_specification("register_rows", awkward_dir)[
            "adresse_nom_voie"
        ].count(),
        "social_housing": run_specification("housing_rows", awkward_dir)[
            "adresse"
        ].count(),
    }
