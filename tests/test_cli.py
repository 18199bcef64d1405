from mansard.cli import main
from mansard.jobs import JOBS
from mansard.sources.datasets import CENSUS, CSV_DATASETS
from mansard.sources.public import build_public_manifest
from mansard.sources.tables import Table
from tests.builders import (
    make_csv_bytes,
    make_housing_file,
    make_programme,
    make_register_file,
    make_sale,
)
from tests.comparison import rows_of


def publish_with_manifest(directory, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (directory / name).write_bytes(content)
    sources = [
        (name, (directory / name).as_uri(), name) for name in [*files, "absent.zip"]
    ]
    (directory / "manifest.csv").write_bytes(
        make_csv_bytes(["source_key", "url", "filename"], sources)
    )


def test_pipeline_runs_end_to_end_from_manifest_to_report(spark, tmp_path, capsys):
    source_files = {
        "valeurs_foncieres.csv.gz": make_register_file(
            [make_sale(), make_sale(), make_sale(nombre_lots="2")]
        ),
        "valeurs_foncieres_error_page.csv.gz": b"<html>",
        "logements_sociaux.csv": make_housing_file([make_programme()]),
    }
    publish_with_manifest(tmp_path, source_files)
    main(["ingest", f"{tmp_path}/manifest.csv", f"{tmp_path}/bronze"])
    main(["clean", f"{tmp_path}/bronze", f"{tmp_path}/silver", "--audit"])
    assert "|transactions|3|1|1|1|" in capsys.readouterr().out.replace(" ", "")
    main(["tables", f"{tmp_path}/bronze", f"{tmp_path}/tables"])
    assert "error_page.csv.gz|transactions|bad_gzip" in capsys.readouterr().out
    main(["run", "district_year_prices", f"{tmp_path}/tables", f"{tmp_path}/out"])
    prices_df = Table(spark, tmp_path / "out/results/district_year_prices").read()
    assert rows_of(prices_df.select("arrondissement", "median_prix_m2")) == [
        (11, 10_000.0)
    ]


def test_public_manifest_has_one_file_per_dataset(spark):
    for dataset in (*CSV_DATASETS, CENSUS):
        assert build_public_manifest(spark).filter(dataset.owns_file()).count() == 1


def test_run_command_writes_job_tables_and_result(spark, awkward_dir, tmp_path):
    main(["run", "district_overview", awkward_dir, str(tmp_path)])
    for table in ("gold/district_overview", "results/district_overview"):
        assert Table(spark, tmp_path / table).read().count() == 20


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)
