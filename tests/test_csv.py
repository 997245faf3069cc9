import pytest

from tests.build import INFINITY, count_rows, create_df, staged, trip, values
from tripmill import RunRequest, Sources, run
from tripmill.plans.maintenance import export_staged
from tripmill.plans.tables import LOOKUP
from tripmill.schemas import PAYMENT_LOOKUP_SCHEMA, STAGED_SCHEMA
from tripmill.sources.csv_files import read_csv
from tripmill.sources.lookups import load_seed
from tripmill.warehouse.export import write_csv

# Synthetic names covering values that are often corrupted in a CSV round trip.
EDGE_CASE_STRINGS = [
    "",
    " ",
    " a\t",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "#x",
    "null",
    "fête🚕",
]

HEADER = "payment_type_id,payment_type_name\n"
LOOKUP_ONLY = RunRequest(start_from="lookup", downstream=False)


def test_lookup_names_round_trip_through_csv(spark, tmp_path):
    lookup_df = create_df(
        spark, PAYMENT_LOOKUP_SCHEMA, enumerate([*EDGE_CASE_STRINGS, None])
    )
    write_csv(lookup_df, str(tmp_path / "lookup"))
    assert count_rows(load_seed(spark, str(tmp_path / "lookup"))) == count_rows(
        lookup_df
    )


def test_loads_csv_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "lookup.csv").write_text(
        f"{HEADER}1,card\n2,cash\n", encoding="utf-8-sig", newline="\r\n"
    )
    assert set(count_rows(load_seed(spark, str(tmp_path / "lookup.csv")))) == {
        (1, "card"),
        (2, "cash"),
    }


def test_malformed_csv_leaves_lookup_table_unchanged(warehouse, tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_text(f"{HEADER}1,card\n")
    run(warehouse, LOOKUP_ONLY, Sources(payment_lookup=str(path)))
    for content in (
        f"{HEADER}2,cash,extra\n",
        f"{HEADER}2\n",
        f"{HEADER}2.5,cash\n",
        "name,id\n2,cash\n",
    ):
        path.write_text(content)
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            run(warehouse, LOOKUP_ONLY, Sources(payment_lookup=str(path)))
    assert values(warehouse.table(LOOKUP).read(), "payment_type_name") == ["card"]


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    export_dir = tmp_path / "export"
    export_staged(staged(spark, [trip("2022-06-01")]), str(export_dir))
    edge_case_values = {
        "trip_distance": None,
        "extra": 0.1 + 0.2,
        "mta_tax": 5e-324,
        "tip_amount": -INFINITY,
    }
    trips_df = staged(
        spark,
        [
            trip(
                "2023-03-12 02:30:00.000001", payment_type_name=name, **edge_case_values
            )
            for name in EDGE_CASE_STRINGS
        ],
    )

    manifest_df = export_staged(trips_df, str(export_dir))
    assert count_rows(read_csv(spark, str(export_dir), STAGED_SCHEMA)) == count_rows(
        trips_df
    )
    assert set(
        count_rows(manifest_df, "payment_type_name", "row_count", "null_distance_rows")
    ) == {(n, 1, 1) for n in EDGE_CASE_STRINGS}
    assert [path.parent.name for path in export_dir.glob("*/*.csv.gz")] == [
        "pickup_month=2023-03-01"
    ]


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not an export")
    with pytest.raises(FileExistsError):
        export_staged(staged(spark, [trip("2022-06-01")]), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
