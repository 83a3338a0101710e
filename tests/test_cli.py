"""Tests for the command-line interface. All malformed export lines are synthetic."""

from urllib.parse import unquote

import pytest
from tests.shops import HEADER, make_export_line
from tillmark.cli import main
from tillmark.plans.ingest import IncrementalExportLoader
from tillmark.sources.csv_files import scan_csv
from tillmark.sources.versions import read_parquet

_TABLES = {
    "purchases": "purchases",
    "feed": "purchase_feed",
    "corrections": "purchase_corrections",
}


def test_prepare_command(spark, tmp_path, capsys):
    lines = [
        HEADER,
        make_export_line(returns=""),
        make_export_line(purchase_date="soon", churn=1),
        make_export_line(quantity="two"),
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    main(
        [
            "prepare",
            "--exports",
            str(tmp_path / "raw.csv"),
            "--output",
            str(tmp_path / "out"),
        ]
    )

    assert "50.00%" in capsys.readouterr().out
    output_lines = {
        line
        for path in tmp_path.glob("out/prepared/*.csv")
        for line in path.read_text().splitlines()
    }
    assert output_lines == {
        "Customer ID,Purchase Date,Product Category,Product Price,Quantity,Total Purchase Amount,Payment Method,"
        "Customer Age,Returns,Gender,Churn,Customer Lifetime Value (CLV)",
        "7,2023-06-01 10:00:00,Books,10.0,2,20.0,Card,30,0.0,Female,0,120.0",
        "7,,Books,10.0,2,20.0,Card,30,0.0,Female,1,120.0",
    }
    assert read_parquet(spark, str(tmp_path / "out/quarantine")).collect() == [
        (1, 4, "bad_number", lines[3])
    ]
    assert read_parquet(spark, str(tmp_path / "out/unreadable_dates")).collect() == [
        (1, 3, 7, "soon")
    ]


def test_prepare_command_reads_multiline_records(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        HEADER + "\n" + make_export_line(payment_method='"Card,\nthen cash"')
    )
    main(
        [
            "prepare",
            "--exports",
            str(tmp_path / "raw.csv"),
            "--output",
            str(tmp_path / "out"),
            "--multiline",
        ]
    )
    assert (
        scan_csv(spark, str(tmp_path / "out/prepared")).first()["Payment Method"]
        == "Card,\nthen cash"
    )


def test_ingest_command_loads_each_csv_once_regardless_of_filename(spark, tmp_path):
    (tmp_path / "in").mkdir()
    command = [
        "ingest",
        f"--exports={tmp_path}/in",
        f"--folder={tmp_path}/job",
        f"--snapshot={tmp_path}/all",
    ]
    for new_files in ({"m [1].csv": 1}, {"a.csv": 2, "b 50%.csv": 1}, {}):
        for filename, customer_id in new_files.items():
            (tmp_path / "in" / filename).write_text(
                f"{HEADER}\n{make_export_line(customer_id=customer_id)}\n"
            )
        main(command)
    snapshot_df = read_parquet(spark, f"{tmp_path}/all").select(
        "file_id", "customer_id"
    )
    assert sorted(snapshot_df.collect()) == [(1, 1), (2, 2)]
    duplicates_df = (
        IncrementalExportLoader(spark, f"{tmp_path}/job")
        .ledger(with_paths=True)
        .where("duplicate_of = 1")
    )
    assert [
        unquote(row.path).rpartition("/")[2] for row in duplicates_df.collect()
    ] == ["b 50%.csv"]


def test_query_command_writes_result(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "--name",
            "business_metrics",
            "--data-dir",
            odd_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert read_parquet(spark, str(tmp_path)).count() == 1


def test_list_command_prints_query_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        "lifetime value" in descriptions["customer_clv"]
        and "None" not in descriptions.values()
    )


@pytest.mark.usefixtures("spark")
def test_missing_input_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "prepare",
                "--exports",
                str(tmp_path / "absent.csv"),
                "--output",
                str(tmp_path),
            ]
        )
    assert "nothing at" in capsys.readouterr().err
