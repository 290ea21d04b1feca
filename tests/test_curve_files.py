"""Load curves read from exported CSV files. All files are made up for the test."""

from gridcost.operators.readings import active_power_readings
from gridcost.sources.curve_files import read_curve_files


def test_columns_are_bound_by_name_and_unusable_files_reported(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Identifiant PRM;Horodate;Grandeur physique;Valeur;Pas\n"
        "007;2024-01-01 00:00:00;PA;1000;PT30M\n"
        '"0;""7\n";2024-01-01 00:30:00;PA;0500;PT30M\n'
        "007;2024-01-01 01:00:00;PA; 9;PT30M\n"
    )
    (tmp_path / "b.csv").write_text(
        "Valeur;Pas;Nature;Horodate;Identifiant PRM;Grandeur physique\n2000;PT10M;B;2024-01-02 00:00:00;008;PA\n"
    )
    (tmp_path / "short.csv").write_text("Identifiant PRM;Horodate;Grandeur physique;Pas\n1;2024-01-01 00:00:00;PA;PT5M\n")
    (tmp_path / "binary.csv").write_bytes(bytes([0, 255, 254, 200, 10]) * 40)
    (tmp_path / "empty.csv").write_text("")
    raw, skipped = read_curve_files(spark, str(tmp_path))
    assert {(r.meter_id, r.value) for r in raw.collect()} == {
        ("007", "1000"),
        ('0;"7\n', "0500"),
        ("007", " 9"),
        ("008", "2000"),
    }
    assert {(r.path.rsplit("/", 1)[1], r.reason) for r in skipped.collect()} == {
        ("short.csv", "missing columns: Valeur"),
        ("binary.csv", "not UTF-8 text"),
        ("empty.csv", "empty file"),
    }
    assert {(r.meter_id, r.watts) for r in active_power_readings(raw).collect()} == {
        ("007", 1000),
        ('0;"7\n', 500),
        ("008", 2000),
    }


def test_folder_without_a_usable_file_has_no_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x;y\n1;2\n")
    raw, skipped = read_curve_files(spark, str(tmp_path))
    assert raw.count() == 0 and skipped.count() == 1
