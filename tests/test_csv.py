"""Wide CSV tables as long cells."""

from __future__ import annotations

from panelforge.sources.csv import csv_fields, read_wide_rows


def test_wide_rows_of_very_many_columns(spark, tmp_path):
    width = 21_000
    names = ",".join(f'"County {i}, Somewhere"' for i in range(width))
    (tmp_path / "wide_2012.csv").write_text(f"{names}\n" + ",".join(["1"] * width) + "\n" + ",".join(map(str, range(width))) + "\n")
    (tmp_path / "narrow_2013.csv").write_text('a,"b ""x"""\n1,2\n,"3,5"\n')
    cells = {(r.source_file, r.column_name): r.value for r in read_wide_rows(spark, str(tmp_path), keep="row = 2").collect()}
    assert len(cells) == width + 2
    assert cells["wide_2012.csv", "County 20999, Somewhere"] == "20999"
    assert cells["narrow_2013.csv", "a"] is None and cells["narrow_2013.csv", 'b "x"'] == "3,5"


def test_csv_fields_split_at_unquoted_commas(spark):
    cases = {
        '"a ""q"" x",,"",z': ["a \"q\" x", None, None, "z"],
        ' a , "b"': [" a ", ' "b"'],
        '"abc"d,e"f,g': ['"abc"d', 'e"f', "g"],
        ",a": [None, "a"],
        'a,"left open,b': ["a", "left open,b"],
        "": [None],
    }
    lines = spark.createDataFrame([(line,) for line in cases], "line string")
    assert {r.line: r.fields for r in lines.select("line", csv_fields("line").alias("fields")).collect()} == cases
