"""Line parsers on numbers, line ends and ranges that real uploads bring."""

from __future__ import annotations

from riskframe.sources import delimited


def test_csv_numbers(spark):
    lines = ["i,age,ratio", "1,40,9.1e-05", "2,99999999999,0.5", "3,NA,.5", "4,4x,1", '5,"41",2\r', "6,42,1\r\r"]
    df = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    found = delimited.parse_csv_with_header(df, {"age": "int", "ratio": "double"}).orderBy("line_no").collect()
    # The last line keeps one of its two carriage returns, which trimming leaves in place.
    assert [(r.is_bad, r.age, r.ratio) for r in found] == [
        (False, 40, 9.1e-05), (True, None, None), (False, None, 0.5), (True, None, None), (False, 41, 2.0), (True, None, None),
    ]


def test_tsv_numbers(spark):
    lines = ["1\t2.5", "1\t1e3\r", "?\t2\r\r", "99999999999\t1", "1\t?", "", None]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    found = delimited.parse_tsv(df, ["a", "b"], ["int", "double"]).orderBy("line_no").collect()
    assert [(r.a, r.b) for r in found] == [(1, 2.5), (1, 1000.0), (None, None), (None, None), (1, None), (None, None), (None, None)]
    assert [r.is_bad for r in found[:6]] == [False, False, True, True, False, True]
