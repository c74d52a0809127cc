"""Raw text files read in several splits."""

from __future__ import annotations

from tests import golden
from tripcube.plans.build import CubeBuild
from tripcube.plans.landing import land_raw_files
from tripcube.session import new_work_dir
from tripcube.sources import landed
from tripcube.sources.text_files import read_text_lines


def test_files_read_by_glob_keep_their_line_numbers(spark, tmp_path):
    lines = [golden.TRIP_HEADER, *golden.TRIPS]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "b.csv").write_bytes(("\n".join(lines[:3]) + "\n").encode())
    (tmp_path / "other.txt").write_text("no trip\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        read = read_text_lines(spark, f"{tmp_path}/*.csv")
        got = sorted((r.source_file[-5:], r.line_no, r.line) for r in read.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == [("a.csv", i, x) for i, x in enumerate(lines)] + [("b.csv", i, x) for i, x in enumerate(lines[:3])]
    assert CubeBuild(spark, read, golden.weather_lines(spark)).enriched.count() == 7 + 2


def test_raw_files_land_as_tables(spark, tmp_path):
    """Made up: a folder name with signs that paths escape, and lines with quotes, blanks and a lone carriage return."""
    lines = ["VendorID,x", "", '1,"a", b ,', "2,\tc\rd", "", "é "]
    (tmp_path / "trips" / "2015 +1%").mkdir(parents=True)
    (tmp_path / "trips" / "2015 +1%" / "a.csv").write_bytes("".join(x + "\r\n" for x in lines).encode())
    (tmp_path / "trips" / "notes.txt").write_text("no trip\n")
    (tmp_path / "weather").mkdir()
    (tmp_path / "weather" / "w.txt").write_bytes(b"USAF WBAN\n  1 2\t3  \n")
    out = f"{new_work_dir(spark, 'test')}/landed"
    got = land_raw_files(spark, f"{tmp_path}/trips", f"{tmp_path}/weather", out)
    want = [("trip", "2015 +1%/a.csv", i, x) for i, x in enumerate(lines)]
    want += [("weather", "w.txt", 0, "USAF WBAN"), ("weather", "w.txt", 1, "  1 2\t3  ")]
    assert sorted(tuple(r)[:4] for r in got.collect()) == want
    assert landed.trip_lines(spark, out).count() == 6 and landed.weather_lines(spark, out).count() == 2
