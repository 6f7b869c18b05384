import pytest
from pyspark.sql import Row

from rowcraft.functions.catalog import flagged_positions
from rowcraft.operators import weather as W
from rowcraft.plans.ingest import similar_movies_from_text
from rowcraft.sources import text
from rowcraft.sources.csv import scan_csv_header, sink_csv_single
from rowcraft.sources.text import scan_delimited, scan_item_catalog, scan_text_lines
from tests.oracle import rows_of_spark

FIELDS = {"user_id": (0, "bigint"), "item_id": (1, "bigint"), "rating": (2, "double")}


def _write(tmp_path, name, data: bytes):
    d = tmp_path / name
    d.mkdir()
    (d / "part-0.txt").write_bytes(data)
    return str(d)


def test_delimited_extra_fields_parse(spark, tmp_path):
    p = _write(tmp_path, "ok", b"1\t10\t4.5\t881250949\textra\n2\t20\t3\n")
    assert sorted(rows_of_spark(scan_delimited(spark, p, "\t", FIELDS))) == [(1, 10, 4.5), (2, 20, 3.0)]


@pytest.mark.parametrize("line", [b"1\t10", b"1\tten\t4.0", b"1\t10\t"])
def test_delimited_short_or_bad_record_fails(spark, tmp_path, line):
    p = _write(tmp_path, "bad", b"1\t10\t4.0\n" + line + b"\n")
    with pytest.raises(Exception):
        scan_delimited(spark, p, "\t", FIELDS).collect()


def test_catalog_lenient_decoding_short_lines_and_last_line_wins(spark, tmp_path):
    # Made-up catalog lines; the second title holds a lone Latin-1 byte (0xE9), invalid as UTF-8.
    data = b"1|Old Title|x|y|z|0|1\n2|Caf\xe9 (1999)|x|y|z|1|0\njunk\n1|New Title|x|y|z|1|1\n"
    p = _write(tmp_path, "cat", data)
    got = {r.item_id: (r.title, list(r.genres)) for r in scan_item_catalog(spark, p, "|", with_genres=True).collect()}
    assert got == {1: ("New Title", [0, 1]), 2: ("Caf� (1999)", [0])}


def test_catalog_double_colon_without_genres(spark, tmp_path):
    p = _write(tmp_path, "cat2", "7::Amélie (2001)::Comedy|Romance\n8::X::Drama\n".encode())
    got = sorted(rows_of_spark(scan_item_catalog(spark, p, "::")))
    assert got == [(7, "Amélie (2001)"), (8, "X")]


def test_text_lines(spark, tmp_path):
    p = _write(tmp_path, "lines", b"a b\n\nc\n")
    assert [r.line for r in scan_text_lines(spark, p).collect()] == ["a b", "", "c"]


def test_csv_sink_single_file_then_error(spark, tmp_path):
    df = spark.createDataFrame([Row(**{"Hotel name": " Circus ", "Traveler type": "Solo", "count": 3})])
    out = str(tmp_path / "report")
    sink_csv_single(df, out)
    files = [f for f in (tmp_path / "report").iterdir() if f.name.startswith("part-")]
    assert len(files) == 1 and files[0].read_text().splitlines()[0] == "Hotel name,Traveler type,count"
    back = scan_csv_header(spark, out, sep=",").collect()
    assert [tuple(r) for r in back] == [(" Circus ", "Solo", "3")]
    with pytest.raises(Exception):
        sink_csv_single(df, out)


def test_genre_flag_positions(spark):
    df = spark.createDataFrame([([0, 1, 0, 1],), ([0, 0],), ([],)], "f array<int>")
    assert [list(r[0]) for r in df.select(flagged_positions(df.f)).collect()] == [[1, 3], [], []]


def test_precipitation_station_without_prcp_is_absent(spark):
    df = spark.createDataFrame(
        [("A", "d1", "PRCP", 0), ("A", "d2", "PRCP", 305), ("B", "d1", "TMAX", 20)],
        "station_id string, obs_date string, entry_type string, value int",
    )
    assert rows_of_spark(W.max_precipitation_by_station(df)) == [("A", 305, "A max precipitation: 305")]


def test_a_bad_token_fails_whatever_the_ansi_setting(spark):
    lines = spark.createDataFrame([("1 2 x3",)], "line string")
    catalog = spark.createDataFrame([("one|Title|", 1)], "line string, n long")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            with pytest.raises(Exception, match="bad vertex id: x3"):
                text.adjacency_edges(lines).collect()
            with pytest.raises(Exception, match="bad item id: one"):
                text.parse_catalog(catalog, "|", False, order_col="n").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_similar_movies_parse_the_ratings_once(spark, tmp_path):
    (tmp_path / "ratings").mkdir()
    lines = [f"{user}::{item}::{1 + (user + item) % 2}::0" for user in range(9) for item in (1, 2)]
    (tmp_path / "ratings" / "part").write_text("\n".join(lines))
    (tmp_path / "movies").write_text("1::One::Drama\n2::Two::Drama")
    found = similar_movies_from_text(spark, f"{tmp_path}/ratings", f"{tmp_path}/movies", 1, score_above=0.1, strength_above=8)
    (tmp_path / "ratings" / "part").write_text("no rating")
    assert [(r.item_id, r.title, r.strength) for r in found.collect()] == [(2, "Two", 9)]
