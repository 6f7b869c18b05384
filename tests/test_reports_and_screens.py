"""Subtotals, heat waves, names in lines, near-equal titles and association rules, against SQL or brute force."""

import itertools
import random

from rowcraft.operators import baskets, names, near_titles
from rowcraft.plans import movies, records, text, weather
from tests.oracle import assert_same, rows_of_spark, rows_of_sql


def test_hotel_score_report(spark, sf0001, odd, tmp_path):
    for name, d in (("a", sf0001), ("b", odd)):
        assert_same(records.hotel_score_report(spark, d, f"{tmp_path}/{name}"), d, records.HOTEL_SCORE_REPORT_SQL)
        assert len([p for p in (tmp_path / name).iterdir() if p.suffix == ".csv"]) == 1


def test_station_heat_waves(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(weather.station_heat_waves(spark, d), d, weather.STATION_HEAT_WAVES_SQL)
    assert weather.station_heat_waves(spark, sf001).count() > 0


def test_heat_waves_cross_months_and_skip_impossible_days(spark):
    days = ["20230130", "20230131", "20230201", "20230201", "20230203", "20230230", "x", "20230204"]
    rows = [("s", d, "TMAX", 300 + i, None) for i, d in enumerate(days)] + [("s", "20230202", "TMAX", 400, "X")]
    df = spark.createDataFrame(rows, "station_id string, obs_date string, entry_type string, value int, q_flag string")
    (wave,) = weather.W.heat_waves(df).collect()
    assert (str(wave.start_date), str(wave.end_date), wave.n_days, wave.max_temp_f) == ("2023-01-30", "2023-02-01", 3, 86.54)


def test_lines_naming_people(spark, sf0001, odd):
    for d in (sf0001, odd):
        assert_same(text.lines_naming_people(spark, d), d, text.LINES_NAMING_PEOPLE_SQL)


def test_names_within_names_and_blocks(spark):
    lines = spark.createDataFrame([(1, "Annabel met Ann, not ann"), (2, "João"), (3, ""), (4, None), (5, "An Bel")], "n int, line string")
    listed = spark.createDataFrame([(n,) for n in [" Ann ", "Anna", "bel", "Bel", "An", "Ann", "João", "\t", "", None, "An Bel"]], "name string")
    want = [(1, "An"), (1, "Ann"), (1, "Anna"), (1, "bel"), (2, "João"), (5, "An"), (5, "An Bel"), (5, "Bel")]
    for size in (1 << 20, 100):
        assert sorted(rows_of_spark(names.lines_with_names(lines, names.distinct_names(listed), size))) == want
    assert names.lines_with_names(lines, names.distinct_names(listed.limit(0))).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_texts_equal_comparing_all(spark):
    rng = random.Random(8)
    texts = {"".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(250)} | {"", "x", "the long way home", "the lnog way home", "he long way homes"}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for most in (0, 1, 2, 3):
        want = {(*sorted((a, b)), e) for a, b in itertools.combinations(texts, 2) if (e := _edits(a, b)) <= most}
        got = [(*sorted((r.a, r.b)), r.edits) for r in near_titles.near_texts(df, most).collect()]
        assert len(got) == len(want) and set(got) == want


def test_catalog_near_duplicates(spark, sf0001, odd):
    for d in (sf0001, odd):
        titles = rows_of_sql(d, "SELECT item_id, arg_max(title, line_no) FROM movies GROUP BY 1 ORDER BY 1")
        users = {i: set(u) for i, u in rows_of_sql(d, "SELECT item_id, list(DISTINCT user_id) FROM ratings WHERE user_id IS NOT NULL GROUP BY 1")}
        want = []
        for (a, ta), (b, tb) in itertools.combinations(titles, 2):
            x, y = ta.strip().lower(), tb.strip().lower()
            if abs(len(x) - len(y)) <= 2 and (e := _edits(x, y)) <= 2:
                ua, ub = users.get(a, set()), users.get(b, set())
                want.append((a, b, ta, tb, e, len(ua), len(ub), len(ua & ub)))
        assert sorted(rows_of_spark(movies.catalog_near_duplicates(spark, d))) == want


def test_association_rules_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(c, i, a) for c in range(60) for i in rng.sample(range(8), rng.randint(1, 7)) for a in ([1.5, 2.0] if i % 2 else [rng.choice([-1.0, 0.0, None, 3.0])])]
    df = spark.createDataFrame(rows, "customer_id long, item_id long, amount double")
    bought = {}
    for c, i, a in rows:
        if a is not None and a > 0:
            bought.setdefault(c, set()).add(i)
    count = lambda items: sum(items <= b for b in bought.values())
    want = []
    for size in range(2, 9):
        for items in itertools.combinations(range(8), size):
            n = count(set(items))
            for also in items:
                rest = tuple(i for i in items if i != also)
                if n * 10 >= len(bought) and n and 2 * n >= count(set(rest)):
                    share = n / count(set(rest))
                    want.append((rest, also, n, round(share, 9), round(share / (count({also}) / len(bought)), 9)))
    assert sorted(rows_of_spark(baskets.association_rules(df))) == sorted(want) and want
    assert baskets.association_rules(df.where("amount < 0")).count() == 0
